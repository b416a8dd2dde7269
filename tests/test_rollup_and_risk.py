"""The stored roll-up after batches, patient counts of merged slices, and the denial model's limits."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import claim, warehouse
from helpers import data_dir
from pyspark.sql import functions as F

from claimflow.operators import kpis, risk_model
from claimflow.plans import jobs, rollup
from claimflow.plans.warehouse import Warehouse
from claimflow.sources import store


@pytest.fixture(scope="module")
def feeds(spark):
    return Warehouse.from_folder(spark, data_dir("sf0.001"))


def rows(df):
    return sorted(map(str, map(tuple, df.collect())))


def test_rollup_after_batches_equals_a_full_count(spark, feeds, tmp_path, monkeypatch):
    """Batches by a hash, so that old and new versions come in any order; one comes twice, one stops midway."""
    root, want = str(tmp_path / "rollup"), rows(kpis.monthly_claim_rollup(feeds))

    def batch(*numbers):
        number = F.pmod(F.xxhash64("claim_id", "received_at"), F.lit(3))
        return feeds.with_tables(**{x: feeds.table(x).where(number.isin(*numbers)) for x in ("claims", "denial_notices")})

    first = rows(rollup.update_monthly_rollup(batch(2), root))
    assert first == rows(kpis.monthly_claim_rollup(batch(2)))

    def stopped(*_):
        raise InterruptedError

    with monkeypatch.context() as stop:
        stop.setattr(store, "write_manifest", stopped)
        with pytest.raises(InterruptedError):
            rollup.update_monthly_rollup(batch(0), root)
    assert rows(rollup.update_monthly_rollup(batch(2), root)) == first
    rollup.update_monthly_rollup(batch(0), root)
    assert rows(rollup.update_monthly_rollup(batch(1), root)) == want


def test_a_moved_claim_leaves_its_old_group(spark, tmp_path):
    moment = lambda day: dt.datetime(2026, 6, day, tzinfo=dt.timezone.utc)
    old = warehouse(spark, [claim("A", payer_id=1, received=moment(2))])
    new = warehouse(spark, [claim("A", payer_id=2, received=moment(3))])
    stale = warehouse(spark, [claim("A", payer_id=3, received=moment(1))])
    for batch, payer in ((old, 1), (new, 2), (stale, 2)):
        found = rollup.update_monthly_rollup(batch, str(tmp_path / "r")).collect()
        assert [(r["payer_id"], r["total_claims"]) for r in found] == [(payer, 1)]


def test_patients_of_merged_slices(spark):
    """30,000 made-up patients, each in several months and payers."""
    claims = spark.range(120_000).select(
        (F.col("id") % 30_000).alias("patient_id"),
        F.date_add(F.lit(dt.date(2026, 1, 1)), (F.col("id") % 170).cast("int")).alias("claim_submission_date"),
        *((F.col("id") % k).cast("int").alias(name) for k, name in ((7, "payer_id"), (3, "facility_id"), (2, "service_line_id"))),
    )
    w = warehouse(spark, [])
    w.memo("claims", lambda: claims)
    summaries = rollup.patient_summaries(w)
    keyed = claims.withColumns({"year": F.year("claim_submission_date"), "month": F.month("claim_submission_date")})
    for by, where in ((("payer_id", "year"), None), ((), "month > 2"), (("month", "facility_id"), "payer_id = 3"), ((), "payer_id = 99")):
        exact = keyed.where(where or "true").groupBy(*by).agg(F.count("*").alias("claims"), F.count_distinct("patient_id").alias("patients"))
        want = {tuple(r[k] for k in by): (r["claims"], r["patients"]) for r in exact.collect()}
        found = {tuple(r[k] for k in by): (r["total_claims"], r["patient_count"]) for r in rollup.distinct_patients(summaries, by, where).collect()}
        assert found.keys() == want.keys()
        for key, (total, patients) in want.items():
            assert found[key][0] == total and abs(found[key][1] - patients) <= max(1, 0.03 * patients)
    with pytest.raises(ValueError):
        rollup.distinct_patients(summaries, ("patient_id",))


def test_denial_scores_rank_and_match_the_denied_share(spark):
    folder = data_dir("sf0.1")
    scores = jobs.denial_risk_scores(spark, folder)
    current = jobs.current_claims(spark, folder)
    assert scores.count() == current.where("claim_submission_date >= '2026-01-01'").count()
    assert scores.where("denial_probability is null or denial_probability not between 0 and 1").isEmpty()
    settled = scores.join(current.where(~F.col("claim_status").isin(*risk_model.PENDING)), "claim_id")
    counts = settled.groupBy("denial_probability").agg(F.count_if("is_denied").alias("bad"), F.count_if(~F.col("is_denied")).alias("good"))
    below = wins = 0
    found = sorted(map(tuple, counts.collect()))
    for _, bad, good in found:
        wins += bad * (below + good / 2)
        below += good
    denied = sum(bad for _, bad, _ in found)
    assert denied >= 500 and wins / denied / below >= 0.60
    assert abs(sum(p * (bad + good) for p, bad, good in found) - denied) / (denied + below) <= 0.03


def test_outcomes_of_new_claims_change_no_score(spark, feeds):
    claims = feeds.table("claims")
    model = risk_model.fit_denial_model(claims)
    new = F.col("claim_submission_date") >= "2026-01-01"
    turned = claims.withColumn("is_denied", F.when(new, ~F.col("is_denied")).otherwise(F.col("is_denied")))
    turned = turned.withColumn("claim_status", F.when(new, F.lit("Denied")).otherwise(F.col("claim_status")))
    again = risk_model.denial_risk_scores(turned, risk_model.fit_denial_model(turned))
    assert rows(again) == rows(risk_model.denial_risk_scores(claims, model))


def test_many_combinations_are_fitted_in_several_tasks(spark, feeds, monkeypatch):
    tasks, name = [], "spark.sql.adaptive.coalescePartitions.enabled"
    monkeypatch.setattr(risk_model.Pipeline, "fit", lambda _, rows: tasks.append(rows.rdd.getNumPartitions()))
    monkeypatch.setattr(risk_model, "ROWS_PER_TASK", 10)
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        risk_model.fit_denial_model(feeds.table("claims"))
    finally:
        spark.conf.set(name, before)
    assert tasks == [int(spark.conf.get("spark.sql.shuffle.partitions"))]


def test_unseen_values_and_no_history(spark):
    odd = list(claim("odd", payer_id=99, age=3, billed=-5))
    odd[6] = None
    new = warehouse(spark, [tuple(odd)]).table("claims")
    assert risk_model.fit_denial_model(new) is None
    assert risk_model.denial_risk_scores(new, None).first()["denial_probability"] == 0.5
    early = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)
    known = [claim(f"C{k}", age=320, denied=k % 4 == 0, status="Denied" if k % 4 == 0 else "Paid", received=early) for k in range(40)]
    w = warehouse(spark, [*known, tuple(odd)])
    model = risk_model.fit_denial_model(w.table("claims"))
    assert 0 < risk_model.denial_risk_scores(w.table("claims"), model).first()["denial_probability"] < 1
