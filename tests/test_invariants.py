"""Laws of the jobs: reruns change nothing, ids are gap-free and independent of
partitioning, publishing is gated by validation, streams survive restarts."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from builders import AS_OF, claim, notice, remit, task, warehouse

from claimflow.functions.keys import global_rank
from claimflow.operators import derive, rules
from claimflow.plans import refresh
from claimflow.plans.warehouse import Warehouse
from claimflow.sources import feeds, store
from claimflow.streaming import feeds as streams
from helpers import data_dir


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="claimflow-test-")


def _rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: str(r[key]))


def test_task_generation_rerun_adds_nothing(spark, data_root):
    w = Warehouse.from_folder(spark, os.path.join(data_root, "sf0.001"))
    first = rules.followup_task_generation(w)
    first_rows = first.collect()
    again = rules.followup_task_generation(w, existing=spark.createDataFrame(first_rows, first.schema))
    assert again.count() == len(first_rows)
    old_ids = {r["task_id"] for r in w.tasks.select("task_id").collect()}
    highest = max(int(t[4:]) for t in old_ids)
    new_ids = sorted(int(r["task_id"][4:]) for r in first_rows if r["task_id"] not in old_ids)
    assert new_ids and new_ids == list(range(highest + 1, highest + 1 + len(new_ids)))
    assert len(first_rows) == len(old_ids) + len(new_ids)


def test_global_rank_is_gap_free_and_independent_of_partitions(spark):
    df = spark.range(0, 5000).selectExpr("cast(id * 7919 % 5000 as long) as k", "id")
    ranks = []
    for parts in (1, 3, 8):
        out = global_rank(df, ["k"], partitions=parts).select("k", "row_rank")
        ranks.append(sorted((r["k"], r["row_rank"]) for r in out.collect()))
    assert ranks[0] == ranks[1] == ranks[2]
    assert [r for _, r in ranks[0]] == list(range(1, 5001))
    assert all(k + 1 == r for k, r in ranks[0])


def test_denial_ids_do_not_depend_on_shuffle_partitions(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "2")
        a = _rows(Warehouse.from_folder(spark, folder).denials, 0)
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = _rows(Warehouse.from_folder(spark, folder).denials, 0)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def _clean_warehouse(spark, status_of_open="Submitted"):
    # Made-up rows that pass every check: all four snapshot buckets, a paid claim
    # with its payment, a denied claim with its notice.
    claims = [
        claim("C1", age=(AS_OF - dt.date(2026, 2, 20)).days, status=status_of_open, billed=500),
        claim("C2", age=40, status="Paid", billed=100, paid=100),
        claim("C3", age=50, status="Denied", billed=300, denied=True),
    ]
    return warehouse(
        spark,
        claims,
        [notice("N3", "C3", reason_id=1, denial_age=30)],
        [remit("R2", "C2", 100, age=10)],
        tasks=[task("TSK-000001", "C1")],
    )


def test_refresh_publishes_only_when_all_checks_pass(spark, scratch):
    root = os.path.join(scratch, "warehouse")
    _claims, report, published = refresh.nightly_refresh(spark, _clean_warehouse(spark), root, f"{root}/_staging")
    assert published, [tuple(r) for r in report.where("not passed").collect()]
    first = store.published_paths(spark, root)
    assert set(first) >= {"claims", "denials", "payments", "snapshots", "followup_tasks", "payer_alerts"}
    assert store.read_published(spark, root, "claims").count() == 3

    _claims, report, published = refresh.nightly_refresh(
        spark, _clean_warehouse(spark, status_of_open="Void"), root, f"{root}/_staging"
    )
    assert not published
    assert report.where("check_name = 'status_vocabulary' and not passed").count() == 1
    assert store.published_paths(spark, root) == first


def test_rerun_reproduces_identical_tables(spark, scratch):
    w = _clean_warehouse(spark)
    a = refresh.nightly_tables(w)
    b = refresh.nightly_tables(_clean_warehouse(spark))
    for name in ("claims", "denials", "payments", "snapshots", "followup_tasks", "payer_alerts"):
        assert _rows(a[name], 0) == _rows(b[name], 0), name


def test_csv_export_round_trip(spark, scratch):
    w = _clean_warehouse(spark)
    folder = os.path.join(scratch, "export")
    report = {r["table_name"]: r["rows_written"] for r in refresh.warehouse_export(spark, w, folder, "csv").collect()}
    assert report["claims"] == 3
    path, fmt = store.published_paths(spark, folder)["claims"]
    back = store.read_dataset(spark, path, fmt, w.claims.schema)
    assert _rows(back, 0) == _rows(w.claims, 0)
    again = refresh.warehouse_export(spark, w, folder, "csv")
    assert again.count() == len(report)


def test_incremental_merge_equals_full_collapse(spark, data_root, scratch):
    claims = feeds.read_tables(spark, os.path.join(data_root, "sf0.001"), names=("claims",))["claims"]
    expected = _rows(derive.current_claims(claims), 0)
    for cutoff in (dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)):
        root = tempfile.mkdtemp(prefix="merge-", dir=scratch)
        merged = refresh.incremental_claim_merge(spark, claims, root, cutoff)
        assert _rows(merged, 0) == expected
        batch = claims.where(claims.received_at >= cutoff)
        twice = refresh.merge_claim_versions(merged, batch)
        assert _rows(twice, 0) == expected


def _split_feed(spark, df, folder, parts):
    """Write the feed as `parts` files; returns their paths in order."""
    os.makedirs(folder, exist_ok=True)
    chunks = df.randomSplit([1.0] * parts, seed=7)
    paths = []
    for i, chunk in enumerate(chunks):
        out = os.path.join(folder, f"part-{i}")
        chunk.coalesce(1).write.parquet(out)
        paths.append(out)
    return paths


def test_claim_stream_survives_restart_and_redelivery(spark, data_root, scratch):
    claims = feeds.read_tables(spark, os.path.join(data_root, "sf0.001"), names=("claims",))["claims"]
    staged = _split_feed(spark, claims, os.path.join(scratch, "staged"), 4)
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint")

    def deliver(i, name):
        for f in os.listdir(staged[i]):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(staged[i], f), os.path.join(feed, f"{name}.parquet"))

    deliver(2, "b")
    deliver(0, "a")
    streams.claim_feed_stream_upsert(spark, feed, table, checkpoint, max_files=1)
    deliver(3, "d")
    deliver(1, "c")
    deliver(0, "a-again")
    result = streams.claim_feed_stream_upsert(spark, feed, table, checkpoint, max_files=1)
    assert _rows(result, 0) == _rows(derive.current_claims(claims), 0)
    # All batches are in the published table, which a run without news leaves as it is.
    current, since = streams._batches_since(spark, table)
    assert since.count() == 0 and _rows(current, 0) == _rows(result, 0)
    streams.claim_feed_stream_upsert(spark, feed, table, checkpoint)
    assert streams._batches_since(spark, table)[0].inputFiles() == current.inputFiles()
    # A new checkpoint reads the whole feed again, which changes nothing.
    anew = streams.claim_feed_stream_upsert(spark, feed, table, os.path.join(scratch, "checkpoint-2"))
    assert _rows(anew, 0) == _rows(result, 0)


def test_remittances_post_once(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    remits = feeds.read_tables(spark, folder, names=("remittances",))["remittances"]
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    staged = os.path.join(scratch, "staged")
    remits.coalesce(1).write.parquet(staged)
    part = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
    for copy in ("first", "late-redelivery"):
        shutil.copy(os.path.join(staged, part), os.path.join(feed, f"{copy}.parquet"))
    known = feeds.read_tables(spark, folder, names=("claims",))["claims"]
    posted = streams.remittance_stream_posting(
        spark, feed, known, os.path.join(scratch, "posted"), os.path.join(scratch, "cp")
    )
    assert posted.count() == remits.select("remit_id").distinct().count()
    assert posted.select("remit_id").distinct().count() == posted.count()


def test_missing_tables_are_named_together(spark, scratch):
    with pytest.raises(feeds.MissingTablesError) as err:
        feeds.read_tables(spark, scratch)
    assert "claims" in str(err.value) and "payers" in str(err.value)
    assert "followup_tasks" not in err.value.missing


def test_csv_feed_with_bad_values_is_quarantined(spark, data_root, scratch):
    folder = os.path.join(scratch, "csv")
    source = feeds.read_tables(spark, os.path.join(data_root, "sf0.001"))
    for name, df in source.items():
        store.write_dataset(df, os.path.join(folder, f"{name}.csv"), "csv")
    # A made-up corrupt row: an amount that is not a number.
    bad = os.path.join(folder, "remittances.csv", "bad.csv")
    with open(bad, "w", encoding="utf-8") as fh:
        fh.write("remit_id,claim_id,payment_date,paid_amount,payment_method,received_at\n")
        fh.write("RM-X,CLM-X,2026-01-01,not-a-number,EFT,2026-01-02T00:00:00.000000Z\n")
    report = {
        r["table_name"]: r
        for r in feeds.load_raw_feeds(spark, folder, os.path.join(scratch, "quarantine"), fmt="csv").collect()
    }
    assert report["remittances"]["rows_rejected"] >= 1
    quarantined = spark.read.parquet(os.path.join(scratch, "quarantine"))
    assert quarantined.where("reason like '%bad type: paid_amount%'").count() == 1


def test_plans_have_no_python_udfs_or_cartesian_products(spark, data_root):
    from claimflow.plans import jobs

    folder = data_dir("sf0.001")
    for name in ("executive_summary", "priority_scores", "claims_queue", "payer_scorecards", "recovery_scenarios"):
        plan = getattr(jobs, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
        for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert banned not in plan, (name, banned)


def test_scan_reads_only_needed_columns(spark, data_root):
    import re

    from claimflow.plans import jobs

    plan = jobs.payer_escalations(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"claims\.parquet\], PartitionFilters: \[[^\]]*\], PushedFilters: \[[^\]]*\], ReadSchema: (struct<[^>]*>)", plan)
    assert scans
    for schema in scans:
        assert "payer_id" in schema and "is_denied" in schema
        for unused in ("provider_id", "patient_id", "billed_amount", "paid_amount", "date_of_service"):
            assert unused not in schema, schema
