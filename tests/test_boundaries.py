"""Boundary cases of every threshold, worked out by hand from the business rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from builders import AS_OF, by_key, claim, notice, remit, task, warehouse

from claimflow.operators import aging, kpis, measures, payers, quality, recovery, rules, scoring


def test_worked_score(spark):
    # Denied and outstanding 12,000, 75 days old, payer rate 0.25, not appealed for 30 days,
    # missing documentation: 30 + 20 + 18 + 15 + 15 + 8 = 106, capped at 100.
    claims = [claim("C1", payer_id=1, age=75, status="Denied", billed=12000, denied=True)]
    claims += [claim(f"C{i}", payer_id=1, age=5, status="Paid", billed=10, paid=10) for i in range(2, 5)]
    w = warehouse(spark, claims, [notice("N1", "C1", reason_id=1, denial_age=30)])
    score = by_key(scoring.priority_scores(w))["C1"]
    assert (score["raw_points"], score["priority_score"], score["priority_tier"]) == (106, 100, "Critical")
    assert score["top_driver_category"] == "high_value_denial"
    drivers = [
        (r["position"], r["category"], r["points"])
        for r in scoring.priority_drivers(w).where("claim_id = 'C1'").orderBy("position").collect()
    ]
    assert drivers == [
        (1, "high_value_denial", 30),
        (2, "appeal_urgency", 20),
        (3, "aging", 18),
        (4, "payer_risk", 15),
        (5, "exposure", 15),
        (6, "denial_category", 8),
    ]
    summary = by_key(scoring.priority_summaries(w))["C1"]["summary"]
    assert summary == (
        "This claim is Critical priority because it combines a high denied dollar amount, "
        "appeal-deadline urgency, aging accounts receivable, and an elevated payer denial rate."
    )


def test_buckets_at_the_edges(spark):
    ages = [0, 30, 31, 60, 61, 90, 91]
    w = warehouse(spark, [claim(f"C{a}", age=a, billed=100) for a in ages])
    got = {r["claim_id"]: r["aging_bucket"] for r in aging.aging_claims(w, min_age=-1).collect()}
    assert [got[f"C{a}"] for a in ages] == ["0-30", "0-30", "31-60", "31-60", "61-90", "61-90", "90+"]
    dense = aging.aging_buckets(w).collect()
    assert [r["aging_bucket"] for r in dense] == ["0-30", "31-60", "61-90", "90+"]
    assert sum(r["outstanding_amount"] for r in dense) == Decimal("700.00")


def test_empty_buckets_are_zero_filled(spark):
    w = warehouse(spark, [claim("C1", age=5, billed=100)])
    dense = aging.aging_buckets(w).collect()
    assert [(r["aging_bucket"], r["claim_count"], r["pct_of_ar"]) for r in dense] == [
        ("0-30", 1, 100.0),
        ("31-60", 0, 0.0),
        ("61-90", 0, 0.0),
        ("90+", 0, 0.0),
    ]
    assert [r["aging_bucket"] for r in aging.aging_buckets(w, dense=False).collect()] == ["0-30"]


def test_denial_points_and_rule_one(spark):
    amounts = ["2499.99", "2500", "5000", "5000.01"]
    claims = [claim(f"C{i}", age=5, status="Denied", billed=a, denied=True) for i, a in enumerate(amounts)]
    notices = [notice(f"N{i}", f"C{i}", reason_id=8, denial_age=1) for i in range(len(amounts))]
    w = warehouse(spark, claims, notices)
    points = {r["claim_id"]: r["_p_high_value_denial"] for r in scoring.scored_claims(w).collect()}
    assert [points[f"C{i}"] for i in range(4)] == [0, 20, 20, 30]
    fired = [r["claim_id"] for r in rules.rule_high_value_denial(w).collect()]
    assert fired == ["C3"]
    assert rules.rule_high_value_denial(w).first()["reason"] == (
        "Rule 1 — denied amount $5,000.01 exceeds $5,000 threshold"
    )


def test_exposure_points_and_no_aging_at_1000(spark):
    amounts = ["999.99", "1000", "5000", "10000", "10000.01"]
    w = warehouse(spark, [claim(f"C{i}", age=95, billed=a) for i, a in enumerate(amounts)])
    scored = by_key(scoring.scored_claims(w))
    assert [scored[f"C{i}"]["_p_exposure"] for i in range(5)] == [0, 5, 10, 10, 15]
    assert scored["C1"]["_p_aging"] == 0
    assert scored["C2"]["_p_aging"] == 25


def test_payer_points_and_alerts(spark):
    claims = []
    for payer, denied in zip((1, 2, 3, 4), (14, 15, 20, 21)):
        for i in range(100):
            is_denied = i < denied
            claims.append(
                claim(f"P{payer}-{i:03d}", payer_id=payer, age=5,
                      status="Denied" if is_denied else "Paid", billed=10, paid=0 if is_denied else 10,
                      denied=is_denied)
            )
    w = warehouse(spark, claims)
    scored = scoring.scored_claims(w).groupBy("payer_id").agg({"_p_payer_risk": "max"}).collect()
    assert {r["payer_id"]: r["max(_p_payer_risk)"] for r in scored} == {1: 0, 2: 10, 3: 10, 4: 15}
    alerts = rules.payer_alert_generation(w).collect()
    assert [(a["alert_id"], a["payer_id"], a["denial_rate_pct"]) for a in alerts] == [("ALT-0001", 4, 21.0)]
    assert [r["payer_id"] for r in payers.payer_escalations(w).collect()] == [4]


def test_appeal_points_and_rule_five(spark):
    ages = [9, 10, 20, 21]
    claims = [claim(f"C{a}", age=40, status="Denied", billed=100, denied=True) for a in ages]
    notices = [notice(f"N{a}", f"C{a}", reason_id=8, denial_age=a) for a in ages]
    w = warehouse(spark, claims, notices)
    scored = by_key(scoring.scored_claims(w))
    assert [scored[f"C{a}"]["_p_appeal_urgency"] for a in ages] == [0, 15, 15, 20]
    fired = rules.rule_appeal_deadline(w).collect()
    assert [r["claim_id"] for r in fired] == ["C21"]
    assert fired[0]["reason"] == "Rule 5 — denied 21 days ago with no appeal filed"


def test_tiers(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(s,) for s in (0, 1, 39, 40, 59, 60, 79, 80)], "s int")
    got = [r[0] for r in df.select(scoring.tier(F.col("s"))).collect()]
    assert got == ["Monitor", "Low", "Low", "Medium", "Medium", "High", "High", "Critical"]


def test_partial_overturn(spark):
    w = warehouse(
        spark,
        [claim("C1", age=100, status="Denied", billed="1049.64", denied=True)],
        [notice("N1", "C1", reason_id=2, denial_age=80, appeal_age=70, outcome="Partially Overturned",
                partial="562.03")],
    )
    row = by_key(w.claims)["C1"]
    assert row["claim_status"] == "Partially Paid"
    assert row["is_open"] is True
    assert row["outstanding_amount"] == Decimal("487.61")
    assert row["paid_amount"] == Decimal("562.03")


def test_written_off_denial(spark):
    w = warehouse(
        spark,
        [claim("C1", age=230, status="Denied", billed=800, denied=True)],
        [notice("N1", "C1", reason_id=2, denial_age=200, written_off=True)],
    )
    row = by_key(w.claims)["C1"]
    assert row["claim_status"] == "Closed"
    from claimflow.operators import denials

    assert [r["claim_id"] for r in denials.unappealed_denials(w).collect()] == ["C1"]
    assert rules.rule_appeal_deadline(w).count() == 0
    assert scoring.priority_scores(w).count() == 1
    assert by_key(scoring.next_best_action(w))["C1"]["action_code"] == "not_appealed"


def test_snapshots_of_a_claim_submitted_at_month_end(spark):
    submitted_age = (AS_OF - dt.date(2026, 3, 31)).days
    w = warehouse(spark, [claim("C1", age=submitted_age, billed=100)])
    rows = [(r["snapshot_date"], r["aging_bucket"]) for r in w.snapshots.orderBy("snapshot_date").collect()]
    assert rows == [
        (dt.date(2026, 3, 31), "0-30"),
        (dt.date(2026, 4, 30), "0-30"),
        (dt.date(2026, 5, 31), "61-90"),
        (dt.date(2026, 6, 30), "90+"),
    ]
    assert quality.check_aging_math(w).first()["observed"] == 0


def test_overdue_edge(spark):
    w = warehouse(
        spark,
        [claim("C1", age=5, billed=100)],
        tasks=[task("TSK-000001", "C1", due_age=0), task("TSK-000002", "C1", task_type="Other", due_age=1)],
    )
    summary = rules.task_summary(w).first()
    assert summary["overdue_tasks"] == 1
    od = kpis.overdue_followups(w).first()
    assert (od["overdue_tasks"], od["overdue_outstanding"]) == (1, Decimal("100.00"))


def test_missing_payment_fails_reconciliation(spark):
    w = warehouse(
        spark,
        [claim("C1", age=20, status="Paid", billed=100, paid=100), claim("C2", age=20, status="Paid", billed=50, paid=50)],
        remittances=[remit("R1", "C1", 100), remit("R2", "C2", 40)],
    )
    row = quality.check_payment_reconciliation(w).first()
    assert (row["observed"], row["passed"], row["max_abs_diff"]) == (1, False, Decimal("10.00"))


def test_exact_percentiles(spark):
    claims = [claim(f"C{i}", age=30, status="Paid", billed=10, paid=10) for i in range(3)]
    remits = [remit(f"R{i}", f"C{i}", 10, age=30 - lag) for i, lag in enumerate((1, 2, 10))]
    w = warehouse(spark, claims, remittances=remits)
    row = payers.payer_payment_speed(w).first()
    assert (row["median_days"], round(row["p90_days"], 6), row["avg_days_to_payment"]) == (2.0, 8.4, 4.3)


def test_month_gap_has_no_previous_rate(spark):
    claims = [
        claim("C1", age=(AS_OF - dt.date(2026, 1, 15)).days, billed=10),
        claim("C2", age=(AS_OF - dt.date(2026, 3, 15)).days, billed=10, status="Denied", denied=True),
    ]
    w = warehouse(spark, claims)
    rows = {(r["year"], r["month"]): r for r in measures.denial_rate_mom(w).collect()}
    assert rows[(2026, 3)]["prev_month_rate"] is None
    assert rows[(2026, 3)]["denial_rate"] == 1.0


def test_no_claims_at_all(spark):
    w = warehouse(spark, [], tasks=[])
    assert kpis.executive_summary(w).first()["total_claims"] == 0
    assert kpis.executive_summary(w).first()["denial_rate_pct"] is None
    assert recovery.recovery_estimate(w).first()["selected_claim_count"] == 0
    assert [r["claim_count"] for r in recovery.tier_breakdown(w).collect()] == [0, 0, 0, 0, 0]
    assert kpis.kpi_direction(w).first()["denial_trend"] is None
    assert payers.payer_risk_ranking(w).count() == 0


def test_versions_and_redeliveries_collapse(spark):
    early = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    late = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    claims = [
        claim("C1", status="Submitted", received=early),
        claim("C1", status="Paid", paid=100, received=late),
        claim("C1", status="Paid", paid=100, received=late),
    ]
    w = warehouse(spark, claims)
    rows = w.current_claims.collect()
    assert [(r["claim_id"], r["claim_status"]) for r in rows] == [("C1", "Paid")]


def test_status_is_compared_byte_for_byte(spark):
    w = warehouse(spark, [claim("C1", status=" Denied"), claim("C2", status="paid"), claim("C3", status="Void")])
    row = quality.check_status_vocabulary(w).first()
    assert row["invalid_values"] == [" Denied", "Void", "paid"]
    assert not any(r["is_open"] for r in w.claims.collect())
