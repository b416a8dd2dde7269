"""Provider periods, underpaid claims, stored alerts, recovery work, and feeds that are not as expected.

All rows are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from builders import claim, money, notice, remit, warehouse

from claimflow.operators import derive, measures, payers, recovery
from claimflow.plans import refresh
from claimflow.sources import feeds
from claimflow.sources.schemas import RAW_SCHEMAS
from claimflow.streaming import feeds as streams


def day(n):
    return dt.datetime(2026, 5, n, tzinfo=dt.timezone.utc)


def test_provider_periods_follow_each_other(spark):
    first = (1, "Dr. A", "Surgery", 1, "Albany", "NY", "F1")
    moved, renamed = (1, "Dr. A", "Surgery", 2, None, "TX", "F1"), (1, "Dr. B", "Surgery", 2, None, "TX", "F1")
    new = (2, "Dr. C", "Surgery", 1, "Albany", "NY", "F2")
    updates = [(*moved, day(1)), (*moved, day(1)), (*moved, day(3)), (*renamed, day(3)), (*new, day(2))]
    w = warehouse(spark, [], updates=[dict(zip([*RAW_SCHEMAS["providers"].names, "updated_at"], x)) for x in updates])
    providers = spark.createDataFrame([first, first], RAW_SCHEMAS["providers"])
    found = derive.provider_history(providers, w.table("provider_updates"))
    rows = found.selectExpr("provider_id", "version", "provider_name", "day(valid_from)", "day(valid_to)", "is_current")
    assert sorted(map(tuple, rows.collect())) == [
        (1, 1, "Dr. A", None, 1, False),
        (1, 2, "Dr. A", 1, 3, False),
        (1, 3, "Dr. B", 3, None, True),
        (2, 1, "Dr. C", 2, None, True),
    ]


def test_underpaid_claims_count_each_remittance_once(spark):
    w = warehouse(
        spark,
        [
            claim("SHORT", status="Paid", paid=100, resp=10),
            claim("FULL", status="Closed", paid=100),
            claim("OPEN", status="Submitted"),
            claim("WON", status="Denied", denied=True),
        ],
        [notice("N1", "WON", appeal_age=3, outcome="Overturned")],
        [remit("R1", "SHORT", 90), remit("R1", "SHORT", 90), remit("R2", "SHORT", -40), remit("R3", "FULL", 99.99)],
    )
    found = {r["claim_id"]: (r["expected_amount"], r["shortfall_amount"]) for r in payers.underpaid_claims(w).collect()}
    assert found == {"SHORT": (money(90), money(40)), "WON": (money(100), money(100))}


def test_stored_alerts_are_read_as_stored(spark, tmp_path):
    w = warehouse(spark, [claim("C1", denied=True, status="Denied"), claim("C2")])
    empty = refresh.stored_payer_alerts(spark, str(tmp_path / "none"))
    stored = refresh.payer_alert_generation(spark, w, str(tmp_path / "alerts"))
    found = refresh.stored_payer_alerts(spark, str(tmp_path / "alerts"))
    assert empty.count() == 0
    assert empty.dtypes == found.dtypes
    assert found.collect() == stored.collect() and found.count() == 1


def test_recovery_work_adds_up_to_the_selection(spark):
    w = warehouse(spark, [claim(f"C{i}", age=20 * i, billed=3000 * i) for i in range(1, 8)])
    rows = recovery.recovery_workload(w, 3).collect()
    total = recovery.recovery_estimate(w, 3).first()
    tiers = [r for r in rows if r["kind"] == "tier"]
    assert [r["position"] for r in tiers] == [1, 2, 3, 4, 5]
    assert sum(r["claim_count"] for r in tiers) == total["selected_claim_count"] == 3
    assert sum(r["outstanding_amount"] for r in tiers) == total["total_outstanding_amount"]
    assert all(r["claim_count"] <= 3 for r in rows if r["kind"] == "driver")


def test_slices_take_all_claims_that_tie_with_the_last(spark):
    w = warehouse(spark, [claim("OLD", age=200, billed=50000), *(claim(f"C{i}", billed=100) for i in range(3))])
    one, two = (measures.recoverable_revenue_measure(w, claim_count=n).first() for n in (1, 2))
    assert (one["selected_claim_count"], one["at_risk_base"]) == (1, money(50000))
    assert (two["selected_claim_count"], two["estimated_recoverable_revenue"]) == (4, Decimal("20120.00"))


def test_csv_columns_are_found_by_name_and_bad_values_kept(spark, tmp_path):
    path = tmp_path / "payer_terms.csv"
    path.write_text("allowed_ratio,payer_id\n0.5,7\nhalf,8\n")
    read = feeds.read_table(spark, str(path), "payer_terms", "csv").orderBy("payer_id").collect()
    assert [(r["payer_id"], r["allowed_ratio"]) for r in read] == [(7, Decimal("0.5000")), (8, None)]
    rejected = feeds.validate_feed(spark, str(path), "payer_terms", "csv").where("_reject_reason is not null").first()
    assert rejected["_raw"]["allowed_ratio"] == "half"


def test_a_claim_may_arrive_after_its_remittance(spark, tmp_path):
    feed, posted = str(tmp_path / "feed"), str(tmp_path / "posted")
    warehouse(spark, [], remittances=[remit("R1", "C1", 5)]).table("remittances").write.parquet(feed)
    none = spark.createDataFrame([], "claim_id string")
    before = streams.remittance_stream_posting(spark, feed, none, posted, str(tmp_path / "progress"))
    after = streams.posted_remittances(spark, posted, spark.createDataFrame([("C1",)], "claim_id string"))
    assert [before.first()["known_claim"], after.first()["known_claim"]] == [False, True]
