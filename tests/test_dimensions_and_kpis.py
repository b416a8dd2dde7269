"""Dimension upserts are idempotent; single KPIs equal the summary's columns."""

from __future__ import annotations

import datetime as dt

from builders import RECEIVED, claim, warehouse

from claimflow.operators import derive, kpis
from claimflow.sources.schemas import PROVIDER_COLUMNS


def _provider(pid, name, npi, city="Albany", facility=1):
    return (pid, name, "Internal Medicine", facility, city, "NY", npi)


def test_provider_upsert_replaces_inserts_and_is_idempotent(spark):
    later = RECEIVED + dt.timedelta(days=1)
    current = spark.createDataFrame(
        [_provider(1, "Dr. A", "FAKE1"), _provider(2, "Dr. B", "FAKE2")], ", ".join(
            f"{c} {t}" for c, t in zip(PROVIDER_COLUMNS, ("bigint", "string", "string", "int", "string", "string", "string"))
        )
    )
    # Made-up change feed: two changes for provider 1 (the later wins, ties by name),
    # an exact re-delivery, and a provider that is new to the directory.
    feed_rows = [
        _provider(1, "Dr. A", "FAKE1", city="ALBANY ") + (RECEIVED,),
        _provider(1, "Dr. A2", "FAKE1", city="Troy", facility=None) + (later,),
        _provider(1, "Dr. A1", "FAKE1", city="Utica") + (later,),
        _provider(3, "Dr. C", "FAKE3") + (RECEIVED,),
        _provider(3, "Dr. C", "FAKE3") + (RECEIVED,),
    ]
    feed = spark.createDataFrame(feed_rows, current.schema.add("updated_at", "timestamp"))
    once = derive.provider_directory_upsert(current, feed)
    rows = {r["provider_id"]: r for r in once.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert (rows[1]["provider_name"], rows[1]["city"], rows[1]["facility_id"]) == ("Dr. A2", "Troy", None)
    assert rows[2]["provider_name"] == "Dr. B"
    twice = derive.provider_directory_upsert(once, feed)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_single_kpis_equal_summary_columns(spark):
    w = warehouse(
        spark,
        [
            claim("C1", age=100, status="Submitted", billed=1000),
            claim("C2", age=10, status="Paid", billed=500, paid=450, resp=50),
            claim("C3", age=70, status="Denied", billed=300, denied=True),
        ],
    )
    summary = kpis.executive_summary(w).first()
    for fn, col in (
        (kpis.total_billed, "total_billed"),
        (kpis.total_paid, "total_paid"),
        (kpis.outstanding_ar, "outstanding_ar"),
        (kpis.revenue_at_risk, "revenue_at_risk"),
        (kpis.ar_over_90, "ar_over_90"),
        (kpis.denial_rate, "denial_rate_pct"),
        (kpis.clean_claim_rate, "clean_claim_rate_pct"),
    ):
        assert fn(w).first()[0] == summary[col]
    assert summary["denial_rate_pct"] == 33.33
    assert str(summary["revenue_at_risk"]) == "1300.00"
