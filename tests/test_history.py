"""Reports of the past against the same reports over feeds cut off at that time."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from builders import claim, notice, warehouse
from helpers import data_dir
from pyspark.sql import functions as F

from claimflow.operators import aging, history
from claimflow.plans.warehouse import Warehouse


def at(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def late(spark):
    """Made-up feeds with late, changed, reopened, re-delivered and early rows. Ages count from 2026-06-30."""
    late_payment = claim("A", age=150, status="Paid", paid=100, received=at("2026-05-01T00:00"))
    rows = [
        claim("A", age=150, received=at("2026-02-28T23:59:59")),
        late_payment,
        late_payment,
        claim("B", age=100, billed=500, received=at("2026-03-31T12:00")),
        claim("B", age=100, billed=500, paid=200, status="Partially Paid", received=at("2026-05-05T12:00")),
        claim("C", age=120, billed=70, status="Denied", denied=True, received=at("2026-03-10T00:00")),
        claim("D", age=95, billed=30, received=at("2026-04-01T00:00")),
        claim("D", age=95, billed=30, paid=30, status="Paid", received=at("2026-05-01T00:00")),
        claim("D", age=95, billed=30, received=at("2026-06-01T00:00")),
        claim("E", age=20, billed=9, received=at("2026-04-05T00:00")),
        claim("F", age=400, billed=11, received=at("2025-06-05T00:00")),
    ]
    notices = [
        notice("N1", "C", denial_age=110, appeal_age=100, outcome="Overturned", received=at("2026-05-20T00:00")),
        notice("N0", "C", denial_age=115, received=at("2026-06-20T00:00")),
    ]
    made = warehouse(spark, rows, notices)
    return Warehouse(spark, made.raw, as_of="2026-06-30", start="2026-01-15")


def known_then(w, day):
    until = F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc))
    cut = {name: w.table(name).where(F.col("received_at") < until) for name in ("claims", "denial_notices")}
    return w.with_tables(**cut).with_as_of(day)


def months(w):
    day, found = w.start, []
    while (end := (day.replace(day=1) + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)) <= w.as_of:
        found.append(end)
        day = end + dt.timedelta(days=1)
    return found


def assert_history(w):
    want = {(day, *row) for day in months(w) for row in aging.aging_buckets(known_then(w, day)).collect()}
    found = history.receivables_history(w)
    assert {tuple(row) for row in found.collect()} == want
    assert found.count() == 4 * len(months(w))


def test_month_ends_as_known_then(late):
    assert_history(late)


def test_month_ends_of_the_data_set(spark):
    assert_history(Warehouse.from_folder(spark, data_dir("sf0.001"), start="2026-02-28", as_of="2026-06-15"))


def balances(w, day):
    rows = aging.open_balances(known_then(w, day)).select("claim_id", "outstanding_amount").collect()
    return {r["claim_id"]: r["outstanding_amount"] for r in rows}


def test_rollforward_explains_every_change(late):
    before, want = balances(late, dt.date(2025, 12, 31)), []
    for day in months(late):
        now = balances(late, day)
        sums = (
            sum(before.values()),
            sum(x for c, x in now.items() if c not in before),
            sum(x - before[c] for c, x in now.items() if c in before),
            sum(x for c, x in before.items() if c not in now),
            sum(now.values()),
        )
        want.append((day, *map(Decimal, sums)))
        before = now
    found = sorted(map(tuple, history.receivables_rollforward(late).collect()))
    assert found == want
    assert all(o + n + ch - cl == close for _, o, n, ch, cl, close in found)
    assert any(row[3] for row in found) and any(row[4] for row in found)


def test_claims_get_the_entry_valid_on_their_date_of_service(spark):
    def change(day, facility, provider=1):
        return (provider, "Dr. Test", f"from {day}", facility, "Albany", "NY", "FAKE0001", at(day))

    updates = [change("2026-06-10T00:00", 5), change("2026-06-20T08:00", None), change("2026-06-20T08:00", None), change("2026-06-15T00:00", 7, 2)]
    ages = {"first": 21, "midnight": 20, "same day": 10, "next day": 9}
    rows = [claim(name, service_age=age) for name, age in ages.items()]
    rows += [claim("too early", provider_id=2, service_age=16), claim("unknown", provider_id=3)]
    undated = list(claim("undated"))
    undated[6] = None
    found = history.claims_by_provider_history(warehouse(spark, [*rows, tuple(undated)], updates=updates)).collect()
    assert {r["claim_id"]: (r["version"], r["provider_facility_id"]) for r in found} == {
        "first": (1, 1), "midnight": (2, 5), "same day": (2, 5), "next day": (3, None),
        "too early": (None, None), "unknown": (None, None), "undated": (None, None),
    }
    assert len(found) == 7
