"""Matches and curves against plain loops over small made-up feeds."""

from __future__ import annotations

import math
import random
from decimal import Decimal
from itertools import combinations

import pytest
from builders import claim, days_before, remit, warehouse

from claimflow.operators import matching, trends
from claimflow.sources.schemas import RAW_SCHEMAS


@pytest.mark.parametrize("max_days,tolerance", [(3, 0.05), (0, 0.0), (10, 0.5)])
def test_duplicate_claims(spark, max_days, tolerance):
    pick = random.Random(3)
    rows = []
    for k in range(300):
        amount = pick.choice([0, -50, 50, 100, 95, 105, 5000, "0.01"]) if k % 2 else pick.randrange(9000, 11000) / 100
        row = list(claim(f"C{k:03}", age=pick.randrange(5), billed=amount, service_age=pick.randrange(40)))
        row[1], row[5] = pick.choice([1, 1, 1, 2, 3]), pick.choice([1, 1, 2])
        row[6] = None if k % 50 == 0 else row[6]
        rows.append(tuple(row))
    want = set()
    for x, y in combinations(rows, 2):
        if x[1] == y[1] and x[5] == y[5] and x[6] and y[6] and abs((x[6] - y[6]).days) <= max_days:
            if abs(x[9] - y[9]) <= Decimal(str(tolerance)) * max(abs(x[9]), abs(y[9])):
                a, b = sorted([x, y], key=lambda r: (r[7], r[0]))
                want.add((a[0], b[0], a[1], a[5], abs((a[6] - b[6]).days), abs(a[9] - b[9])))
    found = matching.duplicate_claims(warehouse(spark, [*rows, *rows[:20]]), max_days, tolerance).collect()
    assert want == set(map(tuple, found)) and len(found) == len(want) > 5


def cancelled(lines):
    """Each reversal takes from the first payments that are left, one cent after another."""
    found = []
    for claim_id in {x[1] for x in lines}:
        own = sorted({x for x in lines if x[1] == claim_id}, key=lambda x: (x[2], x[0]))
        left = {x[0]: x[3] for x in own if x[3] > 0}
        dates = {x[0]: x[2] for x in own}
        for remit_id, _, date, amount, *_ in own:
            need = -amount
            for payment in left if amount < 0 else ():
                part = min(need, left[payment]) if dates[payment] <= date else 0
                if part > 0:
                    found.append((remit_id, payment, claim_id, date, part))
                    left[payment] -= part
                    need -= part
            if amount < 0 < need:
                found.append((remit_id, None, claim_id, date, need))
    return found


def test_reversal_matching(spark):
    pick = random.Random(8)
    lines = [
        remit(f"R{pick.randrange(10**6)}", f"C{pick.randrange(40)}", pick.choice([100, 60, 40, "0.01", 0, -100, -60, -150, -30]), pick.randrange(12))
        for _ in range(500)
    ]
    table = spark.createDataFrame([*lines, *lines[:50]], RAW_SCHEMAS["remittances"])
    found = matching.reversal_matching(table).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, cancelled(lines)))
    assert any(r["payment_remit_id"] is None for r in found)


def test_longer_feeds_are_matched_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(matching, "ROWS_PER_TASK", 20)
    lines = [remit(f"R{k:03}", f"C{k % 50}", -70 if k % 3 == 0 else 50, 300 - k) for k in range(250)]
    found = matching.reversal_matching(spark.createDataFrame(lines, RAW_SCHEMAS["remittances"]))
    assert found.rdd.getNumPartitions() == 13
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, cancelled(lines)))


def test_unpaid_share_with_unpaid_claims(spark):
    """Worked by hand: five claims, paid after 2, 2 and 5 days, unpaid for 3 and for 10 days."""
    rows = [claim("A", age=30), claim("B", age=30), claim("C", age=30), claim("D", age=3), claim("E", age=10, status="Closed")]
    rows += [claim("F", payer_id=2, age=4), claim("G", payer_id=3, age=9)]
    remits = [remit("1", "A", 10, 28), remit("2", "B", 10, 28), remit("3", "B", 10, 1), remit("4", "C", 10, 25), remit("4", "C", 10, 25)]
    remits += [remit("5", "F", 10, 6), remit("6", "G", -10, 3)]
    found = trends.time_to_payment_curves(warehouse(spark, rows, remittances=remits)).collect()
    shares = {(r["payer_id"], r["day"]): (r["at_risk"], r["paid_claims"], round(r["unpaid_share"], 9)) for r in found}
    assert shares == {(1, 2): (5, 2, 0.6), (1, 5): (2, 1, 0.3), (2, 0): (1, 1, 0.0)}


def test_a_planted_rise_of_denials_is_found_and_steady_payers_are_not(spark):
    pick = random.Random(5)
    rows = []
    for payer in (1, 2):
        for day in range(500):
            rate = 0.3 if payer == 1 and day >= 430 else 0.1
            rows += [
                claim(f"{payer}-{day}-{k}", payer_id=payer, age=499 - day, denied=pick.random() < rate) for k in range(6)
            ]
    rows.append(claim("new", payer_id=3, age=1, denied=True))
    end = days_before(300)
    found = sorted(map(tuple, trends.denial_rate_shifts(warehouse(spark, [*rows, *rows[:99]]), baseline_end=end).collect()))
    want = []
    for payer in (1, 2):
        own = [x for x in rows if x[4] == payer]
        early = [x[12] for x in own if x[7] < end]
        score, alarm = 0.0, False
        for date in sorted({x[7] for x in own if x[7] >= end}):
            denied = [x[12] for x in own if x[7] == date]
            score = max(0, (0 if alarm else score) + sum(denied) * math.log(1.5) - len(denied) * math.log(1 + 0.5 * sum(early) / len(early)))
            alarm = score >= 10
            want.append((payer, date, len(denied), sum(denied), pytest.approx(score), alarm))
    assert found == want
    alarms = [(payer, date) for payer, date, *_, alarm in found if alarm]
    assert alarms and all(payer == 1 and date >= days_before(69) for payer, date in alarms)
