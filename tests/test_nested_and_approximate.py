"""Jobs without reference SQL, checked against brute-force or component results."""

from __future__ import annotations

import math

import pytest
from helpers import data_dir

from claimflow.operators import kpis, payers, queue, recovery
from claimflow.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def w(spark):
    return Warehouse.from_folder(spark, data_dir("sf0.01"))


def test_approximate_lag_quantiles_are_within_one_percent_of_rank(w):
    approx = {r["payer_id"]: r for r in payers.approx_payment_lag_quantiles(w).collect()}
    lags = {}
    for r in w.payment_facts.select("payer_id", "days_to_payment").collect():
        lags.setdefault(r["payer_id"], []).append(r["days_to_payment"])
    assert set(approx) == set(lags)
    for payer, values in lags.items():
        values.sort()
        n = len(values)
        assert approx[payer]["payment_count"] == n
        for p, col in ((0.5, "approx_median_days"), (0.9, "approx_p90_days")):
            exact_rank = math.ceil(p * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == approx[payer][col]]
            assert any(abs(r - exact_rank) <= tol for r in ranks), (payer, p)


def test_kpi_snapshot_agrees_with_its_parts(w):
    snap = kpis.kpi_snapshot(w).first()
    summary = kpis.executive_summary(w).first()
    for col in ("total_claims", "total_billed", "total_paid", "outstanding_ar", "denial_rate_pct"):
        assert snap[col] == summary[col]
    trend = kpis.monthly_denial_trend(w).orderBy("year", "month").collect()
    assert [(m["year"], m["month"], m["denied_claims"]) for m in snap["monthly_denials"]] == [
        (t["year"], t["month"], t["denied_claims"]) for t in trend
    ]
    money = kpis.monthly_billed_paid(w).orderBy("year", "month").collect()
    assert [m["billed"] for m in snap["monthly_billed_paid"]] == [m["billed"] for m in money]


def test_scorecards_agree_with_payer_reports(w):
    cards = {r["payer_id"]: r for r in payers.payer_scorecards(w).collect()}
    volume = {r["payer_id"]: r for r in payers.payer_volume(w).collect()}
    top = payers.payer_top_denial_reasons(w).collect()
    ranking = {r["payer_id"]: r for r in payers.payer_risk_ranking(w).collect()}
    assert set(cards) == set(volume)
    for pid, card in cards.items():
        assert card["total_billed"] == volume[pid]["total_billed"]
        assert card["risk_score"] == ranking[pid]["risk_score"]
        expected = [(t["denial_category"], t["denial_count"]) for t in sorted(
            (t for t in top if t["payer_id"] == pid), key=lambda t: t["reason_rank"])]
        assert [(t["denial_category"], t["denial_count"]) for t in card["top_reasons"]] == expected
    ranks = sorted(card["risk_rank"] for card in cards.values())
    assert ranks[0] == 1
    one = payers.payer_scorecards(w, payer_id=next(iter(cards))).collect()
    assert len(one) == 1 and one[0]["risk_rank"] == cards[one[0]["payer_id"]]["risk_rank"]


def test_priority_insights_agree_with_breakdowns(w):
    row = recovery.priority_insights(w).first()
    tiers = recovery.tier_breakdown(w).collect()
    assert [(t["priority_tier"], t["claim_count"]) for t in row["tiers"]] == [
        (t["priority_tier"], t["claim_count"]) for t in tiers
    ]
    assert row["open_claims"] == sum(t["claim_count"] for t in tiers)
    drivers = recovery.driver_breakdown(w).collect()
    assert [d["category"] for d in row["drivers"]] == [d["category"] for d in drivers]


def test_claim_details_carry_every_child_row(w):
    ids = [r["claim_id"] for r in w.payments.select("claim_id").distinct().limit(20).collect()]
    details = {r["claim_id"]: r for r in queue.claim_details(w, claim_ids=ids).collect()}
    pays = {}
    for r in w.payments.where(w.payments.claim_id.isin(ids)).collect():
        pays.setdefault(r["claim_id"], []).append(r["payment_id"])
    for cid in details:
        assert sorted(p["payment_id"] for p in details[cid]["payments"]) == sorted(pays.get(cid, []))
        dates = [p["payment_date"] for p in details[cid]["payments"]]
        assert dates == sorted(dates)


def test_timelines_are_ordered_and_complete(w):
    ids = [r["claim_id"] for r in w.denial_facts.select("claim_id").limit(10).collect()]
    events = queue.claim_timelines(w, claim_ids=ids).collect()
    by_claim = {}
    for e in events:
        by_claim.setdefault(e["claim_id"], []).append(e)
    for cid, rows in by_claim.items():
        rows.sort(key=lambda e: e["seq"])
        assert [e["seq"] for e in rows] == list(range(1, len(rows) + 1))
        assert [e["event_date"] for e in rows] == sorted(e["event_date"] for e in rows)
        assert any(e["kind"] == "denial" and e["title"].startswith("Denied — ") for e in rows)
