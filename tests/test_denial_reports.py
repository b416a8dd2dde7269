"""Denial reports that also show the claim, on a few claims made up for these tests."""

from __future__ import annotations

from decimal import Decimal

import pytest
from builders import claim, notice, warehouse

from claimflow.operators import denials, measures, payers, quality, rules

CLAIMS = [
    claim("A", payer_id=1, billed=900, status="Denied", denied=True),
    claim("B", payer_id=1, billed=700, status="Denied", denied=True, facility_id=2),
    claim("C", payer_id=2, billed=500, status="Denied", denied=True),
    claim("D", payer_id=2, billed=300),
    claim("E", payer_id=3, billed=100, status="Denied", denied=True),
]
NOTICES = [
    notice("1", "A", reason_id=1, denial_age=30),
    notice("2", "B", reason_id=7, denial_age=40, appeal_age=20, outcome="Partially Overturned", partial=200),
    notice("3", "C", reason_id=1, denial_age=9, appeal_age=3),
    # Not a denied claim, so it makes no record.
    notice("4", "D", reason_id=1),
]


@pytest.fixture(scope="module")
def w(spark):
    return warehouse(spark, CLAIMS, NOTICES)


def ids(df):
    return [r["claim_id"] for r in df.collect()]


def test_worklist_filters_pages_and_keeps_ids(w):
    everything = denials.denial_worklist(w).collect()
    assert [(r["claim_id"], r["denial_id"], r["total_matching"]) for r in everything] == [
        ("A", "DEN-000002", 3),
        ("B", "DEN-000001", 3),
        ("C", "DEN-000003", 3),
    ]
    chosen = denials.denial_worklist(w, category="Missing documentation", limit=1, offset=1).collect()
    assert [(r["claim_id"], r["denial_id"], r["total_matching"]) for r in chosen] == [("C", "DEN-000003", 2)]
    assert ids(denials.denial_worklist(w, appeal_status="Appeal Resolved")) == ["B"]
    assert ids(denials.denial_worklist(w, category="Coding issue")) == []


def test_payers_without_records_have_no_denied_amount(w):
    rows = {r["payer_id"]: (r["denied_claims"], r["denied_amount"]) for r in payers.payer_denial_behavior(w).collect()}
    assert rows == {1: (2, Decimal("1600.00")), 2: (1, Decimal("500.00")), 3: (1, None)}


def test_denial_measures_take_slices_and_filters(w):
    rows = measures.denial_measures(w, by=["facility_name"], where="payer_id = 1").collect()
    assert {r["facility_name"]: (r["total_denied"], r["recovered"]) for r in rows} == {
        "Facility One": (Decimal("900.00"), Decimal("0.00")),
        "Facility Two": (Decimal("700.00"), Decimal("200.00")),
    }
    assert measures.denial_measures(w, by=[], where="payer_id = 3").collect() == []


def test_only_the_leading_categories_have_a_trend(w):
    assert {r["denial_category"] for r in measures.top_category_trend(w, k=1).collect()} == {"Missing documentation"}


def test_consistency_check_counts_each_fault(w):
    def found(of):
        return {r["check_name"]: r["observed"] for r in quality.check_denial_consistency(of).collect()}

    assert found(w) == {"denial_on_non_denied": 0, "denied_without_denial": 1, "appealed_without_denial": 0}
    stray = w.denial_facts.where("claim_id = 'A'").selectExpr("'D' as claim_id", "* except (claim_id)")
    broken = w.with_derived(denial_facts=w.denial_facts.where("claim_id != 'C'").union(stray).union(stray))
    assert found(broken) == {"denial_on_non_denied": 2, "denied_without_denial": 2, "appealed_without_denial": 1}


@pytest.mark.parametrize(
    "report",
    [
        denials.recovery_by_payer,
        payers.payer_denial_behavior,
        payers.payer_top_denial_reasons,
        measures.top_payers_by_denied,
        measures.preventable_mix_by_month,
        measures.top_category_trend,
        measures.unappealed_by_payer,
        rules.rule_high_value_denial,
        rules.rule_appeal_deadline,
    ],
)
def test_reports_read_the_claim_feed_once(w, report):
    plan = report(w)._jdf.queryExecution().optimizedPlan().toString()
    # One aggregate finds the current version of each claim, the other its latest notice.
    assert plan.count("Aggregate [claim_id") == 2, plan
