"""The work queue, its counts and the detail records, on a few claims made up for these tests."""

from __future__ import annotations

from decimal import Decimal

import pytest
from builders import by_key, claim, days_before, notice, remit, task, warehouse

from claimflow.operators import measures, queue, recovery, scoring
from claimflow.operators.queue import QueueFilters
from claimflow.plans import refresh
from claimflow.session import work_dir

CLAIMS = [
    claim("CLM-A", payer_id=1, age=100, billed=6000, status="Denied", denied=True),
    claim("CLM-B", payer_id=2, age=100, billed=2000),
    claim("CLM-C", payer_id=2, age=20, billed=9000),
    claim("CLM-D", payer_id=3, age=40, billed=50, paid=50, status="Paid"),
    claim("CLM_E", payer_id=1, age=95, billed=50, facility_id=2),
    # No such provider, so the queue leaves it out; it still counts in portfolio reports.
    claim("CLM-X", payer_id=1, age=10, billed=700, provider_id=99),
]
NOTICES = [notice("N1", "CLM-A", reason_id=6, denial_age=50, appeal_age=44, outcome="Upheld")]
REMITS = [remit("R2", "CLM-D", 20, age=1), remit("R1", "CLM-D", 30, age=9, method=None)]
TASKS = [
    task("T2", "CLM-B", priority="Medium", created_age=9),
    task("T1", "CLM-B", priority="Urgent", created_age=3, due_age=-2),
    task("T3", "CLM-C", status="Completed", closed_age=1),
]


@pytest.fixture(scope="module")
def fresh(spark):
    return warehouse(spark, CLAIMS, NOTICES, REMITS, TASKS)


@pytest.fixture(scope="module")
def stored(spark, fresh):
    """The same warehouse after a refresh has stored the scored claims."""
    root = work_dir(spark, "scored")
    refresh.store_scored_claims(spark, fresh, root)
    return refresh.with_stored_scores(spark, fresh, root)


def page(w, **options):
    filters = QueueFilters(**options.pop("filters", {}))
    return [r["claim_id"] for r in queue.claims_queue(w, filters, **options).collect()]


def test_sorts_end_with_the_claim_id(stored):
    assert page(stored, sort="amount") == ["CLM-C", "CLM-B", "CLM_E", "CLM-A", "CLM-D"]
    assert page(stored, sort="age") == ["CLM-A", "CLM-B", "CLM_E", "CLM-D", "CLM-C"]
    scores = {r["claim_id"]: r["priority_score"] for r in scoring.priority_scores(stored).collect()}
    ranked = page(stored)
    assert [scores[x] for x in ranked] == sorted((scores[x] for x in ranked), reverse=True)


def test_pages_follow_each_other_and_count_all_matches(stored):
    whole = page(stored, sort="age")
    assert page(stored, sort="age", limit=2) + page(stored, sort="age", limit=9, offset=2) == whole
    rows = queue.claims_queue(stored, QueueFilters(payer_name="Payer 2"), limit=1).collect()
    assert [r["total_matching"] for r in rows] == [2]
    assert page(stored, offset=50) == []


@pytest.mark.parametrize(
    "filters,expected",
    [
        ({"payer_name": "Payer 2"}, {"CLM-B", "CLM-C"}),
        ({"payer_name": ""}, {"CLM-A", "CLM-B", "CLM-C", "CLM-D", "CLM_E"}),
        ({"claim_status": "Paid"}, {"CLM-D"}),
        ({"aging_bucket": "90+"}, {"CLM-A", "CLM-B", "CLM_E"}),
        ({"aging_bucket": "90+", "open_only": True}, {"CLM-B", "CLM_E"}),
        ({"denial_category": "Timely filing"}, {"CLM-A"}),
        ({"task_priority": "Urgent"}, {"CLM-B"}),
        ({"task_priority": "High"}, set()),
        ({"facility_name": "Facility Two"}, {"CLM_E"}),
        ({"search": "m_"}, {"CLM_E"}),
        ({"search": "clm-", "payer_name": "Payer 1"}, {"CLM-A"}),
    ],
)
def test_filters_combine(stored, filters, expected):
    assert set(page(stored, filters=filters)) == expected


def test_counts_replace_only_their_own_filter(stored):
    got = queue.queue_counts(stored, QueueFilters(aging_bucket="0-30", payer_name="Payer 2")).first()
    assert (got["in_view"], got["denied"], got["open_90_plus"]) == (1, 0, 1)
    tiers = {r["claim_id"]: r["priority_tier"] for r in scoring.priority_scores(stored).collect()}
    urgent = sum(tiers[x] in ("Critical", "High") for x in page(stored))
    assert queue.queue_counts(stored, QueueFilters(priority_tier="Monitor")).first()["critical_high"] == urgent


def test_a_page_of_stored_claims_joins_nothing(stored):
    rows = queue.claims_queue(stored)
    assert "Join" not in rows._jdf.queryExecution().executedPlan().toString()
    assert all("/scored_claims/" in path for path in rows.inputFiles())


def test_reports_of_stored_claims_equal_those_of_the_feeds(fresh, stored):
    for report in (
        scoring.priority_scores,
        scoring.priority_drivers,
        scoring.priority_summaries,
        scoring.next_best_action,
        scoring.claims_view,
        recovery.tier_breakdown,
        recovery.recovery_preview,
        recovery.recovery_workload,
        measures.priority_measures,
        measures.recoverable_revenue_measure,
        queue.queue_facets,
    ):
        assert sorted(map(repr, report(stored).collect())) == sorted(map(repr, report(fresh).collect())), report


def test_preview_names_only_claims_of_the_queue(stored):
    names = {r["claim_id"]: r["payer_name"] for r in recovery.recovery_preview(stored).collect()}
    assert names == {"CLM-B": "Payer 2", "CLM-C": "Payer 2", "CLM_E": "Payer 1", "CLM-X": None}


def test_priority_measures_take_slices_and_filters(stored):
    rows = measures.priority_measures(stored, by=["facility_name"], where="payer_type = 'Commercial'").collect()
    assert {r["facility_name"] for r in rows} == {"Facility One", "Facility Two"}
    assert measures.priority_measures(stored, by=[], where="payer_id = 77").first()["critical_claims"] == 0


def test_details_hold_the_whole_claim(stored):
    rows = by_key(queue.claim_details(stored))
    assert set(rows) == {"CLM-A", "CLM-B", "CLM-C", "CLM-D", "CLM_E"}
    denial = rows["CLM-A"]["denial"].asDict()
    assert denial == {
        "denial_id": "DEN-000001",
        "denial_date": days_before(50),
        "denial_code": "D-29",
        "denial_category": "Timely filing",
        "denial_description": "Timely filing",
        "preventable": True,
        "denied_amount": Decimal("6000.00"),
        "appeal_status": "Appeal Resolved",
        "appeal_submitted_date": days_before(44),
        "appeal_outcome": "Upheld",
        "recovered_amount": Decimal("0.00"),
        "days_to_appeal": 6,
    }
    assert [(p["payment_date"], p["days_to_payment"], p["payment_method"]) for p in rows["CLM-D"]["payments"]] == [
        (days_before(9), 31, None),
        (days_before(1), 39, "EFT"),
    ]
    assert [(t["task_id"], t["reason"], t["is_overdue"]) for t in rows["CLM-B"]["tasks"]] == [
        ("T2", "made up", True),
        ("T1", "made up", False),
    ]
    assert rows["CLM-B"]["summary"]["task_priority"] == "Urgent"
    assert rows["CLM-B"]["priority"]["reason"].startswith("This claim is ")
    patient = rows["CLM-C"]["patient"]
    assert (patient["synthetic_patient_key"], patient["state"]) == ("PAT-000001", "NY")
    assert rows["CLM-C"]["denial"] is None and rows["CLM-C"]["payments"] == []


def test_details_of_chosen_claims(stored):
    assert set(by_key(queue.claim_details(stored, ["CLM-B", "none"]))) == {"CLM-B"}


def test_details_carry_no_long_texts_through_their_joins(stored):
    """Drivers and their sentence come from the points, so stored rows without them give the same details."""
    short = stored.with_derived(scored_view=scoring.scored_view(stored).drop("_drivers", "summary"))
    assert by_key(queue.claim_details(short)) == by_key(queue.claim_details(stored))
