"""Small hand-built warehouses for boundary tests.

All rows here are made up for the tests: a handful of payers, claims, notices,
remittances and tasks whose values sit exactly on the thresholds under test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from claimflow.plans.warehouse import Warehouse
from claimflow.sources.schemas import RAW_SCHEMAS

AS_OF = dt.date(2026, 6, 30)
RECEIVED = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def days_before(n: int) -> dt.date:
    return AS_OF - dt.timedelta(days=n)


def claim(claim_id, payer_id=1, age=10, status="Submitted", billed=100, paid=0, resp=None, denied=False,
          provider_id=1, facility_id=1, received=RECEIVED, service_age=None):
    submitted = days_before(age)
    service = submitted - dt.timedelta(days=1) if service_age is None else days_before(service_age)
    return (claim_id, 1, provider_id, facility_id, payer_id, 1, service, submitted, status, money(billed),
            None if resp is None else money(resp), money(paid), denied, received)


def notice(notice_id, claim_id, reason_id=1, denial_age=5, appeal_age=None, outcome=None, partial=None,
           written_off=False, received=RECEIVED):
    appeal = None if appeal_age is None else days_before(appeal_age)
    return (notice_id, claim_id, reason_id, days_before(denial_age), appeal, outcome,
            None if partial is None else money(partial), written_off, received)


def remit(remit_id, claim_id, amount, age=1, method="EFT"):
    return (remit_id, claim_id, days_before(age), money(amount), method, RECEIVED)


def task(task_id, claim_id, task_type="Follow up on aging A/R claim", priority="High", status="Open",
         created_age=5, due_age=1, closed_age=None):
    return (task_id, claim_id, task_type, priority, "AR Follow-up Team", days_before(created_age),
            days_before(due_age), status, None if closed_age is None else days_before(closed_age), "made up")


PAYERS = [(i, f"Payer {i}", "Commercial", "In-Network", "NY", "Low") for i in range(1, 6)]
TERMS = [(i, Decimal("1.0000")) for i in range(1, 6)]
FACILITIES = [(1, "Facility One", "Hospital", "North", "NY"), (2, "Facility Two", "Clinic", "South", "TX")]
REASONS = [
    (1, "D-16", "Missing documentation", "Missing documentation", True),
    (2, "D-27", "Eligibility issue", "Eligibility issue", True),
    (3, "D-197", "Prior authorization required", "Prior authorization required", True),
    (4, "D-11", "Coding issue", "Coding issue", True),
    (5, "D-18", "Duplicate claim", "Duplicate claim", True),
    (6, "D-29", "Timely filing", "Timely filing", True),
    (7, "D-50", "Medical necessity", "Medical necessity", False),
    (8, "D-26", "Coverage terminated", "Coverage terminated", False),
]
SERVICE_LINES = [(1, "Primary Care")]
PROVIDERS = [(1, "Dr. Test", "Internal Medicine", 1, "Albany", "NY", "FAKE0001")]
PATIENTS = [(1, "PAT-000001", "Female", 1980, "Albany", "NY", "Commercial", "Low")]


def warehouse(spark, claims, notices=(), remittances=(), tasks=None, payers=None, terms=None, updates=()):
    tables = {
        "payers": spark.createDataFrame(payers or PAYERS, RAW_SCHEMAS["payers"]),
        "payer_terms": spark.createDataFrame(terms or TERMS, RAW_SCHEMAS["payer_terms"]),
        "facilities": spark.createDataFrame(FACILITIES, RAW_SCHEMAS["facilities"]),
        "denial_reasons": spark.createDataFrame(REASONS, RAW_SCHEMAS["denial_reasons"]),
        "service_lines": spark.createDataFrame(SERVICE_LINES, RAW_SCHEMAS["service_lines"]),
        "providers": spark.createDataFrame(PROVIDERS, RAW_SCHEMAS["providers"]),
        "provider_updates": spark.createDataFrame(list(updates), RAW_SCHEMAS["provider_updates"]),
        "patients": spark.createDataFrame(PATIENTS, RAW_SCHEMAS["patients"]),
        "claims": spark.createDataFrame(list(claims), RAW_SCHEMAS["claims"]),
        "denial_notices": spark.createDataFrame(list(notices), RAW_SCHEMAS["denial_notices"]),
        "remittances": spark.createDataFrame(list(remittances), RAW_SCHEMAS["remittances"]),
    }
    if tasks is not None:
        tables["followup_tasks"] = spark.createDataFrame(list(tasks), RAW_SCHEMAS["followup_tasks"])
    return Warehouse(spark, tables, as_of=AS_OF)


def by_key(df, key="claim_id"):
    return {r[key]: r for r in df.collect()}
