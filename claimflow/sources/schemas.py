"""Declared schemas of the twelve raw feeds; nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "payers": _schema(
        ("payer_id", T.IntegerType()),
        ("payer_name", T.StringType()),
        ("payer_type", T.StringType()),
        ("contract_type", T.StringType()),
        ("state", T.StringType()),
        ("risk_category", T.StringType()),
    ),
    "payer_terms": _schema(
        ("payer_id", T.IntegerType()),
        ("allowed_ratio", T.DecimalType(5, 4)),
    ),
    "facilities": _schema(
        ("facility_id", T.IntegerType()),
        ("facility_name", T.StringType()),
        ("facility_type", T.StringType()),
        ("region", T.StringType()),
        ("state", T.StringType()),
    ),
    "denial_reasons": _schema(
        ("denial_reason_id", T.IntegerType()),
        ("denial_code", T.StringType()),
        ("denial_category", T.StringType()),
        ("denial_description", T.StringType()),
        ("preventable_flag", T.BooleanType()),
    ),
    "service_lines": _schema(
        ("service_line_id", T.IntegerType()),
        ("service_line_name", T.StringType()),
    ),
    "providers": _schema(
        ("provider_id", T.LongType()),
        ("provider_name", T.StringType()),
        ("specialty", T.StringType()),
        ("facility_id", T.IntegerType()),
        ("city", T.StringType()),
        ("state", T.StringType()),
        ("npi_fake", T.StringType()),
    ),
    "provider_updates": _schema(
        ("provider_id", T.LongType()),
        ("provider_name", T.StringType()),
        ("specialty", T.StringType()),
        ("facility_id", T.IntegerType()),
        ("city", T.StringType()),
        ("state", T.StringType()),
        ("npi_fake", T.StringType()),
        ("updated_at", T.TimestampType()),
    ),
    "patients": _schema(
        ("patient_id", T.LongType()),
        ("synthetic_patient_key", T.StringType()),
        ("gender", T.StringType()),
        ("birth_year", T.IntegerType()),
        ("city", T.StringType()),
        ("state", T.StringType()),
        ("insurance_type", T.StringType()),
        ("risk_segment", T.StringType()),
    ),
    "claims": _schema(
        ("claim_id", T.StringType()),
        ("patient_id", T.LongType()),
        ("provider_id", T.LongType()),
        ("facility_id", T.IntegerType()),
        ("payer_id", T.IntegerType()),
        ("service_line_id", T.IntegerType()),
        ("date_of_service", T.DateType()),
        ("claim_submission_date", T.DateType()),
        ("claim_status", T.StringType()),
        ("billed_amount", MONEY),
        ("patient_responsibility", MONEY),
        ("paid_amount", MONEY),
        ("is_denied", T.BooleanType()),
        ("received_at", T.TimestampType()),
    ),
    "denial_notices": _schema(
        ("notice_id", T.StringType()),
        ("claim_id", T.StringType()),
        ("denial_reason_id", T.IntegerType()),
        ("denial_date", T.DateType()),
        ("appeal_submitted_date", T.DateType()),
        ("appeal_outcome", T.StringType()),
        ("partial_recovery", MONEY),
        ("written_off", T.BooleanType()),
        ("received_at", T.TimestampType()),
    ),
    "remittances": _schema(
        ("remit_id", T.StringType()),
        ("claim_id", T.StringType()),
        ("payment_date", T.DateType()),
        ("paid_amount", MONEY),
        ("payment_method", T.StringType()),
        ("received_at", T.TimestampType()),
    ),
    "followup_tasks": _schema(
        ("task_id", T.StringType()),
        ("claim_id", T.StringType()),
        ("task_type", T.StringType()),
        ("priority", T.StringType()),
        ("assigned_team", T.StringType()),
        ("created_date", T.DateType()),
        ("due_date", T.DateType()),
        ("status", T.StringType()),
        ("closed_date", T.DateType()),
        ("reason", T.StringType()),
    ),
}

# Columns that must be filled in every accepted row of each feed.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "payers": ("payer_id", "payer_name", "payer_type", "contract_type", "state", "risk_category"),
    "payer_terms": ("payer_id", "allowed_ratio"),
    "facilities": ("facility_id", "facility_name", "facility_type", "region", "state"),
    "denial_reasons": (
        "denial_reason_id",
        "denial_code",
        "denial_category",
        "denial_description",
        "preventable_flag",
    ),
    "service_lines": ("service_line_id", "service_line_name"),
    "providers": ("provider_id", "provider_name", "specialty", "city", "state", "npi_fake"),
    "provider_updates": (
        "provider_id",
        "provider_name",
        "specialty",
        "city",
        "state",
        "npi_fake",
        "updated_at",
    ),
    "patients": ("patient_id", "synthetic_patient_key", "state", "insurance_type", "risk_segment"),
    "claims": (
        "claim_id",
        "patient_id",
        "provider_id",
        "facility_id",
        "payer_id",
        "service_line_id",
        "claim_submission_date",
        "claim_status",
        "billed_amount",
        "paid_amount",
        "is_denied",
        "received_at",
    ),
    "denial_notices": ("notice_id", "claim_id", "denial_date", "written_off", "received_at"),
    "remittances": ("remit_id", "claim_id", "payment_date", "paid_amount", "received_at"),
    "followup_tasks": (
        "task_id",
        "claim_id",
        "task_type",
        "priority",
        "assigned_team",
        "created_date",
        "due_date",
        "status",
        "reason",
    ),
}

RAW_TABLES = tuple(RAW_SCHEMAS)
OPTIONAL_TABLES = ("followup_tasks",)
# Small reference tables that keep their size as the facts grow.
FIXED_TABLES = ("payers", "payer_terms", "facilities", "denial_reasons", "service_lines")

CLAIM_COLUMNS = tuple(f.name for f in RAW_SCHEMAS["claims"].fields)
PROVIDER_COLUMNS = tuple(f.name for f in RAW_SCHEMAS["providers"].fields)
