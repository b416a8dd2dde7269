"""Data-quality checks over the warehouse, and the gating validation report.

Every check returns rows of (check_name, table_name, observed, passed), some
with extra detail columns. Counts are conditional aggregates or anti joins on
the table keys, so each check is one scan (or one co-partitioned join) per
table and never collects rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow import policy
from claimflow.functions import columns as C
from claimflow.plans.warehouse import Warehouse

CHECK_COLUMNS = ("check_name", "table_name", "observed", "passed")


def _row(df_agg: DataFrame, check: str, table: str, observed: str = "observed") -> DataFrame:
    return df_agg.select(
        F.lit(check).alias("check_name"),
        F.lit(table).alias("table_name"),
        F.coalesce(F.col(observed), F.lit(0)).cast("long").alias("observed"),
    ).withColumn("passed", F.col("observed") == 0)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def warehouse_tables(w: Warehouse) -> dict[str, DataFrame]:
    """The published warehouse tables by their report names."""
    return {
        "payers": w.payers,
        "facilities": w.facilities,
        "denial_reasons": w.denial_reasons,
        "service_lines": w.service_lines,
        "providers": w.providers,
        "patients": w.patients,
        "calendar": w.calendar,
        "claims": w.claims,
        "denials": w.denials,
        "payments": w.payments,
        "snapshots": w.snapshots,
    }


def _countable_tables(w: Warehouse) -> dict[str, DataFrame]:
    """The warehouse tables for counting: keyed facts are counted before numbering,
    which has the same rows and skips the ranking pass."""
    tables = warehouse_tables(w)
    tables.update({"denials": w.denial_facts, "payments": w.payment_facts, "snapshots": w.snapshot_facts})
    return tables


def check_row_counts(w: Warehouse, minimums: dict[str, int] | None = None) -> DataFrame:
    minimums = minimums or {}
    rows = []
    for name, df in _countable_tables(w).items():
        minimum = int(minimums.get(name, 1))
        rows.append(
            df.agg(F.count(F.lit(1)).alias("observed")).select(
                F.lit("row_count").alias("check_name"),
                F.lit(name).alias("table_name"),
                F.col("observed").cast("long").alias("observed"),
                (F.col("observed") >= minimum).alias("passed"),
            )
        )
    return _union(rows)


def _null_id_count(df: DataFrame) -> F.Column:
    ids = [c for c in df.columns if c.endswith("_id")]
    if not ids:
        return F.lit(0).cast("long")
    return sum((F.count_if(F.col(c).isNull()) for c in ids), F.lit(0))


def check_null_keys(w: Warehouse) -> DataFrame:
    # The generated keys (denial_id, payment_id, snapshot_id) are formatted from a
    # row rank and cannot be NULL, so their facts are checked before numbering.
    tables = {
        "claims": w.claims,
        "denials": w.denial_facts,
        "payments": w.payment_facts,
        "snapshots": w.snapshot_facts,
    }
    if w.tasks is not None:
        tables["followup_tasks"] = w.tasks
    tables["patients"] = w.patients
    tables["providers"] = w.providers
    return _union(
        [_row(df.agg(_null_id_count(df).alias("observed")), "null_keys", name) for name, df in tables.items()]
    )


MONEY_COLUMNS = {
    "claims": ("billed_amount", "allowed_amount", "paid_amount", "patient_responsibility", "outstanding_amount"),
    "denials": ("denied_amount", "recovered_amount"),
    "payments": ("paid_amount",),
    "snapshots": ("outstanding_amount",),
}


def check_negative_amounts(w: Warehouse) -> DataFrame:
    tables = {"claims": w.claims, "denials": w.denial_facts, "payments": w.payment_facts, "snapshots": w.snapshot_facts}
    rows = []
    for name, cols in MONEY_COLUMNS.items():
        df = tables[name]
        observed = sum((F.count_if(F.col(c) < 0) for c in cols), F.lit(0))
        rows.append(_row(df.agg(observed.alias("observed")), "negative_amounts", name))
    return _union(rows)


def _orphan_count(child: DataFrame, key: str, parent: DataFrame) -> DataFrame:
    """Number of child rows whose non-NULL key has no parent row.

    Child keys are counted first (partial aggregation on the map side), so the
    anti join sees one row per distinct key: a hot key such as a large provider
    group never lands in one join task.
    """
    keys = child.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    parents = parent.select(key).where(F.col(key).isNotNull())
    return keys.join(parents, key, "left_anti").agg(F.sum("_rows").alias("observed"))


def check_foreign_keys(w: Warehouse) -> DataFrame:
    claims = w.claims
    paths = [
        ("patient_id", "claims", claims, w.patients),
        ("provider_id", "claims", claims, w.providers),
        ("facility_id", "claims", claims, w.facilities),
        ("payer_id", "claims", claims, w.payers),
        ("service_line_id", "claims", claims, w.service_lines),
        ("facility_id", "providers", w.providers, w.facilities),
        ("claim_id", "denials", w.denial_facts, claims),
        ("denial_reason_id", "denials", w.denial_facts, w.denial_reasons),
        ("claim_id", "payments", w.payment_facts, claims),
        ("payer_id", "payments", w.payment_facts, w.payers),
        ("claim_id", "snapshots", w.snapshot_facts, claims),
    ]
    if w.tasks is not None:
        paths.append(("claim_id", "followup_tasks", w.tasks, claims))
    return _union(
        [_row(_orphan_count(child, key, parent), f"fk_{key}", table) for key, table, child, parent in paths]
    )


def check_status_vocabulary(w: Warehouse) -> DataFrame:
    # Distinct statuses are few, so the sorted list is a small array.
    others = (
        w.claims.select("claim_status")
        .where(F.col("claim_status").isNotNull() & ~F.col("claim_status").isin(*policy.CLAIM_STATUSES))
        .distinct()
    )
    agg = others.agg(F.sort_array(F.collect_list(F.col("claim_status").cast("binary"))).alias("_v"))
    return agg.select(
        F.lit("status_vocabulary").alias("check_name"),
        F.lit("claims").alias("table_name"),
        F.size("_v").cast("long").alias("observed"),
        (F.size("_v") == 0).alias("passed"),
        F.transform("_v", lambda b: b.cast("string")).alias("invalid_values"),
    )


def check_denial_consistency(w: Warehouse) -> DataFrame:
    claims = w.claims.select("claim_id", "is_denied", "claim_status")
    records = w.denial_facts.groupBy("claim_id").agg(F.count(F.lit(1)).alias("_records"))
    without = F.col("_records").isNull()
    counts = {
        "denial_on_non_denied": F.coalesce(F.sum(F.when(~F.col("is_denied"), F.col("_records"))), F.lit(0)),
        "denied_without_denial": F.count_if(F.col("is_denied") & without),
        "appealed_without_denial": F.count_if((F.col("claim_status") == "Appealed") & without),
    }
    found = claims.join(records, "claim_id", "left").agg(*[n.cast("long").alias(name) for name, n in counts.items()])
    return found.unpivot([], list(counts), "check_name", "observed").select(
        "check_name", F.lit("denials").alias("table_name"), "observed", (F.col("observed") == 0).alias("passed")
    )


def check_positive_payments(w: Warehouse) -> DataFrame:
    bad = F.count_if(F.col("paid_amount").isNull() | (F.col("paid_amount") <= 0))
    return _row(w.payment_facts.agg(bad.alias("observed")), "positive_payments", "payments")


def check_payment_reconciliation(w: Warehouse, tolerance: float = 0.02) -> DataFrame:
    paid = w.payment_facts.groupBy("claim_id").agg(F.sum("paid_amount").alias("_ledger"))
    diffs = w.claims.select("claim_id", "paid_amount").join(paid, "claim_id", "left").select(
        F.abs(F.col("paid_amount") - F.coalesce(F.col("_ledger"), F.lit(0))).alias("_diff")
    )
    agg = diffs.agg(
        F.count_if(F.col("_diff") >= C.dec_lit(tolerance)).alias("observed"),
        F.coalesce(F.max("_diff"), F.lit(0)).cast("decimal(22,2)").alias("max_abs_diff"),
    )
    return agg.select(
        F.lit("payment_reconciliation").alias("check_name"),
        F.lit("payments").alias("table_name"),
        F.col("observed").cast("long").alias("observed"),
        (F.col("observed") == 0).alias("passed"),
        "max_abs_diff",
    )


def check_unpaid_with_payments(w: Warehouse) -> DataFrame:
    unpaid = w.claims.where(F.col("paid_amount") <= 0).select("claim_id")
    hit = unpaid.join(w.payment_facts.select("claim_id"), "claim_id", "left_semi")
    return _row(hit.agg(F.count(F.lit(1)).alias("observed")), "unpaid_with_payments", "claims")


def check_aging_math(w: Warehouse) -> DataFrame:
    snaps = w.snapshot_facts.select("claim_id", "snapshot_date", "aging_bucket")
    joined = snaps.join(w.claims.select("claim_id", "claim_submission_date"), "claim_id", "left")
    expected = C.aging_bucket(C.days_between("snapshot_date", "claim_submission_date"))
    bad = F.count_if(~F.col("aging_bucket").eqNullSafe(expected))
    return _row(joined.agg(bad.alias("observed")), "aging_math", "snapshots")


def check_bucket_vocabulary(w: Warehouse) -> DataFrame:
    values = w.snapshot_facts.select("aging_bucket").distinct()
    agg = values.agg(
        F.count_if(F.col("aging_bucket").isNull() | ~F.col("aging_bucket").isin(*policy.AGING_BUCKETS)).alias("_bad"),
        F.count_if(F.col("aging_bucket").isin(*policy.AGING_BUCKETS)).alias("_seen"),
    )
    return _union(
        [
            _row(agg.select(F.col("_bad").alias("observed")), "bucket_values_valid", "snapshots"),
            _row(
                agg.select((F.lit(len(policy.AGING_BUCKETS)) - F.col("_seen")).alias("observed")),
                "bucket_values_complete",
                "snapshots",
            ),
        ]
    )


def check_date_order(w: Warehouse) -> DataFrame:
    bad = F.count_if(F.col("claim_submission_date") < F.col("date_of_service"))
    return _row(w.claims.agg(bad.alias("observed")), "date_order", "claims")


def check_no_future_activity(w: Warehouse) -> DataFrame:
    as_of = C.date_lit(w.as_of)
    claims = w.current_claims.agg(F.count_if(F.col("claim_submission_date") > as_of).alias("observed"))
    remits = (
        w.table("remittances")
        .where(F.col("payment_date") > as_of)
        .select("remit_id")
        .distinct()
        .agg(F.count(F.lit(1)).alias("observed"))
    )
    return _union(
        [_row(claims, "no_future_activity", "claims"), _row(remits, "no_future_activity", "remittances")]
    )


CHECKS = (
    check_row_counts,
    check_null_keys,
    check_negative_amounts,
    check_foreign_keys,
    check_status_vocabulary,
    check_denial_consistency,
    check_positive_payments,
    check_payment_reconciliation,
    check_unpaid_with_payments,
    check_aging_math,
    check_bucket_vocabulary,
    check_date_order,
    check_no_future_activity,
)


def validation_report(w: Warehouse, minimums: dict[str, int] | None = None, tolerance: float = 0.02) -> DataFrame:
    """The union of all checks; the verdict is PASS when every row passed."""
    parts = []
    for check in CHECKS:
        if check is check_row_counts:
            df = check(w, minimums)
        elif check is check_payment_reconciliation:
            df = check(w, tolerance)
        else:
            df = check(w)
        parts.append(df.select(*CHECK_COLUMNS))
    return _union(parts)


def verdict(report: DataFrame) -> DataFrame:
    return report.agg(
        F.when(F.coalesce(F.bool_and("passed"), F.lit(True)), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("verdict"),
        F.count(F.lit(1)).alias("checks"),
        F.count_if(~F.col("passed")).alias("failed"),
    )


# Schema constraints ---------------------------------------------------------

# Declared rules per warehouse table: primary key, unique keys, not-null
# columns, value ranges (column, minimum, strict), text lengths and allowed values.
CONSTRAINTS = {
    "calendar": {
        "primary_key": ("date_id",),
        "unique": (("date",),),
        "not_null": ("date", "month", "month_name", "quarter", "year", "week_of_year"),
        "ranges": (("month", 1, 12), ("quarter", 1, 4), ("week_of_year", 1, 53)),
        "lengths": (("month_name", 12),),
        "allowed": (),
    },
    "facilities": {
        "primary_key": ("facility_id",),
        "unique": (),
        "not_null": ("facility_name", "facility_type", "region", "state"),
        "ranges": (),
        "lengths": (("facility_name", 100), ("facility_type", 50), ("region", 30), ("state", 2)),
        "allowed": (),
    },
    "patients": {
        "primary_key": ("patient_id",),
        "unique": (("synthetic_patient_key",),),
        "not_null": ("synthetic_patient_key", "gender", "birth_year", "city", "state", "insurance_type", "risk_segment"),
        "ranges": (),
        "lengths": (
            ("synthetic_patient_key", 20),
            ("gender", 10),
            ("city", 60),
            ("state", 2),
            ("insurance_type", 20),
            ("risk_segment", 10),
        ),
        "allowed": (),
    },
    "providers": {
        "primary_key": ("provider_id",),
        "unique": (("npi_fake",),),
        "not_null": ("provider_name", "specialty", "facility_id", "city", "state", "npi_fake"),
        "ranges": (),
        "lengths": (("provider_name", 100), ("specialty", 50), ("city", 60), ("state", 2), ("npi_fake", 12)),
        "allowed": (),
    },
    "payers": {
        "primary_key": ("payer_id",),
        "unique": (),
        "not_null": ("payer_name", "payer_type", "contract_type", "state", "risk_category"),
        "ranges": (),
        "lengths": (
            ("payer_name", 100),
            ("payer_type", 20),
            ("contract_type", 30),
            ("state", 2),
            ("risk_category", 10),
        ),
        "allowed": (),
    },
    "denial_reasons": {
        "primary_key": ("denial_reason_id",),
        "unique": (("denial_code",),),
        "not_null": ("denial_code", "denial_category", "denial_description", "preventable_flag"),
        "ranges": (),
        "lengths": (("denial_code", 10), ("denial_category", 50), ("denial_description", 200)),
        "allowed": (),
    },
    "service_lines": {
        "primary_key": ("service_line_id",),
        "unique": (("service_line_name",),),
        "not_null": ("service_line_name",),
        "ranges": (),
        "lengths": (("service_line_name", 50),),
        "allowed": (),
    },
    "claims": {
        "primary_key": ("claim_id",),
        "unique": (),
        "not_null": (
            "patient_id",
            "provider_id",
            "facility_id",
            "payer_id",
            "service_line_id",
            "date_of_service",
            "claim_submission_date",
            "claim_status",
            "billed_amount",
            "allowed_amount",
            "paid_amount",
            "patient_responsibility",
            "outstanding_amount",
            "claim_age_days",
            "is_denied",
            "is_paid",
            "is_open",
            "is_high_value",
        ),
        "ranges": (
            ("billed_amount", 0, None),
            ("allowed_amount", 0, None),
            ("paid_amount", 0, None),
            ("patient_responsibility", 0, None),
            ("outstanding_amount", 0, None),
            ("claim_age_days", 0, None),
        ),
        "lengths": (("claim_id", 20), ("claim_status", 20)),
        "allowed": (("claim_status", policy.CLAIM_STATUSES),),
    },
    "denials": {
        "primary_key": ("denial_id",),
        "unique": (),
        "not_null": ("claim_id", "denial_reason_id", "denial_date", "denied_amount", "appeal_status", "recovered_amount"),
        "ranges": (("denied_amount", 0, None), ("recovered_amount", 0, None), ("days_to_appeal", 0, None)),
        "lengths": (("denial_id", 20), ("claim_id", 20), ("appeal_status", 20), ("appeal_outcome", 20)),
        "allowed": (
            ("appeal_status", (policy.NOT_APPEALED, policy.APPEAL_SUBMITTED, policy.APPEAL_RESOLVED)),
            ("appeal_outcome", (policy.OVERTURNED, policy.PARTIALLY_OVERTURNED, policy.UPHELD)),
        ),
    },
    "payments": {
        "primary_key": ("payment_id",),
        "unique": (),
        "not_null": ("claim_id", "payment_date", "payer_id", "paid_amount", "payment_method", "days_to_payment"),
        "ranges": (("paid_amount", 0, "strict"), ("days_to_payment", 0, None)),
        "lengths": (("payment_id", 20), ("claim_id", 20), ("payment_method", 20)),
        "allowed": (),
    },
    "snapshots": {
        "primary_key": ("snapshot_id",),
        "unique": (("claim_id", "snapshot_date"),),
        "not_null": ("claim_id", "snapshot_date", "outstanding_amount", "aging_bucket"),
        "ranges": (("outstanding_amount", 0, None),),
        "lengths": (("snapshot_id", 24), ("claim_id", 20), ("aging_bucket", 10)),
        "allowed": (("aging_bucket", policy.AGING_BUCKETS),),
    },
    "followup_tasks": {
        "primary_key": ("task_id",),
        "unique": (("claim_id", "task_type"),),
        "not_null": ("claim_id", "task_type", "priority", "assigned_team", "created_date", "due_date", "status", "reason"),
        "ranges": (),
        "lengths": (
            ("task_id", 20),
            ("claim_id", 20),
            ("task_type", 60),
            ("priority", 10),
            ("assigned_team", 40),
            ("status", 15),
            ("reason", 200),
        ),
        "allowed": (("priority", policy.TASK_PRIORITIES), ("status", policy.TASK_STATUSES)),
    },
}


def _duplicate_keys(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Rows beyond the first of each repeated key (NULL keys excluded)."""
    present = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    return present.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("observed")
    )


def check_constraints(w: Warehouse) -> DataFrame:
    """Violation counts of each declared rule: (table_name, constraint, kind, violations)."""
    tables = warehouse_tables(w)
    if w.tasks is not None:
        tables["followup_tasks"] = w.tasks
    rows = []
    for name, rules in CONSTRAINTS.items():
        if name not in tables:
            continue
        df = tables[name]
        checks = []
        pk = rules["primary_key"]
        checks.append((f"pk_not_null:{','.join(pk)}", "primary_key", F.count_if(reduce(lambda a, b: a | b, [F.col(k).isNull() for k in pk]))))
        for col in rules["not_null"]:
            checks.append((f"not_null:{col}", "not_null", F.count_if(F.col(col).isNull())))
        for col, low, high in rules["ranges"]:
            # "strict" leaves the lower bound itself out; a number is the upper bound.
            cond = F.col(col) <= low if high == "strict" else F.col(col) < low
            if isinstance(high, int):
                cond |= F.col(col) > high
            checks.append((f"range:{col}", "range", F.count_if(cond)))
        for col, length in rules["lengths"]:
            checks.append((f"length:{col}<={length}", "length", F.count_if(F.length(col) > length)))
        for col, values in rules["allowed"]:
            checks.append((f"allowed:{col}", "allowed_value", F.count_if(F.col(col).isNotNull() & ~F.col(col).isin(*values))))
        if name == "claims":
            checks.append(("check:submission_on_or_after_service", "check", F.count_if(F.col("claim_submission_date") < F.col("date_of_service"))))
        agg = df.agg(*[c.alias(f"_c{i}") for i, (_, _, c) in enumerate(checks)])
        rows.append(
            agg.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(
                                F.lit(name).alias("table_name"),
                                F.lit(label).alias("constraint"),
                                F.lit(kind).alias("kind"),
                                F.col(f"_c{i}").cast("long").alias("violations"),
                            )
                            for i, (label, kind, _) in enumerate(checks)
                        ]
                    )
                ).alias("r")
            ).select("r.*")
        )
        for keys, kind in [(pk, "primary_key")] + [(u, "unique") for u in rules["unique"]]:
            rows.append(
                _duplicate_keys(df, keys).select(
                    F.lit(name).alias("table_name"),
                    F.lit(f"{kind}:{','.join(keys)}").alias("constraint"),
                    F.lit(kind).alias("kind"),
                    F.col("observed").cast("long").alias("violations"),
                )
            )
    return _union(rows).withColumn("passed", F.col("violations") == 0)


# Reference SQL (DuckDB), over the warehouse CTEs of claimflow.operators.derive.

_WAREHOUSE_TABLES = (
    ("payers", "payers"),
    ("facilities", "facilities"),
    ("denial_reasons", "denial_reasons"),
    ("service_lines", "service_lines"),
    ("providers", "directory"),
    ("patients", "patients"),
    ("claims", "wc"),
    ("denials", "denial_records"),
    ("payments", "payment_ledger"),
    ("snapshots", "ar_snapshots"),
)

CHECK_ROW_COUNTS_SQL = (
    "WITH cal AS (SELECT count(*) AS n FROM range(\n"
    "    (SELECT least(DATE '{start}', coalesce(min(claim_submission_date), DATE '{start}')) FROM claims),\n"
    "    (SELECT greatest(DATE '{as_of}', coalesce(max(claim_submission_date), DATE '{as_of}')) FROM claims)"
    " + INTERVAL 1 DAY, INTERVAL 1 DAY))\n"
    + "\nUNION ALL\n".join(
        f"SELECT 'row_count' AS check_name, '{name}' AS table_name, count(*) AS observed, count(*) >= 1 AS passed "
        f"FROM {view}"
        for name, view in _WAREHOUSE_TABLES
    )
    + "\nUNION ALL\nSELECT 'row_count', 'calendar', n, n >= 1 FROM cal"
)

CHECK_NULL_KEYS_SQL = """
SELECT 'null_keys' AS check_name, 'claims' AS table_name,
    count(*) FILTER (WHERE claim_id IS NULL) + count(*) FILTER (WHERE patient_id IS NULL)
    + count(*) FILTER (WHERE provider_id IS NULL) + count(*) FILTER (WHERE facility_id IS NULL)
    + count(*) FILTER (WHERE payer_id IS NULL) + count(*) FILTER (WHERE service_line_id IS NULL) AS observed
FROM wc
UNION ALL SELECT 'null_keys', 'denials', count(*) FILTER (WHERE denial_id IS NULL) + count(*) FILTER (WHERE claim_id IS NULL)
    + count(*) FILTER (WHERE notice_id IS NULL) + count(*) FILTER (WHERE denial_reason_id IS NULL) FROM denial_records
UNION ALL SELECT 'null_keys', 'payments', count(*) FILTER (WHERE payment_id IS NULL) + count(*) FILTER (WHERE remit_id IS NULL)
    + count(*) FILTER (WHERE claim_id IS NULL) + count(*) FILTER (WHERE payer_id IS NULL) FROM payment_ledger
UNION ALL SELECT 'null_keys', 'snapshots', count(*) FILTER (WHERE snapshot_id IS NULL) + count(*) FILTER (WHERE claim_id IS NULL)
    FROM ar_snapshots
UNION ALL SELECT 'null_keys', 'followup_tasks', count(*) FILTER (WHERE task_id IS NULL) + count(*) FILTER (WHERE claim_id IS NULL)
    FROM followup_tasks
UNION ALL SELECT 'null_keys', 'patients', count(*) FILTER (WHERE patient_id IS NULL) FROM patients
UNION ALL SELECT 'null_keys', 'providers', count(*) FILTER (WHERE provider_id IS NULL) + count(*) FILTER (WHERE facility_id IS NULL)
    FROM directory
"""
CHECK_NULL_KEYS_SQL = f"SELECT check_name, table_name, observed, observed = 0 AS passed FROM ({CHECK_NULL_KEYS_SQL})"

CHECK_NEGATIVE_AMOUNTS_SQL = """
SELECT check_name, table_name, observed, observed = 0 AS passed FROM (
    SELECT 'negative_amounts' AS check_name, 'claims' AS table_name,
        count(*) FILTER (WHERE billed_amount < 0) + count(*) FILTER (WHERE allowed_amount < 0)
        + count(*) FILTER (WHERE paid_amount < 0) + count(*) FILTER (WHERE patient_responsibility < 0)
        + count(*) FILTER (WHERE outstanding_amount < 0) AS observed FROM wc
    UNION ALL SELECT 'negative_amounts', 'denials',
        count(*) FILTER (WHERE denied_amount < 0) + count(*) FILTER (WHERE recovered_amount < 0) FROM denial_facts
    UNION ALL SELECT 'negative_amounts', 'payments', count(*) FILTER (WHERE paid_amount < 0) FROM pay_facts
    UNION ALL SELECT 'negative_amounts', 'snapshots', count(*) FILTER (WHERE outstanding_amount < 0) FROM snap_facts)
"""

_FK_PATHS = (
    ("fk_patient_id", "claims", "wc", "patient_id", "patients", "patient_id"),
    ("fk_provider_id", "claims", "wc", "provider_id", "directory", "provider_id"),
    ("fk_facility_id", "claims", "wc", "facility_id", "facilities", "facility_id"),
    ("fk_payer_id", "claims", "wc", "payer_id", "payers", "payer_id"),
    ("fk_service_line_id", "claims", "wc", "service_line_id", "service_lines", "service_line_id"),
    ("fk_facility_id", "providers", "directory", "facility_id", "facilities", "facility_id"),
    ("fk_claim_id", "denials", "denial_facts", "claim_id", "wc", "claim_id"),
    ("fk_denial_reason_id", "denials", "denial_facts", "denial_reason_id", "denial_reasons", "denial_reason_id"),
    ("fk_claim_id", "payments", "pay_facts", "claim_id", "wc", "claim_id"),
    ("fk_payer_id", "payments", "pay_facts", "payer_id", "payers", "payer_id"),
    ("fk_claim_id", "snapshots", "snap_facts", "claim_id", "wc", "claim_id"),
    ("fk_claim_id", "followup_tasks", "followup_tasks", "claim_id", "wc", "claim_id"),
)

CHECK_FOREIGN_KEYS_SQL = "SELECT check_name, table_name, observed, observed = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{check}' AS check_name, '{table}' AS table_name, count(*) AS observed FROM {child} c "
    f"WHERE c.{key} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pkey} = c.{key})"
    for check, table, child, key, parent, pkey in _FK_PATHS
) + ")"

CHECK_DENIAL_CONSISTENCY_SQL = """
SELECT check_name, 'denials' AS table_name, observed, observed = 0 AS passed FROM (
    SELECT 'denial_on_non_denied' AS check_name, count(*) AS observed FROM denial_facts d
        WHERE EXISTS (SELECT 1 FROM wc c WHERE c.claim_id = d.claim_id AND NOT c.is_denied)
    UNION ALL SELECT 'denied_without_denial', count(*) FROM wc c
        WHERE c.is_denied AND NOT EXISTS (SELECT 1 FROM denial_facts d WHERE d.claim_id = c.claim_id)
    UNION ALL SELECT 'appealed_without_denial', count(*) FROM wc c
        WHERE c.claim_status = 'Appealed' AND NOT EXISTS (SELECT 1 FROM denial_facts d WHERE d.claim_id = c.claim_id))
"""

CHECK_POSITIVE_PAYMENTS_SQL = """
SELECT 'positive_payments' AS check_name, 'payments' AS table_name,
    count(*) FILTER (WHERE paid_amount IS NULL OR paid_amount <= 0) AS observed,
    count(*) FILTER (WHERE paid_amount IS NULL OR paid_amount <= 0) = 0 AS passed
FROM pay_facts
"""

CHECK_PAYMENT_RECONCILIATION_SQL = """
WITH d AS (
    SELECT abs(c.paid_amount - coalesce(l.s, 0)) AS diff
    FROM wc c LEFT JOIN (SELECT claim_id, sum(paid_amount) AS s FROM pay_facts GROUP BY claim_id) l
        ON c.claim_id = l.claim_id)
SELECT 'payment_reconciliation' AS check_name, 'payments' AS table_name,
    count(*) FILTER (WHERE diff >= 0.02) AS observed, count(*) FILTER (WHERE diff >= 0.02) = 0 AS passed,
    coalesce(max(diff), 0) AS max_abs_diff
FROM d
"""

CHECK_UNPAID_WITH_PAYMENTS_SQL = """
SELECT 'unpaid_with_payments' AS check_name, 'claims' AS table_name, count(*) AS observed, count(*) = 0 AS passed
FROM wc c WHERE c.paid_amount <= 0 AND EXISTS (SELECT 1 FROM pay_facts l WHERE l.claim_id = c.claim_id)
"""

CHECK_AGING_MATH_SQL = """
SELECT 'aging_math' AS check_name, 'snapshots' AS table_name, count(*) AS observed, count(*) = 0 AS passed
FROM snap_facts s LEFT JOIN wc c ON s.claim_id = c.claim_id
WHERE s.aging_bucket IS DISTINCT FROM (
    CASE WHEN date_diff('day', c.claim_submission_date, s.snapshot_date) <= 30 THEN '0-30'
         WHEN date_diff('day', c.claim_submission_date, s.snapshot_date) <= 60 THEN '31-60'
         WHEN date_diff('day', c.claim_submission_date, s.snapshot_date) <= 90 THEN '61-90'
         WHEN date_diff('day', c.claim_submission_date, s.snapshot_date) IS NOT NULL THEN '90+' END)
"""

CHECK_BUCKET_VOCABULARY_SQL = """
WITH v AS (SELECT DISTINCT aging_bucket FROM snap_facts)
SELECT check_name, 'snapshots' AS table_name, observed, observed = 0 AS passed FROM (
    SELECT 'bucket_values_valid' AS check_name,
        (SELECT count(*) FROM v WHERE aging_bucket IS NULL OR aging_bucket NOT IN ('0-30', '31-60', '61-90', '90+'))
            AS observed
    UNION ALL SELECT 'bucket_values_complete',
        4 - (SELECT count(*) FROM v WHERE aging_bucket IN ('0-30', '31-60', '61-90', '90+')))
"""

CHECK_DATE_ORDER_SQL = """
SELECT 'date_order' AS check_name, 'claims' AS table_name,
    count(*) FILTER (WHERE claim_submission_date < date_of_service) AS observed,
    count(*) FILTER (WHERE claim_submission_date < date_of_service) = 0 AS passed
FROM wc
"""

CHECK_NO_FUTURE_ACTIVITY_SQL = """
SELECT check_name, table_name, observed, observed = 0 AS passed FROM (
    SELECT 'no_future_activity' AS check_name, 'claims' AS table_name,
        count(*) FILTER (WHERE claim_submission_date > DATE '{as_of}') AS observed FROM current_claims
    UNION ALL SELECT 'no_future_activity', 'remittances', count(DISTINCT remit_id) FROM remittances
        WHERE payment_date > DATE '{as_of}')
"""

CHECK_STATUS_VOCABULARY_SQL = """
WITH v AS (
    SELECT DISTINCT claim_status FROM wc WHERE claim_status IS NOT NULL
        AND claim_status NOT IN ('Submitted', 'Paid', 'Denied', 'Partially Paid', 'Under Review', 'Appealed', 'Closed'))
SELECT 'status_vocabulary' AS check_name, 'claims' AS table_name, count(*) AS observed, count(*) = 0 AS passed,
    coalesce(list(claim_status ORDER BY encode(claim_status)), []) AS invalid_values
FROM v
"""

VALIDATION_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT check_name, table_name, observed, passed FROM ({q})"
    for q in (
        CHECK_ROW_COUNTS_SQL.replace("WITH cal AS", "SELECT * FROM (WITH cal AS", 1) + ")",
        CHECK_NULL_KEYS_SQL,
        CHECK_NEGATIVE_AMOUNTS_SQL,
        CHECK_FOREIGN_KEYS_SQL,
        CHECK_STATUS_VOCABULARY_SQL.replace("WITH v AS", "SELECT * FROM (WITH v AS", 1) + ")",
        CHECK_DENIAL_CONSISTENCY_SQL,
        CHECK_POSITIVE_PAYMENTS_SQL,
        CHECK_PAYMENT_RECONCILIATION_SQL.replace("WITH d AS", "SELECT * FROM (WITH d AS", 1) + ")",
        CHECK_UNPAID_WITH_PAYMENTS_SQL,
        CHECK_AGING_MATH_SQL,
        CHECK_BUCKET_VOCABULARY_SQL.replace("WITH v AS", "SELECT * FROM (WITH v AS", 1) + ")",
        CHECK_DATE_ORDER_SQL,
        CHECK_NO_FUTURE_ACTIVITY_SQL,
    )
)
