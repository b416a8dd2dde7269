"""The claims work queue: filtered, sorted pages, facets, counts, claim detail
records and timelines.

Pages are ``orderBy(...).offset(o).limit(n)``, which Spark plans as a per-task
top-k (TakeOrderedAndProject) so only the page travels to the final task.
Nested detail records aggregate each child fact to one row per claim before
joining, so money is never multiplied across children.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow import policy
from claimflow.functions import columns as C
from claimflow.operators import scoring as S
from claimflow.plans.warehouse import Warehouse


@dataclass(frozen=True)
class QueueFilters:
    """Exact-match filters of the work queue; empty values are ignored."""

    payer_name: str | None = None
    claim_status: str | None = None
    aging_bucket: str | None = None
    denial_category: str | None = None
    task_priority: str | None = None
    facility_name: str | None = None
    priority_tier: str | None = None
    open_only: bool = False
    search: str | None = None

    def condition(self) -> F.Column:
        cond = F.lit(True)
        for name in (
            "payer_name",
            "claim_status",
            "aging_bucket",
            "denial_category",
            "task_priority",
            "facility_name",
            "priority_tier",
        ):
            value = getattr(self, name)
            if value:
                cond = cond & (F.col(name) == value)
        if self.open_only:
            cond = cond & F.col("is_open")
        if self.search:
            # Literal, case-insensitive substring of the claim id.
            cond = cond & (F.instr(F.lower(F.col("claim_id")), self.search.lower()) > 0)
        return cond


def queue_rows(w: Warehouse) -> DataFrame:
    """The scored rows of claims whose payer, facility, provider and service line exist."""
    return S.scored_view(w).where("is_listed")


QUEUE_COLUMNS = (
    "claim_id",
    "payer_name",
    "facility_name",
    "provider_name",
    "service_line_name",
    "claim_status",
    "date_of_service",
    "claim_submission_date",
    "claim_age_days",
    "aging_bucket",
    "billed_amount",
    "paid_amount",
    "outstanding_amount",
    "is_open",
    "denial_category",
    "appeal_status",
    "action_needed",
    "task_priority",
    "priority_score",
    "priority_tier",
    "top_driver",
)


def queue_order(sort: str | None) -> list[F.Column]:
    if sort == "age":
        lead = [F.col("claim_age_days").desc_nulls_last()]
    elif sort == "amount":
        lead = [F.col("outstanding_amount").desc_nulls_last()]
    else:
        lead = [F.col("priority_score").desc(), F.col("outstanding_amount").desc_nulls_last()]
    return lead + [F.col("claim_id")]


def claims_queue(
    w: Warehouse,
    filters: QueueFilters | None = None,
    sort: str | None = None,
    limit: int = 50,
    offset: int = 0,
) -> DataFrame:
    filters = filters or QueueFilters()
    limit = C.page_limit(limit, policy.MAX_QUEUE_PAGE)
    offset = max(0, int(offset))
    rows = queue_rows(w).where(filters.condition())
    order = queue_order(sort)
    total = rows.agg(F.count(F.lit(1)).alias("total_matching"))
    page = rows.orderBy(*order).offset(offset).limit(limit).select(*QUEUE_COLUMNS)
    return C.combine_rows(page, total).orderBy(*order)


def queue_facets(w: Warehouse) -> DataFrame:
    present = queue_rows(w).select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f).alias("facet"), F.col(f).alias("value"))
                    for f in ("payer_name", "claim_status", "denial_category", "facility_name")
                ]
            )
        ).alias("e")
    ).select("e.facet", "e.value").where(F.col("value").isNotNull()).distinct()
    fixed_rows = [
        (facet, i, value)
        for facet, values in (
            ("aging_bucket", policy.AGING_BUCKETS),
            ("task_priority", policy.TASK_PRIORITIES),
            ("priority_tier", policy.PRIORITY_TIERS),
        )
        for i, value in enumerate(values, start=1)
    ]
    fixed = w.spark.createDataFrame(fixed_rows, "facet string, position int, value string")
    # The distinct values per facet are few (they come from small dimensions and
    # vocabularies), so numbering them in binary order is a tiny window.
    from pyspark.sql import Window

    numbered = present.withColumn(
        "position",
        F.row_number().over(Window.partitionBy("facet").orderBy(F.col("value").cast("binary"))).cast("int"),
    )
    return numbered.select("facet", "position", "value").unionByName(fixed)


def queue_counts(w: Warehouse, filters: QueueFilters | None = None) -> DataFrame:
    f = filters or QueueFilters()
    rows = queue_rows(w)
    return rows.agg(
        F.count_if(f.condition()).alias("in_view"),
        (
            F.count_if(replace(f, priority_tier="Critical").condition())
            + F.count_if(replace(f, priority_tier="High").condition())
        ).alias("critical_high"),
        F.count_if(replace(f, claim_status="Denied").condition()).alias("denied"),
        F.count_if(replace(f, aging_bucket="90+", open_only=True).condition()).alias("open_90_plus"),
    )


def _claim_subset(df: DataFrame, claim_ids) -> DataFrame:
    if claim_ids is None:
        return df
    ids = list(claim_ids)
    return df.where(F.col("claim_id").isin(*ids))


def _children(df: DataFrame, name: str, *fields) -> DataFrame:
    """One row per claim with its child rows as an array of structs, in the order of their fields."""
    return df.groupBy("claim_id").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias(name))


def claim_details(w: Warehouse, claim_ids=None) -> DataFrame:
    """One nested record per claim (optionally for a set of claim ids).

    A claim without a denial record has a NULL denial; one without payments, tasks or drivers
    has empty lists. Payments are in order of date, tasks in order of creation. Only ids meet the
    patients, and drivers and their sentence are built last, so the joins move short rows.
    """
    rows = _claim_subset(queue_rows(w), claim_ids)
    denial_ids = _claim_subset(w.denials, claim_ids).select("claim_id", "denial_id")
    patients = w.patients.select(
        "patient_id",
        "synthetic_patient_key",
        "gender",
        F.col("state").alias("patient_state"),
        "insurance_type",
        "risk_segment",
    ).join(w.patient_ages, "patient_id", "left")
    payments = _children(
        _claim_subset(w.payments, claim_ids),
        "payments",
        "payment_date",
        "payment_id",
        "paid_amount",
        "payment_method",
        "days_to_payment",
    )
    base = (
        rows.join(rows.select("claim_id", "patient_id").join(patients, "patient_id").drop("patient_id"), "claim_id", "left")
        .join(denial_ids, "claim_id", "left")
        .join(payments, "claim_id", "left")
    )
    tasks = F.array()
    if w.tasks is not None:
        task_rows = _children(
            _claim_subset(w.tasks, claim_ids),
            "tasks",
            "created_date",
            "task_id",
            "task_type",
            "priority",
            "assigned_team",
            "due_date",
            "status",
            "closed_date",
            "reason",
            C.is_overdue_task(w.as_of).alias("is_overdue"),
        )
        base = base.join(task_rows, "claim_id", "left")
        tasks = F.coalesce("tasks", F.array())
    advice_map = F.create_map(*[x for c, a in policy.NEXT_ACTIONS for x in (F.lit(c), F.lit(a))])
    code = S.next_action_code()
    return base.withColumn("_drivers", S.driver_array()).select(
        "claim_id",
        F.struct(
            "payer_name", "facility_name", "provider_name", "service_line_name", "claim_status",
            "date_of_service", "claim_submission_date", "claim_age_days", "aging_bucket", "is_open",
            "action_needed", "task_priority",
        ).alias("summary"),
        F.struct(
            "billed_amount", "allowed_amount", "paid_amount", "patient_responsibility", "outstanding_amount",
        ).alias("financials"),
        F.struct(
            "synthetic_patient_key", "gender", "age", "age_group", F.col("patient_state").alias("state"),
            "insurance_type", "risk_segment",
        ).alias("patient"),
        F.when(
            F.col("denial_id").isNotNull(),
            F.struct(
                "denial_id",
                "denial_date",
                "denial_code",
                "denial_category",
                F.col("_description").alias("denial_description"),
                F.col("_preventable").alias("preventable"),
                "denied_amount",
                "appeal_status",
                F.col("_appeal_date").alias("appeal_submitted_date"),
                F.col("_appeal_outcome").alias("appeal_outcome"),
                "recovered_amount",
                F.col("_days_to_appeal").alias("days_to_appeal"),
            ),
        ).alias("denial"),
        F.coalesce("payments", F.array()).alias("payments"),
        tasks.alias("tasks"),
        F.struct(code.alias("action_code"), F.element_at(advice_map, code).alias("advice")).alias(
            "next_action"
        ),
        F.struct("priority_score", "priority_tier", "raw_points", S.summary_text().alias("reason")).alias("priority"),
        F.transform(
            "_drivers",
            lambda d: F.struct(d["category"].alias("category"), d["points"].alias("points"), d["label"].alias("label")),
        ).alias("drivers"),
    )


TIMELINE_KINDS = ("service", "submission", "denial", "appeal", "resolution", "payment", "task")


def claim_timelines(w: Warehouse, claim_ids=None) -> DataFrame:
    """Chronological events per claim; seq by date, then kind order, then id."""
    claims = _claim_subset(w.claims, claim_ids).select(
        "claim_id", "date_of_service", "claim_submission_date", "billed_amount"
    )
    denials = _claim_subset(w.denial_facts, claim_ids).join(
        w.denial_reasons.select("denial_reason_id", "denial_category"), "denial_reason_id", "left"
    ).join(claims.select("claim_id"), "claim_id", "left_semi")
    kind = {k: i for i, k in enumerate(TIMELINE_KINDS)}

    def event(df, date, k, title, description, tie):
        return df.select(
            "claim_id",
            F.col(date).alias("event_date") if isinstance(date, str) else date.alias("event_date"),
            F.lit(k).alias("kind"),
            F.lit(kind[k]).alias("_kind_order"),
            title.alias("title"),
            description.alias("description"),
            tie.alias("_tie"),
        )

    none = F.lit(None).cast("string")
    parts = [
        event(claims, "date_of_service", "service", F.lit("Service rendered"),
              F.concat(F.lit("Billed $"), C.money_text("billed_amount")), none),
        event(claims, "claim_submission_date", "submission", F.lit("Claim submitted"),
              F.concat(F.lit("Submitted to payer, billed $"), C.money_text("billed_amount")), none),
        event(denials, "denial_date", "denial",
              F.concat(F.lit("Denied — "), F.coalesce(F.col("denial_category"), F.lit("Unknown reason"))),
              F.concat(F.lit("Denied amount $"), C.money_text("denied_amount")), none),
        event(denials.where(F.col("appeal_submitted_date").isNotNull()), "appeal_submitted_date", "appeal",
              F.lit("Appeal submitted"), F.lit("Appeal filed with the payer"), none),
        event(denials.where(F.col("appeal_outcome").isNotNull()),
              F.coalesce(F.col("appeal_submitted_date"), F.col("denial_date")), "resolution",
              F.concat(F.lit("Appeal resolved — "), F.col("appeal_outcome")),
              F.concat(F.lit("Recovered $"), C.money_text("recovered_amount")), none),
        event(_claim_subset(w.payments, claim_ids), "payment_date", "payment",
              F.concat(F.lit("Payment received — $"), C.money_text("paid_amount")),
              F.concat(F.lit("Paid by "), F.coalesce(F.col("payment_method"), F.lit("unknown method"))),
              F.col("payment_id")),
    ]
    if w.tasks is not None:
        tasks = _claim_subset(w.tasks, claim_ids).join(claims.select("claim_id"), "claim_id", "left_semi")
        parts.append(
            event(tasks, "created_date", "task", F.concat(F.lit("Task created — "), F.col("task_type")),
                  F.concat(F.col("priority"), F.lit(" priority, "), F.col("status")), F.col("task_id"))
        )
    events = parts[0]
    for p in parts[1:]:
        events = events.unionByName(p)
    events = events.where(F.col("event_date").isNotNull())
    from pyspark.sql import Window

    seq = F.row_number().over(
        Window.partitionBy("claim_id").orderBy("event_date", "_kind_order", F.col("_tie").asc_nulls_first())
    )
    return events.select(
        "claim_id", seq.cast("int").alias("seq"), "event_date", "kind", "title", "description"
    )


# Reference SQL (DuckDB), over the warehouse CTEs of claimflow.operators.derive.
_QUEUE_CTES = (
    S.SCORED_CTE_SQL.strip()
    + ",\n"
    + S.CLAIMS_VIEW_CTE_SQL.strip()
    + """,
qr AS (
    SELECT cv.*, s.score AS priority_score, s.tier AS priority_tier, d.label AS top_driver
    FROM cv JOIN scored s ON cv.claim_id = s.claim_id
    LEFT JOIN drv d ON cv.claim_id = d.claim_id AND d.position = 1)"""
)

CLAIMS_QUEUE_SQL = """
WITH {ctes}
SELECT claim_id, payer_name, facility_name, provider_name, service_line_name, claim_status, date_of_service,
    claim_submission_date, claim_age_days, aging_bucket, billed_amount, paid_amount, outstanding_amount, is_open,
    denial_category, appeal_status, action_needed, task_priority, CAST(priority_score AS INTEGER) AS priority_score,
    priority_tier, top_driver, (SELECT count(*) FROM qr) AS total_matching
FROM qr ORDER BY priority_score DESC, outstanding_amount DESC NULLS LAST, claim_id LIMIT 50
""".replace("{ctes}", _QUEUE_CTES)

QUEUE_COUNTS_SQL = """
WITH {ctes}
SELECT count(*) AS in_view, count(*) FILTER (WHERE priority_tier IN ('Critical', 'High')) AS critical_high,
    count(*) FILTER (WHERE claim_status = 'Denied') AS denied,
    count(*) FILTER (WHERE aging_bucket = '90+' AND is_open) AS open_90_plus
FROM qr
""".replace("{ctes}", _QUEUE_CTES)

QUEUE_FACETS_SQL = """
WITH {ctes},
present AS (
    SELECT 'payer_name' AS facet, payer_name AS value FROM cv UNION SELECT 'claim_status', claim_status FROM cv
    UNION SELECT 'denial_category', denial_category FROM cv UNION SELECT 'facility_name', facility_name FROM cv),
fixed(facet, position, value) AS (VALUES
    ('aging_bucket', 1, '0-30'), ('aging_bucket', 2, '31-60'), ('aging_bucket', 3, '61-90'), ('aging_bucket', 4, '90+'),
    ('task_priority', 1, 'Urgent'), ('task_priority', 2, 'High'), ('task_priority', 3, 'Medium'),
    ('task_priority', 4, 'Low'), ('priority_tier', 1, 'Critical'), ('priority_tier', 2, 'High'),
    ('priority_tier', 3, 'Medium'), ('priority_tier', 4, 'Low'), ('priority_tier', 5, 'Monitor'))
SELECT facet, CAST(row_number() OVER (PARTITION BY facet ORDER BY encode(value)) AS INTEGER) AS position, value
FROM present WHERE value IS NOT NULL
UNION ALL SELECT facet, position, value FROM fixed
""".replace("{ctes}", _QUEUE_CTES)

SCORED_CLAIMS_TABLE_SQL = """
WITH {ctes}, {summary}
SELECT qr.claim_id, payer_name, facility_name, claim_status, claim_age_days, aging_bucket, outstanding_amount,
    is_open, denial_category, action_needed, CAST(priority_score AS INTEGER) AS priority_score, qr.priority_tier,
    top_driver, summ.summary
FROM qr JOIN summ ON qr.claim_id = summ.claim_id
""".replace("{ctes}", _QUEUE_CTES).replace("{summary}", S.SUMMARY_CTES_SQL.strip())
