"""Executive KPIs and monthly trends over the warehouse claims fact.

Headline figures are one global aggregate of conditional sums (a single scan,
partial aggregation per task, one tiny final merge). Monthly trends group by
(year, month) derived from the date, never through a calendar join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow import policy
from claimflow.functions import columns as C
from claimflow.operators.derive import sql_pct as _pct
from claimflow.plans.warehouse import Warehouse


def at_risk():
    return F.col("is_open") & (F.col("is_denied") | (F.col("claim_age_days") > 60))


def over_90():
    return F.col("is_open") & (F.col("claim_age_days") > 90)


def clean():
    return (
        ~F.col("is_denied")
        & F.col("claim_status").isin(*policy.CLEAN_STATUSES)
        & F.col("is_paid")
    )


def _sum_if(cond, col: str = "outstanding_amount"):
    return F.sum(F.when(cond, F.col(col)))


def summary_aggregates() -> list:
    return [
        F.count(F.lit(1)).alias("total_claims"),
        F.sum("billed_amount").alias("total_billed"),
        F.sum("paid_amount").alias("total_paid"),
        _sum_if(F.col("is_open")).alias("outstanding_ar"),
        _sum_if(at_risk()).alias("revenue_at_risk"),
        _sum_if(over_90()).alias("ar_over_90"),
        F.count_if(F.col("is_denied")).alias("_denied"),
        F.count_if(clean()).alias("_clean"),
    ]


def executive_summary(w: Warehouse) -> DataFrame:
    agg = w.claims.agg(*summary_aggregates())
    return agg.select(
        "total_claims",
        "total_billed",
        "total_paid",
        "outstanding_ar",
        "revenue_at_risk",
        "ar_over_90",
        C.pct("_denied", "total_claims").alias("denial_rate_pct"),
        C.pct("_clean", "total_claims").alias("clean_claim_rate_pct"),
    )


def _summary_column(w: Warehouse, name: str) -> DataFrame:
    return executive_summary(w).select(name)


def total_billed(w: Warehouse) -> DataFrame:
    """Sum of billed_amount over the warehouse claims."""
    return _summary_column(w, "total_billed")


def total_paid(w: Warehouse) -> DataFrame:
    """Sum of the claims' paid_amount (appeal recoveries included)."""
    return _summary_column(w, "total_paid")


def outstanding_ar(w: Warehouse) -> DataFrame:
    """Outstanding balance of open claims."""
    return _summary_column(w, "outstanding_ar")


def revenue_at_risk(w: Warehouse) -> DataFrame:
    """Outstanding on open claims that are denied or older than 60 days, each claim once."""
    return _summary_column(w, "revenue_at_risk")


def ar_over_90(w: Warehouse) -> DataFrame:
    """Outstanding on open claims older than 90 days."""
    return _summary_column(w, "ar_over_90")


def denial_rate(w: Warehouse) -> DataFrame:
    """Percentage of claims denied, overturned denials included."""
    return _summary_column(w, "denial_rate_pct")


def clean_claim_rate(w: Warehouse) -> DataFrame:
    """Percentage of claims paid or closed, paid, and never denied."""
    return _summary_column(w, "clean_claim_rate_pct")


def avg_days_to_payment(w: Warehouse) -> DataFrame:
    """Mean days from submission to payment per ledger row, to one place."""
    return w.payment_facts.agg(
        C.mean_rounded(F.sum("days_to_payment"), F.count("days_to_payment"), 1).alias("avg_days_to_payment")
    )


def _with_month(df: DataFrame, date_col: str = "claim_submission_date") -> DataFrame:
    return df.withColumns({"year": F.year(date_col), "month": F.month(date_col)})


def _month_names(df: DataFrame) -> DataFrame:
    first = F.make_date(F.col("year"), F.col("month"), F.lit(1))
    return df.withColumns(
        {"month_name": F.date_format(first, "MMMM"), "month_label": C.month_label(first)}
    )


def monthly_denial_trend(w: Warehouse) -> DataFrame:
    grouped = (
        _with_month(w.claims.select("claim_submission_date", "is_denied"))
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("total_claims"),
            F.count_if(F.col("is_denied")).alias("denied_claims"),
        )
    )
    return _month_names(grouped).select(
        "year",
        "month",
        "month_name",
        "month_label",
        "total_claims",
        "denied_claims",
        C.pct("denied_claims", "total_claims").alias("denial_rate_pct"),
    )


def monthly_billed_paid(w: Warehouse) -> DataFrame:
    grouped = (
        _with_month(w.claims.select("claim_submission_date", "billed_amount", "paid_amount"))
        .groupBy("year", "month")
        .agg(F.sum("billed_amount").alias("billed"), F.sum("paid_amount").alias("paid"))
    )
    return _month_names(grouped).select("year", "month", "month_label", "billed", "paid")


def open_tasks_by_priority(w: Warehouse) -> DataFrame:
    tasks = w.tasks
    active = tasks.where(C.is_active_task()).groupBy("priority").agg(
        F.count(F.lit(1)).alias("task_count")
    )
    return active.select(
        "priority", C.priority_rank("priority").alias("priority_rank"), "task_count"
    ).orderBy("priority_rank", "priority")


def overdue_followups(w: Warehouse) -> DataFrame:
    overdue = w.tasks.where(C.is_overdue_task(w.as_of)).select("task_id", "claim_id")
    joined = overdue.join(w.claims.select("claim_id", "outstanding_amount"), "claim_id")
    per_claim = joined.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("_tasks"),
        F.sum("outstanding_amount").alias("_per_task"),
        F.first("outstanding_amount").alias("_once"),
    )
    return per_claim.agg(
        F.coalesce(F.sum("_tasks"), F.lit(0)).cast("long").alias("overdue_tasks"),
        F.sum("_per_task").cast("decimal(22,2)").alias("overdue_outstanding"),
        F.sum("_once").cast("decimal(22,2)").alias("overdue_outstanding_per_claim"),
    )


def high_priority_actions(w: Warehouse) -> DataFrame:
    tasks = w.tasks.where(C.is_active_task() & F.col("priority").isin("Urgent", "High"))
    claims = w.claims.select("claim_id", "payer_id", "claim_status", "outstanding_amount")
    joined = tasks.join(claims, "claim_id").join(
        w.payers.select("payer_id", "payer_name"), "payer_id", "left"
    )
    return joined.select(
        "task_id",
        "claim_id",
        "task_type",
        "priority",
        "assigned_team",
        "due_date",
        "status",
        "claim_status",
        "outstanding_amount",
        "payer_name",
    ).orderBy(
        C.priority_rank("priority"), F.col("outstanding_amount").desc_nulls_last(), "task_id"
    )


def _close_days():
    return F.when(
        (F.col("status") == "Completed") & F.col("closed_date").isNotNull(),
        C.days_between("closed_date", "created_date"),
    )


def task_completion(w: Warehouse) -> DataFrame:
    agg = w.tasks.agg(
        F.count_if(F.col("status") == "Completed").alias("completed_tasks"),
        F.sum(_close_days()).alias("_days"),
        F.count(_close_days()).alias("_n"),
    )
    return agg.select(
        "completed_tasks", C.mean_rounded("_days", "_n", 1).alias("avg_days_to_close")
    )


def kpi_snapshot(w: Warehouse) -> DataFrame:
    """One nested row of every headline KPI with the monthly trends as sorted arrays."""
    summary = executive_summary(w).select(
        F.col("total_claims"),
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("decimal(22,2)").alias(c)
            for c in ("total_billed", "total_paid", "outstanding_ar", "revenue_at_risk", "ar_over_90")
        ],
        *[
            F.coalesce(F.col(c), F.lit(0.0)).alias(c)
            for c in ("denial_rate_pct", "clean_claim_rate_pct")
        ],
    )
    lag = w.payment_facts.agg(
        F.coalesce(
            C.mean_rounded(F.sum("days_to_payment"), F.count("days_to_payment"), 1), F.lit(0.0)
        ).alias("avg_days_to_payment")
    )
    if w.tasks is not None:
        tasks = w.tasks.agg(
            F.count_if(C.is_active_task()).alias("open_tasks"),
            F.count_if(C.is_overdue_task(w.as_of)).alias("overdue_tasks"),
        )
    else:
        tasks = w.spark.range(1).select(
            F.lit(0).cast("long").alias("open_tasks"), F.lit(0).cast("long").alias("overdue_tasks")
        )
    reasons = w.denial_reasons.select("denial_reason_id", "preventable_flag")
    denial = w.denial_facts.join(reasons, "denial_reason_id", "left").agg(
        F.count(F.lit(1)).alias("_records"),
        F.count_if(F.coalesce(F.col("preventable_flag"), F.lit(False))).alias("_preventable"),
        F.count_if(F.col("appeal_status") == policy.APPEAL_RESOLVED).alias("_resolved"),
        F.count_if(
            (F.col("appeal_status") == policy.APPEAL_RESOLVED)
            & F.col("appeal_outcome").isin(*policy.WON_OUTCOMES)
        ).alias("_won"),
        F.coalesce(F.sum("recovered_amount"), F.lit(0)).cast("decimal(22,2)").alias(
            "total_recovered"
        ),
    ).select(
        F.coalesce(C.pct("_preventable", "_records"), F.lit(0.0)).alias(
            "preventable_denial_rate_pct"
        ),
        F.coalesce(C.pct("_won", "_resolved"), F.lit(0.0)).alias("appeal_success_rate_pct"),
        "total_recovered",
    )
    trend = monthly_denial_trend(w).agg(
        F.coalesce(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        "year", "month", "month_label", "total_claims", "denied_claims", "denial_rate_pct"
                    )
                )
            ),
            F.array(),
        ).alias("monthly_denials")
    )
    money = monthly_billed_paid(w).agg(
        F.coalesce(
            F.array_sort(F.collect_list(F.struct("year", "month", "month_label", "billed", "paid"))),
            F.array(),
        ).alias("monthly_billed_paid")
    )
    one = C.combine_rows(summary, lag, tasks, denial, trend, money)
    return one.select(
        "total_claims",
        "total_billed",
        "total_paid",
        "outstanding_ar",
        "revenue_at_risk",
        "ar_over_90",
        "denial_rate_pct",
        "clean_claim_rate_pct",
        "avg_days_to_payment",
        "open_tasks",
        "overdue_tasks",
        "preventable_denial_rate_pct",
        "appeal_success_rate_pct",
        "total_recovered",
        "monthly_denials",
        "monthly_billed_paid",
    )


def kpi_direction(w: Warehouse) -> DataFrame:
    totals = w.claims.agg(
        F.sum("paid_amount").alias("_paid"), F.sum("billed_amount").alias("_billed")
    ).select(
        F.coalesce(C.pct("_paid", "_billed", scale=2), F.lit(0.0)).alias("collection_rate_pct")
    )
    trend = monthly_denial_trend(w).agg(
        F.min_by("denial_rate_pct", F.struct("year", "month")).alias("_first"),
        F.max_by("denial_rate_pct", F.struct("year", "month")).alias("_last"),
        F.count(F.lit(1)).alias("_months"),
    ).select(
        F.when(F.col("_months") == 0, F.lit(None))
        .when(F.col("_last") <= F.col("_first"), F.lit("improving"))
        .otherwise(F.lit("worsening"))
        .alias("denial_trend")
    )
    return C.combine_rows(totals, trend)


def monthly_claim_rollup(w: Warehouse) -> DataFrame:
    """Pre-aggregated table by month, payer, facility and service line."""
    keys = ["year", "month", "payer_id", "facility_id", "service_line_id"]
    return (
        _with_month(w.claims)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("total_claims"),
            F.count_if(F.col("is_denied")).alias("denied_claims"),
            F.sum("billed_amount").alias("billed"),
            F.sum("paid_amount").alias("paid"),
            F.coalesce(_sum_if(F.col("is_open")), F.lit(0)).cast("decimal(22,2)").alias(
                "open_outstanding"
            ),
        )
    )


# Reference SQL (DuckDB), over the warehouse CTEs of claimflow.operators.derive.

EXECUTIVE_SUMMARY_SQL = f"""
SELECT count(*) AS total_claims, sum(billed_amount) AS total_billed, sum(paid_amount) AS total_paid,
    sum(outstanding_amount) FILTER (WHERE is_open) AS outstanding_ar,
    sum(outstanding_amount) FILTER (WHERE is_open AND (is_denied OR claim_age_days > 60)) AS revenue_at_risk,
    sum(outstanding_amount) FILTER (WHERE is_open AND claim_age_days > 90) AS ar_over_90,
    {_pct("count(*) FILTER (WHERE is_denied)", "count(*)")} AS denial_rate_pct,
    {_pct("count(*) FILTER (WHERE NOT is_denied AND claim_status IN ('Paid','Closed') AND is_paid)", "count(*)")}
        AS clean_claim_rate_pct
FROM wc
"""

MONTHLY_DENIAL_TREND_SQL = f"""
SELECT CAST(year(claim_submission_date) AS INTEGER) AS year, CAST(month(claim_submission_date) AS INTEGER) AS month,
    strftime(min(claim_submission_date), '%B') AS month_name,
    strftime(min(claim_submission_date), '%b %Y') AS month_label,
    count(*) AS total_claims, count(*) FILTER (WHERE is_denied) AS denied_claims,
    {_pct("count(*) FILTER (WHERE is_denied)", "count(*)")} AS denial_rate_pct
FROM wc GROUP BY 1, 2
"""

MONTHLY_BILLED_PAID_SQL = """
SELECT CAST(year(claim_submission_date) AS INTEGER) AS year, CAST(month(claim_submission_date) AS INTEGER) AS month,
    strftime(min(claim_submission_date), '%b %Y') AS month_label,
    sum(billed_amount) AS billed, sum(paid_amount) AS paid
FROM wc GROUP BY 1, 2
"""

OPEN_TASKS_BY_PRIORITY_SQL = """
SELECT priority,
    CASE priority WHEN 'Urgent' THEN 0 WHEN 'High' THEN 1 WHEN 'Medium' THEN 2 WHEN 'Low' THEN 3 ELSE 4 END
        AS priority_rank,
    count(*) AS task_count
FROM followup_tasks WHERE status IN ('Open', 'In Progress') GROUP BY priority
"""

OVERDUE_FOLLOWUPS_SQL = """
WITH od AS (
    SELECT t.task_id, t.claim_id, c.outstanding_amount FROM followup_tasks t JOIN wc c ON t.claim_id = c.claim_id
    WHERE t.status IN ('Open', 'In Progress') AND t.due_date < DATE '{as_of}')
SELECT (SELECT count(*) FROM od) AS overdue_tasks,
    (SELECT sum(outstanding_amount) FROM od) AS overdue_outstanding,
    (SELECT sum(o) FROM (SELECT claim_id, any_value(outstanding_amount) AS o FROM od GROUP BY claim_id))
        AS overdue_outstanding_per_claim
"""

HIGH_PRIORITY_ACTIONS_SQL = """
SELECT t.task_id, t.claim_id, t.task_type, t.priority, t.assigned_team, t.due_date, t.status,
    c.claim_status, c.outstanding_amount, p.payer_name
FROM followup_tasks t JOIN wc c ON t.claim_id = c.claim_id LEFT JOIN payers p ON c.payer_id = p.payer_id
WHERE t.status IN ('Open', 'In Progress') AND t.priority IN ('Urgent', 'High')
"""

TASK_COMPLETION_SQL = f"""
SELECT count(*) FILTER (WHERE status = 'Completed') AS completed_tasks,
    {_pct("sum(date_diff('day', created_date, closed_date)) FILTER (WHERE status = 'Completed' AND closed_date IS NOT NULL)",
          "count(*) FILTER (WHERE status = 'Completed' AND closed_date IS NOT NULL)", places=1, factor=1)}
        AS avg_days_to_close
FROM followup_tasks
"""

KPI_DIRECTION_SQL = f"""
WITH m AS (
    SELECT year(claim_submission_date) * 12 + month(claim_submission_date) AS idx,
        {_pct("count(*) FILTER (WHERE is_denied)", "count(*)")} AS rate
    FROM wc GROUP BY 1)
SELECT coalesce((SELECT {_pct("sum(paid_amount)", "sum(billed_amount)", cents=True)} FROM wc), 0.0)
        AS collection_rate_pct,
    (SELECT CASE WHEN count(*) = 0 THEN NULL
                 WHEN arg_max(rate, idx) <= arg_min(rate, idx) THEN 'improving' ELSE 'worsening' END FROM m)
        AS denial_trend
"""

MONTHLY_CLAIM_ROLLUP_SQL = """
SELECT CAST(year(claim_submission_date) AS INTEGER) AS year, CAST(month(claim_submission_date) AS INTEGER) AS month,
    payer_id, facility_id, service_line_id, count(*) AS total_claims,
    count(*) FILTER (WHERE is_denied) AS denied_claims, sum(billed_amount) AS billed, sum(paid_amount) AS paid,
    coalesce(sum(outstanding_amount) FILTER (WHERE is_open), 0) AS open_outstanding
FROM wc GROUP BY 1, 2, 3, 4, 5
"""
