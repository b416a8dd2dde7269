"""Sliceable measures and the report tables built on them.

A measure is a named aggregate evaluated under a filter and grouping over the
claims fact joined to its payer, facility and service line. Filters act on
claims; child facts (payments, denials, tasks) are measured through their
claims, so a denial attribute never narrows a claim measure. Each fact is
aggregated to the output grain on its own before the per-group rows meet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow import policy
from claimflow.functions import columns as C
from claimflow.operators import kpis as K
from claimflow.operators import scoring as S
from claimflow.operators.derive import WAREHOUSE_CLAIM_COLUMNS
from claimflow.operators.derive import sql_pct as _pct
from claimflow.plans.warehouse import Warehouse

DEFAULT_BY = ("payer_id",)


def claim_slices(w: Warehouse) -> DataFrame:
    return w.memo("claim_slices", lambda: slices_of(w, w.claims))


def denial_slices(w: Warehouse) -> DataFrame:
    return w.memo("denial_slices", lambda: slices_of(w, w.denied_claims))


def scored_slices(w: Warehouse) -> DataFrame:
    scores = S.scored_claims(w).select(*WAREHOUSE_CLAIM_COLUMNS, "priority_score", "priority_tier")
    return w.memo("scored_slices", lambda: slices_of(w, scores))


def slices_of(w: Warehouse, claims: DataFrame) -> DataFrame:
    """Claim rows with the attributes of their payer, facility and service line."""
    payers = w.payers.select(
        "payer_id",
        "payer_name",
        "payer_type",
        "contract_type",
        "risk_category",
        F.col("state").alias("payer_state"),
    )
    facilities = w.facilities.select(
        "facility_id",
        "facility_name",
        "facility_type",
        "region",
        F.col("state").alias("facility_state"),
    )
    return (
        claims.join(payers, "payer_id", "left")
        .join(facilities, "facility_id", "left")
        .join(w.service_lines, "service_line_id", "left")
        .withColumns(
            {
                "year": F.year("claim_submission_date"),
                "month": F.month("claim_submission_date"),
            }
        )
    )


def _filtered(w: Warehouse, where: Column | str | None, slices=claim_slices) -> DataFrame:
    df = slices(w)
    if where is None:
        return df
    return df.where(F.expr(where) if isinstance(where, str) else where)


def _group(df: DataFrame, by: Sequence[str]):
    return df.groupBy(*by) if by else df.groupBy()


def financial_measures(w: Warehouse, by: Sequence[str] = DEFAULT_BY, where=None) -> DataFrame:
    by = list(by)
    agg = _group(_filtered(w, where), by).agg(
        F.sum("billed_amount").alias("total_billed"),
        F.sum("paid_amount").alias("total_paid"),
        F.sum(F.when(F.col("is_open"), F.col("outstanding_amount"))).alias("outstanding_ar"),
        F.sum(F.when(K.at_risk(), F.col("outstanding_amount"))).alias("revenue_at_risk"),
        F.sum(F.when(K.over_90(), F.col("outstanding_amount"))).alias("ar_over_90"),
    )
    return agg.withColumn("paid_to_billed", C.fraction("total_paid", "total_billed"))


def quality_measures(w: Warehouse, by: Sequence[str] = DEFAULT_BY, where=None) -> DataFrame:
    by = list(by)
    claims = _filtered(w, where)
    per_group = _group(claims, by).agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.count_if(F.col("is_denied")).alias("_denied"),
        F.count_if(K.clean()).alias("_clean"),
    )
    pays = w.payment_facts.select("claim_id", "days_to_payment").join(
        claims.select("claim_id", *by), "claim_id"
    )
    lag = _group(pays, by).agg(F.avg("days_to_payment").alias("avg_days_to_payment"))
    if by:
        # A missing attribute is a group of its own, with its own payments.
        same = [per_group[c].eqNullSafe(lag[c]) for c in by]
        joined = per_group.join(lag, same, "left").select(per_group["*"], lag["avg_days_to_payment"])
    else:
        joined = C.combine_rows(per_group, lag)
    return joined.select(
        *by,
        "total_claims",
        C.fraction("_denied", "total_claims").alias("denial_rate"),
        C.fraction("_clean", "total_claims").alias("clean_claim_rate"),
        "avg_days_to_payment",
    )


def denial_measures(w: Warehouse, by: Sequence[str] = DEFAULT_BY, where=None) -> DataFrame:
    by = list(by)
    records = _filtered(w, where, denial_slices).join(
        w.denial_reasons.select("denial_reason_id", "preventable_flag"), "denial_reason_id", "left"
    )
    resolved = F.col("appeal_status") == policy.APPEAL_RESOLVED
    agg = _group(records, by).agg(
        F.sum("denied_amount").alias("total_denied"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.coalesce(F.col("preventable_flag"), F.lit(False))).alias("_prev"),
        F.count_if(resolved).alias("appeals_resolved"),
        F.count_if(resolved & F.col("appeal_outcome").isin(*policy.WON_OUTCOMES)).alias("_won"),
        F.sum("recovered_amount").alias("recovered"),
    ).where(F.col("_n") > 0)
    return agg.select(
        *by,
        "total_denied",
        C.fraction("_prev", "_n").alias("preventable_denial_rate"),
        "appeals_resolved",
        C.fraction("_won", "appeals_resolved").alias("appeal_success_rate"),
        "recovered",
        (F.col("total_denied") - F.col("recovered")).cast("decimal(23,2)").alias("net_denial_exposure"),
    )


def task_measures(w: Warehouse, by: Sequence[str] = DEFAULT_BY, where=None) -> DataFrame:
    by = list(by)
    claims = _filtered(w, where).select("claim_id", *by)
    tasks = w.tasks.join(claims, "claim_id")
    close_days = F.when(
        (F.col("status") == "Completed") & F.col("closed_date").isNotNull(),
        C.days_between("closed_date", "created_date"),
    )
    agg = _group(tasks, by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(C.is_active_task()).alias("open_tasks"),
        F.count_if(C.is_overdue_task(w.as_of)).alias("overdue_tasks"),
        F.count_if(F.col("status") == "Completed").alias("completed_tasks"),
        F.avg(close_days).alias("avg_time_to_close"),
    ).where(F.col("_n") > 0)
    return agg.select(*by, "open_tasks", "overdue_tasks", "completed_tasks", "avg_time_to_close")


def denial_rate_mom(w: Warehouse, by: Sequence[str] = DEFAULT_BY, date_role: str = "submission") -> DataFrame:
    by = list(by)
    date_col = {"submission": "claim_submission_date", "service": "date_of_service"}[date_role]
    claims = claim_slices(w).where(F.col(date_col).isNotNull()).withColumns(
        {"_y": F.year(date_col), "_m": F.month(date_col)}
    )
    per_month = claims.groupBy(*by, "_y", "_m").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("is_denied")).alias("_d")
    ).withColumns(
        {"denial_rate": C.fraction("_d", "_n"), "_idx": F.col("_y") * 12 + F.col("_m") - 1}
    )
    # One row per group and month: a range frame of exactly the previous month index.
    spec = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy("_idx").rangeBetween(-1, -1)
    prev = F.max("denial_rate").over(spec)
    return per_month.select(
        *by,
        F.col("_y").alias("year"),
        F.col("_m").alias("month"),
        "denial_rate",
        prev.alias("prev_month_rate"),
        (F.col("denial_rate") - prev).alias("rate_change"),
    )


def payer_risk_measure(
    w: Warehouse, where=None, payer_filter: Column | str | None = None, weights=policy.RISK_WEIGHTS
) -> DataFrame:
    claims = _filtered(w, where)
    per_payer = claims.groupBy("payer_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("is_denied")).alias("_d"),
        F.sum(F.when(F.col("is_open"), F.col("outstanding_amount"))).alias("_open"),
        F.sum(F.when(K.over_90(), F.col("outstanding_amount"))).alias("_over"),
    )
    pays = w.payment_facts.select("claim_id", "days_to_payment").join(
        claims.select("claim_id", "payer_id"), "claim_id"
    )
    lag = pays.groupBy("payer_id").agg(F.avg("days_to_payment").alias("avg_lag"))
    factors = per_payer.join(lag, "payer_id", "left").withColumns(
        {
            "denial_rate": F.col("_d") / F.col("_n"),
            "over_90_share": F.when(
                F.coalesce(F.col("_open"), F.lit(0)) > 0,
                F.col("_over").cast("double") / F.col("_open").cast("double"),
            ).otherwise(F.lit(0.0)),
        }
    ).withColumn("over_90_share", F.coalesce("over_90_share", F.lit(0.0)))

    def norm(c):
        top = F.max(c).over(Window.partitionBy())
        return F.coalesce(F.when(top > 0, F.col(c) / top), F.lit(0.0))

    w1, w2, w3 = weights
    scored = factors.select(
        "payer_id",
        (
            F.lit(float(w1)) * norm("denial_rate")
            + F.lit(float(w2)) * norm("avg_lag")
            + F.lit(float(w3)) * norm("over_90_share")
        ).alias("risk_score"),
    )
    if payer_filter is not None:
        cond = F.expr(payer_filter) if isinstance(payer_filter, str) else payer_filter
        payer_attrs = w.payers.select(
            "payer_id", "payer_name", "payer_type", "contract_type", "risk_category"
        )
        scored = scored.join(payer_attrs, "payer_id", "left").where(cond).select(
            "payer_id", "risk_score"
        )
    return scored


def priority_measures(w: Warehouse, by: Sequence[str] = DEFAULT_BY, where=None) -> DataFrame:
    by = list(by)
    scored = _filtered(w, where, scored_slices).where(F.col("is_open"))
    ch = F.col("priority_tier").isin("Critical", "High")
    return _group(scored, by).agg(
        F.count_if(F.col("priority_tier") == "Critical").alias("critical_claims"),
        F.count_if(F.col("priority_tier") == "High").alias("high_claims"),
        F.sum(F.when(ch, F.col("outstanding_amount"))).alias("critical_high_outstanding"),
        F.avg("priority_score").alias("average_priority_score"),
    )


# Report tables --------------------------------------------------------------


def recoverable_revenue_measure(
    w: Warehouse, by: Sequence[str] = DEFAULT_BY, where=None, claim_count: int = 50, recovery_rate: float = 0.40
) -> DataFrame:
    """Revenue recoverable per slice by working its top open claims, ties with the last one included.

    As ties count, each slice takes whole scores. Only sums per score are ranked, so a slice
    of any size needs no sorting of its claims.
    """
    by = list(by)
    levels = _filtered(w, where, scored_slices).where(F.col("is_open")).groupBy(*by, "priority_score").agg(
        F.count(F.lit(1)).alias("_claims"),
        F.sum(F.greatest(F.coalesce("outstanding_amount", F.lit(0)), F.lit(0))).alias("_base"),
    )
    higher = Window.partitionBy(*by).orderBy(F.desc("priority_score")).rowsBetween(Window.unboundedPreceding, -1)
    taken = levels.withColumn("_above", F.coalesce(F.sum("_claims").over(higher), F.lit(0))).where(
        F.col("_above") < claim_count
    )
    return taken.groupBy(*by).agg(
        F.sum("_claims").alias("selected_claim_count"), F.sum("_base").cast("decimal(22,2)").alias("at_risk_base")
    ).withColumn(
        "estimated_recoverable_revenue",
        F.round(F.col("at_risk_base") * C.dec_lit(recovery_rate, 12, 10), 2).cast("decimal(22,2)"),
    )


def top_payers_by_denied(w: Warehouse, k: int = 5) -> DataFrame:
    grouped = w.denied_claims.groupBy("payer_id").agg(
        F.count(F.lit(1)).alias("denial_count"), F.sum("denied_amount").alias("total_denied")
    )
    return (
        grouped.join(w.payers.select("payer_id", "payer_name"), "payer_id", "left")
        .select("payer_id", "payer_name", "denial_count", "total_denied")
        .orderBy(F.col("total_denied").desc(), "payer_id")
        .limit(k)
    )


def risk_by_facility(w: Warehouse) -> DataFrame:
    grouped = w.claims.groupBy("facility_id").agg(
        F.count_if(F.col("is_open")).alias("open_claims"),
        F.coalesce(F.sum(F.when(K.at_risk(), F.col("outstanding_amount"))), F.lit(0))
        .cast("decimal(22,2)")
        .alias("revenue_at_risk"),
    )
    return grouped.join(w.facilities.select("facility_id", "facility_name"), "facility_id").select(
        "facility_id", "facility_name", "open_claims", "revenue_at_risk"
    )


def claim_status_distribution(w: Warehouse) -> DataFrame:
    grouped = w.claims.groupBy("claim_status").agg(
        F.count(F.lit(1)).alias("claim_count"), F.sum("billed_amount").alias("billed")
    )
    total = F.sum("claim_count").over(Window.partitionBy())
    return grouped.select(
        "claim_status", "claim_count", "billed", C.pct(F.col("claim_count"), total).alias("pct_of_claims")
    ).orderBy(F.col("claim_count").desc(), "claim_status")


def denial_reason_detail(w: Warehouse) -> DataFrame:
    grouped = w.denial_facts.groupBy("denial_reason_id").agg(
        F.count(F.lit(1)).alias("denial_count"),
        F.sum("denied_amount").alias("denied_amount"),
        F.sum("recovered_amount").alias("recovered_amount"),
    )
    return grouped.join(w.denial_reasons, "denial_reason_id").select(
        "denial_reason_id",
        "denial_category",
        "denial_code",
        "denial_description",
        "denial_count",
        "denied_amount",
        "recovered_amount",
        (F.col("denied_amount") - F.col("recovered_amount")).cast("decimal(23,2)").alias("net_amount"),
    )


def _records_by_submission_month(w: Warehouse) -> DataFrame:
    submitted = F.col("claim_submission_date")
    return w.denied_claims.withColumns({"year": F.year(submitted), "month": F.month(submitted)}).join(
        w.denial_reasons.select("denial_reason_id", "denial_category", "preventable_flag"), "denial_reason_id"
    )


def preventable_mix_by_month(w: Warehouse) -> DataFrame:
    grouped = _records_by_submission_month(w).groupBy("year", "month").agg(
        F.count_if(F.col("preventable_flag")).alias("preventable_denials"),
        F.count_if(~F.col("preventable_flag")).alias("other_denials"),
        F.count(F.lit(1)).alias("_n"),
    )
    return grouped.select(
        "year",
        "month",
        "preventable_denials",
        "other_denials",
        C.fraction("preventable_denials", "_n").alias("preventable_share"),
        C.fraction("other_denials", "_n").alias("other_share"),
    )


def top_category_trend(w: Warehouse, k: int = 4) -> DataFrame:
    monthly = _records_by_submission_month(w).groupBy("denial_category", "year", "month").agg(
        F.count(F.lit(1)).alias("denial_count")
    )
    # A row per category and month is little, so ranking the categories needs no second pass over the denials.
    total = F.sum("denial_count").over(Window.partitionBy("denial_category"))
    place = F.dense_rank().over(Window.orderBy(F.desc("_total"), "denial_category"))
    ranked = monthly.withColumn("_total", total).withColumn("_place", place)
    return ranked.where(F.col("_place") <= k).select("denial_category", "year", "month", "denial_count")


def ar_overview(w: Warehouse) -> DataFrame:
    agg = w.claims.agg(
        F.sum(F.when(F.col("is_open"), F.col("outstanding_amount"))).alias("outstanding_ar"),
        F.sum(F.when(K.over_90(), F.col("outstanding_amount"))).alias("ar_over_90"),
        F.count_if(F.col("is_open")).alias("open_claims"),
    )
    return agg.select(
        "outstanding_ar",
        "ar_over_90",
        F.when(F.col("outstanding_ar") != 0, C.fraction("ar_over_90", "outstanding_ar")).alias(
            "over_90_share"
        ),
        "open_claims",
    )


def unappealed_by_payer(w: Warehouse) -> DataFrame:
    records = w.denied_claims.where(F.col("appeal_status") == policy.NOT_APPEALED)
    grouped = records.groupBy("payer_id").agg(
        F.count(F.lit(1)).alias("unappealed_count"),
        F.sum("denied_amount").alias("unappealed_denied"),
    )
    return (
        grouped.join(w.payers.select("payer_id", "payer_name"), "payer_id")
        .select("payer_id", "payer_name", "unappealed_count", "unappealed_denied")
        .orderBy(F.col("unappealed_denied").desc(), "payer_id")
    )


# Reference SQL (DuckDB), over the warehouse CTEs of claimflow.operators.derive,
# for the default slicing by payer_id without a filter.

FINANCIAL_MEASURES_SQL = """
SELECT payer_id, sum(billed_amount) AS total_billed, sum(paid_amount) AS total_paid,
    sum(outstanding_amount) FILTER (WHERE is_open) AS outstanding_ar,
    sum(outstanding_amount) FILTER (WHERE is_open AND (is_denied OR claim_age_days > 60)) AS revenue_at_risk,
    sum(outstanding_amount) FILTER (WHERE is_open AND claim_age_days > 90) AS ar_over_90,
    CASE WHEN sum(billed_amount) = 0 THEN NULL
         ELSE CAST(sum(paid_amount) AS DOUBLE) / CAST(sum(billed_amount) AS DOUBLE) END AS paid_to_billed
FROM wc GROUP BY payer_id
"""

QUALITY_MEASURES_SQL = """
SELECT c.payer_id, count(*) AS total_claims,
    count(*) FILTER (WHERE is_denied) / count(*) AS denial_rate,
    count(*) FILTER (WHERE NOT is_denied AND claim_status IN ('Paid', 'Closed') AND is_paid) / count(*)
        AS clean_claim_rate,
    any_value(l.lag) AS avg_days_to_payment
FROM wc c LEFT JOIN (SELECT payer_id, avg(days_to_payment) AS lag FROM pay_facts GROUP BY payer_id) l
    ON c.payer_id = l.payer_id
GROUP BY c.payer_id
"""

DENIAL_MEASURES_SQL = """
SELECT c.payer_id, sum(d.denied_amount) AS total_denied,
    count(*) FILTER (WHERE coalesce(r.preventable_flag, false)) / count(*) AS preventable_denial_rate,
    count(*) FILTER (WHERE d.appeal_status = 'Appeal Resolved') AS appeals_resolved,
    CASE WHEN count(*) FILTER (WHERE d.appeal_status = 'Appeal Resolved') = 0 THEN NULL
         ELSE count(*) FILTER (WHERE d.appeal_status = 'Appeal Resolved'
                               AND d.appeal_outcome IN ('Overturned', 'Partially Overturned'))
              / count(*) FILTER (WHERE d.appeal_status = 'Appeal Resolved') END AS appeal_success_rate,
    sum(d.recovered_amount) AS recovered, sum(d.denied_amount) - sum(d.recovered_amount) AS net_denial_exposure
FROM denial_facts d JOIN wc c ON d.claim_id = c.claim_id
LEFT JOIN denial_reasons r ON d.denial_reason_id = r.denial_reason_id
GROUP BY c.payer_id
"""

TASK_MEASURES_SQL = """
SELECT c.payer_id, count(*) FILTER (WHERE t.status IN ('Open', 'In Progress')) AS open_tasks,
    count(*) FILTER (WHERE t.status IN ('Open', 'In Progress') AND t.due_date < DATE '{as_of}') AS overdue_tasks,
    count(*) FILTER (WHERE t.status = 'Completed') AS completed_tasks,
    avg(date_diff('day', t.created_date, t.closed_date))
        FILTER (WHERE t.status = 'Completed' AND t.closed_date IS NOT NULL) AS avg_time_to_close
FROM followup_tasks t JOIN wc c ON t.claim_id = c.claim_id
GROUP BY c.payer_id
"""

DENIAL_RATE_MOM_SQL = """
WITH m AS (
    SELECT payer_id, CAST(year(claim_submission_date) AS INTEGER) AS year,
        CAST(month(claim_submission_date) AS INTEGER) AS month,
        count(*) FILTER (WHERE is_denied) / count(*) AS denial_rate
    FROM wc WHERE claim_submission_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT m.payer_id, m.year, m.month, m.denial_rate, p.denial_rate AS prev_month_rate,
    m.denial_rate - p.denial_rate AS rate_change
FROM m LEFT JOIN m p ON m.payer_id = p.payer_id AND p.year * 12 + p.month = m.year * 12 + m.month - 1
"""

PAYER_RISK_MEASURE_SQL = """
WITH f AS (
    SELECT c.payer_id, count(*) FILTER (WHERE c.is_denied) / count(*) AS dr,
        (SELECT avg(days_to_payment) FROM pay_facts l WHERE l.payer_id = c.payer_id) AS lag,
        coalesce(CASE WHEN coalesce(sum(outstanding_amount) FILTER (WHERE is_open), 0) > 0
             THEN CAST(sum(outstanding_amount) FILTER (WHERE is_open AND claim_age_days > 90) AS DOUBLE)
                  / CAST(sum(outstanding_amount) FILTER (WHERE is_open) AS DOUBLE)
             ELSE 0.0 END, 0.0) AS share
    FROM wc c GROUP BY c.payer_id)
SELECT payer_id,
    0.5 * coalesce(CASE WHEN max(dr) OVER () > 0 THEN dr / max(dr) OVER () ELSE 0.0 END, 0.0)
    + 0.3 * coalesce(CASE WHEN max(lag) OVER () > 0 THEN lag / max(lag) OVER () ELSE 0.0 END, 0.0)
    + 0.2 * coalesce(CASE WHEN max(share) OVER () > 0 THEN share / max(share) OVER () ELSE 0.0 END, 0.0)
        AS risk_score
FROM f
"""

PRIORITY_MEASURES_SQL = """
WITH {scored}
SELECT payer_id, count(*) FILTER (WHERE tier = 'Critical') AS critical_claims,
    count(*) FILTER (WHERE tier = 'High') AS high_claims,
    sum(outstanding_amount) FILTER (WHERE tier IN ('Critical', 'High')) AS critical_high_outstanding,
    avg(score) AS average_priority_score
FROM scored WHERE is_open GROUP BY payer_id
""".replace("{scored}", S.SCORED_CTE_SQL.strip())

TOP_PAYERS_BY_DENIED_SQL = """
SELECT c.payer_id, p.payer_name, count(*) AS denial_count, sum(d.denied_amount) AS total_denied
FROM denial_facts d JOIN wc c ON d.claim_id = c.claim_id LEFT JOIN payers p ON c.payer_id = p.payer_id
GROUP BY c.payer_id, p.payer_name ORDER BY total_denied DESC, c.payer_id LIMIT 5
"""

RISK_BY_FACILITY_SQL = """
SELECT c.facility_id, f.facility_name, count(*) FILTER (WHERE c.is_open) AS open_claims,
    coalesce(sum(c.outstanding_amount) FILTER (WHERE c.is_open AND (c.is_denied OR c.claim_age_days > 60)), 0)
        AS revenue_at_risk
FROM wc c JOIN facilities f ON c.facility_id = f.facility_id
GROUP BY c.facility_id, f.facility_name
"""

CLAIM_STATUS_DISTRIBUTION_SQL = f"""
SELECT claim_status, count(*) AS claim_count, sum(billed_amount) AS billed,
    {_pct("count(*)", "sum(count(*)) OVER ()")} AS pct_of_claims
FROM wc GROUP BY claim_status
"""

AR_OVERVIEW_SQL = """
SELECT sum(outstanding_amount) FILTER (WHERE is_open) AS outstanding_ar,
    sum(outstanding_amount) FILTER (WHERE is_open AND claim_age_days > 90) AS ar_over_90,
    CASE WHEN coalesce(sum(outstanding_amount) FILTER (WHERE is_open), 0) = 0 THEN NULL
         ELSE CAST(sum(outstanding_amount) FILTER (WHERE is_open AND claim_age_days > 90) AS DOUBLE)
              / CAST(sum(outstanding_amount) FILTER (WHERE is_open) AS DOUBLE) END AS over_90_share,
    count(*) FILTER (WHERE is_open) AS open_claims
FROM wc
"""

UNAPPEALED_BY_PAYER_SQL = """
SELECT c.payer_id, p.payer_name, count(*) AS unappealed_count, sum(d.denied_amount) AS unappealed_denied
FROM denial_facts d JOIN wc c ON d.claim_id = c.claim_id JOIN payers p ON c.payer_id = p.payer_id
WHERE d.appeal_status = 'Not Appealed'
GROUP BY c.payer_id, p.payer_name
"""

DENIAL_REASON_DETAIL_SQL = """
SELECT r.denial_reason_id, r.denial_category, r.denial_code, r.denial_description, count(*) AS denial_count,
    sum(d.denied_amount) AS denied_amount, sum(d.recovered_amount) AS recovered_amount,
    sum(d.denied_amount) - sum(d.recovered_amount) AS net_amount
FROM denial_facts d JOIN denial_reasons r ON d.denial_reason_id = r.denial_reason_id
GROUP BY r.denial_reason_id, r.denial_category, r.denial_code, r.denial_description
"""

PREVENTABLE_MIX_BY_MONTH_SQL = """
SELECT CAST(year(c.claim_submission_date) AS INTEGER) AS year, CAST(month(c.claim_submission_date) AS INTEGER) AS month,
    count(*) FILTER (WHERE r.preventable_flag) AS preventable_denials,
    count(*) FILTER (WHERE NOT r.preventable_flag) AS other_denials,
    count(*) FILTER (WHERE r.preventable_flag) / count(*) AS preventable_share,
    count(*) FILTER (WHERE NOT r.preventable_flag) / count(*) AS other_share
FROM denial_facts d JOIN wc c ON d.claim_id = c.claim_id JOIN denial_reasons r ON d.denial_reason_id = r.denial_reason_id
GROUP BY 1, 2
"""

TOP_CATEGORY_TREND_SQL = """
WITH rec AS (
    SELECT r.denial_category, c.claim_submission_date
    FROM denial_facts d JOIN wc c ON d.claim_id = c.claim_id
    JOIN denial_reasons r ON d.denial_reason_id = r.denial_reason_id),
top AS (SELECT denial_category FROM rec GROUP BY 1 ORDER BY count(*) DESC, denial_category LIMIT 4)
SELECT denial_category, CAST(year(claim_submission_date) AS INTEGER) AS year,
    CAST(month(claim_submission_date) AS INTEGER) AS month, count(*) AS denial_count
FROM rec WHERE denial_category IN (SELECT denial_category FROM top)
GROUP BY 1, 2, 3
"""

RECOVERABLE_REVENUE_MEASURE_SQL = """
WITH {scored},
ranked AS (
    SELECT wc.payer_id, greatest(coalesce(wc.outstanding_amount, 0), 0) AS balance,
        rank() OVER (PARTITION BY wc.payer_id ORDER BY s.score DESC) AS place
    FROM wc JOIN scored s ON wc.claim_id = s.claim_id WHERE wc.is_open)
SELECT payer_id, count(*) AS selected_claim_count, sum(balance) AS at_risk_base,
    round(sum(balance) * 0.40, 2) AS estimated_recoverable_revenue
FROM ranked WHERE place <= 50 GROUP BY payer_id
""".replace("{scored}", S.SCORED_CTE_SQL.strip())
