"""Denial and appeal analytics over the denial records.

Records are aggregated to the report grain first and only then joined to the
small reason, payer and facility tables, so the join inputs are a handful of
rows per group; where a claim attribute is needed (payer, submission month), it
comes from the row that carries both the claim and its record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow import policy
from claimflow.functions import columns as C
from claimflow.operators import derive
from claimflow.operators.derive import sql_pct as _pct
from claimflow.plans.warehouse import Warehouse


def _rate_columns(total: str = "total_claims", denied: str = "denied_claims"):
    return C.pct(denied, total).alias("denial_rate_pct")


def denial_pareto(w: Warehouse) -> DataFrame:
    grouped = (
        w.denial_facts.groupBy("denial_reason_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("denied_amount").alias("_amt"))
        .join(w.denial_reasons.select("denial_reason_id", "denial_category", "denial_code"), "denial_reason_id")
        .groupBy("denial_category", "denial_code")
        .agg(F.sum("_n").alias("denial_count"), F.sum("_amt").cast("decimal(22,2)").alias("denied_amount"))
    )
    total = F.sum("denial_count").over(Window.partitionBy())
    return grouped.select(
        "denial_category",
        "denial_code",
        "denial_count",
        "denied_amount",
        C.pct(F.col("denial_count"), total).alias("pct_of_denials"),
    ).orderBy(F.col("denial_count").desc(), "denial_code")


def claim_counts_by(w: Warehouse, key: str) -> DataFrame:
    return w.claims.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.count_if(F.col("is_denied")).alias("denied_claims"),
    )


def denial_rate_by_payer(w: Warehouse) -> DataFrame:
    counts = claim_counts_by(w, "payer_id")
    joined = counts.join(w.payers.select("payer_id", "payer_name", "payer_type"), "payer_id", "left")
    return joined.select(
        "payer_id", "payer_name", "payer_type", "total_claims", "denied_claims", _rate_columns()
    ).orderBy(
        (F.col("denied_claims") / F.col("total_claims")).desc(), "payer_id"
    )


def denial_rate_by_facility(w: Warehouse) -> DataFrame:
    counts = claim_counts_by(w, "facility_id")
    joined = counts.join(
        w.facilities.select("facility_id", "facility_name", "facility_type", "region"), "facility_id"
    )
    return joined.select(
        "facility_id",
        "facility_name",
        "facility_type",
        "region",
        "total_claims",
        "denied_claims",
        _rate_columns(),
    ).orderBy((F.col("denied_claims") / F.col("total_claims")).desc(), "facility_id")


def denial_rate_by_provider(w: Warehouse, min_claims: int = 20, k: int = 15) -> DataFrame:
    counts = claim_counts_by(w, "provider_id").where(F.col("total_claims") >= min_claims)
    providers = w.providers.select("provider_id", "provider_name", "specialty", "facility_id")
    joined = counts.join(providers, "provider_id").join(
        w.facilities.select("facility_id", "facility_name"), "facility_id"
    )
    ranked = joined.orderBy(
        (F.col("denied_claims") / F.col("total_claims")).desc(), "provider_id"
    ).limit(k)
    return ranked.select(
        "provider_id",
        "provider_name",
        "specialty",
        "facility_name",
        "total_claims",
        "denied_claims",
        _rate_columns(),
    )


def _category_sums(w: Warehouse) -> DataFrame:
    per_reason = w.denial_facts.groupBy("denial_reason_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("denied_amount").alias("_denied"),
        F.sum("recovered_amount").alias("_recovered"),
    )
    return per_reason.join(w.denial_reasons, "denial_reason_id")


def denied_amount_by_category(w: Warehouse) -> DataFrame:
    grouped = _category_sums(w).groupBy("denial_category").agg(
        F.sum("_n").alias("denial_count"),
        F.sum("_denied").cast("decimal(22,2)").alias("denied_amount"),
        F.sum("_recovered").cast("decimal(22,2)").alias("recovered_amount"),
    )
    return grouped.select(
        "denial_category",
        "denial_count",
        "denied_amount",
        "recovered_amount",
        (F.col("denied_amount") - F.col("recovered_amount")).cast("decimal(23,2)").alias("net_at_risk"),
    ).orderBy(F.col("net_at_risk").desc(), "denial_category")


def preventable_denials(w: Warehouse) -> DataFrame:
    sums = _category_sums(w).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_denials"),
        F.coalesce(F.sum(F.when(F.col("preventable_flag"), F.col("_n"))), F.lit(0))
        .cast("long")
        .alias("preventable_denials"),
        F.sum(F.when(F.col("preventable_flag"), F.col("_denied")))
        .cast("decimal(22,2)")
        .alias("preventable_denied_amount"),
    )
    return sums.select(
        "total_denials",
        "preventable_denials",
        C.pct("preventable_denials", "total_denials").alias("preventable_pct"),
        "preventable_denied_amount",
    )


def appeal_funnel(w: Warehouse) -> DataFrame:
    resolved = F.col("appeal_status") == policy.APPEAL_RESOLVED
    agg = w.denial_facts.agg(
        F.count(F.lit(1)).alias("total_denials"),
        F.count_if(F.col("appeal_status") != policy.NOT_APPEALED).alias("appeals_submitted"),
        F.count_if(resolved).alias("appeals_resolved"),
        F.count_if(resolved & F.col("appeal_outcome").isin(*policy.WON_OUTCOMES)).alias("appeals_won"),
    )
    return agg.select(
        "total_denials",
        "appeals_submitted",
        "appeals_resolved",
        "appeals_won",
        C.pct("appeals_won", "appeals_resolved").alias("appeal_success_pct"),
    )


def total_recovered(w: Warehouse) -> DataFrame:
    """Sum of recovered_amount over all denial records."""
    return w.denial_facts.agg(F.sum("recovered_amount").alias("total_recovered"))


def recovery_by_payer(w: Warehouse) -> DataFrame:
    grouped = w.denied_claims.groupBy("payer_id").agg(
        F.count(F.lit(1)).alias("denial_count"),
        F.sum("denied_amount").alias("denied_amount"),
        F.sum("recovered_amount").alias("recovered_amount"),
    )
    joined = grouped.join(w.payers.select("payer_id", "payer_name"), "payer_id")
    return joined.select(
        "payer_id",
        "payer_name",
        "denial_count",
        "denied_amount",
        "recovered_amount",
        C.pct("recovered_amount", "denied_amount", scale=2).alias("recovery_rate_pct"),
    ).orderBy(F.col("recovered_amount").desc(), "payer_id")


def monthly_denials_by_category(w: Warehouse) -> DataFrame:
    per_reason = (
        w.denial_facts.withColumns({"year": F.year("denial_date"), "month": F.month("denial_date")})
        .groupBy("year", "month", "denial_reason_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("denied_amount").alias("_amt"))
    )
    return (
        per_reason.join(w.denial_reasons.select("denial_reason_id", "denial_category"), "denial_reason_id")
        .groupBy("year", "month", "denial_category")
        .agg(
            F.sum("_n").alias("denial_count"),
            F.sum("_amt").cast("decimal(22,2)").alias("denied_amount"),
        )
    )


def unappealed_denials(w: Warehouse, days: int = 20) -> DataFrame:
    since = C.days_between(C.date_lit(w.as_of), "denial_date")
    # All records are numbered, so that a denial has the same id in every report.
    records = derive.denial_records(w.denied_claims, "payer_id", "claim_status").where(
        (F.col("appeal_status") == policy.NOT_APPEALED) & (since > days)
    ).withColumn("days_since_denial", since)
    joined = (
        records.join(w.payers.select("payer_id", "payer_name"), "payer_id")
        .join(w.denial_reasons.select("denial_reason_id", "denial_category"), "denial_reason_id")
    )
    return joined.select(
        "denial_id",
        "claim_id",
        "payer_name",
        "denial_category",
        "denial_date",
        "days_since_denial",
        "denied_amount",
        "claim_status",
    ).orderBy(F.col("denied_amount").desc(), "denial_id")


def denial_worklist(
    w: Warehouse,
    category: str | None = None,
    appeal_status: str | None = None,
    limit: int = 100,
    offset: int = 0,
) -> DataFrame:
    """A filtered page of denials, largest first, with the total match count."""
    limit = C.page_limit(limit, policy.MAX_LIST_PAGE)
    offset = max(0, int(offset))
    rows = (
        derive.denial_records(w.denied_claims, "payer_id", "facility_id", "claim_status", "outstanding_amount")
        .join(
            w.denial_reasons.select("denial_reason_id", "denial_code", "denial_category"),
            "denial_reason_id",
            "left",
        )
        .join(w.payers.select("payer_id", "payer_name"), "payer_id", "left")
        .join(w.facilities.select("facility_id", "facility_name"), "facility_id", "left")
    )
    if category:
        rows = rows.where(F.col("denial_category") == category)
    if appeal_status:
        rows = rows.where(F.col("appeal_status") == appeal_status)
    total = rows.agg(F.count(F.lit(1)).alias("total_matching"))
    page = rows.orderBy(F.col("denied_amount").desc(), "denial_id").offset(offset).limit(limit)
    return C.combine_rows(
        page.select(
            "denial_id",
            "claim_id",
            "denial_date",
            "denial_code",
            "denial_category",
            "denied_amount",
            "appeal_status",
            "appeal_outcome",
            "recovered_amount",
            "payer_name",
            "facility_name",
            "claim_status",
            "outstanding_amount",
        ),
        total,
    ).orderBy(F.col("denied_amount").desc(), "denial_id")


# Reference SQL (DuckDB), over the warehouse CTEs of claimflow.operators.derive.

DENIAL_PARETO_SQL = f"""
SELECT r.denial_category, r.denial_code, count(*) AS denial_count, sum(d.denied_amount) AS denied_amount,
    {_pct("count(*)", "sum(count(*)) OVER ()")} AS pct_of_denials
FROM denial_facts d JOIN denial_reasons r ON d.denial_reason_id = r.denial_reason_id
GROUP BY r.denial_category, r.denial_code
"""

DENIAL_RATE_BY_PAYER_SQL = f"""
SELECT c.payer_id, p.payer_name, p.payer_type, count(*) AS total_claims,
    count(*) FILTER (WHERE c.is_denied) AS denied_claims,
    {_pct("count(*) FILTER (WHERE c.is_denied)", "count(*)")} AS denial_rate_pct
FROM wc c LEFT JOIN payers p ON c.payer_id = p.payer_id
GROUP BY c.payer_id, p.payer_name, p.payer_type
"""

DENIAL_RATE_BY_FACILITY_SQL = f"""
SELECT c.facility_id, f.facility_name, f.facility_type, f.region, count(*) AS total_claims,
    count(*) FILTER (WHERE c.is_denied) AS denied_claims,
    {_pct("count(*) FILTER (WHERE c.is_denied)", "count(*)")} AS denial_rate_pct
FROM wc c JOIN facilities f ON c.facility_id = f.facility_id
GROUP BY c.facility_id, f.facility_name, f.facility_type, f.region
"""

DENIAL_RATE_BY_PROVIDER_SQL = f"""
WITH per AS (
    SELECT provider_id, count(*) AS total_claims, count(*) FILTER (WHERE is_denied) AS denied_claims
    FROM wc GROUP BY provider_id HAVING count(*) >= 20)
SELECT per.provider_id, d.provider_name, d.specialty, f.facility_name, per.total_claims, per.denied_claims,
    {_pct("per.denied_claims", "per.total_claims")} AS denial_rate_pct
FROM per JOIN directory d ON per.provider_id = d.provider_id JOIN facilities f ON d.facility_id = f.facility_id
ORDER BY per.denied_claims / per.total_claims DESC, per.provider_id
LIMIT 15
"""

DENIED_AMOUNT_BY_CATEGORY_SQL = """
SELECT r.denial_category, count(*) AS denial_count, sum(d.denied_amount) AS denied_amount,
    sum(d.recovered_amount) AS recovered_amount, sum(d.denied_amount) - sum(d.recovered_amount) AS net_at_risk
FROM denial_facts d JOIN denial_reasons r ON d.denial_reason_id = r.denial_reason_id
GROUP BY r.denial_category
"""

PREVENTABLE_DENIALS_SQL = f"""
SELECT count(*) AS total_denials, count(*) FILTER (WHERE r.preventable_flag) AS preventable_denials,
    {_pct("count(*) FILTER (WHERE r.preventable_flag)", "count(*)")} AS preventable_pct,
    sum(d.denied_amount) FILTER (WHERE r.preventable_flag) AS preventable_denied_amount
FROM denial_facts d JOIN denial_reasons r ON d.denial_reason_id = r.denial_reason_id
"""

APPEAL_FUNNEL_SQL = f"""
SELECT count(*) AS total_denials,
    count(*) FILTER (WHERE appeal_status <> 'Not Appealed') AS appeals_submitted,
    count(*) FILTER (WHERE appeal_status = 'Appeal Resolved') AS appeals_resolved,
    count(*) FILTER (WHERE appeal_status = 'Appeal Resolved'
                     AND appeal_outcome IN ('Overturned', 'Partially Overturned')) AS appeals_won,
    {_pct("count(*) FILTER (WHERE appeal_status = 'Appeal Resolved' AND appeal_outcome IN ('Overturned', 'Partially Overturned'))",
          "count(*) FILTER (WHERE appeal_status = 'Appeal Resolved')")} AS appeal_success_pct
FROM denial_facts
"""

RECOVERY_BY_PAYER_SQL = f"""
SELECT c.payer_id, p.payer_name, count(*) AS denial_count, sum(d.denied_amount) AS denied_amount,
    sum(d.recovered_amount) AS recovered_amount,
    {_pct("sum(d.recovered_amount)", "sum(d.denied_amount)", cents=True)} AS recovery_rate_pct
FROM denial_facts d JOIN wc c ON d.claim_id = c.claim_id JOIN payers p ON c.payer_id = p.payer_id
GROUP BY c.payer_id, p.payer_name
"""

MONTHLY_DENIALS_BY_CATEGORY_SQL = """
SELECT CAST(year(d.denial_date) AS INTEGER) AS year, CAST(month(d.denial_date) AS INTEGER) AS month,
    r.denial_category, count(*) AS denial_count, sum(d.denied_amount) AS denied_amount
FROM denial_facts d JOIN denial_reasons r ON d.denial_reason_id = r.denial_reason_id
GROUP BY 1, 2, 3
"""

UNAPPEALED_DENIALS_SQL = """
SELECT d.denial_id, d.claim_id, p.payer_name, r.denial_category, d.denial_date,
    CAST(date_diff('day', d.denial_date, DATE '{as_of}') AS INTEGER) AS days_since_denial,
    d.denied_amount, c.claim_status
FROM denial_records d JOIN wc c ON d.claim_id = c.claim_id JOIN payers p ON c.payer_id = p.payer_id
JOIN denial_reasons r ON d.denial_reason_id = r.denial_reason_id
WHERE d.appeal_status = 'Not Appealed' AND date_diff('day', d.denial_date, DATE '{as_of}') > 20
"""

DENIAL_WORKLIST_SQL = """
WITH m AS (
    SELECT d.denial_id, d.claim_id, d.denial_date, r.denial_code, r.denial_category, d.denied_amount,
        d.appeal_status, d.appeal_outcome, d.recovered_amount, p.payer_name, f.facility_name, c.claim_status,
        c.outstanding_amount
    FROM denial_records d LEFT JOIN denial_reasons r ON d.denial_reason_id = r.denial_reason_id
    LEFT JOIN wc c ON d.claim_id = c.claim_id LEFT JOIN payers p ON c.payer_id = p.payer_id
    LEFT JOIN facilities f ON c.facility_id = f.facility_id)
SELECT *, (SELECT count(*) FROM m) AS total_matching FROM m
ORDER BY denied_amount DESC, denial_id LIMIT 100
"""
