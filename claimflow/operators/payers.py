"""Payer performance: volume, payment speed, denials, receivables and risk.

Each fact is aggregated per payer on its own (partial aggregation absorbs the
uneven payer volumes) and only the per-payer rows are joined, so a payer's
claims are never multiplied by its payments. Normalising and ranking windows
then run over one row per payer.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow import policy
from claimflow.functions import columns as C
from claimflow.operators.derive import sql_pct as _pct
from claimflow.operators import denials as D
from claimflow.plans.warehouse import Warehouse


def _payer_names(w: Warehouse, *cols: str) -> DataFrame:
    return w.payers.select("payer_id", *cols)


def payer_volume(w: Warehouse) -> DataFrame:
    grouped = w.claims.groupBy("payer_id").agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.sum("billed_amount").alias("total_billed"),
        F.sum("paid_amount").alias("total_paid"),
    )
    joined = grouped.join(_payer_names(w, "payer_name", "payer_type", "contract_type"), "payer_id", "left")
    return joined.select(
        "payer_id",
        "payer_name",
        "payer_type",
        "contract_type",
        "total_claims",
        "total_billed",
        "total_paid",
        C.pct("total_paid", "total_billed", scale=2).alias("paid_to_billed_pct"),
    ).orderBy(F.col("total_billed").desc(), "payer_id")


def payment_lag_by_payer(w: Warehouse) -> DataFrame:
    """payment_count, lag sum and exact median / p90 of days_to_payment per payer.

    Spark's exact percentile keeps a count per distinct value, so its memory is
    bounded by the number of distinct lags, not by the number of payments.
    """
    return w.payment_facts.groupBy("payer_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum("days_to_payment").alias("_lag_sum"),
        F.percentile(F.col("days_to_payment"), F.array(F.lit(0.5), F.lit(0.9))).alias("_pcts"),
    )


def payer_payment_speed(w: Warehouse) -> DataFrame:
    lags = payment_lag_by_payer(w).join(_payer_names(w, "payer_name"), "payer_id", "left")
    return lags.select(
        "payer_id",
        "payer_name",
        "payment_count",
        C.mean_rounded("_lag_sum", "payment_count", 1).alias("avg_days_to_payment"),
        F.col("_pcts")[0].alias("median_days"),
        F.col("_pcts")[1].alias("p90_days"),
    ).orderBy(F.col("avg_days_to_payment").desc(), "payer_id")


def approx_payment_lag_quantiles(w: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Approximate median and p90 lag per payer from mergeable quantile sketches."""
    return w.payment_facts.groupBy("payer_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.percentile_approx("days_to_payment", [0.5, 0.9], accuracy).alias("_q"),
    ).select(
        "payer_id",
        "payment_count",
        F.col("_q")[0].cast("int").alias("approx_median_days"),
        F.col("_q")[1].cast("int").alias("approx_p90_days"),
    )


def denial_sums_by_payer(w: Warehouse) -> DataFrame:
    return w.denied_claims.groupBy("payer_id").agg(
        F.sum("denied_amount").alias("denied_amount"),
        F.sum("recovered_amount").alias("recovered_amount"),
    )


def payer_denial_behavior(w: Warehouse) -> DataFrame:
    sums = w.posted.groupBy("payer_id").agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.count_if(F.col("is_denied")).alias("denied_claims"),
        F.sum("_r_denied_amount").alias("denied_amount"),
        F.sum("_r_recovered_amount").alias("recovered_amount"),
    )
    joined = sums.join(_payer_names(w, "payer_name"), "payer_id", "left")
    return joined.select(
        "payer_id",
        "payer_name",
        "total_claims",
        "denied_claims",
        C.pct("denied_claims", "total_claims").alias("denial_rate_pct"),
        "denied_amount",
        "recovered_amount",
    ).orderBy("payer_id")


def receivables_by_payer(w: Warehouse) -> DataFrame:
    return w.claims.groupBy("payer_id").agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.count_if(F.col("is_denied")).alias("denied_claims"),
        F.sum("billed_amount").alias("total_billed"),
        F.sum("paid_amount").alias("total_paid"),
        F.count_if(F.col("is_open")).alias("open_claims"),
        F.sum(F.when(F.col("is_open"), F.col("outstanding_amount"))).alias("outstanding_ar"),
        F.sum(
            F.when(F.col("is_open") & (F.col("claim_age_days") > 90), F.col("outstanding_amount"))
        ).alias("ar_over_90"),
    )


def payer_outstanding(w: Warehouse) -> DataFrame:
    joined = receivables_by_payer(w).join(_payer_names(w, "payer_name"), "payer_id", "left")
    return joined.select(
        "payer_id", "payer_name", "open_claims", "outstanding_ar", "ar_over_90"
    ).orderBy(F.col("outstanding_ar").desc_nulls_last(), "payer_id")


def _normalised(col: str) -> F.Column:
    top = F.max(col).over(Window.partitionBy())
    return F.when(top > 0, F.col(col) / top).otherwise(F.lit(0.0))


def risk_factors(w: Warehouse, default_lag: float | None = policy.DEFAULT_LAG_DAYS) -> DataFrame:
    """Denial rate, mean lag and over-90 share per payer with claims."""
    ar = receivables_by_payer(w)
    lags = payment_lag_by_payer(w).select("payer_id", "payment_count", "_lag_sum")
    joined = ar.join(lags, "payer_id", "left")
    lag = F.col("_lag_sum") / F.col("payment_count")
    if default_lag is not None:
        lag = F.coalesce(lag, F.lit(float(default_lag)))
    share = F.when(
        F.coalesce(F.col("outstanding_ar"), F.lit(0)) > 0,
        F.col("ar_over_90").cast("double") / F.col("outstanding_ar").cast("double"),
    ).otherwise(F.lit(0.0))
    return joined.withColumns(
        {
            "denial_rate": F.col("denied_claims") / F.col("total_claims"),
            "avg_lag": lag.cast("double"),
            "over_90_share": F.coalesce(share, F.lit(0.0)),
        }
    )


def with_risk_score(factors: DataFrame, weights=policy.RISK_WEIGHTS) -> DataFrame:
    w1, w2, w3 = weights
    score = (
        F.lit(float(w1)) * _normalised("denial_rate")
        + F.lit(float(w2)) * F.coalesce(_normalised("avg_lag"), F.lit(0.0))
        + F.lit(float(w3)) * _normalised("over_90_share")
    )
    return factors.withColumn("_raw_score", score)


def payer_risk_ranking(w: Warehouse, weights=policy.RISK_WEIGHTS) -> DataFrame:
    scored = with_risk_score(risk_factors(w), weights)
    ranked = scored.withColumn(
        "risk_rank", F.rank().over(Window.orderBy(F.col("_raw_score").desc()))
    )
    joined = ranked.join(_payer_names(w, "payer_name"), "payer_id", "left")
    return joined.select(
        "payer_id",
        "payer_name",
        "denial_rate",
        "avg_lag",
        "over_90_share",
        F.round("_raw_score", 3).alias("risk_score"),
        F.col("risk_rank").cast("int").alias("risk_rank"),
    ).orderBy("risk_rank", "payer_id")


def payer_escalations(w: Warehouse, threshold: float = policy.RULE4_DENIAL_RATE) -> DataFrame:
    counts = D.claim_counts_by(w, "payer_id").where(
        F.col("denied_claims").cast("decimal(38,10)")
        > C.dec_lit(threshold) * F.col("total_claims").cast("decimal(38,10)")
    )
    joined = counts.join(_payer_names(w, "payer_name"), "payer_id", "left")
    return joined.select(
        "payer_id",
        "payer_name",
        "total_claims",
        "denied_claims",
        C.pct("denied_claims", "total_claims").alias("denial_rate_pct"),
    ).orderBy((F.col("denied_claims") / F.col("total_claims")).desc(), "payer_id")


def category_counts_by_payer(w: Warehouse) -> DataFrame:
    records = w.denied_claims.join(
        w.denial_reasons.select("denial_reason_id", "denial_category"), "denial_reason_id"
    )
    return records.groupBy("payer_id", "denial_category").agg(
        F.count(F.lit(1)).alias("denial_count"),
        F.sum("denied_amount").alias("denied_amount"),
    )


def payer_top_denial_reasons(w: Warehouse, k: int = 3) -> DataFrame:
    counts = category_counts_by_payer(w)
    ranked = counts.withColumn(
        "reason_rank",
        F.row_number().over(
            Window.partitionBy("payer_id").orderBy(F.col("denial_count").desc(), "denial_category")
        ),
    ).where(F.col("reason_rank") <= k)
    joined = ranked.join(_payer_names(w, "payer_name"), "payer_id")
    return joined.select(
        "payer_id",
        "payer_name",
        F.col("reason_rank").cast("int").alias("reason_rank"),
        "denial_category",
        "denial_count",
        "denied_amount",
    ).orderBy("payer_id", "reason_rank")


def payer_scorecards(w: Warehouse, payer_id: int | None = None, k: int = 3) -> DataFrame:
    """One scorecard per payer with claims; an optional payer is filtered after ranking."""
    factors = with_risk_score(risk_factors(w))
    lag = payment_lag_by_payer(w).select(
        "payer_id", C.mean_rounded("_lag_sum", "payment_count", 1).alias("avg_days_to_payment")
    )
    recovered = denial_sums_by_payer(w).select("payer_id", "recovered_amount")
    top = payer_top_denial_reasons(w, k).groupBy("payer_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct("reason_rank", "denial_category", "denial_count", "denied_amount")
            )
        ).alias("_top")
    )
    zero = F.lit(0).cast("decimal(22,2)")
    card = (
        factors.join(lag, "payer_id", "left")
        .join(recovered, "payer_id", "left")
        .join(top, "payer_id", "left")
        .join(_payer_names(w, "payer_name", "payer_type"), "payer_id", "left")
        .withColumn("risk_score", F.round("_raw_score", 3))
    )
    card = card.withColumn(
        "risk_rank", F.rank().over(Window.orderBy(F.col("risk_score").desc())).cast("int")
    )
    out = card.select(
        "payer_id",
        "payer_name",
        "payer_type",
        "total_claims",
        "total_billed",
        "total_paid",
        "denied_claims",
        C.pct("denied_claims", "total_claims").alias("denial_rate_pct"),
        "avg_days_to_payment",
        F.coalesce("outstanding_ar", zero).cast("decimal(22,2)").alias("outstanding_ar"),
        F.coalesce("ar_over_90", zero).cast("decimal(22,2)").alias("ar_over_90"),
        F.coalesce("recovered_amount", zero).cast("decimal(22,2)").alias("recovered_amount"),
        "risk_score",
        "risk_rank",
        F.coalesce(
            F.transform(
                "_top",
                lambda r: F.struct(
                    r["denial_category"].alias("denial_category"),
                    r["denial_count"].alias("denial_count"),
                    r["denied_amount"].cast("decimal(22,2)").alias("denied_amount"),
                ),
            ),
            F.array().cast(
                "array<struct<denial_category:string,denial_count:bigint,denied_amount:decimal(22,2)>>"
            ),
        ).alias("top_reasons"),
    )
    if payer_id is not None:
        out = out.where(F.col("payer_id") == int(payer_id))
    return out.orderBy("risk_rank", "payer_id")


def payer_risk_bands(w: Warehouse) -> DataFrame:
    from claimflow.operators.rules import payer_alert_generation

    cards = payer_scorecards(w).select("payer_id", "payer_name", "risk_rank")
    n = F.count(F.lit(1)).over(Window.partitionBy())
    band = (
        F.when(F.col("risk_rank") <= 2, F.lit("Escalate"))
        .when(F.col("risk_rank") <= F.ceil(n / 2), F.lit("Watch"))
        .otherwise(F.lit("Healthy"))
    )
    alerts = payer_alert_generation(w).select("payer_id", F.lit(True).alias("_alert"))
    return (
        cards.withColumn("risk_band", band)
        .join(alerts, "payer_id", "left")
        .select(
            "payer_id",
            "payer_name",
            "risk_rank",
            "risk_band",
            F.coalesce("_alert", F.lit(False)).alias("has_alert"),
        )
        .orderBy("risk_rank", "payer_id")
    )


def payer_focus(w: Warehouse) -> DataFrame:
    cards = payer_scorecards(w)
    picks = []
    for focus, col in (
        ("worst_denial_rate", "denial_rate_pct"),
        ("slowest_payment", "avg_days_to_payment"),
        ("largest_ar", "outstanding_ar"),
    ):
        value = F.col(col).cast("double")
        chosen = cards.where(F.col(col).isNotNull()).agg(
            F.max_by(
                F.struct(F.col("payer_id"), F.col("payer_name"), value.alias("value")),
                F.struct(value, -F.col("risk_rank"), -F.col("payer_id")),
            ).alias("_pick")
        )
        picks.append(
            chosen.where(F.col("_pick").isNotNull()).select(
                F.lit(focus).alias("focus"),
                F.col("_pick.payer_id").alias("payer_id"),
                F.col("_pick.payer_name").alias("payer_name"),
                F.col("_pick.value").alias("value"),
            )
        )
    return picks[0].unionByName(picks[1]).unionByName(picks[2])


LEAST_SHORTFALL = Decimal("0.02")


def underpaid_claims(w: Warehouse) -> DataFrame:
    """Settled claims whose payer has sent less than its contracted portion, reversals counted."""
    settled = w.claims.where("claim_status = 'Paid' or (claim_status = 'Closed' and not is_denied)")
    received = (
        w.table("remittances")
        .select("claim_id", "remit_id", "paid_amount")
        .dropDuplicates(["claim_id", "remit_id"])
        .groupBy("claim_id")
        .agg(F.sum("paid_amount").cast("decimal(22,2)").alias("received_amount"))
    )
    none = F.lit(0).cast("decimal(22,2)")
    expected = F.col("allowed_amount") - F.coalesce("patient_responsibility", F.lit(0))
    return (
        settled.join(received, "claim_id", "left")
        .withColumn("received_amount", F.coalesce("received_amount", none))
        .withColumn("expected_amount", expected.cast("decimal(22,2)"))
        .withColumn("shortfall_amount", (F.col("expected_amount") - F.col("received_amount")).cast("decimal(22,2)"))
        .where(F.col("shortfall_amount") >= F.lit(LEAST_SHORTFALL))
        .join(w.payers.select("payer_id", "payer_name"), "payer_id", "left")
        .select(
            "claim_id",
            "payer_id",
            "payer_name",
            "claim_submission_date",
            "is_denied",
            "patient_responsibility",
            "expected_amount",
            "received_amount",
            "shortfall_amount",
        )
    )


# Reference SQL (DuckDB), over the warehouse CTEs of claimflow.operators.derive.

PAYER_VOLUME_SQL = f"""
SELECT c.payer_id, p.payer_name, p.payer_type, p.contract_type, count(*) AS total_claims,
    sum(billed_amount) AS total_billed, sum(paid_amount) AS total_paid,
    {_pct("sum(paid_amount)", "sum(billed_amount)", cents=True)} AS paid_to_billed_pct
FROM wc c LEFT JOIN payers p ON c.payer_id = p.payer_id
GROUP BY c.payer_id, p.payer_name, p.payer_type, p.contract_type
"""

PAYER_PAYMENT_SPEED_SQL = f"""
SELECT l.payer_id, p.payer_name, count(*) AS payment_count,
    {_pct("sum(days_to_payment)", "count(*)", places=1, factor=1)} AS avg_days_to_payment,
    quantile_cont(days_to_payment, 0.5) AS median_days, quantile_cont(days_to_payment, 0.9) AS p90_days
FROM pay_facts l LEFT JOIN payers p ON l.payer_id = p.payer_id
GROUP BY l.payer_id, p.payer_name
"""

PAYER_DENIAL_BEHAVIOR_SQL = f"""
WITH cnt AS (SELECT payer_id, count(*) AS total_claims, count(*) FILTER (WHERE is_denied) AS denied_claims
             FROM wc GROUP BY payer_id),
den AS (SELECT c.payer_id, sum(d.denied_amount) AS denied_amount, sum(d.recovered_amount) AS recovered_amount
        FROM denial_facts d JOIN wc c ON d.claim_id = c.claim_id GROUP BY c.payer_id)
SELECT cnt.payer_id, p.payer_name, cnt.total_claims, cnt.denied_claims,
    {_pct("cnt.denied_claims", "cnt.total_claims")} AS denial_rate_pct, den.denied_amount, den.recovered_amount
FROM cnt LEFT JOIN den ON cnt.payer_id = den.payer_id LEFT JOIN payers p ON cnt.payer_id = p.payer_id
"""

PAYER_OUTSTANDING_SQL = """
SELECT c.payer_id, p.payer_name, count(*) FILTER (WHERE is_open) AS open_claims,
    sum(outstanding_amount) FILTER (WHERE is_open) AS outstanding_ar,
    sum(outstanding_amount) FILTER (WHERE is_open AND claim_age_days > 90) AS ar_over_90
FROM wc c LEFT JOIN payers p ON c.payer_id = p.payer_id
GROUP BY c.payer_id, p.payer_name
"""

_RISK_FACTORS = """
f AS (
    SELECT c.payer_id,
        count(*) FILTER (WHERE c.is_denied) / count(*) AS denial_rate,
        coalesce((SELECT avg(days_to_payment) FROM pay_facts l WHERE l.payer_id = c.payer_id), {lag}) AS avg_lag,
        coalesce(CASE WHEN coalesce(sum(outstanding_amount) FILTER (WHERE is_open), 0) > 0
             THEN CAST(sum(outstanding_amount) FILTER (WHERE is_open AND claim_age_days > 90) AS DOUBLE)
                  / CAST(sum(outstanding_amount) FILTER (WHERE is_open) AS DOUBLE)
             ELSE 0.0 END, 0.0) AS over_90_share
    FROM wc c GROUP BY c.payer_id),
s AS (
    SELECT *, 0.5 * coalesce(CASE WHEN max(denial_rate) OVER () > 0 THEN denial_rate / max(denial_rate) OVER () ELSE 0.0 END, 0.0)
            + 0.3 * coalesce(CASE WHEN max(avg_lag) OVER () > 0 THEN avg_lag / max(avg_lag) OVER () ELSE 0.0 END, 0.0)
            + 0.2 * coalesce(CASE WHEN max(over_90_share) OVER () > 0 THEN over_90_share / max(over_90_share) OVER () ELSE 0.0 END, 0.0)
            AS raw_score
    FROM f)
"""

PAYER_RISK_RANKING_SQL = """
WITH {factors}
SELECT s.payer_id, p.payer_name, s.denial_rate, s.avg_lag, s.over_90_share, round(s.raw_score, 3) AS risk_score,
    CAST(rank() OVER (ORDER BY s.raw_score DESC) AS INTEGER) AS risk_rank
FROM s LEFT JOIN payers p ON s.payer_id = p.payer_id
""".replace("{factors}", _RISK_FACTORS.replace("{lag}", "60.0").strip())

PAYER_ESCALATIONS_SQL = f"""
SELECT c.payer_id, p.payer_name, count(*) AS total_claims, count(*) FILTER (WHERE c.is_denied) AS denied_claims,
    {_pct("count(*) FILTER (WHERE c.is_denied)", "count(*)")} AS denial_rate_pct
FROM wc c LEFT JOIN payers p ON c.payer_id = p.payer_id
GROUP BY c.payer_id, p.payer_name
HAVING count(*) FILTER (WHERE c.is_denied) * 100 > 20 * count(*)
"""

PAYER_TOP_DENIAL_REASONS_SQL = """
WITH g AS (
    SELECT c.payer_id, r.denial_category, count(*) AS denial_count, sum(d.denied_amount) AS denied_amount
    FROM denial_facts d JOIN wc c ON d.claim_id = c.claim_id
    JOIN denial_reasons r ON d.denial_reason_id = r.denial_reason_id
    GROUP BY c.payer_id, r.denial_category),
r AS (SELECT *, row_number() OVER (PARTITION BY payer_id ORDER BY denial_count DESC, denial_category) AS rn FROM g)
SELECT r.payer_id, p.payer_name, CAST(rn AS INTEGER) AS reason_rank, denial_category, denial_count, denied_amount
FROM r JOIN payers p ON r.payer_id = p.payer_id WHERE rn <= 3
"""

APPROX_PAYMENT_LAG_COUNTS_SQL = """
SELECT payer_id, count(*) AS payment_count FROM pay_facts GROUP BY payer_id
"""

_SCORECARD_CTES = """
{factors},
card AS (
    SELECT s.payer_id, p.payer_name, round(s.raw_score, 3) AS risk_score,
        CAST(rank() OVER (ORDER BY round(s.raw_score, 3) DESC) AS INTEGER) AS risk_rank,
        {rate} AS denial_rate_pct,
        (SELECT {lag} FROM pay_facts l WHERE l.payer_id = s.payer_id) AS avg_days_to_payment,
        (SELECT coalesce(sum(outstanding_amount) FILTER (WHERE is_open), 0) FROM wc c WHERE c.payer_id = s.payer_id)
            AS outstanding_ar
    FROM s LEFT JOIN payers p ON s.payer_id = p.payer_id
    JOIN (SELECT payer_id, count(*) AS n, count(*) FILTER (WHERE is_denied) AS dn FROM wc GROUP BY payer_id) k
        ON s.payer_id = k.payer_id)
""".replace("{factors}", _RISK_FACTORS.replace("{lag}", "60.0").strip()).replace(
    "{rate}", _pct("k.dn", "k.n")
).replace("{lag}", _pct("sum(days_to_payment)", "count(*)", places=1, factor=1))

PAYER_RISK_BANDS_SQL = """
WITH {cards},
alerts AS (SELECT payer_id FROM wc GROUP BY payer_id HAVING count(*) FILTER (WHERE is_denied) * 100 > 20 * count(*))
SELECT payer_id, payer_name, risk_rank,
    CASE WHEN risk_rank <= 2 THEN 'Escalate' WHEN risk_rank <= ceil(count(*) OVER () / 2) THEN 'Watch'
         ELSE 'Healthy' END AS risk_band,
    payer_id IN (SELECT payer_id FROM alerts) AS has_alert
FROM card
""".replace("{cards}", _SCORECARD_CTES.strip())

PAYER_FOCUS_SQL = """
WITH {cards}
SELECT 'worst_denial_rate' AS focus, payer_id, payer_name, CAST(denial_rate_pct AS DOUBLE) AS value FROM (
    SELECT * FROM card WHERE denial_rate_pct IS NOT NULL
    ORDER BY denial_rate_pct DESC, risk_rank, payer_id LIMIT 1)
UNION ALL
SELECT 'slowest_payment', payer_id, payer_name, CAST(avg_days_to_payment AS DOUBLE) FROM (
    SELECT * FROM card WHERE avg_days_to_payment IS NOT NULL
    ORDER BY avg_days_to_payment DESC, risk_rank, payer_id LIMIT 1)
UNION ALL
SELECT 'largest_ar', payer_id, payer_name, CAST(outstanding_ar AS DOUBLE) FROM (
    SELECT * FROM card WHERE outstanding_ar IS NOT NULL ORDER BY outstanding_ar DESC, risk_rank, payer_id LIMIT 1)
""".replace("{cards}", _SCORECARD_CTES.strip())

UNDERPAID_CLAIMS_SQL = """
WITH received AS (
    SELECT claim_id, sum(paid_amount) AS amount
    FROM (SELECT DISTINCT claim_id, remit_id, paid_amount FROM remittances) GROUP BY claim_id),
settled AS (
    SELECT wc.*, allowed_amount - coalesce(patient_responsibility, 0) AS expected_amount,
        coalesce(received.amount, 0) AS received_amount
    FROM wc LEFT JOIN received ON wc.claim_id = received.claim_id
    WHERE claim_status = 'Paid' OR (claim_status = 'Closed' AND NOT is_denied))
SELECT claim_id, s.payer_id, payer_name, claim_submission_date, is_denied, patient_responsibility, expected_amount,
    received_amount, expected_amount - received_amount AS shortfall_amount
FROM settled s LEFT JOIN payers p ON s.payer_id = p.payer_id
WHERE expected_amount - received_amount >= 0.02
"""
