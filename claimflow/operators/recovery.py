"""Portfolio views of open-claim priority and the recoverable-revenue estimate.

The recovery selection is a bounded top-k (at most 1,000 claims, planned as a
per-task top-k), so the estimate aggregates a handful of rows. The scenario
grid takes the largest count once, ranks those rows and sums each grid cell
with conditional aggregates in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow import policy
from claimflow.functions import columns as C
from claimflow.operators import derive
from claimflow.operators import scoring as S
from claimflow.operators.derive import sql_pct as _pct
from claimflow.plans.warehouse import Warehouse

MAX_RECOVERY_CLAIMS = 1000


def open_scored(w: Warehouse) -> DataFrame:
    return S.scored_claims(w).where(F.col("is_open"))


def tier_breakdown_of(spark, scored: DataFrame) -> DataFrame:
    """All five tiers from one global aggregate, zero-filled, Critical first."""
    tier = F.col("priority_tier")
    cols = []
    for i, name in enumerate(policy.PRIORITY_TIERS):
        cols += [
            F.count_if(tier == name).alias(f"_n{i}"),
            F.coalesce(F.sum(F.when(tier == name, F.col("outstanding_amount"))), F.lit(0))
            .cast("decimal(22,2)")
            .alias(f"_a{i}"),
        ]
    totals = scored.agg(*cols)
    return totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("priority_tier"),
                        F.lit(i + 1).alias("tier_order"),
                        F.col(f"_n{i}").alias("claim_count"),
                        F.col(f"_a{i}").alias("outstanding_amount"),
                    )
                    for i, name in enumerate(policy.PRIORITY_TIERS)
                ]
            )
        ).alias("t")
    ).select("t.*").orderBy("tier_order")


def tier_breakdown(w: Warehouse) -> DataFrame:
    return tier_breakdown_of(w.spark, open_scored(w))


def driver_breakdown_of(drivers: DataFrame, k: int = 6) -> DataFrame:
    """Claims per driver category with its most frequent label; top k categories."""
    per_label = drivers.groupBy("category", "label").agg(F.count(F.lit(1)).alias("_n"))
    per_cat = per_label.groupBy("category").agg(
        F.sum("_n").alias("claims"),
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col("label").cast("binary").alias("b"), "label")).alias("_best"),
    )
    return (
        per_cat.select("category", F.col("_best.label").alias("label"), F.col("claims").cast("long").alias("claims"))
        .orderBy(F.col("claims").desc(), "category")
        .limit(k)
    )


def open_drivers(w: Warehouse) -> DataFrame:
    return S.drivers_of(S.with_drivers(w).where("is_open"))


def driver_breakdown(w: Warehouse, k: int = 6) -> DataFrame:
    return driver_breakdown_of(open_drivers(w), k)


def priority_insights(w: Warehouse, k: int = 6) -> DataFrame:
    scored = open_scored(w)
    tiers = {t: F.count_if(F.col("priority_tier") == t) for t in policy.PRIORITY_TIERS}
    head = scored.agg(
        F.count(F.lit(1)).alias("open_claims"),
        tiers["Critical"].alias("critical_claims"),
        tiers["High"].alias("high_claims"),
        tiers["Medium"].alias("medium_claims"),
        tiers["Low"].alias("low_claims"),
        tiers["Monitor"].alias("monitor_claims"),
        F.coalesce(
            F.sum(F.when(F.col("priority_tier").isin("Critical", "High"), F.col("outstanding_amount"))),
            F.lit(0),
        )
        .cast("decimal(22,2)")
        .alias("critical_high_outstanding"),
        F.sum("priority_score").alias("_score_sum"),
    ).withColumn(
        "average_priority_score",
        F.coalesce(C.mean_rounded("_score_sum", "open_claims", 1), F.lit(0.0)),
    ).drop("_score_sum")
    tier_rows = tier_breakdown_of(w.spark, scored).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("tier_order", "priority_tier", "claim_count", "outstanding_amount"))),
            lambda t: F.struct(
                t["priority_tier"].alias("priority_tier"),
                t["claim_count"].alias("claim_count"),
                t["outstanding_amount"].alias("outstanding_amount"),
            ),
        ).alias("tiers")
    )
    driver_rows = driver_breakdown(w, k).agg(
        F.coalesce(
            F.transform(
                F.array_sort(
                    F.collect_list(
                        F.struct((-F.col("claims")).alias("neg"), "category", "label", "claims")
                    )
                ),
                lambda d: F.struct(
                    d["category"].alias("category"), d["label"].alias("label"), d["claims"].alias("claims")
                ),
            ),
            F.array().cast("array<struct<category:string,label:string,claims:bigint>>"),
        ).alias("drivers")
    )
    return C.combine_rows(head, tier_rows, driver_rows)


def recovery_selection(w: Warehouse, claim_count: int = 50) -> DataFrame:
    """The top open claims by score, then balance, then claim id, with their rank."""
    n = int(claim_count)
    if not 1 <= n <= MAX_RECOVERY_CLAIMS:
        raise ValueError(f"claim_count must lie between 1 and {MAX_RECOVERY_CLAIMS}")
    order = [
        F.col("priority_score").desc(),
        F.col("outstanding_amount").desc_nulls_last(),
        F.col("claim_id"),
    ]
    top = open_scored(w).orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _base() -> F.Column:
    outstanding = F.coalesce(F.col("outstanding_amount"), F.lit(0))
    unrecovered = F.greatest(
        F.coalesce(F.col("_denied"), F.lit(0)) - F.coalesce(F.col("_recovered"), F.lit(0)), F.lit(0)
    )
    return F.greatest(outstanding, unrecovered)


def _estimate(base: F.Column, rate: float) -> F.Column:
    return F.round(base * C.dec_lit(rate, 12, 10), 2).cast("decimal(22,2)")


def recovery_estimate(w: Warehouse, claim_count: int = 50, recovery_rate: float = 0.40) -> DataFrame:
    if not 0 <= recovery_rate <= 1:
        raise ValueError("recovery_rate must lie between 0 and 1")
    if not 1 <= int(claim_count) <= MAX_RECOVERY_CLAIMS:
        raise ValueError(f"claim_count must lie between 1 and {MAX_RECOVERY_CLAIMS}")
    sel = recovery_selection(w, claim_count)
    agg = sel.agg(
        F.count(F.lit(1)).alias("selected_claim_count"),
        F.coalesce(F.sum("billed_amount"), F.lit(0)).cast("decimal(22,2)").alias("total_billed_amount"),
        F.coalesce(F.sum(F.coalesce("outstanding_amount", F.lit(0))), F.lit(0))
        .cast("decimal(22,2)")
        .alias("total_outstanding_amount"),
        F.coalesce(F.sum(F.coalesce("_denied", F.lit(0))), F.lit(0))
        .cast("decimal(22,2)")
        .alias("total_denied_amount"),
        F.coalesce(F.sum(_base()), F.lit(0)).cast("decimal(22,2)").alias("potential_recovery_base"),
        F.sum("priority_score").alias("_score_sum"),
    )
    estimated = _estimate(F.col("potential_recovery_base"), recovery_rate)
    rate_text = F.format_number(F.lit(float(recovery_rate) * 100), 0)
    text = F.concat(
        F.lit("If the team works the top "),
        F.col("selected_claim_count").cast("string"),
        F.lit(" priority claims at a "),
        rate_text,
        F.lit("% recovery assumption, the estimated recoverable revenue is $"),
        C.whole_dollar_text(F.col("estimated_recoverable_revenue")),
        F.lit(" from a $"),
        C.whole_dollar_text(F.col("potential_recovery_base")),
        F.lit(" at-risk base."),
    )
    return agg.withColumn("estimated_recoverable_revenue", estimated).select(
        F.lit(int(claim_count)).alias("claim_count"),
        F.lit(float(recovery_rate)).alias("recovery_rate"),
        "selected_claim_count",
        "total_billed_amount",
        "total_outstanding_amount",
        "total_denied_amount",
        "potential_recovery_base",
        "estimated_recoverable_revenue",
        F.coalesce(C.mean_rounded("_score_sum", "selected_claim_count", 1), F.lit(0.0)).alias(
            "average_priority_score"
        ),
        text.alias("interpretation"),
    )


def recovery_workload(w: Warehouse, claim_count: int = 50, k: int = 6) -> DataFrame:
    """The recovery selection by priority tier, and its `k` main drivers."""
    selected = recovery_selection(w, claim_count)
    tiers = tier_breakdown_of(w.spark, selected).select(
        F.lit("tier").alias("kind"),
        F.col("priority_tier").alias("name"),
        F.col("tier_order").alias("position"),
        F.lit(None).cast("string").alias("label"),
        "claim_count",
        "outstanding_amount",
    )
    drivers = driver_breakdown_of(S.drivers_of(selected.withColumn("_drivers", S.driver_array())), k)
    return tiers.unionByName(
        drivers.select(
            F.lit("driver").alias("kind"),
            F.col("category").alias("name"),
            F.row_number().over(Window.orderBy(F.desc("claims"), "category")).alias("position"),
            "label",
            F.col("claims").alias("claim_count"),
            F.lit(None).cast("decimal(22,2)").alias("outstanding_amount"),
        )
    )


def recovery_preview(w: Warehouse, claim_count: int = 50, rows: int = 15) -> DataFrame:
    columns = ("rank", *derive.WAREHOUSE_CLAIM_COLUMNS, "_denied", "priority_score", "priority_tier", "_drivers")
    sel = recovery_selection(w, claim_count).where(F.col("rank") <= rows).withColumn("_drivers", S.driver_array())
    named = S.with_names(w, sel.select(*columns))
    return named.select(
        "rank",
        "claim_id",
        F.when(F.col("is_listed"), F.col("payer_name")).alias("payer_name"),
        F.when(F.col("is_listed"), F.col("facility_name")).alias("facility_name"),
        "claim_status",
        "outstanding_amount",
        F.coalesce("_denied", F.lit(0)).cast("decimal(12,2)").alias("denied_amount"),
        "priority_score",
        "priority_tier",
        F.get("_drivers", F.lit(0))["label"].alias("top_driver"),
    ).orderBy("rank")


def recovery_scenarios(
    w: Warehouse, counts=(25, 50, 100), rates=(0.3, 0.4, 0.5)
) -> DataFrame:
    """The estimate for every (count, rate) pair from one ranked top-max(counts) selection."""
    counts = sorted({int(c) for c in counts})
    sel = recovery_selection(w, max(counts)).withColumn("_b", _base())
    per_count = sel.agg(
        *[
            F.struct(
                F.count_if(F.col("rank") <= c).alias("n"),
                F.coalesce(F.sum(F.when(F.col("rank") <= c, F.col("_b"))), F.lit(0))
                .cast("decimal(22,2)")
                .alias("base"),
            ).alias(f"c{c}")
            for c in counts
        ]
    )
    grid = per_count.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("claim_count"),
                        F.lit(float(r)).alias("recovery_rate"),
                        F.col(f"c{c}.n").alias("selected_claim_count"),
                        F.col(f"c{c}.base").alias("potential_recovery_base"),
                        _estimate(F.col(f"c{c}.base"), r).alias("estimated_recoverable_revenue"),
                    )
                    for c in counts
                    for r in rates
                ]
            )
        ).alias("g")
    )
    return grid.select("g.*")


# Reference SQL (DuckDB), over the warehouse CTEs of claimflow.operators.derive.
_SCORED = S.SCORED_CTE_SQL.strip()

TIER_BREAKDOWN_SQL = """
WITH {scored},
spine(priority_tier, tier_order) AS (VALUES ('Critical', 1), ('High', 2), ('Medium', 3), ('Low', 4), ('Monitor', 5)),
g AS (SELECT tier, count(*) AS n, sum(outstanding_amount) AS amt FROM scored WHERE is_open GROUP BY tier)
SELECT s.priority_tier, s.tier_order, coalesce(g.n, 0) AS claim_count, coalesce(g.amt, 0) AS outstanding_amount
FROM spine s LEFT JOIN g ON s.priority_tier = g.tier
""".replace("{scored}", _SCORED)

DRIVER_BREAKDOWN_SQL = """
WITH {scored},
per AS (SELECT category, label, count(*) AS n FROM drv WHERE is_open GROUP BY category, label),
cat AS (
    SELECT category, sum(n) AS claims,
        arg_min(label, (-n, encode(label))) AS label
    FROM per GROUP BY category)
SELECT category, label, CAST(claims AS BIGINT) AS claims FROM cat ORDER BY claims DESC, category LIMIT 6
""".replace("{scored}", _SCORED)

_SELECTION = """
sel AS (
    SELECT *, row_number() OVER (ORDER BY score DESC, outstanding_amount DESC NULLS LAST, claim_id) AS rk
    FROM scored WHERE is_open
    QUALIFY rk <= {n}),
base AS (
    SELECT *, greatest(coalesce(outstanding_amount, 0),
                       greatest(coalesce(d_amount, 0) - coalesce(d_recovered, 0), 0)) AS b FROM sel)
"""

RECOVERY_ESTIMATE_SQL = """
WITH {scored}, {sel},
agg AS (
    SELECT count(*) AS n, coalesce(sum(billed_amount), 0) AS billed,
        coalesce(sum(coalesce(outstanding_amount, 0)), 0) AS outstanding,
        coalesce(sum(coalesce(d_amount, 0)), 0) AS denied, coalesce(sum(b), 0) AS base,
        sum(score) AS score_sum
    FROM base)
SELECT 50 AS claim_count, 0.4 AS recovery_rate, n AS selected_claim_count, billed AS total_billed_amount,
    outstanding AS total_outstanding_amount, denied AS total_denied_amount, base AS potential_recovery_base,
    CAST(round(base * 0.4, 2) AS DECIMAL(22,2)) AS estimated_recoverable_revenue,
    coalesce({avg}, 0.0) AS average_priority_score,
    'If the team works the top ' || n || ' priority claims at a 40% recovery assumption, the estimated '
        || 'recoverable revenue is $' || format('{{:,.0f}}', round_even(CAST(round(base * 0.4, 2) AS DECIMAL(22,2)), 0))
        || ' from a $' || format('{{:,.0f}}', round_even(base, 0)) || ' at-risk base.' AS interpretation
FROM agg
""".replace("{scored}", _SCORED).replace("{sel}", _SELECTION.strip().replace("{n}", "50")).replace(
    "{avg}", _pct("score_sum", "n", places=1, factor=1)
).replace("{{", "{").replace("}}", "}")

RECOVERY_PREVIEW_SQL = """
WITH {scored}, {sel},
top_label AS (SELECT claim_id, label FROM drv WHERE position = 1)
SELECT CAST(b.rk AS INTEGER) AS rank, b.claim_id, p.payer_name, f.facility_name, b.claim_status,
    b.outstanding_amount, CAST(coalesce(b.d_amount, 0) AS DECIMAL(12,2)) AS denied_amount,
    CAST(b.score AS INTEGER) AS priority_score, b.tier AS priority_tier, t.label AS top_driver
FROM base b LEFT JOIN payers p ON b.payer_id = p.payer_id LEFT JOIN facilities f ON b.facility_id = f.facility_id
LEFT JOIN top_label t ON b.claim_id = t.claim_id
WHERE b.rk <= 15
""".replace("{scored}", _SCORED).replace("{sel}", _SELECTION.strip().replace("{n}", "50"))

RECOVERY_SCENARIOS_SQL = """
WITH {scored}, {sel},
grid(claim_count, recovery_rate) AS (
    VALUES (25, 0.3), (25, 0.4), (25, 0.5), (50, 0.3), (50, 0.4), (50, 0.5), (100, 0.3), (100, 0.4), (100, 0.5))
SELECT g.claim_count, g.recovery_rate,
    (SELECT count(*) FROM base WHERE rk <= g.claim_count) AS selected_claim_count,
    (SELECT coalesce(sum(b), 0) FROM base WHERE rk <= g.claim_count) AS potential_recovery_base,
    CAST(round((SELECT coalesce(sum(b), 0) FROM base WHERE rk <= g.claim_count) * CAST(g.recovery_rate AS DECIMAL(12,10)), 2)
         AS DECIMAL(22,2)) AS estimated_recoverable_revenue
FROM grid g
""".replace("{scored}", _SCORED).replace("{sel}", _SELECTION.strip().replace("{n}", "100"))
