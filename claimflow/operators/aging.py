"""Accounts-receivable aging: buckets, payer matrix, aged lists and month-end trends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow import policy
from claimflow.functions import columns as C
from claimflow.operators.derive import sql_bucket as _bucket
from claimflow.operators.derive import sql_pct as _pct
from claimflow.plans.warehouse import Warehouse


def open_balances(w: Warehouse) -> DataFrame:
    """Open claims that carry a balance, with their aging bucket."""
    return w.claims.where(F.col("is_open") & (F.col("outstanding_amount") > 0)).withColumn(
        "aging_bucket", C.aging_bucket("claim_age_days")
    )


def aging_buckets(w: Warehouse, dense: bool = True) -> DataFrame:
    """One global aggregate of per-bucket counts and sums, exploded to one row per bucket."""
    bucket = F.col("aging_bucket")
    amount = F.col("outstanding_amount")
    per_bucket = []
    for i, name in enumerate(policy.AGING_BUCKETS):
        per_bucket += [
            F.count_if(bucket == name).alias(f"_n{i}"),
            F.coalesce(F.sum(F.when(bucket == name, amount)), F.lit(0)).cast("decimal(22,2)").alias(f"_a{i}"),
        ]
    totals = open_balances(w).agg(*per_bucket, F.sum(amount).alias("_total"))
    rows = totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("bucket_order"),
                        F.lit(name).alias("aging_bucket"),
                        F.col(f"_n{i}").alias("claim_count"),
                        F.col(f"_a{i}").alias("outstanding_amount"),
                    )
                    for i, name in enumerate(policy.AGING_BUCKETS)
                ]
            )
        ).alias("b"),
        "_total",
    ).select("b.*", "_total")
    share = C.pct("outstanding_amount", "_total", scale=2)
    if dense:
        share = F.coalesce(share, F.lit(0.0))
    else:
        rows = rows.where(F.col("claim_count") > 0)
    return rows.select(
        "aging_bucket", "claim_count", "outstanding_amount", share.alias("pct_of_ar"), "bucket_order"
    ).orderBy("bucket_order").drop("bucket_order")


BUCKET_COLUMNS = (("0-30", "b_0_30"), ("31-60", "b_31_60"), ("61-90", "b_61_90"), ("90+", "b_90_plus"))


def aging_by_payer(w: Warehouse, fill_zero: bool = True) -> DataFrame:
    per_bucket = open_balances(w).groupBy("payer_id").agg(
        *[
            F.sum(F.when(F.col("aging_bucket") == b, F.col("outstanding_amount"))).alias(name)
            for b, name in BUCKET_COLUMNS
        ],
        F.sum("outstanding_amount").alias("total_outstanding"),
    )
    cells = []
    for _, name in BUCKET_COLUMNS:
        c = F.col(name)
        if fill_zero:
            c = F.coalesce(c, F.lit(0))
        cells.append(c.cast("decimal(22,2)").alias(name))
    joined = per_bucket.join(w.payers.select("payer_id", "payer_name"), "payer_id", "left")
    return joined.select("payer_id", "payer_name", *cells, "total_outstanding").orderBy(
        F.col("total_outstanding").desc(), "payer_id"
    )


def aging_claims(w: Warehouse, min_age: int = 30) -> DataFrame:
    rows = (
        open_balances(w)
        .where(F.col("claim_age_days") > min_age)
        .join(w.payers.select("payer_id", "payer_name"), "payer_id")
        .join(w.facilities.select("facility_id", "facility_name"), "facility_id")
    )
    return rows.select(
        "claim_id",
        "payer_name",
        "facility_name",
        "claim_status",
        "claim_submission_date",
        "claim_age_days",
        "aging_bucket",
        "outstanding_amount",
    ).orderBy(F.col("claim_age_days").desc(), F.col("outstanding_amount").desc(), "claim_id")


def high_value_aged_claims(w: Warehouse, k: int = 25, floor: float = 5000) -> DataFrame:
    rows = (
        w.claims.where(
            F.col("is_open")
            & (F.col("claim_age_days") > 90)
            & (F.col("outstanding_amount") > C.dec_lit(floor))
        )
        .join(w.payers.select("payer_id", "payer_name"), "payer_id")
        .join(w.facilities.select("facility_id", "facility_name"), "facility_id")
    )
    return rows.select(
        "claim_id",
        "payer_name",
        "facility_name",
        "claim_status",
        "claim_age_days",
        "billed_amount",
        "outstanding_amount",
    ).orderBy(F.col("outstanding_amount").desc(), "claim_id").limit(k)


def aging_by_facility(w: Warehouse) -> DataFrame:
    grouped = open_balances(w).groupBy("facility_id").agg(
        F.sum("outstanding_amount").alias("total_outstanding"),
        F.coalesce(
            F.sum(F.when(F.col("claim_age_days") > 90, F.col("outstanding_amount"))), F.lit(0)
        )
        .cast("decimal(22,2)")
        .alias("over_90_outstanding"),
    )
    joined = grouped.join(w.facilities.select("facility_id", "facility_name", "region"), "facility_id")
    return joined.select(
        "facility_id",
        "facility_name",
        "region",
        "total_outstanding",
        "over_90_outstanding",
        C.pct("over_90_outstanding", "total_outstanding", scale=2).alias("over_90_pct"),
    ).orderBy(F.col("over_90_pct").desc_nulls_first(), "facility_id")


def aging_trend(w: Warehouse) -> DataFrame:
    return w.snapshot_facts.groupBy("snapshot_date", "aging_bucket").agg(
        F.count(F.lit(1)).alias("claim_count"), F.sum("outstanding_amount").alias("outstanding_amount")
    )


def over_90_share_trend(w: Warehouse) -> DataFrame:
    grouped = w.snapshot_facts.groupBy("snapshot_date").agg(
        F.sum("outstanding_amount").alias("total_outstanding"),
        F.coalesce(
            F.sum(F.when(F.col("aging_bucket") == "90+", F.col("outstanding_amount"))), F.lit(0)
        )
        .cast("decimal(22,2)")
        .alias("over_90_outstanding"),
    )
    return grouped.select(
        "snapshot_date",
        "total_outstanding",
        "over_90_outstanding",
        C.pct("over_90_outstanding", "total_outstanding", scale=2).alias("over_90_pct"),
    )


# Reference SQL (DuckDB), over the warehouse CTEs of claimflow.operators.derive.

_OPEN_BALANCES = f"""
ob AS (SELECT *, {_bucket("claim_age_days")} AS aging_bucket FROM wc WHERE is_open AND outstanding_amount > 0)
"""

AGING_BUCKETS_SQL = f"""
WITH {_OPEN_BALANCES},
spine(aging_bucket, o) AS (VALUES ('0-30', 1), ('31-60', 2), ('61-90', 3), ('90+', 4)),
g AS (SELECT aging_bucket, count(*) AS n, sum(outstanding_amount) AS amt FROM ob GROUP BY aging_bucket)
SELECT s.aging_bucket, coalesce(g.n, 0) AS claim_count, coalesce(g.amt, 0) AS outstanding_amount,
    coalesce({_pct("coalesce(g.amt, 0)", "(SELECT sum(outstanding_amount) FROM ob)", cents=True)}, 0.0) AS pct_of_ar
FROM spine s LEFT JOIN g ON s.aging_bucket = g.aging_bucket
"""

AGING_BY_PAYER_SQL = """
WITH {ob}
SELECT ob.payer_id, p.payer_name,
    coalesce(sum(outstanding_amount) FILTER (WHERE aging_bucket = '0-30'), 0) AS b_0_30,
    coalesce(sum(outstanding_amount) FILTER (WHERE aging_bucket = '31-60'), 0) AS b_31_60,
    coalesce(sum(outstanding_amount) FILTER (WHERE aging_bucket = '61-90'), 0) AS b_61_90,
    coalesce(sum(outstanding_amount) FILTER (WHERE aging_bucket = '90+'), 0) AS b_90_plus,
    sum(outstanding_amount) AS total_outstanding
FROM ob LEFT JOIN payers p ON ob.payer_id = p.payer_id
GROUP BY ob.payer_id, p.payer_name
""".replace("{ob}", _OPEN_BALANCES.strip())

AGING_CLAIMS_SQL = """
WITH {ob}
SELECT ob.claim_id, p.payer_name, f.facility_name, ob.claim_status, ob.claim_submission_date, ob.claim_age_days,
    ob.aging_bucket, ob.outstanding_amount
FROM ob JOIN payers p ON ob.payer_id = p.payer_id JOIN facilities f ON ob.facility_id = f.facility_id
WHERE ob.claim_age_days > 30
""".replace("{ob}", _OPEN_BALANCES.strip())

HIGH_VALUE_AGED_CLAIMS_SQL = """
SELECT c.claim_id, p.payer_name, f.facility_name, c.claim_status, c.claim_age_days, c.billed_amount,
    c.outstanding_amount
FROM wc c JOIN payers p ON c.payer_id = p.payer_id JOIN facilities f ON c.facility_id = f.facility_id
WHERE c.is_open AND c.claim_age_days > 90 AND c.outstanding_amount > 5000
ORDER BY c.outstanding_amount DESC, c.claim_id LIMIT 25
"""

AGING_BY_FACILITY_SQL = f"""
WITH {_OPEN_BALANCES.strip()}
SELECT ob.facility_id, f.facility_name, f.region, sum(outstanding_amount) AS total_outstanding,
    coalesce(sum(outstanding_amount) FILTER (WHERE claim_age_days > 90), 0) AS over_90_outstanding,
    {_pct("coalesce(sum(outstanding_amount) FILTER (WHERE claim_age_days > 90), 0)", "sum(outstanding_amount)", cents=True)}
        AS over_90_pct
FROM ob JOIN facilities f ON ob.facility_id = f.facility_id
GROUP BY ob.facility_id, f.facility_name, f.region
"""

AGING_TREND_SQL = """
SELECT snapshot_date, aging_bucket, count(*) AS claim_count, sum(outstanding_amount) AS outstanding_amount
FROM snap_facts GROUP BY snapshot_date, aging_bucket
"""

OVER_90_SHARE_TREND_SQL = f"""
SELECT snapshot_date, sum(outstanding_amount) AS total_outstanding,
    coalesce(sum(outstanding_amount) FILTER (WHERE aging_bucket = '90+'), 0) AS over_90_outstanding,
    {_pct("coalesce(sum(outstanding_amount) FILTER (WHERE aging_bucket = '90+'), 0)", "sum(outstanding_amount)", cents=True)}
        AS over_90_pct
FROM snap_facts GROUP BY snapshot_date
"""
