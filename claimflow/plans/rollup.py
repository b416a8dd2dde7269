"""The stored monthly roll-up: kept up to date by batches, and with patient summaries for any slice."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.operators import derive, kpis
from claimflow.plans.warehouse import Warehouse
from claimflow.sources import store

KEYS = ["year", "month", "payer_id", "facility_id", "service_line_id"]
FIGURES = ["total_claims", "denied_claims", "billed", "paid", "open_outstanding"]
ROLLUP = "monthly_rollup"
#: 2^16 registers: a standard error of 0.4 % however many summaries are merged.
SKETCH_BITS = 16


def update_monthly_rollup(w: Warehouse, root: str) -> DataFrame:
    """Bring the roll-up stored under `root` up to date with a batch of claim versions and denial notices.

    `w` holds the batch as its claims and denial_notices; the first batch may be the whole history.
    Only claims that the batch names are counted: their figures as stored before are taken off,
    and those with the batch are added. The batch's versions are kept beside those of earlier
    batches for that. The new roll-up and the batch are published together, so a run that stops
    midway has changed nothing, and a batch that comes again finds its own rows and changes nothing.
    """
    spark = w.spark
    latest = {
        "claims": lambda df: derive.latest_by_key(df, "claim_id", ["received_at"]),
        "denial_notices": derive.latest_notices,
    }
    published = store.published_paths(spark, root)
    version = store.new_version()
    entries, batch = [(name, fmt, path, 0) for name, (path, fmt) in published.items() if name != ROLLUP], {}
    for name, newest in latest.items():
        path = store.table_version_path(root, name, version)
        store.write_dataset(newest(w.table(name)), path)
        batch[name] = spark.read.parquet(path)
        entries.append((f"{name} {version}", "parquet", path, 0))
    touched = batch["claims"].select("claim_id").union(batch["denial_notices"].select("claim_id")).distinct()
    before, after = {}, {}
    for name in latest:
        paths = [path for key, (path, _) in published.items() if key.startswith(f"{name} ")]
        stored = spark.read.parquet(*paths) if paths else batch[name].where("false")
        before[name] = stored.join(touched, "claim_id", "left_semi")
        after[name] = before[name].unionByName(batch[name])
    minus = kpis.monthly_claim_rollup(w.with_tables(**before)).select(*KEYS, *((-F.col(x)).alias(x) for x in FIGURES))
    parts = [kpis.monthly_claim_rollup(w.with_tables(**after)), minus]
    if ROLLUP in published:
        parts.append(spark.read.parquet(published[ROLLUP][0]))
    summed = reduce(DataFrame.unionByName, parts).groupBy(*KEYS).agg(*(F.sum(x).alias(x) for x in FIGURES))
    kinds = {x: "bigint" if x.endswith("claims") else "decimal(22,2)" for x in FIGURES}
    updated = summed.where("total_claims > 0").select(*KEYS, *(F.col(x).cast(kind).alias(x) for x, kind in kinds.items()))
    path = store.table_version_path(root, ROLLUP, version)
    store.write_dataset(updated, path)
    store.write_manifest(spark, root, version, [*entries, (ROLLUP, "parquet", path, 0)])
    return spark.read.parquet(path)


def patient_summaries(w: Warehouse) -> DataFrame:
    """Per group of the roll-up: its claims, and a sketch of its patients that can be merged with others."""
    claims = w.claims.select(
        F.year("claim_submission_date").alias("year"), F.month("claim_submission_date").alias("month"), *KEYS[2:], "patient_id"
    )
    return claims.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("total_claims"), F.hll_sketch_agg("patient_id", SKETCH_BITS).alias("patients")
    )


def distinct_patients(
    summaries: DataFrame, by: tuple[str, ...] = ("payer_id", "year"), where: str | Column | None = None
) -> DataFrame:
    """Claims and different patients of each slice, from stored summaries alone.

    `by` and `where` may use the keys of the roll-up. A patient who is in several of a slice's
    groups counts once. The count is an estimate, within 3 % or 1 of the exact number.
    """
    if unknown := set(by) - set(KEYS):
        raise ValueError(f"not a key of the roll-up: {', '.join(sorted(unknown))}")
    keys = summaries.select(*KEYS, "total_claims", "patients")
    chosen = keys if where is None else keys.where(where)
    return chosen.groupBy(*by).agg(
        F.coalesce(F.sum("total_claims"), F.lit(0)).alias("total_claims"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("patients")), F.lit(0)).alias("patient_count"),
    )
