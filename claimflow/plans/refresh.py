"""Storing jobs: the nightly refresh, exports, merges and the scored claim table.

Every stored table is written as a new version folder and published through a
manifest (see ``claimflow.sources.store``), so reruns never delete earlier
output and a failed validation leaves the previous publication in place.
Large derived tables are written once and read back, which also cuts their
lineage before the next stage reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators import derive, quality, rules, scoring
from claimflow.plans.warehouse import Warehouse
from claimflow.sources import store
from claimflow.sources.schemas import CLAIM_COLUMNS


def nightly_tables(w: Warehouse) -> dict[str, DataFrame]:
    """Every table the refresh publishes, by name."""
    tables = {
        "payers": w.payers,
        "facilities": w.facilities,
        "denial_reasons": w.denial_reasons,
        "service_lines": w.service_lines,
        "providers": w.providers,
        "patients": w.patients.join(w.patient_ages.select("patient_id", "age_group"), "patient_id", "left"),
        "calendar": w.calendar,
        "claims": w.claims,
        "denials": w.denials,
        "payments": w.payments,
        "snapshots": w.snapshots,
        "followup_tasks": rules.followup_task_generation(w),
        "payer_alerts": rules.payer_alert_generation(w),
    }
    return tables


def materialise(spark: SparkSession, w: Warehouse, root: str, names: tuple[str, ...], fmt: str = "parquet") -> Warehouse:
    """Write the named derived tables once and continue from the stored copies."""
    version = store.new_version()
    for name in names:
        df = getattr(w, name)
        path = store.table_version_path(root, f"_stage_{name}", version)
        store.write_dataset(df, path, fmt)
        w._memo[name] = store.read_dataset(spark, path, fmt, df.schema)
    return w


def nightly_refresh(
    spark: SparkSession,
    w: Warehouse,
    publish_root: str,
    stage_root: str,
    minimums: dict[str, int] | None = None,
) -> tuple[DataFrame, DataFrame, bool]:
    """Build, validate and (only when every check passes) publish the warehouse.

    Returns (warehouse claims, validation report, published). The report and its
    verdict are always written under ``<publish_root>/_validation``, so a failed run
    is marked there by FAIL. Its tables are written but stay out of every manifest.
    """
    materialise(spark, w, stage_root, ("posted", "payment_facts", "snapshot_facts"))
    staged = nightly_tables(w)
    version = store.new_version()
    paths = {}
    for name, df in staged.items():
        path = store.table_version_path(publish_root, name, version)
        store.write_dataset(df, path, "parquet")
        paths[name] = path
    # Validate the written copies so the checks read exactly what would be published.
    stored = {name: spark.read.parquet(p) for name, p in paths.items()}
    checked = Warehouse(spark, w.raw, as_of=w.as_of, start=w.start)
    checked._memo.update(
        {
            "claims": stored["claims"],
            "denials": stored["denials"],
            "denial_facts": stored["denials"].drop("denial_id"),
            "payments": stored["payments"],
            "payment_facts": stored["payments"].drop("payment_id"),
            "snapshots": stored["snapshots"],
            "snapshot_facts": stored["snapshots"].drop("snapshot_id"),
            "providers": stored["providers"],
            "calendar": stored["calendar"],
        }
    )
    report = quality.validation_report(checked, minimums=minimums)
    report_path = store.table_version_path(publish_root, "_validation", version)
    report, passed = stored_validation(spark, report, report_path)
    if passed:
        entries = [(name, "parquet", p, stored[name].count()) for name, p in paths.items()]
        store.write_manifest(spark, publish_root, version, entries)
    return stored["claims"], report, passed


def stored_validation(spark: SparkSession, report: DataFrame, folder: str) -> tuple[DataFrame, bool]:
    """Write the report and its verdict to `folder`; return the stored rows and whether all passed."""
    store.write_dataset(report, f"{folder}/report")
    report = spark.read.parquet(f"{folder}/report")
    store.write_dataset(quality.verdict(report), f"{folder}/verdict")
    return report, spark.read.parquet(f"{folder}/verdict").first()["verdict"] == "PASS"


def warehouse_export(spark: SparkSession, w: Warehouse, folder: str, fmt: str = "parquet") -> DataFrame:
    """Publish every warehouse table to the folder, one dataset per table."""
    return store.publish(spark, nightly_tables(w), folder, fmt=fmt)


SCORED_TABLE_COLUMNS = (
    "claim_id",
    "payer_name",
    "facility_name",
    "claim_status",
    "claim_age_days",
    "aging_bucket",
    "outstanding_amount",
    "is_open",
    "denial_category",
    "action_needed",
    "priority_score",
    "priority_tier",
    "top_driver",
    "summary",
)


def store_scored_claims(spark: SparkSession, w: Warehouse, root: str) -> Warehouse:
    """Write one scored row per claim, once per refresh; returns the warehouse that reads them."""
    scoring.payer_rates(w)
    store.publish(spark, {"scored_claims": scoring.scored_view(w.materialize("payer_rates"))}, root)
    return with_stored_scores(spark, w, root)


def with_stored_scores(spark: SparkSession, w: Warehouse, root: str) -> Warehouse:
    """The warehouse with the scored rows of the last refresh: queue pages and reports write nothing."""
    return scoring.use_scored_view(w, store.read_published(spark, root, "scored_claims"))


def scored_claims_table(w: Warehouse) -> DataFrame:
    """The main columns of the scored claims that can stand in the queue."""
    return scoring.scored_view(w).where("is_listed").select(*SCORED_TABLE_COLUMNS)


def store_table(spark: SparkSession, df: DataFrame, root: str, name: str) -> DataFrame:
    """Publish one table as a new version and return the stored rows."""
    store.publish(spark, {name: df}, root)
    return store.read_published(spark, root, name)


def merge_claim_versions(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of claim versions into a current-claims table.

    The later received_at wins per claim_id and untouched claims keep their
    row. Because "latest version" is a max, merging the same batch twice, or a
    batch that was partly merged before a stop, gives the same table.
    """
    return derive.current_claims(stored.select(*CLAIM_COLUMNS).unionByName(batch.select(*CLAIM_COLUMNS)))


def incremental_claim_merge(spark: SparkSession, claims: DataFrame, root: str, cutoff) -> DataFrame:
    """Store current claims before the cutoff, then merge the later batch into it."""
    before = claims.where(F.col("received_at") < F.lit(cutoff))
    batch = claims.where(F.col("received_at") >= F.lit(cutoff))
    store.publish(spark, {"current_claims": derive.current_claims(before)}, root)
    stored = store.read_published(spark, root, "current_claims")
    merged = merge_claim_versions(stored, batch)
    store.publish(spark, {"current_claims": merged}, root)
    return store.read_published(spark, root, "current_claims")


def provider_directory_upsert(spark: SparkSession, w: Warehouse, root: str) -> DataFrame:
    return store_table(spark, w.providers, root, "providers")


def followup_task_generation(spark: SparkSession, w: Warehouse, root: str) -> DataFrame:
    return store_table(spark, rules.followup_task_generation(w), root, "followup_tasks")


def payer_alert_generation(spark: SparkSession, w: Warehouse, root: str) -> DataFrame:
    return store_table(spark, rules.payer_alert_generation(w), root, "payer_alerts")


def stored_payer_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts that the last run stored under `root`, as stored; without any, no rows."""
    if "payer_alerts" in store.published_paths(spark, root):
        return store.read_published(spark, root, "payer_alerts")
    return spark.createDataFrame([], rules.ALERT_SCHEMA)


def provider_history(spark: SparkSession, w: Warehouse, root: str) -> DataFrame:
    history = derive.provider_history(w.table("providers"), w.table("provider_updates"))
    return store_table(spark, history, root, "provider_history")


def sample_extract(w: Warehouse, n: int = 50) -> DataFrame:
    """The n smallest keys (binary order) of each warehouse fact, as a review sample."""
    from pyspark.sql import Window

    parts = []
    for table, df, key in (
        ("warehouse_claims", w.claims, "claim_id"),
        ("denial_records", w.denials, "denial_id"),
        ("payment_ledger", w.payments, "payment_id"),
        ("ar_snapshots", w.snapshots, "snapshot_id"),
    ):
        first = df.select(F.col(key).alias("key_value")).orderBy(F.col("key_value").cast("binary")).limit(n)
        parts.append(
            first.select(
                F.lit(table).alias("table_name"),
                F.row_number().over(Window.orderBy(F.col("key_value").cast("binary"))).cast("int").alias("row_rank"),
                "key_value",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB), over the warehouse CTEs of claimflow.operators.derive.

INCREMENTAL_CLAIM_MERGE_SQL = "SELECT * FROM current_claims"
NIGHTLY_REFRESH_SQL = "SELECT * FROM wc"
PROVIDER_DIRECTORY_UPSERT_SQL = "SELECT * FROM directory"

SAMPLE_EXTRACT_SQL = """
SELECT table_name, CAST(row_rank AS INTEGER) AS row_rank, key_value FROM (
    SELECT 'warehouse_claims' AS table_name, row_number() OVER (ORDER BY encode(claim_id)) AS row_rank, claim_id AS key_value
        FROM wc
    UNION ALL SELECT 'denial_records', row_number() OVER (ORDER BY encode(denial_id)), denial_id FROM denial_records
    UNION ALL SELECT 'payment_ledger', row_number() OVER (ORDER BY encode(payment_id)), payment_id FROM payment_ledger
    UNION ALL SELECT 'ar_snapshots', row_number() OVER (ORDER BY encode(snapshot_id)), snapshot_id FROM ar_snapshots)
WHERE row_rank <= 50
"""
