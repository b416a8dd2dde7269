"""Relational database publishing and reading through Spark's JDBC source.

Dimensions are loaded before facts; each table is truncated and reloaded in
batches. Spark commits each partition separately, so a load is not atomic
across tables. Reads partition large fact tables on a numeric column when one
is given, and fall back to the file copy when the database cannot be read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.sources.feeds import read_tables
from claimflow.sources.schemas import RAW_TABLES

# Load order: dimensions before the facts that reference them.
LOAD_ORDER = (
    "calendar",
    "facilities",
    "patients",
    "providers",
    "payers",
    "denial_reasons",
    "service_lines",
    "claims",
    "denials",
    "payments",
    "snapshots",
    "followup_tasks",
    "payer_alerts",
)


def publish_to_database(
    tables: dict[str, DataFrame],
    url: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
    prefix: str = "",
) -> list[tuple[str, int]]:
    """Truncate and reload every present table, dimensions first; absent ones are skipped."""
    props = dict(properties or {})
    written = []
    for name in LOAD_ORDER:
        if name not in tables:
            continue
        df = tables[name]
        (
            df.write.mode("overwrite")
            .option("truncate", True)
            .option("batchsize", batch_size)
            .jdbc(url, f"{prefix}{name}", properties=props)
        )
        written.append((name, df.count()))
    return written


def read_from_database(
    spark: SparkSession,
    url: str | None,
    fallback_folder: str,
    properties: dict[str, str] | None = None,
    names: tuple[str, ...] = RAW_TABLES,
    partition_column: dict[str, tuple[str, int, int, int]] | None = None,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Tables from the database, or from the file copy when it cannot be read.

    Returns the tables and a report of (table_name, source) where source is
    'database' or 'files'.
    """
    props = dict(properties or {})
    partition_column = partition_column or {}
    tables: dict[str, DataFrame] = {}
    source = "files"
    if url:
        try:
            for name in names:
                if name in partition_column:
                    column, lower, upper, parts = partition_column[name]
                    df = spark.read.jdbc(
                        url, name, column=column, lowerBound=lower, upperBound=upper,
                        numPartitions=parts, properties=props,
                    )
                else:
                    df = spark.read.jdbc(url, name, properties=props)
                tables[name] = df
            source = "database"
        except Exception:
            tables = {}
            source = "files"
    if not tables:
        tables = read_tables(spark, fallback_folder, names=names)
    report = spark.createDataFrame([(n, source) for n in tables], "table_name string, source string")
    return tables, report.orderBy(F.col("table_name"))
