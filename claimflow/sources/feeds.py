"""Typed reads of the raw feeds, the load report with quarantine, and the inventory.

Every table is read with its declared schema (no inference job, no surprises),
from a folder holding one dataset per table: ``<folder>/<name>.parquet`` (a file
or a directory of part files) or ``<folder>/<name>.csv``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.session import file_system
from claimflow.sources.schemas import OPTIONAL_TABLES, RAW_SCHEMAS, RAW_TABLES, REQUIRED_COLUMNS


class MissingTablesError(FileNotFoundError):
    """Raised once, naming every required table that is absent."""

    def __init__(self, missing: list[str], folder: str):
        self.missing = list(missing)
        super().__init__(f"missing required tables in {folder}: {', '.join(self.missing)}")


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, resolved = file_system(spark, path)
    return bool(fs.exists(resolved))


def dataset_path(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> str | None:
    """The path of a table's dataset in the folder, or None when it is absent."""
    path = f"{folder.rstrip('/')}/{name}.{fmt}"
    return path if path_exists(spark, path) else None


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    schema = RAW_SCHEMAS[name]
    if fmt == "csv":
        return read_csv_typed(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV read as text, then cast with try_cast so a bad value becomes NULL.

    Columns are found by their names in the header, in any order; absent ones are NULL.
    """
    raw = _csv_text(spark, path)
    return raw.select(
        *[
            (_typed(f.name, f.dataType) if f.name in raw.columns else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def _csv_text(spark: SparkSession, path: str) -> DataFrame:
    """All columns as text; an empty field is NULL and a quoted empty one is empty text.

    Texts may hold line breaks, so a file can't be cut and one task reads it. Large feeds
    should come in several files, as exports do.
    """
    return spark.read.csv(path, header=True, encoding="UTF-8", nullValue="\0", multiLine=True)


def _typed(name: str, dtype: T.DataType):
    """Text column `name` cast to `dtype`; a value that does not fit becomes NULL."""
    c = F.col(name)
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.BooleanType):
        lowered = F.lower(F.trim(c))
        return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        # Integers written by other tools may carry a zero fraction, e.g. "27.0".
        as_dec = F.expr(f"try_cast(`{name}` as decimal(38,6))")
        return F.when(as_dec == F.floor(as_dec), as_dec.try_cast(dtype))
    return c.try_cast(dtype)


def read_tables(
    spark: SparkSession,
    folder: str,
    names: tuple[str, ...] = RAW_TABLES,
    fmt: str = "parquet",
    optional: tuple[str, ...] = OPTIONAL_TABLES,
) -> dict[str, DataFrame]:
    """Read the named feeds; absent optional ones are left out, others raise together."""
    found: dict[str, DataFrame] = {}
    missing: list[str] = []
    for name in names:
        path = dataset_path(spark, folder, name, fmt)
        if path is None:
            if name not in optional:
                missing.append(name)
            continue
        found[name] = read_table(spark, path, name, fmt)
    if missing:
        raise MissingTablesError(missing, folder)
    return found


def _raw_text(spark: SparkSession, path: str, name: str, fmt: str) -> DataFrame:
    """The feed with every column as stored (text for CSV), for rejection tests."""
    return _csv_text(spark, path) if fmt == "csv" else spark.read.parquet(path)


def validate_feed(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """The feed typed, with `_reject_reason` (NULL when the row is accepted) and the row as stored in `_raw`."""
    schema = RAW_SCHEMAS[name]
    raw = _raw_text(spark, path, name, fmt)
    raw_cols = set(raw.columns)
    typed_cols = []
    reasons = []
    for field in schema.fields:
        if field.name not in raw_cols:
            value = F.lit(None).cast(field.dataType)
            bad_type = F.lit(False)
        else:
            source = F.col(field.name)
            if fmt == "csv":
                value = _typed(field.name, field.dataType)
            else:
                value = source.try_cast(field.dataType)
            bad_type = source.isNotNull() & value.isNull()
        typed_cols.append(value.alias(field.name))
        reasons.append(F.when(bad_type, F.lit(f"bad type: {field.name}")))
        if field.name in REQUIRED_COLUMNS[name]:
            reasons.append(F.when(value.isNull() & ~bad_type, F.lit(f"missing value: {field.name}")))
    reason = F.concat_ws("; ", *reasons)
    return raw.select(*typed_cols, F.when(reason != "", reason).alias("_reject_reason"), F.struct("*").alias("_raw"))


def load_raw_feeds(
    spark: SparkSession,
    folder: str,
    quarantine: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Typed read of every feed; rejected rows go to the quarantine; one report row per table.

    The quarantine is one dataset of (table_name, reason, row_json) under the
    given folder. The counts are a second scan that reads only the columns the
    rejection rules need.
    """
    present: dict[str, str] = {}
    missing = []
    for name in RAW_TABLES:
        path = dataset_path(spark, folder, name, fmt)
        if path is None:
            if name not in OPTIONAL_TABLES:
                missing.append(name)
        else:
            present[name] = path
    if missing:
        raise MissingTablesError(missing, folder)

    checked = {name: validate_feed(spark, path, name, fmt) for name, path in present.items()}
    rejected = [
        df.where(F.col("_reject_reason").isNotNull()).select(
            F.lit(name).alias("table_name"),
            F.col("_reject_reason").alias("reason"),
            F.to_json("_raw").alias("row_json"),
        )
        for name, df in checked.items()
    ]
    reduce(DataFrame.unionByName, rejected).write.mode("overwrite").parquet(quarantine)

    counts = [
        df.agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count("_reject_reason").alias("rows_rejected"),
        ).select(F.lit(name).alias("table_name"), "rows_read", "rows_rejected")
        for name, df in checked.items()
    ]
    for name in RAW_TABLES:
        if name not in checked:
            counts.append(
                spark.range(1).select(
                    F.lit(name).alias("table_name"),
                    F.lit(0).cast("long").alias("rows_read"),
                    F.lit(0).cast("long").alias("rows_rejected"),
                )
            )
    report = reduce(DataFrame.unionByName, counts)
    return report.select(
        "table_name",
        "rows_read",
        "rows_rejected",
        (F.col("rows_read") - F.col("rows_rejected")).alias("rows_accepted"),
    )


def accepted_rows(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """The feed's accepted rows only, typed."""
    df = validate_feed(spark, path, name, fmt)
    return df.where(F.col("_reject_reason").isNull()).drop("_reject_reason", "_raw")


def table_inventory(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Register every raw table as a temp view and list its stored row count."""
    rows = []
    for name in RAW_TABLES:
        if name not in tables:
            continue
        tables[name].createOrReplaceTempView(name)
        rows.append(
            tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
        )
    return reduce(DataFrame.unionByName, rows)


# Reference SQL (DuckDB) over the raw feeds, registered as views by name.

TABLE_INVENTORY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in RAW_TABLES
)

LOAD_RAW_FEEDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_read, "
    f"count(*) FILTER (WHERE {' OR '.join(f'{c} IS NULL' for c in REQUIRED_COLUMNS[name])}) AS rows_rejected, "
    f"count(*) - count(*) FILTER (WHERE {' OR '.join(f'{c} IS NULL' for c in REQUIRED_COLUMNS[name])}) "
    f"AS rows_accepted FROM {name}"
    for name in RAW_TABLES
)
