"""Versioned table folders: publish new versions without deleting old ones.

A published table lives at ``<root>/<table>/v=<version>/`` and a publication
is a manifest dataset ``<root>/_manifests/version=<version>/`` naming every
table of that version. Readers take the newest manifest, so a set of tables is
replaced all together the moment its manifest is written, and a run that stops
before that leaves the previous publication in place. Nothing is ever
overwritten or removed, so a rerun cannot destroy earlier output.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.sources.feeds import path_exists

MANIFESTS = "_manifests"


def new_version() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def table_version_path(root: str, table: str, version: str) -> str:
    return f"{root.rstrip('/')}/{table}/v={version}"


def prepare_for_csv(df: DataFrame) -> DataFrame:
    """Booleans as True/False text; dates and timestamps stay ISO."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.BooleanType):
            c = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def write_dataset(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a new dataset folder (the path must not exist yet)."""
    if fmt == "csv":
        (
            prepare_for_csv(df)
            .write.mode("errorifexists")
            .option("header", True)
            .option("encoding", "UTF-8")
            .option("dateFormat", "yyyy-MM-dd")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    elif fmt == "parquet":
        df.write.mode("errorifexists").parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def write_manifest(spark: SparkSession, root: str, version: str, entries: list[tuple]) -> None:
    """entries: (table_name, format, path, rows_written)."""
    schema = "table_name string, format string, path string, rows_written bigint"
    manifest = spark.createDataFrame(entries, schema).coalesce(1)
    manifest.write.mode("errorifexists").json(f"{root.rstrip('/')}/{MANIFESTS}/version={version}")


def publish(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    root: str,
    fmt: str = "parquet",
    version: str | None = None,
    count_from_output: bool = True,
) -> DataFrame:
    """Write every table as a new version, then publish them together.

    Returns (table_name, rows_written), counted from the written datasets.
    """
    version = version or new_version()
    entries = []
    for name, df in tables.items():
        path = table_version_path(root, name, version)
        write_dataset(df, path, fmt)
        written = read_dataset(spark, path, fmt, df.schema) if count_from_output else df
        entries.append((name, fmt, path, written.count()))
    write_manifest(spark, root, version, entries)
    return spark.createDataFrame(
        [(n, c) for n, _, _, c in entries], "table_name string, rows_written bigint"
    )


def read_dataset(spark: SparkSession, path: str, fmt: str, schema: T.StructType | None = None) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    from claimflow.sources.feeds import read_csv_typed

    if schema is None:
        raise ValueError("a CSV dataset needs its schema")
    return read_csv_typed(spark, path, schema)


def latest_manifest(spark: SparkSession, root: str) -> DataFrame | None:
    if not path_exists(spark, f"{root.rstrip('/')}/{MANIFESTS}"):
        return None
    schema = "table_name string, format string, path string, rows_written bigint, version string"
    manifests = spark.read.schema(schema).json(f"{root.rstrip('/')}/{MANIFESTS}")
    newest = manifests.agg(F.max("version").alias("version"))
    return manifests.join(newest, "version")


def published_paths(spark: SparkSession, root: str) -> dict[str, tuple[str, str]]:
    """table_name -> (path, format) of the newest publication (a small driver-side list)."""
    manifest = latest_manifest(spark, root)
    if manifest is None:
        return {}
    return {r["table_name"]: (r["path"], r["format"]) for r in manifest.collect()}


def read_published(spark: SparkSession, root: str, table: str, schema: T.StructType | None = None) -> DataFrame:
    paths = published_paths(spark, root)
    if table not in paths:
        raise KeyError(f"table {table!r} has not been published under {root}")
    path, fmt = paths[table]
    return read_dataset(spark, path, fmt, schema)
