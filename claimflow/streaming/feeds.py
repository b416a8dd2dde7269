"""Structured Streaming jobs over the claim and remittance feeds.

Each job reads its feed folder as a file stream with the declared schema and
keeps its progress in a checkpoint location, so a restart resumes from the
last committed micro-batch.

* Claim upserts are merge-on-read: every micro-batch stores the latest version
  per claim it carries, and readers take the latest version per claim over the
  current table and the batches since. A replayed or partly written batch only
  adds versions that already exist, so the result cannot change, and a late
  (older) version can never win. Each run ends by publishing the merged rows as
  a new current table, so readers never go through more than one run's batches.
* Remittance posting deduplicates by remit_id in the streaming state store
  (no watermark, so a copy is dropped however late it arrives) and writes to
  Spark's exactly-once file sink.
* Daily cash totals are a streaming aggregation in update mode; each batch
  appends the revised day rows tagged with its batch id, and readers take the
  newest revision of each day and method.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.operators import derive
from claimflow.session import file_system
from claimflow.sources import store
from claimflow.sources.feeds import path_exists
from claimflow.sources.schemas import CLAIM_COLUMNS, RAW_SCHEMAS


def read_feed_stream(spark: SparkSession, path: str, table: str, max_files: int | None = None) -> DataFrame:
    """A file stream of the feed: a folder of part files, or one file by name."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    fs, resolved = file_system(spark, path)
    if fs.exists(resolved) and fs.getFileStatus(resolved).isFile():
        return reader.option("pathGlobFilter", resolved.getName()).parquet(resolved.getParent().toString())
    return reader.parquet(path)


def _run(query):
    query.awaitTermination()
    return query


def claim_feed_stream_upsert(
    spark: SparkSession,
    feed_path: str,
    table_path: str,
    checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream the claim feed into the current-claims table; return the current table.

    One stream at a time may write a table; it may start with a new checkpoint. Earlier versions of
    the table and the batches they hold stay on disk, as other readers may use them.
    """
    stream = read_feed_stream(spark, feed_path, "claims", max_files)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        latest = derive.current_claims(batch)
        latest.write.mode("append").parquet(f"{_changes(table_path)}/_stored={store.new_version()}")

    query = (
        stream.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    compact_claims(spark, table_path)
    return current_claims_table(spark, table_path)


def _changes(table_path: str) -> str:
    return f"{table_path.rstrip('/')}/changes"


def _batches_since(spark: SparkSession, table_path: str) -> tuple[DataFrame | None, DataFrame | None]:
    """The published current claims, and the stored batches that came after them; None where there are none."""
    manifest = store.latest_manifest(spark, table_path)
    published = None if manifest is None else manifest.first()
    changes = None
    if path_exists(spark, _changes(table_path)):
        schema = T.StructType([*RAW_SCHEMAS["claims"].fields, T.StructField("_stored", T.StringType())])
        changes = spark.read.schema(schema).parquet(_changes(table_path))
        if published is not None:
            # A version is named after the last batch that it holds, and names follow the time.
            changes = changes.where(F.col("_stored") > published["version"])
    return (None if published is None else spark.read.parquet(published["path"])), changes


def compact_claims(spark: SparkSession, table_path: str) -> None:
    """Publish the current claims as one table, if batches have come since the last one."""
    _, changes = _batches_since(spark, table_path)
    last = None if changes is None else changes.agg(F.max("_stored")).first()[0]
    if last is not None:
        version = f"{last}-{uuid.uuid4().hex[:8]}"
        store.publish(spark, {"current_claims": current_claims_table(spark, table_path)}, table_path, version=version)


def current_claims_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest version of each claim: the published table with the batches since, also while a stream runs."""
    current, changes = _batches_since(spark, table_path)
    parts = [df.select(*CLAIM_COLUMNS) for df in (current, changes) if df is not None]
    if not parts:
        return spark.createDataFrame([], RAW_SCHEMAS["claims"]).select(*CLAIM_COLUMNS)
    return derive.current_claims(reduce(DataFrame.union, parts))


POSTED_SCHEMA = (
    "remit_id string, claim_id string, payment_date date, paid_amount decimal(12,2), "
    "payment_method string, received_at timestamp, posting_status string"
)
CASH_REVISION_SCHEMA = (
    "payment_date date, payment_method string, remit_count bigint, gross_payments decimal(22,2), "
    "reversals decimal(22,2), net_amount decimal(22,2), _batch bigint"
)


def classify_remittance() -> F.Column:
    amount = F.col("paid_amount")
    return F.when(amount > 0, F.lit("payment")).when(amount < 0, F.lit("reversal")).when(
        amount == 0, F.lit("zero")
    )


def remittance_stream_posting(
    spark: SparkSession,
    feed_path: str,
    known_claims: DataFrame,
    sink_path: str,
    checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Post each distinct remittance once, classified; return all that is posted."""
    stream = read_feed_stream(spark, feed_path, "remittances", max_files).dropDuplicates(["remit_id"])
    posted = stream.select(
        "remit_id",
        "claim_id",
        "payment_date",
        "paid_amount",
        "payment_method",
        "received_at",
        classify_remittance().alias("posting_status"),
    )
    query = (
        posted.writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return posted_remittances(spark, sink_path, known_claims)


def posted_remittances(spark: SparkSession, sink_path: str, known_claims: DataFrame) -> DataFrame:
    """The posted lines; `known_claim` is as of now, for a claim may arrive after its money."""
    known = known_claims.select("claim_id").distinct().withColumn("_known", F.lit(True))
    posted = spark.read.schema(POSTED_SCHEMA).parquet(sink_path)
    return posted.join(known, "claim_id", "left").select(
        *posted.columns, F.coalesce("_known", F.lit(False)).alias("known_claim")
    )


def daily_cash_posting(
    spark: SparkSession,
    feed_path: str,
    sink_path: str,
    checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Daily totals by payment date and method, revised as late lines arrive."""
    stream = read_feed_stream(spark, feed_path, "remittances", max_files).dropDuplicates(["remit_id"])
    totals = stream.groupBy("payment_date", "payment_method").agg(
        F.count(F.lit(1)).alias("remit_count"),
        F.sum(F.when(F.col("paid_amount") > 0, F.col("paid_amount"))).alias("gross_payments"),
        F.sum(F.when(F.col("paid_amount") < 0, F.col("paid_amount"))).alias("reversals"),
        F.sum("paid_amount").alias("net_amount"),
    )

    def revise(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(sink_path)

    query = (
        totals.writeStream.outputMode("update")
        .foreachBatch(revise)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return daily_cash_table(spark, sink_path)


def daily_cash_table(spark: SparkSession, sink_path: str) -> DataFrame:
    revisions = spark.read.schema(CASH_REVISION_SCHEMA).parquet(sink_path)
    newest = F.max("_batch").over(Window.partitionBy("payment_date", "payment_method"))
    latest = revisions.withColumn("_newest", newest).where(F.col("_batch") == F.col("_newest"))
    zero = F.lit(0).cast("decimal(22,2)")
    return latest.select(
        "payment_date",
        "payment_method",
        F.col("remit_count").cast("long").alias("remit_count"),
        F.coalesce("gross_payments", zero).cast("decimal(22,2)").alias("gross_payments"),
        F.coalesce("reversals", zero).cast("decimal(22,2)").alias("reversals"),
        F.coalesce("net_amount", zero).cast("decimal(22,2)").alias("net_amount"),
    ).dropDuplicates(["payment_date", "payment_method"])


# Reference SQL (DuckDB) for the final state of each stream over the whole feed.

CLAIM_FEED_STREAM_UPSERT_SQL = "SELECT * FROM current_claims"

REMITTANCE_STREAM_POSTING_SQL = """
SELECT r.remit_id, r.claim_id, r.payment_date, r.paid_amount, r.payment_method, r.received_at,
    CASE WHEN r.paid_amount > 0 THEN 'payment' WHEN r.paid_amount < 0 THEN 'reversal'
         WHEN r.paid_amount = 0 THEN 'zero' END AS posting_status,
    r.claim_id IN (SELECT claim_id FROM claims) AS known_claim
FROM (SELECT DISTINCT * FROM remittances) r
"""

DAILY_CASH_POSTING_SQL = """
SELECT payment_date, payment_method, count(*) AS remit_count,
    coalesce(sum(paid_amount) FILTER (WHERE paid_amount > 0), 0) AS gross_payments,
    coalesce(sum(paid_amount) FILTER (WHERE paid_amount < 0), 0) AS reversals,
    coalesce(sum(paid_amount), 0) AS net_amount
FROM (SELECT DISTINCT * FROM remittances) GROUP BY payment_date, payment_method
"""
