"""Shards of near-equal bytes, through a fixed number of virtual slots.

Records are hashed into thousands of slots. Only the slots' total bytes decide where the
slots go, so placing a corpus of any size takes one small aggregate. The slot-to-shard map
is a stored table of versions. Rebalancing writes a new version in which full shards hand
on just the slots they have too much of; the records of all other slots stay where they are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.llm.tables import documents, stored

SLOTS = 8192
SHARDS = 24
RECORD_BYTES = 8


def records(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, size, text_crc32 and virtual slot of each row; a null text has no bytes.

    The slot follows from doc_id and text, so neither null nor repeated ids meet in one slot.
    """
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return docs.select(
        "doc_id",
        (F.octet_length(data) + F.lit(RECORD_BYTES).cast("long")).alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def slot_totals(placed: DataFrame) -> DataFrame:
    return placed.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))


def first_map(spark: SparkSession, slots: int = SLOTS, shards: int = SHARDS) -> DataFrame:
    """Version 0 of a slot map: slots dealt out in turn."""
    slot = F.col("id").cast("int")
    return spark.range(slots).select(F.lit(0).alias("version"), slot.alias("virtual_slot"), (slot % shards).alias("shard"))


def rebalanced_map(slot_map: DataFrame, totals: DataFrame, shards: int = SHARDS) -> DataFrame:
    """All versions of `slot_map` and a new one for these bytes per slot and number of shards.

    The driver holds one number for each slot. A shard keeps its largest slots up to an even
    share; what is over, and the slots of shards that no longer exist, go largest first to
    the shard with the fewest bytes.
    """
    newest = slot_map.agg(F.max("version")).first()[0]
    rows = (
        slot_map.where(F.col("version") == newest)
        .join(totals, "virtual_slot", "left")
        .select("virtual_slot", "shard", F.coalesce("bytes", F.lit(0)).alias("bytes"))
        .collect()
    )
    rows.sort(key=lambda r: (-r["bytes"], r["virtual_slot"]))
    share = sum(r["bytes"] for r in rows) / shards
    filled, moving, places = [0] * shards, [], {}
    for row in rows:
        if row["shard"] < shards and filled[row["shard"]] + row["bytes"] <= share:
            filled[row["shard"]] += row["bytes"]
            places[row["virtual_slot"]] = row["shard"]
        else:
            moving.append(row)
    emptiest = [(n, shard) for shard, n in enumerate(filled)]
    heapq.heapify(emptiest)
    for row in moving:
        n, shard = heapq.heappop(emptiest)
        places[row["virtual_slot"]] = shard
        heapq.heappush(emptiest, (n + row["bytes"], shard))
    listed = F.split(F.lit(",".join(str(places[k]) for k in range(len(places)))), ",")
    edited = slot_map.sparkSession.range(len(places)).select(
        F.lit(newest + 1).alias("version"),
        F.col("id").cast("int").alias("virtual_slot"),
        F.get(listed, F.col("id").cast("int")).cast("int").alias("shard"),
    )
    return slot_map.union(edited)


def place(placed: DataFrame, totals: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Shard of each record by the newest version of the map, and its gapless place there.

    Slots are numbered one by one and lie one behind another in their shard, so no task
    sorts a whole shard. The joined table has one row for each slot.
    """
    newest = slot_map.agg(F.max("version")).first()[0]
    behind = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        slot_map.where(F.col("version") == newest)
        .join(totals, "virtual_slot")
        .select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(behind), F.lit(0)).alias("begin"))
    )
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    return (
        placed.withColumn("number", F.row_number().over(within))
        .join(F.broadcast(ranges), "virtual_slot")
        .withColumn("slot", F.col("begin") + F.col("number") - 1)
        .drop("number", "begin")
    )


def shard_documents(docs: DataFrame, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """Place every row of `docs` in one of `shards` shards of near-equal bytes.

    One row per row of `docs`: doc_id, size, text_crc32, virtual_slot, shard, slot. Repeated
    rows are placed like any others; an empty table gives no rows; other columns are ignored.
    Shards are equal up to about the largest record.
    """
    placed = records(docs, slots)
    totals = stored(slot_totals(placed), "slot-totals")
    slot_map = stored(rebalanced_map(first_map(docs.sparkSession, slots, shards), totals, shards), "slot-map")
    return place(placed, totals, slot_map)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards whose sizes are near equal."""
    return shard_documents(documents(spark, folder)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
