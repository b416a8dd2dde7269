"""Gap-free, ordered business keys (DEN-000001, PMT-000001, ...) at any scale.

A global ``row_number()`` without a partition runs in one task. Instead the rows
are range-partitioned on the ordering key and sorted within each partition, so
partition i holds a contiguous slice of the global order. Each row's position
inside its partition comes from ``monotonically_increasing_id`` (partition index
in the upper bits, row index in the lower 33 bits); per-partition row counts
form a table with one row per partition, whose running sum is the offset of
each partition. That table is bounded by the partition count, not the data, so
broadcasting it is safe.

The sorted slices are written once to a new shared folder with each row's place, and both the
count pass and the numbering pass read that copy. Every run sorts its own input anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.session import work_dir

_LOW_BITS = 33


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def global_rank(
    df: DataFrame,
    order: list[Column | str],
    rank_col: str = "row_rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add the 1-based rank of each row in `order`; the order must be total."""
    keys = [F.col(c) if isinstance(c, str) else c for c in order]
    path = f"{work_dir(df.sparkSession, 'ranked')}/slices"
    (
        df.repartitionByRange(_partitions(df, partitions), *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_kid", F.monotonically_increasing_id())
        .withColumn("_kpart", F.shiftright(F.col("_kid"), _LOW_BITS))
        .write.parquet(path)
    )
    numbered = df.sparkSession.read.parquet(path)
    counts = numbered.groupBy("_kpart").agg(F.count(F.lit(1)).alias("_kn"))
    offsets = counts.select(
        "_kpart",
        F.coalesce(
            F.sum("_kn").over(
                Window.orderBy("_kpart").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_koffset"),
    )
    local = F.col("_kid") - F.shiftleft(F.col("_kpart"), _LOW_BITS)
    return (
        numbered.join(F.broadcast(offsets), "_kpart")
        .withColumn(rank_col, F.col("_koffset") + local + F.lit(1))
        .drop("_kid", "_kpart", "_koffset")
    )


def format_key(prefix: str, number: Column, width: int) -> Column:
    """prefix + number zero-padded to at least `width` digits (never truncated)."""
    return F.concat(F.lit(prefix), F.format_string(f"%0{width}d", number.cast("long")))


def assign_business_keys(
    df: DataFrame,
    key_col: str,
    prefix: str,
    width: int,
    order: list[Column | str],
    start_after: Column | int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows 1.. in `order` (after `start_after`) as prefix-padded keys."""
    ranked = global_rank(df, order, rank_col="_krank", partitions=partitions)
    base = start_after if isinstance(start_after, Column) else F.lit(start_after)
    return ranked.withColumn(
        key_col, format_key(prefix, F.col("_krank") + base, width)
    ).drop("_krank")
