"""Tables in the cluster's shared work folder, and fixed-size histograms of hashed values."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.session import work_dir

SLICES = 64


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to the shared work folder and read it back.

    The copy cuts the lineage: a lost executor costs a reread, not a recomputation,
    and Spark knows the size of what it joins next.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def beside_others(docs: DataFrame, needed: list[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply `work` to the needed columns of `docs` and return all of them, in order.

    The other columns wait inside a single one meanwhile, so none of their names can clash
    with those that `work` gives its own columns.
    """
    others = [name for name in docs.columns if name not in needed]
    waiting = F.struct(*(F.col(f"`{name}`") for name in others)) if others else F.lit(None)
    done = work(docs.select(*needed, waiting.alias("other columns")))
    return done.select(
        *(F.col("other columns")[name].alias(name) if name in others else F.col(name) for name in docs.columns)
    )


def histogram(slices: DataFrame, counters: int) -> np.ndarray:
    """Add up the rows (slice int, counts binary) that tasks made with `histogram_rows`.

    Every task sends `counters` numbers whatever it has read, so both the shuffle per
    task and the array on the driver have a fixed size.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                part = np.frombuffer(counts, np.uint32).astype(np.uint64)
                sums[k] = sums[k] + part if k in sums else part
        yield _rows(sums)

    total = np.zeros(counters, np.uint32)
    width = counters // SLICES
    for row in slices.repartition("slice").mapInArrow(add, "slice int, counts binary").collect():
        total[row["slice"] * width : (row["slice"] + 1) * width] = np.frombuffer(row["counts"], np.uint32)
    return total


def histogram_rows(counts: np.ndarray) -> pa.RecordBatch:
    """One task's counts, cut into slices that are added up in parallel."""
    return _rows(dict(enumerate(counts.reshape(SLICES, -1))))


def _rows(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
    top = np.iinfo(np.uint32).max
    return pa.record_batch(
        [
            pa.array(list(slices), pa.int32()),
            pa.array([np.minimum(x, top).astype(np.uint32).tobytes() for x in slices.values()], pa.binary()),
        ],
        names=["slice", "counts"],
    )
