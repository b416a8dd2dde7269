"""Groups of equal texts, found by exchanging compressed fingerprints.

Every partition of documents offers its distinct fingerprints, sorted and Golomb-coded, to
the owners of their ranges. An owner answers each offer with a bitmap of the fingerprints
that others have offered too. Only the texts behind them are then shuffled and compared byte
by byte, so texts that occur once never leave their partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.tables import documents, stored

#: Bits of a fingerprint beyond those that number the rows: one text in 2^10 is compared in vain.
SPARE_BITS = 10
#: A group with this share of the rows or more is joined by broadcast; there can't be more groups than its inverse.
HOT_SHARE = 1000

_OFFER = "owner int, sender int, count int, low_bits int, quotients binary, remainders binary"


def exact_copies(docs: DataFrame) -> DataFrame:
    """Tell for each document which one of its equals stays: the one with the largest doc_id.

    One row per row of `docs`: doc_id, keep_id, group_size, kept, text_sha256. A null text counts
    as empty, and empty texts are equal. Exactly one row of a group is kept, also where a doc_id
    is repeated or null; null counts as the smallest. Other columns are ignored. `docs` is read
    twice and must give its rows in the same order again, as stored tables do; if it does not,
    the job fails. An owner holds 8 bytes for each fingerprint of its range, so
    spark.sql.shuffle.partitions has to grow with the corpus.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("hash")).rdd
    if not rows.getNumPartitions():
        rows = spark.sparkContext.parallelize([], 1)
    senders = rows.getNumPartitions()
    hashes = stored(spark.createDataFrame(rows.mapPartitionsWithIndex(_hashes), "sender int, hashes binary"), "hashes")
    total = docs.count()
    bits = min(64, total.bit_length() + SPARE_BITS)
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    offers = hashes.mapInArrow(_offers(bits, owners), _OFFER).repartitionById(owners, "owner")
    answers = offers.mapInArrow(_answers, "sender int, hashes binary, owner int, count int, repeated binary")
    own = hashes.selectExpr("sender", "hashes", "-1 as owner", "0 as count", "cast(null as binary) as repeated")
    suspects = own.union(answers).repartitionById(senders, "sender").rdd.mapPartitions(_suspects(bits))
    checked = spark.createDataFrame(
        rows.zip(suspects).mapPartitions(_texts_to_compare),
        "doc_id long, text_sha256 string, text string",
        verifySchema=False,
    )
    checked = stored(checked.withColumn("row", F.monotonically_increasing_id()), "suspect-texts")
    return _with_groups(checked, total)


def _hashes(sender: int, rows: Iterator[Row]) -> Iterator[tuple]:
    yield sender, bytearray(np.fromiter((row["hash"] for row in rows), np.int64).tobytes())


def _fingerprints(hashes: bytes, bits: int) -> np.ndarray:
    return np.frombuffer(hashes, np.uint64) >> np.uint64(64 - bits)


def golomb_coded(rising: np.ndarray) -> tuple[int, bytes, bytes]:
    """Code the steps between rising numbers by a power of two: its exponent, quotients in unary, remainders."""
    steps = np.diff(rising, prepend=np.uint64(0))
    low_bits = max(0, int(rising[-1] // np.uint64(len(rising))).bit_length() - 1)
    quotients = (steps >> np.uint64(low_bits)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + len(steps), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    remainders = (steps[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
    return low_bits, np.packbits(unary).tobytes(), np.packbits(remainders.astype(np.uint8)).tobytes()


def golomb_decoded(count: int, low_bits: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))
    high = (np.diff(ones, prepend=-1) - 1).astype(np.uint64) << np.uint64(low_bits)
    low = np.unpackbits(np.frombuffer(remainders, np.uint8), count=count * low_bits).reshape(count, low_bits)
    return np.cumsum(high + low.astype(np.uint64) @ (np.uint64(1) << np.arange(low_bits, dtype=np.uint64)))


def _offers(bits: int, owners: int):
    """Deal each partition's distinct fingerprints to the owners of their ranges."""
    width = -(-(1 << bits) // owners)

    def offers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sender, hashes in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                prints = np.unique(_fingerprints(hashes.as_buffer(), bits))
                owner, first = np.unique(prints // np.uint64(width), return_index=True)
                parts = zip(owner.tolist(), np.split(prints, first[1:]), strict=True) if len(prints) else ()
                messages = [(o, sender, len(x), *golomb_coded(x - np.uint64(o * width))) for o, x in parts]
                yield _batch(messages, _OFFER)

    return offers


def _batch(rows: list[tuple], fields: str) -> pa.RecordBatch:
    names, kinds = zip(*(field.split() for field in fields.split(", ")), strict=True)
    kinds = [{"int": pa.int32(), "binary": pa.binary()}[kind] for kind in kinds]
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], names=names)


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark in each offer to one owner what others have offered too."""
    offers = [row for batch in batches for row in zip(*(x.to_pylist() for x in batch.columns), strict=True)]
    if not offers:
        return
    prints = [golomb_decoded(*offer[2:]) for offer in offers]
    every = np.sort(np.concatenate(prints))
    repeated = np.unique(every[1:][every[1:] == every[:-1]])
    for (owner, sender, count, *_), own in zip(offers, prints, strict=True):
        marks = np.packbits(np.isin(own, repeated, assume_unique=True)).tobytes()
        fields = "sender int, hashes binary, owner int, count int, repeated binary"
        yield _batch([(sender, None, owner, count, marks)], fields)


def _suspects(bits: int):
    """For each row of a partition in order: its hash if another row may have the same text, else None."""

    def suspects(rows: Iterator[Row]) -> Iterator[int | None]:
        own, *answers = sorted(rows, key=lambda row: row["owner"])
        marks = [np.unpackbits(np.frombuffer(x["repeated"], np.uint8), count=x["count"]) for x in answers]
        _, place, copies = np.unique(_fingerprints(own["hashes"], bits), return_inverse=True, return_counts=True)
        suspect = (copies > 1) | np.concatenate([*marks, np.empty(0, np.uint8)]).astype(bool)
        for value, marked in zip(np.frombuffer(own["hashes"], np.int64).tolist(), suspect[place].tolist(), strict=True):
            yield value if marked else None

    return suspects


def _texts_to_compare(pairs: Iterator[tuple[Row, int | None]]) -> Iterator[tuple]:
    for row, suspect in pairs:
        if suspect is not None and suspect != row["hash"]:
            raise RuntimeError("the documents came in another order when read again; store them first")
        text = row["text"]
        yield row["doc_id"], hashlib.sha256(text.encode()).hexdigest(), None if suspect is None else text


def _with_groups(checked: DataFrame, total: int) -> DataFrame:
    """Compare the suspects' texts; each task sends a text once, however often it has it."""
    age = F.coalesce("doc_id", F.lit(-(1 << 63)))
    groups = (
        checked.where("text is not null")
        .groupBy("text")
        .agg(F.max("doc_id").alias("keep_id"), F.max_by("row", age).alias("keep_row"), F.count("*").alias("group_size"))
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "keep_row", "group_size")
    )
    groups = stored(groups, "equal-texts")
    hot = F.col("group_size") >= total // HOT_SHARE + 1
    suspects = checked.where("text is not null").select("doc_id", "row", "text_sha256")
    common = F.broadcast(groups.where(hot))
    alone = checked.where("text is null").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    found = [
        suspects.join(common, "text_sha256"),
        suspects.join(common, "text_sha256", "left_anti").join(groups.where(~hot), "text_sha256"),
    ]
    for part in found:
        kept = (F.col("row") == F.col("keep_row")).alias("kept")
        alone = alone.union(part.select("doc_id", "keep_id", "group_size", kept, "text_sha256"))
    return alone


def documents_without_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one of its equals that stays."""
    return exact_copies(documents(spark, folder))
