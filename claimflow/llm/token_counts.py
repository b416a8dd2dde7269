"""Token counts of whole texts from the counts of their distinct pieces.

Each distinct piece of the corpus is tokenized once. A document's pieces are then joined to
these counts and summed, so no text is tokenized as a whole and no ids are kept. The most
frequent pieces, a bounded number of them, are looked up where the documents are read; only
the rare rest takes part in the shuffled join, where no piece is common enough to be a hot key.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.tables import documents, stored
from claimflow.llm.tokens import Library, piece, spaced_words
from claimflow.llm.words import slices

#: At most so many pieces are sent to all tasks, and a task counts so many before it passes them on.
FREQUENT = 250_000
COUNTED = 500_000
LIMIT = 512


def _splitter(tokenizer: str) -> Callable[[str], list[str]]:
    """`spaced_words`, with the tokenizer's special strings as pieces of their own."""
    special = Library(tokenizer).special
    cut = re.compile(f"({'|'.join(map(re.escape, special))})")

    def split(text: str) -> list[str]:
        if not any(x in text for x in special):
            return spaced_words(text) if text else []
        parts = enumerate(cut.split(text))
        return [y for i, x in parts if x for y in (["\r" + x] if i % 2 else spaced_words(x))]

    return split


def piece_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Each distinct piece with how often it occurs (`n`) and its number of `tokens`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, total = _splitter(tokenizer), Counter()
        for batch in batches:
            for part in slices(batch, "text"):
                total.update(chain.from_iterable(map(split, part.column("text").fill_null("").to_pylist())))
                if len(total) > COUNTED:
                    yield _columns(piece=list(total), n=list(total.values()))
                    total.clear()
        yield _columns(piece=pa.array(list(total), pa.string()), n=pa.array(list(total.values()), pa.int64()))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = Library(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                sizes = [len(x) for x in library.ids([piece(x) for x in part.column("piece").to_pylist()])]
                yield pa.record_batch([*part.columns, pa.array(sizes, pa.int64())], names=["piece", "n", "tokens"])

    counted = docs.select("text").mapInArrow(count, "piece string, n long")
    return counted.groupBy("piece").agg(F.sum("n").alias("n")).mapInArrow(tokens, "piece string, n long, tokens long")


def _columns(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)


def frequent_pieces(pieces: DataFrame, most: int = FREQUENT) -> DataFrame:
    """The most frequent pieces, at most `most`, cut at a power of the frequency."""
    band = F.floor(8 * F.log2("n"))
    left, lowest = most, None
    for row in pieces.groupBy(band.alias("band")).count().orderBy(F.desc("band")).collect():
        left -= row["count"]
        if left < 0:
            break
        lowest = row["band"]
    return pieces.where(band >= lowest if lowest is not None else F.lit(False))


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every row's whole text.

    `tokenizer` is the path of a byte-level tokenizers file. Special strings in a text count as
    the library counts them by default. Null and empty texts have no bytes and no tokens. Rows
    are counted one by one, repeated ones too; other columns are ignored.
    """
    pieces = stored(piece_counts(docs, tokenizer), "pieces")
    frequent = frequent_pieces(pieces)
    known = docs.sparkSession.sparkContext.broadcast({x: n for x, n in frequent.select("piece", "tokens").collect()})

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, table = _splitter(tokenizer), known.value
        row_id = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices(batch, "text"):
                ids, doc_ids, sizes, sums, rare, times = [], [], [], [], [], []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    found = Counter(split(text or ""))
                    unknown = [x for x in found if x not in table]
                    ids += [row_id] * (1 + len(unknown))
                    doc_ids += [doc_id] * (1 + len(unknown))
                    sizes += [len((text or "").encode())] + [0] * len(unknown)
                    sums += [sum(table[x] * n for x, n in found.items() if x in table)] + [0] * len(unknown)
                    rare += [None, *unknown]
                    times += [0, *(found[x] for x in unknown)]
                    row_id += 1
                yield _columns(
                    row_id=pa.array(ids, pa.int64()),
                    doc_id=pa.array(doc_ids, pa.int64()),
                    n_bytes=pa.array(sizes, pa.int64()),
                    known=pa.array(sums, pa.int64()),
                    piece=pa.array(rare, pa.string()),
                    times=pa.array(times, pa.int64()),
                )

    schema = "row_id long, doc_id long, n_bytes long, known long, piece string, times long"
    found = docs.select("doc_id", "text").mapInArrow(rows, schema)
    return (
        found.join(pieces.select("piece", "tokens"), "piece", "left")
        .groupBy("row_id", "doc_id")
        .agg(
            F.sum("n_bytes").alias("n_bytes"),
            F.sum(F.col("known") + F.col("times") * F.coalesce("tokens", F.lit(0))).alias("n_tokens"),
        )
        .drop("row_id")
    )


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 512 tokens."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(documents(spark, folder), path).withColumn("over_limit", F.col("n_tokens") > LIMIT)
