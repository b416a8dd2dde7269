"""Lines that recur across documents, up to their variable fields.

A tree of fixed depth sorts lines as a log parser does: first by their number of words, then
by their leading words, where a word with a digit counts as a variable. In a leaf that enough
documents reach, a line has two templates, each made of constant words in their places. In the
narrow one, all words are constant that enough lines have there. The wide one takes only the
line's most frequent words. It counts if most lines with the rarest of them have the others
too, so the values of a field stay variable however often each of them occurs, and common
words that meet by chance make no template. Lines whose template recurs are dropped, but for
the first document that has it. A long line needs no template: two documents with the same
words in it are enough, as it can't be in both by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.tables import documents, stored
from claimflow.llm.words import mixed, slices, word_lines, words

LEADING_WORDS = 3
#: A leaf, a constant word or a template counts from so many documents on.
DOCUMENTS = 10
#: A template needs this share of constant words.
CONSTANT_PERCENT = 60
#: A wide template is in this share of the lines that have its rarest constant word.
TOGETHER_PERCENT = 50
VARIABLE = 1
#: From so many words on, a line recurs if two documents have it.
LONG_WORDS = 50


def parsed_lines(docs: DataFrame, leading: int = LEADING_WORDS) -> DataFrame:
    """Each line with words: row_key, doc_id, its number in the text, leaf, size, and hashes of all and each of its words."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = words(part.column("text"))
                of_word = word_lines(part.column("text"), found)
                hashes = np.where(of_word.any_digit, np.uint64(VARIABLE), found.hashes)
                n = len(hashes)
                if not n:
                    continue
                owner = np.searchsorted(found.first, np.arange(n), "right") - 1
                begins = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (of_word.line[1:] != of_word.line[:-1])])
                sizes = np.diff(np.r_[begins, n])
                leaf = mixed(sizes.astype(np.uint64))
                for i in range(leading):
                    word = np.where(sizes > i, hashes[np.minimum(begins + i, n - 1)], np.uint64(0))
                    leaf = mixed(leaf + word * np.uint64(2 * i + 3))
                in_line = (np.arange(n) - np.repeat(begins, sizes)).astype(np.uint64)
                whole = np.add.reduceat(mixed(found.hashes + mixed(in_line + np.uint64(1))), begins)
                yield pa.record_batch(
                    [
                        part.column("row_key").take(pa.array(owner[begins])),
                        part.column("doc_id").take(pa.array(owner[begins])),
                        pa.array((of_word.line[begins] - of_word.first_line[owner[begins]]).astype(np.int32)),
                        pa.array(leaf.view(np.int64)),
                        pa.array(sizes.astype(np.int32)),
                        pa.array(whole.view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(np.r_[begins, n], pa.int32()), pa.array(hashes.view(np.int64))),
                    ],
                    names=["row_key", "doc_id", "line", "leaf", "n_words", "whole", "words"],
                )

    keyed = docs.select(row_key().alias("row_key"), "doc_id", "text")
    kinds = "row_key long, doc_id long, line int, leaf long, n_words int, whole long, words array<long>"
    return keyed.mapInArrow(rows, kinds)


def row_key() -> Column:
    """Tells documents apart even where a doc_id is null or repeated."""
    return F.xxhash64("doc_id", "text")


def recurring_lines(docs: DataFrame, least: int = DOCUMENTS) -> DataFrame:
    """row_key and line number of the lines to drop, with the template and its number of documents."""
    lines = parsed_lines(docs)
    places = stored(lines.drop("words"), "lines")
    leaves = places.select("leaf", "row_key").distinct().groupBy("leaf").count().where(F.col("count") >= least)
    leaves = stored(leaves.select("leaf"), "leaves")
    lines = stored(lines.join(leaves, "leaf"), "lines-of-leaves")
    placed = lines.select("leaf", "row_key", "line", F.posexplode("words").alias("place", "word"))
    constants = (
        placed.groupBy("leaf", "place", "word")
        .agg(F.count(F.lit(1)).alias("n"))
        .where((F.col("n") >= least) & (F.col("word") != VARIABLE))
    )
    frequent = (
        placed.join(stored(constants, "constant-words"), ["leaf", "place", "word"])
        .groupBy("leaf", "row_key", "line")
        .agg(F.sort_array(F.collect_list(F.struct("n", F.xxhash64("place", "word").alias("word"))), asc=False).alias("found"))
    )
    # The wide template ends with the word that completes the share, and those as frequent.
    needed = F.expr(f"cast(ceil({CONSTANT_PERCENT} * n_words / 100) as int)")
    wide = F.expr("transform(filter(found, x -> x.n >= rarest), x -> x.word)")
    found = (
        lines.select("leaf", "row_key", "doc_id", "line", "n_words")
        .join(frequent, ["leaf", "row_key", "line"])
        .where(F.size("found") >= needed)
        .withColumn("rarest", F.get("found", needed - 1)["n"])
        .select(
            "row_key",
            "doc_id",
            "line",
            F.xxhash64("leaf", F.sort_array("found.word")).alias("narrow"),
            F.xxhash64("leaf", F.sort_array(wide), F.lit("wide")).alias("wide"),
            "rarest",
        )
    )
    found = stored(found, "line-templates")
    narrow = found.select("row_key", "doc_id", "line", F.col("narrow").alias("template"), F.lit(0).alias("rarest"))
    wide = found.select("row_key", "doc_id", "line", F.col("wide").alias("template"), "rarest")
    templates = narrow.union(wide)
    recurring = (
        templates.groupBy("template", "row_key")
        .agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("lines"), F.max("rarest").alias("rarest"))
        .groupBy("template")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.min(F.struct("doc_id", "row_key")).alias("first"),
            F.sum("lines").alias("lines"),
            F.max("rarest").alias("rarest"),
        )
        .where((F.col("documents") >= least) & F.expr(f"100 * lines >= {TOGETHER_PERCENT} * rarest"))
        .select("template", "documents", "first")
    )
    return (
        templates.join(stored(recurring, "recurring-templates"), "template")
        .where(F.col("row_key") != F.col("first.row_key"))
        .select("row_key", "line", "template", "documents")
        .union(_long_lines(places))
        .distinct()
    )


def _long_lines(places: DataFrame) -> DataFrame:
    """The long lines that an earlier document has word for word, with the line's hash as template."""
    long = places.where(F.col("n_words") >= LONG_WORDS).select("row_key", "doc_id", "line", F.col("whole").alias("template"))
    recurring = (
        long.groupBy("template", "row_key")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("template")
        .agg(F.count(F.lit(1)).alias("documents"), F.min(F.struct("doc_id", "row_key")).alias("first"))
        .where("documents > 1")
    )
    return (
        long.join(stored(recurring, "recurring-long-lines"), "template")
        .where(F.col("row_key") != F.col("first.row_key"))
        .select("row_key", "line", "template", "documents")
    )


def drop_recurring_lines(docs: DataFrame, least: int = DOCUMENTS) -> DataFrame:
    """`docs` without the lines whose template recurs in `least` documents, or long ones in two.

    All columns stay; `dropped_lines` is added. The first document with a template, by doc_id,
    keeps it. Rows that are alike in doc_id and text are one document and all keep or lose a
    line together. Null texts stay null. Documents may end up empty; they are not removed here.
    """
    dropped = recurring_lines(docs, least).groupBy("row_key").agg(F.collect_set("line").alias("_dropped"))
    # The lists of dropped lines grow with the corpus, so they are never broadcast.
    stays = lambda _, i: ~F.array_contains("_dropped", i)
    rest = F.array_join(F.filter(F.split("text", "\n", -1), stays), "\n")
    return (
        docs.withColumn("_key", row_key())
        .join(stored(dropped, "dropped-lines").withColumnRenamed("row_key", "_key").hint("merge"), "_key", "left")
        .withColumn("text", F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(rest))
        .withColumn("dropped_lines", F.coalesce(F.size("_dropped"), F.lit(0)))
        .drop("_key", "_dropped")
    )


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the text that is left, and how many lines it lost."""
    return drop_recurring_lines(documents(spark, folder)).select("doc_id", "dropped_lines", "text")
