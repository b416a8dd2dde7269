"""Rules on a document's words and lines, and on lines that its host repeats everywhere.

Each document is measured by itself. Then its lines are normalised, hashed and counted over
the documents of their host. A line that many of a host's documents have, or most of them, is
furniture such as a menu or a notice: it is removed from all of them but the first, and a
document that loses most of its words that way is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.tables import documents, stored

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 10
REPEATED_PERCENT = 20
#: A line is removed if more than this many documents of a host have it, however large the host.
LINE_DOCUMENTS = 20
#: In a smaller host, more than this share is enough, from this many documents on.
SHARE_PERCENT = 75
SHARE_DOCUMENTS = 3
#: A document is rejected if fewer than this share of its words stay.
KEPT_PERCENT = 50


def _let(value: Column, body) -> Column:
    """`body` of a value that is worked out once, though the body names it several times."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The runs of characters between space, tab, line feed, vertical tab, form feed and return."""
    bare = F.trim(text, F.lit(BLANKS))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, "[ \\t-\\r]+"))


def repeated_words(found: Column, width: int = 5) -> Column:
    """How many words lie in a `width`-word window that the text has twice or more."""

    def covered(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda s, x, i: F.coalesce(F.get(s, i)["h"] == x["h"], F.lit(False))
        again = lambda s: F.filter(s, lambda x, i: same(s, x, i - 1) | same(s, x, i + 1))
        places = lambda s: F.sort_array(F.transform(again(s), lambda x: x["i"]))
        reach = lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(width)), F.lit(width))),
            F.lit(0).cast("long"),
            lambda total, n: total + n,
        )
        return _let(pairs, lambda s: _let(places(s), reach))

    hashed = lambda all_words: F.transform(all_words, lambda w: F.xxhash64(w))
    starts = lambda h: F.sequence(F.lit(0), F.size(h) - width)
    runs = lambda h: F.transform(starts(h), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(width)]))
    counted = lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0).cast("long")).otherwise(covered(r))
    return F.when(F.size(found) < width, F.lit(0).cast("long")).otherwise(
        _let(hashed(found), lambda h: _let(runs(h), counted))
    )


def normalised(line: Column) -> Column:
    """Lower case, digits as 0, blanks as single spaces."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), "[0-9]", "0"), "[ \\t-\\r]+", " "))


def lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n", -1), lambda x: F.trim(x, F.lit(BLANKS)) != "")


def measures(docs: DataFrame) -> DataFrame:
    """`docs` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed."""
    text = F.coalesce("text", F.lit(""))
    total = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words"),
    )
    repeated = lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")
    return (
        docs.withColumn("_words", _let(words(text), total))
        .withColumns(
            {
                "n_words": F.col("_words.n_words"),
                "word_chars": F.col("_words.word_chars"),
                "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
                "n_dup_lines": _let(lines(text), repeated),
                "n_repeat_words": F.col("_words.n_repeat_words"),
            }
        )
        .withColumn(
            "base_failed",
            F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {REPEATED_PERCENT} * n_words"),
        )
        .drop("_words")
    )


def frequent_lines(docs: DataFrame) -> DataFrame:
    """Normalised lines above either limit: host, line hash, documents with it, the first of them.

    A doc_id counts once for each of its lines, however many rows it has. Hosts are hashed too; null is a host.
    """
    host = F.xxhash64("source").alias("host")
    of_host = docs.select(host, "doc_id").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("host_documents"))
    hashes = F.array_distinct(F.transform(lines(F.col("text")), lambda x: F.xxhash64(normalised(x))))
    return (
        docs.select(host, F.col("doc_id"), F.explode(hashes).alias("line"))
        .distinct()
        .groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first_id"))
        .where(F.col("n") >= SHARE_DOCUMENTS)
        .join(of_host, "host")
        .where(F.expr(f"n > {LINE_DOCUMENTS} or 100 * n > {SHARE_PERCENT} * host_documents"))
        .select("host", "line", "n", "first_id")
    )


def removed_lines(docs: DataFrame) -> DataFrame:
    """Per doc_id and host, the hashes of the lines to remove and how many words they have."""
    frequent = stored(frequent_lines(docs), "frequent-lines")
    size = lambda x: F.size(F.split(x, " "))
    each = F.transform(
        lines(F.col("text")),
        lambda x: _let(normalised(x), lambda y: F.struct(F.xxhash64(y).alias("line"), size(y).alias("words"))),
    )
    return (
        docs.select("doc_id", *_keys(), F.posexplode(each).alias("place", "found"))
        .select("doc_id", "host", "text_hash", "place", "found.*")
        .join(frequent, ["host", "line"])
        .where(~F.col("doc_id").eqNullSafe(F.col("first_id")))
        .select("doc_id", "host", "text_hash", "place", "line", "words")
        .distinct()
        .groupBy("doc_id", "host", "text_hash")
        .agg(F.collect_set("line").alias("removed"), F.sum("words").alias("removed_words"))
    )


def quality_rules(docs: DataFrame) -> DataFrame:
    """`docs` with its measures, the hashes of lines to remove, words lost, and `kept`.

    A null text has no words and fails. Rows that repeat a doc_id are judged by their own
    text. Copies of one row share a verdict, as their lines are removed together. Columns of
    `docs` other than the ones added here stay.
    """
    lost = stored(removed_lines(docs), "removed-lines").select(
        F.col("doc_id").alias("_id"),
        F.col("host").alias("_host"),
        F.col("text_hash").alias("_text"),
        "removed",
        "removed_words",
    )
    same = F.expr("doc_id <=> _id and host = _host and text_hash = _text")
    # One comparison, which a filter on `kept` can't split: half of it below the join would measure each text again.
    stays = F.when(F.col("base_failed"), F.lit(-1)).otherwise(F.col("n_words") - F.col("removed_words"))
    return (
        measures(docs)
        .select("*", *_keys())
        .join(lost.hint("merge"), same, "left")
        .withColumn("removed_words", F.coalesce("removed_words", F.lit(0).cast("long")))
        .withColumn("kept", 100 * stays >= KEPT_PERCENT * F.col("n_words"))
        .drop("_id", "_host", "_text", "host", "text_hash")
    )


def _keys() -> tuple[Column, Column]:
    return F.xxhash64("source").alias("host"), F.xxhash64("text").alias("text_hash")


def without_lines(text: Column, removed: Column) -> Column:
    """The text without the lines whose normalised hash is listed."""
    stays = lambda x: ~F.array_contains(removed, F.xxhash64(normalised(x)))
    return F.when(removed.isNull(), text).otherwise(F.array_join(F.filter(F.split(text, "\n", -1), stays), "\n"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document."""
    docs = documents(spark, folder).select("doc_id", "text", "source")
    return quality_rules(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "removed_words",
    )
