"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before it wrote, and writes its own result as Parquet in the
shared work folder, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.language import without_language
from claimflow.llm.line_templates import drop_recurring_lines
from claimflow.llm.packing import packed_pieces
from claimflow.llm.quality_rules import quality_rules, without_lines
from claimflow.llm.similar_documents import similar_documents
from claimflow.llm.tables import beside_others, documents, stored


def _changed_texts(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What `work` makes of doc_id, text and source, in the columns of `docs`, with n_chars of the new text."""
    changed = beside_others(docs, ["doc_id", "text", "source"], work)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that fail the quality rules, and lines that a host repeats everywhere.

    Null, empty and very short texts fail. Repeated rows are judged alike, and no table is too
    small: an empty one stays empty. Other columns are kept whatever their names.
    """

    def kept(texts: DataFrame) -> DataFrame:
        return quality_rules(texts).where("kept").withColumn("text", without_lines(F.col("text"), F.col("removed")))

    return _changed_texts(docs, kept)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents without a recognisable language; labels stay as they are.

    Null texts and texts without letters have none. If no row has a label, every text with letters stays.
    """
    unknown = stored(without_language(docs), "no-language")
    return beside_others(docs, ["doc_id", "text"], lambda texts: _matching(_hashed(texts), unknown, "left_anti"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that recur across documents, and documents that have no words left, null texts included."""
    return _changed_texts(docs, drop_recurring_lines).where(F.col("text").rlike("[^ \\t-\\r]"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates; repeated rows are such a group too.

    Texts without words, null ones included, are similar to none and stay.
    """
    rows = similar_documents(docs).where("n_shingles > 0").groupBy("component", "doc_id", "text_hash").count()
    rows = stored(rows, "similar-rows")
    first = rows.groupBy("component").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
    others = rows.join(first, "component").where("doc_id is distinct from first.doc_id or text_hash != first.text_hash")
    others = stored(others.select("doc_id", "text_hash"), "near-duplicates")
    repeated = stored(rows.where("count > 1").select("doc_id", "text_hash"), "repeated-rows")

    def kept(texts: DataFrame) -> DataFrame:
        stay = _matching(_hashed(texts), others, "left_anti")
        once = _matching(stay, repeated, "left_semi").dropDuplicates(["doc_id", "_hash"])
        return _matching(stay, repeated, "left_anti").union(once)

    return beside_others(docs, ["doc_id", "text"], kept)


def _hashed(texts: DataFrame) -> DataFrame:
    return texts.withColumn("_hash", F.xxhash64("text"))


def _matching(keyed: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Join by doc_id and text; such lists grow with the corpus, so they are never broadcast."""
    return keyed.join(rows.hint("merge"), keyed["doc_id"].eqNullSafe(rows["doc_id"]) & (keyed["_hash"] == rows["text_hash"]), how)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the tokens of all documents in training sequences."""
    return packed_pieces(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
