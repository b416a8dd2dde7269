"""The best documents for each of many short texts, by weighted common terms.

Documents lie in slices of bounded size, each with its own posting lists. The terms are dealt to
owners by how common they are. Bundles of queries pass the owners one after another, the one of the
rarest terms first, and carry the scores of the documents found so far in a slice. Each owner adds
what its terms contribute; the last one, whose terms are in most documents, passes on only the best.
So the many scores that common terms give never leave the task that makes them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.llm.tables import documents, histogram, histogram_rows, stored
from claimflow.llm.words import slices, words

TOP = 10
#: An owner has the terms that up to one document in so many holds; the last owner has the rest.
OWNERS = (500, 25)
BUNDLE_ITEMS = 256
SLICE_DOCUMENTS = 8192
SLICE_TERMS = 1 << 22
MARKS = 1 << 20

#: Terms consist of ASCII letters and digits and of all other characters beyond ASCII.
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_SLICE = "documents binary, lengths binary, terms array<long>, places array<binary>, counts array<binary>"
_CARRIED = "bundle long, slice long, item_id long, places binary, scores binary"


def ranked_documents(items: DataFrame, docs: DataFrame, k: int = TOP) -> DataFrame:
    """The k documents with the highest scores above 0 for each item: item_id, rank, doc_id, score.

    `items` has item_id and text, `docs` has doc_id and text; other columns are ignored. A score sums
    over the item's distinct terms what term_scores gives, times a weight that falls with the number
    of documents that hold the term. Equal scores go by doc_id. A null or empty text has no terms.
    Rows with the same item_id are one item with the terms of all. Rows that repeat a doc_id are
    documents of their own; rows without a doc_id or item_id are left out. Terms are told apart by
    64-bit hashes. Without any terms the result is empty.
    """
    spark = docs.sparkSession
    wanted = items.where("item_id is not null").select("item_id", "text").mapInArrow(_item_terms, "item_id long, term long")
    wanted = stored(wanted.distinct(), "query-terms")
    marks = spark.sparkContext.broadcast(_marked(wanted))
    index = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(_index(marks), _SLICE)
    index = stored(index.withColumn("slice", F.monotonically_increasing_id()), "index-slices")
    sizes = index.select("lengths").mapInArrow(_sizes, "filled long, terms long").agg(F.sum("filled"), F.sum("terms"))
    filled, total = (x or 0 for x in sizes.first())
    bundles = wanted.select("item_id").distinct().count() // BUNDLE_ITEMS + 1
    postings = _owned_postings(index, wanted, bundles, filled)
    everywhere = index.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(bundles - 1).cast("long"))).alias("bundle"),
        "slice",
        F.lit(None).cast("array<long>").alias("items"),
        F.lit(0).cast("long").alias("weight"),
        F.col("documents").alias("places"),
        F.col("lengths").alias("counts"),
    )
    carried = spark.createDataFrame([], _CARRIED)
    for owner in range(len(OWNERS) + 1):
        last = owner == len(OWNERS)
        owned = postings.where(F.col("owner") == owner).drop("owner").union(everywhere)
        carried = (
            carried.groupBy("bundle", "slice")
            .cogroup(owned.groupBy("bundle", "slice"))
            .applyInArrow(_stage(filled, total, k if last else None), "item_id long, doc_id long, score long" if last else _CARRIED)
        )
        carried = stored(carried, "best-of-slices" if last else "carried-scores")
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = carried.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def term_scores(counts: np.ndarray, lengths: np.ndarray, filled: int, total: int) -> np.ndarray:
    """What occurrences in a text of so many terms count for, below 1,000,000, before the term's weight."""
    norm = 10 + 90 * lengths * filled // total
    return 1_000_000_000 * counts // (1000 * counts + 8 * norm)


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = words(batch.column(1), _BETWEEN)
        ids = batch.column(0).cast(pa.int64()).to_numpy()
        columns = [np.repeat(ids, np.diff(found.first)), found.hashes.view(np.int64)]
        yield pa.record_batch([pa.array(x) for x in columns], names=["item_id", "term"])


def _marked(wanted: DataFrame) -> np.ndarray:
    """Which last bits the wanted terms have, so that most others are passed over; its size is fixed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(MARKS, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).to_numpy() & (MARKS - 1), minlength=MARKS)
        yield histogram_rows(total)

    return histogram(wanted.select("term").mapInArrow(count, "slice int, counts binary"), MARKS) > 0


def _index(marks):
    """Posting lists of the marked terms, for one slice of documents after another."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, terms, places, gathered = [], [], [], [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                found = words(part.column("text"), _BETWEEN)
                length = np.diff(found.first)
                kept = marks.value[found.hashes.view(np.int64) & (MARKS - 1)]
                terms.append(found.hashes.view(np.int64)[kept])
                places.append(np.repeat(np.arange(len(length)) + sum(map(len, ids)), length)[kept])
                ids.append(part.column("doc_id").cast(pa.int64()).to_numpy())
                lengths.append(length)
                gathered += len(terms[-1])
                if gathered >= SLICE_TERMS or sum(map(len, ids)) >= SLICE_DOCUMENTS:
                    yield _postings(*map(np.concatenate, (ids, lengths, terms, places)))
                    ids, lengths, terms, places, gathered = [], [], [], [], 0
        if ids:
            yield _postings(*map(np.concatenate, (ids, lengths, terms, places)))

    return index


def _postings(ids: np.ndarray, lengths: np.ndarray, terms: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    order = np.lexsort((places, terms))
    terms, places = terms[order], places[order].astype(np.int32)
    new = np.flatnonzero(np.r_[True, (terms[1:] != terms[:-1]) | (places[1:] != places[:-1])][: len(terms)])
    counts = np.diff(np.r_[new, len(terms)]).astype(np.int32)
    terms, places = terms[new], places[new]
    cuts = np.flatnonzero(terms[1:] != terms[:-1]) + 1
    columns = {
        "documents": pa.array([ids.tobytes()], pa.binary()),
        "lengths": pa.array([lengths.astype(np.int64).tobytes()], pa.binary()),
        "terms": pa.array([np.unique(terms)], pa.list_(pa.int64())),
    }
    for name, values in (("places", places), ("counts", counts)):
        lists = [x.tobytes() for x in np.split(values, cuts)] if len(terms) else []
        columns[name] = pa.array([lists], pa.list_(pa.binary()))
    return pa.record_batch(columns)


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64)
        yield pa.record_batch({"filled": [int((lengths > 0).sum())], "terms": [int(lengths.sum())]})


def _owned_postings(index: DataFrame, wanted: DataFrame, bundles: int, filled: int) -> DataFrame:
    """Posting lists with their weight, their owner, and the items of each bundle that have the term."""
    lists = index.select("slice", F.explode(F.arrays_zip("terms", "places", "counts")).alias("list")).select(
        "slice", F.col("list.terms").alias("term"), F.col("list.places").alias("places"), F.col("list.counts").alias("counts")
    )
    holding = lists.groupBy("term").agg(F.sum(F.length("places") / 4).cast("long").alias("holding"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * filled + 2) / (2 * F.col("holding") + 1)))
    owner = sum((F.col("holding") * share > filled).cast("int") for share in OWNERS)
    bundle = F.pmod(F.xxhash64("item_id"), F.lit(bundles)).alias("bundle")
    items = wanted.groupBy("term", bundle).agg(F.collect_list("item_id").alias("items"))
    terms = items.join(holding, "term").select("term", "bundle", "items", weight.alias("weight"), owner.alias("owner"))
    return lists.join(stored(terms, "owned-terms"), "term").select(
        "bundle", "slice", "items", "weight", "places", "counts", "owner"
    )


def _stage(filled: int, total: int, k: int | None):
    """One owner's work on a bundle of items and a slice of documents; with `k`, only the best are passed on."""

    def add(carried: pa.Table, owned: pa.Table) -> pa.Table:
        lists = owned.select(["items", "weight", "places", "counts"]).to_pylist()
        of_slice = next(row for row in lists if row["items"] is None)
        lengths = np.frombuffer(of_slice["counts"], np.int64)
        lists = [row for row in lists if row["items"] is not None]
        scores: dict[int, np.ndarray] = {}
        for row in carried.select(["item_id", "places", "scores"]).to_pylist():
            scores[row["item_id"]] = np.zeros(len(lengths), np.int64)
            scores[row["item_id"]][np.frombuffer(row["places"], np.int32)] = np.frombuffer(row["scores"], np.int64)
        for row in lists:
            places = np.frombuffer(row["places"], np.int32)
            counts = np.frombuffer(row["counts"], np.int32).astype(np.int64)
            added = row["weight"] * term_scores(counts, lengths[places], filled, total)
            for item in row["items"]:
                scores.setdefault(item, np.zeros(len(lengths), np.int64))[places] += added
        found = [(item, np.flatnonzero(x).astype(np.int32), x) for item, x in scores.items()]
        if k is None:
            n = len(found)
            slice_of = {name: [owned.column(name)[0].as_py()] * n for name in ("bundle", "slice")}
            columns = [*slice_of.values(), *zip(*((i, p.tobytes(), x[p].tobytes()) for i, p, x in found), strict=True)]
            kinds = [pa.int64()] * 3 + [pa.binary()] * 2
            names = ["bundle", "slice", "item_id", "places", "scores"]
            return pa.table([pa.array(x, t) for x, t in zip(columns if n else [()] * 5, kinds, strict=True)], names=names)
        ids = np.frombuffer(of_slice["places"], np.int64)
        best = [(item, p[np.lexsort((ids[p], -x[p]))[:k]], x) for item, p, x in found]
        columns = [
            np.repeat(np.array([item for item, _, _ in best], np.int64), [len(p) for _, p, _ in best]),
            np.concatenate([ids[p] for _, p, _ in best] or [ids[:0]]),
            np.concatenate([x[p] for _, p, x in best] or [lengths[:0]]),
        ]
        return pa.table([pa.array(x) for x in columns], names=["item_id", "doc_id", "score"])

    return add


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return ranked_documents(spark.read.parquet(f"{folder}/benchmark.parquet"), documents(spark, folder))
