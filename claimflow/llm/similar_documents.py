"""Documents whose word shingles overlap: a grouped prefix join and its connected components.

Shingles are ranked from rare to common. Two sets can only reach the required similarity
if they share a shingle among their first, rarest ones, their prefixes. Sets of equal size
and equal prefix form a group that enters the join once. Within the groups that share a
prefix shingle, every member is compared with one leader, so a family of thousands of
copies costs as many comparisons as it has members. The pairs which these comparisons
leave open are then expanded to the members and compared too. Before any comparison, pairs
are narrowed by size, by the place of the shared shingle and by a sketch of each set, which
shows how many shingles two sets do not share at least.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.components import smallest_reachable
from claimflow.llm.tables import documents, histogram, histogram_rows, stored
from claimflow.llm.words import mixed, shingle_sets, slices, windows, words

COUNTERS = 1 << 20
#: A sketch has so many numbers of 64 bits; each bit tells whether an odd number of shingles falls on it.
SKETCH = 8
SKETCHES = [f"sketch_{i}" for i in range(SKETCH)]
SHINGLE_WORDS = 5
PERCENT = 80


def similar_documents(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Give each document the smallest doc_id that links of similar shingle sets lead to.

    Two documents link when 100 * |A and B| >= percent * |A or B| for their sets of distinct
    `width`-word shingles. One row per row of `docs`: doc_id, n_shingles, component_id, text_hash
    and component, which tells components apart even where doc_ids repeat. A text of fewer words
    is one shingle; null, empty or blank text has none, links with nothing and keeps its own
    doc_id. Rows that repeat a doc_id are documents of their own. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    common = docs.sparkSession.sparkContext.broadcast(_shingle_counts(docs, width))
    sets = stored(docs.mapInArrow(_prefixes(common, width, percent), _PREFIX_ROW), "shingle-prefixes")
    links = _links(docs, sets.where("n_shingles > 0"), width, percent)
    return _with_components(sets.select("doc_id", "text_hash", "n_shingles", "set_id"), links)


def similar_documents_report(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document over five-word shingles at a similarity of 0.8."""
    return similar_documents(documents(spark, folder))


_PREFIX_ROW = (
    "doc_id long, text_hash long, n_shingles long, set_id long, group_id long, prefix array<long>, sketch array<long>"
)


def _shingle_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How often shingles occur, by their last bits: it only decides which count as rare."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                runs = windows(words(part.column("text")).hashes, width)
                total += np.bincount((runs & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
        yield histogram_rows(total)

    return histogram(docs.select("text").mapInArrow(count, "slice int, counts binary"), COUNTERS)


def _prefixes(common, width: int, percent: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = common.value
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, set_ids, group_ids, prefixes, sketches = [], [], [], [], []
                for shingles in shingle_sets(part.column("text"), width):
                    n = len(shingles)
                    sizes.append(n)
                    set_ids.append(_digest(shingles))
                    rank = np.argsort(counts[shingles & np.uint64(COUNTERS - 1)], kind="stable")
                    prefix = shingles[rank[: n - -(-percent * n // 100) + 1]] if n else shingles
                    group_ids.append(_digest(np.append(prefix, np.uint64(n))))
                    prefixes.append(prefix)
                    sketches.append(_sketch(shingles))
                ends = np.cumsum([0, *map(len, prefixes)])
                yield pa.record_batch(
                    [
                        part.column("doc_id").cast(pa.int64()),
                        part.column("text_hash"),
                        pa.array(sizes, pa.int64()),
                        pa.array(np.array(set_ids, np.uint64).view(np.int64)),
                        pa.array(np.array(group_ids, np.uint64).view(np.int64)),
                        pa.ListArray.from_arrays(
                            pa.array(ends, pa.int32()), pa.array(np.concatenate(prefixes).view(np.int64))
                        ),
                        pa.array(sketches, pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "text_hash", "n_shingles", "set_id", "group_id", "prefix", "sketch"],
                )

    return rows


def _digest(values: np.ndarray) -> np.uint64:
    """Hash of a sorted set of hashes."""
    return mixed(np.array([np.sum(mixed(values), dtype=np.uint64) + np.uint64(len(values))], np.uint64))[0]


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Bits in which two sets differ number no more than the shingles that only one of them has."""
    odd = np.bincount((shingles >> np.uint64(32)).astype(np.int64) % (64 * SKETCH), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _links(docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) of set_ids that connect all sets which similar pairs connect."""
    members = sets.groupBy("set_id").agg(
        F.min("group_id").alias("group_id"),
        F.min("n_shingles").alias("n"),
        F.min("doc_id").alias("doc_id"),
        *(F.min(F.col("sketch")[i]).alias(name) for i, name in enumerate(SKETCHES)),
    )
    groups = sets.groupBy("group_id").agg(
        F.min("set_id").alias("leader"), F.first("n_shingles").alias("n"), F.first("prefix").alias("prefix")
    )
    members = stored(
        members.join(groups.select("group_id", "leader"), "group_id").drop("group_id"),
        "shingle-groups",
    )
    entries = groups.select("leader", "n", F.posexplode("prefix").alias("place", "shingle"))
    # Most shingles occur once. They leave before anything but their number is gathered.
    repeated = entries.groupBy("shingle").count().where("count > 1").select("shingle")
    shared = stored(entries.join(repeated, "shingle"), "repeated-shingles")
    # What only one text has comes first in its prefix. So the set in which a shared shingle comes earliest
    # has changed least, and is similar to more of its family than any other.
    order = F.expr("place * 1099511627776L + (leader & 1099511627775L)")
    heads = shared.groupBy("shingle").agg(
        F.min_by("leader", order).alias("head"),
        F.min_by("n", order).alias("head_n"),
        F.min_by("place", order).alias("head_place"),
    )
    shared = stored(shared.join(heads, "shingle"), "shared-shingles")
    pairs = (
        shared.where(_may_reach("n", "place", "head_n", "head_place", percent) & (F.col("leader") != F.col("head")))
        .select(F.col("head").alias("a"), F.col("leader").alias("b"))
        .union(members.where("set_id != leader").select("leader", "set_id"))
        .distinct()
    )
    own = members.select(F.col("set_id").alias("a"), "n", *SKETCHES)
    pairs = pairs.join(own, "a").join(_other(own), F.col("b") == F.col("other_a")).where(_sketches_may_reach(percent))
    linked = stored(_similar_pairs(docs, members, pairs.select("a", "b"), width, percent), "linked-leaders")
    parts = stored(smallest_reachable(linked), "leader-components")
    rest = stored(_open_pairs(shared, members, parts, percent), "open-pairs")
    if rest.isEmpty():
        return linked
    return linked.union(_similar_pairs(docs, members, rest, width, percent))


def _other(df: DataFrame) -> DataFrame:
    return df.select([F.col(x).alias(f"other_{x}") for x in df.columns])


def _may_reach(n: str, place: str, other_n: str, other_place: str, percent: int) -> Column:
    """Whether two sets with a common shingle at these places can still overlap enough."""
    n, place, other_n, other_place = (F.col(x) for x in (n, place, other_n, other_place))
    return (100 + percent) * F.least(n - place, other_n - other_place) >= percent * (n + other_n)


def _sketches_may_reach(percent: int) -> Column:
    """Whether the bits in which two sketches differ leave room for enough common shingles."""
    bits = " + ".join(f"bit_count({x} ^ other_{x})" for x in SKETCHES)
    return F.expr(f"{100 + percent} * ({bits}) <= {100 - percent} * (n + other_n)")


def _open_pairs(shared: DataFrame, members: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that are not yet connected and could be similar.

    Groups are paired first. Only groups whose sizes, places and, for single members, sketches leave
    room for similar sets are then expanded to their members.
    """

    def with_part(df: DataFrame, column: str, name: str) -> DataFrame:
        roots = parts.select(F.col("node").alias(column), F.col("root").alias(name))
        return df.join(roots, column, "left").withColumn(name, F.coalesce(name, column))

    own = stored(with_part(members.drop("doc_id"), "set_id", "part"), "group-members")
    leaders = own.where("set_id = leader").drop("set_id")
    divided = own.join(leaders.select("leader", F.col("part").alias("leader_part")), "leader")
    divided = divided.groupBy("leader").agg(
        F.count(F.lit(1)).alias("members"), F.max(F.col("part") != F.col("leader_part")).alias("divided")
    )
    groups = stored(leaders.join(divided, "leader"), "open-groups")
    placed = with_part(shared.select("shingle", "leader", "place", "head"), "head", "head_part").drop("head")
    placed = placed.join(groups.select("leader", "part", "divided"), "leader")
    placed = placed.withColumn("apart", F.expr("divided or part != head_part")).drop("part", "divided", "head_part")
    # Blocks in which all belong together with the head, members included, are done.
    unsettled = placed.where("apart").select("shingle").distinct()
    placed = stored(placed.join(unsettled, "shingle", "left_semi").join(groups, "leader"), "open-blocks")
    pairs = (
        placed.join(_other(placed.where("apart")), F.col("shingle") == F.col("other_shingle"))
        .where("(not apart or leader < other_leader) and (divided or other_divided or part != other_part)")
        .where(_may_reach("n", "place", "other_n", "other_place", percent))
        .where(F.expr("members > 1 or other_members > 1") | _sketches_may_reach(percent))
        .select("leader", "other_leader")
        .union(groups.where("divided").select("leader", "leader"))
        .distinct()
    )
    own = own.select("leader", "set_id", "part", "n", *SKETCHES)
    return (
        pairs.join(own, "leader")
        .join(_other(own), "other_leader")
        .where("part != other_part and (leader != other_leader or set_id < other_set_id)")
        .where(_sketches_may_reach(percent))
        .select(F.col("set_id").alias("a"), F.col("other_set_id").alias("b"))
    )


def _similar_pairs(docs: DataFrame, members: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs of sets that are similar, by shingles made anew from the texts that take part."""
    pairs = stored(pairs, "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = stored(wanted.join(members.select("set_id", "doc_id"), "set_id"), "wanted-sets")
    marks = docs.sparkSession.sparkContext.broadcast(_marked(wanted))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64()).fill_null(-1).to_numpy()
            for part in slices(batch.filter(pa.array(marks.value[ids & (COUNTERS - 1)])), "text"):
                found = list(shingle_sets(part.column("text"), width))
                yield pa.record_batch(
                    [
                        pa.array([int(_digest(x).view(np.int64)) for x in found], pa.int64()),
                        pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64())),
                    ],
                    names=["set_id", "shingles"],
                )

    texts = docs.mapInArrow(read, "set_id long, shingles array<long>").join(wanted, "set_id", "left_semi")
    texts = stored(texts.dropDuplicates(["set_id"]), "wanted-shingles")
    return (
        pairs.join(texts.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a")), "a")
        .join(texts.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b")), "b")
        .withColumn("common", F.size(F.array_intersect("of_a", "of_b")))
        .where(F.expr(f"100 * common >= {percent} * (size(of_a) + size(of_b) - common)"))
        .select("a", "b")
    )


def _marked(wanted: DataFrame) -> np.ndarray:
    """Which last bits the doc_ids of wanted sets have, so that other texts can be passed over."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            ids = batch.column(0).fill_null(-1).to_numpy()
            total += np.bincount(ids & (COUNTERS - 1), minlength=COUNTERS)
        yield histogram_rows(total)

    return histogram(wanted.select("doc_id").mapInArrow(count, "slice int, counts binary"), COUNTERS) > 0


def _with_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    roots = stored(smallest_reachable(links), "set-components")
    placed = sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id")
    )
    columns = ["doc_id", "n_shingles", "component_id", "text_hash", F.col("root").alias("component")]
    filled = placed.where("n_shingles > 0")
    first = filled.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    alone = placed.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    return filled.join(first, "root").select(columns).union(alone.select(columns))
