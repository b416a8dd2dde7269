"""Connected components of a link table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.tables import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Rows (node, root) for the nodes of links (a, b): root is the smallest node of a's component.

    Links are pointed at ever smaller neighbours, first from the larger side of each node
    and then from the smaller one, until every node points straight at its root. A node's
    minimum is combined before the shuffle, and its links stay separate rows, so a
    component of any size is spread over tasks. Loops and repeated links do no harm.
    """
    edges = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "links",
    )
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("low"))
        edges = (
            both.where("root > node")
            .join(lowest, "node")
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
            .union(lowest.where("low < node"))
            .distinct()
        )
        lowest = edges.groupBy("node").agg(F.min("root").alias("low"))
        edges = stored(
            edges.join(lowest, "node")
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
            .where("node != root")
            .union(lowest)
            .distinct(),
            "links",
        )
    return edges.union(edges.select(F.col("root").alias("node"), "root")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, root))")).first())
