"""Connected components of a link table that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strand.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node can reach over ``links (a, b)``.

    Returns ``(node, component)`` for every node that is not itself the
    smallest of its component.  Every round points the neighbours of a node at
    the smallest of them, first from the larger neighbours, then from the
    smaller ones, until nothing changes; the number of rounds grows with the
    logarithm of the longest chain.  Rows with a null or with ``a = b`` link
    nothing.

    The smallest neighbours are stored before they are joined.  Both sides of
    that join are then plain shuffles, of which adaptive execution splits the
    partition that holds a node with very many links.
    """
    a, b = F.greatest("a", "b"), F.least("a", "b")
    edges = links.dropna().where("a <> b").select(a.alias("a"), b.alias("b")).distinct()
    before = None
    while True:
        edges = stored(edges, "component-links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.withColumnsRenamed({"a": "node", "b": "component"})
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "lowest-neighbours")
        edges = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(edges, "component-links")
        lowest = stored(edges.groupBy("a").agg(F.min("b").alias("low")), "lowest-neighbours")
        down = edges.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = lowest.withColumnRenamed("low", "b").unionByName(down).distinct()
