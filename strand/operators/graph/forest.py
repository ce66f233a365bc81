"""The lightest edges that hold every connected part of a graph together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strand.session import saved


def _lightest_ways_out(edges: DataFrame) -> DataFrame:
    """``id``, ``up``, ``weight``, ``src``, ``dst``: the lightest of ``edges`` at each part, and the part ``up`` behind it.

    Two parts may choose the same edge; the smaller one then has itself as ``up``.
    """
    ends = [F.struct(F.col(a).alias("id"), F.struct("weight", "src", "dst", F.col(b).alias("up")).alias("way")) for a, b in ("ab", "ba")]
    chosen = edges.select(F.inline(F.array(*ends))).groupBy("id").agg(F.min("way").alias("way"))
    chosen = saved(chosen.select("id", "way.*"), "ways-out")
    back = chosen.select(F.col("id").alias("up"), F.col("up").alias("back"))
    root = (F.col("back") == F.col("id")) & (F.col("id") < F.col("up"))
    up = F.when(root, F.col("id")).otherwise(F.col("up"))
    return saved(chosen.join(back, "up").select("id", up.alias("up"), "weight", "src", "dst"), "ways-up")


def _tops(ways: DataFrame) -> DataFrame:
    """``id``, ``up`` with every ``up`` followed to its end; each round doubles the steps taken."""
    state = ways.select("id", "up", F.lit(True).alias("moved"))
    while not state.where("moved").isEmpty():
        further = state.select(F.col("id").alias("up"), F.col("up").alias("top"))
        state = state.join(further, "up").select("id", F.col("top").alias("up"), (F.col("top") != F.col("up")).alias("moved"))
        state = saved(state, "tops")
    return state.select("id", "up")


def lightest_forest(edges: DataFrame) -> DataFrame:
    """``src``, ``dst``, ``weight`` of the edges that connect all that ``edges`` connects, at the least total weight.

    ``edges (src, dst, weight)`` have no direction; ``src`` is the smaller end
    in the result.  Of repeated edges the lightest counts, and self-loops never do.
    Edges of equal weight are taken in the order of their ends, so there is one
    right answer.  Rows with a null are ignored.

    In each round every part of the graph takes the lightest edge that leaves
    it, and parts joined so become one; at least half of them go, so a few dozen
    rounds do for any graph.  Of the edges between two parts only the lightest
    is carried on.
    """
    a, b = F.least("src", "dst"), F.greatest("src", "dst")
    ends = edges.where("src <> dst").groupBy(a.alias("src"), b.alias("dst")).agg(F.min("weight").alias("weight"))
    left = saved(ends.dropna().select(F.col("src").alias("a"), F.col("dst").alias("b"), "weight", "src", "dst"), "edges-between-parts")
    found = [left.select("src", "dst", "weight").limit(0)]
    while not left.isEmpty():
        ways = _lightest_ways_out(left)
        found.append(ways.where("id <> up").select("src", "dst", "weight"))
        tops = _tops(ways)
        for end in "ab":
            left = left.join(tops.select(F.col("id").alias(end), F.col("up").alias(f"top_{end}")), end)
        between = left.where("top_a <> top_b").groupBy(F.least("top_a", "top_b").alias("a"), F.greatest("top_a", "top_b").alias("b"))
        left = saved(between.agg(F.min(F.struct("weight", "src", "dst")).alias("edge")).select("a", "b", "edge.*"), "edges-between-parts")
    return reduce(DataFrame.union, found)
