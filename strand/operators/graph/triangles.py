"""Triangles of an undirected graph and how closely a vertex's neighbours are linked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strand.session import saved


def vertex_clustering(edges: DataFrame) -> DataFrame:
    """``id``, ``neighbours``, ``triangles``, ``clustering`` for every vertex of ``edges (src, dst)``.

    Repeated and reversed edges count once and self-loops link nothing.  Each
    edge points from the end with fewer neighbours to the other, so even a hub
    has at most ``sqrt(2 * edges)`` outgoing ones.  A triangle is then two edges
    out of its least vertex, closed by a third; it is found exactly once.
    """
    edges = saved(edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct(), "pairs")
    ends = edges.select(F.explode(F.array("a", "b")).alias("id"), (F.col("a") != F.col("b")).alias("other"))
    degrees = saved(ends.groupBy("id").agg(F.count_if("other").alias("neighbours")), "degrees")

    def end(name: str) -> DataFrame:
        return degrees.select(F.col("id").alias(name), F.struct("neighbours", "id").alias(f"{name}_rank"))

    ranked = edges.where("a <> b").join(end("a"), "a").join(end("b"), "b")
    arcs = ranked.select(F.least("a_rank", "b_rank").alias("low"), F.greatest("a_rank", "b_rank").alias("high"))
    arcs = saved(arcs.select(F.col("low.id").alias("low"), F.col("high.id").alias("high"), F.col("high.neighbours").alias("n")), "arcs")
    one = arcs.select("low", F.col("high").alias("middle"), F.col("n").alias("middle_n"))
    wedges = one.join(arcs, "low").where(F.struct("middle_n", "middle") < F.struct("n", "high"))
    closing = arcs.select(F.col("low").alias("middle"), "high")
    corners = wedges.join(closing, ["middle", "high"]).select(F.explode(F.array("low", "middle", "high")).alias("id"))
    triangles = corners.groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    n, found = F.col("neighbours"), F.coalesce("triangles", F.lit(0))
    return degrees.join(triangles, "id", "left").select(
        "id",
        "neighbours",
        found.alias("triangles"),
        F.when(n < 2, 0.0).otherwise(2 * found / (n * (n - 1))).alias("clustering"),
    )
