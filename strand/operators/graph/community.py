"""Weighted undirected graphs and measures of a partition of their vertices.

A graph is two tables:

* vertices: ``id``, ``internal_weight`` (twice the weight folded inside the
  vertex, from self-loops or from a compressed community) and
  ``node_weight`` (the weight of its edges to other vertices);
* edges: ``src < dst`` and ``weight``, one row per vertex pair.

``k = internal_weight + node_weight`` and ``M`` is the sum of ``k`` over all
vertices, twice the total edge weight.  A partition adds a ``community``
column to the vertices; a community's label is always one of its vertex ids.

Every measure is an integer sum.  Modularity compares integer numerators
and divides once, so it is exact up to the final rounding to a double.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strand.session import saved


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame
    edges: DataFrame


def orient(edges: DataFrame) -> DataFrame:
    """``a = least(src, dst)``, ``b = greatest(src, dst)``, ``weight``."""
    return edges.select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), "weight"
    )


def merge_parallel_edges(edges: DataFrame) -> DataFrame:
    """One row per vertex pair ``src < dst``: summed ``weight`` and ``lines``.

    Self-loops are left out.  The sum is two-phase, so a pair repeated many
    times is combined inside each task before the shuffle.
    """
    o = orient(edges).where(F.col("a") != F.col("b"))
    return o.groupBy(F.col("a").alias("src"), F.col("b").alias("dst")).agg(
        F.sum("weight").cast("bigint").alias("weight"), F.count(F.lit(1)).alias("lines")
    )


def _endpoint_rows(edges: DataFrame) -> DataFrame:
    """Two rows per edge line, one per endpoint: id, neighbour, edge and loop weight."""
    loop = F.col("src") == F.col("dst")

    def side(me: str, other: str) -> Column:
        return F.struct(
            F.col(me).alias("id"),
            F.when(loop, F.lit(None)).otherwise(F.col(other)).alias("nbr"),
            F.when(loop, F.lit(0)).otherwise(F.col("weight")).cast("bigint").alias("edge_w"),
            F.when(loop, F.col("weight")).otherwise(F.lit(0)).cast("bigint").alias("loop_w"),
        )

    return edges.select(F.inline(F.array(side("src", "dst"), side("dst", "src"))))


def vertex_table(edges: DataFrame) -> DataFrame:
    """Every vertex of the edge lines with its weights and smallest neighbour.

    ``id``, ``internal_weight``, ``node_weight``, ``min_neighbor`` (NULL
    without neighbours).  A self-loop of weight ``w`` is seen from both of
    its (equal) endpoints, adding ``2w`` of internal weight.  One two-phase
    aggregate, so a hub's rows are summed in each task before the shuffle.
    """
    return _endpoint_rows(edges).groupBy("id").agg(
        F.sum("loop_w").cast("bigint").alias("internal_weight"),
        F.sum("edge_w").cast("bigint").alias("node_weight"),
        F.min("nbr").alias("min_neighbor"),
    )


def build_graph(edges: DataFrame) -> Graph:
    """The undirected graph of parsed edge lines (``src``, ``dst``, ``weight``)."""
    return Graph(
        vertices=vertex_table(edges),
        edges=merge_parallel_edges(edges).select("src", "dst", "weight"),
    )


def k_col() -> Column:
    return (F.col("internal_weight") + F.col("node_weight")).alias("k")


def singleton_partition(vertices: DataFrame) -> DataFrame:
    """Each vertex in its own community."""
    return vertices.select("id", F.col("id").alias("community"), "internal_weight", "node_weight")


def min_neighbor_partition(vertices: DataFrame) -> DataFrame:
    """Label each vertex with the smallest of its own and its neighbours' ids."""
    return vertices.select(
        "id",
        F.least(F.col("id"), F.coalesce(F.col("min_neighbor"), F.col("id"))).alias("community"),
        "internal_weight",
        "node_weight",
    )


def total_weight(edges: DataFrame) -> DataFrame:
    """One row, ``m``: twice the weight of all edge lines, loops included; 0 for none.

    Every line adds its weight at both ends, so this is the sum of ``k`` over all
    vertices without a table of them.
    """
    return edges.agg((2 * F.coalesce(F.sum("weight"), F.lit(0))).cast("bigint").alias("m"))


def two_way(edges: DataFrame) -> DataFrame:
    """Each undirected edge in both directions: ``id``, ``nbr``, ``weight``."""
    return edges.select(
        F.inline(
            F.array(
                F.struct(F.col("src").alias("id"), F.col("dst").alias("nbr"), "weight"),
                F.struct(F.col("dst").alias("id"), F.col("src").alias("nbr"), "weight"),
            )
        )
    )


def community_totals(part: DataFrame) -> DataFrame:
    """``community``, ``sigma_tot`` (sum of ``k``) and ``members``."""
    return part.groupBy("community").agg(
        F.sum(k_col()).cast("bigint").alias("sigma_tot"), F.count(F.lit(1)).alias("members")
    )


def with_community_totals(part: DataFrame) -> DataFrame:
    """Each vertex with its community's ``sigma_tot`` and ``members``."""
    return part.join(community_totals(part), "community")


def triplets(edges: DataFrame, part: DataFrame) -> DataFrame:
    """Each edge with both endpoints' communities and ``k``."""
    ends = part.select("id", "community", k_col())
    s = ends.select(F.col("id").alias("src"), F.col("community").alias("src_community"), F.col("k").alias("src_k"))
    d = ends.select(F.col("id").alias("dst"), F.col("community").alias("dst_community"), F.col("k").alias("dst_k"))
    return edges.join(s, "src").join(d, "dst").select(
        "src", "dst", "weight", "src_community", "dst_community", "src_k", "dst_k"
    )


def community_internal_weight(edges: DataFrame, part: DataFrame) -> DataFrame:
    """``community``, ``internal_weight`` I(c), ``sigma_tot`` T(c) and ``members``.

    I(c) is the members' own internal weight plus twice the weight of the
    edges with both ends in c.
    """
    inside = (
        triplets(edges, part)
        .where(F.col("src_community") == F.col("dst_community"))
        .groupBy(F.col("src_community").alias("community"))
        .agg((F.sum("weight") * 2).cast("bigint").alias("edge_internal"))
    )
    own = part.groupBy("community").agg(
        F.sum("internal_weight").cast("bigint").alias("own_internal"),
        F.sum(k_col()).cast("bigint").alias("sigma_tot"),
        F.count(F.lit(1)).alias("members"),
    )
    return own.join(inside, "community", "left").select(
        "community",
        (F.col("own_internal") + F.coalesce(F.col("edge_internal"), F.lit(0))).alias("internal_weight"),
        "sigma_tot",
        "members",
    )


def community_sizes(graph: Graph, membership: DataFrame) -> DataFrame:
    """``community``, ``members``, ``sigma_tot``, ``internal_weight`` of a labelling.

    ``membership`` maps every vertex ``id`` of ``graph`` to a ``community``.
    """
    part = graph.vertices.select("id", "internal_weight", "node_weight").join(
        membership.select("id", "community"), "id"
    )
    return community_internal_weight(graph.edges, part).select(
        "community", "members", "sigma_tot", "internal_weight"
    )


def community_pairs(edges: DataFrame, part: DataFrame) -> DataFrame:
    """``src <= dst`` and ``weight``: what all edges between two communities weigh, or those inside one."""
    labels = part.select("id", "community")
    a = labels.select(F.col("id").alias("src"), F.col("community").alias("a"))
    b = labels.select(F.col("id").alias("dst"), F.col("community").alias("b"))
    return edges.join(a, "src").join(b, "dst").groupBy(
        F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")
    ).agg(F.sum("weight").cast("bigint").alias("weight"))


def inter_community_edges(edges: DataFrame, part: DataFrame) -> DataFrame:
    """Edges between different communities as merged community pairs."""
    return community_pairs(edges, part).where("src <> dst")


def compress(edges: DataFrame, part: DataFrame) -> Graph:
    """Collapse every community into one vertex whose id is its label.

    The new vertex keeps the community's internal weight; its node weight is
    the weight of the merged edges to other communities, so ``k`` of the
    new vertex is the community's ``sigma_tot`` and ``M`` is unchanged.  Edges
    meet the partition once: their sums by community pair are saved and give both.
    """
    pairs = saved(community_pairs(edges, part), "community-pairs")
    crossing, none = pairs.where("src <> dst"), F.lit(0).cast("bigint")
    weights = part.select(F.col("community").alias("id"), "internal_weight", none.alias("node_weight"))
    inside = pairs.where("src = dst").select(F.col("src").alias("id"), (2 * F.col("weight")).alias("internal_weight"), none.alias("node_weight"))
    outside = two_way(crossing).select("id", none.alias("internal_weight"), F.col("weight").alias("node_weight"))
    vertices = weights.unionByName(inside).unionByName(outside).groupBy("id").agg(
        *[F.sum(name).cast("bigint").alias(name) for name in ("internal_weight", "node_weight")]
    )
    return Graph(vertices=vertices, edges=crossing)


@dataclass(frozen=True)
class Quality:
    """Modularity of a partition as exact integers: Q = (A*M - B) / M**2."""

    m: int
    a: int
    b: int
    communities: int

    @property
    def modularity(self) -> float:
        if self.m == 0:
            return 0.0
        return float(Fraction(self.a * self.m - self.b, self.m * self.m))


def quality(edges: DataFrame, part: DataFrame) -> Quality:
    """Exact modularity terms of a partition, gathered in one small action.

    ``A`` is the sum of I(c) and ``B`` the sum of T(c)**2 (as decimal(38,0),
    which holds M**2 for any M below 10**19).
    """
    per = community_internal_weight(edges, part)
    row = per.agg(
        F.coalesce(F.sum("internal_weight"), F.lit(0)).cast("decimal(38,0)").alias("a"),
        F.coalesce(F.sum(F.col("sigma_tot").cast("decimal(38,0)") * F.col("sigma_tot")), F.lit(0))
        .cast("decimal(38,0)").alias("b"),
        F.coalesce(F.sum("sigma_tot"), F.lit(0)).cast("decimal(38,0)").alias("m"),
        F.count(F.lit(1)).alias("communities"),
    ).first()
    return Quality(m=int(row["m"]), a=int(row["a"]), b=int(row["b"]), communities=int(row["communities"]))


def modularity_table(edges: DataFrame, part: DataFrame) -> DataFrame:
    """One row: ``modularity`` (double) and ``communities`` (bigint)."""
    q = quality(edges, part)
    return part.sparkSession.createDataFrame(
        [(q.modularity, q.communities)], "modularity double, communities bigint"
    )
