"""Jobs over the ``edge_lines`` table: parsing, weighted graphs and communities.

Several jobs measure a fixed partition, P0, which labels every vertex with
the smallest of its own id and its neighbours' ids; it needs no iteration,
so those jobs show each step of the community search in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strand.operators.graph import community as cm
from strand.operators.graph import louvain as lv
from strand.operators.graph.cores import core_numbers
from strand.operators.graph.forest import lightest_forest
from strand.operators.graph.ways import lightest_ways
from strand.session import input_fingerprint, new_folder, read_table, work_root, write_once
from strand.sources import Parsed
from strand.sources.edges import edge_list_parse


def parse_edges(spark: SparkSession, data_dir: str, store: str | None = None) -> Parsed:
    return edge_list_parse(read_table(spark, data_dir, "edge_lines"), store=store)


def graph_of(spark: SparkSession, data_dir: str) -> cm.Graph:
    return cm.build_graph(parse_edges(spark, data_dir).good)


def p0(spark: SparkSession, data_dir: str) -> tuple[cm.Graph, DataFrame]:
    g = graph_of(spark, data_dir)
    return g, cm.min_neighbor_partition(g.vertices)


# DuckDB statements: parsed lines, the merged graph G, its vertices and P0.
EDGE_CTES = r"""
toks AS (SELECT line_id, value, list_filter(string_split_regex(value, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS t FROM edge_lines),
parsed AS (
    SELECT line_id, value, len(t) AS n,
           CASE WHEN regexp_full_match(t[1], '[0-9]+') THEN TRY_CAST(t[1] AS BIGINT) END AS s,
           CASE WHEN regexp_full_match(t[2], '[0-9]+') THEN TRY_CAST(t[2] AS BIGINT) END AS d,
           CASE WHEN regexp_full_match(t[3], '[0-9]+') THEN TRY_CAST(t[3] AS BIGINT) END AS w
    FROM toks),
tagged AS (
    SELECT *, CASE WHEN n NOT IN (2, 3) THEN 'token_count'
                   WHEN s IS NULL OR d IS NULL OR (n = 3 AND w IS NULL) THEN 'not_integer'
                   WHEN n = 3 AND w < 1 THEN 'bad_weight' END AS reason
    FROM parsed),
good AS (SELECT line_id, s AS src, d AS dst, CASE WHEN n = 3 THEN w ELSE 1 END AS weight FROM tagged WHERE reason IS NULL),
E AS (SELECT least(src, dst) AS src, greatest(src, dst) AS dst, sum(weight)::BIGINT AS weight, count(*)::BIGINT AS lines
      FROM good WHERE src <> dst GROUP BY 1, 2),
ends AS (
    SELECT src AS id, CASE WHEN src <> dst THEN dst END AS nbr,
           CASE WHEN src <> dst THEN weight ELSE 0 END AS edge_w, CASE WHEN src = dst THEN weight ELSE 0 END AS loop_w FROM good
    UNION ALL
    SELECT dst, CASE WHEN src <> dst THEN src END,
           CASE WHEN src <> dst THEN weight ELSE 0 END, CASE WHEN src = dst THEN weight ELSE 0 END FROM good),
V AS (SELECT id, sum(loop_w)::BIGINT AS internal_weight, sum(edge_w)::BIGINT AS node_weight, min(nbr) AS min_neighbor FROM ends GROUP BY id),
P AS (SELECT id, least(id, coalesce(min_neighbor, id)) AS community, internal_weight, node_weight,
             internal_weight + node_weight AS k FROM V),
MM AS (SELECT coalesce(sum(k), 0)::BIGINT AS m FROM P),
T AS (SELECT community, sum(k)::BIGINT AS sigma_tot, count(*)::BIGINT AS members, sum(internal_weight)::BIGINT AS own_internal FROM P GROUP BY community),
TRIP AS (SELECT E.src, E.dst, E.weight, ps.community AS src_community, pd.community AS dst_community, ps.k AS src_k, pd.k AS dst_k
         FROM E JOIN P ps ON ps.id = E.src JOIN P pd ON pd.id = E.dst),
IC AS (SELECT T.community, (T.own_internal + coalesce(x.w2, 0))::BIGINT AS internal_weight, T.sigma_tot
       FROM T LEFT JOIN (SELECT src_community AS community, 2 * sum(weight) AS w2 FROM TRIP
                         WHERE src_community = dst_community GROUP BY 1) x USING (community)),
E2 AS (SELECT src AS id, dst AS nbr, weight FROM E UNION ALL SELECT dst, src, weight FROM E),
NCW AS (SELECT E2.id, P.community, sum(E2.weight)::BIGINT AS weight FROM E2 JOIN P ON P.id = E2.nbr GROUP BY 1, 2),
CAND AS (SELECT id, community FROM NCW UNION SELECT id, community FROM P),
GAIN AS (
    SELECT c.id, c.community,
           (coalesce(n.weight, 0)::HUGEINT * (SELECT m FROM MM)
            - me.k::HUGEINT * (T.sigma_tot - CASE WHEN c.community = me.community THEN me.k ELSE 0 END)) AS score,
           me.community AS own
    FROM CAND c JOIN P me ON me.id = c.id JOIN T ON T.community = c.community
    LEFT JOIN NCW n ON n.id = c.id AND n.community = c.community),
MOVE AS (
    SELECT id, own,
           arg_max(community, (score, community)) AS best_c, max(score) AS best_score,
           max(CASE WHEN community = own THEN score END) AS stay
    FROM GAIN GROUP BY id, own),
MOVED AS (
    SELECT id, CASE WHEN best_score > 0 AND best_score > stay AND best_c < own THEN best_c ELSE own END AS community,
           (best_score > 0 AND best_score > stay AND best_c < own) AS changed
    FROM MOVE),
ICE AS (SELECT least(src_community, dst_community) AS src, greatest(src_community, dst_community) AS dst, sum(weight)::BIGINT AS weight
        FROM TRIP WHERE src_community <> dst_community GROUP BY 1, 2)
"""


def _with(body: str) -> str:
    return f"WITH {EDGE_CTES} {body}"


def edge_list_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good edge lines as weighted edges; rejects go to a quarantine folder."""
    return parse_edges(spark, data_dir, store="edge-lines").good


GOOD_EDGE_LINES_SQL = _with("SELECT line_id, src, dst, weight FROM good")


def edge_line_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge lines that do not parse, with the reason."""
    return parse_edges(spark, data_dir).rejects


EDGE_LINE_REJECTS_SQL = _with("SELECT line_id, value AS raw, reason FROM tagged WHERE reason IS NOT NULL")


def merge_parallel_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One edge per vertex pair with summed weight and the number of lines."""
    return cm.merge_parallel_edges(parse_edges(spark, data_dir).good)


MERGED_EDGES_SQL = _with("SELECT src, dst, weight, lines FROM E")


def weighted_degrees(edges: DataFrame) -> DataFrame:
    """``id``, ``out_weight``, ``in_weight``, ``degree`` as the lines orient them."""
    ends = edges.select(
        F.inline(
            F.array(
                F.struct(F.col("src").alias("id"), F.col("weight").alias("out_w"), F.lit(0).cast("bigint").alias("in_w")),
                F.struct(F.col("dst").alias("id"), F.lit(0).cast("bigint").alias("out_w"), F.col("weight").alias("in_w")),
            )
        )
    )
    return ends.groupBy("id").agg(
        F.sum("out_w").cast("bigint").alias("out_weight"), F.sum("in_w").cast("bigint").alias("in_weight")
    ).withColumn("degree", F.col("out_weight") + F.col("in_weight"))


def weighted_degrees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted in-, out- and total degree of every vertex of the edge lines."""
    return weighted_degrees(parse_edges(spark, data_dir).good)


WEIGHTED_DEGREES_SQL = _with("""
SELECT id, sum(o)::BIGINT AS out_weight, sum(i)::BIGINT AS in_weight, (sum(o) + sum(i))::BIGINT AS degree
FROM (SELECT src AS id, weight AS o, 0 AS i FROM good UNION ALL SELECT dst, 0, weight FROM good) GROUP BY id
""")


def louvain_init_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial community state: every vertex alone, with its weights."""
    g = graph_of(spark, data_dir)
    return cm.singleton_partition(g.vertices).select(
        "id", "community", "internal_weight", "node_weight",
        cm.k_col().alias("sigma_tot"), F.lit(False).alias("changed"),
    )


LOUVAIN_INIT_SQL = _with("SELECT id, id AS community, internal_weight, node_weight, k AS sigma_tot, false AS changed FROM P")


def total_graph_weight_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total weight M: twice the weight of all good lines."""
    return cm.total_weight(parse_edges(spark, data_dir).good)


TOTAL_GRAPH_WEIGHT_SQL = _with("SELECT m FROM MM")


def edge_triplets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merged edge with both endpoints' P0 community and k."""
    g, part = p0(spark, data_dir)
    return cm.triplets(g.edges, part)


EDGE_TRIPLETS_SQL = _with("SELECT src, dst, weight, src_community, dst_community, src_k, dst_k FROM TRIP")


def community_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vertex with its P0 community's total weight and size."""
    _, part = p0(spark, data_dir)
    return cm.with_community_totals(part).select("id", "community", "sigma_tot", "members")


COMMUNITY_TOTALS_SQL = _with("SELECT P.id, P.community, T.sigma_tot, T.members FROM P JOIN T USING (community)")


def community_internal_weight_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each P0 community's internal weight and total weight."""
    g, part = p0(spark, data_dir)
    return cm.community_internal_weight(g.edges, part).select("community", "internal_weight", "sigma_tot")


COMMUNITY_INTERNAL_WEIGHT_SQL = _with("SELECT community, internal_weight, sigma_tot FROM IC")


def modularity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modularity of P0 and its number of communities."""
    g, part = p0(spark, data_dir)
    return cm.modularity_table(g.edges, part)


MODULARITY_SQL = _with("""
SELECT CASE WHEN (SELECT m FROM MM) = 0 THEN 0.0::DOUBLE ELSE
       ((sum(internal_weight)::HUGEINT * (SELECT m FROM MM) - sum(sigma_tot::HUGEINT * sigma_tot))::DOUBLE
        / ((SELECT m FROM MM)::HUGEINT * (SELECT m FROM MM))::DOUBLE) END AS modularity,
       count(*)::BIGINT AS communities
FROM IC
""")


def neighbor_community_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge weight from each vertex into each community adjacent to it under P0."""
    g, part = p0(spark, data_dir)
    return lv.neighbor_community_weights(g.edges, part)


NEIGHBOR_COMMUNITY_WEIGHTS_SQL = _with("SELECT id, community, weight FROM NCW")


def _m(spark: SparkSession, data_dir: str) -> int:
    return int(cm.total_weight(parse_edges(spark, data_dir).good).first()["m"])


def modularity_gain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact score of moving each vertex into each candidate community under P0."""
    g, part = p0(spark, data_dir)
    return lv.modularity_gain(g.edges, part, _m(spark, data_dir))


MODULARITY_GAIN_SQL = _with("SELECT id, community, score::DECIMAL(38,0) AS score FROM GAIN")


def louvain_move_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One half-pass toward smaller labels from P0."""
    g, part = p0(spark, data_dir)
    return lv.half_pass(g.edges, part, _m(spark, data_dir), toward_smaller=True).select("id", "community", "changed")


LOUVAIN_MOVE_SQL = _with("SELECT id, community, changed FROM MOVED")


def moved_vertex_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many vertices change community in one half-pass from P0."""
    g, part = p0(spark, data_dir)
    moved = lv.half_pass(g.edges, part, _m(spark, data_dir), toward_smaller=True)
    return moved.agg(F.count_if("changed").alias("moved"))


MOVED_VERTEX_COUNT_SQL = _with("SELECT count(*) FILTER (WHERE changed)::BIGINT AS moved FROM MOVED")


def inter_community_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges between different P0 communities, merged per community pair."""
    g, part = p0(spark, data_dir)
    return cm.inter_community_edges(g.edges, part)


INTER_COMMUNITY_EDGES_SQL = _with("SELECT src, dst, weight FROM ICE")


def graph_compress_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """P0 communities collapsed into vertices; the compressed edges are written too."""
    g, part = p0(spark, data_dir)
    small = cm.compress(g.edges, part)
    small.edges.write.parquet(new_folder(spark, "compressed-edges"))
    return small.vertices


GRAPH_COMPRESS_SQL = _with("""
SELECT IC.community AS id, IC.internal_weight, coalesce(x.w, 0)::BIGINT AS node_weight
FROM IC LEFT JOIN (SELECT id, sum(weight) AS w FROM (SELECT src AS id, weight FROM ICE UNION ALL SELECT dst, weight FROM ICE) GROUP BY id) x
ON x.id = IC.community
""")


def louvain_level_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One level of community search from singletons: each vertex's kept label."""
    g = graph_of(spark, data_dir)
    g = cm.Graph(vertices=g.vertices.select("id", "internal_weight", "node_weight"), edges=g.edges)
    result = lv.louvain_level(g, new_folder(spark, "louvain-level"))
    return result.partition.select("id", "community")


def louvain_run(spark: SparkSession, data_dir: str) -> lv.LouvainRun:
    """The multi-level run over ``data_dir``'s edge lines.

    The run folder is named after the input files (path, size and
    modification time) and the parameters, so the jobs that report on one
    run (memberships, saved levels, history, sizes) share it, and a stopped
    run resumes where it stopped.  Bad lines are quarantined next
    to it once.
    """
    raw = read_table(spark, data_dir, "edge_lines")
    folder = f"{work_root(spark)}/strand/louvain-{input_fingerprint(raw, 0.001, 3, 50)}"
    parsed = edge_list_parse(raw)
    run = lv.LouvainRun(folder)
    write_once(parsed.rejects, run.path("rejects"))
    g = cm.build_graph(parsed.good)
    g = cm.Graph(vertices=g.vertices.select("id", "internal_weight", "node_weight"), edges=g.edges)
    return lv.louvain(g, folder)


def louvain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-level communities: each vertex's final community and the last level."""
    return lv.final_membership(spark, louvain_run(spark, data_dir))


def louvain_every_level_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-level communities: each vertex's community at every level of the run."""
    return lv.level_memberships(spark, louvain_run(spark, data_dir))


def louvain_level_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved per-level vertex tables of a multi-level run."""
    return lv.saved_vertices(spark, louvain_run(spark, data_dir))


def louvain_q_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modularity and community count of every level of a multi-level run."""
    return lv.q_history(spark, louvain_run(spark, data_dir))


def community_sizes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final communities of a multi-level run: members, total and internal weight."""
    run = louvain_run(spark, data_dir)
    return cm.community_sizes(graph_of(spark, data_dir), lv.final_membership(spark, run))


def core_numbers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct neighbours and core number of every vertex of the edge lines."""
    return core_numbers(parse_edges(spark, data_dir).good)


def spanning_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lightest merged edges that keep every connected part of the edge lines together."""
    return lightest_forest(graph_of(spark, data_dir).edges)


def weighted_distances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex's distance from the five that have the most edge weight; of equal ones the smallest."""
    g = graph_of(spark, data_dir)
    return lightest_ways(g.edges, g.vertices.orderBy(F.col("node_weight").desc(), "id").limit(5))
