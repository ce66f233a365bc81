"""Edge-graph jobs against DuckDB, and community search on known graphs."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

import pytest

from strand.operators.graph import community as cm
from strand.plans import edge_jobs as ej
from strand.sources.edges import edge_list_parse
from tests.oracle import assert_same_rows

CASES = [
    (ej.edge_list_parse_job, ej.GOOD_EDGE_LINES_SQL),
    (ej.edge_line_rejects_job, ej.EDGE_LINE_REJECTS_SQL),
    (ej.merge_parallel_edges_job, ej.MERGED_EDGES_SQL),
    (ej.weighted_degrees_job, ej.WEIGHTED_DEGREES_SQL),
    (ej.louvain_init_job, ej.LOUVAIN_INIT_SQL),
    (ej.total_graph_weight_job, ej.TOTAL_GRAPH_WEIGHT_SQL),
    (ej.edge_triplets_job, ej.EDGE_TRIPLETS_SQL),
    (ej.community_totals_job, ej.COMMUNITY_TOTALS_SQL),
    (ej.community_internal_weight_job, ej.COMMUNITY_INTERNAL_WEIGHT_SQL),
    (ej.modularity_job, ej.MODULARITY_SQL),
    (ej.neighbor_community_weights_job, ej.NEIGHBOR_COMMUNITY_WEIGHTS_SQL),
    (ej.modularity_gain_job, ej.MODULARITY_GAIN_SQL),
    (ej.louvain_move_job, ej.LOUVAIN_MOVE_SQL),
    (ej.moved_vertex_count_job, ej.MOVED_VERTEX_COUNT_SQL),
    (ej.inter_community_edges_job, ej.INTER_COMMUNITY_EDGES_SQL),
    (ej.graph_compress_job, ej.GRAPH_COMPRESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_edge_job_matches_sql(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("job,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_edge_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def sample_lines():
    """The 27-vertex graph of six cliques joined by bridges and two triangles."""
    pairs = []
    for off in (0, 10, 20):
        pairs += [(a + off, b + off) for a, b in combinations(range(1, 6), 2)]
        pairs += [(a + off, b + off) for a, b in combinations(range(6, 10), 2)]
        pairs.append((1 + off, 6 + off))
    pairs += [(1, 11), (11, 21), (1, 21), (8, 18), (18, 28), (8, 28)]
    return [f"{a}\t{b}" for a, b in pairs]


def graph_from(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines, 1)), "line_id bigint, value string")
    g = cm.build_graph(edge_list_parse(df).good)
    return cm.Graph(vertices=g.vertices.select("id", "internal_weight", "node_weight"), edges=g.edges)


def labels_of(part):
    return {r["id"]: r["community"] for r in part.select("id", "community").collect()}


def test_sample_weights_and_modularity(spark):
    g = graph_from(spark, sample_lines())
    degrees = {r["id"]: r["node_weight"] for r in g.vertices.collect()}
    assert [degrees[i] for i in range(1, 10)] == [7, 4, 4, 4, 4, 4, 3, 5, 3]
    q = cm.quality(g.edges, cm.singleton_partition(g.vertices))
    assert q.m == 114
    assert Fraction(q.a * q.m - q.b, q.m * q.m) == Fraction(-43, 1083)
    blocks = g.vertices.selectExpr("id", "CAST(floor((id - 1) / 10) AS BIGINT) AS community", "internal_weight", "node_weight")
    qb = cm.quality(g.edges, blocks)
    assert Fraction(qb.a * qb.m - qb.b, qb.m * qb.m) == Fraction(32, 57)


def test_compression_keeps_weight_and_modularity(spark, sf_small):
    g, part = ej.p0(spark, sf_small)
    q = cm.quality(g.edges, part)
    small = cm.compress(g.edges, part)
    q2 = cm.quality(small.edges, cm.singleton_partition(small.vertices))
    assert q.m == q2.m
    assert q.a * q2.m - q.b == q2.a * q.m - q2.b


def test_parse_reasons(spark):
    # made-up edge lines covering each reject reason
    lines = ["1\t2", "1 \t2\r", "007\t8\t3", "", "# c", "1", "1\t-2", "1\t1.5", "1\t2\t0",
             "1\t2\t3\t4", "9223372036854775808\t1", "5\t5"]
    p = edge_list_parse(spark.createDataFrame(list(enumerate(lines, 1)), "line_id bigint, value string"))
    good = sorted(tuple(r) for r in p.good.collect())
    assert good == [(1, 1, 2, 1), (2, 1, 2, 1), (3, 7, 8, 3), (12, 5, 5, 1)]
    reasons = dict((r.line_id, r.reason) for r in p.rejects.collect())
    assert reasons == {4: "token_count", 5: "not_integer", 6: "token_count", 7: "not_integer",
                       8: "not_integer", 9: "bad_weight", 10: "token_count", 11: "not_integer"}


def test_multi_level_laws_on_edge_lines(spark, sf_small):
    from pyspark.sql import functions as F

    hist = sorted(tuple(r) for r in ej.louvain_q_history_job(spark, sf_small).collect())
    assert [h[0] for h in hist] == list(range(len(hist)))
    assert all(b[1] >= a[1] - 1e-12 for a, b in zip(hist, hist[1:]))
    saved = ej.louvain_level_sink_job(spark, sf_small)
    m_per_level = {r.level: r.m for r in saved.groupBy("level").agg(
        F.sum(F.col("internal_weight") + F.col("node_weight")).alias("m")).collect()}
    assert len(set(m_per_level.values())) == 1
    assert m_per_level[0] == ej.total_graph_weight_job(spark, sf_small).first()["m"]
    members = ej.louvain_job(spark, sf_small)
    assert members.count() == ej.graph_of(spark, sf_small).vertices.count()
    assert {r.level for r in members.select("level").distinct().collect()} == {hist[-1][0]}
