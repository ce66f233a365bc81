"""Jobs over plain text files, which carry no line ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strand.functions.numbers import signed_int32
from strand.operators.graph.distances import landmark_distances
from strand.operators.graph.triangles import vertex_clustering
from strand.sources.adjacency import adjacency_parse
from strand.sources.csv import csv_cells, strip_bom
from strand.sources.edges import edge_list_parse
from strand.sources.text import read_text_files


def triangle_clustering(spark: SparkSession, path: str) -> DataFrame:
    """Triangles and clustering of every vertex in edge-list files; bad lines go to a quarantine folder."""
    return vertex_clustering(edge_list_parse(read_text_files(spark, path), store="edge-file-lines").good)


def distances_to_landmarks(
    spark: SparkSession, path: str, landmarks: tuple[str, ...] = ("home", "search", "help")
) -> DataFrame:
    """Fewest clicks from every page in adjacency files to each landmark; bad lines go to a quarantine folder."""
    parsed = adjacency_parse(read_text_files(spark, path), store="link-file-lines")
    return landmark_distances(parsed.links, parsed.sources, landmarks)


def csv_column_profile(spark: SparkSession, path: str) -> DataFrame:
    """For each column position in headerless CSV files: its cells, integers, their range and total.

    Lines may differ in width, an empty line has no cells, and an integer counts
    whatever else its line holds.
    """
    body = read_text_files(spark, path).select(strip_bom(F.col("value")).alias("body")).where("body <> ''")
    cells = body.select(F.posexplode(csv_cells(F.col("body"))).alias("at", "cell"))
    return cells.select((F.col("at") + 1).alias("position"), signed_int32(F.col("cell")).alias("n")).groupBy("position").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count("n").alias("integers"),
        F.min("n").alias("smallest"),
        F.max("n").alias("largest"),
        F.sum(F.col("n").cast("decimal(28,0)")).alias("total"),
    )
