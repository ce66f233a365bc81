"""How far pages can be reached by following links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strand.session import dealt_out, new_folder, partitioned_by, saved


def hops_from(links: DataFrame, start: DataFrame) -> DataFrame:
    """``id``, ``label``, ``hops``: the fewest links from the pages of each label to every page they reach.

    ``links (src, dst)`` is a stored table and ``start (id, label)`` has 0 hops.
    The links stay in place, dealt by source.  Each round follows them once
    from the pages that the round before reached first, and saves new ones.
    """
    spark, folder = links.sparkSession, new_folder(links.sparkSession, "hops")
    links = partitioned_by(links.select("src", "dst"), "src")
    schema = f"id {dict(links.dtypes)['src']}, label {dict(start.dtypes)['label']}, hops int"
    new, hops = start.select("id", "label").distinct(), 0
    while True:
        new.write.parquet(f"{folder}/hops={hops}")
        reached = spark.read.schema(schema).parquet(folder)
        last = reached.where(F.col("hops") == hops).select(F.col("id").alias("src"), "label")
        if last.isEmpty():
            return reached
        new = links.join(dealt_out(last), "src").select(F.col("dst").alias("id"), "label").distinct()
        new, hops = new.join(dealt_out(reached), ["id", "label"], "left_anti"), hops + 1


def reversed_links(links: DataFrame) -> DataFrame:
    return links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def landmark_distances(links: DataFrame, sources: DataFrame, landmarks: tuple[str, ...]) -> DataFrame:
    """``id``, ``landmark``, ``hops`` for every page from which a landmark can be reached.

    ``links (src, dst)`` are followed backwards from all landmarks at once;
    ``sources (src)`` adds pages without links.
    """
    links = saved(links.where("src <> dst").select("src", "dst").distinct(), "distinct-links")
    pages = sources.select(F.col("src").alias("id")).union(links.select("dst")).where(F.col("id").isin(*landmarks))
    start = pages.distinct().select("id", F.col("id").alias("label"))
    return hops_from(reversed_links(links), start).withColumnRenamed("label", "landmark")
