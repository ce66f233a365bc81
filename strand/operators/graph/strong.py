"""Groups of pages that can all reach each other, and their place around the largest one.

Most pages of a site lie in one such group.  It is found first, as the pages
that a well-linked page both reaches and is reached from.  Links between the
other pages then fall apart into small pieces, which are grouped by colours:
every page takes the smallest page that reaches it, and what reaches that page
back within the colour is its group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strand.operators.graph.distances import hops_from, reversed_links
from strand.session import dealt_out, partitioned_by, saved


def _reached(links: DataFrame, start: DataFrame) -> DataFrame:
    return hops_from(links, start.select("id", F.lit(0).alias("label"))).select("id")


def smallest_reaching(links: DataFrame) -> DataFrame:
    """``id``, ``colour``: the smallest page from which each end of ``links (src, dst)`` can be reached, itself included.

    A round hands on only the colours that the round before changed.
    """
    links = partitioned_by(links, "src")
    state = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    state = saved(state.select("id", F.col("id").alias("colour"), F.lit(True).alias("changed")), "colours")
    while not (moved := state.where("changed").select(F.col("id").alias("src"), "colour")).isEmpty():
        offered = links.join(dealt_out(moved), "src").groupBy(F.col("dst").alias("id")).agg(F.min("colour").alias("offer"))
        better = F.coalesce(F.col("offer") < F.col("colour"), F.lit(False))
        state = saved(
            state.join(dealt_out(offered), "id", "left").select(
                "id", F.when(better, F.col("offer")).otherwise(F.col("colour")).alias("colour"), better.alias("changed")
            ),
            "colours",
        )
    return state.select("id", "colour")


def _linked_on_both_sides(links: DataFrame) -> DataFrame:
    """``links`` without those from pages that none leads to, or to pages without any; they are on no way back."""
    ends = links.join(dealt_out(links.select(F.col("dst").alias("src")).distinct()), "src", "left_semi")
    return saved(ends.join(dealt_out(ends.select(F.col("src").alias("dst")).distinct()), "dst", "left_semi"), "trimmed-links")


def _within(links: DataFrame, parts: DataFrame) -> DataFrame:
    """``links`` whose two pages share their ``part`` in ``parts (id, part)``."""
    a = parts.select(F.col("id").alias("src"), F.col("part").alias("a"))
    b = parts.select(F.col("id").alias("dst"), F.col("part").alias("b"))
    return links.join(dealt_out(a), "src").join(dealt_out(b), "dst").where("a = b").select("src", "dst")


def _coloured_groups(links: DataFrame) -> list[DataFrame]:
    """``id``, ``group_id`` of all pages in groups of two or more, as a table for each round."""
    found, links = [], saved(links, "links-outside-core")
    while not (links := _linked_on_both_sides(links)).isEmpty():
        colours = smallest_reaching(links)
        links = saved(_within(links, colours.withColumnRenamed("colour", "part")), "links-within-colours")
        roots = colours.where("id = colour").select("id", F.col("colour").alias("label"))
        groups = saved(hops_from(reversed_links(links), roots).select("id", F.col("label").alias("group_id")), "groups")
        found.append(groups)
        for end in ("src", "dst"):
            links = links.join(dealt_out(groups.select(F.col("id").alias(end))), end, "left_anti")
        links = links.select("src", "dst")
    return found


def site_structure(links: DataFrame, sources: DataFrame) -> DataFrame:
    """``id``, ``group_id``, ``group_pages``, ``part`` for every page of ``links (src, dst)`` and ``sources (src)``.

    ``group_id`` is the smallest page of a group.  The core is the largest group,
    or of equal ones that with the smallest ``group_id``; other pages lead to it
    (``in``), can be reached from it (``out``) or neither (``other``).
    """
    pages = sources.select(F.col("src").alias("id")).union(links.select(F.explode(F.array("src", "dst")))).distinct()
    pages = saved(pages, "pages")
    links = saved(links.where("src <> dst").select("src", "dst").distinct(), "distinct-links")
    back = reversed_links(links)

    linked = links.groupBy("src").count().join(back.groupBy("src").count().withColumnRenamed("count", "back"), "src")
    hub = linked.orderBy((F.col("count") * F.col("back")).desc(), "src").limit(1).select(F.col("src").alias("id"))
    hub = saved(hub, "hub")
    after, before = _reached(links, hub), _reached(back, hub)
    sides = pages.join(dealt_out(after.withColumn("after", F.lit(1))), "id", "left").join(dealt_out(before.withColumn("before", F.lit(2))), "id", "left")
    sides = saved(sides.select("id", (F.coalesce("after", F.lit(0)) + F.coalesce("before", F.lit(0))).alias("part")), "sides")
    core = sides.where("part = 3").select("id")
    smallest = core.agg(F.min("id").alias("group_id"))
    groups = core.crossJoin(F.broadcast(smallest))  # one row
    for group in _coloured_groups(_within(links, sides.where("part <> 3"))):
        groups = groups.unionByName(group)
    grouped = pages.join(dealt_out(groups), "id", "left").select("id", F.coalesce("group_id", "id").alias("group_id"))
    grouped = saved(grouped, "grouped-pages")

    sizes = saved(grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_pages")), "group-sizes")
    largest = sizes.orderBy(F.col("group_pages").desc(), "group_id").first()
    if largest and core.where(F.col("id") == largest.group_id).isEmpty():
        start = grouped.where(F.col("group_id") == largest.group_id).select("id")
        after, before = _reached(links, start), _reached(back, start)
    part = (
        F.when(F.col("group_id") == F.lit(largest.group_id if largest else None), "core")
        .when(F.col("before"), "in").when(F.col("after"), "out").otherwise("other")
    )
    placed = grouped.join(dealt_out(before.withColumn("before", F.lit(True))), "id", "left").join(dealt_out(after.withColumn("after", F.lit(True))), "id", "left")
    return placed.join(dealt_out(sizes), "group_id").select("id", "group_id", "group_pages", part.alias("part"))
