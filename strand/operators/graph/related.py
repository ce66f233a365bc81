"""Pages that the same sources link to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strand.session import saved


def _first(df: DataFrame, key: str, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of every ``key``; tasks drop later ones before any row moves."""
    place = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("place", place).where(F.col("place") <= n)


def related_pages(links: DataFrame, top: int = 10) -> DataFrame:
    """``id``, ``rank``, ``related``, ``common``, ``score``: the pages most often linked together with each page.

    ``links`` has ``src`` and ``dst``; repeated links count once, and links with
    a null don't count.  Two pages have ``common`` sources that link to both, and
    ``score`` is the cosine of their sets of sources.  Equal scores go by page id.

    A source with very many links would relate all its pages to one another.
    Three facts spare most of these pairs without changing the result:

    * Pages with the same sources have the same list but for themselves, so
      they are compared as one set.  Sets of sources are told by their size and
      a digest of 128 bits.
    * If a page shares only one source with another, it can be among its
      ``top`` only as one of that source's first ``top + 1`` by number of sources and id.
    * Pages that share two sources also share one that is not the broadest
      source of either, so links from a page's broadest source make no pairs.

    Pairs are many, so they carry numbers in place of page names, and each is
    counted once, smaller number first, for both of its pages.
    """
    cites = saved(links.select("src", F.col("dst").alias("id")).dropna().distinct(), "page-sources")
    digest = ["n", "digest", "second_digest"]
    pages = saved(
        cites.groupBy("id").agg(
            F.count("src").alias("n"),
            F.bit_xor(F.xxhash64("src")).alias("digest"),
            F.bit_xor(F.xxhash64(F.lit("second"), "src")).alias("second_digest"),
        ),
        "page-digests",
    )
    # Sets of pages are numbered in the order of their smallest ids.
    smallest = pages.groupBy(*digest).agg(F.min("id").alias("id")).orderBy("id")
    sets = saved(smallest.withColumn("set", F.monotonically_increasing_id()), "numbered-sets")
    members = saved(pages.join(sets.drop("id"), digest).select("id", "set"), "page-sets")
    sources = saved(cites.select("src").distinct().withColumn("source", F.monotonically_increasing_id()), "numbered-sources")

    of_sets = cites.join(sets.select("id", "set", "n"), "id").join(sources, "src").select("set", F.col("source").alias("src"), "n")
    breadth = of_sets.groupBy("src").agg(F.count("set").alias("breadth"))
    broadest = of_sets.join(breadth, "src").groupBy("set").agg(F.max_by("src", F.struct("breadth", "src")).alias("broad"))
    of_sets = saved(of_sets.join(broadest, "set"), "set-sources")

    def other(df: DataFrame) -> DataFrame:
        return df.select("src", *[F.col(name).alias(f"other_{name}") for name in ("set", "n", "broad")])

    ends = ["set", "n", "broad"]
    pair = [*ends, *[f"other_{name}" for name in ends]]
    in_order = F.col("set") < F.col("other_set")
    turned = [F.when(in_order, F.col(a)).otherwise(F.col(b)).alias(a) for a, b in zip(pair, pair[3:] + pair[:3])]

    narrow = of_sets.where("src <> broad")
    one_shared = of_sets.join(other(_first(of_sets, "src", [F.col("n"), F.col("set")], top + 1)), "src").where("set <> other_set")
    several = narrow.join(other(narrow), "src").where(in_order)
    pairs = one_shared.select(*turned, F.lit(0).alias("shared")).union(several.select(*pair, F.lit(1).alias("shared")))
    counted = pairs.groupBy(*pair).agg(F.sum("shared").alias("shared"))

    # The broadest sources were left out above: see whether the other side has them as well.
    has_other_broad = of_sets.select("set", F.col("src").alias("other_broad"), F.lit(1).alias("theirs"))
    has_broad = of_sets.select(F.col("set").alias("other_set"), F.col("src").alias("broad"), F.lit(1).alias("ours"))
    counted = counted.join(has_other_broad, ["set", "other_broad"], "left").join(has_broad, ["other_set", "broad"], "left")
    theirs = F.when(F.col("broad") != F.col("other_broad"), F.col("theirs"))
    common = F.col("shared") + F.coalesce("ours", F.lit(0)) + F.coalesce(theirs, F.lit(0))
    score = F.col("common") / F.sqrt(F.col("n").cast("double") * F.col("other_n"))
    scored = counted.withColumn("common", common).withColumn("score", score)
    found = [F.struct(F.col(a).alias("set"), F.col(b).alias("other_set"), "common", "score") for a, b in (("set", "other_set"), ("other_set", "set"))]
    scored = scored.select(F.inline(F.array(*found)))
    itself = sets.select("set", F.col("set").alias("other_set"), F.col("n").alias("common"), F.lit(1.0).alias("score"))

    best = _first(scored.union(itself), "set", [F.desc("score"), F.col("other_set")], top + 1).drop("place")
    heads = _first(members, "set", [F.col("id")], top + 1).select(F.col("set").alias("other_set"), F.col("id").alias("related"))
    listed = _first(best.join(heads, "other_set"), "set", [F.desc("score"), F.col("related")], top + 1)
    lists = listed.groupBy("set").agg(F.sort_array(F.collect_list(F.struct("place", "related", "common", "score"))).alias("list"))
    others = F.slice(F.filter("list", lambda x: x["related"] != F.col("id")), 1, top)
    return members.join(lists, "set").select("id", F.posexplode(others).alias("place", "found")).select(
        "id", (F.col("place") + 1).alias("rank"), "found.related", "found.common", "found.score"
    )
