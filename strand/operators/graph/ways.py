"""The lightest ways from chosen vertices through a weighted graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strand.operators.graph.community import two_way
from strand.operators.graph.skew import SALT, hot_keys, replicate_rows, salt_rows
from strand.session import partitioned_by, saved


def lightest_ways(edges: DataFrame, starts: DataFrame, width: int = 4, rows_per_task: int = 1_000_000) -> DataFrame:
    """``start``, ``id``, ``distance``: the least total weight between each start and every vertex it is connected to.

    ``edges (src, dst, weight)`` have no direction and integer weights of at
    least 0; ``starts (id)`` have distance 0 from themselves.  Edges with a null
    lead nowhere.

    Distances are settled in buckets of ``width``: a round goes on only from
    vertices whose distance is new and lies in the lowest bucket that has any.
    Others wait, as a lighter way to them may still turn up.  A small ``width``
    follows fewer edges in vain, a large one takes fewer rounds.  The edges stay
    in place, with those of a hub dealt to several tasks.
    """
    both = saved(two_way(edges).dropna(), "two-way-edges")
    hot = saved(hot_keys(both, "id", rows_per_task), "hubs")
    links = partitioned_by(salt_rows(both, "id", "nbr", hot), "id", SALT)
    first = starts.dropna(subset=["id"]).select(F.col("id").alias("start"), "id", F.lit(0).cast("long").alias("distance"))
    state = saved(first.distinct().withColumn("new", F.lit(True)), "distances")
    while (nearest := state.where("new").agg(F.min("distance")).first()[0]) is not None:
        goes_on = F.col("new") & (F.col("distance") < (nearest // width + 1) * width)
        last = replicate_rows(state.where(goes_on).select("start", "id", "distance"), "id", hot)
        reached = links.join(last, ["id", SALT]).select("start", F.col("nbr").alias("id"), (F.col("distance") + F.col("weight")).alias("offer"))
        offers = reached.groupBy("start", "id").agg(F.min("offer").alias("offer"))
        better = F.col("distance").isNull() | F.coalesce(F.col("offer") < F.col("distance"), F.lit(False))
        waits = F.col("new") & ~goes_on
        state = saved(
            state.join(offers, ["start", "id"], "full").select(
                "start", "id", F.when(better, F.col("offer")).otherwise(F.col("distance")).alias("distance"), (better | waits).alias("new")
            ),
            "distances",
        )
    return state.select("start", "id", "distance")
