"""Damped rank spreading (PageRank without normalisation).

Every source page starts at rank 1.0.  In each round every ranked page
``p`` with ``L(p) >= 1`` link occurrences sends ``rank(p) / L(p)`` along
each occurrence; the new ranks belong exactly to the pages that received
something and are ``(1 - d) + d * received``.  Pages that receive nothing
drop out and stop sending, and targets without links of their own are
ranked but send nothing.

Repeated links are folded once into ``(src, dst, share)`` with
``share = m / L(src)``, and the targets of a source are kept together in lists,
so that a round sorts and joins sources, not links.  That table is checkpointed
hash-partitioned on ``src`` (a source with very many targets is spread over
several buckets, see :mod:`strand.operators.graph.skew`) and reused by every
round.  A round is one join of the ranks with it and one two-phase sum per
target, so a hub target is summed inside each task before the shuffle.  Every few rounds the ranks are written as Parquet under the
run folder: the plan never holds more than that many rounds of lineage, a
lost executor costs at most those rounds, and a stopped run resumes from
the last rounds on disk.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strand.operators.graph.skew import SALT, hot_keys, replicate_rows, salt_rows
from strand.session import complete_folders, cut_lineage, partitioned_by, saved, write_once


def link_shares(links: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``src``, ``dst``, ``m`` (occurrences) and ``share = m / L(src)``."""
    pairs = links.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(
        F.count(F.lit(1)).alias("m")
    )
    totals = pairs.groupBy("src").agg(F.sum("m").alias("out_links"))
    return pairs.join(totals, "src").select(
        "src", "dst", "m", (F.col("m") / F.col("out_links")).alias("share")
    )


@dataclass(frozen=True)
class ShareTable:
    """Link shares laid out for one join per round.

    ``shares`` (``src``, ``targets``) is checkpointed, cached and hash-partitioned
    on ``src``; ``targets`` lists ``dst`` and ``share``, in several rows for sources
    with over 1,000 links.  Where a source has more than ``rows_per_task`` distinct
    targets, the table has a row for each link instead (``src``, ``dst``, ``share``,
    ``_salt``), partitioned on ``(src, _salt)``; such sources are spread over several
    buckets, listed in ``hot``.
    """

    shares: DataFrame
    hot: DataFrame | None

    def unpersist(self) -> None:
        self.shares.unpersist()
        if self.hot is not None:
            self.hot.unpersist()


def share_table(links: DataFrame, rows_per_task: int = 1_000_000) -> ShareTable:
    lists = F.ceil(F.col("m") / F.col("share") / 1000)
    shares = cut_lineage(link_shares(links).select("src", "dst", "share", F.pmod(F.xxhash64("dst"), lists).alias("list")))
    hot = hot_keys(shares, "src", rows_per_task).persist()
    if hot.isEmpty():
        hot.unpersist()
        targets = shares.groupBy("src", "list").agg(F.collect_list(F.struct("dst", "share")).alias("targets"))
        return ShareTable(shares=partitioned_by(cut_lineage(targets.drop("list")), "src").persist(), hot=None)
    return ShareTable(shares=partitioned_by(salt_rows(shares.drop("list"), "src", "dst", hot), "src", SALT).persist(), hot=hot)


def rank_contributions(shares: DataFrame | ShareTable, ranks: DataFrame) -> DataFrame:
    """``src``, ``dst``, ``contribution``: what each ranked source sends to each target."""
    senders = ranks.withColumnRenamed("id", "src")
    if not isinstance(shares, ShareTable):
        joined = shares.join(senders, "src")
    elif shares.hot is None:
        joined = shares.shares.join(senders, "src").select("src", "rank", F.inline("targets"))
    else:
        joined = shares.shares.join(replicate_rows(senders, "src", shares.hot), ["src", SALT])
    return joined.select("src", "dst", (F.col("rank") * F.col("share")).alias("contribution"))


def spread_once(shares: DataFrame | ShareTable, ranks: DataFrame, damping: float) -> DataFrame:
    """Ranks after one round: ``id``, ``rank`` for every page that received rank."""
    teleport = float(Decimal(1) - Decimal(repr(damping)))
    received = rank_contributions(shares, ranks).groupBy("dst").agg(
        F.sum("contribution").alias("received")
    )
    return received.select(
        F.col("dst").alias("id"),
        (F.lit(teleport) + F.lit(damping) * F.col("received")).alias("rank"),
    )


@dataclass(frozen=True)
class RankRun:
    """Where a rank-spreading run keeps its per-round state: ``round=<n>``."""

    folder: str

    def round_path(self, n: int) -> str:
        return f"{self.folder}/round={n:05d}"

    def completed_rounds(self, spark: SparkSession) -> dict[int, str]:
        return complete_folders(spark, self.folder, "round=")

    def save(self, df: DataFrame, n: int) -> DataFrame:
        """Write round ``n`` once and return it read back from the files."""
        path = write_once(df, self.round_path(n))
        return df.sparkSession.read.parquet(path)


    def numbered_pages(self, links: DataFrame, sources: DataFrame) -> DataFrame:
        """``id``, ``number``: a number for every page, the same whenever the run resumes."""
        spark = links.sparkSession
        found = complete_folders(spark, self.folder, "pages=")
        if not found:
            pages = sources.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
            found = {0: write_once(pages.withColumn("number", F.monotonically_increasing_id()), f"{self.folder}/pages=0")}
        return spark.read.parquet(found[0])


def _ranks_of(written: DataFrame) -> DataFrame:
    return written.where(F.col("rank").isNotNull()).select("id", "rank")


def _start(
    spark: SparkSession, run: RankRun, sources: DataFrame, rounds: int
) -> tuple[int, DataFrame]:
    """The newest saved round that is not past ``rounds``, or the starting ranks."""
    done = {n: path for n, path in run.completed_rounds(spark).items() if n <= rounds}
    if done:
        n = max(done)
        return n, _ranks_of(spark.read.parquet(done[n]))
    start = sources.select(F.col("src").alias("id")).distinct().select(
        "id", F.lit(1.0).alias("rank")
    )
    return 0, _ranks_of(run.save(start, 0))


def pagerank(
    links: DataFrame,
    sources: DataFrame,
    run_folder: str,
    rounds: int = 10,
    damping: float = 0.85,
    save_every: int = 5,
    rows_per_task: int = 1_000_000,
) -> DataFrame:
    """``id``, ``rank`` after exactly ``rounds`` rounds.

    ``links`` has one row per link occurrence (``src``, ``dst``) and
    ``sources`` one row per source page (``src``), including sources
    without links.  Up to ``save_every`` rounds are chained in one plan and
    then written to ``run_folder``, so the plan never grows beyond that
    many rounds; calling again with the same folder resumes after the last
    written round.
    """
    spark = links.sparkSession
    run = RankRun(run_folder)
    n, ranks = _start(spark, run, sources, rounds)
    if n >= rounds:
        return ranks
    shares = share_table(links, rows_per_task)
    while n < rounds:
        step = min(save_every, rounds - n)
        for _ in range(step):
            ranks = spread_once(shares, ranks, damping)
        n += step
        ranks = _ranks_of(run.save(ranks, n))
    shares.unpersist()
    return ranks


def pagerank_until_converged(
    links: DataFrame,
    sources: DataFrame,
    run_folder: str,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_rounds: int = 1000,
    save_every: int = 10,
    rows_per_task: int = 1_000_000,
) -> DataFrame:
    """``id``, ``rank`` once no rank moves by more than ``tolerance``.

    Rounds run in chunks of ``save_every``.  All but the last round of a chunk are
    written first, so that they run once.  The last one is then written together
    with its change from the round before (a full outer join); one aggregate over the
    written rows then gives the largest change and the number of pages that
    entered or left.  The run stops at the first chunk whose last round
    moved no rank by more than ``tolerance`` with an unchanged page set, so
    it may run up to ``save_every - 1`` rounds past the first such round,
    which only brings the ranks closer to their limit.  A stopped run
    resumes from the last chunk on disk.  A run that ends at ``max_rounds``
    returns the ranks it has and warns.  Rounds know pages by numbers, which are
    quicker to sort and send than names.
    """
    spark = links.sparkSession
    run = RankRun(run_folder)
    pages = run.numbered_pages(links, sources)
    src, dst = (pages.select(F.col("id").alias(end), F.col("number").alias(f"{end}_number")) for end in ("src", "dst"))
    links = links.join(src, "src").join(dst, "dst").select(F.col("src_number").alias("src"), F.col("dst_number").alias("dst"))
    sources = sources.join(src, "src").select(F.col("src_number").alias("src"))
    shares = share_table(links, rows_per_task)
    n, ranks = _start(spark, run, sources, max_rounds)
    while n < max_rounds:
        step = min(save_every, max_rounds - n)
        before = ranks
        for _ in range(step - 1):
            before = spread_once(shares, before, damping)
        before = saved(before, "ranks-before")
        last = spread_once(shares, before, damping)
        n += step
        both = last.alias("n").join(before.alias("o"), "id", "full_outer")
        written = run.save(both.select(
            "id",
            F.col("n.rank").alias("rank"),
            F.abs(F.col("n.rank") - F.col("o.rank")).alias("delta"),
            (F.col("n.rank").isNull() | F.col("o.rank").isNull()).alias("set_changed"),
        ), n)
        stats = written.agg(
            F.max("delta").alias("delta"), F.count_if("set_changed").alias("set_changed")
        ).first()
        ranks = _ranks_of(written)
        if stats["set_changed"] == 0 and (stats["delta"] or 0.0) <= tolerance:
            break
    else:
        warnings.warn(f"rank spreading ended after {n} rounds without seeing ranks settle", RuntimeWarning, stacklevel=2)
    shares.unpersist()
    return ranks.withColumnRenamed("id", "number").join(pages, "number").select("id", "rank")


def top_ranked(ranks: DataFrame, n: int = 20) -> DataFrame:
    """``position``, ``id``, ``rank`` of the ``n`` highest ranks, ties by id.

    Ranks that agree in 12 significant digits are ties: sums taken in another
    order differ in the last ones.
    """
    from pyspark.sql import Window

    power = F.floor(F.log10("rank"))
    digits = F.round(F.col("rank") * F.pow(F.lit(10.0), 11 - power))
    order = [(digits * F.pow(F.lit(10.0), power)).desc(), F.col("id").asc()]
    top = ranks.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "id", "rank"
    )
