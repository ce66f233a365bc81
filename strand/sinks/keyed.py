"""Keyed tables that keep the newest version of every key.

Parquet files cannot be updated in place, so a keyed table is a folder of
immutable batches, ``batch=<n>``, each holding the rows one merge brought
in.  Reading resolves the table: for every key the row with the largest
ordering value wins.  Merging is therefore proportional to the batch, not
to the table, and a batch that is written again after a restart (same
number, same rows) is skipped, so reruns never duplicate or lose rows.
Every so many batches the resolved rows are stored as a new base batch, and
reads start from the newest base.

The resolution is ``max_by`` per key, a two-phase aggregate: each task
keeps only its newest row per key before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strand.session import complete_folders, write_once


def latest_per_key(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """For every key the row with the largest ``order`` values (compared in order)."""
    rest = [c for c in rows.columns if c not in key]
    best = rows.groupBy(*key).agg(
        F.max_by(F.struct(*rest), F.struct(*order)).alias("_row")
    )
    return best.select(*key, *[F.col(f"_row.{c}").alias(c) for c in rest])


@dataclass(frozen=True)
class KeyedTable:
    """A keyed table under ``folder``, resolved by the largest ``order`` per ``key``.

    Once more than ``compact_every`` batches follow the newest base,
    :meth:`merge` stores the resolved rows as a new base, ``base=<n>``,
    covering batches up to ``n``; readers take that base plus the later
    batches, so a long stream of small batches never makes a read scan all
    of its history.  Bases have their own numbering, so they never take a
    batch number a stream will use.
    """

    folder: str
    key: tuple[str, ...]
    order: tuple[str, ...]
    compact_every: int = 100

    def batch_folders(self, spark: SparkSession) -> dict[int, str]:
        return complete_folders(spark, self.folder, "batch=")

    def base(self, spark: SparkSession) -> tuple[int, str | None]:
        """The newest base: the last batch it covers and its folder (or -1, None)."""
        bases = complete_folders(spark, self.folder, "base=")
        if not bases:
            return -1, None
        n = max(bases)
        return n, bases[n]

    def live_folders(self, spark: SparkSession) -> list[str]:
        """The newest base folder and every batch folder after it."""
        covered, base = self.base(spark)
        later = [p for n, p in sorted(self.batch_folders(spark).items()) if n > covered]
        return ([base] if base else []) + later

    def batches(self, spark: SparkSession) -> list[int]:
        return sorted(self.batch_folders(spark))

    def batch_path(self, n: int) -> str:
        return f"{self.folder}/batch={n:09d}"

    def merge(self, updates: DataFrame, batch: int) -> bool:
        """Add ``updates`` as batch ``batch``; False when that batch is already stored.

        Rows are reduced to the newest per key within the batch first.  A
        batch left half-written by an interrupted run is written again
        beside it, never over it.
        """
        spark = updates.sparkSession
        if batch in self.batch_folders(spark):
            return False
        reduced = latest_per_key(updates, list(self.key), list(self.order))
        write_once(reduced, self.batch_path(batch))
        if len(self.live_folders(spark)) > self.compact_every:
            self.compact(spark)
        return True

    def next_batch(self, spark: SparkSession) -> int:
        done = self.batches(spark)
        return done[-1] + 1 if done else 0

    def read(self, spark: SparkSession) -> DataFrame:
        """The resolved table: the newest row of every key."""
        rows = spark.read.parquet(*self.live_folders(spark))
        return latest_per_key(rows, list(self.key), list(self.order))

    def compact(self, spark: SparkSession) -> None:
        """Store the resolved table as a new base covering every batch so far."""
        done = self.batches(spark)
        if done:
            write_once(self.read(spark), f"{self.folder}/base={done[-1]:09d}")
