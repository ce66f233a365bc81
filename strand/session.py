"""Session helpers: shared work folders and lineage cuts.

Jobs that write output or cut lineage need a folder every executor can
reach.  That folder is the one the cluster names in ``spark.checkpoint.dir``.
Where it names none, the session's warehouse folder serves, which its executors
share as well.  A machine-local temporary folder would break as soon as tasks
run on more than one host.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data, as the session names it when a job runs."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or spark.conf.get("spark.sql.warehouse.dir") + "/work").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make the SparkContext checkpoint into the shared work folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_root(spark) + "/rdd-checkpoints")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the work folder that no earlier run has used."""
    return f"{work_root(spark)}/strand/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """The session with another value of one setting, for what runs inside."""
    before = spark.conf.get(name)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _partitions(spark: SparkSession, rows: int, rows_per_partition: int) -> int:
    """Enough partitions for so many rows, but never fewer than the session's shuffles have."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / rows_per_partition))


def saved(df: DataFrame, name: str, rows: int = 0, rows_per_partition: int = 250_000) -> DataFrame:
    """Write ``df`` as Parquet into a new folder under the work folder and read it back.

    Where ``df`` aggregates a large table, give that table's ``rows``: the shuffles
    then get more partitions, so that what one task holds does not grow with the table.
    """
    spark, path = df.sparkSession, new_folder(df.sparkSession, name)
    with _setting(spark, "spark.sql.shuffle.partitions", _partitions(spark, rows, rows_per_partition)):
        # selected anew, as a plan keeps the settings that it was first made with
        df.select("*").write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the reliable checkpoint folder.

    The rows are cached for the single pass that computes them and written
    as checkpoint files, so a lost executor re-reads the files instead of
    replaying the loop that produced them.  The plan of the result is a scan
    of those files, so iterative loops keep a constant plan size.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist(blocking=False)
    return out


def partitioned_by(df: DataFrame, *keys: str, rows_per_partition: int = 4_000_000) -> DataFrame:
    """Checkpoint ``df`` hash-partitioned on ``keys``, so that joins on them leave it in place.

    A large table gets more partitions than the session's shuffles, so that each
    fits in memory.  None gets fewer, as Spark would then deal it out anew for every join.

    Adaptive execution may change a plan's partitioning while it runs, so a
    checkpoint made under it does not tell later plans how its rows are dealt.
    It is switched off while this one checkpoint is made.  Pass a table that is
    already stored, as nothing else should run without it.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    partitions = _partitions(spark, df.count(), rows_per_partition)
    with _setting(spark, "spark.sql.adaptive.enabled", "false"):
        return df.repartition(partitions, *keys).checkpoint(eager=True)


def persisted_in_place(df: DataFrame) -> DataFrame:
    """Keep ``df`` in memory with its rows dealt as its plan deals them, so that later steps leave it in place.

    Rows that do not fit go to the executors' disks, and lost ones are worked out again.
    Adaptive execution is off for this plan, as it may deal the rows in another way.
    Tables that are both dealt by one of several join keys are joined as they lie.
    """
    spark = df.sparkSession
    with _setting(spark, "spark.sql.adaptive.enabled", "false"), _setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"):
        # selected anew, as a plan keeps the settings that it was first made with
        return df.select("*").persist()


def dealt_out(df: DataFrame) -> DataFrame:
    """``df`` for a join inside a loop: its rows go to the tasks that need them, never as a whole through Spark's driver.

    Spark would broadcast a table of a few MB in every round, and many rounds add up.
    """
    return df.hint("merge")


def table_path(data_dir: str, name: str) -> str:
    """Path of one input table in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of an input folder."""
    return spark.read.parquet(table_path(data_dir, name))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    _, p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    _, p, fs = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its success marker exists)."""
    jvm, p, fs = _fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def write_once(df: DataFrame, path: str) -> str:
    """Write ``df`` as Parquet at ``path`` unless a finished write is there.

    Returns the folder holding the rows.  A folder left half-written by an
    earlier, interrupted run is never removed; the rows go to a new sibling
    ``<path>.retry-<id>`` instead, and readers resolve it with
    :func:`complete_folders`.
    """
    spark = df.sparkSession
    if not path_exists(spark, path):
        df.write.parquet(path)
        return path
    if is_complete(spark, path):
        return path
    retry = f"{path}.retry-{uuid.uuid4().hex[:12]}"
    df.write.parquet(retry)
    return retry


def complete_folders(spark: SparkSession, folder: str, prefix: str) -> dict[int, str]:
    """Finished folders ``<prefix><n>`` (or their retries) under ``folder``, by ``n``."""
    import re

    jvm, root, fs = _fs(spark, folder)
    found: dict[int, str] = {}
    if not fs.exists(root):
        return found
    pattern = re.compile(re.escape(prefix) + r"(\d+)(?:\.retry-[0-9a-f]+)?")
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        m = pattern.fullmatch(name)
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            n = int(m.group(1))
            if n not in found or name == f"{prefix}{m.group(1)}":
                found[n] = f"{folder}/{name}"
    return found


#: Raised whenever a stored run's results change, so that runs of older code are not resumed.
RUN_VERSION = 3


def input_fingerprint(df: DataFrame, *params: object) -> str:
    """A short key for the files behind ``df`` (path, size, modification time) and ``params``.

    Jobs that resume from a folder name it with this key, so reruns over the
    same, unchanged input share one run, and changed input starts a new one.
    """
    import hashlib

    spark = df.sparkSession
    parts = [f"version {RUN_VERSION}"]
    for f in sorted(df.inputFiles()):
        _, p, fs = _fs(spark, f)
        st = fs.getFileStatus(p)
        parts.append(f"{f}|{st.getLen()}|{st.getModificationTime()}")
    parts.extend(repr(x) for x in params)
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:16]
