"""Incremental versions of the text, edge, key/value and status-message jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strand.functions.times import parse_created_at
from strand.operators.text import words
from strand.operators.tweets import latest_status_rows
from strand.session import complete_folders, write_once
from strand.sinks.keyed import KeyedTable
from strand.sources.edges import edge_list_parse
from strand.sources.json import json_scan

BATCH = "_batch"

#: The fields of a delivered status message that the feed jobs read.
FEED_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("createdAt", T.StringType()), T.StructField("retweetCount", T.LongType()),
    T.StructField("user", T.StructType([T.StructField("id", T.LongType())])),
])


def stream_files(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files: int | None = None
) -> DataFrame:
    """Parquet files arriving in ``folder`` whose names match ``pattern``.

    The schema is taken once from the files already there (a footer read),
    never inferred per batch.  ``max_files`` bounds each micro-batch.
    """
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


@dataclass(frozen=True)
class StreamFolders:
    """Output, reject and checkpoint folders of one streaming job."""

    root: str

    @property
    def table(self) -> str:
        return f"{self.root}/table"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    def checkpoint(self, name: str = "main") -> str:
        return f"{self.root}/checkpoints/{name}"


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _upsert_updates(stream: DataFrame, table: KeyedTable, checkpoint: str, once: bool) -> None:
    """Write an aggregate's updated rows, one keyed-table batch per micro-batch."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")), batch_id)

    w = stream.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    _run((w.trigger(availableNow=True) if once else w).start())


def _append_files(stream: DataFrame, path: str, checkpoint: str, once: bool) -> None:
    w = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    _run((w.trigger(availableNow=True) if once else w).start())


def word_count_stream(lines: DataFrame, folders: StreamFolders, once: bool = True) -> KeyedTable:
    """Running token counts; each line id counts once, whenever its copy arrives.

    The set of seen line ids and the running counts live in the state
    store of the checkpoint.  Lines without tokens never reach that state.
    """
    seen = lines.select("line_id", "value").where(F.col("value").rlike(r"\S")).dropDuplicates(["line_id"])
    counts = words(seen).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    table = KeyedTable(folders.table, key=("word",), order=(BATCH,))
    _upsert_updates(counts, table, folders.checkpoint(), once)
    return table


def blank_line_count_stream(lines: DataFrame, folders: StreamFolders, once: bool = True) -> KeyedTable:
    """Running number of exactly empty lines, each line id once."""
    blank = lines.where(F.col("value") == "").select("line_id").dropDuplicates(["line_id"])
    total = blank.groupBy(F.lit(0).alias("k")).agg(F.count(F.lit(1)).alias("blank_lines"))
    table = KeyedTable(folders.table, key=("k",), order=(BATCH,))
    _upsert_updates(total, table, folders.checkpoint(), once)
    return table


def read_blank_line_count(spark: SparkSession, table: KeyedTable) -> DataFrame:
    rows = table.read(spark).select("blank_lines") if table.batches(spark) else None
    zero = spark.range(1).select(F.lit(0).cast("bigint").alias("blank_lines"))
    return (zero if rows is None else zero.unionByName(rows)).agg(F.max("blank_lines").alias("blank_lines"))


def edge_merge_stream(lines: DataFrame, folders: StreamFolders, once: bool = True) -> KeyedTable:
    """Merged undirected edge weights; rejected lines go to a file sink."""
    parsed = edge_list_parse(lines)
    good = parsed.good.where(F.col("src") != F.col("dst"))
    merged = good.groupBy(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).agg(F.sum("weight").cast("bigint").alias("weight"), F.count(F.lit(1)).alias("lines"))
    _append_files(parsed.rejects, folders.rejects, folders.checkpoint("rejects"), once)
    table = KeyedTable(folders.table, key=("src", "dst"), order=(BATCH,))
    _upsert_updates(merged, table, folders.checkpoint(), once)
    return table


def kv_totals_stream(pairs: DataFrame, folders: StreamFolders, once: bool = True) -> KeyedTable:
    """Running exact per-key sums and pair counts."""
    totals = pairs.groupBy("key").agg(
        F.sum(F.col("value").cast("decimal(38,0)")).cast("decimal(38,0)").alias("total"),
        F.count(F.lit(1)).alias("pairs"),
    )
    table = KeyedTable(folders.table, key=("key",), order=(BATCH,))
    _upsert_updates(totals, table, folders.checkpoint(), once)
    return table


def tweet_ingest_stream(lines: DataFrame, folders: StreamFolders, once: bool = True) -> str:
    """Documents with the fixed schema to a file sink; malformed lines to another."""
    parsed = json_scan(lines)
    _append_files(parsed.rejects, folders.rejects, folders.checkpoint("rejects"), once)
    _append_files(parsed.good, folders.table, folders.checkpoint(), once)
    return folders.table


def tweet_upsert_stream(lines: DataFrame, folders: StreamFolders, once: bool = True) -> KeyedTable:
    """Merge every micro-batch into a table of each status id's newest version."""
    table = KeyedTable(folders.table, key=("id",), order=("line_id",))

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(latest_status_rows(json_scan(batch).good), batch_id)

    w = lines.writeStream.foreachBatch(merge).option("checkpointLocation", folders.checkpoint())
    _run((w.trigger(availableNow=True) if once else w).start())
    return table


def messages_per_user_hour_stream(
    lines: DataFrame, folders: StreamFolders, lateness: str = "1 day", once: bool = True
) -> KeyedTable:
    """Distinct messages per author per UTC hour of creation.

    The watermark trails the newest creation time by ``lateness``; messages
    older than that are dropped, and hours behind it leave the state.
    Re-sent ids within the lateness window count once.
    """
    docs = json_scan(lines).good.select(
        "id", F.col("user.id").alias("user_id"), parse_created_at(F.col("createdAt")).alias("created_at")
    ).where(F.col("id").isNotNull() & F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    counted = (
        docs.withWatermark("created_at", lateness)
        .dropDuplicatesWithinWatermark(["id"])
        .groupBy("user_id", F.window("created_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("messages"))
        .select("user_id", F.col("w.start").alias("hour"), "messages")
    )
    table = KeyedTable(folders.table, key=("user_id", "hour"), order=(BATCH,))
    _upsert_updates(counted, table, folders.checkpoint(), once)
    return table


def author_message_stream(lines: DataFrame, folders: StreamFolders, late_hours: int = 24, once: bool = True) -> str:
    """``user_id``, ``created_at``, ``id`` of delivered messages to a file sink; malformed lines to another.

    A message that arrives more than ``late_hours`` after its creation is left
    out.  That is told from its own two times and not from what else has arrived,
    so the order of arrival and the division into batches change nothing.
    """
    parsed = json_scan(lines, schema=FEED_SCHEMA)
    created = parse_created_at(F.col("createdAt"))
    messages = parsed.good.select("arrived_at", F.col("user.id").alias("user_id"), created.alias("created_at"), "id").dropna()
    late = F.unix_micros("arrived_at") - F.unix_micros("created_at") > late_hours * 3_600_000_000
    _append_files(parsed.rejects, folders.rejects, folders.checkpoint("rejects"), once)
    _append_files(messages.where(~late).drop("arrived_at"), folders.table, folders.checkpoint(), once)
    return folders.table


def redelivery_stream(lines: DataFrame, folders: StreamFolders, within_hours: int = 24, once: bool = True) -> str:
    """Pairs of deliveries of one message that arrive at most ``within_hours`` apart.

    Every micro-batch is stored, joined to itself and to what earlier ones stored
    around its own time, and its pairs are written; a batch that is repeated
    after a stop finds its finished folders.  Nothing is forgotten by a watermark,
    so batches may hold any lines in any order.
    """
    limit, root = within_hours * 3_600_000_000, folders.root

    def match(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fields = ["id", "line_id", "arrived_at", F.col("retweetCount").alias("retweets")]
        good = json_scan(batch, schema=FEED_SCHEMA).good.where("id IS NOT NULL")
        new = spark.read.parquet(write_once(good.select(*fields), f"{root}/deliveries/batch={batch_id}"))
        first, last = new.agg(F.min("arrived_at"), F.max("arrived_at")).first()
        if first is None:
            return
        stored = complete_folders(spark, f"{root}/deliveries", "batch=")
        before = [path for number, path in stored.items() if number < batch_id]
        known = new.withColumn("new", F.lit(True))
        if before:
            near = F.col("arrived_at").between(first - timedelta(hours=within_hours), last + timedelta(hours=within_hours))
            known = known.unionByName(spark.read.parquet(*before).where(near).withColumn("new", F.lit(False)))
        a, b = known.alias("a"), known.alias("b")
        earlier = F.struct("a.arrived_at", "a.line_id") < F.struct("b.arrived_at", "b.line_id")
        close = F.unix_micros("b.arrived_at") - F.unix_micros("a.arrived_at") <= limit
        pairs = a.join(b, (F.col("a.id") == F.col("b.id")) & earlier & close & (F.col("a.new") | F.col("b.new"))).select(
            "a.id",
            F.col("a.line_id").alias("earlier_line_id"),
            F.col("b.line_id").alias("later_line_id"),
            F.col("a.arrived_at").alias("earlier_at"),
            F.col("b.arrived_at").alias("later_at"),
            (F.col("b.retweets") - F.col("a.retweets")).alias("retweets_gained"),
        )
        write_once(pairs, f"{folders.table}/batch={batch_id}")

    w = lines.writeStream.foreachBatch(match).option("checkpointLocation", folders.checkpoint())
    _run((w.trigger(availableNow=True) if once else w).start())
    return folders.table


def read_redeliveries(spark: SparkSession, table: str) -> DataFrame:
    """All pairs that a redelivery stream has written."""
    columns = "id bigint, earlier_line_id bigint, later_line_id bigint, earlier_at timestamp, later_at timestamp, retweets_gained bigint"
    found = list(complete_folders(spark, table, "batch=").values())
    return spark.read.schema(columns).parquet(*found) if found else spark.createDataFrame([], columns)


def resolved(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """The keyed table's current rows without the batch column."""
    return table.read(spark).drop(BATCH)
