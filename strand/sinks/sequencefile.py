"""Hadoop sequence files of text keys and 32-bit integer values.

There is no DataFrame source or sink for sequence files, so this is the one
place that goes through an RDD.  Python ints that fit 32 bits arrive in the
JVM as ``Integer`` and are stored as ``IntWritable``; values outside the
range would silently become ``LongWritable``, so they are rejected first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strand.functions.numbers import fits_int32

TEXT = "org.apache.hadoop.io.Text"
INT = "org.apache.hadoop.io.IntWritable"


def split_int32(pairs: DataFrame, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """Pairs whose value fits 32 bits, and the rest."""
    ok = fits_int32(F.col(value))
    return pairs.where(ok), pairs.where(~ok)


def write_sequence_file(pairs: DataFrame, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """Write in-range pairs as ``(Text, IntWritable)``; return the rejected pairs."""
    good, bad = split_int32(pairs, value)
    rows = good.select(F.col(key).cast("string"), F.col(value).cast("int")).rdd.map(tuple)
    if rows.isEmpty():
        spark = pairs.sparkSession
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(p):
            raise FileExistsError(path)
        fs.mkdirs(p)
        fs.create(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")).close()
    else:
        rows.saveAsSequenceFile(path)
    return bad


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """``key string, value int`` for every record of a sequence file folder."""
    rdd = spark.sparkContext.sequenceFile(path, TEXT, INT)
    return spark.createDataFrame(rdd, "key string, value int")
