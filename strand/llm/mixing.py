"""Mix sources to target weights by Poisson replication.

Every document is repeated a random number of times whose mean is the rate
that brings its source to its target share.  The number comes from inverting
the Poisson distribution at a hash of the document, so a rerun repeats the
same documents.  Everything is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strand.llm.storage import free_name, stored
from strand.session import read_table


def hashed_fraction(*columns: Column) -> Column:
    """A number in [0, 1) that depends on ``columns`` alone."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def poisson_steps(rate: Column) -> tuple[Column, Column]:
    """Where the cumulative Poisson distribution of mean ``rate`` steps up, and the first count of the steps.

    Counts further than 12 standard deviations and 30 from the mean have
    probabilities below what a double can tell from 0.
    """
    reach = F.ceil(12 * F.sqrt(rate) + 30)
    first = F.greatest(F.lit(0).cast("long"), F.floor(rate).cast("long") - reach)
    counts = F.sequence(first, F.floor(rate).cast("long") + reach)
    # ln k! by Stirling's series, exact to a double's precision from 10 on; below, a sum of logarithms.
    def log_factorial(k: Column) -> Column:
        x = k.cast("double")
        small = F.aggregate(F.sequence(F.lit(1).cast("long"), F.greatest(k, F.lit(1).cast("long"))), F.lit(0.0), lambda s, i: s + F.ln(i))
        series = x * F.ln(x) - x + 0.5 * F.ln(2 * F.pi() * x) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
        return F.when(k < 10, small).otherwise(series)

    chance = F.transform(counts, lambda k: F.exp(k * F.ln(rate) - rate - log_factorial(k)))
    empty = F.struct(F.lit(0.0).alias("sum"), F.array().cast("array<double>").alias("steps"))
    steps = F.aggregate(
        chance,
        empty,
        lambda done, p: F.struct(
            (done["sum"] + p).alias("sum"), F.concat(done["steps"], F.array(done["sum"] + p)).alias("steps")
        ),
        lambda done: done["steps"],
    )
    return steps, first


def mix_sources(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    flatten: float = 0.5,
    size: float = 1.0,
    seed: int = 17,
    copy: str | None = None,
) -> DataFrame:
    """``docs`` repeated and dropped at random until every source has its target share, in random order.

    ``weights`` gives each source's share of documents (any scale; sources not
    named get none).  Without it, shares follow the number of documents raised
    to ``flatten``: 1 leaves the mixture as it is, 0 makes all sources equal.
    The result has about ``size`` times as many rows as ``docs``.  Null is a
    source of its own.  All columns are kept, and ``copy`` names a further
    column that numbers a document's repetitions from 1; where ``docs`` has one of
    that name, underscores follow it.  Rows that repeat id and text are repeated
    equally often.
    """
    copy = copy and free_name(docs, copy)
    source, steps, first, times = (free_name(docs, n) for n in ("mixed_source", "steps", "first_step", "repetition"))
    counts = stored(docs.groupBy(F.col("source").alias(source)).agg(F.count("*").alias("n")), "source-sizes")
    if weights is None:
        weight = F.pow(F.col("n").cast("double"), F.lit(flatten))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col(source).eqNullSafe(F.lit(name)), F.lit(float(value))).otherwise(weight)
    total, scale = counts.agg(F.sum("n"), F.sum(weight)).first()
    if not total or not scale:
        return (docs.withColumn(copy, F.lit(1)) if copy else docs).limit(0)
    rated = counts.select(source, (weight / scale * (size * total) / F.col("n")).alias("rate")).where("rate > 0")
    up, start = poisson_steps(F.col("rate"))
    rated = stored(rated.select(source, up.alias(steps), start.alias(first)), "source-rates")

    draw = hashed_fraction(F.col("doc_id"), F.col("text"), F.lit(seed))
    joined = docs.join(rated, docs["source"].eqNullSafe(rated[source]))
    drawn = F.col(first) + F.size(F.filter(steps, lambda step: step <= draw))
    repeated = joined.withColumn(times, drawn.cast("int")).where(F.col(times) > 0)
    repeated = repeated.withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times))))
    order = free_name(docs, "shuffled")
    place = F.xxhash64(F.col("doc_id"), F.col("text"), F.col(times), F.lit(seed + 1))
    shuffled = repeated.withColumn(order, place).repartition(order).sortWithinPartitions(order)
    return shuffled.select(*docs.columns, *([F.col(times).alias(copy)] if copy else []))


def mixed_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One epoch of the documents in which each source's share follows the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"), flatten=0.5, copy="repetition")
