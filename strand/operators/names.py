"""Names that are likely misspellings of each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def similar_names(people: DataFrame) -> DataFrame:
    """``name_a``, ``name_b``, ``people_a``, ``people_b``: names one inserted, deleted or replaced character apart.

    Such names are equal once one character is taken out of either or of the
    longer one.  So every distinct name is filed under hashes of itself and of all
    that it becomes without one character; names that meet are then compared.
    Names meet there only if they are similar or have two neighbouring
    characters swapped, so the work follows the result, however many names
    begin or end alike.
    """
    names = people.where("name IS NOT NULL").groupBy("name").agg(F.count(F.lit(1)).alias("people"))
    name = F.col("name")
    shorter = F.transform(
        F.sequence(F.lit(0), F.length(name)),
        lambda i: F.xxhash64(F.concat(F.substring(name, F.lit(1), i - 1), F.when(i > 0, F.substring(name, i + 1, F.length(name))).otherwise(name))),
    )
    filed = names.select("name", "people", F.explode(F.array_distinct(shorter)).alias("key"))
    a = filed.select("key", F.col("name").alias("name_a"), F.col("people").alias("people_a"))
    b = filed.select("key", F.col("name").alias("name_b"), F.col("people").alias("people_b"))
    met = a.join(b, "key").where((F.col("name_a") < F.col("name_b")) & (F.levenshtein("name_a", "name_b", 1) == 1))
    return met.select("name_a", "name_b", "people_a", "people_b").distinct()
