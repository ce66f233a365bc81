"""Jobs over the ``people`` table: typed records, SQL views, UDFs and encoders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strand.functions.jsontext import compact_json
from strand.operators.names import similar_names
from strand.session import new_folder, table_path
from strand.sinks.csv import quote_all_record, read_csv_records, write_quoted_csv
from strand.sinks.json import write_json_lines
from strand.sinks.text import read_lines

PERSON_SCHEMA = "person_id bigint, name string, age int"


def records_table(spark: SparkSession, path: str) -> DataFrame:
    """Person records read with an explicit schema, not an inferred one."""
    return spark.read.schema(PERSON_SCHEMA).parquet(path)


def people(spark: SparkSession, data_dir: str) -> DataFrame:
    return records_table(spark, table_path(data_dir, "people"))


def records_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``person_id``, ``name``, ``age`` exactly as stored, typed."""
    return people(spark, data_dir)


RECORDS_SQL = "SELECT person_id, name, age FROM people"


def integer_mean(df: DataFrame, col: str) -> DataFrame:
    """One row, ``mean``: the 64-bit sum of non-null values ``div`` their count.

    ``div`` truncates toward zero; the result is NULL when there are no
    values.  Both sums are partial aggregates, so this is one tiny shuffle.
    """
    return df.agg(
        F.expr(f"CASE WHEN count({col}) = 0 THEN NULL ELSE sum(CAST({col} AS BIGINT)) div count({col}) END").alias("mean")
    )


def integer_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncating integer mean of all ages."""
    return integer_mean(people(spark, data_dir), "age")


INTEGER_MEAN_SQL = """
SELECT CASE WHEN count(age) = 0 THEN NULL
            ELSE CAST(trunc(sum(CAST(age AS HUGEINT)) / count(age)) AS BIGINT) END AS mean
FROM people
"""


def square_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every age squared in 64 bits."""
    age = F.col("age").cast("bigint")
    return people(spark, data_dir).select("person_id", (age * age).alias("age_squared"))


SQUARE_SQL = "SELECT person_id, CAST(age AS BIGINT) * CAST(age AS BIGINT) AS age_squared FROM people"


def json_encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record as compact JSON in field order, written as JSON lines."""
    encoded = people(spark, data_dir).select(
        "person_id", compact_json(F.struct("name", "age")).alias("json")
    )
    write_json_lines(encoded, "json", new_folder(spark, "people-json"))
    return encoded


def _json_encoded_sql() -> str:
    name = "to_json(name)"
    for code in ("000B", "000E", "000F", "001A", "001B", "001C", "001D", "001E", "001F"):
        name = f"replace({name}, '\\u{code}', '\\u{code.lower()}')"
    return (
        "SELECT person_id, '{\"name\":' || coalesce(" + name + ", 'null') || "
        "',\"age\":' || coalesce(CAST(age AS VARCHAR), 'null') || '}' AS json FROM people"
    )


JSON_ENCODED_SQL = _json_encoded_sql()


def sql_select_limit(spark: SparkSession, records: DataFrame, n: int = 2) -> DataFrame:
    """Register ``records`` as view ``person`` and select the first ``n`` names by SQL.

    Ordering by name (nulls last) and id makes the first ``n`` repeatable;
    the plan is a top-``n`` sort, so no task sorts more than its own rows.
    """
    records.createOrReplaceTempView("person")
    return spark.sql(
        f"SELECT name FROM person ORDER BY name ASC NULLS LAST, person_id ASC LIMIT {int(n)}"
    )


def sql_select_limit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first two names of the person view."""
    return sql_select_limit(spark, people(spark, data_dir), 2)


SQL_SELECT_LIMIT_SQL = "SELECT name FROM people ORDER BY name ASC NULLS LAST, person_id ASC LIMIT 2"


def register_two_years_passes(spark: SparkSession) -> None:
    """Register the SQL function ``twoyearspasses(age)`` = age + 2 as bigint.

    It is a SQL function, so it runs inside the JVM with no Python worker;
    NULL in gives NULL out and 2147483647 gives 2147483649.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION twoyearspasses(y INT) RETURNS BIGINT "
        "RETURN CAST(y AS BIGINT) + 2"
    )


def scalar_udf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call the registered ``twoyearspasses`` function from SQL on every age."""
    people(spark, data_dir).createOrReplaceTempView("person")
    register_two_years_passes(spark)
    return spark.sql("SELECT person_id, twoyearspasses(age) AS twoyearspasses FROM person")


SCALAR_UDF_SQL = "SELECT person_id, CAST(age AS BIGINT) + 2 AS twoyearspasses FROM people"


def csv_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records written as fully quoted, headerless CSV; each record's text as read back from there.

    The files hold no ``person_id``, so people find their lines by the text.
    ``line`` is null where the files do not have it once for each such record.
    """
    recs, folder = people(spark, data_dir), new_folder(spark, "people-csv")
    write_quoted_csv(recs, ["name", "age"], folder)
    wanted = recs.select("person_id", quote_all_record("name", "age").alias("text"))
    copies = wanted.groupBy("text").agg(F.count("*").alias("copies"))
    written = read_csv_records(spark, folder, fields=2).groupBy("line").agg(F.count("*").alias("found"))
    whole = written.join(copies, (F.col("line") == F.col("text")) & (F.col("found") == F.col("copies"))).select("line")
    return wanted.join(whole, F.col("text") == F.col("line"), "left").select("person_id", "line")


QUOTED_CSV_SQL = """
SELECT person_id,
       coalesce('"' || replace(name, '"', '""') || '"', '') || ',' || coalesce('"' || CAST(age AS VARCHAR) || '"', '') AS line
FROM people
"""


def similar_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of names that differ by a single character, with the people who have them."""
    return similar_names(people(spark, data_dir))


SIMILAR_NAMES_SQL = """
WITH n AS (SELECT name, count(*)::BIGINT AS people FROM people WHERE name IS NOT NULL GROUP BY name)
SELECT a.name AS name_a, b.name AS name_b, a.people AS people_a, b.people AS people_b
FROM n a JOIN n b ON a.name < b.name AND abs(length(a.name) - length(b.name)) <= 1
WHERE list_sum(list_transform(range(1, greatest(length(a.name), length(b.name)) + 1), lambda i:
    CASE WHEN length(a.name) = length(b.name)
         THEN (substr(a.name, 1, i - 1) || substr(a.name, i + 1) = substr(b.name, 1, i - 1) || substr(b.name, i + 1))::INT
         WHEN length(a.name) > length(b.name) THEN (substr(a.name, 1, i - 1) || substr(a.name, i + 1) = b.name)::INT
         ELSE (substr(b.name, 1, i - 1) || substr(b.name, i + 1) = a.name)::INT END)) > 0
"""
