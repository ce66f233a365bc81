"""Person, key/value and CSV jobs against DuckDB, plus hand-built fixtures."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from strand.plans import csv_jobs as cj
from strand.plans import kv_jobs as kj
from strand.plans import people_jobs as pj
from strand.sinks.csv import quote_all_record
from strand.sources.csv import csv_scan
from tests.oracle import assert_same_rows

CASES = [
    (pj.records_table_job, pj.RECORDS_SQL),
    (pj.integer_mean_job, pj.INTEGER_MEAN_SQL),
    (pj.square_job, pj.SQUARE_SQL),
    (pj.scalar_udf_job, pj.SCALAR_UDF_SQL),
    (pj.csv_sink_job, pj.QUOTED_CSV_SQL),
    (pj.json_encode_job, pj.JSON_ENCODED_SQL),
    (kj.sum_by_key_job, kj.SUM_BY_KEY_SQL),
    (kj.value_suffix_job, kj.VALUE_SUFFIX_SQL),
    (kj.kv_out_of_range_job, kj.KV_OUT_OF_RANGE_SQL),
    (kj.sequencefile_sink_job, kj.IN_RANGE_PAIRS_SQL),
    (kj.sequencefile_scan_job, kj.IN_RANGE_PAIRS_SQL),
    (kj.sequencefile_roundtrip_job, kj.SUFFIXED_PAIR_LINES_SQL),
    (cj.csv_scan_job, cj.CSV_GOOD_ROWS_SQL),
    (cj.csv_bad_rows_job, cj.CSV_BAD_ROWS_SQL),
    (cj.csv_increment_job, cj.CSV_INCREMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_record_job_matches_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_csv_lines_are_those_in_the_files(spark, scratch_dir, monkeypatch):
    # made-up people; the writer loses one of two equal records and the quotes of another
    rows = [(1, "Ann", 3), (2, "Ann", 3), (3, 'x\r\n"y"\n', None), (4, "", 5), (5, None, 5), (6, "Bo", 7), (7, None, None)]
    spark.createDataFrame(rows, pj.PERSON_SCHEMA).write.parquet(scratch_dir + "/people.parquet")
    whole = {1: '"Ann","3"', 2: '"Ann","3"', 3: '"x\r\n""y""\n",', 4: '"","5"', 5: ',"5"', 6: '"Bo","7"', 7: ","}
    assert dict(map(tuple, pj.csv_sink_job(spark, scratch_dir).collect())) == whole

    def faulty(df, cols, path):
        line = F.when(F.col("person_id") == 6, "Bo,7").otherwise(quote_all_record(*cols))
        df.where("person_id <> 2").select(line.alias("value")).write.text(path)

    monkeypatch.setattr(pj, "write_quoted_csv", faulty)
    assert dict(map(tuple, pj.csv_sink_job(spark, scratch_dir).collect())) == whole | {1: None, 2: None, 6: None}


def test_sql_select_limit_in_order(spark, odd_dir):
    assert_same_rows(pj.sql_select_limit_job(spark, odd_dir), odd_dir, pj.SQL_SELECT_LIMIT_SQL, ordered=True)


def test_json_encode_round_trips(spark, odd_dir):
    rows = pj.json_encode_job(spark, odd_dir).collect()
    recs = {r.person_id: (r.name, r.age) for r in pj.people(spark, odd_dir).collect()}
    assert len(rows) == len(recs)
    for r in rows:
        assert json.loads(r.json) == {"name": recs[r.person_id][0], "age": recs[r.person_id][1]}
        assert ", " not in r.json[:9] and r.json.startswith('{"name":')


def test_json_escapes(spark):
    from pyspark.sql import functions as F

    from strand.functions.jsontext import compact_json

    # made-up names with control characters and an escaped backslash
    df = spark.createDataFrame([("a\x1fb", 1), ("\\u001F", None), ("é\t\n", 3)], "name string, age int")
    got = [r[0] for r in df.select(compact_json(F.struct("name", "age"))).collect()]
    assert got == ['{"name":"a\\u001fb","age":1}', '{"name":"\\\\u001F","age":null}', '{"name":"é\\t\\n","age":3}']


def test_csv_fixture(spark):
    lines = ["﻿1,2", "85,7", '"85",-3', "", "1.5,2", "2147483647", "1, 7", '"a""b",1', "4,,5"]
    df = spark.createDataFrame([(i, "f.csv", v) for i, v in enumerate(lines, 1)], "line_id bigint, file_name string, value string")
    p = csv_scan(df)
    good = {r.line_id: list(r.cells) for r in p.good.collect()}
    assert good == {1: [1, 2], 2: [85, 7], 3: [85, -3], 6: [2147483647]}
    bad = {r.line_id: (r.reason, r.cell) for r in p.rejects.collect()}
    assert bad == {4: ("empty", None), 5: ("bad_cell", 1), 7: ("bad_cell", 2), 8: ("bad_cell", 1), 9: ("bad_cell", 2)}
    inc = {r.line_id: r.csv for r in cj.increment(p.good).collect()}
    assert inc[1] == '"2","3"' and inc[2] == '"86","8"' and inc[6] == '"2147483648"'


def test_mean_fixtures(spark):
    for values, want in (([1, 2, 3, 4], 2), ([-3, -4], -3), ([-7, 0], -3), ([], None), ([46341], 46341)):
        df = spark.createDataFrame([(v,) for v in values], "x int")
        assert pj.integer_mean(df, "x").first()["mean"] == want


def test_records_have_the_declared_types(spark, odd_dir):
    types = [(f.name, f.dataType.simpleString()) for f in pj.records_table_job(spark, odd_dir).schema.fields]
    assert types == [("person_id", "bigint"), ("name", "string"), ("age", "int")]


def test_two_years_passes_is_a_session_function(spark, odd_dir):
    pj.scalar_udf_job(spark, odd_dir).collect()
    assert spark.catalog.functionExists("twoyearspasses")
    row = spark.sql("SELECT twoyearspasses(2147483647) AS a, twoyearspasses(NULL) AS b").first()
    assert (row.a, row.b) == (2147483649, None)
