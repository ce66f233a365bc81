"""Writers: what lands on disk, and refusing folders that already exist."""

from __future__ import annotations

import glob
import os

import pytest

from strand.plans import csv_jobs
from strand.sinks.csv import write_quoted_csv
from strand.sinks.text import parse_pair_lines, read_lines, write_pairs
from strand.sources.csv import csv_scan
from strand.sources.text import read_text_files


def _disk_lines(folder: str) -> list[str]:
    out = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8", newline="") as fh:
            out.append(fh.read())
    return out


def test_pair_lines_round_trip_and_refuse_existing_folder(spark, scratch_dir):
    df = spark.createDataFrame([("a,b)", 3), ("(x", 10), ("é", 1)], "word string, count bigint")
    out = scratch_dir + "/pairs"
    write_pairs(df, "word", "count", out)
    back = sorted(tuple(r) for r in parse_pair_lines(read_lines(spark, out)).collect())
    assert back == [("(x", 10), ("a,b)", 3), ("é", 1)]
    with pytest.raises(Exception):
        write_pairs(df, "word", "count", out)


def test_incremented_csv_has_no_blank_lines(spark, scratch_dir):
    lines = ["﻿1,2", "85,7", "", "x"]
    df = spark.createDataFrame([(i, "f.csv", v) for i, v in enumerate(lines)], "line_id bigint, file_name string, value string")
    out = csv_jobs.increment(csv_scan(df).good)
    out.select("csv").write.text(scratch_dir + "/csv")
    text = "".join(_disk_lines(scratch_dir + "/csv"))
    assert sorted(text.splitlines()) == ['"2","3"', '"86","8"']
    assert "\n\n" not in text and not text.startswith("\n")


def test_quoted_csv_keeps_nulls_empty_and_newlines_quoted(spark, scratch_dir):
    # made-up names: a quote, an embedded newline, an empty name and a missing one
    df = spark.createDataFrame([(1, 'a"b', 3), (2, "x\ny", None), (3, "", 5), (4, None, 6)],
                               "person_id bigint, name string, age int")
    out = scratch_dir + "/people"
    write_quoted_csv(df, ["name", "age"], out)
    back = spark.read.csv(out, multiLine=True, escape='"', schema="name string, age int").collect()
    assert sorted((r.name or "", r.age or 0) for r in back) == [("", 5), ("", 6), ('a"b', 3), ("x\ny", 0)]
    text = "".join(_disk_lines(out))
    assert '"a""b","3"' in text and '"x\ny",' in text and '"","5"' in text and ',"6"' in text
    with pytest.raises(Exception):
        write_quoted_csv(df, ["name", "age"], out)


def test_read_text_files_keeps_blank_lines(spark, scratch_dir):
    folder = scratch_dir + "/texts"
    os.makedirs(folder)
    with open(folder + "/a.txt", "w", encoding="utf-8") as fh:
        fh.write("one two\n\n three\n")
    with open(folder + "/b.txt", "w", encoding="utf-8") as fh:
        fh.write("x")
    rows = read_text_files(spark, folder).collect()
    assert sorted(r.value for r in rows) == ["", " three", "one two", "x"]
    assert {os.path.basename(r.source_file) for r in rows} == {"a.txt", "b.txt"}
