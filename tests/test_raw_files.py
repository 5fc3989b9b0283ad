"""Whole export and member files, against Python's own CSV reader."""

import csv
import datetime as dt
import io
import os

import pytest
from pyspark.sql import functions as F

from chatlens.functions.events import parse_event_time
from chatlens.operators.raw_files import export_file_records, member_file_rows, parse_export_files


def files(spark, *contents):
    return spark.createDataFrame([(at, None if text is None else bytearray(text.encode())) for at, text in enumerate(contents)],
                                 "file_id bigint, content binary")


def parsed_files(spark, tables, name, separator):
    """(file id, records) of every file, each record a list of fields."""
    for row in spark.read.parquet(os.path.join(tables, f"{name}.parquet")).collect():
        text = io.StringIO(row["content"].decode(), newline="")
        yield row["file_id"], [record or [""] for record in csv.reader(text, delimiter=separator)]


def test_records_end_at_line_breaks_outside_quotes(spark):
    # Made-up files: line breaks of both kinds, blank lines, stray quotes, no data at all.
    frame = files(spark, 'h\r\n"a\r\nb",1\r\n\r\nc,"d ""\n"""', 'h\n5" disk,x\n"open,y\nz\r,\n', "", "h", None, "\n\n")
    found = {}
    for row in export_file_records(frame).orderBy("export_id", "record_no").collect():
        found.setdefault(row["export_id"], []).append(row["record"])
    assert found == {0: ["h", '"a\r\nb",1', "", 'c,"d ""\n"""'], 1: ["h", '5" disk,x', '"open,y', "z\r,"], 3: ["h"], 5: ["", ""]}


def test_a_long_quoted_field_and_many_fields(spark):
    record = '"' + 'é""\n' * 20_000 + '"' + "," * 20_000
    (row,) = parse_export_files(files(spark, f"h\n{record}\n")).collect()
    assert row["n_fields"] == 20_001 and row["fields"][0] == 'é"\n' * 20_000


def test_member_columns_are_found_by_name(spark):
    frame = files(spark, "﻿Nickname;Member ID;Other\r\n NA;1;x\r\n\r\n;2\r\n", "Member ID\n\"\"\n3;9\n", "", None)
    assert sorted(map(tuple, member_file_rows(frame).collect()), key=str) == sorted(
        [("1", None, " NA", None, None), ("2", None, None, None, None), (None,) * 5, ("3", None, None, None, None)], key=str)


def test_further_date_format(spark):
    texts = ["31/01/2024 09:05", "31/02/2024 09:05", "1/1/2024 09:05", "31/01/2024 09:05 Z", "2024-01-31 09:05:00", "", None]
    rows = spark.createDataFrame([(text,) for text in texts], "text string").select(
        F.unix_seconds(parse_event_time(F.col("text"), "dd/MM/yyyy HH:mm"))).collect()
    morning = int(dt.datetime(2024, 1, 31, 9, 5, tzinfo=dt.timezone.utc).timestamp())
    assert [row[0] for row in rows] == [morning, None, None, None, morning, None, None]
