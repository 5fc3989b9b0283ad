"""Whole files as table rows (``file_id``, ``content``): message exports and member directories.

Finding the records of a file needs its quotes from the start, so one task
splits a file; everything after that works on single records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.csv_fields import split_file, split_record
from chatlens.functions.events import parse_event_time
from chatlens.operators.exports import parse_export_records
from chatlens.schemas import MEMBER_SCHEMA, MESSAGE_FIELDS
from chatlens.sources.members import MEMBER_FILE_COLUMNS

BYTE_ORDER_MARK = "\ufeff"


def export_file_records(files: DataFrame) -> DataFrame:
    """The records of export files as ``export_id, record_no, record``, the header being record 0."""
    return (files.select(F.col("file_id").alias("export_id"),
                         F.posexplode(split_file(F.col("content").cast("string"))).alias("record_no", "record"))
            .withColumn("record_no", F.col("record_no").cast("bigint")))


def typed_export_messages(parsed: DataFrame, further_format: str | None = None) -> DataFrame:
    """Parsed records of seven fields as messages with their ``file_id`` and a typed ``Date``."""
    date, *others = [F.col("fields")[i].alias(name) for i, name in enumerate(MESSAGE_FIELDS)]
    return parsed.where(F.col("n_fields") == len(MESSAGE_FIELDS)).select(
        F.col("export_id").alias("file_id"), parse_event_time(date, further_format).alias("Date"), *others)


def skipped_export_records(parsed: DataFrame) -> DataFrame:
    """Parsed records with another number of fields: ``file_id, fields``."""
    return parsed.where(F.col("n_fields") != len(MESSAGE_FIELDS)).select(
        F.col("export_id").alias("file_id"), "fields")


def parse_export_files(files: DataFrame) -> DataFrame:
    """Every record after each file's first, split into fields."""
    return parse_export_records(export_file_records(files))


def member_file_rows(files: DataFrame) -> DataFrame:
    """The member directory in ``;``-separated files, whose first records name the columns.

    Columns are found by exact name in any order; one that a file or a record
    lacks is null, and so is an empty field.  Blank lines give no row; repeated
    records stay.
    """
    text = F.regexp_replace(F.col("content").cast("string"), f"^{BYTE_ORDER_MARK}", "")
    records = files.select(split_file(text, ";").alias("records"))
    rows = records.select(split_record(F.get("records", F.lit(0)), ";").alias("header"),
                          F.explode(F.slice("records", F.lit(2), F.greatest(F.size("records"), F.lit(0)))).alias("record"))
    fields = rows.where(F.col("record") != "").select("header", split_record(F.col("record"), ";").alias("fields"))
    return fields.select(*[
        F.nullif(F.get("fields", F.array_position("header", name).cast("int") - 1), F.lit("")).alias(column)
        for column, name in zip(MEMBER_SCHEMA.names, MEMBER_FILE_COLUMNS)])
