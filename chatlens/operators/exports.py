"""Message export files: parsing, validation, the ingest report and encoding.

An export file arrives as one row per CSV record (``export_id``, ``record_no``,
``record``), record 0 being the header.  Records are parsed independently, so
the work spreads over any number of tasks however large one export is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.csv_fields import split_record
from chatlens.functions.events import parse_event_time
from chatlens.functions.json_codec import encode_message
from chatlens.schemas import MESSAGE_FIELDS

RECORD_ID = ["export_id", "record_no"]


def parse_export_records(records: DataFrame) -> DataFrame:
    """Every non-header record split into its fields, before any validation.

    The header (record 0 of each export) is skipped without inspection; repeated
    records stay.  Columns: ``export_id, record_no, fields, n_fields``.
    """
    # The one-row inline keeps later filters on the field count from being
    # pushed below the split, which would split every record twice.
    return (records.where(F.col("record_no") != 0)
            .select(*RECORD_ID, F.inline(F.array(F.struct(split_record(F.col("record")).alias("fields")))))
            .withColumn("n_fields", F.size("fields")))


def _accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("n_fields") == len(MESSAGE_FIELDS))


def valid_export_records(records: DataFrame) -> DataFrame:
    """Records with exactly seven fields, bound by position to the message fields.

    Only the count is checked, so a header pasted mid-file is accepted.  Empty
    fields are empty strings, never null.
    """
    return _accepted(parse_export_records(records)).select(
        *RECORD_ID,
        *[F.col("fields")[i].alias(name) for i, name in enumerate(MESSAGE_FIELDS)])


def malformed_export_records(records: DataFrame) -> DataFrame:
    """The non-header records the ingest skips, with their field count and text."""
    data = records.where(F.col("record_no") != 0).select(
        *RECORD_ID, "record", F.size(split_record(F.col("record"))).alias("n_fields"))
    return data.where(F.col("n_fields") != len(MESSAGE_FIELDS)).select(
        *RECORD_ID, "n_fields", "record")


def ingest_summary(records: DataFrame) -> DataFrame:
    """One row: ``accepted`` seven-field records and ``skipped`` others (headers excluded)."""
    ok = F.size(split_record(F.col("record"))) == len(MESSAGE_FIELDS)
    return (records.where(F.col("record_no") != 0)
            .agg(F.count_if(ok).cast("bigint").alias("accepted"),
                 F.count_if(~ok).cast("bigint").alias("skipped")))


def encode_messages(accepted: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Keyed JSON envelopes: ``key`` is the ``UserID`` field, ``value`` a JSON object text.

    The object holds exactly the seven fields as JSON strings, so decoding it
    gives back every field exactly.
    """
    return accepted.select(*(keep if keep is not None else RECORD_ID),
                           F.col("UserID").alias("key"), encode_message().alias("value"))


def export_envelopes(records: DataFrame) -> DataFrame:
    """The envelopes the publisher sends: UTF-8 bytes of the key and JSON value."""
    encoded = encode_messages(valid_export_records(records), keep=[])
    return encoded.select(F.encode("key", "UTF-8").alias("key"),
                          F.encode("value", "UTF-8").alias("value"))


def decode_exports(records: DataFrame) -> DataFrame:
    """Accepted records typed as the stream processor sees them after encoding and decoding.

    Encoding writes every field as a JSON string and decoding reads it back
    unchanged, so the round trip reduces to typing ``Date``.
    """
    return valid_export_records(records).withColumn("Date", parse_event_time(F.col("Date")))
