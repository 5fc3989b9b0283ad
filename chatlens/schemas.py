"""Record layouts shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven message fields, in the order an export file binds them.
MESSAGE_FIELDS = ["Date", "Channel", "ServerID", "ServerName", "UserID", "Message", "Attachments"]

# Schema the JSON payload is decoded against: every field as text; Date is typed later.
PAYLOAD_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in MESSAGE_FIELDS])

# A decoded message: Date as an instant, the other six fields as text.
MESSAGE_SCHEMA = T.StructType(
    [T.StructField("Date", T.TimestampType())]
    + [T.StructField(name, T.StringType()) for name in MESSAGE_FIELDS[1:]])

# One record of the message topic, as a broker delivers it.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# The member directory, one row per line of its ';'-separated file.
MEMBER_SCHEMA = T.StructType([
    T.StructField("member_id", T.StringType()),
    T.StructField("member_name", T.StringType()),
    T.StructField("nickname", T.StringType()),
    T.StructField("joined_at", T.StringType()),
    T.StructField("roles", T.StringType()),
])

# The three running-count tables: name -> key column.
RESULT_TABLES = {"word_counts": "word", "monthly_counts": "Month", "user_stats": "UserID"}


def result_schema(table: str) -> T.StructType:
    """Schema of one running-count table."""
    return T.StructType([
        T.StructField(RESULT_TABLES[table], T.StringType()),
        T.StructField("count", T.LongType()),
    ])


# One changed total handed to a keyed sink, the long form of the three tables.
EMISSION_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("target", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("count", T.LongType()),
])
