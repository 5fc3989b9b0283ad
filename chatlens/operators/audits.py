"""Audits of the message topic: late arrivals and republished payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.operators.decode import RECORD_ID, decode_messages

MICROS_PER_SECOND = 1_000_000


def late_messages(envelopes: DataFrame, delay_seconds: int = 600) -> DataFrame:
    """Records that reached the broker more than ``delay_seconds`` after their ``Date``.

    ``lag_seconds`` is the whole seconds from ``Date`` to ``broker_ts``, rounded
    down.  Such records still count everywhere; this only measures lateness.
    """
    decoded = decode_messages(envelopes, ["Date"], keep=[*RECORD_ID, "broker_ts"])
    lag = F.unix_micros("broker_ts") - F.unix_micros("Date")
    return (decoded.where(F.col("Date").isNotNull() & (lag > delay_seconds * MICROS_PER_SECOND))
            .select(*RECORD_ID, "Date", "broker_ts",
                    F.floor(lag / F.lit(MICROS_PER_SECOND)).cast("bigint").alias("lag_seconds")))


def republished_messages(envelopes: DataFrame) -> DataFrame:
    """Payloads published more than once under the same key, byte for byte.

    Groups by the key and value bytes (a null key groups with null keys); one row
    per group of two or more records with the copy count and the first and last
    broker times.
    """
    return (envelopes.where(F.col("value").isNotNull())
            .groupBy("key", "value")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("broker_ts").alias("first_ts"),
                 F.max("broker_ts").alias("last_ts"))
            .where(F.col("copies") > 1)
            .select(F.col("key").cast("string").alias("key"),
                    F.col("value").cast("string").alias("value"),
                    "copies", "first_ts", "last_ts"))
