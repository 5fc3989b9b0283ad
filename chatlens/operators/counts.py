"""Messages per calendar month and per author."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.events import month_key
from chatlens.functions.text import token_array


def with_month(messages: DataFrame, ts_col: str = "Date") -> DataFrame:
    """Add ``Month``, the ``yyyy-MM`` of the event time in UTC (null for a null time)."""
    return messages.withColumn("Month", month_key(F.col(ts_col)))


def monthly_counts(messages: DataFrame, ts_col: str = "Date") -> DataFrame:
    """Messages per ``Month``; null months form one row.  Batch or stream."""
    return messages.select(month_key(F.col(ts_col)).alias("Month")).groupBy("Month").count()


def channel_activity(messages: DataFrame, ts_col: str = "Date") -> DataFrame:
    """Messages per ``Channel`` text and ``Month``; nulls group with their like.  Batch or stream."""
    return messages.select("Channel", month_key(F.col(ts_col)).alias("Month")).groupBy("Channel", "Month").count()


def user_stats(messages: DataFrame) -> DataFrame:
    """Messages per ``UserID`` text; null forms one row and ``""`` its own.  Batch or stream."""
    return messages.select("UserID").groupBy("UserID").count()


def chat_counts(messages: DataFrame, stop_words: DataFrame | None, text_col: str = "Message",
                ts_col: str = "Date") -> DataFrame:
    """The three running counts in one pass, as ``target, key, count``.

    Each message becomes one ``monthly_counts`` row, one ``user_stats`` row and
    one ``word_counts`` row per word; a single aggregation on ``(target, key)``
    then counts them.  The input is scanned and decoded once instead of once
    per table, and the partial aggregation still collapses hot keys map-side.
    """
    entry = "struct<target:string,key:string>"
    per_message = F.array(
        F.struct(F.lit("monthly_counts").alias("target"), month_key(F.col(ts_col)).alias("key")),
        F.struct(F.lit("user_stats").alias("target"), F.col("UserID").alias("key")))
    per_word = F.transform(token_array(F.col(text_col)),
                           lambda w: F.struct(F.lit("word_counts").alias("target"), w.alias("key")))
    rows = messages.select(F.inline(F.concat(per_message.cast(f"array<{entry}>"),
                                             per_word.cast(f"array<{entry}>"))))
    if stop_words is not None:
        stops = stop_words.select(F.col("word").alias("_stop_word"))
        rows = rows.join(stops, (rows["target"] == "word_counts") & (rows["key"] == stops["_stop_word"]),
                         "left_anti")
    return rows.groupBy("target", "key").count()
