"""Conversations: runs of a channel's messages without a longer pause.

Messages are first summed up in slots of time as long as the pause.  Two
messages in one slot always belong together, so slots can be summed in any order,
by many tasks and over many micro-batches, and only slots have to be put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAUSE_SECONDS = 30 * 60

SLOT_SCHEMA = ("slot struct<ServerID:string,Channel:string,number:bigint>, started timestamp, ended timestamp, "
               "messages bigint, authors array<string>")


def conversation_slots(messages: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """What was written in each channel and slot of time.  Batch or stream; messages without a ``Date`` are left out."""
    number = F.floor(F.unix_micros("Date") / F.lit(pause_seconds * 1_000_000)).alias("number")
    return (messages.where(F.col("Date").isNotNull())
            .groupBy(F.struct("ServerID", "Channel", number).alias("slot"))
            .agg(F.min("Date").alias("started"), F.max("Date").alias("ended"), F.count(F.lit(1)).alias("messages"),
                 F.collect_set("UserID").alias("authors")))


def conversations(slots: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """One row per conversation, from the slots of :func:`conversation_slots` with the same pause.

    A message that follows the one before by at most the pause is in the same
    conversation.  A busy channel has at most one slot for each pause that
    passed, however much is written in it, so putting its slots in order stays small.
    """
    in_channel = Window.partitionBy("ServerID", "Channel").orderBy("started")
    flat = slots.select("slot.ServerID", "slot.Channel", "started", "ended", "messages", "authors")
    silence = F.unix_micros("started") - F.unix_micros(F.lag("ended").over(in_channel))
    begins = flat.withColumn("begins", F.coalesce((silence > pause_seconds * 1_000_000).cast("int"), F.lit(1)))
    numbered = begins.withColumn("number", F.sum("begins").over(in_channel))
    # Authors are told apart one by one: a channel that never pauses may have any number of them.
    each = numbered.select("ServerID", "Channel", "number", "started", "ended", "messages", F.posexplode_outer("authors").alias("at", "author"))
    return (each.groupBy("ServerID", "Channel", "number")
            .agg(F.min("started").alias("started"), F.max("ended").alias("ended"),
                 F.sum(F.when(F.coalesce("at", F.lit(0)) == 0, F.col("messages"))).alias("messages"), F.count_distinct("author").alias("authors"))
            .drop("number"))
