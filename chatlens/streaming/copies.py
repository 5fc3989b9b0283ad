"""A topic without the records that were published again, kept as a stream.

Every payload is remembered by a hash and the time when it was last seen, and
forgotten once that is longer ago than a span.  So the state holds the payloads
of one span, however long the topic is.  Payloads are dealt to a fixed number of
groups by their hash, and those of a group are compared all at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from chatlens.schemas import ENVELOPE_SCHEMA
from chatlens.sources.envelopes import read_envelope_stream
from chatlens.streaming.pipeline import StreamSettings, query_settings

SPAN = dt.timedelta(days=30)
#: How much later than newer records one may be read.  Records later than that are lost.
DISORDER = "1 hour"
DISORDER_MARGIN = dt.timedelta(hours=1)
#: Each micro-batch reads and writes what these groups remember.  A checkpoint belongs to one number.
GROUPS = 256

FIRST = "topic_partition int, topic_offset long, at long, key binary, value binary"


def without_copies(envelopes: DataFrame, span: dt.timedelta = SPAN) -> DataFrame:
    """The records of an envelope stream that are no copies.

    A record is a copy if one before it, at most ``span`` earlier by
    ``broker_ts``, has the same key and value.  That one may be a copy itself.
    Null keys equal each other.  Records without a value are never copies.
    """
    span_micros = span // dt.timedelta(microseconds=1)
    margin = DISORDER_MARGIN // dt.timedelta(microseconds=1)

    def keep_first(_, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        # Copies have one key and one value; only their places and times are held.
        places, contents = [], []
        for rows in batches:
            places.append(rows[["payload", "at", "topic_partition", "topic_offset"]])
            contents.append(rows[["payload", "key", "value"]].drop_duplicates("payload"))
        rows = pd.concat(places).sort_values(["payload", "at", "topic_partition", "topic_offset"])
        contents = pd.concat(contents).drop_duplicates("payload")
        payloads, times = state.get if state.exists else ([], [])
        seen = pd.Series(times, index=payloads, dtype="int64")
        before = rows["at"].shift().where(rows["payload"].duplicated(), rows["payload"].map(seen))
        first = rows[~(rows["at"] - before <= span_micros)]

        own = rows[rows["payload"].isin(contents.loc[contents["value"].notna(), "payload"])]
        last = pd.concat([seen, own.groupby("payload")["at"].max()]).groupby(level=0).max()
        last = last[last >= rows["at"].max() - span_micros - margin]
        if len(last):
            state.update((last.index.tolist(), last.tolist()))
            state.setTimeoutTimestamp((int(last.max()) + span_micros + margin) // 1000 + 1)
        elif state.exists:
            state.remove()
        yield first.merge(contents, on="payload")[["topic_partition", "topic_offset", "at", "key", "value"]]

    own = F.concat_ws(":", "topic_partition", "topic_offset")
    same = F.sha2(F.concat(F.coalesce(F.sha2("key", 256), F.lit("")), F.lit("/"), F.sha2("value", 256)), 256)
    first = (envelopes.withWatermark("broker_ts", DISORDER)
             .select(*ENVELOPE_SCHEMA.names, F.unix_micros("broker_ts").alias("at"), F.coalesce(same, own).alias("payload"))
             .withColumn("group", F.pmod(F.hash("payload"), F.lit(GROUPS)))
             .groupBy("group")
             .applyInPandasWithState(keep_first, FIRST, "payloads array<string>, last_seen array<long>", "append",
                                     GroupStateTimeout.EventTimeTimeout))
    return first.withColumn("broker_ts", F.timestamp_micros("at")).select(*ENVELOPE_SCHEMA.names)


def start_without_copies(spark: SparkSession, settings: StreamSettings, output: str, span: dt.timedelta = SPAN) -> StreamingQuery:
    """Write the topic without copies to the folder ``output``, which the running counts can read as their topic.

    The checkpoint holds the offsets read and the payloads remembered.
    """
    envelopes = read_envelope_stream(spark, settings.source, settings.fmt, settings.max_files_per_trigger,
                                     settings.max_offsets_per_trigger, settings.source_options)
    with query_settings(spark, settings.state_partitions):
        writer = (without_copies(envelopes, span).writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", settings.checkpoint("without_copies")))
        writer = writer.trigger(availableNow=True) if settings.available_now else writer.trigger(processingTime=settings.trigger_interval)
        return writer.start(output)
