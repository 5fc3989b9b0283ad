"""One keyed table that a streaming aggregation keeps current."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chatlens.sources.envelopes import read_envelope_stream
from chatlens.streaming.pipeline import StreamSettings, check_state_pairs, query_settings
from chatlens.streaming.sinks import UpsertSink


def start_totals(spark: SparkSession, settings: StreamSettings, name: str, totals: Callable[[DataFrame], DataFrame]) -> StreamingQuery:
    """Start the query that keeps the table ``<output>/<name>`` current.

    ``totals`` aggregates the envelope stream; its first column is the key.
    Without a watermark every key is kept, so late records count, and the table
    doesn't depend on the order of arrival or the micro-batches.
    """
    check_state_pairs(spark, settings, [name])
    envelopes = read_envelope_stream(spark, settings.source, settings.fmt, settings.max_files_per_trigger,
                                     settings.max_offsets_per_trigger, settings.source_options)
    plan = totals(envelopes)
    sink = UpsertSink(settings.table(name), plan.columns[0], settings.table_format, settings.keep_versions, settings.created(name))
    writer = plan.writeStream.outputMode("update").option("checkpointLocation", settings.checkpoint(name)).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if settings.available_now else writer.trigger(processingTime=settings.trigger_interval)
    with query_settings(spark, settings.state_partitions):
        return writer.start()
