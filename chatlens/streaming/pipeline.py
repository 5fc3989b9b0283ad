"""The processing job: one envelope topic in, three keyed tables out.

Layout under ``output``: ``word_counts/``, ``monthly_counts/``, ``user_stats/``
and ``checkpoints/<table>/``.  Tables and checkpoints belong together: delete or
reset them together.  Each count runs as an independent streaming query with
its own checkpoint, reading the topic with its own offsets, so a restart
resumes every table exactly where its last committed micro-batch ended.
"""

from __future__ import annotations

import logging
import time
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatlens.schemas import RESULT_TABLES, result_schema
from chatlens.sources.envelopes import read_envelope_stream
from chatlens.sources.fs import path_exists
from chatlens.sources.result_tables import read_result_table, table_exists
from chatlens.streaming.running_counts import WATERMARK_DELAY, count_plans
from chatlens.streaming.sinks import KEEP_VERSIONS, EmissionLog, Fanout, UpsertSink

log = logging.getLogger(__name__)

TRIGGER_INTERVAL = "5 seconds"


@dataclass
class StreamSettings:
    """How the processing job reads its topic and where it writes.

    ``state_partitions`` fixes the number of state partitions of a query when
    it first starts (later starts reuse what its checkpoint recorded); by
    default the session's ``spark.sql.shuffle.partitions`` applies.
    ``keep_versions`` is how many versions of a Parquet table stay readable (see :class:`~chatlens.streaming.sinks.UpsertSink`).
    """

    source: str
    output: str
    fmt: str = "parquet"
    table_format: str = "parquet"
    delay: str = WATERMARK_DELAY
    trigger_interval: str = TRIGGER_INTERVAL
    available_now: bool = False
    max_files_per_trigger: int | None = None
    max_offsets_per_trigger: int | None = None
    emissions: str | None = None
    state_partitions: int | None = None
    keep_versions: int = KEEP_VERSIONS
    source_options: dict[str, str] = field(default_factory=dict)

    def table(self, name: str) -> str:
        return f"{self.output.rstrip('/')}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.output.rstrip('/')}/checkpoints/{name}"

    def created(self, name: str) -> str:
        """A folder in a query's checkpoint that exists once its table does."""
        return f"{self.checkpoint(name)}/table_created"


@contextmanager
def query_settings(spark: SparkSession, partitions: int | None):
    """Session settings applied to queries started inside the block, restored after.

    A query copies the session configuration when it starts, so the previous
    values can be restored as soon as ``start()`` returns.  ``partitions``
    fixes the number of shuffle (state) partitions of a new query.  No-data
    micro-batches are turned off: they only advance the watermark, and these
    counts never evict state by event time.
    """
    wanted = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    if partitions:
        wanted["spark.sql.shuffle.partitions"] = str(partitions)
    previous = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def check_state_pairs(spark: SparkSession, settings: StreamSettings, names) -> None:
    """Refuse to resume when a table or its checkpoint is gone.

    Without its checkpoint a query would restart from the earliest offset and
    count everything again into an existing table.  Without its table only the
    keys that still change would come back.  A query whose micro-batches had no rows
    yet has no table; one that had a table says so in its checkpoint.
    """
    for name in names:
        has_table = table_exists(spark, settings.table(name), settings.table_format)
        if has_table and not path_exists(spark, f"{settings.checkpoint(name)}/offsets"):
            raise RuntimeError(
                f"table {settings.table(name)} exists but its checkpoint is missing; "
                "reset the table and its checkpoint together")
        if not has_table and path_exists(spark, settings.created(name)):
            raise RuntimeError(
                f"checkpoint {settings.checkpoint(name)} exists but its table is missing; "
                "reset the table and its checkpoint together")


def start_counts(spark: SparkSession, settings: StreamSettings,
                 stop_words: DataFrame | None, tables=None) -> dict[str, StreamingQuery]:
    """Start the running-count queries (all three by default) and return them by table."""
    names = list(tables or RESULT_TABLES)
    check_state_pairs(spark, settings, names)
    envelopes = read_envelope_stream(
        spark, settings.source, settings.fmt, settings.max_files_per_trigger,
        settings.max_offsets_per_trigger, settings.source_options)
    plans = count_plans(envelopes, stop_words, settings.delay)
    queries = {}
    with query_settings(spark, settings.state_partitions):
        for name in names:
            sink = UpsertSink(settings.table(name), RESULT_TABLES[name], settings.table_format,
                              settings.keep_versions, settings.created(name))
            if settings.emissions:
                sink = Fanout(sink, EmissionLog(settings.emissions, name, RESULT_TABLES[name]))
            writer = (plans[name].writeStream.queryName(f"{name}_{abs(hash(settings.output))}")
                      .outputMode("update")
                      .option("checkpointLocation", settings.checkpoint(name))
                      .foreachBatch(sink))
            writer = writer.trigger(availableNow=True) if settings.available_now else \
                writer.trigger(processingTime=settings.trigger_interval)
            queries[name] = writer.start()
    return queries


def await_counts(spark: SparkSession, queries: dict[str, StreamingQuery],
                 timeout: float | None = None, poll_seconds: float = 5.0) -> None:
    """Block until any of ``queries`` ends (or ``timeout`` seconds pass), then stop them all.

    If a query failed, the error is raised after every query has stopped.
    """
    started = time.monotonic()
    try:
        while all(q.isActive for q in queries.values()):
            wait = poll_seconds
            if timeout is not None:
                remaining = timeout - (time.monotonic() - started)
                if remaining <= 0:
                    break
                wait = min(wait, remaining)
            try:
                spark.streams.awaitAnyTermination(wait)
            except StreamingQueryException:
                pass
            spark.streams.resetTerminated()
    finally:
        for query in queries.values():
            if query.isActive:
                query.stop()
    for name, query in queries.items():
        if query.exception() is not None:
            raise RuntimeError(f"streaming query {name} failed: {query.exception()}")


def run_counts(spark: SparkSession, settings: StreamSettings, stop_words: DataFrame | None,
               tables=None, timeout: float | None = None) -> None:
    """Start the queries and wait for them (``available_now`` runs end by themselves)."""
    queries = start_counts(spark, settings, stop_words, tables)
    if settings.available_now:
        try:
            # Waiting a second at a time notices a failure of any query while the others are busy.
            while (busy := [q for q in queries.values() if q.isActive]) and not any(
                    q.exception() is not None for q in queries.values()):
                busy[0].awaitTermination(1)
        except StreamingQueryException:
            pass
        finally:
            for query in queries.values():
                if query.isActive and query.exception() is None and any(
                        q.exception() is not None for q in queries.values()):
                    query.stop()
        failures = [(n, q.exception()) for n, q in queries.items() if q.exception() is not None]
        if failures:
            raise RuntimeError(f"streaming query {failures[0][0]} failed: {failures[0][1]}")
    else:
        await_counts(spark, queries, timeout)


def read_tables(spark: SparkSession, output: str, table_format: str = "parquet",
                tables=None) -> dict[str, DataFrame]:
    """Latest contents of the result tables under ``output`` (missing ones are empty)."""
    return {name: read_result_table(spark, f"{output.rstrip('/')}/{name}", result_schema(name),
                                    table_format)
            for name in (tables or RESULT_TABLES)}


def tables_long(tables: dict[str, DataFrame]) -> DataFrame:
    """The result tables as one ``target, key, count`` frame."""
    frames = [df.select(F.lit(name).alias("target"), F.col(RESULT_TABLES[name]).alias("key"),
                        "count") for name, df in tables.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def read_emissions(spark: SparkSession, path: str) -> DataFrame:
    """The emission log as ``batch_id, target, key, count``."""
    return (spark.read.schema("key string, count bigint, target string, batch_id bigint")
            .parquet(path).select("batch_id", "target", "key", "count"))
