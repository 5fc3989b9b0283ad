"""Keyed result tables, the upsert sink and the streaming counts."""

import os

import pytest
from chatlens.schemas import ENVELOPE_SCHEMA
from chatlens.sources.result_tables import (
     merge_upsert, read_result_table)
from chatlens.streaming.pipeline import (
    StreamSettings, await_counts, run_counts)
from chatlens.streaming.sinks import UpsertSink
from tests.helpers import as_dict, envelope_rows, message


def counts_frame(spark, pairs):
    return spark.createDataFrame(pairs, "UserID string, count bigint")


def test_merge_upsert_null_safe(spark):
    target = counts_frame(spark, [("a", 1), (None, 1), ("b", 1)])
    merged = merge_upsert(target, counts_frame(spark, [("a", 2), (None, 2)]), "UserID")
    assert as_dict(merged, "UserID") == {"a": 2, None: 2, "b": 1}


def land(spark, landing, payloads, start):
    rows = envelope_rows(payloads, start=start)
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_one_failing_query_stops_the_others(spark, scratch):
    landing = f"{scratch}/topic"
    land(spark, landing, [message("2024-03-01 12:00:00", "a", "x")], 0)
    stream = spark.readStream.schema(ENVELOPE_SCHEMA).parquet(landing)

    def explode(batch, batch_id):
        raise ValueError("sink is down")

    healthy = (stream.writeStream.format("noop").option("checkpointLocation", f"{scratch}/c1")
               .trigger(processingTime="1 second").start())
    failing = (stream.writeStream.foreachBatch(explode)
               .option("checkpointLocation", f"{scratch}/c2").start())
    with pytest.raises(Exception, match="sink is down"):
        await_counts(spark, {"healthy": healthy, "failing": failing}, timeout=120)
    assert not healthy.isActive and not failing.isActive
    spark.streams.resetTerminated()


def test_top_words_sink_matches_full_ranking(spark, scratch):
    import random

    from chatlens.operators.reports import top_words
    from chatlens.streaming.top_words import TOP_WORDS_SCHEMA, TopWordsSink

    rng = random.Random(3)
    totals = {}
    sink = TopWordsSink(f"{scratch}/top_words", k=5)
    for batch_id in range(6):
        changed = {}
        for word in rng.sample([f"w{i}" for i in range(40)], 12):
            totals[word] = totals.get(word, 0) + rng.randrange(1, 9)
            changed[word] = totals[word]
        sink(spark.createDataFrame(list(changed.items()), "word string, count bigint"), batch_id)
        got = [tuple(r) for r in read_result_table(
            spark, f"{scratch}/top_words", TOP_WORDS_SCHEMA).orderBy("rank").collect()]
        everything = spark.createDataFrame(list(totals.items()), "word string, count bigint")
        assert got == [tuple(r) for r in top_words(everything, 5).collect()]
    sink(spark.createDataFrame([], "word string, count bigint"), 6)
    assert sorted(os.listdir(f"{scratch}/top_words")) == [f"full={batch_id}" for batch_id in range(1, 6)]


def test_one_shot_run_stops_the_others_when_one_fails(spark, scratch, monkeypatch):
    from chatlens.streaming import sinks

    landing = f"{scratch}/topic"
    land(spark, landing, [message("2024-03-01 12:00:00", "a", "x")], 0)
    original = sinks.UpsertSink.__call__

    def failing(self, batch, batch_id):
        if self.key == "Month":
            raise ValueError("table store is down")
        original(self, batch, batch_id)

    monkeypatch.setattr(sinks.UpsertSink, "__call__", failing)
    settings = StreamSettings(source=landing, output=f"{scratch}/out", available_now=True)
    with pytest.raises(RuntimeError, match="monthly_counts failed"):
        run_counts(spark, settings, None)
    assert not any(q.isActive for q in spark.streams.active)
