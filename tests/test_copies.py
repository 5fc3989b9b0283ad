"""Records published again, against plain Python over made-up payloads."""

import datetime as dt
import random
from collections import Counter

import pytest

from chatlens.schemas import ENVELOPE_SCHEMA
from chatlens.streaming.copies import GROUPS, start_without_copies
from chatlens.streaming.pipeline import StreamSettings

SPAN = dt.timedelta(days=30)


def made_up_records(seed: int, n: int = 120) -> list[tuple]:
    draw = random.Random(seed)
    at, rows = dt.datetime(2024, 1, 1), []
    for offset in range(n):
        at += draw.choice([dt.timedelta(0), dt.timedelta(days=1), dt.timedelta(days=9), dt.timedelta(seconds=1)])
        rows.append((0, offset, at, draw.choice([None, b"", b"a"]), draw.choice([None, b"", b"x", b"x ", b"y", b"z"])))
    # One payload at gaps of exactly the span, and of a microsecond more.
    last = at
    for gap in (SPAN, SPAN, SPAN + dt.timedelta(microseconds=1)):
        rows.append((0, len(rows), last, b"edge", b"edge"))
        last += gap
    return [*rows, (0, len(rows), last, b"edge", b"edge")]


def expected_records(rows: list[tuple]) -> Counter:
    seen, kept = {}, Counter()
    for _, _, at, key, value in rows:
        if value is None or (key, value) not in seen or at - seen[key, value] > SPAN:
            kept[at, key, value] += 1
        seen[key, value] = at
    return kept


@pytest.mark.parametrize("files", [1, 4])
def test_copies_are_left_out_in_any_micro_batches(spark, scratch, files):
    rows = made_up_records(files)
    size = -(-len(rows) // files)
    settings = StreamSettings(source=f"{scratch}/topic", output=f"{scratch}/out", available_now=True, max_files_per_trigger=1, state_partitions=2)
    for first in range(0, len(rows), size):
        # A run for each file: every one but the first resumes from the checkpoint.
        spark.createDataFrame(rows[first:first + size], ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(settings.source)
        start_without_copies(spark, settings, f"{scratch}/first").awaitTermination()
    found = spark.read.parquet(f"{scratch}/first").collect()
    unnamed = Counter((row["broker_ts"], row["key"] and bytes(row["key"]) if row["key"] is not None else None,
                       None if row["value"] is None else bytes(row["value"])) for row in found)
    assert unnamed == expected_records(rows)


def test_many_payloads_are_compared_in_few_groups(spark, scratch):
    # Made-up payloads: each one is published three times on one day.
    at = dt.datetime(2024, 1, 1)
    rows = [(0, each, at + dt.timedelta(seconds=each), b"a", str(each % 1000).encode()) for each in range(3000)]
    settings = StreamSettings(source=f"{scratch}/topic", output=f"{scratch}/out", available_now=True, state_partitions=2)
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(settings.source)
    query = start_without_copies(spark, settings, f"{scratch}/first")
    query.awaitTermination()
    found = spark.read.parquet(f"{scratch}/first").collect()
    assert sorted(row["topic_offset"] for row in found) == list(range(1000))
    assert 0 < query.lastProgress["stateOperators"][0]["numRowsTotal"] <= GROUPS < 1000
