"""Conversations, word trends and memberships, against plain Python over made-up messages."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import types as T

from chatlens.operators.conversations import SLOT_SCHEMA, conversation_slots, conversations
from chatlens.operators.decode import decode_messages
from chatlens.operators.members import membership_messages
from chatlens.operators.trends import DAILY_SCHEMA, daily_weights, word_trends
from chatlens.schemas import ENVELOPE_SCHEMA, MEMBER_SCHEMA
from chatlens.sources.result_tables import read_result_table
from chatlens.streaming.keyed_totals import start_totals
from chatlens.streaming.pipeline import StreamSettings
from tests.helpers import envelope_rows, envelopes

BEGIN = dt.datetime(2024, 5, 1)


def made_up_payloads(seed: int, n: int = 150) -> list[dict | None]:
    draw = random.Random(seed)
    payloads: list[dict | None] = [None, {"Date": "", "UserID": "a", "Message": "undated"}]
    for _ in range(n):
        date = BEGIN + dt.timedelta(minutes=draw.choice([0, 29, 30, 31, draw.randint(0, 30_000)]), seconds=draw.choice([0, 0, 1]))
        payloads.append({"Date": str(date), "ServerID": draw.choice(["1", None]), "Channel": draw.choice(["x", "y", None]),
                         "UserID": draw.choice(["a", "b", "c", None]), "Message": draw.choice(["up down", "up up", "the", "new"])})
    return payloads


def expected_conversations(payloads) -> Counter:
    channels = defaultdict(list)
    for each in payloads:
        if each and each["Date"]:
            channels[each.get("ServerID"), each.get("Channel")].append((dt.datetime.fromisoformat(each["Date"]), each["UserID"]))
    found = []
    for (server, channel), written in channels.items():
        runs: list[list] = []
        for date, author in sorted(written, key=lambda one: one[0]):
            if not runs or date - runs[-1][-1][0] > dt.timedelta(minutes=30):
                runs.append([])
            runs[-1].append((date, author))
        found += [(server, channel, run[0][0], run[-1][0], len(run), len({author for _, author in run} - {None})) for run in runs]
    return Counter(found)


def run_stream(spark, folder, payloads, files, totals, schema, name):
    for first in range(files):
        rows = envelope_rows(payloads)[first::files]
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/topic")
    settings = StreamSettings(source=f"{folder}/topic", output=f"{folder}/out", available_now=True, max_files_per_trigger=1, state_partitions=2)
    start_totals(spark, settings, name, totals).awaitTermination()
    return read_result_table(spark, settings.table(name), T.StructType.fromDDL(schema))


@pytest.mark.parametrize("files", [1, 4])
def test_conversations_for_any_order_and_micro_batches(spark, scratch, files):
    payloads = made_up_payloads(files)
    random.Random(files).shuffle(payloads)
    slots = run_stream(spark, scratch, payloads, files, lambda stream: conversation_slots(decode_messages(stream)), SLOT_SCHEMA, "slots")
    want = expected_conversations(payloads)
    assert Counter(map(tuple, conversations(slots).collect())) == want
    batch = conversations(conversation_slots(decode_messages(envelopes(spark, payloads))))
    assert Counter(map(tuple, batch.collect())) == want
    assert conversations(conversation_slots(decode_messages(envelopes(spark, payloads).limit(0)))).count() == 0


def test_word_trends_fade_by_age(spark, scratch):
    payloads = made_up_payloads(7)
    stops = spark.createDataFrame([("the",)], "word string")
    daily = run_stream(spark, scratch, payloads, 3, lambda stream: daily_weights(decode_messages(stream), stops), DAILY_SCHEMA, "daily")
    at = dt.datetime(2024, 5, 12)
    uses = [(word, dt.datetime.fromisoformat(each["Date"])) for each in payloads if each and each["Date"] for word in each["Message"].split() if word != "the"]

    def weight(word, instant):
        return sum(0.5 ** ((instant - date) / dt.timedelta(days=7)) for one, date in uses if one == word and date < instant)

    want = {word: (weight(word, at), weight(word, at - dt.timedelta(days=7))) for word, date in uses if at - dt.timedelta(days=7) <= date < at}
    found = {row["word"]: (row["weight"], row["weight_before"]) for row in word_trends(daily, at.date()).collect()}
    assert found.keys() == want.keys() and all(found[word] == pytest.approx(want[word]) for word in want)


def test_messages_by_membership(spark):
    payloads = made_up_payloads(9)
    joined = [("a", "2024-05-03 00:00:00"), ("a", "2024-05-01 00:30:00"), ("a", "2024-05-03 00:00:00"), ("a", None),
              ("b", "soon"), ("c", "2024-05-01 00:00:00"), ("d", "2024-05-02 00:00:00"), ("e", None)]
    directory = spark.createDataFrame([(member, None, None, date, None) for member, date in joined], MEMBER_SCHEMA)
    spans = defaultdict(set)
    for member, date in joined:
        spans[member] |= {dt.datetime.fromisoformat(date)} if date and date != "soon" else set()
    want = set()
    for member, starts in spans.items():
        edges = [None, *sorted(starts), None]
        dates = [dt.datetime.fromisoformat(each["Date"]) for each in payloads if each and each["Date"] and each["UserID"] == member]
        for at, (begin, end) in enumerate(zip(edges[:-1], edges[1:])):
            n = sum((begin is None or date >= begin) and (end is None or date < end) for date in dates)
            if at or n:
                want.add((member, begin, end, n))
    found = [tuple(row) for row in membership_messages(decode_messages(envelopes(spark, payloads)), directory).collect()]
    assert len(found) == len(want) and set(found) == want
