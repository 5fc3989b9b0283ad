"""The three running counts as streaming aggregations.

The counts key on the word, the month text and the author, never on event time,
so the ten-minute watermark declared on ``Date`` discards nothing: a message two
months late still counts, and state is kept for every key (all-time totals).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from chatlens.operators.counts import monthly_counts, user_stats
from chatlens.operators.decode import decode_messages
from chatlens.operators.words import word_counts

WATERMARK_DELAY = "10 minutes"


def with_event_time(messages: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Declare ``Date`` as event time with the given delay."""
    return messages.withWatermark("Date", delay)


def message_stream(envelopes: DataFrame, fields: list[str],
                   delay: str = WATERMARK_DELAY) -> DataFrame:
    """Decode an envelope stream (``Date`` always included) and declare event time."""
    wanted = ["Date", *[f for f in fields if f != "Date"]]
    return with_event_time(decode_messages(envelopes, wanted), delay)


def count_plans(envelopes: DataFrame, stop_words: DataFrame | None,
                delay: str = WATERMARK_DELAY) -> dict[str, DataFrame]:
    """The three aggregations over one envelope stream, by result-table name.

    Each plan decodes only the fields it needs.
    """
    return {
        "word_counts": word_counts(message_stream(envelopes, ["Message"], delay), stop_words),
        "monthly_counts": monthly_counts(message_stream(envelopes, [], delay)),
        "user_stats": user_stats(message_stream(envelopes, ["UserID"], delay)),
    }
