"""Word tokens, stop-word filtering and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.text import count_runs, is_plain_token, sorted_tokens, token_array


def explode_tokens(messages: DataFrame, text_col: str = "Message", unicode: bool = False,
                   keep: list[str] | None = None) -> DataFrame:
    """One row per cleaned word occurrence (column ``word``); null or empty text gives none."""
    return messages.select(*(keep or []),
                           F.explode(token_array(F.col(text_col), unicode)).alias("word"))


def drop_stop_words(tokens: DataFrame, stop_words: DataFrame | None,
                    word_col: str = "word") -> DataFrame:
    """Remove rows whose word equals a stop-list entry exactly."""
    if stop_words is None:
        return tokens
    stops = stop_words.select(F.col("word").alias("_stop_word"))
    return tokens.join(stops, tokens[word_col] == stops["_stop_word"], "left_anti")


def message_words(messages: DataFrame, stop_words: DataFrame | None,
                  keep: list[str], text_col: str = "Message", unicode: bool = False) -> DataFrame:
    """One row per message and distinct word with ``n``, its occurrences in that message.

    The per-message counting happens inside each row (sort and run-length), so
    this needs no shuffle.
    """
    sorted_words = messages.select(*keep, sorted_tokens(F.col(text_col), unicode).alias("_words"))
    per_message = sorted_words.select(*keep, F.inline(count_runs(F.col("_words"))))
    return drop_stop_words(per_message, stop_words)


def word_counts(messages: DataFrame, stop_words: DataFrame | None,
                text_col: str = "Message", unicode: bool = False) -> DataFrame:
    """Total occurrences per word over all messages (batch or stream).

    Partial aggregation before the shuffle collapses repeated words within each
    task, so a handful of very common words do not skew the exchange.
    """
    tokens = drop_stop_words(explode_tokens(messages, text_col, unicode), stop_words)
    return tokens.groupBy("word").count()


def stop_word_hits(messages: DataFrame, stop_words: DataFrame,
                   text_col: str = "Message") -> DataFrame:
    """For each stop-list entry, the cleaned-token occurrences it removes (0 when none)."""
    entries = stop_words.select("word")
    stops = entries.select(F.col("word").alias("_stop_word"))
    tokens = explode_tokens(messages, text_col)
    hits = (tokens.join(stops, tokens["word"] == stops["_stop_word"], "left_semi")
            .groupBy("word").agg(F.count(F.lit(1)).alias("hits")))
    return (entries.join(hits, "word", "left")
            .select("word", F.coalesce("hits", F.lit(0).cast("bigint")).alias("hits")))


def dead_stop_words(stop_words: DataFrame) -> DataFrame:
    """Stop-list entries that hold a character no cleaned token can hold."""
    return stop_words.select("word").where(~is_plain_token(F.col("word")))
