"""Words on the rise: recent use counts more than older use.

An occurrence weighs 0.5 to the power of its age in half-lives.  All weights
fade alike, so a day's occurrences of a word are one sum, as of the day's end,
from which the weight at any later midnight follows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.operators.words import drop_stop_words, explode_tokens

HALF_LIFE_DAYS = 7.0
SPAN_DAYS = 7
MICROS_PER_DAY = 86_400_000_000

DAILY_SCHEMA = "word_day struct<word:string,day:bigint>, weight double"


def daily_weights(messages: DataFrame, stop_words: DataFrame | None, half_life_days: float = HALF_LIFE_DAYS) -> DataFrame:
    """The weight of each word's occurrences on each UTC day, at the end of that day.

    Batch or stream; messages without a ``Date`` are left out.
    """
    micros = F.unix_micros("Date")
    day = F.floor(micros / F.lit(MICROS_PER_DAY))
    age = ((day + 1) * F.lit(MICROS_PER_DAY) - micros) / F.lit(MICROS_PER_DAY * half_life_days)
    dated = messages.where(F.col("Date").isNotNull()).select("Message", day.alias("day"), F.pow(F.lit(0.5), age).alias("weight"))
    tokens = drop_stop_words(explode_tokens(dated, keep=["day", "weight"]), stop_words)
    return tokens.groupBy(F.struct("word", "day").alias("word_day")).agg(F.sum("weight").alias("weight"))


def word_trends(daily: DataFrame, at: dt.date, half_life_days: float = HALF_LIFE_DAYS, span_days: int = SPAN_DAYS) -> DataFrame:
    """(word, weight, weight_before) at midnight UTC before ``at``, and ``span_days`` earlier.

    Only words used in the days between are listed.  A word is on the rise if
    its weight has grown.
    """
    today = (at - dt.date(1970, 1, 1)).days
    day = F.col("word_day.day")

    def weight_at(last: int):
        faded = F.col("weight") * F.pow(F.lit(0.5), (F.lit(last - 1) - day) / F.lit(half_life_days))
        return F.coalesce(F.sum(F.when(day < last, faded)), F.lit(0.0))

    return (daily.where(day < today).groupBy("word_day.word")
            .agg(weight_at(today).alias("weight"), weight_at(today - span_days).alias("weight_before"), F.max(day).alias("_last"))
            .where(F.col("_last") >= today - span_days).drop("_last"))
