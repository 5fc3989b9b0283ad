"""How many of the people who first wrote in a month still write later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.events import utc_date


def member_retention(messages: DataFrame) -> DataFrame:
    """(cohort, months_after, users): people of a first month who wrote in it or in a later one.

    Messages without a ``UserID`` or a ``Date`` are left out.  A person's months
    are gathered as a set, which is small however much they write.
    """
    day = utc_date(F.col("Date"))
    months = (messages.where(F.col("UserID").isNotNull() & F.col("Date").isNotNull())
              .groupBy("UserID").agg(F.collect_set(F.year(day) * 12 + F.month(day) - 1).alias("months")))
    active = months.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    return (active.groupBy("first", (F.col("month") - F.col("first")).alias("months_after")).agg(F.count("*").alias("users"))
            .select(F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort"), "months_after", "users"))
