"""Approximate answers with bounded memory: heavy hitters and distinct counts.

Both run as single distributed aggregations whose per-task state is a
fixed-size sketch, merged map-side before one tiny final exchange.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A frequent-items sketch that tracks M items bounds each estimate's error by
# 3.5 / M' times the total, where M' is M / 0.75 rounded up to a power of two.
SKETCH_ERROR_CONSTANT = 3.5


def items_tracked_for(max_error_fraction: float) -> int:
    """Smallest sketch size whose error bound is at most ``max_error_fraction`` of the total."""
    map_size = 2 ** math.ceil(math.log2(SKETCH_ERROR_CONSTANT / max_error_fraction))
    return int(map_size * 0.75)


def approx_top_words(tokens: DataFrame, k: int = 10, max_error_fraction: float = 0.0005,
                     word_col: str = "word") -> DataFrame:
    """Estimated ``k`` most used words: ``rank, word, count`` (count as double).

    Built on Spark's ``approx_top_k`` frequent-items sketch.  Each estimate is
    within ``max_error_fraction`` of the total number of words from the true
    count, so a word that beats the ``k``-th true count by more than twice that
    margin is always reported.  Ties are broken by word.

    The sketch leaves out words that it can't tell from its error.  Where it
    leaves ranks free, other words fill them with an estimate of 0, which lies
    within twice that margin.
    """
    tracked = max(items_tracked_for(max_error_fraction), 4 * k)
    bucket = F.pmod(F.xxhash64(word_col), F.lit(4 * k))
    others = F.array(*[F.min(F.when(bucket == number, F.col(word_col))) for number in range(4 * k)])
    top = tokens.agg(F.expr(f"approx_top_k(`{word_col}`, {4 * k}, {tracked})").alias("_top"), others.alias("_others"))
    order = [F.col("count").desc(), F.col("word").asc()]
    found = top.select(F.inline("_top")).select(F.col("item").alias("word"), F.col("count").cast("double").alias("count"))
    fillers = top.select(F.explode(F.array_compact(F.array_except("_others", F.col("_top.item")))).alias("word"), F.lit(0.0).alias("count"))
    return (found.unionByName(fillers)
            .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .where(F.col("rank") <= k)
            .select("rank", "word", "count"))


def approx_distinct(df: DataFrame, col: str, alias: str, lg_config_k: int = 16) -> DataFrame:
    """One row with the HyperLogLog estimate of distinct non-null values of ``col``.

    Uses Spark's DataSketches HLL aggregate: each task keeps one sketch of
    2^``lg_config_k`` registers (the default gives a relative standard error of
    about 0.4%, so 2% is five standard errors) and small cardinalities are
    counted exactly.  The sketch ignores empty strings, so each value gets a
    character before it.
    """
    return df.agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(col).cast("string")), lg_config_k))
                  .cast("double").alias(alias))
