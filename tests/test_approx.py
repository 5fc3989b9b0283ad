"""Sketch-based estimates against exact answers."""

import os

from pyspark.sql import functions as F

from chatlens.operators import approx


def test_sketch_sizes():
    assert approx.items_tracked_for(0.0005) >= 3.5 / 0.0005 * 0.75
    assert approx.items_tracked_for(0.001) < approx.items_tracked_for(0.0001)


def test_skewed_tokens(spark):
    # One word holds a third of the occurrences; the sketch must still rank it first exactly.
    rows = [("hot",)] * 3000 + [(f"w{i % 700}",) for i in range(6000)]
    tokens = spark.createDataFrame(rows, "word string").repartition(4)
    top = approx.approx_top_words(tokens, k=3).collect()
    assert top[0]["word"] == "hot" and abs(top[0]["count"] - 3000) <= 0.001 * 9000


def test_flat_vocabulary_fills_all_ranks(spark):
    words = spark.range(40_000).select(F.concat(F.lit("w"), "id").alias("word"))
    rows = approx.approx_top_words(words).collect()
    assert [row["rank"] for row in rows] == list(range(1, 11))
    assert len({row["word"] for row in rows}) == 10 and all(abs(row["count"] - 1) <= 0.001 * 40_000 for row in rows)


def test_empty_string_is_a_value(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "u string")
    assert approx.approx_distinct(df, "u", "n").head()["n"] == 3
