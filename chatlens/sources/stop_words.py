"""Stop-word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.text import clean_stop_word


def load_stop_words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per distinct entry of a stop-list file given as one row per line.

    A line loses leading and trailing characters U+0000 to U+0020 and is
    lowercased; empty results are dropped.  Nothing else is cleaned, so entries
    with accents, hyphens or apostrophes stay as written.
    """
    return (lines.select(clean_stop_word(F.col(line_col)).alias("word"))
            .where(F.col("word") != "")
            .distinct())


def read_stop_word_file(spark: SparkSession, path: str) -> DataFrame:
    """Load a UTF-8 stop-list text file, one entry per line.

    Spark's line reader drops a byte-order mark at the start of the file.
    """
    return load_stop_words(spark.read.option("lineSep", "\n").text(path), "value")


def default_stop_words(spark: SparkSession, language: str = "french") -> DataFrame:
    """Spark ML's built-in stop list for ``language``, in the same one-column form."""
    from pyspark.ml.feature import StopWordsRemover

    words = StopWordsRemover.loadDefaultStopWords(language)
    return load_stop_words(spark.createDataFrame([(w,) for w in words], "line string"))
