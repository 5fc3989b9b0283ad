"""Intermediate tables in the folder that the whole cluster shares, and joins on keys that many rows may share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.session import new_work_dir

#: The rows of one key are dealt over so many tasks.
SALTS = 16


def join_evenly(rows: DataFrame, unique: DataFrame, keys: list[str], apart: str, how: str = "inner") -> DataFrame:
    """Join rows with a table that has every key once, when some keys may have very many rows.

    Rows of one key are told apart by the column ``apart`` and dealt over
    ``SALTS`` smaller keys, for each of which ``unique`` is repeated.
    """
    salts = F.sequence(F.lit(0), F.lit(SALTS - 1))
    return (rows.withColumn("_salt", F.pmod(F.xxhash64(apart), F.lit(SALTS)).cast("int"))
            .join(unique.withColumn("_salt", F.explode(salts)), [*keys, "_salt"], how).drop("_salt"))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame once and read it back.

    Later jobs then neither repeat its work nor depend on the executors that
    did it.  The copy lies under ``spark.checkpoint.dir``.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
