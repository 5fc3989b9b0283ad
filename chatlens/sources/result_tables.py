"""Keyed result tables: create, merge-upsert and read the latest contents.

Two storage formats are supported.

* ``delta``: one Delta table per result, updated with ``MERGE INTO``.  Needs
  the Delta Lake package on the classpath.
* ``parquet`` (default): a folder of immutable versions.  A micro-batch writes
  only the rows it changed, to ``<table>/batch=<id>/``; a folder with the rows of
  several micro-batches also says which one each is from; now and then the whole
  contents as of a version are written to ``<table>/full=<id>/``.  A reader
  takes the newest whole contents and the newest change of every key since.
  Folders without Spark's ``_SUCCESS`` marker are ignored, so an interrupted
  write never becomes visible, and writing the same batch again gives the same
  version: the table is idempotent under replays.

Keys always match null-safely: a null key is one row and is replaced, never
inserted twice.  Counts are replaced, never summed, because the streaming counts
emit cumulative totals.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlens.sources.fs import child_names, path_exists

VERSION_DIR = re.compile(r"^(full|batch)=(\d+)$")

#: In a folder with the changes of several micro-batches, the one that a row is from.
CHANGED_IN = "changed_in"


def merge_upsert(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Contents after replacing rows whose key matches a change and inserting the rest.

    Rows of ``target`` whose key is absent from ``changes`` are kept as they are.
    """
    untouched = target.join(changes, target[key].eqNullSafe(changes[key]), "left_anti")
    return untouched.unionByName(changes.select(*target.columns))


def changes_path(table: str, version: int) -> str:
    """Where a version keeps the rows that it changed."""
    return f"{table.rstrip('/')}/batch={version}"


def contents_path(table: str, version: int) -> str:
    """Where the whole contents as of a version are kept, if they are."""
    return f"{table.rstrip('/')}/full={version}"


def table_versions(spark: SparkSession, table: str, upto: int | None = None) -> tuple[int | None, list[int]]:
    """(newest version with whole contents, later versions with changes), complete ones up to ``upto``."""
    found: dict[str, list[int]] = {"full": [], "batch": []}
    for name in child_names(spark, table):
        match = VERSION_DIR.match(name)
        if match and (upto is None or int(match[2]) <= upto) and path_exists(spark, f"{table}/{name}/_SUCCESS"):
            found[match[1]].append(int(match[2]))
    base = max(found["full"], default=None)
    return base, sorted(each for each in found["batch"] if base is None or each > base)


def latest_version(spark: SparkSession, table: str) -> int | None:
    """The newest complete version of a table; none when it has no contents."""
    base, changes = table_versions(spark, table)
    return changes[-1] if changes else base


def table_exists(spark: SparkSession, table: str, fmt: str = "parquet") -> bool:
    """True when the table has contents to read."""
    if fmt == "delta":
        return path_exists(spark, f"{table}/_delta_log")
    return latest_version(spark, table) is not None


def read_result_table(spark: SparkSession, table: str, schema: T.StructType,
                      fmt: str = "parquet", version: int | None = None) -> DataFrame:
    """The contents of a result table, whose key is the first column; a missing table reads as empty.

    ``version`` reads a Parquet table as it was after that micro-batch.
    """
    if fmt == "delta":
        if not table_exists(spark, table, fmt):
            return spark.createDataFrame([], schema)
        return spark.read.format("delta").load(table).select(*schema.names)
    base, versions = table_versions(spark, table, version)
    contents = None if base is None else spark.read.schema(schema).parquet(contents_path(table, base))
    if not versions:
        return spark.createDataFrame([], schema) if contents is None else contents
    key, *others = schema.names
    changes = (spark.read.schema(T.StructType([*schema.fields, T.StructField(CHANGED_IN, T.LongType()), T.StructField("batch", T.LongType())]))
               .option("basePath", table).parquet(*[changes_path(table, each) for each in versions])
               .groupBy(key).agg(*[F.max_by(name, F.coalesce(CHANGED_IN, "batch")).alias(name) for name in others]))
    return changes if contents is None else merge_upsert(contents, changes, key)


def create_result_table(rows: DataFrame, table: str, version: int = 0,
                        fmt: str = "parquet") -> None:
    """Create a table from its first rows, or write its whole contents as of a version."""
    if fmt == "delta":
        rows.write.format("delta").mode("overwrite").save(table)
    else:
        rows.write.mode("overwrite").parquet(contents_path(table, version))


def upsert_result_table(spark: SparkSession, changes: DataFrame, table: str, key: str,
                        version: int, fmt: str = "parquet") -> None:
    """Apply one batch of changed totals to a table, creating it when absent.

    A Parquet table only gains the changed rows, however large it is.
    """
    if fmt == "parquet":
        changes.write.mode("overwrite").parquet(changes_path(table, version))
        return
    if not table_exists(spark, table, fmt):
        create_result_table(changes, table, version, fmt)
        return
    view = f"chatlens_changes_{abs(hash((table, version)))}"
    changes.createOrReplaceTempView(view)
    spark.sql(
        f"MERGE INTO delta.`{table}` AS target USING {view} AS source "
        f"ON target.`{key}` <=> source.`{key}` "
        "WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *")
    spark.catalog.dropTempView(view)
