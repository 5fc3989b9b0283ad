"""Small file-system queries through the session's Hadoop configuration.

They work for any Hadoop-compatible store (local, HDFS, object stores), so the
same code runs locally and on a cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, and those above it; one that exists stays as it is."""
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def delete_tree(spark: SparkSession, path: str) -> None:
    """Delete ``path`` and everything under it (callers pass only folders they created)."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)
