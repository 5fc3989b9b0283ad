"""The member directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlens.schemas import MEMBER_SCHEMA
from chatlens.sources.fs import path_exists

# Header names of the directory's ';'-separated file, in column order.
MEMBER_FILE_COLUMNS = ["Member ID", "Member Name", "Nickname", "Joined At", "Roles"]


def empty_members(spark: SparkSession) -> DataFrame:
    """A directory with no rows."""
    return spark.createDataFrame([], MEMBER_SCHEMA)


def read_members(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``;``-separated directory file; all values as text, empty fields null.

    Fields bind by position to ``member_id, member_name, nickname, joined_at,
    roles``.  Only an empty field is null: texts such as ``NA`` stay names.  A
    missing file reads as an empty directory.
    """
    if not path_exists(spark, path):
        return empty_members(spark)
    return (spark.read.schema(MEMBER_SCHEMA)
            .option("sep", ";").option("header", "true").option("encoding", "UTF-8")
            .option("multiLine", "true").option("escape", '"')
            .option("enforceSchema", "true")
            .csv(path))
