"""Message export files read directly with Spark's CSV reader.

This is the file-level path: many export files, each a comma-separated file
with a header and records bound by position to the seven message fields.
Quoted fields may span lines, so each file is parsed whole by one task and the
parallelism comes from the number of files.  Records with the wrong number of
fields are kept with their text in ``_corrupt_record``.

Spark's reader differs from the record-table path
(:mod:`chatlens.operators.exports`) in two documented ways: it skips blank
lines instead of reporting them, and it takes a single escape character
(``"`` by default, so doubled quotes work and backslashes are literal).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlens.schemas import MESSAGE_FIELDS

CORRUPT = "_corrupt_record"
RAW_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in MESSAGE_FIELDS]
                          + [T.StructField(CORRUPT, T.StringType())])


def read_messages_csv(spark: SparkSession, path: str, escape: str = '"',
                      encoding: str = "UTF-8", cache: bool = True) -> DataFrame:
    """Read export files; one row per record with the seven fields and ``_corrupt_record``.

    The header line of each file is skipped without inspection.  Empty fields
    read as ``""``, never null.  Spark cannot evaluate a query that reads only
    ``_corrupt_record`` from a CSV source, so by default the scan is cached
    (unpersist it when done); a caller whose queries also read the fields, such
    as the ingest job, passes ``cache=False``.
    """
    raw = (spark.read.schema(RAW_SCHEMA)
           .option("header", "true").option("multiLine", "true")
           .option("escape", escape).option("quote", '"').option("encoding", encoding)
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
           .option("nullValue", None).option("emptyValue", "")
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .option("enforceSchema", "true")
           .csv(path))
    filled = raw.select(*[F.coalesce(F.col(n), F.lit("")).alias(n) for n in MESSAGE_FIELDS],
                        CORRUPT, F.input_file_name().alias("source_file"))
    return filled.persist() if cache else filled


def valid_records(raw: DataFrame) -> DataFrame:
    """Records with exactly seven fields."""
    return raw.where(F.col(CORRUPT).isNull()).select(*MESSAGE_FIELDS)


def file_ingest_summary(raw: DataFrame) -> DataFrame:
    """``accepted`` and ``skipped`` records of a file scan."""
    return raw.agg(F.count_if(F.col(CORRUPT).isNull()).cast("bigint").alias("accepted"),
                   F.count_if(F.col(CORRUPT).isNotNull()).cast("bigint").alias("skipped"))
