"""Ingest entry point: export files in, keyed envelopes published, counts reported."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chatlens.operators.exports import encode_messages, parse_export_records
from chatlens.sources.exports import CORRUPT, read_messages_csv
from chatlens.schemas import MESSAGE_FIELDS
from chatlens.sources.envelopes import publish_envelopes

log = logging.getLogger(__name__)


def ingest_exports(records: DataFrame, target: str, fmt: str = "parquet",
                   partitions: int | None = None,
                   options: dict[str, str] | None = None) -> dict[str, int]:
    """Validate export records, publish accepted ones as keyed envelopes, report counts.

    The accepted and skipped counts are observed metrics of the publishing job
    itself, so the records are read and parsed once.  Repeated records are
    published every time.  Returns ``{"accepted": n, "skipped": m}``.
    """
    seven = F.col("n_fields") == len(MESSAGE_FIELDS)
    observation = Observation("ingest_exports")
    parsed = parse_export_records(records).observe(
        observation,
        F.count_if(seven).alias("accepted"), F.count_if(~seven).alias("skipped"))
    accepted = parsed.where(seven).select(
        *[F.col("fields")[i].alias(name) for i, name in enumerate(MESSAGE_FIELDS)])
    envelopes = encode_messages(accepted, keep=[]).select(
        F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"))
    publish_envelopes(envelopes, target, fmt, partitions, options)
    metrics = observation.get
    report = {"accepted": int(metrics.get("accepted") or 0),
              "skipped": int(metrics.get("skipped") or 0)}
    log.info("published %(accepted)d messages, skipped %(skipped)d malformed records", report)
    return report


def ingest_export_files(spark: SparkSession, path: str, target: str, fmt: str = "parquet",
                        partitions: int | None = None, escape: str = '"',
                        options: dict[str, str] | None = None) -> dict[str, int]:
    """The ingest job over raw export CSV files instead of a record table.

    Accepted and skipped counts are observed while publishing, so the files are
    parsed once and nothing is cached.  Spark's CSV reader skips blank lines
    rather than counting them as skipped.
    """
    observation = Observation("ingest_export_files")
    ok = F.col(CORRUPT).isNull()
    raw = read_messages_csv(spark, path, escape, cache=False).observe(
        observation, F.count_if(ok).alias("accepted"), F.count_if(~ok).alias("skipped"))
    envelopes = encode_messages(raw.where(ok).select(*MESSAGE_FIELDS), keep=[]).select(
        F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"))
    publish_envelopes(envelopes, target, fmt, partitions, options)
    metrics = observation.get
    report = {"accepted": int(metrics.get("accepted") or 0),
              "skipped": int(metrics.get("skipped") or 0)}
    log.info("published %(accepted)d messages, skipped %(skipped)d malformed records", report)
    return report
