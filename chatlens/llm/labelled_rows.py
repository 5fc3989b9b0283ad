"""A bounded sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(parts: int) -> Column:
    """Which of ``parts`` equal folds a document belongs to, by the CRC-32 of its id; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, learn: Column, size: int) -> DataFrame:
    """(text, label) of at most ``size`` labelled ids for which ``learn`` holds, chosen by a hash of the id.

    Ids and labels must not be null; of several labels the larger counts.
    """
    chosen = (labels.where(learn & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))
    # ``size`` ids and labels at most, so their broadcast has a fixed bound.
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
