"""Keyed-sink semantics applied to a whole history of micro-batches at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_emissions(emissions: DataFrame) -> DataFrame:
    """Final table contents after applying every batch of changed totals in order.

    ``emissions`` has ``batch_id, target, key, count``.  Applying the batches one
    by one with a null-safe replace-or-insert leaves, for each target and key,
    the count of that key's row with the greatest ``batch_id``; replayed
    batches are identical rows and change nothing.  This computes that result in
    one aggregation, reduced map-side, so a key present in every batch does not
    concentrate work in one task.
    """
    return (emissions.groupBy("target", "key")
            .agg(F.max_by("count", "batch_id").alias("count"))
            .select("target", "key", "count"))
