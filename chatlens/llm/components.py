"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.tables import materialize


def _with_least(pairs: DataFrame) -> DataFrame:
    """Each (node, other) with the least of the node and all its others."""
    least = pairs.groupBy("node").agg(F.min("other").alias("least"))
    return pairs.join(least, "node").withColumn("least", F.least("node", "least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (node, other).

    A component is named by its least node.  Edges are replaced by edges to
    ever smaller nodes, alternately for the larger and the smaller neighbours
    of each node, until every component is a star around its least node.  Each
    round is written, so lost executors cost one round at most.
    """
    edges = edges.where(F.col("node") != F.col("other")).select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = _with_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        smaller = _with_least(larger)
        edges = materialize(
            smaller.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
            .where("node != other").distinct(), "components")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).head()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("other").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select("node", F.col("other").alias("component")).unionByName(roots)
