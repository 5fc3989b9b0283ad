"""Remove lines that many sites share.

A HyperLogLog sketch of the sites of every line tells how far it has spread.
Lines near the limit, where a sketch can't decide, are counted exactly.  The
first occurrence of a line stays, so no text is lost from the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.llm.tables import join_evenly, materialize
from chatlens.llm.text_words import with_value

#: A line on so many sites is boilerplate.
LEAST_SITES = 3
#: Sketches have 2^12 registers: a standard error of 1.6 %.  Within five of them, and one site, lines are counted exactly.
SKETCH_BITS = 12
DOUBT = 0.08

#: White space around a line: the six ASCII characters but the line feed.
WHITE_SPACE = " \t\r\v\f"


def place_of_line() -> Column:
    """Where a line occurs; the least place is its first one."""
    return F.struct("doc_id", "document", "place")


def text_lines(text: Column) -> Column:
    """The lines of a text; a null one has none."""
    return F.coalesce(F.split(text, "\n"), F.array())


def line_hashes(text: Column) -> Column:
    """A 64-bit hash of each line without surrounding white space; null for a blank line."""
    def trimmed(line: Column) -> Column:
        return F.trim(line, F.lit(WHITE_SPACE))

    return F.transform(text_lines(text), lambda line: F.when(trimmed(line) != "", F.xxhash64(trimmed(line))))


def widespread_lines(lines: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """(line, first) of the lines on at least so many sites; ``lines`` has (line, site, doc_id, document, place).

    ``first`` is where a line occurs first.  Null sites count as none.
    """
    spread = materialize(lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"), F.min(place_of_line()).alias("first"))
        .where(F.col("sites") >= least_sites * (1 - DOUBT) - 1), "spread-lines")
    sure = F.col("sites") > least_sites * (1 + DOUBT) + 1
    counted = (join_evenly(lines.select("line", "site", "document"), spread.where(~sure).select("line"), ["line"], "document")
               .select("line", "site").distinct().groupBy("line").agg(F.count("site").alias("sites"))
               .where(F.col("sites") >= least_sites).select("line"))
    return spread.where(sure).select("line", "first").unionByName(spread.join(counted, "line").select("line", "first"))


def without_lines(text: Column, removed: Column) -> Column:
    """The text without the lines at these places, an ascending array that counts from 0."""
    def rest(lines: Column) -> Column:
        begins = F.concat(F.array(F.lit(0)), F.transform(removed, lambda place: place + 1))
        ends = F.concat(removed, F.array(F.size(lines)))
        return F.array_join(F.flatten(F.zip_with(begins, ends, lambda begin, end: F.slice(lines, begin + 1, end - begin))), "\n")
    return with_value(text_lines(text), rest)


def without_boilerplate(documents: DataFrame, site: str = "source", least_sites: int = LEAST_SITES) -> DataFrame:
    """Documents without the lines that at least so many sites share.

    ``n_removed`` tells how many lines a text lost.  Of each such line the
    occurrence in the least ``doc_id``, and there the first one, stays; rows
    that are equal in ``doc_id`` and text keep the same lines.  Lines are
    compared without surrounding white space, blank ones are never removed.
    Rows with a null site don't add to a line's spread, but lose it too.  Null
    texts stay null.
    """
    document = F.xxhash64("doc_id", "text")
    lines = materialize(
        documents.select(document.alias("document"), "doc_id", F.col(site).cast("string").alias("site"), F.posexplode(line_hashes(F.col("text"))))
        .where("col IS NOT NULL").withColumnsRenamed({"col": "line", "pos": "place"}), "lines")
    removed = (join_evenly(lines, widespread_lines(lines, least_sites), ["line"], "document").where(~F.col("first").eqNullSafe(place_of_line()))
               .groupBy(F.col("document").alias("_document")).agg(F.sort_array(F.collect_set("place")).alias("_removed")))
    return (documents.join(removed, document == F.col("_document"), "left")
            .withColumn("text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(without_lines(F.col("text"), F.col("_removed"))))
            .withColumn("n_removed", F.coalesce(F.size("_removed"), F.lit(0)))
            .drop("_document", "_removed"))
