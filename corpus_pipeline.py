"""From raw documents to packed training sequences, in five stages.

Every stage works on all documents that the stage before it kept.  All but the
last return documents with their columns as they came.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.boilerplate import without_boilerplate
from chatlens.llm.contamination import without_benchmark_text
from chatlens.llm.jobs import word_tokenizer
from chatlens.llm.line_quality import with_line_quality
from chatlens.llm.near_duplicates import one_of_each_class
from chatlens.llm.packing import pack_documents
from chatlens.llm.tables import materialize
from chatlens.sources.tables import read_table, spread


def with_others_aside(docs: DataFrame) -> DataFrame:
    """What operators read, and all columns but the text in ``_others``, where results can't replace them."""
    others = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != "text"])
    return spread(docs).select("doc_id", "source", "text", others.alias("_others"))


def columns_as_before(docs: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The columns that :func:`with_others_aside` took, in their order, but for the text and those that ``changed``."""
    return docs.select(*[changed.get(name, F.col("text" if name == "text" else f"_others.`{name}`")).alias(name) for name in columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts."""
    scored = with_line_quality(with_others_aside(docs), read_table(spark, sf_dir, "labels"), F.lit(True))
    return columns_as_before(scored.where("predicted = 1"), docs.columns)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without boilerplate lines; those that held nothing else go.

    ``n_chars``, if there is such a column, follows a text that changed.
    """
    cleaned = without_boilerplate(with_others_aside(docs)).where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    changed = {"n_chars": F.when(F.col("n_removed") == 0, F.col("_others.n_chars")).otherwise(F.length("text"))} if "n_chars" in docs.columns else {}
    return columns_as_before(cleaned, docs.columns, **changed)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return columns_as_before(one_of_each_class(with_others_aside(docs)), docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no benchmark passage."""
    clean = without_benchmark_text(with_others_aside(docs), read_table(spark, sf_dir, "benchmark"))
    return columns_as_before(clean, docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents and their places in training sequences."""
    return pack_documents(spread(docs), word_tokenizer())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_shared_lines),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
