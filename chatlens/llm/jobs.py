"""Jobs over a folder of tables; each takes (spark, tables folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.boilerplate import without_boilerplate
from chatlens.llm.collocations import collocations
from chatlens.llm.contamination import benchmark_overlaps
from chatlens.llm.fill_in_middle import restored_text, with_fill_in_middle
from chatlens.llm.labelled_rows import id_remainder
from chatlens.llm.language_model import with_language_scores
from chatlens.llm.line_quality import with_line_quality
from chatlens.llm.near_duplicates import similar_documents
from chatlens.llm.packing import pack_documents
from chatlens.llm.quality_rules import with_quality_rules
from chatlens.llm.token_counts import with_token_counts
from chatlens.llm.toxicity import with_toxicity
from chatlens.llm.url_filters import UNWANTED_SITES, UrlRule, with_url_verdict
from chatlens.llm.web_archives import page_of, read_archives, write_archives
from chatlens.session import new_work_dir
from chatlens.sources.tables import read_table, spread

#: Sites whose pages are taken or left whatever their names contain.
LISTED_SITES = [
    UrlRule.of_site("org", "/", "allow"), UrlRule.of_site("example.org", "/es/", "block"), UrlRule.of_site("example.org", "/en/1", "block"),
    UrlRule.of_site("com", "/fr/", "allow"), UrlRule.of_site("com", "/de/", "block")]


def word_tokenizer() -> str:
    """The tokenizer file that counting and packing use, in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_texts(spark: SparkSession, root: str) -> DataFrame:
    """Ids and texts of all documents."""
    return spread(read_table(spark, root, "documents").select("doc_id", "text"))


def find_benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item."""
    return benchmark_overlaps(read_texts(spark, root), read_table(spark, root, "benchmark"))


def score_by_language_model(spark: SparkSession, root: str) -> DataFrame:
    """How probable each document is to a model of four in five documents."""
    held_out = id_remainder(5) == 1
    return with_language_scores(read_texts(spark, root), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic; one in five labels is held out."""
    held_out = id_remainder(5) == 0
    scored = with_toxicity(read_texts(spark, root), read_table(spark, root, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of each document; one in three labels is held out."""
    held_out = id_remainder(3) == 1
    scored = with_line_quality(read_texts(spark, root), read_table(spark, root, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as web archives, read them back and describe what each page's record holds."""
    archives = new_work_dir(spark, "web-archives")
    write_archives(spread(read_table(spark, root, "pages").select("page_id", "url", "html")), archives)
    return read_archives(spark, archives).select(
        page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_of("refers_to").alias("refers_to"))


def remove_boilerplate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines that many sources share."""
    documents = spread(read_table(spark, root, "documents").select("doc_id", "source", "text"))
    return without_boilerplate(documents).select("doc_id", "n_removed", "text")


def count_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    return with_token_counts(read_texts(spark, root), word_tokenizer()).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def link_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of near copies and its number of links."""
    return similar_documents(read_texts(spark, root))


def pack_training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    return pack_documents(read_texts(spark, root), word_tokenizer())


def apply_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts and whether the line rules keep it."""
    return with_quality_rules(read_texts(spark, root)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def mine_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(spread(read_table(spark, root, "documents").select("lang", "text")))


def make_fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """How every document is cut for fill-in-the-middle training, with hashes of the example and of the text restored from it."""
    return with_fill_in_middle(read_texts(spark, root)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("example", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("example"), F.col("form")), 256).alias("restored_sha256"))


def judge_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that decided."""
    pages = spread(read_table(spark, root, "pages").select("page_id", "url"))
    return with_url_verdict(pages, [*LISTED_SITES, *UNWANTED_SITES]).select("page_id", "host", "path", "rule", "verdict", "pattern")
