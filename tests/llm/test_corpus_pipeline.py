"""The stages from raw documents to packed sequences, over made-up rows."""

from __future__ import annotations


import pytest

import corpus_pipeline
from tests.llm.test_documents import needs_tokenizer, prose

#: Columns whose names operators use for their results.
SCHEMA = "doc_id long, text string, lang string, source string, score string, predicted long, n_removed long, n_chars long, _row long"


@pytest.fixture()
def folder(spark, scratch):
    """Documents of which some are junk, copies, or hold a benchmark passage; labels tell junk from prose."""
    item = prose(900, 40)
    texts = [prose(at, 60) if at % 4 else "!!! " * 40 for at in range(80)]
    texts += [texts[1], texts[2] + " end", f"{prose(901, 60)} {item}", "\n".join([prose(902, 60), "\r", prose(903, 30)]), None, ""]
    rows = [(at, text, "en", f"site {at % 5}", "kept", 7, 8, None if text is None else len(text), 9) for at, text in enumerate(texts)]
    rows += [rows[5], (None, prose(904, 50), None, None, None, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(at, int(at % 4 > 0)) for at in range(80)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


@needs_tokenizer
def test_every_stage_keeps_the_columns_and_does_its_part(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    kept = documents
    seen = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == documents.columns
        seen.append({(row["doc_id"], row["text"]) for row in kept.collect()})
        assert kept.where("doc_id IS NOT NULL AND (score != 'kept' OR predicted != 7 OR n_removed != 8 OR _row != 9)").count() == 0
        assert kept.where("n_chars != length(text)").count() == 0
    good, whole, single, clean = ({doc_id for doc_id, _ in each} for each in seen)
    assert not good & set(range(0, 80, 4)) and {1, 2, 3, 80, 81, 82, 83, None} <= good
    assert whole == good - {doc_id for doc_id, text in seen[0] if not (text or "").strip()} or whole == good
    assert single & {1, 80} == {1} and len(single & {2, 81}) == 1
    assert clean == single - {82} and None in clean
    packed = corpus_pipeline.run(spark, folder)
    assert {row["doc_id"] for row in packed.collect()} == clean


@needs_tokenizer
@pytest.mark.parametrize("columns", [["doc_id", "text", "source"]])
def test_stages_without_other_columns_and_rows(spark, folder, columns):
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(columns)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents, folder).count() > 0
        assert stage(spark, documents.limit(0), folder).count() == 0
