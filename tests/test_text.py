"""Tokenizer and stop-list cleaning."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatlens.functions.text import clean_stop_word, count_runs, sorted_tokens, token_array

# Made-up message texts and the words each must give.
TOKEN_CASES = [
    ("L'école c'est TRÈS bien", ["l", "cole", "c", "est", "trs", "bien"]),
    ("c’est j’ai", ["cest", "jai"]),
    ("peut-être celui-ci", ["peuttre", "celuici"]),
    ("https://ex.org/a?b=1", ["httpsexorgab1"]),
    ("<@123> :smile_cat: \U0001F600", ["123", "smile_cat"]),
    ("à ça où", ["a", "o"]),
    ("10 11 3.14", ["10", "11", "314"]),
    ("a b", ["ab"]),
    ("c\u000bd", ["c", "d"]),
    ("  leading\ttab\r\nwindows\fform", ["leading", "tab", "windows", "form"]),
    ("", []),
    (None, []),
]


def tokens_of(spark, texts, unicode=False):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    return [r[0] for r in df.select(token_array(F.col("text"), unicode)).collect()]


def test_token_cases(spark):
    got = tokens_of(spark, [t for t, _ in TOKEN_CASES])
    assert got == [expected for _, expected in TOKEN_CASES]


def test_unicode_tokens_keep_letters_and_full_lowercase(spark):
    got = tokens_of(spark, ["Très ÉCOLE d'İSTANBUL 東京タワー ١٢٣", "été été"], unicode=True)
    assert got[0] == ["très", "école", "d", "i̇stanbul", "東京タワー", "١٢٣"]
    # Decomposed and composed spellings stay different words.
    assert got[1] == ["été", "été"]


def reference_tokens(text):
    """Per-piece cleaning, step by step, as the rules state it."""
    if text is None:
        return []
    pieces = re.split(r"[ \t\n\x0b\f\r]+", text.replace("'", " "))
    cleaned = [re.sub(r"[^A-Za-z0-9_]+", "", p, flags=re.ASCII).lower() for p in pieces]
    return [w for w in cleaned if w]


ALPHABET = st.sampled_from(list("aZ9_'’-. \t\n\x0b\f\r éÈ😀<@>:") + ["ab", "Cd", "  "])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(ALPHABET, max_size=12).map("".join), min_size=1, max_size=8))
def test_fast_tokenizer_equals_step_by_step(spark, texts):
    assert tokens_of(spark, texts) == [reference_tokens(t) for t in texts]


def test_count_runs_matches_counter(spark):
    texts = ["b a b c a b", "", None, "x", "z z z z"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select(sorted_tokens(F.col("text")).alias("w")).select(count_runs(F.col("w"))).collect()
    got = [{e["word"]: e["n"] for e in r[0]} for r in rows]
    assert got == [{"a": 2, "b": 3, "c": 1}, {}, {}, {"x": 1}, {"z": 4}]


def test_stop_word_cleaning(spark):
    lines = ["﻿DU", "\tcrouflyl", "kinl ", " peut", "BIEN\r", "   ", "", "Écrire"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(clean_stop_word(F.col("line"))).collect()]
    assert got == ["﻿du", "crouflyl", "kinl", " peut", "bien", "", "", "écrire"]


def test_full_lowercase_matches_python(spark):
    from chatlens.functions.text import lowercase_token

    # Made-up words exercising the context-dependent final sigma and one-to-many mappings.
    samples = ["ΟΔΟΣ ΟΔΟΣ.", "ΣΑΣ", "Σ", "ΑΣ_Β", "ἈΣ", "İSTANBUL", "ẞ STRASSE", "ΑΣ́Β", "ΑΣ́", "déjà Vu"]
    df = spark.createDataFrame([(t,) for t in samples], "t string")
    got = [r[0] for r in df.select(lowercase_token(F.col("t"))).collect()]
    assert got == [t.lower() for t in samples]
