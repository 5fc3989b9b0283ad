"""Phrase mining, fill-in-the-middle cuts and URL rules, against plain Python over made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatlens.llm.collocations import collocations, local_support
from chatlens.llm.fill_in_middle import UNITS, BlockTree, restored_text, with_fill_in_middle
from chatlens.llm.url_filters import UNWANTED_SITES, RuleIndex, UrlRule, with_url_verdict

PHRASE_SCHEMA = "lang string, text string, phrase string, n long"


def best_phrases(rows: list[tuple], support: int, top: int) -> set[tuple]:
    """(lang, rank, phrase, a, l, r, n, score) by counting everything."""
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text, *_ in rows:
        own = counts[lang if lang is not None else "und"]
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda each: each.group().lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[at:at + length]) for length in range(1, 5) for at in range(len(words) - length + 1))
    found = set()
    for lang, own in counts.items():
        total = sum(n for phrase, n in own.items() if len(phrase) == 1)
        frequent = {phrase: n for phrase, n in own.items() if n >= support and len(phrase) > 1}
        inside = {longer[at:at + length] for longer, n in frequent.items() for length in range(2, len(longer))
                  for at in range(len(longer) - length + 1) if 100 * n >= 80 * frequent[longer[at:at + length]]}
        rows = []
        for phrase, n in frequent.items():
            if phrase not in inside:
                score, cut = min((2_000_000 * n // (own[phrase[:k]] + own[phrase[k:]]), k) for k in range(1, len(phrase)))
                rows.append((-score, -n, " ".join(phrase).encode(), own[phrase[:cut]], own[phrase[cut:]]))
        found |= {(lang, rank, text.decode(), -n, left, right, total, -score) for rank, (score, n, text, left, right) in enumerate(sorted(rows)[:top], 1)}
    return found


def test_collocations_match_counting_everything(spark):
    draw = random.Random(4)
    words = ["the", "of", "New", "York", "city", "É", "a b", "rare"]
    rows = [(draw.choice(["en", "en", "fr", None, "und", ""]), "".join(draw.choices(words, [9, 5, 4, 4, 2, 2, 1, 1])[0] + draw.choice([" ", " ", "  ", "\t", ", ", ".\n", "\r"])
                                                            for _ in range(draw.randint(0, 60))), "x", 1) for _ in range(400)]
    rows += [("en", None, "x", 1), ("en", "", "x", 1), ("de", "few words here", "x", 1), *rows[:40]]
    documents = spark.createDataFrame(rows, PHRASE_SCHEMA).repartition(9)
    for support, top in ((30, 2000), (5, 20)):
        assert {tuple(row) for row in collocations(documents, support, top).collect()} == best_phrases(rows, support, top)


def test_phrases_of_one_very_long_text(spark, monkeypatch):
    monkeypatch.setattr("chatlens.llm.collocations.BLOCK_WORDS", 50)
    monkeypatch.setattr("chatlens.llm.collocations.BLOCK_HASHES", 300)
    rows = [("en", "one two three four five. " * 2000 + "six " * 100, "x", 1)]
    assert {tuple(row) for row in collocations(spark.createDataFrame(rows, PHRASE_SCHEMA)).collect()} == best_phrases(rows, 30, 2000)


def test_no_frequent_phrases(spark):
    for rows in ([], [("en", "only these words", "x", 1)], [(None, None, None, None)]):
        assert collocations(spark.createDataFrame(rows, PHRASE_SCHEMA)).count() == 0


def test_a_frequent_phrase_is_frequent_in_some_shard():
    assert all(shards * (local_support(support, shards) - 1) < support for support in range(1, 60) for shards in range(1, 12))


def test_block_tree_finds_every_unit():
    for text in ("", "x", "aé€😀 b" * 40, " \n lead and  trail \t", "é" * 64, "word " * 100, "  "):
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        for name, begins in (("characters", [at for at in range(len(text))]),
                             ("words", [0 if not n else each.start() for n, each in enumerate(re.finditer(r"[^ \t-\r]+", text))])):
            for block in (1, 7, 16, 1024):
                tree = BlockTree(data, UNITS[name](data) if len(data) else np.empty(0, dtype=bool), block)
                assert tree.total == len(begins)
                for unit, character in enumerate([*begins, len(text)]):
                    assert tree.boundary(unit) == (len(text[:character].encode()), character)


def expected_example(doc_id, text: str) -> tuple:
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    low, high, plain, order = (int(digest[at:at + 8], 16) for at in (0, 8, 16, 24))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or plain % 100 >= 90:
        return "plain", text, len(text), None, None
    first, last = sorted((low % (len(text) + 1), high % (len(text) + 1)))
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    form = "spm" if order % 100 < 20 else "psm"
    example = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return form, example, len(text), len(prefix), len(middle)


def test_fill_in_middle_examples_and_back(spark):
    texts = ["", None, "a", "é€😀" * 700, "<", "<P", "<S>", "P><S<M", "has <M> inside", "\r\n\t \0", "x" * 50_000]
    rows = [(at, texts[at % len(texts)], "old", 5) for at in range(300)] + [(None, "no id", "old", 5), (3, "again", "old", 5), (3, "again", "old", 5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, form string, low long")
    made = with_fill_in_middle(documents).withColumn("back", restored_text(F.col("example"), F.col("form"))).collect()
    assert len(made) == len(rows)
    for row in made:
        assert tuple(row[name] for name in ("form", "example", "n", "prefix_chars", "middle_chars")) == expected_example(row["doc_id"], row["text"] or "")
        assert row["back"] == (row["text"] or "") and row["low"] == 5
    assert {row["form"] for row in made} == {"plain", "psm", "spm"}
    assert with_fill_in_middle(documents.limit(0)).count() == 0


def test_cuts_between_words(spark):
    text = "one two  three\nfour five"
    documents = spark.createDataFrame([(at, text) for at in range(40)], "doc_id long, text string")
    for row in with_fill_in_middle(documents, "words").where("form = 'psm'").collect():
        parts = re.match("<P>(.*)<S>(.*)<M>(.*)", row["example"], re.DOTALL).groups()
        assert row["n"] == 5 and all(part == "" or not text[text.index(part) - 1:text.index(part)].strip() for part in parts)


SITES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


@pytest.mark.parametrize(("url", "host", "path", "rule", "verdict"), [
    ("https://Blog.Example.ORG/en/12#top", "blog.example.org", "/en/12", "example.org/en/1", "block"),
    ("https://example.org/en/2?u=://x", "example.org", "/en/2", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://example.org", "example.org", "", None, "allow"),
    ("http://adult-x.com/de/", "adult-x.com", "/de/", "com/de/", "block"),
    ("http://adult-x.com/fr/", "adult-x.com", "/fr/", "com/fr/", "allow"),
    ("http://m.adult-x.example.net/es/", "m.adult-x.example.net", "/es/", None, "block"),
    ("http://my-casino.net?x", "my-casino.net", "", None, "block"),
    ("http://adulthood.net/adult/", "adulthood.net", "/adult/", None, "allow"),
    ("no scheme.org/es/", "", "", None, "allow"), ("://", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
])
def test_url_verdicts(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "old")], "page_id long, url string, rule string")
    row = with_url_verdict(pages, [*(UrlRule.of_site(*site) for site in SITES), *UNWANTED_SITES]).head()
    assert (row["host"], row["path"], row["rule"], row["verdict"]) == (host, path, rule, verdict)


def test_the_index_loses_no_rule():
    draw = random.Random(2)
    parts = ["ad", "ads", "x", "1", "www", "net"]
    rules = [UrlRule(draw.choice(["", "||"]) + "".join(draw.choice(parts) + draw.choice([".", "/", "*", "^", "-", ""]) for _ in range(draw.randint(1, 3))),
                     draw.choice(["allow", "block"]), draw.random() < 0.3) for _ in range(200)]
    index = RuleIndex(rules, {"ad": 9, "x": 1})
    assert any(index.by_token.values()) and index.others
    for _ in range(3000):
        site = "".join(draw.choice([*parts, "AD"]) + draw.choice([".", "/", "-", ""]) for _ in range(draw.randint(0, 5)))
        fitting = [rule for rule in index.rules if rule.expression().match(site)]
        assert index.deciding(site) == (fitting[0] if fitting else None)


def test_urls_of_an_empty_table(spark):
    assert with_url_verdict(spark.createDataFrame([], "page_id long, url string"), UNWANTED_SITES).count() == 0
