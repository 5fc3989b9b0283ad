"""Operators on documents, against brute-force versions over small made-up texts."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatlens.llm import language_model, word_vectors
from chatlens.llm.boilerplate import without_boilerplate
from chatlens.llm.contamination import benchmark_overlaps, without_benchmark_text
from chatlens.llm.language_model import with_language_scores
from chatlens.llm.line_quality import with_line_quality
from chatlens.llm.near_duplicates import next_length, one_of_each_class, shortest_prefix, similar_documents
from chatlens.llm.packing import greedy_configurations, pack_documents, packing_plan, rounded_configurations
from chatlens.llm.piece_encoder import load_tokenizer
from chatlens.llm.quality_rules import with_quality_rules
from chatlens.llm.token_counts import count_in_windows, with_token_counts
from chatlens.llm.toxicity import with_toxicity

SCHEMA = "doc_id long, text string, source string, node string, count long"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs TOKENIZER_DIR")


def prose(seed: int, n_words: int) -> str:
    """Made-up sentences."""
    letters = random.Random(seed)
    words = ["".join(letters.choices("abcdefgh", k=letters.randint(2, 7))) for _ in range(n_words)]
    return " ".join(word + ("." if place % 9 == 8 else "") for place, word in enumerate(words))


def table(spark, texts: list[str | None], **columns: list):
    """Documents with extra columns whose names clash with those that operators use."""
    sources = columns.get("source", ["a"] * len(texts))
    return spark.createDataFrame([(at, text, source, "x", 7) for at, (text, source) in enumerate(zip(texts, sources))], SCHEMA)


def odd_rows(spark):
    """A null text, empty and blank ones, a null id and rows that occur twice."""
    rows = [(None, "one two", "a", "x", 1), (1, None, None, "x", 1), (2, "", "a", None, 1), (3, " \n\t", "b", "x", None),
            (4, prose(1, 60), "a", "x", 1), (4, prose(1, 60), "a", "x", 1), (5, "É<|endoftext|>. ß\v\f, <|ENDOFTEXT|>", "b", "x", 1)]
    return spark.createDataFrame(rows, SCHEMA)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[at:at + 5]) for at in range(max(len(words) - 4, 1))} if words else set()


def test_similar_documents_match_all_pairs(spark):
    base = prose(1, 80).split()
    texts = [" ".join(base), " ".join(base), " ".join(base[:-2]), " ".join(["new", *base[5:]]), " ".join(base[:40]), prose(2, 80), "a b", "A B", "", None]
    found = {row["doc_id"]: (row["class_id"], row["n_links"]) for row in similar_documents(table(spark, texts)).collect()}
    sets = [shingles(text) for text in texts]
    links = [[b for b in range(len(texts)) if a != b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])] for a in range(len(texts))]
    assert {at: n for at, (_, n) in found.items()} == {at: len(each) for at, each in enumerate(links)}
    assert [found[at][0] for at in range(len(texts))] == [0, 0, 0, 0, 4, 5, 6, 6, 8, 9]
    assert {row["doc_id"] for row in one_of_each_class(table(spark, texts)).collect()} == {0, 4, 5, 6, 8, 9}


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("chatlens.llm.near_duplicates.BLOCK_SHINGLES", 300)
    base = prose(3, 100).split()
    texts = [" ".join([*base[:at], "changed", *base[at + 1:]]) for at in range(0, 100, 5)]
    sets = [shingles(text) for text in texts]
    expected = {a: sum(len(sets[a] & other) >= 0.8 * len(sets[a] | other) for other in sets) - 1 for a in range(len(texts))}
    assert {row["doc_id"]: row["n_links"] for row in similar_documents(table(spark, texts)).collect()} == expected


def test_prefixes_are_shortened_until_links_are_found():
    assert shortest_prefix(0.8, 0.995) == 4
    assert next_length({}, 8) == shortest_prefix()
    assert next_length({0.99: 100_000}, 8) == 8
    assert next_length({0.8: 100_000}, 8) == shortest_prefix()
    assert shortest_prefix() < next_length({0.87: 100_000}, 8) < 8


def test_shorter_prefixes_count_each_link_once(spark, monkeypatch):
    monkeypatch.setattr("chatlens.llm.near_duplicates.ASSUMED", 0.01)
    texts = []
    for family in range(40):
        base = prose(100 + family, 120 + 10 * family).split()
        texts += [" ".join([*base[:at], *(["changed"] * (at % 2)), *base[at + 1 + at % 3:]]) for at in (5, 30, 50, 70)]
    sets = [shingles(text) for text in texts]
    expected = {a: sum(len(one & other) >= 0.8 * len(one | other) for other in sets) - 1 for a, one in enumerate(sets)}
    found = {row["doc_id"]: row["n_links"] for row in similar_documents(table(spark, texts)).collect()}
    assert all(found[each] <= expected[each] for each in expected)
    assert sum(found.values()) >= 0.99 * sum(expected.values()) > 100


def test_benchmark_passages_with_replaced_words(spark):
    item = prose(5, 30)
    words = item.split()
    changed = [*words[:6], "other", *words[7:11], "another", *words[12:]]
    texts = [f"{prose(6, 40)} {item.upper()} {prose(7, 20)}", " ".join(changed[:13]), " ".join(words[:12]), prose(8, 50), None, ""]
    benchmark = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (1, item)], "item_id long, text string")
    found = {row["doc_id"]: (row["item_id"], row["first_word"], row["n_words"], row["n_equal"]) for row in benchmark_overlaps(table(spark, texts), benchmark).collect()}
    assert found == {0: (1, 40, 30, 30), 1: (1, 0, 13, 11)}
    assert {row["doc_id"] for row in without_benchmark_text(table(spark, texts), benchmark).collect()} == {2, 3, 4, 5}
    assert without_benchmark_text(table(spark, texts), benchmark.limit(0)).count() == len(texts)


def test_rows_without_an_own_id_are_judged_by_their_text(spark):
    item, copied = prose(5, 30), prose(11, 40)
    texts = [(None, item), (None, prose(12, 40)), (7, item), (7, prose(13, 40)), (None, copied), (8, copied), (9, copied), (9, copied), (None, None), (None, "")]
    documents = spark.createDataFrame([(key, text, "a", "x", 7) for key, text in texts], SCHEMA)
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    clean = without_benchmark_text(documents, benchmark)
    assert Counter((row["doc_id"], row["text"]) for row in clean.collect()) == Counter(each for each in texts if each[1] != item)
    single = one_of_each_class(documents)
    assert single.columns == documents.columns
    assert Counter((row["doc_id"], row["text"]) for row in single.collect()) == Counter(
        [(7, item), (None, prose(12, 40)), (7, prose(13, 40)), (8, copied), (None, None), (None, "")])
    repeated = documents.where("doc_id = 9")
    assert [row["doc_id"] for row in one_of_each_class(repeated).collect()] == [9]


def test_shared_lines_stay_once(spark):
    shared, local = "Read our terms.", "Only here twice."
    texts = [f"one\n{shared}\n\ntwo", f"{shared} \nthree", shared, f"{local}\nfour", local, None]
    cleaned = without_boilerplate(table(spark, texts, source=["a", "b", "c", "a", "b", "c"]))
    assert cleaned.columns[:5] == ["doc_id", "text", "source", "node", "count"]
    assert {row["doc_id"]: (row["text"], row["n_removed"]) for row in cleaned.collect()} == {
        0: (texts[0], 0), 1: ("three", 1), 2: ("", 1), 3: (texts[3], 0), 4: (local, 0), 5: (None, 0)}


def test_line_spread_matches_exact_counts(spark):
    draw = random.Random(6)
    lines = [f"line {at}" for at in range(30)] + ["\r", "\t", "", " \f"]
    rows = [(draw.choice([None, *range(200)]), "\n".join(draw.choices(lines, weights=[1 + at for at in range(len(lines))], k=draw.randint(0, 6))),
             draw.choice([None, *(f"site {at}" for at in range(40))]), "x", 7) for _ in range(150)]
    sites: dict[str, set] = {}
    for _, text, site, *_ in rows:
        for line in filter(str.strip, text.split("\n")):
            sites.setdefault(line.strip(), set()).add(site)
    for least in (3, 8, 20):
        shared = {line for line, own in sites.items() if len(own - {None}) >= least}
        cleaned = without_boilerplate(spark.createDataFrame(rows, SCHEMA), least_sites=least).collect()
        left = Counter(line.strip() for row in cleaned for line in row["text"].split("\n") if line.strip())
        before = Counter(line.strip() for row in rows for line in row[1].split("\n") if line.strip())
        assert all(left[line] == before[line] for line in sites if line not in shared)
        assert all(1 <= left[line] <= max(Counter((row[0], row[1]) for row in rows).values()) for line in shared)
        assert sum(row["n_removed"] for row in cleaned) == sum(before.values()) - sum(left.values())


def test_quality_rules_match_counts_in_python(spark):
    phrase = "one two three four five six seven eight"
    texts = [prose(9, 60), f"{phrase} nine {phrase} ten, {phrase}.", "word " * 30, "a | b | c\n" * 9, f"{prose(2, 30)}\n{prose(2, 30)}\nx", "few words", "", None]
    rows = {row["doc_id"]: row for row in with_quality_rules(table(spark, texts)).collect()}
    for at, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[first:first + 8]) for first in range(len(words) - 7)]
        repeated = {first + k for first, window in enumerate(windows) if Counter(windows)[window] > 1 for k in range(8)}
        lines = [line for line in (text or "").split("\n") if line.strip()]
        assert (rows[at]["n_words"], rows[at]["word_chars"], rows[at]["n_repeat_words"], rows[at]["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
        assert rows[at]["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert {at for at in rows if rows[at]["kept"]} == {0}


def test_notices_are_no_prose(spark):
    notices = ["All rights reserved.", "Licensed under CC BY-NC 4.0.", "Copyright (c) 2019 Some Press, Inc.", "© 2020 Some Press."]
    good = ["She lost her driving license, and copyright law did not help.", "The form is available under the desk."]
    row = with_quality_rules(table(spark, ["\n".join([good[0], *notices, good[1]])])).head()
    assert row["clean_text"].split("\n") == good


def labelled(spark):
    """Made-up prose, shouting and insults with their labels."""
    texts, labels = [], []
    for at in range(120):
        text, kind = prose(at, 60), at % 4
        text = text.upper().replace(" ", "!! ") if kind == 1 else text.replace(".", " you moron.") if kind == 2 else text
        texts.append(text)
        labels.append((at, int(kind != 1), int(kind == 2)))
    return table(spark, texts), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize(("classify", "label"), [(with_line_quality, "quality"), (with_toxicity, "toxic")])
def test_classifiers_on_held_out_documents(spark, classify, label):
    documents, labels = labelled(spark)
    scored = classify(documents, labels, F.col("doc_id") % 3 != 0).join(labels, "doc_id").where("doc_id % 3 = 0")
    assert scored.where(f"predicted != {label}").count() == 0
    odd = classify(odd_rows(spark), labels.limit(0), F.lit(True)).collect()
    assert len(odd) == 7 and all(0 <= row["score"] <= 1 for row in odd)
    assert classify(documents.limit(0), labels, F.lit(True)).count() == 0


def test_language_scores_match_counts_and_beat_them(spark):
    sentences = ["the cat sat on the mat", "Der Hund lag auf dem Sofa", "the dog sat on the sofa"]
    texts = [" ".join([sentences[at % 3]] * 5) + f" w{at}" for at in range(60)] + [None, ""]
    rows = with_language_scores(table(spark, texts), F.col("doc_id") % 5 != 1).collect()
    tokens = {at: [*(text or "").lower().split(), None] for at, text in enumerate(texts)}
    counts = Counter(token for at, each in tokens.items() if at % 5 != 1 for token in each)
    total = sum(counts.values())
    for row in rows:
        own = tokens[row["doc_id"]]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(token in counts for token in own), total)
        scale = total + 0.5 * (len(counts) + 1)
        assert row["base_score"] == pytest.approx(sum(log10((counts[token] + 0.5) / scale) for token in own))
    assert sum(row["score"] for row in rows) > sum(row["base_score"] for row in rows)
    assert with_language_scores(odd_rows(spark), F.lit(True)).count() == 7


def test_word_probabilities_add_up_to_one(spark):
    texts = table(spark, ["the cat sat on the mat", "the dog sat on the sofa", "Der Hund lag auf dem Sofa", None] * 9)
    counts = language_model.word_counts(texts)
    unseen = language_model.unseen_mass(counts.count())
    masses = language_model.slot_masses(counts, unseen)
    anchors = language_model.common_slots(masses)

    def following(part):
        tokens, bounds = language_model.token_ids(part)
        slots = language_model.slots_of(tokens)
        for contexts in language_model.contexts_of(slots, bounds, anchors):
            yield contexts, slots

    vectors = word_vectors.fit_word_vectors(word_vectors.count_pairs(texts, following), masses, anchors)
    slots = np.arange(word_vectors.SLOTS)
    for context in (0, int(anchors[0]), int(anchors[1]), word_vectors.SLOTS, word_vectors.SLOTS + 3):
        assert (10 ** vectors.log_probabilities(np.full(len(slots), context), slots)).sum() == pytest.approx(1, abs=1e-4)
    # Within a slot, its words and what is kept for others share all of its mass.
    own = Counter()
    for row in counts.collect():
        own[row["word"] & (word_vectors.SLOTS - 1)] += row["count"] + 0.5
    assert all(own[slot] + unseen == pytest.approx(masses[slot]) for slot in range(word_vectors.SLOTS))


def test_language_scores_know_which_words_follow_each_uncommon_word(spark):
    pairs = [(f"left{at}", f"right{at}zz") for at in range(300)]
    texts = [" ".join(f"{first} {then}" for first, then in random.Random(seed).sample(pairs, 300)) for seed in range(30)]
    tried = [f"{first} {pairs[(at + turn) % 300][1]}" for turn in (0, 7) for at, (first, _) in enumerate(pairs)]
    rows = with_language_scores(table(spark, texts + tried), F.col("doc_id") < 30).where("doc_id >= 30").collect()
    scores = {row["doc_id"] - 30: row["score"] for row in rows}
    assert sum(scores[at] > scores[at + 300] + 0.5 for at in range(300)) > 270


@needs_tokenizer
def test_token_counts_and_packing_match_the_library(spark):
    tokenizer = load_tokenizer(TOKENIZER)
    documents = odd_rows(spark).unionByName(table(spark, [prose(4, 6000), "x" * 30_000]).withColumn("doc_id", F.col("doc_id") + 10))
    texts = {row["doc_id"]: row["text"] or "" for row in documents.collect()}
    ids = {key: tokenizer.encode(text, add_special_tokens=False).ids for key, text in texts.items()}
    for row in with_token_counts(documents, TOKENIZER).collect():
        assert (row["n_bytes"], row["n_tokens"]) == (len(texts[row["doc_id"]].encode()), len(ids[row["doc_id"]]))
    pieces = pack_documents(documents, TOKENIZER, capacity=100).collect()
    for row in pieces:
        own = [*ids[row["doc_id"]], 0][row["start"]:row["start"] + row["length"]]
        assert row["ids_crc32"] == zlib.crc32(b"".join(each.to_bytes(4, "little") for each in own))
    sequences: dict[int, list[tuple[int, int]]] = {}
    for row in pieces:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in sequences.values():
        places.sort()
        assert all(offset == sum(length for _, length in places[:at]) for at, (offset, _) in enumerate(places))
        assert sum(length for _, length in places) <= 100


def fewest_sequences(lengths: list[int], capacity: int) -> int:
    """The true optimum, by trying every place for every piece."""
    best = len(lengths)

    def place(at: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(lengths):
            best = len(rooms)
            return
        for number in range(len(rooms)):
            if rooms[number] >= lengths[at] and rooms[number] not in rooms[:number]:
                place(at + 1, [*rooms[:number], rooms[number] - lengths[at], *rooms[number + 1:]])
        place(at + 1, [*rooms, capacity - lengths[at]])

    place(0, [])
    return best


def test_packing_plans_against_the_optimum():
    draw = random.Random(8)
    extra = []
    for _ in range(60):
        capacity = draw.choice([10, 37, 100])
        lengths = sorted((draw.randint(1, capacity) for _ in range(draw.randint(0, 9))), reverse=True)
        plan = packing_plan(np.bincount(lengths, minlength=capacity + 1))
        assert sorted(np.repeat(np.arange(capacity + 1), sum((times * each for times, each in plan), np.zeros(capacity + 1, dtype=int))).tolist()) == lengths[::-1]
        assert all((each * np.arange(capacity + 1)).sum() <= capacity for _, each in plan)
        extra.append(sum(times for times, _ in plan) - fewest_sequences(lengths, capacity))
    # At most one sequence too many, and none in nine of ten cases.
    assert max(extra) <= 1 and sum(extra) <= 6


def test_the_linear_program_places_most_pieces():
    draw = np.random.default_rng(3)
    for times in (1, 10_000):
        counts = np.bincount(draw.integers(1, 513, 900), minlength=513) * times
        plan, left = rounded_configurations(counts)
        assert left.sum() <= 0.05 * counts.sum()
        sequences = sum(often for often, _ in plan + greedy_configurations(left))
        assert sequences <= 1.03 * sum(often for often, _ in greedy_configurations(counts)) + 1


@needs_tokenizer
def test_token_counts_of_more_text_than_is_worked_on_at_once(spark):
    texts = [prose(seed % 9, 25) + " é" * (9_000 if seed % 50 else 12_000) for seed in range(400)]
    tokenizer = load_tokenizer(TOKENIZER)
    want = {text: len(tokenizer.encode(text, add_special_tokens=False).ids) for text in set(texts)}
    counted = with_token_counts(table(spark, texts).coalesce(1), TOKENIZER).collect()
    assert len(counted) == 400 and all(row["n_tokens"] == want[row["text"]] for row in counted)


@needs_tokenizer
@pytest.mark.parametrize(("window", "overlap"), [(50, 1), (200, 10), (1000, 50)])
def test_windows_meet_at_the_same_tokens(window, overlap):
    tokenizer = load_tokenizer(TOKENIZER)
    for text in (prose(3, 500), "a" * 700 + " b " + "c" * 900, "é " * 400 + "<|endoftext|>" * 40, " \n" * 300 + "end"):
        assert count_in_windows(tokenizer, text, window, overlap) == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_empty_tables(spark):
    nothing = table(spark, [])
    assert similar_documents(nothing).count() == without_boilerplate(nothing).count() == with_quality_rules(nothing).count() == 0
    assert with_language_scores(nothing, F.lit(True)).count() == 0
    for made in (similar_documents, without_boilerplate, with_quality_rules):
        assert made(odd_rows(spark)).count() == 7
