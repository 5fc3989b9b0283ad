"""Score texts by a log-bilinear language model.

A word is predicted in two steps: the word's slot, by
:mod:`chatlens.llm.word_vectors`, and the word among those that share its slot,
by how often each occurs.  A slot's probability is the mean of two predictions,
from the word before it and from the last very common word.  The corpus is read for two things that Spark counts
over all texts: words, and the slots that follow each context.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.llm.tables import materialize
from chatlens.llm.word_arrays import Words, by_slices, sums_between, text_bytes, text_slices
from chatlens.llm.word_vectors import ANCHORS, SLOTS, count_pairs, fit_word_vectors

#: Counts of so many words at most, the most common ones, go to every task; other words are joined.
KNOWN_WORDS = 1 << 19

#: The id of a text's end; where a text begins, an end counts as the word before.
END = np.int64(1 << 20)


def token_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all tokens, where each text begins and the end): hashes of a text's words, with A-Z as a-z, and one end."""
    words = Words.of(*text_bytes(texts))
    return np.insert(words.hashes().view(np.int64), words.bounds[1:], END), words.bounds + np.arange(len(words.bounds))


def slots_of(tokens: np.ndarray) -> np.ndarray:
    """The slot of each token: its lowest bits."""
    return tokens & np.int64(SLOTS - 1)


def common_slots(masses: np.ndarray) -> np.ndarray:
    """The slots of the anchors: that of an end, and the heaviest others."""
    order = np.argsort(-masses, kind="stable")
    return np.concatenate(([slots_of(END)], order[order != slots_of(END)][:ANCHORS - 1]))


def contexts_of(slots: np.ndarray, bounds: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each slot of several texts the one before it, and the last anchor before it as a context of its own kind."""
    before = np.empty_like(slots)
    before[1:] = slots[:-1]
    before[bounds[:-1]] = anchors[0]
    number = np.full(SLOTS, -1)
    number[anchors] = np.arange(len(anchors))
    known = number[before]
    seen = np.maximum.accumulate(np.where(known >= 0, np.arange(len(slots)), 0))
    return before, SLOTS + known[seen]


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each token occurs, as (word, count)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                found, n = np.unique(token_ids(part)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(n, pa.int64())], names=["word", "n"])

    return materialize(texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("count")), "word-counts")


def _least_count(counts: DataFrame) -> int:
    """The least count that at most ``KNOWN_WORDS`` words reach."""
    sizes = counts.groupBy("count").agg(F.count("*").alias("words")).toArrow().sort_by([("count", "descending")])
    fit = int(np.searchsorted(np.cumsum(sizes["words"].to_numpy()), KNOWN_WORDS, side="right"))
    return sizes["count"][fit - 1].as_py() if fit else np.iinfo(np.int64).max


def unseen_mass(n_words: int) -> float:
    """What a slot keeps for words that were never seen: half a count, or less where there are fewer words than slots."""
    return 0.5 * min(max(n_words, 1) / SLOTS, 1)


def slot_masses(counts: DataFrame, unseen: float) -> np.ndarray:
    """How often the words of each slot occur, with half a count more for each word, and ``unseen``."""
    masses = np.full(SLOTS, unseen)
    slot = F.col("word").bitwiseAND(F.lit(SLOTS - 1)).cast("int").alias("slot")
    found = counts.groupBy(slot).agg(F.sum(F.col("count") + F.lit(0.5)).cast("double").alias("mass")).toArrow()
    masses[found["slot"].to_numpy()] += found["mass"].to_numpy()
    return masses


SCORED = "struct<n_tokens:long,n_known:long,base:double,model:double,rare:array<long>>"


def with_language_scores(documents: DataFrame, learn: Column) -> DataFrame:
    """Documents with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``; columns of these names are replaced.

    The model and its counts come from all documents for which ``learn`` holds.
    ``n_known`` counts the tokens that occur there, and ``train_tokens`` all
    tokens there.  ``score`` is the log10 probability of the text, and
    ``base_score`` that of a unigram model with half a count added.  A null or
    empty text is one end.  Repeated rows stay, each with its own scores.  A
    text is held in memory whole, with about ten times its size.
    """
    texts = documents.where(learn)
    counts = word_counts(texts)
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).head()
    known = counts.where(F.col("count") >= _least_count(counts)).orderBy("word").toArrow()
    words, often = known["word"].to_numpy(), known["count"].to_numpy()
    unseen = unseen_mass(n_words)
    masses = slot_masses(counts, unseen)
    anchors = common_slots(masses)

    def following(part: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for texts in text_slices(part):
            tokens, bounds = token_ids(texts)
            slots = slots_of(tokens)
            for contexts in contexts_of(slots, bounds, anchors):
                yield contexts, slots

    vectors = fit_word_vectors(count_pairs(texts, following), masses, anchors)
    log_masses = np.log10(masses)

    def score(part: pa.Array) -> pa.Array:
        tokens, bounds = token_ids(part)
        place = np.minimum(np.searchsorted(words, tokens), max(len(words) - 1, 0))
        rare = words[place] != tokens if len(words) else np.ones(len(tokens), dtype=bool)
        # The count of a word divides its slot's probability; counts of rare words are added later.
        own = np.where(rare, 0, np.log10(often[place] + 0.5)) if len(words) else np.zeros(len(tokens))
        slots = slots_of(tokens)
        near, far = (vectors.log_probabilities(contexts, slots) for contexts in contexts_of(slots, bounds, anchors))
        model = np.logaddexp(near * np.log(10), far * np.log(10)) / np.log(10) - np.log10(2) - log_masses[slots] + own
        return pa.StructArray.from_arrays([
            pa.array(np.diff(bounds)), pa.array(sums_between(~rare, bounds)), pa.array(sums_between(own, bounds)), pa.array(sums_between(model, bounds)),
            pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sums_between(rare, bounds)))).astype(np.int32), tokens[rare]),
        ], names=["n_tokens", "n_known", "base", "model", "rare"])

    kind = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("model", pa.float64()), ("rare", pa.list_(pa.int64()))])
    names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [name for name in documents.columns if name not in (*names, "text")]
    scored = materialize(documents.select(*kept, F.arrow_udf(by_slices(score, kind), SCORED)("text").alias("_of"))
                         .withColumn("_row", F.monotonically_increasing_id()), "scored-texts")
    # Rare words don't repeat enough to make a hot key, and only they are joined.
    own = F.log10(F.coalesce("count", F.lit(0)) + F.lit(0.5))
    rare = (scored.select("_row", F.explode("_of.rare").alias("word")).join(counts, "word", "left")
            .groupBy("_row").agg(F.sum(own).alias("_rare"), F.count("count").alias("_seen")))
    added = F.coalesce("_rare", F.lit(0.0))
    # The base gives a word that was never seen half a count, the model what its slot keeps.
    never = (F.size("_of.rare") - F.coalesce("_seen", F.lit(0))) * float(np.log10(unseen / 0.5))
    return scored.join(rare, "_row", "left").select(
        *kept, "_of.n_tokens", (F.col("_of.n_known") + F.coalesce("_seen", F.lit(0))).alias("n_known"), F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("_of.base") + added - F.col("_of.n_tokens") * float(np.log10(n_tokens + 0.5 * (n_words + 1)))).alias("base_score"),
        (F.col("_of.model") + added + never).alias("score"))
