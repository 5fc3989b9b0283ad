"""Quality of documents by a conditional random field over their lines.

Every line is good or bad, judged by its own look, its neighbours' look and its
neighbours' labels.  A document's quality is the mean probability of its lines
to be good, weighted by length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.llm.labelled_rows import labelled_sample
from chatlens.llm.word_arrays import Words, by_slices, sums_between, text_bytes

#: At most so many labelled documents are used to fit the field.
TRAINING_DOCUMENTS = 4000
STEPS = 200

_BYTES = np.arange(256)
_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_LETTER = _UPPER | ((_BYTES >= ord("a")) & (_BYTES <= ord("z"))) | (_BYTES >= 128)
_DIGIT = (_BYTES >= ord("0")) & (_BYTES <= ord("9"))
_SENTENCE = np.isin(_BYTES, [ord(each) for each in ".,;:?'\"()-"])
_SYMBOL = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER & ~_DIGIT & ~_SENTENCE
#: Words per line, letters, capitals, digits, symbols, repeated words and a constant; see ``line_looks``.
LOOKS = 7


def line_looks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(what each line looks like, its length, with which line each text begins and the end).

    Every text has at least one line.
    """
    data, bounds = text_bytes(texts)
    breaks = np.flatnonzero(data == ord("\n"))
    starts = np.sort(np.concatenate((bounds[:-1], breaks + 1)), kind="stable")
    # A break at a text's end begins one more, empty line, just before the next text.
    text_lines = np.arange(len(bounds)) + np.searchsorted(breaks, bounds)
    edges = np.append(starts, len(data))
    words = Words.of(data, bounds)
    hashes, of_line = words.hashes(), np.searchsorted(words.first, edges)
    again = np.zeros(len(hashes), dtype=bool)
    again[1:] = hashes[1:] == hashes[:-1]
    size = np.diff(edges)
    n_words = np.maximum(np.diff(of_line), 1)
    letters = sums_between(_LETTER[data], edges)
    looks = np.stack([
        np.log1p(n_words) / 4,
        letters / np.maximum(size, 1),
        sums_between(_UPPER[data], edges) / np.maximum(letters, 1),
        sums_between(_DIGIT[data], edges) / np.maximum(size, 1),
        np.minimum(sums_between(_SYMBOL[data], edges) / n_words, 2),
        sums_between(again, of_line) / n_words,
        np.ones(len(size)),
    ], axis=1)
    return looks, size + 1, text_lines


def with_neighbours(looks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each line's look beside those of the lines before and after it in the same text."""
    before, after = np.zeros_like(looks), np.zeros_like(looks)
    before[1:], after[:-1] = looks[:-1], looks[1:]
    before[bounds[:-1]] = 0
    after[bounds[1:] - 1] = 0
    return np.concatenate((looks, before, after), axis=1)


def _passed_on(odds: np.ndarray, tie: float) -> np.ndarray:
    """The log odds that a line's neighbour gets from a line with these log odds."""
    return np.logaddexp(odds + tie, 0) - np.logaddexp(odds, tie)


def chain_odds(own: np.ndarray, bounds: np.ndarray, tie: float) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages of each line: log odds to be good that other lines lend it.

    Texts are worked on together, one line of each at a time.
    """
    forward, backward = np.zeros(len(own)), np.zeros(len(own))
    counts = np.diff(bounds)
    order = np.argsort(-counts, kind="stable")
    first, last, counts = bounds[:-1][order], bounds[1:][order] - 1, counts[order]
    for step in range(1, int(counts[0]) if len(counts) else 0):
        active = int(np.searchsorted(-counts, -step))
        at, back = first[:active] + step, last[:active] - step
        forward[at] = _passed_on(own[at - 1] + forward[at - 1], tie)
        backward[back] = _passed_on(own[back + 1] + backward[back + 1], tie)
    return forward, backward


@dataclass(frozen=True)
class LineField:
    """Weights of the looks, and how strongly neighbouring lines share a label."""

    weights: np.ndarray
    tie: float

    @classmethod
    def fit(cls, looks: np.ndarray, bounds: np.ndarray, good: np.ndarray) -> LineField:
        """Maximise the likelihood that all lines have their document's label (``good``, 0 or 1)."""
        features = with_neighbours(looks, bounds)
        counts = np.diff(bounds)
        label = np.repeat(good, counts)
        # Each document and each class counts alike.
        share = np.where(good == 1, 0.5 / max((good == 1).sum(), 1), 0.5 / max((good == 0).sum(), 1))
        weight = np.repeat(share / counts, counts)
        inner = np.ones(len(label), dtype=bool)
        inner[bounds[:-1]] = False
        inner = np.flatnonzero(inner)
        values = np.zeros(features.shape[1] + 1)
        mean, square = np.zeros_like(values), np.zeros_like(values)
        for step in range(1, STEPS + 1):
            own, tie = features @ values[:-1], values[-1]
            forward, backward = chain_odds(own, bounds, tie)
            marginal = 1 / (1 + np.exp(-np.clip(own + forward + backward, -50, 50)))
            left, right = (own + forward)[inner - 1], (own + backward)[inner]
            same = tie + np.logaddexp(left + right, 0)
            alike = np.exp(same - np.logaddexp(same, np.logaddexp(left, right)))
            slope = np.append(features.T @ (weight * (label - marginal)), (weight[inner] * (1 - alike)).sum()) - 1e-3 * values
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            values = values + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        return cls(values[:-1], float(values[-1]))

    def qualities(self, texts: pa.Array) -> pa.Array:
        """The length-weighted mean probability of each text's lines to be good."""
        looks, size, bounds = line_looks(texts)
        own = with_neighbours(looks, bounds) @ self.weights
        forward, backward = chain_odds(own, bounds, self.tie)
        marginal = 1 / (1 + np.exp(-np.clip(own + forward + backward, -50, 50)))
        return pa.array(sums_between(marginal * size, bounds) / sums_between(size, bounds))


def fit_line_field(documents: DataFrame, labels: DataFrame, learn: Column, size: int = TRAINING_DOCUMENTS) -> LineField:
    """Fit the field to ``labels.quality`` of at most ``size`` documents for which ``learn`` holds."""
    def looks_of(texts: pa.Array) -> pa.Array:
        looks, _, bounds = line_looks(texts)
        lines = pa.FixedSizeListArray.from_arrays(looks.astype(np.float32).ravel(), LOOKS).cast(pa.list_(pa.float32()))
        return pa.ListArray.from_arrays(bounds.astype(np.int32), lines)

    kind = pa.list_(pa.list_(pa.float32()))
    sample = labelled_sample(documents, labels, "quality", learn, size)
    found = sample.select(F.arrow_udf(by_slices(looks_of, kind), "array<array<float>>")("text").alias("looks"), "label").toArrow()
    if not len(found):
        return LineField(np.zeros(3 * LOOKS), 0.0)
    lines = found["looks"].combine_chunks()
    bounds = np.concatenate(([0], np.cumsum(lines.value_lengths().to_numpy())))
    looks = lines.flatten().flatten().to_numpy().reshape(-1, LOOKS).astype(float)
    return LineField.fit(looks, bounds, found["label"].to_numpy())


def with_line_quality(documents: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """Documents with ``score``, their quality from 0 to 1, and ``predicted``, 1 from a score of 0.5.

    The field learns from labelled documents for which ``learn`` holds; without
    any, every score is 0.5.  A null or empty text is one empty line.  Repeated
    rows stay; columns named ``score`` and ``predicted`` are replaced.
    """
    field = fit_line_field(documents, labels, learn)
    score = F.arrow_udf(by_slices(field.qualities, pa.float64()), "double")
    return (documents.withColumn("score", score(F.col("text")))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
