"""Log-bilinear prediction of each word from a word before it, in memory of a fixed size.

Words are dealt to slots by their hash.  Every slot has a vector as context and
one as target, so common words have their own and rarer ones share.  Tables of
slots have a fixed size, however large the vocabulary.

Contexts are of two kinds: the slot before a word, and the last very common word
before it, an anchor, which tells the language.

Noise-contrastive estimation needs the corpus only through the number of times
that each slot followed each context.  With the vectors of one side fixed,
each vector of the other side depends on its own pairs alone.  So the two sides
take turns, and every task fits the slots whose pairs it reads.

Slots with similar vectors form groups.  A prediction chooses a group and then
a slot in it, which gives exact probabilities without a sum over all slots.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.tables import materialize

SLOT_BITS = 16
SLOTS = 1 << SLOT_BITS
#: Very common words that are contexts of a second kind; the first of them stands for none so far.
ANCHORS = 64
CONTEXTS = SLOTS + ANCHORS
#: A pair is one number: its first part, and so many bits for its second.
SECOND = np.uint64(SLOT_BITS + 1)
#: Pairs are stored together for so many first parts, without the bits that these share.
BLOCK_BITS = np.uint64(6)
WIDTH = 32
NOISE = 8
#: How often each side is fitted, and in how many steps.
TURNS = 2
STEPS = 8
#: Noise slots drawn for each turn, which all slots of the turn share.
DRAWN = 512
SHRINK = 4.0
GROUP = 64
#: Pairs are counted in blocks of about so many, and fitted in smaller ones, whose vectors stay in a processor's cache over all steps.
COUNT_PAIRS = 2_000_000
BLOCK_PAIRS = 20_000

_LOW = (np.uint64(1) << (SECOND + BLOCK_BITS)) - np.uint64(1)

PAIRS = "side int, block int, pairs binary, counts binary"


def _packed(keys: np.ndarray) -> bytes:
    """Sorted numbers as their differences, the lowest bytes of all first: higher ones are mostly 0 and compress well."""
    return np.diff(keys, prepend=np.uint64(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: pa.Buffer) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(4, -1).T).view("<u4").ravel(), dtype=np.uint64)


def _rows(side: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Sorted pairs, each as one 32-bit number, by the block of their first part."""
    edges = np.searchsorted(keys, np.arange((CONTEXTS >> int(BLOCK_BITS)) + 1, dtype=np.uint64) << (SECOND + BLOCK_BITS))
    blocks = np.flatnonzero(np.diff(edges)).tolist()
    parts = [slice(edges[block], edges[block + 1]) for block in blocks]
    return pa.RecordBatch.from_arrays([
        pa.array([side] * len(blocks), pa.int32()), pa.array(blocks, pa.int32()),
        pa.array([_packed(keys[part] & _LOW) for part in parts], pa.binary()),
        pa.array([counts[part].astype(np.float32).tobytes() for part in parts], pa.binary())], names=["side", "block", "pairs", "counts"])


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(distinct keys in order, the sum of each one's counts)."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint64(1)))
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _pairs_in(rows: pa.RecordBatch | pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(pairs, counts) of each row."""
    for block, pairs, counts in zip(rows["block"].to_pylist(), rows["pairs"], rows["counts"]):
        yield _unpacked(pairs.as_buffer()) | np.uint64(block) << (SECOND + BLOCK_BITS), np.frombuffer(counts.as_buffer(), dtype=np.float32)


def _united(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of many rows of one block, summed as they come: no more are held than the block has, and a bounded number."""
    waiting, size = [], 0
    for batch in batches:
        for keys, counts in _pairs_in(batch):
            waiting.append((keys, counts.astype(np.float64)))
            size += len(keys)
            if size > COUNT_PAIRS + len(waiting[0][0]):
                waiting = [_summed(*(np.concatenate(each) for each in zip(*waiting)))]
                size = len(waiting[0][0])
    return _summed(*(np.concatenate(each) for each in zip(*waiting)))


def _split(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first parts, second parts) of pairs."""
    return (keys >> SECOND).astype(np.int64), (keys & ((np.uint64(1) << SECOND) - np.uint64(1))).astype(np.int64)


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first.astype(np.uint64) << SECOND | second.astype(np.uint64)


def count_pairs(texts: DataFrame, following: Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """How often each slot followed each context, ordered by contexts (side 0) and by targets (side 1).

    ``following`` gives the (contexts, targets) of a column of texts, part by part.
    """
    def counted(waiting: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.unique(np.concatenate(waiting), return_counts=True)
        yield _rows(0, keys, counts)
        contexts, targets = _split(keys)
        yield _rows(1, *_summed(_joined(targets, contexts), counts))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for contexts, targets in following(batch["text"]):
                waiting.append(_joined(contexts, targets))
                size += len(targets)
                if size >= COUNT_PAIRS:
                    yield from counted(waiting)
                    waiting, size = [], 0
        if size:
            yield from counted(waiting)

    def unite(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _rows(key[0].as_py(), *_united(batches))

    return materialize(texts.select("text").mapInArrow(count, PAIRS).groupBy("side", "block").applyInArrow(unite, PAIRS), "word-pairs")


def fit_block(partners: np.ndarray, counts: np.ndarray, bounds: np.ndarray, start: np.ndarray, fixed: np.ndarray, noise: np.ndarray) -> np.ndarray:
    """Vectors of slots whose pairs lie between ``bounds``, from the partners' ``fixed`` vectors and those of drawn noise."""
    vectors, near = start.astype(np.float32), fixed[partners].astype(np.float32)
    row = np.repeat(np.arange(len(start)), np.diff(bounds))
    total = np.add.reduceat(counts, bounds[:-1])[:, None]
    mean, square = np.zeros_like(vectors), np.zeros_like(vectors)
    for step in range(1, STEPS + 1):
        odds = np.einsum("ij,ij->i", near, vectors[row]) - np.float32(np.log(NOISE))
        pull = np.add.reduceat(near * (counts / (1 + np.exp(np.clip(odds, -30, 30))))[:, None], bounds[:-1])
        taken = 1 / (1 + np.exp(-np.clip(vectors @ noise.T - np.float32(np.log(NOISE)), -30, 30)))
        slope = (pull - SHRINK * vectors) / total - taken @ noise * np.float32(NOISE / len(noise))
        mean += 0.2 * (slope - mean)
        square += 0.1 * (slope**2 - square)
        vectors += np.float32(0.2 * (1 - step / (STEPS + 1))) * (mean / (1 - 0.8**step)) / (np.sqrt(square / (1 - 0.9**step)) + 1e-9)
    return vectors


def _fit_pairs(keys: np.ndarray, counts: np.ndarray, start: np.ndarray, fixed: np.ndarray, noise: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(slots, their vectors) for sorted pairs, a bounded number of pairs at a time."""
    slots, partners = _split(keys)
    edges = np.append(np.flatnonzero(np.diff(slots, prepend=-1)), len(slots))
    first = 0
    while first < len(edges) - 1:
        last = max(int(np.searchsorted(edges, edges[first] + BLOCK_PAIRS, side="right")) - 1, first + 1)
        part, own = slice(edges[first], edges[last]), slots[edges[first:last]]
        yield own, fit_block(partners[part], counts[part].astype(np.float32), edges[first:last + 1] - edges[first], start[own], fixed, noise)
        first = last


VECTORS = "slot int, vector binary"


def _vector_rows(slots: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array([each.tobytes() for each in vectors.astype(np.float16)], pa.binary())],
                                      names=["slot", "vector"])


def _updated(start: np.ndarray, rows: DataFrame) -> np.ndarray:
    """``start`` with the vectors in ``rows``, of which there is at most one for each slot."""
    found, vectors = rows.toArrow(), start.copy()
    if len(found):
        vectors[found["slot"].to_numpy()] = np.frombuffer(b"".join(found["vector"].to_pylist()), dtype=np.float16).reshape(-1, WIDTH)
    return vectors


def _drawn(fixed: np.ndarray, often: np.ndarray, seed: int) -> np.ndarray:
    """Vectors of noise slots, drawn as ``often`` as they occur."""
    return fixed[np.random.default_rng(seed).choice(len(fixed), DRAWN, p=often / often.sum())].astype(np.float32)


def _fitted(pairs: DataFrame, side: int, start: np.ndarray, fixed: np.ndarray, often: np.ndarray, seed: int) -> np.ndarray:
    """``start`` with the vectors of one side's slots fitted anew."""
    noise = _drawn(fixed, often, seed)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in _pairs_in(batch):
                for slots, vectors in _fit_pairs(keys, counts, start, fixed, noise):
                    yield _vector_rows(slots, vectors)

    return _updated(start, pairs.where(F.col("side") == side).select("block", "pairs", "counts").mapInArrow(fit, VECTORS))


def _fitted_groups(pairs: DataFrame, group_of: np.ndarray, start: np.ndarray, fixed: np.ndarray, often: np.ndarray, seed: int) -> np.ndarray:
    """``start`` with the vectors of groups of targets fitted to the pairs of all their members."""
    noise = _drawn(fixed, often, seed)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in _pairs_in(batch):
                targets, contexts = _split(keys)
                yield _rows(1, *_summed(_joined(group_of[targets], contexts), counts))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for each in _fit_pairs(*_united(batches), start, fixed, noise):
            yield _vector_rows(*each)

    rows = pairs.where("side = 1").select("block", "pairs", "counts").mapInArrow(split, PAIRS)
    return _updated(start, rows.groupBy("block").applyInArrow(fit, VECTORS))


def similar_groups(vectors: np.ndarray) -> np.ndarray:
    """An order of the vectors in which each ``GROUP`` neighbours are similar: halves along the widest direction, again and again."""
    order, parts = np.arange(len(vectors)), [(0, len(vectors))]
    while parts:
        first, last = parts.pop()
        if last - first > GROUP:
            own = vectors[order[first:last]].astype(np.float32)
            half = -(-(last - first) // (2 * GROUP)) * GROUP
            order[first:last] = order[first:last][np.argpartition(own[:, own.var(axis=0).argmax()], half - 1)]
            parts += [(first, first + half), (first + half, last)]
    return order


def _log_sums(scores: np.ndarray) -> np.ndarray:
    top = scores.max(axis=1)
    return top + np.log(np.exp(scores - top[:, None]).sum(axis=1))


@dataclass(frozen=True)
class WordVectors:
    """Vectors of contexts, and of slots as targets in the order of their groups."""

    contexts: np.ndarray
    place: np.ndarray
    targets: np.ndarray
    bias: np.ndarray
    groups: np.ndarray
    group_bias: np.ndarray
    context_sums: np.ndarray

    def log_probabilities(self, context: np.ndarray, slot: np.ndarray) -> np.ndarray:
        """Log10 probability of each slot after its context, by one matrix product for each group."""
        pairs, again = np.unique(context * len(self.place) + slot, return_inverse=True)
        context, slot = np.divmod(pairs, len(self.place))
        place = self.place[slot]
        order = np.argsort(place, kind="stable")
        context, place = context[order], place[order]
        group = place // GROUP
        vectors = self.contexts[context].astype(np.float32)
        found = np.einsum("ij,ij->i", vectors, self.groups[group]) + self.group_bias[group] - self.context_sums[context]
        edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
        for first, last in zip(edges[:-1], edges[1:]):
            own = slice(int(group[first]) * GROUP, int(group[first]) * GROUP + GROUP)
            scores = vectors[first:last] @ self.targets[own].astype(np.float32).T + self.bias[own]
            found[first:last] += scores[np.arange(last - first), place[first:last] - own.start] - _log_sums(scores)
        out = np.empty(len(found))
        out[order] = found / np.log(10)
        return out[again]


def fit_word_vectors(pairs: DataFrame, often: np.ndarray, anchors: np.ndarray) -> WordVectors:
    """Vectors from the table of :func:`count_pairs`; slot ``i`` occurs ``often[i]`` > 0 times, and ``anchors`` are slots."""
    random = np.random.default_rng(0)
    contexts = np.zeros((CONTEXTS, WIDTH), dtype=np.float16)
    targets = random.normal(0, 0.5, (SLOTS, WIDTH)).astype(np.float16)
    # Every word has one context of each kind.
    seen = np.concatenate((often, often[anchors] * (often.sum() / often[anchors].sum())))
    for turn in range(TURNS):
        contexts = _fitted(pairs, 0, contexts, targets, often, 2 * turn)
        targets = _fitted(pairs, 1, targets, contexts, seen, 2 * turn + 1)

    order = similar_groups(targets)
    place = np.empty(SLOTS, dtype=np.int64)
    place[order] = np.arange(SLOTS)
    masses = often[order].reshape(-1, GROUP).sum(axis=1)
    start = (targets[order] * often[order][:, None]).reshape(-1, GROUP, WIDTH).sum(axis=1) / masses[:, None]
    groups = _fitted_groups(pairs, place // GROUP, start.astype(np.float16), contexts, seen, 2 * TURNS).astype(np.float32)
    group_bias = np.log(masses / masses.sum()).astype(np.float32)
    sums = np.concatenate([_log_sums(contexts[at:at + 4096].astype(np.float32) @ groups.T + group_bias) for at in range(0, CONTEXTS, 4096)])
    return WordVectors(contexts, place, targets[order], np.log(often[order] / often.sum()).astype(np.float32), groups, group_bias, sums)
