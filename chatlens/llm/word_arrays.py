"""Words of many texts at once, as numpy arrays over their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on together up to about so many bytes; a longer text is on its own.
SLICE_BYTES = 4_000_000
#: Words are hashed in blocks of so many, to bound the memory that a long text needs.
BLOCK_WORDS = 200_000

#: The bytes that separate words: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])

_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_CODES[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]
_CASED_CODES = np.random.default_rng(8).integers(1, 2**63, 256, dtype=np.uint64)
_POWERS = np.cumprod(np.full(1 << 16, 0x9E3779B97F4A7C15, dtype=np.uint64))


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive parts of a column of texts, each of bounded size."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        done = int(sizes[first - 1]) if first else 0
        last = max(int(np.searchsorted(sizes, done + SLICE_BYTES, side="right")), first + 1)
        yield texts.slice(first, last - first)
        first = last


def by_slices(function: Callable[[pa.Array], pa.Array], kind: pa.DataType) -> Callable[[pa.Array], pa.Array]:
    """A function of a column of texts that works through it in parts of bounded size."""
    def whole(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], kind), *(function(part).cast(kind) for part in text_slices(texts))])
    return whole


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(UTF-8 bytes of all texts, where each begins and the end); null texts are empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.empty(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


@dataclass(frozen=True)
class Words:
    """The words of several texts in order, from byte ``first`` to before byte ``last``.

    ``bounds`` tells with which word each text begins, and the end.
    """

    data: np.ndarray
    first: np.ndarray
    last: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, text_bounds: np.ndarray, separators: np.ndarray = WHITE, cuts: np.ndarray | None = None) -> Words:
        """Words are runs of bytes other than ``separators`` (a flag for each byte) within one text.

        ``cuts`` flags bytes of ``data`` at which another word begins.
        """
        white = separators[data]
        edges = text_bounds[:-1][text_bounds[1:] > text_bounds[:-1]]
        after, before = np.empty_like(white), np.empty_like(white)
        after[1:], before[:-1] = white[:-1], white[1:]
        after[edges] = True
        before[edges - 1] = True
        if cuts is not None:
            after |= cuts
            before[:-1] |= cuts[1:]
        first, last = np.flatnonzero(~white & after), np.flatnonzero(~white & before) + 1
        return cls(data, first, last, np.searchsorted(first, text_bounds))

    def hashes(self, length: int | None = None, cased: bool = False) -> np.ndarray:
        """A 64-bit hash of every word, or of its first ``length`` bytes; A-Z count as a-z unless ``cased``."""
        out = np.empty(len(self.first), dtype=np.uint64)
        powers = _POWERS if length is None else np.where(np.arange(len(_POWERS)) < length, _POWERS, np.uint64(0))
        codes = _CASED_CODES if cased else _CODES
        for at in range(0, len(out), BLOCK_WORDS):
            first, last = self.first[at:at + BLOCK_WORDS], self.last[at:at + BLOCK_WORDS]
            sizes = last - first
            starts = np.cumsum(sizes) - sizes
            place = np.arange(int(sizes.sum())) - np.repeat(starts, sizes)
            letters = self.data[place + np.repeat(first, sizes)]
            out[at:at + BLOCK_WORDS] = np.add.reduceat(codes[letters] * powers[place & 0xFFFF], starts)
        out ^= out >> np.uint64(32)
        out *= np.uint64(0xBF58476D1CE4E5B9)
        return out ^ (out >> np.uint64(29))


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` from each bound to the next."""
    sums = np.concatenate(([0], np.cumsum(values)))
    return sums[bounds[1:]] - sums[bounds[:-1]]
