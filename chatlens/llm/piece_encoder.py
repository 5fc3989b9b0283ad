"""Fast exact encoding for tokenizers that drop white space and split words from punctuation.

Such a tokenizer never joins characters across ASCII white space, nor a letter
and a punctuation mark after it, so a text's ids are the ids of its pieces in
order.  Pieces repeat a lot; each distinct one is encoded by the tokenizer
library once per worker process and found by its 64-bit hash afterwards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from chatlens.llm.word_arrays import Words, text_bytes

#: Distinct pieces remembered by one worker process before its memory is reset; about 30 bytes each.
REMEMBERED_PIECES = 4_000_000

_BYTES = np.arange(256)
_LETTER_OR_DIGIT = np.array([chr(each).isalnum() and each < 128 for each in range(256)])
#: Apostrophes may belong to a contraction, and the marks of special strings to these.
_PUNCTUATION = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER_OR_DIGIT & ~np.isin(_BYTES, [ord(each) for each in "'<|>"])

_encoders: dict[str, PieceEncoder] = {}


def load_tokenizer(path: str):
    """The tokenizer of a ``tokenizers`` JSON file."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PieceEncoder:
    """Token ids of texts, piece by piece."""

    def __init__(self, path: str) -> None:
        self.tokenizer = load_tokenizer(path)
        self._reset()

    @classmethod
    def shared(cls, path: str) -> PieceEncoder:
        """One encoder per worker process and file."""
        if path not in _encoders:
            _encoders[path] = cls(path)
        return _encoders[path]

    def _reset(self) -> None:
        self._hashes = np.empty(0, dtype=np.uint64)
        self._first = np.empty(0, dtype=np.int64)
        self._count = np.empty(0, dtype=np.int64)
        self._ids = np.empty(0, dtype=np.uint32)

    def _learn(self, words: Words, new: np.ndarray, sample: np.ndarray) -> None:
        """Encode those of the sorted hashes ``new`` that were not seen before; ``sample`` tells a word for each."""
        place = np.searchsorted(self._hashes, new)
        missing = np.ones(len(new), dtype=bool)
        inside = place < len(self._hashes)
        missing[inside] = self._hashes[place[inside]] != new[inside]
        new, sample, place = new[missing], sample[missing], place[missing]
        if not len(new):
            return
        data = words.data.tobytes()
        texts = [data[first:last].decode() for first, last in zip(words.first[sample].tolist(), words.last[sample].tolist())]
        found = [encoding.ids for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        count = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        first = len(self._ids) + np.cumsum(count) - count
        self._ids = np.concatenate((self._ids, np.fromiter((each for ids in found for each in ids), dtype=np.uint32, count=int(count.sum()))))
        self._hashes = np.insert(self._hashes, place, new)
        self._first, self._count = np.insert(self._first, place, first), np.insert(self._count, place, count)

    def _find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(with which piece each text begins and the end, number of each piece)."""
        data, bounds = text_bytes(texts)
        cuts = np.zeros(len(data), dtype=bool)
        cuts[1:] = _PUNCTUATION[data[1:]] & _LETTER_OR_DIGIT[data[:-1]]
        words = Words.of(data, bounds, cuts=cuts)
        # Capitals matter in special strings alone.
        hashes = words.hashes(cased=b"<|" in data.tobytes())
        if len(self._hashes) > REMEMBERED_PIECES:
            self._reset()
        distinct, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
        self._learn(words, distinct, sample)
        return words.bounds, np.searchsorted(self._hashes, distinct)[which]

    def counts(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text; a null text has none."""
        bounds, pieces = self._find(texts)
        sums = np.concatenate(([0], np.cumsum(self._count[pieces])))
        return sums[bounds[1:]] - sums[bounds[:-1]]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, where each text's begin and the end)."""
        bounds, pieces = self._find(texts)
        count = self._count[pieces]
        ends = np.concatenate(([0], np.cumsum(count)))
        return self._ids[np.arange(ends[-1]) + np.repeat(self._first[pieces] - ends[:-1], count)], ends[bounds]
