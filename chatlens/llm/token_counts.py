"""Token counts of whole texts, however long they are.

A huge text is encoded in overlapping windows.  Two windows are joined at a
place in their overlap where both begin a token right after white space: a
tokenizer that drops white space must begin a token there in the whole text
too.  Where the overlap holds no such place it is widened.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.llm.piece_encoder import PieceEncoder
from chatlens.llm.word_arrays import by_slices

#: Texts with more characters are encoded in windows.
HUGE_TEXT = 20_000
WINDOW = 10_000
OVERLAP = 200
WHITE = " \t\n\v\f\r"


def _token_starts(tokenizer, text: str, begin: int, end: int) -> np.ndarray:
    """Where the tokens of ``text[begin:end]`` start in the text."""
    encoding = tokenizer.encode(text[begin:end], add_special_tokens=False)
    return np.array([start for start, _ in encoding.offsets], dtype=np.int64) + begin


def _common_boundary(text: str, left: np.ndarray, right: np.ndarray, begin: int, end: int) -> int | None:
    """The last place in ``text[begin + 1:end]`` after white space where both sides start a token."""
    common = np.intersect1d(left, right)
    for place in common[(common > begin) & (common < end)][::-1]:
        if text[place - 1] in WHITE:
            return int(place)
    return None


def count_in_windows(tokenizer, text: str, window: int = WINDOW, overlap: int = OVERLAP) -> int:
    """The number of tokens of ``text``, never encoding more than it must at once."""
    total, counted, end = 0, 0, min(window, len(text))
    left = _token_starts(tokenizer, text, 0, end)
    while end < len(text):
        width, boundary = overlap, None
        while boundary is None and width < end - counted:
            begin = end - width
            right_end = min(begin + window + width, len(text))
            right = _token_starts(tokenizer, text, begin, right_end)
            boundary = _common_boundary(text, left, right, begin, end)
            width *= 2
        if boundary is None:
            end = min(counted + 2 * (end - counted), len(text))
            left = _token_starts(tokenizer, text, counted, end)
            continue
        total += int(((left >= counted) & (left < boundary)).sum())
        counted, left, end = boundary, right, right_end
    return total + int((left >= counted).sum())


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Tokens of each text by a ``tokenizers`` JSON file whose tokenizer drops white space.

    A null or empty text has none.  No begin, end or other special tokens are
    added; special strings inside a text count as the library reads them.
    """

    def count(texts: pa.Array) -> pa.Array:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = PieceEncoder.shared(tokenizer_path)
        huge = pc.fill_null(pc.greater(pc.utf8_length(texts), HUGE_TEXT), False).to_numpy(zero_copy_only=False)
        counts = np.zeros(len(texts), dtype=np.int64)
        counts[~huge] = encoder.counts(texts.filter(pa.array(~huge)))
        for row in np.flatnonzero(huge):
            counts[row] = count_in_windows(encoder.tokenizer, texts[int(row)].as_py())
        return pa.array(counts, type=pa.int64())

    return F.arrow_udf(by_slices(count, pa.int64()), "long")(text)


def with_token_counts(documents: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Documents with ``n_bytes``, ``n_tokens`` and ``over_limit``; columns of these names are replaced.

    Repeated rows stay, each with its own counts.
    """
    counted = documents.withColumns({
        "n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"),
        "n_tokens": token_count(F.col("text"), tokenizer_path),
    })
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
