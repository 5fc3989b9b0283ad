"""Turn texts into fill-in-the-middle examples: a model sees both ends and learns the middle.

A text is cut at two places that are counted in units, either characters or
words.  A Fenwick tree over fixed blocks of the text's bytes holds how many units
and how many code points begin in each block.  Descending it finds the block of
a cut in a few steps, and only that block is searched for the exact byte.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.llm.word_arrays import WHITE, text_bytes, text_slices

BLOCK_BYTES = 1024
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of a hundred texts so many stay as they are, and of a hundred others so many begin with their suffix.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

CUT = pa.struct([("n", pa.int64()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()),
                 ("prefix", pa.string()), ("middle", pa.string()), ("suffix", pa.string())])
CUT_SCHEMA = "struct<n:long,prefix_chars:long,middle_chars:long,prefix:string,middle:string,suffix:string>"


def character_begins(data: np.ndarray) -> np.ndarray:
    """Which UTF-8 bytes begin a code point."""
    return (data & 0xC0) != 0x80


def word_begins(data: np.ndarray) -> np.ndarray:
    """Which bytes begin a word; the white space after a word belongs to it, and what precedes the first one to the first."""
    white = WHITE[data]
    begins = ~white
    begins[1:] &= white[:-1]
    first = np.flatnonzero(begins)[:1]
    if len(first):
        begins[first] = False
        begins[0] = True
    return begins


UNITS: dict[str, Callable[[np.ndarray], np.ndarray]] = {"characters": character_begins, "words": word_begins}


class BlockTree:
    """A Fenwick tree of how many units and code points begin in each block of a text."""

    def __init__(self, data: np.ndarray, units: np.ndarray, block: int = BLOCK_BYTES):
        self.units, self.characters, self.block = units, character_begins(data), block
        starts = np.arange(0, len(data), block)
        counts = np.zeros((len(starts) + 1, 2), dtype=np.int64)
        if len(starts):
            counts[1:, 0] = np.add.reduceat(self.units, starts, dtype=np.int64)
            counts[1:, 1] = np.add.reduceat(self.characters, starts, dtype=np.int64)
        # Entry i sums the last (i & -i) blocks up to block i.
        sums = np.cumsum(counts, axis=0)
        places = np.arange(len(sums))
        self.tree = (sums - sums[places - (places & -places)]).tolist()
        self.total = int(sums[-1, 0])

    def boundary(self, unit: int) -> tuple[int, int]:
        """(byte at which this unit begins, code points before it); the number of all units gives the text's end."""
        at = units = characters = 0
        step = 1 << (len(self.tree) - 1).bit_length()
        while step:
            after = at + step
            if after < len(self.tree) and units + self.tree[after][0] <= unit:
                at = after
                units += self.tree[after][0]
                characters += self.tree[after][1]
            step >>= 1
        first = at * self.block
        inside = np.flatnonzero(self.units[first:first + self.block])
        if unit - units < len(inside):
            place = first + int(inside[unit - units])
        else:
            place = len(self.units)
        return place, characters + int(np.count_nonzero(self.characters[first:place]))


def cut_texts(texts: pa.Array, first: pa.Array, second: pa.Array, unit: str, block: int = BLOCK_BYTES) -> pa.Array:
    """Each text's number of units and its three parts, cut after ``first`` % (n + 1) and ``second`` % (n + 1) units."""
    data, bounds = text_bytes(texts)
    rows = []
    for at, low, high in zip(range(len(texts)), first.to_pylist(), second.to_pylist()):
        own = data[bounds[at]:bounds[at + 1]]
        tree = BlockTree(own, UNITS[unit](own) if len(own) else np.empty(0, dtype=bool), block)
        (begin, before), (end, through) = (tree.boundary(each) for each in sorted((low % (tree.total + 1), high % (tree.total + 1))))
        whole = own.tobytes()
        rows.append((tree.total, before, through - before, *(part.decode() for part in (whole[:begin], whole[begin:end], whole[end:]))))
    return pa.array([dict(zip(CUT.names, row)) for row in rows], CUT)


def _random_numbers(document: Column, seed: int) -> list[Column]:
    """Four unsigned 32-bit numbers that follow from a document's id and the seed alone; a null id counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(document.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]


def with_fill_in_middle(documents: DataFrame, unit: str = "characters", seed: int = 1) -> DataFrame:
    """Add ``form``, ``example``, ``n``, ``prefix_chars`` and ``middle_chars``; columns of these names are replaced.

    ``n`` is the number of units.  ``form`` tells what ``example`` holds:
    ``psm`` the marked prefix, suffix and middle, ``spm`` the suffix first, and
    ``plain`` the text itself.  Texts that are empty or hold a marker are plain,
    and so is one in ten others.  Cuts and forms follow from ``seed`` and
    ``doc_id``, so repeated runs agree, and rows with equal ids are cut alike.
    The lengths of the parts are in code points, and null for plain texts.  A
    null text counts as empty.
    """
    def cut(batch: pa.Array) -> pa.Array:
        done, parts = 0, []
        for texts in text_slices(batch.field("text")):
            parts.append(cut_texts(texts, *(batch.field(name).slice(done, len(texts)) for name in ("low", "high")), unit))
            done += len(texts)
        return pa.concat_arrays([pa.array([], CUT), *parts])

    names = ["form", "example", "n", "prefix_chars", "middle_chars"]
    kept = [name for name in documents.columns if name not in names]
    low, high, plain, order = _random_numbers(F.col("doc_id"), seed)
    text = F.coalesce("text", F.lit(""))
    marked = F.greatest(*[F.instr(text, mark) for mark in (PREFIX, SUFFIX, MIDDLE)]) > 0
    form = (F.when((text == "") | marked | (plain % 100 >= 100 - PLAIN_PERCENT), "plain")
            .when(order % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm"))
    cutter = F.arrow_udf(cut, CUT_SCHEMA)(F.struct(text.alias("text"), low.alias("low"), high.alias("high")))
    example = (F.when(F.col("form") == "plain", text)
               .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), "_cut.prefix", F.lit(SUFFIX), "_cut.suffix", F.lit(MIDDLE), "_cut.middle"))
               .otherwise(F.concat(F.lit(SUFFIX), "_cut.suffix", F.lit(PREFIX), "_cut.prefix", F.lit(MIDDLE), "_cut.middle")))
    length = {name: F.when(F.col("form") != "plain", F.col(f"_cut.{name}")).alias(name) for name in ("prefix_chars", "middle_chars")}
    return (documents.select(*kept, form.alias("form"), cutter.alias("_cut"))
            .select(*kept, "form", example.alias("example"), "_cut.n", *length.values()))


def restored_text(example: Column, form: Column) -> Column:
    """The text that an example was made of."""
    def between(begin: str, end: str) -> Column:
        return F.split_part(F.split_part(example, F.lit(begin), F.lit(2)), F.lit(end), F.lit(1))

    middle = F.split_part(example, F.lit(MIDDLE), F.lit(2))
    return (F.when(form == "plain", example)
            .when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .otherwise(F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))))
