"""Find benchmark passages in documents, also where some words were replaced.

Spaced seeds hash the words at fixed positions of a short window and ignore the
rest, so a replaced word at an ignored position doesn't hide a copy.  The two
seeds here have at least one undisturbed hit in any 13 aligned words of which
at most two differ.  Seeds of documents and benchmark items are joined, and the
words around every hit are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.llm.tables import materialize
from chatlens.llm.text_words import word_hashes

#: Positions that count in each seed; the others are ignored.
SEEDS = ("11010111", "11110011")
SPAN = 8
#: A passage is found where so many aligned words hold at most ``REPLACED`` different ones.
ALIGNED = 13
REPLACED = 2

#: The filter that documents are sifted with has a fixed size: 2^25 bits, in parts of 2^15.
FILTER_BITS = 25
PART_BITS = 15

_STEPS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93,
                   0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], dtype=np.uint64)

SEED_ROWS = "array<struct<seed:long,at:int>>"
REGIONS = f"array<struct<first:int,words:array<long>,seeds:{SEED_ROWS}>>"


def seed_hashes(words: np.ndarray) -> list[np.ndarray]:
    """For each seed, its hash at every position of ``words`` (64-bit word hashes)."""
    found = []
    for number, seed in enumerate(SEEDS):
        count = max(len(words) - SPAN + 1, 0)
        total = np.full(count, number + 1, dtype=np.uint64)
        for position, used in enumerate(seed):
            if used == "1":
                total += words[position:position + count] * _STEPS[position]
        found.append(total ^ (total >> np.uint64(31)))
    return found


def _rows(lists: pa.Array):
    """Each row of a list column as unsigned integers; nulls are empty."""
    values = lists.values.to_numpy(zero_copy_only=False).view(np.uint64)
    ends = lists.offsets.to_numpy(zero_copy_only=False)
    for first, last in zip(ends[:-1], ends[1:]):
        yield values[first:last]


def _all_seeds(words: pa.Array) -> pa.Array:
    return pa.array(
        [[{"seed": seed, "at": at} for hashes in seed_hashes(row) for at, seed in enumerate(hashes.view(np.int64).tolist())]
         for row in _rows(words)],
        type=pa.list_(pa.struct([("seed", pa.int64()), ("at", pa.int32())])))


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """A bit for each of two parts of every ``seed``: 4 MB however many there are."""
    parts = seeds.select(F.explode(F.array(
        F.col("seed").bitwiseAND((1 << FILTER_BITS) - 1),
        F.shiftrightunsigned("seed", FILTER_BITS).bitwiseAND((1 << FILTER_BITS) - 1))).alias("bit"))
    parts = parts.groupBy(F.shiftright("bit", PART_BITS).alias("part")).agg(
        F.bitmap_construct_agg(F.col("bit").bitwiseAND((1 << PART_BITS) - 1)).alias("bits"))
    bits = np.zeros((1 << FILTER_BITS - PART_BITS, 1 << PART_BITS), dtype=bool)
    for row in parts.toLocalIterator():
        bits[row["part"]] = np.unpackbits(np.frombuffer(row["bits"], dtype=np.uint8), bitorder="little")
    return np.packbits(bits, bitorder="little")


def _sifted(words: np.ndarray, bits: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each seed: (positions, hashes) that the filter lets through."""
    found = []
    for hashes in seed_hashes(words):
        at = np.arange(len(hashes))
        for shift in (0, FILTER_BITS):
            bit = (hashes[at] >> np.uint64(shift)) & np.uint64((1 << FILTER_BITS) - 1)
            at = at[(bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1]
        found.append((at, hashes[at].view(np.int64)))
    return found


def suspicious_regions(words: Column, bits: np.ndarray) -> Column:
    """The parts of a document around seeds that some benchmark item may share."""
    shared = bits

    @F.arrow_udf(REGIONS)
    def regions(lists: pa.Array) -> pa.Array:
        out = []
        for row in _rows(lists):
            sifted = _sifted(row, shared)
            at = np.concatenate([each for each, _ in sifted])
            seeds = np.concatenate([each for _, each in sifted])
            order = np.argsort(at, kind="stable")
            at, seeds, found = at[order], seeds[order], []
            for hits in np.split(np.arange(len(at)), np.flatnonzero(np.diff(at) > 2 * ALIGNED) + 1) if len(at) else []:
                first = max(int(at[hits[0]]) - ALIGNED, 0)
                last = int(at[hits[-1]]) + SPAN + ALIGNED
                found.append({
                    "first": first, "words": row[first:last].view(np.int64),
                    "seeds": [{"seed": seed, "at": place} for seed, place in zip(seeds[hits].tolist(), at[hits].tolist())]})
            out.append(found)
        return pa.array(out, type=pa.list_(pa.struct([
            ("first", pa.int32()), ("words", pa.list_(pa.int64())),
            ("seeds", pa.list_(pa.struct([("seed", pa.int64()), ("at", pa.int32())])))])))

    return regions(words)


def matching_stretch(document: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
    """(first word, words, equal words) of the passage shared when ``item`` lies at ``shift``, if there is one.

    The passage is all that ``ALIGNED`` aligned words with at most ``REPLACED``
    different ones cover.
    """
    begin, end = max(shift, 0), min(shift + len(item), len(document))
    if end - begin < ALIGNED:
        return None
    equal = document[begin:end] == item[begin - shift:end - shift]
    sums = np.concatenate(([0], np.cumsum(equal)))
    good = np.flatnonzero(sums[ALIGNED:] - sums[:-ALIGNED] >= ALIGNED - REPLACED)
    if not len(good):
        return None
    first, last = int(good[0]), int(good[-1]) + ALIGNED
    return begin + first, last - first, int(sums[last] - sums[first])


def _compare(documents: pa.Array, items: pa.Array, shifts: pa.Array) -> pa.Array:
    return pa.array(
        [stretch and dict(zip(("first_word", "n_words", "n_equal"), stretch))
         for stretch in map(matching_stretch, _rows(documents), _rows(items), shifts.to_pylist())],
        type=pa.struct([("first_word", pa.int32()), ("n_words", pa.int32()), ("n_equal", pa.int32())]))


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark passage: one row per ``doc_id`` and ``item_id``.

    ``first_word`` is where the longest shared passage starts in the document,
    ``n_words`` its length and ``n_equal`` how many of its words are equal.
    Words are compared in lower case.  Null texts, and items or documents under
    13 words, share nothing.  Repeated rows count once, other columns are
    ignored.
    """
    items = materialize(
        benchmark.select("item_id", word_hashes(F.col("text")).alias("item_words"))
        .where(F.size("item_words") >= ALIGNED).distinct()
        .withColumn("item", F.xxhash64("item_id", "item_words")), "benchmark-items")
    item_seeds = materialize(
        items.select("item", F.inline(F.arrow_udf(_all_seeds, SEED_ROWS)("item_words"))).withColumnRenamed("at", "item_at"), "benchmark-seeds")
    regions = materialize(
        documents.select("doc_id", F.inline(suspicious_regions(word_hashes(F.col("text")), seed_filter(item_seeds))))
        .withColumn("region", F.xxhash64("doc_id", "first", "words")), "suspicious-regions")

    alignments = (regions.select("region", "first", F.inline("seeds"))
                  .join(item_seeds, "seed")
                  .select("region", "item", (F.col("at") - F.col("item_at") - F.col("first")).alias("shift"))
                  .distinct())
    compare = F.arrow_udf(_compare, "struct<first_word:int,n_words:int,n_equal:int>")
    compared = (alignments.join(regions.drop("seeds").dropDuplicates(["region"]), "region")
                .join(items, "item")
                .withColumn("found", compare("words", "item_words", "shift"))
                .where(F.col("found").isNotNull()))
    longest = F.max(F.struct("found.n_words", "found.n_equal", (F.col("first") + F.col("found.first_word")).alias("first_word")))
    return (compared.groupBy("doc_id", "item_id").agg(longest.alias("longest"))
            .select("doc_id", "item_id", "longest.first_word", "longest.n_words", "longest.n_equal"))


def without_benchmark_text(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, unchanged.

    Rows are told apart by ``doc_id`` and text, so a row without an id, or with
    another one's, goes only for its own text.
    """
    row = F.xxhash64("doc_id", "text")
    found = materialize(benchmark_overlaps(documents.select(row.alias("doc_id"), "text"), benchmark)
                        .select(F.col("doc_id").alias("_found")).distinct(), "contaminated")
    return documents.join(found, row == F.col("_found"), "left_anti")
