"""Phrases whose words occur together more often than apart, mined shard by shard.

The corpus is dealt into a fixed number of shards, each spread over many tasks.
A phrase that is frequent in the corpus reaches its share of the support in at
least one shard, so the phrases that do so there are all that need counting:

1. Every shard is mined completely at the lowered support.  Phrases are short
   hashes here, since a false candidate costs little and loses nothing.
2. The shards' frequent hashes are united in a filter of bounded size.
3. All phrases that pass it are counted over the whole corpus, by their text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.llm.tables import join_evenly, materialize
from chatlens.llm.word_arrays import Words, text_bytes, text_slices

LONGEST = 4
SUPPORT = 30
SHARDS = 7
#: A phrase goes if a longer one has so many percent of its occurrences.
ABSORBED_PERCENT = 80
TOP = 2000
#: What a score of 1 is scaled to; a phrase whose parts never occur apart scores half of it.
SCALE = 2_000_000

#: Phrases are mined in blocks of about so many hashes and counted in blocks of so many words.
BLOCK_HASHES = 3_000_000
BLOCK_WORDS = 200_000
#: There is a bucket of hashes for so many bytes of text, at most 16 MB of hashes in each shard.
BUCKET_BYTES = 64_000_000
#: The filter has 16 bits for each candidate, and never more than these (32 MB).
FILTER_BITS = 1 << 28

WHITE_BYTES = [0x20, 0x09]
#: Bytes that end a piece: . , ; : ! ? and the line breaks from LF to CR.
PIECE_ENDS = np.isin(np.arange(256), [*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D])
SEPARATORS = PIECE_ENDS | np.isin(np.arange(256), WHITE_BYTES)

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(27))


class PieceWords:
    """The lower-case words of several texts, and which of them follow another one in the same piece."""

    def __init__(self, texts: pa.Array, groups: pa.Array):
        data, bounds = text_bytes(texts)
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
        self.words = Words.of(data, bounds, SEPARATORS)
        count = np.diff(self.words.bounds)
        piece = np.cumsum(PIECE_ENDS[data])[self.words.first] if len(data) else np.empty(0, dtype=np.int64)
        self.text = np.repeat(np.arange(len(texts)), count)
        self.follows = np.zeros(len(piece), dtype=bool)
        self.follows[1:] = (piece[1:] == piece[:-1]) & (self.text[1:] == self.text[:-1])
        dictionary = groups.dictionary_encode()
        seeds = [int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in dictionary.dictionary.to_pylist()]
        self.seeds = np.array(seeds, dtype=np.uint64)[dictionary.indices.to_numpy(zero_copy_only=False)][self.text]

    def phrases(self) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(length, first word, whether a phrase begins at each word from there, its hash), in blocks of words."""
        hashes = self.words.hashes()
        for at in range(0, len(hashes), BLOCK_WORDS):
            own = hashes[at:at + BLOCK_WORDS + LONGEST - 1]
            follows = self.follows[at:at + len(own)]
            whole, total = np.ones(len(own), dtype=bool), _mixed(own ^ self.seeds[at:at + len(own)])
            for length in range(1, LONGEST + 1):
                if length > 1:
                    whole = whole[:-1] & follows[length - 1:]
                    total = _mixed(total[:-1] * _MIX + own[length - 1:])
                yield length, at, whole[:BLOCK_WORDS], total[:BLOCK_WORDS]
                if len(total) < 2:
                    break

    def texts_of(self, first: np.ndarray, length: np.ndarray) -> pa.Array:
        """The phrases of so many words from these words on, joined by single spaces."""
        number = np.repeat(first - (np.cumsum(length) - length), length) + np.arange(int(length.sum()))
        begin, size = self.words.first[number], self.words.last[number] - self.words.first[number]
        ends = np.cumsum(size + 1)
        place = np.arange(int(ends[-1]) if len(ends) else 0) - np.repeat(ends - size - 1, size + 1)
        letters = self.words.data[np.minimum(place + np.repeat(begin, size + 1), len(self.words.data) - 1)]
        letters[ends - 1] = 32
        # Every phrase ends with one space too many, which the next one's offset can't skip; so it is cut out.
        last = ends[np.cumsum(length) - 1] - 1
        letters = np.delete(letters, last)
        offsets = np.concatenate(([0], last - np.arange(len(last))))
        return pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters.astype(np.uint8)))


def local_support(support: int, shards: int) -> int:
    """What a phrase with ``support`` occurrences reaches in at least one of the shards."""
    return (support - 1) // shards + 1


def _buckets_of(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Sorted keys of 32 bits and a bucket's number above them, by bucket."""
    edges = np.searchsorted(keys, np.arange(buckets + 1, dtype=np.uint64) << np.uint64(32))
    for bucket in np.flatnonzero(np.diff(edges)).tolist():
        yield bucket, keys[edges[bucket]:edges[bucket + 1]].astype(np.uint32)


def _hash_shards(buckets: int, support: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """All phrases of a task's shard as 32-bit hashes by bucket, each as often as it occurs, or ``support`` times."""
    shift = np.uint64(32 - buckets.bit_length() + 1)

    def packed(keys: list[np.ndarray]) -> pa.RecordBatch:
        values, times = np.unique(np.concatenate(keys), return_counts=True)
        rows = list(_buckets_of(np.repeat(values, np.minimum(times, support)), buckets))
        shard = TaskContext.get().partitionId() % SHARDS
        return pa.RecordBatch.from_arrays([
            pa.array([shard] * len(rows), pa.int32()), pa.array([bucket for bucket, _ in rows], pa.int32()),
            pa.array([each.tobytes() for _, each in rows], pa.binary())], names=["shard", "bucket", "hashes"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for texts, groups in _slices(batch):
                for _, _, whole, hashes in PieceWords(texts, groups).phrases():
                    waiting.append(hashes[whole] >> shift)
                    size += len(waiting[-1])
                    if size >= BLOCK_HASHES:
                        yield packed(waiting)
                        waiting, size = [], 0
        if size:
            yield packed(waiting)

    return hashed


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, pa.Array]]:
    at = 0
    for texts in text_slices(batch["text"]):
        yield texts, batch["lang"].slice(at, len(texts))
        at += len(texts)


def _frequent_hashes(least: int) -> Callable[[pa.Table], pa.Table]:
    """The hashes that one shard holds so often, of one bucket."""
    def mine(shard: pa.Table) -> pa.Table:
        hashes = np.sort(np.concatenate([np.frombuffer(each.as_buffer(), dtype=np.uint32) for each in shard["hashes"]]))
        # A hash occurs ``least`` times where the one so many places on is the same.
        frequent = np.unique(hashes[:len(hashes) - least + 1][hashes[:len(hashes) - least + 1] == hashes[least - 1:]]) if len(hashes) >= least else hashes[:0]
        return pa.table({"bucket": shard["bucket"][:1], "hashes": pa.array([frequent.tobytes()], pa.binary()), "size": pa.array([len(frequent)], pa.int64())})
    return mine


def candidate_filter(mined: DataFrame, buckets: int) -> np.ndarray:
    """One bit for each range of hashes, packed in bytes: set if any shard has a frequent hash there."""
    size = mined.agg(F.coalesce(F.sum("size"), F.lit(0))).head()[0]
    bits = max(min(1 << (16 * size).bit_length(), FILTER_BITS), 8 * buckets)
    width = bits // buckets
    shift = np.uint32(32 - width.bit_length() + 1)

    def unite(bucket: pa.Table) -> pa.Table:
        flags = np.zeros(width, dtype=bool)
        for each in bucket["hashes"]:
            flags[np.frombuffer(each.as_buffer(), dtype=np.uint32) >> shift] = True
        return pa.table({"bucket": bucket["bucket"][:1], "flags": pa.array([np.packbits(flags).tobytes()], pa.binary())})

    packed = np.zeros((buckets, width // 8), dtype=np.uint8)
    for row in mined.where("size > 0").groupBy("bucket").applyInArrow(unite, "bucket int, flags binary").toLocalIterator():
        packed[row["bucket"]] = np.frombuffer(row["flags"], dtype=np.uint8)
    return packed.ravel()


def _count_candidates(filter_bytes: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often a task's texts hold each phrase that passes the filter; the empty phrase counts all words."""
    shift = np.uint64(64 - (8 * len(filter_bytes)).bit_length() + 1)

    def passes(hashes: np.ndarray) -> np.ndarray:
        place = hashes >> shift
        return (filter_bytes[place >> np.uint64(3)] >> (np.uint8(7) - (place & np.uint64(7)).astype(np.uint8))) & 1 == 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, groups in _slices(batch):
                words = PieceWords(texts, groups)
                all_words = pa.table({"lang": groups, "n": np.diff(words.words.bounds)}).group_by("lang").aggregate([("n", "sum")])
                yield pa.RecordBatch.from_arrays(
                    [all_words["lang"].combine_chunks(), pa.array([""] * len(all_words), pa.string()), all_words["n_sum"].combine_chunks()], names=["lang", "phrase", "n"])
                found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
                kept = np.empty(0, dtype=bool)
                for length, at, whole, hashes in words.phrases():
                    # Both shorter phrases in a frequent one are frequent.
                    shorter = whole if length == 1 else whole & kept[:len(whole)] & np.append(kept[1:], True)[:len(whole)]
                    kept = shorter.copy()
                    kept[shorter] = passes(hashes[shorter])
                    first = np.flatnonzero(kept)
                    found.append((hashes[first], first + at, np.full(len(first), length)))
                    if length == LONGEST:
                        yield _phrase_counts(words, groups, found)
                        found = []
                if found:
                    yield _phrase_counts(words, groups, found)

    return count


def _phrase_counts(words: PieceWords, groups: pa.Array, found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    hashes, first, length = (np.concatenate(each) for each in zip(*found))
    _, sample, times = np.unique(hashes, return_index=True, return_counts=True)
    return pa.RecordBatch.from_arrays([
        groups.take(pa.array(words.text[first[sample]])), words.texts_of(first[sample], length[sample]), pa.array(times, pa.int64())],
        names=["lang", "phrase", "n"])


def frequent_phrases(documents: DataFrame, support: int = SUPPORT) -> DataFrame:
    """(lang, phrase, n) of every phrase of one to four words with at least ``support`` occurrences in its language.

    The empty phrase stands for all words of a language.  A null language is
    ``und``; texts that are null or empty have no phrases.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).head()[0]
    buckets = 1 << max(4, (size // BUCKET_BYTES).bit_length())
    least = local_support(support, SHARDS)
    mined = materialize(
        texts.mapInArrow(_hash_shards(buckets, least), "shard int, bucket int, hashes binary")
        .groupBy("shard", "bucket").applyInArrow(_frequent_hashes(least), "bucket int, hashes binary, size long"), "local-phrases")
    counted = texts.mapInArrow(_count_candidates(candidate_filter(mined, buckets)), "lang string, phrase string, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= support) | (F.col("phrase") == ""))


def _words_between(words: Column, first: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(words, first, length), " ")


def _with_count(rows: DataFrame, counts: DataFrame, part: str, name: str) -> DataFrame:
    """Add how often the phrase in column ``part`` occurs; a common word is part of many phrases."""
    return join_evenly(rows, counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part], "phrase")


def collocations(documents: DataFrame, support: int = SUPPORT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of every language whose words belong together most.

    ``documents`` has ``lang`` and ``text``.  Words are separated by spaces and
    tabs, A-Z count as a-z, and no phrase goes beyond one of ``.,;:!?`` or a line
    break.  Phrases have two to four words and occur ``a`` >= ``support`` times.
    A cut splits a phrase into two parts that occur ``l`` and ``r`` times; its
    score is a / (l + r), in whole parts of ``SCALE``.  A phrase has the score
    of its weakest cut, the first of equal ones.  Phrases that mostly occur
    inside one longer phrase are left out.  ``rank`` orders a language's phrases
    by score, ``a`` and text; ``n`` counts its words.  Repeated rows count each
    time.  Without frequent phrases there are no rows.
    """
    counts = materialize(frequent_phrases(documents, support), "frequent-phrases")
    words = F.split("phrase", " ")
    phrases = counts.where("phrase LIKE '% %'").select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.size("words") - length + 1), lambda first: _words_between(F.col("words"), first, length))))
    longer = (phrases.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    alone = phrases.join(longer, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {ABSORBED_PERCENT} * a")

    cuts = alone.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _words_between(F.col("words"), 1, F.col("k")).alias("left"),
        _words_between(F.col("words"), F.col("k") + 1, F.size("words")).alias("right"))
    parts = _with_count(_with_count(cuts, counts, "left", "l"), counts, "right", "r")
    # Decimals, since the product may exceed 64 bits.
    score = F.expr(f"CAST(a AS DECIMAL(20, 0)) * {SCALE} DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    weakest = parts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
