"""Pack documents into as few token sequences of a fixed length as possible.

Documents are cut into pieces of at most one sequence.  Which lengths share a
sequence is a configuration linear program over the histogram of piece lengths:
multiplicative weights raise the price of lengths that are covered badly, and a
knapsack over the prices fills the next configuration.  The program's size
depends on the sequence length alone, so the corpus never passes through it.
"""

from __future__ import annotations

import os
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.llm.piece_encoder import PieceEncoder
from chatlens.llm.tables import materialize
from chatlens.llm.word_arrays import by_slices

END_OF_DOCUMENT = 0
#: Rounds of multiplicative weights; each covers an equal share of all pieces.
ROUNDS = 2
#: A configuration is filled from so many lengths, drawn anew each time.
PART = 32
#: The linear program places this share of the pieces at least.
PLANNED = 0.95
#: Pieces of one length are numbered within so many shares, so that no task gets all of a common length.
SHARES = 1024

PIECES = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"
PIECE_LISTS = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]))


def token_pieces(text: Column, tokenizer_path: str, capacity: int) -> Column:
    """A text's ids and one closing id, cut into pieces of at most ``capacity`` ids.

    Each piece has its number, the ids before it, its length and the CRC-32 of
    its ids as little-endian unsigned 32-bit integers.
    """

    def cut(texts: pa.Array) -> pa.Array:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        ids, bounds = PieceEncoder.shared(tokenizer_path).encode(texts)
        whole = memoryview(np.insert(ids, bounds[1:], END_OF_DOCUMENT).astype("<u4").tobytes())
        bounds = (bounds + np.arange(len(bounds))).tolist()
        table: list[tuple[int, int, int, int]] = []
        ends = [0]
        for first, last in zip(bounds[:-1], bounds[1:]):
            for number, at in enumerate(range(first, last, capacity)):
                end = min(at + capacity, last)
                table.append((number, at - first, end - at, zlib.crc32(whole[4 * at:4 * end])))
            ends.append(len(table))
        columns = np.array(table, dtype=np.int64).reshape(-1, 4).T
        pieces = pa.StructArray.from_arrays(
            [pa.array(columns[0], pa.int32()), *(pa.array(column) for column in columns[1:])],
            names=["piece", "start", "length", "ids_crc32"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces)

    return F.arrow_udf(by_slices(cut, PIECE_LISTS), PIECES)(text)


def dearest_filling(room: int, lengths: np.ndarray, most: np.ndarray, prices: np.ndarray) -> np.ndarray:
    """How many pieces of each length, at most so many, fill ``room`` at the highest total price.

    Dynamic programming over the filled room.  Several pieces of one length are
    offered in groups of 1, 2, 4 and so on, which add up to every number.
    """
    best, steps = np.zeros(room + 1), []
    for at, (length, left, price) in enumerate(zip(lengths.tolist(), most.tolist(), prices.tolist())):
        group, left = 1, min(left, room // length)
        while (number := min(group, left)) > 0:
            size = number * length
            with_group = best[:room + 1 - size] + number * price
            taken = with_group > best[size:]
            best[size:][taken] = with_group[taken]
            steps.append((at, number, size, taken))
            left, group = left - number, 2 * group
    filling = np.zeros(len(lengths), dtype=np.int64)
    for at, number, size, taken in reversed(steps):
        if room >= size and taken[room - size]:
            filling[at] += number
            room -= size
    return filling


def fractional_configurations(counts: np.ndarray, rounds: int = ROUNDS) -> list[tuple[float, np.ndarray]]:
    """An approximate solution of the linear program: (how often, configuration); every length is covered.

    Each round covers another equal share of every length.  The length that is
    covered worst leads a configuration, and a knapsack over others fills it.
    A length's price is its share of a sequence, times a weight that falls with
    its coverage.  Filling from a part of the lengths keeps the knapsack small.
    """
    random = np.random.default_rng(0)
    capacity, lengths = len(counts) - 1, np.flatnonzero(counts)
    # ``covered`` is the share of each length's pieces that configurations hold so far.
    needed, covered = counts[lengths].astype(float), np.zeros(len(lengths))
    found: dict[tuple[tuple[int, int], ...], float] = {}
    for due in np.arange(1, rounds + 1) / rounds:
        while (behind := covered < due - 1e-6).any():
            # Of equally covered lengths the longest leads.
            lead = int(np.argmax(np.where(behind, lengths - capacity * np.floor(covered * 64), -np.inf)))
            others = np.flatnonzero((covered < 1 - 1e-6) & (lengths <= capacity - lengths[lead]))
            part = np.unique(others[random.integers(len(others), size=PART)]) if len(others) > PART else others
            filling = dearest_filling(capacity - int(lengths[lead]), lengths[part], counts[lengths[part]] - (part == lead), lengths[part] * np.exp(due - covered[part]))
            used = {int(at): int(number) for at, number in zip(part, filling) if number}
            used[lead] = used.get(lead, 0) + 1
            often = min(((due if behind[at] else 1) - covered[at]) * needed[at] / number for at, number in used.items())
            for at, number in used.items():
                covered[at] += often * number / needed[at]
            configuration = tuple(sorted((int(lengths[at]), number) for at, number in used.items()))
            found[configuration] = found.get(configuration, 0.0) + often
    return [(often, _histogram(configuration, capacity)) for configuration, often in found.items()]


def _histogram(configuration: tuple[tuple[int, int], ...], capacity: int) -> np.ndarray:
    pieces = np.zeros(capacity + 1, dtype=np.int64)
    for length, number in configuration:
        pieces[length] = number
    return pieces


def rounded_configurations(counts: np.ndarray) -> tuple[list[tuple[int, np.ndarray]], np.ndarray]:
    """(whole configurations from the linear program, the pieces of each length that they leave).

    Of each configuration's number the whole part is taken, and then one more
    in the order of the remainders, as far as there are pieces.  The program is
    solved again for the pieces left over, until few remain.
    """
    left, plan = counts.copy(), []
    while left.sum() > counts.sum() * (1 - PLANNED):
        solution = sorted(fractional_configurations(left), key=lambda each: -each[0])
        whole = [(int(often + 1e-6), configuration) for often, configuration in solution]
        by_remainder = sorted(solution, key=lambda each: -((each[0] + 1e-6) % 1))
        for times, configuration in whole + [(1, configuration) for _, configuration in by_remainder]:
            used = np.flatnonzero(configuration)
            times = min(times, int((left[used] // configuration[used]).min()))
            if times:
                left[used] -= times * configuration[used]
                plan.append((times, configuration))
    return plan, left


def with_rooms_filled(plan: list[tuple[int, np.ndarray]], left: np.ndarray) -> tuple[list[tuple[int, np.ndarray]], np.ndarray]:
    """The plan with pieces that are left put where they fit best, longest first, and those that fit nowhere."""
    left, by_room = left.copy(), [[] for _ in range(len(left))]
    for times, configuration in plan:
        by_room[len(left) - 1 - int(configuration @ np.arange(len(left)))].append((times, configuration))
    for length in np.flatnonzero(left)[::-1].tolist():
        for room in range(length, len(left)):
            while by_room[room] and left[length]:
                times, configuration = by_room[room].pop()
                number = min(times, int(left[length]))
                left[length] -= number
                fuller = configuration.copy()
                fuller[length] += 1
                by_room[room - length].append((number, fuller))
                if times > number:
                    by_room[room].append((times - number, configuration))
    return [each for entries in by_room for each in entries], left


def greedy_configurations(left: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Pack the lengths that are left, longest first, always adding the longest that fits."""
    left, plan = left.copy(), []
    while left.any():
        room, configuration = len(left) - 1, np.zeros(len(left), dtype=np.int64)
        while room > 0 and len(fitting := np.flatnonzero(left[:room + 1] > configuration[:room + 1])):
            length = int(fitting[-1])
            number = min(room // length, int(left[length] - configuration[length]))
            configuration[length] += number
            room -= number * length
        used = configuration > 0
        times = int((left[used] // configuration[used]).min())
        left -= times * configuration
        plan.append((times, configuration))
    return plan


def packing_plan(counts: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Whole configurations that hold every piece once: (how often, pieces of each length).

    ``counts[n]`` pieces have length ``n``.  The linear program places at least
    the share ``PLANNED`` of them; the last few go where there is room, or are packed greedily.
    """
    plan, left = with_rooms_filled(*rounded_configurations(counts.astype(np.int64)))
    return plan + greedy_configurations(left)


@dataclass(frozen=True)
class Places:
    """Where the pieces of each length go; every entry covers a range of piece numbers."""

    keys: np.ndarray
    per_sequence: np.ndarray
    offset: np.ndarray
    first_sequence: np.ndarray

    #: Numbers of pieces of one length stay below this.
    RANGE = 1 << 50

    @classmethod
    def of(cls, plan: list[tuple[int, np.ndarray]]) -> Places:
        rows, sequence = [], 0
        taken: dict[int, int] = {}
        for times, configuration in plan:
            offset = 0
            for length in np.flatnonzero(configuration).tolist():
                number, first = int(configuration[length]), taken.get(length, 0)
                rows.append((length * cls.RANGE + first, number, offset, sequence))
                taken[length] = first + times * number
                offset += number * length
            sequence += times
        rows.sort()
        return cls(*np.array(rows, dtype=np.int64).reshape(-1, 4).T)

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(sequence, offset) of the pieces with these numbers among their length."""
        key = length * self.RANGE + number
        entry = np.searchsorted(self.keys, key, side="right") - 1
        turn, slot = np.divmod(key - self.keys[entry], self.per_sequence[entry])
        return self.first_sequence[entry] + turn, self.offset[entry] + slot * length


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Each piece lies wholly in one sequence, and the pieces of a sequence follow
    each other from offset 0 without gaps.  Rows are read more than once, so
    pass a written table.
    """
    shared = pieces.withColumn("_share", F.pmod(F.xxhash64(*pieces.columns), F.lit(SHARES)))
    sizes = shared.groupBy("length", "_share").agg(F.count("*").alias("_size"))
    before = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.withColumn("_first", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")

    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().toLocalIterator():
        counts[row["length"]] = row["count"]
    places = Places.of(packing_plan(counts))

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        found = places.find(length.to_numpy(zero_copy_only=False), number.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(each) for each in found], names=["sequence_id", "offset"])

    within = Window.partitionBy("length", "_share").orderBy(*pieces.columns)
    return (shared.withColumn("_number", F.row_number().over(within) - 1)
            .join(firsts, ["length", "_share"])
            .withColumn("_place", place(F.col("length"), F.col("_first") + F.col("_number")))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """One row per piece of each document, with its place in a sequence of ``capacity`` ids.

    Every row of ``documents`` is a document of its own, repeated rows too; a
    null or empty text is just its closing id.  Only ``doc_id`` is carried over.
    """
    pieces = documents.select(
        "doc_id", F.inline(token_pieces(F.col("text"), tokenizer_path, capacity)))
    return pack_pieces(materialize(pieces, "pieces"), capacity)
