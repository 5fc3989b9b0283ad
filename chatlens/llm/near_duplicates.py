"""Documents whose sets of five-word shingles are similar, by a forest of MinHash tries.

Each tree of the forest labels every document with a MinHash signature of its
own.  Labels are strings of bytes, so those below one node of the trie are those
with one prefix.  Documents that share a long prefix in some tree are compared
exactly first.  The similarities found tell how many links such prefixes miss.
Prefixes are shortened, and documents that meet only then are compared, until
the wanted share of links is found.  No prefix gets shorter than it must be for
a pair at the threshold to meet with that probability.

Equal sets are one entry of the forest, however many copies a text has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.llm.components import connected_components
from chatlens.llm.tables import materialize
from chatlens.llm.text_words import word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 12
LONGEST_PREFIX = 8
RECALL = 0.998
#: Bytes of a label for each value of a signature.
VALUE_BYTES = 2
#: Documents with a link at the threshold that are assumed besides those found, so that a few strong links end no search.
ASSUMED = 10
#: Nodes that lie together are compared in blocks of about so many shingles.
BLOCK_SHINGLES = 400_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(20).integers(1, 2**63, TREES * LONGEST_PREFIX, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SET_FACTORS = _FACTORS[:2]

SETS = "struct<node:binary,size:int,labels:array<binary>>"


def meeting_chance(similarity: float, length: int) -> float:
    """How likely two sets of this similarity share a prefix of this length in some tree."""
    return 1 - (1 - similarity**length) ** TREES


def shortest_prefix(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """The longest prefix at which pairs of this similarity meet with probability ``recall``."""
    length = LONGEST_PREFIX
    while length > 1 and meeting_chance(similarity, length) < recall:
        length -= 1
    return length


def next_length(weakest: dict[float, int], length: int, similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """The longest prefix that finds the wanted share of links; ``length`` itself if that does.

    ``weakest`` counts documents by the similarity of the weakest link that
    prefixes of ``length`` found.  Each stands for all such documents, found or not.
    """
    expected = {each: count / meeting_chance(each, length) for each, count in weakest.items()}
    expected[similarity] = expected.get(similarity, 0) + ASSUMED
    shortest = shortest_prefix(similarity, recall)
    while length > shortest and sum(n * meeting_chance(each, length) for each, n in expected.items()) < recall * sum(expected.values()):
        length -= 1
    return length


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(27))


def shingle_sets(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(shingles of all texts, where each text's begin and the end), from word hashes.

    A text's shingles are distinct and sorted.  A text under five words has one
    shingle of all its words, an empty one has none.
    """
    values = lists.values.to_numpy(zero_copy_only=False).view(np.uint64)
    ends = lists.offsets.to_numpy(zero_copy_only=False)
    sets = []
    for first, last in zip(ends[:-1], ends[1:]):
        words = values[first:last]
        width = min(SHINGLE_WORDS, len(words))
        count = len(words) - width + 1 if width else 0
        total = np.full(count, width, dtype=np.uint64)
        for position in range(width):
            total = total * _MIX + words[position:position + count]
        sets.append(np.unique(_mixed(total)))
    bounds = np.concatenate(([0], np.cumsum([len(each) for each in sets], dtype=np.int64)))
    return np.concatenate(sets) if sets else np.empty(0, dtype=np.uint64), bounds


def _per_text(function, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``function.reduceat`` over each text's shingles; empty texts give 0."""
    out = np.zeros(len(bounds) - 1, dtype=np.uint64)
    filled = bounds[1:] > bounds[:-1]
    if filled.any():
        out[filled] = function.reduceat(shingles, bounds[:-1][filled])
    return out


def text_sets(words: Column) -> Column:
    """A text's node (a 128-bit hash of its set), its number of shingles and its label in each tree."""

    @F.arrow_udf(SETS)
    def describe(lists: pa.Array) -> pa.Array:
        shingles, bounds = shingle_sets(lists)
        node = np.stack([_per_text(np.add, _mixed(shingles * factor), bounds) for factor in _SET_FACTORS], axis=1)
        values = np.stack([_mixed(_per_text(np.minimum, shingles * factor, bounds)) >> np.uint64(64 - 8 * VALUE_BYTES) for factor in _FACTORS], axis=1)
        labels = values.astype(f"<u{VALUE_BYTES}").view(f"V{VALUE_BYTES * LONGEST_PREFIX}").ravel()
        return pa.StructArray.from_arrays([
            pa.array([row.tobytes() for row in node], pa.binary()),
            pa.array(np.diff(bounds), pa.int32()),
            pa.ListArray.from_arrays(np.arange(len(lists) + 1, dtype=np.int32) * TREES, pa.array([label.tobytes() for label in labels], pa.binary())),
        ], names=["node", "size", "labels"])

    return describe(words)


def _shingles(lists: pa.Array) -> pa.Array:
    shingles, bounds = shingle_sets(lists)
    return pa.ListArray.from_arrays(bounds.astype(np.int32), shingles.view(np.int64))


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of ``sets`` share."""
    sizes = np.array([len(each) for each in sets])
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = times[column] > 1
    row, column = row[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float64)
    width = max(8_000_000 // len(sets), 1)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        begin, end = np.searchsorted(column, [first, first + width])
        has = np.zeros((len(sets), min(width, int(column[-1]) + 1 - first)), dtype=np.float32)
        has[row[begin:end], column[begin:end] - first] = 1
        common += has @ has.T
    return common


def _least_linked(nodes: list[bytes], left: np.ndarray, right: np.ndarray) -> list[bytes]:
    """For each node the least node that links lead to."""
    order = sorted(range(len(nodes)), key=nodes.__getitem__)
    rank = np.empty(len(nodes), dtype=np.int64)
    rank[order] = np.arange(len(nodes))
    least = rank.copy()
    while True:
        before = least.copy()
        np.minimum.at(least, left, before[right])
        np.minimum.at(least, right, before[left])
        if (least == before).all():
            return [nodes[order[each]] for each in least]


LINKED = "node binary, links long, other binary, weakest double"


def _by_tree(rows: list[list[dict]]) -> np.ndarray:
    """Each row's prefix in each tree, 0 where it has none."""
    prefixes = np.zeros((len(rows), TREES), dtype=np.int64)
    for at, places in enumerate(rows):
        for place in places:
            prefixes[at, place["tree"]] = place["prefix"]
    return prefixes


def _first_common(prefixes: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The first prefix that each pair of rows shares, 0 if there is none."""
    common = np.zeros(len(left), dtype=np.int64)
    for tree in prefixes.T:
        common = np.where((common == 0) & (tree[left] == tree[right]), tree[left], common)
    return common


def _link_block(similarity: float):
    """A function that compares the nodes of one group of blocks, and counts pairs that meet here first."""

    def link(group: pa.Table) -> pa.Table:
        rows = {row["node"]: row for row in group.to_pylist()}
        nodes = list(rows)
        sets = [np.array(rows[node]["shingles"], dtype=np.int64) for node in nodes]
        own, block, copies = (np.array([rows[node][name] for node in nodes]) for name in ("prefix", "block", "copies"))
        sizes = np.array([len(each) for each in sets])
        common = common_shingles(sets)
        enough = common * (1 + similarity) >= similarity * (sizes[:, None] + sizes[None, :]) - 1e-6
        if len(set(block.tolist())) > 1:
            enough &= block[:, None] != block[None, :]
        elif len(nodes) and rows[nodes[0]]["across"]:
            enough[:] = False
        left, right = np.nonzero(np.triu(enough, 1))
        new = _first_common(_by_tree([rows[node]["places"] for node in nodes]), left, right) == own[left]
        new &= _first_common(_by_tree([rows[node]["compared"] for node in nodes]), left, right) == 0
        left, right = left[new], right[new]
        links = np.zeros(len(nodes), dtype=np.int64)
        np.add.at(links, left, copies[right])
        np.add.at(links, right, copies[left])
        weakest = np.full(len(nodes), np.inf)
        alike = common[left, right] / (sizes[left] + sizes[right] - common[left, right])
        np.minimum.at(weakest, left, alike)
        np.minimum.at(weakest, right, alike)
        linked = np.flatnonzero(links)
        return pa.table({"node": pa.array(nodes, pa.binary()), "links": links, "other": pa.array(_least_linked(nodes, left, right), pa.binary()),
                         "weakest": weakest}).take(linked)

    return link


def similar_documents(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents whose shingle sets have at least
    this Jaccard similarity, copies of a text included.  Links join documents
    to classes; ``class_id`` is the least ``doc_id`` of a class, the document's
    own where it has no links.  Words are compared in lower case.  A text under
    five words is one shingle, so it is linked to equal texts alone.  Null and
    empty texts have no words and no links.  Repeated rows are copies.
    """
    described = materialize(
        documents.select("doc_id", F.xxhash64("text").alias("text_hash"),
                         text_sets(word_hashes(F.col("text"))).alias("set"))
        .select("doc_id", "text_hash", "set.*"), "shingle-sets")
    filled = described.where("size > 0")
    nodes = materialize(
        filled.groupBy("node").agg(
            F.count("*").alias("copies"), F.min("doc_id").alias("least_id"), F.first("size").alias("size"),
            F.min(F.struct("doc_id", "text_hash")).alias("sample"), F.first("labels").alias("labels")), "sets")

    linked = _linked_nodes(documents, nodes, similarity)
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    classes = connected_components(linked.select("node", "other"))
    members = nodes.select("node", "copies", "least_id").join(links, "node", "left").join(classes, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    least = members.groupBy("component").agg(F.min("least_id").alias("class_id"))
    found = members.join(least, "component").select(
        "node", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    with_words = filled.select("doc_id", "node").join(found, "node").select("doc_id", "class_id", "n_links")
    return with_words.unionByName(
        described.where("size = 0").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links")))


def _prefix(length: int) -> Column:
    """The node of the trie that a label lies below at this depth."""
    return F.xxhash64("tree", F.substring("label", 1, VALUE_BYTES * length))


def _forest(nodes: DataFrame, length: int) -> DataFrame:
    """Nodes that share a prefix of this length with others, and their labels in the trees where they do."""
    labels = nodes.select("node", F.posexplode("labels").alias("tree", "label")).withColumn("prefix", _prefix(length))
    shared = labels.groupBy("prefix").agg(F.count("*").alias("members")).where("members > 1").select("prefix")
    return materialize(
        labels.join(shared, "prefix").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("tree", "label"))).alias("labels"))
        .join(nodes.select("node", "size", "copies", "sample"), "node"), "forest")


def _linked_nodes(documents: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """Links of each node, and a smaller node that they lead to, in one row or more for each node with links."""
    forest = _forest(nodes, shortest_prefix(similarity))
    # The corpus is searched for their texts once, not for each length.
    texts = materialize(
        documents.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"), "text")
        .join(forest.select("node", "sample"), F.col("_id").eqNullSafe(F.col("sample.doc_id")) & (F.col("_hash") == F.col("sample.text_hash")))
        .select("node", "text"), "forest-texts")
    length, compared, linked = LONGEST_PREFIX, None, None
    while length != compared:
        found = materialize(_new_links(texts, forest, length, compared, similarity), "links")
        linked = found if linked is None else linked.unionByName(found)
        weakest = linked.groupBy("node").agg(F.min("weakest").alias("weakest")).groupBy(F.round("weakest", 2).alias("weakest")).count()
        length, compared = next_length({row["weakest"]: row["count"] for row in weakest.collect()}, length, similarity), length
    return linked


def _new_links(texts: DataFrame, forest: DataFrame, length: int, compared: int | None, similarity: float) -> DataFrame:
    """Links of pairs that share a prefix of this length, but none of the longer length that was ``compared`` before."""
    places = forest.select("node", "size", F.inline("labels")).withColumn("prefix", _prefix(length))
    known = F.lit(False) if compared is None else F.min(_prefix(compared)) == F.max(_prefix(compared))
    shared = places.groupBy("prefix").agg(
        F.count("*").alias("members"), F.bit_xor(F.xxhash64("node")).alias("who"), F.sum("size").alias("size"), known.alias("known"))
    # The same nodes often meet in several trees; they are compared in one.
    shared = (shared.where("members > 1 AND NOT known").groupBy("members", "who")
              .agg(F.min(F.struct("prefix", "size")).alias("kept"))
              .select("kept.prefix", F.ceil(F.col("kept.size") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    before = F.lit(None) if compared is None else F.struct("tree", _prefix(compared).alias("prefix"))
    meeting = materialize(
        places.join(shared, "prefix", "left").groupBy("node")
        .agg(F.collect_list(F.when(F.col("blocks").isNotNull(), F.struct("tree", "prefix", "blocks"))).alias("places"),
             F.collect_list(before.cast("struct<tree:int,prefix:long>")).alias("compared"))
        .where(F.size("places") > 0).join(forest.select("node", "copies"), "node"), "meeting")

    sets = texts.join(meeting, "node").select(
        "node", "copies", "places", "compared", F.arrow_udf(_shingles, "array<long>")(word_hashes(F.col("text"))).alias("shingles"))
    grouped = (sets.withColumn("place", F.explode("places"))
               .withColumn("block", F.pmod(F.xxhash64("node"), F.col("place.blocks")).cast("int"))
               .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("place.blocks") - 1)))
               .select("node", "copies", "places", "compared", "shingles", "block", F.col("place.prefix").alias("prefix"),
                       F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"),
                       (F.col("block") != F.col("partner")).alias("across")))
    return grouped.groupBy("prefix", "low", "high").applyInArrow(_link_block(similarity), LINKED)


def one_of_each_class(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row of each class of near copies, unchanged: one with the least ``doc_id``; null ids come last.

    Rows are told apart by ``doc_id`` and text, and of rows equal in both one
    stays.  Texts without words are no copies of each other and all stay.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    classes = similar_documents(documents.select(row.alias("doc_id"), "text"), similarity)
    listed = materialize(
        classes.where("n_links > 0").groupBy(F.col("doc_id").alias("_row"))
        .agg((F.first("class_id") == F.col("_row")).alias("least"), F.count("*").alias("copies"))
        .where("NOT least OR copies > 1"), "near-copies")
    repeated = documents.withColumn("_row", row).join(listed.where("least").select("_row"), "_row", "left_semi")
    return (documents.join(listed.select("_row"), row == F.col("_row"), "left_anti")
            .unionByName(repeated.dropDuplicates(["_row"]).select(documents.columns)))
