"""Groups of texts whose word shingles overlap: an exact set similarity join.

Two texts link when their sets of word shingles have a Jaccard similarity of at
least a threshold t.  Linked sets A and B miss few of each other's members:
A has at most (1 - t)|A| members outside B.  With all shingles in one global
order, the first (1 - t)|A| + k members of A therefore hold k that B's first
members hold too.  That gives exact keys for finding partners:

* small sets: every pair of shingles among those first members (k = 2) is a key;
* large sets: every single one (k = 1), so its inverted list is scanned.

Pairs of shingles are selective but their number grows with the square of the
size; the size where one way gets dearer than the other is the boundary.

The global order puts shingles with a small hash first, and among them those
that few sets have.  So tasks first find out which small-hashed shingles are
shared.  Most texts have enough shingles of their own to fill their first places;
these can't link with anything and are done.  Passages that many documents share
are hardly ever keys.

Sets that share a key gather in clusters.  Short texts made of common lines can
chain into a cluster that grows with the whole collection though few of them
link.  A cluster of more than one block is therefore divided once more, with all
shingles ordered by how many of these sets hold them and keys of up to four.
Many near copies of one text share most of their keys.  So a set enters the search
for clusters under its smallest key, and all sets with the same smallest key are one
node there.

Inside a cluster all overlaps are counted exactly, in blocks of bounded size, and
the links that hold define the groups.  Equal sets count once, so thousands of
copies cost as much as one.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import components, smallest_reachable
from tillroll.llm.tables import read_table, stored
from tillroll.llm.words import Windows, mixed, split_words, text_blocks, thrifty

# Shingles with a hash below this come first in the global order: a third of all.
EARLY = np.uint64((1 << 64) // 3)
# Sets and shingles in one block of a cluster.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 1 << 19
# Bits of the bitmap that marks documents whose shingles are needed: 8 MB.  A
# crowded bitmap lets more documents pass, which costs time and changes nothing.
MARK_BITS = 26
# Shingles in one key, and keys of one kind per set, when a large cluster is divided.
LONGEST_KEY, KEYS_PER_SET = 4, 512
# Rows of keys that a task holds before it passes them on.
KEY_ROWS = 1 << 18
KEYS = "key long, seed long, set_id long"
# Members of the inverted matrix counted at once.
COLUMNS = 4096


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer words than `size` make one shingle."""
    words = split_words(texts)
    n = words.counts()
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    ends = np.cumsum(count)
    text = np.repeat(np.arange(len(n)), count)
    first = words.starts[text] + np.arange(len(text)) - (ends - count)[text]
    hashes = Windows(words.hashes()).at(first, np.minimum(n, size)[text])
    for begin, end in zip(ends - count, ends):
        yield np.unique(hashes[begin:end])


def set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _profiles(size: int):
    """Per document its set's id, its number of shingles, and how many of these are early."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sets = list(shingle_sets(block["text"], size))
            yield pa.RecordBatch.from_arrays(
                [
                    block["doc_id"],
                    pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([np.searchsorted(s, EARLY) for s in sets], pa.int64()),
                ],
                ["doc_id", "set_id", "n", "early"],
            )

    return run


def _allowed(n, threshold: int):
    """How many members a set of size n may have outside a set it links with."""
    return n * (100 - threshold) // 100


def boundary(sizes: np.ndarray, sets: np.ndarray, threshold: int, scan_cost: float = 2.0) -> int:
    """The set size from which scanning inverted lists is cheaper than enumerating pairs.

    sets[i] sets have sizes[i] shingles.  A pair of shingles costs one row; a
    single shingle costs one row and the scan of its inverted list.  Sets just
    below the boundary need both kinds of keys.
    """
    out = _allowed(sizes, threshold)
    pairs, singles = sets * (out + 2) * (out + 1) / 2, sets * (out + 1) * scan_cost
    costs = {
        int(x): pairs[sizes < x].sum() + singles[100 * sizes >= threshold * x].sum() for x in np.unique(np.minimum(sizes, 256))
    }
    return min(costs, key=costs.get, default=1)


def _by_key(key: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys and sets ordered by both, without repeats, and for each row the first row with its key."""
    order = np.lexsort((ids, key))
    key, ids = key[order], ids[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (ids[1:] != ids[:-1])
    key, ids = key[new], ids[new]
    first = np.ones(len(key), bool)
    first[1:] = key[1:] != key[:-1]
    return key, ids, np.flatnonzero(first)[np.cumsum(first) - 1]


def _postings(size: int, threshold: int):
    """The first shingles of each set, as rows (key, set_id)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for block in text_blocks(batches):
            keys, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for shingles in shingle_sets(block["text"], size):
                n, out = len(shingles), _allowed(len(shingles), threshold)
                if 100 * n < threshold * (n + 1) and not out:
                    continue  # only an equal set could link
                own = set_id(shingles)
                if own in seen:
                    continue
                seen.add(own)
                keys.append(shingles[: max(np.searchsorted(shingles, EARLY), out + 2)])
                ids.append(np.full(len(keys[-1]), own))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(ids))], ["key", "set_id"])

    return run


def _gathered(batches: Iterable[pa.RecordBatch], *columns: str) -> list[np.ndarray]:
    held = [[b[c].to_numpy(zero_copy_only=False) for c in columns] for b in batches if b.num_rows]
    return [np.concatenate(c) for c in zip(*held)] if held else [np.zeros(0, np.int64) for _ in columns]


def _shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (key, set_id, holders) of a partition's shingles that more than one set has."""
    key, own = _gathered(batches, "key", "set_id")
    key, own, hub = _by_key(key, own)
    holders = np.bincount(hub, minlength=len(hub))[hub]
    many = holders > 1
    yield pa.RecordBatch.from_arrays([pa.array(key[many]), pa.array(own[many]), pa.array(holders[many])], ["key", "set_id", "holders"])


def _with_seeds(keys: list[np.ndarray], ids: list[int]) -> pa.RecordBatch:
    """The keys of some sets as rows (key, seed, set_id), where a set's seed is its smallest key.

    Equal rows (key, seed) are given once, without a set_id.  One row more for each set names its seed.
    """
    held = [(np.unique(k), i) for k, i in zip(keys, ids) if len(k)]
    seeds = np.array([k[0] for k, _ in held], np.uint64)
    key = np.concatenate([np.zeros(0, np.uint64), *[k for k, _ in held]])
    key, seed, _ = _by_key(key, np.repeat(seeds, [len(k) for k, _ in held]))
    none = pa.nulls(len(key), pa.int64())
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate([key, seeds]).view(np.int64)),
            pa.array(np.concatenate([seed, seeds]).view(np.int64)),
            pa.concat_arrays([none, pa.array([i for _, i in held], pa.int64())]),
        ],
        ["key", "seed", "set_id"],
    )


def _keys(threshold: int, limit: int):
    """From each set's shared shingles the keys among its first places, as rows (key, seed, set_id)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, key, n, early, holders = _gathered(batches, "set_id", "key", "n", "early", "holders")
        key = key.view(np.uint64)
        order = np.lexsort((key, np.where(key < EARLY, holders, np.iinfo(np.int64).max), own))
        own, key, n, early = own[order], key[order], n[order], early[order]
        is_early = key < EARLY
        starts = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(own) else np.zeros(0, np.int64)
        keys, ids = [], []
        for first, last in zip(starts, np.append(starts[1:], len(own))):
            size, places = n[first], _allowed(n[first], threshold)
            shared_early = int(is_early[first:last].sum())
            lone = early[first] - shared_early  # these come before all shared ones
            made = []
            for k, wanted in ((1, 100 * size >= threshold * limit), (2, size < limit)):
                here = np.concatenate(
                    [key[first : first + min(shared_early, max(0, places + k - lone))], key[first + shared_early : last][: max(0, places + k - early[first])]]
                )
                if wanted and k == 2:
                    i, j = np.triu_indices(len(here), 1)
                    here = here[i] * np.uint64(3) + here[j] * np.uint64(5)
                if wanted:
                    made.append(here)
            keys.append(np.concatenate(made))
            ids.append(int(own[first]))
        yield _with_seeds(keys, ids)

    return run


def _ties(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan the inverted lists of a partition: each seed is tied to the smallest one with the same key."""
    _, own, hub = _by_key(*_gathered(batches, "key", "seed"))
    pairs = np.unique(np.stack([own[hub], own])[:, own != own[hub]], axis=1)
    yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def _clusters(keys: DataFrame) -> DataFrame:
    """(set_id, cluster) of all sets that share a key with another one, from rows (key, seed, set_id).

    Sets of one cluster reach each other by shared keys.
    """
    keys = stored(keys, "keys")
    ties = components(keys.where("set_id is null").select("key", "seed").repartition("key").mapInArrow(thrifty(_ties), "a long, b long"))
    sets = keys.where("set_id is not null").join(ties.withColumnRenamed("id", "seed"), "seed", "left")
    sets = stored(sets.select("set_id", F.coalesce("component", "seed").alias("cluster")), "clusters")
    several = sets.groupBy("cluster").agg(F.count("*").alias("sets")).where("sets > 1")
    return sets.join(several, "cluster", "left_semi").select("set_id", "cluster")


def _mark(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the hashed `doc_id` of every row set."""
    bit = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - MARK_BITS)
    marked = ids.select(bit.alias("bit")).selectExpr("cast(bit div 64 as int) as word", "shiftleft(1L, cast(bit % 64 as int)) as bits")
    marked = marked.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(1 << (MARK_BITS - 6), np.uint64)
    words[marked["word"].to_numpy()] = marked["bits"].to_numpy().view(np.uint64)
    return words


def _sets(size: int, marks):
    """The shingles of the documents whose bit is marked; a few others may slip in."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = marks.value
        for block in text_blocks(batches):
            bit = block["bit"].to_numpy()
            block = block.filter(pa.array((words[bit >> 6] >> (bit & 63).astype(np.uint64)) & np.uint64(1) == 1))
            sets = list(shingle_sets(block["text"], size))
            yield pa.RecordBatch.from_arrays([pa.array([set_id(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["set_id", "shingles"])

    return run


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, from the inverted lists of shared members."""
    member, count = np.unique(np.concatenate(sets), return_counts=True)
    shared = member[count > 1]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, len(shared), COLUMNS):
        some = shared[first : first + COLUMNS]
        holds = np.zeros((len(sets), len(some)), np.float32)
        for i, s in enumerate(sets):
            s = s[np.searchsorted(s, some[0]) : np.searchsorted(s, some[-1], side="right")]
            at = np.searchsorted(some, s)
            holds[i, at[some[at] == s]] = 1
        out += holds @ holds.T
    return out


def _links(threshold: int):
    """The links inside one block of a cluster, contracted to stars."""

    def run(group: pa.Table) -> pa.Table:
        ids = group["set_id"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
        n = np.array([len(s) for s in sets], np.float64)
        both = overlaps(sets).astype(np.float64)
        a, b = np.nonzero(np.triu(100 * both >= threshold * (n[:, None] + n - both), 1))
        nodes, root = smallest_reachable(ids[a], ids[b])
        rest = nodes != root
        return pa.table({"a": nodes[rest], "b": root[rest]})

    return run


def _blocks(clusters: DataFrame) -> DataFrame:
    """The number of blocks g that each cluster of sets (cluster, set_id, n) fills."""
    total = clusters.groupBy("cluster").agg(
        F.expr(f"cast(greatest(ceil(count(*) / {BLOCK_SETS}), ceil(sum(n) / {BLOCK_SHINGLES})) as long)").alias("g")
    )
    return stored(total, "clusters")


def key_length(size: int, threshold: int) -> int:
    """How many shingles make a key for links whose larger set has `size` members."""
    out = _allowed(size, threshold)
    common = max(1, -(-threshold * size // 100))  # linked sets share at least as many
    fitting = (k for k in range(min(LONGEST_KEY, common), 1, -1) if math.comb(out + k, k) <= KEYS_PER_SET)
    return next(fitting, 1)


@functools.cache
def _key_lengths(size: int, threshold: int) -> set[int]:
    """The key lengths of all links in which a set of `size` members is the smaller or the equal one."""
    return {key_length(larger, threshold) for larger in range(size, 100 * size // threshold + 1)}


@functools.cache
def _choices(n: int, k: int) -> np.ndarray:
    return np.array(list(itertools.combinations(range(n), k)), np.int64).reshape(-1, k)


def _long_keys(threshold: int):
    """From each set's shared shingles, rarest first, the keys of several shingles, as rows (key, seed, set_id)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, key, n, holders = _gathered(batches, "set_id", "key", "n", "holders")
        order = np.lexsort((key, holders, own))
        own, key, n = own[order], mixed(key[order].view(np.uint64)), n[order]
        starts = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(own) else np.zeros(0, np.int64)
        keys, ids, rows = [], [], 0
        for first, last in zip(starts, np.append(starts[1:], len(own))):
            size = int(n[first])
            lone = size - (last - first)  # these come before all shared ones
            of_set = [np.zeros(0, np.uint64)]
            for k in _key_lengths(size, threshold):
                here = key[first:last][: max(0, _allowed(size, threshold) + k - lone)]
                made = np.full(math.comb(len(here), k), k, np.uint64)
                for column in _choices(len(here), k).T:
                    made = mixed(made + here[column])
                of_set.append(made)
                rows += len(made)
            keys.append(np.concatenate(of_set))
            ids.append(int(own[first]))
            if rows and (rows >= KEY_ROWS or last == len(own)):
                yield _with_seeds(keys, ids)
                keys, ids, rows = [], [], 0

    return run


def _members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of stored sets, as rows (key, set_id)."""
    for block in text_blocks(batches, "shingles"):
        sizes = pc.binary_length(block["shingles"]).to_numpy() // 8
        held = np.frombuffer(b"".join(block["shingles"].to_pylist()), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(np.repeat(block["set_id"].to_numpy(), sizes))], ["key", "set_id"])


def divided(clusters: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The clusters (cluster, set_id, n), those of several blocks divided into smaller ones.

    Sets that link stay together.  Sets that turn out to link with nothing are left out.
    """
    blocks = _blocks(clusters)
    clusters = clusters.select("cluster", "set_id", "n")
    large = clusters.join(blocks.where("g > 1"), "cluster", "left_semi").select("set_id", "n")
    if large.isEmpty():
        return clusters
    large = stored(large, "large")
    held = sets.join(large, "set_id", "left_semi").select("set_id", "shingles").mapInArrow(thrifty(_members), "key long, set_id long")
    shared = held.repartition("key").mapInArrow(thrifty(_shared), "key long, set_id long, holders long")
    keys = shared.join(large, "set_id").repartition("set_id").mapInArrow(thrifty(_long_keys(threshold)), KEYS)
    parts = _clusters(keys).join(large, "set_id").select("cluster", "set_id", "n")
    small = clusters.join(blocks.where("g = 1"), "cluster", "left_semi")
    # Both are named after a 64-bit key.  Should two names ever agree, their sets are compared in vain and no link changes.
    return stored(small.unionByName(parts), "divided")


def _cells(clusters: DataFrame) -> DataFrame:
    """Deal the sets (cluster, set_id, n) to cells so that any two of a cluster meet in one.

    A cluster of g blocks has a cell for each two blocks; most have one block.
    """
    dealt = clusters.join(_blocks(clusters), "cluster").withColumn("side", F.expr("pmod(xxhash64(set_id), g)"))
    return dealt.withColumn("other", F.explode(F.expr("sequence(0L, g - 1)"))).select(
        "set_id", F.xxhash64("cluster", F.least("side", "other"), F.greatest("side", "other")).alias("cell")
    )


def near_duplicates(documents: DataFrame, size: int = 5, threshold: int = 80) -> DataFrame:
    """Groups of documents (doc_id, text, ...) with similar word shingles.

    Words lie between ASCII white space, with A-Z lower-cased.  Two documents
    link when their sets of `size`-word shingles have a Jaccard similarity of
    `threshold` percent or more.  A text of fewer words is one shingle.

    Returns one row per input row: doc_id, n_shingles, and component_id, the
    smallest doc_id reachable by links.  A null or wordless text has no
    shingles and links with nothing; nor does a row without doc_id, whose
    component_id is null.  Repeated rows stay.  Other columns are ignored.
    """
    sc = documents.sparkSession.sparkContext
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    of_docs = stored(texts.mapInArrow(thrifty(_profiles(size)), "doc_id long, set_id long, n long, early long"), "profiles")
    classes = of_docs.where("set_id is not null and doc_id is not null").groupBy("set_id")
    classes = stored(classes.agg(F.min("doc_id").alias("doc_id"), F.min("n").alias("n"), F.min("early").alias("early")), "sets")
    by_size = classes.groupBy(F.least("n", F.lit(1024)).alias("n")).agg(F.count("*").alias("sets")).toArrow()
    limit = boundary(by_size["n"].to_numpy(), by_size["sets"].to_numpy(), threshold)

    postings = texts.where("doc_id is not null").select("text").mapInArrow(thrifty(_postings(size, threshold)), "key long, set_id long")
    shared = postings.repartition("key").mapInArrow(thrifty(_shared), "key long, set_id long, holders long")
    shared = shared.join(classes.select("set_id", "n", "early"), "set_id").repartition("set_id")
    clusters = _clusters(shared.mapInArrow(thrifty(_keys(threshold, limit)), KEYS))

    members = stored(clusters.join(classes, "set_id"), "members")
    marks = sc.broadcast(_mark(members))
    marked = texts.select("text", F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - MARK_BITS).alias("bit"))
    # Copies may have passed the bitmap too; a cell gets each set once.
    sets = marked.mapInArrow(thrifty(_sets(size, marks)), "set_id long, shingles binary").dropDuplicates(["set_id"])
    sets = stored(sets.join(members.select("set_id"), "set_id", "left_semi"), "shingles")
    sets = sets.join(_cells(divided(members, sets, threshold)), "set_id")
    groups = components(sets.groupBy("cell").applyInArrow(_links(threshold), "a long, b long"))

    linked = classes.join(groups.withColumnRenamed("id", "set_id"), "set_id")
    smallest = linked.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    smallest = linked.join(smallest, "component").select("set_id", "smallest")
    smallest = stored(classes.join(smallest, "set_id", "left").select(F.col("set_id").alias("of"), F.coalesce("smallest", "doc_id").alias("smallest")), "groups")
    return of_docs.join(smallest, F.coalesce("set_id", "doc_id") == F.col("of"), "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("set_id").isNull() | F.col("doc_id").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id"),
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over the whole `documents` table."""
    return near_duplicates(read_table(spark, folder, "documents"))
