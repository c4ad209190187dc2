"""Benchmark passages inside documents.

Every run of `window` words of a benchmark item is hashed, and the set of
hashes goes to all tasks, which slide the same window over their documents.
Each match is verified word by word.  The set is sent in slices of bounded size,
and documents pass every slice, so a large benchmark takes more passes and not
more memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table, stored, with_columns_of, with_packed_columns
from tillroll.llm.words import FOLD_TO_ALNUM, HashIndex, Windows, split_words, text_blocks, thrifty, window_starts

# Benchmark windows sent to the tasks at once: about 120 bytes each.
SLICE_WINDOWS = 400_000

_FOUND = "n_words long, spans array<struct<first:long,last:long>>, item_ids array<long>"
_SPANS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))


def _item_windows(window: int):
    """The windows of benchmark items: hash, length, the hash of every word, and the item."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = split_words(block["text"], FOLD_TO_ALNUM)
            n, hashes = words.counts(), words.hashes()
            count = np.where(n >= window, n - window + 1, np.minimum(n, 1))
            item = np.repeat(np.arange(len(n)), count)
            first = words.starts[item] + np.arange(len(item)) - (np.cumsum(count) - count)[item]
            length = np.minimum(n, window)[item]
            each = [hashes[f : f + k].view(np.int64) for f, k in zip(first, length)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(Windows(hashes).at(first, length).view(np.int64)), pa.array(each, pa.list_(pa.int64())), block["item_id"].take(pa.array(item))],
                ["window", "words", "item_id"],
            )

    return run


class _Slice:
    """A slice of the benchmark's windows, laid out for lookup."""

    def __init__(self, rows: pa.Table):
        words = rows["words"].to_pylist()
        self.length = np.array([len(w) for w in words], np.int64)
        self.words = np.zeros((len(words), max(self.length, default=0)), np.int64)
        for i, w in enumerate(words):
            self.words[i, : len(w)] = w
        self.hashes = rows["window"].to_numpy().view(np.uint64)
        items = [i or [] for i in rows["item_ids"].to_pylist()]
        self.items = np.array([x for own in items for x in own], np.int64)
        self.items_from = np.cumsum([0, *map(len, items)])


def _scan(known, names: list[str]):
    """Add the hits of one slice to the columns hit_words and item_ids of the documents."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part: _Slice = known.value
        order = np.argsort(part.hashes)  # the index holds them sorted
        index = HashIndex(part.hashes)
        lengths = np.unique(part.length)
        for block in text_blocks(batches):
            words = split_words(block["text"], FOLD_TO_ALNUM)
            hashes = words.hashes()
            windows = Windows(hashes)
            change = np.zeros(len(hashes) + 1, np.int64)
            hits = []
            for length in lengths:
                first, text = window_starts(words.starts, int(length))
                at, place = index.find(windows.at(first, int(length)))
                which = order[place]
                same = part.length[which] == length
                at, which = at[same], which[same]
                same = (hashes.view(np.int64)[first[at][:, None] + np.arange(length)] == part.words[which, :length]).all(axis=1)
                at, which = at[same], which[same]
                np.add.at(change, first[at], 1)
                np.add.at(change, first[at] + length, -1)
                hits.append(np.unique(np.stack([text[at], which]), axis=1))
            hit = np.cumsum(change[:-1]) > 0
            items: dict[int, set[int]] = {}
            for text, which in np.concatenate(hits, axis=1).T if hits else ():
                items.setdefault(text, set()).update(part.items[part.items_from[which] : part.items_from[which + 1]].tolist())
            spans, ids = [], []
            before = zip(block["spans"].to_pylist(), block["item_ids"].to_pylist())
            any_hit = np.add.reduceat(np.append(hit, False), words.starts[:-1]) * (words.counts() > 0)
            for i, (old, old_items) in enumerate(before):
                if not any_hit[i]:
                    spans.append(old)
                    ids.append(old_items)
                    continue
                own = hit[words.starts[i] : words.starts[i + 1]]
                for span in old:
                    own[span["first"] : span["last"]] = True
                edge = np.flatnonzero(np.diff(own.astype(np.int8), prepend=0, append=0))
                spans.append([{"first": a, "last": b} for a, b in edge.reshape(-1, 2).tolist()])
                ids.append(sorted(items.get(i, set()).union(old_items)))
            new = {"n_words": pa.array(words.counts()), "spans": pa.array(spans, _SPANS), "item_ids": pa.array(ids, pa.list_(pa.int64()))}
            yield pa.RecordBatch.from_arrays([new[n] if n in new else block[n] for n in names], names)

    return run


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """The documents (doc_id, text, ...) with what they share with a benchmark (item_id, text).

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    A window is `window` consecutive words of an item; an item of fewer words
    is one window.  Added columns: n_words; `spans`, the runs of words covered
    by windows as first (included) and last (excluded) word number; `item_ids`,
    the items whose windows occur, ascending.  Columns of these names are
    replaced.  Null and wordless texts have no words and no hits, and such
    items have no windows; item windows without item_id still give spans.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    windows = items.mapInArrow(thrifty(_item_windows(window)), "window long, words array<long>, item_id long")
    windows = stored(windows.groupBy("window", "words").agg(F.collect_set("item_id").alias("item_ids")), "windows")
    slices = max(1, math.ceil(windows.count() / SLICE_WINDOWS))
    found = documents.drop("n_words", "spans", "item_ids").withColumn("text", F.col("text").cast("string"))
    empty = {"n_words": "0L", "spans": "cast(array() as array<struct<first:long,last:long>>)", "item_ids": "cast(array() as array<long>)"}
    found = found.withColumns({name: F.expr(value) for name, value in empty.items()})
    for i in range(slices):
        known = spark.sparkContext.broadcast(_Slice(windows.where(F.pmod(F.xxhash64("window"), F.lit(slices)) == i).toArrow()))
        found = found.mapInArrow(thrifty(_scan(known, found.columns)), found.schema)
    return found


def hit_words():
    """Number of words of a document that benchmark windows cover."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])


def is_contaminated(one_in: int = 20):
    """Whether windows cover any word, and at least one word in `one_in`."""
    return (hit_words() > 0) & (one_in * hit_words() >= F.col("n_words"))


def without_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """The documents, with their own columns, that are not contaminated."""
    found = benchmark_hits(with_packed_columns(documents), benchmark, window)
    return with_columns_of(found.where(~is_contaminated()), documents)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of the whole `documents` table by the `benchmark` table."""
    found = benchmark_hits(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        hit_words().alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
