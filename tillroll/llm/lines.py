"""Removal of lines that many documents share.

Tasks hash the lines of their documents and send one summary per distinct line:
how many documents hold it and the largest doc_id among them.  The summaries are
range-partitioned by hash and sorted by hash and document, so one pass over a
partition sees the keeper of each line first.  A line in a third of all
documents thus arrives as one row per task.  Documents then learn which of their
lines go, as a compressed bitmap; texts are never sent to the lines.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table, stored, with_columns_of, with_packed_columns
from tillroll.llm.words import FOLD_CASE, hash_strings, text_blocks, thrifty, translated

KEPT = "doc_id long, n_lines long, n_dropped long, keep binary, kept_sha256 string"


def _line_hashes(texts: pa.Array, min_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each line's key, whether the key is long enough, and where each text's lines start."""
    lists = pc.split_pattern(translated(texts, FOLD_CASE), "\n")
    keys = pc.ascii_trim_whitespace(lists.flatten())
    long_enough = pc.greater_equal(pc.utf8_length(keys), min_length).to_numpy(zero_copy_only=False)
    hashes = np.zeros(len(keys), np.int64)
    hashes[long_enough] = hash_strings(keys.filter(pa.array(long_enough))).view(np.int64)
    starts = lists.offsets.to_numpy().astype(np.int64)
    return hashes, long_enough, starts - starts[0]


def _holders(min_length: int):
    """Rows (line, doc_id, null) per document and distinct line, and summaries (line, largest doc_id, documents)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            hashes, long_enough, starts = _line_hashes(block["text"], min_length)
            row = np.repeat(np.arange(block.num_rows), np.diff(starts))[long_enough]
            pair = np.unique(np.stack([hashes[long_enough], block["doc_id"].to_numpy()[row], row]), axis=1)
            line, doc = pair[0], pair[1]
            last = np.flatnonzero(np.append(line[1:] != line[:-1], True)) if len(line) else np.zeros(0, np.int64)
            none = pa.nulls(len(line), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(line), pa.array(doc), none], ["line", "doc_id", "documents"])
            yield pa.RecordBatch.from_arrays([pa.array(line[last]), pa.array(doc[last]), pa.array(np.diff(last, prepend=-1))], ["line", "doc_id", "documents"])

    return run


def _keepers(min_documents: int):
    """Stream summaries sorted by line and descending document: the first of a line names its keeper."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line = keeper = documents = None
        for batch in batches:
            lines, docs, counts = (batch[c].to_numpy() for c in ("line", "doc_id", "documents"))
            first = np.flatnonzero(np.append(True, lines[1:] != lines[:-1])) if len(lines) else np.zeros(0, np.int64)
            if not len(first):
                continue
            found = [lines[first], docs[first], np.add.reduceat(counts, first)]
            if line is not None:  # the last line of the batch before may go on
                if found[0][0] == line:
                    found[1][0], found[2][0] = keeper, found[2][0] + documents
                else:
                    found = [np.append(v, f) for v, f in zip((line, keeper, documents), found)]
            line, keeper, documents = (f[-1] for f in found)
            many = found[2][:-1] >= min_documents
            yield pa.RecordBatch.from_arrays([pa.array(f[:-1][many]) for f in found[:2]], ["line", "keeper"])
        if line is not None and documents >= min_documents:
            yield pa.RecordBatch.from_arrays([pa.array([line], pa.int64()), pa.array([keeper], pa.int64())], ["line", "keeper"])

    return run


def _marked(min_length: int, names: list[str] | None):
    """Apply each document's list of dropped lines: bitmaps, or with `names` the documents with their kept text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            hashes, long_enough, starts = _line_hashes(block["text"], min_length)
            n_dropped, keeps, kept_texts = [], [], []
            for i, (text, dropped) in enumerate(zip(block["text"].to_pylist(), block["dropped_lines"].to_pylist())):
                keep = np.ones(starts[i + 1] - starts[i], bool)
                if dropped:
                    own = slice(starts[i], starts[i + 1])
                    keep = ~(long_enough[own] & np.isin(hashes[own], np.array(dropped, np.int64)))
                    text = "\n".join(line for line, stays in zip(text.split("\n"), keep) if stays)
                n_dropped.append(len(keep) - int(keep.sum()))
                kept_texts.append(text)
                if names is None:
                    keeps.append(zlib.compress(np.packbits(keep, bitorder="little").tobytes(), 1))
            if names is not None:
                yield pa.RecordBatch.from_arrays([pa.array(kept_texts, pa.string()) if n == "text" else block[n] for n in names], names)
                continue
            digests = [hashlib.sha256((t or "").encode()).hexdigest() for t in kept_texts]
            yield pa.RecordBatch.from_arrays(
                [block["doc_id"], pa.array(np.diff(starts)), pa.array(n_dropped, pa.int64()), pa.array(keeps, pa.binary()), pa.array(digests)],
                ["doc_id", "n_lines", "n_dropped", "keep", "kept_sha256"],
            )

    return run


def _with_dropped_lines(documents: DataFrame, min_length: int, min_documents: int) -> DataFrame:
    """The documents with the hashes of the lines that each must drop, as `dropped_lines`."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = stored(texts.where("doc_id is not null").mapInArrow(thrifty(_holders(min_length)), "line long, doc_id long, documents long"), "lines")
    sorted_ = rows.where("documents is not null").repartitionByRange("line").sortWithinPartitions("line", F.desc("doc_id"))
    keepers = stored(sorted_.mapInArrow(thrifty(_keepers(min_documents)), "line long, keeper long"), "keepers")
    dropped = rows.where("documents is null").join(keepers, "line").where("doc_id <> keeper")
    dropped = dropped.groupBy(F.col("doc_id").alias("of")).agg(F.collect_set("line").alias("dropped_lines"))
    return documents.join(dropped, F.col("doc_id").cast("long") == F.col("of"), "left").drop("of")


def keep_bitmaps(documents: DataFrame, min_length: int = 20, min_documents: int = 3) -> DataFrame:
    """Which lines of each document (doc_id, text, ...) stay.

    A line's key is the line without white space at its ends, A-Z lower-cased.
    A key of at least `min_length` characters that at least `min_documents`
    documents hold stays only in the one with the largest doc_id, there as
    often as it occurs.

    Returns per input row doc_id, n_lines, n_dropped, `keep` (zlib over one bit
    per line, lowest bit first, 1 for a line that stays) and kept_sha256 of the
    kept lines joined by \\n.  A null or empty text is one empty line.  Rows
    without doc_id keep all their lines and count for none; rows that repeat a
    doc_id count as documents of their own.  Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return _with_dropped_lines(texts, min_length, min_documents).mapInArrow(thrifty(_marked(min_length, None)), KEPT)


def without_shared_lines(documents: DataFrame, min_length: int = 20, min_documents: int = 3) -> DataFrame:
    """The documents with all their columns, their text cut to the lines that `keep_bitmaps` keeps."""
    packed = with_packed_columns(documents)
    marked = _with_dropped_lines(packed, min_length, min_documents)
    return with_columns_of(marked.mapInArrow(thrifty(_marked(min_length, packed.columns)), packed.schema), documents)


def unpack_keep(keep: bytes, n_lines: int) -> np.ndarray:
    """The bitmap of `keep_bitmaps` as one boolean per line."""
    return np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=n_lines, bitorder="little").astype(bool)


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Line removal over the whole `documents` table: counts and a digest of what stays."""
    return keep_bitmaps(read_table(spark, folder, "documents")).select("doc_id", "n_lines", "n_dropped", "kept_sha256")
