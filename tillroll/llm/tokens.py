"""Token id files: documents as compressed byte planes of their token ids.

Documents are range-partitioned by doc_id, so partition after partition holds
ascending ids.  A task encodes its texts and packs whole documents into chunks.
The ids of a chunk are cut into blocks of a fixed number; each block is
transposed, so that the lowest bytes of all ids come first, then the next ones,
and every such plane is compressed with zstandard.  High planes hold few
different values and shrink to almost nothing.

The files are Parquet files that Spark writes and commits, one row per chunk,
so a lost executor leaves no half-written output.  Each row is also the index
entry of its chunk: which documents it holds, their lengths, and where it starts
in its shard.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.encoding import encoder, read_tokenizer
from tillroll.llm.tables import read_table, stored
from tillroll.llm.words import text_blocks, thrifty

# Ids in a block whose planes are compressed together.
BLOCK_IDS = 1 << 16
# Text in a chunk; a longer document is a chunk of its own.
CHUNK_BYTES = 2 << 20

CHUNKS = "shard int, chunk int, start long, doc_ids array<long>, n_tokens array<long>, planes array<binary>"


def pack_planes(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> list[bytes]:
    """Compressed byte planes of 32-bit ids: four for each block, lowest bytes first."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    planes = []
    for first in range(0, len(ids), block_ids):
        block = ids[first : first + block_ids].astype("<u4").view(np.uint8).reshape(-1, 4)
        planes += [squeeze(np.ascontiguousarray(block[:, p]).tobytes()) for p in range(4)]
    return planes


def unpack_planes(planes: list[bytes]) -> np.ndarray:
    """The ids that `pack_planes` packed."""
    expand = zstandard.ZstdDecompressor().decompress
    blocks = []
    for first in range(0, len(planes), 4):
        bytes_ = [np.frombuffer(expand(p), np.uint8) for p in planes[first : first + 4]]
        blocks.append(np.stack(bytes_, axis=1).reshape(-1).view("<u4"))
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


def _chunks(tokenizer, end_id: int):
    """Encode a partition's documents, one chunk of whole documents per block of text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        encode = encoder(tokenizer.value).encode
        for number, block in enumerate(text_blocks(batches, limit=CHUNK_BYTES)):
            ids, starts = encode(block["text"])
            ids = np.insert(ids, starts[1:], end_id)
            row = [shard, number, start, block["doc_id"].to_pylist(), np.diff(starts) + 1, pack_planes(ids)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())))],
                ["shard", "chunk", "start", "doc_ids", "n_tokens", "planes"],
            )
            start += len(ids)

    return run


def token_chunks(documents: DataFrame, tokenizer_path: str, end_id: int = 0) -> DataFrame:
    """The chunks of a token id file for documents (doc_id, text, ...).

    Texts are encoded by the byte-level BPE tokenizer in the file
    `tokenizer_path`, which only this process reads, and each document ends with
    `end_id`.  Documents stand in ascending doc_id order, those without doc_id
    first, equal ids in the order of their texts.  A null text has the end id
    alone.  Write the result as Parquet to keep it.
    """
    tokenizer = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    in_order = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return in_order.mapInArrow(thrifty(_chunks(tokenizer, end_id)), CHUNKS)


def _documents(offsets: dict[int, int]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = batch.slice(row, 1).to_pylist()[0]
                raw = memoryview(unpack_planes(chunk["planes"]).tobytes())
                ends = np.cumsum(chunk["n_tokens"])
                starts = ends - chunk["n_tokens"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(chunk["doc_ids"], pa.int64()),
                        pa.array(starts + chunk["start"] + offsets[chunk["shard"]]),
                        pa.array(chunk["n_tokens"], pa.int64()),
                        pa.array([raw[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return run


def read_tokens(chunks: DataFrame) -> DataFrame:
    """The documents of a token id file: doc_id, start, n_tokens, ids.

    `start` counts the ids of all documents before; `ids` holds little-endian
    32-bit ids.  What the driver sees is one total per shard.
    """
    lengths = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    totals = chunks.groupBy("shard").agg(F.sum(lengths).alias("n")).orderBy("shard").toArrow()
    n = np.array(totals["n"].to_pylist(), np.int64)
    offsets = dict(zip(totals["shard"].to_pylist(), (np.cumsum(n) - n).tolist()))
    return chunks.mapInArrow(thrifty(_documents(offsets)), "doc_id long, start long, n_tokens long, ids binary")


def token_file_digests(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the whole `documents` table as a token id file, read it back, and digest each document's ids.

    The tokenizer defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    chunks = stored(token_chunks(read_table(spark, folder, "documents"), path), "tokens")
    return read_tokens(chunks).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
