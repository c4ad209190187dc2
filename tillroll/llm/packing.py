"""Batches of texts of similar length.

Texts of a batch are padded to one length, so lengths are cut into buckets.
Dynamic programming over the histogram of all lengths that occur finds the
boundaries with the least padding.  Inside a bucket, texts fill one batch after another up to a
budget of padded tokens.  Texts are numbered within range partitions and the
partitions' totals are added up, so no bucket has to pass through one task.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.encoding import encoder, read_tokenizer
from tillroll.llm.tables import read_table, stored
from tillroll.llm.words import text_blocks, thrifty

# Padded tokens in a batch, and number of buckets.  The histogram has no more entries than a batch has tokens.
BUDGET, BUCKETS = 1 << 18, 32
# Text whose tokens are counted at once.
COUNTED_BYTES = 2 << 20


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> np.ndarray:
    """Upper bounds of at most `buckets` length ranges with the least total padding.

    `lengths` ascend and counts[i] texts have lengths[i]; each text is padded to
    the upper bound of its range.
    """
    n = len(lengths)
    length = lengths.tolist()
    texts = [0, *np.cumsum(counts).tolist()]
    # cost[j]: padded tokens of the first j lengths, for the number of ranges so far.
    cost = [length[j - 1] * texts[j] for j in range(n + 1)] if n else [0]
    cuts = [[0] * (n + 1)]
    for _ in range(1, min(buckets, n)):
        # A last range from i on costs cost[i] - texts[i] * length besides what doesn't depend on i: a line
        # over the length.  Lengths ascend, so the lines that are lowest somewhere leave in turn.
        new, cut, lines, at = [0], [0], [0], 0
        for j in range(1, n + 1):
            here = length[j - 1]
            while at + 1 < len(lines) and cost[lines[at + 1]] - texts[lines[at + 1]] * here <= cost[lines[at]] - texts[lines[at]] * here:
                at += 1
            best = lines[at]
            new.append(cost[best] + here * (texts[j] - texts[best]))
            cut.append(best)
            while len(lines) > at + 1 and _never_lowest(cost, texts, lines[-2], lines[-1], j):
                lines.pop()
            lines.append(j)
        cost = new
        cuts.append(cut)
    bounds, j = [], n
    for cut in reversed(cuts):
        if j:
            bounds.append(lengths[j - 1])
            j = cut[j]
    return np.array(bounds[::-1], np.int64)


def _never_lowest(cost: list[int], texts: list[int], a: int, b: int, c: int) -> bool:
    """Whether line b lies above line a or line c at every length."""
    return (cost[c] - cost[a]) * (texts[b] - texts[a]) <= (cost[b] - cost[a]) * (texts[c] - texts[a])


def _numbered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the texts of each bucket within a partition sorted by bucket."""
    part, seen = TaskContext.get().partitionId(), {}
    for batch in batches:
        bucket = batch["bucket"].to_numpy()
        nth = np.zeros(len(bucket), np.int64)
        for value, first, count in zip(*np.unique(bucket, return_index=True, return_counts=True)):
            nth[first : first + count] = seen.get(value, 0) + np.arange(count)
            seen[value] = seen.get(value, 0) + count
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(bucket), part)), pa.array(nth)], [*batch.schema.names, "part", "nth"])


def _with_text(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The batch with the column text, which may lie within the documents."""
    if "text" in batch.schema.names:
        return batch
    return batch.append_column("text", pc.struct_field(batch["document"], "text"))


def _with_token_counts(tokenizer):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(map(_with_text, batches), limit=COUNTED_BYTES):
            yield pa.RecordBatch.from_arrays([block["document"], pa.array(encoder(tokenizer.value).count(block["text"]))], ["document", "length"])

    return run


def token_batches(documents: DataFrame, tokenizer_path: str, keep: Sequence[str] | None = None, budget: int = BUDGET, buckets: int = BUCKETS) -> DataFrame:
    """Deal documents (doc_id, text, ...) to batches by the tokens of their whole texts.

    `tokenizer_path` names the file of a byte-level BPE tokenizer.  See
    `length_batches`; `keep` names the columns that `document` holds, by default all.
    """
    tokenizer = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    documents = documents.withColumn("text", F.col("text").cast("string"))
    keep = keep or documents.columns
    document = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("document")
    rows = documents.select(document, *([] if "text" in keep else ["text"]))  # texts travel once
    schema = rows.select("document", F.lit(0).cast("long").alias("length")).schema
    return _dealt(rows.mapInArrow(thrifty(_with_token_counts(tokenizer)), schema), budget, buckets)


def length_batches(documents: DataFrame, length: Column, budget: int = BUDGET, buckets: int = BUCKETS) -> DataFrame:
    """Deal documents (doc_id, ...) of a given length to batches.

    Returns per input row document, a struct of all its columns; length;
    padded_length; and batch.  The texts of a batch share one padded_length, and
    their padded lengths add up to at most `budget`.  A text that is longer than
    the budget is a batch of its own, without padding.  A null length counts as 0,
    and empty texts are padded to 1 at least.  Rows without doc_id and repeated
    rows are dealt like all others.
    """
    document = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document")
    return _dealt(documents.select(document, F.coalesce(length.cast("long"), F.lit(0)).alias("length")), budget, buckets)


def _dealt(rows: DataFrame, budget: int, buckets: int) -> DataFrame:
    """Rows (document, length) with their batches."""
    rows = stored(rows, "lengths")
    least = F.greatest("length", F.lit(1))
    histogram = rows.where(least <= budget).groupBy(least.alias("l")).count().orderBy("l").toArrow()
    bounds = best_boundaries(histogram["l"].to_numpy(), histogram["count"].to_numpy(), buckets)

    # Texts beyond the last bound get the bucket after it.
    bucket = F.size(F.filter(F.array(*map(F.lit, bounds.tolist())).cast("array<long>"), lambda b: b < F.col("length")))
    in_order = rows.withColumn("bucket", bucket).repartitionByRange("bucket", "length", "document.doc_id").sortWithinPartitions("bucket", "length", "document.doc_id")
    schema = in_order.withColumns({"part": F.lit(0).cast("long"), "nth": F.lit(0).cast("long")}).schema
    numbered = stored(in_order.mapInArrow(thrifty(_numbered), schema), "numbered")

    # Where each partition's texts of a bucket begin, and where each bucket's batches begin.
    totals = numbered.groupBy("bucket", "part").count().orderBy("bucket", "part").toArrow().to_pylist()
    capacity = [*(budget // b for b in bounds.tolist()), 1]
    begins, before, first_batch, last = [], 0, 0, None
    for row in totals:
        if row["bucket"] != last:
            first_batch += -(-before // capacity[last]) if last is not None else 0
            before, last = 0, row["bucket"]
        begins.append((row["bucket"], row["part"], before, first_batch, capacity[last], int([*bounds, 0][last])))
        before += row["count"]
    schema = "bucket int, part long, before long, first_batch long, capacity long, bound long"
    begins = rows.sparkSession.createDataFrame(begins, schema)
    return numbered.join(F.broadcast(begins), ["bucket", "part"]).select(
        "document",
        "length",
        F.greatest("bound", "length").alias("padded_length"),
        (F.col("first_batch") + F.floor((F.col("before") + F.col("nth")) / F.col("capacity"))).alias("batch"),
    )


def document_batches(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Batches of the whole `documents` table by token counts.

    The tokenizer defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_batches(read_table(spark, folder, "documents"), path, ["doc_id"]).select("document.doc_id", "length", "padded_length", "batch")
