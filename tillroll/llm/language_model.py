"""Scores of texts under a byte language model: prediction by partial matching.

The model is a trie of byte contexts with the counts of what follows them.  The
longest known context predicts the next byte; a byte that never followed it
costs an escape and is looked up after the next shorter context, where the bytes
already ruled out are excluded from the total.  Counts come from all training
texts, and every run of bytes counts, however rare.

The counts stay distributed.  Each block of texts packs its distinct runs and their
counts into PARTS compressed rows, so that runs with the same last NEAR context
bytes are in the same part.  The rows of a part meet in one task, which adds them
up, builds the piece of the trie that they need and scores each distinct run once.
Only the runs of up to NEAR bytes go to all tasks; there can't be more than
256 ** NEAR of them.  Each block gets the scores of its runs back in their order.

A plain word model serves as the base.  The words of a block travel like its runs:
packed by hash into PARTS further rows, whose total counts come back in their order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table, stored
from tillroll.llm.words import FOLD_CASE, mixed, split_words, text_blocks, thrifty, translated

# Longest context in bytes.
ORDER = 6
# Runs with the same context of this many bytes are scored together, about so many at once.
NEAR, TOGETHER = 3, 1 << 20
# Bytes of text whose runs are counted at once.
BLOCK = 8 << 20
# Parts into which the runs of a block are dealt by that context, a power of two.  Its words are dealt into as many
# more, numbered from PARTS on.
PARTS = 4096
# Texts end with this byte; between words stands one space.
END = 10
_TO_SPACES = FOLD_CASE.translate(bytes(32 if 9 <= b <= 13 else b for b in range(256)))


class HashTable:
    """Places of 64-bit keys, found by vectorised linear probing."""

    def __init__(self, keys: np.ndarray):
        bits = max(4, int(2 * len(keys)).bit_length())
        self._shift, self._last = np.uint64(64 - bits), (1 << bits) - 1
        self._keys = np.zeros(1 << bits, np.uint64)
        self._place = np.full(1 << bits, -1, np.int32)
        self._longest = 0
        left = np.arange(len(keys))
        slot = (mixed(keys) >> self._shift).astype(np.int64)
        while len(left):
            free = self._place[slot] < 0
            self._place[slot[free]] = left[free]  # of several for one slot, the last stays
            won = self._place[slot] == left
            self._keys[slot[won]] = keys[left[won]]
            left, slot = left[~won], (slot[~won] + 1) & self._last
            self._longest += 1

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        slot = (mixed(keys) >> self._shift).astype(np.int64)
        found = np.where(self._keys[slot] == keys, self._place[slot], -1)
        open_ = np.flatnonzero((found < 0) & (self._place[slot] >= 0))
        for step in range(1, self._longest):
            if not len(open_):
                break
            at = (slot[open_] + step) & self._last
            hit = self._keys[at] == keys[open_]
            found[open_[hit]] = self._place[at[hit]]
            open_ = open_[~hit & (self._place[at] >= 0)]
        return found


def byte_runs(texts: pa.Array, before: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the texts, itself and the `before` bytes ahead of it as one number; and each text's start.

    The byte is the lowest one.  Words stand one space apart, and END closes a text.
    """
    texts = translated(texts, _TO_SPACES)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[: offsets[-1]] if data else np.zeros(0, np.uint8)
    raw = np.insert(raw, offsets[1:], END)  # each text now ends with END
    starts = offsets + np.arange(len(offsets))
    space = raw == 32
    after = np.append(raw[1:], END)
    drop = space & ((after == 32) | (after == END))  # of several spaces the last stays; none at the end
    begin = np.zeros(len(raw) + 1, bool)
    begin[starts] = True
    keep = ~drop
    first = np.flatnonzero(keep)[np.minimum(np.cumsum(np.append(0, keep))[starts[:-1]], max(keep.sum() - 1, 0))] if len(starts) > 1 else np.zeros(0, int)
    keep[first[raw[first] == 32]] = False  # nor at the start
    starts = np.cumsum(np.append(0, keep))[starts]
    raw = raw[keep]
    place = np.minimum(np.arange(len(raw), dtype=np.int32) - np.repeat(starts[:-1].astype(np.int32), np.diff(starts)), before).astype(np.uint8)
    runs = raw.astype(np.uint64)
    for back in range(1, before + 1):
        runs[back:] |= np.where(place[back:] >= back, raw[:-back], 0).astype(np.uint64) << np.uint64(8 * back)
    return runs, starts


def _cut(runs: np.ndarray, length: int) -> np.ndarray:
    """The last `length` bytes of each run."""
    return runs & np.uint64((1 << (8 * length)) - 1)


class Trie:
    """Counts of byte runs of every length, ready for scoring."""

    def __init__(self, runs: list[tuple[np.ndarray, np.ndarray]]):
        """runs[k]: the runs of k + 1 bytes and their counts; the end of each known run is known too."""
        self.runs = [HashTable(run) for run, _ in runs]
        self.log_count = [np.log10(count) for _, count in runs]
        self.contexts, self.own, self.escape, self.rest, self.onward = [], [], [], [], []
        shorter = None
        for k, (run, count) in enumerate(runs):
            context, of = np.unique(run >> np.uint64(8), return_inverse=True)
            kept, kinds = np.bincount(of, count, len(context)), np.bincount(of, minlength=len(context))
            # A context was followed as often as it occurred; what the known runs leave of that goes to the escape.
            total = kept
            if k:
                itself = self.runs[k - 1].find(context)
                total = np.maximum(kept, np.where(itself >= 0, runs[k - 1][1][itself], 0))
            self.contexts.append(HashTable(context))
            self.own.append(np.log10(total + kinds))
            self.escape.append(np.log10((total - kept + kinds) / (total + kinds)))
            if shorter is not None:  # what the next shorter context has left once these bytes are excluded
                last_total, last_kept, last_kinds, last_count = shorter
                up = self.contexts[k - 1].find(_cut(context, k - 1))
                excluded = np.bincount(of, last_count[self.runs[k - 1].find(_cut(run, k))], len(context))
                new = last_kinds[up] - kinds
                rest = np.maximum(last_total[up] - excluded + new, 1)
                onward = last_total[up] - last_kept[up] + new
                self.rest.append(np.log10(rest))
                self.onward.append(np.where(onward > 0, np.log10(np.maximum(onward, 1) / rest), 0.0))
            else:
                self.rest.append(None)
                self.onward.append(None)
            shorter = total, kept, kinds, count
        self.kinds = len(runs[0][0])

    def score(self, runs: np.ndarray) -> np.ndarray:
        """log10 of the probability of each run's last byte after the bytes before it."""
        out = np.zeros(len(runs))
        left = np.arange(len(runs))
        above = np.full(len(runs), -1)  # the longer context that was escaped from
        for k in range(len(self.runs) - 1, -1, -1):
            if not len(left):
                break
            some = runs[left]
            hit = self.runs[k].find(_cut(some, k + 1))
            seen = hit >= 0
            context = self.contexts[k].find(_cut(some >> np.uint64(8), k))
            known, entered = context >= 0, above >= 0
            fresh = known & ~entered
            out[left[fresh & seen]] += self.log_count[k][hit[fresh & seen]] - self.own[k][context[fresh & seen]]
            out[left[fresh & ~seen]] += self.escape[k][context[fresh & ~seen]]
            if k + 1 < len(self.runs):
                late = entered & seen
                out[left[late]] += self.log_count[k][hit[late]] - self.rest[k + 1][above[late]]
                late = entered & ~seen
                out[left[late]] += self.onward[k + 1][above[late]]
            left, above = left[~seen], context[~seen]
        out[left] -= np.log10(max(257 - self.kinds, 1)) if self.kinds else np.log10(257)
        return out


def _near_first(runs: np.ndarray) -> np.ndarray:
    """The runs with their NEAR context bytes in front, so that sorting brings equal ones together."""
    last, near, far = _cut(runs, 1), _cut(runs >> np.uint64(8), NEAR), runs >> np.uint64(8 * (NEAR + 1))
    return near << np.uint64(8 * (ORDER - NEAR + 1)) | far << np.uint64(8) | last


def _as_runs(keys: np.ndarray) -> np.ndarray:
    """Undo `_near_first`."""
    last, far, near = _cut(keys, 1), _cut(keys >> np.uint64(8), ORDER - NEAR), keys >> np.uint64(8 * (ORDER - NEAR + 1))
    return far << np.uint64(8 * (NEAR + 1)) | near << np.uint64(8) | last


def _near(keys: np.ndarray) -> np.ndarray:
    """The context bytes that `_near_first` put in front."""
    return keys >> np.uint64(8 * (ORDER - NEAR + 1))


def _by_part(together: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts by part and keeps it otherwise, and where each part starts; equal values share a part."""
    part = (mixed(together) % np.uint64(PARTS)).astype(np.uint16)
    return np.argsort(part, kind="stable"), np.cumsum(np.append(0, np.bincount(part, minlength=PARTS)))


def _planes(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One row per byte of the keys and counts: bytes of one place resemble each other."""
    return np.vstack([keys.view(np.uint8).reshape(-1, 8).T, counts.astype(np.uint32).view(np.uint8).reshape(-1, 4).T])


def _from_planes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(data, np.uint8).reshape(12, -1)
    keys, counts = np.ascontiguousarray(planes[:8].T), np.ascontiguousarray(planes[8:].T)
    return keys.view(np.uint64).ravel(), counts.view(np.uint32).ravel().astype(np.int64)


def _compressed(block: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, block.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(block)
    return sink.getvalue().to_pybytes()


def _unpacked(block: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(block.as_buffer()).read_all()


_BLOCKS = "block long, texts binary, run long, n long"
_COUNTED = "block long, part long, counted binary"


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts in numbered blocks, and further rows with the distinct runs of NEAR bytes of a block's training texts and their numbers."""
    first = TaskContext.get().partitionId() << 32
    for number, block in enumerate(text_blocks(batches, limit=BLOCK), first):
        runs, _ = byte_runs(block["text"].filter(block["learn"]), NEAR - 1)
        count = np.bincount(runs.astype(np.int64))
        run = np.flatnonzero(count)
        none = pa.nulls(1, pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([_compressed(block)], pa.binary()), none, none], _names(_BLOCKS))
        none = pa.nulls(len(run), pa.int64())
        yield pa.RecordBatch.from_arrays([none, pa.nulls(len(run), pa.binary()), pa.array(run), pa.array(count[run])], _names(_BLOCKS))


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts that each block adds to the model.

    A row holds the distinct runs of ORDER + 1 bytes, or the hashes of the distinct words, of
    all texts of a block that belong to one part, with their numbers in training texts.
    """
    pack = zstandard.ZstdCompressor(level=3).compress

    def parts(number: int, first: int, together: np.ndarray, keys: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
        order, starts = _by_part(together)
        planes, some = _planes(keys[order], count[order]), np.flatnonzero(np.diff(starts))
        packed = [pack(planes[:, starts[p] : starts[p + 1]].tobytes()) for p in some]
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(some), number)), pa.array(some + first), pa.array(packed, pa.binary())], _names(_COUNTED))

    for number, texts in ((b["block"][i].as_py(), b["texts"][i]) for b in batches for i in range(b.num_rows)):
        block = _unpacked(texts)
        learn = block["learn"].to_numpy().astype(bool)
        learnt, others = (_near_first(byte_runs(block["text"].filter(pa.array(some)).combine_chunks())[0]) for some in (learn, ~learn))
        every = np.concatenate([learnt << np.uint64(1) | np.uint64(1), others << np.uint64(1)])  # the lowest bit tells training runs
        del learnt, others
        every.sort()
        ahead = np.flatnonzero(np.append(True, every[1:] >> np.uint64(1) != every[:-1] >> np.uint64(1)))
        keys, count = every[ahead] >> np.uint64(1), np.add.reduceat(every & np.uint64(1), ahead).astype(np.int64)
        del every
        yield parts(number, 0, _near(keys), keys, count)
        del keys, count
        words = split_words(block["text"].combine_chunks())
        hashes = words.hashes_of_vocabulary()
        yield parts(number, PARTS, hashes, hashes, np.bincount(words.codes[np.repeat(learn, words.counts())], minlength=len(hashes)))


def _names(schema: str) -> list[str]:
    return [part.split()[0] for part in schema.split(", ")]


def _shorter(runs: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct last `length` bytes of the runs and their counts."""
    short, of = np.unique(_cut(runs, length), return_inverse=True)
    return short, np.bincount(of, counts, len(short))


def _added_up(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of several lists and their total counts."""
    keys, of = np.unique(np.concatenate([k for k, _ in counted]), return_inverse=True)
    return keys, np.bincount(of, np.concatenate([n for _, n in counted]), len(keys)).astype(np.int64)


def _whole_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[dict], np.ndarray, np.ndarray]]:
    """Rows ordered by part, cut where a part ends, with the distinct keys of these rows and their total counts.

    Runs and words are never together.

    The rows stay compressed and their counts are added up on the way, so a part
    takes memory for its distinct runs, not for each block's.
    """
    unpack = zstandard.ZstdDecompressor().decompress
    held, counted, size, limit = [], [], 0, TOGETHER
    for batch in batches:
        for row in batch.to_pylist():
            words_begin = held and held[-1]["part"] < PARTS <= row["part"]
            if size >= limit or words_begin:
                if row["part"] != held[-1]["part"]:
                    yield held, *_added_up(counted)
                    held, counted, size, limit = [], [], 0, TOGETHER
                else:
                    counted = [_added_up(counted)]
                    size = len(counted[0][0])
                    limit = max(TOGETHER, 2 * size)
            held.append(row)
            counted.append(_from_planes(unpack(row["counted"])))
            size += len(counted[-1][0])
    if held:
        yield held, *_added_up(counted)


def _looked_up(short):
    """What each row asks for, in its order: the scores of its runs in single precision, or the total counts of its words.

    Runs and words that never occurred in training have the count 0.  `kinds` adds up to the number of distinct training words.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, unpack = zstandard.ZstdCompressor(level=3).compress, zstandard.ZstdDecompressor().decompress
        for held, keys, counts in _whole_parts(batches):
            seen, kinds = counts > 0, np.zeros(len(held), np.int64)
            if held[0]["part"] < PARTS:
                runs = _as_runs(keys)
                longer = [_shorter(runs[seen], counts[seen], k + 1) for k in range(NEAR, ORDER + 1)]
                found = Trie([*short.value, *longer]).score(runs).astype(np.float32)
            else:
                found, kinds[0] = counts, seen.sum()
            for at in range(0, len(held), 1000):
                some = held[at : at + 1000]
                packed = [pack(found[np.searchsorted(keys, _from_planes(unpack(row["counted"]))[0])].tobytes()) for row in some]
                columns = [pa.array([row[name] for row in some], pa.int64()) for name in ("block", "part")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(packed, pa.binary()), pa.array(kinds[at : at + 1000])], _names(_FOUND))

    return run


_FOUND = "of_block long, part long, found binary, kinds long"
_SCORED = "doc_id long, learn boolean, n_tokens long, n_known long, base_log double, score double, kinds long"


def _scored(block: pa.Table, found: pa.Table) -> pa.Table:
    """The documents of a block with the sums over their runs and words; the end of each text is left out of n_known and base_log."""
    unpack = zstandard.ZstdDecompressor().decompress
    found = found.sort_by("part")
    runs_end = int((found["part"].to_numpy() < PARTS).sum())

    def in_order(rows: pa.Table, together: np.ndarray, kind: type) -> np.ndarray:
        values = np.empty(len(together), kind)
        values[_by_part(together)[0]] = np.frombuffer(b"".join(unpack(f) for f in rows["found"].to_pylist()), kind)
        return values

    def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(values))[starts])

    block = _unpacked(block["texts"][0])
    texts = block["text"].combine_chunks()
    runs, starts = byte_runs(texts)
    keys, of = np.unique(_near_first(runs), return_inverse=True)
    score = np.add.reduceat(in_order(found.slice(0, runs_end), _near(keys), np.float32).astype(float)[of], starts[:-1])  # no text is without its END
    del runs, of, keys
    words = split_words(texts)
    count = in_order(found.slice(runs_end), words.hashes_of_vocabulary(), np.int64)
    known, logs = sums((count > 0)[words.codes], words.starts), sums(np.log10(count + 1.0)[words.codes], words.starts)
    kinds = np.zeros(len(texts), np.int64)
    kinds[0] = found["kinds"].to_numpy().sum()
    columns = [block["doc_id"], block["learn"], *map(pa.array, (words.counts() + 1, known, logs, score, kinds))]
    return pa.table(columns, _names(_SCORED))


def _found(blocks: DataFrame) -> DataFrame:
    """The scores of the runs and the counts of the words of each block and part."""
    short = blocks.where("run is not null").groupBy("run").agg(F.sum("n").alias("n")).toArrow()
    run, n = short["run"].to_numpy().view(np.uint64), short["n"].to_numpy()
    levels = blocks.sparkSession.sparkContext.broadcast([_shorter(run, n, k + 1) for k in range(NEAR)])
    counted = blocks.where("texts is not null").select("block", "texts").mapInArrow(thrifty(_counted), _COUNTED)
    together = counted.repartition("part").sortWithinPartitions("part")
    return together.mapInArrow(thrifty(_looked_up(levels)), _FOUND)


def language_scores(documents: DataFrame, learn_from) -> DataFrame:
    """Scores of documents (doc_id, text, ...) under a model of the rows where `learn_from` holds.

    Tokens are the words between ASCII white space, A-Z lower-cased, and one end
    per text.  Returns per input row doc_id; n_tokens; n_known, the tokens seen
    in training; train_tokens; base_score, the log10 probability under smoothed
    word counts; and score, that of the text's bytes under the model.  A null
    text is an end alone.  Without training rows every byte is equally likely.
    Rows with repeated or null doc_id are scored one by one.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("learn", F.coalesce(learn_from, F.lit(False)))
    blocks = stored(texts.mapInArrow(thrifty(_blocks), _BLOCKS), "blocks")
    texts = blocks.where("texts is not null").select("block", "texts")
    rows = stored(texts.groupBy("block").cogroup(_found(blocks).groupBy("of_block")).applyInArrow(_scored, _SCORED), "scores")

    tokens, kinds, ends = rows.agg(
        F.coalesce(F.sum(F.when(F.col("learn"), F.col("n_tokens"))), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0)), F.count_if("learn")
    ).first()
    end_known = int(ends > 0)
    log_end, each = float(np.log10(ends + 1.0)), float(np.log10(tokens + kinds + end_known + 1.0))
    return rows.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + end_known).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_log") + log_end - F.col("n_tokens") * each).alias("base_score"),
        "score",
    )


def is_held_out():
    """A fixed seventh of the documents, which the model never learns from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language model scores of the whole `documents` table."""
    scores = language_scores(read_table(spark, folder, "documents"), ~is_held_out())
    return scores.select("doc_id", is_held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
