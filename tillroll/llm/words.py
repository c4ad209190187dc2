"""Words, word hashes and word windows of Arrow text columns.

Tasks see documents as Arrow batches.  A batch is cut into blocks of bounded
text size, split into words by Arrow, and from there on handled as integer
arrays: one code per word and one 64-bit hash per distinct word.  Null texts
count as empty.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once in a task; one longer document is a block of its own.
BLOCK_BYTES = 8 << 20

_UPPER, _LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
# A-Z lower-cased, everything else kept.
FOLD_CASE = bytes.maketrans(_UPPER, _LOWER)
# As FOLD_CASE, and every ASCII character but letters and digits becomes a space.
FOLD_TO_ALNUM = bytes(
    b if b >= 128 or chr(b).isalnum() else 32 for b in FOLD_CASE
)

# An odd multiplier and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass
class Words:
    """The words of some texts: text i has the words starts[i] to starts[i + 1]."""

    codes: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    def hashes_of_vocabulary(self) -> np.ndarray:
        return hash_strings(self.vocabulary)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word."""
        return self.hashes_of_vocabulary()[self.codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """One 64-bit hash per string, the same in every process."""
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a block hold about `limit` bytes at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            before = size[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(size, before + limit, side="right")))
            yield batch.slice(first, last - first)
            first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text begins; null is empty."""
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.string()), "")])
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


def texts_from_bytes(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The texts that `text_bytes` took apart."""
    return pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data))


def thrifty(run):
    """Make a task function return the memory that it no longer needs when a task ends.

    Spark keeps Python workers for later tasks.  Without this, idle ones hold on to
    the most that any of their tasks ever took.
    """

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries keep freed memory
            if trim:
                trim(0)

    return task


def translated(texts: pa.Array, table: bytes) -> pa.Array:
    """The texts with every byte mapped by `table`; null becomes empty."""
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.string()), "")])
    _, offsets, data = texts.buffers()
    data = data.to_pybytes().translate(table) if data else b""
    return pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer(data), offset=texts.offset)


def split_words(texts: pa.Array, table: bytes = FOLD_CASE) -> Words:
    """Words between ASCII white space, after mapping each byte by `table`."""
    lists = pc.ascii_split_whitespace(translated(texts, table))
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    starts = lists.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    empty = pc.index(encoded.dictionary, "").as_py()
    if empty >= 0:  # white space at either end of a text leaves an empty string
        keep = codes != empty
        starts = np.concatenate([[0], np.cumsum(keep)])[starts]
        codes = codes[keep]
    return Words(codes, encoded.dictionary, starts)


class Windows:
    """Hashes of runs of consecutive words, for any length of run."""

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        self._up = np.cumprod(np.full(n + 1, _BASE, np.uint64))
        down = np.cumprod(np.full(n, _INVERSE, np.uint64))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * down, dtype=np.uint64)])

    def at(self, first: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """The hash of the `length` words from each position in `first` on."""
        return mixed((self._sums[first + length] - self._sums[first]) * self._up[first] + np.asarray(length, np.uint64))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def window_starts(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where `length` words of one text begin, and the text of each."""
    count = np.maximum(np.diff(starts) - length + 1, 0)
    text = np.repeat(np.arange(len(count)), count)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    return starts[text] + offset, text


class HashIndex:
    """Finds 64-bit hashes in a fixed set, vectorised."""

    _SHIFT = np.uint64(42)  # 22 leading bits pick a cell of a filter

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys.astype(np.uint64))
        self._filter = np.zeros(1 << 22, bool)
        self._filter[self.keys >> self._SHIFT] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in `hashes` that hold a key, and the key's place in `keys`."""
        maybe = np.flatnonzero(self._filter[hashes >> self._SHIFT])
        place = np.searchsorted(self.keys, hashes[maybe])
        place[place == len(self.keys)] = 0
        found = self.keys[place] == hashes[maybe] if len(self.keys) else np.zeros(0, bool)
        return maybe[found], place[found]
