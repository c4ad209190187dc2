"""Fill-in-the-middle documents: a text's middle moves to its end.

A model that reads such texts learns to write what belongs between a prefix and
a suffix.  Texts are cut at two word ends and written as

    psm   <P>prefix<S>suffix<M>middle
    spm   <S>suffix<P>prefix<M>middle

Tasks move whole batches of bytes at once.  Each part of a text is displaced by a
fixed number of bytes; the displacements are noted as differences where a part
begins, their running sum gives the new place of every byte, and one scatter
writes the batch.  `restored` gathers the bytes back in the same way.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table
from tillroll.llm.words import text_blocks, text_bytes, texts_from_bytes

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = 3  # bytes of a mark
# Text in a batch, and bytes moved at once; a longer text is moved part by part.
BATCH_BYTES, MOVED_BYTES = 4 << 20, 1 << 20

FORMS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def _places(begins: np.ndarray, displaced: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """The new places of `size` bytes, some at a time.

    The bytes from begins[i] to begins[i + 1] are displaced by displaced[i].
    """
    change = np.diff(displaced, prepend=0)
    before = 0
    for first in range(0, size, MOVED_BYTES):
        last = min(first + MOVED_BYTES, size)
        some = slice(*np.searchsorted(begins, [first, last]))
        steps = np.zeros(last - first, np.int64)
        np.add.at(steps, begins[some] - first, change[some])  # empty parts begin where the next one does
        steps[0] += before
        displacement = np.cumsum(steps)
        before = displacement[-1]
        yield slice(first, last), np.arange(first, last) + displacement


def _cuts(data: np.ndarray, starts: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units per text, and the places where its prefix and its middle end.

    A unit is a word with the white space before it, or white space that ends a text.
    """
    space = (data == 32) | ((data >= 9) & (data <= 13))
    ends_unit = np.zeros(len(data), bool)
    ends_unit[:-1] = ~space[:-1] & space[1:]
    ends_unit[starts[1:][np.diff(starts) > 0] - 1] = True
    unit_ends = np.flatnonzero(ends_unit) + 1
    before = np.searchsorted(unit_ends, starts, side="right")
    n = np.diff(before)
    taken = np.sort(draws % (n + 1)[:, None], axis=1)
    at = np.concatenate([[0], unit_ends])[before[:-1, None] + taken]
    at = np.where(taken == 0, starts[:-1, None], at)
    return n, at[:, 0], at[:, 1]


def _transformed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, limit=BATCH_BYTES):
        data, starts = text_bytes(block["text"])
        draws = np.stack([block[c].to_numpy(zero_copy_only=False) for c in ("first_cut", "second_cut")], axis=1)
        n, p, q = _cuts(data, starts, draws)
        form = block["form"].to_numpy(zero_copy_only=False).astype("U5")
        begin, end = starts[:-1], starts[1:]
        prefix, middle, suffix = p - begin, q - p, end - q
        changed, spm = form != "plain", form == "spm"
        size = end - begin + 3 * MARK * changed
        out_starts = np.concatenate([[0], np.cumsum(size)])
        out = out_starts[:-1]
        first_mark, second_mark = out, out + MARK + np.where(spm, suffix, prefix)
        third_mark = out_starts[1:] - middle - MARK
        # Where prefix, middle and suffix go; a plain text stays in one piece.
        to = np.stack([np.where(spm, second_mark, first_mark) + MARK, third_mark + MARK, np.where(spm, first_mark, second_mark) + MARK], axis=1)
        begins = np.stack([begin, p, q], axis=1)
        displaced = np.where(changed[:, None], to - begins, (out - begin)[:, None])
        moved = np.empty(out_starts[-1], np.uint8)
        for some, places in _places(begins.ravel(), displaced.ravel(), len(data)):
            moved[places] = data[some]
        for mark, at in (
            (PREFIX, np.where(spm, second_mark, first_mark)),
            (SUFFIX, np.where(spm, first_mark, second_mark)),
            (MIDDLE, third_mark),
        ):
            moved[at[changed, None] + np.arange(MARK)] = np.frombuffer(mark, np.uint8)
        leads = np.append((data & 0xC0) != 0x80, False)  # one byte of each character
        chars = np.add.reduceat(leads, begins.ravel(), dtype=np.int64).reshape(-1, 3)
        yield pa.RecordBatch.from_arrays(
            [
                block["doc_id"],
                pa.array(n.astype(np.int64)),
                block["form"],
                pa.array(np.where(prefix > 0, chars[:, 0], 0), mask=~changed),
                pa.array(np.where(middle > 0, chars[:, 1], 0), mask=~changed),
                texts_from_bytes(moved, out_starts),
            ],
            ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
        )


def fill_in_middle(documents: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """Move the middle of some documents (doc_id, text, ...) to their end.

    `rate` percent of the texts change, and `suffix_first` percent of those start
    with the suffix.  Form and cuts follow from a hash of `seed` and doc_id alone,
    so a rerun gives the same texts, and rows with equal ids are cut alike.  Empty
    and null texts, texts that hold a mark already and rows without doc_id stay
    plain.  Returns one row per document: doc_id, n (units that can be cut apart),
    form, prefix_chars, middle_chars and output.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256)
    draw = [F.coalesce(F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long"), F.lit(0)) for k in range(4)]
    plain = (F.col("text") == "") | F.col("digest").isNull() | (draw[2] % 100 >= rate)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain |= F.col("text").contains(mark.decode())
    form = F.when(plain, "plain").when(draw[3] % 100 < suffix_first, "spm").otherwise("psm")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), digest.alias("digest"))
    rows = rows.select("doc_id", "text", form.alias("form"), draw[0].alias("first_cut"), draw[1].alias("second_cut"))
    return rows.mapInArrow(_transformed, FORMS)


def _restored(names: list[str]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "output", BATCH_BYTES):
            data, starts = text_bytes(block["output"])
            form = block["form"].to_numpy(zero_copy_only=False).astype("U5")
            changed, spm = form != "plain", form == "spm"
            # Each changed text holds each mark once, in the order of its form.
            found = np.flatnonzero((data[:-2] == PREFIX[0]) & (data[2:] == PREFIX[2]) & np.isin(data[1:-1], np.frombuffer(b"PSM", np.uint8)))
            owner = np.searchsorted(starts, found, side="right") - 1
            found = found[changed[owner] & (found + MARK <= starts[owner + 1])].reshape(-1, 3)
            marks = np.zeros((len(form), 3), np.int64)
            marks[changed] = found
            begin, end = starts[:-1], starts[1:]
            head, tail = marks[:, 1] - marks[:, 0] - MARK, marks[:, 2] - marks[:, 1] - MARK
            prefix, middle = np.where(spm, tail, head), end - marks[:, 2] - MARK
            out_starts = np.concatenate([[0], np.cumsum(end - begin - 3 * MARK * changed)])
            out = out_starts[:-1]
            begins = np.stack([out, out + prefix, out + prefix + middle], axis=1)
            source = np.stack([np.where(spm, marks[:, 1], marks[:, 0]), marks[:, 2], np.where(spm, marks[:, 0], marks[:, 1])], axis=1) + MARK
            displaced = np.where(changed[:, None], source - begins, (begin - out)[:, None])
            begins = np.where(changed[:, None], begins, out[:, None])
            back = np.empty(out_starts[-1], np.uint8)
            for some, places in _places(begins.ravel(), displaced.ravel(), len(back)):
                back[some] = data[places]
            texts = texts_from_bytes(back, out_starts)
            yield pa.RecordBatch.from_arrays([texts if n == "restored" else block[n] for n in names], names)

    return run


def restored(transformed: DataFrame) -> DataFrame:
    """The rows of `fill_in_middle` with a column `restored`: the text as it was, from output and form."""
    rows = transformed.withColumn("restored", F.lit(""))
    return rows.mapInArrow(_restored(rows.columns), rows.schema)


def document_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Transform the whole `documents` table, restore it, and digest both texts of each document."""
    return restored(fill_in_middle(read_table(spark, folder, "documents"))).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(F.col("restored").cast("binary"), 256).alias("restored_sha256"),
    )
