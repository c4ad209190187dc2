"""Token counts under a unigram tokenizer, without the tokens.

A unigram tokenizer cuts a word into the pieces with the best total score.  An
Aho-Corasick automaton lists all vocabulary pieces inside a word, and dynamic
programming carries, for each position, the best score and the number of pieces
that reach it.  Each distinct word is cut once.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table
from tillroll.llm.words import split_words, text_blocks

WORD_START = "▁"
# Words whose count a worker remembers.
REMEMBERED = 400_000
# Bytes mapped to themselves: words keep their case.
_AS_IS = bytes(range(256))


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model file, without control and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size()) if not special(i)]


class PieceCounter:
    """Best score and number of pieces of single words."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        import ahocorasick

        self._pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._single = {p for p, _ in vocabulary if len(p) == 1}
        self._unknown = min((s for _, s in vocabulary), default=0.0) - 10
        self._known: dict[str, tuple[float, int]] = {}

    def _cut(self, word: str) -> tuple[float, int]:
        """The best cut; of equal ones, each position keeps the longest last piece.

        A character outside the vocabulary is spelled out as its UTF-8 bytes.
        """
        text = WORD_START + word
        best: list[tuple[float, int] | None] = [(0.0, 0)] + [None] * len(text)
        matches: list[list[tuple[int, float]]] = [[] for _ in text]
        for end, piece in self._pieces.iter(text):
            matches[end].append(piece)
        for end, character in enumerate(text):
            top = None
            for length, score in sorted(matches[end], reverse=True) if len(matches[end]) > 1 else matches[end]:
                before = best[end + 1 - length]
                if top is None or before[0] + score > top[0]:
                    top = before[0] + score, before[1] + 1
            if character not in self._single:
                before = best[end]
                if top is None or before[0] + self._unknown > top[0]:
                    top = before[0] + self._unknown, before[1] + len(character.encode())
            best[end + 1] = top
        return best[-1]

    def count(self, words: list[str]) -> list[tuple[float, int]]:
        if len(self._known) > REMEMBERED:
            self._known.clear()
        known, out = self._known, []
        for word in words:
            found = known.get(word)
            if found is None:
                found = known[word] = self._cut(word)
            out.append(found)
        return out


_counters: dict[int, PieceCounter] = {}


def _counted(vocabulary, names: list[str]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary.value
        key = hash(tuple(pieces))
        if key not in _counters:  # a worker serves many tasks
            _counters.clear()
            _counters[key] = PieceCounter(pieces)
        for block in text_blocks(batches):
            words = split_words(block["text"], _AS_IS)
            found = np.array(_counters[key].count(words.vocabulary.to_pylist()), np.float64).reshape(-1, 2)[words.codes]
            total = np.concatenate([np.zeros((1, 2)), np.cumsum(found, axis=0)])[words.starts]
            new = dict(zip(("token_score", "n_tokens"), np.diff(total, axis=0).T))
            new = {"token_score": pa.array(new["token_score"]), "n_tokens": pa.array(new["n_tokens"].astype(np.int64))}
            yield pa.RecordBatch.from_arrays([new.get(n, block[n] if n not in new else None) for n in names], names)

    return run


def count_tokens(documents: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """The documents (text, ...) with n_tokens and token_score; columns of these names are replaced.

    Texts are cut at ASCII white space and each word gets the mark of a word
    start, then the best cut into the pieces of `vocabulary` (piece, score)
    counts.  Null and wordless texts have no tokens and the score 0.
    """
    pieces = documents.sparkSession.sparkContext.broadcast(vocabulary)
    found = documents.drop("n_tokens", "token_score").withColumns({"text": F.col("text").cast("string"), "n_tokens": F.lit(0).cast("long"), "token_score": F.lit(0.0)})
    return found.mapInArrow(_counted(pieces, found.columns), found.schema)


def document_token_counts(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Token counts of the whole `documents` table.

    The vocabulary defaults to piece_bpe_32k.model in the folder that
    TOKENIZER_DIR names, its pieces and scores read as a unigram vocabulary.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(documents, read_vocabulary(path)).drop("text")
