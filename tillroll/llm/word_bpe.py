"""Token ids of a BPE vocabulary with word ends, found along a trie of words.

Merging works on words, so each distinct word of a block of texts is encoded
once.  The distinct words form a trie.  A depth-first walk carries one state per
character of the current path: the last token of the encoding of the text up to
there.  That token and the state where it begins are all that longer words need,
so the encoding of a shared prefix is computed once for all words below it.

A token is the last one of a prefix exactly when merging would leave the border
to the token before it alone.  `stable` decides that for two tokens by undoing
their merges at the border, from the last one back.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.encoding import read_tokenizer
from tillroll.llm.tables import read_table
from tillroll.llm.words import text_blocks

# Text whose distinct words make up one trie.
BLOCK_BYTES = 8 << 20
_NEVER = 1 << 60

# Strings that the tokenizer's own steps would leave as they are, but for case, and cut as below.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_SIMPLE = re.compile(f"[{_LETTERS}!-&(-~]*")
_WORDS = re.compile(f"[{_LETTERS}]+|[0-9]|[^{_LETTERS}0-9]+")


def _lengths(tokens: Iterable[str]) -> dict[str, tuple[int, ...]]:
    """The lengths that tokens with the same last three characters have, from the longest on."""
    found: dict[str, set[int]] = {}
    for token in tokens:
        if len(token) > 2:
            found.setdefault(token[-3:], {2, 1}).add(len(token))
    return {end: tuple(sorted(lengths, reverse=True)) for end, lengths in found.items()}


class TrieEncoder:
    """Encodes texts with a byte-level BPE tokenizer whose words end in a suffix."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        content = json.loads(tokenizer)
        model = content["model"]
        suffix, ids = model["end_of_word_suffix"], model["vocab"]
        if not suffix or content["decoder"] is not None or model["dropout"] or model["ignore_merges"]:
            raise ValueError("the tokenizer must mark word ends by a suffix and have no decoder, dropout or unmerged words")
        full = Tokenizer.from_str(tokenizer)
        self._normalized, self._cut = full.normalizer.normalize_str, full.pre_tokenizer.pre_tokenize_str
        letters = [chr(c) for c in range(192, 256) if c not in (215, 247)]
        self._shown = {ord(c): self._cut(c)[0][0] for c in letters}  # as the vocabulary spells their bytes
        self._special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self._specials = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None

        count = 1 + max([*ids.values(), *self._special.values()])
        texts = [""] * count
        for text, token in [*ids.items(), *self._special.items()]:
            texts[token] = text
        self._texts = pa.array(texts)
        # Tokens within and at the end of a word, by their text.
        inner = {t: i for t, i in ids.items() if not t.endswith(suffix)}
        final = {t[: -len(suffix)]: i for t, i in ids.items() if t.endswith(suffix)}
        self._inner, self._final = (inner, _lengths(inner)), (final, _lengths(final))
        self._length = [len(t.removesuffix(suffix)) for t in texts]

        self._count = count
        self._rank: dict[int, int] = {}  # of the merge of two tokens
        self._born, self._parts = [-1] * count, [(-1, -1)] * count
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            parts = ids[left], ids[right]
            merged = ids[left + right]
            self._rank[parts[0] * count + parts[1]] = rank
            self._born[merged], self._parts[merged] = rank, parts

    def stable(self, left: int, right: int) -> bool:
        """Whether merging keeps two neighbouring tokens apart."""
        born, parts, rank, count = self._born, self._parts, self._rank, self._count
        left_until = right_until = _NEVER  # when the next merge takes the token at the border
        while True:
            merge = rank.get(left * count + right)
            # Of two merges of one rank the left one comes first.
            if merge is not None and merge < left_until and merge <= right_until:
                return False
            if born[left] > born[right]:
                left_until, left = born[left], parts[left][1]
            elif born[right] >= 0:
                right_until, right = born[right], parts[right][0]
            else:
                return True

    def _last_token(self, word: str, end: int, vocabulary: tuple[dict, dict], path: list[int]) -> int:
        """The last token of word[:end]; `path` holds that of every shorter prefix."""
        tokens, lengths = vocabulary
        for length in lengths.get(word[end - 3 : end] if end > 2 else "", (2, 1)):
            if length <= end:
                token = tokens.get(word[end - length : end])
                if token is not None and (length == end or self.stable(path[end - length - 1], token)):
                    return token
        raise ValueError(f"the vocabulary lacks a character of {word!r}")

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """The token ids of each distinct word, spelt as in the vocabulary."""
        found = {}
        path: list[int] = []
        walked = ""
        for word in sorted(words):  # a trie's words in depth-first order
            shared = 0
            for a, b in zip(walked, word):
                if a != b:
                    break
                shared += 1
            del path[shared:]
            for end in range(len(path) + 1, len(word)):
                path.append(self._last_token(word, end, self._inner, path))
            token, end = self._last_token(word, len(word), self._final, path), len(word)
            ids = [token]
            while end := end - self._length[token]:
                token = path[end - 1]
                ids.append(token)
            found[word] = ids[::-1]
            walked = word[:-1]
        return found

    def _words(self, piece: str) -> list[str | int]:
        """The words of a text without white space, and the ids of special tokens in it."""
        if _SIMPLE.fullmatch(piece) and not (self._specials and self._specials.search(piece)):
            words = _WORDS.findall(piece.lower())
            return words if piece.isascii() else [w.translate(self._shown) for w in words]
        found: list[str | int] = []
        for part in self._specials.split(piece) if self._specials else [piece]:
            if part in self._special:
                found.append(self._special[part])
            elif part:
                found += [w for w, _ in self._cut(self._normalized(part))]
        return found

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The token ids of each text; null counts as empty."""
        lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
        pieces = lists.flatten().dictionary_encode()
        words = [self._words(p) for p in pieces.dictionary.to_pylist()]
        known: dict = self.encode_words({w for own in words for w in own if isinstance(w, str)})
        known |= {i: [i] for i in self._special.values()}
        ids = [[i for w in own for i in known[w]] for own in words]
        size = np.array([len(i) for i in ids], np.int64)
        flat = np.array([i for own in ids for i in own], np.int32)
        codes = pieces.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(size[codes])])
        at = np.repeat((np.cumsum(size) - size)[codes] - ends[:-1], size[codes]) + np.arange(ends[-1])
        starts = lists.offsets.to_numpy()
        return pa.ListArray.from_arrays(pa.array(ends[starts - starts[0]].astype(np.int32)), pa.array(flat[at]))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids: the tokens as the vocabulary spells them, between spaces."""
        texts = self._texts.take(ids.flatten())
        starts = ids.offsets.to_numpy()
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(starts - starts[0]), texts), " ")


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> TrieEncoder:
    return TrieEncoder(tokenizer)


def _encoded(tokenizer):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=BLOCK_BYTES):
            yield pa.RecordBatch.from_arrays([block["doc_id"], _encoder(tokenizer.value).encode(block["text"])], ["doc_id", "ids"])

    return run


def encode_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """The token ids of documents (doc_id, text, ...): one row with doc_id and ids for each.

    `tokenizer_path` names a tokenizer file of the tokenizers library, which only
    this process reads.  Ids are those of the library without added special tokens,
    truncation or padding; special tokens spelt out in a text get their own ids.
    Null and empty texts have no ids.  Repeated rows and rows without doc_id are
    encoded like all others.
    """
    tokenizer = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_encoded(tokenizer), "doc_id long, ids array<int>")


def _decoded(tokenizer, names: list[str]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _encoder(tokenizer.value).decode(batch["ids"])
            yield pa.RecordBatch.from_arrays([texts if n == "decoded" else batch[n] for n in names], names)

    return run


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """The rows of `encode_documents` with a column `decoded`: the text that their ids stand for."""
    tokenizer = encoded.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    rows = encoded.withColumn("decoded", F.lit(""))
    return rows.mapInArrow(_decoded(tokenizer, rows.columns), rows.schema)


def document_encodings(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode the whole `documents` table, decode it, and digest both for each document.

    The tokenizer defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decode_documents(encode_documents(read_table(spark, folder, "documents"), path), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
