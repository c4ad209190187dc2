"""Token ids along the trie against the tokenizers library, on made-up texts."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest

from tillroll.llm.encoding import read_tokenizer
from tillroll.llm.word_bpe import TrieEncoder, decode_documents, encode_documents

ODD = [
    None, "", "  \n\t ", "x", "It's they'll WE'VE 'tis ''s", "ÀÉÎ ñandú straße ÿ ª µ º", "áé İstanbul ΑΣ", "漢字かな 한국어 😀😀",
    "<|startoftext|>Once<|endoftext|> <|StartOfText|> a<|endoftext|>b", "\x00\x1c\x1f a\x85b\xa0c d", "a" * 5000, "ab" * 700 + "!" * 300,
    "3.14159 2²⅓ x_1--y", " lead and  double\r\n\x0b\x0cspace ", "�​͸",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def drawn_texts() -> list[str]:
    draw = random.Random(5)
    texts = []
    for letters in ("ab", "aeinrst", "thequickbrownfoxjumps", "aé.,'s ", "!?.-", "etaoin shrdlu's"):
        texts += [" ".join("".join(draw.choice(letters) for _ in range(draw.randint(1, 14))) for _ in range(60)) for _ in range(40)]
    return texts


def test_ids_and_text_equal_the_library(path, library):
    texts = ODD + drawn_texts()
    encoder = TrieEncoder(read_tokenizer(path))
    ids = encoder.encode(pa.array(texts, pa.string()))
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert ids.to_pylist() == expected
    assert encoder.decode(ids).to_pylist() == [library.decode(e, skip_special_tokens=False) for e in expected]
    assert encoder.decode(ids.slice(4, 3)).to_pylist() == [library.decode(e, skip_special_tokens=False) for e in expected[4:7]]


def test_every_token_at_a_word_end_is_stable_or_splits_as_merged(path, library):
    """The vocabulary's own words, which use every merge, encode as the library does."""
    words = [t.removesuffix("</w>") for t in library.get_vocab() if t.isascii() and t.isalpha() or t.endswith("</w>") and t[:-4].isascii()]
    encoder = TrieEncoder(read_tokenizer(path))
    text = " ".join(sorted(words))
    assert encoder.encode(pa.array([text])).to_pylist()[0] == library.encode(text, add_special_tokens=False).ids


def test_documents_with_odd_rows(spark, path, library):
    rows = [(i, t, "kept") for i, t in enumerate(ODD)] + [(1, "", "kept"), (None, "no id", "kept"), (3, "x", "again")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    found = decode_documents(encode_documents(documents, path), path)
    assert found.columns == ["doc_id", "ids", "decoded"]
    expected = []
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, ids, library.decode(ids, skip_special_tokens=False)))
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))
    assert decode_documents(encode_documents(documents.limit(0), path), path).count() == 0


def test_another_kind_of_tokenizer_is_refused():
    with pytest.raises(ValueError, match="word ends"):
        TrieEncoder(read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
