"""Token ids of Arrow text columns, by the tokenizers library.

A byte-level BPE tokenizer never joins characters across a single space or line
end that stands between two other characters, nor a letter and the punctuation
after it.  Texts are cut there; each distinct atom is encoded once, and the ids of
a text are put together from them, which gives the same ids as encoding the text
at once.
"""

from __future__ import annotations

import array
import functools
import os
import re

import numpy as np
import pyarrow as pa

from tillroll.llm.words import text_bytes, texts_from_bytes

# Atoms whose ids a worker remembers, and atoms encoded as one text.
REMEMBERED, JOINED = 150_000, 2000

# One word to the tokenizer, with the space before it.
_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Bytes that end a word when they follow a letter.
_ENDS_WORD = np.isin(np.arange(256), np.frombuffer(b".,;:!?", np.uint8))
# Atoms that keep their ids when line ends separate them from others.
_JOINABLE = re.compile(r" ?\S+")


def read_tokenizer(path: str) -> str:
    """The content of a tokenizer file, to be sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _packed(ids: list[int]) -> bytes:
    return array.array("I", ids).tobytes()


class PieceEncoder:
    """Encodes texts piece by piece with a byte-level BPE tokenizer."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        full = Tokenizer.from_str(tokenizer)
        self._encode = functools.partial(full.encode_batch_fast, add_special_tokens=False)
        self._merge = full.model.tokenize
        (self._line_end,) = self._encode(["\n"])[0].ids
        # The character that stands for each byte in the model's vocabulary.
        self._shown = {b: full.pre_tokenizer.pre_tokenize_str(chr(b))[0][0] for b in range(128)}
        wide = "".join(full.pre_tokenizer.pre_tokenize_str(chr(c))[0][0] for c in range(128, 256))
        self._shown |= {b: c for x, c in zip((chr(c).encode() for c in range(128, 256)), zip(wide[::2], wide[1::2])) for b, c in zip(x, c)}
        self._known: dict[str, bytes] = {}

    def _learn(self, atoms: list[str]) -> None:
        """Remember the ids of atoms: lone words go straight to the merges, others through the whole tokenizer."""
        joinable, rest = [], []
        for atom in atoms:
            if _WORD.fullmatch(atom):
                spelt = atom.replace(" ", self._shown[32]) if atom.isascii() else atom.encode().decode("latin-1").translate(self._shown)
                merged = self._merge(spelt)
                self._known[atom] = _packed([t.id for t in merged])
            else:
                (joinable if _JOINABLE.fullmatch(atom) else rest).append(atom)
        for first in range(0, len(joinable), JOINED):
            some = joinable[first : first + JOINED]
            ids = np.array(self._encode(["\n".join(some)])[0].ids, np.uint32)
            ends = np.append(np.flatnonzero(ids == self._line_end), len(ids)).tolist()
            raw, begin = ids.tobytes(), 0
            for atom, end in zip(some, ends):
                self._known[atom] = raw[4 * begin : 4 * end]
                begin = end + 1
        for atom, encoded in zip(rest, self._encode(rest)):
            self._known[atom] = _packed(encoded.ids)

    def _ids(self, atoms: list[str]) -> list[bytes]:
        """The ids of each atom; a worker remembers those of the last atoms that it met."""
        known = self._known
        self._learn([a for a in atoms if a not in known])
        out = [known[a] for a in atoms]
        if len(known) > REMEMBERED:
            self._known = dict(zip(atoms, out))
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text's ids start; null counts as empty."""
        ids, size, codes, starts = self._encoded_atoms(texts)
        begin = np.cumsum(size) - size
        flat = np.frombuffer(b"".join(ids), np.uint32)
        end = np.concatenate([[0], np.cumsum(size[codes])])
        at = np.repeat(begin[codes] - end[:-1], size[codes]) + np.arange(end[-1])
        return flat[at], end[starts]

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text."""
        _, size, codes, starts = self._encoded_atoms(texts)
        return np.diff(np.concatenate([[0], np.cumsum(size[codes])])[starts])

    def _encoded_atoms(self, texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """Ids and their number for each distinct atom, the atoms in order, and where each text's begin."""
        data, starts = text_bytes(texts)
        begins = _atoms(data, starts)
        atoms = texts_from_bytes(data, np.append(begins, len(data))).dictionary_encode()
        ids = self._ids(atoms.dictionary.to_pylist())
        return ids, np.array([len(i) for i in ids], np.int64) // 4, atoms.indices.to_numpy(), np.searchsorted(begins, starts)


def _atoms(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where to cut the bytes of some texts: at their starts and at places where the tokenizer always cuts."""
    # Characters that are surely no white space: visible ASCII, and the letters whose first byte is C3.
    visible = (data > 32) & (data < 127)
    wide = data == 0xC3
    before = np.zeros(len(data), bool)
    before[1:] = visible[:-1]
    before[2:] |= wide[:-2]
    after = np.zeros(len(data), bool)
    after[:-1] = visible[1:] | wide[1:]
    filled = np.diff(starts) > 0
    before[starts[:-1][filled]] = after[starts[1:][filled] - 1] = False
    lone = before & after
    cut = lone & ((data == 32) | (data == 10))
    cut[1:] |= (lone & (data == 10))[:-1]
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    cut[1:] |= letter[:-1] & _ENDS_WORD[data[1:]]
    cut[starts[:-1][filled]] = True
    return np.flatnonzero(cut)


@functools.lru_cache(maxsize=2)
def encoder(tokenizer: str) -> PieceEncoder:
    """One encoder per tokenizer and Python worker."""
    return PieceEncoder(tokenizer)
