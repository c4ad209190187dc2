"""Fill-in-the-middle texts against a plain version that cuts one text at a time, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from tillroll.llm import fill_in_middle as fim

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ODD = [None, "", " ", "  \n\t ", "x", "  ", "é ß 漢字 \x1f 😀", "has <P> in it", "<S>", "a <M>", "a" * 3000, " lead and  double\n\nspace ", "<", "P> <S", "<P", "M>"]


def plain_version(doc_id, text):
    text = text or ""
    units = UNITS.findall(text)
    n = len(units)
    if doc_id is None:
        return n, "plain", None, None, text
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    p, q = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:p]), "".join(units[p:q]), "".join(units[q:])
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_places_do_not_depend_on_how_many_bytes_move_at_once(monkeypatch):
    begins, displaced = np.array([0, 0, 9, 9, 20, 41]), np.array([3, 5, -9, 30, 2, 7])
    expected = [i + (5 if i < 9 else 30 if i < 20 else 2 if i < 41 else 7) for i in range(50)]
    for moved in (1, 7, 9, 50, 1000):
        monkeypatch.setattr(fim, "MOVED_BYTES", moved)
        assert np.concatenate([places for _, places in fim._places(begins, displaced, 50)]).tolist() == expected


def test_forms_and_round_trip(spark):
    draw = random.Random(1)
    pieces = ["a", "Bc", "é", "漢", " ", "  ", "\n", "\t", " ", "<", ">", "P", "<S", "M>", "x.y"]
    texts = ODD * 4 + ["".join(draw.choice(pieces) for _ in range(draw.randint(1, 60))) for _ in range(300)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "no id here"), (7, "again"), (7, "again")]
    documents = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, form string").coalesce(1)
    expected = [plain_version(i, t) for i, t in rows]
    found = fim.restored(fim.fill_in_middle(documents)).collect()
    assert [tuple(r)[1:6] for r in found] == expected
    assert [(r.doc_id, r.restored) for r in found] == [(i, t or "") for i, t in rows]
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_empty_table_and_rates(spark):
    documents = spark.createDataFrame([(i, "one two three") for i in range(50)], "doc_id long, text string")
    assert fim.restored(fim.fill_in_middle(documents.limit(0))).count() == 0
    assert {r.form for r in fim.fill_in_middle(documents, rate=0).collect()} == {"plain"}
    assert {r.form for r in fim.fill_in_middle(documents, rate=100, suffix_first=0).collect()} == {"psm"}
