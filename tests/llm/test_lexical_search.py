"""Ranked search against a version that scores every document, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tillroll.llm import lexical_search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERMS.findall((text or "").translate(LOWER))


def ranked_by_scoring_all(documents, queries, top=20):
    held = [(i, Counter(terms(t))) for i, t in documents]
    held = [(i, c) for i, c in held if c]
    n_documents, n_terms = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    found = []
    for query, text in queries:
        scored = []
        for i, c in held:
            if i is None:
                continue
            m = 100 - 25 + (25 * sum(c.values()) * n_documents) // n_terms
            score = 0
            for t in terms(text):
                w = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df[t] + 1)))
                score += w * ((1000000000 * c[t]) // (1000 * c[t] + 12 * m))
            if score > 0:
                scored.append((-score, i))
        found += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def made_documents(n=900, seed=2):
    draw = random.Random(seed)
    words = ["".join(draw.choice("abcdeé1") for _ in range(draw.randint(1, 3))) for _ in range(150)]
    text = lambda: " ".join(words[min(int(draw.expovariate(0.03)), 149)] for _ in range(draw.choice([1, 3, 20, 60])))
    documents = [(i, text()) for i in range(n)]
    documents += [(n + i, documents[5][1].upper() + "!") for i in range(200)]  # a group of copies
    documents += [(2000, None), (2001, ""), (2002, " ,.\n"), (None, text()), (2003, "The-end of\x1fit İ"), (2004, "a " * 4000)]
    return documents, [(i, text()) for i in range(30)] + [(40, None), (41, "?!"), (42, "the END İ"), (43, documents[5][1]), (44, "nowhere a a a")]


@pytest.mark.parametrize("block_terms", [20, 1 << 14])
def test_equals_scoring_every_document(spark, block_terms):
    documents, queries = made_documents()
    table = spark.createDataFrame([(i, t, 5) for i, t in documents], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame([(i, t, "x") for i, t in queries], "item_id int, text string, rank string")
    found = lexical_search.search(table, asked, block_terms=block_terms)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == ranked_by_scoring_all(documents, queries)


def test_repeated_documents_and_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "b")], "doc_id long, text string")
    queries = spark.createDataFrame([("q", "a"), ("q", "a"), (None, "b")], "name string, text string")
    found = lexical_search.search(documents, queries, "name", top=2).collect()
    assert sorted((r.name or "", r.rank, r.doc_id) for r in found) == [("", 1, 2), ("", 2, 1), ("q", 1, 1), ("q", 2, 1)]
    assert lexical_search.search(documents.limit(0), queries, "name").count() == 0
    assert lexical_search.search(documents, queries.limit(0), "name").count() == 0
