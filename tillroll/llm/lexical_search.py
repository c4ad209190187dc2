"""Ranked lexical search: the best documents of a corpus for each query text.

Documents are reduced to the terms that some query holds, with their counts.  A
task orders each document's terms by how frequent they are in the corpus and
arranges the documents of a batch as a tree: documents whose frequent terms agree
share a path, and copies share all of it.  Every node knows the largest count of
each term below it and the smallest length factor.  Together they bound the score
of all documents below, so a query walks down the most promising branches first
and leaves out those that cannot reach its best documents so far.

Scores are whole numbers and equal on every run:

    weight(term) = floor(1000 * ln((2 N + 2) / (2 df + 1)))
    score        = sum of weight * (10^9 tf div (1000 tf + 12 m)),  m = 75 + 25 n N div L

N documents hold terms, L terms in all; a document has n of them, tf times the term.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table, stored
from tillroll.llm.words import FOLD_TO_ALNUM, split_words, text_blocks

# Documents whose scores are worked out together at the end of a path.
LEAF = 64
# Distinct terms of the queries that are searched in one go; more queries take more goes.
BLOCK_TERMS = 1 << 14

VECTORS = "doc_id long, n long, terms array<int>, counts array<int>"


@dataclass
class Queries:
    """Some queries: query i holds terms[i] (places in the vocabulary), each counts[i] times."""

    ids: list
    vocabulary: pa.Array
    terms: list[np.ndarray]
    counts: list[np.ndarray]


def query_blocks(queries: DataFrame, id_column: str, most_terms: int) -> Iterator[Queries]:
    """Queries in blocks of a bounded number of distinct terms; the texts of one id make up one query."""
    rows = queries.select(F.col(id_column).alias("id"), F.col("text").cast("string").alias("text")).distinct()
    ids, found, places = [], [], {}

    def block() -> Queries:
        terms, counts = zip(*(np.unique(np.concatenate(f), return_counts=True) for f in found))
        return Queries(ids, pa.array(list(places), pa.string()), list(terms), list(counts))

    for row in rows.orderBy("id", "text").toLocalIterator():
        words = split_words(pa.array([row.text], pa.string()), FOLD_TO_ALNUM)
        if not ids or ids[-1] != row.id:
            if len(places) >= most_terms:
                yield block()
                ids, found, places = [], [], {}
            ids.append(row.id)
            found.append([])
        # The vocabulary may hold an empty string, which is no word of the text.
        place = [places.setdefault(t, len(places)) if t else -1 for t in words.vocabulary.to_pylist()]
        found[-1].append(np.array(place, np.int64)[words.codes])
    if ids:
        yield block()


def _restricted(vocabulary):
    """Each document with a term as its number of terms and the counts of those in the vocabulary."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = split_words(block["text"], FOLD_TO_ALNUM)
            n = words.counts()
            place = pc.fill_null(pc.index_in(words.vocabulary, vocabulary.value), -1).to_numpy().astype(np.int64)[words.codes]
            size = len(vocabulary.value) or 1
            document = np.repeat(np.arange(len(n)), n)[place >= 0]
            keys, counts = np.unique(document * size + place[place >= 0], return_counts=True)
            ends = np.searchsorted(keys, np.arange(len(n) + 1) * size).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(v.astype(np.int32))) for v in (keys % size, counts)]
            found = pa.RecordBatch.from_arrays([block["doc_id"], pa.array(n.astype(np.int64)), *lists], ["doc_id", "n", "terms", "counts"])
            yield found.filter(pa.array(n > 0))

    return run


class DocumentTree:
    """The term vectors of some documents as a tree of shared paths.

    `m` holds the length factor of each document; document i has the terms
    terms[starts[i]:starts[i + 1]], numbered from the most frequent one on.
    """

    def __init__(self, ids: np.ndarray, m: np.ndarray, starts: np.ndarray, terms: np.ndarray, counts: np.ndarray, n_terms: int):
        length = np.diff(starts)
        inner = np.lexsort((terms, np.repeat(np.arange(len(ids)), length)))
        terms, counts = terms[inner], counts[inner]
        raw, ends = terms.astype(">u4").tobytes(), (4 * starts).tolist()
        paths = [raw[a:b] for a, b in zip(ends, ends[1:])]
        order = np.array(sorted(range(len(ids)), key=paths.__getitem__), np.int64)
        self.ids, self.m = ids[order], m[order]
        length = length[order]
        self.starts = np.concatenate([[0], np.cumsum(length)])
        at = np.repeat(starts[order] - self.starts[:-1], length) + np.arange(self.starts[-1])
        self.terms, self.counts = terms[at], counts[at].astype(np.int64)
        self._branch(self._shared())
        self._bound(n_terms)

    def _shared(self) -> np.ndarray:
        """How many terms each document's path shares with the one before it."""
        shared = np.zeros(len(self.ids), np.int64)
        for i in range(1, len(self.ids)):
            a, b, c = self.starts[i - 1 : i + 2]
            most = min(b - a, c - b)
            differs = self.terms[a : a + most] != self.terms[b : b + most]
            shared[i] = differs.argmax() if differs.any() else most
        return shared

    def _branch(self, shared: np.ndarray) -> None:
        """Cut the documents into nodes, from the root down.

        A node branches where its paths part.  Where nearly all documents stay on one
        branch, the next partings count too, and small neighbouring branches are one
        node, so the depth grows with the logarithm of the number of documents.
        """
        self.spans, self.children = [(0, len(self.ids))], []
        for first, last in self.spans:  # grows on the way
            children: list[int] = []
            gaps = shared[first + 1 : last]
            if last - first > LEAF and len(depths := np.unique(gaps)):
                for depth in depths:
                    cuts = np.concatenate([[first], first + 1 + np.flatnonzero(gaps <= depth), [last]])
                    if 2 * np.diff(cuts).max() <= last - first:
                        break
                begin = first
                for before, cut in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                    if cut - begin > LEAF and before > begin:
                        children.append(len(self.spans))
                        self.spans.append((begin, before))
                        begin = before
                children.append(len(self.spans))
                self.spans.append((begin, last))
            self.children.append(np.array(children, np.int64))

    def _bound(self, n_terms: int) -> None:
        """The largest counts, the smallest length factor and the smallest id below each node."""
        self.most = np.zeros((len(self.spans), n_terms), np.int32)
        self.least_m = np.zeros(len(self.spans), np.int64)
        self.least_id = np.zeros(len(self.spans), np.int64)
        for node in range(len(self.spans) - 1, -1, -1):
            (first, last), children = self.spans[node], self.children[node]
            if len(children):
                self.most[node] = self.most[children].max(axis=0)
            else:
                some = slice(self.starts[first], self.starts[last])
                np.maximum.at(self.most[node], self.terms[some], self.counts[some])
            self.least_m[node], self.least_id[node] = self.m[first:last].min(), self.ids[first:last].min()

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], top: int) -> list[tuple[int, int]]:
        """The `top` best of `best` and the documents here, as (-score, id) in order."""
        wanted = np.zeros(self.most.shape[1], np.int64)
        wanted[terms] = weights

        def can_enter(score: int, least_id: int) -> bool:
            return score > 0 and (len(best) < top or (-score, least_id) < best[-1])

        def bounds(nodes: np.ndarray) -> list[int]:
            return (term_scores(self.most[nodes][:, terms].astype(np.int64), self.least_m[nodes, None]) @ weights).tolist()

        stack = [(bounds(np.zeros(1, np.int64))[0], 0)]
        while stack:
            bound, node = stack.pop()
            if not can_enter(bound, int(self.least_id[node])):
                continue
            children = self.children[node]
            if len(children):
                stack += sorted(zip(bounds(children), children.tolist()))  # the most promising one on top
                continue
            first, last = self.spans[node]
            begin = self.starts[first]
            own = self.terms[begin : self.starts[last]]
            at = np.flatnonzero(wanted[own])
            document = np.searchsorted(self.starts[first : last + 1], at + begin, side="right") - 1 + first
            parts = wanted[own[at]] * term_scores(self.counts[at + begin], self.m[document])
            total = np.concatenate([[0], np.cumsum(parts)])
            scores = np.diff(total[np.searchsorted(document, np.arange(first, last + 1))])
            some = np.flatnonzero(scores)
            if len(some) > top:  # no more than `top` of them can stay
                some = some[np.lexsort((self.ids[first + some], -scores[some]))[:top]]
            best = sorted(best + list(zip((-scores[some]).tolist(), self.ids[first + some].tolist())))[:top]
        return best


def term_scores(counts: np.ndarray, m: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * counts // (1000 * counts + 12 * m)


def _searched(search, id_type: pa.DataType):
    """The best documents of a task for each query."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, rank, weights, n_documents, n_terms, top = search.value
        best: list[list[tuple[int, int]]] = [[] for _ in queries.ids]
        for batch in batches:
            if not batch.num_rows:
                continue
            starts = batch["terms"].offsets.to_numpy().astype(np.int64)
            m = 75 + 25 * batch["n"].to_numpy() * n_documents // n_terms
            tree = DocumentTree(
                batch["doc_id"].to_numpy(), m, starts - starts[0],
                rank[batch["terms"].flatten().to_numpy()], batch["counts"].flatten().to_numpy(), len(rank),
            )
            for i, (terms, counts) in enumerate(zip(queries.terms, queries.counts)):
                best[i] = tree.search(rank[terms], weights[terms] * counts, best[i], top)
        size = [len(b) for b in best]
        rows = [row for own in best for row in own]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([q for q, n in zip(queries.ids, size) for _ in range(n)], id_type),
                pa.array([d for _, d in rows], pa.int64()),
                pa.array([-s for s, _ in rows], pa.int64()),
            ],
            ["id", "doc_id", "score"],
        )

    return run


def search(documents: DataFrame, queries: DataFrame, id_column: str = "item_id", top: int = 20, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The `top` best documents (doc_id, text, ...) for each query (id_column, text, ...).

    Terms are runs of ASCII letters, digits and all other characters beyond ASCII;
    only A-Z lose their case.  Repeated terms of a query count repeatedly.  Returns
    id_column, rank (from 1), doc_id and score, without documents that share no term
    with the query; of equal scores the smaller doc_id comes first.  Null texts
    have no terms.  Rows without doc_id count in the statistics but are not ranked,
    rows with equal ids are ranked one by one, and several texts under one query id
    (or without one) are one query.
    """
    spark = documents.sparkSession
    id_field = queries.schema[id_column]
    id_type = queries.select(id_column).limit(0).toArrow().schema.field(0).type
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    results = []
    for block in query_blocks(queries, id_column, block_terms):
        vectors = stored(texts.mapInArrow(_restricted(spark.sparkContext.broadcast(block.vocabulary)), VECTORS), "term-vectors")
        n_documents, n_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        holders = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        df = np.zeros(len(block.vocabulary), np.int64)
        df[holders["term"].to_numpy()] = holders["count"].to_numpy()
        weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * d + 1))) for d in df.tolist()], np.int64)
        rank = np.empty(len(df), np.int64)
        rank[np.argsort(-df, kind="stable")] = np.arange(len(df))
        sent = spark.sparkContext.broadcast((block, rank, weights, n_documents, n_terms, top))
        schema = f"id {id_field.dataType.simpleString()}, doc_id long, score long"
        results.append(vectors.where("doc_id is not null").mapInArrow(_searched(sent, id_type), schema))
    if not results:
        return queries.select(id_column, F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    found = functools.reduce(DataFrame.unionByName, results)
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= top).select(F.col("id").alias(id_column), "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents of the whole `documents` table that match each `benchmark` item best."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
