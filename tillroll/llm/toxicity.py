"""A toxicity classifier on subword embeddings.

A word is the bag of its character n-grams; each n-gram has a small embedding, a
text is the average over its words, and a linear softmax on that average gives
the label.  Embeddings and softmax are trained together.  A misspelt or unseen
word shares n-grams, and so vectors, with the words it resembles.

Tasks turn labelled texts into weighted n-grams, the driver fits the model on a
bounded number of them in numpy, and tasks score all texts with it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table
from tillroll.llm.words import mixed, split_words, text_blocks, thrifty

NGRAMS = (3, 4, 5)
BUCKET_BITS = 18
DIMENSIONS = 4
# The model is fitted on at most this many labelled texts, picked by a hash of their id.
FITTED_TEXTS = 4000
# Standard errors by which an n-gram's use must differ between the labels.
SIGNIFICANT = 5
ROUNDS, RATE, DECAY = 300, 0.05, 1e-3
# Text and distinct words that a task scores at once.
SCORED_BYTES, SCORED_WORDS = 4 << 20, 1 << 14
# From this score on a text counts as toxic.
TOXIC_FROM = 0.3


@dataclass
class Model:
    """n-gram embeddings (buckets x dimensions) and a softmax over two labels."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def ngram_scores(self) -> np.ndarray:
        """What each n-gram adds to the log-odds of label 1."""
        return self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])


def word_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram buckets of all words, marked at both ends, and where each word's begin."""
    words = vocabulary.to_pylist()
    points = np.frombuffer("".join([f"<{w}>" for w in words]).encode("utf-32-le"), np.uint32).astype(np.uint64)
    length = np.array([len(w) + 2 for w in words], np.int64)
    begin = np.cumsum(length) - length
    word = np.repeat(np.arange(len(words)), length)
    left = (begin + length)[word] - np.arange(len(points))  # characters to the word's end
    found, owner = [], []
    key = np.zeros(len(points), np.uint64)
    for n in range(1, max(NGRAMS) + 1):
        whole = max(len(points) - n + 1, 0)
        key[:whole] = key[:whole] * np.uint64(0x9E3779B97F4A7C15) + points[n - 1 :]
        if n in NGRAMS:
            at = np.flatnonzero(left >= n)
            found.append(mixed(key[at] + np.uint64(n)) >> np.uint64(64 - BUCKET_BITS))
            owner.append(word[at])
    found, owner = np.concatenate(found).astype(np.int32), np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    count = np.bincount(owner, minlength=len(words))  # at least one: "<" + a character + ">"
    return found[order], np.concatenate([[0], np.cumsum(count)])


def _bags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as n-gram buckets and weights that add up to 1."""
    for block in text_blocks(batches):
        words = split_words(block["text"])
        ngrams, starts = word_ngrams(words.vocabulary)
        share = 1 / np.maximum(np.diff(starts), 1)
        buckets, weights = [], []
        for first, last in zip(words.starts[:-1], words.starts[1:]):
            code, count = np.unique(words.codes[first:last], return_counts=True)
            size = np.diff(starts)[code]
            at = np.repeat(starts[code] - np.cumsum(size) + size, size) + np.arange(size.sum())
            bucket, own = np.unique(ngrams[at], return_inverse=True)
            total = np.bincount(own, np.repeat(count * share[code], size), minlength=len(bucket))
            buckets.append(bucket)
            weights.append((total / max(last - first, 1)).astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [block["label"], pa.array(buckets, pa.list_(pa.int32())), pa.array(weights, pa.list_(pa.float32()))], ["label", "buckets", "weights"]
        )


def fit(labels: np.ndarray, buckets: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> Model:
    """Train embeddings and softmax together by Adam on the whole sample.

    Text i has the n-grams buckets[starts[i]:starts[i + 1]] with their weights.
    Only n-grams whose use differs between the labels by more than chance get
    an embedding; the rest would let the model learn single texts by heart.
    """
    n, share, size = len(labels), labels.mean(), 1 << BUCKET_BITS
    text = np.repeat(np.arange(n, dtype=np.int32), np.diff(starts))
    spread = np.sqrt(np.bincount(buckets, weights**2, size) / n)
    drift = np.abs(np.bincount(buckets, weights * (labels - share).astype(np.float32)[text], size)) / n
    differs = drift > SIGNIFICANT * spread * np.sqrt(share * (1 - share) / n)
    keep = differs[buckets]
    text, buckets = text[keep], buckets[keep]
    weights = (weights[keep] / spread[buckets]).astype(np.float32)
    starts = np.searchsorted(text, np.arange(n + 1))

    random = np.random.default_rng(7)
    used, column = np.unique(buckets, return_inverse=True)
    parameters = [
        random.normal(0, 0.001, (len(used), DIMENSIONS)).astype(np.float32),
        random.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32),
        np.log(np.bincount(labels, minlength=2) + 1.0).astype(np.float32),
    ]
    by_column = np.argsort(column, kind="stable")
    column_starts = np.searchsorted(column[by_column], np.arange(len(used)))
    text_by_column, weight_by_column = text[by_column], weights[by_column]
    filled = np.flatnonzero(np.diff(starts))
    target = np.eye(2, dtype=np.float32)[labels]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    for step in range(1, ROUNDS + 1 if len(used) else 1):
        embeddings, softmax, bias = parameters
        mean = np.zeros((n, DIMENSIONS), np.float32)
        for d in range(DIMENSIONS):
            mean[filled, d] = np.add.reduceat(weights * embeddings[column, d], starts[filled])
        odds = mean @ softmax + bias
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        error = (odds / odds.sum(axis=1, keepdims=True) - target) / n
        back = error @ softmax.T
        slope = np.stack([np.add.reduceat(weight_by_column * back[text_by_column, d], column_starts) for d in range(DIMENSIONS)], axis=1)
        slopes = (slope + DECAY * embeddings, mean.T @ error + DECAY * softmax, error.sum(axis=0))
        for p, g, (m, v) in zip(parameters, slopes, moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    embeddings = np.zeros((size, DIMENSIONS), np.float32)
    embeddings[used] = parameters[0] / spread[used, None]
    return Model(embeddings, parameters[1], parameters[2])


def train(labelled: DataFrame, most: int = FITTED_TEXTS) -> Model:
    """Fit a model on rows (id, text, label 0 or 1), at most `most` of them, picked by a hash of the id.

    Rows with another or no label are ignored.  Without any row, every text gets
    the score 0.5.
    """
    rows = labelled.where("label in (0, 1)").select("id", F.col("text").cast("string").alias("text"), F.col("label").cast("long").alias("label"))
    rows = rows.orderBy(F.xxhash64("id"), "id", "label", "text").limit(most).select("text", "label")
    bags = rows.mapInArrow(thrifty(_bags), "label long, buckets array<int>, weights array<float>").toArrow().combine_chunks()
    if not bags.num_rows:
        return Model(np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32), np.zeros((DIMENSIONS, 2)), np.zeros(2))
    size = np.array([len(b) for b in bags["buckets"]], np.int64)
    flat = [bags[c].combine_chunks().flatten().to_numpy() for c in ("buckets", "weights")]
    return fit(bags["label"].to_numpy(), *flat, np.concatenate([[0], np.cumsum(size)]))


def word_scores(vocabulary: pa.Array, ngram_scores: np.ndarray) -> np.ndarray:
    """The mean score of each word's n-grams, worked out for some words at a time."""
    each = [np.zeros(0)]
    for first in range(0, len(vocabulary), SCORED_WORDS):
        ngrams, starts = word_ngrams(vocabulary.slice(first, SCORED_WORDS))
        total = np.concatenate([[0.0], np.cumsum(ngram_scores[ngrams])])
        each.append(np.diff(total[starts]) / np.maximum(np.diff(starts), 1))
    return np.concatenate(each)


def _scored(model, names: list[str]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngram_scores, bias = model.value
        for block in text_blocks(batches, limit=SCORED_BYTES):
            words = split_words(block["text"])
            each = word_scores(words.vocabulary, ngram_scores)
            total = np.concatenate([[0.0], np.cumsum(each[words.codes])])
            odds = bias + np.diff(total[words.starts]) / np.maximum(words.counts(), 1)
            score = pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))
            yield pa.RecordBatch.from_arrays([score if n == "toxicity" else block[n] for n in names], names)

    return run


def toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """The documents (text, ...) with a column `toxicity` from 0 to 1; a column of that name is replaced.

    Every word of a text counts.  A null or wordless text gets the score of the
    labels' shares alone.
    """
    scores = documents.sparkSession.sparkContext.broadcast((model.ngram_scores().astype(np.float64), float(model.bias[1] - model.bias[0])))
    found = documents.drop("toxicity").withColumns({"text": F.col("text").cast("string"), "toxicity": F.lit(0.0)})
    return found.mapInArrow(thrifty(_scored(scores, found.columns)), found.schema)


def is_held_out():
    """A fixed quarter of the documents, whose labels are never learnt from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def trained_on_labels(documents: DataFrame, labels: DataFrame) -> Model:
    """A model from the labelled documents (labels: doc_id, toxic) that are not held out."""
    known = labels.where("toxic in (0, 1)").where(~is_held_out()).select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    # Pick the sample before the texts are joined, so that few texts move.
    known = known.orderBy(F.xxhash64("id"), "id", "label").limit(FITTED_TEXTS)
    return train(documents.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("id")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the whole `documents` table, learnt from `labels`."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity(documents, trained_on_labels(documents, read_table(spark, folder, "labels")))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted")
    )
