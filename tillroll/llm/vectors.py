"""Near-duplicate vectors: lattice hashing with exact verification.

Each hash table projects the unit vectors to eight random directions and decodes
the result to the nearest point of the E8 lattice.  Vectors at a small angle
mostly land in the same cell; those near a border also enter the closest
neighbouring cells.  Vectors that share a cell are compared exactly.  A pair can
meet in several cells and counts in the first one only, so numbers of links are
added up without a list of pairs.  Equal vectors count once, with their number.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import components, smallest_reachable
from tillroll.llm.tables import read_table, stored
from tillroll.llm.words import mixed

# Tables, cells that a vector enters in each, and lattice cells per unit of length.
TABLES, PROBES, SCALE = 6, 3, 5.0
# Vectors of one side of a block of comparisons.
BLOCK = 2048

# The 240 shortest vectors of the lattice lead from a cell to its neighbours.
NEIGHBOURS = np.array(
    [v for v in itertools.product((-1, 0, 1), repeat=8) if sum(map(abs, v)) == 2]
    + [v for v in itertools.product((-0.5, 0.5), repeat=8) if sum(x < 0 for x in v) % 2 == 0]
)


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """The nearest whole vectors with an even sum."""
    near = np.rint(points)
    off = points - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return near


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each row: whole or half-way vectors with an even sum."""
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    closer = ((points - half) ** 2).sum(axis=1) < ((points - whole) ** 2).sum(axis=1)
    return np.where(closer[:, None], half, whole)


def cells(unit: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The cells that each unit vector enters, as TABLES * PROBES hashes with its label."""
    random = np.random.default_rng(unit.shape[1])
    out = []
    for table in range(TABLES):
        directions = np.linalg.qr(random.normal(size=(max(8, unit.shape[1]), 8)))[0][: unit.shape[1]]
        points = unit @ directions * SCALE + random.uniform(0, 2, 8)
        own = nearest_e8(points)
        best = np.argpartition(-(points - own) @ NEIGHBOURS.T, PROBES - 2, axis=1)[:, : PROBES - 1]
        for cell in (own, *(own + NEIGHBOURS[best[:, i]] for i in range(PROBES - 1))):
            key = labels.astype(np.int64).view(np.uint64) + np.uint64(table << 40)
            for x in (2 * cell).astype(np.int64).view(np.uint64).T:
                key = mixed(key) + x
            out.append(mixed(key).view(np.int64))
    return np.stack(out, axis=1)


def _entered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per vector and cell, with all cells of the vector."""
    for batch in batches:
        size = np.array([len(v) for v in batch["embedding"]], np.int64)
        for dimension in np.unique(size):
            part = batch.filter(pa.array(size == dimension))
            vectors = part["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)
            unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            own = cells(unit, part["label"].to_numpy())
            for column in range(own.shape[1]):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[:, column]), part["group"], part["n"], pa.array(list(own), pa.list_(pa.int64())), part["embedding"]],
                    ["cell", "group", "n", "cells", "embedding"],
                )


def _compared(threshold: float):
    """Links inside one block: stars (a, b) and, for each vector, how many others it links with."""

    def run(table: pa.Table) -> pa.Table:
        cell, low, high = (table[c][0].as_py() for c in ("cell", "low", "high"))
        group, n, side = (table[c].to_numpy() for c in ("group", "n", "side"))
        sizes = np.array([len(v) for v in table["embedding"].to_pylist()])
        vectors = np.zeros((len(group), sizes.max()))
        for i, v in enumerate(table["embedding"].to_pylist()):
            vectors[i, : len(v)] = v
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        near = (vectors @ vectors.T >= threshold) & (sizes[:, None] == sizes)
        near &= (np.minimum(side[:, None], side) == low) & (np.maximum(side[:, None], side) == high)
        np.fill_diagonal(near, False)
        linked = np.flatnonzero(near.any(axis=1))  # most blocks have no link at all
        near, group, n = near[np.ix_(linked, linked)], group[linked], n[linked]
        own = np.array(table["cells"].take(pa.array(linked)).to_pylist(), np.int64).reshape(len(linked), TABLES * PROBES)
        earlier, place = np.unique(np.where(own < cell, own, cell), return_inverse=True)
        holds = np.zeros((len(linked), len(earlier)), np.float32)
        holds[np.arange(len(linked))[:, None], place.reshape(own.shape)] = 1
        holds[:, earlier == cell] = 0
        near &= holds @ holds.T == 0
        a, b = np.nonzero(near)
        nodes, root = smallest_reachable(group[a], group[b])
        return pa.table({"a": np.concatenate([group, nodes]), "b": np.concatenate([group, root]), "n": np.concatenate([near @ n, np.zeros(len(nodes), np.int64)])})

    return run


def near_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Groups of vectors (vec_id, embedding, label, ...) of one label at a small angle.

    Two vectors link when their labels are equal and their cosine is at least
    `threshold`.  Vectors that are null, zero, or hold null or non-finite
    components, and vectors without label, link with nothing; nor do vectors of
    different length.  Returns per input row vec_id, n_links (other rows linked
    directly, repeated rows included), component_id (the smallest vec_id that it
    reaches) and kept (vec_id = component_id).  Other columns are ignored.

    Every link found is exact.  A pair at the threshold is missed when it meets
    in none of the cells, about once in a million pairs.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), F.col("label").cast("long").alias("label"))
    size = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)
    usable = F.col("label").isNotNull() & F.coalesce((size > 0) & (size < float("inf")) & ~F.isnan(size), F.lit(False))
    rows = stored(rows.withColumn("group", F.when(usable, F.xxhash64("label", "embedding"))), "vectors")
    groups = rows.where("group is not null").groupBy("group").agg(
        F.count("*").alias("n"), F.min("vec_id").alias("vec_id"), F.first("label").alias("label"), F.first("embedding").alias("embedding")
    )
    groups = stored(groups, "groups")

    entered = stored(groups.mapInArrow(_entered, "cell long, group long, n long, cells array<long>, embedding array<double>"), "cells")
    met = entered.groupBy("cell").count().where("count > 1").select("cell", F.expr(f"(count - 1) div {BLOCK} + 1").alias("g"))
    dealt = entered.join(stored(met, "met"), "cell").withColumn("side", F.expr("pmod(xxhash64(group), g)"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0L, g - 1)"))).withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")})
    found = stored(dealt.groupBy("cell", "low", "high").applyInArrow(_compared(threshold), "a long, b long, n long"), "links")

    reached = components(found.select("a", "b"))
    smallest = groups.join(reached.withColumnRenamed("id", "group"), "group").select("group", "component", "vec_id")
    smallest = smallest.join(smallest.groupBy("component").agg(F.min("vec_id").alias("smallest")), "component")
    links = found.groupBy(F.col("a").alias("group")).agg(F.sum("n").alias("links"))
    known = groups.join(smallest.select("group", "smallest"), "group", "left").join(links, "group", "left")
    known = stored(known.select(F.col("group").alias("of"), (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("smallest", "vec_id").alias("smallest")), "known")
    component = F.coalesce("smallest", "vec_id")
    return rows.join(known, F.coalesce("group", "vec_id") == F.col("of"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole `embeddings` table."""
    return near_vectors(read_table(spark, folder, "embeddings"))
