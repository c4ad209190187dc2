"""Connected components of a graph given as a table of links.

Each task first contracts the links it holds to stars.  Then every node takes
the smallest label around it and follows that label one step further, until no
label changes; the number of rounds grows with the logarithm of the longest
path.  No step needs all links of a node or of a component in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import stored


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the links a-b and the smallest node that each one reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        new = np.minimum(new, new[label])
        if np.array_equal(new, label):
            return nodes, nodes[label]
        label = new


def _stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, root = smallest_reachable(batch["a"].to_numpy(), batch["b"].to_numpy())
        rest = nodes != root
        yield pa.RecordBatch.from_arrays([pa.array(nodes[rest]), pa.array(root[rest])], ["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every node of the links (a long, b long).

    `component` is the smallest id that the node reaches, itself included.
    Links may repeat and may point both ways; null ends are ignored, and no
    links give an empty table.
    """
    links = links.select("a", "b").where("a is not null and b is not null and a <> b")
    stars = links.mapInArrow(_stars, "a long, b long")
    both = stored(stars.distinct().select(F.inline(F.expr("array(struct(a, b), struct(b as a, a as b))"))), "links")
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("label"))
    labels = stored(labels, "labels")
    while True:
        around = (
            both.join(labels.withColumnRenamed("id", "b"), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("label").alias("low"))
        )
        lower = stored(
            labels.join(around, "id").select("id", "label", F.least("label", "low").alias("low")), "labels"
        )
        jumped = lower.alias("n").join(
            lower.select(F.col("id").alias("low"), F.col("low").alias("next")), "low"
        )
        moved = stored(jumped.select("id", F.least("low", "next").alias("label"), (F.col("next") != F.col("label")).alias("moved")), "labels")
        labels = moved.select("id", "label")
        if moved.where("moved").isEmpty():
            return labels.withColumnRenamed("label", "component")
