"""From raw documents to training batches.

Each stage gets what the stage before it kept and writes its own result:
toxic documents go, lines that many documents share go, one document of each
group of near-duplicates stays, documents with benchmark passages go, and the
rest is dealt to batches of similar length.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.contamination import without_contaminated
from tillroll.llm.jaccard import near_duplicates
from tillroll.llm.lines import without_shared_lines
from tillroll.llm.packing import token_batches
from tillroll.llm.tables import read_table, stored, with_columns_of, with_packed_columns
from tillroll.llm.toxicity import TOXIC_FROM, toxicity, trained_on_labels


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that a classifier learnt from `labels` finds toxic; without labels all stay."""
    model = trained_on_labels(docs, read_table(spark, folder, "labels"))
    if not model.weights.any():
        return docs
    return with_columns_of(toxicity(with_packed_columns(docs), model).where(F.col("toxicity") < TOXIC_FROM), docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the lines that at least three documents share from all but the last of them."""
    return without_shared_lines(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates; rows without id stay."""
    grouped = near_duplicates(docs)
    gone = grouped.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents of which benchmark passages make up a twentieth or more."""
    return without_contaminated(docs, read_table(spark, folder, "benchmark"))


def deal_to_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal the documents, with all their columns, to padded batches by their tokens.

    The new columns are length, padded_length and batch; each gets underscores in
    front if the documents have a column of that name.
    """
    packed = token_batches(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    taken = {c.lower() for c in docs.columns}
    names = {}
    for new in ("length", "padded_length", "batch"):
        name = new
        while name in taken:
            name = f"_{name}"
        names[new] = name
    return packed.select("document.*", *[F.col(new).alias(name) for new, name in names.items()])


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("packing", deal_to_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the `documents` table of a folder; each one's result is written before the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
