"""Labelled documents to learn from: a bounded, repeatable sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import remainder

#: One row in so many is held out from learning.
FOLDS = 5


def held_out(key: str = "doc_id"):
    """True for documents that no model learns from."""
    return remainder(key, FOLDS) == 0


def training_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """(doc_id, text, label) of at most `max_rows` labelled documents that are not held out.

    The sample is the labels with the smallest hashes of their id, so reruns agree. NULL labels
    and ids are left out; of labels that repeat for an id, the largest counts, and of documents
    that repeat, every one is kept.
    """
    chosen = (labels.where(~held_out()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .where("doc_id is not null and label is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    # At most max_rows pairs of an id and a label, so the broadcast has a fixed bound.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
