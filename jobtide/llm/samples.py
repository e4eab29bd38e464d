"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HELD_OUT = "coalesce(crc32(cast(doc_id as string)) % 5 = 0, false)"


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """(doc_id, text, label) of at most ``size`` labelled documents outside the held-out fold.

    The choice is by a hash of the id, so it is the same in every run.
    """
    chosen = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
              .where(f"label is not null and doc_id is not null and not {HELD_OUT}")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(size))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")
