"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the steps; ``run`` applies them in turn.  Each step reads the
Parquet table that the one before has written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from jobtide.llm import stages
from jobtide.llm.tables import corpus_table, saved

STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("drop low quality", stages.drop_low_quality),
    ("drop near duplicates", stages.drop_near_duplicates),
    ("cut repeated passages", stages.cut_repeated_passages),
    ("mix sources", stages.mix_sources),
    ("pack sequences", stages.pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table in ``base_dir``."""
    docs = corpus_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
