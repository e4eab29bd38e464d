"""Steps of the corpus pipeline, each ``stage(spark, docs, base_dir) -> DataFrame``.

``docs`` is what the step before kept, with the columns of the documents
table.  The first step adds ``row_id``, which tells rows apart also where
doc_id is null or repeated; later steps need it, and every step but the last
returns all these columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm import line_quality, mixing, near_documents, packing, repeated_text
from jobtide.llm.tables import corpus_table


def _numbered(docs: DataFrame) -> DataFrame:
    """Adds ``row_id``, unique and rising with doc_id; rows without id come last.

    It holds still only once the result is written.
    """
    return (docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text", "source"))
            .withColumn("row_id", F.monotonically_increasing_id()))


def _by_row(docs: DataFrame) -> DataFrame:
    """The rows for an operator that tells documents apart by doc_id."""
    return docs.withColumn("doc_id", F.col("row_id"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier, taught by the ``labels`` table, does not reject."""
    field = line_quality.fit_on(docs, corpus_table(spark, base_dir, "labels"))
    return line_quality.good_documents(_numbered(docs), field)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    dropped = near_documents.near_duplicates(_by_row(docs)).where("not kept").select(F.col("doc_id").alias("row_id"))
    return docs.join(dropped, "row_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the passages of earlier ones; those left without a word go."""
    summary, changed = repeated_text.remove_repeats(_by_row(docs))
    gone = summary.where("n_removed = n_words and n_words > 0").select(F.col("doc_id").alias("row_id"))
    left = changed.select(F.col("doc_id").alias("row_id"), "kept_text").alias("left")
    kept = F.col("left.kept_text")
    new = {"text": F.coalesce(kept, F.col("docs.text")),
           "n_chars": F.coalesce(F.char_length(kept).cast("long"), F.col("docs.n_chars"))}
    return (docs.join(gone, "row_id", "left_anti").alias("docs").join(left, F.col("docs.row_id") == F.col("left.row_id"), "left")
            .select(*(new.get(c, F.col(f"docs.`{c}`")).alias(c) for c in docs.columns)))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them: once, repeated or not at all."""
    hashed = docs.withColumn("hashed", F.xxhash64("doc_id", "text"))  # row_id may differ between runs
    taken = (mixing.mix(_by_row(hashed), shuffle_by=F.col("hashed")).where("size(slots) > 0")
             .select(F.col("doc_id").alias("row_id"), F.explode("slots").alias("slot")).drop("slot"))
    return docs.join(taken, "row_id").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2048 tokens."""
    return packing.pack(docs)
