"""Corpus jobs over a folder of stored tables, each ``job(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm import (filter_audit, line_quality, mixing, near_documents, near_vectors, nearest, packing, repeated_text,
                         token_counts, toxicity, url_rules)
from jobtide.llm.tables import corpus_table


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links, group and keeper of every embedding with a cosine of 0.9 or more to another."""
    return near_vectors.near_duplicates(corpus_table(spark, base_dir, "embeddings"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How good every document's text is, learnt from the stored labels."""
    return line_quality.quality_scores(corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "labels"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and the one of each group to keep."""
    return near_documents.near_duplicates(corpus_table(spark, base_dir, "documents"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which ones exceed 512 tokens."""
    return token_counts.token_counts(corpus_table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    return packing.pack(corpus_table(spark, base_dir, "documents"), keep_ids=False)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document lie in passages that an earlier document holds."""
    return repeated_text.remove_repeats(corpus_table(spark, base_dir, "documents"))[0]


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five vectors closest to every fiftieth one."""
    return nearest.nearest(corpus_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How toxic every document's text is, learnt from the stored labels."""
    return toxicity.toxicity_scores(corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "labels"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_rules.judge(corpus_table(spark, base_dir, "pages"))


def filter_audit_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five document filters remove in each of their 120 orders, per language."""
    return filter_audit.audit(corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "labels"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of the sources, weighted 5, 2, 1 in turn, takes of every document."""
    return (mixing.mix(corpus_table(spark, base_dir, "documents"))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.size("slots")).alias("taken"), "source", "slots"))
