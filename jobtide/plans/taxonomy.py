"""Classification jobs: IT scoring, domains, full taxonomy, gap filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions import taxonomy as tax
from jobtide.operators import classify as cls
from jobtide.operators import role_model
from jobtide.sources import sinks
from jobtide.sources.tables import read_table
from jobtide.sources.workspace import new_run_dir, settled, work_root

CLASSIFY_INPUT = ("obs_id", "title", "skills", "position", "employment_type")


def _raw_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """postings_raw with the classification text (description = skills)."""
    raw = read_table(spark, base_dir, "postings_raw", CLASSIFY_INPUT)
    return raw.withColumn("_tax_text", cls.classification_text(raw, "full", description="skills"))


def score_it(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted IT score of each observation; IT at two or more."""
    df = _raw_text(spark, base_dir)
    s = tax.it_score(F.col("_tax_text"))
    return df.select("obs_id", s.alias("it_score")).withColumn("is_it", F.col("it_score") >= 2)


def _classified(spark: SparkSession, base_dir: str) -> DataFrame:
    return tax.classify(_raw_text(spark, base_dir), "_tax_text", "t")


def _rows_of_category(spark: SparkSession, base_dir: str, category: str) -> DataFrame:
    """obs_id, domain_l1, l1_score of the rows classified as ``category``.

    The selection is a generator (zero or one row per input row) rather
    than a filter: a filter on the classification would be pushed below
    the projection and evaluate the classifier twice.
    """
    t = F.col("t")
    picked = F.when(t["category_primary"] == F.lit(category),
                    F.array(F.struct(t["domain_l1"].alias("domain_l1"),
                                     t["l1_score"].alias("l1_score"))))
    return _classified(spark, base_dir).select(
        "obs_id", F.inline(F.coalesce(picked, F.array().cast(
            "array<struct<domain_l1:string,l1_score:int>>"))))


def assign_it_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best IT first-level domain of the IT observations."""
    return _rows_of_category(spark, base_dir, "IT")


def assign_non_it_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best non-IT first-level domain of the non-IT observations."""
    return _rows_of_category(spark, base_dir, "Non-IT")


def assign_subdomains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Second and third levels under the chosen first level."""
    return _classified(spark, base_dir).select(
        "obs_id", "t.domain_l1", "t.domain_l2", "t.domain_l3")


def categorize_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full classification of each observation, stored labels ignored."""
    return _classified(spark, base_dir).select(
        "obs_id", "t.category_primary", "t.domain_l1", "t.domain_l2", "t.domain_l3",
        "t.tax_confidence")


def flag_it(spark: SparkSession, base_dir: str) -> DataFrame:
    """IT when any single IT signal occurs in title, industry or description."""
    df = read_table(spark, base_dir, "legacy_rows", ("job_url", "title", "industry", "description"))
    text = F.lower(F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit(""))
                                      for c in ("title", "industry", "description")]))
    return df.select("job_url", F.when(tax.is_it_any_signal(text), F.lit("IT"))
                     .otherwise(F.lit("Non-IT")).alias("is_it"))


def flag_it_by_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """IT from the industry categories or IT words in the title."""
    df = read_table(spark, base_dir, "legacy_rows", ("job_url", "title", "industry"))
    return df.select("job_url", tax.flag_it_by_title(F.col("title"), F.col("industry"))
                     .alias("category_primary"))


def ensure_taxonomy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Master rows missing category or L1 get all five labels anew."""
    df = read_table(spark, base_dir, "master_export")
    out = cls.ensure_taxonomy(df)
    return out.select("global_key", "category_primary", "domain_l1", "domain_l2", "domain_l3",
                      "tax_confidence", "replaced")


def taxonomy_backfill_rows(portal_rows: DataFrame) -> DataFrame:
    return cls.backfill_taxonomy(portal_rows)


def taxonomy_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Portal rows with only their missing taxonomy cells filled.

    The filled tables are written as a new snapshot, one folder per portal,
    with ``changed`` marking the rows touched, and the rows updated per portal
    beside it; the written rows are returned.
    """
    filled = taxonomy_backfill_rows(read_table(spark, base_dir, "portal_rows"))
    df = sinks.replace_table(filled.drop("differing", "conflicting", "_l3_missing_before"),
                             f"{work_root(spark)}/taxonomy_backfill")
    sinks.replace_table(df.groupBy("source").agg(F.count_if("changed").alias("updated")),
                        f"{work_root(spark)}/taxonomy_backfill_counts")
    return df.select("source", "job_id", "job_url", "title", "category_primary", "domain_l1",
                     "domain_l2", "domain_l3", "tax_confidence", "changed")


def backfill_counts(filled: DataFrame) -> DataFrame:
    """Per source: rows, rows updated, rows differing and contradicting, missing L3 before/after."""
    from jobtide.functions.cleaning import is_missing
    return filled.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("changed")).alias("updated"),
        F.count_if(F.col("differing")).alias("differing"),
        F.count_if(F.col("conflicting")).alias("conflicting"),
        F.count_if(F.col("_l3_missing_before")).alias("l3_missing_before"),
        F.count_if(is_missing("domain_l3", "backfill")).alias("l3_missing_after"),
    )


def backfill_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of a taxonomy backfill of the stored portal rows."""
    return backfill_counts(taxonomy_backfill_rows(read_table(spark, base_dir, "portal_rows")))


def role_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learned IT / Non-IT labels of adverts without a category, and of the test fold.

    The fitted model and its accuracy on the test fold are written to a run
    folder of their own, as ``model`` and ``accuracy``.
    """
    raw = read_table(spark, base_dir, "postings_raw", (*CLASSIFY_INPUT, "category_primary"))
    examples = settled(role_model.role_examples(raw), "role-examples")
    model = role_model.fit_role_model(examples)
    run = new_run_dir(spark, "role-classifier")
    model.write().save(f"{run}/model")
    predictions = role_model.predicted_roles(examples.where("label is null or test"), model)
    role_model.accuracy(predictions).write.parquet(f"{run}/accuracy")
    return predictions.select("obs_id", "predicted", "p_it")
