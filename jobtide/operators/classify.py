"""Taxonomy jobs over whole tables: classify, ensure, backfill.

Classification is a pure expression, so each job is one projection.  The
jobs that only fix gaps feed the classifier a NULL text on rows without
gaps; every rule then short-circuits on NULL, so complete rows cost
almost nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions import taxonomy as tax
from jobtide.functions.cleaning import is_missing, nullify, trimmed
from jobtide.sources.tables import TAXONOMY_COLUMNS


def _field(df: DataFrame, name: str, profile: str) -> Column | None:
    return nullify(name, profile) if name in df.columns else None


def classification_text(df: DataFrame, profile: str = "full", description: str | None = None,
                        industry: str | None = None) -> Column:
    """Text of a row for classification; sentinel cells under ``profile`` are empty.

    ``description`` / ``industry`` name the columns to use for those
    inputs (default: columns of that name, when present).
    """
    desc_col = description or "description"
    ind_col = industry or "industry"
    return tax.taxonomy_text(
        title=_field(df, "title", profile),
        skills=_field(df, "skills", profile),
        position=_field(df, "position", profile),
        employment_type=_field(df, "employment_type", profile),
        industry=_field(df, ind_col, profile),
        description=_field(df, desc_col, profile),
    )


def categorize(df: DataFrame, out: str = "taxonomy", profile: str = "full",
               description: str | None = None, industry: str | None = None,
               only_where: Column | None = None) -> DataFrame:
    """Add struct column ``out`` with the classification of each row."""
    text = classification_text(df, profile, description, industry)
    if only_where is not None:
        text = F.when(only_where, text)
    return tax.classify(df.withColumn("_tax_text", text), "_tax_text", out).drop("_tax_text")


def ensure_taxonomy(df: DataFrame, profile_inputs: str = "full") -> DataFrame:
    """Rows missing category or first-level domain get all five labels anew.

    Adds boolean ``replaced``; the label columns keep their type (the
    new confidence is cast to the existing column type).
    """
    needs = is_missing("category_primary", "master_tax") | is_missing("domain_l1", "master_tax")
    df = df.withColumn("replaced", needs)
    df = categorize(df, "_new_tax", profile_inputs, only_where=F.col("replaced"))
    repl = {}
    for c in TAXONOMY_COLUMNS:
        typ = dict(df.dtypes).get(c, "string")
        new = F.col(f"_new_tax.{c}").cast(typ)
        old = F.col(c) if c in df.columns else F.lit(None).cast(typ)
        repl[c] = F.when(F.col("replaced"), new).otherwise(old)
    return df.withColumns(repl).drop("_new_tax")


def backfill_taxonomy(df: DataFrame) -> DataFrame:
    """Fill only missing taxonomy cells of stored rows by reclassifying them.

    A row is reclassified when any of the five labels is missing (backfill
    profile).  Inputs: title, skills, position, employment_type, industry
    = category_primary and description = skills.  Only missing cells are
    written; a new L2 or L3 that is NULL becomes ``Other``.  Adds
    ``changed`` (a cell was filled), ``differing`` (a recomputed label is not
    what was stored) and ``conflicting`` (it contradicts a present cell).
    """
    for c in TAXONOMY_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    miss = {c: is_missing(c, "backfill") for c in TAXONOMY_COLUMNS}
    needs = miss["category_primary"]
    for c in TAXONOMY_COLUMNS[1:]:
        needs = needs | miss[c]
    text = tax.taxonomy_text(
        title=nullify("title", "backfill") if "title" in df.columns else None,
        skills=nullify("skills", "backfill") if "skills" in df.columns else None,
        position=nullify("position", "backfill") if "position" in df.columns else None,
        employment_type=(nullify("employment_type", "backfill")
                         if "employment_type" in df.columns else None),
        industry=nullify("category_primary", "backfill"),
        description=nullify("skills", "backfill") if "skills" in df.columns else None,
    )
    staged = df.withColumn("_needs", needs).withColumn("_tax_text", F.when(F.col("_needs"), text))
    staged = tax.classify(staged, "_tax_text", "_new").drop("_tax_text")
    new = {
        "category_primary": F.col("_new.category_primary"),
        "domain_l1": F.col("_new.domain_l1"),
        "domain_l2": F.coalesce(F.col("_new.domain_l2"), F.lit("Other")),
        "domain_l3": F.coalesce(F.col("_new.domain_l3"), F.lit("Other")),
        "tax_confidence": F.col("_new.tax_confidence").cast("string"),
    }
    conflicting = F.lit(False)
    for c in TAXONOMY_COLUMNS:
        stored = trimmed(F.col(c).cast("string"))
        same = stored == new[c]
        if c == "tax_confidence":
            same = F.coalesce(stored.try_cast("double") == new[c].cast("double"), F.lit(False))
        conflicting = conflicting | (~miss[c] & ~same)
    out = staged.withColumns({
        "changed": F.col("_needs"),
        "differing": F.col("_needs"),  # a missing cell differs from any label
        "conflicting": F.col("_needs") & conflicting,
        "_l3_missing_before": miss["domain_l3"],
    })
    out = out.withColumns({c: F.when(F.col("_needs") & miss[c], new[c]).otherwise(F.col(c))
                           for c in TAXONOMY_COLUMNS})
    return out.drop("_needs", "_new")
