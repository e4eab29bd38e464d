"""Column layout operators: conforming, aliasing, unions and stamping."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.cleaning import is_token, trimmed

# Master column order; other columns follow, then the build time.
MASTER_COLUMNS = (
    "global_key", "source", "job_id", "job_url", "title", "company", "company_link",
    "location", "country", "posted_date", "num_applicants", "work_mode",
    "employment_type", "position", "type", "compensation", "commitment", "skills",
    "category_primary", "domain_l1", "domain_l2", "domain_l3", "tax_confidence",
    "scraped_at",
)

# Typed columns of a conformed table; everything else stays text.
DOUBLE_COLUMNS = ("tax_confidence",)


def dedupe_column_names(df: DataFrame) -> DataFrame:
    """Keep the first of columns that share a name."""
    seen, idx = set(), []
    for i, n in enumerate(df.columns):
        if n not in seen:
            seen.add(n)
            idx.append(i)
    if len(idx) == len(df.columns):
        return df
    tmp = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    return tmp.select(*[F.col(f"_c{i}").alias(df.columns[i]) for i in idx])


def conform(df: DataFrame, layout: tuple[str, ...], cast_types: bool = True) -> DataFrame:
    """Columns of ``layout`` first (absent ones NULL), then the others.

    With ``cast_types``, ``tax_confidence`` becomes a double (NULL unless
    the text is a number); other columns are left as they are.
    """
    df = dedupe_column_names(df)
    present = set(df.columns)
    cols: list[Column] = []
    for c in layout:
        if c in present:
            v = F.col(c)
        else:
            v = F.lit(None).cast("string")
        if cast_types and c in DOUBLE_COLUMNS:
            v = trimmed(v.cast("string")).try_cast("double")
        cols.append(v.alias(c))
    extras = [F.col(c) for c in df.columns if c not in layout]
    return df.select(*cols, *extras)


def alias_legacy_columns(df: DataFrame) -> DataFrame:
    """Copy ``it_non_it`` into ``category_primary`` when the latter is absent."""
    if "it_non_it" in df.columns and "category_primary" not in df.columns:
        return df.withColumn("category_primary", F.col("it_non_it"))
    return df


def normalize_source(df: DataFrame, portal: str | Column) -> DataFrame:
    """Trimmed, lower-cased ``source``; missing or placeholder -> ``portal``."""
    fallback = F.lit(portal) if isinstance(portal, str) else portal
    if "source" not in df.columns:
        return df.withColumn("source", fallback)
    s = F.lower(trimmed("source"))
    return df.withColumn("source", F.when(s.isNull() | is_token(s, "source"), fallback).otherwise(s))


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Bag union by column name; absent columns are NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def as_of_literal(as_of: datetime.datetime | str | None = None) -> Column:
    """A UTC build time as a ``timestamp_ntz`` literal (default: now)."""
    if as_of is None:
        as_of = datetime.datetime.now(datetime.timezone.utc)
    if isinstance(as_of, datetime.datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        as_of = as_of.isoformat(sep=" ")
    return F.lit(as_of).cast("timestamp_ntz")


def stamp_run(df: DataFrame, name: str = "built_at",
              as_of: datetime.datetime | str | None = None) -> DataFrame:
    """Add the run's build time (UTC, no zone) to every row."""
    return df.withColumn(name, as_of_literal(as_of))
