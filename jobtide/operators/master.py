"""The deduplicated master table: one row per global key, newest row wins.

All portal tables (current and legacy layout) are unioned by column name,
cleaned, keyed and reduced to the newest row per global key with one
aggregate (combined map-side, so a key that dominates the input does not
land whole in one task).  Classification of rows without labels runs
after the reduction, on the kept rows only.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions.cleaning import null_placeholders
from jobtide.functions.keys import global_key
from jobtide.functions.times import newest_first_key, parse_iso_utc
from jobtide.operators import classify as cls
from jobtide.operators.schema import (MASTER_COLUMNS, alias_legacy_columns, as_of_literal,
                                      normalize_source, union_by_name)


def union_portal_tables(current: DataFrame, legacy: DataFrame | None = None) -> DataFrame:
    """Current and legacy portal rows under one schema, sources normalised."""
    frames = [normalize_source(current, F.lower(F.btrim("source")))]
    if legacy is not None:
        frames.append(normalize_source(alias_legacy_columns(legacy), F.lower(F.btrim("source"))))
    return union_by_name(frames)


def keyed_master_input(rows: DataFrame) -> DataFrame:
    """Placeholders as NULL, lower-cased source, global key and parsed time."""
    for c in MASTER_COLUMNS:
        if c not in rows.columns and c != "global_key":
            rows = rows.withColumn(c, F.lit(None).cast("string"))
    clean = null_placeholders(rows, "full")
    clean = clean.withColumn("source", F.lower("source"))
    return clean.withColumns({
        "global_key": global_key(F.col("job_url"), F.col("source"), F.col("job_id"),
                                 F.col("title"), F.col("company"), F.col("location")),
        "_ts": parse_iso_utc("scraped_at"),
    })


def newest_row_per_key(keyed: DataFrame) -> DataFrame:
    """The whole newest row per global key; ties: source, job_id, title."""
    payload = [c for c in keyed.columns if c not in ("global_key",)]
    order = [F.col("_ts").isNull().alias("_o0"), newest_first_key(F.col("_ts")).alias("_o1"),
             F.col("source").alias("_o2"), F.col("job_id").alias("_o3"),
             F.col("title").alias("_o4")]
    best = keyed.groupBy("global_key").agg(
        F.min(F.struct(*order, *[F.col(c).alias(c) for c in payload])).alias("_b"))
    return best.select("global_key", *[F.col(f"_b.{c}").alias(c) for c in payload])


def build_master(current: DataFrame, legacy: DataFrame | None,
                 as_of: datetime.datetime | str | None = None) -> DataFrame:
    """Deduplicated master: fixed columns, extras, then ``master_built_at``."""
    return master_rows(keyed_master_input(union_portal_tables(current, legacy)), as_of)


def master_rows(keyed: DataFrame, as_of: datetime.datetime | str | None = None) -> DataFrame:
    """The master of keyed portal rows, given all rows of each global key."""
    kept = newest_row_per_key(keyed)
    labelled = cls.ensure_taxonomy(kept.withColumn(
        "tax_confidence", F.col("tax_confidence").try_cast("double")))
    extras = [c for c in labelled.columns
              if c not in MASTER_COLUMNS and c not in ("_ts", "replaced")]
    cols = [F.col("_ts").alias("scraped_at") if c == "scraped_at" else F.col(c)
            for c in MASTER_COLUMNS]
    return labelled.select(*cols, *extras, as_of_literal(as_of).alias("master_built_at"))


def build_stats(union_rows: DataFrame, master: DataFrame) -> DataFrame:
    """Rows loaded and kept per source, and removed; plus a NULL-source total."""
    loaded = union_rows.groupBy("source").agg(F.count(F.lit(1)).alias("loaded"))
    kept = master.groupBy("source").agg(F.count(F.lit(1)).alias("kept"))
    per = (loaded.join(kept, "source", "full_outer").fillna(0, ["loaded", "kept"])
           .withColumn("removed", F.col("loaded") - F.col("kept")))
    total = per.agg(F.lit(None).cast("string").alias("source"),
                    F.sum("loaded").alias("loaded"), F.sum("kept").alias("kept"),
                    F.sum("removed").alias("removed"))
    return per.select("source", "loaded", "kept", "removed").unionByName(total).select(
        "source", *[F.col(c).cast("bigint").alias(c) for c in ("loaded", "kept", "removed")])
