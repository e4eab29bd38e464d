"""Master-table jobs: build, statistics, publishing and layout fixes."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtide.functions.cleaning import trimmed
from jobtide.functions.times import day_of, parse_iso_utc
from jobtide.operators import master as mo
from jobtide.operators import schema as so
from jobtide.plans import sqltext as q
from jobtide.operators.portals import load_registry
from jobtide.sources import sinks
from jobtide.sources.tables import read_if_stored, read_table
from jobtide.sources.workspace import checkpoint_root, work_root


def master_table(spark: SparkSession, base_dir: str,
                 as_of: datetime.datetime | str | None = None) -> DataFrame:
    return mo.build_master(read_table(spark, base_dir, "portal_rows"),
                           read_table(spark, base_dir, "legacy_rows"), as_of)


def master_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated master over all stored portal tables.

    It is published as headed CSV and day-partitioned Parquet, replacing the
    copy before it, with the rows loaded, kept and removed per portal beside
    it; the published rows are returned.
    """
    master = master_table(spark, base_dir)
    path = master_publish_copy(spark, master, f"{work_root(spark)}/master")
    master = sinks.read_master_parquet(master, path)
    loaded = mo.keyed_master_input(mo.union_portal_tables(
        read_table(spark, base_dir, "portal_rows"), read_table(spark, base_dir, "legacy_rows")))
    sinks.write_table(mo.build_stats(loaded.select("source"), master), f"{path}/stats")
    return master


def master_build_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows loaded, kept and removed per source by the master build."""
    current = read_table(spark, base_dir, "portal_rows")
    legacy = read_table(spark, base_dir, "legacy_rows")
    union = mo.union_portal_tables(current, legacy)
    keyed = mo.keyed_master_input(union)
    kept = mo.newest_row_per_key(keyed.select("global_key", "source", "job_id", "title", "_ts"))
    return mo.build_stats(keyed.select("source"), kept)


MASTER_BUILD_STATS_SQL = f"""
WITH u AS (
  SELECT source, job_id, job_url, title, company, location, scraped_at FROM portal_rows
  UNION ALL
  SELECT source, job_id, job_url, title, company, location, scraped_at FROM legacy_rows
), k AS ({q.cleaned_keys('u')}),
r AS (SELECT *, row_number() OVER (PARTITION BY global_key
        ORDER BY ts DESC NULLS LAST, c_source, c_job_id NULLS FIRST, c_title NULLS FIRST) AS rn FROM k),
per AS (
  SELECT c_source AS source, COUNT(*)::BIGINT AS loaded,
         COUNT(*) FILTER (WHERE rn = 1)::BIGINT AS kept FROM r GROUP BY 1
)
SELECT source, loaded, kept, (loaded - kept)::BIGINT AS removed FROM per
UNION ALL
SELECT NULL, SUM(loaded)::BIGINT, SUM(kept)::BIGINT, SUM(loaded - kept)::BIGINT FROM per
"""


def master_publish_copy(spark: SparkSession, master: DataFrame, root: str) -> str:
    """Publish ``master`` under ``root`` as CSV and day-partitioned Parquet."""
    return sinks.publish_master(spark, master, root)


def master_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the stored master export and read the CSV copy back."""
    df = read_table(spark, base_dir, "master_export")
    path = master_publish_copy(spark, df, f"{work_root(spark)}/master_publish")
    back = sinks.read_master_csv(spark, f"{path}/csv", df.columns)
    return back.select("global_key", "title", "scraped_at",
                       day_of(parse_iso_utc("scraped_at")).alias("day"))


MASTER_PUBLISH_SQL = f"""
SELECT global_key, title, scraped_at, CAST({q.iso_utc('scraped_at')} AS DATE) AS day
FROM master_export
"""

LEGACY_LAYOUT = tuple(c for c in so.MASTER_COLUMNS if c != "global_key")


def conform_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy rows in the master column layout, extras after."""
    return so.conform(read_table(spark, base_dir, "legacy_rows"), LEGACY_LAYOUT)


CONFORM_SCHEMA_SQL = """
SELECT source, job_id, job_url, title, NULL::VARCHAR AS company_link, NULL::VARCHAR AS country,
       NULL::VARCHAR AS category_primary, NULL::VARCHAR AS domain_l1,
       NULL::DOUBLE AS tax_confidence, scraped_at, it_non_it, description
FROM legacy_rows
"""


def alias_legacy_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy IT flag copied into category_primary."""
    df = so.alias_legacy_columns(read_table(spark, base_dir, "legacy_rows"))
    return df.select("job_url", "title", "it_non_it", "category_primary")


ALIAS_LEGACY_COLUMNS_SQL = ("SELECT job_url, title, it_non_it, it_non_it AS category_primary "
                            "FROM legacy_rows")


def normalize_source(spark: SparkSession, base_dir: str, portal: str = "legacy") -> DataFrame:
    """Trimmed, lower-cased source; missing replaced by ``portal``."""
    df = so.normalize_source(read_table(spark, base_dir, "legacy_rows"), portal)
    return df.select("job_url", "title", "source")


NORMALIZE_SOURCE_SQL = f"""
SELECT job_url, title,
       CASE WHEN {q.missing('source', 'source')} THEN 'legacy' ELSE lower({q.trim('source')}) END
         AS source
FROM legacy_rows
"""


def union_portals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bag union of the stored tables by column name, tagged by table."""
    frames = [read_table(spark, base_dir, t).withColumn("table_name", F.lit(t))
              for t in ("portal_rows", "legacy_rows", "master_export")]
    out = so.union_by_name(frames)
    first = ["table_name", "source", "job_id", "job_url", "title", "global_key", "it_non_it"]
    return out.select(*first, *[c for c in out.columns if c not in first])


UNION_PORTALS_SQL = """
SELECT 'portal_rows' AS table_name, source, job_id, job_url, title, NULL AS global_key,
       NULL AS it_non_it FROM portal_rows
UNION ALL
SELECT 'legacy_rows', source, job_id, job_url, title, NULL, it_non_it FROM legacy_rows
UNION ALL
SELECT 'master_export', source, job_id, job_url, title, global_key, NULL FROM master_export
"""


def scan_portal_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current and legacy portal rows, as far as stored, tagged with their registry portal and origin."""
    names = [p.name for p in load_registry(spark, base_dir)]
    stored = {"current": read_if_stored(spark, base_dir, "portal_rows"),
              "legacy": read_if_stored(spark, base_dir, "legacy_rows")}
    out = so.union_by_name([df.withColumn("origin", F.lit(origin)) for origin, df in stored.items() if df is not None])
    out = out.withColumns({c: F.lit(None).cast("string") for c in ("category_primary", "it_non_it") if c not in out.columns})
    src = F.lower(trimmed("source"))
    portal = F.when(src.isin(*names), src) if names else F.lit(None).cast("string")
    out = out.withColumn("portal", portal)
    first = ["portal", "origin", "source", "job_id", "job_url", "title", "category_primary",
             "it_non_it", "scraped_at"]
    return out.select(*first, *[c for c in out.columns if c not in first])


SCAN_PORTAL_TABLES_SQL = """
WITH u AS (
  SELECT 'current' AS origin, source, job_id, job_url, title, category_primary,
         NULL AS it_non_it, scraped_at FROM portal_rows
  UNION ALL
  SELECT 'legacy', source, job_id, job_url, title, NULL, it_non_it, scraped_at FROM legacy_rows
)
SELECT r.portal, u.* FROM u
LEFT JOIN portal_registry r ON r.portal = lower(trim(u.source, ' ' || chr(9) || chr(10) || chr(13)))
"""


def stamp_run(spark: SparkSession, base_dir: str,
              as_of: datetime.datetime | str | None = None) -> DataFrame:
    """Every master row stamped with the run's build time."""
    df = so.stamp_run(read_table(spark, base_dir, "master_export"), "built_at", as_of)
    return df.select("global_key", "built_at")


def dense_positions(df: DataFrame, order: list, name: str = "pos") -> DataFrame:
    """Add 1-based positions in ``order`` without moving all rows to one task.

    The table is sorted (range-partitioned, so the sort itself is
    distributed) and checkpointed to fix the order; each partition's row
    count gives its starting offset, and a row's position is that offset
    plus its index inside the partition.  Only one row per partition goes
    through the offset computation.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint()
    part = F.shiftright(F.col("_mid"), 33)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    return (ordered.join(F.broadcast(offsets), part == F.col("_part"))
            .withColumn(name, (F.col("_off") + local + 1).cast("bigint"))
            .drop("_mid", "_part", "_off"))


def newest_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Portal rows in export order: newest first, undated last."""
    df = read_table(spark, base_dir, "portal_rows", ("source", "job_url", "job_id", "scraped_at"))
    df = df.select("source", "job_url", "job_id", parse_iso_utc("scraped_at").alias("scraped_ts"))
    out = dense_positions(df, [F.col("scraped_ts").desc_nulls_last(),
                               F.col("source").asc_nulls_last(), F.col("job_url").asc_nulls_last(),
                               F.col("job_id").asc_nulls_last()])
    return out.select("pos", "source", "job_url", "job_id", "scraped_ts")


NEWEST_FIRST_SQL = f"""
SELECT row_number() OVER (ORDER BY ts DESC NULLS LAST, source NULLS LAST, job_url NULLS LAST,
                          job_id NULLS LAST)::BIGINT AS pos, source, job_url, job_id, ts AS scraped_ts
FROM (SELECT source, job_url, job_id, {q.iso_utc('scraped_at')} AS ts FROM portal_rows)
"""

