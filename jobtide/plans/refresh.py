"""Whole-cycle jobs: ingest every enabled portal, then refresh backfill, master and audit."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators import classify as cls
from jobtide.operators import feed as fo
from jobtide.operators import master as mo
from jobtide.operators import pages as po
from jobtide.operators import quality as qo
from jobtide.operators.portals import MERGE_COLUMNS, Portal, load_registry
from jobtide.plans.merge import merge_cycle
from jobtide.plans.pages import page_postings, write_cycle_links
from jobtide.sources import sinks
from jobtide.sources.tables import read_table
from jobtide.sources.workspace import new_run_dir


def as_portal_rows(merged: DataFrame, *others: str) -> DataFrame:
    """Merged state back in the stored portal-table layout (text time), and the columns ``others``."""
    return merged.select("source", *MERGE_COLUMNS, *others,
                         F.date_format("scraped_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("scraped_at"))


def refresh(portal_rows: DataFrame, legacy_rows: DataFrame | None, root: str,
            as_of: datetime.datetime | str | None = None) -> DataFrame:
    """Backfill the portal tables, rebuild the master, rerun the audit, in that order.

    Each output is written under ``root`` (backfilled portal tables,
    published master, audit tables); the audit summary is returned.
    """
    spark = portal_rows.sparkSession
    filled = cls.backfill_taxonomy(portal_rows).drop("changed", "differing", "conflicting", "_l3_missing_before")
    sinks.write_snapshot(filled, f"{root}/portal_rows", 0)
    stored = spark.read.parquet(f"{root}/portal_rows/snapshot=0")
    master = mo.build_master(stored, legacy_rows, as_of)
    master_path = sinks.publish_master(spark, master, f"{root}/master")
    published = spark.read.parquet(f"{master_path}/parquet").drop("day")
    long = qo.audit_long(stored, published.select(*[F.col(c).cast("string") for c in published.columns]))
    summary = qo.summarize(long)
    sinks.write_report_tables(summary, qo.by_column(long),
                              summary.agg(F.sort_array(F.collect_list("dataset")).alias("datasets")),
                              f"{root}/audit")
    return spark.read.parquet(f"{root}/audit/summary")


def post_cycle_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the observation log as one cycle, then backfill, rebuild the master and audit."""
    registry = load_registry(spark, base_dir)
    merged = merge_cycle(read_table(spark, base_dir, "portal_rows"),
                         read_table(spark, base_dir, "postings_raw"), registry)
    root = new_run_dir(spark, "post_cycle_refresh")
    sinks.write_snapshot(as_portal_rows(merged), f"{root}/merged", 0)
    stored = spark.read.parquet(f"{root}/merged/snapshot=0")
    return refresh(stored, read_table(spark, base_dir, "legacy_rows"), root)


def enabled_cycle_rows(spark: SparkSession, base_dir: str, registry: list[Portal]) -> DataFrame:
    """One cycle's posting rows of every enabled portal, by its layout.

    Page layouts parse the stored pages; the card portal also delivers its
    JSON feed.  Rows carry an arrival order (time, id) for the merge.
    """
    enabled = [p for p in registry if p.enabled]
    pages = po.gate(read_table(spark, base_dir, "stored_pages"),
                    {p.name: p.layout for p in registry})
    page_rows = page_postings(pages, [p for p in enabled if p.layout in ("text", "table", "cards")])
    page_rows = page_rows.withColumn("_order", F.struct(F.col("fetched_at").alias("t"),
                                                        F.col("page_id").alias("i")))
    feed_names = [p.name for p in enabled if p.layout == "cards"]
    feed = fo.good_records(fo.parse_feed(read_table(spark, base_dir, "row_feed")))
    feed = feed.where(F.col("source").isin(*feed_names)).withColumn(
        "_order", F.struct(F.col("received_at").alias("t"), F.col("feed_id").alias("i")))
    cols = [c for c in page_rows.columns if c not in ("page_id", "fetched_at")]
    return page_rows.select(*cols).unionByName(feed.select(*cols))


def run_enabled_portals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run one collection cycle for every enabled portal, write its job links and merge the results."""
    registry = load_registry(spark, base_dir)
    write_cycle_links(read_table(spark, base_dir, "stored_pages"), registry, "run_enabled_portals")
    rows = enabled_cycle_rows(spark, base_dir, registry)
    return merge_cycle(read_table(spark, base_dir, "portal_rows"), rows, registry,
                       order=F.col("_order"))
