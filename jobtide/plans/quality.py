"""Audit jobs: sparsity of each portal table and of the published master."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtide.functions.cleaning import SPARSITY_COLUMNS
from jobtide.operators import quality as qo
from jobtide.operators.schema import as_of_literal
from jobtide.plans import sqltext as q
from jobtide.sources import sinks
from jobtide.sources.tables import read_table
from jobtide.sources.workspace import new_run_dir


def _audit(spark: SparkSession, base_dir: str, with_master: bool = True,
           profile: str = "full") -> DataFrame:
    portal = read_table(spark, base_dir, "portal_rows")
    master = read_table(spark, base_dir, "master_export") if with_master else None
    return qo.audit_long(portal, master, profile)


def quality_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sizes and sparsity of each portal table and the master, least sparse first.

    The report tables are written too; the summary is read back from them.
    """
    root = write_quality_report(spark, base_dir)
    s = spark.read.parquet(f"{root}/summary")
    return s.select("dataset", "rows", "columns", "overall_pct", "core_pct", "optional_pct",
                    "sparse_columns").orderBy("overall_pct", "dataset")


def quality_report_tables(long: DataFrame, as_of: datetime.datetime | str | None = None):
    """Summary, missing-by-column and metadata tables of an audit's counts."""
    summary = qo.summarize(long).drop("missing", "cells").withColumn(
        "generated_at", as_of_literal(as_of))
    missing = qo.by_column(long)
    metadata = summary.agg(F.first("generated_at").alias("generated_at"),
                           F.sort_array(F.collect_list("dataset")).alias("datasets"))
    return summary, missing, metadata


def write_quality_report(spark: SparkSession, base_dir: str) -> str:
    """Audit the stored tables once and write the three report tables; returns their folder."""
    root = new_run_dir(spark, "quality_report")
    _audit(spark, base_dir).write.parquet(f"{root}/counts")
    sinks.write_report_tables(*quality_report_tables(spark.read.parquet(f"{root}/counts")), root)
    return root


def quality_report_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write summary, missing-by-column and metadata; return the written column table."""
    root = write_quality_report(spark, base_dir)
    back = spark.read.parquet(f"{root}/missing_by_column")
    return back.select("dataset", "column", "missing_count", "missing_pct")


def overall_sparsity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing-cell share of each portal table."""
    s = qo.summarize(_audit(spark, base_dir, with_master=False))
    return s.select(F.col("dataset").alias("source"), "cells", "missing",
                    F.col("overall_pct").alias("pct"))


def subset_sparsity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Core-column and optional-column sparsity of each portal table."""
    s = qo.summarize(_audit(spark, base_dir, with_master=False))
    return s.select(F.col("dataset").alias("source"), "core_pct", "optional_pct")


def missing_by_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing count and share of every master column, most missing first."""
    long = qo.missing_counts(read_table(spark, base_dir, "master_export"), "master")
    cols = qo.by_column(long)
    w = Window.orderBy(F.col("missing_count").desc(), F.col("column").asc())
    return cols.select("column", "missing_count", "missing_pct",
                       F.row_number().over(w).alias("rank"))


def sparse_column_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns more than 70% missing, per dataset."""
    return qo.summarize(_audit(spark, base_dir)).select("dataset", "sparse_columns")


def sparsity_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-portal sparsity under the narrow placeholder profile."""
    s = qo.summarize(_audit(spark, base_dir, with_master=False, profile="sparsity"))
    return s.select(F.col("dataset").alias("source"), "rows", "columns", "overall_pct",
                    "sparse_columns")


# -- expected results, stated in SQL ------------------------------------------

PORTAL_COLUMNS = ("source", "job_id", "title", "company", "company_link", "location", "country",
                  "posted_date", "num_applicants", "work_mode", "employment_type", "position",
                  "type", "compensation", "commitment", "skills", "category_primary", "domain_l1",
                  "domain_l2", "domain_l3", "tax_confidence", "job_url", "scraped_at")
MASTER_EXPORT_COLUMNS = ("global_key", "source", "job_id", "job_url", "title", "company",
                         "company_link", "location", "country", "posted_date", "num_applicants",
                         "work_mode", "employment_type", "position", "type", "compensation",
                         "commitment", "skills", "category_primary", "domain_l1", "domain_l2",
                         "domain_l3", "tax_confidence", "scraped_at", "designation",
                         "master_built_at")


def _pct_sql(m: str, n: str) -> str:
    return (f"CASE WHEN ({n}) > 0 THEN CAST(((20000 * ({m}) + ({n})) // (2 * ({n}))) AS DOUBLE) / 100 "
            f"ELSE 0.0 END")


def _long_sql(table: str, cols, dataset: str, profile: str = "full") -> str:
    parts = []
    for c in cols:
        if profile == "sparsity":
            miss = (f"({c} IS NULL OR {c} IN ('Non', 'non', ''))" if c in SPARSITY_COLUMNS
                    else f"({c} IS NULL)")
        else:
            miss = q.missing(c, profile)
        parts.append(f"SELECT {dataset} AS dataset, '{c}' AS col, "
                     f"COUNT(*) FILTER (WHERE {miss}) AS m, COUNT(*) AS n FROM {table} "
                     + ("GROUP BY 1" if not dataset.startswith("'") else ""))
    return " UNION ALL ".join(parts)


def _summary_sql(long: str) -> str:
    core = ", ".join(f"'{c}'" for c in qo.CORE_COLUMNS)
    return f"""
WITH l AS ({long}),
a AS (SELECT dataset, max(n) AS rows, COUNT(*) AS columns, SUM(m) AS mm,
             SUM(CASE WHEN col IN ({core}) THEN m ELSE 0 END) AS mc,
             COUNT(*) FILTER (WHERE col IN ({core})) AS cc,
             COUNT(*) FILTER (WHERE 10 * m > 7 * n) AS sparse
      FROM l GROUP BY 1)
SELECT dataset, rows::BIGINT AS rows, columns::BIGINT AS columns,
       {_pct_sql('mm', 'rows * columns')} AS overall_pct,
       {_pct_sql('mc', 'rows * cc')} AS core_pct,
       {_pct_sql('mm - mc', 'rows * (columns - cc)')} AS optional_pct,
       sparse::BIGINT AS sparse_columns, mm::BIGINT AS missing, (rows * columns)::BIGINT AS cells
FROM a"""


_PORTAL_LONG = _long_sql("portal_rows", PORTAL_COLUMNS, "source")
_MASTER_LONG = _long_sql("master_export", MASTER_EXPORT_COLUMNS, "'master'")
_AUDIT = _summary_sql(f"{_PORTAL_LONG} UNION ALL {_MASTER_LONG}")
_PORTAL_ONLY = _summary_sql(_PORTAL_LONG)

QUALITY_AUDIT_SQL = (f"SELECT dataset, rows, columns, overall_pct, core_pct, optional_pct, "
                     f"sparse_columns FROM ({_AUDIT})")
OVERALL_SPARSITY_SQL = f"SELECT dataset AS source, cells, missing, overall_pct AS pct FROM ({_PORTAL_ONLY})"
SUBSET_SPARSITY_SQL = f"SELECT dataset AS source, core_pct, optional_pct FROM ({_PORTAL_ONLY})"
SPARSE_COLUMN_COUNT_SQL = f"SELECT dataset, sparse_columns FROM ({_AUDIT})"
SPARSITY_COMPARISON_SQL = (
    "SELECT dataset AS source, rows, columns, overall_pct, sparse_columns FROM ("
    + _summary_sql(_long_sql("portal_rows", PORTAL_COLUMNS, "source", "sparsity")) + ")")
QUALITY_REPORT_WRITE_SQL = f"""
SELECT dataset, col AS "column", m::BIGINT AS missing_count, {_pct_sql('m', 'n')} AS missing_pct
FROM ({_PORTAL_LONG} UNION ALL {_MASTER_LONG})
"""
MISSING_BY_COLUMN_SQL = f"""
SELECT col AS "column", m::BIGINT AS missing_count, {_pct_sql('m', 'n')} AS missing_pct,
       row_number() OVER (ORDER BY m DESC, col)::INTEGER AS rank
FROM ({_MASTER_LONG})
"""



def master_quality_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completeness of the published master per observation day.

    The audit's one-scan missing counts, grouped by the UTC day of each
    row's observation time instead of by portal; undated rows form a
    NULL day.  Shows whether re-crawls fill the master over time.
    """
    from jobtide.functions.times import day_of, parse_iso_utc
    df = read_table(spark, base_dir, "master_export")
    day = day_of(parse_iso_utc("scraped_at")).cast("string")
    s = qo.summarize(qo.missing_counts(df, day))
    return s.select(F.col("dataset").cast("date").alias("day"), "rows", "overall_pct", "core_pct",
                    "optional_pct", "sparse_columns")


MASTER_QUALITY_TREND_SQL = (
    "SELECT CAST(dataset AS DATE) AS day, rows, overall_pct, core_pct, optional_pct, "
    "sparse_columns FROM ("
    + _summary_sql(_long_sql("master_export", MASTER_EXPORT_COLUMNS,
                             f"CAST(CAST({q.iso_utc('scraped_at')} AS DATE) AS VARCHAR)"))
    + ")")
