"""Completeness audit: missing cells per column, per dataset.

Each table is scanned once: a single grouped aggregate counts the missing
cells of every column (and the rows) per dataset.  Everything else -- the
per-column table, sparsity percentages, sparse-column counts -- is
arithmetic on that small result, so the audit costs one pass over the
data however many figures it reports.

Percentages are rounded half-up to two decimals in exact integer
arithmetic: ``round(100 * m / n, 2) == (20000 * m + n) div (2 * n) / 100``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.cleaning import SPARSITY_COLUMNS, is_missing

CORE_COLUMNS = ("job_id", "title", "company", "location", "posted_date", "job_url", "source",
                "scraped_at")


def pct_half_up(missing: Column, total: Column) -> Column:
    """100 * missing / total rounded half-up to 2 decimals; 0 when total is 0."""
    m, n = missing.cast("bigint"), total.cast("bigint")
    hundredths = F.call_function("div", F.lit(20000) * m + n, F.greatest(F.lit(2) * n, F.lit(1)))
    return F.when(n > 0, hundredths.cast("double") / F.lit(100.0)).otherwise(F.lit(0.0))


def _missing_expr(c: str, profile: str) -> Column:
    if profile == "sparsity":
        if c in SPARSITY_COLUMNS:
            return F.col(c).isNull() | F.col(c).cast("string").isin("Non", "non", "")
        return F.col(c).isNull()
    return is_missing(c, profile)


def missing_counts(df: DataFrame, dataset: Column | str, profile: str = "full") -> DataFrame:
    """Long table (dataset, column, missing_count, rows), one scan of ``df``.

    ``dataset`` is a column expression naming each row's dataset (for
    example the ``source`` column) or a fixed name.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(_missing_expr(c, profile)).alias(f"_m{i}") for i, c in enumerate(cols)]]
    if isinstance(dataset, str):
        # a global aggregate: one row even for an empty table
        wide = df.agg(*aggs).withColumn("dataset", F.lit(dataset))
    else:
        wide = df.groupBy(dataset.alias("dataset")).agg(*aggs)
    stack = ", ".join(f"'{c.replace(chr(39), '')}', _m{i}" for i, c in enumerate(cols))
    return wide.select("dataset", F.col("_rows").alias("rows"),
                       F.expr(f"stack({len(cols)}, {stack}) AS (column, missing_count)"))


def summarize(long: DataFrame) -> DataFrame:
    """Per dataset: rows, columns, overall/core/optional percentages, sparse columns."""
    core = F.col("column").isin(*CORE_COLUMNS)
    agg = long.groupBy("dataset").agg(
        F.first("rows").alias("rows"),
        F.count(F.lit(1)).alias("columns"),
        F.sum("missing_count").alias("_m"),
        F.sum(F.when(core, F.col("missing_count")).otherwise(0)).alias("_mc"),
        F.count_if(core).alias("_cc"),
        F.count_if(F.lit(10) * F.col("missing_count") > F.lit(7) * F.col("rows"))
        .alias("sparse_columns"),
    )
    return agg.select(
        "dataset",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("columns").cast("bigint").alias("columns"),
        pct_half_up(F.col("_m"), F.col("rows") * F.col("columns")).alias("overall_pct"),
        pct_half_up(F.col("_mc"), F.col("rows") * F.col("_cc")).alias("core_pct"),
        pct_half_up(F.col("_m") - F.col("_mc"),
                    F.col("rows") * (F.col("columns") - F.col("_cc"))).alias("optional_pct"),
        F.col("sparse_columns").cast("bigint").alias("sparse_columns"),
        (F.col("_m")).cast("bigint").alias("missing"),
        (F.col("rows") * F.col("columns")).cast("bigint").alias("cells"),
    )


def by_column(long: DataFrame) -> DataFrame:
    """Per (dataset, column): missing count and half-up percentage."""
    return long.select("dataset", "column", F.col("missing_count").cast("bigint"),
                       pct_half_up(F.col("missing_count"), F.col("rows")).alias("missing_pct"))


def audit_long(portal_rows: DataFrame, master: DataFrame | None, profile: str = "full") -> DataFrame:
    """Missing counts of each portal's rows and of the master."""
    long = missing_counts(portal_rows, F.col("source"), profile)
    if master is not None:
        long = long.unionByName(missing_counts(master, "master", profile))
    return long
