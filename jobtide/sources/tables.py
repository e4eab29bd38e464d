"""Reading the stored tables of a data folder.

Every table is one Parquet dataset named ``<name>.parquet`` under a base
folder.  Readers select only the columns a job needs so that Parquet
column pruning applies at the scan.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Columns of one observation of an advert, in stored order.
POSTING_COLUMNS = (
    "job_id", "title", "company", "company_link", "location", "country",
    "posted_date", "num_applicants", "work_mode", "employment_type",
    "position", "type", "compensation", "commitment", "skills",
    "category_primary", "domain_l1", "domain_l2", "domain_l3",
    "tax_confidence", "job_url", "source", "scraped_at",
)

TAXONOMY_COLUMNS = ("category_primary", "domain_l1", "domain_l2", "domain_l3", "tax_confidence")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """The stored table ``name`` (only ``columns`` when given)."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df if columns is None else df.select(*columns)


def read_if_stored(spark: SparkSession, base_dir: str, name: str) -> DataFrame | None:
    """The stored table ``name``, or None where there is none."""
    try:
        return read_table(spark, base_dir, name)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
