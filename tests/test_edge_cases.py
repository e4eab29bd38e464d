"""Small inputs, made up for the tests, at the edges of the parsing and audit rules."""

from datetime import datetime

from pyspark.sql import functions as F

from jobtide.functions import cleaning
from jobtide.operators.quality import pct_half_up
from jobtide.plans.master import scan_portal_tables


def _one(spark, column, **values):
    return spark.range(1).select(*[F.lit(v).alias(k) for k, v in values.items()]).select(column).first()[0]


def test_percentages_are_exact_for_huge_tables(spark):
    share = pct_half_up(F.col("m"), F.col("n"))
    assert _one(spark, share, m=20_448_150_000_008, n=23_000_000_000_009) == 88.90
    assert _one(spark, share, m=0, n=0) == 0


def test_every_profile_trims_all_text_cells(spark):
    row = spark.createDataFrame([(" Non ", "\u00a0N/A ", 1)], "company string, title string, obs_id int")
    assert tuple(cleaning.null_placeholders(row, "sparsity").first()) == (None, "N/A", 1)
    assert tuple(cleaning.null_placeholders(row).first()) == (None, None, 1)


def test_absent_portal_tables_are_skipped(spark, sf01, tmp_path):
    for name in ("portal_registry", "portal_rows"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf01}/{name}.parquet")
    assert {r.origin for r in scan_portal_tables(spark, str(tmp_path)).select("origin").distinct().collect()} == {"current"}
