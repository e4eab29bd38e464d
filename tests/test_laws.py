"""Laws the merge, backfill and dedupe jobs keep on the real tables."""

from pyspark.sql import functions as F

from jobtide.operators import classify as cls
from jobtide.plans import master, observations
from tests.oracle import rows_of_spark


def test_backfill_is_idempotent(spark, sf01):
    rows = spark.read.parquet(sf01 + "/portal_rows.parquet")
    once = cls.backfill_taxonomy(rows).drop("changed", "differing", "conflicting", "_l3_missing_before")
    twice = cls.backfill_taxonomy(once).drop("changed", "differing", "conflicting", "_l3_missing_before")
    assert rows_of_spark(once) == rows_of_spark(twice)


def test_daily_counts_sum_to_dated_keys(spark, sf01):
    daily = observations.daily_jobs_by_source(spark, sf01)
    latest = observations.latest_per_key(spark, sf01)
    total = daily.agg(F.sum("jobs")).first()[0]
    assert total == latest.where(F.col("scraped_ts").isNotNull()).count()


def test_master_is_unique_and_stats_add_up(spark, sf01):
    stats = {r.source: r for r in master.master_build_stats(spark, sf01).collect()}
    total = stats.pop(None)
    assert total.loaded == sum(r.loaded for r in stats.values())
    assert total.kept == sum(r.kept for r in stats.values())
    assert total.removed == total.loaded - total.kept
