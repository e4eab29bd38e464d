import datetime

import pytest
from pyspark.sql import functions as F

from jobtide.plans import master as plan
from tests.oracle import assert_same

CASES = [
    (plan.master_build_stats, plan.MASTER_BUILD_STATS_SQL),
    (plan.master_publish, plan.MASTER_PUBLISH_SQL),
    (plan.conform_schema, plan.CONFORM_SCHEMA_SQL),
    (plan.alias_legacy_columns, plan.ALIAS_LEGACY_COLUMNS_SQL),
    (plan.normalize_source, plan.NORMALIZE_SOURCE_SQL),
    (plan.union_portals, plan.UNION_PORTALS_SQL),
    (plan.scan_portal_tables, plan.SCAN_PORTAL_TABLES_SQL),
    (plan.newest_first, plan.NEWEST_FIRST_SQL),
]

COLS = {
    plan.conform_schema: ["source", "job_id", "job_url", "title", "company_link", "country",
                          "category_primary", "domain_l1", "tax_confidence", "scraped_at",
                          "it_non_it", "description"],
    plan.union_portals: ["table_name", "source", "job_id", "job_url", "title", "global_key",
                         "it_non_it"],
    plan.scan_portal_tables: ["portal", "origin", "source", "job_id", "job_url", "title",
                              "category_primary", "it_non_it", "scraped_at"],
}


def _run(job, spark, base):
    df = job(spark, base)
    return df


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf01, job, sql):
    assert_same(_run(job, spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql_odd(spark, data_root, job, sql):
    odd = data_root + "/odd"
    assert_same(_run(job, spark, odd), odd, sql)


def test_master_keys_unique_and_complete(spark, sf01):
    m = plan.master_build(spark, sf01)
    stats = plan.master_build_stats(spark, sf01).where(F.col("source").isNull()).first()
    assert m.count() == m.select("global_key").distinct().count() == stats.kept
    assert m.where(F.col("category_primary").isNull() | F.col("domain_l1").isNull()).count() == 0


def test_stamp_run_uses_parameter(spark, sf01):
    t = datetime.datetime(2026, 6, 1, 12, 0, 0)
    rows = plan.stamp_run(spark, sf01, t).select("built_at").distinct().collect()
    assert [r.built_at for r in rows] == [t]
