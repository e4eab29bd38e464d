import pytest

from jobtide.plans import quality as plan
from tests.oracle import assert_same

CASES = [
    (plan.quality_audit, plan.QUALITY_AUDIT_SQL),
    (plan.overall_sparsity, plan.OVERALL_SPARSITY_SQL),
    (plan.subset_sparsity, plan.SUBSET_SPARSITY_SQL),
    (plan.sparse_column_count, plan.SPARSE_COLUMN_COUNT_SQL),
    (plan.sparsity_comparison, plan.SPARSITY_COMPARISON_SQL),
    (plan.quality_report_write, plan.QUALITY_REPORT_WRITE_SQL),
    (plan.missing_by_column, plan.MISSING_BY_COLUMN_SQL),
    (plan.master_quality_trend, plan.MASTER_QUALITY_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql_odd(spark, data_root, job, sql):
    odd = data_root + "/odd"
    assert_same(job(spark, odd), odd, sql)


def test_fixture_percentages(spark):
    from pyspark.sql import functions as F
    from jobtide.operators import quality as qo
    # 10 rows: title never missing, company 7 times, skills 8 times
    rows = [("t", "Non" if i < 7 else "c", None if i < 8 else "s") for i in range(10)]
    df = spark.createDataFrame(rows, "title string, company string, skills string")
    s = qo.summarize(qo.missing_counts(df, "x")).first()
    assert (s.overall_pct, s.core_pct, s.optional_pct, s.sparse_columns) == (50.0, 35.0, 80.0, 1)
