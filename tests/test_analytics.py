import datetime

import pytest
from pyspark.sql import functions as F

from jobtide.plans import analytics as plan
from tests.oracle import assert_same

CASES = [
    (plan.clean_text, plan.CLEAN_TEXT_SQL),
    (plan.fill_unknown, plan.FILL_UNKNOWN_SQL),
    (plan.filter_facets, plan.FILTER_FACETS_SQL),
    (plan.filter_title_keyword, plan.FILTER_TITLE_KEYWORD_SQL),
    (plan.filter_trailing_days, plan.FILTER_TRAILING_DAYS_SQL),
    (plan.daily_rows, plan.DAILY_ROWS_SQL),
    (plan.daily_unique, plan.DAILY_UNIQUE_SQL),
    (plan.daily_unique_by, plan.DAILY_UNIQUE_BY_SQL),
    (plan.daily_rows_by, plan.DAILY_ROWS_BY_SQL),
    (plan.filter_coverage, plan.FILTER_COVERAGE_SQL),
    (plan.top_values, plan.TOP_VALUES_SQL),
    (plan.title_keywords, plan.TITLE_KEYWORDS_SQL),
    (plan.top_series, plan.TOP_SERIES_SQL),
    (plan.facet_values, plan.FACET_VALUES_SQL),
    (plan.resolve_series, plan.RESOLVE_SERIES_SQL),
    (plan.compare_timeseries, plan.COMPARE_TIMESERIES_SQL),
    (plan.job_lifetimes, plan.JOB_LIFETIMES_SQL),
    (plan.highlights_panels, plan.HIGHLIGHTS_PANELS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql_odd(spark, data_root, job, sql):
    odd = data_root + "/odd"
    assert_same(job(spark, odd), odd, sql)


def test_approx_within_bound(spark, sf01):
    from tests.oracle import rows_of_sql
    got = {(r.day, r.source): r.jobs for r in plan.approx_daily_unique_jobs(spark, sf01).collect()}
    from jobtide.plans import sqltext as q
    sql = f"""SELECT CAST(ts AS DATE) AS day, c_source, COUNT(DISTINCT global_key)
              FROM ({q.cleaned_keys('postings_raw')}) WHERE ts IS NOT NULL GROUP BY 1, 2"""
    _names, want = rows_of_sql(sf01, sql)
    assert len(got) == len(want)
    for day, source, exact in want:
        assert abs(got[(day, source)] - exact) <= 0.05 * exact


def test_trailing_boundary(spark):
    from jobtide.operators import analytics as an
    rows = [("a", datetime.datetime(2024, 1, 31, 12)), ("b", datetime.datetime(2024, 1, 24, 12)),
            ("c", datetime.datetime(2024, 1, 24, 11, 59)), ("d", None)]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz")
    kept = sorted(r.k for r in an.trailing_window(df, 7).collect())
    assert kept == ["a", "b"]


def test_daily_unique_fallback(spark):
    from jobtide.operators import analytics as an
    keyed = spark.createDataFrame([("a", "2024-01-01T00:00:00"), ("a", "2024-01-01T01:00:00"),
                                   (None, "2024-01-02T00:00:00")], "global_key string, scraped_at string")
    assert sorted(r.jobs for r in an.daily_unique(keyed).collect()) == [0, 1]
    unkeyed = keyed.selectExpr("CAST(NULL AS STRING) AS global_key", "scraped_at")
    assert sorted(r.jobs for r in an.daily_unique(unkeyed).collect()) == [1, 2]


def test_title_keywords_fixture(spark):
    from pyspark.sql import functions as F
    from jobtide.operators import analytics as an
    df = spark.createDataFrame([("Senior C# Developer 2026",), (".NET Developer",)], "title string")
    words = df.select(F.explode(an.title_keywords(F.col("title"))).alias("keyword"))
    got = {r.keyword: r["count"] for r in an.top_counts(words, F.col("keyword"), 15, "keyword").collect()}
    assert got == {"developer": 2, ".net": 1, "c#": 1}


def test_salary_by_portal_month_rank_bound(spark, sf01):
    import math
    rows = plan._latest_monthly_npr(spark, sf01).where("scraped_ts IS NOT NULL").collect()
    groups = {}
    for r in rows:
        month = r.scraped_ts.date().replace(day=1)
        groups.setdefault((r.source, month), []).append(r.mid)
    got = {(r.source, r.month): r for r in plan.salary_by_portal_month(spark, sf01).collect()}
    assert set(got) == set(groups)
    for k, values in groups.items():
        values.sort()
        n = len(values)
        assert got[k].n == n
        for qv, val in ((0.25, got[k].p25), (0.5, got[k].p50), (0.75, got[k].p75)):
            exact = math.ceil(qv * n)
            lo = values.index(val) + 1
            hi = n - values[::-1].index(val)
            assert lo - 0.01 * n - 1 <= exact <= hi + 0.01 * n + 1


def _master(spark, folder):
    """Made-up master rows: (global_key, title, position, country, first to third level domain)."""
    rows = [("a", "Go 100% Dev", "Senior", "Nepal", "Software", "Web", "Front"), ("b", "go dev", "Junior", "India", "Software", "Web", "Back"),
            ("c", "Cook", "Senior", "Nepal", "Food", "Kitchen", None), ("d", None, "Senior", "N/A", "Software", "Data", "BI"),
            ("e", "Cook", " Senior ", "India", None, None, None)]
    named = ("global_key", "title", "position", "country", "domain_l1", "domain_l2", "domain_l3")
    stored = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in named))
    for c in ("source", "job_id", "job_url", "company", "company_link", "location", "posted_date", "num_applicants", "work_mode",
              "employment_type", "type", "compensation", "commitment", "skills", "category_primary", "tax_confidence", "scraped_at"):
        stored = stored.withColumn(c, F.lit("x" if c == "source" else None).cast("string"))
    stored.write.parquet(f"{folder}/master_export.parquet")
    return str(folder)


def test_filters_with_real_selections(spark, tmp_path):
    base = _master(spark, tmp_path)

    def keys(df):
        return sorted(r.global_key for r in df.collect())
    assert keys(plan.filter_facets(spark, base, {"position": ["Senior"], "country": []})) == ["a", "c", "d", "e"]
    assert keys(plan.filter_facets(spark, base, {"position": ["Senior"], "country": ["Nepal", "Chad"]})) == ["a", "c"]
    assert keys(plan.filter_title_keyword(spark, base, "GO")) == ["a", "b"]
    assert keys(plan.filter_title_keyword(spark, base, "0% d")) == ["a"] and keys(plan.filter_title_keyword(spark, base, "g.")) == []


def test_cascading_lists_follow_the_selected_levels(spark, tmp_path):
    base = _master(spark, tmp_path)

    def lists(**selected):
        return sorted((r.level, r.value) for r in plan.cascading_facets(spark, base, gate_values=["Senior"], **selected).collect())
    first = [(1, "Food"), (1, "Software")]
    assert lists() == first and lists(l1="Nope", l2="Web") == first
    assert lists(l1="Software") == [*first, (2, "Data"), (2, "Web")]
    assert lists(l1="Software", l2="Web") == [*first, (2, "Data"), (2, "Web"), (3, "Front")]
    assert lists(keyword="cook") == [(1, "Food")]
    assert plan.cascading_facets(spark, base).count() == 0
