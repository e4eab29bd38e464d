import pytest

from jobtide.plans import observations as plan
from tests.oracle import assert_same

CASES = [
    (plan.daily_jobs_by_source, plan.DAILY_JOBS_BY_SOURCE_SQL),
    (plan.new_adverts_by_week, plan.NEW_ADVERTS_BY_WEEK_SQL),
    (plan.null_placeholders, plan.NULL_PLACEHOLDERS_SQL),
    (plan.global_key, plan.GLOBAL_KEY_SQL),
    (plan.day_bucket, plan.DAY_BUCKET_SQL),
    (plan.latest_per_key, plan.LATEST_PER_KEY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql_odd(spark, data_root, job, sql):
    odd = data_root + "/odd"
    assert_same(job(spark, odd), odd, sql)


def test_session_time_zone_does_not_matter(spark, sf01):
    before = spark.conf.get("spark.sql.session.timeZone")
    want = sorted(plan.daily_jobs_by_source(spark, sf01).collect())
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
        got = sorted(plan.daily_jobs_by_source(spark, sf01).collect())
        times = plan.day_bucket(spark, sf01).where("obs_id < 50").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == want
    back = {r.obs_id: r for r in plan.day_bucket(spark, sf01).where("obs_id < 50").collect()}
    assert all(back[r.obs_id] == r for r in times)
