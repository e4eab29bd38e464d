"""Jobs over the raw observation log (``postings_raw``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.cleaning import nullify
from jobtide.functions.times import parse_iso_utc
from jobtide.operators import observations as obs
from jobtide.plans import sqltext as q
from jobtide.sources.tables import POSTING_COLUMNS, read_table

KEY_INPUT = ("obs_id", "job_url", "source", "job_id", "title", "company", "location", "scraped_at")


def daily_jobs_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct adverts last seen on each day, per portal."""
    raw = read_table(spark, base_dir, "postings_raw", KEY_INPUT)
    return obs.jobs_last_seen_by_day(raw)


DAILY_JOBS_BY_SOURCE_SQL = f"""
WITH k AS ({q.cleaned_keys('postings_raw')}),
r AS (SELECT *, row_number() OVER (PARTITION BY global_key
                                   ORDER BY ts DESC NULLS LAST, obs_id DESC) AS rn FROM k)
SELECT CAST(ts AS DATE) AS day, c_source AS source, COUNT(*)::BIGINT AS jobs
FROM r WHERE rn = 1 AND ts IS NOT NULL GROUP BY 1, 2
"""


def new_adverts_by_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adverts first seen per portal and ISO week: how many new ones each portal brings."""
    return obs.adverts_first_seen_by_week(read_table(spark, base_dir, "postings_raw", KEY_INPUT))


NEW_ADVERTS_BY_WEEK_SQL = f"""
WITH k AS ({q.cleaned_keys('postings_raw')}),
r AS (SELECT *, row_number() OVER (PARTITION BY global_key ORDER BY ts, obs_id) AS rn
      FROM k WHERE ts IS NOT NULL)
SELECT c_source AS source, CAST(date_trunc('week', ts) AS DATE) AS week, COUNT(*)::BIGINT AS new_adverts
FROM r WHERE rn = 1 GROUP BY 1, 2
"""


def null_placeholders(spark: SparkSession, base_dir: str, profile: str = "full") -> DataFrame:
    """Sentinels of a missing-value profile become NULL in every text cell."""
    from jobtide.functions.cleaning import null_placeholders as np_
    raw = read_table(spark, base_dir, "postings_raw", ("obs_id",) + POSTING_COLUMNS)
    return np_(raw, profile)


NULL_PLACEHOLDERS_SQL = "SELECT obs_id, " + ", ".join(
    f"{q.clean(c)} AS {c}" for c in POSTING_COLUMNS) + " FROM postings_raw"


def global_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Global key and key tier of every observation."""
    raw = read_table(spark, base_dir, "postings_raw", KEY_INPUT)
    return obs.with_global_key(raw).select("obs_id", "global_key", "key_tier")


GLOBAL_KEY_SQL = f"""
SELECT obs_id, global_key,
       CASE WHEN c_url IS NOT NULL THEN 'url' WHEN c_job_id IS NOT NULL THEN 'id' ELSE 'fallback' END AS key_tier
FROM ({q.cleaned_keys('postings_raw')})
"""


def day_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed UTC observation time and its day."""
    raw = read_table(spark, base_dir, "postings_raw", ("obs_id", "scraped_at"))
    return obs.with_day(raw).select("obs_id", "scraped_ts", "day")


DAY_BUCKET_SQL = f"""
SELECT obs_id, ts AS scraped_ts, CAST(ts AS DATE) AS day
FROM (SELECT obs_id, {q.iso_utc('scraped_at')} AS ts FROM postings_raw)
"""


def latest_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest observation per global key (ties: source, then higher obs_id)."""
    raw = read_table(spark, base_dir, "postings_raw", KEY_INPUT)
    keyed = raw.select(
        obs.global_key_of_raw().alias("global_key"),
        F.lower(nullify("source")).alias("source"),
        parse_iso_utc("scraped_at").alias("scraped_ts"),
        "obs_id",
    )
    return obs.newest_per_key(keyed, "global_key", "scraped_ts",
                              [F.col("source"), -F.col("obs_id")],
                              ["obs_id", "scraped_ts"])


LATEST_PER_KEY_SQL = f"""
WITH k AS ({q.cleaned_keys('postings_raw')}),
r AS (SELECT *, row_number() OVER (PARTITION BY global_key
                                   ORDER BY ts DESC NULLS LAST, c_source, obs_id DESC) AS rn FROM k)
SELECT global_key, obs_id, ts AS scraped_ts FROM r WHERE rn = 1
"""
