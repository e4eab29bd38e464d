"""Keying, time-bucketing and newest-row selection of observations.

An observation is one sighting of an advert.  These operators give each
observation its global key and UTC time, and reduce observations to the
newest one per key.  The reduction is an aggregate over a struct whose
leading fields encode the ordering, not a window: Spark combines it
map-side, so a key that holds a large share of all rows is reduced in
every task before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.cleaning import nullify
from jobtide.functions.keys import global_key, key_tier
from jobtide.functions.times import day_of, newest_first_key, parse_iso_utc

KEY_PARTS = ("job_url", "source", "job_id", "title", "company", "location")


def cleaned_key_parts(profile: str = "full") -> dict[str, Column]:
    parts = {n: nullify(n, profile) for n in KEY_PARTS}
    parts["source"] = F.lower(parts["source"])
    return parts


def global_key_of_raw(profile: str = "full") -> Column:
    """Global key of a raw row (cleaning applied inside the expression)."""
    p = cleaned_key_parts(profile)
    return global_key(p["job_url"], p["source"], p["job_id"], p["title"], p["company"], p["location"])


def with_global_key(df: DataFrame, profile: str = "full") -> DataFrame:
    p = cleaned_key_parts(profile)
    return df.withColumns({
        "global_key": global_key(p["job_url"], p["source"], p["job_id"],
                                 p["title"], p["company"], p["location"]),
        "key_tier": key_tier(p["job_url"], p["job_id"]),
    })


def with_day(df: DataFrame, src: str = "scraped_at", ts: str = "scraped_ts",
             day: str = "day") -> DataFrame:
    t = parse_iso_utc(src)
    return df.withColumn(ts, t).withColumn(day, day_of(F.col(ts)))


def newest_per_key(df: DataFrame, key: str, ts: str, tiebreak: list[Column],
                   payload: list[str]) -> DataFrame:
    """One row per ``key``: the newest ``ts`` (NULL last), then ``tiebreak``.

    ``tiebreak`` expressions are compared ascending; negate numbers for
    "highest first".  The kept row's ``payload`` columns are returned.
    """
    order = [F.col(ts).isNull().alias("_ts_null"),
             newest_first_key(F.col(ts)).alias("_ts_key")]
    order += [c.alias(f"_tb{i}") for i, c in enumerate(tiebreak)]
    fields = order + [F.col(c).alias(c) for c in payload]
    best = df.groupBy(key).agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in payload])


def adverts_first_seen_by_week(raw: DataFrame) -> DataFrame:
    """Adverts first seen in each ISO week, per portal: ``(source, week, new_adverts)``.

    Each global key counts once, in the week (named by its Monday) and for
    the portal of its earliest dated observation (ties: lower ``obs_id``);
    keys without a dated observation are left out.
    """
    dated = raw.select(
        global_key_of_raw().alias("global_key"),
        F.struct(parse_iso_utc("scraped_at").alias("ts"), F.col("obs_id"),
                 F.lower(nullify("source")).alias("source")).alias("seen"),
    ).where(F.col("seen.ts").isNotNull())
    first = dated.groupBy("global_key").agg(F.min("seen").alias("seen"))
    return (first.groupBy("seen.source", F.trunc(day_of(F.col("seen.ts")), "week").alias("week"))
            .agg(F.count(F.lit(1)).alias("new_adverts")))


def jobs_last_seen_by_day(raw: DataFrame) -> DataFrame:
    """Distinct adverts last seen on each UTC day, per portal.

    Each global key counts once, on the day of its newest observation
    (ties: higher ``obs_id``); keys whose newest time is unknown are left
    out.  Input: raw observations; output ``(day, source, jobs)``.
    """
    keyed = raw.select(
        global_key_of_raw().alias("global_key"),
        F.lower(nullify("source")).alias("source"),
        parse_iso_utc("scraped_at").alias("scraped_ts"),
        F.col("obs_id"),
    )
    latest = newest_per_key(keyed, "global_key", "scraped_ts",
                            [-F.col("obs_id")], ["source", "scraped_ts"])
    return (latest
            .where(F.col("scraped_ts").isNotNull())
            .groupBy(day_of(F.col("scraped_ts")).alias("day"), "source")
            .agg(F.count(F.lit(1)).alias("jobs")))
