"""Streaming daily counts: adverts last seen per day and portal, kept current.

The state holds each advert's newest observation (by time, NULL last,
then highest arrival); folding a micro-batch into it is a ``min`` over an
ordering struct, so the state is the same for any batch boundaries.  A
re-observed advert moves to its new day, so a day's count can fall; the
complete daily table is republished after every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from jobtide.functions.cleaning import nullify
from jobtide.functions.times import day_of, newest_first_key, parse_iso_utc
from jobtide.operators import observations as obs
from jobtide.sources import sinks
from jobtide.streaming.buckets import BucketTable
from jobtide.streaming.snapshots import latest_state, run_stateful
from jobtide.streaming.upserts import observation_stream


def newest_events(raw: DataFrame) -> DataFrame:
    """One event per observation: global key and an ordering struct."""
    ts = parse_iso_utc("scraped_at")
    return raw.select(
        obs.global_key_of_raw().alias("global_key"),
        F.struct(ts.isNull().alias("ts_null"), newest_first_key(ts).alias("ts_key"),
                 (-F.col("obs_id")).alias("neg_obs"),
                 F.lower(nullify("source")).alias("source"), ts.alias("ts")).alias("e"))


def fold_newest(events: DataFrame) -> DataFrame:
    return events.groupBy("global_key").agg(F.min("e").alias("e"))


def daily_from_state(state: DataFrame) -> DataFrame:
    return (state.where(F.col("e.ts").isNotNull())
            .groupBy(day_of(F.col("e.ts")).alias("day"), F.col("e.source").alias("source"))
            .agg(F.count(F.lit(1)).alias("jobs")))


def start_daily_counts(spark: SparkSession, landing: str, schema: T.StructType, root: str,
                       trigger: dict | None = None, files_per_trigger: int = 1) -> StreamingQuery:
    """Keep per-advert newest observations and republish the daily table each batch."""
    stream = observation_stream(spark, landing, schema, files_per_trigger)

    def initial() -> DataFrame:
        empty = spark.createDataFrame([], schema)
        return fold_newest(newest_events(empty))

    def publish(state: BucketTable, _arrived: DataFrame, version: int) -> None:
        sinks.write_snapshot(daily_from_state(state.read()), f"{root}/published", version)

    return run_stateful(stream, root, ["global_key"], initial, lambda batch, _batch_id: newest_events(batch), fold_newest,
                        publish, trigger)


def published_daily(spark: SparkSession, root: str) -> DataFrame:
    """The daily table published after the last complete batch."""
    published = sinks.latest_snapshot(spark, f"{root}/published")
    return spark.read.parquet(published) if published else daily_from_state(latest_state(spark, root))
