"""Checks on the collection itself: days on which a portal delivers too little, and what a new master changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.cleaning import nullify, null_placeholders
from jobtide.functions.times import day_of, parse_iso_utc
from jobtide.operators.master import keyed_master_input, union_portal_tables
from jobtide.operators.observations import newest_per_key
from jobtide.sources.tables import POSTING_COLUMNS

COMPARED = ("title", "company", "location", "compensation")


def row_drops(raw: DataFrame, days: int = 7, share: float = 0.5) -> DataFrame:
    """(source, day, rows, baseline, alert): observations per calendar day against the ``days`` before it.

    Days without observations count as 0.  A day alerts if it has less than
    ``share`` of the mean of the days before; the first ``days`` never do.
    """
    seen = (raw.select("obs_id", F.lower(nullify("source")).alias("source"), day_of(parse_iso_utc("scraped_at")).alias("day"))
            .where("day is not null").distinct())
    counts = seen.groupBy("source", "day").agg(F.count("*").alias("rows"))
    calendar = (counts.groupBy("source").agg(F.min("day").alias("first"), F.max("day").alias("last"))
                .select("source", F.explode(F.sequence("first", "last")).alias("day"), F.lit(0).cast("long").alias("rows")))
    every = counts.unionByName(calendar).groupBy("source", "day").agg(F.sum("rows").alias("rows"))
    order = Window.partitionBy("source").orderBy("day")
    before = order.rowsBetween(-days, -1)
    return (every.withColumn("baseline", F.when(F.row_number().over(order) > days, F.avg("rows").over(before)))
            .withColumn("alert", F.coalesce(F.col("rows") < share * F.col("baseline"), F.lit(False))))


def release_candidate(current: DataFrame, legacy: DataFrame | None) -> DataFrame:
    """The compared columns of the master that these tables give, one row per global key.

    Of rows equally new, the one with the smallest values is taken, missing values last.
    """
    ties = [part for c in ("source", "job_id", "title", "company", "location", "compensation")
            for part in (F.col(c).isNull(), F.col(c))]
    return newest_per_key(keyed_master_input(union_portal_tables(current, legacy)), "global_key", "_ts", ties, ["source", *COMPARED])


def release_diff(new: DataFrame, published: DataFrame) -> DataFrame:
    """(global_key, source, status, changed_columns) of every advert in a new or in the published master.

    ``status`` is added, removed, changed or same; two missing values are equal.
    """
    old = null_placeholders(published, "full", keep=("global_key",)).select(
        "global_key", F.lower("source").alias("old_source"), *(F.col(c).alias(f"old_{c}") for c in COMPARED), F.lit(True).alias("was"))
    both = new.withColumn("is", F.lit(True)).join(old, "global_key", "full_outer")
    changed = F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(F.col(f"old_{c}")), c) for c in COMPARED)))
    status = F.when(F.col("was").isNull(), "added").when(F.col("is").isNull(), "removed").when(F.size("changed") > 0, "changed").otherwise("same")
    return both.withColumn("changed", changed).withColumn("status", status).select(
        "global_key", F.when(F.col("is").isNotNull(), F.col("source")).otherwise(F.col("old_source")).alias("source"), "status",
        F.when(F.col("status") == "changed", F.col("changed")).otherwise(F.array().cast("array<string>")).alias("changed_columns"))


def field_losses(raw: DataFrame, days: int = 7, share: float = 0.5) -> DataFrame:
    """(source, day, field, filled, baseline, alert): share of observations that hold a field, against the days before.

    ``baseline`` is the share over all observations of the ``days`` calendar
    days before, NULL if there are none.  A field alerts if it is filled less
    than ``share`` times as often.
    """
    fields = [c for c in POSTING_COLUMNS if c not in ("source", "scraped_at")]
    seen = (raw.select("obs_id", F.lower(nullify("source")).alias("source"), day_of(parse_iso_utc("scraped_at")).alias("day"),
                       *(nullify(f).isNotNull().alias(f) for f in fields)).where("day is not null").distinct())
    counts = seen.groupBy("source", "day").agg(F.count("*").alias("rows"), *(F.count_if(f).alias(f) for f in fields))
    cells = counts.select("source", "day", "rows", F.inline(F.array(*(
        F.struct(F.lit(f).alias("field"), F.col(f).alias("present")) for f in fields))))
    before = Window.partitionBy("source", "field").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    filled = F.col("present") / F.col("rows")
    return (cells.withColumn("baseline", F.sum("present").over(before) / F.sum("rows").over(before))
            .select("source", "day", "field", filled.alias("filled"), "baseline",
                    F.coalesce(filled < share * F.col("baseline"), F.lit(False)).alias("alert")))
