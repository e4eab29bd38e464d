"""Dashboard queries over the published master: filters, daily series, top-N.

Days are the UTC dates of the parsed observation time.  Every series is a
grouped aggregate; "top" lists are ``orderBy().limit()`` (a
take-ordered plan) or a rank inside small grouped results.  One-row
facts that steer a query (the latest time, whether any key exists, the
chosen series) are scalar subqueries that Spark evaluates once, so
nothing is collected to the driver and no cross join is planned.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.cleaning import nullify
from jobtide.functions.times import day_of, parse_iso_utc

DIMENSIONS = ("source", "country", "location", "company", "category_primary", "domain_l1",
              "domain_l2", "domain_l3", "work_mode")

# Words left out of the title keyword counts.
TITLE_STOP_WORDS = (
    "and", "or", "the", "a", "an", "to", "for", "in", "of", "on", "with", "at", "by", "from",
    "is", "are", "as", "be", "you", "we", "our", "their", "they", "job", "jobs", "role",
    "vacancy", "hiring", "required", "requirement", "manager", "officer", "associate",
    "executive", "assistant", "senior", "junior",
)
TITLE_TOKEN = r"[a-z0-9+#.]{2,}"


def cleaned(df: DataFrame, profile: str = "full") -> DataFrame:
    """Every text cell trimmed, the profile's placeholders as NULL."""
    return df.select(*[nullify(c, profile).alias(c) if t == "string" else F.col(c)
                       for c, t in df.dtypes])


def with_time(df: DataFrame, src: str = "scraped_at") -> DataFrame:
    ts = parse_iso_utc(src)
    return df.withColumn("ts", ts).withColumn("day", day_of(F.col("ts")))


def dated(df: DataFrame) -> DataFrame:
    return with_time(df).where(F.col("day").isNotNull())


def facet_filter(df: DataFrame, filters: Mapping[str, Sequence[str]] | None) -> DataFrame:
    """Rows whose value is in every non-empty list (unknown columns ignored)."""
    cond = None
    for col, values in (filters or {}).items():
        if not values or col not in df.columns:
            continue
        c = F.col(col) == F.lit(values[0]) if col == "domain_l1" and len(values) == 1 \
            else F.col(col).isin(*values)
        c = F.coalesce(c, F.lit(False))
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def keyword_filter(df: DataFrame, keyword: str | None, regex: bool = False) -> DataFrame:
    """Rows whose lower-cased title contains the keyword (literal unless ``regex``)."""
    kw = (keyword or "").strip().lower()
    if not kw:
        return df
    title = F.lower(F.col("title"))
    cond = title.rlike(kw) if regex else title.contains(kw)
    return df.where(F.coalesce(cond, F.lit(False)))


def trailing_window(df: DataFrame, days: int | None, ts: str = "ts") -> DataFrame:
    """Dated rows within ``days`` before the data's own latest time (None: all)."""
    dated_rows = df.where(F.col(ts).isNotNull())
    if days is None:
        return dated_rows
    anchor = dated_rows.select(F.max(ts)).scalar()
    return dated_rows.where(F.col(ts) >= anchor - F.make_dt_interval(F.lit(days)))


def daily_rows(df: DataFrame) -> DataFrame:
    return dated(df).groupBy("day").agg(F.count(F.lit(1)).alias("jobs"))


def daily_unique(df: DataFrame, key: str = "global_key") -> DataFrame:
    """Distinct keys per day; row counts when no dated row has a key."""
    d = dated(df).withColumn("_k", nullify(key, "full"))
    per_day = d.groupBy("day").agg(F.count_distinct("_k").alias("_u"),
                                   F.count(F.lit(1)).alias("_r"),
                                   F.count("_k").alias("_keyed"))
    any_key = per_day.select(F.sum("_keyed") > 0).scalar()
    return per_day.select("day", F.when(any_key, F.col("_u")).otherwise(F.col("_r"))
                          .cast("bigint").alias("jobs"))


def daily_unique_by(clean_dated: DataFrame, dim: str, key: str = "global_key") -> DataFrame:
    """Distinct non-NULL keys per (day, value); rows without a value dropped."""
    return (clean_dated.where(F.col(dim).isNotNull())
            .groupBy("day", F.col(dim).alias("value"))
            .agg(F.count_distinct(key).alias("jobs")))


def top_series(daily_by: DataFrame, n: int = 8) -> DataFrame:
    """Top ``n`` values by the sum of their daily distinct counts."""
    totals = daily_by.groupBy("value").agg(F.sum("jobs").cast("bigint").alias("total"))
    w = Window.orderBy(F.col("total").desc(), F.col("value").asc())
    top = totals.orderBy(F.col("total").desc(), F.col("value").asc()).limit(n)
    return top.select("value", "total", F.row_number().over(w).alias("rank"))


def title_keywords(titles: Column) -> Column:
    """Keyword tokens of titles: lower-cased runs of a-z 0-9 + # ., no stop words or numbers."""
    tokens = F.regexp_extract_all(F.lower(F.coalesce(titles, F.lit(""))), F.lit(f"({TITLE_TOKEN})"), 1)
    stop = F.array(*[F.lit(w) for w in TITLE_STOP_WORDS])
    return F.filter(tokens, lambda t: ~F.array_contains(stop, t) & ~t.rlike("^[0-9]+$"))


def top_counts(df: DataFrame, value: Column, n: int, name: str = "value") -> DataFrame:
    """The ``n`` most frequent values by row count; ties by value ascending."""
    counts = df.groupBy(value.alias(name)).agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.col("count").desc(), F.col(name).asc()).limit(n)
    w = Window.orderBy(F.col("count").desc(), F.col(name).asc())
    return top.select(name, "count", F.row_number().over(w).alias("rank"))
