"""Dashboard jobs over the published master export and the observation log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtide.functions.cleaning import clean_text as clean_text_expr
from jobtide.functions.cleaning import nullify
from jobtide.functions.times import day_of, parse_iso_utc
from jobtide.operators import analytics as an
from jobtide.operators import observations as obs
from jobtide.plans import sqltext as q
from jobtide.sources.tables import read_table

APP_DIMENSIONS = an.DIMENSIONS
KEY_INPUT = ("obs_id", "job_url", "source", "job_id", "title", "company", "location", "scraped_at")


def _master(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "master_export")


def clean_text(spark: SparkSession, base_dir: str, default: str | None = None) -> DataFrame:
    """Title, company and location with white space collapsed; empty as NULL."""
    raw = read_table(spark, base_dir, "postings_raw", ("obs_id", "title", "company", "location"))
    return raw.select("obs_id", *[clean_text_expr(c, default).alias(c)
                                  for c in ("title", "company", "location")])


CLEAN_TEXT_SQL = "SELECT obs_id, " + ", ".join(
    f"NULLIF(trim(regexp_replace({c}, '[ \\t\\n\\r\\f\\v]+', ' ', 'g')), '') AS {c}"
    for c in ("title", "company", "location")) + " FROM postings_raw"


def fill_unknown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing dashboard dimensions as Unknown; a missing title as empty text."""
    df = _master(spark, base_dir)
    out = df.select(
        nullify("global_key", "app").alias("global_key"),
        *[F.coalesce(nullify(c, "app"), F.lit("Unknown")).alias(c) for c in APP_DIMENSIONS],
        F.coalesce(nullify("title", "app"), F.lit("")).alias("title"))
    return out


FILL_UNKNOWN_SQL = ("SELECT " + q.clean("global_key", "app") + " AS global_key, "
                    + ", ".join(f"coalesce({q.clean(c, 'app')}, 'Unknown') AS {c}"
                                for c in APP_DIMENSIONS)
                    + f", coalesce({q.clean('title', 'app')}, '') AS title FROM master_export")


def filter_facets(spark: SparkSession, base_dir: str,
                  filters: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Master rows matching every non-empty facet selection (none: all rows)."""
    df = an.cleaned(_master(spark, base_dir))
    return an.facet_filter(df, filters)


FILTER_FACETS_SQL = ("SELECT " + ", ".join(f"{q.clean(c)} AS {c}" for c in
                     ("global_key", "source", "category_primary", "domain_l1", "position",
                      "location")) + " FROM master_export")


def filter_title_keyword(spark: SparkSession, base_dir: str, keyword: str = "",
                         regex: bool = False) -> DataFrame:
    """Master rows whose title contains the keyword (empty keyword: all rows)."""
    return an.keyword_filter(_master(spark, base_dir), keyword, regex)


FILTER_TITLE_KEYWORD_SQL = "SELECT global_key, title FROM master_export"


def filter_trailing_days(spark: SparkSession, base_dir: str, days: int | None = 30) -> DataFrame:
    """Rows within ``days`` of the latest observation time (None: every dated row)."""
    df = an.with_time(_master(spark, base_dir))
    return an.trailing_window(df, days).select("global_key", "ts")


FILTER_TRAILING_DAYS_SQL = f"""
WITH t AS (SELECT global_key, {q.iso_utc('scraped_at')} AS ts FROM master_export)
SELECT global_key, ts FROM t WHERE ts >= (SELECT max(ts) FROM t) - INTERVAL 30 DAY
"""


def daily_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per observation day of the master."""
    return an.daily_rows(_master(spark, base_dir))


DAILY_ROWS_SQL = f"""
SELECT d AS day, COUNT(*)::BIGINT AS jobs
FROM (SELECT CAST({q.iso_utc('scraped_at')} AS DATE) AS d FROM master_export) WHERE d IS NOT NULL
GROUP BY 1
"""


def daily_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct job keys per day (row counts if no dated row has a key)."""
    return an.daily_unique(_master(spark, base_dir))


DAILY_UNIQUE_SQL = f"""
WITH d AS (SELECT CAST({q.iso_utc('scraped_at')} AS DATE) AS day, {q.clean('global_key')} AS k
           FROM master_export),
x AS (SELECT * FROM d WHERE day IS NOT NULL)
SELECT day, (CASE WHEN (SELECT COUNT(k) FROM x) > 0 THEN COUNT(DISTINCT k) ELSE COUNT(*) END)::BIGINT
       AS jobs
FROM x GROUP BY 1
"""


def _clean_dated(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.dated(an.cleaned(_master(spark, base_dir)))


def daily_unique_by(spark: SparkSession, base_dir: str, dim: str = "source") -> DataFrame:
    """Distinct job keys per day and dimension value."""
    return an.daily_unique_by(_clean_dated(spark, base_dir), dim)


def _dated_clean_sql(cols) -> str:
    return (f"SELECT CAST({q.iso_utc('scraped_at')} AS DATE) AS day, "
            + ", ".join(f"{q.clean(c)} AS {c}" for c in cols) + " FROM master_export")


DAILY_UNIQUE_BY_SQL = f"""
SELECT day, source AS value, COUNT(DISTINCT global_key)::BIGINT AS jobs
FROM ({_dated_clean_sql(['global_key', 'source'])})
WHERE day IS NOT NULL AND source IS NOT NULL GROUP BY 1, 2
"""


def daily_rows_by(spark: SparkSession, base_dir: str, dim: str = "domain_l1",
                  values: Sequence[str] = ()) -> DataFrame:
    """Rows per day for chosen values of a dimension (missing grouped as Unknown)."""
    d = an.dated(_master(spark, base_dir))
    if not values:
        return d.groupBy("day").agg(F.lit(None).cast("string").alias("value"),
                                    F.count(F.lit(1)).alias("jobs"))
    v = F.coalesce(nullify(dim, "app"), F.lit("Unknown"))
    return (d.withColumn("value", v).where(F.col("value").isin(*values))
            .groupBy("day", "value").agg(F.count(F.lit(1)).alias("jobs")))


DAILY_ROWS_BY_SQL = f"""
SELECT d AS day, NULL::VARCHAR AS value, COUNT(*)::BIGINT AS jobs
FROM (SELECT CAST({q.iso_utc('scraped_at')} AS DATE) AS d FROM master_export) WHERE d IS NOT NULL
GROUP BY 1
"""


def _filtered(spark: SparkSession, base_dir: str, filters, keyword) -> tuple[DataFrame, DataFrame]:
    all_rows = an.cleaned(_master(spark, base_dir))
    return all_rows, an.keyword_filter(an.facet_filter(all_rows, filters), keyword)


def filter_coverage(spark: SparkSession, base_dir: str,
                    filters: Mapping[str, Sequence[str]] | None = None,
                    keyword: str = "") -> DataFrame:
    """Rows matching the filters against all rows."""
    all_rows, kept = _filtered(spark, base_dir, filters, keyword)
    total = all_rows.select(F.count(F.lit(1))).scalar()
    return kept.agg(F.count(F.lit(1)).alias("matching")).select("matching", total.alias("total"))


FILTER_COVERAGE_SQL = ("SELECT COUNT(*)::BIGINT AS matching, COUNT(*)::BIGINT AS total "
                       "FROM master_export")


def top_values(spark: SparkSession, base_dir: str, dim: str = "company", n: int = 10) -> DataFrame:
    """The ``n`` most frequent values of a dimension, Unknown included."""
    df = _master(spark, base_dir)
    v = F.coalesce(nullify(dim, "highlights"), F.lit("Unknown"))
    return an.top_counts(df, v, n)


TOP_VALUES_SQL = f"""
SELECT value, c::BIGINT AS count, row_number() OVER (ORDER BY c DESC, value)::INTEGER AS rank
FROM (SELECT coalesce({q.clean('company', 'highlights')}, 'Unknown') AS value, COUNT(*) AS c
      FROM master_export GROUP BY 1)
ORDER BY c DESC, value LIMIT 10
"""


def title_keywords(spark: SparkSession, base_dir: str, n: int = 15) -> DataFrame:
    """Most frequent title words."""
    df = _master(spark, base_dir)
    words = df.select(F.explode(an.title_keywords(F.col("title"))).alias("keyword"))
    return an.top_counts(words, F.col("keyword"), n, "keyword")


def _title_keywords_sql(table: str, n: int) -> str:
    stop = ", ".join(f"'{w}'" for w in an.TITLE_STOP_WORDS)
    return f"""
WITH t AS (SELECT unnest(regexp_extract_all(lower(coalesce(title, '')), '[a-z0-9+#.]{{2,}}')) AS keyword
           FROM {table}),
c AS (SELECT keyword, COUNT(*) AS c FROM t
      WHERE keyword NOT IN ({stop}) AND NOT regexp_full_match(keyword, '[0-9]+') GROUP BY 1)
SELECT keyword, c::BIGINT AS count, row_number() OVER (ORDER BY c DESC, keyword)::INTEGER AS rank
FROM c ORDER BY c DESC, keyword LIMIT {n}
"""


TITLE_KEYWORDS_SQL = _title_keywords_sql("master_export", 15)


def top_series(spark: SparkSession, base_dir: str, dim: str = "source", n: int = 8) -> DataFrame:
    """Default chart series: top values by summed daily distinct counts."""
    return an.top_series(an.daily_unique_by(_clean_dated(spark, base_dir), dim), n)


TOP_SERIES_SQL = f"""
WITH d AS ({DAILY_UNIQUE_BY_SQL}),
t AS (SELECT value, SUM(jobs) AS total FROM d GROUP BY 1)
SELECT value, total::BIGINT AS total, row_number() OVER (ORDER BY total DESC, value)::INTEGER AS rank
FROM t ORDER BY total DESC, value LIMIT 8
"""

FACET_COLUMNS = ("source", "country", "category_primary", "position", "work_mode",
                 "employment_type", "domain_l1", "domain_l2", "domain_l3")


def facet_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted distinct values of each filter column."""
    df = _master(spark, base_dir)
    stack = ", ".join(f"'{c}', {c}" for c in FACET_COLUMNS)
    long = an.cleaned(df.select(*FACET_COLUMNS)).select(
        F.expr(f"stack({len(FACET_COLUMNS)}, {stack}) AS (column, value)"))
    distinct = long.where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column").orderBy(F.lower("value"), F.col("value"))
    return distinct.select("column", "value", F.row_number().over(w).alias("pos"))


FACET_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", v AS value, "
    f"row_number() OVER (ORDER BY lower(v), v)::INTEGER AS pos "
    f"FROM (SELECT DISTINCT {q.clean(c)} AS v FROM master_export) WHERE v IS NOT NULL"
    for c in FACET_COLUMNS)


def cascading_facets(spark: SparkSession, base_dir: str, gate: str = "position",
                     gate_values: Sequence[str] = (),
                     filters: Mapping[str, Sequence[str]] | None = None, keyword: str = "",
                     l1: str | None = None, l2: str | None = None) -> DataFrame:
    """Drill-down lists of first, second and third level domains."""
    all_rows = an.cleaned(_master(spark, base_dir))
    empty = all_rows.limit(0).select(F.lit(1).alias("level"), F.col("domain_l1").alias("value"))
    if not gate_values:
        return empty
    f = {k: v for k, v in (filters or {}).items() if k != "category_primary"}
    f[gate] = list(gate_values)
    rows = an.keyword_filter(an.facet_filter(all_rows, f), keyword)
    lvl1 = rows.where(F.col("domain_l1").isNotNull()).select(
        F.lit(1).alias("level"), F.col("domain_l1").alias("value")).distinct()
    out = lvl1
    if l1 is not None:
        under1 = rows.where(F.col("domain_l1") == F.lit(l1))
        lvl2 = under1.where(F.col("domain_l2").isNotNull()).select(
            F.lit(2).alias("level"), F.col("domain_l2").alias("value")).distinct()
        out = out.unionByName(lvl2)
        if l2 is not None:
            lvl3 = under1.where(F.col("domain_l2") == F.lit(l2)).where(
                F.col("domain_l3").isNotNull()).select(
                F.lit(3).alias("level"), F.col("domain_l3").alias("value")).distinct()
            out = out.unionByName(lvl3)
    return out


def _series(clean_dated: DataFrame, all_clean_dated: DataFrame, dim: str,
            selected: Sequence[str], fallback_unfiltered: bool = True) -> DataFrame:
    """Selected values that still exist (in order), else the top series."""
    existing = clean_dated.where(F.col(dim).isNotNull()).select(F.col(dim).alias("value")).distinct()
    if selected:
        chosen = clean_dated.sparkSession.createDataFrame(
            [(v, i + 1) for i, v in enumerate(selected)], "value string, pos int")
        kept = chosen.join(existing, "value", "left_semi")
    else:
        kept = None
    top = an.top_series(an.daily_unique_by(clean_dated, dim)).select(
        "value", F.col("rank").alias("pos"))
    if fallback_unfiltered:
        top_all = an.top_series(an.daily_unique_by(all_clean_dated, dim)).select(
            "value", F.col("rank").alias("pos"))
        has_rows = clean_dated.select(F.count(F.lit(1)) > 0).scalar()
        top = top.where(has_rows).unionByName(top_all.where(~has_rows))
    if kept is None:
        return top
    has_kept = kept.select(F.count(F.lit(1)) > 0).scalar()
    kept_ranked = kept.withColumn("pos", F.row_number().over(Window.orderBy("pos")))
    return kept_ranked.where(has_kept).unionByName(top.where(~has_kept))


def resolve_series(spark: SparkSession, base_dir: str, dim: str = "source",
                   selected: Sequence[str] = (),
                   filters: Mapping[str, Sequence[str]] | None = None,
                   keyword: str = "") -> DataFrame:
    """Chart series: surviving selections, else the top series."""
    all_rows, kept = _filtered(spark, base_dir, filters, keyword)
    return _series(an.dated(kept), an.dated(all_rows), dim, selected)


RESOLVE_SERIES_SQL = f"""
SELECT value, rank AS pos FROM ({TOP_SERIES_SQL})
"""


def compare_timeseries(spark: SparkSession, base_dir: str,
                       filters: Mapping[str, Sequence[str]] | None = None, keyword: str = "",
                       dim: str | None = "source", n: int = 8) -> DataFrame:
    """Daily distinct jobs of the top dimension values under the filters."""
    _all, kept = _filtered(spark, base_dir, filters, keyword)
    d = an.dated(kept)
    if dim is None:
        return d.groupBy("day").agg(F.lit(None).cast("string").alias("value"),
                                    F.count_distinct("global_key").alias("jobs"))
    daily = an.daily_unique_by(d, dim)
    series = an.top_series(daily, n).select("value")
    return daily.join(F.broadcast(series), "value", "left_semi").select("day", "value", "jobs")


COMPARE_TIMESERIES_SQL = f"""
WITH d AS ({DAILY_UNIQUE_BY_SQL})
SELECT day, value, jobs FROM d WHERE value IN (SELECT value FROM ({TOP_SERIES_SQL}))
"""

HIGHLIGHT_PANELS = (("location", "location", 10), ("company", "company", 10),
                    ("category", "category_primary", 10), ("source", "source", 20),
                    ("country", "country", 20))


def highlights(master: DataFrame, days: int | None = 30) -> DataFrame:
    """Trend, top-N panels and title keywords over a trailing window."""
    df = an.cleaned(master, "highlights")
    df = an.trailing_window(an.with_time(df), days)
    filled = df.withColumns({c: F.coalesce(F.col(c), F.lit("Unknown"))
                             for _p, c, _n in HIGHLIGHT_PANELS})
    trend = (filled.groupBy("day").agg(F.count_distinct("global_key").alias("count"))
             .select(F.lit("trend").alias("panel"), F.col("day").cast("string").alias("value"),
                     "count", F.row_number().over(Window.orderBy("day")).alias("rank")))
    stack = ", ".join(f"'{p}', {c}" for p, c, _n in HIGHLIGHT_PANELS)
    long = filled.select(F.expr(f"stack({len(HIGHLIGHT_PANELS)}, {stack}) AS (panel, value)"))
    words = filled.select(F.lit("keyword").alias("panel"),
                          F.explode(an.title_keywords(F.col("title"))).alias("value"))
    counts = long.unionByName(words).groupBy("panel", "value").agg(F.count(F.lit(1)).alias("count"))
    limits = {p: n for p, _c, n in HIGHLIGHT_PANELS} | {"keyword": 15}
    w = Window.partitionBy("panel").orderBy(F.col("count").desc(), F.col("value").asc())
    limit = F.create_map(*[x for p, n in limits.items() for x in (F.lit(p), F.lit(n))])
    # the literal bound lets Spark keep only the top rows of each panel map-side
    ranked = (counts.withColumn("rank", F.row_number().over(w))
              .where(F.col("rank") <= F.lit(max(limits.values())))
              .where(F.col("rank") <= F.element_at(limit, F.col("panel"))))
    return trend.unionByName(ranked.select("panel", "value", "count", "rank"))


def highlights_panels(spark: SparkSession, base_dir: str, days: int | None = 30) -> DataFrame:
    """Highlights page panels over the last ``days`` days of the master."""
    return highlights(_master(spark, base_dir), days)


def job_lifetimes(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last sighting, sightings and days seen of every advert."""
    raw = read_table(spark, base_dir, "postings_raw", KEY_INPUT)
    keyed = raw.select(obs.global_key_of_raw().alias("global_key"),
                       F.lower(nullify("source")).alias("source"),
                       parse_iso_utc("scraped_at").alias("ts"), "obs_id")
    # replayed rows share an obs_id and are exact copies: keep one
    once = keyed.dropDuplicates(["obs_id"])
    return once.groupBy("global_key").agg(
        F.min_by("source", "obs_id").alias("source"),
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct(day_of(F.col("ts"))).alias("days_seen"))


JOB_LIFETIMES_SQL = f"""
WITH k AS ({q.cleaned_keys('postings_raw')}),
o AS (SELECT DISTINCT ON (obs_id) * FROM k)
SELECT global_key, arg_min(c_source, obs_id) AS source, min(ts) AS first_seen, max(ts) AS last_seen,
       COUNT(*)::BIGINT AS observations, COUNT(DISTINCT CAST(ts AS DATE))::BIGINT AS days_seen
FROM o GROUP BY 1
"""


def approx_daily_unique_jobs(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct adverts observed per day and portal (HyperLogLog++)."""
    raw = read_table(spark, base_dir, "postings_raw", KEY_INPUT)
    keyed = raw.select(obs.global_key_of_raw().alias("global_key"),
                       F.lower(nullify("source")).alias("source"),
                       day_of(parse_iso_utc("scraped_at")).alias("day"))
    return (keyed.where(F.col("day").isNotNull())
            .groupBy("day", "source")
            .agg(F.greatest(F.lit(1), F.approx_count_distinct("global_key", rsd)).alias("jobs")))


def _highlights_sql(days: int) -> str:
    panels = HIGHLIGHT_PANELS
    cols = sorted({c for _p, c, _n in panels} | {"global_key", "title"})
    base = (f"SELECT {q.iso_utc('scraped_at')} AS ts, "
            + ", ".join(f"{q.clean(c, 'highlights')} AS {c}" for c in cols) + " FROM master_export")
    unions = " UNION ALL ".join(
        f"SELECT '{p}' AS panel, coalesce({c}, 'Unknown') AS value, {n} AS lim FROM w"
        for p, c, n in panels)
    stop = ", ".join(f"'{x}'" for x in an.TITLE_STOP_WORDS)
    return f"""
WITH b AS ({base}),
w AS (SELECT * FROM b WHERE ts IS NOT NULL AND ts >= (SELECT max(ts) FROM b) - INTERVAL {days} DAY),
kw AS (SELECT unnest(regexp_extract_all(lower(coalesce(title, '')), '[a-z0-9+#.]{{2,}}')) AS value FROM w),
l AS ({unions}
      UNION ALL SELECT 'keyword', value, 15 FROM kw
      WHERE value NOT IN ({stop}) AND NOT regexp_full_match(value, '[0-9]+')),
c AS (SELECT panel, value, max(lim) AS lim, COUNT(*) AS cnt FROM l GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY panel ORDER BY cnt DESC, value) AS rk FROM c)
SELECT panel, value, cnt::BIGINT AS count, rk::INTEGER AS rank FROM r WHERE rk <= lim
UNION ALL
SELECT 'trend', CAST(CAST(ts AS DATE) AS VARCHAR), COUNT(DISTINCT global_key)::BIGINT,
       (row_number() OVER (ORDER BY CAST(ts AS DATE)))::INTEGER
FROM w GROUP BY CAST(ts AS DATE)
"""


HIGHLIGHTS_PANELS_SQL = _highlights_sql(30)


def _latest_monthly_npr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest observation per advert with a monthly NPR salary: domain, source, time, midpoint."""
    from jobtide.functions import extract as ex
    raw = read_table(spark, base_dir, "postings_raw", KEY_INPUT + ("compensation", "domain_l1"))
    keyed = raw.select(obs.global_key_of_raw().alias("global_key"),
                       F.lower(nullify("source")).alias("source"),
                       parse_iso_utc("scraped_at").alias("scraped_ts"), "obs_id",
                       "compensation", "domain_l1")
    latest = obs.newest_per_key(keyed, "global_key", "scraped_ts",
                                [F.col("source"), -F.col("obs_id")],
                                ["compensation", "domain_l1", "source", "scraped_ts"])
    sal = ex.salary(F.col("compensation"))
    pay = latest.select(F.coalesce(nullify("domain_l1", "upsert"), F.lit("Unknown")).alias("domain_l1"),
                        "source", "scraped_ts", sal.alias("s"))
    kept = pay.where((F.col("s.currency") == "NPR") & (F.col("s.period") == "month")
                     & F.col("s.sal_min").isNotNull() & F.col("s.sal_max").isNotNull())
    return kept.withColumn("mid", (F.col("s.sal_min") + F.col("s.sal_max")) / F.lit(2.0))


def _quartiles(df: DataFrame, keys: list, accuracy: int) -> DataFrame:
    q = F.percentile_approx(F.col("mid"), [0.25, 0.5, 0.75], accuracy)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        *keys, "n", F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))


def salary_quantiles_by_domain(spark: SparkSession, base_dir: str,
                               accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of advertised monthly NPR salary midpoints per first-level domain.

    One row per advert (its newest observation); quantiles come from
    Spark's mergeable percentile sketch, so each domain is summarised
    map-side before the shuffle whatever its size.
    """
    return _quartiles(_latest_monthly_npr(spark, base_dir), ["domain_l1"], accuracy)


def salary_by_portal_month(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate monthly NPR salary quartiles per portal and month of last sighting.

    Same salaries as ``salary_quantiles_by_domain`` (newest observation per
    advert), grouped by portal and the first day of the UTC month of that
    observation; adverts without a known time are left out.
    """
    df = _latest_monthly_npr(spark, base_dir).where(F.col("scraped_ts").isNotNull())
    df = df.withColumn("month", F.trunc(day_of(F.col("scraped_ts")), "month"))
    return _quartiles(df, ["source", "month"], accuracy)
