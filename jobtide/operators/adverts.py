"""Adverts behind the observations: one identity for all their keys, their history, and the skills they ask for.

An observation may be stored more than once; copies share its ``obs_id`` and
count once.  One advert can make up a large share of all rows, so every step
first reduces within parts of an advert that lie in different tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.cleaning import collapse_ws, is_token, nullify
from jobtide.functions.times import day_of, parse_iso_utc
from jobtide.operators.components import connected_components
from jobtide.operators.observations import global_key_of_raw, with_global_key

HISTORY_FIELDS = ("title", "location", "employment_type", "compensation")


def resolve_keys(raw: DataFrame) -> DataFrame:
    """(global_key, advert_key, advert_keys, observations): the common key of all keys that one advert has.

    Observations belong together if they share a global key, or portal and
    job id, also through others.  The common key is the smallest that is a
    URL, else the smallest.
    """
    source, job_id = F.lower(nullify("source")), nullify("job_id")
    uses = with_global_key(raw).select(
        "global_key", F.when(F.col("key_tier") == "url", F.col("global_key")).alias("url"), "obs_id",
        F.concat(F.lit("\x01"), source, F.lit("\x01"), job_id).alias("portal_id")).distinct()
    keys = uses.groupBy("global_key").agg(F.max("url").alias("url"), F.count("*").alias("observations"))
    links = uses.where("portal_id is not null").select(F.col("global_key").alias("a"), F.col("portal_id").alias("b")).distinct()
    joined = keys.join(connected_components(links).withColumnRenamed("id", "global_key"), "global_key", "left")
    joined = joined.withColumn("component", F.coalesce("component", "global_key"))
    adverts = joined.groupBy("component").agg(F.coalesce(F.min("url"), F.min("global_key")).alias("advert_key"),
                                              F.count("*").alias("advert_keys"))
    return joined.join(adverts, "component").select("global_key", "advert_key", "advert_keys", "observations")


def _runs(values: DataFrame, by: list[str]) -> DataFrame:
    """Neighbouring rows of equal ``value`` in the order of ``seen`` as one row: its first time and all its observations."""
    order = Window.partitionBy(*by).orderBy("seen")
    new = F.lag("value").over(order).eqNullSafe(F.col("value"))
    return (values.withColumn("new", F.when(new, 0).otherwise(1)).withColumn("run", F.sum("new").over(order))
            .groupBy(*by, "run").agg(F.min("seen").alias("seen"), F.first("value").alias("value"),
                                     F.sum("observations").alias("observations")))


def change_history(raw: DataFrame, fields: tuple[str, ...] = HISTORY_FIELDS) -> DataFrame:
    """Versions of each field of each advert: what it showed, from when until when, and in how many observations.

    Values are compared in order of time, however late they arrived.  Missing
    values neither end nor begin a version.  Runs are found within each day,
    and only one row per day tells where they go on and which number they
    have, so an advert observed very often is spread over its days.
    """
    seen = F.struct(parse_iso_utc("scraped_at").alias("at"), "obs_id")
    observations = (raw.select(global_key_of_raw().alias("global_key"), seen.alias("seen"), *(nullify(f).alias(f) for f in fields))
                    .where("seen.at is not null").distinct())
    cells = F.inline(F.array(*(F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields)))
    values = observations.select("global_key", "seen", cells).where("value is not null").select(
        "global_key", "field", "value", "seen", day_of(F.col("seen.at")).alias("day"), F.lit(1).alias("observations"))
    by = ["global_key", "field"]
    runs = _runs(values, [*by, "day"]).withColumn("at", F.col("seen.at"))

    days = Window.partitionBy(*by).orderBy("day")
    later_days = Window.partitionBy(*by).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    first_new = F.when(F.col("goes_on") == 1, F.col("second_at")).otherwise(F.col("first_at"))
    joints = (runs.groupBy(*by, "day").agg(
        F.min_by("value", "run").alias("first"), F.max_by("value", "run").alias("last"), F.max("run").alias("runs"),
        F.min("at").alias("first_at"), F.min(F.when(F.col("run") == 2, F.col("at"))).alias("second_at"))
        .withColumn("goes_on", F.lag("last").over(days).eqNullSafe(F.col("first")).cast("int"))
        .select(*by, "day", (F.sum(F.col("runs") - F.col("goes_on")).over(days) - F.col("runs")).alias("before"),
                F.min(first_new).over(later_days).alias("next_day_at")))
    next_at = F.lead("at").over(Window.partitionBy(*by, "day").orderBy("run"))
    return (runs.withColumn("next_at", next_at).join(joints.hint("merge"), [*by, "day"])
            .groupBy(*by, (F.col("before") + F.col("run")).cast("int").alias("version"))
            .agg(F.first("value").alias("value"), F.min("at").alias("valid_from"), F.min(F.coalesce("next_at", "next_day_at")).alias("valid_to"),
                 F.sum("observations").alias("observations")))


def skill_items(skills: str = "skills") -> Column:
    """The skills a cell lists: lower-cased, without empty and missing ones, each once."""
    items = F.transform(F.split(nullify(skills), ","), lambda item: F.lower(collapse_ws(item)))
    return F.array_distinct(F.filter(items, lambda item: ~is_token(item, "any_case")))


def skill_demand(raw: DataFrame) -> DataFrame:
    """(month, skill, adverts, share, change): adverts asking for each skill per month.

    ``share`` is taken of the adverts that ask for any skill that month.
    ``change`` compares it with the calendar month before, where a skill that
    nobody asked for has the share 0; it is NULL if that month has no skills.
    """
    month = F.trunc(day_of(parse_iso_utc("scraped_at")), "month")
    asked = (raw.select(month.alias("month"), global_key_of_raw().alias("global_key"), F.explode(skill_items()).alias("skill"))
             .where("month is not null").distinct())
    months = asked.select("month", "global_key").distinct().groupBy("month").agg(F.count("*").alias("all"))
    shares = (asked.groupBy("month", "skill").agg(F.count("*").alias("adverts")).join(F.broadcast(months), "month")
              .select("month", "skill", "adverts", (F.col("adverts") / F.col("all")).alias("share")))
    later = F.add_months("month", 1).alias("month")
    before = shares.select(later, "skill", F.col("share").alias("before"))
    return (shares.join(F.broadcast(months.select(later, F.lit(0.0).alias("none"))), "month", "left")
            .join(before, ["month", "skill"], "left")
            .select("month", "skill", "adverts", "share", (F.col("share") - F.coalesce("before", "none")).alias("change")))


def open_by_day(raw: DataFrame) -> DataFrame:
    """(source, day, open, opened, closed) for every calendar day of each portal.

    An advert is open from its first to its last observed day and closes on
    the day after.  Only the days on which adverts open or close are counted;
    a running sum gives the days between.
    """
    seen = raw.select(F.lower(nullify("source")).alias("source"), global_key_of_raw().alias("global_key"),
                      day_of(parse_iso_utc("scraped_at")).alias("day")).where("day is not null")
    spans = seen.groupBy("source", "global_key").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    changes = (spans.select("source", F.inline(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.date_add("last", 1).alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))))
        .groupBy("source", "day").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")))
    calendar = (spans.groupBy("source").agg(F.min("first").alias("first"), F.max("last").alias("last"))
                .select("source", F.explode(F.sequence("first", "last")).alias("day"), F.lit(True).alias("listed")))
    days = (changes.withColumn("listed", F.lit(False)).unionByName(calendar.withColumns({"opened": F.lit(0), "closed": F.lit(0)}))
            .groupBy("source", "day").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"), F.max("listed").alias("listed")))
    so_far = Window.partitionBy("source").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (days.withColumn("open", F.sum(F.col("opened") - F.col("closed")).over(so_far)).where("listed")
            .select("source", "day", "open", "opened", "closed"))


MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()
MONTH_NAMES = ("january february march april may june july august september october november december").split()


def posting_day(posted: Column, seen: Column) -> Column:
    """The day that a portal's posting date means, seen at the time ``seen``; NULL for other text and impossible dates."""
    text = F.lower(collapse_ws(posted))
    named = r"^([a-z]+) (\d{1,2}), ?(\d{4})$"
    months = F.array(*map(F.lit, MONTHS))
    word = F.regexp_extract(text, named, 1)
    month = F.when(word.isin(*MONTHS, *MONTH_NAMES), F.array_position(months, F.substring(word, 1, 3)))
    written = F.concat_ws("-", F.regexp_extract(text, named, 3), F.lpad(month.cast("string"), 2, "0"), F.lpad(F.regexp_extract(text, named, 2), 2, "0"))
    back = F.regexp_replace(text, "^reposted ", "")
    ago = r"^(\d{1,4}) (minute|hour|day|week|month)s? ago$"
    count, unit = F.regexp_extract(back, ago, 1).try_cast("int"), F.regexp_extract(back, ago, 2)
    day = day_of(seen)
    return (F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast("date"))
            .when(text.rlike(named), F.when(month.isNotNull(), written.try_cast("date")))
            .when(back == "today", day).when(back == "yesterday", F.date_sub(day, 1))
            .when(unit == "minute", day_of(seen - F.make_dt_interval(mins=count)))
            .when(unit == "hour", day_of(seen - F.make_dt_interval(hours=count)))
            .when(unit == "day", F.date_sub(day, count)).when(unit == "week", F.date_sub(day, count * 7))
            .when(unit == "month", F.add_months(day, -count)))


def posted_by_day(raw: DataFrame) -> DataFrame:
    """(source, posted, adverts): adverts by the earliest day on which one of their observations says they were posted."""
    days = raw.select(F.lower(nullify("source")).alias("source"), global_key_of_raw().alias("global_key"),
                      posting_day(nullify("posted_date"), parse_iso_utc("scraped_at")).alias("posted"))
    first = days.groupBy("source", "global_key").agg(F.min("posted").alias("posted")).where("posted is not null")
    return first.groupBy("source", "posted").agg(F.count("*").alias("adverts"))


def skill_pairs(raw: DataFrame) -> DataFrame:
    """(skill_a, skill_b, adverts, lift): skills that adverts ask for together.

    ``lift`` is how many times as often they do as if skills were independent,
    among the adverts that ask for any skill.
    """
    asked = raw.select(global_key_of_raw().alias("global_key"), F.explode(skill_items()).alias("skill")).distinct()
    single = asked.groupBy("skill").agg(F.count("*").alias("uses"))
    lists = asked.groupBy("global_key").agg(F.sort_array(F.collect_list("skill")).alias("skills"))
    pairs = (lists.select("skills", F.posexplode("skills").alias("at", "skill_a"))
             .select("skill_a", F.explode(F.expr("slice(skills, at + 2, size(skills))")).alias("skill_b"))
             .groupBy("skill_a", "skill_b").agg(F.count("*").alias("adverts")))
    for side in ("a", "b"):
        pairs = pairs.join(single.toDF(f"skill_{side}", f"uses_{side}"), f"skill_{side}")
    everyone = lists.agg(F.count("*").alias("all")).scalar()
    return pairs.select("skill_a", "skill_b", "adverts",
                        (F.col("adverts") * everyone / (F.col("uses_a") * F.col("uses_b"))).alias("lift"))


CATALOGUE_FIELDS = ("title", "company", "location", "compensation", "skills")


def catalogue(raw: DataFrame) -> DataFrame:
    """One row per advert, with all its keys and portals, the latest value of each field, and when it was seen.

    Keys belong together as in ``resolve_keys``; so do adverts whose latest
    title, company and location are all known and equal but for case and
    white space.  Observations are reduced per key first, so that one
    observed very often is no burden.
    """
    at = parse_iso_utc("scraped_at")

    def latest(field: str) -> Column:
        value = nullify(field)
        return F.max(F.when(value.isNotNull(), F.struct(at.alias("at"), "obs_id", value.alias("value")))).alias(field)
    per_key = (with_global_key(raw).groupBy("global_key").agg(
        F.max(F.col("key_tier") == "url").alias("is_url"), *map(latest, CATALOGUE_FIELDS), F.min(at).alias("first_seen"),
        F.max(at).alias("last_seen"), F.collect_set(F.lower(nullify("source"))).alias("sources")))
    keys = per_key.join(resolve_keys(raw).select("global_key", "advert_key"), "global_key")

    whole = [*(F.max(f).alias(f) for f in CATALOGUE_FIELDS), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")]
    named = keys.groupBy("advert_key").agg(*(F.max(f).alias(f) for f in ("title", "company", "location")))
    looks = F.array(*(F.lower(collapse_ws(F.col(f"{f}.value"))) for f in ("title", "company", "location")))
    groups = named.select("advert_key", F.when(F.exists(looks, lambda part: part.isNull()), F.array("advert_key")).otherwise(looks).alias("same"))
    return (keys.join(groups, "advert_key").groupBy("same").agg(
        F.coalesce(F.min(F.when(F.col("is_url"), F.col("global_key"))), F.min("global_key")).alias("advert_key"),
        F.sort_array(F.collect_list("global_key")).alias("global_keys"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("sources")))).alias("sources"), *whole)
        .select("advert_key", "global_keys", "sources", *(F.col(f"{f}.value").alias(f) for f in CATALOGUE_FIELDS), "first_seen", "last_seen"))
