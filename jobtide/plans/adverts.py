"""Jobs that follow adverts and the collection over time, and hand the master on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.cleaning import null_placeholders
from jobtide.functions.times import parse_iso_utc
from jobtide.operators import adverts, monitoring
from jobtide.plans import sqltext as q
from jobtide.sources import sinks
from jobtide.sources.tables import read_if_stored, read_table
from jobtide.sources.workspace import work_root


def resolve_adverts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One common key for all the keys under which an advert was observed."""
    return adverts.resolve_keys(read_table(spark, base_dir, "postings_raw"))


def advert_change_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which title, location, employment type and pay each advert showed, and from when until when."""
    return adverts.change_history(read_table(spark, base_dir, "postings_raw"))


_CELLS = " UNION ALL ".join(
    f"SELECT obs_id, global_key, ts, '{f}' AS field, {q.clean(f)} AS value FROM k" for f in adverts.HISTORY_FIELDS)
ADVERT_CHANGE_HISTORY_SQL = f"""
WITH k AS ({q.cleaned_keys('(SELECT DISTINCT * FROM postings_raw)')}),
c AS (SELECT * FROM ({_CELLS}) WHERE value IS NOT NULL AND ts IS NOT NULL),
m AS (SELECT *, lag(value) OVER w IS DISTINCT FROM value AS new FROM c
      WINDOW w AS (PARTITION BY global_key, field ORDER BY ts, obs_id)),
v AS (SELECT *, SUM(new::INT) OVER (PARTITION BY global_key, field ORDER BY ts, obs_id) AS version FROM m),
r AS (SELECT global_key, field, version, any_value(value) AS value, MIN(ts) AS valid_from, COUNT(*)::BIGINT AS observations
      FROM v GROUP BY 1, 2, 3)
SELECT global_key, field, version::INT AS version, value, valid_from,
       lead(valid_from) OVER (PARTITION BY global_key, field ORDER BY version) AS valid_to, observations FROM r
"""


def skill_demand_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many adverts ask for each skill per month, their share, and its change since the month before."""
    return adverts.skill_demand(read_table(spark, base_dir, "postings_raw"))


SKILL_DEMAND_BY_MONTH_SQL = f"""
WITH k AS ({q.cleaned_keys('postings_raw')}),
i AS (SELECT CAST(date_trunc('month', ts) AS DATE) AS month, global_key,
             lower(trim(regexp_replace(unnest(string_split({q.clean('skills')}, ',')), '\\s+', ' ', 'g'))) AS skill
      FROM k WHERE ts IS NOT NULL),
a AS (SELECT DISTINCT * FROM i WHERE skill NOT IN ({q.tokens('any_case')})),
m AS (SELECT month, COUNT(DISTINCT global_key) AS n FROM a GROUP BY 1),
s AS (SELECT month, skill, COUNT(*)::BIGINT AS adverts, COUNT(*) / any_value(n) AS share FROM a JOIN m USING (month) GROUP BY 1, 2)
SELECT s.month, s.skill, s.adverts, s.share, CASE WHEN m.month IS NOT NULL THEN s.share - coalesce(b.share, 0) END AS change
FROM s LEFT JOIN m ON m.month = s.month - INTERVAL 1 MONTH LEFT JOIN s b ON b.month = s.month - INTERVAL 1 MONTH AND b.skill = s.skill
"""


def row_drop_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a portal delivered far fewer observations than in the week before."""
    return monitoring.row_drops(read_table(spark, base_dir, "postings_raw", ("obs_id", "source", "scraped_at")))


ROW_DROP_ALERTS_SQL = f"""
WITH o AS (SELECT DISTINCT obs_id, lower({q.clean('source')}) AS source, CAST({q.iso_utc('scraped_at')} AS DATE) AS day FROM postings_raw),
c AS (SELECT source, day, COUNT(*) AS n FROM o WHERE day IS NOT NULL GROUP BY 1, 2),
d AS (SELECT source, CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM c GROUP BY 1),
e AS (SELECT d.source, d.day, coalesce(n, 0)::BIGINT AS rows FROM d LEFT JOIN c ON c.day = d.day AND c.source IS NOT DISTINCT FROM d.source),
b AS (SELECT *, CASE WHEN COUNT(*) OVER w = 7 THEN AVG(rows) OVER w END AS baseline FROM e
      WINDOW w AS (PARTITION BY source ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT source, day, rows, baseline, coalesce(rows < baseline / 2, false) AS alert FROM b
"""


def master_release_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a newly built master adds, removes and changes against the published one."""
    new = monitoring.release_candidate(read_table(spark, base_dir, "portal_rows"), read_if_stored(spark, base_dir, "legacy_rows"))
    return monitoring.release_diff(new, read_table(spark, base_dir, "master_export"))


def typed_master(master: DataFrame) -> DataFrame:
    """A master of text cells with skills as a list, the confidence as a number and the time parsed to UTC."""
    clean = null_placeholders(master, "full", keep=("global_key",))
    confidence = F.col("tax_confidence").try_cast("double")
    return clean.withColumns({
        "source": F.lower("source"),
        "skills": F.filter(F.transform(F.split("skills", ","), lambda item: F.btrim(item)), lambda item: item != ""),
        "tax_confidence": F.when(F.abs(confidence) < float("inf"), confidence),
        "scraped_at": parse_iso_utc("scraped_at")})


JSON_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def api_json_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The published master as JSON documents, one per line; the rows returned are read back from them.

    The export before it stays current until the new one is complete.
    """
    master = typed_master(read_table(spark, base_dir, "master_export"))
    path = sinks.publish(spark, f"{work_root(spark)}/api_json_export", lambda p: (
        master.write.option("timestampNTZFormat", JSON_TIME).option("ignoreNullFields", "false").json(p)))
    return (spark.read.schema(master.schema).option("timestampNTZFormat", JSON_TIME).json(path)
            .select("global_key", "source", "job_id", "title", "company", "location", "skills", "tax_confidence", "scraped_at"))


def field_loss_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields that a portal suddenly stops delivering, as happens when its page layout changes."""
    return monitoring.field_losses(read_table(spark, base_dir, "postings_raw"))


def open_adverts_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adverts open, opened and closed on each day per portal."""
    return adverts.open_by_day(read_table(spark, base_dir, "postings_raw"))


def adverts_by_posting_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adverts per portal and day of posting, by the portals' own dates."""
    return adverts.posted_by_day(read_table(spark, base_dir, "postings_raw"))


OPEN_ADVERTS_BY_DAY_SQL = f"""
WITH a AS (SELECT c_source AS source, global_key, MIN(ts)::DATE AS f, MAX(ts)::DATE AS l
           FROM ({q.cleaned_keys('postings_raw')}) WHERE ts IS NOT NULL GROUP BY 1, 2),
d AS (SELECT source, CAST(unnest(generate_series(MIN(f), MAX(l), INTERVAL 1 DAY)) AS DATE) AS day FROM a GROUP BY 1)
SELECT d.source, d.day, COUNT(*) FILTER (WHERE day BETWEEN f AND l)::BIGINT AS open,
       COUNT(*) FILTER (WHERE f = day)::BIGINT AS opened, COUNT(*) FILTER (WHERE l + 1 = day)::BIGINT AS closed
FROM d JOIN a ON a.source IS NOT DISTINCT FROM d.source GROUP BY 1, 2
"""


def skill_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skills that employers ask for together, and how much more often than chance."""
    return adverts.skill_pairs(read_table(spark, base_dir, "postings_raw"))


SKILL_PAIRS_SQL = f"""
WITH a AS (SELECT DISTINCT global_key, lower(trim(regexp_replace(unnest(string_split({q.clean('skills')}, ',')), '\\s+', ' ', 'g'))) AS s
           FROM ({q.cleaned_keys('postings_raw')})),
b AS (SELECT * FROM a WHERE s NOT IN ({q.tokens('any_case')})),
u AS (SELECT s, COUNT(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.s AS skill_a, y.s AS skill_b, COUNT(*)::BIGINT AS adverts FROM b x JOIN b y ON x.global_key = y.global_key AND x.s < y.s GROUP BY 1, 2)
SELECT skill_a, skill_b, adverts, adverts * (SELECT COUNT(DISTINCT global_key) FROM b) / (v.n * w.n)::DOUBLE AS lift
FROM p JOIN u v ON v.s = skill_a JOIN u w ON w.s = skill_b
"""


def advert_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per real advert, whatever portal, URL or id it was seen under."""
    return adverts.catalogue(read_table(spark, base_dir, "postings_raw"))
