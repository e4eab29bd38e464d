"""Advert identity, history, skills, collection alerts, release diff and JSON export."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from jobtide.operators import adverts, monitoring
from jobtide.operators.components import connected_components
from jobtide.plans import adverts as plan
from jobtide.sources.tables import POSTING_COLUMNS
from tests.oracle import assert_same

CASES = [
    (plan.advert_change_history, plan.ADVERT_CHANGE_HISTORY_SQL),
    (plan.skill_demand_by_month, plan.SKILL_DEMAND_BY_MONTH_SQL),
    (plan.row_drop_alerts, plan.ROW_DROP_ALERTS_SQL),
    (plan.skill_pairs, plan.SKILL_PAIRS_SQL),
    (plan.open_adverts_by_day, plan.OPEN_ADVERTS_BY_DAY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, data_root, folder, job, sql):
    assert_same(job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def _table(spark, rows, columns=("obs_id", *POSTING_COLUMNS)):
    """Rows given as dicts; what they leave out is missing."""
    schema = ", ".join(f"{c} {'long' if c == 'obs_id' else 'string'}" for c in columns)
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schema)


def _components(pairs):
    root = {x: x for pair in pairs for x in pair}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_loops(spark):
    pick = random.Random(1)
    chain = [f"c{i:03}" for i in pick.sample(range(200), 200)]
    pairs = list(zip(chain, chain[1:], strict=False)) + [("hub", f"s{i}") for i in range(300)] + [("x", "x"), ("y", "z"), ("z", "y")]
    found = connected_components(spark.createDataFrame(pairs, "a string, b string")).collect()
    assert {r.id: r.component for r in found} == {k: v for k, v in _components(pairs).items() if k != "x"}
    assert len({r.id for r in found}) == len(found)
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_keys_of_one_advert_get_a_common_key(spark):
    rows = [{"obs_id": i, "source": "P", "job_id": job, "job_url": url, "title": title} for i, (job, url, title) in enumerate([
        ("1", "A", None), ("1", None, None), ("1", "B", None), ("1", "B", None), ("2", "B", None), ("2", None, None),
        ("3", None, "t"), (None, None, "lonely"), ("Non", "a", None), ("9", "n/1", None)])]
    rows.append(rows[0])  # a copy counts once
    rows.append({"obs_id": 20, "source": "Q", "job_id": "1", "job_url": "C"})  # the same id on another portal
    got = {r.global_key: (r.advert_key, r.advert_keys, r.observations) for r in adverts.resolve_keys(_table(spark, rows)).collect()}
    assert got == {"A": ("A", 4, 1), "p:1": ("A", 4, 1), "B": ("A", 4, 3), "p:2": ("A", 4, 1), "p:3": ("p:3", 1, 1),
                   "p:lonely": ("p:lonely", 1, 1), "a": ("a", 1, 1), "n/1": ("n/1", 1, 1), "C": ("C", 1, 1)}


def test_history_ignores_missing_values_and_arrival(spark):
    shown = [("A", 1), (None, 2), ("A", 3), ("B", 30), ("A", 55), ("a", 55)]
    rows = [{"obs_id": i, "job_url": "u", "title": title, "scraped_at": f"2026-03-{1 + hour // 24:02} {hour % 24:02}:00:00"}
            for i, (title, hour) in enumerate(shown)]
    got = adverts.change_history(_table(spark, [rows[3], *rows[::-1]])).orderBy("version").collect()
    at = [datetime.datetime(2026, 3, 1) + datetime.timedelta(hours=h) for h in (1, 30, 55, 55)]
    assert [tuple(r)[2:] for r in got] == [(1, "A", at[0], at[1], 2), (2, "B", at[1], at[2], 1), (3, "A", at[2], at[3], 1),
                                           (4, "a", at[3], None, 1)]


def test_history_of_an_advert_seen_often_is_spread_over_tasks(spark):
    start = datetime.datetime(2026, 3, 1)
    # the title stays for two days and a half in the middle, and is another each time before and after
    titles = [f"t{0 if 30 <= i < 90 else i}" for i in range(240)]
    rows = [{"obs_id": i, "job_url": "u", "title": t, "scraped_at": str(start + datetime.timedelta(hours=i))} for i, t in enumerate(titles)]
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = adverts.change_history(_table(spark, rows)).withColumn("task", F.spark_partition_id()).orderBy("version").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    first = [*range(31), *range(90, 240)]
    ends = [*first[1:], None]
    assert [(r.version, r.valid_from, r.valid_to, r.observations) for r in got] == [
        (n, start + datetime.timedelta(hours=i), end and start + datetime.timedelta(hours=end), 60 if i == 30 else 1)
        for n, (i, end) in enumerate(zip(first, ends, strict=True), 1)]
    assert len({r.task for r in got}) > 1


def test_skill_shares_look_back_one_calendar_month(spark):
    rows = [{"obs_id": i, "job_url": url, "skills": skills, "scraped_at": f"2026-{month:02}-05 10:00:00"} for i, (month, url, skills) in enumerate([
        (1, "u", "SQL, sql , Power  BI,, N/A"), (1, "v", "sql"), (2, "u", "sql"), (2, "u", "Go"), (4, "u", "Go"), (5, "v", "-")])]
    got = {(r.month.month, r.skill): (r.adverts, r.share, r.change) for r in adverts.skill_demand(_table(spark, rows)).collect()}
    assert got == {(1, "sql"): (2, 1.0, None), (1, "power bi"): (1, 0.5, None), (2, "sql"): (1, 1.0, 0.0), (2, "go"): (1, 1.0, 1.0),
                   (4, "go"): (1, 1.0, None)}


def test_row_drops_need_a_full_week_before(spark):
    counts = [10] * 7 + [5, 0, 1]
    rows = [{"obs_id": 100 * day + n, "source": "P", "scraped_at": f"2026-03-{day + 1:02}T00:00:00Z"} for day, c in enumerate(counts) for n in range(c)]
    got = monitoring.row_drops(_table(spark, rows + rows[:3])).orderBy("day").collect()
    assert [r.rows for r in got] == counts
    assert [r.alert for r in got] == [False] * 8 + [True, True]
    assert got[6].baseline is None and got[7].baseline == 10


def test_release_diff_names_what_changed(spark):
    time = "2026-03-01 00:00:00"
    new = [{"source": "P", "job_url": url, "title": title, "company": company, "scraped_at": time} for url, title, company in [
        ("same", "T", "Non"), ("case", "T", None), ("new", "T", None), ("two", "T", None), ("tie", "T", None), ("tie", "T", "B"), ("tie", "T", "C")]]
    old = [{"global_key": key, "source": "p", "title": title, "company": company} for key, title, company in [
        ("same", " T ", "N/A"), ("case", "t", None), ("gone", "T", None), ("two", "U", "C"), ("tie", "T", "B")]]
    candidate = monitoring.release_candidate(_table(spark, new, POSTING_COLUMNS), None)
    diff = monitoring.release_diff(candidate, _table(spark, old, ("global_key", *POSTING_COLUMNS)))
    assert {r.global_key: (r.source, r.status, r.changed_columns) for r in diff.collect()} == {
        "same": ("p", "same", []), "case": ("p", "changed", ["title"]), "new": ("p", "added", []), "gone": ("p", "removed", []),
        "two": ("p", "changed", ["title", "company"]), "tie": ("p", "same", [])}


def test_release_diff_covers_the_new_master(spark, sf01):
    counts = {r["status"]: r["count"] for r in plan.master_release_diff(spark, sf01).groupBy("status").count().collect()}
    from jobtide.plans.master import master_table
    assert counts["added"] + counts.get("changed", 0) + counts.get("same", 0) == master_table(spark, sf01).count()


def test_json_export_keeps_every_advert_as_it_is(spark, tmp_path, sf01):
    row = {"global_key": " k ", "source": "P", "job_id": "007", "title": 'A "b"\n c, é', "skills": " a, b,,a ", "tax_confidence": "0.50",
           "scraped_at": "2026-03-01T10:00:00.123456+05:45"}
    bad = {"global_key": "n", "source": "P", "skills": "Non", "tax_confidence": "inf", "scraped_at": "later"}
    _table(spark, [row, bad], ("global_key", *POSTING_COLUMNS)).write.parquet(str(tmp_path / "master_export.parquet"))
    got = {r.global_key: tuple(r)[1:] for r in plan.api_json_export(spark, str(tmp_path)).collect()}
    assert got == {" k ": ("p", "007", 'A "b"\n c, é', None, None, ["a", "b", "a"], 0.5, datetime.datetime(2026, 3, 1, 4, 15, 0, 123456)),
                   "n": ("p", None, None, None, None, None, None, None)}
    assert plan.api_json_export(spark, sf01).agg(F.count_distinct("global_key"), F.count("*")).first()[:] == \
        (n := spark.read.parquet(f"{sf01}/master_export.parquet").count(), n)


def test_field_losses_compare_with_the_week_before(spark):
    filled = {1: 8, 3: 4, 4: 3, 20: 0}  # of ten observations each
    rows = [{"obs_id": 100 * day + n, "source": "P", "job_url": "u", "skills": "a" if n < some else "N/A", "scraped_at": f"2026-03-{day:02} 00:00:00"}
            for day, some in filled.items() for n in range(10)]
    got = monitoring.field_losses(_table(spark, rows + rows[:5])).where("field in ('skills', 'title')").collect()
    assert {(r.day.day, r.field): (r.filled, r.baseline, r.alert) for r in got} == {
        (1, "skills"): (0.8, None, False), (3, "skills"): (0.4, 0.8, False), (4, "skills"): (0.3, 0.6, False), (20, "skills"): (0.0, None, False),
        **{(d, "title"): (0.0, None if d in (1, 20) else 0.0, False) for d in filled}}
    assert monitoring.field_losses(_table(spark, rows), share=0.51).where("alert").count() == 2


def test_posting_days_are_read_in_every_form(spark):
    seen = "2026-03-31 10:30:00"
    cases = {"2026-02-28": "2026-02-28", "2026-02-30": None, " mar  5, 2026": "2026-03-05", "September 12, 2025": "2025-09-12", "Sept 12, 2025": None,
             "Feb 30, 2026": None, "Today": "2026-03-31", "Reposted yesterday": "2026-03-30", "11 hours ago": "2026-03-30", "1 minute ago": "2026-03-31",
             "2 Weeks ago": "2026-03-17", "Reposted 1 month ago": "2026-02-28", "a week ago": None, "Reposted 2026-02-28": None, None: None}
    rows = spark.createDataFrame([(c, seen) for c in cases], "posted string, seen string")
    day = adverts.posting_day(F.col("posted"), F.col("seen").cast("timestamp_ntz"))
    assert {r.posted: r.day and str(r.day) for r in rows.select("posted", day.alias("day")).collect()} == cases
    undated = rows.select(adverts.posting_day(F.lit("today"), F.lit(None).cast("timestamp_ntz")).alias("day"))
    assert undated.where("day is not null").isEmpty()
    raw = _table(spark, [{"obs_id": i, "source": "P", "job_url": u, "posted_date": p, "scraped_at": seen} for i, (u, p) in enumerate(
        [("a", "today"), ("a", "2 days ago"), ("b", "Mar 29, 2026"), ("c", "soon")])])
    assert [tuple(r) for r in adverts.posted_by_day(raw).collect()] == [("p", datetime.date(2026, 3, 29), 2)]


def test_catalogue_joins_adverts_that_look_the_same(spark, sf01):
    def row(obs_id, day, **cells):
        return {"obs_id": obs_id, "source": "P", "scraped_at": day and f"2026-03-{day:02} 00:00:00", **cells}
    rows = [row(1, 1, job_url="b", job_id="1", title="Old", company="Acme", location="X", skills="Go"),
            row(2, 3, job_id="1", title=" Data  Clerk", skills="N/A"), row(3, None, job_url="b", title="Undated"),
            row(4, 9, job_url="c", source="Q", title="data clerk", company="ACME", location="x", compensation="5"),
            row(5, 2, job_url="d", title="Data Clerk", company="Acme"), row(6, 2, job_url="e", title="Data Clerk", company="Acme")]
    got = {r.advert_key: tuple(r)[1:] for r in adverts.catalogue(_table(spark, [*rows, rows[0]])).collect()}

    def day(n):
        return datetime.datetime(2026, 3, n)
    assert got == {"b": (["b", "c", "p:1"], ["p", "q"], "data clerk", "ACME", "x", "5", "Go", day(1), day(9)),
                   "d": (["d"], ["p"], "Data Clerk", "Acme", None, None, None, day(2), day(2)),
                   "e": (["e"], ["p"], "Data Clerk", "Acme", None, None, None, day(2), day(2))}
    found = plan.advert_catalogue(spark, sf01).select(F.explode("global_keys").alias("k")).agg(F.count("*"), F.count_distinct("k")).first()
    assert found[0] == found[1] == plan.resolve_adverts(spark, sf01).count()
