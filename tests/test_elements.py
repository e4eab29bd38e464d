"""Fields of pages whose elements are nested, unclosed or dirty (pages made up for the tests)."""

import datetime

from pyspark.sql import functions as F
from jobtide.operators import pages as po
from jobtide.plans import pages as plan
from tests.test_pages import REGISTRY, SCHEMA

T0 = datetime.datetime(2026, 3, 1, 10)


def _pages(spark, portal, *htmls, kind="detail"):
    site = {p.name: p.base_url for p in REGISTRY}[portal]
    rows = [(i, portal, kind, 1, f"{site}/a/b/job-{i}", html, None, T0) for i, html in enumerate(htmls)]
    return po.gate(spark.createDataFrame(rows, SCHEMA), {p.name: p.layout for p in REGISTRY})


def test_card_header_and_badges_keep_nested_text(spark):
    html = ('<h1>A <b>B</b></h1><span class="topcard-tertiary"><span>Berlin</span> · <span>2 days ago</span> · 4 applicants</span>'
            '<li class="badge"><b>Re</b>mote</li><li class="badge">Part-<i>time</i></li>'
            '<a href="../company/x">Acme <i>Ltd</i></a><div class="description"><div>Key skills: Go • SQL</div><p>Type: Contract</p></div>')
    row = po.card_layout_postings(_pages(spark, "cardnet", html), "cardnet").first()
    assert (row.title, row.location, row.posted_date, row.num_applicants, row.work_mode, row.employment_type) == (
        "A B", "Berlin", "2 days ago", "4 applicants", "Remote", "Part-Time")
    assert (row.company, row.company_link, row.skills, row.type) == ("Acme Ltd", "https://cardnet.example/a/company/x", "Go, SQL", "Contract")


def test_table_pages_read_labels_by_line(spark):
    html = ('<h1>Clerk</h1><div class="company-info"><div><b class="company-title"></b><b class="company-title">Acme</b></div></div>'
            '<a href="employer/acme">more</a><table class="overview"><tr><td>Category<td><div><span>IT</span><span>Web</span></div>'
            '<tr><td>Shift</td><td>Night</td></tr><tr><td>Duration</td><td> 6 <b>months</b></td></tr></table>'
            '<div class="job-description">Build.\nKey skills: Excel • Power BI\nWorking hours: 10 - 5\n<div>Senior Level</div></div>')
    bare = html.replace("Shift", "x").replace("Duration", "y").replace("company-title", "z")
    pages = _pages(spark, "gridboard", html, bare)
    rows = po.table_layout_postings(pages, "gridboard", None).orderBy("page_id").collect()
    assert [(r.skills, r.commitment) for r in rows] == [("Excel, Power BI", "6 months"), ("Excel, Power BI", "10 - 5")]
    assert [(r.company, r.company_link) for r in rows] == [
        ("Acme", "https://gridboard.example/a/b/employer/acme"), (None, "https://gridboard.example/a/b/employer/acme")]
    assert po.with_overview(pages, "o").where("page_id = 0").first().o.category == "IT, Web"


def test_links_are_resolved_with_dots(spark):
    base = "https://h.example/a/b/c?q=../x"
    cases = {"../d-1": "https://h.example/a/d-1", "./d": "https://h.example/a/b/d", "../../../d/..": "https://h.example/",
             "/x/./y/../z?u=/../v": "https://h.example/x/z?u=/../v", "d..e": "https://h.example/a/b/d..e", "//o.example/..": "https://o.example/"}
    rows = spark.createDataFrame([(k, base) for k in cases], "href string, base string")
    assert {r.href: r.url for r in rows.select("href", po.resolve(F.col("href"), F.col("base")).alias("url")).collect()} == cases


def test_listed_adverts_are_marked_when_fetched(spark):
    listing = '<h1>x</h1><h3><a href="/job/1">a</a><a href="/job/1">a</a></h3><h3><a href="/a/b/job-0">b</a></h3>'
    pages = _pages(spark, "textboard", listing, listing, "", kind="listing").union(_pages(spark, "textboard", "<h1>x</h1>"))
    got = {r.url: (r.listings, r.fetched) for r in plan.listed_adverts(pages, REGISTRY).collect()}
    assert got == {"https://textboard.example/job/1": (2, False), "https://textboard.example/a/b/job-0": (2, True)}
