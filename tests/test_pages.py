"""Page parsing on small pages written for the test (made-up adverts and links)."""

import datetime


from jobtide.operators import pages as po
from jobtide.plans import pages as plan
from jobtide.operators.portals import Portal

REGISTRY = [
    Portal("textboard", "text", "job_url", None, "https://textboard.example", "Nepal", 4, 300, 5, True),
    Portal("gridboard", "table", "job_url", None, "https://gridboard.example", "Nepal", 4, 300, 5, True),
    Portal("cardnet", "cards", "job_id", None, "https://cardnet.example", None, 4, 300, 5, True),
]
SCHEMA = ("page_id long, portal string, kind string, page_no int, url string, html string, "
          "country string, fetched_at timestamp_ntz")
T0 = datetime.datetime(2026, 3, 1, 10, 0, 0)

TEXT_DETAIL = ("<html><head><title>Chef</title><script>var x='Full Time';</script></head><body>"
               "<h1>Head Chef</h1><p>Acme &amp; Sons</p><ul><li>Published on: Feb 3, 2026</li>"
               "<li>Job Location: Pokhara</li><li>Offered Salary: Rs. 20,000 - 30,000 Monthly</li>"
               "<li>Experience: 2 years</li><li>Part Time</li></ul>"
               "<div>Skills Required<br>Excel<br>SQL<br>Git<br>End</div></body></html>")
TABLE_DETAIL = ('<html><body><h1>Data Clerk</h1><meta itemprop="datePosted" content="2026-03-02">'
                '<table class="overview"><tr><td>Category</td><td><span>Banking</span>'
                '<span>Finance</span></td></tr><tr><td>Salary</td><td>10</td></tr>'
                '<tr><td>Position Type</td><td>Full Time</td></tr><tr><td>Salary</td><td>20</td></tr>'
                '<tr><td>Note</td></tr></table><div class="job-description">Key skills: Excel • Go'
                ' • Tally. So far 3 applicants. Hired for 6 months.</div></body></html>')
CARD_DETAIL = ('<html><body><h1>Analyst</h1><a class="topcard-org" href="https://cardnet.example/company/x">'
               'X Co</a><span class="topcard-tertiary">Berlin · 2 days ago · 40 applicants</span>'
               '<ul><li class="badge">$40/hr</li><li class="badge">onsite</li>'
               '<li class="badge">part-time</li></ul><div class="description">Position: Analyst '
               'Location: Remote Type: Contract</div></body></html>')
TEXT_LISTING = ('<html><body><h1>Jobs</h1><h3><a href="/job/a-1">A</a></h3><a href="/employer/x">e</a>'
                '<h3><a href="/job/b-2">B</a></h3><h3><a href="/job/a-1">A again</a></h3>'
                '<h3><a href="//other.example/x">X</a></h3></body></html>')
CARD_LISTING = ('<html><body><div data-job-id="card-0"><a href="https://cardnet.example/jobs/view/77/?t=1">'
                'A</a></div><div data-job-id="88"><a href="/jobs/view/88/">B</a></div>'
                '<div data-job-id="x"><a href="/nothing">C</a></div></body></html>')


def _pages(spark):
    rows = [
        (1, "textboard", "detail", None, "https://textboard.example/job/head-chef-12", TEXT_DETAIL, None, T0),
        (2, "gridboard", "detail", None, "https://gridboard.example/jobs/data-clerk-123", TABLE_DETAIL, None, T0),
        (3, "cardnet", "detail", None, "https://cardnet.example/jobs/view/77/", CARD_DETAIL, "India", T0),
        (4, "textboard", "listing", 1, "https://textboard.example/search?page=1", TEXT_LISTING, None, T0),
        (5, "cardnet", "listing", 1, "https://cardnet.example/jobs/search", CARD_LISTING, "Canada", T0),
        (6, "textboard", "detail", None, "https://textboard.example/job/x-1", "<p>no heading</p>", None, T0),
        (7, "cardnet", "detail", None, "https://cardnet.example/authwall?x", "<h1>x</h1>", None, T0),
        (8, "gridboard", "detail", None, "https://gridboard.example/jobs/y-2", "  ", None, T0),
        (9, "gridboard", "detail", None, "https://gridboard.example/jobs/z-3",
         "<title>Attention Required! | Cloudflare</title>", None, T0),
    ]
    return po.gate(spark.createDataFrame(rows, SCHEMA), {p.name: p.layout for p in REGISTRY})


def test_gate(spark):
    got = {r.page_id: r.reject_reason for r in _pages(spark).collect()}
    assert got == {1: None, 2: None, 3: None, 4: None, 5: None, 6: "no_heading", 7: "login",
                   8: "empty", 9: "challenge"}


def test_detail_rows(spark):
    rows = {r.source: r for r in plan.page_postings(_pages(spark), REGISTRY).collect()}
    t = rows["textboard"]
    assert (t.title, t.company, t.posted_date, t.location, t.compensation, t.commitment,
            t.employment_type, t.skills, t.job_id, t.country) == (
        "Head Chef", "Acme & Sons", "Feb 3, 2026", "Pokhara", "Rs. 20,000 - 30,000 Monthly",
        "2 years", "Part Time", "Excel, Git", "head-chef-12", "Nepal")
    g = rows["gridboard"]
    assert (g.title, g.posted_date, g.employment_type, g.compensation, g.skills, g.num_applicants,
            g.commitment, g.job_id) == ("Data Clerk", "2026-03-02", "Full Time", "20",
                                        "Excel, Go, Tally. So far 3 applicants. Hired for 6 months.",
                                        "3 applicants", "6 months", "123")
    c = rows["cardnet"]
    assert (c.title, c.company, c.location, c.posted_date, c.num_applicants, c.work_mode,
            c.employment_type, c.position, c.type, c.job_id, c.country) == (
        "Analyst", "X Co", "Berlin", "2 days ago", "40 applicants", "On-site", "Part-Time",
        "Analyst", "Contract", "77", "Canada")


def test_links(spark):
    pages = _pages(spark)
    heads = [(r.url, r.rank) for r in plan.heading_links(pages, REGISTRY[:1]).orderBy("rank").collect()]
    assert heads == [("https://textboard.example/job/a-1", 1), ("https://textboard.example/job/b-2", 2)]
    cards = [(r.job_id, r.job_url, r.country) for r in
             plan.card_links(pages, REGISTRY[2:]).orderBy("rank").collect()]
    assert cards == [("77", "https://cardnet.example/jobs/view/77/", "Canada"),
                     ("88", "https://cardnet.example/jobs/view/88/", "Canada")]


def test_overview_last_label_wins(spark):
    ov = po.with_overview(_pages(spark).where("page_id = 2"), "o").select("o").first().o
    assert (ov.category, ov.salary, ov.employment_type) == ("Banking, Finance", "20", "Full Time")


def test_card_skills_are_read_and_classified(spark):
    lists = ["We hire.\nSkills Required\nPython\nSQL\nPython\nEducation\nBachelor",
             "We hire.\nKey skills: Python • Power BI Benefits: lunch\nSenior Level", "We hire."]
    pages = [f'<h1>Analyst</h1><div class="description">{x}</div>' for x in lists]
    pages.append('<h3 class="js-skills-header">Skills</h3><p>Go, <b>Rust</b></p>' + pages[0])
    rows = [(i, "cardnet", "detail", None, f"https://cardnet.example/jobs/view/{i}/", x, None, T0) for i, x in enumerate(pages)]
    found = po.card_layout_postings(spark.createDataFrame(rows, SCHEMA), "cardnet").orderBy("page_id").collect()
    assert [r.skills for r in found] == ["Python, SQL", "Python, Power BI", None, "Go, Rust"]


def test_cycle_links_of_every_layout_have_no_cap(spark):
    html = "".join(f'<a href="/jobs/clerk-{n}#top">x</a>' for n in range(400))
    grid = spark.createDataFrame([(10, "gridboard", "listing", 1, "https://gridboard.example/jobs", html, None, T0)], SCHEMA)
    pages = _pages(spark).unionByName(po.gate(grid, {p.name: p.layout for p in REGISTRY}))
    links = plan.cycle_links(pages, REGISTRY).collect()
    assert {r.job_url for r in links if r.source == "gridboard"} == {f"https://gridboard.example/jobs/clerk-{n}" for n in range(400)}
    assert sorted((r.job_url, r.page_id, r.country) for r in links if r.source != "gridboard") == [
        ("https://cardnet.example/jobs/view/77/", 5, "Canada"), ("https://cardnet.example/jobs/view/88/", 5, "Canada"),
        ("https://textboard.example/job/a-1", 4, None), ("https://textboard.example/job/b-2", 4, None)]
