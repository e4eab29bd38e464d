"""Stored HTML pages -> links and posting rows.

Detail pages are parsed once each into their elements; fields are then read
with Spark's array and regular-expression functions.  Listing pages only need
patterns.  Per-page work is a projection; the only shuffles are the
first-occurrence reduction of harvested links (one row per link, combined
map-side) and the final merge into the portal tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions import elements as el
from jobtide.functions import extract as ex
from jobtide.functions import taxonomy as tax
from jobtide.functions.cleaning import collapse_ws

LOGIN_URL_MARKS = ("authwall", "/login", "checkpoint")
CHALLENGE_TITLE_MARKS = ("attention required", "cloudflare")
CHALLENGE_BODY_MARK = "verify you are human"


def _layout(portals: dict[str, str]) -> Column:
    """Layout name of each page's portal (``portals`` maps portal -> layout)."""
    m = F.create_map(*[x for k, v in portals.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, F.col("portal"))


def gate(pages: DataFrame, portals: dict[str, str]) -> DataFrame:
    """Add ``reject_reason`` (first that applies) and ``ok``."""
    html = F.col("html")
    low = F.lower(html)
    title = F.lower(F.coalesce(ex.element_inner(html, "title"), F.lit("")))
    url = F.lower(F.coalesce(F.col("url"), F.lit("")))
    layout = _layout(portals)
    challenge = F.lit(False)
    for mark in CHALLENGE_TITLE_MARKS:
        challenge = challenge | title.contains(mark)
    challenge = challenge | low.contains(CHALLENGE_BODY_MARK)
    login = F.lit(False)
    for mark in LOGIN_URL_MARKS:
        login = login | url.contains(mark)
    has_form = html.rlike(r"(?is)<form\b") | html.rlike(
        r"(?is)<(input|button)\b[^>]*\btype\s*=\s*[\"']?submit\b")
    login = login | ((layout == "cards") & has_form)
    no_heading = (layout == "text") & ~html.rlike(r"(?is)<h1\b")
    reason = (F.when(html.isNull() | (F.btrim(html) == ""), F.lit("empty"))
              .when(challenge, F.lit("challenge"))
              .when(login, F.lit("login"))
              .when(no_heading, F.lit("no_heading")))
    return pages.withColumn("reject_reason", reason).withColumn("ok", reason.isNull())


# -- links of listing pages -----------------------------------------------------------

def heading_links(html: Column) -> Column:
    """hrefs of links inside h3 headings, in page order."""
    return F.flatten(F.transform(ex.elements_inner(html, "h3"), lambda h: ex.hrefs(h)))


def _without_dots(url: Column) -> Column:
    """``url`` with the steps ``.`` and ``..`` of its path taken."""
    parts = r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)/([^?#]*)(.*)$"
    steps = F.split(F.regexp_extract(url, parts, 2), "/")
    up, last = F.lit(".."), F.try_element_at(steps, F.lit(-1))
    taken = F.aggregate(steps, F.array().cast("array<string>"), lambda path, step: (
        F.when(step == up, F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(0))))
        .when(step == ".", path).otherwise(F.array_append(path, step))))
    folder = F.when(last.isin(".", "..") & (F.size(taken) > 0), "/").otherwise("")
    plain = F.concat(F.regexp_extract(url, parts, 1), F.lit("/"), F.array_join(taken, "/"), folder, F.regexp_extract(url, parts, 3))
    return F.when(url.rlike(r"^[^?#]*/\.\.?(/|$|[?#])"), plain).otherwise(url)


def resolve(href: Column, page_url: Column) -> Column:
    """``href`` as an absolute URL, seen from the page at ``page_url``."""
    scheme = F.regexp_extract(page_url, r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1)
    origin = F.regexp_extract(page_url, r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", 1)
    base_dir = F.regexp_extract(page_url, r"^([A-Za-z][A-Za-z0-9+.\-]*://[^?#]*/)", 1)
    return _without_dots(
        F.when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), href)
        .when(href.startswith("//"), F.concat(scheme, F.lit(":"), href))
        .when(href.startswith("/"), F.concat(origin, href))
        .when(href.startswith("#") | (href == ""), page_url)
        .otherwise(F.concat(F.when(base_dir == "", F.concat(origin, F.lit("/"))).otherwise(base_dir), href)))


def card_ids(html: Column) -> Column:
    """array<struct(attr, link)> of result cards (elements with data-job-id)."""
    pattern = r"(?is)\bdata-job-id\s*=\s*[\"']([^\"']*)[\"'][^>]*>((?:(?!\bdata-job-id\s*=).)*)"
    attrs = F.regexp_extract_all(html, F.lit(pattern), 1)
    bodies = F.regexp_extract_all(html, F.lit(pattern), 2)
    return F.arrays_zip(attrs.alias("attr"), bodies.alias("body"))


def first_seen(links: DataFrame, part: list[str], key: str, order: list[str],
               cap: int | Column | None, payload: list[str] = (),
               max_cap: int | None = None) -> DataFrame:
    """Each ``key`` at its first occurrence in ``order`` per ``part``, ranked, capped.

    The reduction to one row per key is an aggregate (combined map-side);
    the rank is a row number per ``part`` that Spark limits map-side too
    (a window group limit, which needs a literal bound: ``max_cap`` when
    the cap differs per ``part``), so only the first rows of each
    partition move.
    """
    extra = [c for c in payload if c not in order]
    first = links.groupBy(*part, key).agg(
        F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in extra])).alias("_f"))
    w = Window.partitionBy(*part).orderBy(*[F.col(f"_f.{c}") for c in order], F.col(key))
    ranked = first.withColumn("rank", F.row_number().over(w))
    if max_cap is not None:
        # a literal bound lets Spark keep only the first rows per partition map-side
        ranked = ranked.where(F.col("rank") <= F.lit(max_cap))
    if cap is not None:
        ranked = ranked.where(F.col("rank") <= (cap if isinstance(cap, Column) else F.lit(cap)))
    return ranked.select(*part, key, *[F.col(f"_f.{c}").alias(c) for c in payload], "rank")


# -- detail pages -> posting rows ----------------------------------------------------------

POSTING_FIELDS = ("job_id", "title", "company", "company_link", "location", "country",
                  "posted_date", "num_applicants", "work_mode", "employment_type", "position",
                  "type", "compensation", "commitment", "skills", "category_primary",
                  "domain_l1", "domain_l2", "domain_l3", "tax_confidence", "job_url", "source",
                  "scraped_at")


def _with_taxonomy(df: DataFrame, description: Column, industry: Column | None = None) -> DataFrame:
    text = tax.taxonomy_text(title=F.col("title"), skills=F.col("skills"),
                             position=F.col("position"),
                             employment_type=F.col("employment_type"),
                             industry=industry, description=description)
    out = tax.classify(df.withColumn("_tax_text", text), "_tax_text", "_t")
    return out.withColumns({
        "category_primary": F.col("_t.category_primary"), "domain_l1": F.col("_t.domain_l1"),
        "domain_l2": F.col("_t.domain_l2"), "domain_l3": F.col("_t.domain_l3"),
        "tax_confidence": F.col("_t.tax_confidence").cast("string"),
    }).drop("_t", "_tax_text")


def _finish(df: DataFrame, portal: str) -> DataFrame:
    df = df.withColumns({"source": F.lit(portal),
                         "scraped_at": F.date_format("fetched_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"),
                         "job_url": F.col("url")})
    cols = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c)
            for c in POSTING_FIELDS]
    return df.select("page_id", "fetched_at", *cols)


def with_company(pages: DataFrame, layout: str) -> DataFrame:
    """Add company and company_link: the employer's name and profile, from the places a layout has for them.

    ``page`` is the parsed page.  A link that names no one still gives the address.
    """
    page = F.col("page")
    if layout == "text":
        heading = el.element(page, "h1")
        beside = el.first(F.filter(el.elements(page, "p"), lambda p: (
            (p["at"] == heading["at"] + heading["inside"] + 1) & (p["parent"] == heading["parent"]))))
        link = el.first(el.links(page, "/employer/"))
        name, address = F.coalesce(el.text_of(page, link), el.text_of(page, beside)), link["href"]
    elif layout == "table":
        infos = el.elements(page, cls="company-info")
        titles = F.flatten(F.transform(infos, lambda info: el.elements(page, cls="company-title", within=info)))
        own = el.first(F.filter(F.transform(titles, lambda title: el.text_of(page, title)), lambda name: name.isNotNull()))
        headings = el.elements(page, "h3", cls="job-company")
        link = el.first(F.flatten(F.transform(headings, lambda heading: el.links(page, within=heading))))
        name = F.coalesce(own, el.text_of(page, link))
        address = F.coalesce(F.when(own.isNull(), link["href"]), el.first(el.links(page, "/employer/", "^employer/"))["href"])
    else:
        link = el.first(el.links(page, "/company/"))
        name, address = el.text_of(page, link), link["href"]
    found = pages.withColumns({"company": name, "company_link": address})  # found once, though resolving reads it often
    return found.withColumn("company_link", resolve(F.col("company_link"), F.col("url")))


def text_layout_postings(pages: DataFrame, portal: str, default_country: str | None) -> DataFrame:
    """Rows of text-layout detail pages (labelled lines and a skills list)."""
    page, text = F.col("page"), F.col("_text")
    pages = pages.drop("country").withColumns({"page": el.parse("html"), "_text": ex.page_text(F.col("html"))})
    location = ex.labelled_location(text)
    df = with_company(pages, "text").select(
        "*",
        el.text_of(page, el.element(page, "h1")).alias("title"),
        ex.published_date(text).alias("posted_date"),
        location.alias("location"),
        ex.country(location, default_country or "Nepal").alias("country"),
        ex.first_listed_word(text, ex.EMPLOYMENT_TYPES).alias("employment_type"),
        ex.first_listed_word(text, ex.LEVELS).alias("position"),
        ex.rest_of_line_after(text, "Experience").alias("commitment"),
        ex.rest_of_line_after(text, "Offered Salary").alias("compensation"),
        ex.skill_section(text).alias("skills"),
        ex.work_mode(text).alias("work_mode"),
        ex.last_segment(F.col("url")).alias("job_id"))
    df = _with_taxonomy(df, collapse_ws(text))
    return _finish(df, portal)


OVERVIEW_LABELS = {"category": "category", "position type": "employment_type",
                   "position level": "position", "salary": "salary",
                   "posted date": "posted_date", "city": "city", "education": "education"}
SPAN_JOINED = ("category", "education")
# Labels that tell how long or when one works, the best first.
COMMITMENT_LABELS = ("contract duration", "duration", "working hours", "work hours", "shift")


def overview_entries(page: Column) -> Column:
    """array<struct(label, value, spans)> of the overview table's rows, in order."""
    rows = el.elements(page, "tr", within=el.element(page, "table", cls="overview"))
    cells = F.filter(F.transform(rows, lambda row: el.elements(page, "td", within=row)), lambda c: F.size(c) >= 2)
    entries = F.transform(cells, lambda c: F.struct(
        F.lower(F.coalesce(el.text_of(page, c[0]), F.lit(""))).alias("label"),
        el.text_of(page, c[1]).alias("value"),
        F.array_join(F.transform(el.elements(page, "span", within=c[1]), lambda s: el.text_of(page, s)), ", ").alias("spans")))
    return F.coalesce(F.filter(entries, lambda e: e["label"] != ""), F.array().cast("array<struct<label:string,value:string,spans:string>>"))


def overview_fields(entries: Column) -> Column:
    """struct of overview values by normalised label; the last duplicate wins."""
    def last(label: str) -> Column:
        return F.try_element_at(F.filter(entries, lambda e: e["label"] == F.lit(label)), F.lit(-1))

    fields = []
    for label, name in OVERVIEW_LABELS.items():
        value = last(label)["value"]
        if label in SPAN_JOINED:
            value = F.coalesce(F.nullif(last(label)["spans"], F.lit("")), value)
        fields.append(value.alias(name))
    return F.struct(*fields, F.coalesce(*(last(label)["value"] for label in COMMITMENT_LABELS)).alias("commitment"))


def with_overview(pages: DataFrame, name: str = "_ov") -> DataFrame:
    """Add the parsed page as ``page`` and the struct of its overview table's values."""
    return (pages.withColumn("page", el.parse("html")).withColumn("_ov_entries", overview_entries(F.col("page")))
            .withColumn(name, overview_fields(F.col("_ov_entries"))).drop("_ov_entries"))


def description_lines(page: Column, cls: str) -> Column:
    """Lines of the first element of a class, empty if there is none."""
    return F.coalesce(el.lines_of(page, el.element(page, cls=cls)), F.lit(""))


def table_layout_postings(pages: DataFrame, portal: str, default_country: str | None) -> DataFrame:
    """Rows of table-layout detail pages (overview table, meta date, description)."""
    page, lines = F.col("page"), F.col("_lines")
    df = with_company(with_overview(pages.drop("country")), "table").withColumn("_lines", description_lines(page, "job-description"))
    location = F.col("_ov.city")
    posted = el.first(F.filter(el.elements(page, "meta"), lambda m: m["itemprop"] == "datePosted"))["content"]
    skills = F.coalesce(ex.listed_skills(lines), ex.hinted_skills(lines),
                        F.nullif(F.concat_ws(", ", F.col("_ov.education"), F.col("_ov.category")), F.lit("")))
    df = df.select("*",
                   el.text_of(page, el.element(page, "h1")).alias("title"),
                   F.coalesce(F.nullif(posted, F.lit("")), F.col("_ov.posted_date")).alias("posted_date"),
                   location.alias("location"),
                   ex.country(location, default_country or "Nepal").alias("country"),
                   F.col("_ov.employment_type").alias("employment_type"),
                   F.col("_ov.employment_type").alias("type"),
                   F.col("_ov.position").alias("position"),
                   F.col("_ov.salary").alias("compensation"),
                   F.coalesce(F.col("_ov.commitment"), ex.commitment_line(lines)).alias("commitment"),
                   ex.applicants(lines).alias("num_applicants"),
                   skills.alias("skills"),
                   ex.work_mode(F.concat_ws(" ", lines, location)).alias("work_mode"),
                   ex.trailing_digits(ex.last_segment(F.col("url"))).alias("job_id"))
    df = _with_taxonomy(df, collapse_ws(lines), F.col("_ov.category"))
    return _finish(df, portal)


def with_header_and_badges(pages: DataFrame) -> DataFrame:
    """Add the structs ``header`` and ``prefs`` of a card page's header line and badges, and the parsed ``page``."""
    page = F.col("page")
    line = el.text_of(page, el.element(page, cls="topcard-tertiary"))
    badges = F.transform(el.elements(page, cls="badge"), lambda b: F.coalesce(el.text_of(page, b), F.lit("")))
    return pages.withColumn("page", el.parse("html")).withColumns({
        "header": ex.header_parts(F.coalesce(line, F.lit(""))), "prefs": ex.badge_prefs(badges)})


def card_layout_postings(pages: DataFrame, portal: str) -> DataFrame:
    """Rows of card-layout detail pages (header line, badges, inline pairs)."""
    page, lines = F.col("page"), F.col("_lines")
    heading = el.first(F.filter(el.elements(page, "h3"), lambda h: F.array_join(h["classes"], " ").contains("skills-header")))
    below = el.first(F.filter(el.elements(page, "p"), lambda p: p["at"] > heading["at"]))
    df = with_company(with_header_and_badges(pages), "cards").withColumn("_lines", description_lines(page, "description"))
    desc, header, prefs = collapse_ws(lines), F.col("header"), F.col("prefs")
    df = df.select("*",
                   el.text_of(page, el.element(page, "h1")).alias("title"),
                   F.coalesce(el.text_of(page, below), ex.listed_skills(lines)).alias("skills"),
                   header["location"].alias("location"),
                   header["posted_date"].alias("posted_date"),
                   header["num_applicants"].alias("num_applicants"),
                   prefs["work_mode"].alias("work_mode"),
                   prefs["employment_type"].alias("employment_type"),
                   *[ex.inline_pair(desc, lab).alias(lab.lower()) for lab in ex.INLINE_LABELS],
                   F.nullif(F.regexp_extract(F.col("url"), r"/jobs/view/(\d+)", 1), F.lit("")).alias("job_id"))
    df = _with_taxonomy(df, desc)
    return _finish(df, portal)
