"""Page jobs: gate stored pages, harvest links, parse detail pages, ingest a cycle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions import elements as el
from jobtide.functions import extract as ex
from jobtide.functions.cleaning import trimmed
from jobtide.operators import pages as po
from jobtide.operators.portals import Portal, load_registry
from jobtide.plans.merge import merge_cycle
from jobtide.sources import sinks
from jobtide.sources.tables import read_table
from jobtide.sources.workspace import work_root


def _layouts(registry: list[Portal]) -> dict[str, str]:
    return {p.name: p.layout for p in registry}


def _of_layout(registry: list[Portal], layout: str) -> list[Portal]:
    return [p for p in registry if p.layout == layout]


def gated_pages(spark: SparkSession, base_dir: str, registry: list[Portal]) -> DataFrame:
    pages = read_table(spark, base_dir, "stored_pages")
    return po.gate(pages, _layouts(registry))


def gate_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why each stored page cannot be parsed (NULL when it can)."""
    registry = load_registry(spark, base_dir)
    return gated_pages(spark, base_dir, registry).select("page_id", "portal", "ok", "reject_reason")


def _listing(pages: DataFrame, portals: list[Portal]) -> DataFrame:
    names = [p.name for p in portals]
    return pages.where(F.col("ok") & (F.col("kind") == "listing") & F.col("portal").isin(*names))


def _detail(pages: DataFrame, portals: list[Portal], gated: bool = True) -> DataFrame:
    names = [p.name for p in portals]
    cond = (F.col("kind") == "detail") & F.col("portal").isin(*names)
    if gated:
        cond = cond & F.col("ok")
    return pages.where(cond)


def _portal_map(portals: list[Portal], attr: str):
    return F.create_map(*[x for p in portals for x in (F.lit(p.name), F.lit(getattr(p, attr)))])


def found_heading_links(pages: DataFrame, portals: list[Portal]) -> DataFrame:
    """Every job link under h3 headings of text-layout listing pages, made absolute."""
    base = _portal_map(portals, "base_url")
    return (_listing(pages, portals)
             .select("portal", "page_id", "fetched_at", "page_no",
                     F.posexplode(po.heading_links(F.col("html"))).alias("pos", "href"))
             .where(F.col("href").startswith("/") & ~F.col("href").startswith("//")
                    & ~F.col("href").contains("/employer/") & ~F.col("href").contains("/search"))
             .withColumn("url", F.concat(F.rtrim(F.element_at(base, F.col("portal"))), F.col("href"))))


def heading_links(pages: DataFrame, portals: list[Portal]) -> DataFrame:
    """Job links under h3 headings at their first occurrence, up to the portal's cap."""
    cap = _portal_map(portals, "row_cap")
    return po.first_seen(found_heading_links(pages, portals), ["portal"], "url", ["fetched_at", "page_no", "pos", "page_id"],
                         F.element_at(cap, F.col("portal")), ["page_id"],
                         max_cap=max((p.row_cap for p in portals), default=None))


def harvest_heading_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job links of text-layout listing pages, first occurrence, capped per portal."""
    registry = load_registry(spark, base_dir)
    pages = gated_pages(spark, base_dir, registry)
    return heading_links(pages, _of_layout(registry, "text")).select("url", "page_id", "rank")


def found_detail_links(pages: DataFrame, portals: list[Portal]) -> DataFrame:
    """Every same-host HTTPS job link ending in -digits of table-layout listing pages."""
    host = F.create_map(*[x for p in portals
                          for x in (F.lit(p.name), F.try_parse_url(F.lit(p.base_url), F.lit("HOST")))])
    raw = (_listing(pages, portals)
           .select("portal", "page_id", "fetched_at", "page_no", "url",
                   F.posexplode(ex.hrefs(F.col("html"))).alias("pos", "href")))
    resolved = raw.withColumn("link", F.substring_index(po.resolve(F.col("href"), F.col("url")), "#", 1))
    link = F.col("link")
    kept = resolved.where(
        (F.lower(F.try_parse_url(link, F.lit("PROTOCOL"))) == "https")
        & (F.try_parse_url(link, F.lit("HOST")) == F.element_at(host, F.col("portal")))
        & F.coalesce(F.try_parse_url(link, F.lit("PATH")), F.lit("")).rlike(r"-[0-9]+/?$"))
    return kept.drop("url").withColumnRenamed("link", "url")


def detail_links(pages: DataFrame, portals: list[Portal]) -> DataFrame:
    """Job links of table-layout listing pages at their first occurrence, up to the portal's cap."""
    cap = _portal_map(portals, "row_cap")
    return po.first_seen(found_detail_links(pages, portals), ["portal"], "url",
                         ["fetched_at", "page_no", "pos", "page_id"],
                         F.element_at(cap, F.col("portal")), ["page_id"],
                         max_cap=max((p.row_cap for p in portals), default=None))


def harvest_detail_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job links of table-layout listing pages, first occurrence, capped per portal."""
    registry = load_registry(spark, base_dir)
    pages = gated_pages(spark, base_dir, registry)
    return detail_links(pages, _of_layout(registry, "table")).select("url", "page_id", "rank")


CARD_ORDER = ["fetched_at", "page_no", "pos", "page_id"]


def result_cards(pages: DataFrame, portals: list[Portal]) -> DataFrame:
    """Every result card of card-layout listing pages that has a numeric job id."""
    cards = (_listing(pages, portals)
             .select("portal", "page_id", "fetched_at", "page_no", "country",
                     F.posexplode(po.card_ids(F.col("html"))).alias("pos", "card")))
    attr = F.btrim(F.col("card.attr"))
    first_link = F.try_element_at(ex.hrefs(F.col("card.body")), F.lit(1))
    from_link = F.nullif(F.regexp_extract(F.coalesce(first_link, F.lit("")), r"/jobs/view/(\d+)", 1),
                         F.lit(""))
    job_id = F.when(attr.rlike(r"^[0-9]+$"), attr).otherwise(from_link)
    return cards.withColumn("job_id", job_id).where(F.col("job_id").isNotNull())


def found_card_links(pages: DataFrame, portals: list[Portal]) -> DataFrame:
    """Every result card with the canonical URL of its advert."""
    base = _portal_map(portals, "base_url")
    return result_cards(pages, portals).withColumn("job_url", F.concat(F.rtrim(F.element_at(base, F.col("portal"))),
                                                   F.lit("/jobs/view/"), F.col("job_id"), F.lit("/")))


def card_links(pages: DataFrame, portals: list[Portal]) -> DataFrame:
    """One numeric job id per result card of card-layout listing pages, up to the portal's cap."""
    cap = _portal_map(portals, "row_cap")
    return po.first_seen(found_card_links(pages, portals), ["portal"], "job_id", CARD_ORDER,
                         F.element_at(cap, F.col("portal")), ["job_url", "country"],
                         max_cap=max((p.row_cap for p in portals), default=None))


def harvest_card_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job ids of card-layout result cards, with canonical URL and search country."""
    registry = load_registry(spark, base_dir)
    pages = gated_pages(spark, base_dir, registry)
    return card_links(pages, _of_layout(registry, "cards")).select(
        "job_id", "job_url", "country", "rank")


def first_seen_links(spark: SparkSession, base_dir: str, n: int = 300) -> DataFrame:
    """Every href of listing pages at its first occurrence per portal, first ``n``."""
    pages = read_table(spark, base_dir, "stored_pages")
    links = (pages.where(F.col("kind") == "listing")
             .select("portal", "page_id", "fetched_at",
                     F.posexplode(ex.hrefs(F.col("html"))).alias("pos", "href")))
    return po.first_seen(links, ["portal"], "href", ["fetched_at", "page_id", "pos"], n,
                         ["page_id"]).select("portal", "href", "page_id", "rank")


def pivot_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overview-table values of table-layout detail pages, one row per page."""
    registry = load_registry(spark, base_dir)
    pages = _detail(gated_pages(spark, base_dir, registry), _of_layout(registry, "table"))
    ov = F.col("_ov")
    return po.with_overview(pages).select("page_id", *[ov[c].alias(c) for c in
                                                       ("category", "employment_type",
                                                        "position", "salary", "posted_date")])


def extract_page_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title, company and description of detail pages, each from an ordered fallback list."""
    registry = load_registry(spark, base_dir)
    pages = _detail(gated_pages(spark, base_dir, registry), registry)
    page = F.col("page")

    def text(*places: tuple[str | None, str | None]) -> Column:
        return F.coalesce(*(el.text_of(page, el.element(page, *([tag] if tag else []), cls=cls)) for tag, cls in places))
    return pages.withColumn("page", el.parse("html")).select(
        "page_id", "portal", text(("h1", None), ("title", None)).alias("title"),
        text(("a", "topcard-org"), (None, "company-title"), (None, "company"), ("p", None)).alias("company"),
        text((None, "description"), (None, "job-description"), (None, "desc")).alias("description"))


def overview_commitment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duration or hours of table-layout adverts, from the overview table, else from the description."""
    registry = load_registry(spark, base_dir)
    pages = _detail(gated_pages(spark, base_dir, registry), _of_layout(registry, "table"))
    return po.with_overview(pages).select("page_id", F.coalesce(
        "_ov.commitment", ex.commitment(po.description_lines(F.col("page"), "job-description"))).alias("commitment"))


def advert_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name and profile link of the employer on every parsable detail page."""
    registry = load_registry(spark, base_dir)
    pages = gated_pages(spark, base_dir, registry).withColumn("page", el.parse("html"))
    found = [po.with_company(_detail(pages, _of_layout(registry, layout)), layout).select("page_id", "company", "company_link")
             for layout in ("text", "table", "cards")]
    return found[0].union(found[1]).union(found[2])


def _text_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    registry = load_registry(spark, base_dir)
    pages = read_table(spark, base_dir, "stored_pages")
    names = [p.name for p in _of_layout(registry, "text")]
    return pages.where((F.col("kind") == "detail") & F.col("portal").isin(*names)) \
        .withColumn("_text", ex.page_text(F.col("html")))


def extract_labelled_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published date, experience, salary and location lines of text-layout pages."""
    t = F.col("_text")
    return _text_pages(spark, base_dir).select(
        "page_id", ex.published_date(t).alias("published"),
        ex.rest_of_line_after(t, "Experience").alias("experience"),
        ex.rest_of_line_after(t, "Offered Salary").alias("salary"),
        ex.labelled_location(t).alias("location"))


def tag_type_and_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employment type and seniority of text-layout pages by first listed whole word."""
    t = F.col("_text")
    return _text_pages(spark, base_dir).select(
        "page_id", ex.first_listed_word(t, ex.EMPLOYMENT_TYPES).alias("employment_type"),
        ex.first_listed_word(t, ex.LEVELS).alias("level"))


def _card_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    registry = load_registry(spark, base_dir)
    pages = read_table(spark, base_dir, "stored_pages")
    names = [p.name for p in _of_layout(registry, "cards")]
    return pages.where((F.col("kind") == "detail") & F.col("portal").isin(*names))


def split_header_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location, relative date and applicants of card-layout header lines."""
    return po.with_header_and_badges(_card_pages(spark, base_dir)).select(
        "page_id", "header.location", "header.posted_date", "header.num_applicants")


def classify_badges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Work mode and employment type of card-layout badges (last match wins)."""
    return po.with_header_and_badges(_card_pages(spark, base_dir)).select("page_id", "prefs.work_mode", "prefs.employment_type")


def page_postings(pages: DataFrame, registry: list[Portal]) -> DataFrame:
    """Posting rows of every parsable detail page, by its portal's layout."""
    frames = []
    for p in registry:
        detail = _detail(pages, [p])
        if p.layout == "text":
            frames.append(po.text_layout_postings(detail, p.name, p.default_country))
        elif p.layout == "table":
            frames.append(po.table_layout_postings(detail, p.name, p.default_country))
        elif p.layout == "cards":
            rows = po.card_layout_postings(detail, p.name)
            first = F.min(F.struct(*CARD_ORDER, "country"))["country"]  # of all cards, beyond any cap on links
            ids = result_cards(pages, [p]).groupBy("job_id").agg(first.alias("_card_country"))
            rows = (rows.join(ids, "job_id", "left")
                    .withColumn("country", F.coalesce("_card_country", "country"))
                    .drop("_card_country"))
            frames.append(rows)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _layout_rows(spark: SparkSession, base_dir: str, layout: str) -> DataFrame:
    registry = load_registry(spark, base_dir)
    pages = gated_pages(spark, base_dir, registry)
    return page_postings(pages, _of_layout(registry, layout))


def postings_from_text_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posting rows of text-layout detail pages."""
    return _layout_rows(spark, base_dir, "text")


def postings_from_table_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posting rows of table-layout detail pages."""
    return _layout_rows(spark, base_dir, "table")


def postings_from_card_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posting rows of card-layout detail pages."""
    return _layout_rows(spark, base_dir, "cards")


def cycle_links(pages: DataFrame, registry: list[Portal]) -> DataFrame:
    """Every job link on the listing pages of a cycle, at its first occurrence per portal, without a cap."""
    none = F.lit(None).cast("string")
    finders = {"text": lambda ps: found_heading_links(pages, ps).withColumns({"job_url": F.col("url"), "country": none}),
               "table": lambda ps: found_detail_links(pages, ps).withColumns({"job_url": F.col("url"), "country": none}),
               "cards": lambda ps: found_card_links(pages, ps)}
    first = F.min(F.struct(*CARD_ORDER, "country")).alias("first")
    links = pages.sparkSession.createDataFrame(
        [], "source string, job_url string, page_id long, fetched_at timestamp_ntz, country string")
    for layout, find in finders.items():
        if portals := _of_layout(registry, layout):
            links = links.unionByName(find(portals).groupBy(F.col("portal").alias("source"), "job_url").agg(first)
                                      .select("source", "job_url", "first.page_id", "first.fetched_at", "first.country"))
    return links


def listed_adverts(pages: DataFrame, registry: list[Portal]) -> DataFrame:
    """Every advert link on gated listing pages: when and how often it was listed, and whether its page is stored.

    One row per portal and URL, without a cap.  ``fetched`` tells that a parsable detail page has this URL.
    """
    links = pages.sparkSession.createDataFrame([], "portal string, url string, page_id long, fetched_at timestamp_ntz")
    for layout, find, url in (("text", found_heading_links, "url"), ("table", found_detail_links, "url"),
                              ("cards", found_card_links, "job_url")):
        if portals := _of_layout(registry, layout):
            links = links.unionByName(find(pages, portals).select("portal", F.col(url).alias("url"), "page_id", "fetched_at"))
    listed = links.groupBy("portal", "url").agg(F.min("fetched_at").alias("first_listed"), F.max("fetched_at").alias("last_listed"),
                                                F.count_distinct("page_id").alias("listings"))
    stored = (pages.where(F.col("ok") & (F.col("kind") == "detail")).select("portal", trimmed("url").alias("url"))
              .distinct().withColumn("fetched", F.lit(True)))
    return listed.join(stored, ["portal", "url"], "left").withColumn("fetched", F.coalesce("fetched", F.lit(False)))


def harvest_all_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Advert links of all stored listing pages, marked with whether they still have to be fetched.

    The links are also written as one list per portal, replacing the previous lists.
    """
    registry = load_registry(spark, base_dir)
    found = sinks.replace_table(listed_adverts(gated_pages(spark, base_dir, registry), registry).withColumnRenamed("portal", "source"),
                                f"{work_root(spark)}/harvest_all_links/table").withColumnRenamed("source", "portal")
    sinks.publish(spark, f"{work_root(spark)}/harvest_all_links/lists",
                  lambda path: found.select("portal", "url").write.partitionBy("portal").text(path))
    return found


def write_cycle_links(pages: DataFrame, registry: list[Portal], job: str) -> DataFrame:
    """Write the links of the enabled portals as the next snapshot of the job's ``links`` table."""
    links = cycle_links(po.gate(pages, _layouts(registry)), [p for p in registry if p.enabled])
    return sinks.replace_table(links, f"{work_root(pages.sparkSession)}/{job}/links")


def page_cycle(stored: DataFrame, pages: DataFrame, registry: list[Portal]) -> DataFrame:
    """Gate, parse and merge one cycle of stored pages into the portal tables."""
    enabled = [p for p in registry if p.enabled]
    gated = po.gate(pages, _layouts(registry))
    rows = page_postings(gated, enabled)
    return merge_cycle(stored, rows, registry, order=F.struct("fetched_at", "page_id"))


def page_cycle_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Portal tables after ingesting the stored pages as one collection cycle.

    The job links of the listing pages are written beside, one folder per portal.
    """
    registry = load_registry(spark, base_dir)
    pages = read_table(spark, base_dir, "stored_pages")
    write_cycle_links(pages, registry, "page_cycle_ingest")
    return page_cycle(read_table(spark, base_dir, "portal_rows"), pages, registry)
