"""URL verdicts from written rules, and from rules mined where those are silent.

A written rule names a host and the beginning of a path.  The URLs that such
rules judge are labelled examples: FP-growth finds the combinations of URL
tokens (parts of the host, path and query) that nearly always go with one
verdict, and those judge the other URLs.  Tokens that stand in exactly the same
examples are one item, so a long URL shared by many pages does not multiply the
combinations.  Spark's own FP-growth lists every combination, which suits short
URLs; where some are long, patterns are grown step by step, without those that
can't make a better rule.  Mined rules are looked up item by item, once per
distinct set of items.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.tables import saved

# (verdict, rule): a host and, from its first slash on, the beginning of a path.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))
SUPPORT, CONFIDENCE = 0.002, 0.9
BASKET = 12   # items of an example up to which all their combinations are listed
SPREAD = 32   # parts of the pages that have equal items
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def written_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct (verdict, rule) of the longest rule for the host or a domain above it whose path fits; else null."""
    def fits(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)

    longest_last = sorted(rules, key=lambda r: len(r[1]))
    none = F.lit(None).cast("struct<verdict: string, rule: string>")
    return reduce(lambda rest, r: F.when(fits(r[1]), F.struct(F.lit(r[0]).alias("verdict"), F.lit(r[1]).alias("rule")))
                  .otherwise(rest), longest_last, none)


def tokens_of(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens: every part of the host, path parts that are not numbers, and query names."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^[^?#]*\?([^#]*)", 1)
    return F.array_sort(F.array_distinct(F.filter(F.concat(
        F.transform(F.split(host, r"\."), lambda part: F.concat(F.lit("host "), part)),
        F.transform(F.split(path, "[/.]"), lambda part: F.concat(F.lit("path "), part)),
        F.transform(F.split(query, "&"), lambda part: F.concat(F.lit("query "), F.substring_index(part, "=", 1)))),
        lambda token: ~token.rlike(r" [0-9]*$"))))


def frequent_items(examples: DataFrame, support: float) -> DataFrame:
    """(token, item, uses) of the tokens in at least a share ``support`` of ``examples(row, tokens)``.

    Tokens of the same examples share an item, named after the smallest of
    them.  At most (tokens per URL / support) rows, however many examples.
    """
    total = examples.agg(F.count("*").alias("total"))
    rows = F.xxhash64("row").cast("decimal(38,0)")
    tokens = (examples.select(F.explode("tokens").alias("token"), rows.alias("row"))
              .groupBy("token").agg(F.count("*").alias("uses"), F.sum("row").alias("rows"))
              .where(F.col("uses") >= support * total.scalar()))
    items = tokens.groupBy("uses", "rows").agg(F.min("token").alias("item"), F.collect_list("token").alias("tokens"))
    return items.select(F.explode("tokens").alias("token"), "item", "uses")


def itemised(pages: DataFrame, items: DataFrame) -> DataFrame:
    """(row, items): the distinct frequent items of each of ``pages(row, tokens)``, the most frequent first."""
    found = F.sort_array(F.collect_set(F.struct((-F.col("uses")).alias("order"), "item")))
    return (pages.select("row", F.explode("tokens").alias("token")).join(F.broadcast(items), "token")
            .groupBy("row").agg(found["item"].alias("items")))


def grown_rules(baskets: DataFrame, least: float, confidence: float) -> DataFrame:
    """(items, verdict, uses, confidence) from ``baskets(items, verdict)`` of any length, the most frequent items first.

    As in FP-growth, a pattern grows from its rarest item by the more frequent
    ones beside it.  It stops growing where all its examples have one verdict,
    and is left out where its last item changed nothing: a shorter rule then
    fits more URLs and is as good.  So nested paths give no combinations.
    """
    none = F.array().cast("array<string>")
    bases = baskets.select(none.alias("items"), F.col("items").alias("rest"), "verdict", F.lit(1).alias("n"),
                           F.lit(None).cast("long").alias("before"))
    rules = []
    while not rules or not bases.isEmpty():
        grown = saved(bases.select("*", F.posexplode("rest").alias("at", "item"))
                      .groupBy(F.concat("items", F.array("item")).alias("items"), F.slice("rest", 1, F.col("at")).alias("rest"),
                               "verdict", "before").agg(F.sum("n").alias("n")), "url-pattern-bases")
        patterns = saved(grown.groupBy("items", "before", "verdict").agg(F.sum("n").alias("uses")).groupBy("items", "before")
                         .agg(F.sum("uses").alias("total"), F.max("uses").alias("most"), F.collect_list(F.struct("verdict", "uses")).alias("verdicts"))
                         .where((F.col("most") >= least) & (F.col("before").isNull() | (F.col("total") < F.col("before")))), "url-patterns")
        rules.append(patterns.select("items", "total", F.inline("verdicts"))
                     .select("items", "verdict", "uses", (F.col("uses") / F.col("total")).alias("confidence"))
                     .where((F.col("uses") >= least) & (F.col("confidence") >= confidence)))
        bases = (grown.drop("before").where(F.size("rest") > 0)
                 .join(patterns.where("most < total").select("items", F.col("total").alias("before")), "items"))
    return reduce(DataFrame.union, rules)


def mined_rules(examples: DataFrame, items: DataFrame, support: float, confidence: float) -> DataFrame:
    """(rule, items, verdict, confidence, support) from ``examples(row, tokens, verdict)``."""
    baskets = saved(examples.select("row", "verdict").join(itemised(examples, items), "row", "left")
                    .select(F.coalesce("items", F.array().cast("array<string>")).alias("items"), "verdict"), "url-baskets")
    total, longest = baskets.agg(F.count("*"), F.max(F.size("items"))).first()
    if total and longest > BASKET:
        rules = grown_rules(baskets, support * total, confidence).withColumn("support", F.col("uses") / total)
    else:
        marked = baskets.select(F.concat("items", F.array(F.concat(F.lit("verdict "), "verdict"))).alias("items"))
        model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(marked)
        rules = (model.associationRules.where("consequent[0] like 'verdict %'")
                 .select(F.col("antecedent").alias("items"), F.substring(F.col("consequent")[0], 9, 99).alias("verdict"), "confidence", "support"))
    return (rules.select(F.array_sort("items").alias("items"), "verdict", "confidence", "support")
            .withColumn("rule", F.array_join("items", " + ")))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, *, support: float = SUPPORT,
          confidence: float = CONFIDENCE, otherwise: str = "allow") -> DataFrame:
    """One row per row of ``pages(page_id, url)``: page_id, host, path, rule, verdict and mined_rule.

    The longest written rule decides.  Without one, the mined rule of highest
    confidence, then support, does; without that, the verdict is
    ``otherwise``.  A null url, or one without ``://``, has an empty host and
    path and fits no rule.  Repeated rows are judged alike; other columns are
    ignored; an empty table gives an empty result.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    read = (pages.select("page_id", "url").withColumn("host", host).withColumn("path", path)
            .withColumn("written", written_rule(F.col("host"), F.col("path"), rules))
            .select("page_id", "host", "path", "written.rule", "written.verdict", F.monotonically_increasing_id().alias("row"),
                    tokens_of(F.col("url"), F.col("host"), F.col("path")).alias("tokens")))
    read = saved(read, "page-urls")
    examples, silent = read.where("verdict is not null"), read.where("verdict is null")
    items = saved(frequent_items(examples, support), "frequent-url-tokens")
    mined = saved(mined_rules(examples, items, support, confidence), "mined-url-rules")

    index = mined.select(F.explode("items").alias("item"), "rule", "verdict", "confidence", "support",
                         F.size("items").alias("wanted"))
    known = saved(itemised(silent, items), "silent-url-items")
    best = F.max(F.struct("confidence", "support", "rule", "verdict")).alias("best")
    judged = (known.select("items").distinct().withColumn("item", F.explode("items")).join(index, "item")
              .groupBy("items", "rule", "verdict", "confidence", "support", "wanted").agg(F.count("*").alias("found"))
              .where("found = wanted").groupBy("items").agg(best)
              .select("items", F.col("best.rule").alias("mined_rule"), F.col("best.verdict").alias("mined_verdict"),
                      F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")))
    found = (known.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(SPREAD)).cast("int")).join(judged, ["items", "part"])
             .select("row", "mined_rule", "mined_verdict"))
    named = ["page_id", "host", "path", "rule"]
    return examples.select(*named, "verdict", F.lit(None).cast("string").alias("mined_rule")).union(
        silent.join(found, "row", "left").select(*named, F.coalesce("mined_verdict", F.lit(otherwise)), "mined_rule"))
