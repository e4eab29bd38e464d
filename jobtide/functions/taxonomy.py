"""Role taxonomy: weighted keyword rules compiled into Column expressions.

An advert is classified from one lower-cased text (title, skills,
position, employment type, industry and description).  IT signals are
summed; a score of two or more makes it IT.  The first-level domain is
the highest-scoring bucket, ties going to the earlier bucket, and the
second and third levels come from ordered first-match substring rules.

The rule tables below are data, in the order that decides ties and first
matches.  They are compiled into ``contains`` / ``rlike`` tests and
``CASE`` chains, so classification runs inside whole-stage code
generation with no Python on the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.cleaning import collapse_ws, nullify

# IT signal terms matched as substrings; each present term adds 2.
IT_PHRASES = (
    "information technology",
    "software development", "software engineer",
    "full stack", "fullstack",
    "data engineer", "data scientist",
    "machine learning", "cybersecurity", "cyber security",
    "system administrator", "technical support", "help desk", "helpdesk",
    "cloud computing", "devops",
    "rest api", "api development",
)

# IT signal terms matched as whole words; each present term adds 1.
IT_WORDS = (
    "developer", "programmer", "engineer",
    "python", "java", "javascript", "react", "node", "django", "flask",
    "php", "laravel",
    "docker", "kubernetes",
    "aws", "azure", "gcp",
    "network", "database", "sql",
    "ai", "ml", "qa", "sdet",
)

# IT signal patterns (regular expressions); each matching pattern adds 2.
IT_PATTERNS = (
    r"\.net\b",
    r"\bc\+\+\b",
    r"\bc#\b",
    r"\bgolang\b",
    r"\bgo\b",
)

# IT first-level buckets in tie-break order.  Plain keywords are
# substrings worth 1; a keyword given as a whole-word pattern is worth 2.
IT_DOMAINS = (
    ("Security", (r"\bsoc\b", "siem", "pentest", "penetration", "vulnerability", "blue team",
                  "red team", "grc", "iso 27001", "owasp", "incident response")),
    ("DevOps", ("devops", "sre", "kubernetes", "docker", "ci/cd", "jenkins", "github actions",
                "terraform", "ansible", "helm", "prometheus", "grafana")),
    ("Data", ("data engineer", "etl", "data warehouse", "power bi", "tableau", "dbt", "spark",
              "hadoop", "analytics", "bi developer")),
    ("AI", ("machine learning", "deep learning", "nlp", "computer vision", "llm", "pytorch",
            "tensorflow", "genai", "generative ai")),
    ("Frontend", ("frontend", "front end", "react", "vue", "angular", "javascript", "typescript",
                  "next.js", "nuxt", "tailwind", "html", "css")),
    ("Backend", ("backend", "back end", "api", "django", "fastapi", "flask", "spring", "node",
                 "express", ".net", "asp.net", "laravel", "rails")),
    ("Mobile", ("android", "ios", "swift", "kotlin", "flutter", "react native", "xamarin")),
    ("QA", ("qa", "quality assurance", "sdet", "automation testing", "selenium", "cypress",
            "playwright", "jmeter")),
    ("IT-Other", ("system admin", "sysadmin", "it support", "helpdesk", "network engineer", "ccna",
                  "linux admin", "windows server")),
)

# Non-IT first-level buckets in tie-break order.  Substrings worth 1, or
# 2 when the keyword contains a space.
NON_IT_DOMAINS = (
    ("Sales", ("sales", "business development", "b2b", "b2c", "account executive",
               "lead generation", "cold call", "crm", "pipeline", "inside sales", "field sales")),
    ("Marketing", ("marketing", "seo", "sem", "google ads", "facebook ads", "content",
                   "copywriting", "brand", "social media", "digital marketing", "growth")),
    ("Finance", ("finance", "account", "accounting", "audit", "tax", "vat", "payroll", "budget",
                 "cfo", "controller", "banking", "treasury")),
    ("HR", ("human resource", "hr", "recruit", "talent", "onboarding", "payroll", "performance",
            "training", "compensation", "benefits")),
    ("Operations", ("operations", "admin", "administration", "office", "procurement",
                    "supply chain", "inventory", "warehouse", "compliance", "process")),
    ("Customer Support", ("customer support", "customer service", "call center", "support",
                          "helpdesk", "complaint", "ticket", "csr")),
    ("Education", ("teacher", "teaching", "instructor", "lecturer", "school", "college",
                   "curriculum", "tutor", "training")),
    ("Healthcare", ("nurse", "doctor", "medical", "clinic", "hospital", "pharmacy", "lab",
                    "health", "dentist", "radiology")),
    ("Engineering", ("civil engineer", "mechanical engineer", "electrical engineer", "architect",
                     "construction", "site engineer", "autocad", "quantity surveyor")),
    ("Legal", ("legal", "lawyer", "advocate", "paralegal", "contract", "litigation",
               "compliance officer")),
    ("Hospitality", ("hotel", "restaurant", "chef", "cook", "barista", "waiter", "front desk",
                     "housekeeping", "hospitality")),
    ("Logistics", ("logistics", "delivery", "driver", "fleet", "transport", "shipment",
                   "dispatch", "courier", "import", "export", "customs")),
    ("Design", ("graphic designer", "designer", "photoshop", "illustrator", "indesign",
                "video editor", "motion graphics", "premiere", "after effects")),
    ("Management", ("manager", "project manager", "product manager", "team lead", "director",
                    "head of", "supervisor", "coordinator")),
)

IT_OTHER = "IT-Other"
NON_IT_OTHER = "Non-IT-Other"

# Second and third levels per first-level domain:
#   (branches, fallback L2, L3 rules that apply whatever the L2 is)
# A branch is (any-of substrings, L2, L3 rules); an L3 rule is
# (any-of substrings, L3), with () meaning "always".  First match wins.
SUBDOMAINS = {
    "Frontend": (
        ((("react",), "React", ((("next",), "Next.js"),)),
         (("vue",), "Vue", ((("nuxt",), "Nuxt"),)),
         (("angular",), "Angular", ())),
        "Vanilla", ()),
    "Backend": (
        ((("python",), "Python", ((("django",), "Django"), (("fastapi",), "FastAPI"),
                                  (("flask",), "Flask"))),
         ((".net", "asp.net", "c#"), ".NET", ((("asp.net",), "ASP.NET"),)),
         (("java",), "Java", ((("spring",), "Spring"),)),
         (("node", "express"), "Node", ((("express",), "Express"),)),
         (("php",), "PHP", ((("laravel",), "Laravel"),))),
        None, ()),
    "AI": (
        ((("nlp", "language model", "llm"), "NLP", ()),
         (("computer vision", "opencv"), "CV", ())),
        "ML", ((("pytorch",), "PyTorch"), (("tensorflow",), "TensorFlow"))),
    "Data": (
        ((("data engineer", "etl"), "Engineering", ()),
         (("power bi", "tableau", "analytics"), "Analytics", ())),
        "Science", ()),
    "Security": (
        ((("soc", "siem"), "SOC", ()),
         (("pentest", "penetration"), "Offensive", ()),
         (("grc", "compliance"), "GRC", ())),
        "Defensive", ()),
    "DevOps": (
        ((("kubernetes", "helm"), "Kubernetes", ()),
         (("terraform", "iac"), "IaC", ()),
         (("ci/cd", "jenkins", "github actions"), "CI/CD", ())),
        "Cloud", ()),
    "QA": (
        ((("automation", "selenium", "cypress", "playwright"), "Automation", ()),),
        "Manual", ()),
    "Mobile": (
        ((("flutter",), "Cross-platform", (((), "Flutter"),)),
         (("react native",), "Cross-platform", (((), "React Native"),)),
         (("android", "kotlin"), "Android", ()),
         (("ios", "swift"), "iOS", ())),
        "Cross-platform", ()),
    "Sales": (
        ((("b2b",), "B2B", ()),
         (("b2c",), "B2C", ())),
        "General", ((("crm", "salesforce"), "CRM"),)),
    "Marketing": (
        ((("seo",), "SEO", ()),
         (("sem", "google ads"), "Performance", ((("google ads",), "Google Ads"),)),
         (("social media",), "Social", ())),
        "General", ()),
    "Finance": (
        ((("audit",), "Audit", ()),
         (("tax", "vat"), "Tax", ()),
         (("payroll",), "Payroll", ())),
        "Accounting", ()),
    "HR": (
        ((("recruit", "talent"), "Recruitment", ()),
         (("training", "l&d"), "L&D", ()),
         (("payroll",), "Payroll", ())),
        "General", ()),
    "Operations": (
        ((("procurement",), "Procurement", ()),
         (("supply chain", "inventory"), "Supply Chain", ()),
         (("admin", "administration", "office"), "Admin", ())),
        "General", ()),
    "Customer Support": (
        ((("call center",), "Call Center", ()),
         (("chat",), "Chat Support", ())),
        "General", ()),
    "Engineering": (
        ((("civil",), "Civil", ()),
         (("mechanical",), "Mechanical", ()),
         (("electrical",), "Electrical", ()),
         (("architect",), "Architecture", ())),
        "General", ()),
    "Healthcare": (
        ((("nurse",), "Nursing", ()),
         (("pharmacy",), "Pharmacy", ()),
         (("lab",), "Lab", ())),
        "General", ()),
    "Design": (
        ((("video", "premiere", "after effects"), "Video", ()),),
        "Graphic", ()),
    "Management": (
        ((("project manager",), "Project", ()),
         (("product manager",), "Product", ())),
        "General", ()),
}

# Substrings of a title (or industry) that make the simple title rule say IT.
TITLE_IT_TERMS = (
    "software", "developer", "engineer", "data", "ml", "ai", "devops", "security", "cyber",
    "network", "system admin", "frontend", "backend", "full stack", "mern", "django", "php",
    "python", "java", "react", "seo", "qa", "tester", "ui/ux", "ux", "ui", "cloud", "aws",
    "azure", "database",
)
# Category phrases that make the simple title rule say IT.
CATEGORY_IT_TERMS = ("information technology", "it jobs")

TEXT_FIELDS = ("title", "skills", "position", "employment_type", "industry", "description")


def _has(text: Column, term: str) -> Column:
    return text.contains(term)


def _any(text: Column, terms) -> Column:
    if not terms:
        return F.lit(True)
    out = None
    for t in terms:
        c = _has(text, t)
        out = c if out is None else (out | c)
    return out


def _word_regex(words) -> str:
    return r"(?U)\b(" + "|".join(re.escape(w) for w in words) + r")\b"


def taxonomy_text(**parts: Column | None) -> Column:
    """Lower-cased, white-space-collapsed join of the classification inputs.

    Missing inputs (NULL) count as empty strings.  Pass Columns for any of
    title, skills, position, employment_type, industry, description.
    """
    cols = [F.coalesce(parts.get(n) if parts.get(n) is not None else F.lit(None).cast("string"),
                       F.lit("")) for n in TEXT_FIELDS]
    return collapse_ws(F.lower(F.concat_ws(" ", *cols)))


# ---------------------------------------------------------------------------
# Keyword detection.
#
# All substring terms of the rules are found in one regular-expression pass:
# a zero-width lookahead over a trie of the terms captures, at every
# position, the longest term starting there.  Any other term starting at
# the same position is a prefix of the captured one, so the set of present
# terms is the captured terms plus their term prefixes (a fixed lookup).
# Bucket scores are then sums of per-term contributions packed into a few
# integers.  Each step is one small expression, so the classification
# stays inside generated, JIT-compiled code whatever the number of rules.
# ---------------------------------------------------------------------------


def _is_regex(term: str) -> bool:
    return term.startswith("\\")


def _all_terms() -> list[str]:
    terms: list[str] = []

    def add(t):
        if t not in terms and not _is_regex(t):
            terms.append(t)

    for t in IT_PHRASES:
        add(t)
    for _name, kws in IT_DOMAINS + NON_IT_DOMAINS:
        for t in kws:
            add(t)
    for branches, _fallback, any_l3 in SUBDOMAINS.values():
        for tests, _l2, l3_rules in branches:
            for t in tests:
                add(t)
            for l3_tests, _l3 in l3_rules:
                for t in l3_tests:
                    add(t)
        for l3_tests, _l3 in any_l3:
            for t in l3_tests:
                add(t)
    return terms


TERMS = _all_terms()
TERM_ID = {t: i + 1 for i, t in enumerate(TERMS)}  # 1-based, for element_at


def _trie_pattern(words) -> str:
    trie: dict = {}
    for w in words:
        node = trie
        for ch in w:
            node = node.setdefault(ch, {})
        node[""] = {}

    def build(node) -> str:
        alts = [re.escape(ch) + build(node[ch]) for ch in sorted(k for k in node if k)]
        if not alts:
            return ""
        body = alts[0] if len(alts) == 1 else "(?:" + "|".join(alts) + ")"
        return "(?:" + body + ")?" if "" in node else body

    return build(trie)


TERM_PATTERN = "(?=(" + _trie_pattern(TERMS) + "))"


def _closure_ids(term: str) -> list[int]:
    """Ids of ``term`` and of every term that is a prefix of it."""
    return [TERM_ID[t] for t in TERMS if term.startswith(t)]


# The classifier is generated once as Spark SQL expression text and handed
# to ``F.expr``: one parse per stage instead of thousands of JVM calls.

def sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ids_sql(text: str) -> str:
    closure = ", ".join(f"{sql_str(t)}, array({', '.join(str(i) for i in _closure_ids(t))})"
                        for t in TERMS)
    found = f"array_distinct(regexp_extract_all({text}, {sql_str(TERM_PATTERN)}, 1))"
    return (f"array_distinct(flatten(transform({found}, "
            f"x -> coalesce(try_element_at(map({closure}), x), array()))))")


def _packed_sum_sql(ids: str, weights: dict[int, int]) -> str:
    table = ", ".join(f"{weights.get(i, 0)}L" for i in range(1, len(TERMS) + 1))
    return f"aggregate({ids}, 0L, (acc, i) -> acc + element_at(array({table}), i))"


def _present_sql(ids: str, terms) -> str:
    if not terms:
        return "true"
    return "(" + " OR ".join(f"array_contains({ids}, {TERM_ID[t]})" for t in terms) + ")"


def _rlike_sql(text: str, pattern: str) -> str:
    return f"({text} RLIKE {sql_str('(?U)' + pattern)})"


# Packing of bucket scores: SLOT bits per bucket, BUCKETS_PER_WORD per BIGINT.
SLOT = 6
BUCKETS_PER_WORD = 10


def _bucket_weights(buckets, non_it: bool) -> list[dict[int, int]]:
    """Per packed word, term id -> packed contribution to bucket scores."""
    words: list[dict[int, int]] = []
    for b, (_name, kws) in enumerate(buckets):
        w, slot = divmod(b, BUCKETS_PER_WORD)
        while len(words) <= w:
            words.append({})
        for k in kws:
            if _is_regex(k):
                continue
            weight = (2 if " " in k else 1) if non_it else 1
            words[w][TERM_ID[k]] = words[w].get(TERM_ID[k], 0) + (weight << (SLOT * slot))
    return words


def _pack_columns(prefix: str, buckets, non_it: bool, ids: str) -> dict[str, str]:
    """Column name -> SQL of each packed word of bucket scores."""
    return {f"{prefix}{w}": _packed_sum_sql(ids, weights)
            for w, weights in enumerate(_bucket_weights(buckets, non_it))}


def _best_bucket_sql(prefix: str, text: str, buckets) -> str:
    """Packed winner ``score * 64 + (63 - position)`` of the buckets."""
    candidates = []
    for b, (_name, kws) in enumerate(buckets):
        w, slot = divmod(b, BUCKETS_PER_WORD)
        score = f"(({prefix}{w} >> {SLOT * slot}) & {(1 << SLOT) - 1})"
        for k in kws:
            if _is_regex(k):
                score += f" + CASE WHEN {_rlike_sql(text, k)} THEN 2 ELSE 0 END"
        candidates.append(f"({score}) * 64 + {63 - b}")
    return "greatest(" + ", ".join(candidates) + ")"


def _domain_sql(packed: str, buckets, other: str) -> str:
    names = ", ".join(sql_str(n) for n, _ in buckets)
    return (f"CASE WHEN {packed} >= 64 THEN element_at(array({names}), "
            f"CAST(64 - ({packed} % 64) AS INT)) ELSE {sql_str(other)} END")


def _l3_sql(ids: str, rules) -> str:
    if not rules:
        return "CAST(NULL AS STRING)"
    parts = " ".join(f"WHEN {_present_sql(ids, terms)} THEN {sql_str(l3)}" for terms, l3 in rules)
    return f"CASE {parts} ELSE NULL END"


def _subdomain_sql(ids: str, l1: str, level: int) -> str:
    """CASE giving domain_l2 (level 2) or domain_l3 (level 3) for the chosen L1."""
    whens = []
    for name, (branches, fallback, any_l3) in SUBDOMAINS.items():
        any_l3_sql = _l3_sql(ids, any_l3)
        inner = []
        for terms, l2_name, l3_rules in branches:
            val = sql_str(l2_name) if level == 2 else (_l3_sql(ids, l3_rules) if l3_rules
                                                       else any_l3_sql)
            inner.append(f"WHEN {_present_sql(ids, terms)} THEN {val}")
        if level == 2:
            default = sql_str(fallback) if fallback is not None else "CAST(NULL AS STRING)"
        else:
            default = any_l3_sql
        whens.append(f"WHEN {l1} = {sql_str(name)} THEN CASE {' '.join(inner)} ELSE {default} END")
    return f"CASE {' '.join(whens)} ELSE CAST(NULL AS STRING) END"


def _word_count_sql(text: str) -> str:
    return f"size(array_distinct(regexp_extract_all({text}, {sql_str(_word_regex(IT_WORDS))}, 1)))"


def _it_score_sql(ids: str, text: str) -> str:
    phrases = _packed_sum_sql(ids, {TERM_ID[p]: 2 for p in IT_PHRASES})
    patterns = " + ".join(f"CASE WHEN {_rlike_sql(text, p)} THEN 2 ELSE 0 END" for p in IT_PATTERNS)
    return f"CAST(({phrases}) + {_word_count_sql(text)} + {patterns} AS INT)"


def _classifier_sql() -> dict[str, str]:
    t, ids = "_tax_text", "_tax_ids"
    it_best = _best_bucket_sql("_tax_pi", t, IT_DOMAINS)
    non_best = _best_bucket_sql("_tax_pn", t, NON_IT_DOMAINS)
    packs = {**_pack_columns("_tax_pi", IT_DOMAINS, False, ids),
             **_pack_columns("_tax_pn", NON_IT_DOMAINS, True, ids)}
    return {
        "ids": _ids_sql(t),
        "it_score": _it_score_sql(ids, t),
        "packs": packs,
        "packed": f"CASE WHEN _tax_it >= 2 THEN {it_best} ELSE {non_best} END",
        "l1": (f"CASE WHEN _tax_it >= 2 THEN {_domain_sql('_tax_best', IT_DOMAINS, IT_OTHER)} "
               f"ELSE {_domain_sql('_tax_best', NON_IT_DOMAINS, NON_IT_OTHER)} END"),
        "l2": _subdomain_sql(ids, "_tax_l1", 2),
        "l3": _subdomain_sql(ids, "_tax_l1", 3),
    }


CLASSIFIER_SQL = _classifier_sql()


def it_word_count(text: Column) -> Column:
    return F.size(F.array_distinct(F.regexp_extract_all(text, F.lit(_word_regex(IT_WORDS)), 1)))


def it_score(text: Column) -> Column:
    """Sum of IT signal weights present in ``text``, each counted once."""
    phrase = sum((F.when(_has(text, p), 2).otherwise(0) for p in IT_PHRASES), F.lit(0))
    patterns = sum((F.when(text.rlike("(?U)" + p), 2).otherwise(0) for p in IT_PATTERNS), F.lit(0))
    return (phrase + it_word_count(text) + patterns).cast("int")


def is_it_any_signal(text: Column) -> Column:
    """True when any single IT signal occurs (no threshold)."""
    return (_any(text, IT_PHRASES)
            | text.rlike(_word_regex(IT_WORDS))
            | text.rlike("(?U)(" + "|".join(IT_PATTERNS) + ")"))


def classify(df: DataFrame, text_col: str = "_tax_text", out: str = "taxonomy") -> DataFrame:
    """Add a struct column ``out`` with the full classification of ``text_col``.

    Fields: category_primary, domain_l1, domain_l2, domain_l3,
    tax_confidence (double), it_score, l1_score.  Staged so that the term
    detection runs once per row and every later stage reads its result.
    """
    sql = CLASSIFIER_SQL
    cols = df.columns
    staged = df if text_col == "_tax_text" else df.withColumn("_tax_text", F.col(text_col))
    staged = staged.select("*", F.expr(sql["ids"]).alias("_tax_ids"))
    staged = staged.select("*", F.expr(sql["it_score"]).alias("_tax_it"),
                           *[F.expr(v).alias(k) for k, v in sql["packs"].items()])
    staged = staged.select("*", F.expr(sql["packed"]).alias("_tax_best"))
    staged = staged.select("*", F.expr(sql["l1"]).alias("_tax_l1"))
    is_it = F.col("_tax_it") >= 2
    l1_score = F.floor(F.col("_tax_best") / 64).cast("int")
    hundredths = F.when(is_it, F.least(F.lit(100), 35 + 8 * F.col("_tax_it") + 5 * l1_score)) \
        .when(F.col("_tax_l1") == F.lit(NON_IT_OTHER), F.lit(35)) \
        .otherwise(F.least(F.lit(100), 30 + 12 * l1_score))
    result = F.struct(
        F.when(is_it, F.lit("IT")).otherwise(F.lit("Non-IT")).alias("category_primary"),
        F.col("_tax_l1").alias("domain_l1"),
        F.expr(sql["l2"]).alias("domain_l2"),
        F.expr(sql["l3"]).alias("domain_l3"),
        (hundredths.cast("double") / F.lit(100.0)).alias("tax_confidence"),
        F.col("_tax_it").alias("it_score"),
        l1_score.alias("l1_score"),
    )
    return staged.select(*cols, result.alias(out))


def classify_columns(df: DataFrame, out: str = "taxonomy", profile: str | None = "full",
                     **sources: str | Column | None) -> DataFrame:
    """Build the classification text from named inputs and classify it.

    ``sources`` maps text fields (title, skills, position, employment_type,
    industry, description) to column names or Columns; absent fields are
    empty.  With a ``profile``, sentinel cells count as empty.
    """
    parts = {}
    for k, v in sources.items():
        if v is None:
            continue
        c = F.col(v) if isinstance(v, str) else v
        parts[k] = nullify(c, profile) if profile else c
    return classify(df.withColumn("_tax_text", taxonomy_text(**parts)), "_tax_text", out) \
        .drop("_tax_text")


def flag_it_by_title(title: Column, categories: Column) -> Column:
    """'IT' when the categories or the title name an IT field, else 'Non-IT'."""
    cat = F.lower(F.coalesce(categories, F.lit("")))
    t = F.lower(F.coalesce(title, F.lit("")))
    return F.when(_any(cat, CATEGORY_IT_TERMS) | _any(t, TITLE_IT_TERMS), F.lit("IT")) \
        .otherwise(F.lit("Non-IT"))
