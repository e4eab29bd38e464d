import pytest
from pyspark.sql import functions as F

from jobtide.functions import taxonomy as tax
from jobtide.operators import classify as cls
from jobtide.plans import taxonomy as plan

# Hand-derived classifications of single titles (only the title is set).
TITLE_CASES = [
    ("Senior Python Django Developer", "IT", "Backend", "Python", "Django", 0.64),
    ("React Next.js Developer", "IT", "Frontend", "React", "Next.js", 0.61),
    ("DevOps Engineer Kubernetes", "IT", "DevOps", "Kubernetes", None, 0.77),
    ("Machine Learning Engineer PyTorch", "IT", "AI", "ML", "PyTorch", 0.69),
    ("React Native Developer", "IT", "Frontend", "React", None, 0.56),
    ("Data Engineer ETL Spark", "IT", "Data", "Engineering", None, 0.74),
    ("Ready to go", "IT", "IT-Other", None, None, 0.51),
    ("C++ Developer", "Non-IT", "Non-IT-Other", None, None, 0.35),
    ("Civil Engineer", "Non-IT", "Engineering", "Civil", None, 0.54),
    ("B2B Sales Manager", "Non-IT", "Sales", "B2B", None, 0.54),
    ("Payroll Officer", "Non-IT", "Finance", "Payroll", None, 0.42),
    ("Private Driver", "Non-IT", "Finance", "Tax", None, 0.42),
    ("Network Engineer SOC SIEM", "IT", "Security", "SOC", None, 0.66),
    ("Android Developer Kotlin Java", "IT", "Mobile", "Android", None, 0.61),
    ("QA Engineer Selenium Cypress", "IT", "QA", "Automation", None, 0.66),
    ("Laravel PHP Programmer", "IT", "Backend", "PHP", "Laravel", 0.64),
    ("Jenkins Terraform DevOps", "IT", "DevOps", "IaC", None, 0.66),
    ("SEO Content Writer", "Non-IT", "Marketing", "SEO", None, 0.54),
    ("Hotel Front Desk Officer", "Non-IT", "Hospitality", None, None, 0.66),
    ("School Teacher", "Non-IT", "Education", None, None, 0.54),
    ("Graphic Designer Photoshop", "Non-IT", "Design", "Graphic", None, 0.78),
    ("Tax Audit Manager", "Non-IT", "Finance", "Audit", None, 0.54),
    ("Staff Nurse", "Non-IT", "Healthcare", "Nursing", None, 0.42),
]


def test_title_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, *_rest) in enumerate(TITLE_CASES)], "i int, title string")
    out = tax.classify_columns(df, title="title").select("i", "taxonomy.*").orderBy("i").collect()
    for row, (title, cat, l1, l2, l3, conf) in zip(out, TITLE_CASES):
        assert (row.category_primary, row.domain_l1, row.domain_l2, row.domain_l3) == (cat, l1, l2, l3), title
        assert row.tax_confidence == pytest.approx(conf), title


def test_any_signal_flag(spark):
    df = spark.createDataFrame([("C++ Developer",), ("Cook",), ("Go",)], "t string")
    got = [r[0] for r in df.select(tax.is_it_any_signal(F.lower("t"))).collect()]
    assert got == [True, False, True]


def test_title_flag(spark):
    df = spark.createDataFrame([("Maintenance Helper", None), ("Cook", "Information Technology"),
                                ("Cook", None)], "t string, c string")
    got = [r[0] for r in df.select(tax.flag_it_by_title(F.col("t"), F.col("c"))).collect()]
    assert got == ["IT", "IT", "Non-IT"]


def test_backfill_counts_tell_contradictions_from_gaps(spark):
    fresh = {"category_primary": "IT", "domain_l1": None, "domain_l2": None, "domain_l3": None, "tax_confidence": None}
    full = cls.backfill_taxonomy(spark.createDataFrame([("python developer", *fresh.values())], f"title string, {' string, '.join(fresh)} string")).first()
    label = {c: full[c] for c in fresh}
    cases = {"gap": label | {"domain_l3": "-"}, "number": label | {"domain_l3": None, "tax_confidence": label["tax_confidence"] + "00"},
             "clash": label | {"domain_l3": None, "domain_l1": "Cooking"}, "text": label | {"domain_l2": "Non", "tax_confidence": "high"},
             "whole": label | {"domain_l1": "Cooking"}}
    rows = spark.createDataFrame([(name, "python developer", *case.values()) for name, case in cases.items()],
                                 f"source string, title string, {' string, '.join(fresh)} string")
    got = {r.source: (r.updated, r.differing, r.conflicting, r.l3_missing_after) for r in plan.backfill_counts(cls.backfill_taxonomy(rows)).collect()}
    assert got == {"gap": (1, 1, 0, 0), "number": (1, 1, 0, 0), "clash": (1, 1, 1, 0), "text": (1, 1, 1, 0), "whole": (0, 0, 0, 0)}
