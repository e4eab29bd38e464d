"""Steps of the corpus pipeline on rows without id and repeated rows, all made up for the test."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobtide.llm import stages
from jobtide.llm.tables import saved

PICK = random.Random(6)


def _prose():
    return "\n".join(" ".join(f"word{PICK.choice('abcdefgh')}{PICK.randrange(999)}" for _ in range(10)) + "." for _ in range(4))


def _junk():
    return "\n".join("".join(PICK.choice("#$|*!=~ ") for _ in range(30)) for _ in range(4))


GOOD, BAD, NO_ID, BAD_NO_ID = [_prose() for _ in range(20)], [_junk() for _ in range(20)], [_prose() for _ in range(3)], _junk()
OWN = _prose()
BORROWED = " ".join(GOOD[0].split()[:20] + OWN.split())


@pytest.fixture(scope="module")
def good(spark, tmp_path_factory):
    """What the first step keeps of good and bad documents, three rows of document 3 and some rows without id."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, int(i < 20)) for i in range(40)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    rows = [*enumerate(GOOD + BAD), (3, GOOD[3]), (3, GOOD[3]), *[(None, t) for t in (*NO_ID, BAD_NO_ID, BORROWED)]]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    return saved(stages.drop_low_quality(spark, docs, folder), "good")


def _texts(docs):
    return Counter(r.text for r in docs.select("text").collect())


def test_rejected_documents_go_without_id_too(good):
    assert _texts(good) == Counter([*GOOD, GOOD[3], GOOD[3], *NO_ID, BORROWED])


def test_mix_takes_rows_without_id_and_counts_repeated_rows_each(spark, good):
    rows, mixed = _texts(good), _texts(stages.mix_sources(spark, good, ""))
    assert all(n <= mixed[text] <= 2 * n for text, n in rows.items())
    words = sum(n * len(text.split()) for text, n in rows.items())
    assert abs(sum(n * len(text.split()) for text, n in mixed.items()) - 1.5 * words) <= 30


def test_one_of_repeated_rows_stays_and_is_not_multiplied(spark, good):
    distinct = saved(stages.drop_near_duplicates(spark, good, ""), "distinct")
    assert _texts(distinct) == Counter([*GOOD, *NO_ID, BORROWED])
    cut = stages.cut_repeated_passages(spark, distinct, "")
    assert _texts(cut) == Counter([*GOOD, *NO_ID, " ".join(OWN.split())])
    assert cut.columns == good.columns


@pytest.mark.parametrize("name", ["drop_near_duplicates", "cut_repeated_passages", "mix_sources", "pack_sequences"])
def test_steps_take_no_rows_null_texts_and_clashing_columns(spark, good, name):
    stage, odd = getattr(stages, name), good.limit(2).withColumns({c: F.lit("own") for c in ("kept_text", "digest", "hashed", "slot", "left")})
    assert stage(spark, odd.limit(0), "").count() == 0
    mixed = stage(spark, saved(odd.unionByName(odd.withColumn("text", F.lit(None).cast("string"))
                                               .withColumn("row_id", F.col("row_id") + 1_000_000)), "odd"), "")
    assert mixed.count() >= 1
    assert name == "pack_sequences" or {tuple(r) for r in mixed.select("kept_text", "left").collect()} == {("own", "own")}
