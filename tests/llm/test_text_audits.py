"""Filter audit, spelling variants and fingerprints against brute force, on texts made up for the tests."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from jobtide.llm import filter_audit, fingerprints, spelling
from jobtide.llm.tables import Steps

SCHEMA = "doc_id long, text string, lang string, part string, failed string"  # the last two clash with the audit's names


def _documents():
    pick = random.Random(7)
    plain = " ".join(f"w{i}" for i in range(120))
    texts = [plain, plain, plain.upper(), plain + " $5", "few words", "FEW WORDS & more", None, "", " \n", "same " * 130, "a b " * 60]
    rows = [(i, text, pick.choice(["en", "de", None, ""])) for i, text in enumerate(texts * 3)]
    return [(i, text, lang, "x", "y") for i, text, lang in rows]


def _failing(rows):
    seen = {}
    for doc_id, text, *_ in rows:
        seen[text or ""] = min(doc_id, seen.get(text or "", doc_id))
    for doc_id, text, lang, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield doc_id, lang or "", {
            letter for letter, fails in zip("ABCDE", (
                len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                re.search("[#$%&*|]", text), doc_id > seen[text]), strict=True) if fails}


def test_audit_matches_filters_applied_in_every_order(spark):
    rows = _documents()
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, len(rows), 2)}
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    table = spark.createDataFrame([(i, *pair) for i, pair in labels.items()], "doc_id long, quality int, toxic int")
    failing = list(_failing(rows))
    expected, by_filter = {}, {}
    for part in {part for _, part, _ in failing}:
        inside = [(i, fails) for i, p, fails in failing if p == part]
        for order in itertools.permutations("ABCDE"):
            left = inside
            for step, letter in enumerate(order, 1):
                gone = [i for i, fails in left if letter in fails]
                left = [(i, fails) for i, fails in left if letter not in fails]
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(letter in fails for _, fails in inside) - len(gone),
                    sum(fails == {letter} for _, fails in inside),
                    sum(labels.get(i, (0, 0))[0] for i in gone), sum(labels.get(i, (0, 0))[1] for i in gone)]
                by_filter[part, letter] = by_filter.get((part, letter), 0) + len(gone)
    got = {(r.part, r.filter_order, r.step): r for r in filter_audit.audit(docs, table).collect()}
    assert {key: [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost] for key, r in got.items()} == expected
    assert all(r.shapley == by_filter[part, order[step - 1]] for (part, order, step), r in got.items())
    assert filter_audit.audit(docs.limit(0), table).count() == 0


def test_one_of_equal_texts_passes_without_ids_and_among_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "t", "en"), (None, "t", "de"), (4, "t", "en"), (4, "t", "en"), (5, None, None)],
                                 "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(4, None, 1), (4, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = {(r.part, r.failed): (r.documents, r.good_lost, r.toxic_lost) for r in filter_audit.failure_counts(docs, labels).collect()}
    assert rows == {("en", 1): (1, 1, 1), ("en", 17): (2, 1, 1), ("de", 17): (1, 0, 0), ("", 1): (1, 0, 0)}


def _one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


@pytest.fixture(scope="module")
def short_walks():
    """Lets words of the tests' lengths be long ones."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(spelling, "LONG", 9)
        yield


@pytest.fixture(scope="module")
def vocabulary(short_walks):
    pick = random.Random(3)
    words = {"".join(pick.choices("abé", k=pick.randint(1, 7))) for _ in range(250)} | {"aaaa", "aaaaa", "aaaaaa", "ab" * 4, "ab" * 4 + "a", "ab" * 5}
    long = "".join(pick.choices("abcdefgh", k=90))
    words |= {long, long[1:], long[:-1], long[:40] + "x" + long[40:], long[:40] + "x" + long[41:], "x" + long[2:], long[:8], long[:9], long[:10]}
    return {word: pick.choice([2, 3, 25, 40, 300, 5000]) for word in sorted(words)}


def test_neighbours_are_all_words_one_edit_away(spark, vocabulary):
    words = spark.createDataFrame(list(vocabulary.items()), "word string, n long")
    got = {(r.word, r.near): (r.n, r.near_n) for r in spelling.neighbours(words, Steps(spark)).collect()}
    assert got == {(a, b): (vocabulary[a], vocabulary[b]) for a in vocabulary for b in vocabulary if _one_edit(a, b)}


def test_variants_follow_their_forms(spark, vocabulary):
    uses = (spark.createDataFrame([*vocabulary.items(), (None, 5), ("bbbbbbbbbb", 1)], "word string, n long")
            .select("word", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("form")))
    kept = {w: n for w, n in vocabulary.items() if len(w) >= 3}
    form = {}
    for word, n in kept.items():
        near = min(((-kept[v], v) for v in kept if _one_edit(word, v)), default=(0, None))
        form[word] = near[1] if -near[0] >= 10 * n else None

    def root(word):
        return root(form[word]) if form[word] else word
    got = {r.word: r for r in spelling.spelling_variants(uses, min_letters=3).collect()}
    assert {w: (r.n, r.form, r.root, r.n_near, r.form_n) for w, r in got.items()} == {
        w: (n, form[w], root(w), sum(_one_edit(w, v) for v in kept), kept.get(form[w])) for w, n in kept.items()}
    assert sum(r.root != r.form and r.form is not None for r in got.values()) > 5
    assert spelling.spelling_variants(uses.limit(0)).count() == 0


def test_letter_runs_are_whole_and_lower_only_ascii(spark):
    rows = spark.createDataFrame([("Straßen-ÉCOLES x×yzabc ABCDEF7abcdefg", "w"), (None, "w")], "text string, word string")
    assert [r[0] for r in rows.select(spelling.letter_runs("text", 6)).collect()] == [
        ["straßen", "Écoles", "x×yzabc", "abcdef", "abcdefg"], None]


def test_fingerprints_tell_shared_halves_from_other_texts(spark):
    pick = random.Random(5)
    texts = ["".join(pick.choices("abcdefghijklmnop  ", k=size)) for size in (60, 300, 2000, 9000, 600_000)]
    others = texts[1:] + ["".join(pick.choices("qrstuvwxyz ", k=400_000))]
    odd = [(None, "é"), ("", ""), ("short", "short"), ("a" * 500, "b" * 500)]
    rows = [(i, a, a[:len(a) - len(a) // 2] + b[:len(a) // 2], b) for i, (a, b) in enumerate(zip(texts, others, strict=True))]
    docs = spark.createDataFrame(rows + [(None, a, a, b) for a, b in odd] * 2, "doc_id long, text string, half string, other string")
    ranks = fingerprints.rarity_ranks(docs)
    made = fingerprints.with_fingerprints(docs, {"text": "a", "half": "b", "other": "c"}, ranks, ["doc_id"])
    got = made.select("doc_id", "a", fingerprints.likeness("a", "b").alias("b"), fingerprints.likeness("a", "c").alias("c")).collect()
    assert all(0.3 < r.b < 0.7 and r.c < 0.2 for r in got if r.doc_id is not None)
    assert [(r.b, r.c) for r in got if r.doc_id is None] == [(1, 0), (1, 1), (1, 1), (1, 0)] * 2
    assert fingerprints.with_fingerprints(docs.limit(0), {"text": "a"}, fingerprints.rarity_ranks(docs.limit(0)), []).count() == 0


def test_fingerprints_do_not_depend_on_neighbouring_texts(spark):
    text = "the quick brown fox jumps over the lazy dog 0123456789"
    levels = list(range(fingerprints.LEVELS))

    def made(*texts):
        rows = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
        return [r.a for r in fingerprints.with_fingerprints(rows, {"text": "a"}, levels, []).collect()]
    alone = made(text)[0]
    assert made("x" * 40, text, "", text[::-1], text)[1::3] == [alone, alone]
    assert made(text[::-1]) != [alone]
