"""Vector searches against brute force, classifiers on held-out rows, URL rules on examples made up here."""

import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest

from jobtide.llm import line_quality, near_vectors, nearest, toxicity, url_rules
from pyspark.sql import functions as F

SCHEMA = "vec_id long, embedding array<float>, label int"


def _vectors():
    random = np.random.default_rng(2)
    centres = random.standard_normal((40, 16))
    near = centres[random.integers(0, 40, 300)] + 0.3 * random.standard_normal((300, 16))
    rows = [*near, near[0], near[0], np.zeros(16), np.full(16, np.nan), np.full(16, np.inf)]
    return [(i, [float(x) for x in v], i % 3) for i, v in enumerate(np.array(rows, np.float32))] + [
        (305, None, 0), (306, [1.0, None] + [0.0] * 14, 0)]


@pytest.mark.parametrize("sample", [16_384, 24])  # too few to fit all leaves
def test_near_vectors_match_all_pairs(spark, monkeypatch, sample):
    monkeypatch.setattr(near_vectors, "SAMPLE_VECTORS", sample)
    monkeypatch.setattr(near_vectors, "LEAF_VECTORS", 40)
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", 50)
    got = near_vectors.near_duplicates(spark.createDataFrame(_vectors(), SCHEMA)).toPandas().set_index("vec_id").sort_index()
    x = np.array([v for _, v, _ in _vectors()[:302]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= 0.9) & ~np.eye(302, dtype=bool)
    assert (got["n_links"][:302] <= links.sum(axis=1)).all()
    assert got["n_links"].sum() >= 0.98 * links.sum() > 0
    assert got["kept"][302:].all() and (got["n_links"][302:] == 0).all()
    root = np.arange(302)
    for _ in root:  # the smallest id moves along the links
        root = np.where(links, root, 302).min(axis=1).clip(max=root)
    if got["n_links"].sum() == links.sum():
        assert (got["component_id"][:302] == root).all()
    assert near_vectors.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_leaves_stay_small_beyond_the_sample():
    random = np.random.default_rng(5)
    vectors = random.standard_normal((20_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tree = near_vectors.forest(vectors[:64], len(vectors), 1, 0.99)[0]
    rows, leaves = tree.leaves(vectors)
    assert tree.depth == 3 and tree.levels == 5
    assert set(rows) == set(range(len(vectors)))
    sizes = np.bincount(leaves)  # with those spilt over from next door; planes fitted on few vectors lie off the middle
    assert np.median(sizes) < 2 * near_vectors.LEAF_VECTORS and sizes.max() < 6 * near_vectors.LEAF_VECTORS


@pytest.mark.parametrize("block", [16_384, 60])
def test_nearest_vectors_are_exact(spark, monkeypatch, block):
    monkeypatch.setattr(nearest, "VECTOR_BLOCK", block)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", block)
    rows = _vectors()
    got = nearest.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0).collect()
    x = np.floor(np.array([v for _, v, _ in rows[:303]]) * 256).astype(int)
    for query in range(0, 303, 50):
        scores = x @ x[query]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != query)[:5]
        assert [(-r.score, r.vec_id) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == query] == best
    assert nearest.nearest(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


@pytest.mark.parametrize("cells", [2, 7, 256])
def test_coarse_cells_lose_no_neighbour(monkeypatch, cells):
    monkeypatch.setattr(nearest, "CELLS", cells)
    random = np.random.default_rng(cells)
    vectors = np.floor(40 * random.standard_normal((500, 6))).astype(np.int64)
    vectors[100:250], vectors[7], vectors[8] = vectors[0], 0, 10 ** 6  # copies, a query that all tie for, an outlier
    ids = random.permutation(500)
    filed = [nearest.cells_of(column) for column in vectors.T]
    low, high = (np.array([column[side][column[0]] for column in filed]) for side in (1, 2))
    assert (low <= vectors.T).all() and (vectors.T <= high).all()
    rows, found, highest = nearest.promising(vectors[:50].astype(float), ids[:50], ids, low, high, 5)
    scores = vectors[:50] @ vectors.T
    assert (highest >= scores[rows, found]).all()
    for row in range(50):
        best = [i for i in np.lexsort((ids, -scores[row])) if i != row][:5]
        assert set(best) <= set(found[rows == row])
    assert (rows == 7).sum() == 5


def test_classifiers_on_held_out_rows(spark):
    docs, labels = (spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    for score, label, least, recall in ((line_quality.quality_scores, "quality", 0.97, 0.97),
                                        (toxicity.toxicity_scores, "toxic", 0.97, 0.8)):
        rows = score(docs, labels).join(labels, "doc_id").where("held_out").toPandas()
        assert (rows["predicted"] == rows[label]).mean() >= least
        found = rows["predicted"] == 1  # most rows have the other toxicity label, so accuracy alone says little
        assert (rows[label][found] == 1).mean() >= 0.9 and found[rows[label] == 1].mean() >= recall
        empty = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
        assert all(r.score == 0.5 for r in score(empty, labels.limit(0)).collect())


def test_signs_and_long_texts_do_not_hide_words(spark):
    random_words = random.Random(3)
    filler = [f"w{i}" for i in range(400)]
    texts = [" ".join(random_words.choices(filler, k=30)) for _ in range(300)]
    rows = [(i, t + (" nasty" if i % 2 else "")) for i, t in enumerate(texts)]  # made up: "nasty" marks the label
    odd = [(1000, "***NASTY!!!"), (1001, " ".join(texts * 20) + " (nasty)"), (1002, " ".join(texts * 20)), (None, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert got[1000] == got[1001] == 1 and got[1002] == got[None] == 0


def test_url_rules(spark):
    urls = {"https://WWW.Example.org/es/1": ("block", "example.org/es/"), "http://example.org/en/12?x": ("block", "example.org/en/1"),
            "http://a.org/en": ("allow", "org/"), "http://a.org?q=/": ("allow", None), "http://org.com/de/": ("block", "com/de/"),
            "a.com/de/": ("allow", None), "http://notexample.org/es/": ("allow", "org/")}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*urls, None])], "page_id long, url string, host string")
    got = {r.page_id: (r.verdict, r.rule) for r in url_rules.judge(pages, support=0.9).collect()}
    assert got == dict(enumerate([*urls.values(), ("allow", None)]))


def test_mined_rules_match_all_token_sets(spark):
    pick = random.Random(8)
    urls = [f"http://{pick.choice('ab')}.{host}/{pick.choice(['x', 'y'])}/{pick.choice(['p', 'q/r'])}"
            for host in ("yes.org", "no.org", "other.net") for _ in range(60)]
    urls = [u.replace("/x/p", "/x/bad") if "no.org" in u else u for u in urls] + ["http://a.other.net/x/bad"] * 5
    rules = [("allow", "yes.org/"), ("block", "no.org/")]
    rows = url_rules.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules, support=0.1, confidence=0.7).collect()
    tokens = [frozenset([f"h{t}" for t in u.split("/")[2].split(".")] + u.split("/")[3:]) for u in urls]
    sets = Counter((frozenset(some), "allow" if "yes" in u else "block") for u, t in zip(urls, tokens, strict=True) if "other" not in u
                   for size in range(1, len(t) + 1) for some in itertools.combinations(sorted(t), size))
    assert len(rows) == len(urls)
    for row in (r for r in rows if "other" in r.host):
        found = [(n / (n + sets[some, {"allow": "block", "block": "allow"}[verdict]]), n, verdict)
                 for (some, verdict), n in sets.items() if some <= tokens[row.page_id] and n >= 0.1 * 120]
        found = [f for f in found if f[0] >= 0.7]
        top = {verdict for share, n, verdict in found if (share, n) == max(found)[:2]}
        assert row.verdict in (top or {"allow"}) and (row.mined_rule is None) == (not top)
    assert {r.verdict for r in rows if "other" in r.host} == {"allow", "block"}


def test_many_pages_of_one_long_url_are_mined_quickly(spark):
    long = "http://a.org/" + "/".join(f"part{i}x" for i in range(40))
    urls = [long] * 1000 + [f"http://b{i}.net/part1x" for i in range(50)] + ["http://c.org/"] * 20
    urls += ["http://d.org/" + "/".join(f"level{i}x" for i in range(depth)) for depth in range(30) for _ in range(5)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert {r.verdict for r in url_rules.judge(pages, [("block", "org/")]).where("host like '%.net'").collect()} == {"block"}
    assert url_rules.judge(pages.limit(0)).count() == 0


def test_grown_patterns_match_all_token_sets(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "BASKET", 2)
    test_mined_rules_match_all_token_sets(spark)


def test_rare_tokens_of_long_urls_decide(spark):
    # made up: nested folders on sites of both kinds; only the last part of the deepest pages tells them apart
    folders = ["/".join(f"level{i}x" for i in range(depth)) for depth in range(1, 30)]
    urls = [f"http://{site}/{path}" for site in ("yes.org", "no.org") for path in folders]
    urls += [f"http://yes.org/{folders[-1]}/good", f"http://no.org/{folders[-1]}/bad", "http://other.net/good", "http://other.net/bad"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_rules.judge(pages, [("allow", "yes.org/"), ("block", "no.org/")], otherwise="none").where("host = 'other.net'").collect()
    assert {r.path: r.verdict for r in rows} == {"/good": "allow", "/bad": "block"}
