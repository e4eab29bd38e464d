"""Document operators against brute force, on texts made up for the tests."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobtide.llm import mixing, near_documents, packing, repeated_text, token_counts

SCHEMA = "doc_id long, text string, source string, n_shingles string"  # the last clashes with a result's name


def _texts():
    pick = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    base = [pick.choice(words) for _ in range(120)]
    texts = [None, "", " \n\t", "one two", "One TWO", "é  <|endoftext|> 日本", " ".join(base), " ".join(base), " ".join(base).upper()]
    for changes in (1, 2, 3, 4, 5, 6, 8, 12, 30):
        near = list(base)
        for at in pick.sample(range(120), changes):
            near[at] = pick.choice(words)
        texts.append("\n".join(near))
    return texts + [" ".join(pick.choice(words) for _ in range(n)) for n in (4, 5, 12, 13, 14, 400)] + [" ".join(base[20:60])]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, ("a", "b", None)[i % 3], "x") for i, t in enumerate(_texts())], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_duplicates_match_all_pairs(docs, none):
    sets = [_shingles(t) for t in _texts()]
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_documents.near_duplicates(docs).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}
    assert near_documents.near_duplicates(none).count() == 0


def test_bitmaps_differ_no_more_than_their_sets():
    numbers = np.random.default_rng(3)
    for size in (0, 1, 50, 3000, 20000):
        shared = numbers.integers(0, 2**63, size, np.uint64)
        left, right = (np.unique(np.append(shared, numbers.integers(0, 2**63, size // 5 + 1, np.uint64))) for _ in "xy")
        differ = np.bitwise_count((near_documents.parities(left) ^ near_documents.parities(right)).view(np.uint64)).sum()
        assert 0 < differ <= len(np.setxor1d(left, right))


@pytest.mark.parametrize("common", [1, 2000])
def test_repeated_windows_match_brute_force(docs, none, monkeypatch, common):
    monkeypatch.setattr(repeated_text, "COMMON_TEXTS", common)
    first, expected = {}, {}
    for i, text in enumerate(_texts()):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at:at + 13]), i) < i:
                gone.update(range(at, at + 13))
        kept = b" ".join(w for at, w in enumerate(words) if at not in gone)
        expected[i] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    summary, _ = repeated_text.remove_repeats(docs)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in summary.collect()} == expected
    assert repeated_text.remove_repeats(none)[0].count() == 0


def test_repeated_rows_are_not_multiplied(spark):
    early, late = (" ".join(f"{kind}{i}" for i in range(30)) for kind in "ab")
    rows = [(1, early), (2, f"{early} x"), (2, f"{early} x"), (2, late), (3, f"y {late}"), (None, early), (None, early)]
    summary, changed = repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in summary.collect()) == [
        (0, 30, 0), (0, 30, 0), (1, 30, 0), (2, 30, 0), (2, 31, 30), (2, 31, 30), (3, 31, 30)]
    assert sorted(map(tuple, changed.select("doc_id", "kept_text").collect())) == [(2, "x"), (3, "y")]


def _tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_token_counts_match_the_library(docs, none):
    by = _tokenizer()
    expected = {i: (len((t or "").encode()), len(by.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(_texts())}
    for huge in (1 << 16, 200):
        got = token_counts.token_counts(docs, huge_chars=huge, overlap_chars=40).collect()
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in got} == expected
    assert token_counts.token_counts(none).count() == 0


def test_spliced_counts_of_awkward_texts():
    by, pick = _tokenizer(), random.Random(5)
    parts = ["a", "b ", "  ", "\n", "é", "日本", "😀", "<|endoftext|>", "<|end", "12", "!!", "'ll", "word ", "x" * 30]
    for _ in range(300):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 260)))
        assert token_counts.spliced_count(text, by, 80, 20) == len(by.encode(text, add_special_tokens=False).ids)


def test_packing_round_trip(docs, none):
    by, texts = _tokenizer(), _texts()
    rows = packing.pack(docs, room=64).toPandas()
    assert (rows["ids"].map(zlib.crc32) == rows["ids_crc32"]).all()
    for i, own in rows.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*by.encode(texts[i] or "", add_special_tokens=False).ids, 0]
        assert (own["length"].iloc[1:] == 64).all()
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]] and own["length"].sum() <= 64
    assert packing.pack(none).count() == 0


def test_many_pieces_nearly_fill_their_sequences():
    lengths = np.random.default_rng(3).integers(1, 2049, 20_000)
    sequence, offset = packing.best_two_fit(lengths, 2048)
    assert sequence.max() + 1 <= 1.005 * lengths.sum() / 2048
    assert (offset + lengths <= 2048).all()


def test_source_mix_meets_its_targets(spark, none):
    rows = [(i, "w " * (i % 7), ("a", "b", "c", None)[min(i % 10, 3)], "x") for i in range(4000)]
    taken = mixing.mix(spark.createDataFrame(rows, SCHEMA)).toPandas()
    again = mixing.mix(spark.createDataFrame(rows[::-1], SCHEMA).repartition(5)).toPandas()
    words = taken["size"] * taken["slots"].map(len)
    assert taken["slots"].map(len).max() <= 2
    assert abs(taken.groupby("source", dropna=False)["target"].first().sum() - 1.5 * taken["size"].sum()) < 1e-6
    by_source = words.groupby(taken["source"].fillna("none")).sum()
    target = taken["target"].groupby(taken["source"].fillna("none")).first()
    assert ((by_source - target).abs() <= 8).all()
    assert again.set_index("doc_id")["slots"].map(list).to_dict() == taken.set_index("doc_id")["slots"].map(list).to_dict()
    assert mixing.mix(none).count() == 0


def test_source_mix_takes_tiny_sources_beside_a_huge_one(spark):
    sizes = [("huge", 3_000_000)] * 400 + [(f"tiny {n}", 10) for n in range(12) for _ in range(20)]
    rows = [(i, source, size) for i, (source, size) in enumerate(sizes)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words long").withColumn("text", F.lit(None).cast("string"))
    taken = mixing.mix(docs, size=F.col("words")).toPandas()
    words = (taken["size"] * taken["slots"].map(len)).groupby(taken["source"]).sum()
    by_source = taken.groupby("source")
    assert ((words - by_source["target"].first()).abs() <= by_source["size"].max() / 2).all()
    assert (words.drop("huge") == 400).all()
