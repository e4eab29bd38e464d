"""Toxicity by logistic regression over hashed word n-grams, fitted with FTRL-proximal.

A text is the set of its words, their stems, word pairs, and pairs with one
word between them, each hashed to one of 2^20 places.  Words are runs of
letters and digits, so punctuation around a word does not hide it.  FTRL-proximal gives every place its
own learning rate and keeps weights at zero until the evidence exceeds the L1
penalty, so what is sent to the tasks is a few hundred weights, however large
the corpus.  Fitting reads a bounded sample of labelled documents, one by one,
in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.samples import HELD_OUT, labelled_sample
from jobtide.llm.words import Words, blocks, mixed, sequences, text_bytes

SAMPLE_DOCUMENTS = 20_000
PLACES = 1 << 20
THRESHOLD = 0.5
BIAS = PLACES  # the place after all others
RATE, SMOOTHING, L1, L2, EPOCHS = 1.0, 1.0, 5.0, 0.1, 4
STEM_BYTES = 6
_SKIP = np.uint64(0x9E3779B97F4A7C15)
_PLAIN = np.array([b if b >= 128 or chr(b).isalnum() else 0x20 for b in range(256)], np.uint8)  # ASCII signs are spaces
_LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)


def plain_words(texts: pa.Array) -> Iterator[tuple[int, int, Words]]:
    """Blocks of a text column's words, without signs and upper case."""
    data, offsets = text_bytes(texts)
    plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(_PLAIN[data]))
    return blocks(plain, fold_case=True)


def stems(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(word, hash of its first bytes) of all words that are long enough."""
    long = np.flatnonzero(words.ends - words.starts >= STEM_BYTES)
    hashes = np.zeros(len(long), np.uint64)
    for place in range(STEM_BYTES):
        hashes = hashes << np.uint64(8) | _LOWER[words.data[words.starts[long] + place]]
    return long, mixed(hashes)


def places_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, place) of every word, stem, word pair and skip pair of a block; a text may repeat a place."""
    owner = np.repeat(np.arange(len(words.rows) - 1), np.diff(words.rows))
    long, stem = stems(words)
    texts, places = [owner, owner[long]], [words.hashes, stem]
    for gap, hashes in ((1, sequences(words.hashes, 2)), (2, mixed(words.hashes[:-2] * _SKIP + words.hashes[2:]))):
        inside = owner[:-gap] == owner[gap:]
        texts.append(owner[:-gap][inside])
        places.append(hashes[inside])
    return np.concatenate(texts), (np.concatenate(places) % np.uint64(PLACES)).astype(np.int64)


def fit(examples: list[tuple[np.ndarray, int]], epochs: int = EPOCHS) -> np.ndarray:
    """Weights of all places from (distinct places, label) examples, by FTRL-proximal."""
    z, n = np.zeros((2, PLACES + 1))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        free = np.abs(z[at]) > L1
        return np.where(free, (np.sign(z[at]) * L1 - z[at]) / ((SMOOTHING + np.sqrt(n[at])) / RATE + L2), 0)

    for _ in range(epochs):
        for places, label in examples:
            at = np.append(places, BIAS)
            own = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(own.sum(), -35, 35))) - label
            before = np.sqrt(n[at])
            n[at] += slope * slope
            z[at] += slope - (np.sqrt(n[at]) - before) / RATE * own
    return weights(slice(None))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct places of every text, at most 2^20 however long it is."""
    for batch in batches:
        examples = []
        for first, end, words in plain_words(batch.column(1)):
            texts, places = places_of(words)
            order = np.argsort(texts, kind="stable")
            cuts = np.searchsorted(texts[order], np.arange(1, end - first))
            examples += [np.unique(own).astype(np.int32) for own in np.split(places[order], cuts)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(examples, pa.list_(pa.int32())), batch.column(2)], ["doc_id", "places", "label"])


def _fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = [(places.values.to_numpy(), label.as_py()) for batch in batches
                for places, label in zip(batch.column(0), batch.column(1))]
    weights = fit(examples)
    kept = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(weights[kept])], ["place", "weight"])


def fit_on(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> tuple[np.ndarray, np.ndarray]:
    """(places, weights) that are not zero, from at most ``sample`` documents labelled in ``labels(doc_id, toxic)``."""
    rows = (labelled_sample(docs, labels, "toxic", sample).select("doc_id", "text", "label")
            .mapInArrow(_hashed, "doc_id long, places array<int>, label int").repartition(1)
            .sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "places").select("places", "label")
            .mapInArrow(_fitted, "place long, weight double").toPandas())
    return rows["place"].to_numpy(np.int64), rows["weight"].to_numpy(float)


def _scored(batches: Iterator[pa.RecordBatch], places: np.ndarray, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    table = np.zeros(PLACES + 1)
    table[places] = weights
    telling = table != 0
    for batch in batches:
        sums = [np.zeros(0)]
        for first, end, words in plain_words(batch.column(1)):
            texts, found = places_of(words)
            known = telling[found]
            distinct = np.unique(texts[known] * PLACES + found[known])
            sums.append(np.bincount(distinct // PLACES, table[distinct % PLACES], end - first) + table[BIAS])
        scores = 1 / (1 + np.exp(-np.clip(np.concatenate(sums), -35, 35)))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, *,
                    sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: doc_id, held_out, score and predicted.

    The score is the probability of label 1; a null or empty text gets that of
    a text without words.  ``labels(doc_id, toxic)`` teaches from at most
    ``sample`` documents outside the held-out fold (crc32 of the id, modulo 5,
    is 0); null labels are ignored, and without labels every score is 0.5.
    Other columns are ignored, repeated rows are scored each, and an empty
    table gives an empty result.
    """
    places, weights = fit_on(docs, labels, sample)
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(partial(_scored, places=places, weights=weights), "doc_id long, score double")
            .select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
