"""Document quality from line labels by a linear-chain conditional random field.

Every line is good or bad.  Its evidence is what the line and its two
neighbours look like (letters, symbols, repeated words and lines), and the
chain prefers neighbours of the same kind.  Forward-backward gives each line's
probability of being good; a document's quality is their mean, weighted by
line length.  The field is fitted on a bounded sample of labelled documents,
each of whose lines takes the document's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.samples import HELD_OUT, labelled_sample
from jobtide.llm.words import Words, blocks, mixed

SAMPLE_DOCUMENTS = 5_000
THRESHOLD = 0.3
STEPS = 150


def _bytes_in(characters: str) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[list(characters.encode())] = 1
    return table


_KINDS = [_bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes_in("0123456789"), _bytes_in("!?"), _bytes_in(".,;:'\""),
          _bytes_in("|#*=_~^<>{}[]()\\/@$%&+-`"), _bytes_in(" \t")]


@dataclass
class Lines:
    """Lines of a block of texts: text ``i`` owns lines ``rows[i]:rows[i + 1]``, at least one."""

    features: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray


def lines_of(words: Words) -> Lines:
    """The lines of each text and what they and their neighbours look like."""
    data, offsets = words.data, words.offsets
    breaks = np.flatnonzero(data == ord("\n"))
    rows = np.arange(len(offsets)) + np.searchsorted(breaks, offsets)
    starts, ends = np.empty((2, rows[-1]), np.int64)
    first, last = np.zeros((2, rows[-1]), bool)
    first[rows[:-1]] = last[rows[1:] - 1] = True
    starts[first], starts[~first] = offsets[:-1], breaks + 1
    ends[last], ends[~last] = offsets[1:], breaks
    lengths = ends - starts

    def per_line(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
        return total[high] - total[low]

    word_low, word_high = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    count = np.maximum(word_high - word_low, 1)
    near = np.zeros(len(words.hashes), np.int64)
    for back in (1, 2, 3):
        near[back:] |= words.hashes[back:] == words.hashes[:-back]
    keys = mixed(per_line(words.hashes, word_low, word_high) + np.repeat(np.arange(len(offsets) - 1), np.diff(rows)).astype(np.uint64))
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    shares = [per_line(kind[data], starts, ends) / np.maximum(lengths, 1) for kind in _KINDS]
    own = np.stack([*shares, per_line(near, word_low, word_high) / count, (times[which] > 1) & (lengths > 0),
                    np.minimum(lengths / count / 10, 3), np.log1p(lengths) / 5, lengths == 0], axis=1)
    edge = np.zeros((1, own.shape[1]))
    before, after = np.concatenate([edge, own[:-1]]), np.concatenate([own[1:], edge])
    before[first], after[last] = 0, 0
    features = np.concatenate([own, before, after, first[:, None], last[:, None], np.ones((len(own), 1))], axis=1)
    return Lines(features, lengths, rows)


def forward_backward(evidence: np.ndarray, rows: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and the expected transitions of all chains.

    ``evidence`` is each line's log-odds of being good by itself; ``change``
    has the log-weights of the transitions [from, to], with 1 for good.
    """
    order = np.argsort(-np.diff(rows), kind="stable")
    first, count = rows[:-1][order], np.diff(rows)[order]
    own = np.stack([np.ones(len(evidence)), np.exp(np.clip(evidence, -30, 30))], axis=1)
    own /= own.sum(axis=1, keepdims=True)
    step = np.exp(change)
    forward, backward, expected = own.copy(), np.ones_like(own), np.zeros((2, 2))
    alive = [int(np.searchsorted(-count, -t, "left")) for t in range(int(count.max(initial=0)))]
    for t, n in enumerate(alive):
        at = first[:n] + t
        if t:
            forward[at] = own[at] * (forward[at - 1] @ step)
        forward[at] /= forward[at].sum(axis=1, keepdims=True)
    for t, n in reversed(list(enumerate(alive))[1:]):
        at = first[:n] + t
        ahead = own[at] * backward[at]
        pair = forward[at - 1][:, :, None] * step * ahead[:, None, :]
        expected += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        behind = ahead @ step.T
        backward[at - 1] = behind / behind.sum(axis=1, keepdims=True)
    good = forward * backward
    return good[:, 1] / good.sum(axis=1), expected


@dataclass
class Field:
    """Weights of the evidence, after scaling, and of the transitions."""

    weights: np.ndarray
    change: np.ndarray

    def document_scores(self, lines: Lines) -> np.ndarray:
        good, _ = forward_backward(lines.features @ self.weights, lines.rows, self.change)
        weight = np.maximum(lines.lengths, 1)
        return np.add.reduceat(good * weight, lines.rows[:-1]) / np.add.reduceat(weight, lines.rows[:-1])


def fit(features: np.ndarray, rows: np.ndarray, labels: np.ndarray, steps: int = STEPS) -> Field:
    """Most likely field for texts all of whose lines carry the text's label (1: good), by Adam.

    Without examples of both labels every line is undecided.
    """
    weights, change = np.zeros(features.shape[1]), np.zeros((2, 2))
    if len(np.unique(labels)) < 2:
        return Field(weights, change)
    count = np.diff(rows)
    truth = np.repeat(labels, count).astype(float)
    # Each document counts alike, however long, and so does each label.
    weight = np.repeat(np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())) / count, count) / len(labels)
    scale = features.std(axis=0)
    scale[scale == 0] = 1
    scaled = features / scale
    seen = np.diag([float((count - 1)[labels == y].sum()) for y in (0, 1)])
    state = np.zeros((2, len(weights) + 4))
    for step in range(1, steps + 1):
        good, expected = forward_backward(scaled @ weights, rows, change)
        slope = np.concatenate([scaled.T @ ((truth - good) * weight) - 1e-4 * weights,
                                ((seen - expected) / max(seen.sum(), 1) - 1e-1 * change).ravel()])
        state[0] = 0.9 * state[0] + 0.1 * slope
        state[1] = 0.99 * state[1] + 0.01 * slope ** 2
        move = 0.1 * state[0] / (1 - 0.9 ** step) / (np.sqrt(state[1] / (1 - 0.99 ** step)) + 1e-9)
        weights, change = weights + move[:-4], change + move[-4:].reshape(2, 2)
    return Field(weights / scale, change)


def _looked_at(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [lines.features[a:b].astype(np.float32).ravel() for lines in _lines(batch.column(0))
                 for a, b in zip(lines.rows[:-1], lines.rows[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float32())), batch.column(1)], ["features", "label"])


def _lines(texts: pa.Array) -> Iterator[Lines]:
    for _, _, words in blocks(texts):
        yield lines_of(words)


def _scored(batches: Iterator[pa.RecordBatch], field: Field) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [field.document_scores(lines) for lines in _lines(batch.column(1))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.concatenate([np.zeros(0), *scores]))], ["doc_id", "score"])


def _good(batches: Iterator[pa.RecordBatch], field: Field, threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = np.concatenate([np.zeros(0), *map(field.document_scores, _lines(batch.column("text")))])
        yield batch.filter(pa.array(scores >= threshold))


def good_documents(docs: DataFrame, field: Field, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` scores at least ``threshold``."""
    return docs.mapInArrow(partial(_good, field=field, threshold=threshold), docs.schema)


def fit_on(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Field:
    """The field fitted on at most ``sample`` documents labelled in ``labels(doc_id, quality)``."""
    rows = (labelled_sample(docs, labels, "quality", sample).select("text", "label")
            .mapInArrow(_looked_at, "features array<float>, label int").toPandas())
    width = next(_lines(pa.array([""]))).features.shape[1]
    features = np.concatenate([np.zeros(0), *rows["features"]]).reshape(-1, width)
    counts = np.concatenate([[0], np.cumsum([len(f) // width for f in rows["features"]])]).astype(np.int64)
    return fit(features, counts, rows["label"].to_numpy())


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, *,
                   sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: doc_id, held_out, score and predicted.

    The score, from 0 to 1, is the share of the text in good lines; an empty
    or null text is one empty line.  ``labels(doc_id, quality)`` teaches from
    at most ``sample`` documents outside the held-out fold (crc32 of the id,
    modulo 5, is 0); null labels are ignored, and without both labels every
    score is 0.5.  Other columns are ignored, repeated rows are scored each,
    and an empty table gives an empty result.
    """
    field = fit_on(docs, labels, sample)
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(partial(_scored, field=field), "doc_id long, score double")
            .select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
