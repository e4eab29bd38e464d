"""Exact token counts of documents of any length.

Ordinary texts are encoded whole.  A huge text is cut into overlapping chunks,
encoded with offsets and spliced: in the overlap both neighbours know where
their tokens and pre-tokens begin, and where both begin a pre-token at the same
character, the tokenizer has no memory of what came before, so the left count
up to there and the right count from there on add up to the whole text's.
Neighbours that share no such place are encoded again as one chunk with an
overlap twice as wide, if need be up to the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from jobtide.llm.encoding import default_tokenizer, encoder, tokenizer

HUGE_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10


def _beginnings(encoding: Encoding, at: int) -> tuple[np.ndarray, np.ndarray]:
    """Characters of the text where a pre-token begins, and the number of tokens before each.

    Every special token counts as a pre-token of its own.
    """
    words = np.array([-1 - i if w is None else w for i, w in enumerate(encoding.word_ids)], np.int64)
    starts = np.array([start for start, _ in encoding.offsets], np.int64).reshape(-1)
    first = np.flatnonzero(np.diff(words, prepend=np.iinfo(np.int64).min) != 0)
    # A character split over several pre-tokens is no place to cut.
    places, tokens, times = np.unique(starts[first], return_index=True, return_counts=True)
    return places[times == 1] + at, first[tokens[times == 1]]


def spliced_count(text: str, by: Tokenizer, chunk: int = HUGE_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of ``text``, from overlapping chunks of ``chunk`` characters."""
    guard = max([len(t.content) for t in by.get_added_tokens_decoder().values()], default=0) + 2
    overlap = min(max(overlap, 2 * guard), chunk // 2)
    spans = [(at, min(at + chunk, len(text))) for at in range(0, max(len(text) - overlap, 1), chunk - overlap)]
    total, skipped = 0, 0  # tokens before the current chunk's splice; its own tokens before that
    start, end = spans[0]
    left = by.encode(text[start:end], add_special_tokens=False)
    for next_start, next_end in spans[1:]:  # only two neighbouring chunks are held at a time
        right = by.encode(text[next_start:next_end], add_special_tokens=False)
        left_places, left_tokens = _beginnings(left, start)
        right_places, right_tokens = _beginnings(right, next_start)
        shared, i, j = np.intersect1d(left_places, right_places, assume_unique=True, return_indices=True)
        # Near the left chunk's end its last tokens may be cut short, and the right
        # chunk's first ones may be the rest of something longer.
        safe = np.flatnonzero((shared > next_start + guard) & (shared < end - guard) & (left_tokens[i] >= skipped))
        if len(safe):
            total += int(left_tokens[i[safe[-1]]]) - skipped
            skipped, start, end, left = int(right_tokens[j[safe[-1]]]), next_start, next_end, right
        elif next_end == len(text) or next_end - start > 4 * chunk:
            # The rest in one wider splice, from the last proven place on.
            rest = text[_place_of(left, start, skipped):]
            wider = len(rest) if 2 * overlap >= len(rest) // 2 else 4 * max(chunk, overlap)
            return total + (len(by.encode(rest, add_special_tokens=False)) if wider >= len(rest)
                            else spliced_count(rest, by, wider, 4 * overlap))
        else:
            end = next_end
            left = by.encode(text[start:end], add_special_tokens=False)
    return total + len(left) - skipped


def _place_of(encoding: Encoding, at: int, token: int) -> int:
    return at + (encoding.offsets[token][0] if token else 0)


def _counted(batches: Iterator[pa.RecordBatch], path: str, huge: int, overlap: int) -> Iterator[pa.RecordBatch]:
    encode, by = encoder(path), tokenizer(path)
    for batch in batches:
        sizes, counts = [], []
        for text in batch.column(1):
            text = text.as_py() or ""
            sizes.append(len(text.encode()))
            counts.append(len(encode.ids(text)) if len(text) <= huge else spliced_count(text, by, huge, overlap))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())],
            ["doc_id", "n_bytes", "n_tokens"])


def token_counts(docs: DataFrame, tokenizer_path: str | None = None, limit: int = 512, *,
                 huge_chars: int = HUGE_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: UTF-8 bytes, tokens, and whether they exceed ``limit``.

    A null text is empty and has no tokens.  Other columns are ignored,
    repeated rows are counted each, and an empty table gives an empty result.
    The count is that of the tokenizer's own library without added special
    tokens.
    """
    count = partial(_counted, path=tokenizer_path or default_tokenizer(), huge=huge_chars, overlap=overlap_chars)
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
