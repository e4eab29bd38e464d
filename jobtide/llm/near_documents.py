"""Near-duplicate documents by circulant MinHash and exact Jaccard verification.

One permutation scatters a document's word shingles over a ring of 2^32
places; a second one, read from a start shifted by one place per coordinate,
orders them, and the least value is that coordinate.  So two permutations give
the whole signature.  Documents that agree in a band of it become candidates,
and only those whose full shingle sets overlap enough are linked.

Documents with equal sets are one class from the start.  In each bucket every
class is first compared with the bucket's smallest one, which joins groups of
copies of any size with one comparison per member.  The classes of a bucket
that are still apart are then compared with each other, so that no link
between different texts is lost; a bitmap of each set first rules out pairs that
differ in too many shingles, and never a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.components import connected_components
from jobtide.llm.tables import saved
from jobtide.llm.words import Words, blocks, mixed, sequences

SHINGLE_WORDS = 5
LEAST_PERCENT = 75  # of shared shingles among all shingles of two documents
# A pair at the threshold is missed with probability (1 - 0.75^4)^32, about 5 in a million.
BANDS, BAND_ROWS = 32, 4
PARITY_BITS = 2048  # in the bitmap of a set; it tells sets apart well up to about as many shingles


def shingle_sets(words: Words) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one none."""
    runs = sequences(words.hashes, SHINGLE_WORDS)
    for first, end in zip(words.rows[:-1].tolist(), words.rows[1:].tolist()):
        if end - first >= SHINGLE_WORDS:
            yield np.unique(runs[first:end - SHINGLE_WORDS + 1])
        else:
            yield sequences(words.hashes[first:end], end - first) if end > first else runs[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """Circulant MinHash of a non-empty set of 64-bit shingle hashes."""
    coordinates = BANDS * BAND_ROWS
    shifts = np.arange(coordinates, dtype=np.uint32)[:, None]
    least = np.full(coordinates, 0xFFFFFFFF, np.uint32)
    scattered = (mixed(shingles) >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(scattered), (1 << 17) // coordinates):
        places = scattered[start:start + (1 << 17) // coordinates] + shifts
        spare = places >> 16
        places ^= spare
        places *= np.uint32(0x7FEB352D)
        np.right_shift(places, 15, out=spare)
        places ^= spare
        places *= np.uint32(0x846CA68B)
        np.right_shift(places, 16, out=spare)
        places ^= spare
        np.minimum(least, places.min(axis=1), out=least)
    return least


_PLACES = mixed(np.arange(1, BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_BAND_NUMBERS = mixed(np.arange(1, BANDS + 1, dtype=np.uint64))


def _bands(coordinates: np.ndarray) -> np.ndarray:
    """One bucket number per band of the signature."""
    rows = coordinates.reshape(BANDS, BAND_ROWS).astype(np.uint64)
    return mixed((rows * _PLACES).sum(axis=1) + _BAND_NUMBERS)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, prints, bands = [], [], []
        for _, _, words in blocks(batch.column(1), fold_case=True):
            for shingles in shingle_sets(words):
                sizes.append(len(shingles))
                prints.append((int(shingles.sum()), int(mixed(shingles).sum())))
                bands.append(_bands(signature(shingles)) if len(shingles) else np.zeros(0, np.uint64))
        low, high = (pa.array(np.array(side, np.uint64).view(np.int64)) for side in (zip(*prints) if prints else ([], [])))
        ends = np.cumsum([0, *map(len, bands)]).astype(np.int32)
        values = np.concatenate([np.zeros(0, np.uint64), *bands]).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), low, high, pa.ListArray.from_arrays(ends, values)],
            ["doc_id", "n_shingles", "low", "high", "bands"])


def parities(shingles: np.ndarray) -> np.ndarray:
    """Bitmap of a set: each bit tells whether an odd number of its shingles fall there."""
    counts = np.bincount((mixed(shingles) % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits(counts.astype(np.uint8) & 1).view(np.int64)


def _mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bitmaps = [parities(shingles) for _, _, words in blocks(batch.column(1), fold_case=True)
                   for shingles in shingle_sets(words)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bitmaps, pa.list_(pa.int64()))], ["id", "bitmap"])


def may_link(least_percent: int) -> str:
    """SQL condition that the bitmaps of x and y leave a link possible.

    Shared shingles cancel out, so two bitmaps differ in at most as many bits
    as the sets differ in shingles: no link is ever ruled out.
    """
    differ = " + ".join(f"bit_count(x.bitmap[{i}] ^ y.bitmap[{i}])" for i in range(PARITY_BITS // 64))
    return f"({differ}) * {100 + least_percent} <= (x.n_shingles + y.n_shingles) * {100 - least_percent}"


def _linked(batches: Iterator[pa.RecordBatch], least_percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs (a, b) whose texts share enough shingles; equal neighbours in ``a`` are hashed once."""
    seen, left = None, None
    for batch in batches:
        keep = []
        others = (s for _, _, words in blocks(batch.column(3), fold_case=True) for s in shingle_sets(words))
        for a, text, right in zip(batch.column(0).to_pylist(), batch.column(1), others):
            if a != seen or left is None:
                seen, left = a, next(s for _, _, words in blocks(pa.array([text.as_py()], pa.string()), fold_case=True)
                                     for s in shingle_sets(words))
            shared = len(np.intersect1d(left, right, assume_unique=True))
            keep.append(100 * shared >= least_percent * (len(left) + len(right) - shared))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def verified(pairs: DataFrame, texts: DataFrame, least_percent: int) -> DataFrame:
    """The pairs (a, b) of ``pairs`` that are near-duplicates by their full ``texts(id, text)``."""
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("right"))
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("left"))
    return (pairs.join(right, "b").join(left, "a").select("a", "left", "b", "right")
            .mapInArrow(lambda batches: _linked(batches, least_percent), "a long, b long"))


def near_duplicates(docs: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: doc_id, n_shingles, component_id and kept.

    Shingles are the distinct runs of five words, A-Z lower-cased; a shorter
    text is one shingle, a null or blank one has none and links with nothing.
    A component is all documents reachable by links of at least
    ``least_percent`` shared shingles, named by its smallest doc_id, which is
    the one kept.  A null doc_id is a document of its own with no component,
    kept.  Rows of equal id share their component; other columns are ignored;
    an empty table gives an empty result.
    """
    documents = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = saved(documents.mapInArrow(
        _described, "doc_id long, n_shingles long, low long, high long, bands array<long>"), "described-documents")
    same = ["n_shingles", "low", "high"]
    full = described.where("n_shingles > 0 and doc_id is not null")
    classes = saved(full.groupBy(*same).agg(F.min(F.struct("doc_id", "bands")).alias("first"))
                    .select(*same, F.col("first.doc_id").alias("id"), "first.bands"), "document-classes")

    placed = classes.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = (placed.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last"))
              .where("first < last").select("bucket", "first"))
    placed = saved(placed.join(shared, "bucket"), "shared-buckets")
    near_size = f"100 * least(x.n_shingles, y.n_shingles) >= {least_percent} * greatest(x.n_shingles, y.n_shingles)"
    wanted = placed.select("id").distinct()
    texts = saved(documents.withColumnRenamed("doc_id", "id").join(wanted, "id"), "candidate-texts")

    stars = placed.where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    links = saved(verified(stars, texts, least_percent), "verified-links")
    roots = saved(connected_components(links), "star-components")

    rooted = (placed.join(roots, "id", "left").withColumn("root", F.coalesce("component_id", "id"))
              .select("bucket", "first", "id", "n_shingles", "root"))
    apart = (rooted.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"))
             .where("low < high").select("bucket"))
    rooted = saved(rooted.join(apart, "bucket"), "open-buckets")
    bitmaps = saved(texts.join(rooted.select("id").distinct(), "id").select("id", "text")
                    .mapInArrow(_mapped, "id long, bitmap array<long>"), "shingle-bitmaps")
    rooted = rooted.join(bitmaps, "id")
    rest = (rooted.alias("x").join(rooted.alias("y"), "bucket")
            .where(f"x.root < y.root and x.id <> x.first and y.id <> y.first and {near_size} and {may_link(least_percent)}")
            .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())
    links = links.union(verified(rest, texts, least_percent))

    component = connected_components(links)
    members = classes.join(component, "id", "left").select(*same, F.coalesce("component_id", "id").alias("component_id"))
    return (described.join(members, same, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
