"""Word shingling and blocking keys. Any two similar sets are guaranteed to share a key.

A *size band* contains all set sizes with the same bit length, and a pair belongs to the band of its
smaller set. Within a band, shingles are hashed into a fixed number of buckets. Two sets that differ
in at most ``d`` shingles differ in at most ``d`` buckets, so under any global ordering their first
``d + 1`` buckets have one in common (Deng et al. 2015; Chaudhuri et al. 2006). These prefix buckets
are a set's blocking keys. Buckets with many rare shingles sort first, so unrelated texts, and texts
that only share boilerplate, rarely become candidate pairs.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame

from skerry.llm.texts import clean_text, hash_words, index_slices, runs

BANDS = 64
"""Number of size bands; a key's band is ``key % BANDS``."""

_WHITE_SPACE = " \t\n\v\f\r"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The frequency sketch has a fixed shape: 8 MiB of counters, shuffled as one row per stripe.
_STRIPES, _STRIPE_COUNTERS = 256, 4096
_COUNTERS = _STRIPES * _STRIPE_COUNTERS


def shingle_sets(texts: pa.Array, width: int) -> Iterator[list[np.ndarray]]:
    """Yield each text's sorted, distinct 64-bit shingle hashes, as one list per slice of texts.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``width`` words produces one shingle, and a text with no words produces none.
    """
    splitter = partial(runs, belongs=lambda character: character not in _WHITE_SPACE)
    for dictionary, (codes, bounds) in index_slices(texts, splitter):
        word_hashes = hash_words(pc.ascii_lower(dictionary))
        # Zero-pad each text so that short texts still produce one full-width shingle.
        lengths, pad_offsets = np.diff(bounds), np.arange(len(bounds)) * width
        padded = np.zeros(len(codes) + pad_offsets[-1] + width, np.uint64)
        padded[np.arange(len(codes)) + np.repeat(pad_offsets[:-1], lengths)] = (
            word_hashes[codes]
        )
        hashes = padded[:-width].copy()
        for shift in range(1, width):
            hashes *= _HASH_MULTIPLIER
            hashes += padded[shift : shift - width]
        hashes = hash_array(hashes)
        counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
        yield [
            _sorted_distinct(hashes[start : start + count])
            for start, count in zip(bounds + pad_offsets, counts)
        ]


def shingle_rarity(docs: DataFrame, width: int) -> np.ndarray:
    """Build a corpus frequency sketch and weight each counter from 1 (common) to 255 (rare)."""
    schema = "stripe bigint, counts binary"
    stripes = (
        docs.select(clean_text("text"))
        .mapInArrow(partial(_count_shingles, width), schema)
        .repartition("stripe")
        .mapInArrow(_sum_stripes, schema)
    )
    counts = np.zeros((_STRIPES, _STRIPE_COUNTERS))
    for row in stripes.toArrow().to_pylist():
        counts[row["stripe"]] = np.frombuffer(row["counts"], np.int64)
    median = np.median(counts)
    noise = math.sqrt(median) + 1
    excess = np.maximum(counts.ravel() - median, 0)
    return (1 + 254 * noise / (noise + excess)).astype(np.uint8)


@dataclass(frozen=True)
class KeyScheme:
    """Blocking keys for a Jaccard threshold. ``rarity`` affects candidate count, never recall."""

    threshold: Fraction
    rarity: np.ndarray

    def keys(self, sets: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return each set's keys for every band that could hold a similar set no larger than it."""
        rows_by_band = defaultdict(list)
        for row, size in enumerate(map(len, sets)):
            min_band = max(1, math.ceil(size * self.threshold).bit_length())
            for band in range(min_band, size.bit_length() + 1):
                rows_by_band[band].append(row)
        keys_by_row = [[np.empty(0, np.int64)] for _ in sets]
        for band, rows in rows_by_band.items():
            for row, keys in zip(
                rows, self._keys_in_band([sets[row] for row in rows], band)
            ):
                keys_by_row[row].append(keys)
        return [np.concatenate(keys) for keys in keys_by_row]

    def _keys_in_band(self, sets: list[np.ndarray], band: int) -> list[np.ndarray]:
        max_size = 2**band - 1
        max_keys = self._n_keys(max_size)
        shape = len(sets), 2 * max_keys
        shingles, sizes = np.concatenate(sets), [len(shingles) for shingles in sets]
        bucket_ids = np.repeat(np.arange(len(sets)) * shape[1], sizes)
        bucket_ids += ((shingles >> 32) * shape[1] >> 32).view(np.int64)

        bucket_hashes = np.tile(
            np.arange(shape[1], dtype=np.uint64) * _HASH_MULTIPLIER, len(sets)
        )
        np.add.at(bucket_hashes, bucket_ids, shingles)
        rarity = np.bincount(
            bucket_ids, self.rarity[_counter_index(shingles)], len(bucket_hashes)
        )
        rarity = np.minimum(rarity, 2**16 - 1).astype(np.uint16).reshape(shape)
        prefix_buckets = np.argsort(~rarity, axis=1, kind="stable")[:, :max_keys]
        keys = np.take_along_axis(
            bucket_hashes.reshape(shape), prefix_buckets, axis=1
        ).view(np.int64)
        keys = keys & -BANDS | band
        return [
            row[: self._n_keys(min(size, max_size))] for row, size in zip(keys, sizes)
        ]

    def _n_keys(self, smaller_size: int) -> int:
        """Return the maximum symmetric difference size of two similar sets, plus one."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return smaller_size * (denominator - numerator) // numerator + 1


def _sorted_distinct(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    duplicate_indices = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
    return (
        np.delete(sorted_hashes, duplicate_indices)
        if len(duplicate_indices)
        else sorted_hashes
    )


def _counter_index(shingles: np.ndarray) -> np.ndarray:
    return (shingles & (_COUNTERS - 1)).view(np.int64)


def _count_shingles(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_COUNTERS, np.int64)
    for batch in batches:
        for sets in shingle_sets(batch.column(0), width):
            np.add.at(counts, _counter_index(np.concatenate(sets)), 1)
    yield from _stripe_rows(enumerate(counts.reshape(_STRIPES, -1)))


def _sum_stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(int)
    for batch in batches:
        for stripe, counts in zip(batch["stripe"].to_pylist(), batch["counts"]):
            totals[stripe] += np.frombuffer(counts.as_buffer(), np.int64)
    yield from _stripe_rows(totals.items())


def _stripe_rows(stripes: Iterable[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    rows = [
        {"stripe": stripe, "counts": counts.tobytes()}
        for stripe, counts in stripes
        if counts.any()
    ]
    if rows:
        yield pa.RecordBatch.from_pylist(rows)
