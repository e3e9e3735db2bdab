"""Task-local step of the Jaccard similarity join: compare the sets within one bounded tile.

Each set is hashed into a bitmap. Every bit that differs between two bitmaps implies at least one
differing shingle, so a popcount gives an upper bound on the overlap (Sandes et al. 2020). Only
pairs that pass this filter are intersected, and a tile returns one row per set, not per pair.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skerry.llm.texts import (
    IndexedTexts,
    lengths_to_bounds,
    get_string_buffers,
    expand_words,
    segment_sums,
)


def link_tile(threshold: Fraction, tile: pa.Table, count_all_links: bool) -> pa.Table:
    """Return ``(doc_id, root, n_links)`` per linked set, with one ``root`` per connected component.

    If ``count_all_links`` is false, sets already in the same component are not compared.
    """
    tile = tile.take(
        pc.sort_indices(pc.binary_length(tile["shingles"]))
    ).combine_chunks()
    copies = tile["copies"].to_numpy()
    roots = np.arange(tile.num_rows)
    n_links = np.zeros(tile.num_rows, np.int64)
    for row, matches in _links(
        tile.to_batches()[0], threshold, None if count_all_links else roots
    ):
        n_links[row] += copies[matches].sum()
        n_links[matches] += copies[row]
        if (roots[matches] != roots[row]).any():
            roots[np.isin(roots, roots[matches])] = roots[row]
    linked_rows = np.flatnonzero(n_links)
    ids = tile["doc_id"]
    return pa.table(
        {
            "doc_id": ids.take(linked_rows),
            "root": ids.take(roots[linked_rows]),
            "n_links": n_links[linked_rows],
        }
    )


def _links(
    tile: pa.RecordBatch, threshold: Fraction, roots: np.ndarray | None
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row with the later rows similar to it, for the pairs assigned to this tile.

    If ``roots`` is given, pairs with the same root are skipped. The caller keeps it up to date.
    """
    numerator, denominator = threshold.as_integer_ratio()
    data, offsets = get_string_buffers(tile["shingles"])
    shingles = data.view(np.uint64)
    sizes = np.diff(offsets).astype(np.int64) // 8
    row_indices = np.repeat(np.arange(len(sizes)), sizes)
    band_end = 2 ** tile["band"][0].as_py()
    bitmaps = _build_row_bitsets(
        len(sizes), row_indices, (shingles % (4 * band_end)).view(np.int64)
    )
    earlier_groups = _earlier_group_bitmasks(tile["earlier_pivots"])
    block = tile["block"].to_numpy()
    is_diagonal = tile["low"][0] == tile["high"][0]
    deltas = _MajorityDeltas(shingles, row_indices, len(sizes))

    def filter_similar(
        row: int, candidates: np.ndarray, distances: np.ndarray
    ) -> np.ndarray:
        total_size = sizes[row] + sizes[candidates]
        overlap = (total_size - distances) // 2
        return candidates[denominator * overlap >= numerator * (total_size - overlap)]

    candidate_ends = np.searchsorted(
        sizes, sizes * denominator // numerator, side="right"
    )
    for row in np.flatnonzero(sizes[:-1] < band_end):
        candidates = np.arange(row + 1, candidate_ends[row])
        candidates = candidates[is_diagonal | (block[candidates] != block[row])]
        if roots is not None:
            candidates = candidates[roots[candidates] != roots[row]]
        word_indices = np.flatnonzero(earlier_groups[row])
        candidates = candidates[
            ~(
                earlier_groups[candidates[:, None], word_indices]
                & earlier_groups[row, word_indices]
            ).any(axis=1)
        ]
        min_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[row]).sum(
            axis=1, dtype=np.int64
        )
        candidates = filter_similar(row, candidates, min_distances)
        if len(candidates):
            yield row, filter_similar(
                row, candidates, deltas.distances(row, candidates)
            )


class _MajorityDeltas:
    """Stores each set as its sorted symmetric difference from the tile's majority shingles.

    The distance between two sets equals that between their deltas, and near-duplicates have small
    deltas.
    """

    def __init__(self, shingles: np.ndarray, row_indices: np.ndarray, n_sets: int):
        _, codes, frequencies = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        row_offsets = np.arange(n_sets) * len(frequencies)
        majority = row_offsets[:, None] + np.flatnonzero(2 * frequencies > n_sets)
        deltas = np.setxor1d(
            row_offsets[row_indices] + codes, majority.ravel(), assume_unique=True
        )
        delta_rows, self._numbers = np.divmod(deltas, len(frequencies))
        self._offsets = lengths_to_bounds(np.bincount(delta_rows, minlength=n_sets))

    def distances(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the exact symmetric difference size between ``row`` and each candidate."""
        row_delta = self._numbers[self._offsets[row] : self._offsets[row + 1]]
        indexed_candidates = IndexedTexts(candidates, np.arange(len(candidates) + 1))
        candidate_deltas, bounds = expand_words(
            indexed_candidates, self._numbers, self._offsets
        )
        is_shared = (
            np.append(row_delta, -1)[np.searchsorted(row_delta, candidate_deltas)]
            == candidate_deltas
        )
        return (
            len(row_delta)
            + np.diff(bounds)
            - 2 * segment_sums(is_shared.astype(np.int64), bounds)
        )


def _earlier_group_bitmasks(pivots: pa.ListArray) -> np.ndarray:
    """Build each row's earlier-group bitmask. A pair is compared only in its first shared group."""
    codes = pc.dictionary_encode(pivots.flatten()).indices.to_numpy()
    return _build_row_bitsets(
        len(pivots), pivots.value_parent_indices().to_numpy(), codes
    )


def _build_row_bitsets(n_rows: int, rows: np.ndarray, bits: np.ndarray) -> np.ndarray:
    bitsets = np.zeros((n_rows, bits.max(initial=0) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets.ravel(), rows * bitsets.shape[1] + bits // 64, 1 << np.uint64(bits % 64)
    )
    return bitsets
