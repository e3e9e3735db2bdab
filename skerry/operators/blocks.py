"""Partition-local graph contraction: collapse size-bounded blocks of edges into clusters.

Both entry points emit ``(*by, node, cluster, lowest, kept, opens_block)``. ``lowest`` is the
minimum known id in the cluster, ``kept`` flags the rows retained at this level, and
``opens_block`` is true for exactly one row per collapsed block.

Edges are merged into a block one chunk at a time and then discarded. The block stores only nodes
and their cluster assignments, and is flushed when these reach ``block_bytes``. Hash tables use many
times the memory of their values, so they are only built over a single chunk.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

_PIECE_BYTES = 2 * 2**20

# Cluster ids can be long and are repeated for every member, so build output in small batches.
_OUTPUT_BATCH_ROWS = 10_000

_VARIABLE_LENGTH_TYPES = (
    pa.string(),
    pa.large_string(),
    pa.binary(),
    pa.large_binary(),
)

# Fibonacci hashing, with several times as many slots as there are ids in a chunk.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_BITMAP_BITS = 21


def collapse_edges(
    edges: Batches, by: Sequence[str], seed: int, block_bytes: int
) -> Batches:
    """Contract a partition of edges into one row per node per block."""
    block = _Block(by)
    for table in _coalesce_batches(edges, block_bytes):
        for chunk in _pieces(table):
            block.add(chunk, _concat_columns(chunk, "src", "dst"))
            if block.nbytes >= block_bytes:
                yield from block.drain(seed)
    yield from block.drain(seed)


def collapse_ties(
    members: Batches, by: Sequence[str], seed: int, block_bytes: int
) -> Batches:
    """Merge clusters that share a node. The partition must be sorted by node.

    Keeps the first row per node. Each subsequent row links its cluster to the previous row's.
    """
    block, carryover = _Block(by), []
    for table in _coalesce_batches(members, block_bytes):
        for chunk in _pieces(table):
            yield from _emit_kept_rows_and_links(
                pa.concat_tables([*carryover, chunk]), len(carryover), block
            )
            carryover = [chunk.slice(chunk.num_rows - 1)]
            if block.nbytes >= block_bytes:
                yield from block.drain(seed)
    yield from block.drain(seed)


class _DictionaryEncoder:
    """Incremental dictionary encoder that assigns zero-based codes to distinct values."""

    def __init__(self):
        self.values = pa.chunked_array([], pa.null())

    def add(self, column: pa.ChunkedArray) -> np.ndarray:
        """Return the code for each value, assigning the next available codes to unseen values."""
        distinct, local_codes = _dictionary_encode(column)
        global_codes = np.full(len(distinct), -1, dtype=np.int32)
        if len(self.values):
            for existing_codes, indices in _find_matching_indices(
                self.values, distinct
            ):
                global_codes[indices] = existing_codes
        unseen = np.flatnonzero(global_codes < 0)
        if len(unseen):
            global_codes[unseen] = len(self.values) + np.arange(len(unseen))
            self.values = pa.chunked_array([*self.values.chunks, distinct.take(unseen)])
        return global_codes[local_codes]

    def take(self, codes: np.ndarray) -> pa.Array:
        """Decode ``codes`` to their original values."""
        if self.values.num_chunks > 1:
            self.values = pa.chunked_array([self.values.combine_chunks()])
            _release_memory()
        return self.values.chunk(0).take(codes)


class _Block:
    """Union-find state that maps each node added so far to its cluster root."""

    def __init__(self, by: Sequence[str]):
        self.by = by
        self._clear()

    @property
    def nbytes(self) -> int:
        arrays = [self.roots, self.ids.values, *self.lowest, *self.lowest_at]
        arrays += [
            encoder.values for encoders in self.groups.values() for encoder in encoders
        ]
        return sum(array.nbytes for array in arrays)

    def add(self, edges: pa.Table, lowest: pa.ChunkedArray) -> None:
        """Merge a chunk of edges. ``lowest`` has a value for each ``src``, then each ``dst``."""
        endpoints = self.ids.add(_concat_columns(edges, "src", "dst"))
        for name, (group_encoder, pair_encoder) in self.groups.items():
            group_codes = np.tile(group_encoder.add(edges[name]), 2).astype(np.int64)
            endpoints = pair_encoder.add(
                pa.chunked_array([group_codes * 2**32 + endpoints])
            )
        new_nodes = np.arange(len(self.roots), endpoints.max() + 1, dtype=np.int32)
        self.roots = np.concatenate([self.roots, new_nodes])

        old_roots, endpoints = _encode_integers(self.roots[endpoints])
        assignments = _label_components(*np.split(endpoints, 2), n_nodes=len(old_roots))
        new_roots = old_roots[_representative_indices(assignments)]
        self.roots[old_roots] = new_roots[assignments]
        for start in range(0, len(self.roots), _OUTPUT_BATCH_ROWS):
            roots = self.roots[start : start + _OUTPUT_BATCH_ROWS]
            roots[:] = self.roots.take(roots)
        self.lowest.append(_min_by_group(lowest, assignments[endpoints]))
        self.lowest_at.append(new_roots)

    def drain(self, seed: int) -> Batches:
        """Emit one row per node, then reset the block."""
        if len(self.roots):
            _release_memory()
            yield from self._members(seed)
        self._clear()
        _release_memory()

    def _clear(self) -> None:
        self.ids = _DictionaryEncoder()
        # Per grouping column: encoders for its values and for (value, preceding key) code pairs.
        self.groups = {
            name: (_DictionaryEncoder(), _DictionaryEncoder()) for name in self.by
        }
        self.roots = np.empty(0, dtype=np.int32)
        # Per chunk: each cluster's minimum value and a representative node of that cluster.
        self.lowest, self.lowest_at = [], []

    def _members(self, seed: int) -> Batches:
        assignments = _number_trees(self.roots)
        min_ids = _min_by_group(
            pa.chunked_array(self.lowest), assignments[np.concatenate(self.lowest_at)]
        )
        del self.roots, self.lowest, self.lowest_at
        cluster_ids = self._nodes(self._drawn_members(assignments, seed))["node"]
        for codes in _output_ranges(assignments, cluster_ids, min_ids):
            clusters = assignments[codes]
            members = (
                self._nodes(codes)
                .append_column("cluster", cluster_ids.take(clusters))
                .append_column("lowest", min_ids.take(clusters))
            )
            yield from _to_flagged_batches(
                members, kept=False, opens_block=codes[0] == 0
            )

    def _nodes(self, codes: np.ndarray) -> pa.Table:
        """Decode node codes into a ``(*by, node)`` table."""
        columns = {}
        for name, (group_encoder, pair_encoder) in reversed(self.groups.items()):
            group_codes, codes = np.divmod(pair_encoder.take(codes).to_numpy(), 2**32)
            columns[name] = group_encoder.take(group_codes)
        return pa.table({**columns, "node": self.ids.take(codes)}).select(
            [*self.by, "node"]
        )

    def _drawn_members(self, assignments: np.ndarray, seed: int) -> np.ndarray:
        """Return the code of the member with the minimum seeded hash in each cluster."""
        min_hashes = np.full(
            assignments.max() + 1, np.iinfo(np.uint64).max, dtype=np.uint64
        )
        representatives = np.empty(len(min_hashes), dtype=np.int32)
        for codes in _batch_ranges(len(assignments)):
            clusters = assignments[codes]
            hashes = _hash_ids(self._nodes(codes)["node"], seed)
            np.minimum.at(min_hashes, clusters, hashes)
            is_min = hashes == min_hashes[clusters]
            representatives[clusters[is_min]] = codes[is_min]
        return representatives


def _emit_kept_rows_and_links(
    rows: pa.Table, n_carryover: int, block: _Block
) -> Batches:
    keys = (_dictionary_encode(rows[column])[1] for column in (*block.by, "node"))
    is_first = np.logical_or.reduce([_run_start_mask(key) for key in keys])
    first_rows = rows.slice(n_carryover).filter(is_first[n_carryover:])
    yield from _to_flagged_batches(first_rows, kept=True, opens_block=False)

    dup_indices = np.flatnonzero(~is_first).astype(np.int32)
    if len(dup_indices):
        edges = (
            rows.select([*block.by, "cluster"])
            .take(dup_indices)
            .rename_columns({"cluster": "src"})
        )
        edges = edges.append_column("dst", rows["cluster"].take(dup_indices - 1))
        block.add(
            edges, rows["lowest"].take(np.concatenate([dup_indices, dup_indices - 1]))
        )


def _coalesce_batches(batches: Batches, block_bytes: int) -> Iterator[pa.Table]:
    """Combine batches up to the chunk and block size limits, with at least one batch per table."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        if buffer and buffered_bytes + batch.nbytes > min(block_bytes, _PIECE_BYTES):
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pieces(rows: pa.Table) -> Iterator[pa.Table]:
    rows_per_chunk = max(1, rows.num_rows * _PIECE_BYTES // rows.nbytes)
    for start in range(0, rows.num_rows, rows_per_chunk):
        yield rows.slice(start, rows_per_chunk)


def _batch_ranges(n_rows: int) -> Iterator[np.ndarray]:
    for start in range(0, n_rows, _OUTPUT_BATCH_ROWS):
        yield np.arange(start, min(start + _OUTPUT_BATCH_ROWS, n_rows))


def _output_ranges(assignments: np.ndarray, *labels: pa.Array) -> Iterator[np.ndarray]:
    """Yield node ranges whose repeated cluster ``labels`` fit in roughly ``_PIECE_BYTES``."""
    lengths = [
        pc.binary_length(label).to_numpy()
        for label in labels
        if label.type in _VARIABLE_LENGTH_TYPES
    ]
    for codes in _batch_ranges(len(assignments)):
        row_bytes = np.zeros(len(codes), dtype=np.int64)
        for length in lengths:
            row_bytes += length[assignments[codes]]
        yield from np.split(
            codes, np.flatnonzero(np.diff(np.cumsum(row_bytes) // _PIECE_BYTES)) + 1
        )


def _release_memory() -> None:
    """Release unused memory from Arrow's pool, where it is unavailable to NumPy."""
    pa.default_memory_pool().release_unused()


def _label_components(left: np.ndarray, right: np.ndarray, n_nodes: int) -> np.ndarray:
    """Assign zero-based connected component labels using tree hooking and pointer jumping."""
    parent = np.arange(n_nodes, dtype=np.int32)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return _number_trees(parent)


def _number_trees(roots: np.ndarray) -> np.ndarray:
    is_root = roots == np.arange(len(roots), dtype=np.int32)
    return (np.cumsum(is_root, dtype=np.int32) - 1)[roots]


def _representative_indices(codes: np.ndarray) -> np.ndarray:
    """Return the index of one occurrence of each zero-based code."""
    indices = np.empty(codes.max() + 1, dtype=np.int32)
    indices[codes] = np.arange(len(codes), dtype=np.int32)
    return indices


def _hash_ids(ids: pa.ChunkedArray, seed: int) -> np.ndarray:
    """Return a seeded hash of each id that is deterministic across tasks."""
    if pa.types.is_string(ids.type) or pa.types.is_large_string(ids.type):
        # Spark strings may contain invalid UTF-8, which Python would fail to decode.
        ids = ids.cast(pa.large_binary())
    return hash_array(hash_array(ids.to_numpy(), categorize=False) + seed)


def _dictionary_encode(column: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values (sorted for non-null integers) and each row's index into them."""
    column = column.combine_chunks()
    if _is_non_null_integer_array(column):
        distinct, codes = _encode_integers(column.to_numpy())
        return pa.array(distinct), codes
    encoded = pc.dictionary_encode(column, null_encoding="encode")
    return encoded.dictionary, encoded.indices.to_numpy()


def _encode_integers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(values)
    sorted_values = values[order]
    is_run_start = _run_start_mask(sorted_values)
    codes = np.empty(len(values), dtype=np.int32)
    codes[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return sorted_values[is_run_start], codes


def _find_matching_indices(
    values: pa.ChunkedArray, distinct: pa.Array
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield matching indices into ``values`` and ``distinct`` (from :func:`_dictionary_encode`)."""
    if not (
        _is_non_null_integer_array(values) and _is_non_null_integer_array(distinct)
    ):
        indices = pc.index_in(values, value_set=distinct)
        yield np.flatnonzero(
            indices.is_valid().to_numpy()
        ), indices.drop_null().to_numpy()
        return

    # Few values match, and a bitmap prefilter rejects most others faster than a binary search.
    bitmap = np.zeros(2**_BITMAP_BITS, dtype=bool)
    sorted_keys, start = distinct.to_numpy(), 0
    bitmap[_hash_slots(sorted_keys)] = True
    for chunk in (chunk.to_numpy() for chunk in values.chunks):
        candidates = np.flatnonzero(bitmap.take(_hash_slots(chunk)))
        indices = np.searchsorted(sorted_keys, chunk[candidates])
        is_match = sorted_keys.take(indices, mode="clip") == chunk[candidates]
        yield start + candidates[is_match], indices[is_match]
        start += len(chunk)


def _is_non_null_integer_array(values: pa.Array | pa.ChunkedArray) -> bool:
    return pa.types.is_integer(values.type) and not values.null_count


def _hash_slots(integers: np.ndarray) -> np.ndarray:
    slots = integers.astype(np.uint64)
    slots *= _GOLDEN_RATIO
    slots >>= np.uint64(64 - _BITMAP_BITS)
    return slots.view(np.int64)


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]])


def _min_by_group(values: pa.ChunkedArray, groups: np.ndarray) -> pa.Array:
    """Return the minimum value of each group, ordered by group index."""
    if pa.types.is_integer(values.type):
        dtype = values.type.to_pandas_dtype()
        min_values = np.full(groups.max() + 1, np.iinfo(dtype).max, dtype=dtype)
        offset = 0
        for chunk in values.chunks:
            np.minimum.at(
                min_values, groups[offset : offset + len(chunk)], chunk.to_numpy()
            )
            offset += len(chunk)
        return pa.array(min_values)
    values = values.combine_chunks()
    order = pc.sort_indices(values)
    ranks = pa.chunked_array([np.arange(len(values), dtype=np.int32)])
    return values.take(order.take(_min_by_group(ranks, groups[order.to_numpy()])))


def _concat_columns(table: pa.Table, first: str, second: str) -> pa.ChunkedArray:
    return pa.chunked_array(table[first].chunks + table[second].chunks)


def _to_flagged_batches(rows: pa.Table, kept: bool, opens_block: bool) -> Batches:
    is_first = np.arange(rows.num_rows) == 0
    rows = rows.append_column("kept", pa.array(np.full(rows.num_rows, kept)))
    return rows.append_column(
        "opens_block", pa.array(is_first & opens_block)
    ).to_batches()
