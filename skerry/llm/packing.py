"""Pack tokenised documents into training sequences with the minimum bin slack heuristic.

Each document is split into as many full sequences as possible, and the remainder goes into a pool.
Each packed sequence starts with the longest pooled piece, then a bitset subset sum over the piece
lengths finds the multiset that best fills the remaining capacity (Gupta and Ho 1999; Fleszar and
Hindi 2002). Each task packs its own bounded pool, so tokens are never shuffled.
"""

from bisect import bisect_right
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skerry.llm.encoding import TOKEN_ID, Encoder
from skerry.llm.texts import clean_text
from skerry.llm.vocabularies import read_tokenizer

POOL_SEQUENCES = 2048
"""A task packs its pool once the pool has enough tokens for this many sequences."""

_OUTPUT_ROWS = 256
_SEQUENCE_IDS_PER_TASK = 2**32


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: Any
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` token ids and the remainder."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_id: int,
    max_slack: float = 0.01,
) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``(doc_id, start, length, ids, doc_tokens, sequence_id, offset)``.
    ``eos_id`` is appended to each document, and every token belongs to exactly one piece. ``ids``
    stores token ids as little-endian 32-bit integers. The pieces of a sequence are contiguous from
    offset 0. Sequence ids are unique but not consecutive.

    Pieces that cannot be packed to within ``max_slack`` (a fraction of the capacity) are
    concatenated and split, so only a task's last sequence can need more padding. With
    ``max_slack=1``, a document that fits in one sequence is never split. Among pieces of equal
    length, the later row is placed first.

    A null or empty text produces only ``eos_id``. Duplicate rows and null ids are packed normally.
    The layout depends on input partitioning and row order; if a retry could change either, write
    the result before shuffling it.
    """
    if capacity < 1 or not 0 <= max_slack <= 1:
        raise ValueError("capacity must be positive and max_slack between 0 and 1")
    texts = docs.select("doc_id", clean_text("text").alias("text"))
    schema = StructType.fromDDL(
        f"doc_id {texts.dtypes[0][1]}, start bigint, length bigint, ids binary, "
        "doc_tokens bigint, sequence_id bigint, offset bigint"
    )
    encoder = Encoder(read_tokenizer(tokenizer_path))

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _encode_documents(batches, encoder, eos_id)
        rows = _iter_piece_rows(pack(documents, capacity, int(max_slack * capacity)))
        while batch_rows := list(islice(rows, _OUTPUT_ROWS)):
            yield pa.record_batch(
                list(zip(*batch_rows)), schema=to_arrow_schema(schema)
            )

    return texts.mapInArrow(pack_partition, schema)


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Concatenate each sequence's pieces and pad the result to ``capacity``.

    Returns ``(sequence_id, n_tokens, ids)``. Sequences with a power-of-two length are not padded.
    """
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padding = lit(np.array([pad_id], TOKEN_ID).tobytes())
    return sequences.withColumn(
        "ids", rpad("ids", (padded_length * TOKEN_ID.itemsize).cast("int"), padding)
    )


def pack(
    documents: Iterable[Piece], capacity: int, slack: int
) -> Iterator[list[Piece]]:
    """Yield packed sequences; all but the last are within ``slack`` tokens of ``capacity``."""
    pool, pool_tokens = [], 0
    for piece in documents:
        while len(piece.ids) > capacity:
            head, piece = piece.split(capacity)
            yield [head]
        # Copy the slice, since a view would keep the entire document in memory.
        pool.append(piece._replace(ids=piece.ids.copy()))
        pool_tokens += len(piece.ids)
        if pool_tokens >= POOL_SEQUENCES * capacity:
            pool = yield from _drain_pool(pool, capacity, slack)
            pool_tokens = _total_tokens(pool)
    if last_sequence := (yield from _drain_pool(pool, capacity, slack)):
        yield last_sequence


def plan_sequences(
    lengths: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield ``(multiset of lengths, repeat count)`` pairs covering the ``lengths`` histogram."""
    length_counts = Counter(lengths)
    sorted_lengths = sorted(lengths)
    while sorted_lengths:
        longest = sorted_lengths[-1]
        length_counts[longest] -= 1
        pattern = find_best_fill(length_counts, sorted_lengths, capacity - longest)
        length_counts[longest] += 1
        pattern[longest] += 1
        n_repeats = min(
            length_counts[length] // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            length_counts[length] -= n_repeats * count
            if not length_counts[length]:
                del sorted_lengths[bisect_right(sorted_lengths, length) - 1]
        yield pattern, n_repeats


def find_best_fill(
    length_counts: Mapping[int, int], sorted_lengths: Sequence[int], room: int
) -> Counter:
    """Return the multiset of available lengths with the largest sum not exceeding ``room``.

    Bit ``s`` of the bitset is set if the lengths tried so far can sum to ``s``. Long pieces are
    tried first, which saves short pieces for the gaps that only they can fill.
    """
    mask, reachable, history = (2 << room) - 1, 1, []
    for length in reversed(sorted_lengths[: bisect_right(sorted_lengths, room)]):
        history.append((length, reachable))
        for _ in range(min(length_counts[length], room // length)):
            reachable |= (reachable << length) & mask
        if reachable >> room:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            total -= length
            selected[length] += 1
    return selected


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, eos_id: int
) -> Iterator[Piece]:
    eos = np.array([eos_id], TOKEN_ID)
    pending_doc_ids = deque()

    def extract_texts(batch: pa.RecordBatch) -> pa.Array:
        pending_doc_ids.extend(batch["doc_id"].to_pylist())
        return batch["text"]

    for ids in encoder.encode(map(extract_texts, batches)):
        yield Piece(
            pending_doc_ids.popleft(), len(ids) + 1, 0, np.concatenate([ids, eos])
        )


def _drain_pool(pool: list[Piece], capacity: int, slack: int) -> Iterator[list[Piece]]:
    """Yield sequences within ``slack`` tokens of ``capacity`` and return the leftover pieces."""
    by_length, unpacked_pieces = defaultdict(list), []
    for piece in pool:
        by_length[len(piece.ids)].append(piece)
    length_counts = {length: len(pieces) for length, pieces in by_length.items()}
    for pattern, n_repeats in plan_sequences(length_counts, capacity):
        for _ in range(n_repeats):
            sequence = [by_length[length].pop() for length in pattern.elements()]
            if _total_tokens(sequence) >= capacity - slack:
                yield sequence
            else:
                unpacked_pieces += sequence

    sequence, room = [], capacity
    for piece in unpacked_pieces:
        if len(piece.ids) >= room:
            head, piece = piece.split(room)
            yield [*sequence, head]
            sequence, room = [], capacity
        if len(piece.ids):
            sequence.append(piece)
            room -= len(piece.ids)
    return sequence


def _total_tokens(pieces: Iterable[Piece]) -> int:
    return sum(len(piece.ids) for piece in pieces)


def _iter_piece_rows(sequences: Iterable[list[Piece]]) -> Iterator[tuple]:
    first_id = TaskContext.get().partitionId() * _SEQUENCE_IDS_PER_TASK
    for sequence_id, sequence in enumerate(sequences, first_id):
        offset = 0
        for doc_id, doc_tokens, start, ids in sequence:
            yield doc_id, start, len(
                ids
            ), ids.tobytes(), doc_tokens, sequence_id, offset
            offset += len(ids)
