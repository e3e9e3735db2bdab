"""Tests that sequence packing preserves every token and finds optimal subset sums."""

import json
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skerry.llm import packing, queries
from skerry.llm.encoding import Encoder
from skerry.llm.packing import (
    Piece,
    assemble_sequences,
    find_best_fill,
    pack,
    pack_documents,
)
from skerry.llm.texts import SLICES_PER_INDEX
from skerry.llm.vocabularies import (
    encodes_chunks_independently,
    read_tokenizer,
    vocabulary_path,
)
from tests.helpers import table_rows
from tests.llm.corpora import edge_case_texts, doc_table, generate_text

VOCABULARY_PATH = vocabulary_path(queries.PACKING_TOKENIZER)
TOKENIZERS = [
    read_tokenizer(VOCABULARY_PATH),
    read_tokenizer(vocabulary_path(queries.COUNTING_TOKENIZER)),
]
ENCODERS = [Encoder(tokenizer) for tokenizer in TOKENIZERS]


def ids_of(text: str | None, tokenizer: Tokenizer = TOKENIZERS[0]) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def make_documents(lengths) -> list[Piece]:
    return [
        Piece(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]


def get_sequence_lengths(pieces) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    return list(sequence_lengths.values())


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(edge_case_texts | st.text(), max_size=4))
def test_distinct_word_encoding_matches_tokenizer(texts):
    for tokenizer, encoder in zip(TOKENIZERS, ENCODERS):
        encoded = encoder.encode([pa.array(texts, pa.string())])
        assert [ids.tolist() for ids in encoded] == [
            ids_of(text, tokenizer) for text in texts
        ]


def test_encodes_batches_spanning_multiple_word_indexes():
    texts = [generate_text(seed % 7, seed) for seed in range(2 * SLICES_PER_INDEX + 1)]
    encoded = ENCODERS[0].encode(pa.array([text]) for text in texts)
    assert [ids.tolist() for ids in encoded] == list(map(ids_of, texts))


def test_cross_word_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(TOKENIZERS[1].to_str())
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    tokenizer = Tokenizer.from_str(json.dumps(config))
    assert not encodes_chunks_independently(tokenizer)
    (ids,) = Encoder(tokenizer).encode([pa.array(["a b"])])
    assert ids.tolist() == ids_of("c", tokenizer)


@settings(deadline=None, database=None)
@given(lengths=st.lists(st.integers(1, 30), max_size=9), room=st.integers(0, 60))
def test_best_fill_matches_brute_force_subset_sum(lengths, room):
    selected = find_best_fill(Counter(lengths), sorted(set(lengths)), room)
    subsets = (
        subset
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    assert selected <= Counter(lengths)
    assert sum(selected.elements()) == max(
        total for total in map(sum, subsets) if total <= room
    )


def test_finds_perfect_packing_missed_by_first_fit():
    sequences = list(
        pack(make_documents([5, 4, 3, 3, 3, 2] * 3), capacity=10, slack=10)
    )
    assert [sum(len(piece.ids) for piece in sequence) for sequence in sequences] == [
        10
    ] * 6
    assert sum(map(len, sequences)) == 18


@settings(deadline=None, database=None)
@given(lengths=st.lists(st.integers(1, 50), max_size=40), slack=st.integers(0, 16))
def test_small_pools_pack_each_token_once_within_slack(lengths, slack):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(packing, "POOL_SEQUENCES", 3)
        sequences = list(pack(make_documents(lengths), 16, slack))
    sizes = [sum(len(piece.ids) for piece in sequence) for sequence in sequences]
    assert all(size <= 16 for size in sizes) and all(
        size >= 16 - slack for size in sizes[:-1]
    )
    pieces = [piece for sequence in sequences for piece in sequence]
    assert all(piece.ids[0] == piece.start for piece in pieces)
    assert sorted(
        (piece.doc_id, token_id) for piece in pieces for token_id in piece.ids
    ) == [
        (doc_id, token_id)
        for doc_id, length in enumerate(lengths)
        for token_id in range(length)
    ]


def test_edge_case_rows_round_trip(spark):
    docs = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (4, generate_text(30_000, 0)),
        (5, "a <|endoftext|> É"),
    ]
    docs += [(n, generate_text(n, n)) for n in range(6, 40)]
    pieces_df = pack_documents(
        doc_table(spark, [*docs, (3, "twice"), (3, "twice")]), VOCABULARY_PATH, 64, 1
    )
    ids_by_doc = defaultdict(list)
    pieces = pieces_df.collect()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert sorted(ids_by_doc.pop(3)) == sorted([*ids_of("twice"), 1] * 2)
    assert ids_by_doc == {doc_id: [*ids_of(text), 1] for doc_id, text in docs}
    assert (
        max(get_sequence_lengths(pieces)) == 64
        and sum(size < 64 for size in get_sequence_lengths(pieces)) <= 2
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    for text, padding in [("a b c", []), ("a b", [0] * 5)]:
        pieces_df = pack_documents(doc_table(spark, [(1, text)]), VOCABULARY_PATH, 8, 1)
        (sequence,) = assemble_sequences(pieces_df, 8, pad_id=0).collect()
        assert np.frombuffer(sequence.ids, "<u4").tolist() == [
            *ids_of(text),
            1,
            *padding,
        ]


def test_handles_empty_input_and_rejects_invalid_capacity(spark):
    assert pack_documents(doc_table(spark, []), VOCABULARY_PATH, 8, 1).count() == 0
    with pytest.raises(ValueError):
        pack_documents(doc_table(spark, []), VOCABULARY_PATH, 0, 1)


def test_query_packs_corpus_with_low_padding_overhead(spark, small_crawl):
    docs = table_rows(small_crawl, "documents", "doc_id", "text")
    ids_by_doc = {doc_id: np.array([*ids_of(text), 1], "<u4") for doc_id, text in docs}
    pieces = queries.packed_documents(spark, small_crawl).collect()
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
    assert (
        sum(get_sequence_lengths(pieces))
        == sum(map(len, ids_by_doc.values()))
        > 0.98 * 2048 * len(get_sequence_lengths(pieces))
    )
