"""Tests that the Jaccard similarity join matches a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pandas.util import hash_array

from skerry.llm import blocking, jaccard, queries
from skerry.llm.jaccard import (
    drop_near_duplicates,
    jaccard_groups,
    near_duplicate_groups,
)
from skerry.llm.shingles import KeyScheme
from tests import brute_force
from tests.helpers import table_rows
from tests.llm.corpora import doc_table, apply_random_edits, generate_text

RARITY = np.random.default_rng(0).integers(1, 256, 2**20).astype(np.uint8)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_clusters(docs, width: int, threshold_pct: int) -> Counter:
    sets = [shingles(text, width) for _, text in docs]
    valid_indices = [
        i for i, (doc_id, _) in enumerate(docs) if sets[i] and doc_id is not None
    ]
    edges = [
        (a, b)
        for a, b in combinations(valid_indices, 2)
        if 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]
    labels = brute_force.labels([(docs[a][0], docs[b][0]) for a, b in edges])
    degrees = Counter(i for edge in edges for i in edge)
    return Counter(
        (doc_id, len(sets[i]), labels.get(doc_id, doc_id), degrees[i])
        for i, (doc_id, _) in enumerate(docs)
    )


def row_multiset(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@pytest.fixture
def tile_sizes(monkeypatch) -> list[int]:
    """Record the row count of each tile compared during a test."""
    sizes, original_tiles = [], jaccard._tiles

    def record_tile_sizes(*args):
        tiles_df = original_tiles(*args)
        sizes.extend(
            row["count"]
            for row in tiles_df.groupBy(jaccard._TILE_KEYS).count().collect()
        )
        return tiles_df

    monkeypatch.setattr(jaccard, "_tiles", record_tile_sizes)
    return sizes


@settings(max_examples=500, deadline=None, database=None)
@given(
    shared=st.integers(1, 300),
    tenths=st.integers(3, 10),
    split=st.floats(0, 1),
    seed=st.integers(0, 10**9),
)
def test_sets_at_threshold_share_blocking_key(shared, tenths, split, seed):
    n_differing = shared * (10 - tenths) // tenths
    hashes = hash_array(np.arange(shared + n_differing) + seed)
    n_left_only = round(split * n_differing)
    sets = [np.sort(hashes[: n_left_only + shared]), np.sort(hashes[n_left_only:])]
    left_keys, right_keys = KeyScheme(Fraction(tenths, 10), RARITY).keys(sets)
    assert set(left_keys) & set(right_keys)


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_large_group_is_tiled_without_losing_matches(
    spark, request, monkeypatch, tile_sizes, width, percent
):
    if width == 5:
        request.getfixturevalue("as_if_large")
    monkeypatch.setattr(blocking, "BLOCK_SETS", 10)
    texts = [
        apply_random_edits(generate_text(129 + width, 0), seed % 5, seed)
        for seed in range(120)
    ]
    texts += [
        apply_random_edits(generate_text(n, n), seed, seed)
        for n in range(4, 70, 2)
        for seed in range(3)
    ]
    random.Random(0).shuffle(texts)
    docs = list(enumerate(texts))
    groups_df = jaccard_groups(doc_table(spark, docs), width, percent / 100)
    assert row_multiset(groups_df) == brute_force_clusters(docs, width, percent)
    assert max(tile_sizes) < 40


def test_large_near_duplicate_cluster_needs_few_tiles(spark, monkeypatch, tile_sizes):
    monkeypatch.setattr(blocking, "BLOCK_SETS", 20)
    docs = [(doc_id, f"{generate_text(200, 0)} copy{doc_id}") for doc_id in range(2000)]
    groups_df = near_duplicate_groups(doc_table(spark, docs))
    assert row_multiset(groups_df) == Counter(
        (doc_id, 0, True) for doc_id in range(2000)
    )
    # Comparing all block pairs would replicate each document across 100 tiles.
    assert sum(tile_sizes) < 12 * len(docs)


def test_sparse_matches_across_distant_blocks_merge_groups(
    spark, at_both_scales, monkeypatch, tile_sizes
):
    monkeypatch.setattr(blocking, "BLOCK_SETS", 4)
    variants = [
        apply_random_edits(generate_text(100, 0), 3, seed) for seed in range(40)
    ]
    texts = [
        *variants,
        *(
            apply_random_edits(text, 1, 100 + seed)
            for seed, text in enumerate(variants)
        ),
    ]
    docs = [*enumerate(texts), (None, texts[0]), (90, None), (0, texts[0])]
    expected = brute_force_clusters(docs, 5, 80).elements()
    groups_df = near_duplicate_groups(doc_table(spark, docs))
    assert row_multiset(groups_df) == Counter(
        (doc_id, group, degree > 0) for doc_id, _, group, degree in expected
    )
    assert max(tile_sizes) < 25


def test_documents_sharing_only_a_passage_are_not_compared(spark, tile_sizes):
    docs = [
        (seed, f"{generate_text(120, -1)} {generate_text(80, seed)}")
        for seed in range(2, 300)
    ]
    assert (
        jaccard_groups(doc_table(spark, docs), 3, 0.9).where("n_links > 0").count() == 0
    )
    assert not tile_sizes


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    ten_shingles = "a b c d e f g h i j k l"
    long_text = generate_text(160_000, 0)
    docs = [
        (1, None),
        (2, ""),
        (3, " \t\x0b"),
        (4, ""),
        (5, "One"),
        (6, "one\n"),
        (7, "one one"),
    ]
    docs += [
        (8, "É x"),
        (9, "é x"),
        (10, "é\xa0x"),
        (11, ten_shingles),
        (12, ten_shingles[:-2]),
        (13, ten_shingles[:-4]),
    ]
    docs += [
        (None, ten_shingles),
        (-14, "said twice"),
        (-14, "said twice"),
        (15, "x " * 50),
        (16, "x x x"),
    ]
    docs += [
        (17, long_text),
        (18, apply_random_edits(long_text, 30, 0)),
        (19, f"{long_text[:500_000]} {generate_text(80_000, 1)}"),
    ]
    actual = row_multiset(jaccard_groups(doc_table(spark, docs), 3, 0.9))
    assert actual == brute_force_clusters(docs, 3, 90)
    assert actual[12, 9, 11, 1] == actual[13, 8, 13, 0] == 1


def test_deduplication_keeps_lowest_doc_id_per_group(spark):
    text = generate_text(200, 0)
    docs = [
        (3, text),
        (1, apply_random_edits(text, 1, 0)),
        (2, text),
        (4, "twice"),
        (4, "twice"),
        (5, None),
    ]
    deduplicated_df = drop_near_duplicates(doc_table(spark, docs))
    assert row_multiset(deduplicated_df) == row_multiset(
        doc_table(spark, [docs[1], docs[3], docs[5]])
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert jaccard_groups(doc_table(spark, [])).count() == 0
    with pytest.raises(ValueError):
        jaccard_groups(doc_table(spark, []), threshold=0)


def test_query_matches_brute_force_on_corpus(spark, small_crawl):
    docs = table_rows(small_crawl, "documents", "doc_id", "text")
    assert row_multiset(
        queries.similar_documents(spark, small_crawl)
    ) == brute_force_clusters(docs, 3, 90)
