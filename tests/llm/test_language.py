"""Tests for the lattice forward algorithm and language identification on unseen text."""

import math
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skerry.llm import language, queries
from skerry.llm.language import (
    fit_languages,
    identify_languages,
    filter_identified_languages,
)
from skerry.llm.lattice import PieceTrie
from skerry.llm.vocabularies import vocabulary_path
from tests.helpers import as_dict, table_rows
from tests.llm.corpora import SYLLABLES, doc_table, generate_text

VOCABULARY_PATH = vocabulary_path(queries.LANGUAGE_VOCABULARY)
SCHEMA = "doc_id bigint, text string, lang string"

PIECES = [bytes([byte]) for byte in range(256)] + [
    b"ab",
    b"ba",
    b"aa",
    b"aba",
    b"abab",
    b"bbb",
]
TRIE = PieceTrie(PIECES)
PROBABILITIES = np.random.default_rng(0).uniform(0.01, 0.2, len(PIECES))


def segmentations(word: bytes) -> list[list[int]]:
    prefix_ids = (
        piece_id for piece_id, piece in enumerate(PIECES) if word.startswith(piece)
    )
    paths = [
        [head, *rest]
        for head in prefix_ids
        for rest in segmentations(word[len(PIECES[head]) :])
    ]
    return paths or [[]]


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (seed, generate_text(100, seed, lang), lang)
        for seed in range(20)
        for lang in SYLLABLES
    ]
    docs += [
        (50, None, "north"),
        (51, "", "south"),
        (52, "no label", None),
        (None, "ka", "north"),
    ]
    return fit_languages(
        doc_table(spark, docs, SCHEMA), VOCABULARY_PATH, max_documents=15
    )


@settings(max_examples=40, deadline=None, database=None)
@given(
    words=st.lists(st.text("abc", min_size=1, max_size=7).map(str.encode), min_size=1)
)
def test_lattice_sums_over_all_segmentations(words):
    lattice = TRIE.lattice(
        np.frombuffer(b"".join(words), np.uint8), np.array([*map(len, words)])
    )
    weights = np.log(PROBABILITIES[lattice.piece])
    likelihoods = []
    expected_counts = np.zeros(len(PIECES))
    for paths in map(segmentations, words):
        path_probs = [math.prod(PROBABILITIES[path]) for path in paths]
        likelihoods.append(sum(path_probs))
        for path, prob in zip(paths, path_probs):
            np.add.at(expected_counts, path, prob / likelihoods[-1])
    assert lattice.log_likelihoods(weights) == pytest.approx(np.log(likelihoods))
    actual_counts = np.bincount(lattice.piece, lattice.posteriors(weights), len(PIECES))
    assert actual_counts == pytest.approx(expected_counts)


def test_piece_probabilities_sum_to_one_per_language(model):
    assert model.languages == ("north", "south")
    assert np.exp(model.piece_log_probs).sum(axis=0) == pytest.approx([1, 1, 1])


def test_handles_edge_case_rows(spark, model):
    mostly_south_text = (
        f"{generate_text(20_000, 1)} {generate_text(160_000, 1, 'south')}"
    )
    docs = [
        (1, None),
        (2, ""),
        (3, "12 ?! \u0301"),
        *[(4, "LAMIÑO!")] * 2,
        (None, "skjarn"),
    ]
    docs += [
        (5, mostly_south_text),
        (6, "skjarnöl" * 20_000),
        (7, "совсем другой язык"),
    ]
    actual = identify_languages(doc_table(spark, docs), model).collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in docs]
    assert [row[1:3] for row in actual[:3]] == [("und", 0.0)] * 3
    assert [row.lang_pred for row in actual[3:8]] == [
        "south",
        "south",
        "north",
        "south",
        "north",
    ]
    assert all(0.9 < row.score <= 1 for row in actual[3:8])
    assert actual[8].lang_pred in model.languages and actual[8].score < 0.01

    filtered_df = filter_identified_languages(doc_table(spark, docs), model)
    assert filtered_df.collect() == doc_table(spark, docs[3:8]).collect()


def test_handles_empty_training_set(spark):
    empty_model = fit_languages(doc_table(spark, [], SCHEMA), VOCABULARY_PATH)
    docs_df = doc_table(spark, [(1, "some words"), (2, "123")])
    assert as_dict(identify_languages(docs_df, empty_model)) == {
        1: ("und", 0, 2),
        2: ("und", 0, 0),
    }
    assert [
        row.doc_id
        for row in filter_identified_languages(docs_df, empty_model).collect()
    ] == [1]
    assert identify_languages(doc_table(spark, []), empty_model).count() == 0


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        fit_languages(
            doc_table(spark, [(1, "a", "x"), (2, "b", "y")], SCHEMA), VOCABULARY_PATH
        )


def test_query_accuracy_on_held_out_documents(spark, medium_crawl):
    actual = as_dict(queries.document_languages(spark, medium_crawl))
    labels = dict(table_rows(medium_crawl, "documents", "doc_id", "lang"))
    held_out_ids = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    assert [doc_id for doc_id in labels if actual[doc_id][0]] == held_out_ids
    assert sum(
        actual[doc_id][1] == labels[doc_id] for doc_id in held_out_ids
    ) >= 0.99 * len(held_out_ids)
