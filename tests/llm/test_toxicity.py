"""Tests that the per-class language models are normalized and classify unseen text.

The toxic phrases are synthetic.
"""

import zlib
from itertools import product

import numpy as np
import pytest

from skerry.llm import queries
from skerry.llm.kneser_ney import DISCOUNT, fit_class_models
from skerry.llm.toxicity import fit_toxicity, score_toxicity
from skerry.sources.tables import literal_table
from tests.helpers import as_dict, table_rows
from tests.llm.corpora import doc_table, generate_text

LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_text_with_phrase(seed: int, phrase: str) -> str:
    return f"{generate_text(30, seed)} {phrase} {generate_text(30, seed + 1000)}"


def fit_phrase_classifier(spark):
    """Fit a classifier on a toxic unigram and a toxic bigram that is non-toxic when reversed."""
    phrases = ["grobblewit", "sod dim", "dim sod", "dim sod", "", ""]
    docs = [
        (seed, make_text_with_phrase(seed, phrases[seed % 6])) for seed in range(180)
    ]
    labels = [(seed, int(seed % 6 < 2)) for seed in range(180)]
    docs += [(500, None), (501, "not labelled"), (None, "no id")]
    labels += [(500, 0), (501, None), (None, 1), (999, 1), (0, 1), (0, 0)]
    return fit_toxicity(doc_table(spark, docs), doc_table(spark, labels, LABEL_SCHEMA))


@pytest.fixture(scope="module")
def model(spark):
    return fit_phrase_classifier(spark)


# Training on "a b" (toxic) and "a c" (non-toxic) gives each class two continuations. Only one of
# them, "b" or "c", keeps its discounted count. The remaining probability mass backs off to the
# shared unigram distribution, where "z" represents all out-of-vocabulary tokens.
DISCOUNTED_PROB = (1 - DISCOUNT) / 2
UNIGRAM_PROBS = dict(
    zip("abcz", np.array([2 + DISCOUNT, *[2 * DISCOUNT] * 3]) / (2 + 7 * DISCOUNT))
)


@pytest.fixture(scope="module")
def letter_models(spark):
    train_df = literal_table(
        spark, [("a b", 1), ("a c", 0)] * 10, "text string, label int"
    )
    return fit_class_models(train_df, [10, 10])


@pytest.fixture
def probabilities(spark, letter_models, at_both_scales) -> dict[str, np.ndarray]:
    """Return the per-class likelihood of every one- and two-token text."""
    texts = [*UNIGRAM_PROBS, *map(" ".join, product(UNIGRAM_PROBS, repeat=2))]
    texts_df = literal_table(spark, zip(texts, texts), "name string, text string")
    scores = as_dict(letter_models.log_likelihoods(texts_df))
    return {
        text: np.prod(
            [np.exp(per_token_scores) * UNIGRAM_PROBS[word] for word in text.split()],
            axis=0,
        )
        for text, per_token_scores in scores.items()
    }


def test_token_probabilities_sum_to_one_per_context(probabilities):
    assert sum(probabilities[word] for word in UNIGRAM_PROBS) == pytest.approx([1, 1])
    for context in UNIGRAM_PROBS:
        marginal = sum(probabilities[f"{context} {word}"] for word in UNIGRAM_PROBS)
        assert marginal == pytest.approx(probabilities[context])


def test_likelihood_matches_manual_calculation(probabilities):
    backoff_a = UNIGRAM_PROBS["a"] * (1 - DISCOUNTED_PROB)
    backoff_b = UNIGRAM_PROBS["b"] * (1 - DISCOUNTED_PROB)
    toxic_b = (10 - DISCOUNT) / 10 + DISCOUNT / 10 * (DISCOUNTED_PROB + backoff_b)
    non_toxic_b = DISCOUNT / 10 * backoff_b
    assert probabilities["a b"] == pytest.approx(
        [backoff_a * non_toxic_b, backoff_a * toxic_b]
    )


def test_classifies_unseen_texts_and_inflections(spark, model):
    phrases = ["grobblewit", "GROBBLEWITS!", "sod dim", "dim sod", "neverseenbefore"]
    docs = [
        (doc_id, make_text_with_phrase(700 + doc_id, phrase))
        for doc_id, phrase in enumerate(phrases)
    ]
    scores = [
        row.score for row in score_toxicity(doc_table(spark, docs), model).collect()
    ]
    assert [score >= 0.3 for score in scores] == [True, True, True, False, False]


def test_handles_edge_case_rows(spark, model):
    text_with_toxic_suffix = generate_text(150_000, 1) + " grobblewit" * 20_000
    docs = [
        (1, None),
        (2, ""),
        (3, "1 2 3"),
        (None, "sod dim"),
        (4, "sod dim"),
        (4, "sod dim"),
    ]
    actual = score_toxicity(
        doc_table(spark, [*docs, (5, text_with_toxic_suffix)]), model
    ).collect()
    assert [row[1:] for row in actual[:3]] == [(model.base_rate, None, None)] * 3
    assert actual[3][1:] == actual[4][1:] == actual[5][1:]
    assert 0.9 < actual[6].score <= 1
    assert score_toxicity(doc_table(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, 0)], [(1, 1)]], ids=["none", "clean", "toxic"]
)
def test_scores_fall_back_to_base_rate_when_a_class_is_missing(spark, labels):
    docs_df = doc_table(spark, [(1, "some words"), (2, None), (3, "other words")])
    fitted_model = fit_toxicity(docs_df, doc_table(spark, labels, LABEL_SCHEMA))
    scores = [row.score for row in score_toxicity(docs_df, fitted_model).collect()]
    assert scores == pytest.approx([fitted_model.base_rate] * 3) and 0 <= scores[0] <= 1


def test_model_is_unchanged_when_labels_are_too_large_to_broadcast(
    spark, model, as_if_large
):
    non_broadcast_model = fit_phrase_classifier(spark)
    assert (non_broadcast_model.slope, non_broadcast_model.intercept) == pytest.approx(
        (model.slope, model.intercept)
    )


def test_scores_are_unchanged_when_model_is_too_large_to_broadcast(
    spark, model, request
):
    docs = [(1, None), (2, ""), (None, "sod dim"), *[(3, "dim sod")] * 2]
    docs += [
        (seed, make_text_with_phrase(seed // 20, "grobblewit" * (seed % 3)))
        for seed in range(10, 70)
    ]

    def collect_scores() -> np.ndarray:
        rows = score_toxicity(doc_table(spark, docs), model).orderBy("doc_id").collect()
        return np.array(rows, float)

    broadcast_scores = collect_scores()
    request.getfixturevalue("as_if_large")
    assert len(broadcast_scores) == len(docs) and collect_scores() == pytest.approx(
        broadcast_scores, nan_ok=True
    )


def test_query_accuracy_on_held_out_labels(spark, medium_crawl):
    actual = as_dict(queries.document_toxicity(spark, medium_crawl))
    for doc_id, (held_out, score, predicted) in actual.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert predicted == (score >= 0.3)
    labels = table_rows(medium_crawl, "labels", "doc_id", "toxic")
    is_correct = [
        actual[doc_id][2] == toxic for doc_id, toxic in labels if actual[doc_id][0]
    ]
    assert sum(is_correct) >= 0.94 * len(is_correct)
