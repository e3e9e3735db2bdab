"""Language identification with unigram models that sum over all segmentations.

Each language is modelled as a distribution over the pieces of one fixed byte-level vocabulary. The
forward algorithm sums a word's probability over all its segmentations, so no language is favoured
by a particular tokenizer's splits. The probabilities are fitted by expectation maximisation on
word counts (Kudo 2018).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, regexp_extract_all

from skerry.functions.hashing import unit_hash
from skerry.llm.lattice import Lattice, PieceTrie
from skerry.llm.texts import (
    SLICES_PER_INDEX,
    lengths_to_bounds,
    index_words,
    letter_runs,
    map_text_partitions,
    get_string_buffers,
    slice_by_bytes,
    segment_sums,
)
from skerry.llm.vocabularies import read_ranks
from skerry.plans.scratch import store
from skerry.sources.tables import literal_table

UNDETERMINED = "und"

MAX_LANGUAGES = 256
"""Limits the size of the model, which is shipped with every task. More labels raise an error."""

UNIFORM_SHARE = 0.05
"""Smoothing mass that each language spreads uniformly over all pieces to handle foreign words."""

UNKNOWN_PRIOR = 0.001
"""The prior probability that a text is in none of the learned languages."""

MAX_WORD_BYTES = 1024
"""Longer runs of letters are split into consecutive words."""

# Text slices and bytes of distinct words to score per batch, given a single language.
_SLICES = 200
_LATTICE_BYTES = 2**19


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities with one column per language and a final uniform one for unknown languages."""

    languages: tuple[str, ...]
    trie: PieceTrie
    piece_log_probs: np.ndarray
    log_priors: np.ndarray

    def predict(self, text: str) -> Column:
        """Return a ``(lang_pred, score, n_words)`` struct column; see :func:`identify_languages`."""
        return map_text_partitions(
            self._predict, text, "lang_pred string, score double, n_words bigint"
        )

    def word_log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return log probabilities with one row per model column and one column per word."""
        results = [np.empty((len(self.log_priors), 0))]
        for word_slice in slice_by_bytes(words, _LATTICE_BYTES // len(self.log_priors)):
            lattice, bounds = _build_lattice(self.trie, word_slice)
            scores = lattice.log_likelihoods(self.piece_log_probs[lattice.piece])
            results.append([segment_sums(column, bounds) for column in scores.T])
        return np.hstack(results)

    def _predict(self, batches: Iterable[pa.Array]) -> Iterator[dict]:
        n_slices = math.ceil(_SLICES / len(self.log_priors))
        for words, text_slices in index_words(
            batches, letter_runs, min(n_slices, SLICES_PER_INDEX)
        ):
            has_letter = np.asarray(pc.match_substring_regex(words, r"\pL")).astype(
                np.int64
            )
            word_scores = self.word_log_likelihoods(words) * has_letter
            for codes, bounds in text_slices:
                scores = np.column_stack(
                    [segment_sums(row[codes], bounds) for row in word_scores]
                )
                yield self._decide(
                    scores + self.log_priors, segment_sums(has_letter[codes], bounds)
                )

    def _decide(self, log_joint: np.ndarray, n_words: np.ndarray) -> dict:
        posterior = np.exp(
            log_joint - np.logaddexp.reduce(log_joint, axis=1, keepdims=True)
        )
        is_known = np.arange(log_joint.shape[1]) < len(self.languages)
        best_idx = np.where(is_known, log_joint, -np.inf).argmax(axis=1)
        best_idx[n_words == 0] = len(self.languages)
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(best_idx),
            "score": (posterior * is_known)[np.arange(len(best_idx)), best_idx],
            "n_words": n_words,
        }


def fit_languages(
    labelled_df: DataFrame,
    vocabulary_path: str,
    max_documents: int = 2000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model of the languages in ``lang`` using the tiktoken ranks at ``vocabulary_path``.

    Languages with more than ``max_documents`` documents are downsampled by a hash of ``doc_id`` to
    that many full texts on average. Rows with a null ``lang`` or ``text`` are ignored; if no rows
    remain, the model has no languages.
    """
    train_df = labelled_df.select("doc_id", "text", col("lang").cast("string"))
    train_df = train_df.dropna(subset=["text", "lang"])
    doc_counts = dict(
        train_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    trie = PieceTrie(list(read_ranks(vocabulary_path)))
    priors = [
        (1 - UNKNOWN_PRIOR) * n / sum(doc_counts.values()) for n in doc_counts.values()
    ]
    uniform = _smoothed_log_probabilities(
        np.zeros((trie.n_pieces, len(doc_counts) + 1))
    )
    model = LanguageModel(
        tuple(doc_counts), trie, uniform, np.log([*priors, UNKNOWN_PRIOR])
    )
    word_counts = store(_word_counts(train_df, doc_counts, max_documents))
    for _ in range(iterations):
        model = _run_em_step(model, word_counts.frame)
    word_counts.discard()
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score, n_words)`` for each row, based only on its full text.

    ``lang_pred`` is the most likely learned language, with ties broken by name. ``score`` is its
    posterior probability over all learned languages plus an unknown one, so it is near 0 for an
    unseen script. The result is ``und`` with score 0 if the text is null or has no letters, or if
    the model has no languages. Duplicate rows and rows with null ids are preserved.
    """
    return docs.select("doc_id", model.predict("text").alias("found")).select(
        "doc_id", "found.*"
    )


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the unmodified rows of ``docs`` whose language score is at least ``min_score``.

    Texts with no letters are always dropped. A model with no languages keeps all other rows.
    """
    prediction = model.predict("text")
    meets_threshold = prediction["score"] >= (min_score if model.languages else 0)
    return docs.filter((prediction["n_words"] > 0) & meets_threshold)


def _word_counts(
    labelled_df: DataFrame, doc_counts: dict[str, int], max_documents: int
) -> DataFrame:
    """Return ``(language, word, count)`` for sampled documents, with languages indexed from 0."""
    fractions = [
        (lang, idx, max_documents / doc_counts[lang])
        for idx, lang in enumerate(doc_counts)
    ]
    fractions = literal_table(
        labelled_df.sparkSession, fractions, "lang string, language int, share double"
    )
    is_sampled = unit_hash("doc_id", seed="language") < col("share")
    sampled_df = labelled_df.join(broadcast(fractions), "lang").filter(is_sampled)
    word = explode(regexp_extract_all("text", lit(r"[\p{L}\p{M}]+"), 0)).alias("word")
    return sampled_df.select("language", word).groupBy("language", "word").count()


def _run_em_step(model: LanguageModel, words: DataFrame) -> LanguageModel:
    """Run one EM step, collecting one expected count per piece and language to the driver."""
    partial_counts = words.mapInArrow(
        partial(_expected_counts, model), "cell bigint, uses double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(model.piece_log_probs.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return replace(model, piece_log_probs=_smoothed_log_probabilities(counts))


def _expected_counts(
    model: LanguageModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(model.piece_log_probs.size)
    for batch in batches:
        lattice, bounds = _build_lattice(model.trie, batch["word"])
        row_idx = np.repeat(np.arange(batch.num_rows), np.diff(bounds))[lattice.word]
        flat_idx = (
            lattice.piece * len(model.log_priors)
            + batch["language"].to_numpy()[row_idx]
        )
        posteriors = lattice.posteriors(model.piece_log_probs.ravel()[flat_idx])
        counts += np.bincount(
            flat_idx, posteriors * batch["count"].to_numpy()[row_idx], len(counts)
        )
    nonzero_idx = np.flatnonzero(counts)
    yield pa.record_batch({"cell": nonzero_idx, "uses": counts[nonzero_idx]})


def _smoothed_log_probabilities(uses: np.ndarray) -> np.ndarray:
    """Convert piece counts to smoothed log probabilities, uniform for a language with no counts."""
    uses = uses + (uses.sum(axis=0) == 0)
    return np.log(
        (1 - UNIFORM_SHARE) * uses / uses.sum(axis=0) + UNIFORM_SHARE / len(uses)
    )


def _build_lattice(trie: PieceTrie, words: pa.Array) -> tuple[Lattice, np.ndarray]:
    """Return the lattice of the lowercased, space-prefixed words and each word's bounds in it."""
    normalised = pc.binary_join_element_wise(
        "", pc.utf8_lower(words.cast(pa.string())), " "
    )
    data, offsets = get_string_buffers(normalised)
    n_splits, remainder = np.divmod(np.diff(offsets) - 1, MAX_WORD_BYTES)
    bounds = lengths_to_bounds(n_splits + 1)
    lengths = np.full(bounds[-1], MAX_WORD_BYTES)
    lengths[bounds[1:] - 1] = remainder + 1
    return trie.lattice(data, lengths), bounds
