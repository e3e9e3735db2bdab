"""A pair of interpolated Kneser-Ney bigram models, one per class, with a shared backoff.

For a class ``c``, with counts ``n``, continuation counts ``k`` and the discount ``D``::

    P_c(w | v) = max(n_c(v, w) - D, 0) / n_c(v) + backoff_c(v) * U_c(w)
    U_c(w)     = max(k_c(w) - D, 0) / k_c       + backoff_c * S(w)

``S`` pools the residual continuation counts of both classes. A class retains its own count only
for a *discriminative* n-gram, one whose document frequency differs significantly between the
classes. Rare and neutral n-grams contribute their entire count to ``S``, so they are equally likely
under both models and add no noise to the comparison. Likewise, a class falls back to the other
class's counts for a context it has never seen.

Likelihoods are relative to the likelihood under ``S``, which cancels when the classes are compared.
A text's log-likelihood is then a sum of weights over its discriminative tokens, contexts and
bigrams. Both models are therefore stored in one weight table of arbitrary size, which omits the
long tail of the vocabulary.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    md5,
    shiftleft,
    shiftright,
    try_divide,
    unhex,
    when,
    zeroifnull,
)

from skerry.llm.texts import (
    IndexedTexts,
    lengths_to_bounds,
    clean_text,
    hash_words,
    index_slices,
    letter_runs,
    map_text_batches,
    expand_words,
    segment_sums,
)
from skerry.plans.joins import fits_broadcast, lookup
from skerry.plans.scratch import StoredTable, store
from skerry.sources.tables import literal_table

DISCOUNT = 0.75

STEM_LETTERS = 5
"""Longer words are split into stem and suffix tokens so that inflected forms share counts."""

MIN_LIKELIHOOD_RATIO = 10.83
"""Minimum likelihood-ratio statistic for a discriminative n-gram (p = 0.001)."""

MIN_CONTRAST = 4
"""Minimum ratio between the classes' relative document frequencies for a discriminative n-gram."""

# A token is a 31-bit hash and an n-gram is packed as ``previous << 32 | token``. Unigrams have
# previous = 0, and contexts have token = 0.
_START, _FIRST_TOKEN, _TOKENS = 1, 2, 2**31
_TOKEN_MASK = 2**32 - 1
_CLASSES = (0, 1)
_RESULT_COLUMNS = ("log_likelihood_0", "log_likelihood_1")
_COUNTS_SCHEMA = "gram bigint, n_0 int, n_1 int, docs_0 int, docs_1 int"


@dataclass(frozen=True)
class ClassModels:
    """A ``(gram, weight_0, weight_1)`` table and each class's log backoff weight for ``S``."""

    weights: StoredTable
    backoff: tuple[float, ...]

    def log_likelihoods(self, texts: DataFrame) -> DataFrame:
        """Replace the ``text`` column with ``log_likelihood_0`` and ``log_likelihood_1``.

        Both are averaged per token and are null for texts with no tokens. Weights whose measured
        size is small enough to broadcast are shipped with the tasks; otherwise they are joined to
        the texts' n-grams.
        """
        other_cols = [name for name in texts.columns if name != "text"]
        if not fits_broadcast(self.weights.size):
            keyed_df = texts.select(*other_cols, _text_key())
            return lookup(keyed_df, self._by_join(texts), "text_key", "left").drop(
                "text_key"
            )
        score_fn = partial(_score_texts, self.weights.frame.toArrow(), self.backoff)
        scores = map_text_batches(
            score_fn, "text", ", ".join(f"{name} double" for name in _RESULT_COLUMNS)
        )
        return texts.select(*other_cols, scores.alias("found")).select(
            *other_cols, "found.*"
        )

    def _by_join(self, texts: DataFrame) -> DataFrame:
        counts_col = map_text_batches(
            _count_grams_per_text, "text", "gram array<bigint>, n array<bigint>"
        ).alias("tally")
        ngram_counts = (
            texts.select(clean_text("text").alias("text"))
            .distinct()
            .select(_text_key(), counts_col)
            .select("text_key", "tally.*")
            .select("text_key", inline(arrays_zip("gram", "n")))
        )
        n = col("n")
        n_tokens = F.sum(when(col("gram") < _TOKENS, n))
        means = _per_class_columns(
            "log_likelihood",
            lambda c: self.backoff[c] + F.sum(n * zeroifnull(f"weight_{c}")) / n_tokens,
        )
        return (
            lookup(ngram_counts, self.weights.frame, "gram", "left")
            .groupBy("text_key")
            .agg(*means)
        )


def fit_class_models(examples: DataFrame, class_sizes: list[int]) -> ClassModels:
    """Fit both models on all ``(text, label)`` rows of ``examples``.

    ``class_sizes`` holds the row counts for labels 0 and 1.
    """
    counts = examples.mapInArrow(_count_grams, _COUNTS_SCHEMA)
    counts = counts.groupBy("gram").agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )
    ngrams = store(
        _with_continuations(
            counts.withColumn("evidence", _likelihood_ratio(class_sizes))
        ),
        tokens=count_if(col("gram") < _TOKENS),
        **{f"k_{c}": zeroifnull(F.sum(f"k_{c}")) for c in _CLASSES},
        **{f"kept_{c}": zeroifnull(F.sum(_kept(c))) for c in _CLASSES},
    )
    backoff = [
        1 - ngrams.metrics[f"kept_{c}"] / max(ngrams.metrics[f"k_{c}"], 1)
        for c in _CLASSES
    ]
    unigrams = _unigram_probabilities(ngrams, backoff)
    bigrams = store(_bigram_probabilities(ngrams, unigrams, class_sizes))
    weight_cols = _per_class_columns(
        "weight", lambda c: log(col(f"lower_{c}") / backoff[c] / col("shared"))
    )
    unigram_weights = unigrams.where(col("evidence") > 0).select("gram", *weight_cols)
    weights = store(unigram_weights.unionByName(_bigram_weights(bigrams)))
    for table in (ngrams, bigrams):
        table.discard()
    return ClassModels(weights, tuple(np.log(backoff).tolist()))


def tokenise(texts: pa.Array) -> Iterator[IndexedTexts]:
    """Tokenise each slice of texts into hashes of lowercase word stems and suffixes."""
    for words, text_slice in index_slices(texts, letter_runs):
        lowered = pc.utf8_lower(words)
        stems = hash_words(pc.utf8_slice_codeunits(lowered, 0, STEM_LETTERS))
        suffixes = ~hash_words(pc.utf8_slice_codeunits(lowered, STEM_LETTERS))
        n_tokens = 1 + (pc.utf8_length(lowered).to_numpy() > STEM_LETTERS)
        hashes = np.column_stack([stems, suffixes])[np.arange(2) < n_tokens[:, None]]
        tokens = (hashes % (_TOKENS - _FIRST_TOKEN)).astype(np.int64) + _FIRST_TOKEN
        yield expand_words(text_slice, tokens, lengths_to_bounds(n_tokens))


def _lag_within_text(
    values: np.ndarray, bounds: np.ndarray, fill_value: int
) -> np.ndarray:
    previous = np.append(fill_value, values)
    previous[bounds] = fill_value
    return previous[:-1]


def _build_ngrams(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a three-row array with the unigram, context and bigram at each token position."""
    contexts = _lag_within_text(tokens, bounds, _START) << 32
    return np.array([tokens, contexts, contexts | tokens])


def _score_texts(
    weights: pa.Table, backoff: tuple[float, ...], texts: pa.Array
) -> Iterator[dict]:
    ngram_index = pd.Index(weights["gram"].to_numpy())
    # Unknown n-grams map to index -1, which selects the appended zero weight.
    tables = [np.append(weights[f"weight_{c}"].to_numpy(), 0) for c in _CLASSES]
    for tokens, bounds in tokenise(texts):
        indices, n_tokens = list(
            map(ngram_index.get_indexer, _build_ngrams(tokens, bounds))
        ), np.diff(bounds)
        totals = (
            segment_sums(sum(table[idx] for idx in indices), bounds) for table in tables
        )
        yield {
            name: pa.array(base + total / np.maximum(n_tokens, 1), mask=n_tokens == 0)
            for name, base, total in zip(_RESULT_COLUMNS, backoff, totals)
        }


def _count_grams_per_text(texts: pa.Array) -> Iterator[dict]:
    for tokens, bounds in tokenise(texts):
        ngrams = _build_ngrams(tokens, bounds)
        ngrams_by_text = (ngrams[:, start:end] for start, end in pairwise(bounds))
        distinct, counts = zip(
            *(np.unique(group, return_counts=True) for group in ngrams_by_text)
        )
        yield {"gram": distinct, "n": counts}


def _text_key() -> Column:
    return unhex(md5(clean_text("text"))).alias("text_key")


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        remaining = batch["label"].to_numpy()
        for tokens, bounds in tokenise(batch["text"]):
            labels, remaining = np.split(remaining, [len(bounds) - 1])
            row_idx = np.tile(np.repeat(np.arange(len(labels)), np.diff(bounds)), 2)
            bigrams = _lag_within_text(tokens, bounds, _START) << 32 | tokens
            codes, ngrams = pd.factorize(np.concatenate([tokens, bigrams]))
            bins = labels[row_idx] * len(ngrams) + codes
            doc_freq_bins = pd.unique(bins * len(labels) + row_idx) // len(labels)
            counts = [
                np.bincount(idx, minlength=2 * len(ngrams))
                for idx in (bins, doc_freq_bins)
            ]
            columns = np.array(counts, np.int32).reshape(4, len(ngrams))
            yield pa.record_batch(
                [ngrams, *columns], ["gram", "n_0", "n_1", "docs_0", "docs_1"]
            )


def _likelihood_ratio(class_sizes: list[int]) -> Column:
    """Return Dunning's likelihood-ratio statistic on document counts, or 0 if not discriminative."""
    if not all(class_sizes):
        return lit(0.0)

    def log_likelihood(doc_count: Column, size: int) -> Column:
        return sum(zeroifnull(n * log(n / size)) for n in (doc_count, size - doc_count))

    doc_counts = [col(f"docs_{label}") for label in _CLASSES]
    rates = [n / size for n, size in zip(doc_counts, class_sizes)]
    unpooled_log_likelihood = sum(map(log_likelihood, doc_counts, class_sizes))
    statistic = 2 * (
        unpooled_log_likelihood - log_likelihood(sum(doc_counts), sum(class_sizes))
    )
    is_candidate = (sum(doc_counts) > 1) & (
        greatest(*rates) >= MIN_CONTRAST * least(*rates)
    )
    return when(
        is_candidate & (statistic >= MIN_LIKELIHOOD_RATIO), statistic
    ).otherwise(0.0)


def _with_continuations(counts: DataFrame) -> DataFrame:
    """Return all unigrams with their continuation counts, plus the discriminative bigrams.

    A token's continuation count ``k`` is the number of distinct tokens that precede it.
    """
    ngram = col("gram")
    token = col("gram").bitwiseAND(_TOKEN_MASK)
    is_discriminative_bigram = (ngram != token) & (col("evidence") > 0)
    targets = when(is_discriminative_bigram, array(token, ngram)).otherwise(
        array(token)
    )
    is_target = col("target") == ngram

    def get_target_value(name: str) -> Column:
        return F.max(when(is_target, col(name))).alias(name)

    return (
        counts.withColumn("target", explode(targets))
        .groupBy("target")
        .agg(
            get_target_value("evidence"),
            *(get_target_value(f"n_{label}") for label in _CLASSES),
            *(
                count_if(~is_target & (col(f"n_{c}") > 0)).alias(f"k_{c}")
                for c in _CLASSES
            ),
        )
        .withColumnRenamed("target", "gram")
    )


def _per_class_columns(prefix: str, column_fn: Callable[[int], Column]) -> list[Column]:
    return [column_fn(c).alias(f"{prefix}_{c}") for c in _CLASSES]


def _kept(label: int) -> Column:
    """Return the continuation count a class retains for a token; the remainder goes to ``S``."""
    discounted = greatest(col(f"k_{label}") - DISCOUNT, lit(0.0))
    return when(col("evidence") > 0, discounted).otherwise(0.0)


def _unigram_probabilities(ngrams: StoredTable, backoff: list[float]) -> DataFrame:
    """Compute each token's ``shared`` probability ``S`` and per-class ``lower``-order one, ``U``."""
    totals = ngrams.metrics
    # S gets one discount per token, plus one each for the start-of-text marker and unseen tokens.
    mass = DISCOUNT * (totals["tokens"] + 2)
    mass += sum(totals[f"k_{c}"] - totals[f"kept_{c}"] for c in _CLASSES)
    shared = (DISCOUNT + sum(col(f"k_{c}") - _kept(c) for c in _CLASSES)) / mass
    lower_order = _per_class_columns(
        "lower", lambda c: _kept(c) / max(totals[f"k_{c}"], 1) + backoff[c] * shared
    )
    tokens = ngrams.frame.where(col("gram") < _TOKENS)
    return tokens.select(
        "gram", "evidence", "n_0", "n_1", shared.alias("shared"), *lower_order
    )


def _bigram_probabilities(
    ngrams: StoredTable, unigrams: DataFrame, class_sizes: list[int]
) -> DataFrame:
    """Compute the per-class probability terms for each discriminative bigram.

    ``own`` is the discounted probability given the context, and ``lower`` is the lower-order
    probability of the second token.
    """
    schema = "before bigint, seen_0 bigint, seen_1 bigint"
    start_context = literal_table(
        unigrams.sparkSession, [(_START, *class_sizes)], schema
    )
    contexts = start_context.union(unigrams.select("gram", "n_0", "n_1"))
    tokens = unigrams.select(col("gram").alias("after"), "lower_0", "lower_1")
    join_keys = {
        "before": shiftright("gram", 32),
        "after": col("gram").bitwiseAND(_TOKEN_MASK),
    }
    bigrams = ngrams.frame.where(col("gram") >= _TOKENS).withColumns(join_keys)
    joined = lookup(bigrams, contexts, "before", table_size=ngrams.size)
    joined = lookup(
        joined, tokens, "after", table_size=ngrams.size, skewed_like=bigrams
    )
    discounted_probs = [
        try_divide(greatest(col(f"n_{c}") - DISCOUNT, lit(0.0)), f"seen_{c}")
        for c in _CLASSES
    ]
    prob_cols = _per_class_columns(
        "own", lambda c: coalesce(discounted_probs[c], discounted_probs[1 - c])
    )
    return joined.select("gram", "before", "lower_0", "lower_1", *prob_cols)


def _bigram_weights(bigrams: StoredTable) -> DataFrame:
    """Compute the log weights of contexts and bigrams.

    A context's weight is its log backoff weight for ``U``. A bigram's weight is the log ratio of
    its interpolated probability to the backoff term alone.
    """
    backoff_cols = _per_class_columns("spare", lambda c: 1 - F.sum(f"own_{c}"))
    backoff_df = bigrams.frame.groupBy("before").agg(*backoff_cols)
    context = shiftleft("before", 32).alias("gram")
    context_weights = backoff_df.select(
        context, *_per_class_columns("weight", lambda c: log(f"spare_{c}"))
    )

    def log_ratio(c: int) -> Column:
        return log1p(col(f"own_{c}") / (col(f"spare_{c}") * col(f"lower_{c}")))

    joined = lookup(bigrams.frame, backoff_df, "before", table_size=bigrams.size)
    return context_weights.unionByName(
        joined.select("gram", *_per_class_columns("weight", log_ratio))
    )
