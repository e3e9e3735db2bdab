"""Score toxicity by comparing a toxic and a non-toxic language model.

A text's *margin* is the difference between its per-token log-likelihoods under the two Kneser-Ney
models from :mod:`.kneser_ney`. Platt scaling, fitted on the margins of the labelled texts, converts
the margin to the probability of the toxic label.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, exp, lit, sign, when

from skerry.llm.kneser_ney import ClassModels, fit_class_models
from skerry.llm.texts import clean_text
from skerry.plans.joins import broadcast_if_small, fits_broadcast
from skerry.plans.scratch import store

# Margin histogram used for calibration: bin width and number of bins on each side of 0.
_BIN_WIDTH, _BINS = 0.001, 1000
_CALIBRATION_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models, the toxic base rate, and the Platt scaling coefficients."""

    models: ClassModels
    base_rate: float
    intercept: float = 0.0
    slope: float = 1.0


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model on all documents whose ``toxic`` value in ``labels`` is 0 or 1.

    All labelled texts are counted, and every discriminative n-gram is included. Null labels and ids
    are ignored, and an id with conflicting labels is treated as toxic. If either class is missing,
    every text gets the same score.
    """
    label = col("toxic").try_cast("int")
    doc_labels = store(
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast_if_small(doc_labels.frame, doc_labels.size), "doc_id")
        .select("doc_id", clean_text("text").alias("text"), "label")
    )
    if not fits_broadcast(doc_labels.size):
        examples = store(examples).frame
    class_counts = list(
        examples.agg(*(count_if(col("label") == value) for value in (0, 1))).first()
    )
    base_rate = (
        (class_counts[1] + 1) / (sum(class_counts) + 2) if class_counts[1] else 0.0
    )
    model = ToxicityModel(fit_class_models(examples, class_counts), base_rate)
    intercept, slope = _fit_platt_scaling(_margin_histogram(examples, model), base_rate)
    doc_labels.discard()
    return replace(model, intercept=intercept, slope=slope)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score, toxic_log_likelihood, ordinary_log_likelihood)`` for every row.

    Log-likelihoods are per token, computed over the full text and relative to the shared backoff.
    Identical texts get identical scores. Texts that are null or contain no words have null
    log-likelihoods and fall back to the training base rate. Duplicate rows and rows with null ids
    are preserved. No shuffle is needed unless the model is too large to broadcast.
    """
    log_odds = model.intercept + model.slope * _margin()
    return model.models.log_likelihoods(docs.select("doc_id", "text")).select(
        "doc_id",
        coalesce(1 / (1 + exp(-log_odds)), lit(model.base_rate)).alias("score"),
        col("log_likelihood_1").alias("toxic_log_likelihood"),
        col("log_likelihood_0").alias("ordinary_log_likelihood"),
    )


def _margin() -> Column:
    return col("log_likelihood_1") - col("log_likelihood_0")


def _margin_histogram(examples: DataFrame, model: ToxicityModel) -> pa.Table:
    scored = model.models.log_likelihoods(examples)
    bin_index = F.round(_margin() / _BIN_WIDTH)
    clipped_bin = when(F.abs(bin_index) > _BINS, sign(bin_index) * _BINS).otherwise(
        bin_index
    )
    histogram = scored.groupBy(
        (clipped_bin * _BIN_WIDTH).alias("margin"), "label"
    ).count()
    sort_keys = [("margin", "ascending"), ("label", "ascending")]
    return histogram.toArrow().drop_null().sort_by(sort_keys)


def _fit_platt_scaling(histogram: pa.Table, base_rate: float) -> tuple[float, float]:
    """Fit Platt scaling by damped Newton steps. Soft targets keep it finite on separable data."""
    margin, label, count = (column.to_numpy() for column in histogram.columns)
    n_toxic = count[label == 1].sum()
    n_non_toxic = count[label == 0].sum()
    fallback = (
        float(np.log(base_rate / (1 - base_rate))) if base_rate else -np.inf
    ), 0.0
    if not (n_toxic and n_non_toxic and np.ptp(margin)):
        return fallback
    target = np.where(label == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_non_toxic + 2))
    features, weights = np.column_stack([np.ones(len(margin)), margin]), np.zeros(2)

    def log_loss(candidate: np.ndarray) -> float:
        return count @ (
            np.logaddexp(0, features @ candidate) - target * (features @ candidate)
        )

    for _ in range(_CALIBRATION_STEPS):
        probs = _logistic(features @ weights)
        hessian = features.T * (count * probs * (1 - probs)) @ features
        step = np.linalg.pinv(hessian) @ features.T @ (count * (target - probs))
        weights = min(
            (weights + step / 2**halvings for halvings in range(8)), key=log_loss
        )
    return (float(weights[0]), float(weights[1])) if weights[1] > 0 else fallback


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
