"""Train a link classifier on labelled candidate pairs and cluster by the predicted matches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, exp, lit, when

from skerry.functions.hashing import unit_hash
from skerry.operators.contraction import contract
from skerry.operators.labels import label_endpoints
from skerry.plans.scratch import store

REGULARIZATION = 1e-3

# Task completion order is nondeterministic, so the weights' low-order bits vary between runs.
_WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class LinkModel:
    """Logistic regression model over the features and their missing-value indicators."""

    features: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float

    def probability(self) -> Column:
        """Return the probability that a pair's verdict is 1, as a non-null native expression."""
        terms = (
            weight * value
            for weight, value in zip(
                self.weights, _build_feature_columns(self.features)
            )
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


@dataclass(frozen=True)
class LearnedClusters:
    """Clustered pairs, the fitted model and its evaluation metrics on the held-out set."""

    pairs: DataFrame
    model: LinkModel
    n_held_out: int
    n_wrong: int

    @property
    def held_out_error(self) -> float | None:
        """Misclassification rate on the held-out set, or ``None`` if the set is empty."""
        return self.n_wrong / self.n_held_out if self.n_held_out else None


def fit_link_model(labelled_pairs: DataFrame, features: Sequence[str]) -> LinkModel:
    """Fit a model to pairs with ``verdict`` 0 or 1.

    If either class is missing, return a constant model that accepts links only if all the training
    examples are positive.
    """
    examples = store(
        labelled_pairs.select("verdict", *features), same=count_if(col("verdict") == 1)
    )
    if examples.metrics["same"] in (0, examples.rows):
        weights, intercept = (), 1.0 if examples.metrics["same"] else -1.0
    else:
        vector = array_to_vector(array(_build_feature_columns(features)))
        training = examples.frame.select("verdict", vector).toDF("label", "features")
        fitted = LogisticRegression(regParam=REGULARIZATION).fit(training)
        weights, intercept = fitted.coefficients.toArray().tolist(), fitted.intercept
    examples.discard()
    rounded_weights = tuple(round(weight, _WEIGHT_DECIMALS) for weight in weights)
    return LinkModel(
        tuple(features), rounded_weights, round(intercept, _WEIGHT_DECIMALS)
    )


def learned_components(
    pairs: DataFrame, features: Sequence[str], held_out_fraction: float = 0.25
) -> LearnedClusters:
    """Fit and evaluate a model on a train/test split, then cluster by the pairs it accepts.

    Output columns: ``(pair_id, held_out, probability, accepted, src_component, dst_component)``.
    """
    verdict = col("verdict")
    accepted = col("accepted")
    has_verdict = coalesce(verdict.isin(0, 1), lit(False))
    is_held_out = has_verdict & (
        unit_hash("pair_id", seed="held out") < held_out_fraction
    )
    model = fit_link_model(pairs.filter(has_verdict & ~is_held_out), features)

    scored = store(
        pairs.withColumns({"held_out": is_held_out, "probability": model.probability()})
        .select("pair_id", "src", "dst", "verdict", "held_out", "probability")
        .withColumn("accepted", col("probability") >= 0.5),
        n_held_out=count_if("held_out"),
        n_wrong=count_if(col("held_out") & (accepted != (verdict == 1))),
    )
    labels = contract(scored.frame.filter(accepted))
    clustered = label_endpoints(scored.frame, labels.frame, labels.size).drop(
        "src", "dst", "verdict"
    )
    return LearnedClusters(clustered, model, **scored.metrics)


def _build_feature_columns(features: Sequence[str]) -> list[Column]:
    """Impute null or non-finite values with 0 and add a missing-value indicator per feature."""
    columns = []
    for name in features:
        value = col(name).cast("double")
        is_finite = F.abs(value) < float("inf")
        columns += [
            when(is_finite, value).otherwise(0.0),
            when(is_finite, 0.0).otherwise(1.0),
        ]
    return columns
