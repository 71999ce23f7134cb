"""Document quality classifier based on pairwise ranking (Bradley and Terry, 1952).

Each document has a latent strength, and the probability that one is preferred to another is the logistic function of
the difference in their strengths. Strength is linear in the features, so it is learned by minimising logistic loss on
the feature differences of preference pairs. Preferences only rank documents; the decision threshold is a quantile of
the strengths across the whole corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, exp, floor, lit, xxhash64

from fleetledger.llm.text_features import FEATURES, measure, text_features
from fleetledger.llm.texts import map_texts
from fleetledger.operators.keyed import lookup_join
from fleetledger.sources.scratch import materialize

# Each feature is expanded into this many ramp basis functions, so its effect on strength can be non-monotonic.
_RAMPS_PER_FEATURE = 4
_RIDGE_PENALTY = 1e-4
_NEWTON_STEPS = 40
_MIN_PAIRS_PER_EXAMPLE = 3
# Bin width of the strength histogram. Ramp values are bounded, so strengths and the number of bins are too.
_STEP = 1 / 64
_QUANTILES = np.linspace(0, 1, 10_001)


@dataclass(frozen=True)
class Ranker:
    """Models strength as a weighted sum of ramp functions, rising from 0 to 1 over equal-width feature intervals."""

    lows: np.ndarray
    widths: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, better: np.ndarray, worse: np.ndarray) -> Ranker:
        """Minimise the mean pairwise logistic loss with a ridge penalty. With no pairs, all strengths are equal."""
        features = (
            np.concatenate([better, worse])
            if len(better)
            else np.zeros((1, len(FEATURES)))
        )
        lows, highs = np.quantile(features, [0.001, 0.999], axis=0)
        untrained = cls(
            lows,
            np.maximum(highs - lows, 0.05) / _RAMPS_PER_FEATURE,
            np.zeros(len(FEATURES) * _RAMPS_PER_FEATURE),
        )
        if not len(better):
            return untrained
        diffs = untrained.ramps(better)
        diffs -= untrained.ramps(worse)
        return replace(untrained, weights=_minimise_logistic_loss(diffs))

    def ramps(self, features: np.ndarray) -> np.ndarray:
        """Evaluate the ramp basis functions for each feature row."""
        basis = ((features - self.lows) / self.widths)[:, :, None] - np.arange(
            _RAMPS_PER_FEATURE
        )
        return np.clip(basis, 0, 1, out=basis).reshape(len(features), len(self.weights))

    def strengths(self, features: pa.Array) -> pa.Array:
        """Compute the strength for each row of ``text_features``, propagating nulls."""
        is_valid = features.is_valid().to_numpy(zero_copy_only=False)
        values = np.zeros(len(features))
        values[is_valid] = (
            self.ramps(_to_feature_matrix(features)) * self.weights
        ).sum(axis=1)
        return pa.array(values, mask=~is_valid)

    def strength(self, features: Column) -> Column:
        """Apply ``strengths`` to a column as an Arrow UDF."""

        def strengths(batch: pa.Array) -> pa.Array:
            return self.strengths(batch)

        return arrow_udf(strengths, "DOUBLE")(features)

    def strength_of_text(self, text: Column) -> Column:
        """Compute strength directly from text in a single UDF, so each task needs one Python worker instead of two."""
        return map_texts(
            text,
            pa.float64(),
            lambda batches: (self.strengths(measure(texts)) for texts in batches),
        )


def _minimise_logistic_loss(diffs: np.ndarray) -> np.ndarray:
    """Fit the weights using Newton's method with a step-halving line search."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(diffs @ weights)).mean()
            + _RIDGE_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(diffs.shape[1])
    for _ in range(_NEWTON_STEPS):
        p_error = np.exp(-np.logaddexp(0, diffs @ weights))
        gradient = _RIDGE_PENALTY * weights - diffs.T @ p_error / len(diffs)
        hessian = _RIDGE_PENALTY * np.eye(len(weights)) + (
            diffs.T * (p_error * (1 - p_error))
        ) @ diffs / len(diffs)
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        if step @ gradient < 1e-12:
            break
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights


@dataclass(frozen=True)
class QualityClassifier:
    """A ranker with an acceptance threshold. A strength equal to ``threshold`` maps to a score of ``pass_mark``."""

    ranker: Ranker
    threshold: float
    pass_mark: float = 0.7

    def score(self, features: Column) -> Column:
        """Return a quality score from 0 to 1, or 0 for texts without words.

        The score's odds are the odds of ``pass_mark`` times the odds of outranking a document at the threshold.
        """
        return self._score_at(self.ranker.strength(features))

    def accepted(self, docs: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Filter to documents scoring at least ``pass_mark``, preserving all columns regardless of their names.

        Texts that are null or have no words are dropped, and long texts are not truncated. Rows are scored
        independently, so duplicates are kept or dropped together and empty input gives empty output.
        """
        return docs.filter(
            self._score_at(self.ranker.strength_of_text(docs[text_column]))
            >= self.pass_mark
        )

    def _score_at(self, strength: Column) -> Column:
        odds_against = (1 - self.pass_mark) * exp(self.threshold - strength)
        return coalesce(self.pass_mark / (self.pass_mark + odds_against), lit(0.0))


def profile_documents(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Materialize each document's ``doc_id`` and ``features``, so that training reads the texts only once."""
    return materialize(
        docs.select(
            docs[id_column].alias("doc_id"),
            text_features(docs[text_column]).alias("features"),
        )
    )


def train_on_preferences(
    profiles: DataFrame,
    preferences: DataFrame,
    reject_fraction: float,
    max_pairs: int = 60_000,
) -> QualityClassifier:
    """Train on (``better_id``, ``worse_id``) pairs, with a threshold that rejects the bottom ``reject_fraction``.

    The ranker is fitted on a hash-based sample of at most ``max_pairs`` pairs; the threshold uses all profiles. Pairs
    referencing a missing document or one without words are ignored. Documents tied at the threshold are accepted.
    """
    pairs = preferences.select("better_id", "worse_id")
    unique_profiles = _deduplicate_profiles(profiles)
    for side in ("better", "worse"):
        pairs = lookup_join(
            pairs, unique_profiles.toDF(f"{side}_id", side), [f"{side}_id"]
        )
    sample = pairs.orderBy(xxhash64("better_id", "worse_id")).limit(max_pairs).toArrow()
    ranker = Ranker.fit(
        _to_feature_matrix(sample["better"]), _to_feature_matrix(sample["worse"])
    )
    return QualityClassifier(
        ranker,
        float(strength_quantiles(profiles, ranker, np.array([reject_fraction]))[0]),
    )


def train_on_labels(
    profiles: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    *,
    label_column: str = "quality",
) -> QualityClassifier:
    """Train on binary labels keyed by ``doc_id``, ranking positive examples (1) above negative ones (0).

    The ranker is fitted on a hash-based sample of at most ``max_examples`` documents per class. The threshold is the
    strength quantile over all profiles that best separates the classes in that sample.

    Null labels, conflicting labels and labels for texts without words are ignored, and duplicate labels count once.
    If either class is missing, there is nothing to learn and every text with words is accepted.
    """
    consistent_labels = (
        labels.select("doc_id", labels[label_column].cast("int").alias("label"))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
    )
    examples = materialize(
        _deduplicate_profiles(profiles).join(consistent_labels, "doc_id")
    )
    samples = (
        examples.filter(f"label = {label}")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
        for label in (1, 0)
    )
    positives, negatives = (
        _to_feature_matrix(sample.toArrow()["features"]) for sample in samples
    )
    pos_indices, neg_indices = _build_training_pairs(len(positives), len(negatives))
    ranker = Ranker.fit(positives[pos_indices], negatives[neg_indices])
    if not len(pos_indices):
        return QualityClassifier(ranker, -_STEP)
    thresholds = np.unique(strength_quantiles(profiles, ranker, _QUANTILES))
    return QualityClassifier(
        ranker,
        _select_threshold(
            thresholds,
            *(ranker.ramps(x) @ ranker.weights for x in (positives, negatives)),
        ),
    )


def strength_quantiles(
    profiles: DataFrame, ranker: Ranker, probabilities: np.ndarray
) -> np.ndarray:
    """Return a strength threshold per probability, with at most that fraction of texts with words below it.

    Thresholds lie midway between neighbouring non-empty bins of an exact histogram with bin width ``_STEP``.
    """
    bin_col = floor(ranker.strength(col("features")) / _STEP).alias("step")
    histogram = (
        profiles.filter("features IS NOT NULL")
        .select(bin_col)
        .groupBy("step")
        .count()
        .toArrow()
        .sort_by("step")
    )
    if not histogram.num_rows:
        return np.full(len(probabilities), -math.inf)
    bins = histogram["step"].to_numpy()
    cumulative_counts = np.cumsum(histogram["count"].to_numpy())
    thresholds = (
        np.concatenate([bins[:1] - 1, (bins[:-1] + 1 + bins[1:]) / 2, bins[-1:] + 2])
        * _STEP
    )
    return thresholds[
        np.searchsorted(
            cumulative_counts,
            probabilities * cumulative_counts[-1] * (1 + 1e-12),
            "right",
        )
    ]


def _deduplicate_profiles(profiles: DataFrame) -> DataFrame:
    return (
        profiles.filter("features IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("features").alias("features"))
    )


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(features).to_numpy().reshape(-1, len(FEATURES)).astype(float)


def _build_training_pairs(
    num_positives: int, num_negatives: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build positive/negative index pairs in which each example appears at least ``_MIN_PAIRS_PER_EXAMPLE`` times."""
    pairs = np.arange(
        _MIN_PAIRS_PER_EXAMPLE * max(num_positives, num_negatives)
        if num_positives and num_negatives
        else 0
    )
    return pairs % max(1, num_positives), np.random.default_rng(0).permutation(
        pairs
    ) % max(1, num_negatives)


def _select_threshold(
    thresholds: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> float:
    """Return the threshold with the fewest misclassifications. Among ties, pick the one closest to their midpoint."""
    errors = (
        np.searchsorted(np.sort(positives), thresholds)
        + len(negatives)
        - np.searchsorted(np.sort(negatives), thresholds)
    )
    best = thresholds[errors == errors.min()]
    return float(best[np.abs(best - (best[0] + best[-1]) / 2).argmin()])
