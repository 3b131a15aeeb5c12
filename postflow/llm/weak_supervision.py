"""Train a classifier from the votes of noisy labeling functions (Ratner et al., 2016).

Each candidate row has a ``kind``, a ``votes`` array with 1, -1 or 0 (abstain) per labeling
function, and a fixed-length ``features`` array of hash bucket indices.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURE_BUCKETS = 2**15
EXAMPLES_PER_BALLOT = 200

# Prior strength: the number of votes needed to outweigh a labeling function's prior reliability.
PRIOR_VOTES = 50
RELIABILITY_RANGE = (0.55, 0.99)
EM_STEPS = 1_000
GRADIENT_STEPS = 150
LEARNING_RATE = 0.3
L2_PENALTY = 0.05


@dataclass(frozen=True)
class WeakSupervisionModel:
    """Labeling function ``reliabilities`` per kind and classifier ``weights`` per hash bucket."""

    reliabilities: dict[str, np.ndarray]
    weights: np.ndarray

    def probability(self, features: Column) -> Column:
        """Return the probability that a candidate with these ``features`` is positive."""
        weights = F.from_json(
            F.lit(json.dumps(self.weights.round(4).tolist())), "array<double>"
        )
        score = F.aggregate(
            features, F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
        )
        return 1 / (1 + F.exp(-score))


def hash_features(kind: Column, raw_features: Column) -> Column:
    """Hash each raw feature, together with ``kind`` and its array position, to a bucket index."""
    return F.transform(
        raw_features,
        lambda feature, i: F.pmod(F.hash(kind, i, feature), F.lit(FEATURE_BUCKETS)),
    )


def fit_weak_model(
    candidates: DataFrame,
    priors: Sequence[float],
    examples_per_ballot: int = EXAMPLES_PER_BALLOT,
) -> WeakSupervisionModel:
    """Estimate labeling function reliabilities and train a classifier on the resulting soft labels.

    A *ballot* is a distinct (kind, votes) combination, so the number of ballots is bounded.
    Reliabilities are estimated over all candidates using per-ballot counts. The classifier is a
    logistic regression on a stratified sample of about ``examples_per_ballot`` rows per ballot, so
    that rare ballots are represented too.
    """
    ballot_hash = F.xxhash64("kind", "votes")
    feature_hash = F.xxhash64("features")
    ballot_counts = sorted(
        candidates.groupBy("kind", "votes")
        .agg(
            F.min_by("features", feature_hash).alias("features"),
            F.count("*").alias("size"),
        )
        .withColumn("ballot", ballot_hash)
        .collect()
    )
    if not ballot_counts:
        return WeakSupervisionModel({}, np.zeros(FEATURE_BUCKETS))
    reliabilities = {}
    for kind, kind_rows in groupby(ballot_counts, attrgetter("kind")):
        votes, counts = map(np.array, zip(*map(attrgetter("votes", "size"), kind_rows)))
        reliabilities[kind] = estimate_reliabilities(votes, counts, np.array(priors))

    sizes_json = json.dumps({row.ballot: row.size for row in ballot_counts})
    ballot_size = F.from_json(F.lit(sizes_json), "map<string, long>")[
        ballot_hash.cast("string")
    ]
    sample = candidates.filter(F.pmod(feature_hash, ballot_size) < examples_per_ballot)
    # Duplicates share a hash and may all miss the sample, so always include one example per ballot.
    examples = ballot_counts + sorted(
        sample.select("kind", "votes", "features").distinct().collect()
    )
    labels = [
        compute_posterior(np.array(row.votes), reliabilities[row.kind])
        for row in examples
    ]
    features = np.array([row.features for row in examples])
    return WeakSupervisionModel(
        reliabilities, _fit_logistic_regression(features, np.array(labels))
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Estimate each labeling function's accuracy when it votes, using expectation-maximization.

    ``votes`` has one row per vote combination, and ``counts`` holds the number of candidates with
    each. Rows with a single vote carry no information about accuracy and are excluded.
    """
    weights = np.where(np.abs(votes).sum(axis=1) > 1, counts, 0)
    total_votes = weights @ np.abs(votes)
    reliabilities = priors
    for _ in range(EM_STEPS):
        posterior = compute_posterior(votes, reliabilities)[:, None]
        correct_votes = weights @ (
            (votes > 0) * posterior + (votes < 0) * (1 - posterior)
        )
        estimate = (correct_votes + PRIOR_VOTES * priors) / (total_votes + PRIOR_VOTES)
        previous = reliabilities
        reliabilities = np.clip(estimate, *RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < 1e-7:
            break
    return reliabilities


def compute_posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the positive-class probability, assuming independent ``votes`` and a uniform prior."""
    return _sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the weights with AdaGrad, whose adaptive step size suits rare and frequent buckets."""
    weights = np.zeros(FEATURE_BUCKETS)
    grad_sq_sum = np.ones(FEATURE_BUCKETS)
    for _ in range(GRADIENT_STEPS):
        errors = np.repeat(
            _sigmoid(weights[features].sum(axis=1)) - labels, features.shape[1]
        )
        gradient = (
            np.bincount(features.ravel(), errors, FEATURE_BUCKETS)
            + L2_PENALTY * weights
        )
        grad_sq_sum += gradient**2
        weights -= LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
    return weights


def _sigmoid(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-scores))
