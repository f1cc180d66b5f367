"""Naive Bayes on message features, as a fallback for the external attack score.

The model is a table of counts, so training takes a single aggregation over the log.
Only the highest-weighted feature of each type is used. This avoids treating the words of a phrase
as independent evidence, and prevents diluting an attack with benign words or links.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    count_if,
    exp,
    explode,
    explode_outer,
    floor,
    lit,
    log,
    try_divide,
    when,
    zeroifnull,
)

from tiermail.functions.traits import FEATURE_TYPES, is_feature_type

# Sentinel feature ID for the model row that counts all messages.
ALL_MESSAGES = -1
# Smoothing pseudo-count per feature, split between the classes according to the base rate.
PRIOR_MESSAGES = 10
# Scores are binned to this many decimal places when computing ROC AUC.
AUC_DIGITS = 5
# Number of steps from 0 to 1 in the threshold grid search.
THRESHOLD_STEPS = 20


def fit(examples: DataFrame, *group_keys: str) -> DataFrame:
    """Count ``attacks`` and ``others`` in labelled messages per group and feature (``trait``)."""
    feature = explode(array_append("traits", ALL_MESSAGES)).alias("trait")
    return (
        examples.select(*group_keys, "label", feature)
        .groupBy(*group_keys, "trait")
        .agg(
            count_if("label").alias("attacks"), count_if(~col("label")).alias("others")
        )
    )


def attack_rate(model: DataFrame) -> float:
    """Return the attack rate in the model's training data, with Laplace smoothing."""
    totals = model.filter(col("trait") == ALL_MESSAGES).select("attacks", "others")
    positives, negatives = totals.first() or (0, 0)
    return (positives + 1) / (positives + negatives + 2)


def score(
    messages: DataFrame,
    model: DataFrame,
    feature_types: Sequence[str] = FEATURE_TYPES,
    prior: float | None = None,
) -> DataFrame:
    """Replace ``traits`` with log-odds evidence per feature type and a ``score`` from 0 to 1.

    Duplicate rows are collapsed. ``prior`` overrides the model's attack rate as the class prior.
    Features unseen in training have zero weight.
    """
    base_rate = attack_rate(model)
    positive_freq = col("attacks") / base_rate + PRIOR_MESSAGES
    negative_freq = col("others") / (1 - base_rate) + PRIOR_MESSAGES
    # Safe to broadcast: feature hashing limits the model to FEATURES_PER_TYPE rows per type.
    weights = broadcast(
        model.select("trait", log(positive_freq / negative_freq).alias("weight"))
    )

    weight = zeroifnull("weight")
    feature = col("trait")
    evidence = {
        f"{name}_evidence": F.max(when(is_feature_type(feature, name), weight))
        for name in feature_types
    }
    class_prior = base_rate if prior is None else prior
    log_odds = sum(evidence.values(), lit(math.log(class_prior / (1 - class_prior))))
    group_keys = messages.drop("traits").columns
    return (
        messages.select(*group_keys, explode_outer("traits").alias("trait"))
        .join(weights, "trait", "left")
        .groupBy(*group_keys)
        .agg(
            *[value.alias(name) for name, value in evidence.items()],
            (1 / (1 + exp(-log_odds))).alias("score"),
        )
    )


def find_best_threshold(scored: DataFrame) -> float:
    """Return the decision threshold that maximizes F1, or 0.5 if there are no attacks.

    Ties go to the threshold closest to 0.5.
    """
    score_bin = floor(col("score") * THRESHOLD_STEPS)
    histogram = (
        scored.groupBy(score_bin).agg(count_if("label"), F.count("label")).collect()
    )
    positives = sum(count for _, count, _ in histogram)

    def evaluate_threshold(step: int) -> tuple[float, float]:
        flagged = [counts for score_bin, *counts in histogram if score_bin >= step]
        true_positives = sum(tp for tp, _ in flagged)
        flagged_count = sum(count for _, count in flagged)
        return 2 * true_positives / max(flagged_count + positives, 1), -abs(
            step - THRESHOLD_STEPS / 2
        )

    return max(range(1, THRESHOLD_STEPS), key=evaluate_threshold) / THRESHOLD_STEPS


def evaluate_auc(scored: DataFrame) -> DataFrame:
    """Return one row with the class counts (``attacks`` and ``others``) and the ROC AUC.

    The AUC is computed from a score histogram, whose size is bounded however large the log is.
    """
    positives = col("attacks")
    negatives = col("others")
    histogram = scored.groupBy(
        floor(col("score") * 10**AUC_DIGITS).alias("level")
    ).agg(count_if("label").alias("attacks"), count_if(~col("label")).alias("others"))
    negatives_below = F.sum(negatives).over(Window.orderBy("level")) - negatives / 2
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    return histogram.withColumn("outranked", negatives_below).agg(
        zeroifnull(F.sum(positives)).alias("attacks"),
        zeroifnull(F.sum(negatives)).alias("others"),
        try_divide(F.sum(positives * col("outranked")), pair_count).alias("auc"),
    )
