"""Unsupervised anomaly scoring of each sender's daily activity against the member baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    hour,
    lit,
    log,
    stddev_pop,
    struct,
    zeroifnull,
)

from tiermail.functions.rules import hit_count

# Mail that arrives outside these hours counts as sent at night.
FIRST_DAY_HOUR, LAST_DAY_HOUR = 6, 21
# Pseudo-count that smooths daily rates toward the baseline, limiting the effect of one outlier.
PRIOR_MESSAGES = 3


def risk_indicators() -> dict[str, Column]:
    """Return predicates for message traits that are more common in compromised accounts."""
    return {
        "at_night": ~hour("ts").between(FIRST_DAY_HOUR, LAST_DAY_HOUR),
        "with_link": hit_count(col("link_hosts")) > 0,
        "with_attachment": hit_count(col("attachment_names")) > 0,
        "flagged": hit_count(col("other_rules")) > 0,
    }


def aggregate_daily_sender_stats(messages: DataFrame) -> DataFrame:
    """Count messages per sender and ``mail_date``, in total and for each of ``risk_indicators``."""
    counts = [count_if(indicator).alias(indicator) for indicator in risk_indicators()]
    return messages.groupBy("sender", "mail_date").agg(
        count("*").alias("message_count"), *counts
    )


def with_anomaly_score(daily_stats: DataFrame) -> DataFrame:
    """Add ``anomaly_score``, the sum of the positive z-scores for risk indicators and volume.

    Indicator rates are compared with the unweighted mean over all sender-days, so one high-volume
    relay can't dominate the baseline. Volume is compared with the same sender's other days.
    """
    message_count = col("message_count")
    log_volume = log("message_count")
    metrics = {
        "volume": log_volume,
        **{
            indicator: col(indicator) / message_count for indicator in risk_indicators()
        },
    }
    baseline = daily_stats.agg(
        *[
            struct(zeroifnull(avg(value)), stddev_pop(value)).alias(name)
            for name, value in metrics.items()
        ]
    ).first()

    sender_window = Window.partitionBy("sender")
    score = lit(0.0)
    for name, (mean, stddev) in baseline.asDict().items():
        if name == "volume":
            # Substitute the global mean for the current day in the sender's average.
            excess = log_volume - (
                F.sum(log_volume).over(sender_window) - log_volume + mean
            ) / count("*").over(sender_window)
        else:
            excess = (col(name) - mean * message_count) / (
                message_count + PRIOR_MESSAGES
            )
        if stddev:
            score += greatest(excess / stddev, lit(0.0))
    return daily_stats.withColumn("anomaly_score", score)
