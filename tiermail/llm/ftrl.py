"""Sparse logistic regression with sharded FTRL-Proximal training.

The update rule follows McMahan et al., "Ad click prediction: a view from the trenches" (2013). Each
coordinate has its own learning rate and stays exactly zero until its accumulated gradient exceeds
the L1 penalty. The algorithm is sequential, so Spark trains shards of the examples in parallel,
averages their optimizer states and resumes training from the average.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

# Fixed intercept: the prior treats label 1 as the minority class.
PRIOR_LOG_ODDS = -2.0


@dataclass(frozen=True)
class FtrlConfig:
    """Hyperparameters for the FTRL optimizer.

    Attributes:
        alpha, beta: The per-coordinate learning rate is ``alpha / (beta + sqrt(n))``, where ``n``
            is the sum of squared gradients.
        l1, l2: Regularization strengths.
        epochs: Number of passes over each shard per averaging round.
        poolings: Number of averaging rounds. A single shard needs only one.
        shard_rows: Average number of examples per shard. Each task holds its shard in memory.
    """

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 3.0
    l2: float = 0.01
    epochs: int = 4
    poolings: int = 2
    shard_rows: int = 8_000

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the model weights from the optimizer state."""
        thresholded_z = z - np.clip(z, -self.l1, self.l1)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def step(
        self,
        z: np.ndarray,
        n: np.ndarray,
        indices: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        """Update the state in place for one example with ``values`` at distinct ``indices``."""
        old_z, old_n = z[indices], n[indices]
        weights = self.weights(old_z, old_n)
        gradient = (sigmoid((weights * values).sum()) - label) * values
        n[indices] = new_n = old_n + gradient**2
        z[indices] = (
            old_z + gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )


class SparseWeights(NamedTuple):
    """Nonzero model weights, sorted by ascending index."""

    indices: np.ndarray
    values: np.ndarray


def sigmoid(margin: float) -> float:
    """Return the probability of label 1: an overflow-safe sigmoid of the margin plus the prior."""
    return 0.5 + 0.5 * np.tanh((PRIOR_LOG_ODDS + margin) / 2)


def fit(
    examples: DataFrame, dimension: int, get_values: Callable, config: FtrlConfig
) -> SparseWeights:
    """Train on rows of ``key``, ``label`` (0 or 1) and ``features`` (distinct indices).

    ``get_values`` maps an array of feature indices to their values. The keys are hashes that
    determine each example's shard and training order, so the result is independent of input
    partitioning. The state has at most ``dimension`` entries. Empty input gives all-zero weights.
    """
    n_shards = max(1, ceil(examples.count() / config.shard_rows))
    sharded = examples.withColumn("shard", pmod("key", lit(n_shards))).groupBy("shard")
    state = (np.empty(0, np.int32), np.empty(0), np.empty(0))
    for _ in range(config.poolings if n_shards > 1 else 1):
        broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

        def train(shard: pa.Table) -> pa.Table:
            return _train_shard(
                shard, broadcast_state.value, dimension, get_values, config
            )

        # Sum as decimals so that the result doesn't depend on shard completion order.
        means = [
            F.sum(col(name).cast("decimal(24,9)")).cast("double") / n_shards
            for name in "zn"
        ]
        shard_states = sharded.applyInArrow(train, "index int, z float, n float")
        averaged = shard_states.groupBy("index").agg(*means).toArrow().sort_by("index")
        state = tuple(column.to_numpy() for column in averaged.columns)
    indices = state[0]
    weights = config.weights(*state[1:])
    return SparseWeights(indices[weights != 0], weights[weights != 0])


def _train_shard(
    shard: pa.Table,
    initial_state: tuple,
    dimension: int,
    get_values: Callable,
    config: FtrlConfig,
) -> pa.Table:
    z, n = np.zeros((2, dimension), np.float32)
    z[initial_state[0]], n[initial_state[0]] = initial_state[1:]
    labels = shard["label"].to_numpy()
    features = shard["features"]
    order = np.lexsort((labels, shard["key"].to_numpy()))
    examples = [(features[i].values.to_numpy(), labels[i]) for i in order]
    for _ in range(config.epochs):
        for indices, label in examples:
            config.step(z, n, indices.astype(np.intp), get_values(indices), label)
    # Most coordinates have a negligible accumulated gradient. Prune them to keep the state small.
    active = np.flatnonzero(np.abs(z) > config.l1 / 10).astype(np.int32)
    return pa.table({"index": active, "z": z[active], "n": n[active]})
