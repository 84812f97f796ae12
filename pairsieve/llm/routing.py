"""Learn a partitioning of a vector space from the k-nearest-neighbor graph of a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SMOOTHING_STEPS = 40
VOTING_STEPS = 8
TRAINING_STEPS = 400
TRAINING_BATCH_SIZE = 512
LEARNING_RATE = 0.1


@dataclass(frozen=True)
class Router:
    """A softmax classifier that predicts which partitions contain a unit vector's neighbors."""

    weights: np.ndarray
    offsets: np.ndarray

    def logits(self, unit_vectors: np.ndarray) -> np.ndarray:
        return unit_vectors @ self.weights + self.offsets

    def ranking(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        return np.argsort(-self.logits(unit_vectors), axis=1, kind="stable")


def balanced_partition(
    neighbors: np.ndarray, levels: int, rng: np.random.Generator
) -> np.ndarray:
    """Split a graph, given as adjacency lists, into 2**levels equal-sized partitions with a small edge cut.

    Each level applies spectral bisection to every partition: random values are smoothed along its edges to
    approximate the Fiedler vector, which is split at the median. Label propagation then moves nodes to the side that
    holds most of their neighbors, while keeping the halves balanced.
    """
    num_nodes, degree = neighbors.shape
    nodes = np.repeat(np.arange(num_nodes), degree)
    src, dst = np.concatenate([nodes, neighbors.ravel()]), np.concatenate(
        [neighbors.ravel(), nodes]
    )
    partition_ids = np.zeros(num_nodes, np.int64)

    def smooth(values: np.ndarray) -> np.ndarray:
        return (np.bincount(src, values[dst], num_nodes) + values) / (
            np.bincount(src, minlength=num_nodes) + 1
        )

    def partition_mean(values: np.ndarray) -> np.ndarray:
        return (
            np.bincount(partition_ids, values)[partition_ids]
            / np.bincount(partition_ids)[partition_ids]
        )

    def split_at_median(values: np.ndarray) -> np.ndarray:
        ranks = np.argsort(np.lexsort((values, partition_ids)))
        return ranks > partition_mean(ranks)

    for _ in range(levels):
        is_internal_edge = partition_ids[src] == partition_ids[dst]
        src, dst = src[is_internal_edge], dst[is_internal_edge]
        direction = rng.standard_normal(num_nodes)
        for _ in range(SMOOTHING_STEPS):
            direction = smooth(direction)
            direction -= partition_mean(direction)
            direction /= np.sqrt(partition_mean(direction**2)) + 1e-12
        sides = split_at_median(direction)
        for _ in range(VOTING_STEPS):
            sides = split_at_median(smooth(sides.astype(float)) + 0.01 * direction)
        partition_ids = 2 * partition_ids + sides
    return partition_ids


def train_router(
    unit_vectors: np.ndarray,
    labels: np.ndarray,
    num_partitions: int,
    rng: np.random.Generator,
) -> Router:
    """Train a router with Adam. ``labels`` lists the partitions of each vector and its neighbors, as soft labels."""
    mean = unit_vectors.mean(axis=0)
    std = (unit_vectors - mean).std() or 1.0
    inputs = np.column_stack(
        [(unit_vectors - mean) / std, np.ones(len(unit_vectors))]
    ).astype(np.float32)
    weights, momentum, variance = np.zeros(
        (3, inputs.shape[1], num_partitions), np.float32
    )
    for step in range(1, TRAINING_STEPS + 1):
        batch = rng.integers(len(unit_vectors), size=TRAINING_BATCH_SIZE)
        logits = inputs[batch] @ weights
        errors = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors /= errors.sum(axis=1, keepdims=True)
        np.subtract.at(
            errors, (np.arange(len(batch))[:, None], labels[batch]), 1 / labels.shape[1]
        )
        gradient = inputs[batch].T @ errors / len(batch)
        momentum += 0.1 * (gradient - momentum)
        variance += 0.01 * (gradient**2 - variance)
        step_size = LEARNING_RATE * (1 - step / TRAINING_STEPS) / (1 - 0.9**step)
        weights -= step_size * momentum / (np.sqrt(variance / (1 - 0.99**step)) + 1e-8)
    coefficients = weights[:-1].astype(np.float64) / std
    return Router(coefficients, weights[-1] - mean @ coefficients)
