"""Assign source blocks to the slots of a data mixture. Any task can compute any shard independently from the seed."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa

SLOT_SCHEMA = "shard bigint, slot bigint, source_no bigint, epoch bigint, block bigint, block_words bigint"
FEISTEL_ROUNDS = 6


def allocate_capped_targets(
    weights: Sequence[float], caps: Sequence[int], total: float
) -> list[Fraction]:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess over a cap to the other sources."""
    weights = [Fraction(weight) for weight in weights]
    targets = [Fraction(0)] * len(weights)
    remaining = Fraction(total)
    remaining_weight = sum(weights)
    active_sources = (source for source, weight in enumerate(weights) if weight)
    for source in sorted(
        active_sources, key=lambda source: caps[source] / weights[source]
    ):
        targets[source] = min(
            Fraction(caps[source]), remaining * weights[source] / remaining_weight
        )
        remaining -= targets[source]
        remaining_weight -= weights[source]
    return targets


class Schedule:
    """Samples blocks from each source into shards. ``sizes`` and ``quotas`` are per-source word counts.

    Each source is read in epochs. An epoch reads the full blocks in a new pseudorandom order, followed by the
    source's trailing partial block. The last sampled block is truncated to meet the quota.
    """

    def __init__(
        self,
        sizes: Sequence[int],
        quotas: Sequence[int],
        block_words: int,
        shard_blocks: int,
        seed: int,
    ):
        self._sizes = np.maximum(np.array(sizes, np.int64), 1)
        self._quotas = np.array(quotas, np.int64)
        self._block_words = block_words
        self._shard_blocks = shard_blocks
        self._seed = seed
        self._epoch_blocks = -(-self._sizes // block_words)
        epochs, remainder = np.divmod(self._quotas, self._sizes)
        self._draws = epochs * self._epoch_blocks - (-remainder // block_words)
        self.shard_count = -(-int(self._draws.sum()) // shard_blocks)

    def source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source block counts for all preceding shards combined and for this shard.

        The shard range is bisected until only this shard remains. At each step, the first half samples multinomial
        counts in proportion to the range's block counts and the second half takes the remainder, so the totals
        across all shards meet the quotas.
        """
        low, high = 0, self.shard_count
        offsets = np.zeros_like(self._draws)
        counts = self._draws
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self._seed, low, high])
            first_half = _sample_capped_multinomial(
                counts, (middle - low) * self._shard_blocks, rng
            )
            if shard < middle:
                high, counts = middle, first_half
            else:
                low = middle
                offsets = offsets + first_half
                counts = counts - first_half
        return offsets, counts

    def slots(self, shard: int) -> pa.RecordBatch:
        """Return one shard's slot assignments as a record batch matching ``SLOT_SCHEMA``."""
        offsets, counts = self.source_counts(shard)
        source = np.repeat(np.arange(len(counts)), counts)
        sample_index = (
            np.arange(len(source)) + (offsets + counts - counts.cumsum())[source]
        )
        size = self._sizes[source]
        epoch, position = np.divmod(sample_index, self._epoch_blocks[source])

        key = _splitmix64(
            _splitmix64(_splitmix64(np.full_like(source, self._seed)) ^ source) ^ epoch
        )
        full_blocks = size // self._block_words
        block = position.copy()
        is_full = position < full_blocks
        block[is_full] = permute_indexes(
            position[is_full], full_blocks[is_full], key[is_full]
        )
        remaining_words = (
            np.minimum(size, self._quotas[source] - epoch * size)
            - position * self._block_words
        )
        columns = {
            "shard": np.full_like(source, shard),
            "slot": np.random.default_rng([self._seed, shard, shard]).permutation(
                len(source)
            ),
            "source_no": source,
            "epoch": epoch,
            "block": block,
            "block_words": np.minimum(remaining_words, self._block_words),
        }
        return pa.record_batch(columns)

    def slots_of_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the ``slots`` for each shard id in the first column of ``batches``."""
        for batch in batches:
            yield from map(self.slots, batch.column(0).to_pylist())


def permute_indexes(
    indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed permutation of ``[0, size)`` without materializing the permutation.

    Uses a Feistel network over the next even power of two, with cycle walking for results that are out of range.
    """
    half_bits = (np.frexp(sizes - 1)[1].astype(np.int64) + 1) // 2
    result = indexes.copy()
    pending = np.arange(len(indexes))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = result[pending] >> bits
        right = result[pending] & mask
        for round_index in range(FEISTEL_ROUNDS):
            left, right = right, left ^ (
                _splitmix64(keys[pending] ^ (right * FEISTEL_ROUNDS + round_index))
                & mask
            )
        result[pending] = left << bits | right
        pending = pending[result[pending] >= sizes[pending]]
    return result


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, using its published constants."""
    state = values.view(np.uint64) + 0x9E3779B97F4A7C15
    state = (state ^ state >> 30) * 0xBF58476D1CE4E5B9
    state = (state ^ state >> 27) * 0x94D049BB133111EB
    return (state ^ state >> 31).view(np.int64)


def _sample_capped_multinomial(
    caps: np.ndarray, num_samples: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample multinomial counts in proportion to ``caps``, resampling any excess over a source's cap."""
    counts = np.zeros_like(caps)
    while shortfall := num_samples - counts.sum():
        available = caps - counts
        counts += np.minimum(
            rng.multinomial(shortfall, available / available.sum()), available
        )
    return counts
