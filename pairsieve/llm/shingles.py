"""Task-local MinHash kernels: sketch a text, and compare the signatures or full shingle sets within a tile."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

# Maximum probability that signature verification rejects a pair whose similarity is exactly at the threshold.
SIGNATURE_MISS_PROBABILITY = 1e-8
SHINGLE_BATCH_SIZE = 256
COLUMNS_PER_STEP = 4096


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate threshold and MinHash LSH parameters.

    shingle_words  words per shingle; a shorter text becomes a single shingle. Only A-Z is lowercased
    min_percent    minimum Jaccard similarity of two shingle sets, in percent, for their texts to be linked
    bands, band_minima
                   number of LSH bands, and MinHash values per band. A pair with similarity s shares no band with
                   probability (1 - s ** band_minima) ** bands: 5e-7 at 0.8 and 1e-10 at 0.85 by default. A lower
                   ``min_percent`` needs more or shorter bands.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 48
    band_minima: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_minima) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "shingle_words, bands and band_minima must be positive, and min_percent in 1 to 100"
            )

    def sketch(self, text: bytes) -> tuple[int, bytes | None, bytes | None]:
        """Return the distinct shingle count, a digest of the words, and a signature with one byte per MinHash value."""
        words = text.lower().split()
        if not words:
            return 0, None, None
        hashes = np.fromiter(
            map(xxhash.xxh32_intdigest, self._shingles(words)), np.uint32
        )
        multipliers, offsets = self._hash_family
        min_hashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
        for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
            permuted = hashes[start : start + SHINGLE_BATCH_SIZE, None] * multipliers
            permuted += offsets
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        signature = (min_hashes * multipliers >> 24).astype(np.uint8)
        return (
            len(hashes),
            hashlib.sha256(b" ".join(words)).digest()[:16],
            signature.tobytes(),
        )

    def agreeing_blocks(self, tile: pa.Table) -> dict[str, np.ndarray]:
        """Verify signatures, and return each ``node`` with the blocks where it has a likely match of another label.

        Each query row (``asks``) is compared with all candidate rows (``answers``). The pairs never leave the task.
        """
        nodes, labels, is_query, is_candidate = (
            tile[name].to_numpy() for name in ("node", "label", "asks", "answers")
        )
        signatures = np.frombuffer(
            b"".join(tile["signature"].to_pylist()), np.uint8
        ).reshape(len(tile), -1)
        blocks, block_idx = np.unique(tile["block"].to_numpy(), return_inverse=True)
        has_match = np.zeros((len(tile), len(blocks)), bool)
        for row in np.flatnonzero(is_query):
            candidates = np.flatnonzero(is_candidate & (labels != labels[row]))
            candidates = candidates[
                ~(
                    has_match[row, block_idx[candidates]]
                    & has_match[candidates, block_idx[row]]
                )
            ]
            agreements = np.bitwise_count(
                np.packbits(signatures[candidates] == signatures[row], axis=1)
            ).sum(axis=1)
            matches = candidates[agreements >= self._least_agreement]
            has_match[row, block_idx[matches]] = has_match[matches, block_idx[row]] = (
                True
            )
        rows, other_block_idx = np.nonzero(has_match)
        return {
            "node": nodes[rows],
            "block": blocks[block_idx[rows]],
            "other_block": blocks[other_block_idx],
        }

    def confirmed_stars(self, tile: pa.Table) -> dict[str, np.ndarray]:
        """Return ``node`` to ``root`` edges for the connected components of a tile under exact Jaccard similarity."""
        sets = [
            pa.array(self._shingles(text.as_py().lower().split()), pa.large_binary())
            for text in tile["text"]
        ]
        sizes = np.array([len(shingles) for shingles in sets])
        overlaps = _intersection_sizes(
            pa.concat_arrays(sets).dictionary_encode().indices.to_numpy(), sizes
        )
        nodes = tile["node"].to_numpy()
        roots = np.full(len(tile), -1)
        for root in np.argsort(nodes):
            stack = [root] if roots[root] < 0 else []
            roots[stack] = root
            while stack:
                row = stack.pop()
                is_linked = 100 * overlaps[row] >= self.min_percent * (
                    sizes[row] + sizes - overlaps[row]
                )
                neighbors = np.flatnonzero(is_linked & (roots < 0))
                roots[neighbors] = root
                stack += neighbors.tolist()
        is_non_root = nodes != nodes[roots]
        return {"node": nodes[is_non_root], "root": nodes[roots][is_non_root]}

    def _shingles(self, words: list[bytes]) -> set[bytes]:
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(self.shingle_words, len(words)))
                    )
                ),
            )
        )

    @cached_property
    def _hash_family(self) -> tuple[np.ndarray, np.ndarray]:
        """Random coefficients for the universal hash family a * x + b modulo 2 ** 32, with odd a."""
        shape = 2, self.bands * self.band_minima
        multipliers, offsets = np.random.default_rng(self.seed).integers(
            2**32, size=shape, dtype=np.uint32
        )
        return multipliers | 1, offsets

    @cached_property
    def _least_agreement(self) -> int:
        """The minimum number of matching MinHash values needed to pass signature verification.

        For a pair at the threshold, the match count is binomial and falls below this cutoff with probability at most
        ``SIGNATURE_MISS_PROBABILITY``.
        """
        trials = self.bands * self.band_minima
        pct = self.min_percent
        scaled_cdf = accumulate(
            math.comb(trials, n) * pct**n * (100 - pct) ** (trials - n)
            for n in range(trials + 1)
        )
        return sum(
            total / 100**trials <= SIGNATURE_MISS_PROBABILITY for total in scaled_cdf
        )


def _intersection_sizes(shingle_ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the pairwise intersection sizes of concatenated sets of shingle ids.

    Uses a chunked incidence matrix product, restricted to shingles that occur in more than one set.
    """
    is_shared = np.bincount(shingle_ids) > 1
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[is_shared[shingle_ids]]
    chunk_ids, columns = np.divmod(
        is_shared.cumsum()[shingle_ids[is_shared[shingle_ids]]] - 1, COLUMNS_PER_STEP
    )
    counts = np.zeros((len(sizes), len(sizes)))
    chunk_order = np.argsort(chunk_ids, kind="stable")
    for start, stop in pairwise([0, *np.bincount(chunk_ids).cumsum()]):
        chunk = chunk_order[start:stop]
        incidence = np.zeros((len(sizes), columns[chunk].max() + 1), np.float32)
        incidence[set_ids[chunk], columns[chunk]] = 1
        counts += incidence @ incidence.T
    return counts.astype(np.int64)
