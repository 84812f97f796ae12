"""Vectorized Viterbi decoding of whole character lattices under an n-gram model.

A lattice is a sequence of *ambiguous runs*, each with a few candidate readings, separated by fixed symbols. The model
has a bounded context, so all paths converge after that many fixed symbols. The lattice therefore splits losslessly into
independent segments, whose trellises advance in lockstep, one run per step.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

NUM_SYMBOLS = 32
NGRAM_ORDER = 4
NUM_CONTEXTS = NUM_SYMBOLS ** (NGRAM_ORDER - 1)
# The first symbol is a word boundary, which resets the context. The last is padding and represents no symbol.
BOUNDARY, NOTHING = 0, NUM_SYMBOLS - 1

# Costs are quantized to integers so that sums do not depend on the order of addition.
UNITS_PER_NAT = 1000
STRETCHES_PER_TRELLIS = 16_384

# A path is packed into one integer: its cost in the high bits, the index of its context's first n-gram in the low bits.
_NGRAM_BITS = (NUM_CONTEXTS * NUM_SYMBOLS - 1).bit_length()
_NGRAM_MASK = NUM_CONTEXTS * NUM_SYMBOLS - 1


class Readings(NamedTuple):
    """Parallel arrays of each reading's ``symbol``, repeat count (``times``) and ``cost``.

    A ``symbol`` or ``times`` of -1 keeps the value observed in the input.
    """

    symbol: np.ndarray
    times: np.ndarray
    cost: np.ndarray


class AmbiguousRuns(NamedTuple):
    """Parallel arrays of the span and the range of candidate readings for each ambiguous run of equal characters."""

    start: np.ndarray
    end: np.ndarray
    first_reading: np.ndarray
    reading_count: np.ndarray


def build_path_increments(costs: np.ndarray) -> np.ndarray:
    """Convert each n-gram's cost in nats to the increment added to a packed path when its last symbol is consumed."""
    ngrams = np.arange(len(costs))
    symbols = ngrams % NUM_SYMBOLS
    context_deltas = (symbols != BOUNDARY) * (ngrams % NUM_CONTEXTS * NUM_SYMBOLS) - (
        ngrams - symbols
    )
    return (symbols != NOTHING) * (
        (quantize_costs(costs) << _NGRAM_BITS) + context_deltas
    )


def quantize_costs(nats: np.ndarray) -> np.ndarray:
    return np.rint(np.asarray(nats, np.float64) * UNITS_PER_NAT).astype(np.int64)


def viterbi_decode(
    symbols: np.ndarray, runs: AmbiguousRuns, readings: Readings, increments: np.ndarray
) -> np.ndarray:
    """Return the reading of each run on the minimum-cost path.

    ``symbols`` must begin and end with ``NGRAM_ORDER`` fixed boundaries. When paths merge at equal cost, ties are
    broken by the lower previous context, then by the earlier reading.
    """
    gaps = np.append(runs.start[1:], len(symbols)) - runs.end
    lookahead = np.array(
        [
            np.where(offset < gaps, symbols[runs.end + offset], NOTHING)
            for offset in range(NGRAM_ORDER - 1)
        ]
    )
    is_segment_end = (lookahead[-1] != NOTHING) | (lookahead == BOUNDARY).any(axis=0)
    segment_starts = np.flatnonzero(np.append(True, is_segment_end)[:-1])
    observed = symbols[runs.start]
    lengths = runs.end - runs.start
    decoded = np.zeros_like(runs.start)

    def advance(paths: np.ndarray, next_symbols: np.ndarray) -> np.ndarray:
        return paths + increments.take((paths & _NGRAM_MASK) + next_symbols)

    def extend_paths(
        paths: np.ndarray, run_idx: np.ndarray, reading: np.ndarray
    ) -> np.ndarray:
        symbol = readings.symbol.take(reading)
        repeats = readings.times.take(reading)
        symbol = np.where(symbol < 0, observed.take(run_idx), symbol)
        repeats = np.where(repeats < 0, lengths.take(run_idx), repeats)
        paths = advance(paths + (readings.cost.take(reading) << _NGRAM_BITS), symbol)
        active = np.flatnonzero(repeats > 1)
        for consumed in range(2, NGRAM_ORDER):
            paths[active] = advance(paths[active], symbol[active])
            active = active[repeats[active] > consumed]
        # The context now contains only this symbol, so every further repeat has the same cost.
        paths[active] += (repeats[active] - NGRAM_ORDER + 1) * (
            advance(paths[active], symbol[active]) - paths[active]
        )
        for fixed_symbols in lookahead:
            paths = advance(paths, fixed_symbols.take(run_idx))
        return paths

    for batch_start, batch_end in pairwise(
        [*range(0, len(segment_starts), STRETCHES_PER_TRELLIS), len(segment_starts)]
    ):
        run_idx, trellis = segment_starts[batch_start:batch_end], []
        paths, path_idx = np.zeros_like(run_idx), np.zeros_like(run_idx)
        for lag in range(NGRAM_ORDER - 1, 0, -1):
            paths = advance(paths, symbols[runs.start[run_idx] - lag])
        while len(run_idx):
            counts = runs.reading_count[run_idx]
            parents = np.repeat(np.arange(len(run_idx)), counts)
            reading = np.arange(len(parents)) + (
                runs.first_reading[run_idx] + counts - counts.cumsum()
            ).take(parents)
            paths = extend_paths(paths.take(parents), run_idx.take(parents), reading)
            survivors = _select_survivor_paths(paths, run_idx.take(parents))
            paths, run_idx = paths[survivors], run_idx[parents[survivors]]
            trellis.append((run_idx, reading[survivors], path_idx[parents[survivors]]))
            path_idx = np.flatnonzero(~is_segment_end[run_idx])
            paths, run_idx = paths[path_idx], run_idx[path_idx] + 1
        for run_idx, reading, backpointers in reversed(trellis):
            path_idx = np.concatenate(
                [path_idx, np.flatnonzero(is_segment_end[run_idx])]
            )
            decoded[run_idx[path_idx]], path_idx = (
                reading[path_idx],
                backpointers[path_idx],
            )
    return decoded


def _select_survivor_paths(paths: np.ndarray, run_idx: np.ndarray) -> np.ndarray:
    """Return the index of the minimum-cost path for each run and context, taking the first on ties."""
    nodes = run_idx << _NGRAM_BITS | paths & _NGRAM_MASK
    order = np.argsort(nodes, kind="stable")
    nodes = nodes.take(order)
    starts = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1]))
    minima = np.minimum.reduceat(
        (paths.take(order) & ~_NGRAM_MASK) + np.arange(len(order)), starts
    )
    return order[starts + (minima - starts & _NGRAM_MASK)]
