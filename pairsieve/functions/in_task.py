"""Executor-side helpers for logic with no built-in Spark expression. No other Python code runs inside tasks.

The module is pickled by value, so executors do not need this package installed.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def encode_sortable_fraction(value: Fraction) -> bytes:
    """Encode a fraction in [0, 1) as bytes whose sort order exactly matches numeric order.

    The bytes hold the continued fraction. Each term is length-prefixed and an infinite term terminates the
    list. Alternate terms are inverted because a larger term in those positions makes the value smaller.
    """
    terms = []
    numerator = value.numerator
    denominator = value.denominator
    while numerator:
        term, remainder = divmod(denominator, numerator)
        length = (term.bit_length() + 7) // 8
        terms.append(length.to_bytes(2, "big") + term.to_bytes(length, "big"))
        numerator, denominator = remainder, numerator
    terms.append(b"\xff\xff")
    return b"".join(
        term if i % 2 else bytes(255 - byte for byte in term)
        for i, term in enumerate(terms)
    )


def rank_against_bounds(bounds: np.ndarray, ids: pa.Array) -> pa.Array:
    """Map ids to ranks that preserve their order relative to the ascending ``bounds``: odd at a bound, else even."""
    return pa.array(
        bounds.searchsorted(ids, "left") + bounds.searchsorted(ids, "right"), pa.int64()
    )


def sum_fractions_exact(fraction_lists: pa.Array, factor: int) -> pa.Array:
    """Sum each list (e.g. ``1/17 2/190``), scale by ``factor``, and return the integer part and sortable remainder."""
    encoded = fraction_lists.dictionary_encode()
    ints, fracs = [], []
    for text in encoded.dictionary.to_pylist():
        int_part, frac_part = divmod(
            factor * sum(map(Fraction, text.split()), Fraction()), 1
        )
        ints.append(int_part)
        fracs.append(encode_sortable_fraction(frac_part))
    sums = pa.StructArray.from_arrays(
        [pa.array(ints, pa.int64()), pa.array(fracs, pa.binary())], ["whole", "rest"]
    )
    return sums.take(encoded.indices)


class _UnionFind:
    def __init__(self) -> None:
        self.parents: dict[int, int] = {}

    def root_of(self, node: int) -> int:
        """Return the root of the node's set, which is its smallest member."""
        parents = self.parents
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    def join(self, edges: pa.RecordBatch) -> list[bool]:
        """Union the endpoints of each edge and return whether each edge merged two different sets."""
        merged = []
        for a, b in zip(edges["entity_a"].to_pylist(), edges["entity_b"].to_pylist()):
            low, high = sorted((self.root_of(a), self.root_of(b)))
            self.parents[high] = low
            merged.append(low != high)
        return merged


def contending_terms(
    batches: Iterator[pa.RecordBatch], k: int, lower_only: bool
) -> Iterator[pa.RecordBatch]:
    """Yield one row per id list and neighbor, for neighbors that may be in a slice's top ``k`` by weight.

    Input rows are ``entity_id, slice, cardinality, ids``, sorted by the first two columns.
    """
    return (
        _top_k_candidates(batch, k, lower_only)
        for batch in _align_batches_to_slices(batches)
    )


def _align_batches_to_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no ``entity_id, slice`` group is split across batches."""
    pending = None
    for batch in batches:
        if not batch.num_rows:
            continue
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        last_start = np.flatnonzero(
            _run_start_mask(combined["entity_id"], combined["slice"])
        )[-1]
        pending = combined.slice(last_start)
        if last_start:
            yield combined.slice(0, last_start)
    if pending is not None:
        yield pending


def _run_start_mask(*columns: np.ndarray | pa.Array) -> np.ndarray:
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in map(np.asarray, columns):
        is_start[1:] |= values[1:] != values[:-1]
    return is_start


def _positions_within_runs(*columns: np.ndarray) -> np.ndarray:
    indices = np.arange(len(columns[0]))
    return indices - np.maximum.accumulate(
        np.where(_run_start_mask(*columns), indices, 0)
    )


def _slice_indices(batch: pa.RecordBatch) -> np.ndarray:
    return np.cumsum(_run_start_mask(batch["entity_id"], batch["slice"])) - 1


def _list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths()))


def _kth_largest_weight(
    groups: np.ndarray, weights: np.ndarray, sort_order: np.ndarray, k: int
) -> np.ndarray:
    """Return, for each edge, its group's k-th weight in ``sort_order``, or zero if the group has fewer than k edges."""
    kth = sort_order[_positions_within_runs(groups[sort_order]) == k - 1]
    thresholds = np.zeros(groups.max(initial=0) + 1, weights.dtype)
    thresholds[groups[kth]] = weights[kth]
    return thresholds[groups]


def _sort_neighbors(
    batch: pa.RecordBatch, row_groups: np.ndarray, lower_only: bool
) -> tuple[np.ndarray, ...]:
    """Return each neighbor's index in the flattened ``ids``, its row index and its id, sorted by group and id."""
    rows = _list_parent_indices(batch["ids"])
    entity_ids = np.asarray(batch["entity_id"])[rows]
    neighbors = np.asarray(batch["ids"].flatten())
    flat_idx = np.flatnonzero(
        neighbors < entity_ids if lower_only else neighbors != entity_ids
    )
    flat_idx = flat_idx[np.lexsort((neighbors[flat_idx], row_groups[rows[flat_idx]]))]
    return flat_idx, rows[flat_idx], neighbors[flat_idx]


def _top_k_candidates(
    batch: pa.RecordBatch, k: int, lower_only: bool
) -> pa.RecordBatch:
    """Prune neighbors that miss the top k by far more than floating-point error; exact weights rank the rest later."""
    row_groups = _slice_indices(batch)
    cardinalities = np.asarray(batch["cardinality"])
    flat_idx, rows, neighbors = _sort_neighbors(batch, row_groups, lower_only)

    is_edge_start = _run_start_mask(row_groups[rows], neighbors)
    edge_idx = np.cumsum(is_edge_start) - 1
    first_rows = rows[is_edge_start]
    groups = row_groups[first_rows]
    weights = np.bincount(edge_idx, 1 / cardinalities.astype(float)[rows])
    sort_order = np.lexsort((-weights, groups))
    is_candidate = weights * (1 + 1e-6) >= _kth_largest_weight(
        groups, weights, sort_order, k
    )

    # Single-block neighbors with equal cardinality tie exactly, so only the k smallest ids can qualify.
    singles = sort_order[(is_candidate & (np.bincount(edge_idx) == 1))[sort_order]]
    is_candidate[
        singles[
            _positions_within_runs(groups[singles], cardinalities[first_rows[singles]])
            >= k
        ]
    ] = False
    rows = rows[is_candidate[edge_idx]]
    flat_idx = flat_idx[is_candidate[edge_idx]]
    columns = [
        batch["entity_id"].take(rows),
        batch["ids"].flatten().take(flat_idx),
        batch["cardinality"].take(rows),
    ]
    return pa.record_batch(columns, names=["entity_a", "entity_b", "cardinality"])


def contending_units(
    batches: Iterator[pa.RecordBatch], k: int, lower_only: bool
) -> Iterator[pa.RecordBatch]:
    """Sum units per neighbor, keeping those that reach the slice's k-th largest with the entity's ``allowance`` added.

    Input rows are ``entity_id, slice, units, allowance, ids``, sorted by the first two columns.
    """
    for batch in _align_batches_to_slices(batches):
        row_groups = _slice_indices(batch)
        flat_idx, rows, neighbors = _sort_neighbors(batch, row_groups, lower_only)
        starts = np.flatnonzero(_run_start_mask(row_groups[rows], neighbors))
        groups = row_groups[rows[starts]]
        units = np.add.reduceat(np.asarray(batch["units"])[rows], starts)
        thresholds = _kth_largest_weight(groups, units, np.lexsort((-units, groups)), k)
        is_candidate = (
            np.bincount(row_groups, np.asarray(batch["allowance"]))[groups]
            >= thresholds - units
        )
        selected = starts[is_candidate]
        endpoints = batch["entity_id"].take(rows[selected]), batch[
            "ids"
        ].flatten().take(flat_idx[selected])
        columns = [*endpoints, units[is_candidate], (units == thresholds)[is_candidate]]
        yield pa.record_batch(
            columns, names=["entity_a", "entity_b", "small_units", "is_kth"]
        )


def contending_links(
    batches: Iterator[pa.RecordBatch], k: int, unit: int
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct edges that may be in a slice's top ``k`` by weight, with their shared blocks' cardinalities.

    Input rows are ``entity_id, slice, partner, small_units`` plus the partner's ``block_ids``, sorted by the first two
    columns. The self-loop row, where ``partner`` equals ``entity_id``, also has the ``cardinalities`` of its blocks.
    """
    for edges in _align_batches_to_slices(batches):
        groups = _slice_indices(edges)
        partners = np.asarray(edges["partner"])
        units = np.asarray(edges["small_units"])
        is_self_loop = partners == np.asarray(edges["entity_id"])
        shared = _shared_cardinalities(edges, groups, is_self_loop)
        block_weights = 1 / np.asarray(shared.flatten()).astype(float)
        weights = units / unit + np.bincount(
            _list_parent_indices(shared), block_weights, edges.num_rows
        )

        rows = np.lexsort((-units, partners, groups))
        rows = rows[_run_start_mask(groups[rows], partners[rows]) & ~is_self_loop[rows]]
        rows = rows[np.lexsort((-weights[rows], groups[rows]))]
        upper_bounds = weights * (
            1 + (np.asarray(shared.value_lengths()).max() + 4) * 2.0**-50
        )
        rows = rows[
            (upper_bounds >= _kth_largest_weight(groups, weights, rows, k))[rows]
        ]

        # Edges with identical terms tie exactly, so only the k smallest ids can qualify.
        term_codes = (
            pc.binary_join(shared.take(rows).cast(pa.list_(pa.string())), " ")
            .dictionary_encode()
            .indices
        )
        rows = rows[_positions_within_runs(groups[rows], units[rows], term_codes) < k]
        columns = [
            edges["entity_id"].take(rows),
            edges["partner"].take(rows),
            units[rows],
            shared.take(rows),
        ]
        yield pa.record_batch(
            columns, names=["entity_a", "entity_b", "small_units", "cardinalities"]
        )


def _shared_cardinalities(
    edges: pa.RecordBatch, groups: np.ndarray, is_self_loop: np.ndarray
) -> pa.ListArray:
    rows = _list_parent_indices(edges["block_ids"])
    blocks = edges["block_ids"].flatten().dictionary_encode()
    keys = groups[rows] * len(blocks.dictionary) + np.asarray(blocks.indices)
    idx = pc.index_in(keys, pa.array(keys[is_self_loop[rows]]))
    offsets = np.searchsorted(
        rows[np.asarray(idx.is_valid())], np.arange(edges.num_rows + 1)
    )
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), edges["cardinalities"].flatten().take(idx.drop_null())
    )


def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node in a partition's edges with the smallest id and the size of its connected component."""
    union_find = _UnionFind()
    for batch in batches:
        union_find.join(batch)
    nodes = list(union_find.parents)
    roots = [union_find.root_of(node) for node in nodes]
    sizes = Counter(roots)
    columns = {
        "entity_id": nodes,
        "cluster_id": roots,
        "cluster_size": [sizes[root] for root in roots],
    }
    yield pa.record_batch(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )


def spanning_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition's edges to a spanning forest by dropping those that would create a cycle."""
    union_find = _UnionFind()
    for batch in batches:
        yield batch.filter(pa.array(union_find.join(batch), pa.bool_()))


def find_bridges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the bridge edges in ``cluster_id, entity_a, entity_b`` rows sorted by cluster."""

    def iter_bridges() -> Iterator[tuple[int, int, int]]:
        edges = (
            edge
            for batch in batches
            for edge in zip(*(column.to_pylist() for column in batch.columns))
        )
        for root, cluster_edges in groupby(edges, itemgetter(0)):
            neighbors = defaultdict(list)
            for _, a, b in cluster_edges:
                neighbors[a].append(b)
                neighbors[b].append(a)
            yield from _find_bridges(root, neighbors)

    bridges = iter_bridges()
    while chunk := list(islice(bridges, 10_000)):
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*chunk)],
            ["parent", "child", "below"],
        )


def _find_bridges(
    root: int, neighbors: Mapping[int, list[int]]
) -> Iterator[tuple[int, int, int]]:
    """Find bridges by iterative DFS. A tree edge is a bridge if the child's subtree has no back edge leaving it."""
    preorder, low_link = {root: 0}, {root: 0}
    stack = [(None, root, iter(neighbors[root]))]
    while stack:
        parent, node, neighbor_iter = stack[-1]
        for neighbor in neighbor_iter:
            if neighbor not in preorder:
                preorder[neighbor] = low_link[neighbor] = len(preorder)
                stack.append((node, neighbor, iter(neighbors[neighbor])))
                break
            if neighbor != parent:
                low_link[node] = min(low_link[node], preorder[neighbor])
        else:
            stack.pop()
            if stack:
                low_link[parent] = min(low_link[parent], low_link[node])
                if low_link[node] == preorder[node]:
                    yield parent, node, len(preorder) - preorder[node]


def accept_in_order(
    batches: Iterator[pa.RecordBatch], claims_both: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the edges of a sorted range that greedy matching accepts regardless of the outcome of earlier ranges.

    ``fresh_a`` and ``fresh_b`` indicate that no earlier edge in any range can claim that endpoint. An entity that is
    neither free nor claimed depends on an earlier range, as do the endpoints that its edges could claim.
    """
    free: set[int] = set()
    claimed: set[int] = set()
    for batch in batches:
        accepted = []
        columns = (
            batch[name].to_pylist()
            for name in ("entity_a", "entity_b", "fresh_a", "fresh_b")
        )
        for row, (a, b, fresh_a, fresh_b) in enumerate(zip(*columns)):
            if fresh_a:
                free.add(a)
            if fresh_b:
                free.add(b)
            if a in claimed or b in claimed:
                continue
            to_claim = (a, b) if claims_both else (b,)
            if a in free and b in free:
                accepted.append(row)
                claimed.update(to_claim)
            free.difference_update(to_claim)
        yield batch.take(pa.array(accepted, pa.int64()))


def compute_record_overlaps(
    left_records: pa.Array, right_records: pa.Array
) -> np.ndarray:
    """Count the shared and per-record distinct values, words, numbers and trigrams for each pair of records.

    A record is a pipe-delimited list of normalized text values. Each token type produces three rows: the intersection
    size, the smaller set size and the larger set size. Pairs are processed in chunks of about 1 MiB of text.
    """
    counts = np.zeros((12, len(left_records)), np.int32)
    texts = np.column_stack(
        [side.to_numpy(zero_copy_only=False) for side in (left_records, right_records)]
    )
    lengths = np.fromiter(map(len, texts.flat), np.int64).reshape(-1, 2) + 1
    for start, stop in pairwise(
        [
            *np.flatnonzero(_run_start_mask(lengths.sum(axis=1).cumsum() >> 20)),
            len(texts),
        ]
    ):
        text = np.frombuffer(
            ("|".join(texts[start:stop].flat) + "|").encode(), np.uint8
        )
        record_ids = np.repeat(
            np.arange(2 * (stop - start)), lengths[start:stop].ravel()
        )
        in_value = text != ord("|")
        in_word = in_value & (text != ord(" "))
        tokens = [
            _encode_runs(text, mask)
            for mask in (in_value, in_word, in_word & (text <= ord("9")))
        ]
        trigram_starts = np.flatnonzero(in_word[:-2] & in_word[1:-1] & in_word[2:])
        tokens.append(
            (
                trigram_starts,
                sum(
                    text[trigram_starts + i].astype(np.int64) << 8 * i for i in range(3)
                ),
            )
        )
        counts[:, start:stop] = np.vstack(
            [
                _count_overlap(record_ids[pos], codes, stop - start)
                for pos, codes in tokens
            ]
        )
    return counts


def _encode_runs(text: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and dictionary code of each run of characters selected by ``mask``."""
    starts, stops = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
    buffers = [
        None,
        pa.py_buffer(np.append(0, np.cumsum(stops - starts))),
        pa.py_buffer(text[mask]),
    ]
    runs = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return starts, runs.dictionary_encode().indices.to_numpy().astype(np.int64)


def _count_overlap(
    record_ids: np.ndarray, codes: np.ndarray, num_pairs: int
) -> list[np.ndarray]:
    """Return the intersection size and the smaller and larger set size for each pair of records 2n and 2n + 1.

    Sorting by pair, code and side makes shared codes adjacent.
    """
    keys = np.sort((record_ids >> 1) << 33 | codes << 1 | record_ids & 1)
    keys = keys[_run_start_mask(keys)]
    sizes = np.bincount((keys >> 33) << 1 | keys & 1, minlength=2 * num_pairs).reshape(
        -1, 2
    )
    shared = np.bincount(keys[~_run_start_mask(keys >> 1)] >> 33, minlength=num_pairs)
    return [shared, sizes.min(axis=1), sizes.max(axis=1)]
