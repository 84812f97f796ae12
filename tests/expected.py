"""Expected rows for each deterministic built-in job, computed from its definition in plain Python.

Each public function is named after a job and takes an ``InMemoryTables`` instance.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import accumulate, combinations, permutations
from math import comb, log

from tests.brute_force import (
    bridges,
    connected_components,
    edges,
    entities,
    neighbors,
    with_cluster_sizes,
)
from tests.plain_tables import (
    flatten_groups,
    group_by_key,
    invert_groups,
    parse_numbers,
    tokens,
)


def _ratio(numerator, denominator):
    return numerator / denominator if denominator else None


def _percent_change(before, after):
    return (after - before) / before * 100 if before else None


def _format_ids(ids):
    return ",".join(map(str, sorted(ids)))


def _canonical_pair(a, b):
    return min(a, b), max(a, b)


def _filter_blocks_by_size(blocks, low=1, high=None):
    return {
        block: members
        for block, members in blocks.items()
        if low <= len(members) <= (high or len(members))
    }


def _postings(blocks, low=1, high=None):
    return [
        (block, entity, comb(len(blocks[block]), 2))
        for block, entity in flatten_groups(_filter_blocks_by_size(blocks, low, high))
    ]


def _common_blocks_by_pair(blocks):
    return group_by_key(
        (pair, block)
        for block, members in blocks.items()
        for pair in combinations(sorted(members), 2)
    )


def _retained_pairs(weights, k=2, lower=False):
    return {
        _canonical_pair(node, neighbor)
        for node, neighbor, _, _ in neighbors(weights, k, lower)
    }


def _sort_edges_by_weight(weights):
    return [
        (*pair, float(weights[pair]))
        for pair in sorted(weights, key=lambda pair: (-weights[pair], pair))
    ]


def _weights_by_entity(weights):
    incident_weights = defaultdict(list)
    for pair, weight in weights.items():
        for entity in pair:
            incident_weights[entity].append(weight)
    return incident_weights


def _clusters(pairs, entity_ids):
    return with_cluster_sizes(
        {entity: entity for entity in entity_ids} | connected_components(pairs)
    )


def _index_lines(postings):
    index = group_by_key(
        (entity, (block, cardinality)) for block, entity, cardinality in postings
    )
    serialized = {
        entity: "#".join(f"({block},{size})" for block, size in sorted(entries))
        for entity, entries in index.items()
    }
    return [
        (entity, len(entries), f"({entity},{serialized[entity]})")
        for entity, entries in index.items()
    ]


def _block_lists(blocks):
    return [
        (entity, len(block_ids), _format_ids(block_ids))
        for entity, block_ids in invert_groups(blocks).items()
    ]


def _declared_edges(t, integer=False):
    return edges(
        {block: t.enriched[block] for block in t.stated},
        integer=integer,
        stated=t.stated,
    )


def _parsed_neighbor_pairs(t):
    return {
        _canonical_pair(node, neighbor)
        for _, _, node, neighbor, _ in t.choices
        if node != neighbor
    }


def _build_report(blocks, pairs, count=len):
    entity_count = count(entities(blocks))
    before = len(flatten_groups(blocks))
    after = 2 * len(pairs)
    overlap_indexes = _ratio(before, entity_count), _ratio(after, entity_count)
    return [
        (
            entity_count,
            overlap_indexes[0],
            after,
            overlap_indexes[1],
            _percent_change(*overlap_indexes),
        )
    ]


def _jaccard_similarity(t, pair):
    a, b = (t.tokens.get(entity, set()) for entity in pair)
    return _ratio(len(a & b), len(a | b)) or 0.0


def _min_common_block_sizes(t):
    entity_blocks = invert_groups(t.blocks)
    shared = {
        (a, b): entity_blocks.get(a, set()) & entity_blocks.get(b, set())
        for a, b in t.verdicts
    }
    return {
        pair: min(len(t.blocks[block]) for block in blocks)
        for pair, blocks in shared.items()
        if blocks
    }


def block_filtering(t):
    return _index_lines(_postings(t.filed, high=2))


def entity_index(t):
    return _index_lines(_postings(t.blocks))


def comparison_preprocessing(t):
    postings = [
        (block, entity, size) for entity, block, size in load_entity_index(t) if size
    ]
    line_of = {entity: line for entity, _, line in _index_lines(postings)}
    blocks = group_by_key(posting[:2] for posting in postings).items()
    return [
        (
            block,
            len(members),
            f"({block},{'||'.join(map(line_of.get, sorted(members)))})",
        )
        for block, members in blocks
    ]


def node_pruning(t):
    return neighbors(_declared_edges(t), 2)


def node_pruning_legacy(t):
    return neighbors(_declared_edges(t, integer=True), 2, lower=True)


def overlap_report(t):
    return _build_report(t.filed, _parsed_neighbor_pairs(t))


def four_stage_run(t):
    return _build_report(t.filed, _retained_pairs(edges(t.filed, 2)))


def four_stage_run_legacy(t):
    return _build_report(
        t.filed,
        _retained_pairs(edges(t.filed, 2), lower=True),
        lambda ids: max(ids, default=0),
    )


def configured_runs(t):
    graphs = {True: edges(t.filed, 2), False: edges(t.filed)}
    for name, (filter_enabled, k) in t.runs.items():
        if filter_enabled is None or k is None:
            yield name, False, None, None
        else:
            yield name, True, *_build_report(
                t.filed, _retained_pairs(graphs[filter_enabled], k)
            )[0][2::2]


def resume_after_stop(t):
    filtered = _filter_blocks_by_size(t.filed, 1, 2)
    non_singleton = _filter_blocks_by_size(t.filed, 2, 2)
    top_neighbors = neighbors(edges(t.filed, 2), 2)
    return [
        (1, 1, len(entities(filtered)), len(flatten_groups(filtered))),
        (2, 1, len(non_singleton), 2 * len(non_singleton)),
        (3, 2, len(entities(non_singleton)), len(top_neighbors)),
        (4, 2, 5, 5),
    ]


def rerun_in_place(t):
    for run, limit in (1, None), (2, 2):
        filtered, non_singleton = _filter_blocks_by_size(
            t.filed, 1, limit
        ), _filter_blocks_by_size(t.filed, 2, limit)
        top_neighbors = neighbors(edges(non_singleton), 2)
        yield run, 1, len(entities(filtered)), len(flatten_groups(filtered)), None
        yield run, 2, len(non_singleton), sum(
            len(block_ids) ** 2 for block_ids in invert_groups(non_singleton).values()
        ), None
        yield run, 3, len(entities(non_singleton)), len(top_neighbors), float(
            sum(row[2] for row in top_neighbors)
        )
        yield run, 4, 5, 5, None


def single_stage_runs(t):
    degrees = [
        len(weights) for weights in _weights_by_entity(_declared_edges(t)).values()
    ]
    for name, (filter_enabled, k) in t.runs.items():
        yield name, 1, filter_enabled is not None, (
            None
            if filter_enabled is None
            else len(_postings(t.filed, high=2 * filter_enabled))
        )
        yield name, 2, True, len({item[:2] for item in t.index_items if item[2]})
        yield name, 3, k is not None, k and sum(min(k, degree) for degree in degrees)
        yield name, 4, True, 2 * len(_parsed_neighbor_pairs(t))


def read_blocks(t):
    return [row[1:] for row in t.filed_members]


def read_entity_index(t):
    return t.index_items


def read_enriched_blocks(t):
    return t.enriched_items


write_enriched_blocks = read_enriched_blocks


def read_neighbors(t):
    return [(*edge, rank) for _, rank, *edge in t.choices]


def write_entity_index(t):
    return [
        (entity, block, size) for block, entity, size in _postings(t.filed, high=10)
    ]


def write_neighbors(t):
    return neighbors(edges(t.filed, 10), 2)


def load_block_files(t):
    return [
        (*key, min(lines))
        for key, lines in group_by_key(
            (row[1:], row[0]) for row in t.filed_members
        ).items()
    ]


def validate_block_files(t):
    valid_lines = t.lines("block_lines")
    files = group_by_key(
        (row["file_name"], (row["line_id"], row["line_text"] or ""))
        for row in t.table("block_lines")
    )
    for name, lines in files.items():
        malformed = [
            line for line, text in lines if text.strip(" ") and line not in valid_lines
        ]
        member_lists = [
            parse_numbers(text)[1:] for line, text in lines if line in valid_lines
        ]
        lines_with_duplicates = sum(
            len(set(members)) < len(members) for members in member_lists
        )
        yield name, len(lines), len(lines) - len(malformed) - len(member_lists), len(
            malformed
        ), min(malformed, default=None), lines_with_duplicates, not malformed


def load_entity_index(t):
    return [
        (*key, max(sizes))
        for key, sizes in group_by_key(
            (item[:2], item[2]) for item in t.index_items
        ).items()
    ]


def surviving_blocks(t):
    members = group_by_key((block, entity) for entity, block, _ in t.index_items)
    declared = {item[1:] for item in t.index_items}
    return [
        (block, size, len(members[block]), size == comb(len(members[block]), 2))
        for block, size in declared
    ]


def block_members(t):
    return [
        (block, len(members), f"{block} {_format_ids(members)}")
        for block, members in t.enriched.items()
    ]


def load_neighbors(t):
    return t.choices


def export_block_files(t):
    for block, members in t.blocks.items():
        for offset in range(0, len(members), 1000):
            yield block, offset // 1000 + 1, f"{block} {_format_ids(sorted(members)[offset : offset + 1000])}"


def export_pruned_blocks(t):
    return [
        (*pair, block, f"{block} {_format_ids(pair)}")
        for block, pair in enumerate(sorted(_parsed_neighbor_pairs(t)), 1)
    ]


def block_assignments(t):
    return flatten_groups(t.filed)


def block_sizes(t):
    return [(block, len(members)) for block, members in t.blocks.items()]


def block_cardinalities(t):
    return [(block, size, comb(size, 2)) for block, size in block_sizes(t)]


def attach_cardinality(t):
    return _postings(t.blocks)


def filter_blocks(t):
    return _postings(t.blocks, high=2)


def drop_singleton_blocks(t):
    return _postings(t.blocks, low=2)


def enrich_blocks(t):
    entity_blocks = group_by_key(item[:2] for item in t.index_items)
    return [
        (block, entity, _format_ids(entity_blocks[entity]))
        for entity, block in flatten_groups(entity_blocks)
    ]


def blocks_by_cardinality(t):
    ordered = sorted(block_cardinalities(t), key=lambda row: (row[2], row[0]))
    totals = accumulate(row[2] for row in ordered)
    return [
        (*row, position, total)
        for position, (row, total) in enumerate(zip(ordered, totals), 1)
    ]


def distinct_entities(t):
    return [(entity, position) for position, entity in enumerate(sorted(t.entities), 1)]


def entity_count(t):
    return [(len(t.entities),)]


def input_overlap(t):
    num_assignments = len(flatten_groups(t.blocks))
    return [
        (len(t.entities), num_assignments, _ratio(num_assignments, len(t.entities)))
    ]


def entity_block_ids(t):
    return _block_lists(t.filed)


def top_blocks_per_entity(t):
    ranked = {
        entity: sorted((len(t.blocks[b]), b) for b in block_ids)[:3]
        for entity, block_ids in invert_groups(t.blocks).items()
    }
    retained_sizes = Counter(
        block for top_blocks in ranked.values() for _, block in top_blocks
    )
    return [
        (entity, block, rank, comb(size, 2), comb(retained_sizes[block], 2))
        for entity, top_blocks in ranked.items()
        for rank, (size, block) in enumerate(top_blocks, 1)
    ]


def filter_bound_sweep(t):
    for limit, count in Counter(map(len, t.blocks.values())).items():
        sizes = list(map(len, _filter_blocks_by_size(t.blocks, 1, limit).values()))
        covered = len(entities(_filter_blocks_by_size(t.blocks, 2, limit)))
        yield limit, count, len(sizes), sum(sizes), sum(
            comb(size, 2) for size in sizes
        ), covered


def uncovered_entities(t):
    for entity, block_ids in invert_groups(t.blocks).items():
        size, block = min(
            ((len(t.blocks[b]), b) for b in block_ids if len(t.blocks[b]) > 1),
            default=(None, None),
        )
        if size != 2:
            yield entity, len(block_ids), block, size


def duplicate_blocks(t):
    groups = group_by_key(
        (frozenset(members), block)
        for block, members in _filter_blocks_by_size(t.blocks, 2).items()
    ).items()
    return [
        (block, len(members), min(block_ids), len(block_ids))
        for members, block_ids in groups
        if len(block_ids) > 1
        for block in block_ids
    ]


def token_blocking(t):
    blocks = sorted(_filter_blocks_by_size(invert_groups(t.tokens), 2).items())
    return [
        (token, entity, len(members), block)
        for block, (token, members) in enumerate(blocks, 1)
        for entity in members
    ]


def align_attributes(t):
    attr_tokens = defaultdict(set)
    for entity, name, value in t.attributes:
        if None not in (t.sources[entity], name):
            attr_tokens[t.sources[entity], name] |= tokens(value)
    candidates = group_by_key(
        (
            (a, b[0]),
            (
                -Fraction(
                    len(attr_tokens[a] & attr_tokens[b]),
                    len(attr_tokens[a] | attr_tokens[b]),
                ),
                b,
            ),
        )
        for a, b in permutations(attr_tokens, 2)
        if a[0] != b[0] and attr_tokens[a] & attr_tokens[b]
    )
    best_matches = {
        (a, min(scored)[1]): float(-min(scored)[0])
        for (a, _), scored in candidates.items()
    }
    for attr, cluster, size in _clusters(
        (pair for pair in best_matches if pair[::-1] in best_matches), attr_tokens
    ):
        max_similarity = max(
            (similarity for (a, _), similarity in best_matches.items() if a == attr),
            default=None,
        )
        yield *attr, len(attr_tokens[attr]), max_similarity, *cluster, size


def block_comparisons(t):
    return [
        (block, *pair, comb(len(t.filed[block]), 2))
        for pair, block in flatten_groups(_common_blocks_by_pair(t.filed))
    ]


def common_blocks(t):
    return [
        (*pair, len(blocks), _format_ids(blocks), min(blocks))
        for pair, blocks in _common_blocks_by_pair(t.filed).items()
    ]


def least_common_block(t):
    return [
        (*pair, min(blocks)) for pair, blocks in _common_blocks_by_pair(t.filed).items()
    ]


def non_redundant_comparisons(t):
    return [
        (*pair, min(blocks), len(t.enriched[min(blocks)]))
        for pair, blocks in _common_blocks_by_pair(t.enriched).items()
    ]


def pair_block_cardinalities(t):
    weights = _declared_edges(t)
    terms = (
        (pair, block, t.stated[block])
        for pair, block in flatten_groups(_common_blocks_by_pair(t.enriched))
        if block in t.stated
    )
    return [
        (*pair, block, size, 1 / size, float(1 / (size * weights[pair])))
        for pair, block, size in terms
    ]


def arcs_weights(t):
    integer_weights = edges(t.filed, integer=True)
    return [
        (*pair, float(weight), int(integer_weights[pair]))
        for pair, weight in edges(t.filed).items()
    ]


def edges_by_weight(t):
    return [
        (*edge, position)
        for position, edge in enumerate(_sort_edges_by_weight(edges(t.filed)), 1)
    ]


def orient_edges(t):
    return [
        (*edge, float(weight))
        for pair, weight in t.edges.items()
        for edge in (pair, pair[::-1])
    ]


def edge_weight_schemes(t):
    filtered = _filter_blocks_by_size(t.blocks, 2, 10)
    incident_weights = _weights_by_entity(t.edges)
    entity_blocks = invert_groups(filtered)
    for (a, b), weight in t.edges.items():
        num_common = len(entity_blocks[a] & entity_blocks[b])
        jaccard = len(entity_blocks[a] & entity_blocks[b]) / len(
            entity_blocks[a] | entity_blocks[b]
        )
        block_idf = log(len(filtered) / len(entity_blocks[a])) * log(
            len(filtered) / len(entity_blocks[b])
        )
        edge_idf = log(len(t.edges) / len(incident_weights[a])) * log(
            len(t.edges) / len(incident_weights[b])
        )
        yield a, b, float(
            weight
        ), num_common, jaccard, num_common * block_idf, jaccard * edge_idf


def block_redundancy(t):
    non_redundant = Counter(map(min, _common_blocks_by_pair(t.filed).values()))
    cardinalities = {
        block: comb(len(members), 2)
        for block, members in _filter_blocks_by_size(t.filed, 2).items()
    }
    return [
        (block, cardinality, non_redundant[block], cardinality - non_redundant[block])
        for block, cardinality in cardinalities.items()
    ]


def similar_entities(t):
    entity_blocks = invert_groups(t.filed)
    scored = (
        (a, b, len(shared), len(shared) / len(entity_blocks[a] | entity_blocks[b]))
        for (a, b), shared in _common_blocks_by_pair(t.filed).items()
    )
    return [row for row in scored if row[2] >= 2 and row[3] >= 0.5]


def candidate_pairs(t):
    return neighbors(edges(t.blocks, 2), 2)


def candidate_pairs_unfiltered(t):
    return neighbors(edges(t.blocks), 2)


def top_k_neighbors(t):
    return neighbors(t.edges, 2)


def budgeted_candidates(t):
    limit = max(
        (row[0] for row in filter_bound_sweep(t) if row[4] <= 20 * len(t.entities)),
        default=1,
    )
    return neighbors(edges(t.blocks, limit), 2)


def top_blocks_candidates(t):
    return neighbors(
        edges(group_by_key((row[1], row[0]) for row in top_blocks_per_entity(t)), 10), 2
    )


def reciprocal_candidates(t):
    ranks = {
        (node, neighbor): rank for node, neighbor, _, rank in neighbors(t.edges, 2)
    }
    return [
        (a, b, float(t.edges[a, b]), ranks[a, b], ranks[b, a])
        for a, b in ranks
        if a < b and (b, a) in ranks
    ]


def top_edges_overall(t):
    return _sort_edges_by_weight(t.edges)[: len(_postings(t.blocks, 2, 10)) // 2]


def mean_weight_pruning(t):
    means = {
        entity: sum(weights) / len(weights)
        for entity, weights in _weights_by_entity(t.edges).items()
    }
    global_mean = _ratio(sum(t.edges.values()), len(t.edges))
    flagged = (
        (a, b, float(w), w >= means[a], w >= means[b], w >= global_mean)
        for (a, b), w in t.edges.items()
    )
    return [row for row in flagged if row[3] or row[4]]


def cross_source_candidates(t):
    cross_source_edges = {
        pair: weight
        for pair, weight in t.edges.items()
        if len({*map(t.sources.get, pair)} - {None}) == 2
    }
    return [(*row, t.sources[row[1]]) for row in neighbors(cross_source_edges, 2)]


def document_candidates(t):
    postings = (
        (token, row["doc_id"])
        for row in t.table("documents")
        for token in tokens(row["text"])
    )
    return neighbors(
        edges(group_by_key(pair for pair in postings if pair[1] is not None), 10), 2
    )


def combined_blocking_candidates(t):
    return neighbors(edges(t.blocks | invert_groups(t.tokens), 10), 2)


def match_candidates(t):
    return [
        (
            *p,
            float(t.edges[p]),
            _jaccard_similarity(t, p),
            _jaccard_similarity(t, p) >= 0.5,
        )
        for p in _retained_pairs(t.edges)
    ]


def output_overlap(t):
    return [_build_report(t.blocks, _retained_pairs(edges(t.blocks, 2)))[0][2:4]]


def stage_funnel(t):
    stages = {
        "input": t.blocks.values(),
        "filtered": _filter_blocks_by_size(t.blocks, 1, 2).values(),
        "preprocessed": _filter_blocks_by_size(t.blocks, 2, 2).values(),
        "weighted": edges(t.blocks, 2),
        "pruned": _retained_pairs(edges(t.blocks, 2)),
    }
    for stage, blocks in stages.items():
        assignments = sum(map(len, blocks))
        comparisons = sum(comb(len(members), 2) for members in blocks)
        yield stage, len(blocks), len(
            set().union(*blocks)
        ), assignments, comparisons, _ratio(assignments, len(t.entities))


def overlap_by_source(t):
    def count_by_source(ids):
        return Counter(
            "unknown" if t.sources.get(entity) is None else t.sources[entity]
            for entity in ids
        )

    before = count_by_source(entity for _, entity in flatten_groups(t.blocks))
    after = count_by_source(
        entity for pair in _retained_pairs(edges(t.blocks, 2)) for entity in pair
    )
    return [
        (s, count, before[s], after[s], _percent_change(before[s], after[s]))
        for s, count in count_by_source(t.entities).items()
    ]


def entity_comparison_load(t):
    in_degree = Counter(row[1] for row in neighbors(t.edges, 2))
    retained_degree = Counter(
        entity for pair in _retained_pairs(t.edges) for entity in pair
    )
    return [
        (
            entity,
            len(weights),
            float(sum(weights)),
            in_degree[entity],
            retained_degree[entity],
        )
        for entity, weights in _weights_by_entity(t.edges).items()
    ]


def neighbor_limit_sweep(t):
    for k in range(1, 11):
        retained = _retained_pairs(t.edges, k)
        yield k, len(retained), _percent_change(
            len(flatten_groups(t.blocks)), 2 * len(retained)
        ), len(retained & t.matches)


def blocking_quality(t):
    for stage, pairs in (
        ("blocked", _min_common_block_sizes(t)),
        ("filtered", t.edges),
        ("pruned", _retained_pairs(t.edges)),
    ):
        true_positives = len(t.matches.intersection(pairs))
        num_labeled = len(t.verdicts.keys() & pairs)
        yield stage, true_positives, num_labeled - true_positives, _ratio(
            true_positives, len(t.matches)
        ), _ratio(true_positives, num_labeled)


def missed_matches(t):
    sizes = _min_common_block_sizes(t)
    for pair in t.matches - _retained_pairs(t.edges):
        fallback_reason = (
            "no_common_block" if t.entities.issuperset(pair) else "unknown_entity"
        )
        yield *pair, (
            "pruned"
            if pair in t.edges
            else "filtered" if pair in sizes else fallback_reason
        ), sizes.get(pair)


def weight_threshold_curve(t):
    labeled_weights = [
        (weight, t.verdicts[pair])
        for pair, weight in t.edges.items()
        if pair in t.verdicts
    ]
    points = []
    for threshold in sorted({weight for weight, _ in labeled_weights}, reverse=True):
        labels = [
            is_match for weight, is_match in labeled_weights if weight >= threshold
        ]
        points.append(
            (
                Fraction(2 * sum(labels), len(labels) + len(t.matches)),
                threshold,
                len(labels),
                sum(labels),
            )
        )
    return [
        (n, float(point[1]), *point[2:], float(point[0]), point == max(points))
        for n, point in enumerate(points, 1)
    ]


def label_conflicts(t):
    cluster_of = {entity: cluster for entity, *cluster in _clusters(t.matches, [])}
    return [
        (a, b, *cluster_of[a])
        for a, b in t.verdicts.keys() - t.matches
        if a in cluster_of and cluster_of[a] == cluster_of.get(b)
    ]


def apply_membership_changes(t):
    return [(*key, change) for key, change in t.last_changes().items()]


def refresh_candidates(t):
    old, new = (
        {row[:2]: row[2:] for row in neighbors(edges(blocks, 10), 2)}
        for blocks in (t.blocks, t.changed)
    )
    for edge in old.keys() | new.keys():
        if old.get(edge) != new.get(edge):
            action = (
                "insert" if edge not in old else "update" if edge in new else "delete"
            )
            yield *edge, action, *new.get(edge, (None, None))


def cluster_changes(t):
    old, new = (
        connected_components(p for p, w in edges(blocks, 10).items() if w >= 2)
        for blocks in (t.blocks, t.changed)
    )
    transitions = (
        (entity, old.get(entity, entity), new.get(entity, entity))
        for entity in old | new
    )
    return [row for row in transitions if row[1] != row[2]]


def upsert_candidate_store(t):
    stored_weights = group_by_key(
        (_canonical_pair(node, neighbor), weight)
        for _, _, node, neighbor, weight in t.choices
        if node != neighbor
    )
    weights = edges(t.filed, 2)
    old = {pair: max(values) for pair, values in stored_weights.items()}
    new = {p: float(weights[p]) for p in _retained_pairs(weights)}
    for pair in old | new:
        matched_action = "keep" if old.get(pair) == new.get(pair) else "update"
        yield *pair, old.get(pair), new.get(pair), (
            "insert" if pair not in old else matched_action if pair in new else "delete"
        )


def newcomer_candidates(t):
    for entity, block_ids in invert_groups(t.changed).items():
        if entity not in t.entities:
            extended_blocks = {
                block: t.blocks.get(block, set()) | {entity} for block in block_ids
            }
            yield from (
                row
                for row in neighbors(edges(extended_blocks, 10), 2)
                if row[0] == entity
            )


def stream_block_filtering(t):
    return _postings(t.filed, high=2)


def stream_block_cardinalities(t):
    return [(*row, row[2] < 3) for row in block_cardinalities(t)]


def stream_block_floods(t):
    hourly_changes = group_by_key(
        ((kind, block, changed_at.date(), changed_at.hour), entity)
        for changed_at, _, block, entity, kind in t.changes
    )
    alerts = (
        (key, entity_ids)
        for (kind, *key), entity_ids in hourly_changes.items()
        if kind == "add" and len(entity_ids) > 10
    )
    return [
        (*key, len(entity_ids), len(hourly_changes.get(("remove", *key), ())))
        for key, entity_ids in alerts
    ]


def stream_entity_index(t):
    return _block_lists(t.changed)


def stream_candidate_pairs(t):
    return neighbors(edges(t.changed, 2), 2)


def stream_overlap_index(t):
    for day in {change[0].date() for change in t.changes}:
        members = t.last_changes(until=day)
        num_entities = len({entity for _, entity in members})
        yield day, num_entities, len(members), _ratio(len(members), num_entities)


def candidate_components(t):
    return _clusters(_retained_pairs(t.edges), t.entities)


def resolve_entities(t):
    return _clusters(
        (
            pair
            for pair in _retained_pairs(edges(invert_groups(t.tokens), 10))
            if _jaccard_similarity(t, pair) >= 0.5
        ),
        t.profiles,
    )


def cluster_quality(t):
    cluster_of = {entity: cluster for entity, cluster, _ in resolve_entities(t)}
    intra_cluster_labels = [
        is_match
        for (a, b), is_match in t.verdicts.items()
        if a in cluster_of and cluster_of[a] == cluster_of.get(b)
    ]
    tp = sum(intra_cluster_labels)
    return [
        (
            tp,
            len(t.matches) - tp,
            len(intra_cluster_labels) - tp,
            _ratio(tp, len(intra_cluster_labels)),
            _ratio(tp, len(t.matches)),
        )
    ]


def merged_profiles(t):
    cluster_of = connected_components(t.matches)
    votes = Counter(
        (cluster_of.get(entity, entity), name, value)
        for entity, name, value in t.attributes
        if name and value
    )
    candidates = group_by_key(
        (key[:2], (-count, key[2])) for key, count in votes.items()
    )
    return [
        (*key, min(scored)[1], -min(scored)[0]) for key, scored in candidates.items()
    ]


def cluster_weak_links(t):
    weights = {pair: float(weight) for pair, weight in t.edges.items() if weight >= 2}
    return [
        (a, b, weights[a, b], *rest)
        for a, b, *rest in bridges(weights)
        if sum(rest[1:]) >= 3
    ]


def _sorted_valid_changes(t):
    complete = (
        row for row in t.table("membership_changes") if None not in row.values()
    )
    valid = (row for row in complete if row["change_kind"] in ("add", "remove"))
    return sorted(valid, key=lambda row: (row["changed_at"], row["change_id"]))


def export_maintained_table(t):
    def get_week_start(change):
        return change["received_at"].date() - timedelta(change["received_at"].weekday())

    changes = _sorted_valid_changes(t)
    for week in set(map(get_week_start, changes)):
        latest_kinds = {
            (c["block_id"], c["entity_id"]): c["change_kind"]
            for c in changes
            if get_week_start(c) <= week
        }
        blocks = group_by_key(
            member
            for member in [*t.raw_rows, *latest_kinds]
            if latest_kinds.get(member) != "remove"
        )
        sizes = [len(members) for members in blocks.values()]
        yield week, sum(sizes), len(blocks), len(entities(blocks)), sum(
            comb(size, 2) for size in sizes
        )


def membership_history(t):
    history = {member: [[None, None]] for member in t.raw_rows}
    effective_changes = {
        ((c["block_id"], c["entity_id"]), c["changed_at"]): c["change_kind"]
        for c in _sorted_valid_changes(t)
    }
    for (member, changed_at), kind in effective_changes.items():
        periods = history.setdefault(member, [])
        is_member = periods and periods[-1][1] is None
        if kind == "add" and not is_member:
            periods.append([changed_at, None])
        elif kind == "remove" and is_member:
            periods[-1][1] = changed_at
    return [
        (*member, number, *period)
        for member, periods in history.items()
        for number, period in enumerate(periods, 1)
    ]
