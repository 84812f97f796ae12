"""Common table expressions (CTEs) shared by the jobs' DuckDB reference queries.

The queries compute each result naively, enumerating all pairs, and share no code with the Spark jobs.
"""

from __future__ import annotations

_NUMBER_PATTERN = "[0-9]{1,18}"
_ITEM_PATTERN = rf"\({_NUMBER_PATTERN},{_NUMBER_PATTERN}\)"
_RECORD_PATTERN = rf"\({_NUMBER_PATTERN},{_ITEM_PATTERN}(#{_ITEM_PATTERN})*\)"
_NEIGHBOR_PATTERN = rf"\({_NUMBER_PATTERN},[0-9]+\.[0-9]+(E-?[0-9][0-9]?)?\)\)"
BLOCK_PATTERN = f"{_NUMBER_PATTERN} {_NUMBER_PATTERN}(,{_NUMBER_PATTERN})* *"

# Weights are fixed-point: ``exact`` counts units of 1/ONE and ``finer`` holds 14 fractional digits of
# a unit. Terms are summed with five additional guard digits so that equal fractions compare equal after rounding.
ONE = 1260 * 10**21
_QUOTIENT_SUM = f"sum({ONE} // cardinality)"
_REMAINDER_SUM = (
    f"(sum({ONE} % cardinality * {10**19}::HUGEINT // cardinality) + 50000) // 100000"
)


def build_statement(*parts: str) -> str:
    """Build a SQL statement from a sequence of CTEs followed by the final SELECT."""
    return (
        "WITH RECURSIVE "
        + ",\n".join(part.strip() for part in parts[:-1])
        + "\n"
        + parts[-1].strip()
    )


def live_blocks_cte(cte_name: str = "assignments") -> str:
    return f"""{cte_name} AS (
        SELECT DISTINCT block_id, entity_id FROM memberships WHERE block_id IS NOT NULL AND entity_id IS NOT NULL)"""


LIVE_BLOCKS = live_blocks_cte()

PARSED_BLOCKS = f"""
    block_rows AS MATERIALIZED (SELECT * FROM block_lines WHERE regexp_full_match(line_text, '{BLOCK_PATTERN}')),
    named_members AS (
        SELECT line_id, split_part(line_text, ' ', 1)::BIGINT AS block_id,
               unnest(string_split(split_part(line_text, ' ', 2), ','))::BIGINT AS entity_id
        FROM block_rows),
    assignments AS (SELECT DISTINCT block_id, entity_id FROM named_members)"""

INDEX_ITEMS = rf"""
    index_rows AS MATERIALIZED (SELECT * FROM index_lines WHERE regexp_full_match(line_text, '{_RECORD_PATTERN}')),
    items AS (
        SELECT regexp_extract(line_text, '[0-9]+')::BIGINT AS entity_id,
               split_part(item, ',', 1)::BIGINT AS block_id, split_part(item, ',', 2)::BIGINT AS cardinality
        FROM (SELECT line_text, unnest(regexp_extract_all(line_text, '[0-9]+,[0-9]+')) AS item FROM index_rows)),
    postings AS (SELECT entity_id, block_id, max(cardinality) AS cardinality FROM items GROUP BY ALL)"""

ENRICHED_ITEMS = rf"""
    enriched_rows AS MATERIALIZED (
        SELECT * FROM enriched_lines WHERE regexp_full_match(line_text, '\({_NUMBER_PATTERN},{_RECORD_PATTERN}(\|\|{_RECORD_PATTERN})*\)')),
    records AS (
        SELECT regexp_extract(line_text, '[0-9]+')::BIGINT AS block_id,
               unnest(regexp_extract_all(line_text, '{_RECORD_PATTERN}')) AS record
        FROM enriched_rows),
    items AS (
        SELECT block_id, regexp_extract(record, '[0-9]+')::BIGINT AS entity_id,
               split_part(item, ',', 1)::BIGINT AS listed_block_id, split_part(item, ',', 2)::BIGINT AS cardinality
        FROM (SELECT *, unnest(regexp_extract_all(record, '[0-9]+,[0-9]+')) AS item FROM records)),
    assignments AS (SELECT DISTINCT block_id, entity_id FROM items)"""

DECLARED_POSTINGS = """
    stated AS (
        SELECT block_id, max(cardinality) AS cardinality FROM items WHERE listed_block_id = block_id GROUP BY ALL),
    postings AS (SELECT * FROM assignments JOIN stated USING (block_id) WHERE cardinality > 0)"""

PARSED_NEIGHBORS = rf"""
    neighbor_rows AS MATERIALIZED (
        SELECT *, regexp_extract_all(line_text, '[0-9]+,[0-9][^)]*') AS found
        FROM neighbor_lines WHERE regexp_full_match(line_text, '\(\({_NUMBER_PATTERN},{_NEIGHBOR_PATTERN}(,{_NEIGHBOR_PATTERN})*\)')),
    choices AS (
        SELECT line_id, rank, regexp_extract(line_text, '[0-9]+')::BIGINT AS node_id,
               split_part(choice, ',', 1)::BIGINT AS neighbor_id, split_part(choice, ',', 2)::DOUBLE AS weight
        FROM (SELECT *, unnest(found) AS choice, generate_subscripts(found, 1) AS rank FROM neighbor_rows)),
    chosen_pairs AS (
        SELECT least(node_id, neighbor_id) AS entity_a, greatest(node_id, neighbor_id) AS entity_b,
               max(weight) AS weight
        FROM choices WHERE node_id <> neighbor_id GROUP BY ALL)"""

PAIR_LABELS = """
    verdicts AS (
        SELECT least(left_id, right_id) AS entity_a, greatest(left_id, right_id) AS entity_b,
               arg_max(is_match, label_id) AS verdict
        FROM match_labels WHERE left_id <> right_id AND is_match IS NOT NULL GROUP BY ALL)"""

ATTRIBUTES = """
    attributes AS (
        SELECT entity_id, attr.attr_name, attr.attr_value
        FROM (SELECT entity_id, unnest(attrs) AS attr FROM entity_profiles))"""

TOKENS = f"""{ATTRIBUTES},
    tokens AS (
        SELECT DISTINCT lower(token) AS block_id, entity_id
        FROM (SELECT entity_id, unnest(regexp_extract_all(attr_value, '[A-Za-z0-9]+')) AS token FROM attributes))"""

SOURCES = "sources AS (SELECT DISTINCT entity_id, source_name FROM entity_profiles)"

CHANGED_BLOCKS = f"""{LIVE_BLOCKS},
    valid_changes AS (
        SELECT * FROM membership_changes
        WHERE change_kind IN ('add', 'remove')
          AND block_id IS NOT NULL AND entity_id IS NOT NULL AND changed_at IS NOT NULL),
    decided AS (
        SELECT * FROM valid_changes
        QUALIFY row_number() OVER (PARTITION BY block_id, entity_id ORDER BY changed_at DESC, change_id DESC) = 1),
    changed AS (
        SELECT block_id, entity_id, change_id AS last_change_id
        FROM assignments FULL JOIN decided USING (block_id, entity_id) WHERE change_kind IS DISTINCT FROM 'remove')"""

TOKEN_SIMILARITY = """
    token_lists AS (SELECT entity_id, list(block_id) AS held FROM tokens GROUP BY ALL),
    compared AS (
        SELECT entity_a, entity_b, weight,
               coalesce(len(list_intersect(a.held, b.held)) / nullif(len(list_distinct(a.held || b.held)), 0), 0)
                   AS similarity
        FROM retained
        LEFT JOIN token_lists a ON a.entity_id = entity_a LEFT JOIN token_lists b ON b.entity_id = entity_b)"""

SELECT_NEIGHBORS = "SELECT node_id, neighbor_id, weight, rank FROM neighbors"


def postings_ctes(
    max_block_size: int | None = None, source: str = "assignments", prefix: str = ""
) -> str:
    """Build the ``postings`` CTE, excluding blocks larger than ``max_block_size`` if it is set."""
    return f"""{prefix}postings AS (
        SELECT *, block_size * (block_size - 1) // 2 AS cardinality
        FROM (SELECT block_id, entity_id, count(*) OVER (PARTITION BY block_id) AS block_size FROM {source})
        WHERE block_size <= {max_block_size or "block_size"})"""


TOP_THREE_BLOCKS = f"""{postings_ctes(prefix="all_")},
    staying AS (
        SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY cardinality, block_id) AS rank
        FROM all_postings QUALIFY rank <= 3)"""


def edges(prefix: str = "", integer: bool = False) -> str:
    """Build the ``comparisons`` and weighted ``edges`` CTEs from the postings."""
    quotient_sql, remainder_sql = (
        (f"count(*) FILTER (cardinality = 1) * {ONE}", "0")
        if integer
        else (_QUOTIENT_SUM, _REMAINDER_SUM)
    )
    return f"""{prefix}comparisons AS (
        SELECT a.* EXCLUDE (entity_id), a.entity_id AS entity_a, b.entity_id AS entity_b
        FROM {prefix}postings a JOIN {prefix}postings b ON a.block_id = b.block_id AND a.entity_id < b.entity_id),
    {prefix}edges AS (
        SELECT entity_a, entity_b, {quotient_sql} + {remainder_sql} // {10**14} AS exact, {remainder_sql} % {10**14} AS finer,
               (exact + finer / 1e14) / {ONE} AS weight, count(*) AS shared_count,
               count(*) FILTER (cardinality = 1) AS integer_weight
        FROM {prefix}comparisons GROUP BY entity_a, entity_b)"""


def neighbors_ctes(k: int = 2, prefix: str = "", lower_ids_only: bool = False) -> str:
    """Build the CTEs for the ``directed`` edges, each node's top-k ``neighbors`` and the ``retained`` pairs."""
    return f"""{prefix}directed AS (
        SELECT entity_b AS node_id, entity_a AS neighbor_id, exact, finer, weight FROM {prefix}edges
        UNION ALL SELECT entity_a, entity_b, exact, finer, weight FROM {prefix}edges WHERE NOT {lower_ids_only}),
    {prefix}neighbors AS (
        SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY exact DESC, finer DESC, neighbor_id) AS rank
        FROM {prefix}directed QUALIFY rank <= {k}),
    {prefix}retained AS (
        SELECT least(node_id, neighbor_id) AS entity_a, greatest(node_id, neighbor_id) AS entity_b, weight,
               min(rank) AS best_rank
        FROM {prefix}neighbors GROUP BY ALL)"""


def pruning_ctes(
    max_block_size: int | None,
    source: str = "assignments",
    prefix: str = "",
    k: int = 2,
    lower_ids_only: bool = False,
) -> str:
    """Build the full chain of CTEs from ``postings`` to the ``retained`` pairs."""
    return ",\n".join(
        [
            postings_ctes(max_block_size, source, prefix),
            edges(prefix),
            neighbors_ctes(k, prefix, lower_ids_only),
        ]
    )


def clusters_ctes(pairs_table: str, prefix: str = "") -> str:
    """Build ``clusters``, the connected components of ``pairs_table``, by propagating the minimum id to convergence."""
    return f"""{prefix}links AS (
        SELECT unnest([entity_a, entity_b]) AS here, unnest([entity_b, entity_a]) AS there FROM {pairs_table}),
    {prefix}reached(entity_id, cluster_id) USING KEY (entity_id) AS (
        SELECT DISTINCT here, here FROM {prefix}links
        UNION ALL
        SELECT there, min(latest.cluster_id)
        FROM {prefix}reached latest JOIN {prefix}links ON here = latest.entity_id
        JOIN recurring.{prefix}reached known ON known.entity_id = there AND latest.cluster_id < known.cluster_id
        GROUP BY there),
    {prefix}clusters AS (SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM {prefix}reached)"""


def select_all_clusters(entities_table: str) -> str:
    return f"""
        SELECT entity_id, coalesce(cluster_id, entity_id) AS cluster_id, coalesce(cluster_size, 1) AS cluster_size
        FROM (SELECT DISTINCT entity_id FROM {entities_table}) LEFT JOIN clusters USING (entity_id)"""


def report_ctes(
    pairs_table: str, entity_count_sql: str = "count(DISTINCT entity_id)"
) -> str:
    """Build the single-row ``report`` CTE comparing the overlap of the input assignments and ``pairs_table``."""
    return f"""report AS (
        SELECT num_entities, assigned / nullif(num_entities, 0) AS input_index,
               (SELECT 2 * count(*) FROM {pairs_table}) AS output_assignments,
               (SELECT 2 * count(*) FROM {pairs_table}) / nullif(num_entities, 0) AS output_index,
               ((SELECT 2 * count(*) FROM {pairs_table}) / nullif(num_entities, 0) - input_index) / input_index * 100
                   AS change_pct
        FROM (SELECT {entity_count_sql} AS num_entities, count(*) AS assigned FROM assignments))"""
