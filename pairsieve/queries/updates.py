"""Jobs that incrementally update stored tables from change batches, export them and record their history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, trunc

from pairsieve.operators.blocks import block_cardinalities
from pairsieve.operators.changes import (
    apply_changes,
    is_valid_change,
    new_entity_neighbors,
)
from pairsieve.operators.pruning import retained_pairs
from pairsieve.plans.file_stages import quarantine_folder
from pairsieve.plans.history import write_history
from pairsieve.plans.metablocking import NEIGHBOR_COLUMNS, candidate_pairs
from pairsieve.plans.upkeep import (
    BlockStore,
    CandidateStore,
    ClusterStore,
    NeighborStore,
)
from pairsieve.queries import inputs
from pairsieve.queries import sql_parts as sql
from pairsieve.session import checkpoint, new_scratch_path
from pairsieve.settings import WIDE
from pairsieve.sources.screening import MalformedLineHandler
from pairsieve.sources.stored_table import export_table
from pairsieve.sources.tables import (
    read_table,
    create_session_for_tables,
    create_small_df,
)
from pairsieve.sources.text_files import parse_neighbors


def apply_membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the live block collection and merge in a change log containing late and redelivered rows."""
    store = BlockStore(spark, new_scratch_path(spark, "memberships"))
    store.store(inputs.live_blocks(spark, data_dir))
    store.merge(read_table(spark, data_dir, "membership_changes"))
    return store.members()


APPLY_MEMBERSHIP_CHANGES_SQL = sql.build_statement(sql.CHANGED_BLOCKS, "FROM changed")


def export_maintained_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each week's changes into the stored collection, export it as plain Parquet and summarize each export."""
    output_dir = new_scratch_path(spark, "memberships")
    changes = read_table(spark, data_dir, "membership_changes")
    store = BlockStore(spark, f"{output_dir}/table")
    store.store(inputs.live_blocks(spark, data_dir))
    received_week = trunc(col("received_at").cast("date"), "week")
    weekly_stats = []
    for [week_start] in sorted(
        changes.filter(is_valid_change()).select(received_week).distinct().collect()
    ):
        store.merge(changes.filter(received_week == week_start))
        export_table(spark, store.table.path, f"{output_dir}/export")
        exported_df = spark.read.parquet(f"{output_dir}/export")
        entity_count = exported_df.select(count_distinct("entity_id")).scalar()
        totals = block_cardinalities(exported_df).agg(
            F.sum("block_size"), count("*"), entity_count, F.sum("cardinality")
        )
        weekly_stats.append((week_start, *(total or 0 for total in totals.first())))
    schema = "week_start date, assignments bigint, num_blocks bigint, num_entities bigint, comparisons bigint"
    return create_small_df(spark, weekly_stats, schema)


EXPORT_MAINTAINED_TABLE_SQL = sql.build_statement(
    sql.CHANGED_BLOCKS,
    "received AS (SELECT *, date_trunc('week', received_at)::DATE AS week FROM valid_changes)",
    """known AS (
        SELECT block_id, entity_id, changed_at, change_id, change_kind, week FROM received
        UNION ALL SELECT block_id, entity_id, '-infinity'::TIMESTAMP, 0, 'add', '-infinity'::DATE FROM assignments)""",
    """states AS (
        SELECT week_start, block_id, entity_id, arg_max(change_kind, (changed_at, change_id)) = 'add' AS is_member
        FROM (SELECT DISTINCT week AS week_start FROM received) JOIN known ON week <= week_start GROUP BY ALL)""",
    "sized AS (SELECT *, count(*) FILTER (is_member) OVER (PARTITION BY week_start, block_id) AS size FROM states)",
    """SELECT week_start, count(*) FILTER (is_member) AS assignments,
              count(DISTINCT block_id) FILTER (is_member) AS num_blocks,
              count(DISTINCT entity_id) FILTER (is_member) AS num_entities,
              (coalesce(sum(size - 1) FILTER (is_member), 0) // 2)::BIGINT AS comparisons
       FROM sized GROUP BY week_start""",
)


def membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each membership's validity intervals (SCD Type 2) for point-in-time reconstruction of a run's input."""
    changes = read_table(spark, data_dir, "membership_changes")
    return write_history(
        inputs.live_blocks(spark, data_dir), changes, new_scratch_path(spark, "history")
    )


MEMBERSHIP_HISTORY_SQL = sql.build_statement(
    sql.CHANGED_BLOCKS,
    """timeline AS (
        SELECT block_id, entity_id, changed_at, arg_max(change_kind, change_id) = 'add' AS is_member
        FROM valid_changes GROUP BY ALL
        UNION ALL SELECT block_id, entity_id, NULL, true FROM assignments)""",
    """flips AS (
        FROM timeline WINDOW in_time AS (PARTITION BY block_id, entity_id ORDER BY changed_at NULLS FIRST)
        QUALIFY is_member <> lag(is_member, 1, false) OVER in_time)""",
    """SELECT block_id, entity_id, count(*) FILTER (is_member) OVER in_time AS period_no,
              changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to
       FROM flips WINDOW in_time AS (PARTITION BY block_id, entity_id ORDER BY changed_at NULLS FIRST)
       QUALIFY is_member""",
)


def _store_and_refresh(
    store: NeighborStore | ClusterStore, spark: SparkSession, data_dir: str
) -> DataFrame:
    initial_assignments = checkpoint(inputs.live_blocks(spark, data_dir))
    latest_changes = checkpoint(inputs.latest_valid_changes(spark, data_dir))
    store.store(initial_assignments)
    return store.refresh(
        checkpoint(apply_changes(initial_assignments, latest_changes)), latest_changes
    )


def refresh_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a stored neighbors table after block changes and return the inserted, updated and deleted rows."""
    return _store_and_refresh(
        NeighborStore(spark, new_scratch_path(spark, "neighbors"), WIDE),
        spark,
        data_dir,
    )


REFRESH_CANDIDATES_SQL = sql.build_statement(
    sql.CHANGED_BLOCKS,
    sql.pruning_ctes(10, prefix="old_"),
    sql.pruning_ctes(10, "changed", "new_"),
    """SELECT node_id, neighbor_id,
              CASE WHEN o.rank IS NULL THEN 'insert'
                   WHEN n.rank IS NULL THEN 'delete' ELSE 'update' END AS merge_action,
              n.weight, n.rank
       FROM old_neighbors o FULL JOIN new_neighbors n USING (node_id, neighbor_id)
       WHERE o.rank IS DISTINCT FROM n.rank OR o.exact <> n.exact""",
)


def cluster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh stored clusters of edges with weight >= 2 and return the entities reassigned by a merge or split."""
    store = ClusterStore(
        spark, new_scratch_path(spark, "clusters"), WIDE.max_block_size, min_weight=2
    )
    return _store_and_refresh(store, spark, data_dir)


CLUSTER_CHANGES_SQL = sql.build_statement(
    sql.CHANGED_BLOCKS,
    sql.pruning_ctes(10, prefix="old_"),
    sql.pruning_ctes(10, "changed", "new_"),
    sql.clusters_ctes(f"old_edges WHERE exact >= 2 * {sql.ONE}", "old_"),
    sql.clusters_ctes(f"new_edges WHERE exact >= 2 * {sql.ONE}", "new_"),
    """SELECT entity_id, coalesce(o.cluster_id, entity_id) AS old_cluster_id,
              coalesce(n.cluster_id, entity_id) AS new_cluster_id
       FROM old_clusters o FULL JOIN new_clusters n USING (entity_id) WHERE old_cluster_id <> new_cluster_id""",
)


def upsert_candidate_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a new standard run into the previous run's candidate pairs so that only new pairs go to the matcher."""
    store_dir = new_scratch_path(spark, "candidates")
    store = CandidateStore(spark, store_dir)
    with MalformedLineHandler(quarantine_folder(store_dir)) as malformed_handler:
        store.store(
            retained_pairs(
                parse_neighbors(
                    read_table(spark, data_dir, "neighbor_lines"), malformed_handler
                )
            )
        )
    return store.merge(
        retained_pairs(candidate_pairs(inputs.archived_blocks(spark, data_dir))),
        run_id="standard",
    )


UPSERT_CANDIDATE_STORE_SQL = sql.build_statement(
    sql.PARSED_BLOCKS,
    sql.pruning_ctes(2),
    sql.PARSED_NEIGHBORS,
    """SELECT entity_a, entity_b, o.weight AS old_weight, n.weight AS new_weight,
              CASE WHEN o.weight IS NULL THEN 'insert' WHEN n.weight IS NULL THEN 'delete'
                   WHEN o.weight <> n.weight THEN 'update' ELSE 'keep' END AS merge_action
       FROM chosen_pairs o FULL JOIN retained n USING (entity_a, entity_b)""",
)


def newcomer_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up candidates for new entities in the stored blocks without rebuilding the blocking graph."""
    spark = create_session_for_tables(
        spark, data_dir, "memberships", "membership_changes"
    )
    assignments = inputs.live_blocks(spark, data_dir)
    latest_changes = inputs.latest_valid_changes(spark, data_dir)
    return new_entity_neighbors(
        assignments, latest_changes, WIDE.max_block_size, WIDE.k
    ).select(NEIGHBOR_COLUMNS)


NEWCOMER_CANDIDATES_SQL = sql.build_statement(
    sql.CHANGED_BLOCKS,
    sql.postings_ctes(9),
    """looked_up AS (
        SELECT decided.entity_id AS node_id, postings.entity_id AS neighbor_id,
               sum(2520 // (block_size * (block_size + 1))) / 1260 AS weight
        FROM decided JOIN postings USING (block_id)
        WHERE change_kind = 'add' AND decided.entity_id NOT IN (SELECT entity_id FROM assignments) GROUP BY ALL)""",
    """SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY weight DESC, neighbor_id) AS rank
       FROM looked_up QUALIFY rank <= 2""",
)
