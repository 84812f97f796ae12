from __future__ import annotations

from pairsieve.operators.index import enrich_blocks, merged_index
from tests.helpers import get_query_plan, rows


def test_collect_list_runs_only_after_single_shuffle(spark):
    blocks_expr = "transform(array(7, id), block -> named_struct('block_id', block, 'cardinality', id)) AS blocks"
    lines_df = spark.range(1, 3).selectExpr("id div 9 AS entity_id", blocks_expr)
    for aggregate in (merged_index, enrich_blocks):
        _, pre_shuffle_plan = get_query_plan(aggregate(lines_df)).split("Exchange")
        assert "collect_list" not in pre_shuffle_plan
    assert rows(merged_index(lines_df)) == [(0, [(1, 1), (2, 2), (7, 2)])]
