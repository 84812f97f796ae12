"""Column expressions for unordered entity pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, greatest, inline, least, struct

PAIR_COLUMNS = ["entity_a", "entity_b"]
LINK_COLUMNS = ["node_id", "neighbor_id"]


def ordered_pair(left: str | Column, right: str | Column) -> list[Column]:
    """Return two ids in canonical order: the smaller as ``entity_a`` and the larger as ``entity_b``."""
    return [
        least(left, right).alias("entity_a"),
        greatest(left, right).alias("entity_b"),
    ]


def explode_endpoints() -> Column:
    """Explode a pair into one ``entity_id`` row per endpoint."""
    return explode(array(*PAIR_COLUMNS)).alias("entity_id")


def explode_directions() -> Column:
    """Explode a pair into one ``node_id, neighbor_id`` row per direction."""
    directions = [
        struct(col(node).alias("node_id"), col(neighbor).alias("neighbor_id"))
        for node, neighbor in (PAIR_COLUMNS, reversed(PAIR_COLUMNS))
    ]
    return inline(array(*directions))
