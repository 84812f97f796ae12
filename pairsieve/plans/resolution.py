"""Entity resolution: group raw records into blocks, then cluster the duplicates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, lit

from pairsieve.functions.pairs import PAIR_COLUMNS
from pairsieve.operators.clustering import connected_components, with_singletons
from pairsieve.operators.profiles import (
    compare_tokens,
    profile_tokens,
    token_assignments,
    token_dictionary,
)
from pairsieve.operators.pruning import retained_pairs
from pairsieve.operators.skew import hot_keys, salted_join
from pairsieve.plans.metablocking import candidate_pairs
from pairsieve.session import checkpoint
from pairsieve.settings import WIDE, Settings
from pairsieve.sources.outputs import write_table


def token_blocking(profiles: DataFrame, output_dir: str) -> DataFrame:
    """Build one block per shared token, write the ``tokens`` and ``assignments`` tables, and return the assignments."""
    token_postings = checkpoint(token_assignments(profile_tokens(profiles)))
    dictionary = write_table(token_dictionary(token_postings), f"{output_dir}/tokens")
    hot_tokens = hot_keys(dictionary, "token", "block_size")
    assignments = salted_join(
        token_postings.withColumnRenamed("block_id", "token"),
        dictionary,
        "token",
        "entity_id",
        hot=hot_tokens,
    )
    return write_table(
        assignments.select("token", "entity_id", "block_size", "block_id"),
        f"{output_dir}/assignments",
    )


def combine_blockings(*blockings: DataFrame) -> DataFrame:
    """Union several block collections over the same entities, prefixing block ids so they never collide."""
    prefixed = (
        assignments.select(
            concat_ws(":", lit(index), "block_id").alias("block_id"), "entity_id"
        )
        for index, assignments in enumerate(blockings)
    )
    return reduce(DataFrame.union, prefixed)


def resolve_entities(
    profiles: DataFrame, output_dir: str, settings: Settings = WIDE
) -> DataFrame:
    """Deduplicate records: block by token, prune, compare and cluster.

    Writes the ``candidates``, ``matches`` and ``clusters`` tables, and returns the clusters.
    """
    entity_tokens = checkpoint(profile_tokens(profiles))
    pairs = retained_pairs(candidate_pairs(token_assignments(entity_tokens), settings))
    candidates = write_table(
        pairs.select(*PAIR_COLUMNS, "weight"), f"{output_dir}/candidates"
    )
    matches = write_table(
        compare_tokens(candidates, entity_tokens).filter("is_match"),
        f"{output_dir}/matches",
    )
    return write_table(
        with_singletons(connected_components(matches), profiles),
        f"{output_dir}/clusters",
    )
