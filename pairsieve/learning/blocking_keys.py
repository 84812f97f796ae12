"""Learn which attributes and key functions to use for blocking."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    desc,
    exists,
    explode,
    expr,
    inline,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    xxhash64,
)

from pairsieve.functions.pairs import PAIR_COLUMNS
from pairsieve.functions.tokens import plain_text, words
from pairsieve.functions.weights import block_cardinality
from pairsieve.learning.classifier import is_held_out
from pairsieve.operators.blocks import small_blocks
from pairsieve.operators.clustering import connected_components
from pairsieve.operators.comparisons import member_pairs
from pairsieve.operators.skew import Lookup, first_per_group, hot_ends, salted_join
from pairsieve.session import checkpoint, checkpoint_with_metrics
from pairsieve.sources.tables import create_small_df

# Each function maps a normalized value to an array of blocking keys.
KEY_FUNCTIONS: dict[str, Callable[[Column], Column]] = {
    "whole_value": lambda value: array(replace(value, lit(" "))),
    "token": words,
    "token_pair": lambda value: regexp_extract_all(
        value, lit(r"(?<!\S)(?=(\S+ \S+))"), 1
    ),
    "consonants": lambda value: words(regexp_replace(value, "[aeiouy0-9]+", "")),
    "digits": lambda value: words(regexp_replace(value, "[^0-9]+", "")),
}

_BLOCK_KEY_COLUMNS = ["key", "attribute", "key_form"]
_STEPS_SCHEMA = (
    "step bigint, attribute string, key_form string, comparisons bigint, new_matches bigint, "
    "total_comparisons bigint, recall double, held_out_recall double"
)


def learn_blocking_rules(
    profiles: DataFrame,
    labelled: DataFrame,
    max_block_size: int,
    min_gain: float = 0.01,
) -> DataFrame:
    """Select blocking rules (an attribute and a key function) that cover most true matches with few comparisons.

    A rule covers a pair if one of its blocks within the size limit contains both entities. Selection uses greedy
    weighted set cover: each step picks the rule with the most newly covered pairs per comparison, among those that
    improve recall by at least ``min_gain``, until none does. Returns one row per step. Held-out labels are used only
    for evaluation.
    """
    matches, totals = checkpoint_with_metrics(
        labelled.filter("verdict").select(
            *PAIR_COLUMNS, is_held_out().alias("held_out")
        ),
        training=count_if(~col("held_out")),
        held_out=count_if(col("held_out")),
    )
    values = checkpoint(_normalized_values(profiles))
    attributes = Lookup(align_attributes(values, matches.filter("NOT held_out")))
    blocks = small_blocks(
        _build_key_assignments(values, attributes), max_block_size, _BLOCK_KEY_COLUMNS
    )
    uncovered = checkpoint(
        _compute_rule_coverage(blocks.filter("size(entity_ids) >= 2"), matches)
    )

    steps = []
    total_cost = 0
    covered = 0
    covered_held_out = 0
    for step in count(1):
        best = _rank_candidate_rules(
            uncovered, max(1.0, min_gain * totals["training"])
        ).first()
        if best is None:
            break
        total_cost = total_cost + best.comparisons
        covered = covered + best.gain
        covered_held_out += best.held_out_gain
        recalls = covered / totals["training"], (
            covered_held_out / totals["held_out"] if totals["held_out"] else None
        )
        steps.append(
            (
                step,
                best.attribute,
                best.key_form,
                best.comparisons,
                best.gain,
                total_cost,
                *recalls,
            )
        )
        uncovered = uncovered.filter(~_is_covered_by(best.attribute, best.key_form))

    names = attributes.table.groupBy("attribute").agg(
        sort_array(collect_list("attr_name")).alias("attr_names")
    )
    rules = create_small_df(profiles.sparkSession, steps, _STEPS_SCHEMA)
    return (
        broadcast(rules)
        .join(names, "attribute")
        .select("step", "attribute", "attr_names", *rules.columns[2:])
    )


def block_by_rules(profiles: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply learned rules to produce the block assignments that stage 1 takes as input."""
    attributes = rules.select(
        explode("attr_names").alias("attr_name"), "attribute"
    ).distinct()
    assignments = _build_key_assignments(
        _normalized_values(profiles), Lookup(attributes)
    )
    selected = assignments.join(rules, ["attribute", "key_form"], "left_semi")
    return selected.select(
        concat_ws(":", *_BLOCK_KEY_COLUMNS).alias("block_id"), "entity_id"
    )


def _normalized_values(profiles: DataFrame) -> DataFrame:
    attrs = profiles.select("entity_id", inline("attrs")).filter(
        "attr_name IS NOT NULL"
    )
    values = attrs.select(
        "entity_id", "attr_name", plain_text("attr_value").alias("value")
    )
    return values.filter("value != ''").distinct()


def align_attributes(values: DataFrame, matches: DataFrame) -> DataFrame:
    """Map equivalent attribute names across sources to a canonical ``attribute``, the lexicographically smallest.

    The support of two names is how often matching entities have equal values under them. The names are linked if
    their support is at least one fifth of the highest support for either name.
    """
    hot_keys = hot_ends(matches)
    values_a = salted_join(
        matches,
        values.toDF("entity_a", "name", "value"),
        "entity_a",
        "entity_b",
        hot=hot_keys,
    )
    values_b = values.toDF("entity_b", "other", "value")
    equal_values = salted_join(
        values_a, values_b, "entity_b", "entity_a", hot=hot_keys, also_on=["value"]
    )
    symmetric_pairs = equal_values.select(
        expr("stack(2, name, other, other, name) AS (name, other)")
    )
    support = checkpoint(symmetric_pairs.groupBy("name", "other").count())
    max_support = first_per_group(support, ["name"], [desc("count")], 1).select(
        "name", col("count").alias("best")
    )
    name_edges = support.join(max_support, "name").filter("5 * count >= best")
    components = connected_components(
        name_edges.select(xxhash64("name"), xxhash64("other")).toDF(*PAIR_COLUMNS)
    )
    names = (
        values.select("attr_name")
        .distinct()
        .withColumn("entity_id", xxhash64("attr_name"))
    )
    grouped = names.join(components, "entity_id", "left").groupBy(
        coalesce("cluster_id", "entity_id")
    )
    attributes = grouped.agg(
        collect_list("attr_name").alias("names"), F.min("attr_name").alias("attribute")
    )
    return attributes.select(explode("names").alias("attr_name"), "attribute")


def _build_key_assignments(values: DataFrame, attributes: Lookup) -> DataFrame:
    """Generate each entity's blocking keys for every candidate rule."""
    value = col("value")
    key_forms = [
        struct(lit(name).alias("key_form"), fn(value).alias("keys"))
        for name, fn in KEY_FUNCTIONS.items()
    ]
    return (
        attributes.join(values, "attr_name", "entity_id")
        .select("entity_id", "attribute", inline(array(*key_forms)))
        .withColumn("key", explode("keys"))
        .select(*_BLOCK_KEY_COLUMNS, "entity_id")
        .distinct()
    )


def _compute_rule_coverage(blocks: DataFrame, matches: DataFrame) -> DataFrame:
    """Count the true matches covered by each combination of rules. Each rule includes its cost in comparisons."""
    blocks = checkpoint(
        blocks.select(struct("attribute", "key_form").alias("rule"), "entity_ids")
    )
    costs = blocks.groupBy("rule").agg(
        F.sum(block_cardinality(size("entity_ids"))).alias("comparisons")
    )
    covered = member_pairs(Lookup(costs).join(blocks, "rule", "entity_ids")).join(
        matches, PAIR_COLUMNS
    )
    rules = sort_array(
        collect_set(struct("rule.attribute", "rule.key_form", "comparisons"))
    ).alias("rules")
    pairs = covered.groupBy(*PAIR_COLUMNS, "held_out").agg(rules)
    return pairs.groupBy("rules").agg(
        count_if(~col("held_out")).alias("gain"),
        count_if(col("held_out")).alias("held_out_gain"),
    )


def _is_covered_by(attribute: str, key_form: str) -> Column:
    return exists(
        "rules",
        lambda rule: (rule["attribute"] == attribute) & (rule["key_form"] == key_form),
    )


def _rank_candidate_rules(uncovered: DataFrame, min_new_matches: float) -> DataFrame:
    """Return rules that cover at least ``min_new_matches`` more pairs, sorted by ascending comparisons per pair."""
    return (
        uncovered.select(inline("rules"), "gain", "held_out_gain")
        .groupBy("attribute", "key_form", "comparisons")
        .agg(F.sum("gain").alias("gain"), F.sum("held_out_gain").alias("held_out_gain"))
        .filter(col("gain") >= min_new_matches)
        .orderBy(
            col("comparisons") / col("gain"), desc("gain"), "attribute", "key_form"
        )
    )
