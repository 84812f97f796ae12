"""Edge weights that compare as exact fractions.

A weight is the sum of 1/cardinality over the blocks that two entities share. Ties are common, and floating-point
sums would break them depending on the order of addition, so each edge has these columns:

weight        the value as a double, for display and output files
weight_units  the integer part of weight * WEIGHT_SCALE, which is exact when only small blocks contribute
weight_rest   the fractional part as order-preserving bytes, present only when larger blocks contribute

When larger blocks contribute, the last two require a Python UDF and are computed only for edges that must be compared.
Until then, an edge stores the terms of its sum in ``TERM_COLUMNS``: the units from its small blocks, and each remaining
``cardinality`` in descending order with its count of ``blocks``.
"""

from __future__ import annotations

import math
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    arrow_udf,
    call_function,
    col,
    concat_ws,
    desc,
    lit,
    shiftright,
    sort_array,
    struct,
    transform,
    try_mod,
    when,
)

from pairsieve.functions.in_task import sum_fractions_exact

LARGEST_NARROW_SIZE = 2**32

# The scale makes 1/cardinality an integer for every small block, and 10^13 shared blocks still fit in a bigint.
SMALL_BLOCK_SIZE = 16
WEIGHT_SCALE = math.lcm(
    *(math.comb(size, 2) for size in range(2, SMALL_BLOCK_SIZE + 1))
)

TERM_COLUMNS = ["small_units", "large_terms"]


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers without the precision loss of ``/``, which casts to double."""
    return call_function("div", dividend, divisor)


def block_cardinality(size: Column, wide: bool = False) -> Column:
    """Count a block's n(n-1)/2 comparisons. The even factor is halved first to avoid intermediate overflow.

    Returns a bigint, which supports up to ``LARGEST_NARROW_SIZE`` members, or a decimal if ``wide`` is set.
    """
    size = size.cast("bigint")
    dtype = "decimal(18,0)" if wide else "bigint"
    return shiftright(size, 1).cast(dtype) * (size - 1).bitwiseOR(1).cast(dtype)


def is_whole_units(cardinality: Column) -> Column:
    """Check whether 1/cardinality is an integer number of weight units."""
    return try_mod(lit(WEIGHT_SCALE), cardinality) == 0


def block_units(cardinality: Column, arithmetic: str = "real") -> Column:
    """Return the weight units that one shared block contributes to an edge."""
    if arithmetic == "integer":
        return when(cardinality == 1, WEIGHT_SCALE).otherwise(0).cast("bigint")
    return integer_divide(lit(WEIGHT_SCALE).cast("bigint"), cardinality)


def weight_at_least(threshold: int | Fraction) -> Column:
    """Build an exact predicate for edge weight >= ``threshold``, such as 2 or ``Fraction(1, 3)``."""
    units = Fraction(threshold) * WEIGHT_SCALE
    if units.denominator != 1:
        raise ValueError(
            f"a weight threshold must be a multiple of 1/{WEIGHT_SCALE}, got {threshold}"
        )
    return col("weight_units") >= units.numerator


def exact_weight_columns(edges: DataFrame) -> list[str]:
    """Return the columns to sort or group ``edges`` by exact weight."""
    return (
        ["weight_units", "weight_rest"]
        if "weight_rest" in edges.columns
        else ["weight_units"]
    )


def weight_desc_order(edges: DataFrame) -> list[Column]:
    """Return sort expressions for descending exact weight."""
    return [desc(name) for name in exact_weight_columns(edges)]


def with_weight(edges: DataFrame) -> DataFrame:
    """Add ``weight`` to edges whose ``weight_units`` have no fractional remainder."""
    return edges.withColumn("weight", col("weight_units") / WEIGHT_SCALE)


def format_large_term(cardinality: Column, blocks: Column) -> Column:
    """Build one struct element of ``large_terms``."""
    return struct(
        cardinality.alias("cardinality"), blocks.cast("bigint").alias("blocks")
    )


def build_large_terms(cardinalities: Column) -> Column:
    """Build ``large_terms`` from a short array holding the cardinality of each shared block."""

    def to_term(cardinality: Column) -> Column:
        return format_large_term(
            cardinality,
            F.size(cardinalities) - F.size(array_remove(cardinalities, cardinality)),
        )

    return transform(sort_array(array_distinct(cardinalities), asc=False), to_term)


def with_weight_from_terms(edges: DataFrame) -> DataFrame:
    """Compute ``weight`` from ``TERM_COLUMNS``. The summation order is fixed, so equal terms give equal doubles."""

    def add(acc: Column, term: Column) -> Column:
        return acc + term["blocks"] / term["cardinality"].cast("double")

    return edges.withColumn(
        "weight",
        col("small_units") / WEIGHT_SCALE + aggregate("large_terms", lit(0.0), add),
    )


def sum_large_terms(large_terms: Column) -> Column:
    """Sum ``large_terms`` exactly, returning integer units (``whole``) and a sortable remainder (``rest``).

    This uses a Python UDF because the common denominator can overflow every SQL numeric type.
    """

    @arrow_udf("whole bigint, rest binary")
    def sum_fractions_udf(fraction_lists: pa.Array) -> pa.Array:
        return sum_fractions_exact(fraction_lists, WEIGHT_SCALE)

    fractions = transform(
        large_terms, lambda term: concat_ws("/", term["blocks"], term["cardinality"])
    )
    return sum_fractions_udf(array_join(fractions, " "))
