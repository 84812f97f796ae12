"""Regex patterns, parsers and formatters for the four line formats.

blocks           40 12,7,305
entity index     (12,(9,1)#(40,3))
enriched blocks  (9,(12,(9,1)#(40,3))||(88,(9,1)))
neighbors        ((12,(88,1.0)),(7,0.25)))          the unbalanced parenthesis is part of the format

Numbers have 1 to 18 digits. The formatters accept any id, but negative or longer ids do not round-trip.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    instr,
    lit,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    trim,
)

# Possessive quantifiers let the JVM match iteratively, so long lines cannot cause a stack overflow.
_NUMBER = "[0-9]{1,18}+"
_WEIGHT = r"[0-9]++\.[0-9]++(?:E-?[0-9]{1,2}+)?+"
_ITEM = rf"\({_NUMBER},{_NUMBER}\)"
_RECORD = rf"\({_NUMBER},{_ITEM}(?:#{_ITEM})*+\)"
_NEIGHBOR = rf"\({_NUMBER},{_WEIGHT}\)\)"


@dataclass(frozen=True)
class LineFormat:
    """A line format's validation pattern and the parser that extracts its typed columns."""

    name: str
    table_name: str
    pattern: str
    parse: Callable[[Column], list[Column]]

    def is_well_formed(self, line: Column) -> Column:
        return line.isNotNull() & line.rlike(rf"\A{self.pattern}\z")

    def is_malformed(self, line: Column) -> Column:
        return ~self.is_well_formed(line) & ~is_blank(line)


def is_blank(line: Column) -> Column:
    """Check whether a line is null, empty or only spaces. Other whitespace makes a line malformed."""
    return line.isNull() | (trim(line) == "")


def _extract_first_number(text: Column) -> Column:
    return regexp_extract(text, "[0-9]+", 0).try_cast("bigint")


def _extract_inner_pairs(text: Column, **field_types: str) -> Column:
    """Extract every innermost ``(x,y)`` in ``text`` as a struct with the two given fields."""

    def to_struct(pair: Column) -> Column:
        fields = zip((1, -1), field_types.items())
        return struct(
            *(
                substring_index(pair, ",", n).try_cast(dtype).alias(name)
                for n, (name, dtype) in fields
            )
        )

    return transform(regexp_extract_all(text, lit("[0-9]++,[^()]++"), 0), to_struct)


def _parse_block(line: Column) -> list[Column]:
    members = split(substring_index(rtrim(line), " ", -1), ",")
    return [
        substring_index(line, " ", 1).try_cast("bigint").alias("block_id"),
        members.try_cast("array<bigint>").alias("entity_ids"),
    ]


def _parse_record(text: Column) -> list[Column]:
    return [
        _extract_first_number(text).alias("entity_id"),
        _extract_inner_pairs(text, block_id="bigint", cardinality="bigint").alias(
            "blocks"
        ),
    ]


def _parse_enriched(line: Column) -> list[Column]:
    records = split(substr(line, instr(line, ",") + 1), r"\|\|")
    return [
        _extract_first_number(line).alias("block_id"),
        transform(records, lambda record: struct(*_parse_record(record))).alias(
            "members"
        ),
    ]


def _parse_neighbors(line: Column) -> list[Column]:
    return [
        _extract_first_number(line).alias("node_id"),
        _extract_inner_pairs(line, neighbor_id="bigint", weight="double").alias(
            "choices"
        ),
    ]


BLOCKS = LineFormat(
    "block", "blocks", rf"{_NUMBER} {_NUMBER}(?:,{_NUMBER})*+ *+", _parse_block
)
ENTITY_INDEX = LineFormat("entity index", "entity_index", _RECORD, _parse_record)
ENRICHED_BLOCKS = LineFormat(
    "enriched block",
    "enriched_blocks",
    rf"\({_NUMBER},{_RECORD}(?:\|\|{_RECORD})*+\)",
    _parse_enriched,
)
NEIGHBORS = LineFormat(
    "neighbor",
    "neighbors",
    rf"\(\({_NUMBER},{_NEIGHBOR}(?:,{_NEIGHBOR})*+\)",
    _parse_neighbors,
)


def _format_tuple(first: Column, second: Column) -> Column:
    return concat(
        lit("("), first.cast("string"), lit(","), second.cast("string"), lit(")")
    )


def format_id_list(ids: Column) -> Column:
    """Format an array of ids as a comma-separated string."""
    return array_join(ids.cast("array<string>"), ",")


def id_list_with_count(ids_col: str, count_col: str) -> list[Column]:
    """Convert an id array into two scalar columns: its length and its comma-separated ids."""
    return [
        size(ids_col).cast("bigint").alias(count_col),
        format_id_list(col(ids_col)).alias(ids_col),
    ]


def format_block_line(block_id: Column, entity_ids: Column) -> Column:
    return concat_ws(" ", block_id, format_id_list(entity_ids))


def format_index_line(entity_id: Column, blocks: Column) -> Column:
    items = transform(
        blocks, lambda item: _format_tuple(item["block_id"], item["cardinality"])
    )
    return _format_tuple(entity_id, array_join(items, "#"))


def format_enriched_line(block_id: Column, members: Column) -> Column:
    records = transform(
        members, lambda member: format_index_line(member["entity_id"], member["blocks"])
    )
    return _format_tuple(block_id, array_join(records, "||"))


def format_neighbor_line(node_id: Column, neighbors: Column) -> Column:
    items = transform(
        neighbors,
        lambda x: concat(_format_tuple(x["neighbor_id"], x["weight"]), lit(")")),
    )
    return concat(lit("("), _format_tuple(node_id, array_join(items, ",")))
