"""Load a data directory into plain Python objects, without using the library, Spark or SQL."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from datetime import date
from functools import cached_property

import pyarrow.parquet as pq

from tests import brute_force

_NUMBER_PATTERN = "[0-9]{1,18}"
_RECORD_PATTERN = rf"\({_NUMBER_PATTERN},\({_NUMBER_PATTERN},{_NUMBER_PATTERN}\)(#\({_NUMBER_PATTERN},{_NUMBER_PATTERN}\))*\)"
_NEIGHBOR_PATTERN = rf"\({_NUMBER_PATTERN},[0-9]+\.[0-9]+(E-?[0-9][0-9]?)?\)\)"
LINE_PATTERNS = {
    "block_lines": rf"{_NUMBER_PATTERN} {_NUMBER_PATTERN}(,{_NUMBER_PATTERN})* *",
    "index_lines": _RECORD_PATTERN,
    "enriched_lines": rf"\({_NUMBER_PATTERN},{_RECORD_PATTERN}(\|\|{_RECORD_PATTERN})*\)",
    "neighbor_lines": rf"\(\({_NUMBER_PATTERN},{_NEIGHBOR_PATTERN}(,{_NEIGHBOR_PATTERN})*\)",
}


def group_by_key(pairs: Iterable[tuple]) -> dict:
    """Group (key, value) pairs into a set of values per key."""
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return dict(groups)


def flatten_groups(groups: dict) -> list[tuple]:
    return [(key, value) for key, values in groups.items() for value in values]


def invert_groups(groups: dict) -> dict:
    return group_by_key((value, key) for key, value in flatten_groups(groups))


def parse_numbers(text: str) -> list:
    return [
        float(number) if "." in number else int(number)
        for number in re.findall("[0-9][0-9.E-]*", text)
    ]


def head_and_pairs(text: str) -> tuple[int, list[tuple]]:
    head, *rest = parse_numbers(text)
    return head, list(zip(rest[::2], rest[1::2]))


def tokens(text: str | None) -> set[str]:
    return {token.lower() for token in re.findall("[A-Za-z0-9]+", text or "")}


class InMemoryTables:
    def __init__(self, path: str):
        self.path = path
        self.blocks = dict(brute_force.load_blocks(path))
        self.entities = brute_force.entities(self.blocks)
        self.edges = brute_force.edges(self.blocks, 10)
        self.verdicts = brute_force.load_pair_labels(path)
        self.matches = {pair for pair, is_match in self.verdicts.items() if is_match}
        self.raw_rows = [
            tuple(row.values())
            for row in self.table("memberships")
            if None not in row.values()
        ]
        self.profiles = {row["entity_id"]: row for row in self.table("entity_profiles")}
        self.sources = {
            entity: row["source_name"] for entity, row in self.profiles.items()
        }

    def table(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.path}/{name}.parquet").to_pylist()

    def lines(self, name: str) -> dict[int, str]:
        """Return the well-formed lines of a table, keyed by line id."""
        texts = {row["line_id"]: row["line_text"] or "" for row in self.table(name)}
        return {
            line_id: text
            for line_id, text in texts.items()
            if re.fullmatch(LINE_PATTERNS[name], text)
        }

    @cached_property
    def filed_members(self) -> list[tuple]:
        """(line_id, block, entity) tuples parsed from ``block_lines``."""
        parsed = (
            (line_id, parse_numbers(text))
            for line_id, text in self.lines("block_lines").items()
        )
        return [
            (line_id, block, entity)
            for line_id, (block, *members) in parsed
            for entity in members
        ]

    @cached_property
    def filed(self) -> dict[int, set[int]]:
        return group_by_key(row[1:] for row in self.filed_members)

    @cached_property
    def index_items(self) -> list[tuple]:
        """(entity, block, cardinality) tuples parsed from ``index_lines``."""
        records = map(head_and_pairs, self.lines("index_lines").values())
        return [(entity, *item) for entity, items in records for item in items]

    @cached_property
    def enriched_items(self) -> list[tuple]:
        """(block, entity, listed block, cardinality) tuples, one per item in a member's index record."""
        split_lines = (
            text[1:].split(",", 1) for text in self.lines("enriched_lines").values()
        )
        members = (
            (int(block), *head_and_pairs(record))
            for block, rest in split_lines
            for record in rest.split("||")
        )
        return [
            (block, entity, *item) for block, entity, items in members for item in items
        ]

    @cached_property
    def enriched(self) -> dict[int, set[int]]:
        return group_by_key(item[:2] for item in self.enriched_items)

    @cached_property
    def stated(self) -> dict[int, int]:
        """The maximum positive cardinality declared for each enriched block in its own lines."""
        declared = group_by_key(
            (block, size)
            for block, _, listed, size in self.enriched_items
            if listed == block and size
        )
        return {block: max(sizes) for block, sizes in declared.items()}

    @cached_property
    def choices(self) -> list[tuple]:
        """(line_id, rank, node, neighbor, weight) tuples parsed from ``neighbor_lines``."""
        parsed = (
            (line_id, *head_and_pairs(text))
            for line_id, text in self.lines("neighbor_lines").items()
        )
        return [
            (line, rank, node, *edge)
            for line, node, edges in parsed
            for rank, edge in enumerate(edges, 1)
        ]

    @cached_property
    def attributes(self) -> set[tuple]:
        """Distinct (entity, attr_name, attr_value) tuples."""
        return {
            (entity, *attr.values())
            for entity, row in self.profiles.items()
            for attr in row["attrs"] or ()
            if attr
        }

    @cached_property
    def tokens(self) -> dict[int, set[str]]:
        return group_by_key(
            (entity, token)
            for entity, _, value in self.attributes
            for token in tokens(value)
        )

    @cached_property
    def changes(self) -> list[tuple]:
        """Valid changes as (changed_at, change_id, block, entity, kind) tuples, in the order they are applied."""
        columns = ("changed_at", "change_id", "block_id", "entity_id", "change_kind")
        rows = (
            tuple(row[column] for column in columns)
            for row in self.table("membership_changes")
        )
        return sorted(
            row for row in rows if None not in row and row[-1] in ("add", "remove")
        )

    def last_changes(self, until: date = date.max) -> dict[tuple, int | None]:
        """Map each membership as of the end of ``until`` to the id of its latest change, or None if unchanged."""
        members = dict.fromkeys(flatten_groups(self.blocks))
        for changed_at, change_id, block, entity, kind in self.changes:
            if changed_at.date() <= until:
                members[block, entity] = change_id
                if kind == "remove":
                    del members[block, entity]
        return members

    @cached_property
    def changed(self) -> dict[int, set[int]]:
        return group_by_key(self.last_changes())

    @cached_property
    def runs(self) -> dict[str, tuple[bool | None, int | None]]:
        """The (filtering, k) settings of each run, with None for a missing or invalid value."""
        rows = sorted(self.table("run_settings"), key=lambda row: row["line_no"])
        props = defaultdict(
            str,
            {
                (row["run_name"], row["prop_name"]): row["prop_value"] or ""
                for row in rows
            },
        )
        runs = {}
        for name in {row["run_name"] for row in rows}:
            k = props[name, "cardinality.threshold"]
            filtering = {"true": True, "false": False}.get(
                props[name, "filtering"].lower()
            )
            runs[name] = filtering, (
                int(k) if re.fullmatch("[0-9]{1,9}", k) and int(k) else None
            )
        return runs
