"""Detect structural faults in conversations and repair them with a minimum-cost edit sequence (see ``edits``).

A short conversation is collected and repaired in one step. A longer one is numbered with a range-partitioned sort and
split into segments. Each segment computes its state transition costs, these few values determine the minimum-cost path
across segments, and each segment is then repaired between its entry and exit states on that path. As a result, no task
holds more than one segment of a conversation's text in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    lit,
    posexplode,
    posexplode_outer,
    sha2,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from pairsieve.functions.weights import integer_divide
from pairsieve.llm import edits
from pairsieve.llm.rows import row_udf, sanitize_text
from pairsieve.operators.ordering import with_position_in_group
from pairsieve.operators.skew import Lookup
from pairsieve.session import checkpoint

SEGMENT_TURNS = 512

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
VALID_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}
METRIC_COLUMNS = ("gaps", *edits.FAULTS, "illegal", "cost")

_MAX_METRIC_VALUE = 2**63 - 1
_REPAIRED_SCHEMA = f"{' bigint, '.join(METRIC_COLUMNS)} bigint, audit string, turns array<struct<role:string,text:string>>"


class ConversationRepair:
    """Repairs all conversations in a DataFrame with columns ``conv_id, turn, role, text``.

    Rows are ordered by turn (nulls first), then role, then text. Each row is assigned the first fault that applies:

    blank      the text is empty or only whitespace; the row must be deleted
    duplicate  an earlier row has the same role and text; the row must be deleted
    truncated  the text lacks sentence-ending punctuation; keeping the row costs 1

    Keeping a row is otherwise free. Changing its role to user or assistant, or inserting an empty turn with either
    role, costs 2. Deleting a row costs 3. Roles are compared by their first letter. Ties between minimum-cost repairs
    go to the smallest audit string in ASCII order.

    A null role or text is treated as empty, and null ids form one conversation. Repeated rows count as duplicates.
    Very long texts and conversations are processed in full. Other columns are ignored, and empty input returns no rows.
    """

    def __init__(self, conversations: DataFrame):
        rows = conversations.select(
            struct("conv_id").alias("conversation"),
            col("turn").cast("bigint"),
            sanitize_text("role").alias("role"),
            sanitize_text().alias("text"),
        )
        long_ids = Lookup(
            rows.groupBy("conversation").count().filter(col("count") > SEGMENT_TURNS),
            "count",
        )
        rows = rows.withColumn("spread", xxhash64("turn", "role", "text"))
        self._whole = _repair_segments(
            _as_single_segments(
                long_ids.join(rows, "conversation", "spread", "left_anti", "count")
            )
        )
        self._segments = self._whole.limit(0)
        if long_ids.size:
            self._segments = _repair_segments(
                _plan_segments(
                    long_ids.join(rows, "conversation", "spread", load="count")
                )
            )

    def turns(self) -> DataFrame:
        """Return the repaired ``conv_id, turn, role, text`` rows. Turns ascend, with gaps in long conversations."""
        exploded = self._whole.union(self._segments).select(
            "conv_id", "segment", posexplode("turns")
        )
        turn = col("segment") * (2 * SEGMENT_TURNS) + col("pos")
        return exploded.select("conv_id", turn.alias("turn"), "col.role", "col.text")

    def report(self) -> DataFrame:
        """Return one row per ``conv_id`` with the row count for each fault, the repair ``cost``, and:

        gaps             count of missing turn numbers between the first and last turn
        illegal          count of invalid role transitions between adjacent rows
        audit            the edit sequence, one letter per edit: Keep, Rerole, Delete, Insert
        repaired_sha256  checksum of the repaired turns, formatted as ``role:text`` lines

        The checksum must be computed sequentially, so a long conversation's segments are streamed through one task.
        """
        lines = array_join(
            transform("turns", lambda turn: concat_ws(":", turn["role"], turn["text"])),
            "\n",
        )
        unsplit = self._whole.select(
            "conv_id",
            *METRIC_COLUMNS,
            "audit",
            sha2(lines, 256).alias("repaired_sha256"),
        )
        segments = self._segments.select(
            "conv_id", *METRIC_COLUMNS, "audit", lines.alias("lines"), "segment"
        )
        sorted_segments = (
            segments.repartition("conv_id")
            .sortWithinPartitions("conv_id", "segment")
            .drop("segment")
        )
        return unsplit.union(
            sorted_segments.mapInArrow(_aggregate_segments, unsplit.schema)
        )


def _collect_sorted_turns(is_repeat: Column) -> Column:
    return sort_array(
        collect_list(struct("turn", "role", "text", is_repeat.alias("is_repeat")))
    ).alias("turns")


def _as_single_segments(rows: DataFrame) -> DataFrame:
    grouped = rows.groupBy("conversation").agg(_collect_sorted_turns(lit(False)))
    before_expr = "CAST(NULL AS struct<turn:bigint,role:string>) AS before"
    return grouped.selectExpr(
        "*",
        "0L AS segment",
        before_expr,
        f"{edits.START} AS entry",
        f"{edits.END} AS exit",
    )


def _plan_segments(rows: DataFrame) -> DataFrame:
    """Build segments with their ``turns``, preceding row (``before``) and optimal ``entry`` and ``exit`` states."""
    numbered = with_position_in_group(
        rows, "conversation", ["turn", "role", "text"], "position"
    )
    numbered = checkpoint(
        numbered.withColumn(
            "wording", struct("conversation", "role", sha2("text", 256))
        )
    )
    occurrences = numbered.groupBy("wording").agg(
        F.min("position").alias("first_use"), count("*").alias("uses")
    )
    annotated = Lookup(occurrences.filter("uses > 1"), "uses").join(
        numbered, "wording", "position", "left", load="uses"
    )

    def segment_index(position: Column) -> Column:
        return integer_divide(position, lit(SEGMENT_TURNS)).alias("segment")

    segments = annotated.groupBy(
        "conversation", segment_index(col("position") - 1)
    ).agg(
        _collect_sorted_turns(col("position") > col("first_use")),
        expr("any(position = count)").alias("is_last"),
    )
    segments = checkpoint(segments)
    preceding_rows = numbered.filter(col("position") % SEGMENT_TURNS == 0).select(
        "conversation",
        segment_index(col("position")),
        struct("turn", "role").alias("before"),
    )
    transitions = row_udf(_segment_transitions, "array<array<bigint>>")(
        "turns", "is_last"
    )
    transitions = segments.select(
        "conversation", struct("segment", transitions.alias("ways")).alias("segment")
    )
    route = row_udf(edits.best_route, "array<struct<entry:int,exit:int>>")(
        "segments.ways"
    )
    routes = transitions.groupBy("conversation").agg(
        sort_array(collect_list("segment")).alias("segments")
    )
    routes = routes.select(
        "conversation", posexplode_outer(route).alias("segment", "way")
    )
    join_keys = ["conversation", "segment"]
    return segments.join(routes.select(*join_keys, "way.*"), join_keys).join(
        preceding_rows, join_keys, "left"
    )


def _repair_segments(segments: DataFrame) -> DataFrame:
    repaired = row_udf(_repair_segment, _REPAIRED_SCHEMA)(
        "turns", "before", "entry", "exit"
    ).alias("repaired")
    return segments.select("conversation.conv_id", "segment", repaired).select(
        "conv_id", "segment", "repaired.*"
    )


def _classify_turns(turns: list[dict]) -> edits.ClassifiedRows:
    seen, rows = set(), []
    for turn in turns:
        dedup_key = (turn["role"], turn["text"])
        stripped = turn["text"].rstrip(WHITE_SPACE)
        faults = (
            not stripped,
            turn["is_repeat"] or dedup_key in seen,
            not stripped.endswith(SENTENCE_ENDS),
        )
        rows.append(
            (
                turn["role"][:1],
                next(
                    (name for name, found in zip(edits.FAULTS, faults) if found), None
                ),
            )
        )
        seen.add(dedup_key)
    return tuple(rows)


def _segment_transitions(
    turns: list[dict], is_last: bool
) -> list[tuple[int, int, int]]:
    return edits.segment_transitions(_classify_turns(turns), is_last)


def _repair_segment(
    turns: list[dict], before: dict | None, entry: int, exit_: int
) -> dict:
    rows = _classify_turns(turns)
    cost, audit = edits.cheapest_edits(rows, entry, exit_)
    turn_pairs = list(pairwise([before, *turns] if before else turns))
    gaps = sum(
        max(curr["turn"] - prev["turn"] - 1, 0)
        for prev, curr in turn_pairs
        if prev["turn"] is not None
    )
    return {
        "gaps": min(gaps, _MAX_METRIC_VALUE),
        **{name: sum(fault == name for _, fault in rows) for name in edits.FAULTS},
        "illegal": sum(
            (prev["role"][:1], curr["role"][:1]) not in VALID_TRANSITIONS
            for prev, curr in turn_pairs
        ),
        "cost": cost,
        "audit": audit,
        "turns": list(_apply_edits(iter(turns), audit, entry)),
    }


def _apply_edits(
    turns: Iterator[dict], audit: str, state: int
) -> Iterator[tuple[str, str]]:
    for op in audit:
        turn = {"text": ""} if op == edits.INSERT else next(turns)
        if op != edits.DELETE:
            role = turn["role"] if op == edits.KEEP else edits.EXPECTED_ROLES[state]
            state = edits.next_state(state, role[0])
            yield role, turn["text"]


def _aggregate_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate sorted segments into one row per conversation, replacing ``lines`` with a checksum."""
    segments = (
        segment | {"schema": batch.schema}
        for batch in batches
        for segment in batch.to_pylist()
    )
    for conv_id, conv_segments in groupby(segments, itemgetter("conv_id")):
        totals, audits, checksum, separator = (
            dict.fromkeys(METRIC_COLUMNS, 0),
            [],
            hashlib.sha256(),
            "",
        )
        for segment in conv_segments:
            totals = {
                name: min(total + segment[name], _MAX_METRIC_VALUE)
                for name, total in totals.items()
            }
            audits.append(segment["audit"])
            if segment["lines"]:
                checksum.update(f"{separator}{segment['lines']}".encode())
                separator = "\n"
        summary = {
            "conv_id": conv_id,
            **totals,
            "audit": "".join(audits),
            "lines": checksum.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([summary], segment["schema"]).rename_columns(
            {"lines": "repaired_sha256"}
        )
