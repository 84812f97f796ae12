"""Pure Python reference implementation of conversation repair, without integer weights."""

from __future__ import annotations

import hashlib
import re
from itertools import pairwise

_VALID_PREFIX_PATTERN = re.compile("s?(ua)*u?")
_COMPLETE_PATTERN = re.compile("(s?(ua)+)?")


def find_violations(turns):
    violations = []
    for index, (role, text) in enumerate(turns):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            violations.append("blank")
        else:
            truncation = None if non_whitespace[-1] in ".!?" else "truncated"
            violations.append(
                "duplicate" if (role, text) in turns[:index] else truncation
            )
    return violations


def find_min_cost_repair(turns):
    """Return the cheapest repair as (cost, audit, turns). Tied candidates are pruned per last role by audit order."""

    def extend_repairs(repairs, edits):
        for cost, audit, repaired in repairs:
            for edit_cost, edit_code, added in edits:
                if _VALID_PREFIX_PATTERN.fullmatch(
                    "".join(role[:1] or "?" for role, _ in repaired + added)
                ):
                    yield cost + edit_cost, audit + edit_code, repaired + added

    def with_insertions(repairs):
        insertions = [(2, "I", ((role, ""),)) for role in ("user", "assistant")]
        for _ in range(3):
            repairs = {*repairs, *extend_repairs(repairs, insertions)}
        best_by_last_role = {}
        for cost, audit, repaired in sorted(repairs):
            candidates = best_by_last_role.setdefault(
                repaired[-1][0][0] if repaired else "", []
            )
            if (
                not candidates
                or cost == candidates[0][0]
                and audit.startswith(candidates[-1][1])
            ):
                candidates.append((cost, audit, repaired))
        return [
            repair for candidates in best_by_last_role.values() for repair in candidates
        ]

    repairs = with_insertions([(0, "", ())])
    for (role, text), violation in zip(turns, find_violations(turns)):
        edits, penalty = [(3, "D", ())], int(violation == "truncated")
        if violation not in ("blank", "duplicate"):
            edits += [(penalty, "K", ((role, text),))]
            edits += [
                (2 + penalty, "R", ((new_role, text),))
                for new_role in ("user", "assistant")
            ]
        repairs = with_insertions(list(extend_repairs(repairs, edits)))
    return min(
        repair
        for repair in repairs
        if _COMPLETE_PATTERN.fullmatch("".join(role[0] for role, _ in repair[2]))
    )


def build_report(rows):
    """Return the report (metrics, audit, checksum) and repaired turns for a conversation's (turn, role, text) rows."""
    rows = sorted(
        (turn is not None, turn, role or "", text or "") for turn, role, text in rows
    )
    turns = [row[2:] for row in rows]
    turn_numbers = {row[1] for row in rows} - {None}
    cost, audit, repaired = find_min_cost_repair(turns)
    report = (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(find_violations(turns).count, ("blank", "duplicate", "truncated")),
        sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for (a, _), (b, _) in pairwise(turns)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )
    return report, list(repaired)
