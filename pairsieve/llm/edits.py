"""Minimum-cost edits that give a conversation a valid role sequence, solved as an integer-weighted shortest path.

A valid sequence is either empty, or an optional system turn followed by user/assistant pairs. Each graph node is a row
position and a state of that automaton. A weight is packed into one big integer: the high digits hold the cost, and a
fixed number of low octal digits hold the edit script, left-aligned and zero-padded. Edit letters map to digits in ASCII
order, so the minimum of two weights is the cheaper path, with ties going to the lexicographically smaller script.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
# Sentinel exit state: the conversation ends here and must be complete.
END = -1

# Indexed by state: the only role that can be assigned or inserted, and the resulting state.
EXPECTED_ROLES = ("user", "user", "assistant", "user")
NEXT_STATES = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)

DELETE, INSERT, KEEP, REROLE = LETTERS = "DIKR"
EDIT_COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATION_COST = 1
FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

_DIGIT_BITS = 3
_DIGIT_TO_LETTER = str.maketrans("1234", LETTERS, "0")

# The inputs that determine each row's edit: the first letter of its role, and its fault, if any.
ClassifiedRows = tuple[tuple[str, str | None], ...]


@lru_cache(maxsize=1024)
def cheapest_edits(
    rows: ClassifiedRows, entry: int = START, exit_: int = END
) -> tuple[int, str]:
    """Return the cost and edit script of the shortest path through ``rows`` from state ``entry`` to ``exit_``."""
    cost, digits = divmod(_min_path_weights(rows, exit_)[entry], 1 << _audit_bits(rows))
    return cost, f"{digits:o}".translate(_DIGIT_TO_LETTER)


def next_state(state: int, role_initial: str) -> int | None:
    """Return the state after a turn with this role initial, or ``None`` if the transition is invalid."""
    if state == START and role_initial == "s":
        return AFTER_SYSTEM
    return NEXT_STATES[state] if role_initial == EXPECTED_ROLES[state][0] else None


def segment_transitions(
    rows: ClassifiedRows, is_last: bool
) -> list[tuple[int, int, int]]:
    """Return ``(entry, exit, weight)`` for each transition across one segment of a long conversation.

    Each path ends with the edit of the segment's last row, so no edit script is a prefix of another. Their sort order
    is therefore independent of later segments, and a single rank digit can replace the whole script.
    """
    weights_by_exit = {
        exit_: _min_path_weights(rows, exit_)
        for exit_ in ([END] if is_last else STATES)
    }
    cost_unit = 1 << _audit_bits(rows)
    transitions = []
    for entry in STATES:
        exit_weights = {
            exit_: weights[entry]
            for exit_, weights in weights_by_exit.items()
            if entry in weights
        }
        ranked = enumerate(
            sorted(exit_weights.items(), key=lambda item: item[1] % cost_unit)
        )
        transitions += [
            (entry, exit_, weight // cost_unit << _DIGIT_BITS | rank)
            for rank, (exit_, weight) in ranked
        ]
    return transitions


def best_route(
    segments: Sequence[Sequence[tuple[int, int, int]]],
) -> list[tuple[int, int]]:
    """Return each segment's entry and exit state on the shortest path, given their ``segment_transitions`` in order."""
    cost_to_end, best_by_segment = {END: 0}, []
    for transitions in reversed(segments):
        best = {}
        for entry, exit_, weight in transitions:
            if exit_ in cost_to_end:
                candidate = weight + (cost_to_end[exit_] << _DIGIT_BITS), exit_
                best[entry] = min(candidate, best.get(entry, candidate))
        cost_to_end = {
            entry: weight >> _DIGIT_BITS for entry, (weight, _) in best.items()
        }
        best_by_segment.append(best)
    state, route = START, []
    for best in reversed(best_by_segment):
        route.append((state, best[state][1]))
        state = best[state][1]
    return route


def _audit_bits(rows: ClassifiedRows) -> int:
    """Return the number of bits reserved for the edit script.

    This allows one insertion before each row and two at the end. More would only cycle through the automaton.
    """
    return _DIGIT_BITS * (2 * len(rows) + 2)


def _min_path_weights(rows: ClassifiedRows, exit_: int) -> dict[int, int]:
    """Return the minimum path weight from each state that can reach ``exit_``, using a backward pass over the rows."""
    script_bits = _audit_bits(rows)
    script_mask = (1 << script_bits) - 1

    def prepend_edit(op: str, weight: int, penalty: int = 0) -> int:
        cost = (weight >> script_bits) + EDIT_COSTS[op] + penalty
        script = (
            (LETTERS.index(op) + 1) << script_bits | weight & script_mask
        ) >> _DIGIT_BITS
        return cost << script_bits | script

    weights = {exit_: 0}
    if exit_ == END:
        reply_weight = prepend_edit(INSERT, 0)
        weights = {
            START: 0,
            AFTER_ASSISTANT: 0,
            AFTER_USER: reply_weight,
            AFTER_SYSTEM: prepend_edit(INSERT, reply_weight),
        }
    for role_initial, fault in reversed(rows):
        penalty, edit_weights = TRUNCATION_COST * (fault == TRUNCATED), []
        for state in STATES:
            edits = [(DELETE, state, 0)]
            if fault not in (BLANK, DUPLICATE):
                edits += [
                    (KEEP, next_state(state, role_initial), penalty),
                    (REROLE, NEXT_STATES[state], penalty),
                ]
            edit_weights.append(
                [
                    prepend_edit(op, weights[target], extra)
                    for op, target, extra in edits
                    if target in weights
                ]
            )
        insert_weights = [
            [
                prepend_edit(INSERT, weight)
                for weight in edit_weights[NEXT_STATES[state]]
            ]
            for state in STATES
        ]
        weights = {
            state: min(candidates)
            for state in STATES
            if (candidates := edit_weights[state] + insert_weights[state])
        }
    return weights
