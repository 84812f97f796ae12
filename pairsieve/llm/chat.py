"""Parse raw chat transcripts in any common layout into turns with roles, and render them in a uniform format.

Turn boundaries and roles are ambiguous: speakers may use their own names, a line such as ``Note: ...`` looks like a
speaker marker, a code block may quote a marker, and some transcripts separate turns only with blank lines. Lines are
therefore labelled with a hidden Markov model (HMM). The state is the role and whether the line starts a turn; the
emissions are the line's marker and a few line features. Viterbi decoding recovers the states, and the turns are
rendered as ChatML.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    format_string,
    inline,
    lit,
    regexp_replace,
    transform,
)

from pairsieve.llm.rows import pack_rows, row_udf, sanitize_text, unpack_rows

ROLES = ("system", "user", "assistant")

# Common names for each role in speaker markers.
ROLE_ALIASES = {
    "system": ("context", "instructions", "sys", "system"),
    "user": ("customer", "human", "me", "prompt", "q", "question", "user"),
    "assistant": (
        "a",
        "agent",
        "ai",
        "answer",
        "assistant",
        "bot",
        "model",
        "response",
    ),
}

# Words that often start a line within a turn and can be mistaken for a speaker name.
HEADING_WORDS = (
    "edit",
    "example",
    "hint",
    "input",
    "note",
    "output",
    "ps",
    "source",
    "summary",
    "tip",
    "warning",
)

_ROLE_BY_ALIAS = {name: role for role, names in ROLE_ALIASES.items() for name in names}

_NAME = r"([^\W\d_][\w-]{0,23}(?: [\w-]{1,23})?)"
_TIMESTAMP = r"(?:[\[(]?\d[\d:/ T-]{0,16}:\d\d[\])]? )?"
_MARKER_STYLES = (
    rf"<\|im_start\|>{_NAME}$",
    rf"<\|{_NAME}\|>",
    rf"#{{1,4}} {_NAME}(?::|$)",
    rf"\*\*{_NAME}(?::\*\*|\*\*:)",
    rf"\[{_NAME}\]:?",
    rf"<{_NAME}>",
    rf"{_NAME}:(?!\S)",
)
_MARKER = re.compile(rf"{_TIMESTAMP}(?:{'|'.join(_MARKER_STYLES)}) ?")
_TURN_END = re.compile(r"<\|(?:im_end|end)\|>$")

NAME_BUCKETS = 4096
# A marker identifies a speaker only if it matches the transcript's marker style, set by the first marked turn.
SPEAKERS = (
    NO_MARKER,
    STRAY_MARKER,
    SYSTEM_SPEAKER,
    FIRST_SPEAKER,
    SECOND_SPEAKER,
    LATER_SPEAKER,
) = range(6)
LINE_CONTEXTS = FIRST_LINE, AFTER_BLANK, AFTER_TEXT, AFTER_LONE_MARKER, IN_CODE = range(
    5
)
_LAYOUT_SHAPE = (2, len(SPEAKERS), len(LINE_CONTEXTS))


class EmissionFeatures(NamedTuple):
    """The observed features of a line.

    layout  flat index combining whether the transcript uses markers, the line's speaker and the line's context
    name    hash bucket of the marker's name; 0 (uninformative) if there is no marker or the line is in a code block
    ending  whether the line ends with a question mark, other sentence-ending punctuation or neither
    length  log-scale bucket of the line length
    """

    layout: int
    name: int
    ending: int
    length: int


FEATURE_SIZES = EmissionFeatures(math.prod(_LAYOUT_SHAPE), NAME_BUCKETS + 1, 3, 4)

# State 2r starts a turn of role r and 2r + 1 continues it. The count matrix has one row per state plus one for the
# initial state. Its columns are the next states, followed by the values of each feature.
NUM_STATES = 2 * len(ROLES)
_COLUMN_OFFSETS = np.cumsum([0, NUM_STATES, *FEATURE_SIZES])
_FEATURE_OFFSETS = EmissionFeatures(*_COLUMN_OFFSETS[1:-1].tolist())


class _Line(NamedTuple):
    number: int
    text: str
    setting: int
    style: int = 0
    name: str = ""
    marker_length: int = 0


class TranscriptModel:
    """HMM for segmenting transcripts into turns. Without training ``counts``, it uses only the built-in prior."""

    def __init__(self, counts: np.ndarray | None = None):
        counts = _prior_counts() + (0 if counts is None else counts)
        totals = np.add.reduceat(counts, _COLUMN_OFFSETS[:-1], axis=1)
        self._log_chances = np.log(
            counts / np.repeat(totals, np.diff(_COLUMN_OFFSETS), axis=1)
        )
        self._log_chances[:, _FEATURE_OFFSETS.name] = 0

    def turns_of(
        self, transcript: str, first_role: str | None = None
    ) -> list[tuple[str, str]]:
        """Return the role and text of each turn, with markers and surrounding whitespace stripped."""
        texts = _split_lines(transcript)
        lines = list(_parse_lines(texts))
        observations = list(_extract_features(lines))
        turn_starts = []
        for line, features, state in zip(
            lines, observations, self.likeliest_states(observations, first_role)
        ):
            if state % 2 == 0:
                turn_starts.append((ROLES[state // 2], line.number))
                has_markers, speaker, _ = np.unravel_index(
                    features.layout, _LAYOUT_SHAPE
                )
                if has_markers or speaker == SYSTEM_SPEAKER:
                    texts[line.number] = texts[line.number][line.marker_length :]
        turn_ends = [start for _, start in turn_starts[1:]] + [len(texts)]
        bodies = (
            (role, "\n".join(texts[start:end]).strip())
            for (role, start), end in zip(turn_starts, turn_ends)
        )
        return [(role, _TURN_END.sub("", body).strip()) for role, body in bodies]

    def likeliest_states(
        self, observations: Sequence[EmissionFeatures], first_role: str | None = None
    ) -> list[int]:
        """Return the Viterbi path. The first line starts a turn (of ``first_role`` if given); ties pick the lowest state."""
        if not observations:
            return []
        initial, transitions, emissions = self.log_chances(observations)
        if first_role in ROLES:
            initial = np.where(
                np.arange(NUM_STATES) == 2 * ROLES.index(first_role), 0, -np.inf
            )
        best_scores = initial + emissions[0]
        backpointers = np.zeros(emissions.shape, np.int8)
        for step in range(1, len(observations)):
            path_scores = best_scores[:, None] + transitions
            backpointers[step], best_scores = (
                path_scores.argmax(axis=0),
                path_scores.max(axis=0) + emissions[step],
            )
        states = [int(best_scores.argmax())]
        for predecessors in backpointers[:0:-1].tolist():
            states.append(predecessors[states[-1]])
        return states[::-1]

    def log_chances(
        self, observations: Sequence[EmissionFeatures]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the initial, transition and per-line emission log probabilities."""
        initial = np.where(
            np.arange(NUM_STATES) % 2 == 0,
            self._log_chances[NUM_STATES, :NUM_STATES],
            -np.inf,
        )
        emissions = sum(
            self._log_chances[:NUM_STATES, col]
            for col in (np.array(observations) + _FEATURE_OFFSETS).T
        )
        return initial, self._log_chances[:NUM_STATES, :NUM_STATES], emissions.T


def fit_transcript_model(examples: DataFrame) -> TranscriptModel:
    """Fit the HMM by counting transitions and emissions in ``examples``. Only the fixed-size counts are collected.

    Each example has a ``transcript`` and its ``turn_starts``, an array of structs of zero-based ``line`` and ``role``.
    Starts that are null or have an unknown role are ignored, as are lines before the first start.
    """
    count_udf = row_udf(
        _count_transitions_and_emissions,
        "array<struct<state:int,column:int,count:bigint>>",
    )
    partial_counts = examples.select(
        inline(count_udf(sanitize_text("transcript"), "turn_starts"))
    )
    counts = np.zeros((NUM_STATES + 1, _COLUMN_OFFSETS[-1]))
    for state, column, count in (
        partial_counts.groupBy("state", "column").sum("count").collect()
    ):
        counts[state, column] = count
    return TranscriptModel(counts)


def format_chats(
    transcripts: DataFrame,
    model: TranscriptModel | None = None,
    first_role: Column | None = None,
) -> DataFrame:
    """Parse each ``transcript`` and add ``turns`` (structs of ``role`` and ``text``) and ``chat`` (their rendering).

    Existing columns with these names are replaced. Every non-blank line is assigned to a turn. A null or blank
    transcript has no turns and an empty rendering. Rows are parsed independently in linear time, so duplicate rows give
    identical results, other columns may hold anything and there is no shuffle. Empty input returns no rows.

    ``first_role`` sets the role of the first turn when it is known, such as in a continuation of another transcript.
    If it is null or not in ``ROLES``, the model infers the role.
    """
    parse_udf = row_udf(
        (model or TranscriptModel()).turns_of, "array<struct<role:string,text:string>>"
    )
    parsed = pack_rows(
        transcripts,
        turns=parse_udf(sanitize_text("transcript"), lit(first_role).cast("string")),
    )
    return unpack_rows(parsed, turns=F.col("turns"), chat=render_chatml(F.col("turns")))


def render_chatml(turns: Column) -> Column:
    """Render turns as ChatML. Pipes are stripped from control tokens in the text to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        text = regexp_replace(turn["text"], r"<\|(im_start|im_end)\|>", "<$1>")
        return format_string("<|im_start|>%s\n%s<|im_end|>\n", turn["role"], text)

    return array_join(transform(turns, render_turn), "")


def _split_lines(transcript: str) -> list[str]:
    return transcript.replace("\r\n", "\n").split("\n")


def _name_bucket(name: str) -> int:
    return 1 + zlib.crc32(name.encode()) % NAME_BUCKETS


def _parse_lines(texts: Sequence[str]) -> Iterator[_Line]:
    """Yield the non-blank lines. A blank line is recorded in the next line's context (``setting``)."""
    context = FIRST_LINE
    for line_number, text in enumerate(map(str.rstrip, texts)):
        if not text:
            context = context if context in (FIRST_LINE, IN_CODE) else AFTER_BLANK
            continue
        line = _Line(line_number, text, context)
        if marker := _MARKER.match(text):
            line = _Line(
                line_number,
                text,
                context,
                marker.lastindex,
                marker[marker.lastindex].lower(),
                marker.end(),
            )
        yield line

        body = text[line.marker_length :].lstrip()
        is_fence = body.startswith("```") and body.count("```") == 1
        context = (
            IN_CODE
            if is_fence != (context == IN_CODE)
            else AFTER_TEXT if body else AFTER_LONE_MARKER
        )


def _extract_features(lines: Sequence[_Line]) -> Iterator[EmissionFeatures]:
    marked = [line for line in lines if line.style and line.setting != IN_CODE]
    style_candidates = (
        line
        for line in marked
        if line.setting == FIRST_LINE or line.name in _ROLE_BY_ALIAS
    )
    marker_style = next((line.style for line in style_candidates), None)
    dialogue = [
        line
        for line in marked
        if line.style == marker_style and _ROLE_BY_ALIAS.get(line.name) != "system"
    ]
    names = dict.fromkeys(line.name for line in dialogue)
    speaker_by_name = {
        name: min(FIRST_SPEAKER + index, LATER_SPEAKER)
        for index, name in enumerate(names)
    }
    speaker_by_name |= dict.fromkeys(ROLE_ALIASES["system"], SYSTEM_SPEAKER)
    has_markers = len(names) > 1 or any(
        line.setting == FIRST_LINE or line.name in _ROLE_BY_ALIAS for line in dialogue
    )

    for line in lines:
        speaker = STRAY_MARKER if line.style else NO_MARKER
        if line.style == marker_style:
            speaker = speaker_by_name.get(line.name, speaker)
        yield EmissionFeatures(
            layout=(has_markers * len(SPEAKERS) + speaker) * len(LINE_CONTEXTS)
            + line.setting,
            name=(
                _name_bucket(line.name) if line.style and line.setting != IN_CODE else 0
            ),
            ending=1 if line.text[-1] == "?" else 2 if line.text[-1] in ".!" else 0,
            length=min(
                (len(line.text) - line.marker_length).bit_length() // 3,
                FEATURE_SIZES.length - 1,
            ),
        )


def _count_transitions_and_emissions(
    transcript: str, turn_starts: list[dict | None] | None
) -> list[tuple[int, int, int]]:
    valid = (
        start
        for start in turn_starts or ()
        if start and start["line"] is not None and start["role"] in ROLES
    )
    pending = sorted(
        ((start["line"], 2 * ROLES.index(start["role"])) for start in valid),
        reverse=True,
    )
    lines = list(_parse_lines(_split_lines(transcript)))
    counts = Counter()
    prev_state = NUM_STATES
    for line, features in zip(lines, _extract_features(lines)):
        state = prev_state | 1
        while pending and pending[-1][0] <= line.number:
            _, state = pending.pop()
        if state < NUM_STATES:
            counts.update(
                [
                    (prev_state, state),
                    *((state, a + b) for a, b in zip(_FEATURE_OFFSETS, features)),
                ]
            )
            prev_state = state
    return [(*cell, count) for cell, count in counts.items()]


def _prior_counts() -> np.ndarray:
    """Return prior pseudocounts worth a few hundred lines, where roles alternate and turns start with a marker.

    A blank line starts a turn only in a transcript without markers. Lines in a code block never start one.
    """
    counts = np.full((NUM_STATES + 1, _COLUMN_OFFSETS[-1]), 0.01)
    transitions, layout_counts, name_counts, _, _ = np.split(
        counts, _COLUMN_OFFSETS[1:-1], axis=1
    )
    system, user, assistant = start_states = range(0, NUM_STATES, 2)
    transitions[:, start_states] += 3
    transitions[NUM_STATES, [system, user]] += 25, 75

    continuation_counts = np.zeros(_LAYOUT_SHAPE)
    continuation_counts[:, NO_MARKER, [AFTER_TEXT, AFTER_LONE_MARKER, IN_CODE]] = (
        60,
        10,
        10,
    )
    continuation_counts[:, NO_MARKER, AFTER_BLANK] = 2, 20
    continuation_counts[:, STRAY_MARKER:, AFTER_BLANK:] = 1
    for role, start_state, next_state in zip(
        ROLES, start_states, (user, assistant, user)
    ):
        start_counts = np.zeros(_LAYOUT_SHAPE)
        start_counts[:, NO_MARKER, FIRST_LINE] = 20, 2
        start_counts[0, [NO_MARKER, STRAY_MARKER], AFTER_BLANK] = 60, 1
        start_counts[1, FIRST_SPEAKER:, :IN_CODE] = [[5], [5], [1]]
        start_counts[
            0 if role == "system" else 1 :, SYSTEM_SPEAKER + start_state // 2, :IN_CODE
        ] = 20
        layout_counts[start_state : start_state + 2] += (
            start_counts.ravel(),
            continuation_counts.ravel(),
        )
        transitions[start_state : start_state + 2, [start_state + 1, next_state]] += (
            60,
            40,
        )
        name_counts[start_state, list(map(_name_bucket, ROLE_ALIASES[role]))] += 5
        name_counts[start_state + 1, list(map(_name_bucket, HEADING_WORDS))] += 1
    return counts
