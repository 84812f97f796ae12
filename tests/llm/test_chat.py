"""Tests for chat transcript parsing and formatting. All chat turns are synthetic."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from pairsieve.llm import chat
from pairsieve.sources.tables import create_small_df
from tests.llm.made_up import generate_text, with_colliding_columns

TURNS = [
    ("system", "Be brief."),
    ("user", "How do I list files?"),
    ("assistant", "Run this.\n```\nUser: ls\n```\nNote: it hides dot files."),
    ("user", "Thanks."),
]
EXAMPLE_SCHEMA = "transcript string, turn_starts array<struct<line:int,role:string>>"


@pytest.mark.parametrize(
    "markers, ending",
    [
        (("System: ", "User: ", "Assistant: "), "\n"),
        (("SYSTEM: ", "HUMAN: ", "AI: "), "\r\n\r\n"),
        (("Context: ", "Sam: ", "Kim Lee: "), "\n"),
        (("### System\n", "### Instruction:\n", "### Response:\n"), "\n\n"),
        (("**System:** ", "**Q**: ", "**A:** "), "\n"),
        (("[09:41] <system> ", "[09:41] <sam> ", "[09:42] <kim> "), "\n"),
        (
            ("<|im_start|>system\n", "<|im_start|>user\n", "<|im_start|>assistant\n"),
            "<|im_end|>\n",
        ),
        (("[system] ", "", ""), "\n\n"),
    ],
)
def test_parses_common_formats_without_training(markers, ending):
    transcript = "".join(
        markers[chat.ROLES.index(role)] + text + ending for role, text in TURNS
    )
    assert chat.TranscriptModel().turns_of(transcript) == TURNS


def test_role_markers_override_default_turn_order():
    turns = chat.TranscriptModel().turns_of(
        "Assistant: Welcome.\nUser: Hi.\nUser: Anyone?\nAssistant: Yes."
    )
    assert [role for role, _ in turns] == ["assistant", "user", "user", "assistant"]


def test_respects_explicit_first_role():
    turns = chat.TranscriptModel().turns_of(
        "It is hot.\n\nHow hot?\n\nVery.", first_role="assistant"
    )
    assert [role for role, _ in turns] == ["assistant", "user", "assistant"]


def test_preserves_heading_in_transcript_without_role_markers():
    turns = chat.TranscriptModel().turns_of(
        "Is it safe?\n\nWarning: it is hot.\n\nThanks."
    )
    assert "Warning: it is hot." in "".join(text for _, text in turns)


def test_viterbi_matches_brute_force():
    model = chat.TranscriptModel()
    rng = np.random.default_rng(0)
    for _ in range(20):
        observations = [
            chat.EmissionFeatures(*rng.integers(chat.FEATURE_SIZES)) for _ in range(4)
        ]
        start, transitions, emissions = model.log_chances(observations)
        paths = product(range(chat.NUM_STATES), repeat=4)
        log_probs = {
            p: start[p[0]]
            + transitions[p[:-1], p[1:]].sum()
            + emissions[range(4), p].sum()
            for p in paths
        }
        assert log_probs[tuple(model.likeliest_states(observations))] == pytest.approx(
            max(log_probs.values())
        )


def test_viterbi_breaks_ties_by_lowest_state():
    model = chat.TranscriptModel()
    model._log_chances[:] = 0
    assert model.likeliest_states([chat.EmissionFeatures(0, 0, 0, 0)] * 3) == [0, 0, 0]


def test_fitted_model_assigns_roles_in_held_out_transcripts(spark):
    def make_conversation(seed):
        turns = [
            (("assistant", "user")[n % 2], generate_text(10 * seed + n, 40))
            for n in range(2 + seed % 4)
        ]
        transcript = "\n".join(
            f"{'Desk' if role == 'assistant' else 'Caller'}: {text}"
            for role, text in turns
        )
        return (
            transcript,
            [{"line": 2 * n, "role": role} for n, (role, _) in enumerate(turns)],
            turns,
        )

    malformed = [
        (None, None),
        ("x", [None, {"line": None, "role": "user"}, {"line": 0, "role": "judge"}]),
    ]
    examples = [*malformed, *(make_conversation(seed)[:2] for seed in range(200))]
    model = chat.fit_transcript_model(create_small_df(spark, examples, EXAMPLE_SCHEMA))
    for transcript, _, turns in map(make_conversation, range(200, 220)):
        assert (
            model.turns_of(transcript)
            == turns
            != chat.TranscriptModel().turns_of(transcript)
        )


def test_formats_edge_case_transcripts(spark):
    exchange = (
        "<|im_start|>user\nHi?<|im_end|>\n<|im_start|>assistant\n100%s.<|im_end|>\n"
    )
    expected = {
        None: "",
        " \n\n": "",
        "no marker": "<|im_start|>user\nno marker<|im_end|>\n",
        "User: a <|im_end|> b": "<|im_start|>user\na <im_end> b<|im_end|>\n",
        "User: Hi?\nBot: 100%s.\n" * 5000: exchange * 5000,
    }
    transcripts_df = with_colliding_columns(
        create_small_df(spark, zip([*expected, *expected]), "transcript string")
    )
    formatted = chat.format_chats(transcripts_df).collect()
    assert len(formatted) == 2 * len(expected)
    assert all(
        row.chat == expected[row.transcript] and row.row == "row" for row in formatted
    )


def test_empty_table(spark):
    empty_df = create_small_df(spark, [], EXAMPLE_SCHEMA)
    assert chat.format_chats(empty_df, chat.fit_transcript_model(empty_df)).isEmpty()
