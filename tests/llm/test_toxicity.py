"""The insults and their deliberately obfuscated spellings are synthetic test data."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import groupby, product

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from pairsieve.llm import deobfuscation, lattice, queries
from pairsieve.llm.toxicity import fit_toxicity_model, score_toxicity
from pairsieve.sources.tables import create_small_df
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, documents, generate_text, split_words

INSULTS = ["idiot", "moron", "stupid", "loser"]


def make_labels_df(spark, labels):
    return create_small_df(spark, labels, "doc_id bigint, toxic int")


def make_text_with_insults(seed, insults, word_count=60):
    words = split_words(generate_text(seed, word_count))
    rng = random.Random(seed)
    for insult in insults:
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (
            n,
            make_text_with_insults(
                n, random.Random(n).sample(INSULTS, 2) if n % 5 == 0 else []
            ),
        )
        for n in range(500)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (9999, 1),
    ]
    return fit_toxicity_model(
        documents(spark, texts), make_labels_df(spark, labels), max_examples=300
    )


@pytest.mark.parametrize(
    "written, meant",
    [
        ("1d10t", "idiot"),
        ("$TUP1D", "stupid"),
        ("l0$3r!", "loser!"),
        ("m o r o n", "moron"),
        ("i.d.i.o.t", "idiot"),
        ("id iot", "idiot"),
        ("id  iot", "idiot"),
        ("m0 ron", "moron"),
        ("stup 1d", "stupid"),
        ("st up id", "stupid"),
        ("s-t-u-p-1-d", "stupid"),
        ("stuuuupiiid", "stupid"),
        ("mmoorroonn", "moron"),
        ("m\N{CYRILLIC SMALL LETTER O}r000n", "moron"),
        ("ｉｄｉｏｔ", "idiot"),
        ("Salto, renmi 2024 for $5.", "salto, renmi 2024 for $5."),
    ],
)
def test_restores_obfuscated_spellings(model, written, meant):
    assert model.deobfuscator.restore(f"bato {written} dorni") == f"bato {meant} dorni"


def test_collapses_doubled_letters_even_when_common_in_corpus(spark):
    clean_text = "vacuum skiing moon less bitter sleep"
    corpus = documents(spark, enumerate([f"{clean_text} {' '.join(INSULTS)}"] * 200))
    restore = deobfuscation.Deobfuscator(
        deobfuscation.count_character_ngrams(corpus)
    ).restore
    assert (
        restore(f"stuupid idiiot mooron {clean_text}")
        == f"stupid idiot moron {clean_text}"
    )
    expected = {
        word[: i + 1] + word[i:]: word for word in INSULTS for i in range(len(word))
    }
    assert {obfuscated: restore(obfuscated) for obfuscated in expected} == expected


@pytest.mark.parametrize("token", ["1d10t", "b4t0!!", "$$a11", "t.o.m.1", "nniii|"])
def test_viterbi_finds_min_cost_path(model, token):
    def path_cost(path):
        total, state = sum(cost for _, _, cost in path), 0
        for symbol in [*(symbol for _, symbols, _ in path for symbol in symbols), 0]:
            total += model.deobfuscator._costs[state * 32 + symbol]
            state = symbol and (state * 32 + symbol) % 32**3
        return total

    candidates = [
        deobfuscation._candidate_readings("".join(run), "." in token)
        for _, run in groupby(token)
    ]
    assert model.deobfuscator.restore(token) == "".join(
        text for text, _, _ in min(product(*candidates), key=path_cost)
    )


def min_cost_decodings(deobfuscator, text):
    """Return all minimum-cost decodings, using standard Viterbi over a single lattice for the whole text."""
    spaced_letters_pattern = (
        r"(?<![^\W_])(?=([^\W_]([\W_])[\W_]{0,2}[^\W_]\2[\W_]{0,2}[^\W_])(?![^\W_]))"
    )
    spaced_positions = {
        i
        for match in re.finditer(spaced_letters_pattern, text)
        for i in range(*match.span(1))
    }
    best = {0: (0, {""})}
    for run in re.finditer(r"(?s)(.)\1*", f"{text}\n"):
        previous, best = best, {}
        for candidate, symbols, channel_cost in deobfuscation._candidate_readings(
            run[0], run.start() in spaced_positions
        ):
            for state, (cost, prefixes) in previous.items():
                cost += round(1000 * channel_cost)
                for symbol in symbols:
                    cost += round(
                        1000 * float(deobfuscator._costs[state * 32 + symbol])
                    )
                    state = symbol and (state * 32 + symbol) % 32**3
                if state not in best or cost < best[state][0]:
                    best[state] = cost, set()
                if cost == best[state][0]:
                    best[state][1].update(prefix + candidate for prefix in prefixes)
    return {decoded[:-1] for decoded in best[0][1]}


FRAGMENTS = [
    *INSULTS,
    *"id iot m0 ron stup 1d l0$ 3r bato ooooo".split(),
    *"aot1 05!$.-@\n\té漢",
    "  ",
]
OBFUSCATED_TEXTS = strategies.lists(
    strategies.sampled_from(FRAGMENTS), max_size=25
).map("".join)


@settings(max_examples=300, deadline=None)
@given(strategies.lists(OBFUSCATED_TEXTS, max_size=4))
def test_batch_and_single_restore_return_same_min_cost_decoding(model, texts):
    restored = model.deobfuscator.restore_all(texts)
    assert all(
        decoded in min_cost_decodings(model.deobfuscator, text)
        for decoded, text in zip(restored, texts, strict=True)
    )
    assert restored == list(map(model.deobfuscator.restore, texts))


def test_long_text_decoding_stays_optimal_across_multiple_trellises(model, monkeypatch):
    text = make_text_with_insults(
        5, ["1d  10t", "m o r 0 n", "stuuup 1d"] * 5, 400
    ).lower()
    monkeypatch.setattr(lattice, "STRETCHES_PER_TRELLIS", 7)
    assert model.deobfuscator.restore(text) in min_cost_decodings(
        model.deobfuscator, text
    )


def test_cost_ties_resolve_to_first_candidate():
    counts = np.bincount(
        deobfuscation._encode_ngrams("   " + "aibcd albcd " * 50), minlength=32**4
    )
    deobfuscator = deobfuscation.Deobfuscator(counts)
    assert min_cost_decodings(deobfuscator, "a1bcd") == {"aibcd", "albcd"}
    assert deobfuscator.restore("a1bcd a1bcd") == "aibcd aibcd"


def test_preserves_normal_word_boundaries_and_line_breaks(model):
    text = f"{generate_text(77, 5000).lower()} id\niot"
    assert list(filter(str.isspace, model.deobfuscator.restore(text))) == list(
        filter(str.isspace, text)
    )


def test_character_ngram_counts_match_brute_force(odd_docs, monkeypatch):
    monkeypatch.setattr(deobfuscation, "CHARACTERS_PER_COUNT", 10_007)
    expected = Counter()
    for _, text, _ in EDGE_CASE_DOCUMENTS:
        state = 0
        for symbol in map(deobfuscation._char_to_symbol, f"{text or ''} "):
            expected[state * 32 + symbol] += 1
            state = symbol and (state * 32 + symbol) % 32**3
    counts = deobfuscation.count_character_ngrams(odd_docs)
    assert {ngram: counts[ngram] for ngram in np.flatnonzero(counts) if ngram} == {
        g: n for g, n in expected.items() if g
    }


def test_flags_obfuscated_abuse_but_not_clean_text(spark, model):
    toxic = [
        make_text_with_insults(1000 + n, insults)
        for n, insults in enumerate([INSULTS[:2], ["1d10t", "m o r o n"]] * 10)
    ]
    toxic.append(generate_text(1, 30_000) + " stuuupid l0$3r, m.o.r.o.n, 1d10t" * 2)
    clean = [generate_text(2000 + n, 20 * n) for n in range(40)]
    scores = dict(
        score_toxicity(documents(spark, enumerate(toxic + clean)), model)
        .select("text", "score")
        .collect()
    )
    assert (
        min(scores[text] for text in toxic)
        >= queries.TOXICITY_THRESHOLD
        > max(scores[text] for text in clean)
    )


def test_flags_every_term_in_large_abusive_vocabulary(spark):
    terms = [f"{''.join(letters)}zork" for letters in product("cghjp", repeat=4)]
    toxic = [
        f"{term} {filler}" for term in terms for filler in ("bato", "dorni", "salto")
    ]
    clean = [f"bato dorni salto {generate_text(n, 5)}" for n in range(2 * len(toxic))]
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))]
    model = fit_toxicity_model(
        documents(spark, enumerate(toxic + clean)), make_labels_df(spark, labels)
    )
    scores = dict(
        score_toxicity(documents(spark, enumerate(terms + clean)), model)
        .select("text", "score")
        .collect()
    )
    assert sum(scores[term] >= queries.TOXICITY_THRESHOLD for term in terms) == len(
        terms
    )
    assert max(scores[text] for text in clean) < queries.TOXICITY_THRESHOLD


def test_edge_case_rows_and_missing_labels(spark, model, odd_docs, no_docs):
    scored = score_toxicity(odd_docs, model).collect()
    assert len(scored) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row.score < 0.3 and row.key == "key" for row in scored
    )
    assert {row.score for row in scored if not row.text} == {
        min(row.score for row in scored)
    }

    untrained_model = fit_toxicity_model(no_docs, make_labels_df(spark, []))
    assert (
        untrained_model.score("")
        == untrained_model.score("idiot")
        < queries.TOXICITY_THRESHOLD
    )
    assert score_toxicity(no_docs, untrained_model).isEmpty()


def test_held_out_f1_score(spark, data_dir):
    scores_df = queries.toxicity_scores(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    confusion = Counter(
        (row.toxic, row.predicted) for row in scores_df.filter("held_out").collect()
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        >= 0.7
    )
