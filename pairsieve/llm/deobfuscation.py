"""Normalize leetspeak, spacing and repetition with a noisy channel model.

The channel turns the intended text into an obfuscated one: ``idiot`` becomes ``1d10t``, ``i.d.i.o.t``, ``id iot`` or
``idiooot``. Each run of identical characters in the observed text has a few candidate readings, each with a cost,
which form a lattice over the whole text. Viterbi decoding (see ``lattice``) finds the path that minimizes the channel
cost plus the cost under a character language model. Nothing is pruned up front, so obfuscations can combine freely.

The language model is trained on the whole corpus. It maps characters to 32 symbols and uses three symbols of context,
so it has 32**4 entries regardless of corpus size. All non-Latin letters share one symbol.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsieve.llm import lattice
from pairsieve.llm.lattice import (
    BOUNDARY,
    NUM_CONTEXTS,
    NOTHING,
    NGRAM_ORDER,
    NUM_SYMBOLS,
)
from pairsieve.llm.rows import (
    ROWS_PER_CONVERSION,
    limit_arrow_batch_size,
    sanitize_text,
)

DIGIT, OTHER_LETTER = 27, 28

# The letters that each character may represent: leetspeak, then Cyrillic homoglyphs of Latin letters.
CHAR_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
    "а": "a",
    "е": "e",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
    "ѕ": "s",
    "і": "i",
}

# Channel costs in nats: character substitution; punctuation or a space inserted into a word, which is nearly free in
# a sequence of three or more single characters; and a letter that is doubled, or repeated three or more times.
SUBSTITUTION_COST = 3.0
SEPARATOR_COST = 4.0
SPACE_COST = 7.0
SPACED_OUT_COST = 0.1
DOUBLING_COST = 6.0
ELONGATION_COST = 1.0
# The language model treats all separators the same, so the channel penalizes these, which are rarely real separators.
# A run of two is penalized twice; a longer run is usually decorative and is penalized once.
RARE_SYMBOLS = "$+@|€"
RARE_SYMBOL_COST = 6.0

# The channel never inserts these into a word.
LINE_BREAKS = "\n\r"
# Maximum number of separators between two characters of a spaced-out word.
MAX_SPACING = 3

# Numbers are valid text even if the corpus has none, so these samples are added as this fraction of the word count.
NUMBER_SHARE = 0.01
SAMPLE_NUMBERS = ("1", "12", "123", "1234")

CHARACTERS_PER_COUNT = 2**20

# Lookup tables cover the Basic Multilingual Plane. Characters outside it are treated as punctuation.
_IS_LETTER = np.array([chr(code).isalpha() for code in range(2**16)])
_IS_ALPHANUMERIC = np.array([chr(code).isalnum() for code in range(2**16)])

# One representative per character class of the channel: fixed, letter, space, punctuation, and each substitution.
_CHAR_CLASS_SAMPLES = "\nx ." + "".join(CHAR_SUBSTITUTIONS)
_FIXED, _LETTER, _SPACE, _MARK = range(4)
# Longer runs use the same candidate readings as runs of this length.
_LONG_RUN_LENGTH = 3


class Deobfuscator:
    """Deobfuscates texts using a language model built from the ``counts`` returned by ``count_character_ngrams``."""

    def __init__(self, counts: np.ndarray):
        self._costs = _smoothed_costs(counts)
        self._symbols = np.array(
            [_char_to_symbol(chr(code)) for code in range(len(_IS_LETTER))], np.uint8
        )
        self._kinds = np.array(
            [_classify_char(chr(code)) for code in range(len(_IS_LETTER))], np.uint8
        )
        run_types = product(
            _CHAR_CLASS_SAMPLES, range(1, _LONG_RUN_LENGTH + 1), (False, True)
        )
        encoded = [
            _encode_readings(char * length, is_spaced_out)
            for char, length, is_spaced_out in run_types
        ]
        self._reading_counts = np.array([len(readings) for readings in encoded])
        self._letters, *columns = np.concatenate(encoded).T.copy()
        self._readings = lattice.Readings(*columns)

    def restore(self, text: str) -> str:
        """Return the most likely reading of the lowercased text. Ties are broken deterministically."""
        return self.restore_all([text])[0]

    def restore_all(self, texts: Sequence[str]) -> list[str]:
        """Apply ``restore`` to each text. Texts are decoded as one batch, which is faster and gives equal results."""
        padding = "\n" * NGRAM_ORDER
        texts = [
            padding + unicodedata.normalize("NFKC", text).lower() for text in texts
        ]
        codes = _code_points("".join([*texts, padding])).copy()
        runs = self._choices(codes)
        best_path = lattice.viterbi_decode(
            self._symbols.take(codes, mode="clip"), runs, self._readings, self._steps
        )

        edited = np.flatnonzero(best_path != runs.first_reading)
        starts = runs.start[edited]
        ends = runs.end[edited]
        letters = self._letters[best_path[edited]]
        repeats = self._readings.times[best_path[edited]]
        for offset in range(_LONG_RUN_LENGTH - 1):
            is_replaced = (letters > 0) & (offset < repeats)
            codes[starts[is_replaced] + offset] = letters[is_replaced]
        drop_counts = ends - starts - repeats
        dropped = np.arange(drop_counts.sum()) + np.repeat(
            ends - drop_counts.cumsum(), drop_counts
        )
        restored = np.delete(codes, dropped).tobytes().decode("utf-32-le")
        bounds = np.cumsum([0, *map(len, texts)])
        return [
            restored[start + NGRAM_ORDER : end]
            for start, end in pairwise(bounds - np.searchsorted(dropped, bounds))
        ]

    @cached_property
    def _steps(self) -> np.ndarray:
        return lattice.build_path_increments(self._costs)

    def _choices(self, codes: np.ndarray) -> lattice.AmbiguousRuns:
        """Find all runs in a padded text that have more than one candidate reading."""
        classes = self._kinds.take(codes[1:-1], mode="clip")
        differs = codes[1:] != codes[:-1]
        is_run_start = differs[:-1]
        is_run_end = differs[1:]
        is_ambiguous = (classes > _LETTER) | (classes == _LETTER) & ~(
            is_run_start & is_run_end
        )
        starts = np.flatnonzero(is_ambiguous & is_run_start) + 1
        ends = np.flatnonzero(is_ambiguous & is_run_end) + 2
        lengths = np.minimum(ends - starts, _LONG_RUN_LENGTH)
        run_types = (
            classes[starts - 1].astype(np.int64) * _LONG_RUN_LENGTH + lengths - 1
        ) * 2 + _spaced_out_mask(codes)[starts]
        reading_offsets = self._reading_counts.cumsum() - self._reading_counts
        return lattice.AmbiguousRuns(
            starts, ends, reading_offsets[run_types], self._reading_counts[run_types]
        )


def count_character_ngrams(docs: DataFrame) -> np.ndarray:
    """Count the character n-grams within words across all texts. Each task emits one table of partial counts."""
    limit_arrow_batch_size(docs.sparkSession)
    partial_counts = docs.select(sanitize_text()).mapInArrow(
        _count_partition_ngrams, "gram bigint, count bigint"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(NUM_CONTEXTS * NUM_SYMBOLS, np.int64)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    return counts


def mask_non_letters(text: str) -> tuple[str, np.ndarray]:
    """Return the space-padded text with non-letters replaced by spaces, and the index just before each word."""
    codes = _code_points(f" {text} ")
    is_letter = _IS_LETTER.take(codes, mode="clip")
    return (
        np.where(is_letter, codes, codes[0]).tobytes().decode("utf-32-le"),
        np.flatnonzero(np.diff(is_letter))[::2],
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def _char_to_symbol(character: str) -> int:
    base = unicodedata.normalize("NFD", character)[0].lower()
    if "a" <= base <= "z":
        return ord(base) - ord("a") + 1
    return (
        OTHER_LETTER
        if character.isalpha()
        else DIGIT if character.isdigit() else BOUNDARY
    )


def _classify_char(character: str) -> int:
    if character in CHAR_SUBSTITUTIONS:
        return _CHAR_CLASS_SAMPLES.index(character)
    if character.isalpha():
        return _LETTER
    return (
        _FIXED
        if character.isalnum() or character in LINE_BREAKS
        else _SPACE if character.isspace() else _MARK
    )


def _spaced_out_mask(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the matching separators between three or more single letters or digits in a padded text."""
    starts, ends = (
        np.flatnonzero(np.diff(_IS_ALPHANUMERIC.take(codes, mode="clip")))
        .reshape(-1, 2)
        .T
        + 1
    )
    is_single = ends - starts == 1
    gap_widths = starts[1:] - ends[:-1]
    candidate_gaps = np.flatnonzero(
        is_single[:-1] & is_single[1:] & (gap_widths <= MAX_SPACING)
    )
    first_gaps = candidate_gaps[:-1][
        (np.diff(candidate_gaps) == 1) & (np.diff(codes[ends[candidate_gaps]]) == 0)
    ]
    gaps = np.append(first_gaps, first_gaps + 1)
    mask = np.zeros(len(codes), bool)
    for offset in range(MAX_SPACING):
        mask[ends[gaps[offset < gap_widths[gaps]]] + offset] = True
    return mask


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(NUM_CONTEXTS * NUM_SYMBOLS, np.int64)
    for batch in batches:
        for offset in range(0, len(batch), ROWS_PER_CONVERSION):
            text = " ".join(
                [
                    " " * NGRAM_ORDER,
                    *batch.column(0).slice(offset, ROWS_PER_CONVERSION).to_pylist(),
                    "",
                ]
            )
            for start in range(0, len(text) - NGRAM_ORDER + 1, CHARACTERS_PER_COUNT):
                ngrams = _encode_ngrams(
                    text[start : start + CHARACTERS_PER_COUNT + NGRAM_ORDER - 1]
                )
                counts += np.bincount(ngrams, minlength=len(counts))
    seen = np.flatnonzero(counts)
    yield pa.record_batch({"gram": seen, "count": counts[seen]})


def _encode_ngrams(text: str) -> np.ndarray:
    """Return the n-gram id at each position from the fourth character on. Contexts stop at word boundaries."""
    code_points = _code_points(text)
    symbol_by_code = np.bincount(code_points).astype(np.int32)
    distinct_codes = np.flatnonzero(symbol_by_code)
    symbol_by_code[distinct_codes] = [
        _char_to_symbol(chr(code_point)) for code_point in distinct_codes
    ]
    symbols = symbol_by_code[code_points]
    ngrams = symbols[NGRAM_ORDER - 1 :].copy()
    in_word = True
    for lag in range(1, NGRAM_ORDER):
        prev_symbols = symbols[NGRAM_ORDER - 1 - lag : -lag]
        in_word &= prev_symbols != BOUNDARY
        ngrams += prev_symbols * in_word * NUM_SYMBOLS**lag
    return ngrams


def _smoothed_costs(counts: np.ndarray) -> np.ndarray:
    """Return each n-gram's negative log probability, with Witten-Bell interpolation down to a uniform distribution."""
    counts = counts.astype(np.float64)
    counts[BOUNDARY] = 0
    number_ngrams = _encode_ngrams(
        " " * (NGRAM_ORDER - 1) + " ".join([*SAMPLE_NUMBERS, ""])
    )
    np.add.at(
        counts,
        number_ngrams,
        NUMBER_SHARE * counts[:NUM_SYMBOLS].sum() / len(SAMPLE_NUMBERS),
    )
    probabilities = np.full(NUM_SYMBOLS, 1 / NUM_SYMBOLS)
    for order in range(1, NGRAM_ORDER + 1):
        order_counts = counts.reshape(-1, *[NUM_SYMBOLS] * order).sum(axis=0)
        n_types = np.maximum((order_counts > 0).sum(axis=-1, keepdims=True), 1)
        probabilities = (order_counts + n_types * probabilities) / (
            order_counts.sum(axis=-1, keepdims=True) + n_types
        )
    costs = -np.log(probabilities).astype(np.float32).ravel()
    # Consecutive separators count as a single boundary.
    costs[BOUNDARY] = 0
    return costs


def _candidate_readings(
    run: str, is_spaced_out: bool
) -> list[tuple[str, list[int], float]]:
    """Return (text, symbols, channel cost) for each reading of a run of identical characters, unchanged run first."""
    character = run[0]
    symbol_cost = (
        RARE_SYMBOL_COST * (character in RARE_SYMBOLS) * (2 if len(run) == 2 else 1)
    )
    readings = [(run, symbol_cost)]
    if not character.isalnum() and character not in LINE_BREAKS:
        insertion_cost = SPACE_COST if character.isspace() else SEPARATOR_COST
        readings.append(
            ("", symbol_cost + (SPACED_OUT_COST if is_spaced_out else insertion_cost))
        )
    substitutions = [
        (letter, SUBSTITUTION_COST) for letter in CHAR_SUBSTITUTIONS.get(character, "")
    ]
    if len(run) <= 2:
        readings += [(letter * len(run), cost) for letter, cost in substitutions]
    for letter, cost in substitutions + [(character, 0.0)] * character.isalpha():
        if len(run) == 2:
            readings.append((letter, cost + DOUBLING_COST))
        elif len(run) > 2:
            readings += [
                (letter, cost + ELONGATION_COST),
                (letter * 2, cost + ELONGATION_COST),
            ]
    return [
        (reading, list(map(_char_to_symbol, reading)), cost)
        for reading, cost in readings
    ]


def _encode_readings(run: str, is_spaced_out: bool) -> list[tuple[int, int, int, int]]:
    """Encode each reading as its replacement letter's code point (0 if none) followed by the ``Readings`` fields."""
    encoded = []
    for text, symbols, cost in _candidate_readings(run, is_spaced_out):
        letter, symbol = (
            (0, NOTHING)
            if not text
            else (0, -1) if text[0] == run[0] else (ord(text[0]), symbols[0])
        )
        encoded.append(
            (
                letter,
                symbol,
                -1 if text == run else len(text),
                int(lattice.quantize_costs(cost)),
            )
        )
    return encoded
