"""PII detection in a single text: spans validated by strict rules, and candidates that match only loose patterns.

Every search runs in time linear in the text length, regardless of its content.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator

PII_KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARACTERS = 64

Span = tuple[str, int, int]

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED_QUAD = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_DIGIT_GROUPS = re.compile(r"[0-9][0-9]*(?:[ -][0-9]+)*")
_INTERNATIONAL_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_OBFUSCATED_AT = r"(?: ?[\[(]at[\])] ?| ?@ ?)"
_OBFUSCATED_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
_LOCAL_PART = r"(?<![\w.%+-])[\w.%+-]+"
_LOOSE_EMAIL = re.compile(
    rf"{_LOCAL_PART}(?:{_OBFUSCATED_AT}[\w-]+| at [\w.-]+{_OBFUSCATED_DOT}[\w-]+)(?:(?:\.|{_OBFUSCATED_DOT})[\w-]+)*",
    re.I,
)
_EMAIL_HINTS = ("@", "[at]", "(at)", "[dot]", "(dot)", " dot ")
_LOOSE_HOST = re.compile(
    r"(?<![\w:])(?:[0-9a-f]{1,4}(?::[0-9a-f]{0,4}){3,7}|\d{1,3}(?:(?:\[\.\]|\.)\d{1,3}){3})(?![\w:])",
    re.I,
)
_HOST_HINT = re.compile(r":[0-9a-fA-F]{0,4}:|\[\.\]")
_LOOSE_NUMBER = re.compile(r"[+(0-9](?<!\w.)[0-9]*(?:[ ()./-]{1,2}[0-9]+)*")
_CONTEXT_TOKEN = re.compile(r"[^\W\d]+|[^\w\s]|\n")


def find_validated_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation, ordered by kind and start.

    IP octets must be at most 255, a card needs 13 to 19 digits that pass the Luhn check, and a phone number needs a
    leading plus and 9 to 15 digits. A match that fails validation is discarded entirely.
    """
    spans = [("email", start, end) for start, end in _find_emails(text)]
    if _DIGIT.search(text):
        rules = (("ip", _DOTTED_QUAD, _is_ip), ("card", _DIGIT_GROUPS, _is_card))
        for kind, pattern, is_valid in (
            *rules,
            ("phone", _INTERNATIONAL_NUMBER, _is_phone),
        ):
            spans += [
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def mentions_in(text: str) -> list[dict]:
    """Return the validated spans and the candidates that do not overlap them, each with its context patterns.

    A candidate appears once for each kind it could be.
    """
    validated = find_validated_spans(text)
    covered = bytearray(len(text))
    for _, start, end in validated:
        covered[start:end] = b"\1" * (end - start)
    candidates = [
        span
        for span in _find_candidate_spans(text)
        if covered.find(1, span[1], span[2]) < 0
    ]
    return [
        {
            "kind": kind,
            "start": start,
            "end": end,
            "is_seed": spans is validated,
            "value": text[start:end].lower(),
            "patterns": _extract_context_patterns(text, start, end),
        }
        for spans in (validated, candidates)
        for kind, start, end in spans
    ]


def redacted(text: str | None, spans: list[dict] | None) -> str | None:
    """Replace each span with a tag such as ``[EMAIL]``. Overlapping spans are merged into one tag.

    One identifier can prevent an adjacent one from matching, for example when their digits run together, so the result
    is rescanned until no validated spans remain.
    """
    pending_spans = [(span["kind"], span["start"], span["end"]) for span in spans or ()]
    while pending_spans:
        text = _replace_spans(text, pending_spans)
        pending_spans = find_validated_spans(text)
    return text


def _replace_spans(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Match the domain, then scan backward for the local part. Matching that first would rescan every long word."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start() + 1


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT.findall(match))]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_DIGIT.findall(match)) <= 15


def _find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield obfuscated emails, IPv6 and defanged addresses, and card- or phone-length numbers in any grouping."""
    lowered = text.lower()
    if any(hint in lowered for hint in _EMAIL_HINTS):
        yield from (("email", *match.span()) for match in _LOOSE_EMAIL.finditer(text))
    if not _DIGIT.search(text):
        return
    if _HOST_HINT.search(text):
        yield from (
            ("ip", *match.span())
            for match in _LOOSE_HOST.finditer(text)
            if _HOST_HINT.search(match[0])
        )
    for match in _LOOSE_NUMBER.finditer(text):
        digit_count = len(_DIGIT.findall(match[0]))
        if 13 <= digit_count <= 19:
            yield "card", *match.span()
        if 7 <= digit_count <= 15:
            yield "phone", *match.span()


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return the words and punctuation around a span for five context windows, such as ``call me on _``.

    The start and end of the text are treated as line breaks.
    """
    before = ["\n"] * 3 + _CONTEXT_TOKEN.findall(
        text[max(start - CONTEXT_CHARACTERS, 0) : start].lower()
    )
    after = (
        _CONTEXT_TOKEN.findall(text[end : end + CONTEXT_CHARACTERS].lower())
        + ["\n"] * 2
    )
    windows = ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))
    patterns = (
        [*before[len(before) - left :], "_", *after[:right]] for left, right in windows
    )
    return [
        " ".join(tokens)
        for tokens in patterns
        if any(token.isalpha() for token in tokens)
    ]
