"""Detect direct identifiers (PII) in text: email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Callable
from typing import NamedTuple


class Mention(NamedTuple):
    """A text span with offsets in code points. `end` is exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]+", "", match[0])


def _is_valid_ip(match: re.Match) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match[0].split(".")
    )


def _is_valid_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return 13 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


# Regex and validator for each identifier kind. To keep matching linear-time on long runs, the email pattern also
# consumes a local part without a domain, and the IP pattern only matches from the start of a run of digits.
PATTERNS: dict[str, tuple[re.Pattern, Callable[[re.Match], bool]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: bool(match[1]),
    ),
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"), _is_valid_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_valid_card_number),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}
IDENTIFIER_KINDS = tuple(PATTERNS)
_DIGIT_OR_AT_PATTERN = re.compile("[0-9@]")


def find_identifiers(text: str) -> list[Mention]:
    """Return the leftmost non-overlapping matches that pass validation, ordered by kind. Different kinds may overlap."""
    if not _DIGIT_OR_AT_PATTERN.search(text):
        return []
    return [
        Mention(kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match)
    ]


def normalize_mention(text: str, mention: Mention) -> str:
    """Return a canonical key for a mention, independent of case and spacing."""
    value = text[mention.start : mention.end].lower()
    return f"{mention.kind}:{re.sub('[^0-9]+', '', value) if mention.kind in ('card', 'phone') else value}"
