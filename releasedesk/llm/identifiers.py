"""Pattern-based detection of email addresses, IP addresses, card numbers and phone numbers in text."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind does not affect results. It avoids retrying the match at every position in a long run of digits.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_A_DIGIT = re.compile(r"[^0-9]+")
# The Luhn checksum doubles every second digit from the right and sums the digits of the result.
_LUHN_DOUBLED_DIGITS = str.maketrans("0123456789", "0246813579")


def find_identifier_spans(text: str) -> list[tuple[int, int, str]]:
    """Return ``(start, end, kind)`` for each match, sorted by start and then ``KINDS`` order. Runs in linear time.

    Matches are leftmost and non-overlapping within each kind. A match that fails validation is discarded entirely.
    """
    spans = [(start, end, "email") for start, end in _find_email_spans(text)]
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            (*match.span(), kind)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span[0])


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by matching each domain and extending left, without overlapping the previous address."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start()


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _NOT_A_DIGIT.sub("", match)
    return (
        14 <= len(digits) <= 19
        and sum(map(int, digits[::-2] + digits[-2::-2].translate(_LUHN_DOUBLED_DIGITS)))
        % 10
        == 0
    )


def _is_phone(match: str) -> bool:
    return 10 <= len(_NOT_A_DIGIT.sub("", match)) <= 15
