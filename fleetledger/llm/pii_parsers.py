"""Anchors that indicate possible PII, and the parsers that expand an anchor into a validated span.

Each parser takes the text, the anchor's bounds and ``floor``, the offset up to which it has already consumed the text.
It never backtracks past that offset and returns an updated one. As a result, its spans do not overlap, substrings of a
rejected candidate are not retried, and scanning takes linear time.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable

Span = tuple[int, int]
Parser = Callable[[str, int, int, int], tuple[Span | None, int]]

_MAILBOX_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED_NUMBER = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL_BODY = re.compile(r"""[^\s<>"'`]*""")
_AUTHORITY = re.compile(r"[^/?#]*")
_PERSONAL_PATH = re.compile(
    r"(?i)/(?:~|users?/|profiles?/|people/)\w|[?&](?:e?mail|user(?:name|_?id)?|token|sid)=."
)
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_ACCOUNT_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9]){5,33}+(?!\w)")
_ACCOUNT_PREFIX = re.compile(
    r"(?i)\.?(?:[ _](?:number|no\.?|id))?(?: is)?[ \t]{0,3}[:=#]?[ \t]{0,3}"
)
_ASSIGNED_SECRET = re.compile(
    r"""(?:["']?[ \t]{0,3}[:=][ \t]{0,3}["']?|(?<=(?i:bearer)) )([^\s"'`,;&<>()]{8,})"""
)


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in string.digits]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _starts_word(text: str, position: int) -> bool:
    return position == 0 or not text[position - 1].isalnum()


def email(text: str, start: int, end: int, floor: int) -> tuple[Span | None, int]:
    """Parse an email address around an at-sign: the local part and a domain with at least two labels."""
    span_start = start
    while span_start > floor and text[span_start - 1] in _MAILBOX_CHARACTERS:
        span_start -= 1
    domain = _DOMAIN.match(text, end) if span_start < start else None
    return ((span_start, domain.end()), domain.end()) if domain else (None, end)


def ip(text: str, start: int, end: int, floor: int) -> tuple[Span | None, int]:
    """Parse an IPv4 address starting at a digit: four dot-separated octets, each at most 255."""
    match = _DOTTED_NUMBER.match(text, start)
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    is_valid = match[1] and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )
    return match.span() if is_valid else None, match.end()


def card(text: str, start: int, end: int, floor: int) -> tuple[Span | None, int]:
    """Parse a Luhn-valid card number: a full run of 16 to 19 digits, optionally grouped by single spaces or hyphens."""
    match = _DIGIT_GROUPS.match(text, start)
    digits = _extract_digits(match[0]) if 16 <= match.end() - start < 2 * 19 else []
    return (
        match.span() if 16 <= len(digits) <= 19 and _passes_luhn(digits) else None
    ), match.end()


def phone(text: str, start: int, end: int, floor: int) -> tuple[Span | None, int]:
    """Parse an international phone number of 8 to 15 digits starting at a plus sign."""
    match = _PHONE.match(text, start)
    if not match:
        return None, end
    return (
        match.span() if 8 <= len(_extract_digits(match[0])) <= 15 else None
    ), match.end()


def address(text: str, start: int, end: int, floor: int) -> tuple[Span | None, int]:
    """Parse a URI that identifies a person or machine, starting at its scheme. Ordinary links are not PII."""
    if not _starts_word(text, start):
        return None, floor
    match = _URL_BODY.match(text, end)
    url_body = match[0].rstrip(".,;:!?)}")
    if text[end - 1] == "/":
        authority = _AUTHORITY.match(url_body)[0]
        is_pii = (
            "@" in authority[1:-1]
            or _is_numeric_host(authority)
            or _PERSONAL_PATH.search(url_body)
        )
    else:
        is_pii = "@" in url_body[1:-1] or 7 <= len(_extract_digits(url_body)) <= 15
    return (start, end + len(url_body)) if is_pii else None, match.end()


def _is_numeric_host(authority: str) -> bool:
    host = (
        authority[1:].partition("]")[0]
        if authority.startswith("[")
        else authority.partition(":")[0]
    )
    try:
        return not ipaddress.ip_address(host).is_loopback
    except ValueError:
        return False


def account(text: str, start: int, end: int, floor: int) -> tuple[Span | None, int]:
    """Parse an account identifier after a keyword: an IBAN with a valid checksum or a number of at least six digits."""
    if not _starts_word(text, start):
        return None, floor
    span_start = _ACCOUNT_PREFIX.match(text, end).end()
    if number := _ACCOUNT_NUMBER.match(text, span_start):
        return number.span(), number.end()
    iban = _IBAN.match(text, span_start)
    candidate = iban[0] if iban else ""
    # An uppercase word after the IBAN can match as an extra group, so drop trailing groups until the checksum passes.
    while len(compact := candidate.replace(" ", "")) >= 15:
        if (
            int(
                "".join(
                    str(int(character, 36)) for character in compact[4:] + compact[:4]
                )
            )
            % 97
            == 1
        ):
            return (span_start, span_start + len(candidate)), span_start + len(
                candidate
            )
        candidate = candidate.rpartition(" ")[0]
    return None, end


def secret(text: str, start: int, end: int, floor: int) -> tuple[Span | None, int]:
    """Parse the value assigned to a credential, requiring at least eight characters with both letters and digits."""
    match = _ASSIGNED_SECRET.match(text, end)
    if not match:
        return None, end
    value = match[1].rstrip(".")
    is_valid = any(map(str.isdigit, value)) and any(map(str.isalpha, value))
    return (
        (match.start(1), match.start(1) + len(value)) if is_valid else None
    ), match.end()


# Schemes whose URLs can contain credentials.
_NETWORK_SCHEMES = "http https ftp ftps sftp ssh git smtp imap ldap postgres postgresql mysql mongodb redis".split()

# Maps each PII kind to its parser and the anchors that trigger it. Entry order determines the output order of spans.
KINDS: dict[str, tuple[Parser, list[str]]] = {
    "email": (email, ["@"]),
    "ip": (ip, list(string.digits)),
    "card": (card, list(string.digits)),
    "phone": (phone, ["+"]),
    "address": (
        address,
        [
            *(f"{scheme}://" for scheme in _NETWORK_SCHEMES),
            "mailto:",
            "tel:",
            "sms:",
            "sip:",
        ],
    ),
    "account": (
        account,
        [
            "iban",
            "account",
            "acct",
            "routing",
            "ssn",
            "passport",
            "tax id",
            "customer id",
        ],
    ),
    "secret": (
        secret,
        [
            "password",
            "passwd",
            "secret",
            "token",
            "bearer",
            "apikey",
            "api key",
            "_key",
            "-key",
        ],
    ),
}
