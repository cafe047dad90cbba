"""PII candidate span extraction and weak labelers, which vote 1 (PII), -1 (not PII) or 0 (abstain)."""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# PII kinds with a strict format. A span in that format is always reported, regardless of the other labelers' votes.
BASE_KINDS = "email", "ip", "card", "phone"
KINDS = *BASE_KINDS, "national_id", "iban", "secret", "address", "name"

# Gazetteers: common given names and surnames, street suffixes, top-level domains, and prefixes of card numbers,
# IBANs and well-known access keys.
GIVEN_NAMES = frozenset(
    """Ahmed Alice Ana Andrea Anna Antonio Barbara Bob Carlos Carmen Charles Claire Daniel David Elena Elizabeth Emily
    Emma Fatima Hans Ivan James Jane Jean Jennifer Jessica John Jose José Joseph Juan Julia Karen Klaus Laura Linda
    Luis Maria María Marie Mary Michael Mohammed Olga Patricia Paul Peter Pierre Richard Robert Sarah Sophie Susan
    Thomas Wei William""".split()
)
SURNAMES = frozenset(
    """Anderson Becker Bernard Brown Chen Davis Doe Dubois Dupont Fernández Fischer Garcia García González Ivanov
    Jackson Johnson Jones Khan Kim Lee López Martin Martínez Meyer Miller Moore Moreau Müller Nguyen Patel Pérez
    Rodríguez Schmidt Schneider Singh Smith Taylor Thompson Wagner Wang Weber Williams Wilson""".split()
)
STREET_WORDS = "Avenue", "Boulevard", "Drive", "Lane", "Road", "Street"
TOP_LEVEL_DOMAINS = (
    "com",
    "de",
    "edu",
    "es",
    "fr",
    "gov",
    "io",
    "net",
    "org",
    "ru",
    "uk",
)
CARD_ISSUERS = "34", "37", "4", "51", "52", "53", "54", "55", "6011"
IBAN_COUNTRIES = "AT", "BE", "CH", "DE", "ES", "FR", "GB", "IE", "IT", "NL", "PL", "PT"
KEY_PREFIXES = "AIza", "AKIA", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-"

# Context keywords that indicate each PII kind, and keywords that indicate a false positive.
CONTEXT_KEYWORDS = {
    "email": "contact courriel correo email mail write",
    "ip": "address client host ip server",
    "card": "amex card carte credit karte mastercard tarjeta visa",
    "phone": "call cell fax mobile phone tel telefon teléfono téléphone",
    "national_id": "security social ssn taxpayer",
    "iban": "account compte cuenta iban konto",
    "secret": "apikey bearer credential key password secret token",
    "address": "address adresse dirección lives resides ship",
    "name": "dear dr frau herr madame monsieur mr mrs ms name named señor señora signed",
}
NEGATIVE_CONTEXT_KEYWORDS = frozenset(
    "build checksum commit invoice isbn order release serial sha256 sku tracking version".split()
)

_CONTEXT_CHARS, _CONTEXT_WORDS = 48, 3
_EMAIL_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")


class Candidate(NamedTuple):
    """A candidate span with code point offsets. ``valid`` is the format check result, or None if there is no check."""

    kind: str
    start: int
    end: int
    base: bool
    valid: bool | None
    value: str
    before: list[str]


class _CandidateFinder(NamedTuple):
    """A span matcher. ``gate`` is a vectorized Arrow regex prefilter; only matching texts are searched in Python."""

    kind: str
    gate: str
    spans: Callable[[str], Iterator[tuple[int, int]]]
    check: Callable[[str], bool] | None = None
    strict: bool = False


def find_candidates(texts: pa.Array) -> Iterator[tuple[int, Candidate]]:
    """Yield ``(row_index, candidate)`` pairs for a batch of texts. Runtime is linear in the total text length."""
    for finder in _FINDERS:
        for row_index in np.flatnonzero(
            pc.match_substring_regex(texts, finder.gate)
        ).tolist():
            text = texts[row_index].as_py()
            for start, end in finder.spans(text):
                value = text[start:end]
                valid = finder.check(value) if finder.check else None
                before = re.findall(
                    r"[^\W_]+", text[max(0, start - _CONTEXT_CHARS) : start].lower()
                )[-_CONTEXT_WORDS:]
                yield row_index, Candidate(
                    finder.kind,
                    start,
                    end,
                    bool(finder.strict and valid),
                    valid,
                    value,
                    before,
                )


def vote_on_format(span: Candidate) -> int:
    """Vote 1 if the span passes range and checksum validation, -1 if it fails, and 0 if there is no check."""
    return 0 if span.valid is None else 1 if span.valid else -1


def vote_on_layout(span: Candidate) -> int:
    """Vote 1 for conventional digit grouping and -1 for a placeholder made of one repeated character."""
    if len(set(filter(str.isalnum, span.value))) == 1:
        return -1
    layouts = {
        "card": r"[0-9]{4}([ -][0-9]{4}){3}",
        "phone": r"(\+[0-9]{1,3} )?\([0-9]{2,4}\) ?[0-9]{3,4}[ -][0-9]{3,4}",
    }
    return int(
        span.kind in layouts and bool(re.fullmatch(layouts[span.kind], span.value))
    )


def vote_on_beginning(span: Candidate) -> int:
    """Match the span's prefix against known given names, card issuers, IBAN country codes and key prefixes."""
    if span.kind == "name":
        return int(span.value.split()[0] in GIVEN_NAMES)
    if span.kind == "card":
        return 1 if span.value.startswith(CARD_ISSUERS) else -1
    return int(
        span.value.startswith(
            {"iban": IBAN_COUNTRIES, "secret": KEY_PREFIXES}.get(span.kind, ())
        )
    )


def vote_on_ending(span: Candidate) -> int:
    """Match the span's last word against known surnames, street suffixes and top-level domains."""
    gazetteer = {
        "name": SURNAMES,
        "address": STREET_WORDS,
        "email": TOP_LEVEL_DOMAINS,
    }.get(span.kind, ())
    return int(re.split(r"\W", span.value)[-1] in gazetteer)


def vote_on_context(span: Candidate) -> int:
    """Vote based on positive and negative keywords in the words preceding the span."""
    has_keyword = any(
        word in span.before for word in CONTEXT_KEYWORDS[span.kind].split()
    )
    return has_keyword - (not NEGATIVE_CONTEXT_KEYWORDS.isdisjoint(span.before))


# Maps each labeler to its prior accuracy.
LABELERS = {
    vote_on_format: 0.95,
    vote_on_layout: 0.75,
    vote_on_beginning: 0.75,
    vote_on_ending: 0.75,
    vote_on_context: 0.85,
}


def _make_regex_matcher(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning outwards from each @, as trying every start offset is quadratic on long words."""
    last_end = 0
    for domain in re.finditer(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", text):
        start = domain.start()
        while start > last_end and text[start - 1] in _EMAIL_LOCAL_PART_CHARS:
            start -= 1
        if start < domain.start():
            last_end = domain.end()
            yield start, last_end


def _find_names(text: str) -> Iterator[tuple[int, int]]:
    """Yield spans of capitalised word pairs. They may overlap, as a name often follows a sentence's first word."""
    for match in re.finditer(r"[A-Z](?<!\w.)[a-zà-ÿ]++(?=( [A-Z][a-zà-ÿ]++)\b)", text):
        yield match.start(), match.end(1)


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in string.digits]


def _is_ipv4(value: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in value.split(".")
    )


def _is_ipv6(value: str) -> bool:
    try:
        return bool(ipaddress.IPv6Address(value))
    except ValueError:
        return False


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


_CARD_NEAR_DIGITS_PATTERN = r"\b(?:[0-9]{15,16}|[0-9]{4}(?:[ -][0-9]{4}){3})\b"
_NATIONAL_PHONE_PATTERN = r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\b"
_NATIONAL_ID_PATTERN = r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"
_IPV6_PATTERN = r"\b[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){2,7}\b"
_IBAN_PATTERN = r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b"
_OBFUSCATED_EMAIL_PATTERN = r"\b[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63})+"
_ADDRESS_PATTERN = rf"\b[0-9]{{1,5}}(?: [A-Z][a-z]{{1,20}}){{1,3}} (?:{'|'.join(STREET_WORDS)}|Ave|Rd|St)\b"
_SECRET_PATTERN = r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+"

_FINDERS = (
    _CandidateFinder("email", "@", _find_emails, bool, strict=True),
    _CandidateFinder(
        "ip",
        r"\.[0-9]+\.[0-9]+\.[0-9]",
        _make_regex_matcher(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _is_ipv4,
        strict=True,
    ),
    _CandidateFinder(
        "card",
        r"[0-9](?:[ -]?[0-9]){11}",
        _make_regex_matcher(r"[0-9](?:[ -]?[0-9]){11,}"),
        _is_card,
        strict=True,
    ),
    _CandidateFinder(
        "phone",
        r"\+[0-9]",
        _make_regex_matcher(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone,
        strict=True,
    ),
    _CandidateFinder(
        "email", r"at[\])]", _make_regex_matcher(_OBFUSCATED_EMAIL_PATTERN), bool
    ),
    _CandidateFinder(
        "ip", r":[0-9A-Fa-f]{1,4}:", _make_regex_matcher(_IPV6_PATTERN), _is_ipv6
    ),
    _CandidateFinder(
        "card",
        r"[0-9](?:[ -]?[0-9]){15}",
        _make_regex_matcher(_CARD_NEAR_DIGITS_PATTERN),
        _is_card,
    ),
    _CandidateFinder(
        "phone",
        r"[0-9][.-][0-9]{4}",
        _make_regex_matcher(_NATIONAL_PHONE_PATTERN),
        _is_phone,
    ),
    _CandidateFinder(
        "national_id",
        r"-[0-9]{2}-",
        _make_regex_matcher(_NATIONAL_ID_PATTERN),
        _is_social_security_number,
    ),
    _CandidateFinder(
        "iban", r"[A-Z]{2}[0-9]{2}", _make_regex_matcher(_IBAN_PATTERN), _is_iban
    ),
    _CandidateFinder(
        "secret",
        r"[0-9][A-Za-z0-9_-]{10}|[A-Za-z0-9_-]{10}[0-9]",
        _make_regex_matcher(_SECRET_PATTERN),
    ),
    _CandidateFinder(
        "address", _ADDRESS_PATTERN, _make_regex_matcher(_ADDRESS_PATTERN)
    ),
    _CandidateFinder("name", r"[A-Z][a-zà-ÿ]+ [A-Z][a-zà-ÿ]", _find_names),
)
