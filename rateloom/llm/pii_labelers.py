"""PII candidate extraction and the labeling functions that vote on each candidate."""

import ipaddress
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

from rateloom.llm.gazetteers import (
    ADDRESS_CUES,
    BANK_CUES,
    BIRTH_CUES,
    CARD_CUES,
    CARD_PREFIXES,
    REFERENCE_NUMBER_CUES,
    FAMILY_NAMES,
    GIVEN_NAMES,
    HOST_CUES,
    IBAN_LENGTHS,
    IDENTITY_CUES,
    IMPERSONAL_WORDS,
    EMAIL_CUES,
    NAME_CUES,
    PHONE_CUES,
    ROLE_MAILBOXES,
    STREET_WORDS,
    TOP_LEVEL_DOMAINS,
)
from rateloom.llm.label_model import ABSTAIN, NO, YES
from rateloom.llm.spans import Span

# Characters of context on each side of a candidate, and the number of preceding words searched for cues.
_CONTEXT_CHARS = 48
_CUE_WINDOW_WORDS = 3

_WORD = regex.compile(r"\w+")
_NOT_DIGIT = regex.compile(r"[^0-9]")
_TITLE = r"(?:Mr|Mrs|Ms|Dr|Prof)\."
_CAPITALISED = r"\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?+"
_SPELLED_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"

# RE2 prefilter that matches every text containing a candidate.
PREFILTER_PATTERN = rf"[0-9@]|:[a-fA-F]*:|(?i: dot |[\[(](?:at|dot)[\])])|(?:\p{{Lu}}\p{{Ll}}+|{_TITLE}) \p{{Lu}}"


def _extract_digits(value: str) -> str:
    return _NOT_DIGIT.sub("", value)


def _digit_count_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_extract_digits(value)) <= max_digits


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _is_card(value: str) -> bool:
    """Return whether the value has 13 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(value)
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return (
        13 <= len(digits) <= 19
        and sum(sum(divmod(term, 10)) for term in weighted) % 10 == 0
    )


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


class PiiKind(NamedTuple):
    """A PII type whose candidates are the matches of ``pattern`` that pass the ``admits`` validator."""

    pattern: str
    cues: frozenset[str]
    admits: Callable[[str], bool] = bool


# The leading assertions in the first two patterns do not affect matches; they keep search time linear on long runs.
BASE_KINDS = {
    "email": PiiKind(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        EMAIL_CUES,
    ),
    "ip": PiiKind(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", HOST_CUES, _is_ipv4),
    "card": PiiKind(r"[0-9](?:[\x20-]?[0-9]++)++", CARD_CUES, _is_card),
    "phone": PiiKind(
        r"\+[0-9][\x20().0-9-]+[0-9]", PHONE_CUES, _digit_count_validator(9, 15)
    ),
}
LEARNED_KINDS = {
    "spelled_email": PiiKind(
        rf"(?i)(?<![\w.+-])[\w.+-]++(?: ?[\[(]at[\])] ?[\w-]++(?:(?:\.|{_SPELLED_DOT})[\w-]++)++"
        rf"| at [\w-]++(?:{_SPELLED_DOT}[\w-]++)++)",
        EMAIL_CUES,
    ),
    "ipv6": PiiKind(
        r"(?<![\w:])[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{0,4}){2,7}(?![\w:])",
        HOST_CUES,
        _is_ipv6,
    ),
    "iban": PiiKind(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b", BANK_CUES
    ),
    "card_like": PiiKind(
        r"(?<![\w+.-])[0-9]{4}(?:[ -]?[0-9]){9,15}(?![\w-])",
        CARD_CUES,
        lambda value: not _is_card(value),
    ),
    "national_id": PiiKind(
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])", IDENTITY_CUES
    ),
    "local_phone": PiiKind(
        r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-]?)[0-9]{2,8}(?:[ .-][0-9]{2,8}){0,3}(?![\w-]|\.[0-9])",
        PHONE_CUES,
        _digit_count_validator(10, 12),
    ),
    "birth_date": PiiKind(
        r"\b(?:[0-3]?[0-9][./-][0-3]?[0-9][./-](?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9])\b",
        BIRTH_CUES,
    ),
    "address": PiiKind(
        rf"(?<![\w.-])[0-9]{{1,5}},?(?: rue| avenue)?(?: {_CAPITALISED}){{1,4}}",
        ADDRESS_CUES,
    ),
    "name": PiiKind(
        rf"(?<![\w-])(?:{_CAPITALISED}(?: {_CAPITALISED})++|(?<={_TITLE} ){_CAPITALISED})",
        NAME_CUES,
    ),
}
KINDS = BASE_KINDS | LEARNED_KINDS
_PATTERNS = {name: regex.compile(kind.pattern) for name, kind in KINDS.items()}

# Standard formats by PII kind.
_USUAL_LAYOUTS = {
    "spelled_email": regex.compile(r".+\W\p{L}{2,6}"),
    "ipv6": regex.compile(r"[0-9a-fA-F]{4}(?::[0-9a-fA-F]*){3,}"),
    "card_like": regex.compile(r"[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}"),
    "national_id": regex.compile(
        r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"
    ),
    "local_phone": regex.compile(
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}|0[0-9](?:[ .][0-9]{2}){4}"
    ),
}
_CHECKSUMS = {"card": _is_card, "card_like": _is_card, "iban": _is_iban}


class Candidate(NamedTuple):
    """A candidate span, its text, and the lowercased words within, before and after it."""

    span: Span
    value: str
    words: list[str]
    before: list[str]
    after: list[str]


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield all valid base matches and any other valid matches that do not overlap them, ordered by kind and start."""
    covered = bytearray(len(text))
    for name, kind in KINDS.items():
        for match in _PATTERNS[name].finditer(text):
            start, end = match.span()
            if not kind.admits(match[0]):
                continue
            if name in BASE_KINDS:
                covered[start:end] = b"\1" * (end - start)
            elif any(covered[start:end]):
                continue
            yield _build_candidate(
                text,
                Span(
                    name,
                    start + (_leading_word_length(match[0]) if name == "name" else 0),
                    end,
                ),
            )


def _leading_word_length(name: str) -> int:
    """Return the prefix length to skip for a greeting or sentence opener, as in "Dear Okafor" or "Ask Anna"."""
    first, *rest = name.lower().split(" ")
    has_prefix = (
        rest
        and first not in GIVEN_NAMES
        and (first in NAME_CUES or rest[0] in GIVEN_NAMES)
    )
    return name.index(" ") + 1 if has_prefix and first not in IMPERSONAL_WORDS else 0


def _build_candidate(text: str, span: Span) -> Candidate:
    _, start, end = span
    parts = (
        text[start:end],
        text[max(start - _CONTEXT_CHARS, 0) : start],
        text[end : end + _CONTEXT_CHARS],
    )
    return Candidate(span, parts[0], *(_WORD.findall(part.lower()) for part in parts))


def _label_by_layout(candidate: Candidate) -> int:
    """Pattern labeler: vote YES for base matches and standard formats, and NO for nonstandard formats."""
    kind = candidate.span.kind
    if kind in _USUAL_LAYOUTS:
        return YES if _USUAL_LAYOUTS[kind].fullmatch(candidate.value) else NO
    return YES if kind in BASE_KINDS else ABSTAIN


def _label_by_checksum(candidate: Candidate) -> int:
    """Pattern labeler: validate the checksum for kinds that have one."""
    if validator := _CHECKSUMS.get(candidate.span.kind):
        return YES if validator(candidate.value) else NO
    return ABSTAIN


def _label_by_known_prefix(candidate: Candidate) -> int:
    """Gazetteer labeler: check for a known given name, card network prefix, or IBAN country code and length."""
    match candidate.span.kind:
        case "name" if len(candidate.words) > 1:
            is_known = candidate.words[0] in GIVEN_NAMES
        case "card" | "card_like":
            is_known = candidate.value.startswith(CARD_PREFIXES)
        case "iban":
            is_known = IBAN_LENGTHS.get(candidate.value[:2]) == len(
                candidate.value.replace(" ", "")
            )
        case _:
            return ABSTAIN
    return YES if is_known else NO


def _label_by_known_part(candidate: Candidate) -> int:
    """Gazetteer labeler: check for a trailing family name or top-level domain, or a street type in an address."""
    match candidate.span.kind:
        case "name":
            return YES if candidate.words[-1] in FAMILY_NAMES else ABSTAIN
        case "email" | "spelled_email":
            return (
                YES
                if candidate.words and candidate.words[-1] in TOP_LEVEL_DOMAINS
                else NO
            )
        case "address":
            return NO if STREET_WORDS.isdisjoint(candidate.words) else YES
    return ABSTAIN


def _label_impersonal(candidate: Candidate) -> int:
    """Gazetteer labeler: vote NO for organisations, places, role mailboxes and loopback or reserved IP addresses."""
    match candidate.span.kind:
        case "name":
            words = candidate.words
            is_impersonal = not IMPERSONAL_WORDS.isdisjoint(words) or len(
                set(words)
            ) < len(words)
        case "email" | "spelled_email":
            is_impersonal = not ROLE_MAILBOXES.isdisjoint(candidate.words[:1])
        case "ip":
            is_impersonal = candidate.value.startswith(("0.", "127.", "255."))
        case _:
            return ABSTAIN
    return NO if is_impersonal else ABSTAIN


def _label_by_nearby_cue(candidate: Candidate) -> int:
    """Context labeler: vote YES if the preceding words include a cue for this kind, and NO for dates without one."""
    if KINDS[candidate.span.kind].cues.isdisjoint(
        candidate.before[-_CUE_WINDOW_WORDS:]
    ):
        return NO if candidate.span.kind == "birth_date" else ABSTAIN
    return YES


def _label_by_previous_word(candidate: Candidate) -> int:
    """Context labeler: vote YES if the previous word is a cue for this kind, or NO if it signals a reference number."""
    previous = candidate.before[-1:]
    if not KINDS[candidate.span.kind].cues.isdisjoint(previous):
        return YES
    return ABSTAIN if REFERENCE_NUMBER_CUES.isdisjoint(previous) else NO


LABELERS = {
    "layout": _label_by_layout,
    "checksum": _label_by_checksum,
    "known_start": _label_by_known_prefix,
    "known_part": _label_by_known_part,
    "impersonal": _label_impersonal,
    "nearby_cue": _label_by_nearby_cue,
    "previous_word": _label_by_previous_word,
}
