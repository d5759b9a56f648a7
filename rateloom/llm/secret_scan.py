"""Detect secrets with three regex patterns, plus a token-efficiency heuristic for unknown formats.

BPE vocabularies compress natural language well and random strings poorly. Words and names average three or more
characters per token, while random keys average about 1.5.
"""

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

from pyspark.sql import DataFrame

from rateloom.llm.spans import Span, scan_texts
from rateloom.llm.tokens import TokenCounter

_SECRET_ASSIGNMENT_PREFIX = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
)

# Maps each kind to (pattern, minimum secret length). Group 1 captures the secret; the span covers the whole match.
_BASE_PATTERNS = {
    "assign": (
        re.compile(
            _SECRET_ASSIGNMENT_PREFIX + r"""\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
BASE_KINDS = tuple(_BASE_PATTERNS)
RANDOM_KIND = "random"

_KEY_CHARACTER = "[A-Za-z0-9+/_-]"

# Allowlist of formats that look random but are not secret: hex digests from MD5 to SHA-512, integrity hashes, UUIDs,
# ULIDs, content IDs and timestamps.
_KNOWN_FORMATS = re.compile(
    r"""
    (?<![A-Za-z0-9])(?:
        [0-9a-fA-F]{32} | [0-9a-fA-F]{40} | [0-9a-fA-F]{56} | [0-9a-fA-F]{64} | [0-9a-fA-F]{96} | [0-9a-fA-F]{128}
      | sha(?:1|256|384|512)-[A-Za-z0-9+/]{27,86}
      | [0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}
      | 0[0-9A-HJKMNP-TV-Z]{25}
      | Qm[1-9A-HJ-NP-Za-km-z]{44}
      | [0-9]{4}-?[0-9]{2}-?[0-9]{2}T[0-9-]{2,8}Z?
    )(?![A-Za-z0-9])
    """,
    re.VERBOSE,
)

# One segment of an identifier or path: a single-case or camel-case word, a number, or a word followed by a number.
_IDENTIFIER_PART = re.compile(
    r"(?:[A-Z]{1,27}|[a-z]{0,27}(?:[A-Z][a-z]{2,26})*+)[0-9]*"
)
_SEPARATORS = re.compile(r"[+/_=-]")


def scan_secrets(
    documents: DataFrame,
    vocabulary_path: str,
    min_length: int = 16,
    max_chars_per_token: float = 2.0,
) -> DataFrame:
    """Add secret ``spans``, sorted by start then kind, and ``masked_text`` with the spans replaced by ``[SECRET]``.

    The ``assign``, ``access`` and ``hex`` kinds are the leftmost non-overlapping matches of their regex patterns.
    ``random`` is a run of at least ``min_length`` key characters that averages fewer than ``max_chars_per_token``
    with the tiktoken ranks at ``vocabulary_path``, is not a known digest or identifier, and is not already covered.

    Each row is scanned independently and in full, in linear time and without a shuffle, so IDs, duplicate rows and
    empty input need no special handling. Null and empty texts have no spans and are returned unchanged. All input
    columns are preserved, but existing ``spans`` and ``masked_text`` columns are overwritten.
    """
    count_tokens = TokenCounter(documents.sparkSession, vocabulary_path)
    candidate_pattern = re.compile(f"{_KEY_CHARACTER}{{{min_length},}}={{0,2}}")

    def is_random(candidate: str) -> bool:
        remainder = _KNOWN_FORMATS.sub("", candidate)
        if len(remainder) < min_length or all(
            map(_IDENTIFIER_PART.fullmatch, _SEPARATORS.split(remainder))
        ):
            return False
        return len(remainder) < max_chars_per_token * count_tokens(remainder)

    def find_spans(text: str) -> list[Span]:
        base_spans = sorted(_find_base_spans(text), key=lambda span: span.start)
        return sorted(
            [
                *base_spans,
                *_find_random_spans(text, base_spans, candidate_pattern, is_random),
            ],
            key=lambda span: span.start,
        )

    min_run_length = min(min_length, _BASE_PATTERNS["access"][1])
    return scan_texts(
        documents,
        f"{_SECRET_ASSIGNMENT_PREFIX}|{_KEY_CHARACTER}{{{min_run_length}}}",
        find_spans,
        "[SECRET]",
    )


def _find_base_spans(text: str) -> Iterator[Span]:
    for kind, (pattern, min_length) in _BASE_PATTERNS.items():
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if len(match[1]) >= min_length
        )


def _find_random_spans(
    text: str,
    base_spans: list[Span],
    pattern: re.Pattern,
    is_random: Callable[[str], bool],
) -> Iterator[Span]:
    covered_until = [0, *accumulate((span.end for span in base_spans), max)]
    for match in pattern.finditer(text):
        index = bisect_right(base_spans, match.start(), key=lambda span: span.start)
        if match.end() > covered_until[index] and is_random(match[0]):
            yield Span(RANDOM_KIND, *match.span())
