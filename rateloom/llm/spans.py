"""Detect, mask and summarize text spans. Offsets are zero-based code point indices, and ``end`` is exclusive."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    sha2,
    size,
    transform,
)

from rateloom.llm.words import apply_in_chunks

_SCAN_SCHEMA = (
    "spans ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>, masked STRING"
)
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


class Span(NamedTuple):
    """The kind and location of a match in a text."""

    kind: str
    start: int
    end: int


def iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Iterate over ``(index, text)`` for the texts that match an RE2 pattern, which acts as a cheap prefilter."""
    is_match = pc.match_substring_regex(texts, pattern).fill_null(False)
    raw_texts = texts.filter(is_match).cast(pa.binary()).to_pylist()
    indices = np.flatnonzero(is_match.to_numpy(zero_copy_only=False)).tolist()
    return zip(
        indices,
        (raw_text.decode(errors="replace") for raw_text in raw_texts),
        strict=True,
    )


def scan_texts(
    documents: DataFrame,
    prefilter: str,
    find_spans: Callable[[str], list[Span]],
    mask: str,
) -> DataFrame:
    """Add the ``spans`` returned by ``find_spans``, and ``masked_text`` with the spans replaced by ``mask``.

    The ``prefilter`` regex must match every text that contains a span. ``mask`` may include a ``{kind}`` placeholder.
    """

    def scan_chunk(texts: pa.Array) -> pa.StructArray:
        spans = [[]] * len(texts)
        masked_texts = [None] * len(texts)
        for i, text in iter_matching_texts(texts, prefilter):
            if text_spans := find_spans(text):
                spans[i], masked_texts[i] = text_spans, _mask_spans(
                    text, text_spans, mask
                )
        columns = pa.array(spans, pa.list_(_SPAN_TYPE)), pa.array(
            masked_texts, pa.string()
        )
        return pa.StructArray.from_arrays(columns, ["spans", "masked"])

    scan_result = apply_in_chunks(scan_chunk, _SCAN_SCHEMA, col("text"))
    return documents.withColumns(
        {
            "spans": scan_result.spans,
            "masked_text": coalesce(scan_result.masked, "text"),
        }
    )


def summarize_spans(scanned_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Report each document's count per base kind, a digest of its base spans and a list of all spans, without text."""
    spans = col("spans")
    counts = (
        size(_filter_by_kind(spans, [kind])).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    )
    digest = sha2(_format_spans(_filter_by_kind(spans, base_kinds)), 256)
    return scanned_df.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        _format_spans(spans).alias("spans"),
    )


def _filter_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda span: span.kind.isin(*kinds))


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    """Replace spans with ``mask``. Overlapping spans are merged and use the first span's mask."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += text[cursor : span.start], mask.format(kind=span.kind.upper())
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
