"""Hierarchical packing of documents into training sequences of several lengths.

Documents are hash-partitioned into pools of a few megabytes, and each pool is tokenized and packed by one task. Each
document is assigned to the tier with the shortest window that fits it. Tiers are packed longest first, and leftover
capacity is filled from shorter tiers. Sequences with similar attention cost are then grouped into data-parallel
training steps to minimize device idle time.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, least, lit, octet_length, xxhash64

from rateloom.llm.spreading import KeySplits, sum_column
from rateloom.llm.tokens import TextEncoder
from rateloom.llm.words import iter_text_chunks
from rateloom.sources.storage import materialized

_INTEGER_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "window",
    "step_id",
    "device",
)
_PIECE_SCHEMA = ", ".join(
    [*(f"{name} BIGINT" for name in _INTEGER_COLUMNS), "ids BINARY"]
)
_PIECE_ARROW_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)

# Per-row overhead added to the text size, so that empty texts cannot overload a pool.
_ROW_BYTES = 64


class Piece(NamedTuple):
    """A slice of ``length`` token ids from one row of a pool, beginning at ``start``."""

    length: int
    row: int
    start: int


class PackedSequence(NamedTuple):
    """One training sequence."""

    window: int
    pieces: list[Piece]

    def cost(self) -> int:
        """Return the attention cost, assuming attention does not cross piece boundaries."""
        return sum(piece.length**2 for piece in self.pieces)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    windows: Sequence[int] = (256, 512, 1024, 2048),
    n_devices: int = 8,
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize ``text``, append ``end_id``, pack into sequences, and return one row per document piece.

    Each piece has a ``doc_id``, a ``start`` and ``length`` within the document's ``doc_tokens`` tokens, and its token
    ``ids`` as little-endian unsigned 32-bit integers. It is placed at ``offset`` in sequence ``sequence_id``, whose
    tier is ``window``. Every token belongs to exactly one piece, and at most one sequence per pool is partially full.
    In training step ``step_id``, each ``device`` gets sequences whose windows sum to the longest window; a pool's last
    step may be incomplete. Each window must divide the next.

    Texts are shuffled once and tokenized once. A null or empty text produces only ``end_id``, and a long text is split
    into full windows plus a remainder. Each row is a separate document, even with a null or duplicate ``doc_id``. Ties
    are broken by id and text for determinism. Other columns are ignored, and empty input produces an empty result.
    """
    if (
        not windows
        or windows[0] < 1
        or any(
            longer <= shorter or longer % shorter
            for shorter, longer in pairwise(windows)
        )
    ):
        raise ValueError(
            "Windows must be positive and ascending, and each must divide the next."
        )
    encode = TextEncoder(documents.sparkSession, tokenizer_path)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        chunks = iter_text_chunks(pool["text"].combine_chunks())
        token_ids = [
            np.append(ids, np.uint32(end_id)).astype("<u4")
            for chunk in chunks
            for ids in encode(chunk)
        ]
        assignments = balance_steps(
            pack_tiers([len(ids) for ids in token_ids], windows), windows[-1], n_devices
        )
        base_id = pool["pool"][0].as_py() << 32
        doc_ids = pool["doc_id"].to_pylist()
        rows = []
        for sequence_id, (step, device, (window, pieces)) in enumerate(
            assignments, base_id
        ):
            offsets = accumulate((piece.length for piece in pieces), initial=0)
            for (length, row, start), offset in zip(pieces, offsets, strict=False):
                placement = sequence_id, offset, window, base_id + step, device
                rows.append(
                    (
                        doc_ids[row],
                        start,
                        length,
                        len(token_ids[row]),
                        *placement,
                        token_ids[row][start:][:length].tobytes(),
                    )
                )
        return pa.table(list(zip(*rows, strict=True)), schema=_PIECE_ARROW_SCHEMA)

    pooled = _assign_pools(
        documents.select(col("doc_id").cast("long"), col("text").cast("string")),
        pool_bytes,
    )
    return pooled.groupBy("pool").applyInArrow(pack_pool, _PIECE_SCHEMA)


def _assign_pools(documents: DataFrame, pool_bytes: int) -> DataFrame:
    key = xxhash64("doc_id", "text")
    row_bytes = coalesce(octet_length("text"), lit(0)) + _ROW_BYTES
    with materialized(
        documents.select(key.alias("key"), row_bytes.alias("weight"))
    ) as row_sizes:
        n_pools = max(math.ceil(sum_column(row_sizes, "weight") / pool_bytes), 1)
        splits = KeySplits(
            row_sizes, col("key"), least("weight", lit(pool_bytes // 2)), pool_bytes
        )
    return splits.deal(documents, key, lit(n_pools), "pool")


def pack_tiers(lengths: Sequence[int], windows: Sequence[int]) -> list[PackedSequence]:
    """Pack documents of the given lengths so that every sequence except the last fills its window exactly.

    The longest pending piece starts a sequence in its tier. The remaining capacity is filled greedily with the longest
    pieces that fit. When none fits, the shortest pending piece is split, which keeps document fragmentation low.
    """
    max_window = windows[-1]
    pending = sorted(
        Piece(min(max_window, length - start), row, start)
        for row, length in enumerate(lengths)
        for start in range(0, length, max_window)
    )
    sequences = []
    for window, shorter_window in pairwise([*reversed(windows), 0]):
        while pending and pending[-1].length > shorter_window:
            pieces, remaining = [], window
            while remaining and pending:
                if n_fitting := bisect_right(
                    pending, remaining, key=lambda piece: piece.length
                ):
                    piece = pending.pop(n_fitting - 1)
                else:
                    length, row, start = pending[0]
                    piece, pending[0] = Piece(remaining, row, start), Piece(
                        length - remaining, row, start + remaining
                    )
                pieces.append(piece)
                remaining -= piece.length
            sequences.append(PackedSequence(window, pieces))
    return sequences


def balance_steps(
    sequences: list[PackedSequence], tokens_per_device: int, n_devices: int
) -> Iterator[tuple[int, int, PackedSequence]]:
    """Assign each sequence to a training step and a device.

    Sequences are sorted by descending window and cost, then grouped into steps. Within a step, each sequence goes to
    the least-loaded device with enough remaining capacity.
    """
    ordered = sorted(
        sequences, key=lambda sequence: (sequence.window, sequence.cost()), reverse=True
    )
    token_offsets = accumulate((sequence.window for sequence in ordered), initial=0)
    sequences_with_offsets = zip(ordered, token_offsets, strict=False)
    for step, group in groupby(
        sequences_with_offsets,
        key=lambda pair: pair[1] // (tokens_per_device * n_devices),
    ):
        costs, capacity = [0] * n_devices, [tokens_per_device] * n_devices
        for sequence, _ in group:
            _, device = min(
                (cost, device)
                for device, cost in enumerate(costs)
                if capacity[device] >= sequence.window
            )
            costs[device] += sequence.cost()
            capacity[device] -= sequence.window
            yield step, device, sequence
