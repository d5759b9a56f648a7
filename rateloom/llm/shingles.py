"""Build word shingle sets for documents and rank the shingles by ascending corpus frequency.

A shingle is identified by a 64-bit hash, and a set by the sum of its shingle hashes. Shingles are shuffled in binary
blocks, one per batch and bucket, at little more than eight bytes per shingle.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod

from rateloom.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    counts_to_offsets,
    run_offsets,
    run_sums,
)
from rateloom.llm.spreading import compute_bucket_count, sum_column
from rateloom.llm.words import EncodedWords, apply_in_chunks, iter_text_chunks

_BLOCK_SCHEMA = "bucket BIGINT, set_keys BINARY, counts BINARY, shingles BINARY"
_SHINGLES_PER_BUCKET = 2_500_000

# Each task deduplicates sets before the shuffle. Its cache of seen keys is cleared when it exceeds this size.
_MAX_CACHED_SETS = 500_000

# A ranked shingle packs a frequency class into the high bits and this many bits of its hash into the low bits.
_HASH_BITS = 57
_HASH_MASK = (1 << _HASH_BITS) - 1
_TOP_CLASS = 63


def set_summary(text: Column, width: int) -> Column:
    """Return a struct with the ``set_key`` and ``size`` of a text's shingle set."""

    def summarize(texts: pa.Array) -> pa.StructArray:
        keys, sizes, _ = _compute_shingle_sets(texts, width)
        return pa.StructArray.from_arrays([keys, sizes], ["set_key", "size"])

    return apply_in_chunks(summarize, "set_key BIGINT, size BIGINT", text)


def build_ranked_sets(
    texts_df: DataFrame, sets_df: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Return the sets that share at least ``min_percent`` of their shingles with other sets.

    No other set can reach that similarity threshold. ``sets_df`` holds the ``set_key``, ``size`` and ``node`` of each
    distinct set in the ``text`` column of ``texts_df``. The result has ``node``, ``size``, the ``shared`` shingles
    sorted from rare to common, and ``family``, a MinHash that similar sets are likely to share. Frequencies are exact
    over all distinct sets. Most shingles occur in only one set; they sort first and cannot match, so they only count
    towards ``size``.
    """
    n_buckets = compute_bucket_count(
        texts_df.sparkSession, sum_column(sets_df, "size"), _SHINGLES_PER_BUCKET
    )
    blocks_df = texts_df.select(col("text").cast("string")).mapInArrow(
        lambda batches: _partition_shingles(batches, width, n_buckets), _BLOCK_SCHEMA
    )
    ranked_df = blocks_df.groupBy("bucket").applyInArrow(
        lambda blocks: _rank_shingles(blocks, n_buckets), _BLOCK_SCHEMA
    )
    sets_by_bucket = sets_df.withColumn(
        "bucket", pmod("set_key", lit(n_buckets))
    ).groupBy("bucket")
    return sets_by_bucket.cogroup(ranked_df.groupBy("bucket")).applyInArrow(
        lambda sets, blocks: _assemble_sets(sets, blocks, min_percent),
        "node BIGINT, size BIGINT, shared ARRAY<BIGINT>, family BIGINT",
    )


def _compute_shingle_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's set key and set size, plus the concatenated shingles of all sets."""
    words = EncodedWords(pc.ascii_lower(texts))
    n_windows = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    hashes = words.window_hashes(width, n_windows)
    for start, stop in pairwise(counts_to_offsets(n_windows).tolist()):
        hashes[start:stop].sort()
    text_indices = np.repeat(np.arange(len(texts)), n_windows)
    unique_indices = run_offsets(text_indices, hashes)[:-1]
    sizes = np.bincount(text_indices[unique_indices], minlength=len(texts))
    shingles = hashes[unique_indices]
    return run_sums(shingles, counts_to_offsets(sizes)), sizes, shingles


def _partition_shingles(
    batches: Iterator[pa.RecordBatch], width: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition shingles into buckets, skipping sets that this task has already emitted."""
    seen_keys: set[int] = set()
    for chunk in (
        chunk for batch in batches for chunk in iter_text_chunks(batch["text"])
    ):
        keys, sizes, shingles = _compute_shingle_sets(chunk, width)
        if len(seen_keys) > _MAX_CACHED_SETS:
            seen_keys.clear()
        is_new = np.zeros(len(keys), bool)
        for i, key in enumerate(keys.tolist()):
            is_new[i] = key not in seen_keys
            seen_keys.add(key)
        shingles = shingles[np.repeat(is_new, sizes)]
        yield _pack_blocks(
            shingles % n_buckets, np.repeat(keys[is_new], sizes[is_new]), shingles
        )


def _rank_shingles(blocks: pa.Table, n_buckets: int) -> pa.Table:
    """Rank a bucket's shingles by frequency, keep those shared by multiple sets, and rebucket them by set key."""
    keys, shingles = _unpack_blocks(blocks)
    order = np.argsort(shingles)
    occurrences = np.diff(run_offsets(shingles[order]))
    order = order[np.repeat(occurrences > 1, occurrences)]
    order = order[np.lexsort((keys[order], shingles[order]))]
    order = order[run_offsets(shingles[order], keys[order])[:-1]]
    frequencies = np.diff(run_offsets(shingles[order]))
    frequencies = np.repeat(frequencies, frequencies)
    freq_classes = np.minimum(2 * np.log2(frequencies), _TOP_CLASS).astype(np.int64)
    keys = keys[order][frequencies > 1]
    ranked = (freq_classes << _HASH_BITS | shingles[order] & _HASH_MASK)[
        frequencies > 1
    ]
    order = np.argsort(keys)
    return pa.Table.from_batches(
        [_pack_blocks(keys[order] % n_buckets, keys[order], ranked[order])]
    )


def _assemble_sets(sets: pa.Table, blocks: pa.Table, min_percent: int) -> pa.Table:
    keys, ranked = _unpack_blocks(blocks)
    order = np.lexsort((ranked, keys))
    keys, ranked = keys[order], ranked[order]
    offsets = run_offsets(keys)
    sets = sets.take(pc.index_in(keys[offsets[:-1]], sets["set_key"].combine_chunks()))
    columns = {
        "node": sets["node"],
        "size": sets["size"],
        "shared": pa.ListArray.from_arrays(offsets, ranked),
        "family": np.minimum.reduceat(ranked & _HASH_MASK, offsets[:-1]),
    }
    return pa.table(columns).filter(
        100 * np.diff(offsets) >= min_percent * sets["size"].to_numpy()
    )


def _pack_blocks(
    buckets: np.ndarray, keys: np.ndarray, shingles: np.ndarray
) -> pa.RecordBatch:
    """Pack shingles into one binary block per bucket, with run-length encoded set keys."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets, keys = buckets[order], keys[order]
    block_offsets = run_offsets(buckets)
    key_offsets = run_offsets(buckets, keys)
    block_run_offsets = np.searchsorted(key_offsets, block_offsets)
    columns = {
        "set_keys": to_binary_array(keys[key_offsets[:-1]], block_run_offsets),
        "counts": to_binary_array(
            np.diff(key_offsets).astype(np.int32), block_run_offsets
        ),
        "shingles": to_binary_array(shingles[order], block_offsets),
    }
    packed = {name: column.cast(pa.binary()) for name, column in columns.items()}
    return pa.record_batch({"bucket": buckets[block_offsets[:-1]], **packed})


def _unpack_blocks(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode blocks into parallel arrays of set keys and shingles."""
    keys, counts, shingles = (
        flatten_bytes(blocks[name])[0] for name in ("set_keys", "counts", "shingles")
    )
    return np.repeat(keys.view(np.int64), counts.view(np.int32)), shingles.view(
        np.int64
    )
