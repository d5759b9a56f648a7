"""Vectorized word splitting for batches of texts. Words are delimited by ASCII whitespace (space and codes 9 to 13)."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from rateloom.llm.arrays import (
    as_list,
    to_binary_array,
    flatten_bytes,
    counts_to_offsets,
    concat_ranges,
    run_sums,
    slice_by_size,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Intermediate arrays use about 30 times the memory of the input text, so tasks process their batches in chunks.
CHUNK_BYTES = 2 << 20

# An odd constant with good bit mixing: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Iterate over an array of texts in chunks of about ``CHUNK_BYTES``, never splitting a text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return (texts[chunk_slice] for chunk_slice in slice_by_size(sizes, CHUNK_BYTES))


def apply_in_chunks(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one chunk at a time. It must return one value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_text_chunks(texts)])

    return arrow_udf(process_batch, result_type)(text.cast("string"))


class EncodedWords:
    """Dictionary-encoded words of a batch. ``codes`` indexes into ``vocabulary``; ``counts`` holds words per text."""

    def __init__(self, texts: pa.Array) -> None:
        data, text_offsets = flatten_bytes(texts)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
        ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
        encoded = to_binary_array(
            data[is_word_byte], counts_to_offsets(ends - starts)
        ).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.offsets = np.searchsorted(starts, text_offsets)
        self.counts = np.diff(self.offsets)
        self.text_numbers = np.repeat(np.arange(len(texts)), self.counts)

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum ``vocab_values``, one number or boolean per vocabulary entry, over the words of each text."""
        return run_sums(
            vocab_values.to_numpy(zero_copy_only=False)[self.codes], self.offsets
        )

    def window_hashes(self, width: int, n_windows: np.ndarray) -> np.ndarray:
        """Return 64-bit hashes of each text's first ``n_windows`` sliding windows of ``width`` words.

        Windows are truncated at the end of their text.
        """
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_list(self.vocabulary)), np.uint64
        )
        pad_offsets = np.arange(len(self.offsets)) * width
        padded = np.zeros(len(self.codes) + pad_offsets[-1] + width, np.uint64)
        padded[np.arange(len(self.codes)) + pad_offsets[self.text_numbers]] = (
            vocab_hashes[self.codes]
        )
        hashes = np.zeros(len(padded) - width, np.uint64)
        for i in range(width):
            hashes += padded[i : i - width]
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        return hashes[concat_ranges((self.offsets + pad_offsets)[:-1], n_windows)].view(
            np.int64
        )
