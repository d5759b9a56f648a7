"""Tokenizers for Spark tasks. Vocabularies are read on the driver and broadcast, so executors need no local file."""

import base64
import os
import re
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from rateloom.llm.arrays import as_list, to_binary_array, flatten_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_VOCABULARY_BYTES = 64 << 20

# Pre-tokenization pattern that byte-level BPE applies before merging.
BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging is superlinear in the length of a run of letters, so long strings are counted in chunks.
_COUNT_BATCH_SIZE = 1_024

# These limits keep each Python worker's cache of encoded words under 100 MB.
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_BYTES = 24

# An optional space followed by UTF-8 encoded ASCII or Latin-1 letters. Pre-tokenization never splits such a word.
_PLAIN_WORD = re.compile(rb" ?(?:[A-Za-z]++|\xc3[^\x97\xb7])++")

# Byte-level vocabularies map bytes that are not visible Latin-1 characters to code points starting at 256.
_BYTE_SYMBOLS = {
    byte: 256 + i for i, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}


def vocabulary_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}."
        )
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)


class TokenCounter:
    """Counts the tokens in a string using a tiktoken ranks file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        lines = (line.split() for line in _read_vocabulary(path).splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoding = tiktoken.Encoding(
            path, pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
        )
        self._encoding = spark.sparkContext.broadcast(encoding)

    def __call__(self, text: str) -> int:
        chunks = (
            text[start : start + _COUNT_BATCH_SIZE]
            for start in range(0, len(text), _COUNT_BATCH_SIZE)
        )
        return sum(len(self._encoding.value.encode_ordinary(chunk)) for chunk in chunks)


class TextEncoder:
    """Encodes texts as token IDs using a ``tokenizers`` file, without adding special tokens.

    A plain byte-level tokenizer never merges across word boundaries, so texts are split into words and each distinct
    word is encoded once and cached. This produces the same IDs many times faster. Other tokenizers encode each text
    whole.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        tokenizer = Tokenizer.from_buffer(_read_vocabulary(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._by_word = _preserves_word_boundaries(tokenizer)
        # Each worker deserializes a broadcast once, so its copy of the dict acts as a cache across tasks.
        self._shared = spark.sparkContext.broadcast((tokenizer, {}))

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token IDs of each text, or an empty array for a null text."""
        data, text_offsets = flatten_bytes(texts)
        boundaries = (
            _find_word_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        boundaries[text_offsets] = True
        boundaries = np.flatnonzero(boundaries)
        words = to_binary_array(data, boundaries).dictionary_encode()
        encoded = pa.array(self._encode(as_list(words.dictionary)), pa.large_binary())
        ids, offsets = flatten_bytes(encoded.take(words.indices))
        return np.split(
            ids.view(np.uint32),
            offsets[np.searchsorted(boundaries, text_offsets[1:-1])] // 4,
        )

    def _encode(self, words: list[bytes]) -> list[bytes]:
        tokenizer, cache = self._shared.value
        encoded = list(map(cache.get, words))
        tokenize = tokenizer.model.tokenize
        for i in [i for i, ids in enumerate(encoded) if ids is None]:
            word = words[i]
            if self._by_word and _PLAIN_WORD.fullmatch(word):
                ids = [
                    token.id
                    for token in tokenize(
                        word.decode("latin-1").translate(_BYTE_SYMBOLS)
                    )
                ]
            else:
                ids = tokenizer.encode(
                    word.decode(errors="replace"), add_special_tokens=False
                ).ids
            encoded[i] = array("I", ids).tobytes()
            if len(word) <= _MAX_CACHED_WORD_BYTES and len(cache) < _MAX_CACHED_WORDS:
                cache[word] = encoded[i]
        return encoded


def _read_vocabulary(path: str) -> bytes:
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} is larger than the {MAX_VOCABULARY_BYTES} bytes that may be broadcast."
        )
    return Path(path).read_bytes()


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    preserves_added_tokens = all(
        re.fullmatch(r"<[\w|/]+>", token.content)
        and not (token.lstrip or token.rstrip or token.single_word)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        is_plain_byte_level and tokenizer.normalizer is None and preserves_added_tokens
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where pre-tokenization always splits, regardless of wider context.

    These are before a space that follows visible ASCII or U+00C0 to U+07FF, between a letter and a newline or
    punctuation, and between a single newline and visible text.
    """
    padded = np.concatenate([np.zeros(2, np.uint8), data, np.zeros(1, np.uint8)])
    prev2_byte = padded[:-2]
    prev_byte = padded[1:-1]
    next_byte = padded[2:]
    is_visible = (padded > 0x20) & (padded < 0x7F)
    prev_lower = prev_byte | 0x20
    after_word = is_visible[1:-1] | ((prev2_byte >= 0xC3) & (prev2_byte <= 0xDF))
    after_letter = ((prev_lower >= 0x61) & (prev_lower <= 0x7A)) | (
        (prev2_byte == 0xC3) & (prev_byte != 0x97) & (prev_byte != 0xB7)
    )
    before_punctuation = np.logical_or.reduce(
        [next_byte == byte for byte in b".,;:!?\n"]
    )
    at_line_start = (
        is_visible[:-2] & (prev_byte == 0x0A) & (is_visible[2:] | (next_byte == 0xC3))
    )
    return (
        (after_word & (next_byte == 0x20))
        | (after_letter & before_punctuation)
        | at_line_start
    )
