"""Test sequence packing for lossless token ID round trips, full sequences and balanced training steps."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rateloom.llm import plans
from rateloom.llm.packing import balance_steps, pack_documents, pack_tiers
from rateloom.llm.tokens import TextEncoder, vocabulary_path
from tests.llm.support import prose
from tests.support import assert_same_rows, make_df, collect_rows

WINDOW_SIZES = (256, 512, 1024, 2048)


@pytest.fixture(scope="module")
def tokenizer_path():
    return vocabulary_path(plans.TOKENIZER_FILE)


def test_packs_every_token_exactly_once_without_gaps(documents, tokenizer_path):
    pieces = pack_documents(
        documents, tokenizer_path, end_id=1, pool_bytes=500_000
    ).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = collect_rows(documents.select("doc_id", "text"))
    expected = Counter()
    actual = Counter()
    sequences = defaultdict(list)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    for piece in pieces:
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert len(ids) == piece.length > 0
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, piece.start)
        )
        sequences[piece.sequence_id, piece.window].append((piece.offset, piece.length))
    assert actual == expected
    underfilled_by_pool = Counter()
    for (sequence_id, window), spans in sequences.items():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert (
            list(offsets) == list(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= window
        )
        underfilled_by_pool[sequence_id >> 32] += sum(lengths) < window
    assert max(underfilled_by_pool.values(), default=0) <= 1


@pytest.mark.parametrize("name", [plans.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, name):
    rng = random.Random(1)
    parts = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\u00a0",
        "\u2003",
        "\x85",
        "'s",
        "the",
        "é",
        "語",
        "𝔘",
        "12",
        "<|endoftext|>",
    ]
    texts = [
        None,
        "",
        *(
            "".join(rng.choices([*parts, *".,'×íà\n"], k=rng.randrange(12)))
            for _ in range(20_000)
        ),
    ]
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    encoded = TextEncoder(spark, vocabulary_path(name))(pa.array(texts))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [ids.tolist() for ids in encoded] == expected


def test_long_windows_are_filled_from_shorter_tiers():
    sequences = pack_tiers([2048 + 300, 1500, 500, 200, 100], WINDOW_SIZES)
    layout = [
        (window, [piece.length for piece in pieces]) for window, pieces in sequences
    ]
    assert layout == [
        (2048, [2048]),
        (2048, [1500, 500, 48]),
        (512, [300, 200, 12]),
        (256, [40]),
    ]


def test_balances_tokens_and_costs_across_devices():
    lengths = np.random.default_rng(1).lognormal(5.8, 1, 3000).astype(int) + 1
    tokens, costs = Counter(), Counter()
    for step, device, sequence in balance_steps(
        pack_tiers(lengths.tolist(), WINDOW_SIZES), 2048, 8
    ):
        tokens[step, device] += sequence.window
        costs[step, device] += sequence.cost()
    last_step, _ = max(tokens)
    assert all(
        tokens[step, device] == 2048 for step in range(last_step) for device in range(8)
    )
    critical_path_cost = sum(
        max(costs[step, device] for device in range(8)) for step in range(last_step + 1)
    )
    assert critical_path_cost * 8 < 1.03 * costs.total()


def test_duplicate_rows_are_distributed_across_pools(spark, tokenizer_path):
    duplicates_df = make_df(
        spark, [(1, prose(1))] * 200, "doc_id BIGINT, text STRING"
    ).coalesce(1)
    pieces = (
        pack_documents(duplicates_df, tokenizer_path, end_id=1, pool_bytes=20_000)
        .filter("start = 0")
        .collect()
    )
    docs_per_pool = Counter(piece.sequence_id >> 32 for piece in pieces)
    assert docs_per_pool.total() == 200 and max(docs_per_pool.values()) <= 40


def test_packed_pieces_uses_multiple_tiers_with_low_padding_and_is_deterministic(
    spark, sample_dir
):
    pieces_df = plans.packed_pieces(spark, sample_dir)
    sequence_lengths = [
        total
        for _, total in collect_rows(pieces_df.groupBy("sequence_id").sum("length"))
    ]
    padded_total = sum(
        length if length in WINDOW_SIZES else 2048 for length in sequence_lengths
    )
    assert (
        len(set(sequence_lengths) & set(WINDOW_SIZES)) >= 3
        and sum(sequence_lengths) > 0.995 * padded_total
    )
    assert_same_rows(pieces_df, plans.packed_pieces(spark, sample_dir))
