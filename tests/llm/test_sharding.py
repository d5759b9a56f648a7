"""Test sharding against the optimal contiguous partitioning found by dynamic programming."""

import random
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pytest

from rateloom.llm import plans, sharding
from rateloom.llm.sharding import (
    GroupOffsetIndex,
    find_minimax_boundaries,
    write_shards,
)
from rateloom.llm.tables import read_corpus
from tests.llm.support import has_no_python_operators, make_texts_df
from tests.support import assert_same_rows, make_df, get_physical_plan, collect_rows


def min_shard_capacity(sizes, n_shards):
    offsets = np.cumsum([0, *sizes])
    best = offsets
    for _ in range(n_shards - 1):
        best = np.array(
            [
                np.maximum(best[: n + 1], end - offsets[: n + 1]).min()
                for n, end in enumerate(offsets)
            ]
        )
    return best[-1]


def assert_optimal_shards(sharded_df, n_shards):
    groups = defaultdict(Counter)
    shard_sizes = Counter()
    slots = defaultdict(list)
    for text, shard, slot in collect_rows(sharded_df.select("text", "shard", "slot")):
        content = (text or "").encode()
        groups[sha256(content).hexdigest()][shard] += len(content) + 1
        shard_sizes[shard] += len(content) + 1
        slots[shard].append(slot)
    shard_ids = [list(groups[digest]) for digest in sorted(groups)]
    assert (
        shard_ids == sorted(shard_ids)
        and all(len(ids) == 1 for ids in shard_ids)
        and set(shard_sizes) <= set(range(n_shards))
    )
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    group_sizes = [groups[digest].total() for digest in sorted(groups)]
    assert max(shard_sizes.values(), default=0) == min_shard_capacity(
        group_sizes, n_shards
    )
    return shard_sizes


def test_writes_every_row_once_and_minimises_max_shard_size(documents, tmp_path):
    sharded_df = write_shards(documents, str(tmp_path / "shards"))
    assert_same_rows(sharded_df.select(documents.columns), documents)
    assert_optimal_shards(sharded_df, 8)


def test_hot_key_is_written_to_one_shard_in_parallel_and_no_shard_is_empty(
    spark, as_if_large, tmp_path
):
    documents = make_texts_df(
        spark, [*["hot"] * 1500, *map(str, range(1500))]
    ).selectExpr("*", "'x' shard", "'y' slot")
    shard_sizes = assert_optimal_shards(
        write_shards(documents, str(tmp_path / "shards")), 8
    )
    ((hot_shard, _),) = shard_sizes.most_common(1)
    assert (
        len(shard_sizes) == 8
        and len(list(tmp_path.glob(f"shards/shard={hot_shard}/*.parquet"))) > 2
    )


@pytest.mark.parametrize("n_shards", [1, 2, 7])
def test_boundary_search_is_optimal_with_few_groups_per_lookup(
    spark, monkeypatch, n_shards
):
    monkeypatch.setattr(sharding, "_GROUPS_PER_LOOK", 8)
    rng = random.Random(n_shards)
    sizes = [int(rng.lognormvariate(3, 1.5)) + 1 for _ in range(2000)]
    offsets = list(accumulate(sizes, initial=0))
    groups = zip(map(str, offsets), offsets, sizes, strict=False)
    boundaries = find_minimax_boundaries(
        GroupOffsetIndex(
            make_df(spark, groups, "digest STRING, offset BIGINT, size BIGINT")
        ),
        n_shards,
    )
    assert set(boundaries) <= set(offsets)
    assert max(
        end - start for start, end in pairwise([0, *boundaries, offsets[-1]])
    ) == min_shard_capacity(sizes, n_shards)


def test_manifest_covers_every_document_without_python_operators(
    spark, sample_dir, written_plans
):
    manifest_df = plans.shard_manifest(spark, sample_dir)
    rows = collect_rows(
        read_corpus(spark, sample_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in rows
    ]
    assert_same_rows(manifest_df.drop("shard", "slot"), expected)
    assert has_no_python_operators([*written_plans, get_physical_plan(manifest_df)])
