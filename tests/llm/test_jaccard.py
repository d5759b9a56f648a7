"""Test the grouped prefix-filter Jaccard join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from rateloom.llm import plans
from rateloom.llm.jaccard import drop_near_duplicates, cluster_by_jaccard
from rateloom.llm.tables import SCHEMAS, read_corpus
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    prose,
    find_connected_components,
    make_texts_df,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, make_df, collect_rows


def shingles(text, width):
    tokens = words((text or "").encode().lower().decode())
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def expected_classes(rows, width, percent):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    candidates = sorted(
        (len(ngrams), doc_id, ngrams)
        for doc_id, ngrams in shingle_sets
        if ngrams and doc_id is not None
    )
    edges = (
        (left_id, right_id)
        for (left_size, left_id, left), (right_size, right_id, right) in combinations(
            candidates, 2
        )
        if 100 * left_size >= percent * right_size
        and (100 + percent) * len(left & right) >= percent * (left_size + right_size)
    )
    components = find_connected_components(
        {doc_id for doc_id, _ in shingle_sets}, edges
    )
    return [
        (doc_id, len(ngrams), components[doc_id]) for doc_id, ngrams in shingle_sets
    ]


def generate_near_duplicate_texts(seed):
    """Generate clusters of edited copies near the threshold, with a third in one cluster and a widely shared passage."""
    rng = random.Random(seed)
    shared_passage = words(prose(-1, 40))
    texts = []
    for cluster_id, size in enumerate([300, *[20] * 10, *[2] * 150]):
        length = rng.choice([1, 3, 12, 60, 90]) if cluster_id else 70
        members = [
            words(prose(cluster_id, length)) + shared_passage * (cluster_id % 3 == 1)
        ]
        for _ in range(size):
            edited = list(rng.choice(members))
            start = rng.randrange(len(edited) + 1)
            edited[start : start + rng.randrange(2)] = rng.choices(
                "abcdefg", k=rng.randrange(3)
            )
            members.append(edited)
        texts += map(" ".join, members)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "pack_shingles"),
    [(4, 85, 131_072), (5, 80, 600), (1, 95, 600)],
)
def test_clusters_match_brute_force(spark, width, percent, pack_shingles):
    texts = generate_near_duplicate_texts(width)
    clusters_df = cluster_by_jaccard(
        make_texts_df(spark, texts), width, percent, pack_shingles
    )
    assert_same_rows(clusters_df, expected_classes(enumerate(texts), width, percent))


def test_finds_sparse_matches_across_packs_when_all_shingles_are_frequent(spark):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(30)]
    texts = [" ".join(rng.sample(vocabulary, rng.randint(8, 10))) for _ in range(1000)]
    expected = expected_classes(enumerate(texts), 1, 70)
    assert 500 < len({component for *_, component in expected}) < 980
    assert_same_rows(
        cluster_by_jaccard(make_texts_df(spark, texts), 1, 70, pack_shingles=3000),
        expected,
    )


def test_clusters_edge_case_documents_and_pair_at_exact_threshold(spark):
    boundary_rows = [
        (100 + n, " ".join(map(str, range(n))), None, None, None) for n in (23, 20, 16)
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *boundary_rows,
        (50, "another text under a repeated id", None, None, None),
    ]
    clusters_df = cluster_by_jaccard(
        with_conflicting_columns(make_df(spark, rows, SCHEMAS["documents"])), 4, 85
    )
    expected = expected_classes([row[:2] for row in rows], 4, 85)
    assert {(123, 20, 120), (116, 13, 116)} < set(expected)
    assert_same_rows(clusters_df, expected)


def test_shingle_duplicates_matches_brute_force_on_sample(spark, sample_dir):
    rows = collect_rows(
        read_corpus(spark, sample_dir, "documents").select("doc_id", "text")
    )
    assert_same_rows(
        plans.shingle_duplicates(spark, sample_dir), expected_classes(rows, 4, 85)
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    expected = [
        (prose(1), 1),
        (prose(2), 5),
        (prose(3), 7),
        (prose(1), None),
        ("", 8),
        (None, 9),
    ]
    rows = [
        *expected,
        (prose(1) + " more", 2),
        (prose(1).title(), 3),
        (prose(2), 5),
        (prose(2), 6),
    ]
    documents = with_conflicting_columns(
        make_df(spark, rows, "text STRING, doc_id BIGINT")
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert_same_rows(deduplicated_df.select("text", "doc_id"), expected)


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_jaccard(make_texts_df(spark, [])).collect() == []
