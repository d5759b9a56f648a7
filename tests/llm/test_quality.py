"""Test quality signals against a Python reference, and the label model against held-out labels."""

import re
from collections import Counter

import numpy as np
import pytest

from rateloom.llm import plans
from rateloom.llm.label_model import NO, LabelModel
from rateloom.llm.quality import QualityFilter
from rateloom.llm.tables import read_corpus
from tests.llm.support import prose, make_texts_df, words
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def compute_basic_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    failed = len(tokens) < 50 or 2 * len(repeated) > len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_counts_match_reference_and_filter_enforces_base_thresholds(documents):
    assessed_df = QualityFilter().assess(documents)
    signal_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    expected = [
        (doc_id, *compute_basic_counts(text))
        for doc_id, text in collect_rows(documents.select("doc_id", "text"))
    ]
    assert_same_rows(assessed_df.select("doc_id", *signal_cols), expected)
    assert assessed_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()
    filtered_df = QualityFilter().keep(documents)
    assert (
        filtered_df.columns == documents.columns
        and "Exchange" not in get_physical_plan(filtered_df)
    )
    assert_same_rows(
        filtered_df.select("doc_id"), assessed_df.filter("kept").select("doc_id")
    )


def test_predictions_match_held_out_labels(spark, sample_dir):
    labelled_df = plans.quality_verdicts(spark, sample_dir).join(
        read_corpus(spark, sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_rows(labelled_df.filter("NOT base_failed").select("quality", "kept"))
    )
    assert confusion_matrix[0, False] > 20 and confusion_matrix[1, True] > 200
    assert confusion_matrix[0, True] == confusion_matrix[1, False] == 0


def test_filter_tolerates_one_negative_vote_but_not_several(spark):
    starred_text = " ".join(
        f"*{word}*" if i % 8 == 0 else word for i, word in enumerate(words(prose(0)))
    )
    uppercase_text = " ".join(f"{word.upper()}!!" for word in words(prose(0)))
    assessed_df = QualityFilter().assess(
        make_texts_df(spark, [starred_text, uppercase_text, *map(prose, range(1, 30))])
    )
    starred_row, uppercase_row = assessed_df.orderBy("doc_id").take(2)
    assert starred_row.votes.count(NO) == 1 and starred_row.kept
    assert not uppercase_row.base_failed and not uppercase_row.kept


def test_expectation_maximisation_recovers_labeller_accuracies():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.55])
    labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((20_000, 5)) < accuracies, labels, -labels) * (
        rng.random((20_000, 5)) < 0.8
    )
    model = LabelModel.fit("abcde", Counter(map(tuple, votes.tolist())).items())
    assert [model.prior, *model.accuracies.values()] == pytest.approx(
        [0.7, *accuracies], abs=0.02
    )
    model_preds = model.probabilities(votes) >= 0.5
    majority_preds = votes.sum(axis=1) >= 0
    assert (
        np.mean(model_preds == (labels.ravel() > 0))
        > np.mean(majority_preds == (labels.ravel() > 0)) + 0.04
    )
