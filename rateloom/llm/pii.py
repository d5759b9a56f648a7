"""PII detection using weak supervision.

High-recall patterns generate candidate spans, and pattern, gazetteer and context labelers vote on each. A label model
estimates each labeler's accuracy by expectation-maximisation over the votes of the whole corpus. Its posteriors are
soft labels for a logistic span classifier, which also uses span shape and context to generalise beyond the votes.
"""

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    exists,
    inline,
    lit,
    pmod,
    xxhash64,
)

from rateloom.llm.label_model import ABSTAIN, LabelModel, sigmoid
from rateloom.llm.pii_labelers import (
    BASE_KINDS,
    LABELERS,
    PREFILTER_PATTERN,
    Candidate,
    find_candidates,
)
from rateloom.llm.spans import Span, scan_texts, iter_matching_texts
from rateloom.llm.words import apply_in_chunks
from rateloom.sources.storage import scratch_tables

N_FEATURES = 1 << 16

_EXAMPLES_SCHEMA = (
    "ARRAY<STRUCT<kind: STRING, votes: ARRAY<INT>, features: ARRAY<INT>>>"
)
_EXAMPLE_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("votes", pa.list_(pa.int32())),
        ("features", pa.list_(pa.int32())),
    ]
)

_TRAINING_STEPS = 200
_LEARNING_RATE = 0.3
_L2_PENALTY = 0.01

_LETTERS = re.compile(r"[^\W\d]+")
_DIGIT = re.compile(r"\d")


@dataclass(frozen=True)
class PiiModel:
    """A fitted label model and the weights of the span classifier trained on its posteriors."""

    labelers: LabelModel
    weights: np.ndarray

    def probability(self, candidate: Candidate) -> float:
        """Return the predicted probability that a candidate is PII."""
        return float(
            sigmoid(self.weights[_hash_features(candidate, _votes(candidate))].sum())
        )


def fit_pii_model(documents: DataFrame, max_training_spans: int = 50_000) -> PiiModel:
    """Fit the label model and span classifier on unlabelled texts.

    Labeler accuracies are estimated from all candidates, aggregated by kind and votes into a bounded number of
    strata. The classifier is trained on at most ``max_training_spans`` distinct candidates, sampled by hash evenly
    across the strata so that rare combinations are represented.
    """
    with scratch_tables(documents.sparkSession) as materialize:
        candidates = documents.select(
            inline(apply_in_chunks(_extract_examples, _EXAMPLES_SCHEMA, col("text")))
        )
        examples = materialize(
            candidates.groupBy("kind", "votes", "features").agg(count("*").alias("n"))
        )
        strata = materialize(
            examples.groupBy("kind", "votes").agg(
                F.sum("n").alias("n"), count("*").alias("distinct")
            )
        )
        vote_counts = strata.select("votes", "n").collect()
        sample_key = (
            pmod(xxhash64("features"), lit(1 << 40)) / (1 << 40) * col("distinct")
        )
        labelled = examples.filter(exists("votes", lambda vote: vote != ABSTAIN))
        sampled = labelled.join(broadcast(strata), ["kind", "votes"]).filter(
            sample_key * len(vote_counts) < max_training_spans
        )
        training_rows = (
            sampled.orderBy(sample_key, "features")
            .select("votes", "features")
            .take(max_training_spans)
        )
    label_model = LabelModel.fit(list(LABELERS), vote_counts)
    if not training_rows:
        return PiiModel(label_model, np.zeros(N_FEATURES, np.float32))
    votes, features = (np.array(column) for column in zip(*training_rows, strict=True))
    return PiiModel(
        label_model,
        _fit_logistic_regression(features, label_model.probabilities(votes)),
    )


def scan_personal_data(
    documents: DataFrame, model: PiiModel | None = None, min_probability: float = 0.5
) -> DataFrame:
    """Add PII ``spans``, ordered by kind and start, and ``masked_text`` with the spans replaced by ``[KIND]``.

    Valid ``email``, ``ip``, ``card`` and ``phone`` matches (leftmost and non-overlapping per kind) are always
    reported. Other candidates are reported if they score above ``min_probability`` and do not overlap a previously
    accepted span. If ``model`` is omitted, one is fitted on ``documents`` in an extra pass.

    Each row is scanned independently and in full, regardless of its id, and no text is shuffled. Duplicate rows get
    the same spans. Null and empty texts have no spans and are left unchanged, and empty input produces an empty
    result. All input columns are preserved, except that existing ``spans`` and ``masked_text`` are overwritten.
    """
    model = model or fit_pii_model(documents)

    def find_spans(text: str) -> list[Span]:
        spans, covered = [], bytearray(len(text))
        for candidate in find_candidates(text):
            kind, start, end = candidate.span
            if kind in BASE_KINDS or (
                not any(covered[start:end])
                and model.probability(candidate) > min_probability
            ):
                spans.append(candidate.span)
                covered[start:end] = b"\1" * (end - start)
        return spans

    return scan_texts(documents, PREFILTER_PATTERN, find_spans, "[{kind}]")


def _extract_examples(texts: pa.Array) -> pa.ListArray:
    """Extract the kind, votes and features of every candidate in each text."""
    examples = [[] for _ in range(len(texts))]
    for index, text in iter_matching_texts(texts, PREFILTER_PATTERN):
        for candidate in find_candidates(text):
            votes = _votes(candidate)
            examples[index].append(
                (candidate.span.kind, votes, _hash_features(candidate, votes))
            )
    return pa.array(examples, pa.list_(_EXAMPLE_TYPE))


def _votes(candidate: Candidate) -> list[int]:
    return [labeler(candidate) for labeler in LABELERS.values()]


def _hash_features(candidate: Candidate, votes: list[int]) -> list[int]:
    """Hash the votes, span shape and boundary words to indices in the weight vector."""
    shape = _DIGIT.sub("9", _LETTERS.sub("a", candidate.value))
    span_features = (
        None,
        shape,
        candidate.words[:1],
        candidate.words[-1:],
        candidate.before[-1:],
        candidate.after[:1],
    )
    features = [
        *zip(LABELERS, votes, strict=True),
        *((candidate.span.kind, *feature) for feature in enumerate(span_features)),
    ]
    return [zlib.crc32(ascii(feature).encode()) % N_FEATURES for feature in features]


def _fit_logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit an L2-regularised logistic regression to soft labels using full-batch AdaGrad."""
    weights = np.zeros(N_FEATURES)
    squared_gradients = np.ones(N_FEATURES)
    for _ in range(_TRAINING_STEPS):
        errors = sigmoid(weights[features].sum(axis=1)) - targets
        gradient = (
            np.bincount(
                features.ravel(), np.repeat(errors, features.shape[1]), N_FEATURES
            )
            + _L2_PENALTY * weights
        )
        squared_gradients += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(squared_gradients)
    return weights.astype(np.float32)
