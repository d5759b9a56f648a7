"""Quality filtering using weak supervision.

Heuristic rules vote good, vote bad or abstain based on counts computed over the full text. Their accuracies are
estimated from their agreement across the corpus, and each document is scored by its posterior probability of being
good. A single outlier signal therefore does not reject a document that the other rules rate as good.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, try_divide, when

from rateloom.llm.arrays import concat_ranges
from rateloom.llm.label_model import ABSTAIN, NO, YES, LabelModel
from rateloom.llm.words import EncodedWords, apply_in_chunks
from rateloom.sources.storage import checkpoint

# Bounds the aggregated vote counts to 3 ** MAX_RULES rows, regardless of corpus size.
MAX_RULES = 12

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was with as on be by this are from
    der die das und den von zu mit ist nicht ein eine im auf für sich dem des
    le la les de et un une du en que qui est dans pour pas avec
    el los las y del con por para una no se al
""".split()

# Maps each signal name to the regex matching the words it counts.
_WORD_PATTERNS = {
    "n_plain_words": r"""^[("'“«¿¡]?[\pL\pM]+(['’-][\pL\pM]+)*[)"'”»]?[.,;:!?]?[)"'”»]?$""",
    "n_capital_words": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "n_noisy_words": r"[!-/:-@\[-`{-~]{3}|[!?]{2}",
    "n_letterless_words": r"^\PL+$",
    "n_sentence_ends": r"""[^.!?][.!?。][)"'”»]?$""",
}
SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_stop_words",
    "n_top_word",
    *_WORD_PATTERNS,
)


@dataclass(frozen=True)
class Rule:
    """A rule that votes on the ratio of two signals, abstaining outside the inclusive ``good`` and ``bad`` ranges."""

    name: str
    signal: str
    good: tuple[float, float] | None = None
    bad: tuple[float, float] | None = None
    per: str = "n_words"

    def vote(self, signals: Column) -> Column:
        """Return the vote for a struct of signals, abstaining if the denominator is zero."""
        ratio = try_divide(signals[self.signal], signals[self.per])
        is_good, is_bad = (
            ratio.between(*bounds) if bounds else lit(False)
            for bounds in (self.good, self.bad)
        )
        return when(is_bad, NO).when(is_good, YES).otherwise(ABSTAIN)


# Only rules that detect natural prose vote good, since the absence of one defect does not rule out others.
RULES = (
    Rule("plain_words", "n_plain_words", good=(0.8, 1), bad=(0, 0.65)),
    Rule("stop_words", "n_stop_words", good=(0.1, 0.7), bad=(0, 0.02)),
    Rule("sentences", "n_sentence_ends", good=(0.03, 0.3), bad=(0, 0.005)),
    Rule("symbols", "n_symbols", bad=(0.2, float("inf"))),
    Rule("noise", "n_noisy_words", bad=(0.2, 1)),
    Rule("letterless", "n_letterless_words", bad=(0.3, 1)),
    Rule("shouting", "n_capital_words", bad=(0.5, 1)),
    Rule("long_words", "word_chars", bad=(12, float("inf"))),
    Rule("one_word", "n_top_word", bad=(0.25, 1)),
    Rule("repeated_phrases", "n_repeat_words", bad=(0.4, 1)),
    Rule("repeated_lines", "n_dup_lines", bad=(0.4, 1), per="n_lines"),
)


@dataclass(frozen=True)
class QualityFilter:
    """A document filter combining voting rules, a probability threshold and two hard filters that override the votes.

    A text fails the hard filters if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of
    its words are in repeated trigrams. Null and empty texts have no words and therefore fail. Each row is scored on
    its own text, regardless of length or id, and duplicate rows are counted separately. The ``min_probability``
    threshold is inclusive. Empty input produces an empty result.
    """

    rules: Sequence[Rule] = RULES
    min_probability: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50

    def __post_init__(self) -> None:
        if (
            not 0
            < len({rule.name for rule in self.rules})
            == len(self.rules)
            <= MAX_RULES
        ):
            raise ValueError(f"Give 1 to {MAX_RULES} rules with different names.")

    def assess(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, signals, ``base_failed``, ``kept``, ``quality_probability`` and ``votes``.

        Texts are read once and never shuffled. Other input columns are ignored.
        """
        doc_signals = checkpoint(
            documents.select(
                "doc_id", compute_text_signals(col("text")).alias("signals")
            )
        )
        signals = col("signals")
        model = self._fit(doc_signals)
        return doc_signals.select(
            "doc_id",
            "signals.*",
            self._fails_floors(signals).alias("base_failed"),
            self._keeps(model, signals).alias("kept"),
            model.probability(self._votes(signals)).alias("quality_probability"),
            self._votes(signals).alias("votes"),
        )

    def fit(self, documents: DataFrame) -> LabelModel:
        """Estimate the rules' accuracies from their votes on all documents."""
        return self._fit(
            documents.select(compute_text_signals(col("text")).alias("signals"))
        )

    def keep(self, documents: DataFrame, model: LabelModel | None = None) -> DataFrame:
        """Return passing rows with all columns. If ``model`` is omitted, an extra pass fits one. No text is shuffled."""
        return documents.filter(
            self._keeps(model or self.fit(documents), compute_text_signals(col("text")))
        )

    def _fit(self, doc_signals: DataFrame) -> LabelModel:
        vote_counts = doc_signals.groupBy(self._votes(col("signals"))).count().collect()
        return LabelModel.fit([rule.name for rule in self.rules], vote_counts)

    def _votes(self, signals: Column) -> Column:
        return array(*(rule.vote(signals) for rule in self.rules))

    def _fails_floors(self, signals: Column) -> Column:
        is_repetitive = (
            100 * signals.n_repeat_words > self.max_repeat_percent * signals.n_words
        )
        return (signals.n_words < self.min_words) | is_repetitive

    def _keeps(self, model: LabelModel, signals: Column) -> Column:
        return ~self._fails_floors(signals) & (
            model.probability(self._votes(signals)) >= self.min_probability
        )


def compute_text_signals(text: Column) -> Column:
    """Return a struct of the counts listed in ``SIGNALS``. All counts are 0 for null text."""
    return apply_in_chunks(
        _compute_signal_batch, ", ".join(f"{name} BIGINT" for name in SIGNALS), text
    )


def _compute_signal_batch(texts: pa.Array) -> pa.StructArray:
    words = EncodedWords(texts)
    vocabulary = words.vocabulary.view(pa.large_string())
    n_lines, n_distinct_lines = np.array(
        [_count_lines(text) for text in texts.cast(pa.binary()).to_pylist()]
    ).T
    signals = {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(vocabulary)),
        "n_symbols": words.total(pc.count_substring_regex(vocabulary, "[#*$%&|<>]")),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_stop_words": words.total(
            pc.is_in(pc.ascii_lower(vocabulary), pa.array(STOP_WORDS))
        ),
        "n_top_word": _count_top_word(words),
        **{
            name: words.total(pc.match_substring_regex(vocabulary, pattern))
            for name, pattern in _WORD_PATTERNS.items()
        },
    }
    return pa.StructArray.from_arrays([signals[name] for name in SIGNALS], SIGNALS)


def _count_lines(text: bytes | None) -> tuple[int, int]:
    """Return the total and distinct counts of non-blank lines."""
    lines = [line for line in (text or b"").split(b"\n") if line.strip()]
    return len(lines), len(set(lines))


def _count_repeated_words(words: EncodedWords, ngram_size: int = 3) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    n_ngrams = np.maximum(words.counts - ngram_size + 1, 0)
    starts = concat_ranges(words.offsets[:-1], n_ngrams)
    ngram_keys = words.window_hashes(ngram_size, n_ngrams) + words.text_numbers[starts]
    _, inverse, counts = np.unique(ngram_keys, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words.codes), bool)
    covered[starts[counts[inverse] > 1, None] + np.arange(ngram_size)] = True
    return np.bincount(words.text_numbers[covered], minlength=len(words.counts))


def _count_top_word(words: EncodedWords) -> np.ndarray:
    """Count the occurrences of the most frequent word in each text."""
    text_word_keys, counts = np.unique(
        words.text_numbers << 32 | words.codes, return_counts=True
    )
    max_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_counts, text_word_keys >> 32, counts)
    return max_counts
