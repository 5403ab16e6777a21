"""Quality filtering by weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Each rule is a labeling function that votes good, votes bad or abstains. Expectation-maximisation
(EM) estimates each rule's per-class accuracy from the agreement between rules, without labels.
Documents are filtered on their posterior probability of being good, so one unreliable rule cannot
reject a document.

Texts are scanned once. The label model is fitted to corpus-wide counts of vote patterns, of which
there are at most ``3 ** n_rules``.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit, when

from spendcast.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from spendcast.llm.documents import document_id, sanitize_text
from spendcast.llm.tasks import map_batches
from spendcast.llm.words import TokenizedTexts, tokenize_whitespace
from spendcast.sources.scratch import checkpoint_dataframe

MAX_RULES = 12
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
_IS_SYMBOL_BYTE = np.isin(np.arange(256), list(b"#*$%&|<>"))
_HAS_WORD = re.compile(r"[^\x20\x09-\x0D]").search
# The most common function words (stop words) in English, German, French and Spanish.
_FUNCTION_WORDS = (
    "the of and to a in is that it for with was der die und das den von zu mit ist nicht ein "
    "de la le les et des un une du en que el los las y con por se no es"
).split()
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letter_words",
    "n_capital_words",
    "n_function_words",
    "n_sentence_ends",
    "n_exclaimed",
)

# Smoothing priors: a pseudo-count of documents, the prior rule accuracy and the prior fraction of good documents.
_PRIOR_DOCUMENTS = 10
_PRIOR_ACCURACY = 0.8
_PRIOR_GOOD = 0.8
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-10


class QualityRule(NamedTuple):
    """A rule that votes good if the SQL expression ``signal`` is within ``good``, and bad if outside ``tolerable``."""

    name: str
    signal: str
    good: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        """Return 1 (good), -1 (bad), or 0 (abstain) if the signal is null or between the two ranges."""
        signal = expr(self.signal)
        return (
            when(signal.between(*self.good), 1)
            .when(~signal.between(*self.tolerable), -1)
            .otherwise(0)
        )


RULES = (
    QualityRule("word_length", "try_divide(word_chars, n_words)", (3.5, 8), (3, 10)),
    QualityRule("symbols", "try_divide(n_symbols, n_words)", (0, 0.05), (0, 0.1)),
    QualityRule(
        "symbol_characters", "try_divide(n_symbols, word_chars)", (0, 0.02), (0, 0.05)
    ),
    QualityRule(
        "letter_words", "try_divide(n_letter_words, n_words)", (0.9, 1), (0.8, 1)
    ),
    QualityRule("capitals", "try_divide(n_capital_words, n_words)", (0, 0.1), (0, 0.3)),
    QualityRule(
        "exclamations", "try_divide(n_exclaimed, n_words)", (0, 0.03), (0, 0.15)
    ),
    QualityRule(
        "function_words", "try_divide(n_function_words, n_words)", (0.08, 1), (0.02, 1)
    ),
    QualityRule(
        "sentences", "try_divide(n_sentence_ends, n_words)", (0.02, 0.3), (0.005, 0.5)
    ),
    QualityRule(
        "repeated_lines", "try_divide(n_dup_lines, n_lines)", (0, 0.15), (0, 0.3)
    ),
    QualityRule(
        "repeated_words", "try_divide(n_repeat_words, n_words)", (0, 0.2), (0, 0.4)
    ),
)


def _factorize(keys: np.ndarray) -> np.ndarray:
    """Encode keys as dense integer codes, one per distinct key."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count, per text, the words covered by a trigram that occurs more than once in that text."""
    trigram_counts = np.maximum(words.counts - 2, 0)
    starts = concat_ranges(lengths_to_offsets(words.counts)[:-1], trigram_counts)
    trigram_ids = lengths_to_segment_ids(trigram_counts)
    for offset in range(3):
        trigram_ids = _factorize(
            trigram_ids * len(words.distinct) + words.codes[starts + offset]
        )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_covered = np.zeros(len(words.codes), bool)
    is_covered[repeated_starts[:, None] + np.arange(3)] = True
    return segment_sums(is_covered, words.counts)


def _compute_batch_counts(batch: pa.RecordBatch) -> list:
    words = tokenize_whitespace(batch["text"])
    text_bytes, byte_lengths = from_binary_array(batch["text"], "u1")
    lines_per_doc = [
        list(filter(_HAS_WORD, text.split("\n"))) for text in batch["text"].to_pylist()
    ]

    def sum_per_doc(vocab_values: pa.Array) -> np.ndarray:
        return segment_sums(
            vocab_values.to_numpy(zero_copy_only=False)[words.codes], words.counts
        )

    counts = {
        "n_words": words.counts,
        "word_chars": sum_per_doc(pc.utf8_length(words.distinct)),
        "n_symbols": segment_sums(_IS_SYMBOL_BYTE[text_bytes], byte_lengths),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_doc],
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": [len(lines) for lines in lines_per_doc],
        "n_letter_words": sum_per_doc(
            pc.match_substring_regex(words.distinct, r"\p{L}")
        ),
        "n_capital_words": sum_per_doc(pc.utf8_is_upper(words.distinct)),
        "n_function_words": sum_per_doc(
            pc.is_in(pc.ascii_lower(words.distinct), pa.array(_FUNCTION_WORDS))
        ),
        "n_sentence_ends": sum_per_doc(
            pc.match_substring_regex(words.distinct, r"""[.!?。]["')”»]?$""")
        ),
        "n_exclaimed": sum_per_doc(pc.ends_with(words.distinct, "!")),
    }
    return [batch["doc_id"], *(counts[name] for name in _COUNT_COLUMNS)]


def compute_text_counts(docs_df: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the counts available to rules, all 0 for a null or blank text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_symbols``
    counts ``#*$%&|<>``. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate
    an earlier line. ``n_repeat_words`` counts words covered by a trigram that occurs more than once.
    """
    schema = ", ".join(f"{name} long" for name in ("doc_id", *_COUNT_COLUMNS))
    return map_batches(
        docs_df.select(document_id(), sanitize_text()), _compute_batch_counts, schema
    )


@dataclass(frozen=True)
class LabelModel:
    """The class prior (fraction of good documents) and each rule's accuracy on good and bad documents."""

    good_share: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of being good and each rule's log-likelihood ratios for good and bad votes."""
        return (
            math.log(self.good_share / (1 - self.good_share)),
            np.log(self.right_on_good / (1 - self.right_on_bad)),
            np.log((1 - self.right_on_good) / self.right_on_bad),
        )

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        prior_log_odds, good_weights, bad_weights = self.log_odds()
        vote_weights = (
            when(votes[rule_idx] == 1, good_weight)
            .when(votes[rule_idx] == -1, bad_weight)
            .otherwise(0.0)
            for rule_idx, (good_weight, bad_weight) in enumerate(
                zip(good_weights.tolist(), bad_weights.tolist())
            )
        )
        return 1 / (1 + exp(-sum(vote_weights, lit(prior_log_odds))))


def fit_label_model(votes_df: DataFrame, n_rules: int) -> LabelModel:
    """Estimate the class prior and rule accuracies by EM from the ``votes`` array column of all rows."""
    if not 0 < n_rules <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules")
    pattern = sum(
        (col("votes")[rule_idx] + 1) * 3**rule_idx for rule_idx in range(n_rules)
    )
    pattern_counts = (
        votes_df.groupBy(pattern.alias("pattern")).count().toArrow().sort_by("pattern")
    )
    votes = (
        pattern_counts["pattern"].to_numpy()[:, None] // 3 ** np.arange(n_rules) % 3 - 1
    )
    counts = pattern_counts["count"].to_numpy()
    voted_good = votes == 1
    voted_bad = votes == -1

    def estimate_rate(
        successes: np.ndarray, failures: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + _PRIOR_DOCUMENTS * prior) / (
            successes + failures + _PRIOR_DOCUMENTS
        )

    # A single defect is enough to make a text bad, so the initial posterior is halved for each bad vote.
    posterior = 0.5 ** voted_bad.sum(axis=1)
    for _ in range(_MAX_ITERATIONS):
        expected_good = counts * posterior
        expected_bad = counts * (1 - posterior)
        model = LabelModel(
            float(estimate_rate(expected_good.sum(), expected_bad.sum(), _PRIOR_GOOD)),
            estimate_rate(
                expected_good @ voted_good, expected_good @ voted_bad, _PRIOR_ACCURACY
            ),
            estimate_rate(
                expected_bad @ voted_bad, expected_bad @ voted_good, _PRIOR_ACCURACY
            ),
        )
        prior_log_odds, good_weights, bad_weights = model.log_odds()
        prev_posterior = posterior
        posterior = 1 / (
            1
            + np.exp(
                -(prior_log_odds + voted_good @ good_weights + voted_bad @ bad_weights)
            )
        )
        if np.allclose(prev_posterior, posterior, rtol=0, atol=_TOLERANCE):
            break
    return model


def score_quality(
    docs_df: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_quality: float = 0.5,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Return the :func:`compute_text_counts` columns plus ``votes``, ``quality``, ``base_failed`` and ``kept``.

    A text with too few words (including a null or blank one) or too many repeated words is flagged
    ``base_failed`` and never kept. Any other text is kept if its posterior ``quality`` is at least
    ``min_quality``. If all rules abstain, ``quality`` is the corpus-wide fraction of good documents.
    Duplicate rows each count towards the fit.
    """
    votes_df = checkpoint_dataframe(
        compute_text_counts(docs_df).withColumn(
            "votes", array(*(rule.vote() for rule in rules))
        )
    )
    quality = fit_label_model(votes_df, len(rules)).posterior(col("votes"))
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    return votes_df.withColumns(
        {
            "quality": quality,
            "base_failed": base_failed,
            "kept": ~base_failed & (quality >= min_quality),
        }
    )
