"""Tests that distributed language model scores match a trie-based reference that scores one byte at a time."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

from spendcast.llm import ppm, queries
from spendcast.llm.lm_scoring import score_documents
from spendcast.sources.datasets import read_table
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows, get_data_dir


class ReferenceModels:
    def __init__(self, texts, order):
        self.order = order
        self.trie = defaultdict(Counter)
        self.tokens = Counter(token for text in texts for token in self.tokens_of(text))
        for ngram, count in Counter(
            ngram for text in texts for ngram in self.grams_of(text)
        ).items():
            for start in range(order + 1):
                self.trie[ngram[start:-1]][ngram[-1]] += count

    def tokens_of(self, text):
        return [*(text or "").encode().lower().split(), None]

    def grams_of(self, text):
        padded = b"\xff" * self.order + (text or "").encode().lower() + b"\xff"
        return [
            padded[start : start + self.order + 1]
            for start in range(len(padded) - self.order)
        ]

    def chance(self, ngram):
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            if successors := self.trie.get(ngram[start:-1]):
                total = sum(
                    count for byte, count in successors.items() if byte not in excluded
                ) + len(successors)
                if ngram[-1] in successors:
                    return escape_prob * successors[ngram[-1]] / total
                escape_prob, excluded = escape_prob * len(
                    successors
                ) / total, excluded | set(successors)
        return escape_prob / (256 - len(excluded))

    def scores(self, text):
        counts = [self.tokens[token] for token in self.tokens_of(text)]
        total = self.tokens.total()
        unigram_score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(self.tokens) + 1)))
            for count in counts
        )
        ppm_score = sum(
            count * math.log10(self.chance(ngram))
            for ngram, count in Counter(self.grams_of(text)).items()
        )
        return len(counts), sum(map(bool, counts)), total, unigram_score, ppm_score


@pytest.mark.parametrize(("order", "broadcast_events"), [(4, 1 << 19), (6, 50), (0, 0)])
def test_edge_case_scores_match_reference_at_any_broadcast_limit(
    awkward, order, broadcast_events
):
    train_mask = [row[0] is not None and row[0] not in (0, 5) for row in EDGE_CASE_ROWS]
    models = ReferenceModels(
        [row[1] for row, is_train in zip(EDGE_CASE_ROWS, train_mask) if is_train], order
    )
    scores_df = score_documents(
        awkward, ~col("doc_id").isin(0, 5), order, broadcast_events
    )
    expected = [
        (row[0], is_train, *models.scores(row[1]))
        for row, is_train in zip(EDGE_CASE_ROWS, train_mask)
    ]
    assert_rows(scores_df.drop("bits_per_byte"), expected)


def test_language_model_scores_query_trains_on_four_folds(spark):
    rows = read_table(spark, get_data_dir("sf0.001"), "documents").collect()
    held_out = {
        row.doc_id: zlib.crc32(str(row.doc_id).encode()) % 5 == 1 for row in rows
    }
    models = ReferenceModels([row.text for row in rows if not held_out[row.doc_id]], 4)
    scores_df = queries.language_model_scores(spark, get_data_dir("sf0.001")).drop(
        "bits_per_byte"
    )
    assert_rows(
        scores_df,
        [(row.doc_id, held_out[row.doc_id], *models.scores(row.text)) for row in rows],
    )


def test_byte_probabilities_sum_to_one_per_context(frame):
    text = b"abracadabra alakazam"
    counts = Counter(
        int.from_bytes(text[start : start + 3]) for start in range(len(text) - 2)
    )
    contexts = {ngram >> 8 for ngram in counts} | {
        int.from_bytes(b"qa"),
        int.from_bytes(b"qq"),
    }
    ngrams = [
        (ngram, counts[ngram])
        for context in contexts
        for ngram in range(context << 8, context + 1 << 8)
    ]
    model = ppm.with_probabilities(frame(ngrams, "gram long, count long"), 2)
    sums = (
        model.groupBy(shiftright("gram", 8)).agg(F.sum(F.pow(10.0, "log10p"))).collect()
    )
    assert [total for _, total in sums] == pytest.approx([1] * len(contexts))


def test_unseen_text_has_fewer_bits_per_byte_than_shuffled_text(spark):
    unseen_text = generate_text("unseen", 200)
    texts = [
        unseen_text,
        "".join(random.Random(0).sample(unseen_text, len(unseen_text))),
        *(generate_text(n, 200) for n in range(40)),
    ]
    scores = sorted(
        score_documents(documents(spark, enumerate(texts)), col("doc_id") > 1).collect()
    )
    assert 2 * scores[0].bits_per_byte < scores[1].bits_per_byte


def test_handles_empty_training_set_and_empty_table(spark, empty):
    scores_df = score_documents(
        documents(spark, [(1, "a b")]), lit(None).cast("boolean")
    )
    assert_rows(scores_df, [(1, False, 3, 0, 0, 0.0, -4 * math.log10(256), 8.0)])
    assert score_documents(empty, lit(True)).collect() == []
