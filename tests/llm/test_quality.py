"""Tests that quality metrics match a reference implementation and the label model learns each rule's accuracy."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from spendcast.llm import quality, queries
from spendcast.sources.datasets import read_table
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, generate_text

BASE_METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_metrics(doc_id, text):
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_quality_verdicts_query_matches_reference_and_held_out_labels(
    spark, corpus_dir
):
    verdicts = queries.quality_verdicts(spark, corpus_dir)
    rows = read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    assert to_multiset(verdicts.select(BASE_METRIC_COLUMNS)) == to_multiset(
        reference_base_metrics(*row) for row in rows
    )
    assert verdicts.filter("base_failed AND kept").isEmpty()
    labels = read_table(spark, corpus_dir, "labels").selectExpr(
        "doc_id", "quality = 1 AS good"
    )
    confusion_matrix = to_multiset(
        verdicts.filter("NOT base_failed").join(labels, "doc_id").select("good", "kept")
    )
    assert confusion_matrix[True, False] <= 0.01 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] <= 0.1 * confusion_matrix[False, False]


def test_label_model_recovers_accuracies_from_unlabelled_votes(frame):
    rng = np.random.default_rng(3)
    sensitivity = np.array([0.98, 0.9, 0.95, 0.7, 0.55])
    specificity = np.array([0.8, 0.95, 0.7, 0.9, 0.5])
    is_good = rng.random(20_000) < 0.7
    is_correct = rng.random((20_000, 5)) < np.where(
        is_good[:, None], sensitivity, specificity
    )
    votes = np.where(is_correct == is_good[:, None], 1, -1) * (
        rng.random((20_000, 5)) < 0.85
    )
    votes_df = frame(
        zip(votes.tolist(), is_good.tolist()), "votes array<int>, good boolean"
    )
    model = quality.fit_label_model(votes_df, 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.right_on_good == pytest.approx(sensitivity, abs=0.03)
    assert model.right_on_bad == pytest.approx(specificity, abs=0.03)
    accuracy = (
        votes_df.filter((model.posterior(col("votes")) >= 0.5) == col("good")).count()
        / 20_000
    )
    assert accuracy > 0.93 > 0.7 > np.mean((votes >= 0).all(axis=1) == is_good)


def test_tolerates_one_negative_vote_but_not_several(spark):
    noisy_texts = [
        " ".join(f"{word}###" for word in generate_text(seed, 100).split())
        for seed in range(30)
    ]
    texts = [
        generate_text("unpunctuated", 300).replace(".", ""),
        *noisy_texts,
        *(generate_text(seed, 200) for seed in range(200)),
    ]
    scores = sorted(quality.score_quality(documents(spark, enumerate(texts))).collect())
    assert -1 in scores[0].votes
    assert [row.kept for row in scores] == [True] + [False] * 30 + [True] * 200


def test_handles_edge_case_rows_and_empty_table(awkward, empty):
    scores_df = quality.score_quality(awkward)
    assert to_multiset(scores_df.select(BASE_METRIC_COLUMNS)) == to_multiset(
        reference_base_metrics(*row[:2]) for row in EDGE_CASE_ROWS
    )
    assert all(
        0 < row.quality < 1 and row.kept is not None for row in scores_df.collect()
    )
    assert quality.score_quality(empty).collect() == []


def test_length_and_repetition_thresholds_are_inclusive(spark):
    text = " ".join(["echo"] * 25 + [f"word{i}" for i in range(25)])
    scores_df = quality.score_quality(
        documents(spark, [(1, text), (2, f"echo {text}"), (3, text[5:])])
    )
    assert to_multiset(scores_df.select("doc_id", "base_failed")) == to_multiset(
        [(1, False), (2, True), (3, True)]
    )
