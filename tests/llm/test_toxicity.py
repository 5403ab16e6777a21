"""Tests for exact nearest-neighbour search and k-NN toxicity prediction on held-out labels."""

import pickle
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from spendcast.llm import presets, queries, toxicity
from spendcast.llm.block_max import BlockMaxIndex
from spendcast.llm.sparse import SparseRows
from spendcast.sources.datasets import read_table, table_path
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, generate_text
from tests.support import get_data_dir, roc_area, to_pandas

LABELS_SCHEMA = "doc_id long, toxic int"
# Made-up nonsense words used as placeholders for insults.
INSULTS = ["grumblewort", "snarkface", "blorp", "fizzwit"]


def generate_toxic_text(seed):
    return f"{generate_text(seed, 60)} {' '.join(random.Random(seed).sample(INSULTS, 2))} {generate_text((seed, 'end'), 60)}"


@pytest.fixture(scope="module")
def model(spark, frame):
    rows = [
        (
            doc_id,
            (
                generate_toxic_text(doc_id)
                if doc_id % 8 == 0
                else generate_text(doc_id, 120)
            ),
        )
        for doc_id in range(400)
    ]
    near_duplicates = [
        (doc_id, f"{generate_toxic_text(1000)} {doc_id}")
        for doc_id in range(1000, 1060)
    ]
    labels = [
        (doc_id, int(doc_id % 8 == 0 or doc_id >= 1000))
        for doc_id, _ in rows + near_duplicates
    ]
    return toxicity.fit_toxicity(
        documents(spark, rows + near_duplicates), frame(labels, LABELS_SCHEMA)
    )


@pytest.mark.parametrize(("block_size", "k"), [(1, 1), (4, 5), (64, 15), (7, 1000)])
def test_block_max_search_matches_brute_force(block_size, k):
    rng = np.random.default_rng(k)
    counts = SparseRows.counting(
        rng.integers(0, 600, 1500), rng.zipf(1.5, 1500) % 30, (600, 30)
    )
    examples = counts.weighted(rng.uniform(1, 5, 30))
    index = BlockMaxIndex(examples, block_size)
    dense = examples @ np.eye(30)
    for query in dense[:150]:
        cosines = (dense @ query).round(10)
        expected = np.argsort(-cosines, kind="stable")[
            : min(k, np.count_nonzero(cosines))
        ]
        actual, actual_cosines = index.nearest(
            np.flatnonzero(query), query[query > 0], k
        )
        assert actual.tolist() == expected.tolist()
        assert actual_cosines == pytest.approx(cosines[expected])


def test_index_size_is_linear_in_postings():
    n = 20_000
    index = BlockMaxIndex(SparseRows(np.arange(n), np.ones(n), np.ones(n, int), n))
    assert len(pickle.dumps(index)) < 100 * n


def test_held_out_scores_are_accurate_and_calibrated(spark):
    data_dir = get_data_dir("sf0.1")
    scores = to_pandas(queries.toxicity_scores(spark, data_dir))
    assert (
        sorted(scores.doc_id) == list(range(10_000))
        and scores.score.between(0, 1).all()
    )
    held_out = scores[scores.held_out].merge(
        to_pandas(read_table(spark, data_dir, "labels"))
    )
    # Some low-quality texts are labelled toxic even though they no longer contain any abusive words.
    high_quality = held_out[held_out.quality == 1]
    assert (
        roc_area(high_quality.toxic, high_quality.score) > 0.98
        and roc_area(held_out.toxic, held_out.score) > 0.96
    )
    assert high_quality.predicted[high_quality.toxic == 1].mean() > 0.95
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.01
    assert ((held_out.score - held_out.toxic) ** 2).mean() < 0.01


def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, corpus_dir, tmp_path
):
    docs_df, labels_df = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    flipped_label = when(presets.in_fold(0), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        table_path(tmp_path, "labels")
    )
    masked_df = docs_df.withColumns({"lang": lit("xx"), "source": lit("")})
    masked_df.repartition(5).write.parquet(table_path(tmp_path, "documents"))
    assert to_multiset(queries.toxicity_scores(spark, str(tmp_path))) == to_multiset(
        queries.toxicity_scores(spark, corpus_dir)
    )


def test_detects_unseen_inflections_at_end_of_long_text_and_reports_evidence(
    spark, model
):
    rows = [
        (1, generate_text("long", 30_000) + " GRUMBLEWORTS, snarkfaced!" * 3),
        (2, generate_text("long", 30_000)),
    ]
    toxic, clean = sorted(
        toxicity.score_toxicity(documents(spark, rows), model).collect()
    )
    assert toxic.score > 0.9 and clean.score < 0.1
    assert "grumbl*" in toxic.terms and toxic.neighbours[0].toxic == 1
    assert [neighbour.cosine for neighbour in toxic.neighbours] == sorted(
        (neighbour.cosine for neighbour in toxic.neighbours), reverse=True
    )


def test_benign_words_in_duplicated_toxic_text_cause_no_false_positives(spark, model):
    docs_df = documents(
        spark,
        [(doc_id, generate_text(("new", doc_id), 120)) for doc_id in range(300)]
        + [(300, generate_toxic_text(7))],
    )
    assert sorted(
        row.doc_id for row in toxicity.drop_toxic(docs_df, model).collect()
    ) == list(range(300))


def test_large_abusive_vocabulary_has_full_recall(spark, frame):
    # Synthetic placeholders for insults: 700 vocabularies of 100 four-character codes each.
    vocabularies = [
        [np.base_repr(36**3 + 100 * n + word_index, 36) for word_index in range(100)]
        for n in range(700)
    ]
    toxic_texts = [
        " ".join(random.Random(n).sample(3 * vocabularies[n // 3], 300))
        for n in range(2100)
    ]
    texts = toxic_texts + [generate_text(n, 20) for n in range(4000)]
    labels_df = frame(
        [(n, int(n < len(toxic_texts))) for n in range(len(texts))], LABELS_SCHEMA
    )
    model = toxicity.fit_toxicity(documents(spark, enumerate(texts)), labels_df)
    unseen_df = documents(
        spark,
        [
            *enumerate(" ".join(3 * words) for words in vocabularies),
            (-1, generate_text("clean", 300)),
        ],
    )
    assert [row.doc_id for row in toxicity.drop_toxic(unseen_df, model).collect()] == [
        -1
    ]


def test_handles_edge_case_rows_and_empty_input(awkward, empty, model):
    filtered_df = toxicity.drop_toxic(awkward, model)
    assert filtered_df.columns == awkward.columns and to_multiset(
        filtered_df
    ) == to_multiset(awkward)
    assert to_multiset(
        toxicity.score_toxicity(awkward, model).select("doc_id")
    ) == to_multiset(row[:1] for row in EDGE_CASE_ROWS)
    assert toxicity.score_toxicity(empty, model).collect() == []


@pytest.mark.parametrize(
    ("labels", "highest"),
    [
        ([], 0),
        ([(0, 0), (1, None), (None, 1), (99, 1), (4, 7)], 0),
        ([(7, 1), (7, 0), (7, 0), (1, 1), (0, 0)], 0.5),
    ],
)
def test_uninformative_labels_yield_constant_score(frame, awkward, labels, highest):
    scores_df = toxicity.score_toxicity(
        awkward, toxicity.fit_toxicity(awkward, frame(labels, LABELS_SCHEMA))
    )
    (score,) = {row.score for row in scores_df.collect()}
    assert 0 <= score <= highest


def test_training_sample_respects_max_examples(spark, frame, empty):
    docs_df = documents(
        spark,
        [
            (
                doc_id,
                (
                    generate_toxic_text(doc_id)
                    if doc_id % 2
                    else generate_text(doc_id, 50)
                ),
            )
            for doc_id in range(400)
        ],
    )
    labels_df = frame([(doc_id, doc_id % 2) for doc_id in range(400)], LABELS_SCHEMA)
    assert (
        0
        < len(toxicity.fit_toxicity(docs_df, labels_df, max_examples=100).labels)
        <= 100
    )
    assert len(toxicity.fit_toxicity(empty, labels_df).labels) == 0
