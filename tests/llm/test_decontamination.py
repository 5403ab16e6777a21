"""Tests that latent search matches exhaustive pairwise search for leaks and does not flag clean documents."""

import random
from collections import Counter

import numpy as np
import pytest

from spendcast.llm import queries
from spendcast.llm.arrays import from_list_array, lengths_to_segment_ids
from spendcast.llm.decontamination import (
    LeakSearchConfig,
    weighted_lcs_ratio,
    drop_contaminated,
    find_leaks,
)
from spendcast.llm.latent import split_passages, fit_latent_basis
from spendcast.llm.phrases import PhraseMatcher
from spendcast.llm.sparse import SparseRows
from spendcast.sources.datasets import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def paraphrase(text, seed, edit_rate):
    """Return a synthetic paraphrase with a fraction of the words replaced, deleted or followed by an insertion."""
    rng = random.Random(seed)
    choices = (
        [word] if rng.random() > edit_rate else ["", f"other{i}", f"{word} more{i}"]
        for i, word in enumerate(text.split())
    )
    return " ".join(rng.choice(options) for options in choices)


def collect_leaks(report):
    return {
        (row.doc_id, leak.item_id): leak.kind
        for row in report.collect()
        for leak in row.leaks
    }


def test_split_passages_covers_each_text_and_counts_known_terms():
    texts = [[], [3], [1, 1, 0, 2], [2, 2, 2, 1, 0, 0, 3], [0, 0]]
    passages = split_passages(
        np.array(sum(texts, []), np.uint8), np.array(list(map(len, texts))), 4, 4, 2
    )
    assert list(zip(passages.owners, passages.starts)) == [
        (1, 0),
        (2, 0),
        (3, 0),
        (3, 2),
        (3, 4),
        (4, 0),
    ]
    expected = [
        Counter(texts[text_idx][start : start + 4])
        for text_idx, start in zip(passages.owners, passages.starts)
    ]
    assert (passages.counts @ np.eye(4)).tolist() == [
        [0, counts[1], counts[2], counts[3]] for counts in expected
    ]


def test_weighted_lcs_ratio_respects_order_and_weights():
    weights = np.array([0, 1.0, 1.0, 1.0, 7.0])
    assert weighted_lcs_ratio(
        np.array([1, 2, 3]), np.array([3, 1, 0, 2]), weights
    ) == pytest.approx(2 / 3)
    assert weighted_lcs_ratio(
        np.array([1, 2, 3, 4]), np.array([4, 1, 2, 3]), weights
    ) == pytest.approx(0.7)


def test_distributed_svd_matches_exact_leading_subspace(frame):
    rng = np.random.default_rng(0)
    rows = [
        [*(10 * (i % 4) + rng.integers(0, 10, 12)).tolist(), i % 60] for i in range(400)
    ]

    def vectorize(batch):
        terms, lengths = from_list_array(batch["terms"])
        return SparseRows.counting(
            lengths_to_segment_ids(lengths), terms, (len(lengths), 60)
        ).weighted(np.ones(60, np.float32))

    extra_rows = SparseRows(np.array([55]), np.ones(1, np.float32), np.array([1]), 60)
    basis = fit_latent_basis(
        frame(zip(rows), "terms array<long>").repartition(5),
        vectorize,
        extra_rows,
        100,
        rank=5,
    )
    counts = np.array([np.bincount(row, minlength=60) for row in rows])
    matrix = np.vstack(
        [counts / np.linalg.norm(counts, axis=1, keepdims=True), 10 * np.eye(60)[55]]
    )
    assert np.linalg.svd(np.linalg.svd(matrix).Vh[:5] @ basis).S.min() > 0.99


def test_paraphrase_recall_against_exhaustive_search(spark, frame):
    items = [generate_text(("item", i), 15 + i % 50) for i in range(200)]
    contaminated_texts = [
        f"{generate_text(n, n % 40)} {paraphrase(items[n], n, n % 5 / 10)} {generate_text(-n, 15)}"
        for n in range(200)
    ]
    docs = documents(
        spark,
        enumerate(
            [
                *contaminated_texts,
                *(generate_text(("clean", i), 60) for i in range(100)),
            ]
        ),
    )
    benchmark = frame(enumerate(items), ITEMS_SCHEMA)
    leaks = collect_leaks(find_leaks(docs, benchmark))
    exhaustive = collect_leaks(
        find_leaks(
            docs, benchmark, LeakSearchConfig(latent_cosine=-1, exact_cosine=1e-9)
        )
    )
    assert len(exhaustive) > 180 and all(
        doc_id == item_id for doc_id, item_id in exhaustive
    )
    assert set(leaks) <= set(exhaustive) and len(leaks) >= 0.98 * len(exhaustive)


def make_contaminated_texts(items, item_ids):
    """Yield (item_id, text) pairs, each text containing a 13-gram of the item, or the whole item if it is shorter."""
    for item_id in item_ids:
        words = items[item_id].split()
        start = item_id % max(1, len(words) - 12)
        yield item_id, " ".join(
            [
                generate_text(item_id, item_id % 90),
                *words[start : start + 13],
                generate_text(-item_id, item_id % 70),
            ]
        )


def find_verbatim_leaks(rows, items):
    def get_ngrams(text, sizes):
        words = text.replace(".", "").split()
        return {
            tuple(words[start : start + size])
            for size in sizes
            for start in range(max(1, len(words) - size + 1))
        }

    ngrams_by_item = [get_ngrams(item, [13]) for item in items]
    ngrams_by_doc = [(n, get_ngrams(text, range(8, 14))) for n, text in rows]
    return {
        (doc_id, item_id)
        for doc_id, doc_ngrams in ngrams_by_doc
        for item_id, item_ngrams in enumerate(ngrams_by_item)
        if doc_ngrams & item_ngrams
    }


def test_finds_leaks_in_large_benchmark(spark, frame):
    items = [generate_text(("item", i), 8 + i % 31) for i in range(2000)]
    verbatim_rows = list(make_contaminated_texts(items, range(0, 2000, 5)))
    paraphrased_rows = [
        (
            n,
            f"{generate_text(n, n % 90)} {paraphrase(items[n], n, 0.2)} {generate_text(-n, 40)}",
        )
        for n in range(1, 2000, 5)
    ]
    leaks = collect_leaks(
        find_leaks(
            documents(spark, verbatim_rows + paraphrased_rows),
            frame(enumerate(items), ITEMS_SCHEMA),
        )
    )
    verbatim_pairs = find_verbatim_leaks(verbatim_rows + paraphrased_rows, items)
    paraphrased_pairs = {(n, n) for n, _ in paraphrased_rows}
    assert len(verbatim_pairs) >= len(verbatim_rows) and verbatim_pairs <= set(leaks)
    assert len(paraphrased_pairs & set(leaks)) >= 0.98 * len(paraphrased_pairs)
    # With this many pairs, a few short items made of mostly common words match a document by chance.
    false_positives = set(leaks) - verbatim_pairs - paraphrased_pairs
    assert all(
        leaks[doc_id, item_id] == "paraphrase" and len(items[item_id].split()) < 13
        for doc_id, item_id in false_positives
    )


def test_verbatim_leaks_do_not_require_latent_similarity(spark, frame):
    items = [generate_text(("item", i), 8 + i) for i in range(100)]
    rows = list(make_contaminated_texts(items, range(100)))
    leaks = collect_leaks(
        find_leaks(
            documents(spark, rows),
            frame(enumerate(items), ITEMS_SCHEMA),
            LeakSearchConfig(latent_cosine=2),
        )
    )
    assert set(leaks) == find_verbatim_leaks(rows, items)
    assert [leaks[n, n] for n in (0, 4, 5, 99)] == ["copy", "copy", "copy", "excerpt"]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 1500])
def test_classifies_copies_paraphrases_and_excerpts(spark, frame, shard_bytes):
    question = [f"ask{i}" for i in range(20)]
    essay = generate_text("essay", 300)
    benchmark = frame(
        [(1, " ".join(question), "forty two"), (2, essay, None)],
        f"{ITEMS_SCHEMA}, answer string",
    )
    texts = [
        " “" + ", ".join(question).upper() + "?” ",
        f"{' well '.join(question[::2])} it is Forty-Two",
        f"{' well '.join(question[::2])} nobody knows",
        " ".join(essay.split()[100:125]),
        " ".join(reversed(question)),
    ]
    docs = documents(
        spark,
        [
            (n, f"{generate_text(n, 500)} {text} {generate_text(-n, 50)}")
            for n, text in enumerate(texts)
        ],
    )
    leaks = collect_leaks(
        find_leaks(docs, benchmark, LeakSearchConfig(shard_bytes=shard_bytes))
    )
    assert leaks == {(0, 1): "copy", (1, 1): "paraphrase", (3, 2): "excerpt"}


def test_phrase_matcher_finds_all_occurrences_within_text_boundaries():
    rng = np.random.default_rng(0)
    texts = [
        rng.integers(0, 4, size).astype(np.uint8) for size in (0, 1, 2, 90, 0, 5, 200)
    ]
    phrases = {
        phrase_id: rng.integers(1, 4, 1 + phrase_id % 4).astype(np.uint8)
        for phrase_id in range(24)
    }
    expected = [
        (text_idx, phrase_id, start)
        for text_idx, text in enumerate(texts)
        for phrase_id, phrase in phrases.items()
        for start in range(len(text))
        if np.array_equal(text[start : start + len(phrase)], phrase)
    ]
    assert (
        sorted(
            PhraseMatcher(phrases).places(
                np.concatenate(texts), np.array(list(map(len, texts)))
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "long_items",
    [[], [(4, generate_text("item", 40))]],
    ids=["alone", "among long ones"],
)
def test_short_items_match_verbatim_unless_likely_by_chance(spark, frame, long_items):
    benchmark = frame(
        [
            (1, "Who founded Quorvath in 1811?"),
            (2, "of the"),
            (3, "Quorvath"),
            *long_items,
        ],
        ITEMS_SCHEMA,
    )
    texts = [
        "who founded QUORVATH, in 1811",
        "who founded Quorvath in 1911",
        "in 1811 who founded Quorvath",
        "of the",
    ]
    docs = documents(
        spark,
        [
            (n, f"{generate_text(n, 500)} {text} {generate_text(-n, 50)}")
            for n, text in enumerate(texts)
        ],
    )
    assert collect_leaks(find_leaks(docs, benchmark)) == {(0, 1): "copy"}


def test_benchmark_leaks_query_flags_only_documents_with_ngram_overlap(
    spark, corpus_dir
):
    def get_ngrams(text):
        words = "".join(
            char if char.isalnum() else " " for char in text.lower()
        ).split()
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(
            get_ngrams(row.text)
            for row in read_table(spark, corpus_dir, "benchmark").collect()
        )
    )
    docs = read_table(spark, corpus_dir, "documents").collect()
    expected = [
        (row.doc_id, bool(benchmark_ngrams & get_ngrams(row.text))) for row in docs
    ]
    assert sum(is_contaminated for _, is_contaminated in expected) > 10
    assert to_multiset(
        queries.benchmark_leaks(spark, corpus_dir).select("doc_id", "contaminated")
    ) == to_multiset(expected)


def test_handles_edge_case_rows_and_items(frame, awkward):
    items = [
        (None, generate_text("twice", 60)),
        (1, generate_text(("long", 599), 50)),
        (2, None),
        (3, "One"),
    ]
    items += [(4, generate_text("no id", 30))] * 2
    benchmark = with_conflicting_columns(frame(items, ITEMS_SCHEMA))
    contaminated_indices = {6, 7, 8, 10}
    expected = [
        (row[0], i in contaminated_indices, int(i in contaminated_indices))
        for i, row in enumerate(EDGE_CASE_ROWS)
    ]
    assert to_multiset(
        find_leaks(awkward, benchmark).selectExpr(
            "doc_id", "contaminated", "size(leaks)"
        )
    ) == to_multiset(expected)
    clean_df = drop_contaminated(awkward, benchmark)
    assert clean_df.columns == awkward.columns
    clean_rows = [
        row for i, row in enumerate(EDGE_CASE_ROWS) if i not in contaminated_indices
    ]
    assert to_multiset(clean_df.select("doc_id", "text", "source")) == to_multiset(
        clean_rows
    )


def test_handles_empty_tables(frame, awkward, empty):
    assert to_multiset(
        drop_contaminated(awkward, frame([], ITEMS_SCHEMA))
    ) == to_multiset(awkward)
    assert (
        find_leaks(empty, frame([(1, generate_text(1, 30))], ITEMS_SCHEMA)).collect()
        == []
    )
