"""Tests that SimHash near-duplicate groups match a brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from spendcast.llm import queries, simhash
from spendcast.llm.components import EDGE_SCHEMA, find_connected_components
from spendcast.sources.datasets import read_table
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, generate_text


def fingerprint(text, width=4):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(number):
    return number - (number >> 63 << 64)


def components_of(fingerprints, max_distance):
    """Label each fingerprint with the smallest index in its connected component."""
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1), labels
    ):
        labels = min_labels
    return labels.tolist()


def expected_groups(rows):
    fingerprints = [fingerprint(row[1]) for row in rows]
    labels = components_of(fingerprints, 4)
    group_ids = {}
    for doc_id, label in sorted(
        (row[0], label) for row, label in zip(rows, labels) if row[0] is not None
    ):
        group_ids.setdefault(label, doc_id)
    group_sizes = Counter(labels)
    return [
        (row[0], fp, group_ids.get(label), group_sizes[label])
        for row, fp, label in zip(rows, fingerprints, labels)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aB Ä\t\n\x0b\xa0", max_size=30), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_fingerprints_match_reference_implementation(texts, width):
    assert simhash.fingerprints(pa.array(texts), width).tolist() == [
        signed(fingerprint(text, width)) for text in texts
    ]


@pytest.mark.parametrize(
    ("distance", "block_size"), [(4, 8), (3, 1000), (1, 3), (0, 1000)]
)
def test_clusters_match_brute_force_when_blocks_are_split(
    frame, many_slices, distance, block_size
):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(700):
        flipped_bits = rng.sample(
            range(rng.choice((20, 64))), rng.randint(1, distance + 2)
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << 63 - bit for bit in flipped_bits)
        )
    fingerprints = sorted(set(fingerprints), key=signed)
    clusters_df = simhash.cluster_fingerprints(
        frame(zip(map(signed, fingerprints)), "fingerprint long"), distance, block_size
    )
    labels = components_of(fingerprints, distance)
    assert to_multiset(clusters_df) == to_multiset(
        (signed(fp), signed(fingerprints[label]))
        for fp, label in zip(fingerprints, labels)
    )


def test_connected_components_of_chain_and_star_graphs_with_small_batches(
    frame, configure, many_slices
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    chain = random.Random(1).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (2000, leaf) for leaf in range(1000, 1300)
    ]
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 1000) for node in (*range(1001, 1300), 2000)
    ]
    assert to_multiset(
        find_connected_components(frame(edges, EDGE_SCHEMA))
    ) == to_multiset(expected)


def test_simhash_groups_query_matches_brute_force(spark, corpus_dir):
    rows = read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{fp:016x}", *group) for doc_id, fp, *group in expected_groups(rows)
    ]
    assert to_multiset(queries.simhash_groups(spark, corpus_dir)) == to_multiset(
        expected
    )


def test_edge_case_groups_match_brute_force(awkward):
    expected = [
        (doc_id, signed(fp), *group)
        for doc_id, fp, *group in expected_groups(EDGE_CASE_ROWS)
    ]
    assert to_multiset(simhash.find_near_duplicate_groups(awkward)) == to_multiset(
        expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(awkward):
    deduplicated_df = simhash.drop_near_duplicates(awkward)
    assert deduplicated_df.columns == awkward.columns
    dropped_rows = [
        (2, ""),
        (3, EDGE_CASE_ROWS[3][1]),
        (None, None),
        EDGE_CASE_ROWS[7][:2],
    ]
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        row[:2] for row in EDGE_CASE_ROWS
    ) - to_multiset(dropped_rows)


def test_large_near_duplicate_group_keeps_smallest_id(spark):
    original = generate_text("viral", 3000)
    rows = [
        (doc_id, f"{original} shared by user{doc_id % 100}") for doc_id in range(5, 400)
    ] + [(1, generate_text(1, 200))]
    assert to_multiset(
        simhash.drop_near_duplicates(documents(spark, rows)).select("doc_id")
    ) == to_multiset([(1,), (5,)])


def test_empty_input_returns_no_rows(empty):
    assert (
        simhash.find_near_duplicate_groups(empty).collect()
        == simhash.drop_near_duplicates(empty).collect()
        == []
    )
