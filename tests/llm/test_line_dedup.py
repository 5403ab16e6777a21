"""Tests that the suffix array matches a naive sort and line deduplication matches a brute-force search."""

import os
import random
from collections import defaultdict

import pytest

from spendcast.llm import queries
from spendcast.llm.line_dedup import delete_repeated_lines
from spendcast.llm.suffix_array import find_longest_repeats, build_suffix_array
from spendcast.sources.datasets import read_table
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents


def common_prefix_length(left, right):
    return len(os.path.commonprefix([left, right]))


def reference_deduplicate(texts, min_chars):
    seen_suffixes, results = defaultdict(list), []
    for text in texts:
        lines, deleted = (text or "").split("\n"), set()
        line_numbers = [i for i, line in enumerate(lines) if line.encode().strip()]
        nonblank_lines = [lines[i].encode().strip().decode() for i in line_numbers]
        for start, line in enumerate(nonblank_lines):
            length = max(
                (
                    common_prefix_length(nonblank_lines[start:], suffix)
                    for suffix in seen_suffixes[line]
                ),
                default=0,
            )
            if (
                length
                and sum(map(len, nonblank_lines[start : start + length])) >= min_chars
            ):
                deleted.update(
                    range(line_numbers[start], line_numbers[start + length - 1] + 1)
                )
            seen_suffixes[line].append(nonblank_lines[start:])
        results.append(
            (
                "\n".join(line for i, line in enumerate(lines) if i not in deleted),
                len(deleted),
            )
        )
    return results


def test_suffix_array_lcps_and_longest_repeats_match_brute_force(frame, many_slices):
    rng = random.Random(5)
    sequences = [
        rng.choices(range(3), (8, 2, 1), k=rng.randint(1, 14)) for _ in range(40)
    ] + [[0] * 14, [1, 2] * 6]
    symbols, suffixes = [], []
    for sequence in sequences:
        end = len(symbols) + len(sequence)
        suffixes += [sequence[offset:] for offset in range(len(sequence))]
        symbols += [
            (position, end, symbol)
            for position, symbol in enumerate(sequence, len(symbols))
        ]
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    lcps = [0] + [
        common_prefix_length(suffixes[left], suffixes[right])
        for left, right in zip(order, order[1:])
    ]
    suffix_array_df = build_suffix_array(
        frame(symbols, "position long, end long, symbol long")
    )
    assert sorted(suffix_array_df.collect()) == list(
        zip(range(len(order)), order, lcps)
    )
    repeats = [
        max((common_prefix_length(suffix, other) for other in suffixes[:n]), default=0)
        for n, suffix in enumerate(suffixes)
    ]
    for slice_rows in (1, 7, 10_000):
        assert sorted(
            find_longest_repeats(suffix_array_df, slice_rows).collect()
        ) == list(enumerate(repeats))


@pytest.mark.parametrize("min_chars", [1, 30])
def test_overlapping_duplicate_runs_match_brute_force(spark, min_chars):
    rng = random.Random(min_chars)
    lines = [
        "yes",
        " yes\r",
        "no",
        "",
        "  ",
        "a somewhat longer line",
        "a line that is long enough on its own",
    ]
    texts = [
        "\n".join(
            rng.choice([*lines, f"only once {rng.random()}"])
            for _ in range(rng.randint(0, 11))
        )
        for _ in range(120)
    ]
    texts += texts[:10]
    actual = sorted(
        delete_repeated_lines(
            documents(spark, enumerate(texts)), min_chars, slice_rows=50
        ).collect()
    )
    assert [(row.text, row.n_deleted) for row in actual] == reference_deduplicate(
        texts, min_chars
    )
    assert all(
        row.n_deleted == sum(last - first + 1 for first, last in row.runs)
        for row in actual
    )


def test_deduplicated_lines_query_matches_brute_force(spark, corpus_dir):
    texts = [
        row.text for row in sorted(read_table(spark, corpus_dir, "documents").collect())
    ]
    actual = sorted(queries.deduplicated_lines(spark, corpus_dir).collect())
    assert [(row.text, row.n_deleted) for row in actual] == reference_deduplicate(
        texts, 1
    )


def test_keeps_first_occurrence_of_short_lines_between_unique_lines(spark):
    texts = [
        "one\nShare\nPrint\ntwo",
        "three\nShare\nfour",
        "five\nShare\nsix\n*\nseven\n*",
    ]
    actual = sorted(delete_repeated_lines(documents(spark, enumerate(texts))).collect())
    assert [row.text for row in actual] == [
        texts[0],
        "three\nfour",
        "five\nsix\n*\nseven",
    ]


def test_removes_only_intra_document_duplicates_from_edge_case_rows(awkward):
    expected = [(doc_id, text or "") for doc_id, text, _ in EDGE_CASE_ROWS[:-1]] + [
        (2**63 - 1, "again and again\n")
    ]
    assert to_multiset(
        delete_repeated_lines(awkward).select("doc_id", "text")
    ) == to_multiset(expected)


def test_orders_null_ids_last_and_handles_empty_table(spark, empty):
    line = "one line that is long enough to be deleted on its own"
    deduplicated_df = delete_repeated_lines(documents(spark, [(None, line), (9, line)]))
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [(9, line), (None, "")]
    )
    assert delete_repeated_lines(empty).collect() == []
