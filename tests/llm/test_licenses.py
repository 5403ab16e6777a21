"""Tests that the filtered similarity join matches a brute-force comparison of every block with every template."""

import random
import re

import pytest

from spendcast.llm import licenses, queries
from spendcast.llm.license_catalog import PHRASES, TEMPLATES, LicenseTemplate
from spendcast.sources.datasets import read_table
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, generate_text


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def places_in(text):
    words = tokenize(text)
    labels_by_phrase = {
        tuple(tokenize(phrase)): label for phrase, label in PHRASES.items()
    }
    return sorted(
        (start, label)
        for phrase, label in labels_by_phrase.items()
        for start in range(len(words))
        if tuple(words[start : start + len(phrase)]) == phrase
    )


@pytest.mark.parametrize("containment", [0.5, 0.8, 1.0])
def test_filtered_join_matches_brute_force(spark, containment):
    rng = random.Random(7)
    vocab = [f"w{i}" for i in range(24)]
    templates = [
        LicenseTemplate(f"t{n}", "any", " ".join(rng.sample(vocab[:20], 3 + n % 6)))
        for n in range(25)
    ]
    rows = [
        (n, " ".join(rng.choices(vocab, range(24, 0, -1), k=rng.randint(0, 70))))
        for n in range(150)
    ]
    expected = []
    for doc_id, text in rows:
        for start in range(0, max(len(text.split()) - 8, 1), 8):
            for template_id, template in enumerate(templates):
                template_words = set(template.text.split())
                score = len(
                    template_words & set(text.split()[start : start + 16])
                ) / len(template_words)
                if score >= containment:
                    expected.append((doc_id, start, template_id, template.label, score))
    assert len(expected) > 100
    assert to_multiset(
        licenses.find_matching_blocks(
            documents(spark, rows), templates, containment, 16
        )
    ) == to_multiset(expected)


def test_labels_every_template_at_any_offset(spark):
    cases = [
        (template, offset) for template in TEMPLATES for offset in range(20, 50, 3)
    ]
    rows = [
        (n, f"{generate_text(n, offset)} {template.text} {generate_text(-n, 40)}")
        for n, (template, offset) in enumerate(cases)
    ]
    for row in licenses.scan_licenses(documents(spark, rows)).collect():
        assert set(row.labels) == {
            cases[row.doc_id][0].label,
            *(match.label for match in row.places),
        }
        assert row.score == 1


def test_matches_reworded_notices_and_rejects_near_misses(spark):
    cases = [
        (
            "Permission is granted, free of charge, to any person\n * getting a copy of this software and its "
            "documentation files",
            ["mit"],
        ),
        ("Released under the Zebra License", []),
        ("All of the seats were reserved, and so were their rights", []),
        (
            "UNDER the MIT-license; cc_by_nc cc by nc; Apache License,\nVersion 2",
            ["apache-2", "cc-by-nc", "mit"],
        ),
        ("under the mit licenseé, or apache license version 20", []),
    ]
    actual = sorted(
        licenses.scan_licenses(
            documents(spark, enumerate(text for text, _ in cases))
        ).collect()
    )
    assert [row.labels for row in actual] == [labels for _, labels in cases]
    assert [sorted(row.places) for row in actual] == [
        places_in(text) for text, _ in cases
    ]
    assert 0.8 <= actual[0].score < 1 and actual[1].score == 0


def test_license_scan_query_matches_brute_force(spark, corpus_dir):
    texts = dict(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    )
    actual = queries.license_scan(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    notices = {
        "GNU General Public License, version 3": "gpl-3",
        "All rights reserved": "all-rights-reserved",
    }
    for row in actual:
        text = texts[row.doc_id]
        starts = [start for start, _ in places_in(text)]
        labels = {label for _, label in places_in(text)}
        assert row[1:5] == (
            len(tokenize(text)),
            len(starts),
            min(starts, default=None),
            max(starts, default=None),
        )
        assert row.base_labels == ",".join(sorted(labels))
        assert row.labels == ",".join(
            sorted(
                labels | {label for notice, label in notices.items() if notice in text}
            )
        )


def test_handles_edge_case_rows_and_empty_table(awkward, empty):
    result_df = licenses.scan_licenses(awkward).selectExpr(
        "doc_id", "n_words", "size(labels)", "score"
    )
    assert to_multiset(result_df) == to_multiset(
        (row[0], len(tokenize(row[1])), 0, 0.0) for row in EDGE_CASE_ROWS
    )
    assert licenses.scan_licenses(empty).collect() == []


def test_rejects_template_longer_than_half_a_block(empty):
    with pytest.raises(ValueError, match="half a block"):
        licenses.scan_licenses(empty, block_words=8)
