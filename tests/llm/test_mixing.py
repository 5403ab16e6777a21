"""Tests that a data mix meets its per-source targets and is scheduled in full, evenly interleaved blocks."""

import itertools
from collections import Counter, defaultdict

import pytest

from spendcast.llm import queries
from spendcast.llm.mixing import MixConfig, plan_mix
from spendcast.llm.presets import TRAINING_MIX
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, generate_text

SKEWED_ROWS = [
    (
        doc_id,
        generate_text(doc_id, 5 + doc_id % 40),
        "hot" if doc_id % 3 else [None, "a", "Z", "é"][doc_id % 4],
    )
    for doc_id in range(300)
]


def reference_allocation(sizes):
    """Allocate the word budget by weight, capping sources and redistributing the excess until all are within limits."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            itertools.cycle((3, 1, 2)),
        )
    )
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets, budget = targets | capped, budget - sum(capped.values())
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_meets_targets(usage):
    sizes, sampled_words = Counter(), Counter()
    for row in usage:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = reference_allocation(sizes)
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        assert abs(sampled_words[row.source] - row.target) <= 0.5


def test_source_mix_query_meets_targets(spark, corpus_dir):
    usage = queries.source_mix(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in usage) == list(range(1000))
    assert_meets_targets(usage)


def test_schedule_is_packed_interleaved_and_deterministic(spark, many_slices):
    config = MixConfig((3, 1, 2), budget=1.5, max_epochs=2, block_words=16)
    mix = plan_mix(documents(spark, SKEWED_ROWS), config)
    assert_meets_targets(mix.usage().collect())
    schedule = mix.schedule.drop("row")
    assert to_multiset(schedule) == to_multiset(
        plan_mix(documents(spark, SKEWED_ROWS[::-1]).coalesce(1), config).schedule.drop(
            "row"
        )
    )

    slots, usage_counts = defaultdict(list), Counter()
    for segment in sorted(schedule.collect()):
        assert segment.slot_offset == len(slots[segment.slot])
        assert segment.first_word + segment.words <= len(
            SKEWED_ROWS[segment.doc_id][1].split()
        )
        slots[segment.slot] += [SKEWED_ROWS[segment.doc_id][2]] * segment.words
        usage_counts.update(
            (segment.doc_id, segment.epoch, segment.first_word + offset)
            for offset in range(segment.words)
        )
    assert set(usage_counts.values()) == {1}
    assert all(len(set(sources)) == 1 for sources in slots.values())
    assert (
        max(
            Counter(
                sources[0] for sources in slots.values() if len(sources) != 16
            ).values()
        )
        == 1
    )
    slot_sources = [sources[0] for sources in slots.values()]
    for source, n_blocks in Counter(slot_sources).items():
        running_counts = itertools.accumulate(
            slot_source == source for slot_source in slot_sources
        )
        assert (
            max(
                abs(count - n_blocks * n_slots / len(slot_sources))
                for n_slots, count in enumerate(running_counts, 1)
            )
            < 4
        )


def test_named_weights_exclude_other_sources_and_respect_max_epochs(spark):
    usage = (
        plan_mix(
            documents(spark, SKEWED_ROWS),
            MixConfig({"a": 1, None: 9}, budget=5, max_epochs=3),
        )
        .usage()
        .collect()
    )
    assert all(
        row.taken == (3 * row.size if row.source in ("a", None) else 0) for row in usage
    )


def test_handles_edge_case_rows(awkward):
    mix = plan_mix(awkward, TRAINING_MIX)
    usage = mix.usage().collect()
    assert_meets_targets(usage)
    assert to_multiset(row[:2] for row in usage) == to_multiset(
        (row[0], len((row[1] or "").encode().split())) for row in EDGE_CASE_ROWS
    )
    mixed_df = mix.documents()
    epoch_counts = Counter()
    for row in usage:
        epoch_counts[row.doc_id, row.source] += (
            int(row.taken / row.size + 0.5) if row.size else 0
        )
    assert mixed_df.columns == awkward.columns
    assert to_multiset(mixed_df.select("doc_id", "source")) == +epoch_counts


def test_handles_empty_table(empty):
    mix = plan_mix(empty, TRAINING_MIX)
    assert (
        mix.usage().collect()
        == mix.documents().collect()
        == mix.schedule.collect()
        == []
    )


@pytest.mark.parametrize("arguments", [((),), ((1, -1),), ((1,), -0.5), ((1,), 1, 0)])
def test_rejects_invalid_config(arguments):
    with pytest.raises(ValueError):
        MixConfig(*arguments)
