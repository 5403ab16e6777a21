"""Score documents with a byte-level PPM model and a unigram word baseline.

In both models, a text's log probability is a sum over its *events*: byte n-grams or words. The first
pass counts all events, their probabilities are computed as DataFrames, and a second pass sums them
per document. The models are never pruned. A bounded number of the most frequent events, which would
be hot join keys, are broadcast and looked up in each task; all others are joined.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from spendcast.llm import ppm
from spendcast.llm.arrays import segment_sums, to_list_array
from spendcast.llm.documents import document_id, sanitize_text
from spendcast.llm.tables import materialize
from spendcast.llm.tasks import map_partitions, map_batches
from spendcast.llm.words import tokenize_whitespace

NGRAM_ORDER = 4
MAX_BROADCAST_EVENTS = 1 << 19
_SMOOTHING = 0.5
_MAX_PENDING_COUNTS = 1 << 20
_WORD, _GRAM = 0, 1


class _Events(NamedTuple):
    """The concatenated events of a batch of texts, dictionary-encoded as ``codes`` into distinct ``keys``."""

    codes: np.ndarray
    keys: np.ndarray
    counts: np.ndarray


class _LookupTable(NamedTuple):
    """A subset of a model, sorted by key. The value arrays end with a sentinel entry for missing keys."""

    keys: np.ndarray
    log10p: np.ndarray
    known: np.ndarray


def _extract_events(texts: pa.Array, order: int) -> tuple[_Events, _Events]:
    """Return the word and n-gram events. Words are keyed by a 64-bit hash; an empty word terminates each text."""
    texts = pc.ascii_lower(texts)
    words = tokenize_whitespace(texts)
    vocabulary = [*words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False), b""]
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64).view(np.int64)
    codes_with_eos = np.insert(
        words.codes, np.cumsum(words.counts), len(words.distinct)
    )
    grams, n_grams = ppm.grams_of(texts, order)
    encoded = pa.array(grams).dictionary_encode()
    return (
        _Events(codes_with_eos, hashes, words.counts + 1),
        _Events(encoded.indices.to_numpy(), encoded.dictionary.to_numpy(), n_grams),
    )


def _merge_counts(partial_counts: list[tuple]) -> tuple[np.ndarray, ...]:
    """Merge ``(keys, *counts)`` tuples into one, summing the counts by key."""
    keys, *counts = map(np.concatenate, zip(*partial_counts))
    keys, inverse = np.unique(keys, return_inverse=True)
    return keys, *(np.bincount(inverse, column).astype(np.int64) for column in counts)


def _count_events(texts: DataFrame, order: int) -> DataFrame:
    """Count events by ``kind`` and ``key``, in the training rows (``count``) and in all rows (``seen``)."""

    def count_partition(partition: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        pending: tuple[list, list] = [], []

        def flush(kind: int) -> tuple:
            columns = _merge_counts(pending[kind])
            pending[kind].clear()
            return np.full(len(columns[0]), kind, np.int8), *columns

        for batch in partition:
            is_training = batch["training"].to_numpy(zero_copy_only=False)
            for kind, (codes, keys, counts) in enumerate(
                _extract_events(batch["text"], order)
            ):
                train_counts = np.bincount(
                    codes[np.repeat(is_training, counts)], minlength=len(keys)
                )
                pending[kind].append((keys, train_counts, np.bincount(codes)))
                if sum(len(keys) for keys, *_ in pending[kind]) > _MAX_PENDING_COUNTS:
                    pending[kind][:] = [_merge_counts(pending[kind])]
                    if 4 * len(pending[kind][0][0]) > 3 * _MAX_PENDING_COUNTS:
                        yield flush(kind)
        yield from (flush(kind) for kind in (_WORD, _GRAM) if pending[kind])

    partial_counts = map_partitions(
        texts, count_partition, "kind byte, key long, count long, seen long"
    )
    totals = partial_counts.groupBy("kind", "key").agg(
        F.sum("count").alias("count"), F.sum("seen").alias("seen")
    )
    return materialize(totals, "events")


def _build_frequent_event_lookup(model: DataFrame, limit: int) -> _LookupTable:
    """Collect at most ``limit`` of the most frequent events. A histogram finds the cutoff without a global sort."""
    frequency_bucket = floor(8 * log2("seen"))
    cumulative_events, min_bucket = 0, math.inf
    for bucket, n_events in sorted(
        model.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        cumulative_events += n_events
        min_bucket = bucket if cumulative_events <= limit else min_bucket
    top_events = (
        model.filter(frequency_bucket >= min_bucket)
        .select("key", "log10p", "known")
        .toArrow()
        .sort_by("key")
    )
    keys, log10p, known = (column.to_numpy() for column in top_events.columns)
    return _LookupTable(keys, np.append(log10p, 0.0), np.append(known, False))


def _score_with_lookup(
    events: _Events, lookup: _LookupTable
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each text's sums of ``log10p`` and ``known`` over events in the lookup, and its unmatched event keys."""
    indices = np.searchsorted(lookup.keys, events.keys)
    indices[np.append(lookup.keys, 0)[indices] != events.keys] = len(lookup.keys)
    is_missing = (indices == len(lookup.keys))[events.codes]
    return (
        segment_sums(lookup.log10p[indices][events.codes], events.counts),
        segment_sums(lookup.known[indices][events.codes], events.counts),
        to_list_array(
            events.keys[events.codes[is_missing]],
            segment_sums(is_missing, events.counts),
        ),
    )


def _score_with_join(
    partial_scores: DataFrame, events_col: str, model: DataFrame
) -> DataFrame:
    """Join the events in the array column ``events_col`` to the model and sum ``log10p`` and ``known`` per ``row``."""
    events = partial_scores.select("row", explode(events_col).alias("key")).join(
        model, "key"
    )
    return events.groupBy("row").agg(
        F.sum("log10p").alias(f"{events_col}_log10p"),
        count_if("known").alias(f"{events_col}_known"),
    )


def score_documents(
    docs: DataFrame,
    training: Column,
    order: int = NGRAM_ORDER,
    broadcast_events: int = MAX_BROADCAST_EVENTS,
) -> DataFrame:
    """Train both models on the rows where ``training`` is true, and score every row.

    ASCII letters are lowercased. In addition to ``doc_id`` and ``training``, each output row has:

    * ``score``, the log10 probability of its bytes and end marker under PPM with contexts of up to
      ``order`` bytes, and ``bits_per_byte``, the corresponding code length;
    * ``n_tokens``, the number of words split on ASCII whitespace plus one end marker; ``n_known``,
      how many of those occur in training; and ``train_tokens``, the total number of training tokens;
    * ``base_score``, the unigram log10 probability of its tokens, with add-0.5 smoothing over the
      training vocabulary plus one unknown token.

    A null or empty text consists of the end marker only. Duplicate rows each count in training. With
    no training rows, every byte has probability 1/256 and every token is unknown.
    """
    if not 0 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {ppm.MAX_ORDER}")
    texts = docs.select(
        document_id(), coalesce(training, lit(False)).alias("training"), sanitize_text()
    )
    events = _count_events(texts, order).withColumn("known", col("count") > 0)
    words, grams = (
        events.filter(col("kind") == kind).drop("kind") for kind in (_WORD, _GRAM)
    )
    n_tokens, n_distinct = words.agg(
        zeroifnull(F.sum("count")), count_if("known")
    ).first()
    smoothed_total = n_tokens + _SMOOTHING * (n_distinct + 1)
    words = words.withColumn(
        "log10p", log10((col("count") + _SMOOTHING) / smoothed_total)
    )
    grams = ppm.with_probabilities(grams.withColumnRenamed("key", "gram"), order)
    grams = materialize(grams.withColumnRenamed("gram", "key"), "ppm_model")
    lookups = docs.sparkSession.sparkContext.broadcast(
        [
            _build_frequent_event_lookup(model, broadcast_events)
            for model in (words, grams)
        ]
    )

    def score_frequent_events(batch: pa.RecordBatch) -> tuple:
        batch_events = _extract_events(batch["text"], order)
        (base_score, n_known, rare_words), (score, _, rare_grams) = map(
            _score_with_lookup, batch_events, lookups.value
        )
        sizes = batch_events[_WORD].counts, batch_events[_GRAM].counts
        return (
            batch["doc_id"],
            batch["training"],
            *sizes,
            n_known,
            base_score,
            score,
            rare_words,
            rare_grams,
        )

    schema = (
        "doc_id long, training boolean, n_tokens long, n_bytes long, n_known long, base_score double, score double, "
        "words array<long>, grams array<long>"
    )
    partial_scores = map_batches(texts, score_frequent_events, schema).withColumn(
        "row", monotonically_increasing_id()
    )
    partial_scores = materialize(partial_scores, "partial_scores")
    score = col("score") + zeroifnull("grams_log10p")
    return (
        partial_scores.join(
            _score_with_join(partial_scores, "words", words), "row", "left"
        )
        .join(_score_with_join(partial_scores, "grams", grams), "row", "left")
        .select(
            "doc_id",
            "training",
            "n_tokens",
            (col("n_known") + zeroifnull("words_known")).alias("n_known"),
            lit(n_tokens).cast("long").alias("train_tokens"),
            (col("base_score") + zeroifnull("words_log10p")).alias("base_score"),
            score.alias("score"),
            (-score / math.log10(2) / col("n_bytes")).alias("bits_per_byte"),
        )
    )
