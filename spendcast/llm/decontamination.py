"""Detect documents that contain verbatim or paraphrased benchmark items.

Documents and items are split into passages with 50% overlap and represented as TF-IDF vectors over
the benchmark vocabulary. A randomised SVD of all passages, with the corpus and benchmark weighted
equally, defines a latent space in which every corpus passage is compared with every benchmark
passage. Pairs that are also similar before projection are aligned with the full item and classified as:

* ``copy``, if their longest common subsequence (LCS) covers most of the item;
* ``paraphrase``, if it covers a substantial part and the item's answer is also present; or
* ``excerpt``, if they share a long n-gram.

The LCS is IDF-weighted, so chance matches on common words contribute little.

A quotation can be too small a part of its passage to reach the similarity thresholds, so verbatim
leak detection does not rely on cosine similarity. Every long n-gram of an item, or the full text
of a shorter item, is matched exactly at every word position in the corpus.

Document text is never shuffled. The benchmark is sent to the executors in size-limited shards, and
the corpus is read and encoded once per shard. A latent space can only distinguish a limited number
of passages, so each shard is split into parts, each with its own space and search of the encoded corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat_ws,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from spendcast.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    batch_slices,
    segment_sums,
    to_binary_array,
)
from spendcast.llm.documents import KEY_FIELD, to_keyed_rows, row_key, sanitize_text
from spendcast.llm.latent import (
    UNKNOWN_TERM,
    Passages,
    split_passages,
    fit_latent_basis,
    project_to_latent,
)
from spendcast.llm.phrases import PhraseMatcher
from spendcast.llm.sparse import SparseRows, compute_idf
from spendcast.llm.tables import materialize
from spendcast.llm.tasks import map_batches, sum_over_batches
from spendcast.llm.words import tokenize_normalised
from spendcast.operators.frames import small_frame, union_by_name
from spendcast.operators.joins import broadcast_if_small
from spendcast.sources.scratch import checkpoint_dataframe

_LEAKS_SCHEMA = f"{KEY_FIELD}, leak struct<item_id: long, kind: string, overlap: double, near_word: long>"
_COSINE_BATCH_SIZE = 1 << 19
_CLOSING_SHARE, _FEWEST_CLOSING_WORDS = 0.2, 4


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak search settings. Overlap thresholds are fractions of the IDF weight of an item or its answer.

    An item with fewer than ``long_item_words`` words is only matched verbatim, and only if its
    probability under a unigram model of the corpus is at most ``coincidence``.
    Each latent space covers up to ``passages_per_dimension`` times ``rank`` benchmark passages.
    """

    passage_words: int = 32
    rank: int = 128
    latent_cosine: float = 0.5
    exact_cosine: float = 0.25
    copy_overlap: float = 0.7
    paraphrase_overlap: float = 0.45
    answer_overlap: float = 0.6
    excerpt_words: int = 13
    long_item_words: int = 8
    coincidence: float = 1e-12
    shard_bytes: int = 4 << 20
    passages_per_dimension: int = 4


def weighted_lcs_ratio(
    item_terms: np.ndarray, text_terms: np.ndarray, weights: np.ndarray
) -> float:
    """Return the weight of the maximum-weight common subsequence as a fraction of the item's total weight."""
    lcs_weights = np.zeros(len(text_terms) + 1)
    for term in item_terms.tolist():
        match_weights = np.where(
            text_terms == term, lcs_weights[:-1] + weights[term], 0
        )
        lcs_weights[1:] = np.maximum.accumulate(
            np.maximum(lcs_weights[1:], match_weights)
        )
    return min(1.0, lcs_weights[-1] / weights[item_terms].sum(dtype=float))


def _ngrams(terms: np.ndarray, n: int) -> set[bytes]:
    buffer, itemsize = terms.tobytes(), terms.itemsize
    return {
        buffer[start * itemsize : (start + n) * itemsize]
        for start in range(len(terms) - n + 1)
    }


def classify_leak(
    item_terms: np.ndarray,
    n_answer_words: int,
    text_terms: np.ndarray,
    weights: np.ndarray,
    config: LeakSearchConfig,
) -> tuple[float, str] | None:
    """Return ``(overlap, kind)`` if the text leaks the item, else None. The item must end with its answer."""
    in_text = np.zeros(len(weights), bool)
    in_text[text_terms] = True
    shared_terms = item_terms[in_text[item_terms]]
    n = config.excerpt_words
    has_excerpt = len(shared_terms) >= n and not _ngrams(item_terms, n).isdisjoint(
        _ngrams(text_terms, n)
    )
    if (
        not has_excerpt
        and weights[shared_terms].sum()
        < config.paraphrase_overlap * weights[item_terms].sum()
    ):
        return None
    overlap = weighted_lcs_ratio(item_terms, text_terms, weights)
    if overlap >= config.copy_overlap:
        return overlap, "copy"
    has_answer = (
        weighted_lcs_ratio(item_terms[-n_answer_words:], text_terms, weights)
        >= config.answer_overlap
    )
    if overlap >= config.paraphrase_overlap and has_answer:
        return overlap, "paraphrase"
    return (overlap, "excerpt") if has_excerpt else None


@dataclass(frozen=True)
class _BenchmarkShard:
    """A subset of benchmark items, with term IDs concatenated in ``terms``. ID ``n`` is ``vocabulary[n - 1]``.

    A part reuses its parent shard's encoded corpus, with ``renumbered`` mapping the shard's term IDs to its own.
    """

    search: LeakSearchConfig
    item_ids: list[int | None]
    vocabulary: pa.Array
    terms: np.ndarray
    lengths: np.ndarray
    answer_words: np.ndarray
    renumbered: np.ndarray | None = None

    @property
    def n_terms(self) -> int:
        return len(self.vocabulary) + 1

    def encode(self, batch: pa.RecordBatch) -> tuple:
        words = tokenize_normalised(batch["text"])
        term_ids = (
            pc.add(pc.index_in(words.distinct, self.vocabulary), 1)
            .fill_null(UNKNOWN_TERM)
            .to_numpy()
        )
        return batch["key"], to_binary_array(
            term_ids.astype(self.terms.dtype)[words.codes], words.counts
        )

    def decode(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        terms, lengths = from_binary_array(batch["terms"], self.terms.dtype)
        return terms if self.renumbered is None else self.renumbered[terms], lengths

    def overlapping(self, terms: np.ndarray, lengths: np.ndarray) -> Passages:
        window_size = self.search.passage_words
        return split_passages(
            terms, lengths, self.n_terms, window_size, window_size // 2
        )

    def tiling(self, batch: pa.RecordBatch) -> SparseRows:
        """Return term counts for non-overlapping passages, so corpus statistics count each word once."""
        window_size = self.search.passage_words
        return split_passages(
            *self.decode(batch), self.n_terms, window_size, window_size
        ).counts

    def parts(self) -> Iterator[tuple[Self, np.ndarray]]:
        """Yield parts sized for one latent space, each paired with this shard's IDs for the part's terms."""
        n_passages = np.bincount(self.overlapping(self.terms, self.lengths).owners)
        offsets = lengths_to_offsets(self.lengths)
        for item_slice in batch_slices(
            n_passages, self.search.passages_per_dimension * self.search.rank
        ):
            terms = self.terms[offsets[item_slice.start] : offsets[item_slice.stop]]
            term_ids = np.union1d([UNKNOWN_TERM], terms)
            id_map = np.full(self.n_terms, UNKNOWN_TERM, terms.dtype)
            id_map[term_ids] = np.arange(len(term_ids))
            part = replace(
                self,
                item_ids=self.item_ids[item_slice],
                vocabulary=self.vocabulary.take(term_ids[1:] - 1),
                terms=id_map[terms],
                lengths=self.lengths[item_slice],
                answer_words=self.answer_words[item_slice],
                renumbered=id_map,
            )
            yield part, term_ids


class _ShardSearcher:
    """Searches batches of the encoded corpus for leaks, using one shard part and its latent space."""

    def __init__(
        self, shard: _BenchmarkShard, idf: np.ndarray, basis: np.ndarray
    ) -> None:
        self._shard = shard
        self._idf = idf
        self._basis = basis
        self._passages = shard.overlapping(shard.terms, shard.lengths)
        self._vectors = self._passages.counts.weighted(idf)
        self._items = np.split(shard.terms, lengths_to_offsets(shard.lengths)[1:-1])
        is_long = shard.lengths >= shard.search.long_item_words
        self._searched = np.flatnonzero(is_long[self._passages.owners])
        self._directions = project_to_latent(self._vectors, basis)[self._searched]
        inverse_freqs = np.expm1(idf.astype(float)) * shard.search.passage_words
        is_distinctive = (
            np.exp(-segment_sums(np.log(inverse_freqs)[shard.terms], shard.lengths))
            <= shard.search.coincidence
        )
        self._short = PhraseMatcher(
            {
                item: self._items[item]
                for item in np.flatnonzero(is_distinctive & ~is_long).tolist()
            }
        )
        ngram_size = shard.search.excerpt_words
        self._quotations = PhraseMatcher(
            {
                (item, start): self._items[item][start : start + ngram_size]
                for item in np.flatnonzero(is_long).tolist()
                for start in range(max(1, shard.lengths[item] - ngram_size + 1))
            }
        )

    def _candidates(self, vectors: SparseRows) -> Iterator[tuple[int, int]]:
        """Yield (corpus, benchmark) passage index pairs that meet both the latent and exact cosine thresholds."""
        config = self._shard.search
        embeddings = project_to_latent(vectors, self._basis)
        chunk_size = 1 + _COSINE_BATCH_SIZE // (1 + len(self._directions))
        for offset in range(0, len(embeddings), chunk_size):
            cosines = embeddings[offset : offset + chunk_size] @ self._directions.T
            corpus_idx, benchmark_idx = np.divmod(
                np.flatnonzero(cosines >= config.latent_cosine), len(self._directions)
            )
            benchmark_idx = self._searched[benchmark_idx]
            is_similar = (
                vectors.dots(offset + corpus_idx, self._vectors, benchmark_idx)
                >= config.exact_cosine
            )
            yield from zip(
                (offset + corpus_idx[is_similar]).tolist(),
                benchmark_idx[is_similar].tolist(),
            )

    def _meetings(
        self, terms: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(row, doc_start, item, item_start)`` for passage pairs that are similar or share an n-gram."""
        doc_passages = self._shard.overlapping(terms, lengths)
        item_passages = self._passages
        for corpus_idx, benchmark_idx in self._candidates(
            doc_passages.counts.weighted(self._idf)
        ):
            row = int(doc_passages.owners[corpus_idx])
            doc_start = int(doc_passages.starts[corpus_idx])
            yield row, doc_start, int(item_passages.owners[benchmark_idx]), int(
                item_passages.starts[benchmark_idx]
            )
        stride = self._shard.search.passage_words // 2
        for row, (item, item_start), doc_start in self._quotations.places(
            terms, lengths
        ):
            yield row, doc_start - doc_start % stride, item, item_start - item_start % stride

    def leaks(self, batch: pa.RecordBatch) -> tuple:
        """Return row keys and leaks, keeping the highest-overlap match for each (row, item) pair."""
        shard = self._shard
        window_size = self._shard.search.passage_words
        terms, lengths = shard.decode(batch)
        offsets = lengths_to_offsets(lengths)
        best_leaks: dict[tuple[int, int], dict] = {}
        for row, item, doc_start in self._short.places(terms, lengths):
            best_leaks.setdefault(
                (row, item),
                dict(
                    item_id=shard.item_ids[item],
                    kind="copy",
                    overlap=1.0,
                    near_word=doc_start,
                ),
            )
        for row, doc_start, item, item_start in sorted(
            set(self._meetings(terms, lengths))
        ):
            best_overlap = best_leaks.get((row, item), {"overlap": 0})["overlap"]
            if best_overlap == 1:
                continue
            # Allow for a paraphrase up to 50% longer than the item, on either side of the passage.
            span_start = max(0, doc_start - window_size - item_start * 3 // 2)
            span_stop = (
                doc_start + window_size + (shard.lengths[item] - item_start) * 3 // 2
            )
            text_terms = terms[offsets[row] : offsets[row + 1]][span_start:span_stop]
            leak = classify_leak(
                self._items[item],
                shard.answer_words[item],
                text_terms,
                self._idf,
                shard.search,
            )
            if leak and leak[0] > best_overlap:
                overlap, kind = leak
                best_leaks[row, item] = dict(
                    item_id=shard.item_ids[item],
                    kind=kind,
                    overlap=overlap,
                    near_word=doc_start,
                )
        return batch["key"].take(
            pa.array([row for row, _ in best_leaks], pa.int64())
        ), list(best_leaks.values())


def _shard_benchmark(
    benchmark: DataFrame, config: LeakSearchConfig
) -> Iterator[_BenchmarkShard]:
    """Deduplicate the items and yield shards of about ``shard_bytes``, skipping items with no words."""
    answer = (
        sanitize_text("answer")
        if "answer" in benchmark.columns
        else lit("").alias("answer")
    )
    questions = benchmark.select(col("item_id").cast("long"), sanitize_text(), answer)
    items = questions.withColumn("text", concat_ws(" ", "text", "answer")).distinct()
    n_shards = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 0) / config.shard_bytes
    )
    for shard_id in range(n_shards):
        table = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard_id
        ).toArrow()
        table = table.filter(
            tokenize_normalised(table["text"].combine_chunks()).counts > 0
        )
        if table.num_rows:
            table = table.sort_by([(name, "ascending") for name in table.column_names])
            words, answers = (
                tokenize_normalised(table[name].combine_chunks())
                for name in ("text", "answer")
            )
            fallback_lengths = np.maximum(
                np.ceil(_CLOSING_SHARE * words.counts).astype(int),
                _FEWEST_CLOSING_WORDS,
            )
            terms = (words.codes + 1).astype(np.min_scalar_type(len(words.distinct)))
            answer_lengths = np.where(
                answers.counts > 0, answers.counts, fallback_lengths
            )
            yield _BenchmarkShard(
                config,
                table["item_id"].to_pylist(),
                words.distinct,
                terms,
                words.counts,
                answer_lengths,
            )


def _search_shard_part(
    encoded_df: DataFrame,
    part: _BenchmarkShard,
    idf: np.ndarray,
    n_corpus_passages: float,
) -> DataFrame:
    terms_df = encoded_df.select("terms")
    benchmark_counts = part.overlapping(part.terms, part.lengths).counts
    benchmark_weight = max(1.0, n_corpus_passages / len(benchmark_counts.lengths))
    basis = fit_latent_basis(
        terms_df,
        lambda batch: part.tiling(batch).weighted(idf),
        benchmark_counts.weighted(idf),
        benchmark_weight,
        part.search.rank,
    )
    searcher = encoded_df.sparkSession.sparkContext.broadcast(
        _ShardSearcher(part, idf, basis)
    )
    return map_batches(
        encoded_df, lambda batch: searcher.value.leaks(batch), _LEAKS_SCHEMA
    )


def _search_shard(texts_df: DataFrame, shard: _BenchmarkShard) -> list[DataFrame]:
    encoded_df = materialize(
        map_batches(texts_df, shard.encode, f"{KEY_FIELD}, terms binary"),
        "benchmark_terms",
    )
    terms_df = encoded_df.select("terms")
    benchmark_counts = shard.overlapping(shard.terms, shard.lengths).counts
    frequencies = sum_over_batches(
        terms_df, lambda batch: shard.tiling(batch).frequencies(), (shard.n_terms + 1,)
    )
    idf = compute_idf(frequencies + benchmark_counts.frequencies()).astype(np.float32)
    return [
        _search_shard_part(encoded_df, part, idf[term_ids], frequencies[-1])
        for part, term_ids in shard.parts()
    ]


def _find_leaks_by_key(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    texts_df = docs.select(row_key(docs), sanitize_text())
    part_dfs = (
        df
        for shard in _shard_benchmark(benchmark, config)
        for df in _search_shard(texts_df, shard)
    )
    leaks_df = union_by_name(
        [small_frame(docs.sparkSession, [], _LEAKS_SCHEMA), *part_dfs]
    )
    return checkpoint_dataframe(
        leaks_df.groupBy("key").agg(array_sort(collect_set("leak")).alias("leaks"))
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, and its ``leaks`` sorted by ``item_id``.

    ``benchmark`` has an integer ``item_id``, a ``text`` and an optional ``answer``, which defaults
    to the last fifth of the text. Matching ignores case and punctuation. Null or blank items never
    match; see :class:`LeakSearchConfig` for how short items are handled. Null or blank documents
    are never flagged, duplicate rows get identical results, and ties go to the earliest position.
    """
    leaks_df = broadcast_if_small(_find_leaks_by_key(docs, benchmark, config))
    return (
        docs.select(row_key(docs))
        .join(leaks_df, "key", "left")
        .select(
            "key.doc_id",
            col("leaks").isNotNull().alias("contaminated"),
            coalesce("leaks", array()).alias("leaks"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows that :func:`find_leaks` flags as contaminated."""
    contaminated_keys = broadcast_if_small(
        _find_leaks_by_key(docs, benchmark, config).select("key")
    )
    return (
        to_keyed_rows(docs).join(contaminated_keys, "key", "left_anti").select("row.*")
    )
