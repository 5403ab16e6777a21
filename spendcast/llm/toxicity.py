"""Toxicity scoring with k-nearest neighbours over labelled examples, using exact TF-IDF cosine similarity.

Abuse is often a few words in a long text, so neighbours over the full vocabulary would only match
on topic. Vectors are therefore restricted to terms chosen by supervised feature selection (Yang and
Pedersen, 1997). A term is a normalised word or a prefix stem, which generalises to unseen
inflections. An extra pooled term represents the whole text, so that a long text with an isolated
match stays close to non-toxic examples.

The examples are a bounded sample of the labelled rows, and their index is broadcast to the executors.
Document frequencies are computed over the full corpus, and scoring requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    greatest,
    lit,
    ln,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from spendcast.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    to_list_array,
)
from spendcast.llm.block_max import BlockMaxIndex
from spendcast.llm.documents import document_id, sanitize_text
from spendcast.llm.sparse import SparseRows, compute_idf
from spendcast.llm.tasks import (
    map_batches,
    iter_batches,
    sum_over_batches,
    ship_library,
)
from spendcast.llm.words import TokenizedTexts, tokenize_normalised
from spendcast.sources.scratch import checkpoint_dataframe

MAX_EXAMPLES = 40_000
NUM_NEIGHBOURS = 9
THRESHOLD = 0.5
_STEM_LENGTHS = (4, 6)
_PASSAGE_WORDS = 400
_SHINGLE_WORDS, _SKETCHES = 5, 3
# Log-likelihood ratio threshold, corresponding to p < 0.002 if occurrences are independent.
_MIN_EVIDENCE = 6.0
_USES_PER_EXAMPLE = 3
_TOP_TERMS_PER_EXAMPLE = 8
# Added to every distance so that an exact match does not dominate the weighted vote.
_DISTANCE_FLOOR = 0.1


def _expand_with_stems(words: TokenizedTexts) -> pa.Array:
    """Return the distinct words followed by their stems of each length, with null where a word is too short."""
    vocabulary = words.distinct.cast(pa.string())
    lengths = pc.utf8_length(vocabulary)
    stems = (
        pc.if_else(
            pc.greater(lengths, length),
            pc.utf8_slice_codeunits(vocabulary, 0, length),
            None,
        )
        for length in _STEM_LENGTHS
    )
    return pa.concat_arrays(
        [vocabulary, *(pc.binary_join_element_wise(stem, "*", "") for stem in stems)]
    )


def _count_word_terms(
    words: TokenizedTexts, terms: pa.Array
) -> tuple[SparseRows, np.ndarray]:
    """Return the term counts per text and the positions of the words that match any term."""
    term_ids = pc.index_in(_expand_with_stems(words), terms).fill_null(-1).to_numpy()
    term_ids_by_word = term_ids.reshape(1 + len(_STEM_LENGTHS), len(words.distinct))
    match_positions = np.flatnonzero((term_ids_by_word >= 0).any(axis=0)[words.codes])
    matches = term_ids_by_word[:, words.codes[match_positions]]
    text_ids = np.broadcast_to(
        lengths_to_segment_ids(words.counts)[match_positions], matches.shape
    )
    return (
        SparseRows.counting(
            text_ids[matches >= 0],
            matches[matches >= 0],
            (len(words.counts), len(terms)),
        ),
        match_positions,
    )


def count_terms(texts: pa.Array, terms: pa.Array) -> SparseRows:
    """Count the occurrences of each of ``terms`` in each text."""
    return _count_word_terms(tokenize_normalised(texts), terms)[0]


def _pooled_counts(words: TokenizedTexts, match_positions: np.ndarray) -> np.ndarray:
    """Return each text's pooled term count: the square root of its word count, like a full-vocabulary L2 norm.

    The value is capped so that a text's match density equals that of its densest passage. Otherwise
    a long text would dilute a cluster of toxic words.
    """
    text_ids = lengths_to_segment_ids(words.counts)[match_positions]
    padded_positions = match_positions + _PASSAGE_WORDS * text_ids
    max_passage_matches = np.ones(len(words.counts))
    np.maximum.at(
        max_passage_matches,
        text_ids,
        np.searchsorted(padded_positions, padded_positions + _PASSAGE_WORDS)
        - np.arange(len(padded_positions)),
    )
    effective_passages = (
        np.maximum(np.bincount(text_ids, minlength=len(max_passage_matches)), 1)
        / max_passage_matches
    )
    return np.minimum(
        np.sqrt(words.counts + 1), np.sqrt(_PASSAGE_WORDS) * effective_passages
    )


def vectorize_texts(texts: pa.Array, terms: pa.Array, idf: np.ndarray) -> SparseRows:
    """Return L2-normalised TF-IDF vectors over ``terms``, with the pooled term as the last dimension."""
    words = tokenize_normalised(texts)
    term_counts, match_positions = _count_word_terms(words, terms)
    row_ends = np.cumsum(term_counts.lengths)
    counts = np.insert(
        term_counts.values.astype(float),
        row_ends,
        _pooled_counts(words, match_positions),
    )
    return SparseRows(
        np.insert(term_counts.columns, row_ends, len(terms)),
        counts,
        term_counts.lengths + 1,
        len(idf),
    ).weighted(idf)


def _iter_vectors(vectors: SparseRows) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start, stop in pairwise(lengths_to_offsets(vectors.lengths).tolist()):
        yield vectors.columns[start:stop], vectors.values[start:stop]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class ToxicityModel:
    """Selected terms, IDF weights, indexed examples and the linear calibration from votes to log odds.

    Examples with identical vectors share one index entry, with their minimum id, mean label and count (``copies``).
    """

    terms: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    copies: np.ndarray
    slope: float = 0.0
    intercept: float = -np.inf

    def vote(
        self, neighbours: np.ndarray, cosines: np.ndarray, without: int = -1
    ) -> float:
        """Return the mean label of the nearest examples, weighted by inverse squared distance.

        ``without`` excludes one copy of that index entry, for leave-one-out scoring.
        """
        vote_counts = np.diff(
            np.minimum(
                lengths_to_offsets(self.copies[neighbours] - (neighbours == without)),
                NUM_NEIGHBOURS,
            )
        )
        weights = vote_counts / (1 - cosines + _DISTANCE_FLOOR) ** 2
        return (
            float(weights @ self.labels[neighbours] / weights.sum())
            if vote_counts.any()
            else 0.0
        )

    def _assess(self, texts: pa.Array) -> pa.StructArray:
        vectors = vectorize_texts(texts, self.terms, self.idf)
        results, cache = [], {}
        for term_ids, weights in _iter_vectors(vectors):
            if (key := term_ids.tobytes() + weights.tobytes()) not in cache:
                nearest = self.index.nearest(term_ids, weights, NUM_NEIGHBOURS)
                cache[key] = self.vote(*nearest), *nearest
            results.append(cache[key])
        votes, neighbours, cosines = zip(*results)
        neighbour_counts = list(map(len, neighbours))
        neighbours = np.concatenate(neighbours)
        neighbour_structs = pa.StructArray.from_arrays(
            [
                self.example_ids[neighbours],
                self.copies[neighbours],
                self.labels[neighbours],
                np.concatenate(cosines),
            ],
            ["example_id", "copies", "toxic", "cosine"],
        )
        return pa.StructArray.from_arrays(
            [
                _sigmoid(self.slope * np.array(votes) + self.intercept),
                to_list_array(
                    self.terms.take(vectors.columns[vectors.columns < len(self.terms)]),
                    vectors.lengths - 1,
                ),
                to_list_array(neighbour_structs, neighbour_counts),
            ],
            ["score", "terms", "neighbours"],
        )

    def assessment(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct column of the text's ``score``, matched ``terms`` and ``neighbours``, nearest first.

        All texts with no matching term, including null and blank ones, get the same score. Ties
        between neighbours are broken deterministically.
        """
        ship_library(spark)
        model_broadcast = spark.sparkContext.broadcast(self)
        neighbours_type = "array<struct<example_id: long, copies: long, toxic: double, cosine: double>>"

        @arrow_udf(f"score double, terms array<string>, neighbours {neighbours_type}")
        def assess(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [model_broadcast.value._assess(batch) for batch in iter_batches(texts)]
            )

        return assess(text)


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates, keeping the lowest ``doc_id`` per label and MinHash value for each hash seed in turn.

    Near-duplicates of one toxic text would otherwise make all of its words appear significant.
    """

    def min_hash(seed: int) -> Column:
        return array_min(
            transform("shingles", lambda shingle: xxhash64(lit(seed), shingle))
        )

    shingle_starts = sequence(
        lit(1), greatest(size("words") - _SHINGLE_WORDS + 1, lit(1))
    )
    signatures_df = (
        examples.withColumn("words", split("text", " "))
        .withColumn(
            "shingles",
            transform(
                shingle_starts,
                lambda start: xxhash64(F.slice("words", start, _SHINGLE_WORDS)),
            ),
        )
        .select(
            "doc_id", "toxic", array(*map(min_hash, range(_SKETCHES))).alias("sketch")
        )
    )
    for hash_index in range(_SKETCHES):
        buckets = signatures_df.groupBy("toxic", col("sketch")[hash_index])
        signatures_df = buckets.agg(
            F.min(struct("doc_id", "sketch")).alias("first")
        ).select("toxic", "first.*")
    return examples.join(
        broadcast(checkpoint_dataframe(signatures_df.select("doc_id").distinct())),
        "doc_id",
        "left_semi",
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled ids by hash and return their deduplicated texts with mean labels."""
    valid_labels_df = labels.select(document_id(), col("toxic").cast("double")).filter(
        col("toxic").isin(0, 1)
    )
    mean_labels_df = valid_labels_df.groupBy("doc_id").agg(avg("toxic").alias("toxic"))
    matched_df = mean_labels_df.join(docs.select(document_id()).distinct(), "doc_id")
    sampled_df = matched_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts_df = docs.select(document_id(), sanitize_text()).join(
        broadcast(sampled_df), "doc_id"
    )
    distinct_df = texts_df.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), avg("toxic").alias("toxic")
    )
    return _deduplicate_examples(checkpoint_dataframe(distinct_df))


def _find_candidate_terms(examples: DataFrame) -> pa.Array:
    """Return terms associated with the toxic label, sorted by descending smoothed precision.

    A term must occur mostly in toxic examples, significantly above the base rate, and in at least two of them.
    """

    def compute_term_stats(batch: pa.RecordBatch) -> tuple:
        words = tokenize_normalised(batch["text"])
        terms = pc.unique(_expand_with_stems(words).drop_null())
        counts, _ = _count_word_terms(words, terms)
        labels = np.repeat(batch["toxic"].to_numpy(), counts.lengths)
        capped_counts = np.minimum(counts.values, _USES_PER_EXAMPLE)
        return terms, *(
            np.bincount(counts.columns, weights, len(terms))
            for weights in (capped_counts, capped_counts * labels, labels)
        )

    base_rate = examples.agg(
        (zeroifnull(F.sum("toxic")) + 1) / (count("*") + 2)
    ).first()[0]
    total_count = F.sum("seen")
    toxic_count = F.sum("toxic")
    toxic_rate = toxic_count / total_count
    log_likelihood_ratio = toxic_count * ln(toxic_rate / base_rate) + zeroifnull(
        (total_count - toxic_count) * ln((1 - toxic_rate) / (1 - base_rate))
    )
    is_significant = (
        (toxic_rate > max(base_rate, 0.5))
        & (log_likelihood_ratio >= _MIN_EVIDENCE)
        & (F.sum("witnesses") >= 2)
    )
    candidates_df = (
        map_batches(
            examples,
            compute_term_stats,
            "term string, seen double, toxic double, witnesses double",
        )
        .groupBy("term")
        .agg(
            is_significant.alias("is_telling"),
            (toxic_count / (total_count + 4)).alias("sureness"),
        )
        .filter("is_telling")
    )
    ranked = (
        candidates_df.select("term", "sureness")
        .toArrow()
        .sort_by([("sureness", "descending"), ("term", "ascending")])
    )
    return ranked["term"].combine_chunks().cast(pa.string())


def _select_terms(examples: DataFrame) -> pa.Array:
    """Return the union of each toxic example's top-ranked candidate terms.

    Harmless words that only co-occur with abusive ones rarely rank that high.
    """
    candidates = _find_candidate_terms(examples)

    def count_top_terms(batch: pa.RecordBatch) -> np.ndarray:
        counts = count_terms(batch["text"], candidates)
        top_indices = concat_ranges(
            lengths_to_offsets(counts.lengths)[:-1],
            np.minimum(counts.lengths, _TOP_TERMS_PER_EXAMPLE),
        )
        return np.bincount(counts.columns[top_indices], minlength=len(candidates))

    selection_counts = sum_over_batches(
        examples.filter("toxic >= 0.5"), count_top_terms, (len(candidates),)
    )
    return candidates.take(
        np.argsort(-selection_counts, kind="stable")[
            : np.count_nonzero(selection_counts)
        ]
    )


def _calibrate(model: ToxicityModel, vectors: SparseRows) -> ToxicityModel:
    """Calibrate scores by Platt scaling (Platt, 1999) on the examples' leave-one-out votes."""
    search_results = (
        model.index.nearest(*vector, NUM_NEIGHBOURS + 1)
        for vector in _iter_vectors(vectors)
    )
    votes = [
        model.vote(*nearest, without=entry)
        for entry, nearest in enumerate(search_results)
    ]
    counts = model.copies
    toxic_counts = model.copies * model.labels
    n_examples = counts.sum()
    n_toxic = toxic_counts.sum()
    smoothed_targets = toxic_counts * (n_toxic + 1) / (n_toxic + 2) + (
        counts - toxic_counts
    ) / (n_examples - n_toxic + 2)
    inputs = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = _sigmoid(inputs @ coefficients)
        hessian = (
            inputs.T * (counts * probabilities * (1 - probabilities))
        ) @ inputs + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, inputs.T @ (smoothed_targets - counts * probabilities)
        )
    return replace(model, slope=coefficients[0], intercept=coefficients[1])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on a sample of at most ``max_examples`` ``docs`` whose ``toxic`` value in ``labels`` is 0 or 1.

    Other label values, and labels with a null or unknown ``doc_id``, are ignored. Duplicate labels and
    identical texts are averaged into one example, and near-duplicates are dropped. If there are no
    toxic examples, the model scores every text 0.
    """
    examples = _sample_examples(docs, labels, max_examples)
    terms = _select_terms(examples)
    doc_frequencies = sum_over_batches(
        docs.select(sanitize_text()),
        lambda batch: count_terms(batch["text"], terms).frequencies(),
        (len(terms) + 1,),
    )
    # The pooled term occurs in every document.
    idf = compute_idf(np.append(doc_frequencies, doc_frequencies[-1]))

    def vectorize_batch(batch: pa.RecordBatch) -> tuple:
        tfidf = vectorize_texts(batch["text"], terms, idf)
        return (
            batch["doc_id"],
            batch["toxic"],
            to_list_array(tfidf.columns, tfidf.lengths),
            to_list_array(tfidf.values, tfidf.lengths),
        )

    entries = (
        map_batches(
            examples,
            vectorize_batch,
            "doc_id long, toxic double, terms array<long>, weights array<double>",
        )
        .groupBy("terms", "weights")
        .agg(F.min("doc_id"), avg("toxic"), count("*"))
        # Sort so that similar examples share index blocks, which keeps the block-max bounds tight.
        .orderBy("terms", "weights")
        .limit(max_examples)
        .toArrow()
    )
    term_lists, weight_lists, *metadata_columns = (
        column.combine_chunks() for column in entries.columns
    )
    vectors = SparseRows(
        from_list_array(term_lists)[0], *from_list_array(weight_lists), len(idf)
    )
    model = ToxicityModel(
        terms,
        idf,
        BlockMaxIndex(vectors),
        *(column.to_numpy() for column in metadata_columns),
    )
    return _calibrate(model, vectors) if model.labels.any() else model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and the :meth:`ToxicityModel.assessment` fields, computed from its text only."""
    scored_df = docs.select(
        document_id(),
        model.assessment(docs.sparkSession, sanitize_text()).alias("assessment"),
    )
    return scored_df.select("doc_id", "assessment.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``."""
    return docs.filter(
        model.assessment(docs.sparkSession, sanitize_text())["score"] < threshold
    )
