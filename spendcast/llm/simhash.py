"""Near-duplicate detection with SimHash (Charikar, 2002), using deletion variants to find candidates.

Fingerprints are split into ``k // 2 + 1`` segments, so two within Hamming distance ``k`` have a
segment that differs in at most one bit. These few long segments are far more selective than the
``k + 1`` short ones that exact matching needs. Segments that differ in one bit share a variant with
a wildcard at that bit, so an equi-join on variants finds the candidates, which are then verified on
the full fingerprints.

Candidates are never capped. Identical fingerprints are deduplicated first. Fingerprints that share
a segment value are hash-partitioned into blocks of bounded size, and each pair of blocks emits a
spanning forest instead of all matching pairs.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    size,
    xxhash64,
)
from xxhash import xxh64_intdigest

from spendcast.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    batch_slices,
    to_list_array,
)
from spendcast.llm.components import EDGE_SCHEMA, UnionFind, find_connected_components
from spendcast.llm.documents import KEY_FIELD, replicate_rows, row_key, sanitize_text
from spendcast.llm.tasks import map_batches
from spendcast.llm.words import split_on_whitespace
from spendcast.operators.joins import salted_join
from spendcast.sources.scratch import checkpoint_dataframe

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_SIZE = 8192
HASH_SEED = 42
_CANDIDATE_BATCH_SIZE = 1 << 19
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)


def fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash fingerprint: the bits set in more than half of its shingle hashes."""
    words, word_counts = split_on_whitespace(pc.ascii_lower(texts))
    joined_bytes = (
        pc.binary_join(to_list_array(words.cast(pa.string()), [len(words)]), " ")
        .cast(pa.binary())[0]
        .as_py()
    )
    word_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
    text_offsets = lengths_to_offsets(word_counts)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_ids = lengths_to_segment_ids(shingle_counts)
    shingle_starts = concat_ranges(text_offsets[:-1], shingle_counts)
    shingle_ends = np.minimum(
        shingle_starts + shingle_words, text_offsets[text_ids + 1]
    )
    byte_spans = zip(
        memoryview(word_offsets[shingle_starts]),
        memoryview(word_offsets[shingle_ends] - 1),
    )
    hashes = np.fromiter(
        (
            xxh64_intdigest(joined_bytes[start:stop], HASH_SEED)
            for start, stop in byte_spans
        ),
        "<u8",
        len(shingle_starts),
    )
    bit_counts = [
        np.bincount(256 * text_ids + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()


def _bitmask(bits: Sequence[int]) -> int:
    return int(np.uint64(sum(1 << int(bit) for bit in bits)).view(np.int64))


def _blocks(
    distinct_df: DataFrame, segments: list[np.ndarray], block_size: int
) -> DataFrame:
    """Group fingerprints into ``members`` by ``segment`` and ``value``, splitting large groups by ``part``."""
    segment_values = array(
        *(col("fingerprint").bitwiseAND(_bitmask(bits)) for bits in segments)
    )
    segments_df = distinct_df.select(
        "fingerprint", posexplode(segment_values).alias("segment", "value")
    )
    sizes_df = (
        segments_df.groupBy("segment", "value")
        .count()
        .withColumn("parts", ceil(col("count") / block_size))
    )
    return (
        salted_join(segments_df, sizes_df, ["segment", "value"], "count")
        .groupBy(
            "segment", "value", pmod(xxhash64("fingerprint"), "parts").alias("part")
        )
        .agg(collect_list("fingerprint").alias("members"))
    )


def _find_candidate_block_pairs(blocks_df: DataFrame) -> DataFrame:
    """Return the ``left`` and ``right`` members of each pair of blocks that share a variant, once per pair.

    A wildcard is encoded as 0. The variants at a segment's 0 bits therefore all equal the segment
    itself, which is indexed once, and only the variants at its 1 bits need to be generated.
    """
    wildcard_masks = lit([0, *(_bitmask([bit]) for bit in range(64))])
    variants_df = (
        blocks_df.select(
            "segment",
            "value",
            "part",
            size("members").alias("size"),
            explode(wildcard_masks).alias("bit"),
        )
        .filter("value & bit = bit")
        .withColumn("variant", expr("value ^ bit"))
    )
    index_df = blocks_df.toDF("segment", "variant", "other_part", "right")
    return (
        variants_df.join(index_df.drop("right"), ["segment", "variant"])
        .filter("bit != 0 OR part < other_part OR (part = other_part AND size > 1)")
        .join(
            blocks_df.withColumnRenamed("members", "left"), ["segment", "value", "part"]
        )
        .join(index_df, ["segment", "variant", "other_part"])
        .select("segment", "left", "right")
    )


def _verify_candidate_pairs(
    block_pairs: pa.RecordBatch, outside: np.ndarray, max_distance: int
) -> tuple:
    """Return a spanning forest of the fingerprints within ``max_distance`` in a batch of block pairs.

    ``outside`` splits the bits outside each segment into ``max_distance + 1`` masks. Near-duplicate
    fingerprints are equal under at least one mask, so a sort-merge join on the masked bits avoids
    most comparisons.
    """
    (left, left_sizes), (right, right_sizes) = from_list_array(
        block_pairs["left"]
    ), from_list_array(block_pairs["right"])
    left_pair_ids = lengths_to_segment_ids(left_sizes)
    right_pair_ids = lengths_to_segment_ids(right_sizes)
    union_find = UnionFind(np.append(left, right))
    for masks in outside[block_pairs["segment"].to_numpy()].T:
        left_keys = (left & masks[left_pair_ids]) * _HASH_MULTIPLIER + left_pair_ids
        right_keys = (right & masks[right_pair_ids]) * _HASH_MULTIPLIER + right_pair_ids
        sort_order = np.argsort(right_keys)
        match_starts = np.searchsorted(right_keys[sort_order], left_keys, "left")
        match_counts = (
            np.searchsorted(right_keys[sort_order], left_keys, "right") - match_starts
        )
        for batch_slice in batch_slices(match_counts, _CANDIDATE_BATCH_SIZE):
            left_idx = batch_slice.start + lengths_to_segment_ids(
                match_counts[batch_slice]
            )
            right_idx = sort_order[
                concat_ranges(match_starts[batch_slice], match_counts[batch_slice])
            ]
            is_near_duplicate = (
                np.bitwise_count((left[left_idx] ^ right[right_idx]).view(np.uint64))
                <= max_distance
            )
            union_find.connect(
                left_idx[is_near_duplicate], len(left) + right_idx[is_near_duplicate]
            )
    return union_find.links()


def cluster_fingerprints(
    distinct_df: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Add a ``root`` to each distinct ``fingerprint``: the smallest fingerprint in its connected component."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    segments = np.array_split(np.arange(64), max_distance // 2 + 1)
    outside_bits = (
        np.array_split(np.setdiff1d(np.arange(64), bits), max_distance + 1)
        for bits in segments
    )
    outside_masks = np.array(
        [[_bitmask(bits) for bits in bit_groups] for bit_groups in outside_bits],
        np.int64,
    )
    block_pairs_df = _find_candidate_block_pairs(
        checkpoint_dataframe(_blocks(distinct_df, segments, block_size))
    )
    edges_df = map_batches(
        block_pairs_df,
        partial(
            _verify_candidate_pairs, outside=outside_masks, max_distance=max_distance
        ),
        EDGE_SCHEMA,
    )
    # Checkpoint the edges: a retry may emit a different spanning forest, and mixing parts of two can split a component.
    roots_df = find_connected_components(
        checkpoint_dataframe(edges_df)
    ).withColumnRenamed("node", "fingerprint")
    return distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def _fingerprint_documents(docs_df: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    return checkpoint_dataframe(
        map_batches(
            docs_df.select(row_key(docs_df), sanitize_text()),
            lambda batch: (batch["key"], fingerprints(batch["text"], shingle_words)),
            f"{KEY_FIELD}, fingerprint long",
        )
    )


def _build_fingerprint_clusters(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum row key (``first``), row count (``copies``) and ``root``."""
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("key").alias("first"), count("*").alias("copies")
    )
    return cluster_fingerprints(checkpoint_dataframe(distinct_df), max_distance)


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a long), ``component_id`` and ``component_size``.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. A null or blank text has fingerprint 0, which is
    matched like any other, and tied bits resolve to 0. A component contains all transitively matched
    rows and is identified by its smallest ``doc_id``, or null if it has none. Duplicate rows are
    counted separately.
    """
    fingerprints_df = _fingerprint_documents(docs_df, shingle_words)
    clusters_df = checkpoint_dataframe(
        _build_fingerprint_clusters(fingerprints_df, max_distance)
    )
    components_df = clusters_df.groupBy("root").agg(
        F.min("first.doc_id").alias("component_id"),
        F.sum("copies").alias("component_size"),
        count("*").alias("fingerprints"),
    )
    fingerprint_components_df = checkpoint_dataframe(
        salted_join(clusters_df.drop("first"), components_df, ["root"], "fingerprints")
    )
    doc_components_df = salted_join(
        fingerprints_df, fingerprint_components_df, ["fingerprint"], "copies"
    )
    return doc_components_df.select(
        "key.doc_id", "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component: the one with the smallest ``doc_id`` (nulls last, ties broken by hash)."""
    clusters_df = _build_fingerprint_clusters(
        _fingerprint_documents(docs_df, shingle_words), max_distance
    )
    representatives_df = clusters_df.groupBy("root").agg(F.min("first").alias("key"))
    return replicate_rows(
        docs_df, representatives_df.select("key", lit(1).alias("copies"))
    )
