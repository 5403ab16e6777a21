"""Tests that token IDs read back from token files exactly match the tokenizer output."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from spendcast.llm import queries, simple8b, token_files
from spendcast.llm.token_files import read_tokens, write_tokens
from spendcast.sources.datasets import read_table
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, generate_text

WORD_BPE_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_BPE_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_texts(texts, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 2], "<u4").tobytes() for encoding in encodings]


def reference_bit_pack(values):
    words = []
    while values:
        for selector, (count, width) in enumerate(
            zip(simple8b.SELECTOR_COUNTS.tolist(), simple8b.SELECTOR_WIDTHS)
        ):
            if count <= len(values) and max(values[:count]) < 1 << width:
                words.append(
                    selector << 60
                    | sum(
                        value << slot * width
                        for slot, value in enumerate(values[:count])
                    )
                )
                values = values[count:]
                break
    return words


def stretches_of(run_specs):
    rng = np.random.default_rng(0)
    return np.concatenate(
        [[], *(rng.integers(0, 1 << bits, count) for bits, count in run_specs)]
    ).astype("<u4")


RUNS_STRATEGY = st.lists(
    st.tuples(st.integers(0, 32), st.integers(1, 400)), max_size=12
).map(stretches_of)


@settings(deadline=None, database=None)
@given(RUNS_STRATEGY, st.integers(0, 32))
def test_bit_packing_matches_greedy_reference_and_round_trips(ids, escape_bits):
    assert simple8b.pack(ids, np.array([len(ids)]))[0].tolist() == reference_bit_pack(
        ids.tolist()
    )
    assert np.array_equal(simple8b.decode(simple8b.encode(ids, escape_bits)), ids)


def test_blocks_decode_independently():
    ids = np.append(
        stretches_of([(bits, 700) for bits in range(33)]),
        np.array([32766, 32767, 2**32 - 1], "<u4"),
    )
    encoded = simple8b.encode(ids)
    block_size = simple8b.IDS_PER_BLOCK
    for block in range(len(encoded.word_offsets) - 1):
        assert np.array_equal(
            simple8b.decode(encoded, block, block + 1),
            ids[block * block_size : (block + 1) * block_size],
        )


def test_escaping_rare_large_ids_reduces_encoded_size():
    ids = stretches_of([(4, 10_000)])
    ids[::20] = 60_000
    escaped = simple8b.encode(ids)
    unescaped = simple8b.encode(ids, 32)
    assert len(escaped.words) + len(escaped.escapes) < 0.8 * len(unescaped.words)


def test_token_stream_query_matches_tokenizer(spark, corpus_dir):
    rows = sorted(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    )
    encoded_docs = encode_texts([row.text for row in rows], WORD_BPE_PATH)
    offsets = np.cumsum([0, *(len(encoded) // 4 for encoded in encoded_docs)]).tolist()
    expected = [
        (row.doc_id, offset, len(encoded) // 4, zlib.crc32(encoded))
        for row, offset, encoded in zip(rows, offsets, encoded_docs)
    ]
    assert to_multiset(queries.token_stream(spark, corpus_dir)) == to_multiset(expected)


@pytest.mark.parametrize(
    ("tokenizer_file", "by_word"),
    [(WORD_BPE_PATH, True), (BYTE_BPE_PATH, False)],
    ids=["words", "whole"],
)
@pytest.mark.usefixtures("many_slices")
def test_edge_case_rows_form_contiguous_stream_ordered_by_doc_id(
    spark, awkward, tmp_path, tokenizer_file, by_word
):
    write_tokens(awkward, str(tmp_path / "tokens"), tokenizer_file, 2, by_word)
    actual = read_tokens(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    doc_ids, texts, _ = zip(*EDGE_CASE_ROWS)
    assert to_multiset((row.doc_id, bytes(row.ids)) for row in actual) == to_multiset(
        zip(doc_ids, encode_texts(texts, tokenizer_file))
    )
    assert [row.doc_id for row in actual] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row.start for row in actual] == np.cumsum(
        [0, *(row.n_tokens for row in actual[:-1])]
    ).tolist()


@pytest.mark.usefixtures("many_slices")
def test_duplicate_rows_spread_across_partitions_with_contiguous_offsets(
    spark, tmp_path
):
    duplicates_df = spark.range(0, 4000, numPartitions=8).selectExpr(
        "7 AS doc_id", "'the same' AS text"
    )
    write_tokens(duplicates_df, str(tmp_path / "tokens"), WORD_BPE_PATH, 2)
    assert (
        spark.read.parquet(str(tmp_path / "tokens")).select("part").distinct().count()
        >= 4
    )
    assert sorted(
        row.start for row in read_tokens(spark, str(tmp_path / "tokens")).collect()
    ) == [*range(0, 12_000, 3)]


def test_per_word_encoding_matches_full_text_encoding_on_special_characters(
    spark, tmp_path
):
    fragments = [
        *" \t\n\x0b\x1c\x85\xa0\u2003\u0301\u200dΣİaZ7.'",
        "'s",
        "'ll",
        "<|endoftext|>",
        "<|",
        "한",
        "\u1161",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 30))
        for seed in range(2000)
    ]
    write_tokens(
        documents(spark, enumerate(texts)),
        str(tmp_path / "tokens"),
        WORD_BPE_PATH,
        2,
        by_word=True,
    )
    actual = sorted(read_tokens(spark, str(tmp_path / "tokens")).collect())
    assert [bytes(row.ids) for row in actual] == encode_texts(texts, WORD_BPE_PATH)


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(token_files, "_MEMORY_BYTES", 2000)
    encoder = token_files._CachingEncoder(Path(WORD_BPE_PATH).read_text("utf-8"))
    for seed in range(5):
        texts = pa.array([generate_text(seed, 300), "", generate_text(0, 50)])
        assert all(map(np.array_equal, encoder.by_word(texts), encoder.whole(texts)))


def test_empty_stream_round_trips_and_is_not_overwritten(spark, empty, tmp_path):
    write_tokens(empty, str(tmp_path / "tokens"), WORD_BPE_PATH, 2)
    assert read_tokens(spark, str(tmp_path / "tokens")).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(empty, str(tmp_path / "tokens"), WORD_BPE_PATH, 2)
