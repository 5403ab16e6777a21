"""Write a corpus as a single stream of Simple-8b encoded token ids, and read it back.

The stream is a directory of Parquet files, so Spark commits it safely on any file system. Each row
is a frame of complete documents: their ``doc_ids`` and ``lengths``, plus the four arrays of
:class:`~spendcast.llm.simple8b.EncodedStreams` as bytes. A frame holds ``n_tokens`` ids and starts
at ``offset`` within its partition (``part``). Partitions are concatenated in ascending order.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from spendcast.llm import simple8b
from spendcast.llm.arrays import (
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    segment_sums,
    to_binary_array,
)
from spendcast.llm.documents import document_id, sanitize_text
from spendcast.llm.tasks import map_partitions
from spendcast.llm.words import tokenize_whitespace

FRAME_SCHEMA = (
    "part int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "words binary, word_offsets binary, escapes binary, escape_offsets binary"
)
# Frames are large, so the Parquet writer must check its buffer size after every row.
_WRITER_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}
_TEXT_BYTES_PER_FRAME = 4 << 20
_MEMORY = pa.schema({"word": pa.string(), "ids": pa.binary()})
_MEMORY_BYTES = 64 << 20
_WORDS_PER_CALL = 32


class _CachingEncoder:
    """Tokenizer wrapper with a size-bounded cache of token ids per word."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.RecordBatch.from_pylist([], _MEMORY)

    def _ids_of_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``words`` and the token count per word.

        Batching words into one tokenizer call halves the cost. Character offsets map tokens back to words.
        """
        ids: list[int] = []
        token_offsets: list[int] = []
        word_offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64) + 1)
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            line, base_offset = " ".join(
                words[batch_start : batch_start + _WORDS_PER_CALL]
            ), int(word_offsets[batch_start])
            encoding = self._tokenizer.encode(line, add_special_tokens=False)
            ids += encoding.ids
            token_offsets += [base_offset + start for start, _ in encoding.offsets]
        return np.array(ids, "<u4"), np.diff(
            np.searchsorted(np.array(token_offsets, np.int64), word_offsets)
        )

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``texts`` and the token count per text."""
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return from_list_array(
            pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        )

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode like :meth:`whole`, but word by word, calling the tokenizer only on cache misses."""
        # Evict the newer half of the cache, since frequent words tend to be seen first.
        while self._known.nbytes > _MEMORY_BYTES:
            self._known = self._known[: len(self._known) // 2]
        words = tokenize_whitespace(texts.cast(pa.string()))
        vocab_indices = (
            pc.index_in(self._known["word"], words.distinct).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.distinct), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        new_words = words.distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(new_words))
        new_ids = to_binary_array(
            *self._ids_of_words(new_words.to_numpy(zero_copy_only=False).tolist())
        )
        self._known = pa.concat_batches(
            [self._known, pa.record_batch([new_words, new_ids], schema=_MEMORY)]
        )
        ids, tokens_per_word = from_binary_array(
            self._known["ids"].take(cache_indices).take(words.codes), "<u4"
        )
        return ids, segment_sums(tokens_per_word, words.counts)


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_json: str) -> _CachingEncoder:
    """Return the encoder shared by all tasks on this Python worker."""
    return _CachingEncoder(tokenizer_json)


def write_tokens(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, by_word: bool = False
) -> None:
    """Encode every text without special tokens, append ``end_id``, and write a new stream at ``path``.

    Documents are sorted by ascending ``doc_id``, nulls last, with ties broken by a hash of the
    text. Duplicate rows are preserved. A null or blank text is encoded as ``end_id`` alone.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the driver. Set ``by_word`` only if the
    tokenizer discards whitespace and encodes each word independently; it then produces the same
    ids several times faster.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        offset = 0
        for batch in batches:
            encoder = _get_encoder(tokenizer_broadcast.value)
            ids, lengths = (
                encoder.by_word(batch["text"])
                if by_word
                else encoder.whole(batch["text"])
            )
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            encoded = (array.tobytes() for array in simple8b.encode(ids))
            frame = (
                batch["part"][0].as_py(),
                offset,
                len(ids),
                batch["doc_id"].to_pylist(),
                lengths + 1,
                *encoded,
            )
            yield [[field] for field in frame]
            offset += len(ids)

    # Salt with the source partition id to avoid skew from duplicate rows. Unlike row order, it is stable on retry.
    sort_keys = asc_nulls_last("doc_id"), xxhash64("text"), "origin"
    salted_df = docs.select(
        document_id(), sanitize_text(), spark_partition_id().alias("origin")
    )
    sorted_df = salted_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    partitioned_df = sorted_df.select(
        "doc_id", "text", spark_partition_id().alias("part")
    )
    map_partitions(
        partitioned_df, encode_partition, FRAME_SCHEMA, _TEXT_BYTES_PER_FRAME
    ).write.options(**_WRITER_OPTIONS).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers; decode it with ``numpy.frombuffer(ids, "<u4")``.
    """
    frames_df = spark.read.schema(FRAME_SCHEMA).parquet(path)
    partition_sizes = dict(sorted(frames_df.groupBy("part").sum("n_tokens").collect()))
    partition_offsets = spark.sparkContext.broadcast(
        dict(zip(partition_sizes, accumulate(partition_sizes.values(), initial=0)))
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for frame in (frame for batch in batches for frame in batch.to_pylist()):
            encoded = simple8b.EncodedStreams(
                *(
                    np.frombuffer(frame[name], "<u8")
                    for name in simple8b.EncodedStreams._fields
                )
            )
            lengths = np.array(frame["lengths"])
            starts = (
                partition_offsets.value[frame["part"]]
                + frame["offset"]
                + lengths_to_offsets(lengths)[:-1]
            )
            yield frame["doc_ids"], starts, lengths, to_binary_array(
                simple8b.decode(encoded), lengths
            )

    return map_partitions(
        frames_df,
        decode_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )
