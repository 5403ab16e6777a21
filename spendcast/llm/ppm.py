"""A pretrained byte-level PPM model (Cleary and Witten, 1984), with escape method C and exclusion.

The context trie is stored as one DataFrame per depth. A *gram* is a context followed by a byte,
packed into a long with that byte least significant: ``gram >> 8`` is its context, and dropping its
most significant byte leads to the parent node. A node has at most 256 bytes and 256 children, so no
grouping or join key can be hot, and the trie is never collected, however large it grows.

A context with ``n`` observations of ``d`` distinct bytes assigns probability ``c / (n + d)`` to a byte
seen ``c`` times, and escapes to its parent with probability ``d / (n + d)``. The parent then excludes
the bytes that the context could have predicted by subtracting their counts from its own total. An
escape from the root falls back to a uniform distribution over the bytes not yet excluded.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log10, shiftright, when

from spendcast.llm.arrays import from_binary_array, lengths_to_offsets

MAX_ORDER = 6
ALPHABET_SIZE = 256
# This byte never occurs in valid UTF-8. It pads the contexts at the start of a text and marks its end.
BOUNDARY = b"\xff"


def grams_of(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the full-order gram for every byte and end marker, and the number of grams per text."""
    padded = pc.binary_join_element_wise(
        BOUNDARY * order, texts.cast(pa.binary()), BOUNDARY, b""
    )
    content, lengths = from_binary_array(padded, "u1")
    windows = np.ndarray(
        len(content), ">u8", np.append(content, np.zeros(8, np.uint8)), strides=1
    )
    within_text = np.ones(len(content), bool)
    within_text[lengths_to_offsets(lengths)[1:, None] - 1 - np.arange(order)] = False
    return (windows >> (8 * (7 - order))).view(np.int64)[within_text], lengths - order


def _last_bytes(n_bytes: int) -> Column:
    return col("gram").bitwiseAND((1 << 8 * n_bytes) - 1)


def _predicted(
    level: DataFrame, parent_level: DataFrame | None, depth: int
) -> DataFrame:
    """Add each gram's ``log10p`` when coding starts at its node, and that node's ``total`` including escape counts."""
    if parent_level is None:
        uniform = {
            "parent_count": 1,
            "parent_total": ALPHABET_SIZE,
            "parent_log10p": -float(np.log10(ALPHABET_SIZE)),
        }
        with_parent = level.withColumns(
            {name: lit(value) for name, value in uniform.items()}
        )
    else:
        parent_stats = parent_level.select(
            *(
                col(name).alias(f"parent_{name}")
                for name in ("gram", "count", "total", "log10p")
            )
        )
        with_parent = level.withColumn("parent_gram", _last_bytes(depth)).join(
            parent_stats, "parent_gram"
        )
    context_window = Window.partitionBy(shiftright("gram", 8))
    is_seen = col("count") > 0
    n_distinct = count_if(is_seen).over(context_window)
    total = F.sum("count").over(context_window) + n_distinct
    excluded_count = F.sum(when(is_seen, col("parent_count"))).over(context_window)
    escape_log10p = log10(n_distinct / total) + log10(
        col("parent_total") / (col("parent_total") - excluded_count)
    )
    log10p = when(is_seen, log10(col("count") / total)).otherwise(
        when(n_distinct > 0, escape_log10p).otherwise(0.0) + col("parent_log10p")
    )
    return with_parent.select(
        *level.columns, total.alias("total"), log10p.alias("log10p")
    )


def with_probabilities(grams: DataFrame, order: int) -> DataFrame:
    """Add ``log10p`` to distinct full-order ``gram`` rows, given each one's training ``count`` (0 if unseen)."""
    levels = [grams]
    for depth in range(order, 0, -1):
        levels.append(
            levels[-1]
            .groupBy(_last_bytes(depth).alias("gram"))
            .agg(F.sum("count").alias("count"))
        )
    scored_level = None
    for depth, level in enumerate(reversed(levels)):
        scored_level = _predicted(level, scored_level, depth)
    return scored_level.drop("total")
