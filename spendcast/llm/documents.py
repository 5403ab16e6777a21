"""Shared document columns, and the row key used to join operator results back to their source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    xxhash64,
)

from spendcast.functions.names import named

_KEY_TYPE = "struct<anonymous: boolean, doc_id: long, content: long>"
KEY_FIELD = f"key {_KEY_TYPE}"


def document_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def sanitize_text(column: str = "text") -> Column:
    """Return the text column with invalid UTF-8 replaced and nulls converted to empty strings."""
    return coalesce(make_valid_utf8(named(column).cast("string")), lit("")).alias(
        column
    )


def row_key(docs: DataFrame) -> Column:
    """Build a ``key`` column that is stable across scans and shared only by exact duplicate rows.

    Keys sort by ``doc_id``, nulls last, and expose the ID as ``key.doc_id``.
    """
    hash_inputs = [
        expr
        for name in docs.columns
        for expr in (named(name).cast("string"), named(name).isNull())
    ]
    fields = (
        col("doc_id").isNull().alias("anonymous"),
        document_id(),
        xxhash64(*hash_inputs).alias("content"),
    )
    # Cast so both sides of a join have the same key type and can reuse an existing partitioning by key.
    return struct(*fields).cast(_KEY_TYPE).alias("key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``key`` and a ``row`` struct that nests the original columns to avoid name collisions."""
    return docs.select(row_key(docs), struct("*").alias("row"))


def replicate_rows(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Return each row of ``docs`` whose ``key`` is in ``copy_counts`` exactly ``copies`` times."""
    selected_df = to_keyed_rows(docs).dropDuplicates(["key"]).join(copy_counts, "key")
    return selected_df.select("row", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )
