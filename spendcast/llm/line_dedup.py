"""Deduplicate repeated runs of lines using a suffix array over line ids, keeping the first occurrence.

A unique line cannot be part of a repeat, so unique lines split the documents into *spans* of
repeated lines. Identical spans are added to the suffix array only once, which keeps it small relative
to the corpus however many duplicates a document has. Texts are shuffled once, to join the runs to delete.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_max,
    array_min,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    zip_with,
)

from spendcast.llm.documents import document_id, row_key, sanitize_text
from spendcast.llm.suffix_array import (
    SLICE_ROWS,
    find_longest_repeats,
    build_suffix_array,
)
from spendcast.llm.tables import with_offsets
from spendcast.operators.joins import salted_join
from spendcast.sources.scratch import checkpoint_dataframe

MIN_CHARS = 1
_INLINE_WHITESPACE = " \t\x0b\x0c\r"


def _digest(content: Column) -> Column:
    """Return a 128-bit MD5 digest, wide enough to make accidental collisions negligible over a trillion lines."""
    return unhex(md5(content))


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank line: ``key``, ``place`` (non-blank index), ``number``, ``digest`` and ``chars``."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        return struct(
            line_number.alias("number"),
            _digest(line).alias("digest"),
            length(line).alias("chars"),
        )

    trimmed = transform(
        split("text", "\n"), lambda line: btrim(line, lit(_INLINE_WHITESPACE))
    )
    lines = F.filter(transform(trimmed, to_line_struct), lambda line: line["chars"] > 0)
    documents = checkpoint_dataframe(
        texts.select("key", lines.alias("lines")).dropDuplicates(["key"])
    )
    return documents.select("key", posexplode("lines").alias("place", "line")).select(
        "key", "place", "line.*"
    )


def _find_repeated_spans(lines: DataFrame, min_chars: int) -> DataFrame:
    """Return repeated-line spans of at least ``min_chars``: location (``found``), ``lines`` and ``content`` digest."""
    repeated_lines = lines.groupBy("digest").count().filter("count > 1")
    repeated_lines = checkpoint_dataframe(
        repeated_lines.withColumn("symbol", monotonically_increasing_id())
    )
    span_id = col("place") - row_number().over(
        Window.partitionBy("key").orderBy("place")
    )
    spans = (
        salted_join(lines, repeated_lines, ["digest"], "count")
        .withColumn("stretch", span_id)
        .groupBy("key", "stretch")
        .agg(
            sort_array(collect_list(struct("number", "symbol", "chars"))).alias(
                "lines"
            ),
            F.sum("chars"),
        )
        .filter(col("sum(chars)") >= min_chars)
    )
    content_digest = _digest(col("lines.symbol").cast("string")).alias("content")
    return checkpoint_dataframe(
        spans.select(struct("key", "stretch").alias("found"), "lines", content_digest)
    )


def _find_repeats_within_spans(
    distinct_spans: DataFrame, min_chars: int, slice_rows: int
) -> DataFrame:
    """Return the ``key``, ``first`` and ``last`` line of each maximal run in the spans that also occurs earlier."""
    offset_spans = checkpoint_dataframe(
        with_offsets(distinct_spans, ["found"], start=size("lines"))
    )
    symbols = offset_spans.select(
        "found.key",
        "start",
        (col("start") + size("lines")).alias("end"),
        posexplode("lines").alias("offset", "line"),
    ).select("key", (col("start") + col("offset")).alias("position"), "end", "line.*")
    repeats = find_longest_repeats(
        build_suffix_array(symbols.select("position", "end", "symbol")), slice_rows
    )
    # Keep only the longest run ending on each line, since it contains the shorter ones.
    maximal_repeats = (
        repeats.filter("length > 0")
        .groupBy((col("position") + col("length") - 1).alias("closing"))
        .agg(F.min("position").alias("opening"))
    )
    cumulative = symbols.withColumn(
        "through", F.sum("chars").over(Window.partitionBy("end").orderBy("position"))
    )
    run_starts = cumulative.selectExpr(
        "position AS opening", "key", "number AS first", "through - chars AS before"
    )
    run_ends = cumulative.selectExpr("position AS closing", "number AS last", "through")
    runs = maximal_repeats.join(run_ends, "closing").join(run_starts, "opening")
    return runs.filter(col("through") - col("before") >= min_chars).select(
        "key", "first", "last"
    )


def _find_runs_to_delete(
    texts: DataFrame, min_chars: int, slice_rows: int
) -> DataFrame:
    """Return the sorted ``runs`` of lines to delete for each ``key``, merging overlapping and adjacent runs."""
    spans = _find_repeated_spans(_explode_lines(texts), min_chars)
    span_groups = spans.groupBy("content").agg(
        F.min("found").alias("original"), count("*").alias("copies")
    )
    joined = checkpoint_dataframe(
        salted_join(spans, span_groups, ["content"], "copies")
    )
    duplicate_spans = joined.filter("found != original").select(
        "found.key",
        array_min("lines.number").alias("first"),
        array_max("lines.number").alias("last"),
    )
    inner_repeats = _find_repeats_within_spans(
        joined.filter("found = original").select("found", "lines"),
        min_chars,
        slice_rows,
    )
    doc_window = Window.partitionBy("key").orderBy("first")
    prev_max_end = F.max("last").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicate_spans.unionByName(inner_repeats)
        .withColumn("apart", col("first") > prev_max_end + 1)
        .withColumn("run", count_if("apart").over(doc_window))
        .groupBy("key", "run")
        .agg(
            struct(
                F.min("first").alias("first_line"), F.max("last").alias("last_line")
            ).alias("span")
        )
        .groupBy("key")
        .agg(sort_array(collect_list("span")).alias("runs"))
    )


def delete_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``n_lines``, ``n_deleted`` and deleted ``runs``.

    A run of consecutive lines is deleted if it has at least ``min_chars`` characters and another
    occurrence starts earlier, in the same document or in one with a smaller ``doc_id``. Null ids sort
    last, and ties are broken by a hash of the text. Rows with the same id and text count as one
    document and all get the same result. Lines are split on ``\\n``, numbered from 0 and compared
    after trimming whitespace. Blank lines neither break nor start a run, and are deleted only inside
    one. The output text is empty if the input is null or every line is deleted. By default, every
    duplicate line after the first occurrence is deleted, regardless of length.
    """
    texts = docs.select(document_id(), sanitize_text())
    texts = texts.select(row_key(texts), "text")
    docs_with_runs = texts.join(
        _find_runs_to_delete(texts, min_chars, slice_rows), "key", "left"
    ).select(
        "key.doc_id",
        split("text", "\n").alias("lines"),
        coalesce("runs", array()).alias("runs"),
    )
    starts = array_prepend(transform("runs", lambda run: run["last_line"] + 1), 0)
    stops = array_append("runs.first_line", size("lines"))
    kept_lines = flatten(
        zip_with(
            starts, stops, lambda start, stop: F.slice("lines", start + 1, stop - start)
        )
    )
    return docs_with_runs.withColumn("kept", kept_lines).select(
        "doc_id",
        array_join("kept", "\n").alias("text"),
        size("lines").cast("long").alias("n_lines"),
        (size("lines") - size("kept")).cast("long").alias("n_deleted"),
        "runs",
    )
