"""Distributed suffix array, longest common prefix (LCP) array and repeat detection over many sequences.

The input has one row per symbol: its ``position``, the ``end`` of its sequence and the non-negative
``symbol``. A sequence occupies consecutive positions up to its ``end`` (exclusive).
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lead,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from spendcast.llm.tables import with_offsets
from spendcast.llm.tasks import ship_library
from spendcast.operators.joins import salted_join
from spendcast.sources.scratch import checkpoint_dataframe

SLICE_ROWS = 1 << 17
_SUFFIXES_PER_TASK = 1 << 21
# Sentinel for the LCP of a suffix with itself, larger than any real LCP.
_FULL_MATCH_LCP = 1 << 62

# Stack of the LCP intervals that are open at an index of the suffix array, outermost first. Each
# entry holds the minimum position seen in the interval and the length of its common prefix.
type Intervals = list[tuple[int, int]]


def _build_rank_levels(
    symbols_df: DataFrame, n_ranks: int, checkpoint: Callable[[DataFrame], DataFrame]
) -> list[DataFrame]:
    """Rank suffixes by prefix doubling (Manber and Myers, 1993): level ``k`` uses their first ``2 ** k`` symbols.

    Only distinct rank pairs are sorted, so any number of equal suffixes adds one row to the sort.
    The last level is the first that doubling does not refine, so it ranks the full suffixes.
    """
    sequence_window = Window.partitionBy("end").orderBy("position")
    ranked_df = symbols_df.withColumn("rank", col("symbol"))
    levels = []
    while True:
        levels.append(
            checkpoint(
                ranked_df.withColumn(
                    "ahead", lead("rank", 1 << len(levels), -1).over(sequence_window)
                )
            )
        )
        rank_pairs_df = (
            levels[-1].groupBy("rank", "ahead").count().orderBy("rank", "ahead")
        )
        rank_pairs_df = checkpoint(
            rank_pairs_df.withColumn("doubled", monotonically_increasing_id())
        )
        prev_n_ranks = n_ranks
        n_ranks = rank_pairs_df.count()
        if n_ranks == prev_n_ranks:
            return levels
        joined_df = salted_join(levels[-1], rank_pairs_df, ["rank", "ahead"], "count")
        ranked_df = joined_df.select(
            "position", "end", "symbol", col("doubled").alias("rank")
        )


def _compute_lcp(pairs_df: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Compute the ``lcp`` of unequal suffixes by binary lifting: from the top level down, advance where ranks match."""
    pairs_df = pairs_df.withColumn("lcp", lit(0).cast("long"))
    for level, ranks_df in reversed(list(enumerate(levels[:-1]))):
        for side in ("own", "other"):
            advanced_df = pairs_df.withColumns(
                {"position": col(side).position + col("lcp"), "end": col(side).end}
            )
            joined_df = advanced_df.join(
                ranks_df.select("position", "end", "rank"), ["position", "end"], "left"
            )
            pairs_df = joined_df.withColumnRenamed("rank", f"{side}_rank")
        step = when(col("own_rank") == col("other_rank"), 1 << level).otherwise(0)
        pairs_df = pairs_df.select(
            "index", "own", "other", (col("lcp") + step).alias("lcp")
        )
    return pairs_df


def build_suffix_array(symbols_df: DataFrame) -> DataFrame:
    """Return each suffix's ``index`` in sorted order, its ``position`` and its ``lcp`` with the previous suffix.

    A suffix sorts before any longer suffix it is a prefix of. Equal suffixes are ordered by position.
    """
    n_suffixes, n_symbols = symbols_df.agg(count("*"), count_distinct("symbol")).first()
    n_partitions = max(
        symbols_df.sparkSession.sparkContext.defaultParallelism,
        n_suffixes // _SUFFIXES_PER_TASK,
    )

    def checkpoint_and_coalesce(df: DataFrame) -> DataFrame:
        # The session's partition count is tuned for text. These rows are narrow and are read several times.
        return checkpoint_dataframe(df).coalesce(n_partitions)

    levels = _build_rank_levels(symbols_df, n_symbols, checkpoint_and_coalesce)
    indexed_df = with_offsets(
        levels[-1].drop("ahead"), ["rank", "position"], index=lit(1)
    )
    suffixes_df = indexed_df.select(
        "index", struct("position", "end", "symbol", "rank").alias("own")
    )
    previous_df = suffixes_df.select(
        (col("index") + 1).alias("index"), col("own").alias("other")
    )
    adjacent_df = checkpoint_and_coalesce(
        suffixes_df.join(previous_df, "index", "left")
    )
    trivial_lcp = expr(
        "CASE WHEN own.rank = other.rank THEN own.end - own.position WHEN NOT own.symbol <=> other.symbol THEN 0 END"
    )
    computed_lcp_df = _compute_lcp(adjacent_df.filter(trivial_lcp.isNull()), levels)
    lcp_df = (
        adjacent_df.withColumn("lcp", trivial_lcp)
        .filter("lcp IS NOT NULL")
        .unionByName(computed_lcp_df)
    )
    return checkpoint_and_coalesce(lcp_df.select("index", "own.position", "lcp"))


def _close_intervals(intervals: Intervals, lcp: int) -> Intervals:
    """Merge, in place, all intervals at least ``lcp`` deep when moving between adjacent suffixes with that LCP."""
    min_position = None
    while intervals and intervals[-1][1] >= lcp:
        min_position = intervals.pop()[0]
    if min_position is not None and lcp > 0:
        intervals.append((min_position, lcp))
    return intervals


def _add_suffix(intervals: Intervals, position: int) -> int:
    """Push a suffix, and return the prefix length of its deepest interval containing an earlier position."""
    while intervals and intervals[-1][0] > position:
        intervals.pop()
    repeat_length = intervals[-1][1] if intervals else 0
    intervals.append((position, _FULL_MATCH_LCP))
    return repeat_length


def _sweep_slice(
    part: pa.Table, forward: Intervals, backward: Intervals
) -> tuple[list[int], list[int]]:
    """Scan a slice in both directions, updating the open intervals. Return its positions and repeat lengths."""
    part = part.sort_by("index")
    positions = part["position"].to_numpy().tolist()
    lcps = part["lcp"].to_numpy().tolist()
    lengths = [
        _add_suffix(_close_intervals(forward, lcp), position)
        for position, lcp in zip(positions, lcps)
    ]
    for i in reversed(range(len(positions))):
        lengths[i] = max(lengths[i], _add_suffix(backward, positions[i]))
        _close_intervals(backward, lcps[i])
    return positions, lengths


def _summarise_slice(key: tuple, part: pa.Table) -> pa.Table:
    """Return a slice's minimum position and LCP, which update incoming intervals, and the intervals it leaves open."""
    open_intervals: dict[str, Intervals] = {"forward": [], "backward": []}
    positions, _ = _sweep_slice(part, **open_intervals)
    summary = {
        "slice": [key[0].as_py()],
        "earliest": [min(positions)],
        "lowest": [part["lcp"].to_numpy().min()],
    }
    return pa.table(
        summary
        | {
            direction: pa.array([intervals], pa.list_(pa.list_(pa.int64())))
            for direction, intervals in open_intervals.items()
        }
    )


def _propagate_open_intervals(
    summaries: Sequence[Row], direction: str
) -> dict[int, Intervals]:
    """Return the intervals open on entry to each slice, processing ``summaries`` in the given order."""
    intervals_by_slice, intervals = {}, []
    for summary in summaries:
        intervals_by_slice[summary["slice"]] = intervals
        retained = [
            interval for interval in intervals if interval[0] < summary["earliest"]
        ]
        intervals = _close_intervals(retained, summary["lowest"]) + [
            tuple(interval) for interval in summary[direction]
        ]
    return intervals_by_slice


def find_longest_repeats(
    suffixes_df: DataFrame, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return, for each ``position``, the ``length`` of the longest substring starting there that also starts earlier.

    This longest previous factor is the prefix length of the suffix's deepest LCP interval containing
    an earlier position. The suffix array is scanned in slices of bounded size, so a skewed interval
    is spread over many tasks. Only the intervals open at slice boundaries are collected to the
    driver and propagated to adjacent slices.
    """
    spark = suffixes_df.sparkSession
    ship_library(spark)
    slices = suffixes_df.withColumn("slice", expr(f"index DIV {slice_rows}")).groupBy(
        "slice"
    )
    schema = "slice long, earliest long, lowest long, forward array<array<long>>, backward array<array<long>>"
    summaries = sorted(slices.applyInArrow(_summarise_slice, schema).collect())
    intervals_broadcast = spark.sparkContext.broadcast(
        [
            _propagate_open_intervals(summaries, "forward"),
            _propagate_open_intervals(summaries[::-1], "backward"),
        ]
    )

    def compute_repeat_lengths(key: tuple, part: pa.Table) -> pa.Table:
        positions, lengths = _sweep_slice(
            part,
            *(
                list(intervals_by_slice[key[0].as_py()])
                for intervals_by_slice in intervals_broadcast.value
            ),
        )
        return pa.table({"position": positions, "length": lengths})

    return slices.applyInArrow(compute_repeat_lengths, "position long, length long")
