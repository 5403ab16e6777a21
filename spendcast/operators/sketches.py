"""Approximate aggregations using fixed-size sketches, for when an exact result is not worth the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    covar_pop,
    date_add,
    desc,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    stack,
    stddev_pop,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from spendcast.columns import COUNT_TRANSACTIONS, CUSTOMER_ID, WINDOW_DATE
from spendcast.functions.names import named
from spendcast.functions.numbers import floor_div
from spendcast.operators.distributions import QUARTILES
from spendcast.operators.frames import get_shuffle_partitions, cross_join_summaries
from spendcast.operators.joins import broadcast_if_small, null_safe_join_on_groups
from spendcast.operators.scores import (
    ACTUAL,
    DEFAULT_SCORE_COLUMNS,
    PREDICTED,
    ScoreColumns,
)
from spendcast.operators.transactions import (
    CUSTOMER,
    DAY,
    SPEND,
    get_history_range,
    get_valid_purchases,
    select_role_columns,
)
from spendcast.settings import Settings

# 2**14 HyperLogLog registers give a standard error of 0.8%. Low-cardinality sketches stay small and nearly exact.
HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Ranks are approximated from a grid of 2**9 quantiles.
GRID_BITS = 9
SKETCHES_PER_CORE = 3


def _distinct_sketch(value: Column) -> Column:
    """Build an HLL sketch. Hashing first supports any data type, and empty strings, which a sketch would ignore."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), HLL_LG_CONFIG_K)


def _limit_partitions(df: DataFrame) -> DataFrame:
    """Coalesce to a few quantile sketches per core, since a single task must merge all of a group's sketches."""
    spark = df.sparkSession
    return df.coalesce(
        max(
            SKETCHES_PER_CORE * spark.sparkContext.defaultParallelism,
            get_shuffle_partitions(spark),
        )
    )


def _approx_quartiles(value: Column, prefix: str) -> list[Column]:
    quartiles = percentile_approx(
        value.cast("double"), list(QUARTILES.values()), QUANTILE_ACCURACY
    )
    return [
        quartiles[index].alias(f"{prefix}_{name}")
        for index, name in enumerate(QUARTILES)
    ]


def approx_summary(transactions_df: DataFrame, settings: Settings) -> DataFrame:
    """Return an approximate summary of a transaction log, without merging or sorting rows.

    The customer count is exact, since per-customer row counts have to be computed anyway.
    """
    df = select_role_columns(transactions_df, settings)
    value_stats_df = _limit_partitions(df).agg(
        count("*").alias("number_of_rows"),
        count_if(col(SPEND) > 0).alias("number_of_transactions"),
        *_approx_quartiles(col(SPEND), settings.value_column),
    )
    customer_stats_df = (
        df.filter(col(CUSTOMER).isNotNull())
        .groupBy(CUSTOMER)
        .count()
        .agg(
            count("*").alias("number_of_customers"),
            *_approx_quartiles(col("count"), "transactions_per_customer"),
        )
    )
    summary_df = cross_join_summaries(value_stats_df, customer_stats_df)
    ordered_columns = sorted(
        summary_df.columns, key=lambda name: not name.startswith("number_of_")
    )
    return summary_df.select(*map(named, ordered_columns))


def approx_active_customers(
    transactions_df: DataFrame, settings: Settings
) -> DataFrame:
    """Estimate the number of active customers in the lookback period of each day in the history.

    The scan outputs only one sketch per day. The calendar is then split into blocks the length of
    the lookback, so that any lookback is a suffix of one block plus a prefix of the next. Two
    cumulative unions compute those parts, which avoids a union of the whole lookback for every day.
    """
    history = get_history_range(transactions_df, settings)
    daily_sketches_df = (
        get_valid_purchases(transactions_df, settings)
        .groupBy(DAY)
        .agg(_distinct_sketch(col(CUSTOMER)).alias("seen"))
    )
    offset = col("id")
    calendar_df = transactions_df.sparkSession.range(len(history)).select(
        date_add(history.start, offset.cast("int")).alias(DAY),
        floor_div(offset, settings.days_lookback + 1).alias("block"),
    )
    cumulative_window = Window.partitionBy("block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    partial_unions_df = calendar_df.join(daily_sketches_df, DAY, "left").select(
        DAY,
        hll_union_agg("seen").over(cumulative_window.orderBy(DAY)).alias("up_to_day"),
        hll_union_agg("seen")
        .over(cumulative_window.orderBy(desc(DAY)))
        .alias("from_day"),
    )
    lookback_end = date_add(DAY, settings.days_lookback)
    stacked_sketches = stack(lit(2), DAY, "up_to_day", lookback_end, "from_day")
    # An empty union has the default sketch size, and would lower the precision of any sketch it is merged with.
    non_empty_sketch = when(hll_sketch_estimate("seen") > 0, col("seen"))
    return (
        partial_unions_df.select(stacked_sketches.alias(WINDOW_DATE, "seen"))
        .filter(history.holds(col(WINDOW_DATE)))
        .groupBy(WINDOW_DATE)
        .agg(
            hll_sketch_estimate(hll_union_agg(non_empty_sketch)).alias(
                "active_customers"
            )
        )
    )


def approx_distinct_feature(
    transactions_df: DataFrame, settings: Settings, column: str
) -> DataFrame:
    """Estimate the distinct count of ``column`` in the lookback period for each active customer.

    Aggregation state is limited to one sketch per customer, regardless of cardinality.
    """
    lookback = get_history_range(transactions_df, settings).final_days(
        settings.days_lookback
    )
    return (
        get_valid_purchases(transactions_df, settings, [named(column).alias("_value")])
        .filter(lookback.holds(col(DAY)))
        .groupBy(CUSTOMER)
        .agg(count("*").alias("rows"), _distinct_sketch(col("_value")).alias("seen"))
        .select(
            col(CUSTOMER).cast("string").alias(CUSTOMER_ID),
            col("rows").alias(COUNT_TRANSACTIONS),
            hll_sketch_estimate("seen").alias(f"n_distinct_{column}"),
        )
    )


def approx_thresholds(
    scores_df: DataFrame,
    columns: ScoreColumns = DEFAULT_SCORE_COLUMNS,
    top_percents: Sequence[int] = (1, 5, 10, 20, 50),
) -> DataFrame:
    """Estimate each top tier's prediction threshold per group, with exact metrics for the rows it selects."""
    pairs_df = columns.pairs(scores_df)
    fractions = [1 - percent / 100 for percent in top_percents]
    thresholds_df = (
        _limit_partitions(pairs_df)
        .groupBy(*columns.groups)
        .agg(percentile_approx(PREDICTED, fractions, QUANTILE_ACCURACY).alias("cuts"))
    )

    def build_tier_metrics(index: int, percent: int) -> Column:
        threshold = col("cuts")[index]
        is_selected = col(PREDICTED) >= threshold
        return struct(
            lit(percent).cast("long").alias("top_percent"),
            count("*").alias("row_count"),
            F.max(threshold).alias("threshold"),
            count_if(is_selected).alias("selected_rows"),
            try_divide(F.sum(when(is_selected, col(ACTUAL))), F.sum(ACTUAL)).alias(
                "value_share"
            ),
        )

    return (
        null_safe_join_on_groups(
            pairs_df, broadcast_if_small(thresholds_df), columns.groups
        )
        .groupBy(*columns.groups)
        .agg(
            array(
                *(build_tier_metrics(*tier) for tier in enumerate(top_percents))
            ).alias("tiers")
        )
        .select(*columns.groups, inline("tiers"))
    )


def _with_grid_ranks(df: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_rank``: the number of ``<column>_grid`` points < the value plus the number <= it.

    Equal values share a rank, and ties are ranked at the midpoint of the grid points they span. The
    binary search is unrolled into projections, so it runs as generated code.
    """
    df = df.withColumns({f"{name}_at": lit(0) for name in value_columns})
    for step in (2**bit for bit in reversed(range(GRID_BITS))):
        index_updates = {}
        for name in value_columns:
            index = col(f"{name}_at")
            probe = index.bitwiseOR(step)
            index_updates[f"{name}_at"] = when(
                get(f"{name}_grid", probe) <= col(name), probe
            ).otherwise(index)
        df = df.withColumns(index_updates)
    for name in value_columns:
        index = col(f"{name}_at")
        is_on_grid = get(f"{name}_grid", index) == col(name)
        count_below = when(is_on_grid, get(f"{name}_below", index)).otherwise(index + 1)
        df = df.withColumn(f"{name}_rank", count_below + index + 1)
    return df


def _build_quantile_grids(
    pairs_df: DataFrame, group_columns: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Compute evenly spaced quantiles per group and column, and the number of grid points below each."""
    last_index = 2**GRID_BITS - 1
    fractions = expr(
        "array({})".format(
            ", ".join(f"{index / last_index}D" for index in range(last_index + 1))
        )
    )
    grids_df = (
        _limit_partitions(pairs_df)
        .groupBy(*group_columns)
        .agg(
            *(
                percentile_approx(name, fractions, QUANTILE_ACCURACY).alias(
                    f"{name}_grid"
                )
                for name in value_columns
            )
        )
    )

    def count_points_below(grid_column: str) -> Column:
        return transform(
            grid_column, lambda point: array_position(grid_column, point) - 1
        )

    return grids_df.withColumns(
        {f"{name}_below": count_points_below(f"{name}_grid") for name in value_columns}
    )


def approx_ranking_metrics(
    scores_df: DataFrame, columns: ScoreColumns = DEFAULT_SCORE_COLUMNS
) -> DataFrame:
    """Estimate Spearman correlation and normalised Gini to within 0.01, using two scans and no sort."""
    pairs_df = columns.pairs(scores_df).drop(*columns.key)
    grids_df = _build_quantile_grids(pairs_df, columns.groups, [ACTUAL, PREDICTED])
    joined_df = null_safe_join_on_groups(
        pairs_df, broadcast_if_small(grids_df, max_rows=1000), columns.groups
    )
    actual_rank = f"{ACTUAL}_rank"
    predicted_rank = f"{PREDICTED}_rank"
    actual_varies, predicted_varies = (
        F.min(name) < F.max(name) for name in (ACTUAL, PREDICTED)
    )
    spearman = try_divide(
        covar_pop(actual_rank, predicted_rank),
        stddev_pop(actual_rank) * stddev_pop(predicted_rank),
    )
    gini = try_divide(covar_pop(ACTUAL, predicted_rank), covar_pop(ACTUAL, actual_rank))
    return (
        _with_grid_ranks(joined_df, [ACTUAL, PREDICTED])
        .groupBy(*columns.groups)
        .agg(
            count("*").alias("row_count"),
            when(actual_varies & predicted_varies, spearman).alias(
                "spearman_correlation"
            ),
            when(actual_varies & (F.sum(ACTUAL) != 0), gini).alias("gini_normalized"),
        )
    )
