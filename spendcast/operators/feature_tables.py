"""Training and scoring tables: one row per customer window, with point-in-time features.

Windows with no transactions in their lookback have no features and are omitted. Every builder
accepts the log's precomputed ``history`` range, which saves a scan of the log.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    inline,
    isnotnull,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    unix_date,
    xxhash64,
    zeroifnull,
)

from spendcast.columns import (
    COUNT_TRANSACTIONS,
    CUSTOMER_ID,
    DAYS_SINCE_FIRST,
    DAYS_SINCE_LAST,
    FUTURE_CLASS,
    FUTURE_VALUE,
    RECENCY_FREQUENCY_COLUMNS,
    SPLIT,
    WINDOW_COLUMNS,
)
from spendcast.functions.dates import date_sequence
from spendcast.functions.names import named
from spendcast.functions.numbers import exceeds_threshold
from spendcast.functions.splits import split_by_customer, split_by_holdout_month
from spendcast.functions.text import joined_in_order
from spendcast.operators import timeline
from spendcast.operators.features import (
    FIRST_SEEN,
    LAST_SEEN,
    FeatureSet,
    find_vocabularies,
)
from spendcast.operators.frames import outgrows_cores, repartition_by_keys
from spendcast.operators.joins import prefilter_by_key_hash, salted_join
from spendcast.operators.medians import with_medians
from spendcast.operators.ranking import POSITION, with_row_number
from spendcast.operators.transactions import (
    CUSTOMER,
    DAY,
    ROW_COUNT,
    SPEND,
    DayRange,
    aggregate_customer_days,
    get_history_range,
    get_valid_purchases,
    select_role_columns,
)
from spendcast.operators.windows import (
    new_customer_day_range,
    training_calendar,
    trigger_dates,
    window_columns,
)
from spendcast.settings import Settings
from spendcast.sources.scratch import checkpoint_dataframe

LABEL_COLUMNS = (FUTURE_VALUE, FUTURE_CLASS, SPLIT)
SAMPLE_COLUMNS = ("window_no", "eligible_windows")
TEXTS_PER_PART = 1000
# Each row can explode into hundreds of windows, so keep the salt buckets small.
ROWS_PER_SALT = 1000
# Start time of the nightly run that scores the previous day.
NIGHTLY_RUN_TIME = time(1)

TableBuilder = Callable[[DataFrame, Settings, DayRange | None], DataFrame]


def _resolve_history(
    log: DataFrame, settings: Settings, history: DayRange | None
) -> DayRange:
    return get_history_range(log, settings) if history is None else history


def _label_columns(settings: Settings, split: Column) -> dict[str, Column]:
    is_returning = exceeds_threshold(col(FUTURE_VALUE), settings.return_threshold)
    return {FUTURE_CLASS: is_returning.cast("long"), SPLIT: split}


def _aggregate_daily_statistics(
    rows: DataFrame, statistics: Sequence[Column]
) -> DataFrame:
    return rows.groupBy(CUSTOMER, DAY).agg(F.sum(SPEND).alias(SPEND), *statistics)


def _build_daily_timeline(
    rows: DataFrame, row_count: int, features: FeatureSet | None = None
) -> DataFrame:
    """Aggregate spend and mergeable statistics by customer and day, from at most ``row_count`` rows.

    A task holds the state of every day it aggregates, so a large log is first repartitioned across more
    tasks. Each source partition is pre-aggregated separately, so a skewed day does not land on one task.
    """
    statistics = features.of_rows(mergeable=True) if features else []
    if not outgrows_cores(rows.sparkSession, row_count):
        return _aggregate_daily_statistics(rows, statistics)
    keys = CUSTOMER, DAY, "_source"
    repartitioned = repartition_by_keys(
        rows.withColumn("_source", spark_partition_id()), *keys, row_count=row_count
    )
    partials = repartitioned.groupBy(*keys).agg(F.sum(SPEND).alias(SPEND), *statistics)
    merge_exprs = (
        [agg_expr.alias(name) for name, agg_expr in features.of_parts().items()]
        if features
        else []
    )
    daily_stats = _aggregate_daily_statistics(
        repartition_by_keys(partials, CUSTOMER, row_count=row_count), merge_exprs
    )
    return features.settle(daily_stats) if features else daily_stats


def _explode_spans(spans: DataFrame, settings: Settings) -> DataFrame:
    dates = date_sequence(col(DAY), col(timeline.UNTIL), settings.window_stride)
    return spans.withColumn(DAY, explode(dates))


def finalize_feature_table(
    windows: DataFrame,
    settings: Settings,
    features: FeatureSet,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Add window dates, recency and frequency to the computed features, and select the output columns."""
    table = windows.withColumns(
        {
            CUSTOMER_ID: col(CUSTOMER).cast("string"),
            **window_columns(settings),
            DAYS_SINCE_LAST: datediff(DAY, LAST_SEEN).cast("long"),
            DAYS_SINCE_FIRST: datediff(DAY, FIRST_SEEN).cast("long"),
            COUNT_TRANSACTIONS: col(ROW_COUNT),
        }
    )
    columns = [*WINDOW_COLUMNS, *extra, *RECENCY_FREQUENCY_COLUMNS, *features.names]
    return table.select(
        *(named(name) for name in columns if name not in settings.exclude_columns)
    )


def _build_first_purchase_features(
    log: DataFrame, settings: Settings, history: DayRange | None, first_days: DataFrame
) -> tuple[DataFrame, FeatureSet]:
    """Compute features for the first purchase days that fall within the new-customer date range.

    ``first_days`` is derived from the role columns alone, so features are never computed for other days.
    """
    eligible_range = new_customer_day_range(
        _resolve_history(log, settings, history), settings
    )
    features = FeatureSet(log.schema, settings)
    rows = get_valid_purchases(log, settings, features.inputs).filter(
        eligible_range.holds(col(DAY))
    )
    first_days = first_days.filter(eligible_range.holds(col(DAY)))
    statistics = (
        rows.join(first_days, [CUSTOMER, DAY])
        .groupBy(*first_days.columns)
        .agg(*features.of_rows())
    )
    return features.finish(statistics), features


def first_purchase_training_table(
    log: DataFrame, settings: Settings, history: DayRange | None = None
) -> DataFrame:
    """Build one labelled row per new customer from their first purchase day, with one month held out."""
    first_days = timeline.get_first_purchase_days(
        aggregate_customer_days(get_valid_purchases(log, settings)),
        settings.days_lookahead,
    )
    windows, features = _build_first_purchase_features(
        log, settings, history, first_days.select(CUSTOMER, DAY, FUTURE_VALUE)
    )
    split = split_by_holdout_month(col(CUSTOMER), col(DAY), settings.holdout_month)
    return finalize_feature_table(
        windows.withColumns(_label_columns(settings, split)),
        settings,
        features,
        LABEL_COLUMNS,
    )


def first_purchase_scoring_table(
    log: DataFrame, settings: Settings, history: DayRange | None = None
) -> DataFrame:
    """Build one unlabelled row per new customer from their first purchase day, without requiring a full lookahead."""
    settings = replace(settings, require_full_lookahead=False)
    first_days = (
        get_valid_purchases(log, settings).groupBy(CUSTOMER).agg(F.min(DAY).alias(DAY))
    )
    windows, features = _build_first_purchase_features(
        log, settings, history, first_days
    )
    return finalize_feature_table(windows, settings, features)


def _with_non_mergeable_statistics(
    windows: DataFrame,
    rows: DataFrame,
    until: Column,
    statistics: Sequence[Column],
    settings: Settings,
    row_count: int,
) -> DataFrame:
    """Add statistics that are not merged from daily aggregates.

    A row contributes to the windows dated from its own day through ``until``. Dates are bucketed into
    lookback-length periods, so a row can only match windows in its own period and the next. Rows are joined
    to those window dates by customer and period, then partially aggregated before the final shuffle.
    Skewed periods are salted so that no task receives all of a large customer's rows.
    """
    # A non-nullable join key adds no inferred null filters, so all uses of the rows share one scan.
    keys = [CUSTOMER, "_period"]
    period = zeroifnull(floor(unix_date(DAY) / (settings.days_lookback + 1)))
    rows = rows.withColumn("_period", period)
    window_periods = windows.withColumn("_period", explode(array(period - 1, period)))
    dates_by_period = window_periods.groupBy(*keys).agg(
        collect_list(DAY).alias("_dates")
    )
    # Use an outer join so Spark can prune it from hot-key detection, which needs only the counts.
    period_lookup = (
        rows.groupBy(*keys)
        .agg(count("*").alias(ROW_COUNT))
        .join(dates_by_period, keys, "left")
    )
    rows_with_dates = (
        salted_join(rows, period_lookup, keys, ROW_COUNT, ROWS_PER_SALT)
        .filter(isnotnull("_dates"))
        .withColumn(
            "_dates",
            F.filter(
                "_dates", lambda window_date: window_date.between(col(DAY), until)
            ),
        )
    )
    window_stats = (
        repartition_by_keys(
            rows_with_dates, CUSTOMER, spark_partition_id(), row_count=row_count
        )
        .withColumn(DAY, explode("_dates"))
        .groupBy(CUSTOMER, DAY)
        .agg(*statistics)
    )
    return windows.join(window_stats, [CUSTOMER, DAY])


def _sample_windows(windows: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` windows per customer, ordering by hash so the result is deterministic."""
    customer_window = Window.partitionBy(CUSTOMER)
    sample_rank = row_number().over(
        customer_window.orderBy(xxhash64(CUSTOMER, DAY), DAY)
    )
    return (
        windows.withColumns(
            {"eligible_windows": count("*").over(customer_window), "_draw": sample_rank}
        )
        .filter(col("_draw") <= limit)
        .withColumn(
            "window_no", row_number().over(customer_window.orderBy(DAY)).cast("long")
        )
    )


def build_training_rows(
    log: DataFrame,
    settings: Settings,
    calendar: DayRange,
    customers: DataFrame | None = None,
    extra: Sequence[str] = LABEL_COLUMNS,
) -> DataFrame:
    """Build the rolling training rows dated within ``calendar``, optionally restricted to ``customers``.

    When windows are sampled, ``extra`` may also include ``SAMPLE_COLUMNS``. These leak future
    information, so they are excluded by default.
    """
    scan_range = calendar.padded(settings.days_lookback, settings.days_lookahead)
    vocabularies = find_vocabularies(log, settings, scan_range)
    features = FeatureSet(
        log.schema,
        settings,
        for_merging=True,
        vocabularies=vocabularies,
        texts_apart=True,
    )
    rows = get_valid_purchases(log, settings, features.inputs).filter(
        scan_range.holds(col(DAY))
    )
    triggers = (
        trigger_dates(log, settings, calendar) if settings.trigger_date_column else None
    )
    if customers is not None:
        rows = prefilter_by_key_hash(rows, customers.toDF(CUSTOMER), CUSTOMER)
    if triggers is not None:
        rows = prefilter_by_key_hash(rows, triggers, CUSTOMER)
    row_count = log.count()
    daily_stats = _build_daily_timeline(rows, row_count, features)
    if customers is not None:
        daily_stats = daily_stats.join(customers.toDF(CUSTOMER), CUSTOMER, "left_semi")
    if triggers is not None:
        windows = timeline.aggregate_at_dates(daily_stats, triggers, settings, features)
    else:
        windows = timeline.build_constant_spans(
            daily_stats, calendar, settings, features, row_count
        )
    windows = features.settle(windows.filter(col(ROW_COUNT) > 0))
    lookback_rows = rows.filter(col(DAY) <= calendar.end)
    until = date_add(DAY, settings.days_lookback)
    if features.medians:
        windows = with_medians(
            windows, lookback_rows, until, features.medians, calendar, row_count
        )
    non_mergeable_aggs = features.of_rows(mergeable=False, besides=features.medians)
    if non_mergeable_aggs or features.wide_texts:
        windows = checkpoint_dataframe(windows)
    if non_mergeable_aggs:
        windows = _with_non_mergeable_statistics(
            windows, lookback_rows, until, non_mergeable_aggs, settings, row_count
        )
    if features.wide_texts:
        text_intervals = timeline.build_text_intervals(
            lookback_rows, features.wide_texts, settings.days_lookback
        )
        text_aggs = features.of_wide_texts()
        windows = _with_non_mergeable_statistics(
            windows, text_intervals, col(timeline.UNTIL), text_aggs, settings, row_count
        )
    labels = _label_columns(settings, split_by_customer(col(CUSTOMER)))
    windows = features.finish(windows).withColumns(labels)
    if not settings.trigger_date_column:
        windows = _explode_spans(windows, settings)
    if settings.max_windows_per_customer:
        windows = _sample_windows(windows, settings.max_windows_per_customer)
    return finalize_feature_table(windows, settings, features, extra)


def rolling_training_table(
    log: DataFrame, settings: Settings, history: DayRange | None = None
) -> DataFrame:
    """Build one labelled row per customer and calendar day, or per trigger if a trigger column is set."""
    calendar = training_calendar(_resolve_history(log, settings, history), settings)
    return build_training_rows(log, settings, calendar)


def latest_scoring_table(
    log: DataFrame, settings: Settings, history: DayRange | None = None
) -> DataFrame:
    """Build one unlabelled row per customer as of the log's last day, or per trigger due on that day."""
    history = _resolve_history(log, settings, history)
    features = FeatureSet(log.schema, settings)
    lookback = history.final_days(settings.days_lookback)
    rows = get_valid_purchases(log, settings, features.inputs).filter(
        lookback.holds(col(DAY))
    )
    if settings.trigger_date_column:
        due_triggers = trigger_dates(log, settings, history.final_days())
        candidates = (
            prefilter_by_key_hash(rows, due_triggers, CUSTOMER)
            .groupBy(CUSTOMER)
            .agg(*features.of_rows())
        )
        statistics = candidates.join(due_triggers, CUSTOMER, "left_semi")
    else:
        statistics = rows.groupBy(CUSTOMER).agg(*features.of_rows())
    return finalize_feature_table(
        features.finish(statistics).withColumn(DAY, history.end), settings, features
    )


def as_of_scoring_table(
    log: DataFrame,
    settings: Settings,
    window_dates: Sequence[date],
    arrival_column: str,
    run_time: time = NIGHTLY_RUN_TIME,
) -> DataFrame:
    """Backfill scoring rows for past dates, using only records that had arrived by the next day's run."""
    features = FeatureSet(log.schema, settings)
    scan_range = DayRange.between(min(window_dates), max(window_dates)).padded(
        settings.days_lookback, 0
    )
    arrival_type = log.schema[arrival_column].dataType
    window_cutoffs = (
        struct(
            lit(day).alias("_window"),
            lit(f"{day + timedelta(days=1)} {run_time}")
            .cast(arrival_type)
            .alias("_cutoff"),
        )
        for day in window_dates
    )
    statistics = (
        get_valid_purchases(
            log, settings, [*features.inputs, named(arrival_column).alias("_arrival")]
        )
        .filter(scan_range.holds(col(DAY)))
        .select("*", inline(array(*window_cutoffs)))
        .filter(datediff("_window", DAY).between(0, settings.days_lookback))
        .filter(col("_arrival") <= col("_cutoff"))
        .groupBy(CUSTOMER, "_window")
        .agg(*features.of_rows())
    )
    return finalize_feature_table(
        features.finish(statistics).withColumnRenamed("_window", DAY),
        settings,
        features,
    )


TRAINING_TABLES: dict[str, TableBuilder] = {
    "train_first_purchase": first_purchase_training_table,
    "train_rolling": rolling_training_table,
}
SCORING_TABLES: dict[str, TableBuilder] = {
    "score_first_purchase": first_purchase_scoring_table,
    "score_latest": latest_scoring_table,
}
TABLE_KINDS = TRAINING_TABLES | SCORING_TABLES


def feature_table(
    log: DataFrame, settings: Settings, kind: str, history: DayRange | None = None
) -> DataFrame:
    """Build the table of the given kind, which is one of ``TABLE_KINDS``."""
    if kind not in TABLE_KINDS:
        raise ValueError(
            f"Unknown kind of table {kind!r}; use one of {list(TABLE_KINDS)}"
        )
    return TABLE_KINDS[kind](log, settings, history)


def label_table(log: DataFrame, settings: Settings) -> DataFrame:
    """Build value and class labels for every customer, active or not, on every training calendar day."""
    calendar = training_calendar(get_history_range(log, settings), settings)
    # Keep rows with a null date, because their customers still need windows.
    rows = select_role_columns(log, settings).filter(col(CUSTOMER).isNotNull())
    row_count = log.count()
    daily_spend = _build_daily_timeline(rows, row_count)
    spans = timeline.build_constant_spans(
        daily_spend, calendar, settings, row_count=row_count
    ).withColumns(
        {
            CUSTOMER_ID: col(CUSTOMER).cast("string"),
            FUTURE_CLASS: exceeds_threshold(
                col(FUTURE_VALUE), settings.return_threshold
            ).cast("long"),
        }
    )
    windows = _explode_spans(spans, settings).withColumns(window_columns(settings))
    return windows.select(*WINDOW_COLUMNS, FUTURE_VALUE, FUTURE_CLASS)


def _latest_distinct_texts(
    log: DataFrame, settings: Settings, column: str
) -> DataFrame:
    lookback = get_history_range(log, settings).final_days(settings.days_lookback)
    rows = get_valid_purchases(log, settings, [named(column).alias("_text")]).filter(
        lookback.holds(col(DAY))
    )
    return rows.select(CUSTOMER, "_text").distinct()


def latest_free_text_table(
    log: DataFrame, settings: Settings, column: str
) -> DataFrame:
    """Compute the distinct count and value list of a free-text column, as of the log's last day.

    Values are deduplicated across the cluster first. Each is then shuffled to its customer only once,
    so a customer's group is no larger than its output value.
    """
    return (
        _latest_distinct_texts(log, settings, column)
        .groupBy(col(CUSTOMER).cast("string").alias(CUSTOMER_ID))
        .agg(
            count("_text").alias(f"n_distinct_{column}"),
            joined_in_order(collect_list("_text")).alias(f"unique_list_{column}"),
        )
    )


def latest_free_text_parts(
    log: DataFrame,
    settings: Settings,
    column: str,
    texts_per_part: int = TEXTS_PER_PART,
) -> DataFrame:
    """Split each customer's distinct texts into numbered parts, bounding the size of any one value or task.

    Concatenating a customer's parts in order with a single space and trimming the result gives the full
    list. Customers with no non-null text produce no rows.
    """
    numbered_texts = with_row_number(
        _latest_distinct_texts(log, settings, column).dropna(), [CUSTOMER], ["_text"]
    )
    part_index = expr(f"({POSITION} - 1) DIV {texts_per_part}").alias("part")
    return numbered_texts.groupBy(
        col(CUSTOMER).cast("string").alias(CUSTOMER_ID), part_index
    ).agg(
        count("*").alias("n_texts"),
        array_join(sort_array(collect_list("_text")), " ").alias("texts"),
    )


def single_purchase_scoring_table(
    first_purchases: DataFrame, settings: Settings
) -> DataFrame:
    """Build scoring rows from one transaction per customer, stripping ``avg_`` and ``unique_list_`` prefixes."""

    def strip_prefix(name: str) -> str:
        return name.removeprefix("avg_" if name.startswith("avg_") else "unique_list_")

    features = FeatureSet(first_purchases.schema, settings)
    daily_stats = _aggregate_daily_statistics(
        get_valid_purchases(first_purchases, settings, features.inputs),
        features.of_rows(),
    )
    table = finalize_feature_table(features.finish(daily_stats), settings, features)
    return table.toDF(*map(strip_prefix, table.columns))
