"""Univariate feature scoring and selection.

Scores are computed from per-column and per-category aggregates. No one-hot matrix is built, so
text columns can have arbitrarily high cardinality.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    covar_pop,
    format_string,
    get,
    lit,
    log,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from spendcast.functions.numbers import finite_or_null, floor_div, zero_if_constant
from spendcast.models.encoding import (
    indicator_name,
    column_name_at_index,
    unpivot_numeric_columns,
    unpivot_text_columns,
    drop_first_categories,
)
from spendcast.operators.ranking import value_counts, with_running_totals
from spendcast.operators.training_rows import FeatureColumns
from spendcast.sources.scratch import checkpoint_dataframe

MUTUAL_INFORMATION_BINS = 10
# In double precision, an R-squared this close to 1 is indistinguishable from a perfect fit.
_PERFECT_FIT_THRESHOLD = 1 - 1e-13


def _combine_feature_scores(
    columns: FeatureColumns, numeric_scores: DataFrame, category_scores: DataFrame
) -> DataFrame:
    """Union the numeric and per-category scores into one DataFrame of ``feature`` and ``score``."""
    indicator = indicator_name(column_name_at_index(columns.text), col("category"))
    return numeric_scores.select(
        column_name_at_index(columns.numeric).alias("feature"), "score"
    ).union(drop_first_categories(category_scores).select(indicator, "score"))


def variance_scores(
    train: DataFrame, columns: FeatureColumns, target: str
) -> DataFrame:
    """Compute the population variance of each encoded feature. ``target`` is unused.

    A standardised feature has unit variance over its non-null values and is mean-imputed
    elsewhere, so its overall variance equals its non-null fraction.
    """
    value = col("number")
    numeric_variance = when(
        F.min(value) < F.max(value), F.count(value) / F.count("*")
    ).otherwise(0.0)
    frequency = F.count("*") / train.count()
    return _combine_feature_scores(
        columns,
        unpivot_numeric_columns(train, columns.numeric)
        .groupBy("index")
        .agg(numeric_variance.alias("score")),
        unpivot_text_columns(train, columns.text)
        .groupBy("index", "category")
        .agg((frequency * (1 - frequency)).alias("score")),
    )


def f_scores(train: DataFrame, columns: FeatureColumns, target: str) -> DataFrame:
    """Compute the F-statistic of a univariate linear regression of the target on each encoded feature."""
    label = col(target).cast("double")
    row_count, label_mean, label_variance = train.agg(
        F.count("*"), avg(label), zero_if_constant(label, var_pop(label))
    ).collect()[0]
    centred_label = (label - label_mean).alias("centred")

    def f_statistic(explained_variance: Column) -> Column:
        """Compute the F-statistic from the target variance explained by the feature."""
        r_squared = zeroifnull(try_divide(explained_variance, lit(label_variance)))
        statistic = when(
            r_squared < _PERFECT_FIT_THRESHOLD,
            (row_count - 2) * r_squared / (1 - r_squared),
        )
        return statistic.otherwise(float("inf")).alias("score")

    value = col("number")
    frequency = F.count("*") / row_count
    non_null_explained_variance = try_divide(
        covar_pop(value, "centred") ** 2, zero_if_constant(value, var_pop(value))
    )
    return _combine_feature_scores(
        columns,
        unpivot_numeric_columns(train, columns.numeric, centred_label)
        .groupBy("index")
        .agg(f_statistic(non_null_explained_variance * F.count(value) / row_count)),
        unpivot_text_columns(train, columns.text, centred_label)
        .groupBy("index", "category")
        .agg(f_statistic(try_divide(avg("centred") ** 2 * frequency, 1 - frequency))),
    )


def _compute_quantile_bins(
    train: DataFrame, column_names: Sequence[str], row_count: int
) -> list[dict[float, int]]:
    """Return up to ten quantile bins per column, as a mapping of lower edge to row count in ascending order."""
    counts = value_counts(
        unpivot_numeric_columns(train, column_names), ["index"], "number"
    )
    preceding_count = col("running_rows") - col("rows")
    bin_stats = (
        with_running_totals(counts, ["index"], ["number"], ["rows"])
        .groupBy(
            "index", floor_div(preceding_count * MUTUAL_INFORMATION_BINS, row_count)
        )
        .agg(F.min("number"), F.sum("rows"))
        .collect()
    )
    bins: list[dict[float, int]] = [{} for _ in column_names]
    for index, _, lower_edge, size in sorted(bin_stats):
        bins[index][lower_edge] = size
    return bins


def _bin_index(value: Column, edges: Column) -> Column:
    """Return the index of the last edge less than or equal to ``value``, or null if ``value`` is null."""
    indices = reversed(range(MUTUAL_INFORMATION_BINS))
    return coalesce(*(when(value >= get(edges, index), index) for index in indices))


def mutual_information_scores(
    train: DataFrame, columns: FeatureColumns, target: str
) -> DataFrame:
    """Compute the mutual information, in nats, between each binned feature and the binned target.

    Numeric values are binned into exact deciles, with an extra bin for missing values.
    """
    row_count = train.count()
    *feature_bins, target_bins = _compute_quantile_bins(
        train, [*columns.numeric, target], row_count
    )
    target_bin_sizes = list(target_bins.values())
    target_edges = lit(list(target_bins)).cast("array<double>")
    binned_df = train.withColumn(
        "_outcome", _bin_index(finite_or_null(col(target)), target_edges)
    )
    joint_counts = [
        count_if(col("_outcome") == target_bin)
        for target_bin in range(len(target_bin_sizes))
    ]

    def bin_contribution(counts: Sequence[Column], total: Column) -> Column:
        """Compute one feature bin's contribution to the score from its row count in each target bin."""
        terms = (
            when(
                count > 0, count / row_count * log((count / total) / (size / row_count))
            ).otherwise(0.0)
            for count, size in zip(counts, target_bin_sizes)
        )
        return sum(terms, lit(0.0))

    bin_score = bin_contribution(joint_counts, F.count("*"))
    complement_score = bin_contribution(
        [n - count for n, count in zip(target_bin_sizes, joint_counts)],
        row_count - F.count("*"),
    )
    feature_edges = lit([list(bins) for bins in feature_bins]).cast(
        "array<array<double>>"
    )
    return _combine_feature_scores(
        columns,
        unpivot_numeric_columns(binned_df, columns.numeric, "_outcome")
        .groupBy(
            "index", _bin_index(col("number"), feature_edges[col("index")]).alias("bin")
        )
        .agg(bin_score.alias("score"))
        .groupBy("index")
        .agg(F.sum("score").alias("score")),
        unpivot_text_columns(binned_df, columns.text, "_outcome")
        .groupBy("index", "category")
        .agg((bin_score + complement_score).alias("score")),
    )


SELECTION_METHODS: dict[str, Callable[[DataFrame, FeatureColumns, str], DataFrame]] = {
    "variance": variance_scores,
    "f_regression": f_scores,
    "mutual_info": mutual_information_scores,
}


def score_features(
    train: DataFrame, method: str, target: str, excluded_columns: Collection[str] = ()
) -> DataFrame:
    """Return ``feature`` and ``score`` for every encoded feature, using one of ``SELECTION_METHODS``."""
    if method not in SELECTION_METHODS:
        raise ValueError(
            f"Unknown selection method {method!r}; use {list(SELECTION_METHODS)}"
        )
    return SELECTION_METHODS[method](
        train, FeatureColumns.of(train, excluded_columns), target
    )


def get_top_features(scores: DataFrame, k: int) -> list[str]:
    """Return the names of the top ``k`` features in descending order of score.

    Scores are rounded to nine significant digits and ties are broken by name, so the result does
    not depend on the order of distributed floating-point summation.
    """
    rounded_score = format_string("%.8e", "score").cast("double")
    top_df = scores.orderBy(rounded_score.desc(), "feature").limit(k)
    return [row.feature for row in top_df.collect()]


def select_above_threshold(scores: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Add a ``selected`` flag that is true for features scoring above ``threshold``."""
    return scores.withColumn("selected", col("score") > threshold)


def select_k_best(scores: DataFrame, k: int) -> DataFrame:
    """Add a ``selected`` flag that is true for the ``k`` highest-scoring features."""
    scores = checkpoint_dataframe(scores)
    return scores.withColumn(
        "selected", col("feature").isin(get_top_features(scores, k))
    )
