"""Transforms that aggregate one column of a customer's transactions into a feature.

Where possible, a transform is derived from mergeable daily partial aggregates, so computing a
window does not require rescanning the raw rows.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_position,
    avg,
    bit_or,
    call_function,
    col,
    collect_list,
    collect_set,
    count_distinct,
    flatten,
    getbit,
    lit,
    size,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from spendcast.functions.text import joined_in_order

# Maximum number of distinct strings that can be encoded as a bitmask in a single long.
MAX_BITMASK_VALUES = 64

Aggregate = Callable[[str], Column]


@dataclass(frozen=True)
class Statistic:
    """A row-level aggregate and an optional aggregate that merges its partial results.

    If merging needs several aggregates, ``of_parts`` returns them by name and ``after_merge`` receives them as a struct.
    """

    name: str
    of_rows: Aggregate
    of_parts: Callable[[str], Column | dict[str, Column]] | None = None
    after_merge: Callable[[Column], Column] | None = None


@dataclass(frozen=True)
class Transform:
    """A feature computed from the statistics of a single column."""

    statistics: tuple[Statistic, ...]
    finish: Callable[..., Column] = lambda statistic: statistic


def _moments_struct(count: Column, mean: Column, m2: Column) -> Column:
    """Build a struct of the count, mean and sum of squared deviations from the mean (M2)."""
    return struct(
        count.cast("double").alias("count"), mean.alias("mean"), m2.alias("squares")
    )


def _aggregate_moments(column: str) -> Column:
    value = col(column).cast("double")
    count = F.count(column)
    return when(count > 0, _moments_struct(count, avg(value), var_pop(value) * count))


def _aggregate_partial_moments(column: str) -> dict[str, Column]:
    """Aggregate partial moments. Single-value partials use Spark's variance, which is far faster than collecting and merging them."""
    moments = col(column)
    single_value = when(moments["count"] == 1, moments["mean"])
    multi_value_partials = collect_list(when(moments["count"] > 1, moments))
    return {
        "count": F.count(single_value),
        "mean": avg(single_value),
        "variance": var_pop(single_value),
        "larger": multi_value_partials,
    }


def _merge_moments(parts: Column) -> Column:
    """Merge partial moments using Chan, Golub and LeVeque (1979), which avoids catastrophic cancellation."""

    def merge(acc: Column, part: Column) -> Column:
        count = acc["count"] + part["count"]
        delta = part["mean"] - acc["mean"]
        mean_shift = delta * (part["count"] / count)
        return _moments_struct(
            count,
            acc["mean"] + mean_shift,
            acc["squares"] + part["squares"] + delta * mean_shift * acc["count"],
        )

    single_value_moments = _moments_struct(
        parts["count"],
        zeroifnull(parts["mean"]),
        zeroifnull(parts["variance"]) * parts["count"],
    )
    return when(
        parts["count"] + size(parts["larger"]) > 0,
        aggregate(parts["larger"], single_value_moments, merge),
    )


COUNT = Statistic("count", F.count, F.sum)
SUM = Statistic("sum", F.sum, F.sum)
MIN = Statistic("min", F.min, F.min)
MAX = Statistic("max", F.max, F.max)
DISTINCT_VALUES = Statistic(
    "values", collect_set, collect_list, lambda sets: array_distinct(flatten(sets))
)
BITMASK = Statistic("flags", bit_or, bit_or)
MOMENTS = Statistic(
    "moments", _aggregate_moments, _aggregate_partial_moments, _merge_moments
)


def _dispersion_transform(ddof: int, power: float) -> Transform:
    """Build a variance or standard deviation transform that is exactly 0 for constant input."""

    def finish(moments: Column, min_value: Column, max_value: Column) -> Column:
        m2 = when(min_value == max_value, 0.0).otherwise(moments["squares"])
        degrees_of_freedom = moments["count"] - ddof
        return when(degrees_of_freedom > 0, (m2 / degrees_of_freedom) ** power)

    return Transform((MOMENTS, MIN, MAX), finish)


NUMERIC_TRANSFORMS = {
    "avg": Transform(
        (SUM, COUNT), lambda total, count: try_divide(total.cast("double"), count)
    ),
    "max": Transform((MAX,)),
    "min": Transform((MIN,)),
    "sum": Transform((SUM,)),
    "count": Transform((COUNT,)),
    "var_pop": _dispersion_transform(0, 1.0),
    "stddev_pop": _dispersion_transform(0, 0.5),
    **dict.fromkeys(("variance", "var_samp"), _dispersion_transform(1, 1.0)),
    **dict.fromkeys(("std", "stddev", "stddev_samp"), _dispersion_transform(1, 0.5)),
}
TEXT_TRANSFORMS = {
    "n_distinct": Transform(
        (DISTINCT_VALUES,), lambda values: size(values).cast("long")
    ),
    "unique_list": Transform((DISTINCT_VALUES,), joined_in_order),
}
# When neither a value list nor merging is needed, count distinct values without collecting them.
COUNT_DISTINCT_TRANSFORMS = {
    "n_distinct": Transform((Statistic("distinct", count_distinct),))
}
# When values are already deduplicated per window, a plain count or list is enough.
TEXT_COUNT = Statistic("texts", F.count)
TEXT_LIST = Statistic("list", collect_list)
DEDUPLICATED_TEXT_TRANSFORMS = {
    "n_distinct": Transform((TEXT_COUNT,)),
    "unique_list": Transform((TEXT_LIST,), joined_in_order),
}


def get_numeric_transform(name: str) -> Transform:
    """Look up a mergeable transform, falling back to the Spark aggregate function of that name."""
    return NUMERIC_TRANSFORMS.get(name) or Transform(
        (Statistic(name, partial(call_function, name)),)
    )


def get_text_transform(name: str) -> Transform:
    """Look up a text transform by name, raising ``ValueError`` if it is unknown."""
    if name not in TEXT_TRANSFORMS:
        raise ValueError(
            f"Unknown text transform {name!r}; use {list(TEXT_TRANSFORMS)}"
        )
    return TEXT_TRANSFORMS[name]


def encode_as_bitmask(
    text: Column, transforms: dict[str, Transform], values: list[str]
) -> tuple[Column, dict[str, Transform]]:
    """Encode ``text`` as a bit flag by its position in ``values``, and adapt ``transforms`` to the bitmask."""
    vocabulary = lit(values).cast("array<string>")

    def finish_from_bitmask(transform: Transform, bitmask: Column) -> Column:
        return transform.finish(
            F.filter(vocabulary, lambda _, bit: getbit(bitmask, bit) == 1)
        )

    flag = call_function(
        "shiftleft",
        lit(1).cast("long"),
        array_position(vocabulary, text).cast("int") - 1,
    )
    return flag, {
        name: Transform((BITMASK,), partial(finish_from_bitmask, transform))
        for name, transform in transforms.items()
    }
