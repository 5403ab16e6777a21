"""Feature definitions derived from a log's schema, and the aggregations that compute them.

Training and scoring tables are built from the same ``FeatureSet``, which prevents training-serving skew.
"""

import logging
from collections.abc import Collection, Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import array, col, posexplode, row_number, struct
from pyspark.sql.types import BooleanType, NumericType, StringType, StructType

from spendcast.functions.names import named
from spendcast.functions.numbers import nan_as_null
from spendcast.functions.transforms import (
    COUNT,
    COUNT_DISTINCT_TRANSFORMS,
    MAX,
    MAX_BITMASK_VALUES,
    MIN,
    DEDUPLICATED_TEXT_TRANSFORMS,
    Statistic,
    Transform,
    encode_as_bitmask,
    get_numeric_transform,
    get_text_transform,
)
from spendcast.operators.transactions import DAY, ROW_COUNT, DayRange, to_epoch_day
from spendcast.settings import Settings

logger = logging.getLogger(__name__)

FIRST_SEEN = "_first_seen"
LAST_SEEN = "_last_seen"
ROLE_TYPES = {"numeric": NumericType, "boolean": BooleanType, "text": StringType}
_WIDENED_TYPES = {
    "decimal": "double",
    "float": "double",
    "byte": "long",
    "short": "long",
    "integer": "long",
}


def detect_column_roles(schema: StructType, settings: Settings) -> dict[str, list[str]]:
    """Classify a log's columns as numeric, boolean or text, unless ``settings.column_roles`` is set.

    Detection skips the customer ID, the date columns, ignored columns and unsupported types.
    """
    if settings.column_roles is not None:
        unknown = sorted(set(settings.column_roles) - set(ROLE_TYPES))
        if unknown:
            raise ValueError(f"Unknown column roles {unknown}; use {list(ROLE_TYPES)}")
        return {role: list(settings.column_roles.get(role, ())) for role in ROLE_TYPES}
    excluded_columns = {
        settings.customer_id_column,
        settings.date_column,
        settings.trigger_date_column,
        *settings.ignore_columns,
    }
    candidates = [field for field in schema if field.name not in excluded_columns]
    return {
        role: [
            field.name for field in candidates if isinstance(field.dataType, data_type)
        ]
        for role, data_type in ROLE_TYPES.items()
    }


def find_vocabularies(
    log: DataFrame, settings: Settings, day_range: DayRange | None = None
) -> dict[str, list[str]]:
    """Collect the distinct values in ``day_range`` of each low-cardinality text column, such as a sales channel.

    Sets of these values can be encoded as bitmasks. This costs an extra scan of the text columns, but keeps
    the much larger aggregation by customer and day in whole-stage codegen, which ``collect_set`` does not.
    """
    columns = detect_column_roles(log.schema, settings)["text"]
    if not (columns and settings.text_transforms):
        return {}
    if day_range is not None:
        log = log.filter(day_range.holds(to_epoch_day(log, settings.date_column)))
    texts = array(*(named(column).cast("string") for column in columns))
    distinct_values = (
        log.select(posexplode(texts).alias("index", "text")).dropna().distinct()
    )
    # Spark applies this limit within each task first, so a high-cardinality column is never fully collected.
    rank = row_number().over(Window.partitionBy("index").orderBy("text"))
    top_values = (
        distinct_values.withColumn("place", rank)
        .filter(col("place") <= MAX_BITMASK_VALUES + 1)
        .collect()
    )
    values_by_column = {
        column: [text for column_index, text, _ in top_values if column_index == index]
        for index, column in enumerate(columns)
    }
    return {
        column: values
        for column, values in values_by_column.items()
        if len(values) <= MAX_BITMASK_VALUES
    }


class FeatureSet:
    """Feature definitions for one log: ``<transform>_<column>``, plus recency and frequency.

    Select ``inputs`` from the log, aggregate them with ``of_rows``, optionally ``merge`` the partial
    aggregates, and convert the statistics to features with ``finish``. Set ``for_merging``
    if the aggregates will be merged. ``vocabularies`` affect performance only, never the result.

    With ``texts_apart``, text inputs without a vocabulary are listed in ``wide_texts`` and excluded
    from ``of_rows``. Aggregate them separately with ``of_wide_texts``, over deduplicated rows.
    """

    def __init__(
        self,
        schema: StructType,
        settings: Settings,
        for_merging: bool = False,
        vocabularies: Mapping[str, list[str]] | None = None,
        texts_apart: bool = False,
    ) -> None:
        self.inputs: list[Column] = []
        self.wide_texts: list[str] = []
        self._features: dict[str, Column] = {}
        self._statistics: dict[str, tuple[Statistic, str]] = {
            ROW_COUNT: (COUNT, DAY),
            FIRST_SEEN: (MIN, DAY),
            LAST_SEEN: (MAX, DAY),
        }
        roles = detect_column_roles(schema, settings)
        used_columns = {*settings.role_columns, *chain(*roles.values())}
        if skipped := [name for name in schema.names if name not in used_columns]:
            logger.info("Columns that give no features: %s", ", ".join(skipped))
        numeric_transforms = {
            name: get_numeric_transform(name)
            for name in map(str.lower, settings.numeric_transforms)
        }
        text_transforms = {
            name: get_text_transform(name)
            for name in map(str.lower, settings.text_transforms)
        }
        use_count_distinct = (
            text_transforms.keys() == COUNT_DISTINCT_TRANSFORMS.keys()
            and not for_merging
        )
        for column in roles["numeric"]:
            self._add(
                column,
                nan_as_null(named(column), schema[column].dataType),
                numeric_transforms,
            )
        for column in roles["boolean"]:
            self._add(column, named(column).cast("long"), numeric_transforms)
        for column in roles["text"]:
            text = named(column).cast("string")
            if vocabularies and column in vocabularies:
                self._add(
                    column,
                    *encode_as_bitmask(text, text_transforms, vocabularies[column]),
                )
            elif texts_apart and text_transforms:
                self.wide_texts.append(
                    self._add(
                        column,
                        text,
                        {
                            name: DEDUPLICATED_TEXT_TRANSFORMS[name]
                            for name in text_transforms
                        },
                    )
                )
            else:
                self._add(
                    column,
                    text,
                    (
                        COUNT_DISTINCT_TRANSFORMS
                        if use_count_distinct
                        else text_transforms
                    ),
                )
        if not self._features:
            raise ValueError(
                "No features found: the log has no numeric, boolean or text column"
            )

    def _add(self, column: str, value: Column, transforms: dict[str, Transform]) -> str:
        source = f"_input{len(self.inputs)}"
        self.inputs.append(value.alias(source))
        for name, transform in transforms.items():
            required_stats = {
                f"{source}_{statistic.name}": (statistic, source)
                for statistic in transform.statistics
            }
            self._statistics.update(required_stats)
            self._features[f"{name}_{column}"] = transform.finish(
                *map(col, required_stats)
            )
        return source

    @property
    def names(self) -> list[str]:
        """The generated feature names, in output column order."""
        return list(self._features)

    @property
    def medians(self) -> dict[str, str]:
        """A mapping from each median statistic's name to its input column."""
        return {
            name: source
            for name, (statistic, source) in self._statistics.items()
            if statistic.name == "median"
        }

    def of_rows(
        self, mergeable: bool | None = None, besides: Collection[str] = ()
    ) -> list[Column]:
        """Return aggregates over raw rows, excluding ``besides`` and optionally filtering by ``mergeable``."""
        return [
            statistic.of_rows(source).alias(name)
            for name, (statistic, source) in self._statistics.items()
            if mergeable in (None, statistic.of_parts is not None)
            and source not in self.wide_texts
            and name not in besides
        ]

    def of_wide_texts(self) -> list[Column]:
        """Return the aggregates for ``wide_texts``, which expect rows with deduplicated text values."""
        return [
            statistic.of_rows(source).alias(name)
            for name, (statistic, source) in self._statistics.items()
            if source in self.wide_texts
        ]

    def of_parts(self, window_spec: WindowSpec | None = None) -> dict[str, Column]:
        """Return expressions that merge partial aggregates over a group or ``window_spec``. Call ``settle`` next."""

        def build_merge_expr(agg_expr: Column | dict[str, Column]) -> Column:
            if isinstance(agg_expr, dict):
                return struct(
                    *(
                        build_merge_expr(field_expr).alias(name)
                        for name, field_expr in agg_expr.items()
                    )
                )
            return agg_expr if window_spec is None else agg_expr.over(window_spec)

        return {
            name: build_merge_expr(statistic.of_parts(name))
            for name, (statistic, _) in self._statistics.items()
            if statistic.of_parts
        }

    def settle(self, merged: DataFrame) -> DataFrame:
        """Reduce the lists collected by ``of_parts``, such as per-day sets, to one statistic each."""
        return merged.withColumns(
            {
                name: statistic.after_merge(col(name))
                for name, (statistic, _) in self._statistics.items()
                if statistic.after_merge
            }
        )

    def merge(self, partials: DataFrame, *keys: str) -> DataFrame:
        """Merge partial aggregates by key."""
        return self.settle(
            partials.groupBy(*keys).agg(
                *(agg_expr.alias(name) for name, agg_expr in self.of_parts().items())
            )
        )

    def finish(self, statistics: DataFrame) -> DataFrame:
        """Add the feature columns. Decimal amounts are summed exactly and only cast to double here."""
        table = statistics.withColumns(self._features)
        widened_columns = {
            field.name: named(field.name).cast(
                _WIDENED_TYPES[field.dataType.typeName()]
            )
            for field in table.schema
            if field.name in self._features
            and field.dataType.typeName() in _WIDENED_TYPES
        }
        return table.withColumns(widened_columns)
