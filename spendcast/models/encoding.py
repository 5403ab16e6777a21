"""Encode feature columns as vectors, using statistics and categories from the training set only."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.ml.feature import CountVectorizerModel, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    get,
    lit,
    posexplode,
    stddev_pop,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from spendcast.functions.names import named
from spendcast.functions.numbers import finite_or_null, is_finite, zero_if_constant
from spendcast.operators.concurrency import together
from spendcast.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    salted_join,
)
from spendcast.operators.ranking import POSITION, with_row_number
from spendcast.operators.training_rows import FeatureColumns
from spendcast.sources.scratch import checkpoint_dataframe

FEATURES = "_features"
_NUMERIC_FEATURES = "_numbers"


class Scale(NamedTuple):
    """Parameters for standardizing a feature as ``(x - mean) / deviation``. Missing values become 0."""

    mean: float = 0.0
    deviation: float = 1.0

    def apply(self, value: Column) -> Column:
        """Return the standardized value. A zero-variance feature is 0 for all rows."""
        if not self.deviation:
            return lit(0.0)
        return coalesce((finite_or_null(value) - self.mean) / self.deviation, lit(0.0))


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], *id_columns: Column | str
) -> DataFrame:
    """Unpivot numeric columns into (``index``, ``number``) rows. Non-finite values become null."""
    values = array(*(named(name).cast("double") for name in columns)).cast(
        "array<double>"
    )
    unpivoted_df = df.select(*id_columns, posexplode(values).alias("index", "number"))
    return unpivoted_df.withColumn("number", finite_or_null(col("number")))


def unpivot_text_columns(
    df: DataFrame, columns: Sequence[str], *id_columns: Column | str
) -> DataFrame:
    """Unpivot text columns into (``index``, ``category``) rows."""
    values = array(*map(named, columns)).cast("array<string>")
    return df.select(*id_columns, posexplode(values).alias("index", "category"))


def _with_vector_column(
    df: DataFrame, output_col: str, values: Column, size: int
) -> DataFrame:
    """Add an array as a vector column. The size metadata saves MLlib from reading rows to infer it."""
    return df.withColumn(output_col, array_to_vector(values)).withMetadata(
        output_col, {"ml_attr": {"num_attrs": size}}
    )


def column_name_at_index(columns: Sequence[str]) -> Column:
    """Return the source column name for an unpivoted row's ``index``."""
    return lit(list(columns)).cast("array<string>")[col("index")]


def indicator_name(column: Column, category: Column) -> Column:
    """Build the indicator name: ``column=category``, or ``column:null`` for the null category."""
    return concat(column, coalesce(concat(lit("="), category), lit(":null")))


def drop_first_categories(categories_df: DataFrame) -> DataFrame:
    """Drop each column's first (reference) category, which the other indicators imply. Nulls sort last."""
    reference_df = categories_df.groupBy("index").agg(F.min("category").alias("first"))
    # Safe to broadcast: there is only one reference category per source column.
    joined_df = categories_df.join(broadcast(reference_df), "index")
    return joined_df.filter(~col("category").eqNullSafe(col("first"))).drop("first")


def fit_scales(train_df: DataFrame, columns: Sequence[str]) -> dict[str, Scale]:
    """Compute each column's mean and population standard deviation, ignoring missing values."""
    value = col("number")
    stats = (
        unpivot_numeric_columns(train_df, columns)
        .filter(value.isNotNull())
        .groupBy("index")
        .agg(avg(value), zero_if_constant(value, stddev_pop(value)))
        .collect()
    )
    scales = {columns[index]: Scale(mean, stddev) for index, mean, stddev in stats}
    return {name: scales.get(name, Scale(0.0, 0.0)) for name in columns}


def standardize(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Standardize the numeric features of ``df`` using statistics from ``train_df``."""
    scales = fit_scales(train_df, FeatureColumns.of(df).numeric)
    return df.withColumns(
        {name: scale.apply(named(name)) for name, scale in scales.items()}
    )


@dataclass(frozen=True)
class Categories:
    """A lookup ``table`` mapping each known ``category`` of the text column at ``index`` to a ``code``.

    Categories stay in a DataFrame, so any cardinality is supported. A column with at most
    ``broadcast_rows`` short categories uses a broadcast join; otherwise it uses a salted join.
    The join strategy affects the query plan but not the codes.
    """

    columns: tuple[str, ...]
    table: DataFrame
    broadcast_rows: int = MAX_BROADCAST_ROWS

    @classmethod
    def slots(
        cls, train_df: DataFrame, columns: tuple[str, ...], per_column: bool
    ) -> Self:
        """Assign one-hot indices to the categories in the training set."""
        return cls.numbered(
            unpivot_text_columns(train_df, columns).distinct(), columns, per_column
        )

    @classmethod
    def numbered(
        cls, distinct_df: DataFrame, columns: tuple[str, ...], per_column: bool
    ) -> Self:
        """Assign zero-based indices in sort order (nulls last), skipping each column's first category."""
        categories_df = drop_first_categories(distinct_df)
        indexed_df = with_row_number(
            categories_df, ["index"] * per_column, ["index", asc_nulls_last("category")]
        )
        return cls(
            columns,
            indexed_df.select("index", "category", (col(POSITION) - 1).alias("code")),
        )

    @classmethod
    def frequencies(cls, train_df: DataFrame, columns: tuple[str, ...]) -> Self:
        """Frequency-encode each category as its row count in the training set."""
        counts_df = (
            unpivot_text_columns(train_df, columns)
            .groupBy("index", "category")
            .agg(F.count("*").alias("code"))
        )
        return cls(columns, checkpoint_dataframe(counts_df))

    @cached_property
    def _lookup(self) -> DataFrame:
        return broadcast_if_small(self.table, self.broadcast_rows)

    @cached_property
    def _lookups(self) -> list[tuple[DataFrame, bool]]:
        """Each column's lookup table and broadcast flag. One large lookup does not stop the others being broadcast."""
        column_dfs = [
            self._lookup.filter(col("index") == index)
            for index in range(len(self.columns))
        ]
        if self._lookup is not self.table:
            return [(codes_df, True) for codes_df in column_dfs]
        lookup_dfs = [
            broadcast_if_small(codes_df, self.broadcast_rows) for codes_df in column_dfs
        ]
        return [
            (lookup_df, lookup_df is not codes_df)
            for lookup_df, codes_df in zip(lookup_dfs, column_dfs)
        ]

    def with_code(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add the category code for ``column``, or null if unmatched. The struct join key makes the join null-safe."""
        keyed_df = df.withColumn("_key", struct(named(column).alias("category")))
        lookup_df, is_broadcast = self._lookups[self.columns.index(column)]
        codes_df = lookup_df.select(
            struct("category").alias("_key"), col("code").alias(output_col)
        )
        if is_broadcast or df.isStreaming:
            return keyed_df.join(codes_df, "_key", "left").drop("_key")
        key_counts_df = (
            keyed_df.groupBy("_key")
            .agg(F.count("*").alias("_rows"))
            .join(codes_df, "_key", "left")
        )
        return checkpoint_dataframe(
            salted_join(keyed_df, key_counts_df, ["_key"], "_rows").drop("_key")
        )


def with_indicator_slots(
    df: DataFrame, train_df: DataFrame, broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add ``<column>_slot``, the one-hot index of each text feature, and ``indicator_count``.

    The slot is null for the reference category and for unseen categories.
    """
    category_index = Categories.slots(
        train_df, FeatureColumns.of(df).text, per_column=False
    )
    category_index = replace(category_index, broadcast_rows=broadcast_rows)
    for name in category_index.columns:
        df = category_index.with_code(df, name, f"{name}_slot")
    return df.withColumn(
        "indicator_count", lit(category_index.table.count()).cast("long")
    )


@dataclass(frozen=True)
class Encoding:
    """A fitted encoder that builds feature vectors: scaled numeric features, then encoded text features.

    Each fit method uses the same encoding regardless of cardinality, and unseen categories
    are always encoded as zeros.

    Attributes:
        scales: Scaling parameters for each numeric column.
        indicators: Indicator names chosen by feature selection, for each text column.
        categories: The fully encoded text columns and their category codes.
        slot_counts: Number of indicators per column, if the codes are one-hot indices.
    """

    scales: dict[str, Scale]
    indicators: dict[str, list[str]] = field(default_factory=dict)
    categories: Categories | None = None
    slot_counts: dict[str, int] | None = None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        excluded: Collection[str] = (),
        for_trees: bool = False,
    ) -> Self:
        """Fit an encoder on all feature columns of ``train_df``.

        Text columns are one-hot encoded as sparse vectors, dropping the first category. Tree
        models store a bin per row and indicator regardless of sparsity, so ``for_trees`` uses
        frequency encoding instead: each category becomes its training row count.
        """
        columns = FeatureColumns.of(train_df, excluded)
        scales, frequencies = together(
            train_df.sparkSession,
            lambda: fit_scales(train_df, columns.numeric),
            lambda: (
                Categories.frequencies(train_df, columns.text) if columns.text else None
            ),
        )
        encoder = cls(scales, {}, frequencies)
        return encoder if for_trees else encoder.with_indicators()

    def with_indicators(self) -> Self:
        """Convert frequency encoding to one-hot encoding without rescanning the training set."""
        if not self.categories:
            return self
        columns = self.categories.columns
        category_index = Categories.numbered(
            self.categories.table.drop("code"), columns, per_column=True
        )
        counts = sorted(category_index.table.groupBy("index").count().collect())
        return replace(
            self,
            categories=category_index,
            slot_counts={columns[index]: count for index, count in counts},
        )

    @classmethod
    def fit_selected(cls, train_df: DataFrame, names: Collection[str]) -> Self:
        """Fit an encoder on only the given encoded feature names, as returned by feature selection."""
        columns = FeatureColumns.of(train_df)
        indicators = {
            column: selected
            for column in columns.text
            if (
                selected := sorted(
                    n for n in names if n.startswith((f"{column}=", f"{column}:null"))
                )
            )
        }
        return cls(
            fit_scales(train_df, [name for name in columns.numeric if name in names]),
            indicators,
        )

    @classmethod
    def unscaled(cls, columns: Sequence[str]) -> Self:
        """Create an encoder that leaves numeric columns unscaled and fills missing values with 0."""
        return cls({name: Scale() for name in columns})

    @property
    def _coded_columns(self) -> list[str]:
        if self.slot_counts is not None:
            return list(self.slot_counts)
        return list(self.categories.columns) if self.categories else []

    @property
    def _chosen_indicators(self) -> list[str]:
        return [name for names in self.indicators.values() for name in names]

    @property
    def columns(self) -> list[str]:
        """The input columns that the encoder was fitted on."""
        return [
            *self.scales,
            *self.indicators,
            *(self.categories.columns if self.categories else ()),
        ]

    @property
    def names(self) -> list[str]:
        """Feature names in vector order. A fully encoded text column appears once, under its column name."""
        return [*self.scales, *self._chosen_indicators, *self._coded_columns]

    @property
    def width(self) -> int:
        """The size of the feature vector."""
        return sum((self.slot_counts or {}).get(name, 1) for name in self.names)

    def keeping(self, names: Collection[str]) -> Self:
        """Restrict an encoder of selected features to ``names``, preserving the existing feature order."""
        if self.categories:
            raise ValueError("Only an encoding of selected features can be narrowed")
        selected = set(names)
        indicators = {
            column: retained
            for column, indicator_names in self.indicators.items()
            if (retained := [name for name in indicator_names if name in selected])
        }
        return type(self)(
            {name: scale for name, scale in self.scales.items() if name in selected},
            indicators,
        )

    def without_constants(self) -> Self:
        """Return a copy without the numeric features that have zero variance in the training set."""
        return replace(
            self,
            scales={n: scale for n, scale in self.scales.items() if scale.deviation},
        )

    @cached_property
    def _scaled_numbers(self) -> Column:
        """Scaled numeric features as an array. One loop is faster than generated code for per-column expressions."""

        def scale_value(value: Column, scale: Column) -> Column:
            mean, stddev = get(scale, 0), get(scale, 1)
            return when(
                is_finite(value) & (stddev != 0), (value - mean) / stddev
            ).otherwise(0.0)

        values = array(*(named(name).cast("double") for name in self.scales)).cast(
            "array<double>"
        )
        scales = lit([list(scale) for scale in self.scales.values()]).cast(
            "array<array<double>>"
        )
        return zip_with(values, scales, scale_value)

    def _with_text(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        coded_df = self.categories.with_code(df, column, "_code")
        if self.slot_counts is None:
            return coded_df.withColumn(output_col, zeroifnull("_code")).drop("_code")
        # OneHotEncoder encodes the extra last index as all zeros. The metadata lets it fit without a scan.
        num_slots = self.slot_counts[column]
        metadata = {"ml_attr": {"type": "nominal", "num_vals": num_slots + 1}}
        indexed_df = coded_df.fillna(num_slots, "_code").withMetadata("_code", metadata)
        return (
            OneHotEncoder(inputCol="_code", outputCol=output_col)
            .fit(indexed_df)
            .transform(indexed_df)
            .drop("_code")
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the feature vector column."""
        input_cols = []
        encoded_df = df.withColumn(_NUMERIC_FEATURES, self._scaled_numbers)
        if vocabulary := self._chosen_indicators:
            active_indicators = array(
                *(
                    indicator_name(lit(column), named(column))
                    for column in self.indicators
                )
            )
            vectorizer = CountVectorizerModel.from_vocabulary(
                vocabulary, "_names", "_indicators"
            )
            encoded_df = vectorizer.transform(
                encoded_df.withColumn("_names", active_indicators)
            )
            input_cols.append("_indicators")
        for column in self._coded_columns:
            input_cols.append(f"_text{len(input_cols)}")
            encoded_df = self._with_text(encoded_df, column, input_cols[-1])
        if not (vocabulary or self.slot_counts):
            values = concat(_NUMERIC_FEATURES, array(*input_cols).cast("array<double>"))
            return _with_vector_column(encoded_df, FEATURES, values, self.width).drop(
                _NUMERIC_FEATURES, *input_cols
            )
        if self.scales:
            encoded_df = _with_vector_column(
                encoded_df, _NUMERIC_FEATURES, col(_NUMERIC_FEATURES), len(self.scales)
            )
            input_cols = [_NUMERIC_FEATURES, *input_cols]
        assembler = VectorAssembler(inputCols=input_cols, outputCol=FEATURES)
        return assembler.transform(encoded_df).drop(
            "_names", _NUMERIC_FEATURES, *input_cols
        )
