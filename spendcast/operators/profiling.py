"""Column profiling for raw tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, posexplode, to_json, when
from pyspark.sql.types import AtomicType, DoubleType, FloatType

from spendcast.operators.frames import small_frame
from spendcast.operators.transactions import nan_to_null


def _to_canonical_string(table: DataFrame, name: str) -> Column:
    """Serialize a column so that two strings match if and only if the original values are equal."""
    value = nan_to_null(table, name)
    data_type = table.schema[name].dataType
    if isinstance(data_type, (FloatType, DoubleType)):
        # Adding zero normalizes -0.0 to 0.0.
        value = value + 0.0
    return value.cast("string") if isinstance(data_type, AtomicType) else to_json(value)


def profile_columns(table: DataFrame) -> DataFrame:
    """Return each column's position, type, row count, non-null count and exact distinct count, in one scan."""
    indexed_values = posexplode(
        array(*(_to_canonical_string(table, name) for name in table.columns))
    )
    counts = (
        table.select(indexed_values.alias("index", "cell"))
        .groupBy("index", "cell")
        .count()
        .groupBy("index")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(col("cell").isNotNull(), col("count"))).alias("non_null_count"),
            count("cell").alias("distinct_count"),
        )
    )
    column_metadata = small_frame(
        table.sparkSession,
        [
            (i, f.name, i + 1, f.dataType.simpleString())
            for i, f in enumerate(table.schema)
        ],
        "index int, column_name string, column_position bigint, data_type string",
    )
    return column_metadata.join(counts, "index", "left").drop("index").fillna(0)
