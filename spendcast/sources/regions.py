"""Lookup table that maps area codes to regions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, from_json


def read_region_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON object ``{department: {"code": region}}`` into ``department`` and ``code`` columns."""
    region_map = from_json(
        "value", "map<string, struct<code: string>>", {"mode": "FAILFAST"}
    )
    return (
        spark.read.text(path, wholetext=True)
        .select(explode(region_map).alias("department", "region"))
        .select("department", "region.code")
    )
