"""Prepare raw documents for LLM training: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the Spark session, the previous stage's output and the input data directory. Every
stage except the last preserves the input columns. Null text is treated as an empty string, and
empty input produces empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spendcast.llm import decontamination, mixing, presets, simhash, toxicity
from spendcast.llm.tables import materialize
from spendcast.session import build_session
from spendcast.sources.datasets import read_table
from spendcast.sources.scratch import unique_name
from spendcast.sources.warehouse import Warehouse


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Duplicate rows are kept or dropped together."""
    return toxicity.drop_toxic(docs, presets.train_toxicity_model(docs, data_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Blank texts form one cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the ``benchmark`` table. Blank texts never match."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to each source's target share. Blank texts are dropped."""
    return mixing.plan_mix(docs, presets.TRAINING_MIX).documents()


def write_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write every row, including duplicates, as token ids and return its file position and checksum."""
    return presets.write_and_verify_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs


def materialize_pipeline(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Like :func:`run`, but save each stage's output to a ``warehouse`` table named after the stage.

    Existing tables are not rebuilt, so an interrupted job resumes where it stopped; use a new warehouse
    for different input. The final table's ``stream`` column holds the token file directory.
    """
    spark = warehouse.spark
    *filter_stages, (final_table, _) = STAGES
    docs = read_table(spark, data_dir, "documents")
    for name, stage in filter_stages:
        docs = (
            warehouse.read(name)
            if warehouse.exists(name)
            else warehouse.replace(name, stage(spark, docs, data_dir))
        )
    if not warehouse.exists(final_table):
        token_dir = warehouse.file_path(unique_name("tokens"))
        warehouse.replace(
            final_table,
            presets.write_and_verify_tokens(docs, token_dir).withColumn(
                "stream", lit(token_dir)
            ),
        )
    return warehouse.read(final_table)


def main() -> None:
    """Run the pipeline, then print each stage's row count and the token file directory."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output",
        help="the folder for the results; give it again to resume a stopped job",
    )
    args = parser.parse_args()
    warehouse = Warehouse(
        build_session("corpus pipeline"), unique_name("corpus"), args.output
    )
    token_index_df = materialize_pipeline(warehouse, args.tables)
    for name, _ in STAGES:
        print(f"{name}: {warehouse.read(name).count():,} rows")
    for row in token_index_df.take(1):
        print(f"token files: {row.stream}")


if __name__ == "__main__":
    main()
