"""Predefined corpus jobs. Each takes a SparkSession and the directory containing the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    format_string,
    length,
    lower,
    lpad,
    size,
    struct,
    to_json,
    transform,
    zeroifnull,
)

from spendcast.llm import (
    decontamination,
    extraction,
    licenses,
    line_dedup,
    lm_scoring,
    mixing,
    presets,
    quality,
    simhash,
    toxicity,
)
from spendcast.sources.datasets import read_table


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint, as 16 hex digits, and its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark item count, maximum overlap and findings."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    findings = transform(
        "leaks",
        lambda leak: format_string("%s of item %d", leak["kind"], leak["item_id"]),
    )
    return decontamination.find_leaks(docs_df, benchmark_df).select(
        "doc_id",
        "contaminated",
        size("leaks").alias("n_items"),
        zeroifnull(array_max("leaks.overlap")).alias("overlap"),
        array_join(findings, ", ").alias("findings"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix uses from each document, with its source's size and target."""
    return mixing.plan_mix(
        read_table(spark, data_dir, "documents"), presets.TRAINING_MIX
    ).usage()


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license matches: exact phrase positions, and labels from phrases and notices."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.start").alias("first_word"),
        array_max("places.start").alias("last_word"),
        array_join(array_sort(array_distinct("places.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under PPM and unigram models trained on four of five folds."""
    scores_df = lm_scoring.score_documents(
        read_table(spark, data_dir, "documents"), ~presets.in_fold(1)
    )
    return scores_df.select(
        "doc_id", (~col("training")).alias("held_out"), *scores_df.columns[2:]
    )


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, then read back each document's location, length and checksum."""
    return presets.write_and_verify_tokens(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    return line_dedup.delete_repeated_lines(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, quality score and filter decision."""
    return quality.score_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with the contributing terms and nearest neighbours."""
    docs_df = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(
        docs_df, presets.train_toxicity_model(docs_df, data_dir)
    ).select(
        "doc_id",
        presets.in_fold(presets.TOXICITY_TEST_FOLD).alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        to_json(struct("terms", "neighbours")).alias("evidence"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, using a model trained on the pages with article markup."""
    pages_df = read_table(spark, data_dir, "pages")
    texts_df = extraction.extract_main_text(
        pages_df, extraction.train_extractor(pages_df)
    )
    return texts_df.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "confidence",
    )
