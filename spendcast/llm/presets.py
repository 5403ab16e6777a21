"""Default settings and helpers shared by the built-in jobs and the corpus pipeline."""

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32

from spendcast.llm import mixing, token_files, toxicity
from spendcast.sources.datasets import read_table
from spendcast.sources.scratch import ensure_checkpoint_dir, unique_name

TRAINING_MIX = mixing.MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)
NUM_FOLDS = 5
TOXICITY_TEST_FOLD = 0
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def in_fold(fold: int) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string modulo ``NUM_FOLDS`` is ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on ``docs`` using the ``labels`` table in ``data_dir``, holding out the test fold."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.fit_toxicity(docs, labels.filter(~in_fold(TOXICITY_TEST_FOLD)))


def write_and_verify_tokens(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the token stream, and read back each ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``path`` defaults to a new directory under the shared checkpoint directory, and ``tokenizer_dir``
    defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    path = path or f"{ensure_checkpoint_dir(spark)}/{unique_name('tokens')}"
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    token_files.write_tokens(docs, path, tokenizer_path, EOS_TOKEN_ID, by_word=True)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
