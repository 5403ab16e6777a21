"""Small synthetic corpora for the tests."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spendcast.operators.frames import small_frame

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "score",
    "size",
    "count",
    "copies",
    "fingerprint",
    "words",
    "lines",
    "labels",
    "label",
    "toxic",
    "target",
    "taken",
    "start",
    "part",
    "votes",
    "kept",
    "leaks",
    "training",
    "assessment",
    "lot",
    "_salt",
    "a.b",
)
_SYLLABLES = "ba de ki lo mu na pe ri so tu va ze ñé ü".split()


def generate_text(seed: object, n_words: int) -> str:
    """Generate synthetic text with a few common words and many rare ones, as in real text."""
    rng = random.Random(str(seed))
    stop_words = ["the", "of", "and", "to", "in", "is"]

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(stop_words)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(
        generate_word() + "." * (rng.random() < 0.08) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (0, generate_text("plain", 120), "web"),
    (1, None, "web"),
    (2, "", "books"),
    (3, " \t\r\n\x0b\x0c ", None),
    (4, "One", "books"),
    (
        5,
        "İstanbul ÄÖÜ\u00a0K\u212a e\u0301 日本語。\U0001f600 nul\x00byte \x1c\x85 <|endoftext|> it's",
        "Ünï",
    ),
    (6, "\n".join(generate_text(("long", line), 50) for line in range(600)), "web"),
    (7, generate_text("twice", 60), "books"),
    (7, generate_text("twice", 60), "books"),
    (7, generate_text("same id", 70), None),
    (None, generate_text("no id", 80), "web"),
    (None, None, None),
    (-(2**63), "x" * 20_000, ""),
    (2**63 - 1, "again and again\n" * 300, "web"),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame from rows of ID, text and optional source."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    return small_frame(
        spark, padded_rows, "doc_id long, text string, source string"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add unrelated columns with conflicting names, which operators must neither read nor fail on."""
    return df.withColumns({name: lit("unrelated") for name in CONFLICTING_COLUMN_NAMES})


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset of tuples, ignoring order but preserving duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
