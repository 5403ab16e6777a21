"""Mix sources to target weights, so that every stretch of the training order has the right shares.

Each source's documents are shuffled, laid end to end and cut into blocks of equally many words.
Slot ``i`` of the training order gets the ``i``-th van der Corput point, the cumulative targets say
which source that point falls to, and a source's ``n``-th slot takes its ``n``-th block. In any
prefix of the order, a source is then off its share by only a logarithmic number of blocks.

Only DataFrame functions are used. Texts are read for their size and never shuffled, and neither a
hot source nor a great many sources are sorted in one task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    conv,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_count,
    reverse,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from spendcast.llm.documents import replicate_rows, row_key, sanitize_text
from spendcast.llm.tables import with_offsets
from spendcast.operators.joins import salted_join
from spendcast.sources.scratch import checkpoint_dataframe

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_POINTS_PER_BUCKET = 4096


@dataclass(frozen=True)
class MixConfig:
    """What a mix should hold.

    ``weights`` maps sources to weights, 0 for any other, or is a pattern that repeats over the
    sources in code point order, null last. The sources share ``budget`` times the corpus's words.
    None gives more than ``max_epochs`` times its own; the others share the excess by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 1
    block_words: int = 2048
    seed: int = 42

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.budget) < 0
            or min(self.max_epochs, self.block_words) < 1
        ):
            raise ValueError(
                "Weights and the budget cannot be negative; epochs and block words start at 1"
            )

    def weight(self, source: Column, number: Column) -> Column:
        """The weight of a source, given its name and its place among all sources."""
        if isinstance(self.weights, Mapping):
            named = (
                when(source.eqNullSafe(name), float(weight))
                for name, weight in self.weights.items()
            )
            return coalesce(*named, lit(0.0))
        return get(
            lit([float(weight) for weight in self.weights]),
            (number % len(self.weights)).cast("int"),
        )


@dataclass(frozen=True)
class MixPlan:
    """A planned mix.

    ``schedule`` is the training order. Sorted by ``slot`` and ``slot_offset``, its rows say to take
    ``words`` words, from word ``first_word`` on, of document ``doc_id`` in pass ``epoch``. Slot
    numbers have gaps. Every slot holds a full block, but for the last of each source.
    """

    docs: DataFrame
    sized: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Each row's ``doc_id`` and ``size``, its ``source_size`` and ``target``, and the words ``taken``."""
        taken = self.schedule.groupBy("row").agg(F.sum("words").alias("taken"))
        return self.sized.join(taken, "row", "left").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            "origin.source",
        )

    def documents(self) -> DataFrame:
        """The mix as whole input rows: a row comes once for each pass that takes at least half of it."""
        passes = self.schedule.groupBy("row", "epoch").agg(
            F.sum("words").alias("taken")
        )
        counted = passes.join(self.sized, "row").filter("2 * taken >= size")
        return replicate_rows(
            self.docs, counted.groupBy("key").agg(count("*").alias("copies"))
        )


def _with_targets(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """Add ``target``: weight times a common level, or the source's limit if that is less.

    Sources reach their limits in the order of limit per weight. Supposing that all before a given
    one are full gives a lower bound on the level, and the largest of these bounds is the level.
    """
    weight = recipe.weight(col("origin.source"), col("number"))
    most = when(weight > 0, col("source_size") * recipe.max_epochs).otherwise(0)
    weighted = sources.withColumns({"weight": weight, "most": most})
    order = [try_divide("most", "weight"), "number"]
    filling = with_offsets(
        weighted, order, full_words=col("most"), full_weight=col("weight")
    )
    words, weights = filling.agg(
        zeroifnull(F.sum("source_size")), zeroifnull(F.sum("weight"))
    ).first()
    bound = try_divide(
        recipe.budget * words - col("full_words"), weights - col("full_weight")
    )
    level = filling.agg(F.max(bound)).first()[0] or 0.0
    target = least(col("most").cast("double"), level * col("weight"))
    return filling.select(*sources.columns, target.alias("target"))


def _plan_sources(sized: DataFrame, recipe: MixConfig) -> DataFrame:
    """Per source: its target, its ``quota`` of whole words, and its ranges of blocks and words."""
    sources = sized.groupBy("origin").agg(
        F.sum("size").alias("source_size"), count("*").alias("rows")
    )
    numbered = with_offsets(sources, [asc_nulls_last("origin.source")], number=lit(1))
    quota = F.round("target").cast("long")
    planned = _with_targets(numbered, recipe).withColumns(
        {
            "quota": quota,
            "blocks": ceil(quota / recipe.block_words),
            "epochs": zeroifnull(ceil(try_divide(quota, "source_size"))),
        }
    )
    laid_out = col("epochs") * col("source_size")
    return checkpoint_dataframe(
        with_offsets(
            planned, ["number"], first_block=col("blocks"), stream_start=laid_out
        )
    )


def _assign_slots(sources: DataFrame) -> DataFrame:
    """The ``slot`` of every ``block``, with blocks numbered source after source.

    Scaled by a power of two, the points are the slots' numbers with their bits reversed. They hit
    every integer once, so each source gets exactly its blocks; points past the last stay unused.
    """
    blocks = sources.agg(F.sum("blocks")).first()[0] or 0
    bits = max(blocks - 1, 1).bit_length()
    point = conv(reverse(lpad(F.bin("id"), bits, "0")), 2, 10).cast("long")
    points = sources.sparkSession.range(1 << bits).select(
        col("id").alias("slot"), point.alias("point")
    )
    buckets = f"sequence(first_block DIV {_POINTS_PER_BUCKET}, (first_block + blocks - 1) DIV {_POINTS_PER_BUCKET})"
    shares = sources.filter("blocks > 0").select(
        "first_block", "blocks", explode(expr(buckets)).alias("bucket")
    )
    dealt = (
        points.withColumn("bucket", expr(f"point DIV {_POINTS_PER_BUCKET}"))
        .join(shares, "bucket")
        .filter("point >= first_block AND point < first_block + blocks")
        .select("first_block", "slot")
    )
    return with_offsets(dealt, ["first_block", "slot"], block=lit(1)).select(
        "block", "slot"
    )


def _assign_block_segments(sized: DataFrame, recipe: MixConfig) -> DataFrame:
    """The parts of documents that fill each ``block``. Every pass over a source has its own order."""
    passes = sized.filter("size > 0 AND epochs > 0").select(
        "row",
        "key",
        "size",
        "quota",
        "first_block",
        "stream_start",
        explode(sequence(lit(0), col("epochs") - 1)).alias("epoch"),
    )
    order = ["stream_start", "epoch", xxhash64("key", "epoch", lit(recipe.seed)), "row"]
    width = recipe.block_words
    start = greatest("start", col("rank") * width)
    stop = least("stop", (col("rank") + 1) * width)
    return (
        with_offsets(passes, order, before=col("size"))
        .withColumn("start", col("before") - col("stream_start"))
        .withColumn("stop", least(col("start") + col("size"), "quota"))
        .filter("start < stop")
        .withColumn(
            "rank",
            explode(expr(f"sequence(start DIV {width}, (stop - 1) DIV {width})")),
        )
        .select(
            (col("first_block") + col("rank")).alias("block"),
            (start % width).alias("slot_offset"),
            "row",
            "key.doc_id",
            "epoch",
            (start - col("start")).alias("first_word"),
            (stop - start).alias("words"),
        )
    )


def plan_mix(docs: DataFrame, recipe: MixConfig) -> MixPlan:
    """Plan a mix of ``docs`` by their ``source``. Sizes count the words between ASCII white space.

    Each source gives its target, rounded to whole words. The null source is a source. A null or
    blank text has size 0 and is never taken, and repeated rows are separate documents. The plan
    depends on the rows and the seed alone, not on how the rows are partitioned.
    """
    sized = checkpoint_dataframe(
        docs.select(
            row_key(docs),
            # Inside a struct, null joins with null.
            struct(col("source").cast("string").alias("source")).alias("origin"),
            regexp_count(sanitize_text(), lit(_WORD_PATTERN))
            .cast("long")
            .alias("size"),
            monotonically_increasing_id().alias("row"),
        )
    )
    sources = _plan_sources(sized, recipe)
    sized = checkpoint_dataframe(salted_join(sized, sources, ["origin"], "rows"))
    return MixPlan(
        docs,
        sized,
        _assign_slots(sources)
        .join(_assign_block_segments(sized, recipe), "block")
        .drop("block"),
    )
