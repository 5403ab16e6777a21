"""Find license notices with an exact set-containment join using PPJoin filters (Xiao et al., 2008).

Each text is split into blocks with 50% overlap, so any notice up to half a block long fits within one.
A block matches a template if it contains a minimum fraction of the template's distinct words. With
words ordered by ascending corpus frequency, three filters prune candidates without losing matches:

* length: a block with fewer template words than the required overlap cannot match;
* prefix: a matching pair must share one of its rarest words, so only those are indexed and probed;
* position: enough words must remain on both sides of the join after the first shared word.

Only DataFrame functions are used. Document text is read once and never shuffled. The size of collected
and broadcast data is bounded by the templates, regardless of corpus size.
"""

import math
import re
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_position,
    array_sort,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    contains,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
)

from spendcast.llm.documents import document_id, sanitize_text
from spendcast.llm.license_catalog import PHRASES, TEMPLATES, LicenseTemplate
from spendcast.llm.tables import create_literal_df, materialize

MIN_CONTAINMENT = 0.8
BLOCK_WORDS = 48
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _find_phrase_positions(phrase: str, label: str) -> Column:
    """Return a ``(start, label)`` struct for each occurrence of the phrase in the ``words`` column."""
    phrase_words = _tokenize(phrase)
    starts = F.filter(
        sequence(lit(0), size("words") - 1),
        lambda start: F.slice("words", start + 1, len(phrase_words))
        == lit(phrase_words),
    )
    matches = transform(
        starts,
        lambda start: struct(
            start.cast("long").alias("start"), lit(label).alias("label")
        ),
    )
    has_all_words = forall(
        lit(phrase_words), lambda word: array_contains("words", word)
    )
    return when(has_all_words, matches).otherwise(array())


def _scan_documents(
    docs: DataFrame, phrases: Mapping[str, str], vocabulary: list[str], block_words: int
) -> DataFrame:
    """Return each row's phrase matches (``places``) and ``blocks``, with out-of-vocabulary words set to null."""
    stride = block_words // 2
    lowercase_text = translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    empty_matches = array().cast("array<struct<start: long, label: string>>")
    tokenized_df = docs.select(
        document_id(),
        regexp_extract_all(lowercase_text, lit(_WORD_PATTERN), 0).alias("words"),
    )
    masked_df = tokenized_df.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        size("words").cast("long").alias("n_words"),
        concat(
            empty_matches,
            *(_find_phrase_positions(*entry) for entry in phrases.items()),
        ).alias("places"),
        transform("words", lambda word: when(word.isin(vocabulary), word)).alias(
            "known"
        ),
    )
    starts = sequence(lit(0), greatest(size("known") - stride - 1, lit(0)), lit(stride))
    blocks = transform(starts, lambda start: F.slice("known", start + 1, block_words))
    return materialize(
        masked_df.withColumn("blocks", blocks).drop("known"), "license_blocks"
    )


def _sort_by_frequency(scanned_df: DataFrame, vocabulary: list[str]) -> list[str]:
    """Sort the template vocabulary by descending corpus frequency."""
    words_df = scanned_df.select(explode("blocks").alias("block")).select(
        explode("block").alias("word")
    )
    counts = dict(words_df.dropna().groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda word: (-counts.get(word, 0), word))


def _build_prefix_index(
    templates: Sequence[LicenseTemplate],
    sorted_words: list[str],
    min_containment: float,
) -> list[dict]:
    """Build one index entry per prefix token of each template. Tokens are frequency ranks; rarer words rank higher."""
    rank_by_word = {word: rank for rank, word in enumerate(sorted_words, 1)}
    entries = []
    for template_id, template in enumerate(templates):
        tokens = sorted(
            {rank_by_word[word] for word in _tokenize(template.text)}, reverse=True
        )
        min_overlap = math.ceil(round(min_containment * len(tokens), 9))
        base_entry = {
            "template": template_id,
            "label": template.label,
            "family": template.family,
            "wanted": tokens,
        }
        base_entry |= {
            "needed": min_overlap,
            "name": " ".join(["", *_tokenize(template.name), ""]),
        }
        prefix = tokens[: len(tokens) - min_overlap + 1]
        entries += [
            base_entry | {"token": token, "wanted_left": len(tokens) - pos}
            for pos, token in enumerate(prefix)
        ]
    return entries


def _containment_join(
    scanned_df: DataFrame, templates: Sequence[LicenseTemplate], min_containment: float
) -> DataFrame:
    """Return one row for each (block, template) pair that meets the containment threshold."""
    sorted_words = _sort_by_frequency(scanned_df, _build_vocabulary(templates))
    entries = _build_prefix_index(templates, sorted_words, min_containment)
    global_min_overlap = min(entry["needed"] for entry in entries)
    index_df = create_literal_df(
        scanned_df.sparkSession,
        entries,
        "token int, template int, label string, family string, name string, "
        "wanted array<int>, wanted_left int, needed int",
    )
    ranks = transform(
        array_compact(array_distinct("words")),
        lambda word: array_position(lit(sorted_words), word).cast("int"),
    )
    prefix = F.slice(
        "tokens", 1, greatest(size("tokens") - global_min_overlap + 1, lit(0))
    )
    probes_df = (
        scanned_df.select("row", "doc_id", posexplode("blocks").alias("block", "words"))
        .withColumn("tokens", sort_array(ranks, asc=False))
        .select("*", posexplode(prefix).alias("place", "token"))
    )
    shared_tokens = array_intersect("wanted", "tokens")
    return (
        probes_df.join(broadcast(index_df), "token")
        .filter(size("tokens") >= col("needed"))
        .filter(least(size("tokens") - col("place"), "wanted_left") >= col("needed"))
        # A pair can join on several tokens. Deduplicate by keeping only the row for its rarest shared token.
        .filter(
            (array_max(shared_tokens) == col("token"))
            & (size(shared_tokens) >= col("needed"))
        )
        .withColumns(
            {
                "overlap": size(shared_tokens),
                "containment": size(shared_tokens) / size("wanted"),
            }
        )
    )


def _build_vocabulary(templates: Sequence[LicenseTemplate]) -> list[str]:
    return sorted(
        {
            word
            for template in templates
            for word in _tokenize(f"{template.text} {template.name}")
        }
    )


def _validate_settings(
    templates: Sequence[LicenseTemplate], containment: float, block_words: int
) -> None:
    if not 0 < containment <= 1:
        raise ValueError("containment must lie above 0 and not above 1")
    if not templates or not all(
        0 < len(_tokenize(template.text)) <= block_words // 2 for template in templates
    ):
        raise ValueError(
            "Give at least one template, each with one word to half a block of words"
        )


def find_matching_blocks(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    containment: float = MIN_CONTAINMENT,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return all matches: ``doc_id``, the block's ``first_word``, ``template`` index, ``label`` and ``containment``."""
    _validate_settings(templates, containment, block_words)
    matches_df = _containment_join(
        _scan_documents(docs, {}, _build_vocabulary(templates), block_words),
        templates,
        containment,
    )
    first_word = (col("block") * (block_words // 2)).cast("long").alias("first_word")
    return matches_df.select("doc_id", first_word, "template", "label", "containment")


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    containment: float = MIN_CONTAINMENT,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, phrase matches (``places``), sorted distinct ``labels`` and ``score``.

    Words are runs of ASCII letters (lowercased), digits and non-ASCII characters. ``places`` lists
    the zero-based word offset (``start``) and ``label`` of every exact phrase match. ``labels`` combines
    phrase and template labels, keeping all templates tied for best in a family. ``score`` is 1 if a
    phrase matches, otherwise the highest containment among those templates, or 0 for no match or null text.
    """
    _validate_settings(templates, containment, block_words)
    scanned_df = _scan_documents(
        docs, phrases, _build_vocabulary(templates), block_words
    )
    block_text = concat(lit(" "), array_join("words", " ", "?"), lit(" "))
    adjacent_blocks = (
        Window.partitionBy("row", "family").orderBy("block").rangeBetween(-1, 1)
    )
    match_quality = struct("containment", "overlap")
    best_matches_df = (
        _containment_join(scanned_df, templates, containment)
        .filter(contains(block_text, "name"))
        .withColumn(
            "is_best", match_quality == F.max(match_quality).over(adjacent_blocks)
        )
        .filter("is_best")
        .groupBy("row")
        .agg(
            collect_set("label").alias("matched"),
            F.max("containment").alias("containment"),
        )
    )
    labels = array_sort(array_union("places.label", coalesce("matched", array())))
    score = when(size("places") > 0, 1.0).otherwise(zeroifnull("containment"))
    return scanned_df.join(best_matches_df, "row", "left").select(
        "doc_id", "n_words", "places", labels.alias("labels"), score.alias("score")
    )
