"""Extract the main text of web pages with a conditional random field (CRF) over their DOM trees.

Each node is labelled as boilerplate, content, or a wrapper around the content. Parent-child potentials
favour consistent labels within a subtree, so a two-word paragraph in the article is kept while a long
one in the comments is dropped. A block is kept if its marginal probability of being content exceeds 0.5.

Training aggregates gradients across the cluster over a bounded sample of labelled pages. Extraction
sends the small weight matrix to every task and requires no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from spendcast.llm.arrays import from_binary_array, to_binary_array
from spendcast.llm.documents import sanitize_text
from spendcast.llm.dom import Node, parse_page
from spendcast.llm.page_features import FEATURES, extract_node_features
from spendcast.llm.tasks import map_partitions, map_batches
from spendcast.llm.tree_crf import TreeCRF, TreeBatch
from spendcast.sources.scratch import checkpoint_dataframe

BOILERPLATE, CONTENT, WRAPPER = range(3)
MAX_PAGES = 1000
TRAINING_STEPS = 20
_PAGES_PER_TASK = 250

# Initial weights and regularisation target, as log potentials for (boilerplate, content, wrapper).
_PRIOR_FEATURE_WEIGHTS = {
    "block": (0, 0, -12),
    "headline": (0, 7, 0),
    "paragraph": (0, 1, 0),
    "length": (0, 1, 0),
    "link_share": (7, 0, 0),
    "small_print": (4, 0, 0),
    "core": (0, 5, 0),
    "in_core": (0, 1, 0),
    "above_core": (0, 0, 4),
    "beside_core": (1, 0, 0),
    "in_furniture": (16, 0, 0),
    "in_marked": (0, 4, 0),
    "above_marked": (0, 0, 8),
    "beside_marked": (8, 0, 0),
}
_PRIOR_TRANSITION_WEIGHTS = ((0, -8, -8), (-2, 0, -8), (0, -3, -2))
PRIOR_MODEL = TreeCRF(
    np.array(
        [
            *(_PRIOR_FEATURE_WEIGHTS.get(name, (0, 0, 0)) for name in FEATURES),
            *_PRIOR_TRANSITION_WEIGHTS,
        ],
        float,
    )
)

# Also train on each page with some or all markup features masked, to generalise to pages without semantic markup.
_FEATURE_MASKS = [
    np.array([not name.endswith(masked_suffixes) for name in FEATURES])
    for masked_suffixes in ((), ("_marked",), ("_marked", "_furniture"))
]


def _label_blocks_from_markup(features: np.ndarray) -> np.ndarray:
    has_feature = dict(zip(FEATURES, features.T > 0))
    return (
        has_feature["block"] & has_feature["in_marked"] & ~has_feature["in_furniture"]
    )


def _label_blocks_from_text(nodes: list[Node], main_text: str) -> np.ndarray:
    """Return a mask of the blocks that match non-overlapping spans of ``main_text``, matching longest first."""
    remaining = f" {' '.join(main_text.split())} "
    is_content = np.zeros(len(nodes), bool)
    for idx in sorted(
        range(len(nodes)), key=lambda i: (-len(nodes[i].text), nodes[i].link_chars)
    ):
        before, matched, after = remaining.partition(f" {nodes[idx].text} ")
        if matched and nodes[idx].text:
            remaining, is_content[idx] = f"{before} \n {after}", True
    return is_content


def _derive_node_states(parents: list[int], is_content: np.ndarray) -> np.ndarray:
    """Label nodes as content from the content blocks up to their lowest common ancestor, and as wrappers above it."""
    content_counts = is_content.astype(int).tolist()
    for idx in range(len(parents) - 1, 0, -1):
        content_counts[parents[idx]] += content_counts[idx]
    states = np.where(np.array(content_counts) > 0, CONTENT, BOILERPLATE).astype(
        np.int8
    )
    if content_counts[0]:
        states[
            np.flatnonzero(
                (np.array(content_counts) == content_counts[0]) & ~is_content
            )[:-1]
        ] = WRAPPER
    return states


def _build_labelled_trees(partition: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for page in (page for batch in partition for page in batch.to_pylist()):
        nodes = parse_page(page["html"])
        parents = [node.parent for node in nodes]
        features = extract_node_features(nodes)
        is_content = (
            _label_blocks_from_markup(features)
            if page["label"] is None
            else _label_blocks_from_text(nodes, page["label"])
        )
        if page["label"] is not None or is_content.any():
            arrays = (
                np.array(parents, np.int32),
                features.ravel(),
                _derive_node_states(parents, is_content),
            )
            yield [to_binary_array(array, [len(array)]) for array in arrays]


def _compute_gradient(examples: DataFrame, model: TreeCRF) -> np.ndarray:
    def compute_batch_gradient(batch: pa.RecordBatch) -> list:
        trees = TreeBatch.joining(*from_binary_array(batch["parents"], "i4"))
        features = from_binary_array(batch["features"], "f4")[0].reshape(
            -1, len(FEATURES)
        )
        states = from_binary_array(batch["states"], "i1")[0]
        return [
            [
                sum(
                    model.gradient(trees, features * mask, states)
                    for mask in _FEATURE_MASKS
                ).ravel()
            ]
        ]

    gradients = sorted(
        row["slope"]
        for row in map_batches(
            examples, compute_batch_gradient, "slope array<double>"
        ).collect()
    )
    return np.reshape(gradients, (-1, *model.weights.shape)).sum(axis=0)


def train_extractor(
    pages: DataFrame,
    label_column: str | None = None,
    max_pages: int = MAX_PAGES,
    prior: TreeCRF = PRIOR_MODEL,
) -> TreeCRF:
    """Fit the model on at most ``max_pages`` distinct pages, sampled by a hash of their ``html`` and label.

    ``label_column`` holds each page's ground-truth main text. If it is omitted or null, labels are
    derived from the page's article markup, and pages without such markup are skipped. Training maximises
    the likelihood under a unit Gaussian prior centred on ``prior``, which is the result if no page is labelled.
    """
    label = col(label_column) if label_column else lit(None).cast("string")
    pages = pages.select(sanitize_text("html"), label.alias("label")).withColumn(
        "lot", xxhash64("html", "label")
    )
    page_hashes = pages.select(
        col("label").isNull().alias("unlabelled"), "lot"
    ).distinct()
    sampled_hashes = page_hashes.orderBy("unlabelled", "lot").limit(max_pages)
    sample = (
        pages.join(broadcast(sampled_hashes), "lot", "left_semi")
        .distinct()
        .coalesce(-(-max_pages // _PAGES_PER_TASK))
    )
    examples = checkpoint_dataframe(
        map_partitions(
            sample,
            _build_labelled_trees,
            "parents binary, features binary, states binary",
        )
    )
    # Rprop (Riedmiller and Braun, 1993) uses only the sign of the gradient and needs no line search.
    weights = prior.weights
    step_sizes = np.full(prior.weights.shape, 0.3)
    signs = np.zeros(prior.weights.shape)
    for _ in range(TRAINING_STEPS):
        gradient = _compute_gradient(examples, TreeCRF(weights)) - (
            weights - prior.weights
        )
        prev_signs = signs
        signs = np.sign(gradient.round(6))
        step_sizes *= np.select(
            [prev_signs * signs > 0, prev_signs * signs < 0], [1.2, 0.5], 1.0
        )
        signs[prev_signs * signs < 0] = 0
        weights = weights + step_sizes * signs
    return TreeCRF(weights)


def predict_main_texts(htmls: list[str], model: TreeCRF) -> Iterator[tuple[str, float]]:
    """Yield each page's main text and confidence, the mean probability of its blocks' keep/drop decisions."""
    pages = [parse_page(html) for html in htmls]
    sizes = np.array([len(nodes) for nodes in pages])
    trees = TreeBatch.joining(
        np.array([node.parent for nodes in pages for node in nodes]), sizes
    )
    marginals, _ = model.marginals(
        trees, np.vstack([extract_node_features(nodes) for nodes in pages])
    )
    for nodes, content_probs in zip(
        pages, np.split(marginals[:, CONTENT], np.cumsum(sizes))
    ):
        blocks = [
            (node.text, prob)
            for node, prob in zip(nodes, content_probs.tolist())
            if node.text
        ]
        confidence = (
            sum(max(prob, 1 - prob) for _, prob in blocks) / len(blocks)
            if blocks
            else 1.0
        )
        yield " ".join(text for text, prob in blocks if prob > 0.5), confidence


def extract_main_text(pages: DataFrame, model: TreeCRF) -> DataFrame:
    """Return each row's ``page_id`` and ``url``, the ``text`` extracted from its ``html``, and a ``confidence``.

    Content blocks are joined with single spaces in document order. Null or empty pages, and pages with
    no main text, produce an empty string. Blocks with a probability of exactly 0.5 are dropped. Rows
    are processed independently, so duplicate rows and null IDs or URLs are preserved.
    """
    return map_batches(
        pages.select(
            col("page_id").cast("long"),
            col("url").cast("string"),
            sanitize_text("html"),
        ),
        lambda batch: (
            batch["page_id"],
            batch["url"],
            *zip(*predict_main_texts(batch["html"].to_pylist(), model)),
        ),
        "page_id long, url string, text string, confidence double",
    )
