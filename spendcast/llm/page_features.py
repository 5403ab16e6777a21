"""Per-node DOM features for the main content extraction model."""

import math
import re
from collections import Counter

import numpy as np

from spendcast.llm.dom import Node

FEATURES = (
    "element",
    "block",
    "headline",
    "heading",
    "paragraph",
    "item",
    "length",
    "link_share",
    "small_print",
    "core",
    "in_core",
    "above_core",
    "beside_core",
    "in_furniture",
    "in_marked",
    "above_marked",
    "beside_marked",
)

# Tags and id, class and role keywords that page authors use to mark boilerplate and main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright discussion disqus foot footer gdpr header legal "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply respond responses share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
_CONTENT_NAMES = frozenset("article content entry main post story".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = frozenset("blockquote p pre".split())
_ITEM_TAGS = frozenset(
    "caption dd dl dt li ol table tbody td tfoot th thead tr ul".split()
)
_TEXT_LEVEL_TAGS = (_HEADING_TAGS | _PARAGRAPH_TAGS | _ITEM_TAGS) - {"td"}
_SMALL_PRINT_PATTERN = re.compile(
    r"©|copyright|rights reserved|cookie|privacy|subscribe|advertis|sponsored|sign (?:in|up)"
)
_MAX_SMALL_PRINT_CHARS = 300
_MENU_LINKS, _MENU_PROSE_SHARE = 3, 0.25
_BOILERPLATE_DISCOUNT = 0.02
_CORE_SHARE = 0.7
_RIVAL_SHARE = 0.5
_MARKED_SHARE = 0.25


def _subtree_sums(nodes: list[Node], values: list[float]) -> list[float]:
    """Return each node's value plus the values of all its descendants."""
    totals = list(values)
    for i in range(len(nodes) - 1, 0, -1):
        totals[nodes[i].parent] += totals[i]
    return totals


def _propagate_to_descendants(nodes: list[Node], flags: list[bool]) -> list[bool]:
    """Return whether each node or any of its ancestors is flagged."""
    inherited = list(flags)
    for i in range(1, len(nodes)):
        inherited[i] = inherited[i] or inherited[nodes[i].parent]
    return inherited


def _furniture(
    nodes: list[Node],
    chars: np.ndarray,
    prose_chars: list[float],
    h1_counts: list[float],
) -> list[bool]:
    """Flag link lists and nodes marked up as boilerplate, unless they wrap the article or its headline."""
    in_article = _propagate_to_descendants(
        nodes, [node.tag == "article" for node in nodes]
    )
    is_main = [
        node.tag == "main" or (node.tag == "h1" and inside)
        for node, inside in zip(nodes, in_article)
    ]
    is_paragraph = [
        nodes[node.parent].tag in _PARAGRAPH_TAGS
        and 2 * node.link_chars < len(node.text)
        for node in nodes
    ]
    main_counts = _subtree_sums(nodes, is_main)
    paragraph_counts = _subtree_sums(nodes, is_paragraph)
    content_counts = _subtree_sums(
        nodes,
        [
            node.tag == "article" or set() < node.names <= _CONTENT_NAMES
            for node in nodes
        ],
    )
    is_boilerplate = []
    for i, (node, n_links) in enumerate(
        zip(nodes, _subtree_sums(nodes, [node.links for node in nodes]))
    ):
        by_tag = node.tag in _BOILERPLATE_TAGS
        by_name = node.tag == "form" or not node.names.isdisjoint(_BOILERPLATE_NAMES)
        by_links = (
            n_links >= _MENU_LINKS and prose_chars[i] < _MENU_PROSE_SHARE * chars[i]
        )
        has_content_hint = h1_counts[i] or (
            node.tag == "form" and content_counts[i] and chars[i] == chars[0]
        )
        wraps_content = main_counts[i] or (
            not by_tag and has_content_hint and 2 * prose_chars[i] > prose_chars[0]
        )
        is_boilerplate.append(
            (by_tag or by_name or (by_links and not h1_counts[i] + paragraph_counts[i]))
            and not wraps_content
        )
    return is_boilerplate


def _marked(
    nodes: list[Node],
    weights: list[float],
    h1_counts: list[float],
    in_boilerplate: list[bool],
) -> list[bool]:
    """Flag the substantial elements most explicitly marked up as main content, if there are any."""

    def score_markup(i: int, node: Node) -> int:
        is_substantial = weights[i] > _MARKED_SHARE * weights[0] or (
            node.tag == "article" and h1_counts[i]
        )
        if in_boilerplate[i] or not is_substantial:
            return 0
        return (
            2
            if node.tag == "article"
            else int(node.tag == "main" or not node.names.isdisjoint(_CONTENT_NAMES))
        )

    scores = [score_markup(i, node) for i, node in enumerate(nodes)]
    best_score = max(*scores, 1)
    return [score == best_score for score in scores]


def _find_core_node(
    nodes: list[Node], weights: list[float], in_boilerplate: list[bool]
) -> int:
    """Return the index of the headline's container if it is a whole article, else the innermost with most of the prose.

    A container is a whole article if its weight is comparable to the longest run of paragraphs and no matching
    sibling continues the text. If the result is one of several matching sections, their parent is returned instead.
    """
    container_of = [0] * len(nodes)
    direct_weights = Counter()
    for i, node in enumerate(nodes):
        container_of[i] = (
            i
            if node.tag and node.tag not in _TEXT_LEVEL_TAGS
            else container_of[node.parent]
        )
        if node.text and nodes[node.parent].tag not in _HEADING_TAGS:
            direct_weights[container_of[i]] += weights[i]
    prose_container = max(
        i for i in container_of if weights[i] >= _CORE_SHARE * weights[0]
    )
    h1_indices = (
        i for i, node in enumerate(nodes) if node.tag == "h1" and not in_boilerplate[i]
    )
    h1_container = container_of[next(h1_indices, 0)]
    max_direct_weight = max(direct_weights.values(), default=0)
    while weights[h1_container] < _RIVAL_SHARE * max_direct_weight:
        h1_container = container_of[nodes[h1_container].parent]

    def has_matching_sibling(container: int) -> bool:
        return any(
            weight and i != container and nodes[i] == nodes[container]
            for i, weight in direct_weights.items()
        )

    core = (
        h1_container
        if weights[h1_container] < weights[prose_container]
        and not has_matching_sibling(h1_container)
        else prose_container
    )
    is_section = nodes[core].tag == "section" or nodes[core].names
    return nodes[core].parent if is_section and has_matching_sibling(core) else core


def _relative_position_masks(
    nodes: list[Node], selected: list[bool]
) -> tuple[np.ndarray, ...]:
    """Return masks for the selected subtrees, their ancestors and all other nodes; all false if nothing is selected."""
    inside = np.array(_propagate_to_descendants(nodes, selected))
    contains = np.array(_subtree_sums(nodes, selected)) > 0
    return inside, contains & ~inside, contains[0] & ~contains & ~inside


def extract_node_features(nodes: list[Node]) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per node.

    The *core* is the article container inferred from the page's prose and headline, and needs no semantic
    markup. The *marked* (main content) and *furniture* (boilerplate) features come from the page's own markup.
    """
    chars = np.array(_subtree_sums(nodes, [len(node.text) for node in nodes]))
    non_link_chars = [len(node.text) - node.link_chars for node in nodes]
    prose_chars = _subtree_sums(nodes, non_link_chars)
    h1_counts = _subtree_sums(nodes, [node.tag == "h1" for node in nodes])
    in_boilerplate = _propagate_to_descendants(
        nodes, _furniture(nodes, chars, prose_chars, h1_counts)
    )
    weights = _subtree_sums(
        nodes,
        [
            n_chars * (_BOILERPLATE_DISCOUNT if is_boilerplate else 1)
            for n_chars, is_boilerplate in zip(non_link_chars, in_boilerplate)
        ],
    )
    is_core = (
        np.arange(len(nodes)) == _find_core_node(nodes, weights, in_boilerplate)
    ).tolist()
    is_block = np.array([not node.tag for node in nodes])
    parent_tags = ["" if node.tag else nodes[node.parent].tag for node in nodes]
    columns = (
        ~is_block,
        is_block,
        [tag == "h1" for tag in parent_tags],
        *(
            [tag in tag_group for tag in parent_tags]
            for tag_group in (_HEADING_TAGS, _PARAGRAPH_TAGS, _ITEM_TAGS)
        ),
        is_block * np.minimum(np.log1p(chars) / math.log(_MAX_SMALL_PRINT_CHARS), 1),
        is_block * (chars - prose_chars) / np.maximum(chars, 1),
        [
            len(node.text) < _MAX_SMALL_PRINT_CHARS
            and bool(_SMALL_PRINT_PATTERN.search(node.text.lower()))
            for node in nodes
        ],
        is_core,
        *_relative_position_masks(nodes, is_core),
        in_boilerplate,
        *_relative_position_masks(
            nodes, _marked(nodes, weights, h1_counts, in_boilerplate)
        ),
    )
    return np.array(columns, np.float32).T
