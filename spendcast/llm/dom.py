"""Parse a web page into a tree of visible blocks, tolerating malformed HTML as a browser does."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Block-level elements, void elements, and elements whose content is skipped as non-text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_AD_NAMES = frozenset("ad ads advert advertisement promo sponsored".split())
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
# Open elements that each start tag implicitly closes. Every block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_split_name_parts = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])").findall
# Modifier classes such as has-sidebar, tag-social or comments-open describe an element's state or topic, not its role.
_match_modifier = re.compile(
    r"(?:has|with|without|no|category|tag)[-_A-Z].*|.*[-_](?:open|closed)"
).fullmatch
_search_hidden_style = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
).search
# These are not valid code points, and the longest exceed Python's integer string conversion limit.
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")


@dataclass(slots=True)
class Node:
    """An element, or a leaf holding one block's ``text``. ``names`` are tokens from its id, class, role and itemprop."""

    parent: int
    tag: str = ""
    names: frozenset[str] = frozenset()
    text: str = ""
    link_chars: int = 0
    links: int = 0


class _OpenElement(NamedTuple):
    tag: str
    node: int
    in_link: bool
    unseen: bool


def _names(attributes: dict[str, str]) -> frozenset[str]:
    raw_names = (
        name
        for attr in ("id", "class", "role", "itemprop")
        for name in attributes.get(attr, "").split()
    )
    return frozenset(
        part.lower()
        for name in raw_names
        if not _match_modifier(name)
        for part in _split_name_parts(name)
    )


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node(-1, "body")]
        self._open = [_OpenElement("", 0, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = self._links = 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_chars = min(self._link_chars, len(text))
            self.nodes.append(
                Node(
                    self._open[-1].node,
                    text=text,
                    link_chars=link_chars,
                    links=self._links,
                )
            )
        self._parts, self._link_chars, self._links = [], 0, 0

    def _end_implied(self, tag: str) -> None:
        """Close the elements that ``tag`` implicitly ends, unless inside a skipped element such as ``noscript``."""
        if not (
            self._open[-1].unseen
            and any(self._open_tags[name] for name in _SKIPPED_TAGS)
        ):
            while (
                parent_tag := self.nodes[self._open[-1].node].tag
            ) == "p" or parent_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(parent_tag)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag in _BLOCK_TAGS:
            self._end_implied(tag)
        _, node_idx, in_link, in_hidden = self._open[-1]
        is_block = tag in _BLOCK_TAGS and not in_hidden
        if is_block:
            self.end_block()
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
            return
        attributes = {name: value or "" for name, value in attrs}
        names = _names(attributes)
        is_link = tag == "a" and "href" in attributes
        if is_block:
            self.nodes.append(Node(node_idx, tag, names))
            node_idx = len(self.nodes) - 1
        is_hidden = (
            tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or bool(_search_hidden_style(attributes.get("style", "")))
        )
        is_inline_ad = not (is_block or names.isdisjoint(_AD_NAMES))
        self._links += is_link
        self._open.append(
            _OpenElement(
                tag,
                node_idx,
                in_link or is_link,
                in_hidden or is_hidden or is_inline_ad,
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            self.handle_data(" " if tag in _BLOCK_TAGS or tag == "br" else "")
            return
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1].node != self._open[-2].node:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._parts.append(data)
            self._link_chars += element.in_link * len(data.strip())


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, root first, so parents always precede their children.

    Character references are decoded and whitespace within a block is collapsed. Inline markup is
    stripped and the text of inline ads is dropped. Missing or unmatched end tags are tolerated.
    """
    builder = _TreeBuilder()
    # Marked sections are XML-only, so parse them as comments, as browsers do.
    builder.feed(_OVERSIZED_CHAR_REF.sub("\ufffd", html).replace("<![", "<! ["))
    builder.close()
    builder.end_block()
    return builder.nodes
