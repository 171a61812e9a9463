"""Parse HTML into a tree of block nodes with text leaves, and extract per-node features."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements that start a new block of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav ol p
    pre section summary table td th tr ul""".split()
)
# Elements without an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as page text.
INVISIBLE_TAGS = frozenset(
    """audio canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}} | {
    tag: set(group)
    for group in (("dd", "dt"), ("td", "th"), HEADING_TAGS)
    for tag in group
}
# Tags and class, id or role keywords that usually indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright crumbs discussion
    disqus foot footer gdpr header legal login masthead menu modal nav navbar navigation newsletter
    notice overlay pager pagination popup promo recommended related replies reply responses search
    share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar trending
    widget""".split()
)
# Tags and keywords that usually indicate article content.
ARTICLE_TAGS = frozenset({"article", "main"})
ARTICLE_WORDS = frozenset(
    "article body content entry main post prose story text".split()
)
# Phrases that suggest a short block is boilerplate.
BOILERPLATE_PHRASES = re.compile(
    r"©|\b(?:advertisement|all rights reserved|comments?|cookies|copyright|log in|newsletter"
    r"|privacy|read more|related|reply|says:|share this|sign (?:in|up)|sponsored|subscribe|wrote:)"
)

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")
_TEXT_BLOCK_TAGS = HEADING_TAGS | {"p", "pre", "dd", "td", "th", "figcaption"}
_SHORT_BLOCK_LENGTH = 200
_MAX_NAME_LENGTH = 40
TEXT = "#text"


@dataclass(slots=True)
class Node:
    """A block element or text node. ``holds`` and the character counts cover its whole subtree."""

    tag: str
    parent: int
    depth: int
    names: frozenset[str] = frozenset()
    text: str = ""
    characters: int = 0
    linked: int = 0
    paragraphs: int = 0
    opening: str = ""
    holds: set[str] = field(default_factory=set)

    @property
    def role(self) -> str:
        """The role implied by markup alone: "furniture" (boilerplate), "article" or empty."""
        if self.tag in BOILERPLATE_TAGS or not BOILERPLATE_WORDS.isdisjoint(self.names):
            return "furniture"
        if self.tag in ARTICLE_TAGS or not ARTICLE_WORDS.isdisjoint(self.names):
            return "article"
        return ""


def parse(html: str) -> list[Node]:
    """Return the root and all nodes with visible text, in document order. Accepts any string.

    Character references are decoded, and whitespace within a text node is collapsed.
    """
    builder = _TreeBuilder()
    builder.feed(_OVERSIZED_CHAR_REF.sub("\ufffd", html.removeprefix("\ufeff")))
    builder.close()
    builder.end_run()
    for node in reversed(builder.nodes[1:]):
        parent = builder.nodes[node.parent]
        parent.characters += node.characters
        parent.linked += node.linked
        parent.paragraphs += node.characters - node.linked > 40
        parent.holds |= node.holds
        if node.characters:
            parent.opening = (
                parent.tag if parent.tag in _TEXT_BLOCK_TAGS else node.opening
            )
    visible_nodes, index_map = [], {-1: -1}
    for index, node in enumerate(builder.nodes):
        if node.characters or not index:
            index_map[index], node.parent = len(visible_nodes), index_map[node.parent]
            visible_nodes.append(node)
    return visible_nodes


def extract_features(nodes: list[Node]) -> list[list[str]]:
    """Return the feature names for each node of a page."""
    non_link_chars = max(1, nodes[0].characters - nodes[0].linked)
    title_index = max(
        (index for index, node in enumerate(nodes) if node.tag == "h1"), default=None
    )
    has_article = "article" in nodes[0].holds
    in_article = [False] * len(nodes)
    node_features = []
    for index, node in enumerate(nodes):
        in_article[index] = node.tag == "article" or (
            index > 0 and in_article[node.parent]
        )
        zone = (
            "inside" if in_article[index] else "outside" if has_article else "unmarked"
        )
        position = (
            "at"
            if "h1" in node.holds
            else "no" if title_index is None else index < title_index
        )
        text_share_bin = 5 * (node.characters - node.linked) // (non_link_chars + 1)
        link_density_bin = 4 * node.linked // (node.characters + 1)
        kind = node.role or (node.tag if node.tag in ("p", "li", "td", TEXT) else "box")
        features = [
            f"tag {node.tag}",
            f"{kind} {zone}",
            f"{kind} links {link_density_bin}",
        ]
        if node.tag != TEXT:
            features += (
                f"tag {node.tag} {zone} title {position}",
                f"{kind} title {position}",
                f"{node.tag} opens with {node.opening}, paragraphs {node.paragraphs > 0}, {zone}",
                f"{kind} share {text_share_bin}",
                f"{kind} size {node.characters.bit_length() // 2}",
                f"{kind} paragraphs {min(node.paragraphs, 3)}",
                *(f"{kind} holds {marker}" for marker in sorted(node.holds)),
                *(f"name {name}" for name in sorted(node.names)),
            )
        node_features.append(features)
    return node_features


class _OpenElement(NamedTuple):
    """A parser stack entry: the tag, the node that receives its text, and that node's stack index."""

    tag: str
    node: int
    height: int
    unseen: bool


class _TreeBuilder(HTMLParser):
    """A lenient parser that infers missing end tags and ignores unmatched ones, much like a browser."""

    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("#page", -1, 0)]
        self._stack, self._open_tags = [_OpenElement("#page", 0, 0, False)], Counter()
        self._run, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            return self._void(tag)
        if tag in ("html", "head", "body"):
            return
        if (
            tag in BLOCK_TAGS
            and self._stack[-1].unseen == self._stack[self._stack[-1].height].unseen
        ):
            while (block := self._stack[self._stack[-1].height]).tag in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close_from(block.height)
        attributes = {name: value or "" for name, value in attrs}
        name_text = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        names = frozenset(map(str.lower, _NAME_WORD.findall(name_text)))
        _, node, height, parent_hidden = self._stack[-1]
        hidden = (
            "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
        )
        if not parent_hidden and (
            tag in BLOCK_TAGS or not BOILERPLATE_WORDS.isdisjoint(names)
        ):
            self.end_run()
            markers = {tag} & {"article", "button", "form", "h1", "main"}
            self.nodes.append(
                Node(tag, node, self.nodes[node].depth + 1, names, holds=markers)
            )
            node = len(self.nodes) - 1
            height = len(self._stack)
        self._stack.append(
            _OpenElement(
                tag, node, height, parent_hidden or hidden or tag in INVISIBLE_TAGS
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return self.handle_data(" " if tag in ("p", "br") else "")
        heights = reversed(range(len(self._stack)))
        height = next(height for height in heights if self._stack[height].tag == tag)
        element = self._stack[height]
        if element.height < height < self._stack[-1].height and not element.unseen:
            # Closing an inline element must not close the blocks opened inside it.
            self._stack[height] = element._replace(tag="")
            self._open_tags[tag] -= 1
        else:
            self._close_from(height)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._run.append(data)
            self._linked += len(data) if self._open_tags["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` sections, since the base class fails on types it does not recognize."""
        return self.parse_bogus_comment(i, report)

    def end_run(self) -> None:
        """Flush the text buffered since the last block boundary into a leaf node."""
        if text := " ".join("".join(self._run).split()):
            parent = self._stack[-1].node
            leaf = Node(
                TEXT,
                parent,
                self.nodes[parent].depth + 1,
                text=text,
                characters=len(text),
            )
            leaf.opening = "a name" if len(text) < _MAX_NAME_LENGTH else "text"
            leaf.linked = min(self._linked, len(text))
            if len(text) < _SHORT_BLOCK_LENGTH and BOILERPLATE_PHRASES.search(
                text.lower()
            ):
                leaf.holds.add("stock phrase")
            self.nodes.append(leaf)
        self._run, self._linked = [], 0

    def _void(self, tag: str) -> None:
        if tag in ("br", "hr"):
            self.handle_data(" ")
        elif tag == "input":
            self.nodes[self._stack[-1].node].holds.add("form")

    def _close_from(self, height: int) -> None:
        if height <= self._stack[-1].height:
            self.end_run()
        self._open_tags.subtract(element.tag for element in self._stack[height:])
        del self._stack[height:]
