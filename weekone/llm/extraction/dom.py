"""Parse HTML into trees of block elements with text blocks as leaves, tolerating malformed markup."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape

import numpy as np

from weekone.llm.extraction.markup import (
    TAG_KINDS,
    IGNORED_TAGS,
    PAGE_TAGS,
    RAW_TAGS,
    VOID_TAGS,
    Hint,
    NodeKind,
    read_attributes,
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""

# Matches a comment, a raw text element (self-closing or with content), a tag (captured in three
# groups) or a declaration.
_MARKUP_PATTERN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|({'|'.join(sorted(RAW_TAGS))})(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)"
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE,
)

# Used to truncate decimal character references: eight digits already exceed the Unicode range, and
# Python refuses to parse integers with thousands of digits.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Maps a start tag to (tags it implicitly closes, scope boundary tags). An element is not closed if
# a scope boundary is open inside it.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Separators between adjacent text nodes, ordered from the narrowest gap to the widest.
SEPARATORS = ("", " ", "\n")
NO_GAP, SPACE, NEW_LINE = range(3)


@dataclass(frozen=True)
class Forest:
    """The DOM nodes of multiple pages in document order, stored as one array per property.

    A page's root is its own ``parent``, and a node's subtree extends to ``end`` (exclusive). The
    last five arrays are 0 except for leaves, whose ``texts`` are listed in order. A leaf is a whole
    text block unless an inline element with a boilerplate hint splits it. ``gap`` identifies the
    separator that precedes the leaf.
    """

    texts: list[str]
    parent: np.ndarray
    end: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    hints: np.ndarray
    class_hash: np.ndarray
    characters: np.ndarray
    linked: np.ndarray
    stops: np.ndarray
    inline_tags: np.ndarray
    gap: np.ndarray

    @classmethod
    def parse(cls, pages: Iterable[str]) -> "Forest":
        nodes, texts = [], []
        for html in pages:
            _TreeBuilder(nodes, texts).read(html)
        return cls(texts, *np.array(nodes, np.int64).T.copy())


class _TreeBuilder:
    """Parser for one page that appends each node as a row of ``Forest`` properties."""

    def __init__(self, nodes: list[list[int]], texts: list[str]):
        self._nodes, self._texts = nodes, texts
        # Stack of open elements: (tag, innermost node, is inside a link, text is ignored).
        self._open = [("", len(nodes), False, False)]
        self._levels: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._linked = self._inline_tags = 0
        self._gap = NEW_LINE
        nodes.append([len(nodes), 0, 0, NodeKind.BOX, 0, 0, 0, 0, 0, 0, 0])

    def read(self, html: str) -> None:
        parts = iter(
            [
                None,
                None,
                None,
                None,
                *_MARKUP_PATTERN.split(html.removeprefix("\ufeff")),
            ]
        )
        for _, closing, tag, attributes, text in zip(*[parts] * 5):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                _, _, in_link, ignored = self._open[-1]
                if not ignored:
                    self._pieces.append(_decoded(text))
                    self._linked += in_link * len(text)
        self._flush()
        self._close(1)
        self._nodes[self._open[0][1]][1] = len(self._nodes)

    def _start(self, tag: str, attributes: str) -> None:
        kind = TAG_KINDS.get(
            tag, NodeKind.BOX if "-" in tag and not self._is_within_line() else None
        )
        if kind or tag in ("br", "hr"):
            self._flush()
        if (
            tag in VOID_TAGS
            or tag in PAGE_TAGS
            or (tag in IGNORED_TAGS and attributes.endswith("/"))
        ):
            return
        if kind:
            self._end_implied(tag)
        hints, class_hash, hidden = read_attributes(attributes)
        _, node, in_link, ignored = self._open[-1]
        # In source code, a class name such as "comment" is only used for syntax highlighting.
        if (
            not kind
            and hints >= Hint.CHROME
            and not (self._level("pre") or self._level("code"))
        ):
            kind = NodeKind.INLINE
            self._flush(NO_GAP)
        if kind:
            depth = self._nodes[node][2] + 1
            self._nodes.append([node, 0, depth, kind, hints, class_hash, 0, 0, 0, 0, 0])
            node = len(self._nodes) - 1
        else:
            self._inline_tags += 1
        self._levels[tag].append(len(self._open))
        self._open.append(
            (tag, node, in_link or tag == "a", ignored or hidden or tag in IGNORED_TAGS)
        )

    def _is_within_line(self) -> bool:
        in_paragraph = self._nodes[self._open[-1][1]][3] < NodeKind.BOX
        return (
            in_paragraph
            or self._gap < NEW_LINE
            or not all(map(str.isspace, self._pieces))
        )

    def _end_implied(self, tag: str) -> None:
        if level := self._level("p"):
            self._close(level)
        if tag in _IMPLIED_END_TAGS:
            close_level, scope_level = (
                max(map(self._level, tags)) for tags in _IMPLIED_END_TAGS[tag]
            )
            if close_level > scope_level:
                self._close(close_level)

    def _end(self, tag: str) -> None:
        level = self._level(tag)
        if not level:
            return
        _, node, in_link, ignored = self._open[level]
        _, outer_node, outer_in_link, outer_ignored = self._open[level - 1]
        has_open_blocks = self._open[-1][1] != node
        # A misnested formatting tag that closes early must not close the blocks opened inside it.
        if has_open_blocks and (node, in_link, ignored) == (
            outer_node,
            outer_in_link,
            outer_ignored,
        ):
            return
        if has_open_blocks or node != outer_node:
            closed_nodes = {inner for _, inner, _, _ in self._open[level:]} - {
                outer_node
            }
            all_inline = all(
                self._nodes[inner][3] == NodeKind.INLINE for inner in closed_nodes
            )
            self._flush(NO_GAP if all_inline else NEW_LINE)
        self._close(level)

    def _level(self, tag: str) -> int:
        """Return the stack index of the innermost open ``tag`` element, or 0 if there is none."""
        levels = self._levels[tag]
        return levels[-1] if levels else 0

    def _close(self, level: int) -> None:
        while len(self._open) > level:
            tag, node, _, _ = self._open.pop()
            self._levels[tag].pop()
            self._nodes[node][1] = len(self._nodes)

    def _flush(self, gap_after: int = NEW_LINE) -> None:
        raw = "".join(self._pieces)
        gap = max(self._gap, SPACE * raw[:1].isspace())
        if text := " ".join(raw.split()):
            parent, length = self._open[-1][1], len(text)
            node_fields = [
                parent,
                len(self._nodes) + 1,
                self._nodes[parent][2] + 1,
                NodeKind.TEXT,
                0,
                0,
            ]
            link_length = min(self._linked, length)
            punctuation_count = text.count(".") + text.count(",")
            self._nodes.append(
                [
                    *node_fields,
                    length,
                    link_length,
                    punctuation_count,
                    self._inline_tags,
                    gap,
                ]
            )
            self._texts.append(text)
            gap = SPACE * raw[-1].isspace()
        self._pieces, self._linked, self._inline_tags, self._gap = (
            [],
            0,
            0,
            max(gap, gap_after),
        )


def _decoded(text: str) -> str:
    return unescape(
        _DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text) if "&#" in text else text
    )
