"""Parse an HTML page into blocks of visible text, each with its tag path from the root."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from html.parser import HTMLParser
from typing import NamedTuple

from orecart.llm.html_names import (
    COMMENTS_HEADING,
    is_inline_boilerplate,
    extract_element_names,
)

# Element categories, based on the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr
    ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_PROSE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Every page has exactly one of each, even if the tags are omitted.
IMPLIED_TAGS = frozenset("body head html".split())
# ARIA roles that are treated as the tag of the same name.
ROLES = frozenset("article form main search".split())
# For elements whose end tag may be missing: (tags they implicitly close, scope boundaries that stop the search).
IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(\d{9,})")


class PathNode(NamedTuple):
    """The last element of a tag path, with the index of its parent path.

    Elements with the same tag are distinguished by their class (stored in ``style``), their ``names`` and, if they
    have no class, the tags of their ``children``. Similar containers thus share a path, while a sidebar gets its own.
    """

    parent: int
    tag: str
    style: str = ""
    names: frozenset[str] = frozenset()
    children: frozenset[str] = frozenset()


class Block(NamedTuple):
    """Whitespace-normalized text between two block boundaries, with the number of characters inside links."""

    path: int
    text: str
    linked: int


class _OpenElement(NamedTuple):
    """An open element. ``block_depth`` is the stack index of the nearest block element: itself or an ancestor."""

    tag: str
    element: int
    silent: bool
    block_depth: int


def parse_blocks(html: str) -> tuple[list[PathNode], list[Block]]:
    """Return a page's tag paths, parents before children, and its text blocks in document order.

    Accepts any string and runs in linear time. Unterminated tags and comments are dropped, as in browsers.
    """
    parser = _BlockParser()
    # Truncate overlong character references: they are out of range anyway, and int() rejects thousands of digits.
    parser.feed(
        _OVERLONG_CHARREF_PATTERN.sub(
            lambda match: "&#" + (match[1].lstrip("0")[:8] or "0"),
            html.lstrip("\ufeff"),
        )
    )
    # Flush the trailing text. Calling close() would rescan an unterminated tag from each "<" in it.
    parser.feed("\n")
    parser.end_block()

    child_tags = defaultdict(set)
    for element in parser.elements:
        child_tags[element.parent].add(element.tag)
    paths = {parser.elements[0]: 0}
    element_paths = [0]
    for index, (parent, tag, style, names, _) in enumerate(parser.elements[1:], 1):
        node = PathNode(
            element_paths[parent],
            tag,
            style,
            names,
            frozenset(() if style else child_tags.get(index, ())),
        )
        element_paths.append(paths.setdefault(node, len(paths)))
    return list(paths), [
        Block(element_paths[element], text, link_chars)
        for element, text, link_chars in parser.texts
    ]


class _BlockParser(HTMLParser):
    """Collects visible block elements and text blocks, each block with its element index and link character count."""

    def __init__(self) -> None:
        super().__init__()
        self.elements = [PathNode(0, "body")]
        self.texts: list[tuple[int, str, int]] = []
        self._stack = [_OpenElement("body", 0, False, 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in IMPLIED_TAGS:
            return
        self._end_implicitly(tag)
        parent, attributes = self._stack[-1], dict(attrs)
        names = extract_element_names(tag, attributes)
        is_block = (
            tag in BLOCK_TAGS
            or tag not in VOID_TAGS
            and is_inline_boilerplate(tag, names)
        )
        if is_block and not parent.silent:
            self.end_block()
        if tag in VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
            return
        skip_text = parent.silent or tag in NON_PROSE_TAGS or "hidden" in attributes
        skip_text = (
            skip_text
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "") is not None
        )
        element = parent.element
        if is_block and not skip_text:
            effective_tag = (
                attributes["role"] if attributes.get("role") in ROLES else tag
            )
            self.elements.append(
                PathNode(element, effective_tag, attributes.get("class") or "", names)
            )
            element = len(self.elements) - 1
        depth = len(self._stack)
        self._stack.append(
            _OpenElement(
                tag, element, skip_text, depth if is_block else parent.block_depth
            )
        )
        self._depths[tag].append(depth)

    def handle_endtag(self, tag: str) -> None:
        if not self._depths[tag]:
            self.handle_data(" " if tag in ("br", "p") else "")
            return
        depth = self._depths[tag][-1]
        # Ignore an inline element's end tag while a block inside it is still open.
        if tag in NON_PROSE_TAGS or self._stack[depth].block_depth in (
            depth,
            self._stack[-1].block_depth,
        ):
            self._end_from(depth)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].silent:
            self._parts.append(data)
            if self._depths["a"]:
                self._linked += len(data.strip())

    def parse_starttag(self, i: int) -> int:
        end = super().parse_starttag(i)
        # Recover from an unclosed quote by skipping only the tag that contains it.
        return end if end >= 0 else self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._parts:
            text = " ".join("".join(self._parts).split())
            if text:
                self.texts.append(
                    (self._stack[-1].element, text, min(self._linked, len(text)))
                )
                self._name_by_heading(self._stack[-1].element, text)
            self._parts, self._linked = [], 0

    def _name_by_heading(self, element: int, text: str) -> None:
        """Add "comments" to the names of a container that starts with a heading like "3 comments"."""
        parent, tag = self.elements[element][:2]
        if (
            tag in HEADING_TAGS
            and tag != "h1"
            and 0 < parent == element - 1
            and COMMENTS_HEADING.fullmatch(text)
        ):
            self.elements[parent] = self.elements[parent]._replace(
                names=self.elements[parent].names | {"comments"}
            )

    def _end_implicitly(self, tag: str) -> None:
        if tag in BLOCK_TAGS and self._depths["p"]:
            self._end_nearest({"p"}, NON_PROSE_TAGS)
        if tag in IMPLICIT_CLOSE_RULES:
            self._end_nearest(*IMPLICIT_CLOSE_RULES[tag])

    def _end_nearest(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> None:
        """Close the innermost open element in ``tags``, unless one of ``boundary_tags`` is open inside it."""
        depth = self._innermost(tags)
        if depth and depth > self._innermost(boundary_tags):
            self._end_from(depth)

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _end_from(self, depth: int) -> None:
        """Close the element at ``depth`` and all its open descendants."""
        for index in reversed(range(depth, len(self._stack))):
            if (
                self._stack[index].block_depth == index
                and not self._stack[index].silent
            ):
                self.end_block()
            self._depths[self._stack.pop().tag].pop()
