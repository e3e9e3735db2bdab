"""Parse HTML pages into trees of block elements with text runs as leaves.

Tags are closed as in a browser, so malformed markup still produces a sensible tree. Inline elements
only create a node if their class or role marks them as boilerplate (``FURNITURE``). Content that a
browser would not render as text is skipped.
"""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from enum import IntEnum, IntFlag
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

from skerry.llm.tree_crf import Forest

Kind = IntEnum(
    "Kind",
    "RUN BOX ARTICLE MAIN PARAGRAPH HEADLINE HEADING GROUP ITEM HEADER FURNITURE",
    start=0,
)
Hint = IntFlag("Hint", "CONTENT HEADER FURNITURE")

# Block-level tags by node kind.
_TAGS = {
    Kind.BOX: "div section center details hgroup hr",
    Kind.ARTICLE: "article",
    Kind.MAIN: "main",
    Kind.PARAGRAPH: "p pre address figcaption summary",
    Kind.HEADLINE: "h1",
    Kind.HEADING: "h2 h3 h4 h5 h6 caption legend",
    Kind.GROUP: "ul ol dl table thead tbody tfoot tr blockquote figure form fieldset",
    Kind.ITEM: "li dt dd td th",
    Kind.HEADER: "header",
    Kind.FURNITURE: "nav aside footer menu dialog search",
}
_KINDS = {tag: int(kind) for kind, tags in _TAGS.items() for tag in tags.split()}

# Void elements, and elements whose content is not rendered as text.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = set(
    """script style title noscript template svg iframe object canvas audio video
    select datalist textarea button""".split()
)

# Maps a start tag to the open tags it implicitly closes and the scope tags that stop the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

# Keywords in a class, id or role that indicate an element's purpose.
_HINT_WORDS = {
    Hint.CONTENT: "article content main post entry story prose",
    Hint.HEADER: "header head hdr masthead",
    Hint.FURNITURE: """
        nav navbar navigation topnav menu menubar breadcrumb crumb toolbar topbar pagination pager
        footer foot ftr contentinfo copyright legal disclaimer
        sidebar side aside complementary widget rail related recommended popular trending teaser
        ad adsbygoogle advert advertisement advertising sponsor sponsored promo banner
        cookie consent gdpr notice alert popup modal overlay dialog
        form newsletter subscribe signup login search share sharing social skip
        comment commentlist reply replies respond response discussion feedback
    """,
}
_HINTS = {
    word: int(hint) for hint, words in _HINT_WORDS.items() for word in words.split()
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# References this long are not valid code points and can exceed Python's int conversion limit.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class TextRun(NamedTuple):
    """The text of a leaf node. Runs with the same ``block`` form one output line."""

    node: int
    block: int
    text: str


@dataclass(frozen=True)
class ParsedPages:
    """Nodes for a batch of pages, in document order. Only text runs have non-zero ``chars``."""

    forest: Forest
    kind: np.ndarray
    hints: np.ndarray
    chars: np.ndarray
    link_chars: np.ndarray
    runs: list[list[TextRun]]


def parse_pages(htmls: Iterable[str]) -> ParsedPages:
    """Parse one or more HTML pages into one tree per page."""
    nodes, runs = [], []
    for html in htmls:
        builder = _TreeBuilder(nodes)
        builder.feed(_OVERLONG_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff")))
        builder.close()
        runs.append(builder.runs)
    parent, depth, *columns = np.array(nodes).T.copy()
    return ParsedPages(Forest(parent, depth), *columns, runs)


class _OpenElement(NamedTuple):
    tag: str
    node: int | None


class _TreeBuilder(HTMLParser):
    """Appends ``(parent, depth, kind, hints, chars, link_chars)`` for each node of one page."""

    def __init__(self, nodes: list[tuple]):
        super().__init__()
        self.runs: list[TextRun] = []
        self._nodes = nodes
        self._open = [_OpenElement("", len(nodes))]
        self._n_open = Counter()
        self._pieces = []
        self._link_chars = 0
        self._block = 0
        self._link_depth = 0
        nodes.append((-1, 0, int(Kind.BOX), 0, 0, 0))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        kind = _KINDS.get(tag)
        if kind:
            self._end_implied(tag)
            self._end_run(ends_block=True)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag == "a" and any(name == "href" for name, _ in attrs):
            self._link_depth = len(self._open)
        hints, is_hidden = _read_attributes(attrs) if attrs else (0, False)
        if tag == "form":
            hints |= Hint.FURNITURE.value

        node = self._open[-1].node
        if node is None or is_hidden or tag in _NON_CONTENT_TAGS:
            node = None
        elif kind or (hints and hints & Hint.FURNITURE and not self._n_open["pre"]):
            self._end_run(ends_block=False)
            node = self._add(kind or Kind.BOX, hints)
        elif not self._n_open[tag]:
            return
        self._open.append(_OpenElement(tag, node))
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._n_open[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p":
            self._end_run(ends_block=True)

    def handle_data(self, data: str) -> None:
        if self._open[-1].node is not None:
            self._pieces.append(data)
            if self._link_depth:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip ``<![...>`` sections as browsers do, since the base class may raise on them."""
        return self.parse_bogus_comment(start)

    def close(self) -> None:
        super().close()
        while len(self._open) > 1:
            self._pop()
        self._end_run(ends_block=True)

    def _end_implied(self, tag: str) -> None:
        if self._n_open["p"] and (
            self._open[-1].node is not None or self._open[-1].tag == "p"
        ):
            self.handle_endtag("p")
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            for element in reversed(self._open):
                if element.tag in tags_to_close:
                    self.handle_endtag(element.tag)
                if element.tag in tags_to_close or element.tag in scope_tags:
                    break

    def _pop(self) -> str:
        tag, node = self._open[-1]
        if node is not None and node != self._open[-2].node:
            self._end_run(ends_block=tag in _KINDS)
        self._open.pop()
        self._n_open[tag] -= 1
        if self._link_depth > len(self._open):
            self._link_depth = 0
        return tag

    def _end_run(self, ends_block: bool) -> None:
        if self._open[-1].node is None:
            return
        if self._pieces:
            text = "".join(self._pieces)
            chars = len(text.strip())
            if chars or not ends_block:
                node = self._add(Kind.RUN, 0, chars, min(self._link_chars, chars))
                self.runs.append(TextRun(node, self._block, text))
            self._pieces, self._link_chars = [], 0
        self._block += ends_block

    def _add(self, kind: int, hints: int, chars: int = 0, link_chars: int = 0) -> int:
        parent = self._open[-1].node
        depth = self._nodes[parent][1] + 1
        self._nodes.append((parent, depth, int(kind), hints, chars, link_chars))
        return len(self._nodes) - 1


def _read_attributes(attrs: list[tuple[str, str | None]]) -> tuple[int, bool]:
    """Return an element's hint flags and whether it is hidden."""
    hints, is_hidden = 0, False
    for name, value in attrs:
        if name in ("class", "id", "role", "itemprop"):
            for word in map(str.lower, _NAME_WORD.findall(value or "")):
                hints |= _HINTS.get(word) or _HINTS.get(word.removesuffix("s"), 0)
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE.search(value or "")
        ):
            is_hidden = True
    return hints, is_hidden
