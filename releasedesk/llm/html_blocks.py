"""Split HTML into text blocks, each with its tag path from the root.

The parser runs in a single linear-time pass and tolerates malformed markup: unclosed and unmatched tags, any
attribute quoting style, upper case, and pages truncated at any point.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^>]*/>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
      | (?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" or "tag-social" describe an element's contents or topic, not its role.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{8})[0-9]*")

# Elements that structure body text, and elements that only contain other blocks.
FLOW_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre figure figcaption table thead tbody tfoot tr td th "
    "caption section details summary".split()
)
_CONTAINER_TAGS = frozenset("div article main center address fieldset".split())
# Block-level and inline elements that are never article content.
_BOILERPLATE_BLOCK_TAGS = frozenset("nav header footer aside form menu dialog".split())
_BOILERPLATE_INLINE_TAGS = frozenset(
    "button select label template svg canvas object audio video".split()
)
_BLOCK_TAGS = FLOW_TAGS | _CONTAINER_TAGS | _BOILERPLATE_BLOCK_TAGS
# Tags that add no node to the tree: void elements and document structure tags.
_UNTRACKED_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu "
    "breadcrumb breadcrumbs pagination header masthead footer contentinfo copyright sidebar aside complementary "
    "widget related share social newsletter subscribe signup login search cookie cookies consent notice alert "
    "dialog popup modal comment comments reply replies".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


@dataclass(eq=False)
class Element:
    """A block-level element. Elements with the same (tag, first class) sequence from the root share a ``path`` ID."""

    tag: str
    parent: Element | None
    path: int
    furniture: bool = False
    holds_headline: bool = False
    in_article: bool = False


@dataclass
class Block:
    element: Element
    text: str
    link_chars: int


@dataclass
class Page:
    """A parsed page. ``paths`` holds each path's parent path ID and last tag; parents precede their children."""

    paths: list[tuple[int, str]] = field(default_factory=lambda: [(0, "")])
    blocks: list[Block] = field(default_factory=list)


def parse_page(markup: str) -> Page:
    """Parse a page into ordered text blocks, excluding scripts, styles, hidden elements and marked boilerplate."""
    parser = _BlockParser()
    pos = 0
    for token in _MARKUP.finditer(markup):
        if token.start() > pos:
            parser.add_text(markup[pos : token.start()])
        pos = token.end()
        if token["close"]:
            parser.close(token["tag"].lower())
        elif token["tag"]:
            parser.open(token["tag"].lower(), token["attributes"])
    parser.add_text(markup[pos:])
    return parser.finish()


class _BlockParser:
    """Tracks open elements on a stack of (tag, nearest block element, whether text is suppressed) entries."""

    def __init__(self) -> None:
        self._page = Page()
        self._path_numbers: dict[tuple[int, str, str], int] = {}
        self._elements = [Element("", None, 0)]
        self._stack = [("", self._elements[0], False)]
        self._open_tags: Counter[str] = Counter()
        self._runs: list[str] = []
        self._link_chars = 0
        self._in_link = False

    def add_text(self, text: str) -> None:
        if self._stack[-1][2]:
            return
        if "&" in text:
            text = html.unescape(_LONG_REFERENCE.sub(r"&#\1", text))
        self._runs.append(text)
        if self._in_link:
            self._link_chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in _UNTRACKED_TAGS:
            if tag == "br":
                self._runs.append(" ")
            elif tag == "hr":
                self._end_block()
            return
        first_class, has_boilerplate_word, is_hidden = (
            _classify_attributes(attributes) if attributes else ("", False, False)
        )
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                current_tag := self._stack[-1][1].tag
            ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(current_tag)
            element = self._new_block(
                tag, first_class, has_boilerplate_word or tag in _BOILERPLATE_BLOCK_TAGS
            )
        elif attributes.endswith("/") and tag != "a":
            return
        else:
            element = self._stack[-1][1]
            # Syntax highlighters use classes such as "comment", which are not boilerplate inside code.
            is_prose = not (self._open_tags["pre"] or self._open_tags["code"])
            is_hidden = (
                is_hidden
                or tag in _BOILERPLATE_INLINE_TAGS
                or has_boilerplate_word
                and is_prose
            )
            self._in_link = self._in_link or tag == "a" and "href" in attributes.lower()
        self._stack.append((tag, element, is_hidden or self._stack[-1][2]))
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if not self._open_tags[tag]:
            return
        closed_tag = None
        while closed_tag != tag:
            if self._stack[-1][0] in _BLOCK_TAGS:
                self._end_block()
            closed_tag = self._stack.pop()[0]
            self._open_tags[closed_tag] -= 1
        self._in_link = self._in_link and self._open_tags["a"] > 0

    def finish(self) -> Page:
        """Remove boilerplate blocks and return the page.

        A wrapper flagged only by name, such as "sidebar-layout", is kept if it contains the headline. The headline
        in an article's own header is also kept.
        """
        self._end_block()
        for element in reversed(self._elements[1:]):
            element.parent.holds_headline |= element.holds_headline
        for element in self._elements[1:]:
            is_wrapper = element.holds_headline and (
                element.tag == "form" or element.tag not in _BOILERPLATE_BLOCK_TAGS
            )
            is_article_headline = (
                element.tag == "h1"
                and element.in_article
                and element.parent.tag == "header"
            )
            ancestor = element.parent.parent if is_article_headline else element.parent
            element.furniture = (
                ancestor.furniture or element.furniture and not is_wrapper
            )
        self._page.blocks = [
            block for block in self._page.blocks if not block.element.furniture
        ]
        return self._page

    def _new_block(self, tag: str, first_class: str, is_boilerplate: bool) -> Element:
        parent = self._stack[-1][1]
        path_id = self._path_numbers.setdefault(
            (parent.path, tag, first_class), len(self._page.paths)
        )
        if path_id == len(self._page.paths):
            self._page.paths.append((parent.path, tag))
        in_article = parent.in_article or tag in ("article", "main")
        self._elements.append(
            Element(
                tag, parent, path_id, is_boilerplate, tag in ("h1", "main"), in_article
            )
        )
        return self._elements[-1]

    def _end_block(self) -> None:
        if self._runs:
            text = " ".join("".join(self._runs).split())
            if text:
                self._page.blocks.append(
                    Block(self._stack[-1][1], text, min(self._link_chars, len(text)))
                )
            self._runs, self._link_chars = [], 0


def _classify_attributes(attributes: str) -> tuple[str, bool, bool]:
    """Return an element's first class (letters only), whether it has a boilerplate keyword, and whether it is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    classes = values.get("class", "")
    words = _NAME_WORD.findall(
        f"{_DESCRIPTIVE_CLASS.sub('', classes)} {values.get('id', '')} {values.get('role', '')}"
    )
    return (
        "".join(_NAME_WORD.findall(classes.lstrip().partition(" ")[0])),
        not _BOILERPLATE_WORDS.isdisjoint(map(str.lower, words)),
        "hidden" in values or bool(_HIDING_STYLE.search(values.get("style", ""))),
    )
