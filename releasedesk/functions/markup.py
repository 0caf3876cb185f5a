"""Extract HTML elements and text with regular expressions evaluated in the JVM.

Regular expressions are sufficient because the source sites' templates use lower-case tags and double-quoted
attributes, close every element and never nest elements with the same tag.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape
from html.entities import entitydefs, html5

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    call_function,
    coalesce,
    conv,
    decode,
    get,
    left,
    lit,
    lpad,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    translate,
    trim,
    unhex,
    when,
)

_SPACE = r"[\h\v]"
# Matches any whitespace sequence except a single plain space, which is already normalized.
_IRREGULAR_SPACE = rf"{_SPACE}(?:{_SPACE}+|(?<! ))"

# Use greedy quantifiers inside atomic groups. Java evaluates them several times faster than lazy or
# possessive quantifiers, without backtracking into them or recursing on long pages.
_REST_OF_TAG = r'(?>[^>"]*(?:"[^"]*"[^>"]*)*+)>'
_TAG = rf"<[A-Za-z/!]{_REST_OF_TAG}"
_ATTRIBUTE_PREFIX = r'(?>[^>"]*"[^"]*")*?[^>"]*?\s'
_HIDDEN_MARKUP = r"(?s)<(?:!--.*?-->|script\b.*?</script>|style\b.*?</style>)"

# Store each named entity and its decoded value in one lookup string, which is far cheaper in a query plan than a
# 2,000-entry map. The string is searched from the end, so the common HTML 4 names come last.
_ENTITY_SEPARATOR = "\x01"
_ENTITY_NAMES = sorted(
    (name for name in html5 if name.endswith(";")),
    key=lambda name: name[:-1] in entitydefs,
)
_NAMED_ENTITIES = "".join(
    f"{_ENTITY_SEPARATOR}&{name}{html5[name]}" for name in _ENTITY_NAMES
)
# HTML decodes numeric references 128 to 159 as Windows-1252, so 150 is an en dash.
_C1_CONTROL_CHARACTERS = "".join(map(chr, range(128, 160)))
_WINDOWS_CHARACTERS = "".join(
    unescape(f"&#{ord(control)};") for control in _C1_CONTROL_CHARACTERS
)


@dataclass(frozen=True)
class Element:
    """Selects elements by tag (or a tag regex such as ``t[dh]``), required classes and an optional id."""

    tag: str
    classes: tuple[str, ...] = ()
    element_id: str | None = None

    @property
    def pattern(self) -> str:
        """Regex that matches a whole element and captures its inner HTML in group 1."""
        attribute_patterns = [
            rf'class="(?:(?>[^"\s]*)\s)*?{re.escape(name)}[\s"]'
            for name in self.classes
        ]
        if self.element_id:
            attribute_patterns.append(f'id="{re.escape(self.element_id)}"')
        lookaheads = "".join(
            f"(?={_ATTRIBUTE_PREFIX}{attribute})" for attribute in attribute_patterns
        )
        end_tag = rf"/{self.tag}\s*>"
        return rf"<{self.tag}(?=[\s>]){lookaheads}{_REST_OF_TAG}((?>[^<]*(?:<(?!{end_tag})[^<]*)*+))<{end_tag}"

    def occurs_in(self, html: Column) -> Column:
        return html.rlike(self.pattern)

    def with_tags(self, html: Column) -> Column:
        """Return the outer HTML of every matching element, in document order."""
        return regexp_extract_all(html, lit(self.pattern), 0)

    def contents(self, html: Column) -> Column:
        """Return the inner HTML of every matching element, in document order."""
        return regexp_extract_all(html, lit(self.pattern), 1)

    def first(self, html: Column) -> Column:
        """Return the inner HTML of the first matching element, or null if there is none."""
        return get(self.contents(html), 0)

    def texts(self, html: Column) -> Column:
        """Return the text of every matching element, in document order."""
        return transform(self.contents(html), text_of)


def strip_hidden_markup(html: Column) -> Column:
    """Remove comments, scripts and styles, which can contain markup that is never rendered."""
    return regexp_replace(html, _HIDDEN_MARKUP, "")


def text_of(html: Column) -> Column:
    """Strip tags, decode entities, then collapse and trim whitespace, including non-breaking spaces."""
    untagged = regexp_replace(html, _TAG, "")
    decoded = when(html.contains("&"), _decode_entities(untagged)).otherwise(untagged)
    cleaned = trim(regexp_replace(decoded, _IRREGULAR_SPACE, " "))
    # Fast path: most table cells hold a plain date or number and need no cleaning.
    return when(html.rlike(rf"[<&{_SPACE}]"), cleaned).otherwise(html)


def extract_text_nodes(html: Column) -> Column:
    """Return the decoded, trimmed text nodes, preserving their internal whitespace."""
    return transform(split(html, _TAG), lambda node: strip(decode_entities(node)))


def extract_attribute(element: Column, name: str) -> Column:
    """Return the decoded value of an attribute in the element's opening tag, or null if it is missing."""
    pattern = rf'\A<{_ATTRIBUTE_PREFIX}{re.escape(name)}="([^"]*)"'
    return decode_entities(get(regexp_extract_all(element, lit(pattern), 1), 0))


def strip(text: Column) -> Column:
    """Trim all leading and trailing whitespace. Spark's ``trim`` removes only plain spaces."""
    return regexp_replace(text, rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z", "")


def decode_entities(text: Column) -> Column:
    """Decode named, decimal and hexadecimal entities in one pass, so ``&amp;lt;`` becomes ``&lt;``."""
    return when(text.contains("&"), _decode_entities(text)).otherwise(text)


def _decode_entities(text: Column) -> Column:
    tokens = regexp_extract_all(text, lit(r"[^&]+|&#?\w++;|&"), 0)
    return array_join(transform(tokens, _decode_entity), "")


def _decode_entity(piece: Column) -> Column:
    digits = btrim(piece, lit("&#xX;"))
    code_point = when(piece.rlike("^&#0*[0-9]{1,6};"), conv(digits, 10, 16)).when(
        piece.rlike("^&#[xX]0*[0-9a-fA-F]{1,5};"), conv(digits, 16, 16)
    )
    numeric = translate(
        decode(unhex(lpad(code_point, 8, "0")), "UTF-32"),
        _C1_CONTROL_CHARACTERS,
        _WINDOWS_CHARACTERS,
    )
    # An unknown name returns the whole lookup string, which starts with a separator and so fails the regex below.
    after_name = call_function("substring_index", lit(_NAMED_ENTITIES), piece, lit(-1))
    characters = regexp_extract_all(
        left(after_name, lit(2)), lit(f"^[^{_ENTITY_SEPARATOR}]+"), 0
    )
    named = when(piece.endswith(";"), get(characters, 0))
    return when(piece.startswith("&"), coalesce(numeric, named, piece)).otherwise(piece)


def escape_xml(text: Column) -> Column:
    """Escape text for use as XML element content, replacing control characters with spaces."""
    for pattern, replacement in (
        ("&", "&amp;"),
        ("<", "&lt;"),
        (">", "&gt;"),
        (r"\p{Cntrl}", " "),
    ):
        text = regexp_replace(text, pattern, replacement)
    return text
