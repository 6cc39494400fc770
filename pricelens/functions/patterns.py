"""Java regex fragments for matching elements in normalized HTML.

Spark's ``xpath`` functions require well-formed XML, fail the job on the first malformed page, and
build a DOM tree for every value. These patterns match directly against the HTML string instead.

A *predicate* is a zero-width assertion that matches at the start of a target element. A *traversal*
advances from the start of one element to the start of another. Every repeated group is possessive or
atomic to avoid backtracking and stack growth on long pages.
"""

import re
from collections.abc import Mapping
from itertools import count

# The only entities left in normalized HTML. The ampersand must be escaped first and unescaped last.
ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}

QUOTED = r"""(?:"[^"]*"|'[^']*')"""

# HTML elements that have no end tag.
_VOID_ELEMENTS = (
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
)

# Placeholder for one whole element, expanded by :func:`expand_pattern`.
ELEMENT_PLACEHOLDER = "{element}"

# Short-circuit on the most common tags to avoid comparing them with every void element.
_VOID_NAME = rf"(?!div|td|span)(?:{'|'.join(_VOID_ELEMENTS)})[\s/>]"
_HAS_CONTENT = f"(?!<{_VOID_NAME})"
_TO_OWN_TEXT = rf"{_HAS_CONTENT}[^>]*+>{ELEMENT_PLACEHOLDER}*+"

# Patterns that capture all or part of a path's final element in the ``value`` group.
READ_ELEMENT = f"(?<value>{ELEMENT_PLACEHOLDER})"
READ_START_TAG = "(?<value>[^>]*+>)"
READ_OWN_TEXT = f"{_TO_OWN_TEXT}(?<value>[^<]++)"

# Java regexes cannot recurse, so nesting is unrolled to this depth. Where elements with the same name nest
# deeper, normalization adds a marker for each further block of this many levels (``<div~1>``, ``<div~2>``, ...).
MAX_NESTING_DEPTH = 32

_SELF_CLOSING = r"""[\s"']/"""

# A start tag that is neither void nor self-closing, excluding its closing bracket.
OPENING_TAG = f"{_HAS_CONTENT}<[a-z][^>]*+(?<!{_SELF_CLOSING})"


def _element_pattern(group_id: int) -> str:
    """Build a pattern for the element at the current position. For an unclosed element, it matches only the start tag.

    Only tags with the element's own name are paired, so an unclosed ``<b>`` inside it does not affect the match.
    """
    same_name = rf"/?\k<name{group_id}>[\s/>]"
    nested = "(?!)"
    for _ in range(MAX_NESTING_DEPTH):
        content = rf"(?:[^<]+|<(?!{same_name})|{nested})*+"
        nested = rf"<(?!/){content}</"
    return rf"(?>(?=<(?<name{group_id}>[^\s/>]+)){OPENING_TAG}{content}</[^>]*+>|<[^/][^>]*+>)"


def shallow_markup_pattern() -> str:
    """Build an expanded pattern for markup whose tags are balanced within ``MAX_NESTING_DEPTH`` levels."""
    content = "(?!)"
    for _ in range(MAX_NESTING_DEPTH):
        content = f"(?>[^<]*)(?:<(?>!|{_VOID_NAME}|[a-z](?>[^>]*)(?:(?<={_SELF_CLOSING})|{content}</))[^<]*)*+"
    return f"(?i:{content})"


def expand_pattern(pattern: str) -> str:
    """Replace each ``ELEMENT_PLACEHOLDER`` with an element pattern that has a unique group name."""
    group_ids = count()
    return re.sub(
        re.escape(ELEMENT_PLACEHOLDER),
        lambda _: _element_pattern(next(group_ids)),
        pattern,
    )


def group_number(pattern: str, name: str = "value") -> int:
    """Return the index of a named group in an expanded pattern. All capturing groups must be named."""
    return re.findall(r"\(\?<(\w+)>", pattern).index(name) + 1


def literal_substrings(text: str) -> list[str]:
    """Return the substrings that appear verbatim in any normalized page containing the text."""
    return [part for part in re.split("|".join(ESCAPES), text) if part]


def _encoded_text_pattern(text: str) -> str:
    """Build a case-sensitive pattern for every possible encoding of the text in normalized HTML."""
    char_patterns = {
        char: entity if char in "&<" else f"(?:{char}|{entity})"
        for char, entity in ESCAPES.items()
    }
    return (
        f"(?-i:{''.join(char_patterns.get(char) or re.escape(char) for char in text)})"
    )


def attribute_name_pattern(name: str) -> str:
    """Build a pattern that matches from the start of a tag through the first occurrence of the attribute name."""
    name_pattern = rf"{re.escape(name)}(?=[\s/>=])"
    return rf"<[^\s/>]++(?:[\s/]*+(?!{name_pattern})[^\s/>=]++(?:\s*+=\s*+(?:{QUOTED}|[^\s>]*+))?+)*+[\s/]*+{name_pattern}"


def is_named(tag: str) -> str:
    """Build a predicate for elements with the given tag name. ``*`` matches any element."""
    return "(?=<[a-z])" if tag == "*" else rf"(?=<{re.escape(tag)}[\s/>~])"


def attributes_pattern(attributes: Mapping[str, str]) -> str:
    """Build a predicate for elements whose attributes exactly match the given values."""
    value_patterns = {
        name: _encoded_text_pattern(value) for name, value in attributes.items()
    }
    return "".join(
        _attribute_value_pattern(name, rf""""{value}"|'{value}'|{value}[\s>]""")
        for name, value in value_patterns.items()
    )


def class_pattern(class_name: str) -> str:
    """Build a predicate for elements with the given CSS class."""
    encoded = _encoded_text_pattern(class_name)
    return _attribute_value_pattern(
        "class",
        rf""""(?:[^"]*\s)?{encoded}[\s"]|'(?:[^']*\s)?{encoded}[\s']|{encoded}[\s>]""",
    )


def _attribute_value_pattern(name: str, value_pattern: str) -> str:
    return rf"(?={attribute_name_pattern(name)}\s*+=\s*+(?:{value_pattern}))"


def says(text: str) -> str:
    """Build a predicate for elements whose first direct text node contains ``text``, not starting inside an entity."""
    return rf"(?={_TO_OWN_TEXT}(?=[^<]*{_encoded_text_pattern(text)})(?>&[^;]*;|[^<])*?{_encoded_text_pattern(text)})"


def child_pattern(predicate: str, position: int | None) -> str:
    """Build a traversal to the n-th child matching the predicate, or to each matching child if no position is given."""
    next_child = rf"(?>[^<]+|{ELEMENT_PLACEHOLDER})+?{predicate}"
    return rf"{_HAS_CONTENT}[^>]*+" + (
        f"(?>{next_child}){{{position}}}" if position else next_child
    )


def search(path: str, tag_literal: str | None = None, first_only: bool = False) -> str:
    """Build an expanded pattern that captures a value at each tag where the path matches. Some matches may have no value.

    ``tag_literal`` is a substring that appears verbatim in every such tag. Java scans for a leading literal much
    faster than it evaluates a predicate at every tag, so the pattern uses a lookbehind from each occurrence.
    With ``first_only``, the search may stop after the first value.
    """
    if tag_literal:
        return expand_pattern(
            rf"{re.escape(tag_literal)}(?is)(?<=(?=<)(?=(?:{path})?)<[^<]{{0,999999999}})[^<]*"
        )
    return expand_pattern(
        rf"(?is)[^<]*+(?><[^<]*)*?(?:(?={path})<{'.*' if first_only else ''}|\z)"
    )


def search_with_offsets(path: str) -> str:
    """Like :func:`search`, but the matches cover the entire input, each ending one character into its element.

    The ``reach`` group spans from the start of that element to the end of its value.
    """
    return search(f"(?<reach>{path})")
