"""Places: where on a page a value stands. They are plain data, so that a shop is configuration."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    arrays_zip,
    flatten,
    get,
    least,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType

from pricelens.functions import markup, patterns, urls
from pricelens.functions.text import ColumnOrName, let, strip
from pricelens.schemas import TEXT, text_schema

_NAME = r"[A-Za-z][\w:-]*"
_TEXT_READS = f"own_text|all_text|@{_NAME}"


class InvalidSelectorError(ValueError):
    """A step or a place that cannot be looked for."""


def _require(condition: object, message: str) -> None:
    if not condition:
        raise InvalidSelectorError(message)


def _is_full_match(value: object, pattern: str) -> bool:
    return (
        isinstance(value, str)
        and re.fullmatch(pattern, value, re.DOTALL | re.ASCII) is not None
    )


def _extract_all_matches(markup_text: Column, pattern: str) -> Column:
    """The non-empty values that a search pattern captures, in their order."""
    return array_remove(
        regexp_extract_all(markup_text, lit(pattern), patterns.group_number(pattern)),
        "",
    )


def _extract_earliest_match(markup_text: Column, path: str) -> Column:
    """Of all values that a path captures, the one that begins first. Where elements nest, it may be an inner one's."""
    pattern = patterns.search_with_offsets(path)
    numbers = lit(
        [0, patterns.group_number(pattern, "reach"), patterns.group_number(pattern)]
    )
    matches = let(
        transform(
            numbers,
            lambda number: regexp_extract_all(markup_text, lit(pattern), number),
        ),
        lambda groups: arrays_zip(
            groups[0].alias("passed"),
            groups[1].alias("reach"),
            groups[2].alias("value"),
        ),
    )

    def advance(so_far: Column, match: Column) -> Column:
        position = so_far["position"] + octet_length(match["passed"])
        begin = position + octet_length(match["reach"]) - octet_length(match["value"])
        found = when(
            match["value"] != "",
            struct(begin.alias("begin"), match["value"].alias("value")),
        )
        return struct(
            position.alias("position"), least(so_far["best"], found).alias("best")
        )

    start = struct(
        lit(0).alias("position"),
        lit(None).cast("struct<begin: int, value: string>").alias("best"),
    )
    return aggregate(matches, start, advance)["best"]["value"]


@dataclass(frozen=True)
class Step:
    """One step on the way to an element. All given conditions must hold.

    Attributes:
        tag: the element's name in either case, or ``*`` for any.
        attributes: attribute values, each compared as a whole.
        class_word: one whole word of the element's class.
        text: a part of the element's first own text.
        having: a step that one of the element's children must meet.
        position: take only the n-th of the siblings that meet the other conditions, from 1.
        anywhere: look at any depth instead of among the children. A path's first step always does.
    """

    tag: str = "*"
    attributes: Mapping[str, str] = field(default_factory=dict, hash=False)
    class_word: str | None = None
    text: str | None = None
    having: "Step | None" = None
    position: int | None = None
    anywhere: bool = False

    def __post_init__(self) -> None:
        _require(
            _is_full_match(self.tag, rf"\*|{_NAME}"), f"{self.tag!r} is no tag name"
        )
        _require(
            isinstance(self.attributes, Mapping)
            and all(
                _is_full_match(name, _NAME) and _is_full_match(value, ".+")
                for name, value in self.attributes.items()
            ),
            "attributes must map names to non-empty texts",
        )
        _require(
            self.class_word is None or _is_full_match(self.class_word, r"\S+"),
            "class_word must be one word",
        )
        _require(
            self.text is None or _is_full_match(self.text, ".+"),
            "text must be a non-empty text",
        )
        _require(
            self.having is None
            or (isinstance(self.having, Step) and not self.having.anywhere),
            "having must be a step to a child",
        )
        _require(isinstance(self.anywhere, bool), "anywhere must be true or false")
        if self.position is not None:
            _require(
                type(self.position) is int and self.position >= 1,
                "position must be a whole number from 1",
            )
            _require(
                not self.anywhere,
                "position counts siblings and cannot go with anywhere",
            )

    @property
    def test(self) -> str:
        """The pattern that holds at the start of an element that meets the conditions."""
        return "".join(
            [
                patterns.is_named(self.tag),
                patterns.attributes_pattern(self.attributes),
                patterns.class_pattern(self.class_word) if self.class_word else "",
                patterns.says(self.text) if self.text else "",
                f"(?={self.having.move})" if self.having else "",
            ]
        )

    @property
    def move(self) -> str:
        """The pattern that leads from an element to the children that this step takes."""
        return patterns.child_pattern(self.test, self.position)

    @property
    def marks(self) -> list[str]:
        """Texts that stand verbatim in the start tag of every element that meets the conditions."""
        texts = [*self.attributes.values(), self.class_word or ""]
        return [part for text in texts for part in patterns.literal_substrings(text)]

    @property
    def traces(self) -> list[str]:
        """Texts that stand verbatim somewhere in every element that meets the conditions."""
        return (
            self.marks
            + patterns.literal_substrings(self.text or "")
            + (self.having.traces if self.having else [])
        )

    @property
    def entry(self) -> str:
        """The test by which a search at any depth finds this step; within a container, never at the container."""
        return self.test + (r"(?!\A)" if self.anywhere else "")

    def search(self, then: str, first_only: bool = False) -> str:
        """The pattern that looks for this step at any depth, and goes on with ``then`` from each element found."""
        return patterns.search(
            self.entry + then, max(self.marks, key=len, default=None), first_only
        )

    def take(self, element: Column) -> Column:
        """All elements that this step leads to from the given one, each as its outer HTML."""
        if self.anywhere:
            return _extract_all_matches(element, self.search(patterns.READ_ELEMENT))
        children = _extract_all_matches(
            element, patterns.expand_pattern(rf"(?is)(?!\A){patterns.READ_ELEMENT}")
        )
        wanted = F.filter(
            children,
            lambda child: child.rlike(patterns.expand_pattern(rf"(?is)\A{self.test}")),
        )
        return F.slice(wanted, self.position, 1) if self.position else wanted


def elements(page: Column, path: Sequence[Step]) -> Column:
    """All elements of a tidy page that a path leads to, each as its outer HTML."""
    found = _extract_all_matches(page, path[0].search(patterns.READ_ELEMENT))
    for step in path[1:]:
        found = flatten(transform(found, step.take))
    return found


@dataclass(frozen=True)
class Selector:
    """A path of steps, and what to read at its end.

    Attributes:
        path: the steps, outermost first.
        read: ``own_text`` (the first text directly within the element), ``all_text`` or ``@name`` (an
            attribute) give the first value found, else null. ``exists`` says whether the path leads
            anywhere. ``targets`` lists where the ``a`` elements found lead. ``anchors`` lists their
            ``name`` and ``target`` in page order, with a null target for one that leads nowhere.
        strip: remove the white space around the value.
    """

    path: tuple[Step, ...]
    read: str = "own_text"
    strip: bool = False

    def __post_init__(self) -> None:
        _require(
            self.path and all(isinstance(step, Step) for step in self.path),
            "a path needs at least one step",
        )
        _require(
            not (self.path[0].position or self.path[0].anywhere),
            "a first step takes no position or anywhere",
        )
        _require(
            _is_full_match(self.read, f"{_TEXT_READS}|exists|targets|anchors"),
            f"cannot read {self.read!r}",
        )
        _require(
            self.is_text or self.read == "exists" or self.path[-1].tag in "aA",
            "links are read from 'a' elements",
        )
        _require(
            self.strip is False or (self.strip is True and self.is_text),
            "only texts can be stripped",
        )

    @property
    def is_text(self) -> bool:
        """Whether the value is a string."""
        return _is_full_match(self.read, _TEXT_READS)

    @property
    def data_type(self) -> DataType:
        """The type of the value."""
        lists = {
            "targets": ArrayType(TEXT),
            "anchors": ArrayType(text_schema("name", "target")),
        }
        return TEXT if self.is_text else lists.get(self.read, BooleanType())

    @property
    def traces(self) -> list[str]:
        """Texts that stand verbatim on every tidy page that has this place."""
        return [text for step in self.path for text in step.traces]

    def may_be_on(self, page: Column) -> Column:
        """A cheap test that fails for most tidy pages without this place, and for none with it."""
        return reduce(
            and_, (page.contains(text) for text in self.traces), page.isNotNull()
        )

    def value(self, page: Column, page_url: Column) -> Column:
        """The value at this place of a tidy page."""
        if self.read == "exists":
            return (
                self.may_be_on(page)
                & self._first(page, patterns.READ_START_TAG).isNotNull()
            )
        if self.is_text:
            return when(
                self.may_be_on(page),
                strip(self._text(page)) if self.strip else self._text(page),
            )
        return when(self.may_be_on(page), self._links(page, page_url)).otherwise(
            array()
        )

    def _first(self, page: Column, reading: str) -> Column:
        """The value that stands first. Steps to children are followed by one pattern, without cutting elements out."""
        last_search = max(
            index for index, step in enumerate(self.path) if step.anywhere or index == 0
        )
        step, *to_children = self.path[last_search:]
        onward = "".join(child.move for child in to_children) + reading
        traces = [text for later in self.path[last_search:] for text in later.traces]

        def first_in(text: Column) -> Column:
            outermost = get(
                _extract_all_matches(text, step.search(onward, first_only=True)), 0
            )
            if self.read == "exists" or not (to_children or self.read == "own_text"):
                return outermost
            # A trace that occurs only once leaves room for only one match.
            counts = (regexp_count(text, lit(re.escape(trace))) for trace in traces)
            is_single = reduce(or_, (count <= 1 for count in counts), lit(False))
            return when(is_single, outermost).otherwise(
                _extract_earliest_match(text, step.entry + onward)
            )

        if last_search == 0:
            return first_in(page)
        return get(
            array_compact(transform(elements(page, self.path[:last_search]), first_in)),
            0,
        )

    def _text(self, page: Column) -> Column:
        if self.read == "own_text":
            return markup.unescape(self._first(page, patterns.READ_OWN_TEXT))
        if self.read == "all_text":
            return markup.all_text(self._first(page, patterns.READ_ELEMENT))
        name = self.read.removeprefix("@")
        return markup.get_attribute(
            self._first(
                page,
                f"(?={patterns.attribute_name_pattern(name)}){patterns.READ_START_TAG}",
            ),
            name,
        )

    def _links(self, page: Column, page_url: Column) -> Column:
        # Where the containers on a path nest, an anchor is reached twice or out of turn, unless it is numbered.
        if any(step.anywhere or self.read == "anchors" for step in self.path[1:]):
            anchors = sort_array(
                array_distinct(elements(markup.number_anchors(page), self.path))
            )
        elif self.read == "targets" and len(self.path) == 1:
            anchors = _extract_all_matches(
                page, self.path[0].search(patterns.READ_START_TAG)
            )
        else:
            anchors = elements(page, self.path)

        def target(anchor: Column) -> Column:
            return let(
                markup.get_attribute(anchor, "href"),
                lambda href: urls.resolve_url(page_url, href),
            )

        def link(anchor: Column) -> Column:
            return struct(
                strip(markup.all_text(anchor)).alias("name"),
                target(anchor).alias("target"),
            )

        return (
            transform(anchors, link)
            if self.read == "anchors"
            else array_compact(transform(anchors, target))
        )


def links(anchors: ColumnOrName) -> Column:
    """Those of a place's anchors that lead somewhere."""
    return F.filter(anchors, lambda anchor: anchor["target"].isNotNull())
