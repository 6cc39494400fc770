"""Column expressions for normalizing HTML and extracting element text and attributes."""

from collections.abc import Callable
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    floor,
    format_string,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    str_to_map,
    struct,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
    zip_with,
)

from pricelens.functions.patterns import (
    ESCAPES,
    MAX_NESTING_DEPTH,
    OPENING_TAG,
    QUOTED,
    shallow_markup_pattern,
    attribute_name_pattern,
)
from pricelens.functions.text import (
    ColumnOrName,
    to_column,
    regexp_extract_or_null,
    let,
    running_sums,
)

_TAG = rf"<(?:[!?]|/?[A-Za-z])(?:[^>=]++|=\s*+{QUOTED}?+)*+(?:>|\z)"
_COMMENT_OR_CODE = r"(?is:<!--.*?(?:-->|\z)|<(?<code>script|style)[\s/>](?:[^<]+|<(?!/\k<code>))*+[^>]*>?)"
_ENTITY = r"&(?:#[0-9]++;?|#[xX][0-9A-Fa-f]++;?|[A-Za-z0-9]++(?:;|(?!=)))"

# Matches text followed by a tag that has no inner angle brackets and does not open a comment, script or style.
_UP_TO_SIMPLE_TAG = (
    r"(?:[^<]*<(?:/|(?!!--|(?i:script|style)[\s/>])[!A-Za-z])"
    r"""(?>[^<>"']*)(?:>|(?:"[^<>"]*"[^<>"']*|'[^<>']*'[^<>"']*)++>))"""
)
_SIMPLE_MARKUP = f"{_UP_TO_SIMPLE_TAG}*+[^<]*+"


def normalize_html(html: ColumnOrName) -> Column:
    """Normalize HTML into the form that the element search patterns expect.

    Comments, scripts and styles are replaced with ``<!>``, which keeps adjacent text nodes separate.
    Angle brackets remain only as tag delimiters, deeply nested tags get depth markers, and all
    entities are decoded except the five in ``ESCAPES``.
    """

    def does_not_match(pattern: str) -> Callable[[Column], Column]:
        return lambda page: ~page.rlike(rf"\A{pattern}\z")

    def simplify_markup(page: Column) -> Column:
        # The fast path stops at the first stray bracket. A trailing sentinel comment shows whether it reached the end.
        masked = regexp_replace(
            concat(page, lit("<!---->")),
            rf"\G({_SIMPLE_MARKUP}){_COMMENT_OR_CODE}",
            "$1<!>",
        )
        return _repair_if_needed(
            masked, lambda text: text.endswith("-->"), _simplify_markup_by_token
        )

    def repair_tags(page: Column) -> Column:
        simplified = _repair_if_needed(
            page, does_not_match(_SIMPLE_MARKUP), simplify_markup
        )
        return _repair_if_needed(
            simplified, does_not_match(shallow_markup_pattern()), _mark_depth
        )

    small_page_pattern = f"{_UP_TO_SIMPLE_TAG}{{0,{2 * MAX_NESTING_DEPTH}}}+[^<]*+"
    page = _repair_if_needed(
        to_column(html), does_not_match(small_page_pattern), repair_tags
    )
    return _repair_if_needed(page, _has_entities, _decode_entities)


def _has_entities(html: Column) -> Column:
    """Check whether the HTML needs entity decoding. The entities in ``ESCAPES`` are left as they are."""
    return html.contains("&") & html.rlike(
        f"&(?!{'|'.join(entity[1:] for entity in ESCAPES.values())})"
    )


def may_contain_encoded_chars(html: Column, text: str) -> Column:
    """Check whether the HTML may contain any character of ``text`` encoded as an entity."""
    names = [name for name, decoded in html5.items() if set(decoded) & set(text)]
    decimals, hexadecimals = (
        "|".join(format(ord(char), base) for char in sorted(set(text))) for base in "dx"
    )
    # Outside ASCII, several numeric references can map to the same character.
    numeric_pattern = (
        f"#(?:0*+(?:{decimals})(?![0-9])|(?i:x0*+(?:{hexadecimals})(?![0-9a-f])))"
        if text.isascii()
        else "#"
    )
    return html.contains("&") & html.rlike(
        f"&(?:{'|'.join([numeric_pattern, *names])})"
    )


def _repair_if_needed(
    page: Column,
    needs_repair: Callable[[Column], Column],
    repair: Callable[[Column], Column],
) -> Column:
    """Apply an expensive repair only to the pages that need it."""
    return let(
        page, lambda text: when(needs_repair(text), repair(text)).otherwise(text)
    )


def _simplify_markup_by_token(page: Column) -> Column:
    """Simplify markup token by token. This is the slow path for angle brackets in text or attribute values."""

    def repair_token(token: Column) -> Column:
        escaped = regexp_replace(
            regexp_replace(token, r"(?!\A)<|<\z", "&lt;"), r">(?!\z)", "&gt;"
        )
        return when(token.rlike(rf"\A{_COMMENT_OR_CODE}"), "<!>").otherwise(escaped)

    tokens = regexp_extract_all(page, lit(f"[^<]+|{_COMMENT_OR_CODE}|{_TAG}|<"), 0)
    return array_join(transform(tokens, repair_token), "")


def _decode_entities(page: Column) -> Column:
    """Decode HTML entities and escape bare ampersands."""

    def decode_token(token: Column) -> Column:
        character = when(token.startswith("&#"), _decode_numeric_entity(token)).when(
            token != "&", try_element_at(_named_entity_map(), token)
        )
        return when(
            token.startswith("&"), _escape(coalesce(character, token))
        ).otherwise(token)

    tokens = regexp_extract_all(page, lit(f"[^&](?:[^&]+|&amp;)*+|{_ENTITY}|&"), 0)
    return array_join(transform(tokens, decode_token), "")


def _mark_depth(page: Column) -> Column:
    """Append depth markers (``~1``, ``~2``, ...) to paired tag names, incrementing every ``MAX_NESTING_DEPTH`` levels.

    Pairing and depth are computed per tag name, so an unmatched tag does not affect other elements.
    """

    def parse_tag(token: Column, position: Column) -> Column:
        depth_delta = (
            when(token.startswith("</"), -1)
            .when(token.rlike(rf"(?i)\A{OPENING_TAG}"), 1)
            .otherwise(0)
        )
        name = lower(regexp_extract(token, r"\A</?([^\s/>]*)", 1))
        return struct(
            name.alias("name"),
            position.alias("position"),
            depth_delta.alias("step"),
            token.alias("token"),
        )

    def exceeds_max_depth(tags: Column) -> Column:
        def update_depth(acc: Column, depth_delta: Column) -> Column:
            return when(acc > MAX_NESTING_DEPTH, acc).otherwise(
                greatest(acc - depth_delta, lit(0))
            )

        return aggregate(tags["step"], lit(0), update_depth) > MAX_NESTING_DEPTH

    def add_level(tag: Column, depth_after: Column) -> Column:
        level = when(tag["step"] != 0, least(depth_after, depth_after - tag["step"]))
        return struct(
            struct(tag["name"], level.alias("level")).alias("place"), tag.alias("tag")
        )

    def mark_tags(tags_by_level: Column) -> Column:
        def add_marker(entry: Column, index: Column) -> Column:
            # Among tags with the same name and level, an end tag directly follows its start tag.
            depth_delta = entry["tag"]["step"]
            token = entry["tag"]["token"]
            depth_bucket = floor(entry["place"]["level"] / MAX_NESTING_DEPTH)
            is_paired = (
                get(tags_by_level, index + depth_delta)["place"] == entry["place"]
            )
            replacement = concat(lit("$0~"), depth_bucket.cast("string"))
            marked_token = when(
                (depth_bucket != 0) & is_paired,
                regexp_replace(token, lit(r"\A</?[^\s/>]+"), replacement),
            )
            return struct(
                entry["tag"]["position"], coalesce(marked_token, token).alias("token")
            )

        return array_join(sort_array(transform(tags_by_level, add_marker))["token"], "")

    def mark_if_deep(tags_by_name: Column) -> Column:
        tags_by_level = sort_array(
            zip_with(tags_by_name, running_sums(tags_by_name["step"]), add_level)
        )
        return when(
            exceeds_max_depth(tags_by_name), let(tags_by_level, mark_tags)
        ).otherwise(page)

    return let(sort_array(transform(split(page, "(?=<)"), parse_tag)), mark_if_deep)


def _named_entity_map() -> Column:
    """Build a constant map of named HTML entities. Spark scans maps linearly, so common entities come first."""
    names = sorted(html5, key=lambda name: name2codepoint.get(name[:-1], 0x110000))
    return str_to_map(
        lit("\x1e".join(f"&{name}\x1f{html5[name]}" for name in names)),
        lit("\x1e"),
        lit("\x1f"),
    )


def _decode_numeric_entity(entity: Column) -> Column:
    """Decode a numeric entity such as ``&#233;`` or ``&#xE9;``, returning U+FFFD if it is invalid."""
    decimal = regexp_extract(entity, r"&#0*([0-9]{1,7});?\z", 1)
    hexadecimal = conv(
        regexp_extract(entity, r"&#[xX]0*([0-9A-Fa-f]{1,6});?\z", 1), 16, 10
    )
    number = coalesce(decimal.try_cast("int"), hexadecimal.try_cast("int"))
    code_point = when(
        number.between(1, 0xD7FF) | number.between(0xE000, 0x10FFFF), number
    ).otherwise(0xFFFD)
    character = decode(unhex(format_string("0000FEFF%08X", code_point)), "UTF-32")
    # HTML interprets code points 128 to 159 as Windows-1252.
    cp1252_map = {
        chr(byte): text
        for byte in range(128, 160)
        if (text := bytes([byte]).decode("cp1252", "ignore"))
    }
    return translate(character, "".join(cp1252_map), "".join(cp1252_map.values()))


def _escape(text: Column) -> Column:
    for character, entity in ESCAPES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def unescape(text: Column) -> Column:
    """Decode the remaining entities in text extracted from a normalized page."""
    for character, entity in reversed(ESCAPES.items()):
        text = replace(text, lit(entity), lit(character))
    return text


def number_anchors(page: Column) -> Column:
    """Add a sequence number to each ``a`` tag of a normalized page so that anchors sort in document order."""

    def add_sequence_number(fragment: Column, index: Column) -> Column:
        sequence_number = lpad(index.cast("string"), 10, "0")
        return when(index == 0, fragment).otherwise(
            concat(lit("<a #"), sequence_number, lit(" "), fragment)
        )

    # Depth markers would break the sort order, and anchors do not need them because they do not nest.
    unmarked = regexp_replace(page, "</[aA]~", "</a ")
    return array_join(
        transform(split(unmarked, r"<[aA](?=[\s/>~])"), add_sequence_number), ""
    )


def all_text(element: Column) -> Column:
    """Extract the text of an element and all its descendants."""
    return unescape(regexp_replace(element, "<[^>]*+>", ""))


def get_attribute(element: Column, name: str) -> Column:
    """Return an attribute's value: null if the attribute is missing, an empty string if it has no value."""
    value_pattern = r"""(?:\s*+=\s*+["']?+)?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    return unescape(
        regexp_extract_or_null(
            element, rf"(?i)\A{attribute_name_pattern(name)}{value_pattern}"
        )
    )
