"""Finding credentials in text: by their known forms, and by the entropy of strings that look like keys."""

import math
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    get,
    instr,
    least,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from pricelens.functions.text import let, running_sums

_SPANS_SCHEMA = "array<struct<start: bigint, rule: int, end: bigint, kind: string, entropy: double>>"


@dataclass(frozen=True)
class SecretPattern:
    """A pattern whose matches are secrets if the given group has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """Runs over an ASCII ``alphabet`` are secrets if ``window`` characters in a row have ``min_bits`` of entropy.

    Every window slides over every run that has room for it. Of classes with one alphabet, the first that finds a run
    reports it.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float

    def __post_init__(self) -> None:
        if not (self.alphabet and self.alphabet.isascii() and 1 < self.window < 256):
            raise ValueError(
                "a character class has an ASCII alphabet and a window of 2 to 255 characters"
            )

    @property
    def pattern(self) -> str:
        """The pattern of the whole runs that are long enough for a window."""
        codes = sorted(map(ord, set(self.alphabet)))
        firsts = [code for code in codes if code - 1 not in codes]
        lasts = [c for c in codes if c + 1 not in codes]
        ranges = "".join(
            rf"\x{first:02x}-\x{last:02x}" for first, last in zip(firsts, lasts)
        )
        return f"[{ranges}]{{{self.window},}}"


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)

_BASE64 = string.ascii_letters + string.digits + "+/_-"

# Each threshold lies about three standard deviations below the mean entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=24, min_bits=2.95),
    CharacterClass(
        "entropy_base36",
        string.ascii_uppercase + string.digits,
        window=20,
        min_bits=3.3,
    ),
    CharacterClass("entropy_base64", _BASE64, window=24, min_bits=3.8),
    CharacterClass("entropy_base64_short", _BASE64, window=16, min_bits=3.3),
)

# Strings that are varied but not secret. Each pattern must match a whole candidate. No word has over 20 letters.
ALLOW_LIST = (
    r"(?:[A-Z]?[a-z]{2,20}+(?![a-z])|A[st]|By|I[dfns]|O[fnr]|To|Up|[/_+-])++",  # words, identifiers and paths
    r"(?:[A-Z]{1,20}+(?![A-Z])|[/_+-])++",  # the same in capitals
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",  # UUIDs
    r"[0-9]+",  # numbers
    r"(?i).*(?:example|placeholder|abcdefgh|0123456789).*",  # samples from documentation, and alphabets
)


def scan_secrets(
    documents: DataFrame,
    forms: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``, the list of (``kind``, ``start``, ``end``, ``entropy``) found in each whole ``text``.

    Positions count code points, and the end is exclusive. Spans are ordered by start, then as the rules
    are listed. Those of one kind never overlap; those of different kinds may. ``entropy`` is that of the
    most varied window, in bits per character, and null for known forms. The allow-list suppresses only
    what entropy finds.

    A null or empty text has an empty list. Every row is scanned by itself where it is read, so repeated
    rows and other columns pass through; a column named ``secrets`` is replaced. An empty table stays empty.
    """
    text = coalesce("text", lit(""))
    found = [_find_pattern_spans(text, form, rule) for rule, form in enumerate(forms)]
    for alphabet in dict.fromkeys(chars.alphabet for chars in classes):
        rules = {
            rule: chars
            for rule, chars in enumerate(classes, len(forms))
            if chars.alphabet == alphabet
        }
        found.append(_find_entropy_spans(text, rules, allow_list))
    ordered = sort_array(concat(array().cast(_SPANS_SCHEMA), *found))
    fields = ("kind", "start", "end", "entropy")
    return documents.withColumn(
        "secrets",
        transform(
            ordered, lambda span: struct(*(span[name].alias(name) for name in fields))
        ),
    )


def peak_entropy(candidate: Column, chars: CharacterClass) -> Column:
    """The highest Shannon entropy of any window of a string over the class's alphabet, in one pass.

    The pass keeps each symbol's count c within the window, and the sum of c log2 c. Moving the window
    changes two counts, and so two terms of the sum. The counts are the character codes of a string, in which,
    unlike in an array, an expression can replace a single one.
    """
    terms = [
        count * math.log2(count) if count else 0.0 for count in range(chars.window + 1)
    ]
    growth = lit([after - before for before, after in zip(terms, terms[1:])])
    symbols = transform(
        split(candidate, ""), lambda char: instr(lit(chars.alphabet), char)
    )

    def moves(entering: Column) -> Column:
        return transform(
            entering,
            lambda symbol, at: struct(
                symbol.alias("enters"),
                coalesce(get(entering, at - chars.window), lit(0)).alias("leaves"),
                (at >= chars.window - 1).alias("is_full"),
            ),
        )

    def slide(state: Column, move: Column) -> Column:
        enters = move["enters"]
        leaves = move["leaves"]
        counts = state["counts"]
        n_entering, n_leaving = (
            F.ascii(substring(counts, symbol + 1, 1)) for symbol in (enters, leaves)
        )
        total = state["total"] + when(
            enters != leaves, growth[n_entering] - growth[n_leaving - 1]
        ).otherwise(0.0)
        moved = overlay(
            overlay(counts, F.char(n_entering + 1), enters + 1),
            F.char(n_leaving - 1),
            leaves + 1,
        )
        return struct(
            when(enters != leaves, moved).otherwise(counts).alias("counts"),
            total.alias("total"),
            least(state["lowest"], when(move["is_full"], total)).alias("lowest"),
        )

    # The window starts before the string, full of a symbol 0 that is not in the alphabet.
    start = struct(
        lit(chr(chars.window) + chr(0) * len(chars.alphabet)).alias("counts"),
        lit(terms[-1]).alias("total"),
        lit(terms[-1]).alias("lowest"),
    )
    return aggregate(
        let(symbols, moves),
        start,
        slide,
        lambda state: (terms[-1] - state["lowest"]) / chars.window,
    )


def _find_pattern_spans(text: Column, form: SecretPattern, rule: int) -> Column:
    def is_long_enough(match: Column) -> Column:
        return (
            length(regexp_extract(match["value"], form.pattern, form.group))
            >= form.min_length
        )

    matches = F.filter(_find_matches(text, form.pattern), is_long_enough)
    return transform(
        matches,
        lambda match: _make_span(match, rule, form.kind, lit(None).cast("double")),
    )


def _find_entropy_spans(
    text: Column, rules: Mapping[int, CharacterClass], allow_list: Sequence[str]
) -> Column:
    """The runs over the one alphabet of some classes, each under the first class for which it is varied enough."""

    def judged(match: Column, rule: int, chars: CharacterClass) -> Column:
        entropy = peak_entropy(match["value"], chars)
        return let(
            entropy,
            lambda bits: when(
                bits >= chars.min_bits, _make_span(match, rule, chars.kind, bits)
            ),
        )

    allowed = "|".join(f"(?:{pattern})" for pattern in allow_list)
    runs = _find_matches(
        text, min(rules.values(), key=lambda chars: chars.window).pattern
    )
    candidates = F.filter(runs, lambda match: ~match["value"].rlike(f"^(?:{allowed})$"))
    spans = transform(
        candidates,
        lambda match: coalesce(*(judged(match, *rule) for rule in rules.items())),
    )
    return F.filter(spans, lambda span: span.isNotNull())


def _make_span(match: Column, rule: int, kind: str, entropy: Column) -> Column:
    return struct(
        (match["end"] - length(match["value"])).alias("start"),
        lit(rule).alias("rule"),
        match["end"].alias("end"),
        lit(kind).alias("kind"),
        entropy.alias("entropy"),
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """The ``value`` and ``end`` of each match. Positions are summed up from the matches and the gaps between them."""

    def located(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        steps = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        ends = when(size(values) > 0, let(steps, running_sums)).otherwise(array())
        return zip_with(
            values,
            ends,
            lambda value, end: struct(value.alias("value"), end.alias("end")),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), located)
