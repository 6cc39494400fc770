"""Format conversations for training, deriving the loss mask from the template's output alone.

A template is any function from messages to text. It is called on successively longer prefixes of a conversation, and
the text each call appends is that turn's span. If an output does not start with the previous one, the template
rewrites history, for example by dropping the reasoning from earlier answers.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricelens.llm.frames import broadcast_if_small, with_salt
from pricelens.operators.counting import with_row_numbers
from pricelens.operators.joins import skew_join
from pricelens.sources.scratch import materialize

_FORMATTED_SCHEMA = (
    "formatted string, rewrites_history boolean, "
    "spans array<struct<role: string, start: long, end: long, text_start: long, text_end: long, in_loss: boolean>>"
)
_PARSED_SCHEMA = "turns array<struct<role: string, text: string>>, loss_text string"


class Message(NamedTuple):
    """A single turn passed to a template, with control strings already escaped."""

    role: str
    text: str


@dataclass(frozen=True)
class ChatTemplate:
    """A render function, its reserved control strings, and an optional parser that inverts it.

    ``independent_turns`` declares that a turn's rendered output depends only on the first turn, the preceding
    exchange, and the parity of its index (as used when checking that roles alternate).
    """

    render: Callable[[Sequence[Message]], str]
    control_strings: tuple[str, ...]
    parse: Callable[[str], list[Message]] | None = None
    independent_turns: bool = False

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string has two characters or more, and no backslash"
            )

    def escape(self, text: str) -> str:
        """Double every backslash and insert a backslash after the first character of every control string."""
        patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.control_strings
        ]
        return re.sub("|".join([r"\\", *patterns]), r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse :meth:`escape`."""
        return re.sub(r"(?s)\\(.)", r"\1", text)


# Opening and closing markers per role in the built-in template. Other roles are written out by name.
_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
_BEGIN = "<s>"
_ROLE = "[ROLE]"
_TEXT = "[TEXT]"
_END_ROLE = "[/ROLE]"
_CONTROLS = (
    _BEGIN,
    _ROLE,
    _TEXT,
    _END_ROLE,
    *(marker for pair in _MARKERS.values() for marker in pair),
)


def _render_brackets(messages: Sequence[Message]) -> str:
    parts = [_BEGIN]
    for role, text in messages:
        opening, closing = _MARKERS.get(role) or (f"{_ROLE}{role}{_TEXT}", _END_ROLE)
        parts += [opening, text, closing]
    return "".join(parts)


def _parse_brackets(formatted: str) -> list[Message]:
    role_by_marker = {opening: role for role, (opening, _) in _MARKERS.items()}
    parts = re.split(f"({'|'.join(map(re.escape, _CONTROLS))})", formatted)
    return [
        Message(before if marker == _TEXT else role_by_marker[marker], after)
        for before, marker, after in zip(parts[::2], parts[1::2], parts[2::2])
        if marker == _TEXT or marker in role_by_marker
    ]


BRACKET_TEMPLATE = ChatTemplate(
    _render_brackets, _CONTROLS, _parse_brackets, independent_turns=True
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = BRACKET_TEMPLATE,
    loss_roles: Sequence[str] = ("assistant",),
    part_turns: int = 512,
) -> DataFrame:
    """Render rows of (``conv_id``, ``turn``, ``role``, ``text``) and compute each turn's span in the output.

    Returns ``conv_id``, ``part``, ``is_whole``, ``formatted``, ``rewrites_history`` and ``spans``. Each span holds the
    turn's ``role``, ``start`` and ``end`` (including markers), ``text_start`` and ``text_end`` (excluding markers),
    and ``in_loss``. Offsets are in code points and ends are exclusive. If the template rewrites history, ``start``
    and ``end`` are null, and the text offsets cover whatever remains of the turn in the final output.

    If the template has ``independent_turns``, conversations longer than ``part_turns`` turns are split into parts
    and distributed across tasks. Parts are numbered from 0 and concatenate to the full rendering. Offsets are
    relative to the part. Each split point moves back to just before a user turn, if there is one within
    ``part_turns`` turns. Later parts are rendered with the conversation's first turn and the preceding exchange as
    context. A part that rewrites this context is flagged and starts where the outputs diverge. Other templates may
    depend on the entire conversation, so it is rendered in a single task.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows become repeated turns. Rows with a null ``conv_id`` form one conversation. Extra columns are
    ignored, and empty input returns no rows.
    """

    def render_row(row: dict) -> dict:
        roles = [turn["role"] for turn in row["turns"][row["n_before"] :]]
        messages = [
            Message(template.escape(turn["role"]), template.escape(turn["text"]))
            for turn in row["turns"]
        ]
        formatted, rewrites_history, spans = _locate_added_turns(
            template.render, messages, row["n_before"]
        )
        spans = [(role, *span, role in loss_roles) for role, span in zip(roles, spans)]
        return {
            "formatted": formatted,
            "rewrites_history": rewrites_history,
            "spans": spans,
        }

    filled_cols = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    turn = struct(isnull("turn").alias("is_last"), "turn", *filled_cols)
    df = turns.select(struct("conv_id").alias("conversation"), turn.alias("turn"))
    df = (
        _with_parts(df, part_turns)
        if template.independent_turns
        else _with_single_part(df)
    )
    parts = df.groupBy("conversation.conv_id", "part", "is_whole").agg(
        sort_array(collect_list("turn")).alias("turns"),
        count_if("is_before").alias("n_before"),
    )
    return _map_rows(
        parts, ["conv_id", "part", "is_whole"], render_row, _FORMATTED_SCHEMA
    )


def _with_single_part(turns: DataFrame) -> DataFrame:
    return turns.withColumns(
        {"part": lit(0).cast("long"), "is_whole": lit(True), "is_before": lit(False)}
    )


def _with_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Assign each turn a ``part`` and copy context turns (``is_before``) into every part after the first.

    Only long conversations are assigned row numbers, using a distributed sort.
    """
    long_convs = broadcast_if_small(
        turns.groupBy("conversation").count().where(col("count") > part_turns)
    )
    unsplit = _with_single_part(turns.join(long_convs, "conversation", "left_anti"))
    if long_convs.isEmpty():
        return unsplit
    keyed = turns.join(long_convs, "conversation", "left_semi").select(
        struct("conversation", "turn").alias("place")
    )
    # Salt the sort key so that heavily duplicated turns do not all land in one range partition.
    keyed = with_salt(keyed, "place", "salt").select(
        struct("place.*", "salt").alias("place")
    )
    numbered = with_row_numbers(keyed, "place", "number").select("place.*", "number")
    offsets = numbered.groupBy("conversation").agg(F.min("number").alias("first"))
    index = col("number") - col("first")
    bucket = col("stretch")
    # A full bucket's last turn is the default split point. Its last user turn, if any, starts the next part.
    bucketed = skew_join(numbered, offsets, ["conversation"]).withColumn(
        "stretch", ceil(index / part_turns)
    )
    window = Window.partitionBy("conversation", "stretch")
    bucket_end = bucket * part_turns
    split_index = coalesce(
        F.max(when(col("turn.role") == "user", index)).over(window), bucket_end
    )
    part = when(
        (F.max(index).over(window) == bucket_end) & (index >= split_index), bucket
    ).otherwise(bucket - 1)
    assigned = materialize(
        bucketed.select(
            "conversation", "turn", part.alias("part"), index.alias("index")
        )
    )

    # The context is the first turn plus two or three preceding turns, whichever preserves turn index parity.
    start = F.min("index")
    indices = array_prepend(
        sequence(greatest(start - 3 + start % 2, lit(0)), start - 1), 0
    )
    lookups = (
        assigned.where("part > 0")
        .groupBy("conversation", "part")
        .agg(array_distinct(indices).alias("index"))
    )
    context = lookups.withColumn("index", explode("index")).join(
        assigned.drop("part"), ["conversation", "index"]
    )
    combined = assigned.withColumn("is_before", lit(False)).unionByName(
        context.withColumn("is_before", lit(True))
    )
    return unsplit.unionByName(
        combined.drop("index").withColumn("is_whole", lit(False))
    )


def parse_conversations(
    formatted: DataFrame, template: ChatTemplate = BRACKET_TEMPLATE
) -> DataFrame:
    """Parse formatted conversations for auditing, adding the unescaped ``turns`` and concatenated ``loss_text``."""
    if template.parse is None:
        raise ValueError("this template cannot be read back")

    def parse_row(row: dict) -> dict:
        text = row["formatted"]
        loss_spans = [span for span in row["spans"] if span["in_loss"]]
        return {
            "turns": [
                tuple(map(template.unescape, message))
                for message in template.parse(text)
            ],
            "loss_text": "".join(
                template.unescape(text[span["text_start"] : span["text_end"]])
                for span in loss_spans
            ),
        }

    return _map_rows(formatted, formatted.columns, parse_row, _PARSED_SCHEMA)


def locate_turns(
    render: Callable[[Sequence[Message]], str], messages: list[Message]
) -> tuple[str, bool, list[tuple]]:
    """Return the rendered text, whether history was rewritten, and each turn's (start, end, text start, text end)."""
    output, spans = "", []
    for turn_index in range(len(messages)):
        prefix = messages[: turn_index + 1]
        previous_output = output
        output = render(prefix)
        if not output.startswith(previous_output):
            output = render(messages)
            return (
                output,
                True,
                [
                    (None, None, *_find_text_span(render, messages, i, output))
                    for i in range(len(messages))
                ],
            )
        spans.append(
            (
                len(previous_output),
                len(output),
                *_find_text_span(render, prefix, turn_index, output),
            )
        )
    return output, False, spans


def _locate_added_turns(
    render: Callable, messages: list[Message], n_context: int
) -> tuple[str, bool, list[tuple]]:
    """Like :func:`locate_turns`, but exclude the first ``n_context`` messages from the output and spans."""
    output, rewrites_history, spans = locate_turns(render, messages)
    if n_context:
        prefix_length = _common_prefix_length(render(messages[:n_context]), output)
        spans = [
            tuple(offset and max(offset - prefix_length, 0) for offset in span)
            for span in spans[n_context:]
        ]
        output = output[prefix_length:]
    return output, rewrites_history, spans


def _find_text_span(
    render: Callable, messages: list[Message], turn_index: int, output: str
) -> tuple[int, int]:
    """Locate a turn's text in the output using the common prefix and suffix of two renderings with probe texts."""
    probes = (Message(messages[turn_index].role, text) for text in "01")
    left, right = (
        render([*messages[:turn_index], probe, *messages[turn_index + 1 :]])
        for probe in probes
    )
    if left == right:
        return 0, 0
    start = min(_common_prefix_length(left, right), _common_prefix_length(left, output))
    left, right, actual = (text[start:][::-1] for text in (left, right, output))
    return start, len(output) - min(
        _common_prefix_length(left, right), _common_prefix_length(left, actual)
    )


def _common_prefix_length(left: str, right: str) -> int:
    """Return the length of the common prefix, using binary search to compare whole slices at a time."""
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if left.startswith(right[low:middle], low)
            else (low, middle - 1)
        )
    return low


def _map_rows(
    df: DataFrame,
    keep_cols: Sequence[str],
    row_fn: Callable[[dict], dict],
    added_schema: str,
) -> DataFrame:
    """Apply ``row_fn`` to each row and return ``keep_cols`` plus the computed columns."""
    schema = StructType(
        [*df.select(*keep_cols).schema, *StructType.fromDDL(added_schema)]
    )
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                results = [
                    row | row_fn(row) for row in batch.slice(start, 256).to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return df.mapInArrow(map_batches, schema)
