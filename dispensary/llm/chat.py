"""Conversations of any layout as one training text each.

Data sets hold conversations as prompt and response, as instruction, input and
output, as lists of messages, or as one row per turn.  A hash of the nested
field paths of a table tells its layout and selects the mapping to turns.  Where a
table has the fields of several layouts, the filled ones tell row by row.

The text of a conversation marks each turn.  Marks begin with ``<|``, which
never occurs inside a role or text, as a backslash is put in between; and a
backslash is doubled.  So both can be read back exactly.  The loss mask covers
what the assistant says and nothing else.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
ASSISTANT = "assistant"


def _turn(role: str | Column, text: Column) -> Column:
    return F.struct((F.lit(role) if isinstance(role, str) else role).cast("string").alias("role"),
                    text.cast("string").alias("text"))


def _pair(asked: Column, answer: Column) -> Column:
    return F.array(_turn("user", asked), _turn(ASSISTANT, answer))


def _messages(column: str, role: str, text: str) -> Column:
    return F.transform(column, lambda m: _turn(m[role], m[text]))


def _instruction() -> Column:
    more = F.when(F.length("input") > 0, F.concat(F.lit("\n\n"), "input")).otherwise("")
    return F.concat(F.coalesce("instruction", F.lit("")), more)


@dataclass(frozen=True)
class Layout:
    """The field paths of a layout and the turns they hold."""

    paths: frozenset[str]
    turns: Callable[[], Column]


LAYOUTS = [
    Layout(frozenset({"turn", "role", "text"}), lambda: F.array(_turn(F.col("role"), F.col("text")))),
    Layout(frozenset({"messages[].role", "messages[].content"}), lambda: _messages("messages", "role", "content")),
    Layout(frozenset({"conversations[].from", "conversations[].value"}), lambda: _messages("conversations", "from", "value")),
    Layout(frozenset({"instruction", "input", "output"}), lambda: _pair(_instruction(), F.col("output"))),
    Layout(frozenset({"instruction", "output"}), lambda: _pair(F.col("instruction"), F.col("output"))),
    Layout(frozenset({"prompt", "response"}), lambda: _pair(F.col("prompt"), F.col("response"))),
    Layout(frozenset({"question", "answer"}), lambda: _pair(F.col("question"), F.col("answer"))),
]


def field_paths(schema: T.DataType, path: str = "") -> set[str]:
    """Paths of all fields that hold a value, such as ``messages[].role``."""
    if isinstance(schema, T.StructType):
        return {p for f in schema.fields for p in field_paths(f.dataType, f"{path}.{f.name}" if path else f.name)}
    if isinstance(schema, T.ArrayType):
        return field_paths(schema.elementType, f"{path}[]")
    return {path}


def fingerprint(paths: set[str] | frozenset[str]) -> str:
    return sha256("\n".join(sorted(paths)).encode()).hexdigest()


BY_FINGERPRINT = {fingerprint(layout.paths): layout for layout in LAYOUTS}


def layouts_of(schema: T.StructType) -> list[Layout]:
    """The layout whose fingerprint the table has, fields that no layout knows left out, or else all it has the fields of.

    A layout whose fields are part of another's there is left out.
    """
    known = frozenset().union(*(layout.paths for layout in LAYOUTS))
    paths = field_paths(schema)
    if found := BY_FINGERPRINT.get(fingerprint(paths & known)):
        return [found]
    there = [layout for layout in LAYOUTS if layout.paths <= paths]
    if not there:
        raise ValueError(f"no layout for the fields {', '.join(sorted(paths))}")
    return [layout for layout in there if not any(layout.paths < other.paths for other in there)]


def _filled(layout: Layout) -> Column:
    """Whether a row says anything in the fields of a layout: a list with messages, or a value besides the turn's number."""
    lists = {p.partition("[]")[0] for p in layout.paths if "[]" in p}
    said = [F.size(name) > 0 for name in sorted(lists)] or [F.col(p).isNotNull() for p in sorted(layout.paths - {"turn"})]
    return reduce(or_, said)


def canonical_turns(records: DataFrame, id: str = "conv_id") -> DataFrame:
    """``id``, ``turn``, ``place``, ``role`` and ``text``: one row per turn of a table in any known layouts.

    With several layouts, a row has the turns of the first that it fills.  Rows
    of one conversation are ordered by ``turn`` where the table has it, then by
    ``place`` within their row.  Null roles and texts are empty.  A row without
    turns, such as an empty list of messages, gives one with a null ``place``.
    """
    layouts = layouts_of(records.schema)
    number = F.col("turn").cast("long") if any("turn" in x.paths for x in layouts) else F.lit(0).cast("long")
    turns = layouts[0].turns()
    if len(layouts) > 1:
        turns = F.coalesce(*[F.when(_filled(x), x.turns()) for x in layouts],
                           *[F.when(F.col("turn").isNotNull(), x.turns()) for x in layouts if "turn" in x.paths])
    each = records.select(F.col(id), number.alias("turn"), F.posexplode_outer(turns).alias("place", "said"))
    return each.select(id, "turn", "place", F.coalesce("said.role", F.lit("")).alias("role"),
                       F.coalesce("said.text", F.lit("")).alias("text"))


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(records: DataFrame, id: str = "conv_id") -> DataFrame:
    """``id``, the text ``formatted`` and ``loss_spans``: one row per conversation.

    A span has the first character, from 0, and the length of an assistant's
    text within ``formatted``.  Repeated rows are repeated turns; turns with
    the same number are ordered by role and text.  A conversation without turns
    has an empty text and no spans.
    """
    lead = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    parts = canonical_turns(records, id).select(
        id, "turn", "place", F.when(F.col("place").isNull(), "").otherwise(F.concat(lead, escape(F.col("text")), F.lit(END))).alias("part"),
        (F.col("role") == ASSISTANT).alias("loss"), F.length(lead).alias("lead"), F.length(escape(F.col("text"))).alias("length"))
    before = (Window.partitionBy(id).orderBy("turn", "place", "part")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = parts.withColumn("start", F.coalesce(F.sum(F.length("part")).over(before), F.lit(0)))
    whole = placed.groupBy(id).agg(F.sort_array(F.collect_list(F.struct("start", "part", "loss", "lead", "length"))).alias("parts"))
    spans = F.transform(F.filter("parts", lambda p: p["loss"]),
                        lambda p: F.struct((p["start"] + p["lead"]).cast("int").alias("start"), p["length"].alias("length")))
    return whole.select(id, F.array_join(F.transform("parts", lambda p: p["part"]), "").alias("formatted"),
                        spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The roles and texts that a formatted conversation holds, as an array of structs."""
    parts = F.slice(F.split(formatted, r"<\|turn\|>"), F.lit(2), F.size(F.split(formatted, r"<\|turn\|>")))
    def read(part: Column) -> Column:
        fields = F.split(part, r"<\|(?:text|end)\|>")
        return F.struct(unescape(fields[0]).alias("role"), unescape(fields[1]).alias("text"))
    return F.transform(parts, read)


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, in order, as it was before formatting."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")
