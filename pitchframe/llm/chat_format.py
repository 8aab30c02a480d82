"""Formats chats of different layouts as training text with a loss mask.

Chat datasets arrive as prompt and response columns, as instructions with an
input, as arrays of messages or as one row per turn. The hashed field paths of
a table select the mapping that turns its rows into turns of a role and a text.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

TURNS = "array<struct<role:string,text:string>>"
START, END = "<|start|>", "<|end|>\n"
#: How strings begin that this or other common chat templates read as control marks. A backslash parts them inside texts.
CONTROL = r"(?:<(?=\||/?s>|</?SYS>)|\[(?=/?INST\]))"


@dataclass(frozen=True)
class Layout:
    """Field paths of a chat layout, and the SQL expression of its turns; ``per_turn`` if every row is one turn."""

    paths: tuple[str, ...]
    turns: str
    per_turn: bool = False

    @property
    def roots(self) -> set[str]:
        return {path.split(".")[0].removesuffix("[]") for path in self.paths}


_SPOKEN_BY = "CASE lower(m.`from`) WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.`from` END"


def _exchange(asked: str, answered: str) -> str:
    """Turns of a user and an assistant from two SQL expressions."""
    return f"array(named_struct('role', 'user', 'text', {asked}), named_struct('role', 'assistant', 'text', {answered}))"


LAYOUTS = (
    Layout(("role", "text", "turn"), "array(struct(role, text))", per_turn=True),
    Layout(("messages[].content", "messages[].role"), "transform(messages, m -> struct(m.role, m.content))"),
    Layout(("conversations[].from", "conversations[].value"), f"transform(conversations, m -> struct({_SPOKEN_BY}, m.value))"),
    Layout(("prompt", "response"), _exchange("prompt", "response")),
    Layout(("prompt", "completion"), _exchange("prompt", "completion")),
    Layout(("instruction", "output"), _exchange("instruction", "output")),
    Layout(("input", "instruction", "output"), _exchange("concat_ws('\\n\\n', instruction, nullif(input, ''))", "output")),
)


def field_paths(kind: DataType, path: str = "") -> list[str]:
    """Paths of the leaves of a type, such as ``messages[].role``."""
    if isinstance(kind, StructType):
        return [leaf for f in kind for leaf in field_paths(f.dataType, f"{path}.{f.name}" if path else f.name)]
    return field_paths(kind.elementType, f"{path}[]") if isinstance(kind, ArrayType) else [path]


def fingerprint(paths: list[str] | tuple[str, ...]) -> str:
    """Hash of field paths, whatever their order."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def layout_of(schema: StructType) -> Layout:
    """The layout whose fingerprint the table has in the columns that the layout names; of several, that with the most fields.

    Other columns do not count.
    """
    for layout in sorted(LAYOUTS, key=lambda k: -len(k.paths)):
        if fingerprint(field_paths(StructType([f for f in schema if f.name in layout.roots]))) == fingerprint(layout.paths):
            return layout
    raise ValueError(f"no chat layout has the fields {sorted(field_paths(schema))}")


def canonical_turns(chats: DataFrame, key: str = "conv_id") -> DataFrame:
    """``key`` and ``turns`` (role and text) of every chat.

    Null roles and texts are empty. Rows that are single turns are put
    together by the key, ordered by turn, then role and text; a null turn
    comes first. Repeated rows are turns of their own, and rows without a key
    form one chat. A null array of messages is a chat without turns.
    """
    layout = layout_of(chats.schema)
    turns = F.expr(layout.turns).cast(TURNS)
    if layout.per_turn:
        rows = chats.select(key, F.struct("turn", turns[0]["role"].alias("role"), turns[0]["text"].alias("text")).alias("row"))
        chats = rows.groupBy(key).agg(F.sort_array(F.collect_list("row")).alias("turns"))
        turns = F.col("turns")
    filled = F.transform(turns, lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    none = F.filter(F.array(F.struct(F.lit("").alias("role"), F.lit("").alias("text"))), lambda t: F.lit(False))
    return chats.select(key, F.coalesce(filled, none).alias("turns"))


def escaped(text: Column) -> Column:
    """The text with doubled backslashes and one more inside every control mark."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, "$0\\\\")


def unescaped(text: Column) -> Column:
    """Undo ``escaped``: a single backslash after ``<`` or ``[`` is dropped, a double one is one."""
    return F.replace(F.regexp_replace(text, r"([<\[])\\(?!\\)", "$1"), F.lit("\\\\"), F.lit("\\"))


def formatted_chats(chats: DataFrame, key: str = "conv_id") -> DataFrame:
    """``key`` and ``segments`` of every chat: pieces of its training text, each with ``loss`` true if it is learned.

    The pieces together are the text. Only what the assistant says is
    learned, without the marks around it. A line break in a role is written
    as ``<``, a backslash and ``n``.
    """
    def pieces(turn: Column) -> Column:
        role = F.replace(escaped(turn["role"]), F.lit("\n"), F.lit("<\\n"))
        marked = [(F.concat(F.lit(START), role, F.lit("\n")), F.lit(False)), (escaped(turn["text"]), turn["role"] == "assistant"), (F.lit(END), F.lit(False))]
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in marked])

    return canonical_turns(chats, key).select(key, F.flatten(F.transform("turns", pieces)).alias("segments"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted chat."""
    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        said = F.substr(piece, F.length(role) + 2)
        role = F.replace(F.substr(role, F.lit(len(START) + 1)), F.lit("<\\n"), F.lit("\n"))
        return F.struct(unescaped(role).alias("role"), unescaped(said).alias("text"))

    pieces = F.split(text, r"<\|end\|>\n")
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def chat_digests(chats: DataFrame, key: str = "conv_id") -> DataFrame:
    """Counts and hashes of what can be read back from every formatted chat, to compare it with its source.

    ``turns_sha256`` covers role and text of each turn, each followed by a
    line break; ``loss_sha256`` all learned text.
    """
    whole = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    read = formatted_chats(chats, key).select(key, whole.alias("formatted"), learned.alias("learned")).withColumn("turns", read_turns(F.col("formatted")))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        key,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
