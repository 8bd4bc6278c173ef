"""Format conversations for training, whatever layout their records come in.

The nested field paths of a table's schema are hashed, and the hash picks the mapping that turns
its records into canonical turns (a position, a role and a text). The turns are then written with
marks around them; control strings inside texts are escaped, so that a text can't open or close a turn
and the formatted text can be read back exactly.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"

#: Strings that chat models read as control tokens.
CONTROL_STRINGS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


class Layout(NamedTuple):
    """``paths`` a schema must have, and SQL for the turns of a row. ``by_turn``: a conversation takes several rows."""

    paths: tuple[str, ...]
    turns: str
    by_turn: bool = False


LAYOUTS = (
    Layout(("role", "text", "turn"), "array(struct(turn, role, text))", by_turn=True),
    Layout(("messages", "messages.content", "messages.role"), "transform(messages, (m, i) -> struct(i, m.role, m.content))"),
    Layout(("conversations", "conversations.from", "conversations.value"),
           "transform(conversations, (m, i) -> struct(i, CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END, m.value))"),
    Layout(("input", "instruction", "output"),
           "array(struct(0 AS turn, 'user' AS role, concat_ws('\n\n', nullif(instruction, ''), nullif(input, '')) AS text), struct(1 AS turn, 'assistant' AS role, output AS text))"),
    Layout(("instruction", "output"), "array(struct(0 AS turn, 'user' AS role, instruction AS text), struct(1 AS turn, 'assistant' AS role, output AS text))"),
    Layout(("completion", "prompt"), "array(struct(0 AS turn, 'user' AS role, prompt AS text), struct(1 AS turn, 'assistant' AS role, completion AS text))"),
    Layout(("prompt", "response"), "array(struct(0 AS turn, 'user' AS role, prompt AS text), struct(1 AS turn, 'assistant' AS role, response AS text))"),
)


def field_paths(kind: T.DataType, at: str = "") -> set[str]:
    """Dotted paths of all fields below ``kind``; arrays add no step."""
    while isinstance(kind, T.ArrayType):
        kind = kind.elementType
    if not isinstance(kind, T.StructType):
        return set()
    return {p for f in kind for p in {at + f.name, *field_paths(f.dataType, f"{at}{f.name}.")}}


def fingerprint(paths: set[str] | tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def layout_of(schema: T.StructType) -> Layout:
    """The layout whose fingerprint the schema has, among the fields that the layout knows; the first one wins."""
    present = field_paths(schema)
    for layout in LAYOUTS:
        if fingerprint(present & set(layout.paths)) == fingerprint(layout.paths):
            return layout
    raise ValueError(f"no chat layout has the fields {sorted(present)}")


def canonical_turns(records: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """``conversation`` and ``turns``: an array of turn (bigint), role and text, in order.

    Null roles and texts are empty. Turns without a position come first; those with the same position follow by role and text, and repeated
    rows are repeated turns. Records with a list of turns or a prompt make a conversation each; with one
    row for each turn, rows with the same id belong together, those with a null id too.
    """
    layout = layout_of(records.schema)
    turns = F.expr(layout.turns).cast("array<struct<turn:bigint,role:string,text:string>>")
    clean = F.transform(F.coalesce(turns, F.array().cast("array<struct<turn:bigint,role:string,text:string>>")),
                        lambda t: F.struct(t["turn"].alias("turn"), F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    rows = records.select(F.col(conversation), clean.alias("turns"))
    if layout.by_turn:
        rows = rows.groupBy(conversation).agg(F.sort_array(F.collect_list(F.col("turns")[0])).alias("turns"))
    return rows


def escape(text: Column) -> Column:
    r"""Put a ``\`` into every control string, after its first character, and double those that are there."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for c in CONTROL_STRINGS:
        text = F.replace(text, F.lit(c), F.lit(f"{c[0]}\\{c[1:]}"))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(records: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """``conversation`` and ``segments``, an array of text and loss, for records in any known layout.

    The formatted conversation is all texts of ``segments`` joined. A model learns from those with
    ``loss``: what assistants say, without the marks around it.
    """
    def written(t: Column) -> Column:
        parts = ((F.concat(F.lit(START), escape(t["role"]), F.lit(SEP)), F.lit(False)), (escape(t["text"]), t["role"] == "assistant"), (F.lit(END), F.lit(False)))
        return F.array(*[F.struct(x.alias("text"), loss.alias("loss")) for x, loss in parts])

    return canonical_turns(records, conversation).select(conversation, F.flatten(F.transform("turns", written)).alias("segments"))


def joined(texts: Column) -> Column:
    return F.array_join(texts, "")


def read_back(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """``turns`` (role and text) and ``loss_text``, read from formatted conversations alone, and ``formatted``."""
    def parsed(piece: Column) -> Column:
        text = F.substring_index(piece, SEP, -1)
        return F.struct(unescape(F.substring_index(piece, SEP, 1)).alias("role"), unescape(F.left(text, F.length(text) - len(END))).alias("text"))

    whole = formatted.select(conversation, joined(F.transform("segments", lambda s: s["text"])).alias("formatted"),
                             joined(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))).alias("loss_text"))
    pieces = F.filter(F.split("formatted", START.replace("|", r"\|")), lambda p: p != "")
    return whole.withColumn("turns", F.transform(pieces, parsed))


def digests(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Counts and digests of what :func:`read_back` finds, to compare a formatted corpus with its source."""
    said = joined(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return read_back(formatted, conversation).select(
        conversation, F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
