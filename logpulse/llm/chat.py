"""Chat formatting: many layouts of conversations into one training format with a loss mask.

The nested field paths of a table are hashed into a fingerprint, which selects a declarative mapping
from that layout to canonical turns. Each turn is rendered as a segment

    ### role: text</turn>

and the segments of a conversation, in order, are its training text. A backslash before it escapes a
control character inside roles and texts, so the rendering can be undone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import ArrayType, DataType, StructType

END = "</turn>\n"
TRAINED_ROLE = "assistant"


def field_paths(schema: DataType, at: str = "") -> list[str]:
    """Paths of all leaves, arrays marked: `messages[].role`."""
    if isinstance(schema, ArrayType):
        return field_paths(schema.elementType, f"{at}[]")
    if isinstance(schema, StructType):
        return [path for field in schema for path in field_paths(field.dataType, f"{at}.{field.name}" if at else field.name)]
    return [at]


def fingerprint(paths: list[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


@dataclass(frozen=True)
class Layout:
    """Either one row per turn, with order, role and text columns, or one row per conversation.

    A row per conversation lists its turns: (None, list path, role field, text field) for an array of
    messages, or (role, column, None, None) for a column that is one turn; empty columns are left out.
    """

    paths: tuple[str, ...]
    turn_row: tuple[str, str, str] | None = None
    turns: tuple[tuple[str | None, str, str | None, str | None], ...] = ()

    def matches(self, paths: list[str]) -> bool:
        """By fingerprint of the paths below the layout's own columns; other columns don't matter."""
        columns = {path.split(".")[0].removesuffix("[]") for path in self.paths}
        return fingerprint([p for p in paths if p.split(".")[0].removesuffix("[]") in columns]) == fingerprint(list(self.paths))


def _columns(**roles: str) -> Layout:
    return Layout(tuple(roles.values()), turns=tuple((role, column, None, None) for role, column in roles.items()))


def _messages(column: str, role: str, text: str) -> Layout:
    return Layout((f"{column}[].{role}", f"{column}[].{text}"), turns=((None, column, role, text),))


# The first layout that matches is used.
LAYOUTS = (
    Layout(("turn", "role", "text"), turn_row=("turn", "role", "text")),
    _messages("messages", "role", "content"),
    _messages("conversations", "from", "value"),
    Layout(("instruction", "input", "output"), turns=(("user", "instruction", None, None), ("user", "input", None, None), ("assistant", "output", None, None))),
    _columns(system="system", user="prompt", assistant="response"),
    _columns(user="prompt", assistant="response"),
    _columns(user="prompt", assistant="completion"),
    _columns(user="instruction", assistant="response"),
    _columns(user="instruction", assistant="output"),
    _columns(user="question", assistant="answer"),
)
# Names that layouts use for the canonical roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def canonical_turns(df: DataFrame, id_col: str, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Turns as rows (id, turn, role, text), whatever the layout of df.

    Null roles and texts become empty, and repeated rows stay turns of their own; an empty table gives
    no turns. Turns with the same number are ordered by role and text. Layouts that list messages may
    use other names for the canonical roles; a table with one row per turn keeps its own. A table
    whose fingerprint fits no layout is refused with the paths that it has.
    """
    paths = field_paths(df.schema)
    layout = next((layout for layout in layouts if layout.matches(paths)), None)
    if layout is None:
        raise ValueError(f"no conversation layout has the fields {', '.join(paths)}")
    if layout.turn_row:
        turn, role, text = layout.turn_row
        rows = df.select(F.col(id_col).alias("id"), F.col(turn).cast("long").alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    else:
        def listed(role: str | None, column: str, role_field: str | None, text_field: str | None) -> Column:
            if role is None:
                return F.coalesce(F.transform(column, lambda m: F.struct(m[role_field].cast("string").alias("role"), m[text_field].cast("string").alias("text"))),
                                  F.array().cast("array<struct<role:string,text:string>>"))
            one = F.array(F.struct(F.lit(role).alias("role"), F.col(column).cast("string").alias("text")))
            return F.filter(one, lambda m: F.length(m["text"]) > 0)

        turns = F.concat(*(listed(*turn) for turn in layout.turns))
        rows = df.select(F.col(id_col).alias("id"), F.posexplode(turns).alias("turn", "m")).select("id", F.col("turn").cast("long"), "m.role", "m.text")
    names = {} if layout.turn_row else ROLE_NAMES
    role = reduce(lambda c, x: F.when(F.col("role") == x[0], x[1]).otherwise(c), names.items(), F.coalesce("role", F.lit("")))
    return rows.select("id", "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def escaped(text: Column) -> Column:
    r"""Text in which no control string is left: `\`, `#` and the slash of `</turn>` get a backslash."""
    return F.regexp_replace(text, r"\\|#|(?<=<)/(?=turn>)", r"\\$0")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(turns: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """One row per turn: id, turn, segment, loss_start, loss_length.

    The loss mask covers loss_length code points of the segment from loss_start (from 0): the escaped
    text of the trained role's turns, nothing of others. Colons in roles are escaped too.
    """
    role = F.regexp_replace(escaped(F.col("role")), ":", r"\\:")
    opening, text = F.concat(F.lit("### "), role, F.lit(": ")), escaped(F.col("text"))
    return (turns.withColumn("opening", opening).withColumn("escaped", text)
            .select("id", "turn", F.concat("opening", "escaped", F.lit(END)).alias("segment"), F.length("opening").alias("loss_start"),
                    F.when(F.col("role") == trained_role, F.length("escaped")).otherwise(0).alias("loss_length")))


def parse_segments(segments: DataFrame) -> DataFrame:
    """Undo format_turns: id, turn, role, text, and loss_text, the unescaped text under the loss mask."""
    parts = r"(?s)^### ((?:[^\\:]|\\.)*+): (.*)</turn>\n$"
    return segments.select("id", "turn", unescaped(F.regexp_extract("segment", parts, 1)).alias("role"), unescaped(F.regexp_extract("segment", parts, 2)).alias("text"),
                           unescaped(F.substring("segment", F.col("loss_start") + 1, F.col("loss_length"))).alias("loss_text"),
                           F.length("segment").alias("chars"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest rows that arrive conversation by conversation, in order, holding one turn at a time."""
    names = ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    current, turns, loss = None, hashlib.sha256(), hashlib.sha256()
    done: list[tuple] = []

    def close() -> None:
        if current:
            done.append((current[0], current[1], turns.hexdigest(), current[2], loss.hexdigest(), current[3]))

    for batch in batches:
        for key, role, text, loss_text, chars in zip(*(batch.column(c).to_pylist() for c in ("id", "role", "text", "loss_text", "chars"))):
            if current is None or current[0] != key:
                close()
                current, turns, loss = [key, 0, 0, 0], hashlib.sha256(), hashlib.sha256()
            turns.update(f"{role}\n{text}\n".encode())
            loss.update(loss_text.encode())
            current[1] += 1
            current[2] += len(loss_text)
            current[3] += chars
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, batch.schema.field("id").type if not i else None) for i, c in enumerate(zip(*done))], names=names)
            done.clear()
        kind = batch.schema.field("id").type
    close()
    if done:
        yield pa.RecordBatch.from_arrays([pa.array(c, kind if not i else None) for i, c in enumerate(zip(*done))], names=names)


def conversation_digests(segments: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Per conversation, read back from its segments: turns, what the loss mask covers, and length."""
    kind = segments.schema["id"].dataType.simpleString()
    return (parse_segments(segments).repartition("id").sortWithinPartitions("id", "turn", "role", "text")
            .mapInArrow(_digests, f"id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
            .withColumnRenamed("id", id_col))
