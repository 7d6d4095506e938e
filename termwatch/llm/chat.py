"""Chat formatting of records that come in different layouts.

The nested field paths of a table are hashed into a layout fingerprint.  The
fingerprint selects a declarative mapping, which turns the layout into
canonical turns ``array<struct<role, text>>``.  A template then marks the
turns, escapes its own control strings inside texts, and says which segments
count for the loss.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role:string,text:string>>"


def field_paths(data_type: T.DataType, prefix: str = "") -> list[str]:
    """All leaf paths of a type; ``[]`` stands for the elements of an array."""
    if isinstance(data_type, T.StructType):
        return [p for f in data_type for p in field_paths(f.dataType, f"{prefix}.{f.name.lower()}" if prefix else f.name.lower())]
    if isinstance(data_type, T.ArrayType):
        return field_paths(data_type.elementType, prefix + "[]")
    return [prefix]


def fingerprint(paths: list[str] | tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def _text(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(""))


@dataclass(frozen=True)
class Said:
    """One turn of a mapping: a fixed role and the field that holds its text; optional turns vanish if empty."""

    role: str
    field: str
    optional: bool = False


@dataclass(frozen=True)
class Turns:
    """The record is one row, each turn in a field of its own."""

    said: tuple[Said, ...]

    def paths(self) -> list[str]:
        return [s.field for s in self.said]

    def canonical(self, df: DataFrame, key: str | None) -> DataFrame:
        turns = F.array(
            *[F.struct(F.lit(s.role).alias("role"), _text(df[s.field]).alias("text"), F.lit(s.optional).alias("optional")) for s in self.said]
        )
        kept = F.filter(turns, lambda t: ~t["optional"] | (t["text"] != ""))
        turns = F.transform(kept, lambda t: F.struct(t["role"], t["text"]))
        return df.select(_key(df, key), turns.cast(TURNS).alias("turns"))


@dataclass(frozen=True)
class Messages:
    """The record is one row with an array of messages."""

    array: str
    role: str
    text: str
    roles: tuple[tuple[str, str], ...] = ()

    def paths(self) -> list[str]:
        return [f"{self.array}[].{self.role}", f"{self.array}[].{self.text}"]

    def canonical(self, df: DataFrame, key: str | None) -> DataFrame:
        def turn(m: Column) -> Column:
            role = _text(m[self.role])
            for old, new in self.roles:
                role = F.when(role == old, new).otherwise(role)
            return F.struct(role.alias("role"), _text(m[self.text]).alias("text"))

        turns = F.coalesce(F.transform(df[self.array], turn), F.array().cast(TURNS))
        return df.select(_key(df, key), turns.cast(TURNS).alias("turns"))


@dataclass(frozen=True)
class TurnRows:
    """Each turn is a row of its own; ``conversation`` groups them and ``order`` sorts them.

    Rows of equal order are sorted by role and text, and repeated rows stay.
    """

    conversation: str
    order: str
    role: str
    text: str

    def paths(self) -> list[str]:
        return [self.conversation, self.order, self.role, self.text]

    def canonical(self, df: DataFrame, key: str | None) -> DataFrame:
        row = F.struct(df[self.order].alias("at"), _text(df[self.role]).alias("role"), _text(df[self.text]).alias("text"))
        rows = df.groupBy(df[self.conversation].alias("key")).agg(F.sort_array(F.collect_list(row)).alias("rows"))
        turns = F.transform("rows", lambda r: F.struct(r["role"], r["text"]))
        return rows.select("key", turns.cast(TURNS).alias("turns"))


def _key(df: DataFrame, key: str | None) -> Column:
    return (df[key] if key else F.lit(None).cast("string")).alias("key")


#: The known layouts; a new source needs a line here, not code.
MAPPINGS = (
    TurnRows("conv_id", "turn", "role", "text"),
    Messages("messages", "role", "content"),
    Messages("conversations", "from", "value", (("human", "user"), ("gpt", "assistant"))),
    Turns((Said("user", "prompt"), Said("assistant", "response"))),
    Turns((Said("user", "prompt"), Said("assistant", "completion"))),
    Turns((Said("user", "question"), Said("assistant", "answer"))),
    Turns((Said("system", "system", True), Said("user", "prompt"), Said("assistant", "response"))),
    Turns((Said("user", "instruction"), Said("user", "input", True), Said("assistant", "output"))),
)


class UnknownLayout(ValueError):
    """No mapping, or more than one, fits the fields of a table."""


def select_mapping(schema: T.StructType, mappings=MAPPINGS):
    """The mapping whose fingerprint the schema has.

    Fields that no mapping knows are left out of the hash.  If extra columns
    share names with other mappings, the mapping with the most fields that
    are all present wins; a tie is an error.
    """
    known = {p for m in mappings for p in m.paths()}
    present = [p for p in field_paths(schema) if p in known]
    by_fingerprint = {fingerprint(m.paths()): m for m in mappings}
    if found := by_fingerprint.get(fingerprint(present)):
        return found
    fitting = sorted((m for m in mappings if set(m.paths()) <= set(present)), key=lambda m: -len(m.paths()))
    if not fitting or len(fitting) > 1 and len(fitting[0].paths()) == len(fitting[1].paths()):
        raise UnknownLayout(f"{len(fitting)} layouts fit the fields {', '.join(field_paths(schema))}")
    return fitting[0]


def canonical_turns(df: DataFrame, key: str | None = None, mappings=MAPPINGS) -> DataFrame:
    """``key`` and ``turns`` of each conversation, whatever layout the table has.

    Where one row is one conversation, ``key`` names the column that
    identifies it.  NULL texts and roles read as empty, and rows without a
    conversation id form one conversation with a NULL key.
    """
    return select_mapping(df.schema, mappings).canonical(df, key)


# The template.  A text never holds "<|" once escaped: "<", any backslashes and "|" get one more backslash.
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role_out(role: Column) -> Column:
    # A role ends at the first line feed, so line feeds inside it are written as %0A.
    return escaped(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role_in(role: Column) -> Column:
    return F.replace(F.replace(unescaped(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_chat(conversations: DataFrame) -> DataFrame:
    """``key`` and ``segments`` of each conversation from :func:`canonical_turns`.

    The segments one after another are the formatted conversation; each has a
    flag ``in_loss``, true for what assistants say.
    """

    def parts(t: Column) -> Column:
        head = F.concat(F.lit(TURN_START), _role_out(t["role"]), F.lit("\n"))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("in_loss")),
            F.struct(escaped(t["text"]).alias("text"), (t["role"] == "assistant").alias("in_loss")),
            F.struct(F.lit(TURN_END).alias("text"), F.lit(False).alias("in_loss")),
        )

    return conversations.select("key", F.flatten(F.transform("turns", parts)).alias("segments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_texts(segments: Column) -> Column:
    """The texts under the loss mask as they were before formatting."""
    return F.transform(F.filter(segments, lambda s: s["in_loss"]), lambda s: unescaped(s["text"]))


def parsed_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as they were before formatting."""
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda p: p != "")

    def turn(p: Column) -> Column:
        body = F.substring(p, F.lit(1), F.char_length(p) - len(TURN_END))
        line = F.locate("\n", body)
        return F.struct(
            _role_in(F.substring(body, F.lit(1), line - 1)).alias("role"),
            unescaped(F.substring(body, line + 1, F.char_length(body))).alias("text"),
        )

    return F.transform(pieces, turn)
