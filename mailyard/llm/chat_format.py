"""Chat records of any declared layout as one training text with a loss mask.

A record is a JSON object. The hash of its nested field paths says which layout it has,
and the layout's mapping turns it into canonical turns (role, text). All of this, and
reading the result back, is done by Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: Strings that chat templates give a meaning; inside texts each is broken up.
CONTROLS = ("<|", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<s>", "</s>")
_FIELDS = """prompt string, response string, instruction string, input string, output string,
    messages array<struct<role: string, content: string>>, conversations array<struct<`from`: string, value: string>>"""

_PARSED = "parsed record"


class Layout(NamedTuple):
    """The nested fields of a record, and its turns as a function of the parsed record."""

    fields: str
    turns: Callable[[Column], Column]


def _turn(role: str, text: Column) -> Column:
    return F.struct(F.lit(role).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _speaker(name: Column) -> Column:
    return F.when(name == "human", "user").when(name == "gpt", "assistant").otherwise(name)


def _listed(turns: Column, role: Callable[[Column], Column], text: str) -> Column:
    return F.transform(turns, lambda t: F.struct(F.coalesce(role(t), F.lit("")).alias("role"), F.coalesce(t[text], F.lit("")).alias("text")))


LAYOUTS = (
    Layout("OBJECT<prompt: STRING, response: STRING>", lambda r: F.array(_turn("user", r.prompt), _turn("assistant", r.response))),
    Layout("OBJECT<input: STRING, instruction: STRING, output: STRING>", lambda r: F.array(_turn("system", r.instruction), _turn("user", r.input), _turn("assistant", r.output))),
    Layout("OBJECT<instruction: STRING, output: STRING>", lambda r: F.array(_turn("user", r.instruction), _turn("assistant", r.output))),
    Layout("OBJECT<messages: ARRAY<OBJECT<content: STRING, role: STRING>>>", lambda r: _listed(r.messages, lambda t: t.role, "content")),
    Layout("OBJECT<conversations: ARRAY<OBJECT<from: STRING, value: STRING>>>", lambda r: _listed(r.conversations, lambda t: _speaker(t["from"]), "value")),
)


def schema_fingerprint(record: Column) -> Column:
    """A hash of a JSON object's nested field paths; null if it isn't JSON. Null values count as strings."""
    # Long texts are taken out first, as only the fields matter. Every string is matched whole,
    # so that none begins inside another: keys stay (1), and of values only the quotes (2 and 3).
    inside = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
    bare = F.regexp_replace(record, rf'("{inside}"\s*+:)|("){inside}(")', "$1$2$3")
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(F.try_parse_json(bare)), "VOID", "STRING"))


def canonical_turns(records: DataFrame, column: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` with fingerprint and turns (role, text) in place of ``column``.

    Turns are null where no layout has the fingerprint, so that such records can be counted
    and their layout declared. Null texts and roles are empty.
    """
    marked = records.withColumns({"fingerprint": schema_fingerprint(F.col(column)), _PARSED: F.from_json(column, _FIELDS)})
    turns = F.lit(None)
    for layout in layouts:
        turns = F.when(F.col("fingerprint") == F.xxhash64(F.lit(layout.fields)), layout.turns(F.col(_PARSED))).otherwise(turns)
    return marked.withColumn("turns", turns).drop(column, _PARSED)


def escaped(text: Column) -> Column:
    r"""``text`` without control strings or line breaks in roles: every backslash begins one of \b, \n and \z."""
    text = F.replace(text, F.lit("\\"), F.lit("\\b"))
    for control in CONTROLS:
        text = F.replace(text, F.lit(control), F.lit(f"{control[0]}\\z{control[1:]}"))
    return text


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given."""
    for code, meaning in (("\\z", ""), ("\\n", "\n"), ("\\b", "\\")):
        text = F.replace(text, F.lit(code), F.lit(meaning))
    return text


def format_chats(conversations: DataFrame) -> DataFrame:
    """``conversations`` with formatted and loss_runs in place of turns.

    ``loss_runs`` cuts the formatted text into runs of characters (code points); a run is
    trained on if it is an assistant's text. Conversations without turns are empty texts,
    and those whose turns are null stay null.
    """
    pieces = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                F.struct(F.concat(F.lit(OPEN), F.replace(escaped(t.role), F.lit("\n"), F.lit("\\n")), F.lit("\n")).alias("text"), F.lit(False).alias("trained")),
                F.struct(escaped(t.text).alias("text"), (t.role == "assistant").alias("trained")),
                F.struct(F.lit(CLOSE).alias("text"), F.lit(False).alias("trained")),
            ),
        )
    )
    cut = conversations.withColumn("pieces", pieces)
    runs = F.transform("pieces", lambda p: F.struct(F.length(p.text).alias("chars"), p.trained.alias("trained")))
    return cut.withColumns({"formatted": F.array_join(F.transform("pieces", lambda p: p.text), ""), "loss_runs": runs}).drop("turns", "pieces")


def read_formatted(formatted: DataFrame) -> DataFrame:
    """``formatted`` with turns and loss_text, both read from the formatted text alone and unescaped."""

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        body = F.substring(piece, F.length(role) + 2, F.length(piece) - F.length(role) - 1 - len(CLOSE))
        return F.struct(unescaped(role).alias("role"), unescaped(body).alias("text"))

    pieces = F.split("formatted", r"<\|im_start\|>")
    turns = F.transform(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))), turn)
    start = F.struct(F.lit(1).alias("at"), F.lit("").alias("text"))
    under = F.aggregate(
        "loss_runs",
        start,
        lambda done, run: F.struct(
            (done.at + run.chars).alias("at"),
            F.when(run.trained, F.concat(done.text, F.substring(F.col("formatted"), done.at, run.chars))).otherwise(done.text).alias("text"),
        ),
        lambda done: done.text,
    )
    return formatted.withColumns({"turns": turns, "loss_text": unescaped(under)})
