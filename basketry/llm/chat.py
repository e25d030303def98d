"""Formatting conversations for chat training from a declarative template, in column expressions only.

A template says how each role's text is enclosed and whether the model learns it.
A finite-state machine over the roles checks the order of turns.  Control strings
inside texts are escaped, so the formatted text can be read back turn by turn.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    """Control strings around a role's text, and whether the text counts towards the loss."""

    opening: str
    closing: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """How conversations are written.

    ``order`` maps a state and a role to the next state; states are named after the
    role last seen, ``start`` before any.  Roles without a turn of their own are
    written with their name between ``other_opening`` and ``other_text``.
    """

    turns: Mapping[str, Turn]
    order: frozenset[tuple[str, str]]
    begin: str = "<s>"
    other_opening: str = "[ROLE]"
    other_text: str = "[/ROLE]"
    other_closing: str = "[END]"
    controls: list[str] = field(init=False)

    def __post_init__(self) -> None:
        own = [c for t in self.turns.values() for c in (t.opening, t.closing)]
        object.__setattr__(self, "controls", [self.begin, self.other_opening, self.other_text, self.other_closing, *own])


INSTRUCTION_TEMPLATE = ChatTemplate(
    turns={"system": Turn("[SYS]", "[/SYS]"), "user": Turn("[INST]", "[/INST]"), "assistant": Turn("[OUT]", "</s>", loss=True)},
    order=frozenset({("start", "system"), ("start", "user"), ("system", "user"), ("user", "assistant"), ("assistant", "user")}),
)


def _between(template: ChatTemplate, middle: str) -> str:
    """Pattern for ``middle`` after a control string's first character and before its rest."""
    return "|".join(f"(?<={re.escape(c[0])}){middle}(?=\\\\*{re.escape(c[1:])})" for c in template.controls)


def escaped(text: Column, template: ChatTemplate) -> Column:
    """``text`` without control strings: each gets a backslash after its first character, as does any escaped one."""
    return F.regexp_replace(text, _between(template, ""), r"\\")


def unescaped(text: Column, template: ChatTemplate) -> Column:
    """Undo :func:`escaped`."""
    return F.regexp_replace(text, _between(template, r"\\"), "")


def _by_role(template: ChatTemplate, role: Column, of_turn, other: Column) -> Column:
    found = other
    for name, turn in template.turns.items():
        found = F.when(role == name, F.lit(of_turn(turn))).otherwise(found)
    return found


def _segments(template: ChatTemplate, turn: Column) -> Column:
    """A turn's control strings and text, each with its loss flag."""
    role = turn["role"]
    opening = F.concat(F.lit(template.other_opening), escaped(role, template), F.lit(template.other_text))
    parts = [
        (_by_role(template, role, lambda t: t.opening, opening), F.lit(False)),
        (escaped(turn["text"], template), _by_role(template, role, lambda t: t.loss, F.lit(False))),
        (_by_role(template, role, lambda t: t.closing, F.lit(template.other_closing)), F.lit(False)),
    ]
    return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts])


def format_conversations(messages: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> DataFrame:
    """One row per conversation of ``messages`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``formatted``, its ``segments`` (``text``, ``loss``) and
    ``bad_turns``, how many turns the template's order forbids.  Turns are sorted by
    number, null first, then role and text; repeated rows are repeated turns.  Null
    text and roles count as empty.  Rows without ``conv_id`` form one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    allowed = F.array(*[F.lit(f"{state}>{role}") for state, role in sorted(template.order)])
    start = F.struct(F.lit("start").alias("state"), F.lit(0).alias("bad"))
    step = F.aggregate(
        "turns",
        start,
        lambda at, t: F.struct(
            t["role"].alias("state"),
            (at["bad"] + F.when(F.array_contains(allowed, F.concat(at["state"], F.lit(">"), t["role"])), 0).otherwise(1)).alias("bad"),
        ),
    )
    begin = F.array(F.struct(F.lit(template.begin).alias("text"), F.lit(False).alias("loss")))
    segments = F.concat(begin, F.flatten(F.transform("turns", lambda t: _segments(template, t))))
    rows = talks.select("conv_id", segments.alias("segments"), step["bad"].alias("bad_turns"))
    return rows.select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments", "bad_turns")


def read_turns(formatted: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation, as they were before escaping."""
    openings = [template.other_opening, *(t.opening for t in template.turns.values())]
    body = F.substring(formatted, len(template.begin) + 1, 2147483647)
    written = F.filter(F.split(body, "|".join(f"(?={re.escape(o)})" for o in openings)), lambda part: part != "")

    def read(part: Column) -> Column:
        named = F.split(F.substring(part, len(template.other_opening) + 1, 2147483647), re.escape(template.other_text), 2)
        closing = len(template.other_closing)
        text = F.get(named, F.lit(1))
        found = F.struct(unescaped(named[0], template).alias("role"), unescaped(F.left(text, F.length(text) - closing), template).alias("text"))
        for role, turn in template.turns.items():
            inner = F.substring(part, F.lit(len(turn.opening) + 1), F.length(part) - len(turn.opening) - len(turn.closing))
            found = F.when(F.startswith(part, F.lit(turn.opening)), F.struct(F.lit(role).alias("role"), unescaped(inner, template).alias("text"))).otherwise(found)
        return found

    return F.transform(written, read)


def conversation_digests(formatted: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> DataFrame:
    """What can be read back from formatted conversations, to compare with their source.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text of every turn,
    each followed by a newline), ``loss_chars`` and ``loss_sha256`` (all text that
    counts towards the loss, unescaped), ``formatted_chars`` and ``bad_turns``.
    """
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"], template))
    rows = formatted.select("conv_id", "formatted", "bad_turns", read_turns(F.col("formatted"), template).alias("turns"), F.array_join(learned, "").alias("learned"))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(written, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "bad_turns",
    )
