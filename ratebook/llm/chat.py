"""Conversations as training text, by a declarative template, with a loss flag for every segment.

A finite-state machine over roles checks the order of turns and a template turns each into segments:
what opens the turn, its text and what ends it. Only texts of trained roles count in the loss. Control
strings inside texts are escaped, so that no text can end its turn or open another, and ``turns_of``
reads the conversation back exactly. All of it is column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Control strings stand between these two; texts never hold either unescaped.
OPEN, SHUT, ESCAPE = "<|", "|>", "\\"
START, INVALID = "", "!"


@dataclass(frozen=True)
class Template:
    """How a conversation is written, and which turns may follow which."""

    turn: str = OPEN + "turn "  # followed by the role
    text: str = SHUT + "\n"     # stands between the role and the text
    end: str = OPEN + "end" + SHUT + "\n"
    #: Roles whose texts the model learns to write.
    trained: tuple[str, ...] = ("assistant",)
    #: The roles that may come after each state; a state is the role of the last turn.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    #: States in which a conversation may end.
    complete: tuple[str, ...] = ("assistant",)


def escaped(text: Column) -> Column:
    """``text`` without any control string; ``unescaped`` gives it back."""
    for control in (ESCAPE, OPEN, SHUT):
        text = F.replace(text, F.lit(control), F.lit(control[:-1] + ESCAPE + control[-1]))
    return text


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns) from rows of (conv_id, turn, role, text).

    Turns are in the order of their number; those without one come last, and ties are ordered by role
    and text. A NULL role or text is empty, and repeated rows are turns of their own.
    """
    row = F.struct(F.col("turn").isNull().alias("unnumbered"), F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                   F.coalesce("text", F.lit("")).alias("text"))
    return (conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns")))


def final_state(turns: Column, template: Template) -> Column:
    """The state after all turns: the last role, or ``INVALID`` once a turn was out of order."""
    allowed = F.array(*[F.lit(f"{state}\n{role}") for state, roles in template.follows.items() for role in roles])
    return F.aggregate(turns, F.lit(START), lambda state, t: F.when(
        F.array_contains(allowed, F.concat_ws("\n", state, t.role)), t.role).otherwise(F.lit(INVALID)))


def segments(turns: Column, template: Template) -> Column:
    """The text of a conversation in pieces: an array of (text, loss)."""
    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def of_turn(t: Column) -> Column:
        head = F.concat(F.lit(template.turn), escaped(t.role), F.lit(template.text))
        return F.array(piece(head, F.lit(False)), piece(escaped(t.text), t.role.isin(*template.trained)),
                       piece(F.lit(template.end), F.lit(False)))
    return F.flatten(F.transform(turns, of_turn))


def formatted(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """(conv_id, segments, valid): every conversation as segments, and whether its turns are in order.

    One that isn't valid is written all the same, so that the caller decides what to do with it. Rows
    without a ``conv_id`` form one conversation; an empty table gives none.
    """
    return turns(conversations).select(
        "conv_id", segments(F.col("turns"), template).alias("segments"),
        final_state(F.col("turns"), template).isin(*template.complete).alias("valid"))


def turns_of(text: Column, template: Template = Template()) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    def turn(part: Column) -> Column:
        head = F.instr(part, template.text)
        role = F.substr(part, F.lit(len(template.turn) + 1), head - 1 - len(template.turn))
        return F.struct(unescaped(role).alias("role"), unescaped(F.substr(part, head + len(template.text))).alias("text"))
    # Nothing follows the last end, and every turn begins with its head.
    return F.transform(F.filter(F.split(text, f"\\Q{template.end}\\E", -1), lambda part: part != ""), turn)


def whole_text(segments: Column | str) -> Column:
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def trained_text(segments: Column | str) -> Column:
    """All text that counts in the loss, unescaped and without anything between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescaped(s.text)), "")
