"""Conversations as training text with a loss mask, from a declarative template.

A finite-state machine over the roles checks the order of turns.  Every turn
becomes text segments that say whether the model is trained on them.  Control
strings inside a turn's text are escaped, so the formatted text reads back to
exactly the same turns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F

from labtrail.llm.text import text_or_empty


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which roles are trained on and which role may follow which.

    A turn is written ``begin + role + after_role + text + end``.  ``begin``,
    ``after_role`` and ``end`` start with ``#``, a line break and ``<``: characters
    that never occur unescaped inside a role (all three) or a text (``#``, ``<``).
    """

    begin: str = "### "
    after_role: str = "\n"
    end: str = "</turn>\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )

    def __post_init__(self):
        if (self.begin[:1], self.after_role[:1], self.end[:1]) != ("#", "\n", "<"):
            raise ValueError("begin, after_role and end must start with '#', a line break and '<'")


# What an escaped character is written as, after a backslash.
ESCAPES = {"\\": "b", "#": "h", "<": "l"}


def escape(text: Column) -> Column:
    """The text without ``#`` and ``<``; ``unescape`` restores it."""
    for char, letter in ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit("\\" + letter))
    return text


def unescape(text: Column) -> Column:
    for char, letter in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit("\\" + letter), F.lit(char))
    return text


def escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("\\n"))


def unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("\\n"), F.lit("\n")))


def turn_order_is_valid(roles: Column, template: ChatTemplate) -> Column:
    """Run the state machine over an array of roles; an unexpected role ends in no state."""
    moves = F.create_map(*[F.lit(x) for a, after in template.follows.items() for b in after for x in (a + "\n" + b, b)])
    end = F.aggregate(roles, F.lit("start"), lambda state, role: F.try_element_at(moves, F.concat(state, F.lit("\n"), role)))
    return end.isNotNull() & (end != "start")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation: ``conv_id``, ``n_turns``, ``valid``, ``segments``, ``formatted``.

    ``segments`` is an array of (text, loss) whose texts, joined, are ``formatted``.
    Turns come in the order of their number; rows with the same number follow by
    role and text, and repeated rows are repeated turns.  A null role or text
    counts as empty, a null turn number comes first, and rows with a null
    conversation id form one conversation.  ``valid`` tells whether the roles
    follow the template's order; conversations that don't are formatted too.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), text_or_empty(role_col).alias("role"), text_or_empty(text_col).alias("text"))
    grouped = turns.groupBy(F.col(conv_col).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                segment(F.concat(F.lit(template.begin), escape_role(t["role"]), F.lit(template.after_role)), F.lit(False)),
                segment(escape(t["text"]), t["role"].isin(*template.trained_roles)),
                segment(F.lit(template.end), F.lit(False)),
            ),
        )
    )
    return grouped.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        turn_order_is_valid(F.col("turns.role"), template).alias("valid"),
        segments.alias("segments"),
    ).withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    blocks = F.filter(F.split(formatted, r"\Q" + template.end + r"\E"), lambda b: b != "")
    sep = template.after_role

    def turn(block: Column) -> Column:
        role = F.substring_index(block, sep, 1)
        return F.struct(
            unescape_role(F.substring(role, F.lit(len(template.begin) + 1), F.length(role))).alias("role"),
            unescape(F.substring(block, F.length(role) + len(sep) + 1, F.length(block))).alias("text"),
        )

    return F.transform(blocks, turn)


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, in order and with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
