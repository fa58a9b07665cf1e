"""Format conversations as training text with a loss mask.

A ``ChatTemplate`` declares everything: the strings around role and text, which roles
the model learns to write, and which role may follow which.  The last rule is a
finite-state machine whose state is the role of the turn before; it finds turns out of
order.  Each turn becomes segments, and each segment says whether it counts in the loss.

Control strings inside a text would be read as marks, so a backslash goes behind their
first character.  Those that already have backslashes there get one more, which makes
the step reversible.  ``read_turns`` restores the turns from the formatted text.

All steps are SQL expressions.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks, learned roles and order of turns."""

    before_role: str = "<|im_start|>"
    before_text: str = "<|im_sep|>"
    after_text: str = "<|im_end|>"
    #: Only the texts of these roles count in the loss.
    learned: tuple[str, ...] = ("assistant",)
    #: Roles that may follow a role; the empty one is the start.
    follows: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    #: Roles that may come last.
    ends: tuple[str, ...] = ("assistant",)
    #: More strings that tokenizers read as control tokens.
    reserved: tuple[str, ...] = ("<s>", "</s>", "<|endoftext|>", "[INST]", "[/INST]")

    def __post_init__(self):
        firsts = {mark[:1] for mark in self._marks()} | {"\\"}
        if any(len(mark) < 2 or firsts & set(mark[1:]) for mark in self._marks()):
            raise ValueError("marks need two characters or more, and no mark may start inside another")

    def _marks(self) -> tuple[str, ...]:
        return self.before_role, self.before_text, self.after_text, *self.reserved

    def _controls(self, backslashes: str) -> str:
        """Pattern that finds where a control string starts, with such backslashes inside."""
        return "(?=" + "|".join(f"{re.escape(m[0])}{backslashes}{re.escape(m[1:])}" for m in self._marks()) + ")(.)"

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._controls(r"\\*"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._controls(r"\\+") + r"\\", "$1")


CHAT_TEMPLATE = ChatTemplate()


def format_turns(conversations: DataFrame, template: ChatTemplate = CHAT_TEMPLATE) -> DataFrame:
    """Format each turn by itself: (conv_id, position, role, in_order, segments).

    ``conversations`` has one row per turn: conv_id, turn, role, text; other columns are
    ignored.  Turns are taken in the order of turn (nulls first), role and text, and repeated
    rows stay.  Null roles and texts are empty.  ``position`` counts from 1, ``in_order`` says
    whether the role may follow the one before, and ``segments`` is an array of (text, learned).
    """
    turns = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    role, before = F.coalesce("role", F.lit("")), F.col("before")
    allowed = reduce(lambda a, b: a | b, [
        (before == last) & role.isin(*following) for last, following in template.follows.items()])
    return conversations.select("conv_id", "turn", "role", "text").withColumns({
        "position": F.row_number().over(turns),
        "before": F.when(F.row_number().over(turns) == 1, "").otherwise(F.coalesce(F.lag("role").over(turns), F.lit("?"))),
    }).select("conv_id", "position", role.alias("role"), allowed.alias("in_order"), F.array(
        F.struct(F.concat(F.lit(template.before_role), template.escape(role), F.lit(template.before_text)).alias("text"),
                 F.lit(False).alias("learned")),
        F.struct(template.escape(F.coalesce("text", F.lit(""))).alias("text"),
                 role.isin(*template.learned).alias("learned")),
        F.struct(F.lit(template.after_text).alias("text"), F.lit(False).alias("learned"))).alias("segments"))


def format_conversations(conversations: DataFrame, template: ChatTemplate = CHAT_TEMPLATE) -> DataFrame:
    """One training text per conversation: (conv_id, text, segments, n_turns, valid).

    Rows are read as in ``format_turns``; the text is the segments put together.
    ``valid`` is false if a turn is out of order or the last one can't end a conversation;
    such conversations are formatted all the same.  A null conv_id is a conversation of
    its own.  An empty table gives no rows.
    """
    rows = format_turns(conversations, template).groupBy("conv_id").agg(
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("position", "segments"))),
                              lambda turn: turn["segments"])).alias("segments"),
        F.count(F.lit(1)).alias("n_turns"),
        (F.every("in_order") & F.max_by("role", "position").isin(*template.ends)).alias("valid"))
    return rows.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("text"),
                       "segments", "n_turns", "valid")


def read_turns(text: Column, template: ChatTemplate = CHAT_TEMPLATE) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    parts = F.slice(F.split(text, re.escape(template.before_role)), 2, 2_000_000_000)
    return F.transform(parts, lambda part: F.struct(
        template.unescape(F.substring_index(part, template.before_text, 1)).alias("role"),
        template.unescape(F.substring_index(F.substring_index(
            part, template.before_text, -1), template.after_text, 1)).alias("text")))


def read_learned(segments: Column, template: ChatTemplate = CHAT_TEMPLATE) -> Column:
    """All text that counts in the loss, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]),
                                    lambda s: template.unescape(s["text"])), "")


def format_digests(conversations: DataFrame, template: ChatTemplate = CHAT_TEMPLATE) -> DataFrame:
    """Lengths and hashes of what can be read back from each formatted conversation."""
    formatted = format_conversations(conversations, template).select(
        "conv_id", "valid", F.length("text").cast("bigint").alias("formatted_chars"),
        read_turns(F.col("text"), template).alias("turns"), read_learned(F.col("segments"), template).alias("learned"))
    return formatted.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
            t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars", "valid")
