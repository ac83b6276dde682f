"""Chat conversations as training text, from a declarative template.

A template names the roles, which role may follow which, whose text the model
learns from, and the control strings around each turn. A finite-state machine
over the roles tells whether the turns are in order. Control strings inside a
turn's own text are escaped so that they can't end the turn, and reading the
formatted text back gives every turn unchanged.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written: start, role, after_role, text, end.

    ``follows`` maps a state (the last role, or "" before the first turn) to the
    roles that may come next; a conversation is complete in one of ``final``.
    ``reserved`` are control strings of other common templates; a tokenizer may
    know them, so they are escaped as well. Every control string must begin with
    one of the ``openers`` and have none of them later on.
    """

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant",),
        }
    )
    final: tuple[str, ...] = ("assistant",)
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|system|>", "<|user|>", "<|assistant|>", "<|end|>", "<|eot_id|>", "<|endoftext|>", "<|startoftext|>")
    openers: str = "<["

    @property
    def _tails(self) -> str:
        strings = {self.start.strip(), self.end.strip(), *self.reserved}
        return "|".join(re.escape(s[1:]) for s in sorted(strings))

    def escape(self, text: Column) -> Column:
        """Puts a backslash after the first character of each control string; one that has backslashes there gets one more."""
        return F.regexp_replace(text, rf"([{re.escape(self.openers)}])(\\*)(?={self._tails})", r"$1\\$2")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"([{re.escape(self.openers)}])\\(\\*)(?={self._tails})", "$1$2")

    def in_order(self, roles: Column) -> Column:
        """Whether the machine accepts the roles of a conversation in their order."""
        steps = F.array(*[F.lit(f"{state}>{role}") for state, roles_next in self.follows.items() for role in roles_next])
        move = lambda state, role: F.when(F.array_contains(steps, F.concat(state, F.lit(">"), role)), role).otherwise(F.lit("!"))
        return F.aggregate(roles, F.lit(""), move).isin(*self.final)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Writes each conversation of (conv_id, turn, role, text) as one training text.

    Returns conv_id, segments (text and whether it counts in the loss, in order)
    and valid (whether the turns are in a permitted order). The joined segments
    are the formatted text. Only texts of learned roles count in the loss, not the
    control strings around them.

    Turns come in the order of turn, nulls first, then role and text; repeated rows
    are repeated turns. A null text or role counts as an empty one. Rows with a
    null conv_id form one conversation. Conversations out of order are written all
    the same. An empty table gives no rows. Other columns are ignored.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    part = lambda text, learned: F.struct(text.alias("text"), learned.alias("loss"))

    def written(turn: Column) -> Column:
        # A role is written like a part of a web address, so no role can hold a line feed or a control string.
        head = F.concat(F.lit(template.start), F.url_encode(turn["role"]), F.lit(template.after_role))
        return F.array(part(head, F.lit(False)), part(template.escape(turn["text"]), turn["role"].isin(*template.learned)), part(F.lit(template.end), F.lit(False)))

    segments = F.flatten(F.transform("turns", written))
    return talks.select("conv_id", segments.alias("segments"), template.in_order(F.col("turns.role")).alias("valid"))


def formatted_text(segments: Column) -> Column:
    """The whole training text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Role and text of each turn, read back from a formatted text."""
    pieces = F.split(formatted, re.escape(template.start), -1)
    after = len(template.after_role)

    def turn(piece: Column) -> Column:
        head = F.instr(piece, template.after_role)
        text = F.substr(piece, head + after, F.length(piece) - head - after + 1 - len(template.end))
        return F.struct(F.url_decode(F.substr(piece, F.lit(1), head - 1)).alias("role"), template.unescape(text).alias("text"))

    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), turn).cast(TURNS)


def read_learned(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The texts that count in the loss, unescaped, in order."""
    return F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: template.unescape(s["text"]))
