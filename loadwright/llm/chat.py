"""Format conversations for training, with a loss flag on every text segment.

A template declares the marks around a turn and the roles whose text is
trained on. Roles drive a finite-state machine that tells whether the turns
alternate as they should. Control strings inside texts are escaped, so the
formatted text can be read back without doubt. All of it is Spark SQL.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Next state by state and role; a role without an entry is out of turn.
TURN_ORDER = {
    ("start", "system"): "instructed",
    ("start", "user"): "asked",
    ("instructed", "user"): "asked",
    ("asked", "assistant"): "answered",
    ("answered", "user"): "asked",
}
OUT_OF_TURN = "out_of_turn"


@dataclass(frozen=True)
class Template:
    """Marks around a turn: ``begin`` role ``middle`` text ``end``.

    ``begin`` and ``end`` must start with the two characters of ``control``;
    texts never hold these two in a row once escaped.
    """

    begin: str = "<|im_start|>"
    middle: str = "\n"
    end: str = "<|im_end|>\n"
    control: str = "<|"
    trained: tuple[str, ...] = ("assistant",)
    order: dict = field(default_factory=lambda: dict(TURN_ORDER), hash=False)

    def __post_init__(self):
        if len(self.control) != 2 or not (self.begin.startswith(self.control)
                                          and self.end.startswith(self.control)):
            raise ValueError("begin and end must start with the two control characters")


def _control_pair(template: Template) -> tuple[str, str]:
    """Patterns of the first control character and of what makes it a pair.

    If both are alike, one at the end of a text would pair up with the mark behind it.
    """
    first, second = map(re.escape, template.control)
    return first, rf"(?={second}|\z)" if first == second else rf"(?={second})"


def escape(text: Column, template: Template) -> Column:
    """Put one more backslash between control characters, however many there are."""
    first, following = _control_pair(template)
    return F.regexp_replace(text, rf"({first}\\*){following}", r"$1\\")


def unescape(text: Column, template: Template) -> Column:
    first, following = _control_pair(template)
    return F.regexp_replace(text, rf"({first}\\*)\\{following}", "$1")


def _segments(turn: Column, template: Template) -> Column:
    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    # a role is one line of plain characters, whatever the data holds
    opening = F.concat(F.lit(template.begin), F.url_encode(turn["role"]), F.lit(template.middle))
    return F.array(segment(opening, F.lit(False)),
                   segment(escape(turn["text"], template), turn["role"].isin(*template.trained)),
                   segment(F.lit(template.end), F.lit(False)))


def _final_state(turns: Column, template: Template) -> Column:
    moves = F.create_map(*(F.lit(x) for (state, role), after in template.order.items()
                           for x in (f"{state} {role}", after)))
    return F.aggregate(turns, F.lit("start"), lambda state, turn: F.coalesce(
        F.try_element_at(moves, F.concat_ws(" ", state, turn["role"])), F.lit(OUT_OF_TURN)))


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation: conv_id, valid, segments and their joined text.

    ``turns`` has conv_id, turn, role and text; turns come in order of turn,
    NULL first, and ties in order of role and text. Repeated rows are repeated
    turns. A NULL role or text counts as empty. A row without conv_id is a
    conversation of its own. ``valid`` tells that the roles follow the
    template's order and end with an answer; invalid conversations are
    formatted all the same. ``segments`` hold (text, loss).
    """
    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    talks = (turns.select("conv_id", alone.alias("alone"), turn.alias("said"))
             .groupBy("conv_id", "alone")
             .agg(F.sort_array(F.collect_list("said")).alias("turns")))
    return (talks.select(
        "conv_id", (_final_state(F.col("turns"), template) == "answered").alias("valid"),
        F.flatten(F.transform("turns", lambda t: _segments(t, template))).alias("segments"))
        .withColumn("formatted", F.array_join(F.col("segments.text"), "")))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The (role, text) turns that a formatted text was made from."""
    parts = F.split(formatted, re.escape(template.begin))
    blocks = F.slice(parts, 2, F.size(parts))

    def turn(block: Column) -> Column:
        name = F.substring_index(block, template.middle, 1)
        start = F.char_length(name) + len(template.middle) + 1
        text = F.substr(block, start, F.char_length(block) - start + 1 - len(template.end))
        return F.struct(F.url_decode(name).alias("role"), unescape(text, template).alias("text"))

    return F.transform(blocks, turn)


def read_trained(segments: Column, template: Template = Template()) -> Column:
    """The text under the loss flags, as it was before escaping."""
    trained = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(trained, lambda s: unescape(s["text"], template)), "")


def format_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Counts and digests of each conversation, read back from its formatted text.

    ``turns_sha256`` covers role, line feed, text, line feed of each turn;
    ``loss_chars`` and ``loss_sha256`` cover the text that is trained on.
    """
    out = format_conversations(turns, template).select(
        "conv_id", "valid", "formatted", read_turns(F.col("formatted"), template).alias("turns"),
        read_trained(F.col("segments"), template).alias("trained"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "valid")
