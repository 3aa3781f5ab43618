"""Formatting conversations for training: roles checked, turns marked, losses flagged.

A declarative template says which role may follow which, what stands around
each turn and which roles are trained on. The result is one row for each text
segment, with a flag for the loss, so a conversation can have any length.
Everything is built from Spark SQL functions.

Control strings all start with ``<|``. Inside texts that sequence is broken
up by a backslash, which can be undone exactly, so no text can end its turn
or pretend to be another role.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from temporada.llm.shared import pick


class Template(NamedTuple):
    """How turns are marked, which may follow each other, and which are trained on.

    ``follows`` maps each state to the roles it accepts; a role is the next
    state. "start" is the first state, and a conversation may end in any of
    ``ends``.
    """

    opens: str = "<|im_start|>"
    after_role: str = "\n"
    closes: str = "<|im_end|>\n"
    trained: tuple[str, ...] = ("assistant",)
    follows: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("start", ("system", "user")),
        ("system", ("user",)),
        ("user", ("assistant",)),
        ("assistant", ("user",)),
    )
    ends: tuple[str, ...] = ("assistant",)


CHAT = Template()
#: Stands for a line break inside a role's name, which would otherwise end it.
BREAK = "<|break|>"


def escaped(text: Column) -> Column:
    """``text`` without any ``<|``: each gets a backslash more between its two characters."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def formatted(conversations: DataFrame, template: Template = CHAT) -> DataFrame:
    """(conv_id, place, part, text, loss, valid): the text segments of every conversation (conv_id, turn, role, text).

    Joined in the order of ``place`` (the turn's, from 1) and ``part`` (0 to
    2), the texts are the formatted conversation; those with a loss are the
    trained roles' texts. ``valid`` is false for turns whose role may not
    follow the one before, or may not be the last; such conversations are
    formatted all the same. A null role or text is an empty one. Turns with
    equal numbers are ordered by role and text, a null number comes first, and
    repeated rows are repeated turns.
    """
    rows = pick(conversations, "conv_id", "turn", "role", "text").fillna("", ["role", "text"])
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    moves = [F.lit(f"{state}>{role}") for state, nexts in template.follows for role in nexts]
    move = F.concat(F.lag("role", 1, "start").over(order), F.lit(">"), F.col("role"))
    may_end = F.lead("role").over(order).isNotNull() | F.col("role").isin(*template.ends)
    turns = rows.select(
        "conv_id", F.row_number().over(order).alias("place"), "role", "text",
        (F.array_contains(F.array(*moves), move) & may_end).alias("valid"),
    )
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    no, role_name = F.lit(False), F.regexp_replace(escaped(F.col("role")), "\n", BREAK)
    parts = F.array(
        segment(F.concat(F.lit(template.opens), role_name, F.lit(template.after_role)), no),
        segment(escaped(F.col("text")), F.col("role").isin(*template.trained)),
        segment(F.lit(template.closes), no),
    )
    segments = turns.select("conv_id", "place", F.posexplode(parts).alias("part", "segment"), "valid")
    return segments.select("conv_id", "place", "part", "segment.text", "segment.loss", "valid")


def parsed(text: Column, template: Template = CHAT) -> Column:
    """The turns (role, text) of a formatted conversation."""
    literal = "\\Q" + template.closes + "\\E"
    whole = F.split(text, literal)
    start = len(template.opens) + 1

    def turn(part: Column) -> Column:
        role = F.substring_index(part, template.after_role, 1)
        body = F.substring(part, F.length(role) + F.lit(len(template.after_role) + 1), F.length(part))
        name = F.substring(role, F.lit(start), F.length(role))
        return F.struct(unescaped(F.replace(name, F.lit(BREAK), F.lit("\n"))).alias("role"), unescaped(body).alias("text"))

    return F.transform(F.slice(whole, 1, F.size(whole) - 1), turn)


def digests(conversations: DataFrame, template: Template = CHAT) -> DataFrame:
    """What can be read back from each formatted conversation, as counts and SHA-256 digests.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text and line
    break of each turn), loss_chars and loss_sha256 (the trained texts one
    after the other), formatted_chars and valid. A digest over a whole
    conversation needs all of it in one row, which Spark limits to 2 GB.
    """
    segment = F.struct("place", "part", "text", "loss")
    done = formatted(conversations, template).groupBy("conv_id").agg(
        F.bool_and("valid").alias("valid"), F.sort_array(F.collect_list(segment)).alias("segments")
    )
    text = F.array_join(F.col("segments.text"), "")
    loss = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"]))
    done = done.select("conv_id", "valid", text.alias("formatted"), F.array_join(loss, "").alias("trained"))
    done = done.withColumn("turns", parsed(F.col("formatted"), template))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
