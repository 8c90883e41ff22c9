"""Chat training examples from every participant's point of view.

A dialogue is rendered once per participant: that speaker's turns become the
assistant's and are the ones to learn from, everybody else is a named user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _render(turns: Column, speaker: Column, narrators: list[str]) -> Column:
    """Messages of one perspective: ``role``, ``name``, ``content``, ``learn``."""
    def message(turn: Column) -> Column:
        own = turn["role"].eqNullSafe(speaker) & turn["role"].isNotNull()
        narrated = F.coalesce(turn["role"].isin(narrators), F.lit(False))
        return F.struct(
            F.when(own, "assistant").when(narrated, "system").otherwise("user").alias("role"),
            F.when(~own & ~narrated, F.coalesce(turn["role"], F.lit("unknown"))).alias("name"),
            F.coalesce(turn["text"], F.lit("")).alias("content"), (own & turn["current"]).alias("learn"))
    return F.transform(turns, message)


def _header(message: Column) -> Column:
    return F.concat(F.lit("<|im_start|>"), message["role"],
                    F.coalesce(F.concat(F.lit(" name="), message["name"]), F.lit("")), F.lit("\n"))


_END = "<|im_end|>\n"


def _spans(messages: Column) -> Column:
    """Character ranges of the rendered text that are to be learned: content and end mark of own turns."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, message: Column) -> Column:
        begin = state["at"] + F.length(_header(message))
        end = begin + F.length(message["content"]) + len(_END)
        span = F.array(F.struct(begin.alias("start"), (end - 1).alias("end")))
        return F.struct(end.alias("at"), F.when(message["learn"], F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))
    return F.aggregate(messages, start, step, lambda state: state["spans"])


def rotate_perspectives(turns: DataFrame, narrators: tuple[str, ...] = ("system",), part_turns: int | None = None,
                        context_turns: int = 32) -> DataFrame:
    """Render every conversation once for each of its participants.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Returns ``conv_id``, ``speaker``, ``part``, ``messages``,
    ``text`` (the rendered dialogue) and ``mask`` (character ranges to learn
    from).  Roles in ``narrators`` set the scene and take no perspective of
    their own.

    Turns are ordered by number, then role and text; those without a number
    come last.  Repeated rows are one turn.  A null role is an unnamed
    participant without a perspective, a null text is empty.  A conversation
    of narrators alone gives no rows, and so does an empty table.

    A conversation is rendered whole, as part 0.  For endless ones
    ``part_turns`` asks for parts of so many turn numbers, one example each.
    Later parts begin with all narrators' turns so far and with the last
    ``context_turns`` turn numbers of the part before, which are not learned
    again.  A speaker without a turn in a part has no example of it, and turns
    without a number come in a last part of their own (null).
    """
    turns = turns.select("conv_id", "turn", "role", "text").distinct()
    part = F.floor(F.col("turn") / part_turns) if part_turns else F.lit(0).cast("bigint")
    placed = turns.select("*", part.alias("part"), F.lit(True).alias("current"))
    narrated = F.coalesce(F.col("role").isin(list(narrators)), F.lit(False))
    speakers = (placed.where(F.col("role").isNotNull() & ~narrated)
                .select(F.col("conv_id").alias("of"), F.col("part").alias("within"), F.col("role").alias("speaker")).distinct())
    if part_turns:
        leads = F.pmod("turn", F.lit(part_turns)) >= part_turns - context_turns
        later = placed.select(F.col("conv_id").alias("of"), F.col("part").alias("later")).distinct()
        scene = (placed.where(narrated & F.col("part").isNotNull())
                 .join(later, F.col("conv_id").eqNullSafe(F.col("of")) & F.coalesce(F.col("later") > F.col("part"), F.lit(True)))
                 .select("conv_id", "turn", "role", "text", "later", F.lit(False)))
        placed = placed.union(turns.where(leads).select("*", part + 1, F.lit(False))).union(scene)
    order = F.struct("current", F.col("turn").isNull().alias("unnumbered"), "turn", "role", "text")
    parts = placed.groupBy("conv_id", "part").agg(F.sort_array(F.collect_set(order)).alias("turns"))
    rendered = (parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("of")) & F.col("part").eqNullSafe(F.col("within")))
                .select("conv_id", "speaker", "part", _render(F.col("turns"), F.col("speaker"), list(narrators)).alias("messages")))
    text = F.array_join(F.transform("messages", lambda message: F.concat(
        _header(message), message["content"], F.lit(_END))), "")
    return rendered.select("*", text.alias("text"), _spans(F.col("messages")).alias("mask"))
