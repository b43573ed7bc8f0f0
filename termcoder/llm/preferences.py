"""Preference examples: a shared prompt with a chosen and a rejected completion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termcoder.llm.tables import let

#: Marks around a turn; its text counts for the loss only if an assistant wrote it.
START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLES = ("assistant",)


def _heading(turn: Column) -> Column:
    return F.concat(F.lit(START), F.coalesce(turn["role"], F.lit("")), F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(END + "\n"))


def _completion(turns: Column, trained_roles) -> Column:
    """Segments of the rendered ``turns``: headings are masked, bodies by their role."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_heading(t).alias("text"), F.lit(False).alias("train")),
        F.struct(_body(t).alias("text"), F.coalesce(t["role"].isin(*trained_roles), F.lit(False)).alias("train")))))


def preference_examples(turns: DataFrame, trained_roles=TRAINED_ROLES) -> DataFrame:
    """One row for each pair of conversations, from ``pair_id, side, turn, role, text``.

    ``side`` is ``"chosen"`` or ``"rejected"``. The longest run of first turns equal on
    both sides in role and text is rendered once, as ``prompt``; ``shared_turns``
    is its length. ``chosen`` and ``rejected`` hold the other turns as segments of
    text, each with ``train``: whether it counts for the loss. Repeated rows count
    once, and turns with equal numbers stand in the order of role and text. If a side is
    missing or is the start of the other one, its completion is empty.
    """
    turn = F.struct("turn", "role", "text")
    pairs = turns.groupBy("pair_id").agg(*(
        F.sort_array(F.collect_set(F.when(F.col("side") == side, turn))).alias(side)
        for side in ("chosen", "rejected")))
    equal = F.zip_with("chosen", "rejected", lambda a, b: F.coalesce(
        a.isNotNull() & b.isNotNull() & a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]), F.lit(False)))
    shared = let(equal, lambda e: F.when(F.array_contains(e, False), F.array_position(e, False) - 1)
                 .otherwise(F.size(e)).cast("int"))
    prompt = F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("shared_turns")),
                                      lambda t: F.concat(_heading(t), _body(t))), "")
    return pairs.withColumn("shared_turns", shared).select("pair_id", "shared_turns", prompt.alias("prompt"), *(
        _completion(F.slice(side, F.col("shared_turns") + 1, F.size(side) + 1), trained_roles).alias(side)
        for side in ("chosen", "rejected")))
