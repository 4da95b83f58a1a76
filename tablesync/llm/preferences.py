"""Preference pairs formatted for training, in DataFrame operations only.

The turns that a chosen and a rejected conversation share at their start are
rendered once, as the prompt.  What follows in each is its completion, cut into
segments that say whether the model learns from them: it learns the assistant's
turns with their end marks, and neither role headers nor other turns.

Null texts count as empty and null roles as ``user``.  Equal conversations have
an empty completion on both sides.  A pair with one conversation missing isn't one.
Of turns with the same number the order is that of role and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|start|>", "<|end|>"


def conversations(turns: DataFrame, key: str) -> DataFrame:
    """``key, turns``: each conversation's turns in order."""
    turn = F.struct(
        F.col("turn"), F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return turns.where(F.col(key).isNotNull()).groupBy(key).agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def shared_turns(a: Column, b: Column) -> Column:
    """How many turns two conversations share at their start."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce((x.role == y.role) & (x.text == y.text), F.lit(False)))
    at = F.array_position(same, F.lit(False))
    return F.when(at == 0, F.size(same)).otherwise(at.cast("int") - 1)


def _header(turn: Column) -> Column:
    return F.concat(F.lit(START), turn.role, F.lit("\n"))


def rendered(turns: Column) -> Column:
    """Turns as one text."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), t.text, F.lit(END + "\n"))), "")


def segments(turns: Column) -> Column:
    """Turns as ``text, learn`` segments, which joined give their rendered text."""

    def parts(t: Column) -> Column:
        learn = t.role == "assistant"
        return F.array(
            F.struct(_header(t).alias("text"), F.lit(False).alias("learn")),
            F.struct(F.concat(t.text, F.lit(END)).alias("text"), learn.alias("learn")),
            F.struct(F.lit("\n").alias("text"), F.lit(False).alias("learn")),
        )

    return F.flatten(F.transform(turns, parts))


def preference_pairs(chosen: DataFrame, rejected: DataFrame, key: str = "pair_id") -> DataFrame:
    """``key, shared, prompt, chosen, rejected`` from the turns of both sides: ``key, turn, role, text``."""
    a = conversations(chosen, key).withColumnRenamed("turns", "a")
    b = conversations(rejected, key).withColumnRenamed("turns", "b")
    both = a.join(b, key).withColumn("shared", shared_turns(F.col("a"), F.col("b")))
    rest = lambda side: F.slice(side, F.col("shared") + 1, F.size(side))
    return both.select(
        key,
        "shared",
        rendered(F.slice("a", F.lit(1), F.col("shared"))).alias("prompt"),
        segments(rest("a")).alias("chosen"),
        segments(rest("b")).alias("rejected"),
    )
