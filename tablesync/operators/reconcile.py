"""Checking a loaded table against its source, key by key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile(source: DataFrame, target: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Keys whose rows differ: ``key, status, loaded_rows, changed_columns``.

    * ``missing``: no target row has the key.
    * ``extra``: no source row has it.
    * ``changed``: no target row equals a source row in all ``columns``.
      ``changed_columns`` names those whose source value no target row of the key holds.
    * ``repeated``: a target row equals the source row, but the target has the key more than once.

    Keys that are loaded once and equal give no row.  NULL equals NULL.  Copies are counted
    before the join, so a row repeated many times is compared once.
    """
    values = [c for c in columns if c != key]
    mine = source.select(F.col(key).alias("key"), F.struct(*values).alias("mine")).distinct()
    theirs = target.groupBy(key, *values).agg(F.count("*").alias("copies"))
    theirs = theirs.select(F.col(key).alias("their_key"), F.struct(*values).alias("theirs"), "copies")
    both = mine.join(theirs, F.col("key").eqNullSafe(F.col("their_key")), "full")
    same = {c: F.col(f"mine.{c}").eqNullSafe(F.col(f"theirs.{c}")) for c in values}
    in_source, in_target = F.col("mine").isNotNull(), F.col("theirs").isNotNull()
    found = (
        both.groupBy(F.when(in_source, F.col("key")).otherwise(F.col("their_key")).alias(key))
        .agg(
            F.bool_or(in_source).alias("in_source"),
            F.sum(F.when(in_target, F.col("copies")).otherwise(0)).alias("loaded_rows"),
            F.bool_or(reduce(lambda a, b: a & b, same.values(), in_source & in_target)).alias("equal"),
            F.struct(*[F.bool_or(s).alias(c) for c, s in same.items()]).alias("held"),
        )
    )
    status = (
        F.when(F.col("loaded_rows") == 0, "missing")
        .when(~F.col("in_source"), "extra")
        .when(~F.col("equal"), "changed")
        .when(F.col("loaded_rows") > 1, "repeated")
    )
    unheld = F.filter(F.array(*[F.when(~F.col(f"held.{c}"), F.lit(c)) for c in values]), lambda c: c.isNotNull())
    return (
        found.withColumn("status", status)
        .where("status is not null")
        .select(key, "status", "loaded_rows", F.when(F.col("status") == "changed", unheld).alias("changed_columns"))
    )
