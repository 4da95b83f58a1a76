"""Validity periods of a key's states in an append-only history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_periods(history: DataFrame, key: str, stamp: str, state: str, carry: list[str]) -> DataFrame:
    """From when to when each key had each ``state``: ``key, valid_from, valid_to, state, carry``.

    All rows of a key with one ``stamp`` count as one version, whose state is the smallest
    one (NULL only if all are NULL).  A NULL stamp is the oldest.  Neighbouring equal
    states form one period, which ends where the key's next one begins; the current one
    has no end.  ``carry`` columns come from a row with the period's first stamp and state.

    Versions are aggregated before any row of the history moves, so a hot key brings
    one row for each stamp to its window, not all of its rows.
    """
    smallest = F.min(F.struct(F.col(state).isNull().alias("none"), F.col(state).alias("state"), F.struct(*carry).alias("carried")))
    versions = history.groupBy(key, stamp).agg(smallest.alias("version"))
    by_key = Window.partitionBy(key).orderBy(F.col(stamp).asc_nulls_first())
    before = F.lag("version").over(by_key)
    starts = versions.withColumn("before", before).where(
        F.col("before").isNull() | ~F.col("before.state").eqNullSafe(F.col("version.state"))
    )
    return starts.select(
        key,
        F.col(stamp).alias("valid_from"),
        F.lead(stamp).over(by_key).alias("valid_to"),
        F.col("version.state").alias(state),
        *[F.col(f"version.carried.{c}").alias(c) for c in carry],
    )
