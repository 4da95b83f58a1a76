"""Distinct keys from small summaries that are kept for each load and merged later.

A theta sketch of ``2 ** size`` hashes tells the number of distinct keys, exactly up to
that many and with a small error beyond.  Sketches can be merged and subtracted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def key_sketch(key: str, size: int) -> Column:
    """An aggregate that sketches the distinct values of ``key``; texts differ in case and spaces too."""
    return F.theta_sketch_agg(F.xxhash64(key), size)


def sketches_by_load(rows: DataFrame, load: str, key: str, size: int = 14) -> DataFrame:
    """``load, sketch``: one summary for each load."""
    return rows.groupBy(load).agg(key_sketch(key, size).alias("sketch"))


def keys_by_load(sketches: DataFrame, load: str, size: int = 14) -> DataFrame:
    """``load, keys_in_load, keys_so_far``: distinct keys of each load, and of it with all smaller ones."""
    so_far = Window.orderBy(load).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sketches.select(
        load,
        F.theta_sketch_estimate("sketch").cast("double").alias("keys_in_load"),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", size).over(so_far)).cast("double").alias("keys_so_far"),
    )
