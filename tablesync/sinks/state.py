"""Current-state tables: one row for each key, split by key so that a change rewrites its part only.

A key's part is its hash modulo the number of parts.  A merge reads the parts that its
rows fall into, writes them anew in one job, and then shows all of them at once
(:mod:`tablesync.sinks.runs`).  Parts without a change are neither read nor written.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators.changes import latest_per_key
from tablesync.sinks.runs import read_runs, show_runs, shown_runs, write_run

PART = "state_part"

#: Parts of a table unless its writer says otherwise; all merges of a table use one number.
PARTS = 64


def with_part(rows: DataFrame, keys: Sequence[str], parts: int) -> DataFrame:
    return rows.withColumn(PART, F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int"))


def last_merged(spark: SparkSession, path: str) -> int:
    """Number of the last batch that was merged, -1 before the first."""
    found = (re.match(r"data/batch-(\d+)-", folder) for folder in shown_runs(spark, path).values())
    return max((int(m.group(1)) for m in found if m), default=-1)


def _parts_of(rows: DataFrame, keys: Sequence[str], parts: int) -> list[str]:
    return [str(r[0]) for r in with_part(rows, keys, parts).select(PART).distinct().collect()]


def _stored(rows: DataFrame, path: str, touched: list[str]) -> DataFrame:
    shown = shown_runs(rows.sparkSession, path)
    folders = [f"{path}/{shown[part]}" for part in touched if part in shown]
    return rows.sparkSession.read.schema(rows.schema).parquet(*folders) if folders else rows.limit(0)


def state_of(rows: DataFrame, path: str, keys: Sequence[str], parts: int = PARTS) -> DataFrame:
    """The stored rows of all parts that ``rows`` fall into, with the columns of ``rows``."""
    return _stored(rows, path, _parts_of(rows, keys, parts))


def merge_by_key(rows: DataFrame, path: str, keys: Sequence[str], order: str, batch: int, parts: int = PARTS) -> None:
    """Keep, of ``rows`` and the stored ones, the first row of each key by ``order``.

    NULL keys form one group.  ``batch`` numbers the merges, so that a caller can tell
    from :func:`last_merged` which ones are done; merging a batch again changes nothing.
    """
    touched = _parts_of(rows, keys, parts)
    if not touched:
        return
    first = latest_per_key(rows.unionByName(_stored(rows, path, touched)), keys, order)
    folder = write_run(with_part(first, keys, parts).repartition(PART), path, f"batch-{batch}", partition_by=(PART,))
    show_runs(rows.sparkSession, path, {part: f"{folder}/{PART}={part}" for part in touched})


def read_state(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored row of every key, or None before the first merge."""
    return read_runs(spark, path)
