"""Finishing copies of tables that stopped halfway."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tablesync.sinks import Target, read_target, write

REPORT = "data_set string, rows_before long, rows_added long, extra_rows long, complete boolean"


def missing_copies(source: DataFrame, target: DataFrame | None) -> DataFrame:
    """The rows that ``target`` lacks, as often as it lacks them; extra columns of the target play no part.

    Rows are equal if all columns of the source are, NULLs included.  Copies are counted
    before any row moves, so a row repeated many times is sent once by each task.
    """
    return source if target is None else source.exceptAll(target.select(*source.columns))


def finish_copy(name: str, source: DataFrame, target: Target) -> tuple[str, int, int, int, bool]:
    """Append what ``target`` lacks of ``source``: name, rows before, rows added, extra rows, and if both are equal now.

    Rows that the target holds more often than the source stay and count as extra.
    """
    held = read_target(source.sparkSession, target)
    before = held.count() if held is not None else 0
    added = write(missing_copies(source, held), target)
    # With nothing missing any more, whatever exceeds the source's number of rows is extra.
    extra = before + added - source.count()
    return name, before, added, extra, extra == 0


def finish_copies(spark: SparkSession, copies: Mapping[str, tuple[DataFrame, Target]], parallelism: int = 4) -> DataFrame:
    """Finish each named copy (source rows and target), several at a time; one report row for each.

    A failure is raised once all others have ended; run again, finished copies add nothing.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        running = [pool.submit(finish_copy, name, *copy) for name, copy in copies.items()]
    return spark.createDataFrame([r.result() for r in running], REPORT)
