"""Putting warehouse tables right after faulty loads."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.plans.employees import EMPLOYEE_COLUMNS
from tablesync.plans.tables import fresh_target, read_table
from tablesync.session import work_dir
from tablesync.sinks import Target, read_target, write

LOAD_COLUMNS = ["load_date", "load_batch"]


def _rows_and_target(spark: SparkSession, folder: str, name: str, target: Target | None) -> tuple[DataFrame, Target]:
    """Rows to put right and where the result goes: ``target`` itself, or a new copy of table ``name``."""
    if target is None:
        return read_table(spark, folder, name), replace(fresh_target(spark, name), by_run=True)
    if not target.by_run:
        raise ValueError("a table is replaced while it is read: its target has to show whole runs")
    rows = read_target(spark, target)
    if rows is None:
        raise ValueError(f"target {target.name} does not exist")
    return rows, target


def repair_employees(
    spark: SparkSession,
    folder: str,
    load_date: str = "2024-12-01",
    load_batch: str = "repair",
    target: Target | None = None,
) -> DataFrame:
    """Make the loaded employees equal to their source; returns the rows with ``kept``.

    A row that was loaded correctly keeps its load date and batch (the smallest pair, if
    it was loaded more than once).  Missing and outdated employees come from the source
    with the repair's own.  Further copies and employees that the source lacks go.
    Readers see the old rows until all new ones are written.
    """
    loaded, target = _rows_and_target(spark, folder, "employees_loaded", target)
    held = loaded.groupBy(*EMPLOYEE_COLUMNS).agg(F.min(F.struct(*LOAD_COLUMNS)).alias("load"))
    staff = read_table(spark, folder, "employees").select(*EMPLOYEE_COLUMNS).alias("s")
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"h.{c}")) for c in EMPLOYEE_COLUMNS]
    kept = F.col("h.load").isNotNull()
    repair = {"load_date": F.lit(load_date).cast("date"), "load_batch": F.lit(load_batch)}
    rows = staff.join(held.alias("h"), same, "left").select(
        *[f"s.{c}" for c in EMPLOYEE_COLUMNS],
        *[F.when(kept, F.col(f"h.load.{c}")).otherwise(repair[c]).alias(c) for c in LOAD_COLUMNS],
        kept.alias("kept"),
    )
    work_dir(spark)
    rows = rows.checkpoint(eager=True)
    write(rows.drop("kept"), target, "overwrite")
    return rows


def roll_back_feed(
    spark: SparkSession, folder: str, since: str = "2024-10-01 00:00:00", target: Target | None = None
) -> DataFrame:
    """Take back the feed rows loaded at ``since`` or later; returns the keys whose current hash changes.

    Rows without a load date stay.  A key's current hash is that of its latest load date,
    the smallest one if it has several.  Hashes are aggregated by key and date first, so
    a key with very many rows brings one row for each date.
    """
    loaded, target = _rows_and_target(spark, folder, "feed_loaded", target)
    removed = F.coalesce(F.col("load_date") >= F.lit(since).cast("timestamp_ntz"), F.lit(False))
    by_date = loaded.groupBy("keycol", "load_date").agg(F.min("row_hash").alias("row_hash"), F.count("*").alias("rows"))
    version = F.struct("load_date", "row_hash")
    changed = (
        by_date.groupBy("keycol")
        .agg(
            F.max(version).alias("old"),
            F.max(F.when(~removed, version)).alias("new"),
            F.sum(F.when(removed, F.col("rows")).otherwise(0)).alias("rows_removed"),
        )
        .withColumn("gone", F.col("new").isNull())
        .where(F.col("gone") | ~F.col("old.row_hash").eqNullSafe(F.col("new.row_hash")))
        .select("keycol", F.col("old.row_hash").alias("old_hash"), F.col("new.row_hash").alias("new_hash"), "rows_removed", "gone")
    )
    work_dir(spark)
    changed = changed.checkpoint(eager=True)
    write(loaded.where(~removed), target, "overwrite")
    return changed


# Expected-result SQL (DuckDB dialect, one view per table) for the jobs above with their default parameters.

_SAME_EMPLOYEE = " AND ".join(f"l.{c} IS NOT DISTINCT FROM e.{c}" for c in EMPLOYEE_COLUMNS)

#: Load dates and batches are left out: which ones a repeated row keeps is a choice of the repair.
REPAIRED_EMPLOYEES_SQL = (
    f"SELECT {', '.join(EMPLOYEE_COLUMNS)}, EXISTS (SELECT 1 FROM employees_loaded l WHERE {_SAME_EMPLOYEE}) AS kept FROM employees e"
)

ROLLED_BACK_FEED_SQL = """
WITH kept AS (SELECT * FROM feed_loaded WHERE load_date IS NULL OR load_date < TIMESTAMP '2024-10-01'),
old AS (SELECT keycol, row_hash FROM feed_loaded
  QUALIFY row_number() OVER (PARTITION BY keycol ORDER BY load_date DESC NULLS LAST, row_hash NULLS LAST) = 1),
new AS (SELECT keycol, row_hash, true AS left_over FROM kept
  QUALIFY row_number() OVER (PARTITION BY keycol ORDER BY load_date DESC NULLS LAST, row_hash NULLS LAST) = 1),
removed AS (SELECT keycol, count(*) AS n FROM feed_loaded WHERE load_date >= TIMESTAMP '2024-10-01' GROUP BY keycol)
SELECT keycol, old.row_hash AS old_hash, new.row_hash AS new_hash, removed.n AS rows_removed, left_over IS NULL AS gone
FROM old JOIN removed USING (keycol) LEFT JOIN new USING (keycol)
WHERE left_over IS NULL OR old.row_hash IS DISTINCT FROM new.row_hash
"""
