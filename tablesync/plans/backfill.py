"""Catching up a range of extract days, each day seeing what earlier days appended."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators.changes import changes_step_by_step, latest_per_key
from tablesync.operators.transforms import conform_to_target
from tablesync.plans.feed import FEED_COLUMNS, feed
from tablesync.plans.tables import growing_target
from tablesync.session import new_run_dir
from tablesync.sinks import Target, read_target, write
from tablesync.sinks.runs import shown_runs


def _run_name(day: _dt.date) -> str:
    return f"day-{day.isoformat()}"


def load_days(spark: SparkSession, target: Target, rows: DataFrame, days: Sequence[_dt.date]) -> DataFrame:
    """Append the feed ``rows`` (with ``load_day``) of ``days`` to ``target``, day by day; return those appended.

    A day's rows show up in the target together.  Days that it has already are left
    out, so a stopped call goes on with the first day not finished.
    """
    if not (target.by_run and target.path):
        raise ValueError("loading day by day needs a file target that shows whole runs")
    done = shown_runs(spark, target.path)
    days = [d for d in days if _run_name(d) not in done]
    rows = rows.where(F.col("load_day").isin(days)) if days else rows.limit(0)
    loaded = read_target(spark, target)
    assert loaded is not None
    keys = rows.select(F.col("keycol").alias("key")).distinct()
    touched = loaded.join(keys, F.col("keycol").eqNullSafe(F.col("key")), "left_semi")
    order = [touched["load_date"].desc_nulls_last(), touched["row_hash"].asc_nulls_last()]
    changes = changes_step_by_step(rows, latest_per_key(touched, ["keycol"], order), "keycol", "row_hash", "load_day")
    path = new_run_dir(spark, "changes-by-day")
    changes.write.partitionBy("load_day").parquet(path)
    changes = spark.read.schema(changes.schema).parquet(path)
    top = loaded.agg(F.max("load_date").alias("stamp"), F.max("load_id").alias("batch")).first()
    stamp, batch = top["stamp"], top["batch"] or 0
    for day in days:
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        stamp, batch = max(now, stamp + _dt.timedelta(seconds=1)) if stamp else now, batch + 1
        stamps = {"load_date": F.lit(stamp).cast("timestamp_ntz"), "load_id": F.lit(batch).cast("bigint")}
        today = changes.where(F.col("load_day") == F.lit(day)).withColumns(stamps)
        write(conform_to_target(today, loaded.schema), target, run=_run_name(day))
    return changes


def backfill(
    spark: SparkSession,
    folder: str,
    first_day: str = "2024-11-01",
    last_day: str = "2024-11-07",
    target: Target | None = None,
) -> DataFrame:
    """Load a range of the feed's extract days; return the rows appended, with ``load_day``.

    Running a range again appends nothing, and a range split into consecutive calls
    appends the same rows as one call.
    """
    target = target or growing_target(spark, folder, "feed_loaded")
    start, end = _dt.date.fromisoformat(first_day), _dt.date.fromisoformat(last_day)
    days = [start + _dt.timedelta(days=i) for i in range((end - start).days + 1)]
    day = F.col("extract_date").try_cast("date")
    rows = feed(spark, folder).where(F.col("extract_date").between(first_day, last_day)).withColumn("load_day", day)
    rows = rows.where(F.date_format("load_day", "yyyy-MM-dd") == F.col("extract_date"))
    return load_days(spark, target, rows, days).select(*FEED_COLUMNS, "load_day")
