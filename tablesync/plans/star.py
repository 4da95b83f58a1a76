"""Loads of star-schema tables, file to file, one or many at a time."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tablesync.functions.encoding import with_row_hash
from tablesync.operators.changes import latest_per_key
from tablesync.plans.loads import IncompleteLoadError, LoadJob, load, load_many
from tablesync.plans.tables import fresh_target, read_table, table_path
from tablesync.session import new_run_dir
from tablesync.sinks import Target
from tablesync.sources.readers import Source

STAR_TABLES = ["region", "nation", "customer", "supplier", "part", "orders", "lineitem"]


def _dataset_job(folder: str, data_set: str, target: Target, **kw) -> LoadJob:
    return LoadJob(data_set, Source(format="parquet", path=table_path(folder, data_set)), target, **kw)


def load_tables(
    spark: SparkSession, folder: str, data_sets: list[str], parallelism: int = 1
) -> tuple[DataFrame, list]:
    """Append each dataset of ``folder`` to a new target of its own name.

    Once all have ended, ``IncompleteLoadError`` names those that failed.
    """
    out = new_run_dir(spark, "star")
    jobs = [
        _dataset_job(folder, ds, Target(format="parquet", table=ds, path=f"{out}/{ds}"))
        for ds in data_sets
    ]
    return load_many(spark, jobs, parallelism)


def star_many(spark: SparkSession, folder: str, parallelism: int = 4) -> DataFrame:
    """The seven star tables in one run; a report row per table."""
    report, _ = load_tables(spark, folder, STAR_TABLES, parallelism)
    return report.select("data_set", "status", "rows_written")


def many_with_missing(
    spark: SparkSession, folder: str, data_sets: tuple[str, ...] = ("orders", "orders_archive", "customer")
) -> DataFrame:
    """Several datasets, one missing: the others load; the failed run's report says which did not."""
    try:
        report, _ = load_tables(spark, folder, list(data_sets), parallelism=2)
    except IncompleteLoadError as err:
        logging.getLogger(__name__).warning("%s", err)
        report = err.report
    return report.select("data_set", "status", "rows_written", "error")


def shared_target(spark: SparkSession, folder: str, data_sets: tuple[str, ...] = ("orders", "orders")) -> DataFrame:
    """A dataset list sharing one new target, delta on o_orderkey, run in list order."""
    target = fresh_target(spark, "orders_all")
    jobs = [
        _dataset_job(folder, ds, target, mode="delta", keys=("o_orderkey",))
        for ds in data_sets
    ]
    report, _ = load_many(spark, jobs, parallelism=2, raise_on_failure=False)
    return report.select("seq", "data_set", "status", "rows_written")


def copy_files(spark: SparkSession, folder: str, data_set: str = "lineitem") -> DataFrame:
    """Full file-to-file load into a new Parquet folder; returns the target."""
    job = _dataset_job(folder, data_set, fresh_target(spark, data_set))
    load(spark, job)
    return spark.read.parquet(job.target.path or "")


def lineitem_hash(spark: SparkSession, folder: str) -> DataFrame:
    """lineitem with a row hash over all eleven columns in schema order."""
    return with_row_hash(read_table(spark, folder, "lineitem"), None, "row_hash")


def embeddings_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Row hash over a table with a nested array<float> column."""
    return with_row_hash(read_table(spark, folder, "embeddings"), None, "row_hash")


def latest_event(spark: SparkSession, folder: str) -> DataFrame:
    """Per user_id, the event with the greatest ts (NULL last), then smallest event_id."""
    events = read_table(spark, folder, "events")
    return latest_per_key(
        events,
        ["user_id"],
        [events["ts"].desc_nulls_last(), events["event_id"].asc_nulls_last()],
    )


ORDERS_FROM_KEY_SQL = "SELECT * FROM orders WHERE o_orderkey >= :min_key;"


def orders_from_key(spark: SparkSession, folder: str, min_key: int = 10000) -> DataFrame:
    """Orders at or above ``min_key``, the key bound as a typed parameter."""
    read_table(spark, folder, "orders").createOrReplaceTempView("orders")
    sql = ORDERS_FROM_KEY_SQL.rstrip().rstrip(";")
    return spark.sql(sql, args={"min_key": int(min_key)})


# Expected-result SQL (DuckDB dialect, one view per table) for the queries above.

ORDERS_FROM_KEY_ORACLE_SQL = "SELECT * FROM orders WHERE o_orderkey >= 10000"

LINEITEM_COPY_SQL = "SELECT * FROM lineitem"

STAR_MANY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS data_set, 'loaded' AS status, count(*) AS rows_written FROM {t}" for t in STAR_TABLES
)

SHARED_TARGET_SQL = (
    "SELECT 1 AS seq, 'orders' AS data_set, 'loaded' AS status, count(*) AS rows_written FROM orders "
    "UNION ALL SELECT 2, 'orders', 'loaded', 0"
)
