"""Tables kept as one Parquet dataset each under a folder, and working targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesync.session import new_run_dir
from tablesync.sinks import Target
from tablesync.sources.readers import Source


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def table_source(folder: str, name: str) -> Source:
    """A source reading the whole table ``name`` of ``folder``."""
    return Source(format="parquet", table=name, path=table_path(folder, name))


def fresh_target(spark: SparkSession, name: str) -> Target:
    """A target that does not exist yet, in the session's work folder."""
    return Target(format="parquet", path=new_run_dir(spark, name), table=name)


def growing_target(spark: SparkSession, folder: str, name: str) -> Target:
    """Target ``name`` of ``folder``: its rows are read, new rows go to a work folder.

    The existing table is never modified; appended rows land in a folder of
    their own and both are read together for every later comparison.  Each
    run's rows are seen once all are written.
    """
    return Target(
        format="parquet",
        path=new_run_dir(spark, name),
        table=name,
        read_also=(table_path(folder, name),),
        by_run=True,
    )
