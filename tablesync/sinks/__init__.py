"""Targets of a load and the write step.

A target is a file folder (any Spark file format), a JDBC table, a table of
the Spark catalog or a cloud warehouse table.  Row counts come from an
``Observation`` on the written DataFrame, so they are counted while writing
and never by re-reading a target that has just changed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablesync.sinks.runs import read_runs, show_runs, write_run
from tablesync.sources.readers import JDBC_FORMATS, WAREHOUSE_FORMATS
from tablesync.sources.warehouse import warehouse_options

SAVE_MODES = {"append", "overwrite", "ignore", "error", "errorifexists"}
LOAD_MODES = SAVE_MODES | {"delta"}


def normalise_mode(mode: str | None) -> str:
    """Trim and lower-case a write mode; blank means append."""
    text = (mode or "").strip().lower()
    text = text or "append"
    if text not in LOAD_MODES:
        raise ValueError(f"unknown write mode {mode!r}")
    return "error" if text == "errorifexists" else text


class TargetExistsError(RuntimeError):
    """Write mode ``error`` met a target that already exists."""


@dataclass(frozen=True)
class Target:
    """Where a load writes.

    ``format`` is a file format (``parquet`` by default), ``jdbc``/``rdbms``,
    ``table`` (Spark catalog) or ``snowflake``.  ``read_also`` lists further
    read-only folders that hold earlier rows of the same table (for example
    an archived history); they take part in every comparison but are never
    written.  A file target ``by_run`` shows the rows of a run only once all are
    written, and a stopped run leaves nothing to its readers (:mod:`tablesync.sinks.runs`).
    """

    format: str = "parquet"
    path: str | None = None
    table: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    database: str | None = None
    schema: str | None = None
    warehouse: str | None = None
    read_also: tuple[str, ...] = ()
    by_run: bool = False

    @property
    def name(self) -> str:
        return self.table or self.path or "?"


#: Spark's error conditions for a table or folder that isn't there, or a folder without files.
MISSING_CONDITIONS = {"PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}
#: Databases' SQL states for an unknown table.
MISSING_STATES = {"42X05", "42P01", "42S02"}


def _sql_states(err: Exception) -> set[str]:
    """SQL states of the Java exceptions behind ``err``."""
    cause = getattr(err, "java_exception", None) or getattr(err, "_origin", None)
    found = set()
    while cause is not None:
        try:
            found.add(str(cause.getSQLState()))
        except Exception:  # not a database's exception
            pass
        cause = cause.getCause()
    return found


def _is_missing(err: Exception) -> bool:
    condition = err.getCondition() if isinstance(err, PySparkException) else None
    return (condition or "").split(".")[0] in MISSING_CONDITIONS or bool(_sql_states(err) & MISSING_STATES)


def _read_one(spark: SparkSession, target: Target, path: str | None) -> DataFrame | None:
    fmt = target.format.lower()
    if target.by_run:
        return read_runs(spark, path or "", fmt, target.options)
    if fmt in JDBC_FORMATS:
        return spark.read.format("jdbc").options(**target.options).option("dbtable", _qualified(target)).load()
    if fmt in WAREHOUSE_FORMATS:
        return spark.read.format("snowflake").options(**warehouse_options(target)).option("dbtable", target.table).load()
    if fmt == "table":
        return spark.table(_qualified(target))
    return spark.read.format(fmt).options(**target.options).load(path)


def _qualified(target: Target) -> str:
    name = target.table or ""
    parts = [p for p in (target.database, target.schema) if p]
    if "." in name or not parts or target.format.lower() in WAREHOUSE_FORMATS:
        return name
    return ".".join(parts + [name])


def read_target(spark: SparkSession, target: Target) -> DataFrame | None:
    """The target's rows, or None when it does not exist.

    Only "not found" means absent; any other failure is raised, so a load
    never mistakes an unreachable target for an empty one.
    """
    frames = []
    for extra in target.read_also:
        frames.append(spark.read.format(target.format).load(extra))
    try:
        found = _read_one(spark, target, target.path)
        frames += [found] if found is not None else []
    except Exception as err:
        if not _is_missing(err):
            raise
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def target_exists(spark: SparkSession, target: Target) -> bool:
    """Whether the written part of the target exists."""
    try:
        return _read_one(spark, target, target.path) is not None
    except Exception as err:
        if _is_missing(err):
            return False
        raise


def write(df: DataFrame, target: Target, mode: str = "append", run: str | None = None, check: Callable[[], None] | None = None) -> int:
    """Write ``df`` and return the number of rows written.

    ``ignore`` and ``error`` are decided before any row is written, so an
    ``error`` run leaves the target as it was.  ``run`` names the rows in a target
    ``by_run``; a name that it has already is replaced.  There ``check`` is called when all
    rows are written but not yet seen; if it raises, they never are.
    """
    mode = normalise_mode(mode)
    if mode == "delta":
        mode = "append"
    if check and not target.by_run:
        raise ValueError("rows can be checked after writing only in a target that shows whole runs")
    spark = df.sparkSession
    if mode in ("ignore", "error") and target_exists(spark, target):
        if mode == "ignore":
            return 0
        raise TargetExistsError(f"target {target.name} already exists")
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    spark_mode = "errorifexists" if mode == "error" else mode
    fmt = target.format.lower()
    if fmt in JDBC_FORMATS:
        (observed.write.format("jdbc").options(**target.options)
         .option("dbtable", _qualified(target)).mode(spark_mode).save())
    elif fmt in WAREHOUSE_FORMATS:
        (observed.write.format("snowflake").options(**warehouse_options(target))
         .option("dbtable", target.table).mode(spark_mode).save())
    elif fmt == "table":
        observed.write.mode(spark_mode).saveAsTable(_qualified(target))
    else:
        if not target.path:
            raise ValueError("a file target needs a path")
        if target.by_run:
            run = run or f"run-{uuid.uuid4().hex[:12]}"
            folder = write_run(observed, target.path, run, fmt, target.options)
            if check:
                check()
            show_runs(spark, target.path, {run: folder}, keep=mode != "overwrite")
            return int(obs.get.get("rows", 0))
        observed.write.format(fmt).options(**target.options).mode(spark_mode).save(target.path)
    return int(obs.get.get("rows", 0))
