"""Loads: read, filter, reshape, compare, write — as one Spark plan per dataset.

A load runs its steps in a fixed order: read the source, apply the filter,
apply the column rules (parse, rename and cast in one projection), apply the
cast map, compare with the target (``delta`` mode only), add run-metadata
columns, conform to the target's columns and write.  Casting comes before
the comparison, so a lossy cast of a compared column cannot make a row look
new on every rerun.

In ``delta`` mode the rows to append are checkpointed to the shared work
folder before they are written.  That cuts the plan off from the target it
compares against, so the write cannot change what is being written, the row
count is exact, and a lost executor recomputes from the checkpoint rather
than from a target that has meanwhile grown.

``load_many`` runs several loads at once from a thread pool; loads sharing a
target run one after another in list order, so no target ever has two
writers.  One failure never stops the other loads.
"""

from __future__ import annotations

import datetime as _dt
import threading
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.operators.changes import delta_by_hash, delta_by_key, delta_by_row
from tablesync.operators.transforms import (
    audit_columns,
    cast_columns,
    conform_to_target,
    extract_filter,
)
from tablesync.plans.rules import ColumnRule, apply_rules
from tablesync.session import work_dir
from tablesync.sinks import Target, normalise_mode, read_target, write
from tablesync.sources.names import database_address, same_table, table_name, tables_read
from tablesync.sources.readers import JDBC_FORMATS, Source, read_source


@dataclass(frozen=True)
class LoadJob:
    """One dataset's load.

    ``keys`` are the compared columns (empty: compare whole rows, or the
    supplied hash alone when the source has ``hash_column``).  ``order_by``
    (e.g. ``load_date desc``) compares each key with its latest target
    version only.  ``audit`` holds run-metadata columns, never compared.
    ``stamp_columns`` are set to a time later than any the target holds and
    ``sequence_columns`` to one more than the target's greatest value, so
    every run's rows sort after earlier runs'.  With ``strict_rules`` a value that the
    column rules can't convert fails the load, and the target stays as it was.
    """

    name: str
    source: Source
    target: Target
    mode: str = "append"
    keys: tuple[str, ...] = ()
    hash_column: str | None = "row_hash"
    order_by: str | None = None
    filter: str | None = None
    rules: tuple[ColumnRule, ...] = ()
    casts: Mapping[str, str] = field(default_factory=dict)
    strict_casts: bool = False
    audit: Mapping[str, object] = field(default_factory=dict)
    params: Mapping[str, object] = field(default_factory=dict)
    stamp_columns: tuple[str, ...] = ()
    sequence_columns: tuple[str, ...] = ()
    strict_rules: bool = False


class LostValueError(ValueError):
    """A value of ``column`` does not convert; ``raw`` is its text."""

    def __init__(self, column: str, raw: str):
        self.column, self.raw = column, raw
        super().__init__(f"value of {column} does not convert: {raw!r}")


@dataclass
class LoadResult:
    """Outcome of one load; ``rows`` are the appended rows, source-shaped."""

    job: str
    target: str
    status: str
    rows_written: int | None = None
    error: str | None = None
    rows: DataFrame | None = None
    cause: BaseException | None = None


class IncompleteLoadError(RuntimeError):
    """Some loads of a run failed; the others were written."""

    def __init__(self, failed: Sequence[LoadResult], report: DataFrame | None = None):
        self.failed = list(failed)
        self.report = report
        names = sorted(r.job for r in failed)
        details = "; ".join(f"{r.job}: {r.error}" for r in sorted(failed, key=lambda r: r.job))
        super().__init__(f"failed loads: {', '.join(names)} ({details})")
        if failed and failed[0].cause is not None:
            self.__cause__ = failed[0].cause


def check_job(job: LoadJob) -> None:
    """Configuration errors raised before anything is read or written."""
    normalise_mode(job.mode)
    if job.order_by and job.order_by.strip() and not job.keys:
        raise ValueError(f"job {job.name}: an order needs key columns")
    if any(not k.strip() for k in job.keys):
        raise ValueError(f"job {job.name}: blank key column")


#: Column that carries the first value of a row that did not convert.
LOST = "__lost"


def prepare_source(spark: SparkSession, job: LoadJob) -> DataFrame:
    """Source rows after filter, column rules and cast map."""
    df = read_source(spark, job.source, job.params)
    df = extract_filter(df, job.filter, job.params)
    df = apply_rules(df, job.rules, LOST if job.strict_rules else None)
    return cast_columns(df, job.casts, strict=job.strict_casts)


def _has(df: DataFrame, name: str | None) -> bool:
    return bool(name) and any(c.lower() == name.lower() for c in df.columns)


def compare(source: DataFrame, target: DataFrame | None, job: LoadJob) -> DataFrame:
    """Rows of ``source`` the target does not hold, by the job's comparison."""
    if target is None:
        return source
    keys = list(job.keys)
    if _has(source, job.hash_column):
        if not _has(target, job.hash_column):
            raise ValueError(
                f"job {job.name}: the target stores no {job.hash_column} to compare the supplied hash with"
            )
        return delta_by_hash(source, target, job.hash_column or "", keys, job.order_by)
    if keys:
        return delta_by_key(source, target, keys)
    skip = set(job.audit) | set(job.stamp_columns) | set(job.sequence_columns)
    cols = [c for c in source.columns if c not in skip and _has(target, c)]
    return delta_by_row(source, target, cols)


def _run_values(spark: SparkSession, target: DataFrame | None, job: LoadJob) -> dict[str, object]:
    out: dict[str, object] = {}
    if not (job.stamp_columns or job.sequence_columns):
        return out
    aggs = [F.max(c).alias(c) for c in (*job.stamp_columns, *job.sequence_columns)] if target is not None else []
    latest = target.agg(*aggs).first() if target is not None else None
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    for c in job.stamp_columns:
        prev = latest[c] if latest is not None else None
        if isinstance(prev, int):
            out[c] = prev + 1
            continue
        if isinstance(prev, _dt.date) and not isinstance(prev, _dt.datetime):
            prev = _dt.datetime.combine(prev, _dt.time())
        out[c] = max(now, prev + _dt.timedelta(seconds=1)) if prev is not None else now
    for c in job.sequence_columns:
        prev = latest[c] if latest is not None else None
        out[c] = (prev or 0) + 1
    return out


def run_load(spark: SparkSession, job: LoadJob) -> LoadResult:
    """Run one load and report it; failures are returned, not raised."""
    try:
        return _run(spark, job)
    except Exception as err:
        return LoadResult(job.name, job.target.name, "failed", None, f"{type(err).__name__}: {err}", None, err)


def load(spark: SparkSession, job: LoadJob) -> LoadResult:
    """Run one load; raise if it fails."""
    result = run_load(spark, job)
    if result.status != "loaded":
        raise IncompleteLoadError([result])
    return result


def reads_its_target(spark: SparkSession, job: LoadJob) -> bool:
    """Whether a load reads the folder or the table that it writes, directly or in its SQL."""
    source, target = job.source, job.target
    if target.path and target.format.lower() not in JDBC_FORMATS:
        read, written = (f"{p.rstrip('/')}/" for p in (source.path or "", target.path))
        return bool(source.path) and (read.startswith(written) or written.startswith(read))
    if source.path or not target.table or database_address(source.options) != database_address(target.options):
        return False
    written = table_name(target.table, target.database, target.schema)
    return any(same_table(name, written) for name in tables_read(spark, source))


def _run(spark: SparkSession, job: LoadJob) -> LoadResult:
    check_job(job)
    mode = normalise_mode(job.mode)
    if mode == "overwrite" and reads_its_target(spark, job):
        raise ValueError(f"job {job.name}: cannot overwrite the table it reads")
    source = prepare_source(spark, job)
    check = None
    if job.strict_rules:
        source, check = _watched(source)
    target = read_target(spark, job.target)
    rows = compare(source, target, job) if mode == "delta" else source
    rows = audit_columns(rows, job.audit)
    written, rows = _write(spark, rows, job, target, mode, check)
    return LoadResult(job.name, job.target.name, "loaded", written, None, rows)


def _watched(rows: DataFrame) -> tuple[DataFrame, Callable[[], None]]:
    """``rows`` without the ``LOST`` column, and a check that fails, once they are computed, if it held a value."""
    seen = Observation()
    watched = rows.observe(seen, F.max(LOST).alias("lost")).drop(LOST)

    def check() -> None:
        lost = seen.get.get("lost")
        if lost is not None:
            raise LostValueError(lost["column"], lost["raw"])

    return watched, check


def _write(
    spark: SparkSession,
    rows: DataFrame,
    job: LoadJob,
    target: DataFrame | None,
    mode: str,
    check: Callable[[], None] | None = None,
) -> tuple[int, DataFrame]:
    # A database shows rows as they arrive, so they are computed first: a bad value then writes none.
    if mode == "delta" or (check and not job.target.by_run) or job.target.format.lower() in JDBC_FORMATS:
        work_dir(spark)
        rows = rows.checkpoint(eager=True)
        if check:
            check()
            check = None
    values = _run_values(spark, target, job)
    out = rows.withColumns({k: F.lit(v) for k, v in values.items()}) if values else rows
    if target is not None and mode in ("append", "delta"):
        out = conform_to_target(out, target.schema)
    return write(out, job.target, mode, check=check), rows


def write_rows(spark: SparkSession, rows: DataFrame, job: LoadJob) -> DataFrame:
    """Append rows computed elsewhere (already compared) as ``job`` would.

    The rows are checkpointed first, stamped with the job's run columns and
    conformed to the target; the checkpointed rows are returned.
    """
    target = read_target(spark, job.target)
    _, kept = _write(spark, rows, replace(job, mode="delta"), target, "delta")
    return kept


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.IntegerType()),
        T.StructField("data_set", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


def load_many(
    spark: SparkSession,
    jobs: Sequence[LoadJob],
    parallelism: int = 1,
    raise_on_failure: bool = True,
) -> tuple[DataFrame, list[LoadResult]]:
    """Run loads ``parallelism`` at a time; return a report row per load.

    Loads that share a target run one after another in list order.  If any
    load failed, ``IncompleteLoadError`` is raised after all others finished
    (unless ``raise_on_failure`` is false), naming the failed loads sorted.
    """
    groups: dict[tuple, list[int]] = {}
    for i, job in enumerate(jobs):
        t = job.target
        place = (t.path,) if t.path else (database_address(t.options), table_name(t.table or "", t.database, t.schema))
        groups.setdefault((t.format.lower(), *place), []).append(i)
    results: list[LoadResult | None] = [None] * len(jobs)
    lock = threading.Lock()

    def run_group(indexes: list[int]) -> None:
        for i in indexes:
            r = run_load(spark, jobs[i])
            with lock:
                results[i] = r

    workers = max(1, int(parallelism or 1))
    if workers == 1:
        for idx in groups.values():
            run_group(idx)
    else:
        with ThreadPoolExecutor(max_workers=workers) as pool:
            for f in [pool.submit(run_group, idx) for idx in groups.values()]:
                f.result()
    done = [r for r in results if r is not None]
    report = spark.createDataFrame(
        [(i + 1, r.job, r.target, r.status, r.rows_written, r.error) for i, r in enumerate(done)],
        REPORT_SCHEMA,
    )
    failed = [r for r in done if r.status != "loaded"]
    if failed and raise_on_failure:
        raise IncompleteLoadError(failed, report)
    return report, done


def with_target(job: LoadJob, target: Target) -> LoadJob:
    """The same job writing elsewhere."""
    return replace(job, target=target)
