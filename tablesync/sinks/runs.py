"""File tables that show each run's rows at once: all of them or none.

Every run writes to a folder of its own.  A small list, written last and renamed into
place, says which folders make up the table::

    <table>/data/<run>-<unique part>/part-...
    <table>/_lists/00000007

Readers take the folders of the newest list.  A run that stops while writing leaves
files that no list names; run again, it writes a new folder and appears once.  A list
can also name a new folder in place of an older one, which replaces that part of the table.

A table has one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

LISTS = "_lists"


def _location(spark: SparkSession, path: str):
    """The file system of ``path`` and a function that makes its paths."""
    jvm = spark.sparkContext._jvm
    at = jvm.org.apache.hadoop.fs.Path
    return at(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def _newest(files, at, path: str) -> int:
    """Number of the newest list, 0 if there is none."""
    folder = at(f"{path}/{LISTS}")
    if not files.exists(folder):
        return 0
    names = [f.getPath().getName() for f in files.listStatus(folder)]
    return max((int(n) for n in names if n.isdigit()), default=0)


def shown_runs(spark: SparkSession, path: str) -> dict[str, str]:
    """Each run that readers see, oldest first, and its folder below ``path``."""
    path = path.rstrip("/")
    files, at = _location(spark, path)
    newest = _newest(files, at, path)
    if not newest:
        return {}
    stream = files.open(at(f"{path}/{LISTS}/{newest:08d}"))
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def show_runs(spark: SparkSession, path: str, folders: Mapping[str, str], keep: bool = True) -> None:
    """Let readers see ``folders`` (by run) from now on, beside the earlier runs or, without ``keep``, in their place."""
    path = path.rstrip("/")
    files, at = _location(spark, path)
    number = _newest(files, at, path) + 1
    now = {**(shown_runs(spark, path) if keep else {}), **folders}
    draft = at(f"{path}/{LISTS}/.{uuid.uuid4().hex}")
    stream = files.create(draft, False)
    try:
        stream.write(bytearray(json.dumps(now, ensure_ascii=False).encode()))
    finally:
        stream.close()
    final = at(f"{path}/{LISTS}/{number:08d}")
    if files.exists(final) or not files.rename(draft, final):
        raise RuntimeError(f"another run wrote to {path} at the same time")


def write_run(
    rows: DataFrame,
    path: str,
    run: str = "run",
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
) -> str:
    """Write ``rows`` where no reader sees them yet, and return their folder below ``path``."""
    name = "".join(c if c.isalnum() or c in "-_" else "-" for c in run)
    folder = f"data/{name}-{uuid.uuid4().hex[:12]}"
    rows.write.format(fmt).options(**(options or {})).partitionBy(*partition_by).save(f"{path.rstrip('/')}/{folder}")
    return folder


def read_runs(spark: SparkSession, path: str, fmt: str = "parquet", options: Mapping[str, str] | None = None) -> DataFrame | None:
    """The rows of all runs that readers see, or None before the first one."""
    folders = [f"{path.rstrip('/')}/{folder}" for folder in dict.fromkeys(shown_runs(spark, path).values())]
    return spark.read.format(fmt).options(**(options or {})).load(folders) if folders else None
