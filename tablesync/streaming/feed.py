"""Streaming versions of the feed and event loads over a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.plans.tables import read_table, table_path
from tablesync.session import new_run_dir
from tablesync.sinks.state import read_state
from tablesync.sources.landed import FEED_COLUMNS
from tablesync.streaming.loads import (
    append_stream,
    hash_delta_stream,
    landed_files_stream,
    latest_hash_stream,
    latest_per_key_stream,
    read_batches,
)


def table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = 1) -> DataFrame:
    """Table ``name`` of ``folder``, a file or a folder of files, read as a stream.

    With None for ``files_per_batch`` a batch takes all files that have arrived.  Every
    batch is compared with what the target holds, so a long backlog needs few of them.
    """
    schema = read_table(spark, folder, name).schema
    # A plain path must be a folder; a pattern, which matches this path alone, may be a file as well.
    pattern = table_path(folder, name)[:-1] + "[t]"
    limit = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(schema).options(**limit).parquet(pattern)


def _stamp() -> dict:
    return {"load_date": F.current_timestamp().cast("timestamp_ntz")}


def _delivery() -> Column:
    """The file of a row, named so that files sort in the order in which a stream takes them."""
    written = F.unix_micros(F.col("_metadata.file_modification_time")).cast("string")
    return F.concat(F.lpad(written, 20, "0"), F.lit(" "), F.col("_metadata.file_path"))


def feed_hash_delta_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed; append each (keycol, row_hash) pair feed_loaded lacks, once."""
    loaded = read_table(spark, folder, "feed_loaded")
    run = new_run_dir(spark, "feed-hash-stream")
    new = hash_delta_stream(table_stream(spark, folder, "employee_feed", files_per_batch=None), loaded, ["keycol"], "row_hash")
    append_stream(new, loaded.schema, f"{run}/rows", f"{run}/checkpoint", _stamp())
    out = read_batches(spark, f"{run}/rows", loaded.schema)
    return out.select("keycol", "row_hash", "valuecol", "src_timestamp", "src_date")


def feed_latest_hash_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed; append rows differing from their key's latest loaded version."""
    loaded = read_table(spark, folder, "feed_loaded")
    run = new_run_dir(spark, "feed-latest-stream")
    feed = table_stream(spark, folder, "employee_feed", files_per_batch=None)
    latest_hash_stream(
        feed.withColumn("delivery", _delivery()),
        loaded,
        f"{run}/rows",
        f"{run}/checkpoint",
        "keycol",
        "row_hash",
        "load_date",
        "delivery",
    )
    return read_batches(spark, f"{run}/rows", loaded.schema)


LANDED_ROWS = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in FEED_COLUMNS]
)


def landed_files_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream landed files; parse each path once at its first landing."""
    run = new_run_dir(spark, "landed-stream")
    landed_files_stream(
        table_stream(spark, folder, "landed_files", files_per_batch=None),
        f"{run}/rows",
        f"{run}/quarantine",
        f"{run}/registry",
        f"{run}/checkpoint",
    )
    return read_batches(spark, f"{run}/rows", LANDED_ROWS)


def events_latest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream events into a state table holding each user's latest event."""
    schema = read_table(spark, folder, "events").schema
    run = new_run_dir(spark, "events-latest-stream")
    order = "ts desc, event_id asc nulls last"
    latest_per_key_stream(table_stream(spark, folder, "events", files_per_batch=None), ["user_id"], order, f"{run}/state", f"{run}/checkpoint")
    state = read_state(spark, f"{run}/state")
    return state if state is not None else spark.createDataFrame([], schema)
