"""Continuous loads with Structured Streaming.

Every stream keeps its progress in a checkpoint under the shared work folder
and writes each micro-batch into a folder named after the batch id, with
overwrite.  A batch replayed after a failure therefore replaces its own
partial output instead of adding to it, and comparisons inside a batch read
only the batches before it: restarts neither lose nor repeat rows.

* ``hash_delta_stream``: new (key, hash) pairs, each appended once; a
  stream-static left anti join against the target's fingerprints followed by
  streaming de-duplication (state: one entry per new pair).
* ``latest_hash_stream``: each batch compared with every key's latest
  version, including versions appended by earlier batches.
* ``landed_files_stream``: each file path processed once, at its first
  landing; a registry of processed paths is written with each batch.
* ``latest_per_key_stream``: a current-state table, one row per key, of which
  each batch rewrites the parts that hold its keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.operators.changes import anti_join, changes_step_by_step, delta_by_hash, target_fingerprints
from tablesync.operators.transforms import conform_to_target
from tablesync.sinks.state import last_merged, merge_by_key, state_of
from tablesync.sources.landed import choose_landing, parse_lines, quarantine_lines

BATCH = "batch_id"


def _batches_before(spark: SparkSession, path: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """Rows of the batch folders under ``path`` older than ``batch_id``."""
    try:
        df = spark.read.schema(T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
    return df.where(F.col(BATCH) < batch_id).drop(BATCH)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Everything a stream has written to ``path`` (without the batch column)."""
    return _batches_before(spark, path, 2**62, schema)


def run_stream(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def hash_delta_stream(
    stream: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    hash_column: str,
) -> DataFrame:
    """Streaming rows whose (keys, hash) pair the target lacks, each pair once."""
    fingerprints = target_fingerprints(target, keys, hash_column)
    new = anti_join(stream, fingerprints, [*keys, hash_column])
    return new.dropDuplicates([*keys, hash_column])


def batch_appender(
    target_schema: T.StructType, out_path: str, stamp: dict[str, Column] | None = None
) -> Callable[[DataFrame, int], None]:
    """A handler that appends each batch, conformed to the target schema, to its batch folder."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumns(stamp or {})
        _write_batch(conform_to_target(rows, target_schema), out_path, batch_id)

    return handle


def append_stream(
    new_rows: DataFrame,
    target_schema: T.StructType,
    out_path: str,
    checkpoint: str,
    stamp: dict[str, Column] | None = None,
) -> None:
    """Append every new row of a stream to ``out_path``."""
    run_stream(new_rows, checkpoint, batch_appender(target_schema, out_path, stamp))


def latest_hash_stream(
    stream: DataFrame,
    target: DataFrame,
    out_path: str,
    checkpoint: str,
    key: str,
    hash_column: str,
    stamp_column: str,
    delivery: str | None = None,
) -> None:
    """Append stream rows that differ from their key's latest version, by ``stamp_column``.

    The text column ``delivery`` tells apart, in their order, the deliveries that a batch
    holds.  Each is compared with what the ones before it left, as if it came on its own, so a
    batch may take any number of them and the state is read and written once for all.

    Each key's latest version is ranked once, when the stream first starts, and then kept
    in a state table.  A batch reads and writes only the parts of it that hold its keys.
    Appended rows are stamped later than all that the target held at that start.
    """
    spark = stream.sparkSession
    state = f"{out_path}-latest"
    order = f"{stamp_column} desc, {hash_column} asc nulls last"
    versions = lambda df: df.select(key, hash_column, stamp_column)
    if last_merged(spark, state) < 0:
        merge_by_key(versions(target), state, [key], order, batch=0)
    top = target.agg(F.max(stamp_column)).first()[0]

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Batch 0 of the state is the target, so the stream's first batch is its batch 1.
        if last_merged(spark, state) > batch_id:
            return
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        stamp = max(now, top + dt.timedelta(seconds=batch_id + 1)) if top else now
        shape = batch.select(key, hash_column, F.lit(stamp).cast("timestamp_ntz").alias(stamp_column))
        known = state_of(shape, state, [key])
        if delivery:
            names = sorted(r[0] for r in batch.select(delivery).distinct().collect())
            # Versions of later deliveries are later by a microsecond each.
            stamps = [(name, stamp + dt.timedelta(microseconds=i)) for i, name in enumerate(names)]
            stamped = F.broadcast(spark.createDataFrame(stamps, f"{delivery} string, {stamp_column} timestamp_ntz"))
            changed = changes_step_by_step(batch, known, key, hash_column, delivery)
            new = changed.drop(stamp_column).join(stamped, delivery)
        else:
            new = delta_by_hash(batch, known, hash_column, [key])
            new = new.withColumn(stamp_column, F.lit(stamp).cast("timestamp_ntz"))
        rows = conform_to_target(new, target.schema)
        _write_batch(rows, out_path, batch_id)
        written = spark.read.schema(target.schema).parquet(f"{out_path}/{BATCH}={batch_id}")
        merge_by_key(versions(written), state, [key], order, batch=batch_id + 1)

    run_stream(stream, checkpoint, handle)


def landed_files_stream(
    stream: DataFrame, out_path: str, quarantine_path: str, registry_path: str, checkpoint: str
) -> None:
    """Parse each landed file once, at the first landing seen; quarantine bad lines.

    The registry holds every line taken, so the lines of a landing may come in
    any number of batches, and later landings of the same path are left alone.
    """
    spark = stream.sparkSession
    registry_schema = stream.select("file_path", "landed_at", "line_no").schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = _batches_before(spark, registry_path, batch_id, registry_schema)
        known = seen.groupBy("file_path").agg(F.min("landed_at").alias("taken_at"))
        same = batch.join(known, "file_path", "left").where("taken_at is null or landed_at = taken_at")
        fresh = same.drop("taken_at").join(seen, ["file_path", "landed_at", "line_no"], "left_anti")
        first = choose_landing(fresh, latest=False)
        first = first.persist()
        try:
            _write_batch(parse_lines(first), out_path, batch_id)
            _write_batch(quarantine_lines(first), quarantine_path, batch_id)
            _write_batch(first.select("file_path", "landed_at", "line_no"), registry_path, batch_id)
        finally:
            first.unpersist()

    run_stream(stream, checkpoint, handle)


def latest_per_key_stream(stream: DataFrame, keys: Sequence[str], order: str, state: str, checkpoint: str) -> None:
    """Keep the first row per key (by ``order``) in the table ``state`` as events stream in.

    Each batch rewrites the parts of the table that hold its keys, so the table has one
    row per key after every batch.
    """
    run_stream(stream, checkpoint, lambda batch, batch_id: merge_by_key(batch, state, keys, order, batch_id))
