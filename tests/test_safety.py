"""Existing tables stay, whole tables stream, and awkward values don't get lost."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tablesync.functions.encoding import hash_columns
from tablesync.functions.parsing import parse_datetime
from tablesync.operators.changes import delta_by_key
from tablesync.plans.tables import read_table
from tablesync.sinks import Target, read_target
from tablesync.sources.landed import split_fields
from tablesync.streaming.feed import table_stream
from tablesync.streaming.loads import landed_files_stream


def _run(stream):
    rows = []
    checkpoint = tempfile.mkdtemp()
    query = stream.writeStream.foreachBatch(lambda b, i: rows.append(b.count())).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()
    return sum(rows)


def test_streams_read_files_and_folders(spark, sf):
    folder = tempfile.mkdtemp()
    feed = read_table(spark, sf, "employee_feed")
    feed.repartition(3).write.parquet(f"{folder}/employee_feed.parquet")
    assert _run(table_stream(spark, folder, "employee_feed")) == feed.count()
    assert _run(table_stream(spark, sf, "employee_feed")) == feed.count()


def test_landed_file_split_over_batches_keeps_every_line(spark):
    folder, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    # Made-up lines of one file that lands twice.
    lines = spark.range(1, 101).select(
        F.lit("s3://b/f.csv").alias("file_path"), F.col("id").alias("line_no"), F.concat("id", F.lit(",v,,,h")).alias("line")
    )
    first = lines.withColumn("landed_at", F.lit("2024-01-01").cast("timestamp_ntz"))
    first.repartition(4).write.parquet(f"{folder}/landed_files.parquet")
    landed_files_stream(
        table_stream(spark, folder, "landed_files"), f"{out}/rows", f"{out}/bad", f"{out}/seen", f"{out}/checkpoint"
    )
    assert spark.read.parquet(f"{out}/rows").select("line_no").distinct().count() == 99
    assert spark.read.parquet(f"{out}/rows").count() == 99


def test_heavily_quoted_line_is_split(spark):
    long = 'a,"' + '""' * 50_000 + ',x",b'
    rows = spark.createDataFrame([(long,), ('"a,b",c"d,e"f,,"',)], "line string").select(split_fields(F.col("line")).alias("f"))
    first, second = (r.f for r in rows.collect())
    assert first == ["a", '"' * 50_000 + ",x", "b"]
    assert len(second) == 4


def test_second_sixty_and_trailing_newline_are_no_times(spark):
    texts = ["2024/01/02 12:00:59", "2024/01/02 12:00:60", "2024/01/02 12:00:59\n"]
    parsed = spark.createDataFrame([(t,) for t in texts], "t string").select(
        parse_datetime(F.col("t"), "yyyy/MM/dd HH:mm:ss", "timestamp_ntz").isNull().alias("none")
    )
    assert [r.none for r in parsed.collect()] == [False, True, True]


@pytest.mark.parametrize("source", ["timestamp", "timestamp_ntz"])
@pytest.mark.parametrize("target", ["timestamp", "timestamp_ntz"])
def test_timestamp_keys_compare_with_and_without_zone(spark, sf, source, target):
    orders = read_table(spark, sf, "orders").select("o_orderkey", "o_orderdate")
    of = lambda kind: orders.withColumn("o_orderdate", F.col("o_orderdate").cast("timestamp_ntz").cast(kind))
    assert delta_by_key(of(source), of(target), ["o_orderkey", "o_orderdate"]).count() == 0


def test_zoned_timestamps_hash_like_their_utc_wall_time(spark):
    df = spark.sql("select timestamp '1969-12-31 23:59:58.000001' z, timestamp_ntz '1969-12-31 23:59:58.000001' n")
    a, b = df.select(hash_columns(df, ["z"]), hash_columns(df, ["n"])).first()
    assert a == b


def test_empty_target_folder_counts_as_missing(spark):
    assert read_target(spark, Target(format="parquet", path=tempfile.mkdtemp(), table="t")) is None
