"""Streams over many files take them in one batch and end with the rows of one file after another."""

from __future__ import annotations

import os

import pytest

from tablesync.streaming import feed as streams
from tablesync.streaming import loads

FEED = "keycol string, valuecol string, src_timestamp string, src_date string, extract_date string, row_hash string"
LOADED = "keycol string, valuecol string, src_timestamp string, src_date string, row_hash string, load_date timestamp_ntz, load_id long"


@pytest.fixture
def batches(monkeypatch):
    """Numbers of the batches that streams write."""
    seen, real = set(), loads._write_batch
    monkeypatch.setattr(loads, "_write_batch", lambda df, path, batch_id: (seen.add(batch_id), real(df, path, batch_id)))
    return seen


def _arrive(spark, folder, name, deliveries, schema):
    """Each of ``deliveries`` as a file of its own, a minute after the one before."""
    os.makedirs(f"{folder}/{name}.parquet")
    for i, rows in enumerate(deliveries):
        made = f"{folder}/{name}-{i}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(made)
        part = next(f for f in os.listdir(made) if f.endswith(".parquet"))
        # Names in the opposite order, so that only the times tell which came first.
        file = f"{folder}/{name}.parquet/part-{9 - i}.parquet"
        os.link(f"{made}/{part}", file)
        os.utime(file, (1_700_000_000 + 60 * i,) * 2)


def _feed(spark, folder, *deliveries):
    rows = [[(key, "v", None, None, "2024-01-01", mark) for key, mark in d] for d in deliveries]
    _arrive(spark, folder, "employee_feed", rows, FEED)
    held = spark.sql("select 'k' keycol, 'v' valuecol, 't' src_timestamp, 'd' src_date, 'A' row_hash, timestamp_ntz '2024-01-01' load_date, 1L load_id")
    held.to(spark.createDataFrame([], LOADED).schema).write.parquet(f"{folder}/feed_loaded.parquet")


def test_a_backlog_of_deliveries_is_compared_one_by_one(spark, tmp_path, batches):
    _feed(spark, tmp_path, [("k", "A"), ("k", "B")], [("k", "A"), (None, "X")], [("k", "A"), ("k", "C"), (None, "X"), (None, None)])
    rows = streams.feed_latest_hash_stream(spark, str(tmp_path)).orderBy("load_date").collect()
    assert [r.row_hash for r in rows if r.keycol == "k"] == ["B", "A", "C"]
    assert [r.row_hash for r in rows if r.keycol is None] == ["X", None]
    assert batches == {0}


def test_a_backlog_of_new_pairs_takes_one_batch(spark, tmp_path, batches):
    _feed(spark, tmp_path, [("k", "A"), ("k", "B")], [("k", "B"), (None, "X")], [("k", None), (None, "X")])
    rows = streams.feed_hash_delta_stream(spark, str(tmp_path)).collect()
    assert sorted(((r.keycol, r.row_hash) for r in rows), key=str) == sorted([("k", "B"), (None, "X"), ("k", None)], key=str)
    assert batches == {0}


def test_a_backlog_of_landed_files_takes_one_batch(spark, tmp_path, batches):
    # Made-up lines; the second file landed twice.
    landed = [[(f"s3://b/{path}.csv", n, f"{path}{day},v,,,h", day) for n in (1, 2, 3)] for path, day in (("a", 1), ("b", 2), ("b", 1))]
    _arrive(spark, tmp_path, "lines", landed, "file_path string, line_no long, line string, day int")
    lines = spark.read.parquet(f"{tmp_path}/lines.parquet").selectExpr("file_path", "line_no", "line", "make_timestamp_ntz(2024, 1, day, 0, 0, 0) landed_at")
    lines.repartition(3, "line").write.parquet(f"{tmp_path}/landed_files.parquet")
    rows = streams.landed_files_ingest_stream(spark, str(tmp_path)).collect()
    assert sorted((r.keycol, r.line_no) for r in rows) == [("a1", 2), ("a1", 3), ("b1", 2), ("b1", 3)]
    assert batches == {0}
