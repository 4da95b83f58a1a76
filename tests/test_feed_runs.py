"""Feed loads that run in steps, against plain Python replays of the same rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tablesync.plans import backfill, feed
from tablesync.plans.tables import growing_target
from tablesync.sources.landed import parse_lines
from tablesync.streaming import feed as streams


def _latest(rows):
    best = {}
    for key, h, stamp in rows:
        cur = best.get(key)
        rank = (stamp is None, -(stamp.timestamp()) if stamp else 0, h is None, h or "")
        if cur is None or rank < cur[0]:
            best[key] = (rank, h)
    return {k: v[1] for k, v in best.items()}


def test_backfill_matches_a_day_by_day_replay(spark, sf):
    loaded = [(r.keycol, r.row_hash, r.load_date) for r in spark.read.parquet(f"{sf}/feed_loaded.parquet").collect()]
    source = spark.read.parquet(f"{sf}/employee_feed.parquet").collect()
    expected = []
    stamp = max(r[2] for r in loaded if r[2] is not None)
    day = dt.date(2024, 11, 1)
    while day <= dt.date(2024, 11, 7):
        latest = _latest(loaded)
        stamp = stamp + dt.timedelta(days=1)
        todays = [r for r in source if r.extract_date == day.isoformat()]
        new = [r for r in todays if r.keycol not in latest or latest[r.keycol] != r.row_hash]
        expected += [(r.keycol, r.row_hash, day) for r in new]
        loaded += [(r.keycol, r.row_hash, stamp) for r in new]
        day += dt.timedelta(days=1)
    target = growing_target(spark, sf, "feed_loaded")
    first = backfill.backfill(spark, sf, "2024-11-01", "2024-11-03", target=target)
    rest = backfill.backfill(spark, sf, "2024-11-01", "2024-11-07", target=target)
    got = [(r.keycol, r.row_hash, r.load_day) for r in first.unionByName(rest).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert backfill.backfill(spark, sf, "2024-11-01", "2024-11-07", target=target).count() == 0


def test_files_load_reads_only_the_folder(spark, sf):
    lines = spark.read.parquet(f"{sf}/landed_files.parquet")
    parsed = parse_lines(lines).where(
        F.regexp_replace("file_path", "(?i)^s3://", "s3a://").startswith("s3a://lz-hr-raw/exports/employee_feed/")
    )
    held = {(r.keycol, r.row_hash) for r in spark.read.parquet(f"{sf}/feed_loaded.parquet").collect()}
    expected = [
        (r.keycol, r.valuecol, r.src_timestamp, r.src_date, r.row_hash)
        for r in parsed.collect()
        if (r.keycol, r.row_hash) not in held
    ]
    got = [tuple(r) for r in feed.files_load(spark, sf).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_landed_stream_parses_each_path_at_its_first_landing(spark, sf):
    lines = spark.read.parquet(f"{sf}/landed_files.parquet")
    batch = parse_lines(lines, latest=False)
    stream = streams.landed_files_ingest_stream(spark, sf)
    assert sorted(stream.collect(), key=str) == sorted(batch.collect(), key=str)


def test_hash_stream_restart_neither_loses_nor_repeats(spark, sf):
    from tablesync.session import new_run_dir
    from tablesync.streaming.loads import append_stream, hash_delta_stream, read_batches

    loaded = spark.read.parquet(f"{sf}/feed_loaded.parquet")
    run = new_run_dir(spark, "restart-stream")

    def once():
        stream = streams.table_stream(spark, sf, "employee_feed")
        new = hash_delta_stream(stream, loaded, ["keycol"], "row_hash")
        append_stream(new, loaded.schema, f"{run}/rows", f"{run}/checkpoint")
        return read_batches(spark, f"{run}/rows", loaded.schema).select("keycol", "row_hash").collect()

    first = once()
    second = once()
    assert sorted(first, key=str) == sorted(second, key=str)
    assert len({(r.keycol, r.row_hash) for r in second}) == len(second)
