"""State tables hold one row per key after every merge, also when a stream stops and starts again."""

from __future__ import annotations

import pytest

from tablesync.plans import feed
from tablesync.plans.tables import fresh_target, growing_target, read_table
from tablesync.sinks import read_target
from tablesync.sinks.fingerprints import FingerprintStore, new_store
from tablesync.sinks.runs import shown_runs
from tablesync.sinks.state import merge_by_key, read_state
from tablesync.streaming import loads


def test_a_merge_rewrites_only_the_parts_of_its_keys(spark):
    path = fresh_target(spark, "state").path
    rows = lambda values: spark.createDataFrame(values, "k long, t int, v string")
    merge_by_key(rows([(i, 1, "a") for i in range(200)] + [(None, 1, "a")]), path, ["k"], "t desc, v", 0, parts=16)
    before = shown_runs(spark, path)
    merge_by_key(rows([(7, 3, "c"), (7, 2, "b"), (None, 0, "old")]), path, ["k"], "t desc, v", 1, parts=16)
    after = shown_runs(spark, path)
    assert 1 <= sum(before[p] != after[p] for p in after) <= 2 and len(after) == 16
    found = {r.k: r.v for r in read_state(spark, path).collect()}
    assert read_state(spark, path).count() == 201 == len(found)
    assert found[7] == "c" and found[None] == "a"
    merge_by_key(rows([]), path, ["k"], "t desc, v", 2, parts=16)
    assert shown_runs(spark, path) == after


@pytest.mark.parametrize("step", ["_write_batch", "merge_by_key", "after"])
def test_latest_hash_stream_stopped_in_a_batch(spark, sf, monkeypatch, step):
    feed, loaded = read_table(spark, sf, "employee_feed"), read_table(spark, sf, "feed_loaded")

    def appended(stop):
        path = fresh_target(spark, "stream").path
        feed.repartition(3, "keycol").write.parquet(f"{path}/in")
        stream = lambda: spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1).parquet(f"{path}/in")
        run = lambda: loads.latest_hash_stream(stream(), loaded, f"{path}/rows", f"{path}/checkpoint", "keycol", "row_hash", "load_date")
        if stop:
            with monkeypatch.context() as patch:
                name = "merge_by_key" if step == "after" else step
                real, calls = getattr(loads, name), []

                def stopped(*args, **kw):
                    calls.append(1)
                    if len(calls) == 3 and step != "after":
                        raise OSError("stopped")
                    real(*args, **kw)
                    if len(calls) == 3:
                        raise OSError("stopped")

                patch.setattr(loads, name, stopped)
                with pytest.raises(Exception, match="stopped"):
                    run()
        run()
        return loads.read_batches(spark, f"{path}/rows", loaded.schema)

    whole, again = appended(False), appended(True)
    assert sorted(whole.drop("load_date").collect(), key=str) == sorted(again.drop("load_date").collect(), key=str)
    assert whole.count() > 0 and whole.where(whole.load_date <= loaded.agg({"load_date": "max"}).first()[0]).count() == 0


def test_key_numbers_from_sketches(spark, sf):
    loads = read_table(spark, sf, "feed_loaded").select("load_id", "keycol").distinct().collect()
    seen = set()
    by_load = {}
    for r in sorted(loads):
        by_load.setdefault(r.load_id, set()).add(r.keycol)
    got = {r.load_id: r for r in feed.keys_per_load(spark, sf).collect()}
    assert got.keys() == by_load.keys()
    for load, keys in by_load.items():
        seen |= keys
        assert abs(got[load].keys_in_load - len(keys)) <= 0.05 * len(keys)
        assert abs(got[load].keys_so_far - len(seen)) <= 0.05 * len(seen)


def test_stored_fingerprints_are_not_shuffled_again(spark, sf, monkeypatch):
    loaded, rows = read_table(spark, sf, "feed_loaded"), read_table(spark, sf, "employee_feed").select("keycol", "valuecol", "row_hash")
    store = new_store(loaded, ("keycol", "row_hash"), buckets=16)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = store.missing(rows)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan

    # A load that stops after its append is finished by the next call, without a second append.
    target = growing_target(spark, sf, "feed_loaded")
    with monkeypatch.context() as patch:
        patch.setattr(FingerprintStore, "add", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.load(rows, target, "first")
    count = read_target(spark, target).count()
    for name in ("first", "second"):
        store.load(rows, target, name)
    assert read_target(spark, target).count() == count > loaded.count() and store.missing(rows).count() == 0
