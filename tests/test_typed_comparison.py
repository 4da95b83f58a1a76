"""Keys of different types on both sides are compared as the target holds them."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from tablesync.operators.changes import delta_by_hash, delta_by_key, delta_by_row
from tablesync.plans.loads import LoadJob, load
from tablesync.plans.tables import fresh_target
from tablesync.sinks import read_target, write
from tablesync.sources.readers import Source

#: Types that can show one value, and its text in each; a database's text has one spelling.
GROUPS = {
    "number": dict.fromkeys(["int", "bigint", "double", "decimal(10,2)"], "42") | {"string": "0042"},
    "day": dict.fromkeys(["string", "date", "timestamp", "timestamp_ntz"], "2024-03-01"),
    "time": dict.fromkeys(["string", "timestamp", "timestamp_ntz"], "2024-03-01 10:20:30.5"),
}
PAIRS = [(g, s, t) for g, forms in GROUPS.items() for s, t in itertools.product(forms, forms) if t != "string" or s == "string"]


def table(spark, kind, values):
    return spark.createDataFrame([(v,) for v in values], "k string").select(F.col("k").cast(kind))


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_every_pair_of_types(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for group, s, t in PAIRS:
            source, held = table(spark, s, [GROUPS[group][s], None]), [GROUPS[group][t], None]
            left = [delta_by_key(source, table(spark, t, part), ["k"]).count() for part in (held, held[:1], held[1:])]
            assert left == [0, 1, 1], (group, s, t, left)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_text_that_is_no_number_is_always_new(spark):
    source = spark.createDataFrame([("abc", "h"), (None, "h"), ("7", "h")], "k string, row_hash string")
    target = spark.createDataFrame([(None, "h"), (7, "h")], "k bigint, row_hash string")
    for found in (delta_by_key(source, target, ["k"]), delta_by_row(source, target), delta_by_hash(source, target, "row_hash", ["k"])):
        assert [r.k for r in found.collect()] == ["abc"]


def test_rerun_of_a_text_extract_appends_nothing(spark, sf):
    events = spark.read.parquet(f"{sf}/events.parquet")
    extract = fresh_target(spark, "events_text")
    write(events.select([F.col(c).cast("string").alias(c) for c in events.columns]), extract)
    target = fresh_target(spark, "events_typed")
    write(events.where("event_id % 3 > 0"), target)
    job = LoadJob("events", Source(path=extract.path), target, mode="delta", keys=("event_id", "user_id", "ts"))
    assert load(spark, job).rows_written == events.where("event_id % 3 = 0").count()
    assert load(spark, job).rows_written == 0
    assert read_target(spark, target).exceptAll(events).count() == events.exceptAll(read_target(spark, target)).count() == 0
