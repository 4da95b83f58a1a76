"""Job tables, load laws and streaming results, checked against plain Python."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tablesync.plans import employees, feed, star
from tablesync.plans.loads import LoadJob, load
from tablesync.plans.tables import fresh_target, growing_target, table_source
from tablesync.sinks import Target, TargetExistsError, read_target, write
from tablesync.streaming import feed as streams
from tests.compare import duck_rows

BLANK = re.compile(r"^\s*$")


def _blank(v):
    return v is None or BLANK.match(v) is not None


def test_rerun_of_a_delta_load_appends_nothing(spark, sf):
    # Compared with every target version; with a latest-version order a key
    # delivered with several values in one run would differ again on rerun.
    target = growing_target(spark, sf, "feed_loaded")
    job = LoadJob("again", table_source(sf, "employee_feed"), target, mode="delta",
                  keys=("keycol",), stamp_columns=("load_date",), sequence_columns=("load_id",))
    first = load(spark, job)
    assert first.rows_written and first.rows_written > 0
    second = load(spark, job)
    assert second.rows_written == 0
    both = read_target(spark, target)
    assert both.count() == spark.read.parquet(f"{sf}/feed_loaded.parquet").count() + first.rows_written


@pytest.mark.parametrize("mode,expect", [("append", "both"), ("Overwrite ", "new"), ("ignore", "old"), ("error", "old")])
def test_write_modes(spark, sf, mode, expect):
    old = spark.read.parquet(f"{sf}/employees_loaded.parquet").select(*employees.EMPLOYEE_COLUMNS)
    new = spark.read.parquet(f"{sf}/employees.parquet")
    target = fresh_target(spark, "modes")
    write(old, target, "overwrite")
    if mode == "error":
        with pytest.raises(TargetExistsError):
            write(new, target, mode)
    else:
        write(new, target, mode)
    n = spark.read.parquet(target.path).count()
    sizes = {"both": old.count() + new.count(), "new": new.count(), "old": old.count()}
    assert n == sizes[expect]
    with pytest.raises(ValueError):
        write(new, target, "upsert")


def test_many_with_one_missing_dataset(spark, sf):
    got = {r.data_set: r for r in star.many_with_missing(spark, sf).collect()}
    assert got["orders_archive"].status == "failed" and got["orders_archive"].error
    assert got["orders_archive"].rows_written is None
    assert got["orders"].rows_written == spark.read.parquet(f"{sf}/orders.parquet").count()
    assert got["customer"].status == "loaded" and got["customer"].error is None


def test_restart_appends_exactly_the_uninterrupted_rows(spark, sf):
    target = fresh_target(spark, "restart")
    write(spark.read.parquet(f"{sf}/employees_loaded.parquet"), target, "overwrite")
    job = employees.sql_delta_job(spark, sf, 12000, target)
    full = employees.sql_delta_job(spark, sf, 12000, Target(path=f"{target.path}-other", read_also=(target.path,)))
    expected = load(spark, full).rows.select(*employees.EMPLOYEE_COLUMNS)
    # The stopped first run appended an arbitrary part of its rows.
    write(expected.where(F.pmod("emp_no", F.lit(2)) == 0), target, "append")
    second = load(spark, job).rows.select(*employees.EMPLOYEE_COLUMNS)
    combined = expected.where(F.pmod("emp_no", F.lit(2)) == 0).unionByName(second)
    assert sorted(combined.collect()) == sorted(expected.collect())
    assert load(spark, job).rows_written == 0


def test_estimate_within_five_percent(spark, sf):
    _, exact = duck_rows(sf, "SELECT count(DISTINCT keycol) FILTER (WHERE keycol NOT IN (SELECT keycol FROM feed_loaded)), count(DISTINCT keycol) FROM employee_feed")
    est = feed.new_keys_estimate(spark, sf).first()
    new_exact, all_exact = exact[0]
    assert abs(est.new_keys_estimate - new_exact) <= max(5, 0.05 * new_exact)
    assert abs(est.feed_keys_estimate - all_exact) <= 0.05 * all_exact


def test_latest_versions_fix_order_columns(spark, sf):
    _, rows = duck_rows(sf, """
        SELECT keycol, load_date, row_hash FROM (SELECT *, row_number() OVER (PARTITION BY keycol
          ORDER BY load_date DESC NULLS LAST, row_hash ASC NULLS LAST) rn FROM feed_loaded) WHERE rn = 1""")
    got = feed.latest_state(spark, sf).select("keycol", "load_date", "row_hash").collect()
    norm = {(r[0], str(r[1]) if r[1] else None, r[2]) for r in got}
    assert norm == {(a, b, c) for a, b, c in rows}


def test_streams_equal_their_batch_forms(spark, sf):
    batch = feed.supplied_hash_load(spark, sf).select("keycol", "row_hash").distinct()
    stream = streams.feed_hash_delta_stream(spark, sf)
    assert stream.count() == batch.count()
    assert sorted(stream.select("keycol", "row_hash").collect(), key=str) == sorted(batch.collect(), key=str)
    latest = star.latest_event(spark, sf).select("user_id", "ts", "event_id")
    state = streams.events_latest_stream(spark, sf).select("user_id", "ts", "event_id")
    assert sorted(state.collect(), key=str) == sorted(latest.collect(), key=str)


def test_delta_load_into_a_database_table(spark, sf):
    url = "jdbc:derby:memory:loads_test;create=true"
    opts = {"url": url, "driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver",
            "createTableColumnTypes": "first_name VARCHAR(64), last_name VARCHAR(64), gender VARCHAR(4)"}
    target = Target(format="jdbc", table="EMP_TARGET", options=opts)
    src = table_source(sf, "employees")
    job = LoadJob("to_db", src, target, mode="delta", keys=("emp_no",))
    first = load(spark, job)
    assert first.rows_written == spark.read.parquet(f"{sf}/employees.parquet").count()
    again = load(spark, job)
    assert again.rows_written == 0
    back = spark.read.format("jdbc").options(url=url, dbtable="EMP_TARGET").load()
    assert back.count() == first.rows_written
