"""Strict loads write all rows or none; jobs never overwrite what they read."""

from __future__ import annotations

from dataclasses import replace

import pytest

from tablesync.plans import employees, feed
from tablesync.plans.loads import LoadJob, reads_its_target
from tablesync.plans.tables import fresh_target, read_table
from tablesync.sinks import Target, read_target, write
from tablesync.sources.readers import Source


def folder_with_feed(spark, sf, rows):
    folder = fresh_target(spark, "feed").path
    write(rows, Target(path=f"{folder}/employee_feed.parquet"))
    for name in ("column_rules", "load_jobs"):
        write(read_table(spark, sf, name), Target(path=f"{folder}/{name}.parquet"))
    return folder


def test_one_bad_value_leaves_the_target_as_it_was(spark, sf):
    report = feed.strict_typed_load(spark, sf).first()
    lost = {(r.column, r.raw) for r in feed.typed_losses(spark, sf).collect()}
    assert (report.status, report.rows_written) == ("failed", 0) and (report.column, report.raw) in lost
    rows = read_table(spark, sf, "employee_feed")
    bad = feed.typed_losses(spark, sf).select("keycol").distinct()
    good = folder_with_feed(spark, sf, rows.join(bad, "keycol", "left_anti").select(rows.columns))
    target = replace(fresh_target(spark, "typed"), by_run=True)
    count = read_table(spark, good, "employee_feed").count()
    assert tuple(feed.strict_typed_load(spark, good, target=target).first()) == ("loaded", count, None, None)
    assert read_target(spark, target).exceptAll(feed.typed_load(spark, good)).count() == 0
    assert feed.strict_typed_load(spark, sf, target=target).first().status == "failed"
    assert read_target(spark, target).count() == count > 0
    empty = folder_with_feed(spark, sf, rows.limit(0))
    assert tuple(feed.strict_typed_load(spark, empty).first()) == ("loaded", 0, None, None)


# The addresses are made up for the test; nothing connects to them.
HERE, THERE = {"url": "jdbc:db://one/hr;create=true"}, {"url": "jdbc:db://two/hr"}


@pytest.mark.parametrize("source,target,same", [
    ({"table": "hr.emp"}, {"table": "EMP", "database": "hr"}, True),
    ({"table": "emp", "database": "hr"}, {"table": "HR.emp"}, True),
    ({"table": "hr.emp"}, {"table": "emp"}, True),
    ({"table": "hr.emp"}, {"table": "old.emp"}, False),
    ({"table": "emp"}, {"table": "emp_copy"}, False),
    ({"sql": "select * from hr.emp where no > {{ n }};"}, {"table": "emp"}, True),
    ({"sql": "with a as (select * from dept) select * from a where k in (select k from emp)"}, {"table": "emp"}, True),
    ({"sql": "select 'emp' from dept"}, {"table": "emp"}, False),
    ({"sql": 'select top 5 * from "HR"."EMP" x'}, {"table": "hr.emp"}, True),
])
def test_tables_that_a_job_reads_and_writes(spark, source, target, same):
    job = lambda place: LoadJob("j", Source(format="jdbc", options=HERE, **source), Target(format="jdbc", options=place, **target))
    assert reads_its_target(spark, job({"url": "jdbc:db://one/hr"})) == same
    assert not reads_its_target(spark, job(THERE))


def test_folders_that_a_job_reads_and_writes(spark):
    job = lambda read, write: LoadJob("j", Source(path=read), Target(path=write))
    assert reads_its_target(spark, job("s3a://b/t/", "s3a://b/t")) and reads_its_target(spark, job("/a/b/c", "/a/b"))
    assert not reads_its_target(spark, job("/a/b", "/a/bc"))


def test_periods_have_no_gaps_and_end_in_the_latest_state(spark, sf):
    periods = feed.history_periods(spark, sf)
    now = periods.where("valid_to is null").select("keycol", "row_hash")
    latest = feed.latest_state(spark, sf).select("keycol", "row_hash")
    assert now.exceptAll(latest).count() == latest.exceptAll(now).count() == 0
    held = read_table(spark, sf, "feed_loaded").selectExpr("keycol", "row_hash", "valuecol", "load_date valid_from").distinct()
    found = periods.drop("valid_to").join(held, (periods.keycol == held.keycol) & periods.row_hash.eqNullSafe(held.row_hash)
                                          & periods.valuecol.eqNullSafe(held.valuecol) & periods.valid_from.eqNullSafe(held.valid_from), "left_anti")
    assert found.count() == 0


def test_reconciled_statuses(spark, sf):
    found = employees.reconciled(spark, sf)
    assert {r.status for r in found.select("status").distinct().collect()} == {"missing", "extra", "changed", "repeated"}
    appended = {r.emp_no for r in employees.row_delta(spark, sf).collect()}
    assert {r.emp_no for r in found.where("status in ('missing', 'changed')").collect()} == appended
