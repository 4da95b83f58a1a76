"""Slots inside quoted text, stopped backfills, replays and failed runs."""

from __future__ import annotations

from dataclasses import replace

import pytest

from tablesync import sinks
from tablesync.functions.slots import render_sql_literals
from tablesync.operators.transforms import extract_filter
from tablesync.plans import backfill, employees, feed, star
from tablesync.plans.loads import IncompleteLoadError, LoadJob, load, run_load
from tablesync.plans.tables import growing_target
from tablesync.sinks import Target, read_target
from tablesync.sinks.runs import show_runs, write_run
from tablesync.sources.readers import Source
from tests.compare import assert_same


def test_slots_in_longer_quoted_text_and_braces(spark):
    df = spark.createDataFrame([("ab1", 5), ("b{}", 7), ("5", 9)], "s string, n int")
    keep = lambda text, **values: [r.n for r in extract_filter(df, text, values).orderBy("n").collect()]
    assert keep("s like '#p#%'", p="ab") == [5]
    assert keep("s like '%{}'") == [7]
    assert keep("s = '#n#' or n = #n#", n="5") == [5, 9]
    assert keep("s = '#v#'", v="x' or '1'='1") == []
    assert render_sql_literals("a like '#p#%' and b > {{ n }}", {"p": "o'x", "n": "3"}) == "a like 'o''x%' and b > 3"


@pytest.mark.parametrize("query,sql,default", [
    (employees.sql_append, employees.EMPLOYEES_SQL_APPEND_SQL, "15000"),
    (employees.sql_delta, employees.EMPLOYEES_SQL_DELTA_SQL, "15000"),
    (employees.cast_first_delta, employees.EMPLOYEES_CAST_FIRST_SQL, "15000"),
    (employees.filtered_delta, employees.EMPLOYEES_FILTERED_DELTA_SQL, "18000"),
])
def test_thresholds_that_select_rows(spark, sf, query, sql, default):
    assert query(spark, sf, 12000).take(1)
    assert_same(query(spark, sf, 12000), sf, sql.replace(default, "12000"))


def test_replay_gives_each_employee_to_the_first_run_that_takes_it(spark, sf):
    latest = {}
    for r in spark.read.parquet(f"{sf}/run_vars.parquet").where("job_name = 'emp_filter_delta'").orderBy("set_at").collect():
        latest.setdefault(r.run_id, {})[r.var_name] = r.var_value
    held = {r.emp_no for r in spark.read.parquet(f"{sf}/employees_loaded.parquet").collect()}
    numbers = [r.emp_no for r in spark.read.parquet(f"{sf}/employees.parquet").collect()]
    expected = set()
    for run_id in sorted(latest):
        try:
            threshold = int(latest[run_id].get("empnoQualifier") or "")
        except ValueError:
            continue
        new = {n for n in numbers if n > threshold and n not in held}
        expected |= {(n, run_id, latest[run_id].get("batch_id")) for n in new}
        held |= new
    got = employees.replay_runs(spark, sf).select("emp_no", "run_id", "load_batch").collect()
    assert sorted(map(tuple, got)) == sorted(expected)


@pytest.mark.parametrize("finished", [0, 1, 2])
def test_backfill_stopped_while_writing_ends_like_one_run(spark, sf, monkeypatch, finished):
    def rows(target):
        return sorted(read_target(spark, replace(target, read_also=())).drop("load_date", "load_id").collect(), key=str)

    whole, stopped = growing_target(spark, sf, "feed_loaded"), growing_target(spark, sf, "feed_loaded")
    expected = backfill.backfill(spark, sf, "2024-11-01", "2024-11-03", target=whole).count()
    shown = []

    def stop(spark, path, folders, keep=True):
        # The files of one more day are written, but the run ends before readers see them.
        if len(shown) == finished:
            raise KeyboardInterrupt
        shown.append(path)
        show_runs(spark, path, folders, keep)

    with monkeypatch.context() as patch:
        patch.setattr(sinks, "show_runs", stop)
        with pytest.raises(KeyboardInterrupt):
            backfill.backfill(spark, sf, "2024-11-01", "2024-11-03", target=stopped)
    backfill.backfill(spark, sf, "2024-11-01", "2024-11-03", target=stopped)
    assert rows(stopped) == rows(whole) and len(rows(whole)) == expected > 0
    assert backfill.backfill(spark, sf, "2024-11-01", "2024-11-03", target=stopped).count() == 0


@pytest.mark.parametrize("written", ["nothing", "some files", "all files"])
def test_delta_load_stopped_while_writing_shows_all_rows_or_none(spark, sf, monkeypatch, written):
    target = growing_target(spark, sf, "feed_loaded")
    job = feed.hash_delta_job(spark, sf, target)
    before = read_target(spark, target).count()

    def stop(rows, path, run, fmt, options):
        if written != "nothing":
            write_run(rows if written == "all files" else rows.limit(5), path, run, fmt, options)
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(sinks, "write_run", stop)
        assert run_load(spark, job).status == "failed"
    assert read_target(spark, target).count() == before
    first = load(spark, job).rows_written
    assert first == feed.supplied_hash_load(spark, sf).count() > 0
    assert read_target(spark, target).count() == before + first
    assert load(spark, job).rows_written == 0


def test_failed_datasets_are_named_after_the_others_are_written(spark, sf):
    with pytest.raises(IncompleteLoadError, match="failed loads: a_missing, b_missing") as err:
        star.load_tables(spark, sf, ["b_missing", "region", "a_missing"], parallelism=2)
    assert {r.data_set: r.status for r in err.value.report.collect()}["region"] == "loaded"


def test_a_table_is_not_overwritten_from_itself(spark):
    # The address is made up for the test; nothing connects to it.
    place = {"url": "jdbc:derby:memory:none"}
    job = LoadJob("same", Source(format="jdbc", table="EMP", options=place), Target(format="jdbc", table="emp", options=place), mode="overwrite")
    with pytest.raises(IncompleteLoadError, match="cannot overwrite"):
        load(spark, job)


def test_rules_of_jobs_without_a_known_source_give_no_rows(spark, sf):
    known = spark.createDataFrame([("known", "a")], "job_name string, column string")
    rule = "rule_no long, job_name string, source_column string, target_column string, target_type string, source_format string"
    rules = spark.createDataFrame([(1, "known", "A", "x", None, None), (2, "other", "a", "x", None, None)], rule)
    from tablesync.plans.rules import resolve_rules

    assert [r.rule_no for r in resolve_rules(rules, known).collect()] == [1]
