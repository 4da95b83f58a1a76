"""Jobs that put tables right: finished copies, repairs, rollbacks and recovered files."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from tablesync.operators.reconcile import reconcile
from tablesync.plans.employees import EMPLOYEE_COLUMNS
from tablesync.plans.feed import recovered_lines
from tablesync.plans.migration import finish_copies
from tablesync.plans.repairs import repair_employees, roll_back_feed
from tablesync.plans.tables import read_table
from tablesync.sinks import Target, read_target, write
from tablesync.sources.landed import parse_lines, recovered_fields


def _target(tmp_path, name: str = "target") -> Target:
    return Target(format="parquet", path=str(tmp_path / name), by_run=True)


def _rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_copies_end_with_as_many_of_each_row_as_the_source(spark, tmp_path):
    schema = "k long, name string, price double"
    a, b, none = (1, "a ", 0.5), (2, None, float("nan")), (None, None, None)
    source = spark.createDataFrame([a, a, a, b, b, none, none], schema)
    held = [a, b, b, b, none, (9, "left over", 1.0)]
    some, new, full = (_target(tmp_path, n) for n in ("some", "new", "full"))
    write(spark.createDataFrame(held, schema), some)
    write(source, full)
    copies = {"some": (source, some), "new": (source, new), "full": (source, full), "empty": (source.limit(0), _target(tmp_path, "empty"))}
    first = {r.data_set: tuple(r)[1:] for r in finish_copies(spark, copies).collect()}
    assert first == {"some": (6, 3, 2, False), "new": (0, 7, 0, True), "full": (7, 0, 0, True), "empty": (0, 0, 0, True)}
    text = lambda df: Counter(str(tuple(r)) for r in df.collect())
    assert text(read_target(spark, some)) == text(source) + Counter([str(b), str((9, "left over", 1.0))])
    assert [r.rows_added for r in finish_copies(spark, copies).collect()] == [0, 0, 0, 0]


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_repaired_employees_reconcile_and_stay(spark, request, tmp_path, folder):
    path = request.getfixturevalue(folder)
    staff, loaded = read_table(spark, path, "employees"), read_table(spark, path, "employees_loaded")
    target = _target(tmp_path)
    write(loaded, target)
    first = repair_employees(spark, path, target=target)
    after = read_target(spark, target)
    assert after.columns == loaded.columns
    assert reconcile(staff, after, "emp_no", EMPLOYEE_COLUMNS).count() == 0
    marks = {tuple(r) for r in loaded.select(*EMPLOYEE_COLUMNS, "load_date", "load_batch").collect()}
    new = (dt.date(2024, 12, 1), "repair")
    for row in first.collect():
        values = tuple(row)[:-1]
        assert values in marks if row.kept else values[-2:] == new
    again = repair_employees(spark, path, "2025-01-01", "later", target)
    assert again.where("not kept").count() == 0
    assert _rows(again.drop("kept")) == _rows(first.drop("kept"))


def test_rolled_back_loads_are_gone_and_stay_gone(spark, sf, tmp_path):
    target = _target(tmp_path)
    loaded = read_table(spark, sf, "feed_loaded")
    write(loaded, target)
    changed = roll_back_feed(spark, sf, target=target)
    assert changed.count() > 0
    assert _rows(read_target(spark, target)) == _rows(loaded.where("load_date is null or load_date < '2024-10-01'"))
    assert roll_back_feed(spark, sf, target=target).count() == 0


def test_a_table_without_runs_is_not_replaced_while_it_is_read(spark, sf, tmp_path):
    with pytest.raises(ValueError, match="whole runs"):
        roll_back_feed(spark, sf, target=Target(path=str(tmp_path)))


def test_files_with_semicolons_are_recovered(spark):
    # Files made up for the test.
    other, usual = "keycol;valuecol;src_timestamp;src_date;row_hash", "keycol,valuecol,src_timestamp,src_date,row_hash"
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    files = {
        ("semicolons", late): ["﻿" + other + "\r", '1;"a;b";x,y;;h \r', "2;b;c;d", "3;b;c;d;e;f", " ", "a,b;b;c,c;d,d;e,e"],
        ("mended", early): [other, "1;b;c;d;e"],
        ("mended", late): [usual, "1;b;c;d;e", "1,b,c,d,e"],
        ("broken", early): [usual, "1,b,c,d,e"],
        ("broken", late): [other, "1;b;c;d;e", "1;b;c;d;e"],
    }
    rows = [(f, i + 1, line, at) for (f, at), text in files.items() for i, line in enumerate(text)]
    lines = spark.createDataFrame(rows + rows[:2], "file_path string, line_no long, line string, landed_at timestamp_ntz")
    found = recovered_fields(lines)
    got = {(r.file_path, r.line_no): r.recovered for r in found.collect()}
    assert found.count() == len(got)
    plain = ["1", "b", "c", "d", "e"]
    assert got == {
        ("semicolons", 2): ["1", "a;b", "x,y", None, "h "],
        ("semicolons", 3): None,
        ("semicolons", 4): None,
        ("mended", 2): None,
        ("broken", 2): plain,
        ("broken", 3): plain,
    }
    # With four commas a line is a row already, whatever the header says.
    assert {(r.file_path, r.line_no) for r in parse_lines(lines).collect()} == {("semicolons", 6), ("mended", 3)}


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_recovered_rows_are_no_landed_rows(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = recovered_lines(spark, path)
    places = got.select("file_path", "line_no")
    assert places.distinct().count() == got.count()
    assert places.intersect(parse_lines(read_table(spark, path, "landed_files")).select("file_path", "line_no")).count() == 0
