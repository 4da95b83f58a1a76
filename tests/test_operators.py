"""Operator laws on small rows built here, odd ones included."""

from __future__ import annotations

import hashlib

import pytest

from tablesync.functions.encoding import with_row_hash
from tablesync.functions.slots import UnboundSlotError, render, to_sql_parameters
from tablesync.operators.changes import delta_by_hash, delta_by_key, delta_by_row, latest_per_key
from tablesync.operators.transforms import cast_columns, conform_to_target, rename_columns
from tablesync.sources.landed import parse_lines, quarantine_lines


def _py_hash(values):
    text = "".join("~" if v is None else f"{len(v)}:{v}" for v in values)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def test_row_hash_tells_null_empty_and_shifts_apart(spark):
    rows = [("a", None), (None, "a"), ("ab", "c"), ("a", "bc"), ("", None), (None, ""), ("é漢", "x")]
    df = spark.createDataFrame(rows, "x string, y string")
    out = with_row_hash(df, ["x", "y"], "h").collect()
    hashes = [r["h"] for r in out]
    assert len(set(hashes)) == len(rows)
    for r in out:
        assert r["h"] == _py_hash([r["x"], r["y"]])


def test_row_hash_ignores_partitioning(spark, sf):
    feed = spark.read.parquet(f"{sf}/employee_feed.parquet")
    a = with_row_hash(feed, ["keycol", "valuecol"], "h").select("h").orderBy("h").collect()
    b = with_row_hash(feed.repartition(7), ["keycol", "valuecol"], "h").select("h").orderBy("h").collect()
    assert a == b


def test_row_hash_of_numbers_and_timestamps(spark):
    df = spark.sql(
        "SELECT CAST(12 AS BIGINT) a, CAST(0.0 AS DOUBLE) b, CAST(1e7 AS DOUBLE) c, "
        "CAST(0.25 AS DOUBLE) d, TIMESTAMP_NTZ'2024-01-02 03:04:05' e"
    )
    got = with_row_hash(df, None, "h").first()["h"]
    assert got == _py_hash(["12", "0.0", "1.0E7", "0.25", "2024-01-02 03:04:05.000000"])


def test_slots_render_literally_and_reject_unbound():
    assert render("a=#x#, b=#y#", {"x": "$1\\2", "y": "#x#"}) == "a=$1\\2, b=#x#"
    with pytest.raises(UnboundSlotError):
        render("a=#x# #z#", {"x": "1"})
    text, args = to_sql_parameters("d = '#d#' AND n > #n# AND m < {{ m }}", {"d": "2024-01-01", "n": "5", "m": "7"})
    assert text == "d = :d AND n > :n AND m < :m"
    assert args == {"d": "2024-01-01", "n": 5, "m": 7}


def test_key_delta_is_null_safe_and_keeps_source_copies(spark):
    # Made-up rows: a NULL key, a repeated source key and a target key repeated.
    src = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (2, "c"), (3, None)], "k int, v string")
    tgt = spark.createDataFrame([(None, "x"), (2, "y"), (2, "z")], "k int, v string")
    got = sorted(delta_by_key(src, tgt, ["k"]).collect(), key=lambda r: (r.k is None, r.k or 0))
    assert [(r.k, r.v) for r in got] == [(1, "a"), (1, "a"), (3, None)]


def test_row_delta_compares_every_shared_column(spark):
    src = spark.createDataFrame([(1, "a", 1.0), (2, None, 2.0), (3, "c", 3.0)], "k int, v string, d double")
    tgt = spark.createDataFrame([(1, "a", 1.0), (2, None, 2.0), (3, "C", 3.0)], "k int, v string, d double")
    assert [r.k for r in delta_by_row(src, tgt).collect()] == [3]


def test_latest_hash_delta_appends_a_value_that_comes_back(spark):
    # Made-up history: key A went a -> b; the source brings a again.
    tgt = spark.createDataFrame(
        [("A", "ha", 1), ("A", "hb", 2), ("B", "hx", 1), ("C", None, 1)], "keycol string, row_hash string, version int"
    )
    src = spark.createDataFrame([("A", "ha"), ("B", "hx"), ("C", None), ("D", "hd")], "keycol string, row_hash string")
    latest = delta_by_hash(src, tgt, "row_hash", ["keycol"], "version desc")
    assert sorted(r.keycol for r in latest.collect()) == ["A", "D"]
    any_version = delta_by_hash(src, tgt, "row_hash", ["keycol"])
    assert sorted(r.keycol for r in any_version.collect()) == ["D"]


def test_latest_per_key_nulls_last_and_null_key_group(spark):
    df = spark.createDataFrame(
        [(1, None, "n"), (1, 5, "five"), (1, 3, "three"), (None, 1, "a"), (None, 2, "b")], "k int, ts int, v string"
    )
    got = {r.k: r.v for r in latest_per_key(df, ["k"], "ts desc").collect()}
    assert got == {1: "five", None: "b"}


def test_cast_map_ignores_case_and_unknown_names(spark):
    df = spark.createDataFrame([(" 12 ", "2024-01-31"), ("12.7", "2024-02-30"), ("3000000000", None), ("+5", "x")], "v string, d string")
    out = cast_columns(df, {"V": "int", "D": "date", "nope": "double"})
    assert out.columns == ["V", "D"]
    assert [r.V for r in out.collect()] == [12, None, None, 5]
    with pytest.raises(Exception):
        cast_columns(df, {"v": "int"}, strict=True).collect()


def test_rename_swaps_and_rejects_collisions(spark):
    df = spark.createDataFrame([(1, "f", "l")], "id int, first string, last string")
    out = rename_columns(df, {"FIRST": "last", "last": "first"})
    assert out.columns == ["id", "last", "first"] and out.first()["last"] == "f"
    with pytest.raises(ValueError):
        rename_columns(df, {"first": "name", "last": "NAME"})


def test_conform_fills_missing_and_drops_extra(spark):
    df = spark.createDataFrame([("1", "x", "extra")], "ID string, name string, more string")
    schema = spark.createDataFrame([], "name string, id bigint, missing date").schema
    out = conform_to_target(df, schema)
    assert out.columns == ["name", "id", "missing"]
    assert out.first().asDict() == {"name": "x", "id": 1, "missing": None}


def _py_fields(text):
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        out.append(f if f != "" else None)
    return out


def test_landed_lines_match_a_plain_python_reader(spark, sf):
    lines = spark.read.parquet(f"{sf}/landed_files.parquet")
    rows = lines.collect()
    latest = {}
    for r in rows:
        latest[r.file_path] = max(latest.get(r.file_path, r.landed_at), r.landed_at)
    seen, good, bad = set(), {}, {}
    for r in rows:
        key = (r.file_path, r.landed_at, r.line_no)
        if r.landed_at != latest[r.file_path] or key in seen or r.line_no <= 1:
            continue
        seen.add(key)
        text = r.line[1:] if r.line.startswith("\ufeff") else r.line
        text = text[:-1] if text.endswith("\r") else text
        if text.strip() == "":
            continue
        fields = _py_fields(text)
        if len(fields) == 5:
            good[(r.file_path, r.line_no)] = tuple(fields)
        else:
            bad[(r.file_path, r.line_no)] = (r.line, len(fields))
    got_good = {(r.file_path, r.line_no): tuple(r[2:]) for r in parse_lines(lines).collect()}
    got_bad = {(r.file_path, r.line_no): (r.line, r.fields) for r in quarantine_lines(lines).collect()}
    assert got_good == good
    assert got_bad == bad
