"""Plan checks: filters reach the scan, targets are pruned, no Python in the plans."""

from __future__ import annotations

import contextlib
import io

from tablesync.plans import feed, star


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_bound_filter_is_pushed_into_the_scan(spark, sf):
    plan = _plan(feed.filter_precedence(spark, sf))
    assert "PushedFilters: [IsNotNull(extract_date), GreaterThanOrEqual(extract_date,2024-11-15)]" in plan


def test_target_side_reads_only_compared_columns(spark, sf):
    plan = _plan(feed.row_delta(spark, sf))
    assert "load_id" not in plan and "load_date" not in plan
    plan = _plan(feed.feed_fingerprints(spark, sf))
    assert "ReadSchema: struct<keycol:string,row_hash:string>" in plan


def test_latest_version_is_limited_before_the_shuffle(spark, sf):
    plan = _plan(feed.latest_state(spark, sf))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_no_python_evaluation_in_core_plans(spark, sf):
    for df in (
        feed.feed_row_hash(spark, sf),
        feed.cast_values(spark, sf),
        feed.parse_times(spark, sf),
        feed.row_delta(spark, sf),
        feed.landed_quarantine(spark, sf),
        star.lineitem_hash(spark, sf),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan
