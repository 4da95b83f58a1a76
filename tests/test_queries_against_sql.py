"""Every query that has an expected-result SQL statement returns exactly its rows."""

from __future__ import annotations

import pytest

from tablesync.plans import employees, feed, repairs, star
from tests.compare import assert_same

CASES = [
    (feed.feed_row_hash, feed.FEED_ROW_HASH_SQL),
    (feed.feed_fingerprints, feed.FEED_FINGERPRINTS_SQL),
    (feed.row_delta, feed.FEED_ROW_DELTA_SQL),
    (feed.cast_values, feed.FEED_CAST_VALUES_SQL),
    (feed.parse_times, feed.FEED_PARSE_TIMES_SQL),
    (feed.conform, feed.FEED_CONFORM_SQL),
    (feed.filter_precedence, feed.FEED_FILTER_PRECEDENCE_SQL),
    (feed.supplied_hash_load, feed.FEED_SUPPLIED_HASH_SQL),
    (feed.hash_only_load, feed.FEED_HASH_ONLY_SQL),
    (feed.latest_hash_load, feed.FEED_LATEST_HASH_SQL),
    (feed.by_extract_date_load, feed.FEED_BY_EXTRACT_DATE_SQL),
    (lambda spark, folder: feed.history_periods(spark, folder).drop("valuecol"), feed.FEED_HISTORY_PERIODS_SQL),
    (feed.fingerprint_store, feed.FEED_FINGERPRINT_STORE_SQL),
    (employees.reconciled, employees.EMPLOYEES_RECONCILED_SQL),
    (lambda spark, folder: repairs.repair_employees(spark, folder).drop("load_date", "load_batch"), repairs.REPAIRED_EMPLOYEES_SQL),
    (repairs.roll_back_feed, repairs.ROLLED_BACK_FEED_SQL),
    (employees.fingerprints, employees.EMPLOYEES_FINGERPRINTS_SQL),
    (employees.skipped_changes, employees.EMPLOYEES_SKIPPED_CHANGES_SQL),
    (employees.full_load, employees.EMPLOYEES_FULL_SQL),
    (employees.sql_append, employees.EMPLOYEES_SQL_APPEND_SQL),
    (employees.sql_delta, employees.EMPLOYEES_SQL_DELTA_SQL),
    (employees.filtered_delta, employees.EMPLOYEES_FILTERED_DELTA_SQL),
    (employees.new_target, employees.EMPLOYEES_FULL_SQL),
    (employees.row_delta, employees.EMPLOYEES_ROW_DELTA_SQL),
    (employees.rename_by_rules, employees.EMPLOYEES_RENAMED_SQL),
    (employees.cast_first_delta, employees.EMPLOYEES_CAST_FIRST_SQL),
    (employees.with_run_metadata, employees.EMPLOYEES_RUN_METADATA_SQL),
    (star.orders_from_key, star.ORDERS_FROM_KEY_ORACLE_SQL),
    (star.copy_files, star.LINEITEM_COPY_SQL),
    (star.star_many, star.STAR_MANY_SQL),
    (star.shared_target, star.SHARED_TARGET_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[f"{q.__module__.rsplit('.', 1)[-1]}.{q.__name__}" for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_query_matches_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), path, sql)
