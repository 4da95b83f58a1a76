"""Loads of the key/value ``employee_feed`` extract into the ``feed_loaded`` history.

The feed arrives as text exactly as delivered (CSV read with a header and no
type inference) and carries a ``row_hash`` computed by the sender.  The
warehouse target is append-only: every change of a key is a new version,
stamped with ``load_date`` and ``load_id``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.encoding import with_row_hash
from tablesync.operators.changes import delta_by_hash, delta_by_row, latest_per_key, target_fingerprints
from tablesync.operators.history import validity_periods
from tablesync.operators.sketches import key_sketch, keys_by_load, sketches_by_load
from tablesync.operators.transforms import (
    audit_pairs,
    cast_columns,
    choose_filter,
    conform_to_target,
    extract_filter,
    parse_formats,
)
from tablesync.functions.slots import render
from tablesync.plans.loads import LoadJob, LostValueError, load, run_load, write_rows
from tablesync.plans.rules import lost_values, rules_for_job
from tablesync.plans.tables import fresh_target, growing_target, read_table, table_source
from tablesync.session import work_dir
from tablesync.sinks import Target, read_target, write
from tablesync.sinks.fingerprints import new_store
from tablesync.sources.landed import FEED_COLUMNS as LANDED_COLUMNS
from tablesync.sources.landed import lines_under, parse_lines, quarantine_lines, recovered_fields
from tablesync.sources.readers import Source

FEED_COLUMNS = ["keycol", "valuecol", "src_timestamp", "src_date", "extract_date", "row_hash"]
HASHED = ["src_timestamp", "src_date", "keycol", "valuecol"]
LATEST_ORDER = "load_date desc"


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "employee_feed")


def feed_row_hash(spark: SparkSession, folder: str) -> DataFrame:
    """The feed with ``new_hash`` over its four delivered columns."""
    return with_row_hash(feed(spark, folder), HASHED, "new_hash")


def feed_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (keycol, row_hash) pairs feed_loaded holds, hashes as stored."""
    return target_fingerprints(read_table(spark, folder, "feed_loaded"), ["keycol"], "row_hash")


def latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's current version: first by load_date desc, then row_hash asc (NULLs last)."""
    loaded = read_table(spark, folder, "feed_loaded")
    return latest_per_key(
        loaded,
        ["keycol"],
        [loaded["load_date"].desc_nulls_last(), loaded["row_hash"].asc_nulls_last()],
    )


def history_periods(spark: SparkSession, folder: str) -> DataFrame:
    """From when to when each key had each row_hash, with the value it stood for."""
    return validity_periods(read_table(spark, folder, "feed_loaded"), "keycol", "load_date", "row_hash", ["valuecol"])


def row_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows equal to no feed_loaded row on the five shared columns."""
    return delta_by_row(feed(spark, folder), read_table(spark, folder, "feed_loaded"))


def cast_values(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Cast by a type map whose names match ignoring case; failures give NULL."""
    types = {"VALUECOL": "int", "Extract_Date": "date", "missing_col": "double"}
    return cast_columns(feed(spark, folder), types, strict=strict)


def parse_times(spark: SparkSession, folder: str) -> DataFrame:
    """Parse src_timestamp (yyyy/MM/dd HH:mm:ss) and src_date (dd/MM/yyyy) strictly."""
    return parse_formats(
        feed(spark, folder),
        {"src_timestamp": "yyyy/MM/dd HH:mm:ss", "src_date": "dd/MM/yyyy"},
        {"src_timestamp": "timestamp_ntz", "src_date": "date"},
    )


def conform(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows shaped to feed_loaded's schema; only the schema is read."""
    schema = read_table(spark, folder, "feed_loaded").schema
    return conform_to_target(feed(spark, folder), schema)


def _job_row(spark: SparkSession, folder: str, job_name: str):
    row = read_table(spark, folder, "load_jobs").where(F.col("job_name") == job_name).first()
    if row is None:
        raise ValueError(f"no load job named {job_name!r}")
    return row


def filter_precedence(spark: SparkSession, folder: str, extract_date: str = "2024-11-15") -> DataFrame:
    """Apply feed_filter_clause_wins: its non-blank filter clause replaces the extract filter."""
    job = _job_row(spark, folder, "feed_filter_clause_wins")
    predicate = choose_filter(job["extract_filter"], job["filter_clause"])
    return extract_filter(feed(spark, folder), predicate, {"extract_date": extract_date})


def _feed_job(spark: SparkSession, folder: str, name: str, **kw) -> LoadJob:
    target = kw.pop("target", None) or growing_target(spark, folder, "feed_loaded")
    settings = {
        "mode": "delta",
        "hash_column": "row_hash",
        "stamp_columns": ("load_date",),
        "sequence_columns": ("load_id",),
        **kw,
    }
    return LoadJob(name, table_source(folder, "employee_feed"), target, **settings)


def _appended(spark: SparkSession, job: LoadJob) -> DataFrame:
    result = load(spark, job)
    assert result.rows is not None
    return result.rows.select(*FEED_COLUMNS)


def hash_delta_job(spark: SparkSession, folder: str, target: Target | None = None) -> LoadJob:
    return _feed_job(spark, folder, "feed_hash_delta", keys=("keycol",), target=target)


def supplied_hash_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append feed rows whose (keycol, row_hash) pair feed_loaded lacks."""
    return _appended(spark, hash_delta_job(spark, folder))


def latest_hash_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append feed rows that are new keys or differ from their key's latest version."""
    return _appended(
        spark, _feed_job(spark, folder, "feed_latest_delta", keys=("keycol",), order_by=LATEST_ORDER)
    )


def hash_only_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append feed rows whose hash occurs nowhere in feed_loaded (no keys)."""
    job = _job_row(spark, folder, "feed_hash_only")
    keys = tuple(k.strip() for k in (job["hashed_key_columns"] or []) if k and k.strip())
    return _appended(
        spark, _feed_job(spark, folder, "feed_hash_only", keys=keys, hash_column=job["hashed_column"])
    )


def by_extract_date_load(spark: SparkSession, folder: str, extract_date: str = "2024-11-15", target: Target | None = None) -> DataFrame:
    """One extract day, compared with each key's latest loaded version."""
    job = _job_row(spark, folder, "feed_by_extract_date")
    return _appended(
        spark,
        _feed_job(
            spark,
            folder,
            "feed_by_extract_date",
            keys=("keycol",),
            order_by=job["target_order_qualifier"] or LATEST_ORDER,
            filter=choose_filter(job["extract_filter"], job["filter_clause"]),
            params={"extract_date": extract_date},
            target=target,
        ),
    )


def function_load(spark: SparkSession, folder: str, function_call: str, extract_date: str) -> DataFrame:
    """Load from a table function called with a bound run-time argument."""
    job = LoadJob(
        "feed_function",
        Source(format="table", table="employee_feed", function=function_call),
        growing_target(spark, folder, "feed_loaded"),
        mode="delta",
        keys=("keycol",),
        hash_column="row_hash",
        params={"extract_date": extract_date},
        stamp_columns=("load_date",),
        sequence_columns=("load_id",),
    )
    return _appended(spark, job)


def landed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid data lines of each landed file's latest landing.

    Malformed lines are written to a ``landed_quarantine`` table with their
    path, line number, text and field count.
    """
    lines = read_table(spark, folder, "landed_files")
    write(quarantine_lines(lines), fresh_target(spark, "landed_quarantine"), "append")
    return parse_lines(lines)


def landed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed (not five-field) data lines of each file's latest landing."""
    return quarantine_lines(read_table(spark, folder, "landed_files"))


def recovered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of files that came with semicolons instead of commas, now as feed rows.

    ``landed_quarantine`` then holds only the lines that stay malformed.
    """
    work_dir(spark)
    lines = recovered_fields(read_table(spark, folder, "landed_files")).checkpoint(eager=True)
    stay = lines.where("recovered is null").drop("recovered")
    write(stay, fresh_target(spark, "landed_quarantine"), "append")
    values = [F.col("recovered")[i].alias(name) for i, name in enumerate(LANDED_COLUMNS)]
    return lines.where("recovered is not null").select("file_path", "line_no", *values)


def files_load(
    spark: SparkSession,
    folder: str,
    base_uri: str = "s3://lz-hr-raw/exports/",
    data_set: str = "employee_feed/",
) -> DataFrame:
    """Load the landed CSV files under ``<base_uri>/<data_set>``, new by (keycol, row_hash).

    Malformed lines of these files go to a ``landed_quarantine`` table.
    """
    lines = lines_under(read_table(spark, folder, "landed_files"), base_uri, data_set)
    write(quarantine_lines(lines), fresh_target(spark, "landed_quarantine"), "append")
    rows = parse_lines(lines).drop("file_path", "line_no")
    target = growing_target(spark, folder, "feed_loaded")
    loaded = read_table(spark, folder, "feed_loaded")
    delta = delta_by_hash(rows, loaded, "row_hash", ["keycol"])
    job = LoadJob(
        "feed_files",
        Source(),
        target,
        mode="append",
        stamp_columns=("load_date",),
        sequence_columns=("load_id",),
    )
    return write_rows(spark, delta, job).select("keycol", "valuecol", "src_timestamp", "src_date", "row_hash")


def typed_job(spark: SparkSession, folder: str, task_id: str, target: Target, strict: bool = False) -> LoadJob:
    """The cast_rules job: rename, parse and cast the feed by its column rules, and add run_id."""
    job_row = _job_row(spark, folder, "cast_rules")
    return LoadJob(
        "cast_rules",
        table_source(folder, "employee_feed"),
        target,
        mode="append",
        rules=rules_for_job(read_table(spark, folder, "column_rules"), "cast_rules"),
        audit={k: render(v, {"taskExctnId": task_id}) for k, v in audit_pairs(job_row["extra_dws_columns"])},
        strict_rules=strict,
    )


def strict_typed_load(
    spark: SparkSession, folder: str, task_id: str = "task-0001", target: Target | None = None
) -> DataFrame:
    """Load the typed feed only if every value converts; one row reports how it went.

    Values are checked while the rows are written.  Readers of the target see the
    rows only after that, so a value that does not convert leaves it as it was; the
    report then names the column and the text.
    """
    target = target or replace(fresh_target(spark, "feed_typed"), by_run=True)
    result = run_load(spark, typed_job(spark, folder, task_id, target, strict=True))
    lost = result.cause
    if lost is not None and not isinstance(lost, LostValueError):
        raise lost
    row = ("failed", 0, lost.column, lost.raw) if lost else ("loaded", result.rows_written, None, None)
    return spark.createDataFrame([row], "status string, rows_written long, column string, raw string")


def typed_load(spark: SparkSession, folder: str, task_id: str = "task-0001") -> DataFrame:
    """Rename, parse and cast the feed by the cast_rules job's rules, plus run_id.

    The typed rows are appended to a new ``feed_typed`` table, which is returned.
    Values that turned NULL are written beside it, to ``feed_typed_lost``.
    """
    job = typed_job(spark, folder, task_id, fresh_target(spark, "feed_typed"))
    load(spark, job)
    write(typed_losses(spark, folder), fresh_target(spark, "feed_typed_lost"), "append")
    return spark.read.parquet(job.target.path or "")


def typed_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Feed values the cast_rules typed load turns to NULL, one row per lost value."""
    rules = rules_for_job(read_table(spark, folder, "column_rules"), "cast_rules")
    return lost_values(feed(spark, folder), rules, ["keycol", "extract_date", "row_hash"])


def new_keys_estimate(spark: SparkSession, folder: str, size: int = 18) -> DataFrame:
    """Estimated distinct feed keys, and of those, keys feed_loaded lacks.

    Each side is sketched on its own and the sketches are subtracted, so no key moves.
    They hold up to ``2 ** size`` hashes: with fewer keys the numbers are exact.
    """
    held = read_table(spark, folder, "feed_loaded").agg(key_sketch("keycol", size).alias("held"))
    keys = feed(spark, folder).agg(key_sketch("keycol", size).alias("keys"))
    number = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return keys.crossJoin(held).select(
        number(F.theta_difference("keys", "held")).alias("new_keys_estimate"), number("keys").alias("feed_keys_estimate")
    )


def keys_per_load(spark: SparkSession, folder: str) -> DataFrame:
    """How many distinct keys each load brought, and how many the target held after it.

    The summaries are stored, one for each load; the answer reads them alone.
    """
    store = replace(fresh_target(spark, "feed_key_sketches"), by_run=True)
    write(sketches_by_load(read_table(spark, folder, "feed_loaded"), "load_id", "keycol"), store)
    return keys_by_load(read_target(spark, store), "load_id")


def fingerprint_store(spark: SparkSession, folder: str, target: Target | None = None) -> DataFrame:
    """Load the feed month by month with stored fingerprints; return the store after the last month."""
    target = target or growing_target(spark, folder, "feed_loaded")
    loaded = read_table(spark, folder, "feed_loaded")
    store = new_store(loaded, ("keycol", "row_hash"))
    month = F.substring("extract_date", 1, 7)
    for (name,) in feed(spark, folder).select(month).distinct().orderBy(month).collect():
        rows = feed(spark, folder).where(F.col("extract_date").startswith(name))
        store.load(conform_to_target(rows, loaded.schema), target, name)
    return store.read(spark).select("keycol", "row_hash", "added_in")


# Expected-result SQL (DuckDB dialect, one view per table) stating what the feed
# queries above return; the tests compare each query with its statement.

def _piece_sql(col: str) -> str:
    return f"CASE WHEN {col} IS NULL THEN '~' ELSE length({col})::VARCHAR || ':' || {col} END"


FEED_ROW_HASH_SQL = (
    "SELECT keycol, valuecol, src_timestamp, src_date, extract_date, row_hash, "
    "sha256(" + " || ".join(_piece_sql(c) for c in HASHED) + ") AS new_hash FROM employee_feed"
)

FEED_FINGERPRINTS_SQL = "SELECT DISTINCT keycol, row_hash FROM feed_loaded"

FEED_ROW_DELTA_SQL = """
SELECT f.* FROM employee_feed f WHERE NOT EXISTS (
  SELECT 1 FROM feed_loaded l
  WHERE l.keycol IS NOT DISTINCT FROM f.keycol AND l.valuecol IS NOT DISTINCT FROM f.valuecol
    AND l.src_timestamp IS NOT DISTINCT FROM f.src_timestamp AND l.src_date IS NOT DISTINCT FROM f.src_date
    AND l.row_hash IS NOT DISTINCT FROM f.row_hash)
"""

FEED_CAST_VALUES_SQL = r"""
SELECT keycol,
  TRY_CAST(NULLIF(regexp_extract(valuecol, '^[ \t\n\r\f\v]*([+-]?[0-9]+)[ \t\n\r\f\v]*$', 1), '') AS INTEGER) AS VALUECOL,
  src_timestamp, src_date,
  CASE WHEN regexp_full_match(extract_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(extract_date AS DATE) END AS Extract_Date,
  row_hash
FROM employee_feed
"""

FEED_PARSE_TIMES_SQL = r"""
SELECT keycol, valuecol,
  CASE WHEN regexp_full_match(src_timestamp, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(src_timestamp, '%Y/%m/%d %H:%M:%S') END AS src_timestamp,
  CASE WHEN regexp_full_match(src_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
       THEN CAST(try_strptime(src_date, '%d/%m/%Y') AS DATE) END AS src_date,
  extract_date, row_hash
FROM employee_feed
"""

FEED_CONFORM_SQL = (
    "SELECT keycol, valuecol, src_timestamp, src_date, row_hash, "
    "CAST(NULL AS TIMESTAMP) AS load_date, CAST(NULL AS BIGINT) AS load_id FROM employee_feed"
)

FEED_FILTER_PRECEDENCE_SQL = "SELECT * FROM employee_feed WHERE extract_date >= '2024-11-15'"

FEED_SUPPLIED_HASH_SQL = """
SELECT f.* FROM employee_feed f WHERE NOT EXISTS (
  SELECT 1 FROM feed_loaded l
  WHERE l.keycol IS NOT DISTINCT FROM f.keycol AND l.row_hash IS NOT DISTINCT FROM f.row_hash)
"""

FEED_HASH_ONLY_SQL = """
SELECT f.* FROM employee_feed f WHERE NOT EXISTS (
  SELECT 1 FROM feed_loaded l WHERE l.row_hash IS NOT DISTINCT FROM f.row_hash)
"""

_LATEST_CTE = """
WITH latest AS (
  SELECT keycol, row_hash FROM (
    SELECT keycol, row_hash, row_number() OVER (
      PARTITION BY keycol ORDER BY load_date DESC NULLS LAST, row_hash ASC NULLS LAST) AS rn
    FROM feed_loaded) WHERE rn = 1)
"""

FEED_LATEST_HASH_SQL = _LATEST_CTE + """
SELECT f.* FROM employee_feed f LEFT JOIN latest l ON l.keycol IS NOT DISTINCT FROM f.keycol
WHERE l.keycol IS NULL OR l.row_hash IS DISTINCT FROM f.row_hash
"""

FEED_BY_EXTRACT_DATE_SQL = _LATEST_CTE + """
SELECT f.* FROM employee_feed f LEFT JOIN latest l ON l.keycol IS NOT DISTINCT FROM f.keycol
WHERE f.extract_date = '2024-11-15' AND (l.keycol IS NULL OR l.row_hash IS DISTINCT FROM f.row_hash)
"""

FEED_HISTORY_PERIODS_SQL = """
WITH v AS (SELECT keycol, load_date, min(row_hash) AS row_hash FROM feed_loaded GROUP BY keycol, load_date),
b AS (SELECT *, lag(row_hash) OVER w AS before, row_number() OVER w AS n FROM v
  WINDOW w AS (PARTITION BY keycol ORDER BY load_date NULLS FIRST))
SELECT keycol, load_date AS valid_from,
  lead(load_date) OVER (PARTITION BY keycol ORDER BY load_date NULLS FIRST) AS valid_to, row_hash
FROM b WHERE n = 1 OR before IS DISTINCT FROM row_hash
"""

FEED_FINGERPRINT_STORE_SQL = """
WITH held AS (SELECT DISTINCT keycol, row_hash FROM feed_loaded)
SELECT keycol, row_hash, NULL AS added_in FROM held UNION ALL
SELECT f.keycol, f.row_hash, min(f.extract_date[1:7]) FROM employee_feed f WHERE NOT EXISTS (
  SELECT 1 FROM held h WHERE h.keycol = f.keycol AND h.row_hash IS NOT DISTINCT FROM f.row_hash)
GROUP BY f.keycol, f.row_hash
"""
