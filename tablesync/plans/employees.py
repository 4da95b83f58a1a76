"""Loads of the HR ``employees`` table into the warehouse.

Each function takes a Spark session and the folder holding the tables and
returns a DataFrame: the rows a load appended, or the table it produced.
Loads that append to ``employees_loaded`` never modify the existing table;
their rows go to a new folder in the work area that later comparisons read
together with it.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tablesync.functions.parsing import parse_integer
from tablesync.operators.changes import delta_by_key, delta_by_row, target_fingerprints
from tablesync.operators.reconcile import reconcile
from tablesync.operators.transforms import audit_columns, audit_pairs
from tablesync.functions.slots import render
from tablesync.plans.loads import LoadJob, load
from tablesync.plans.rules import apply_rules, rules_for_job
from tablesync.plans.runs import latest_run_values, run_values
from tablesync.plans.tables import fresh_target, growing_target, read_table, table_source
from tablesync.session import work_dir
from tablesync.sinks import Target, read_target, write
from tablesync.sources.readers import Source

EMPLOYEE_COLUMNS = ["emp_no", "birth_date", "first_name", "last_name", "gender", "hire_date"]
KEYED_SQL = (
    "select emp_no, birth_date, first_name, last_name, gender, hire_date\n"
    "from employees where emp_no >= {{ minEmpId }};"
)


def _employees_view(spark: SparkSession, folder: str) -> None:
    read_table(spark, folder, "employees").createOrReplaceTempView("employees")


def fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (emp_no, birth_date) of employees_loaded with a hash of the pair."""
    loaded = read_table(spark, folder, "employees_loaded")
    return target_fingerprints(loaded, ["emp_no", "birth_date"], None, "key_hash")


def skipped_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Employees whose emp_no is loaded although no loaded row equals them fully.

    These are the changes an emp_no-keyed incremental load never sees.
    """
    src = read_table(spark, folder, "employees")
    loaded = read_table(spark, folder, "employees_loaded")
    changed = delta_by_row(src, loaded, EMPLOYEE_COLUMNS)
    keyed_in = loaded.select("emp_no").distinct()
    return changed.join(keyed_in, "emp_no", "left_semi").select(*EMPLOYEE_COLUMNS)


def reconciled(spark: SparkSession, folder: str) -> DataFrame:
    """Employee numbers that the warehouse lacks, has too many of, or holds with other values."""
    source, loaded = read_table(spark, folder, "employees"), read_table(spark, folder, "employees_loaded")
    return reconcile(source, loaded, "emp_no", EMPLOYEE_COLUMNS)


def full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append every employees row to a new target, no comparison."""
    job = LoadJob("emp_full_copy", table_source(folder, "employees"), fresh_target(spark, "employees_copy"))
    result = load(spark, job)
    return spark.read.parquet(job.target.path or "")


def sql_append(spark: SparkSession, folder: str, min_emp_id: int = 15000) -> DataFrame:
    """Append the rows of the SQL template with ``minEmpId`` bound as a value."""
    _employees_view(spark, folder)
    job = LoadJob(
        "emp_sql_append",
        Source(format="table", sql=KEYED_SQL),
        fresh_target(spark, "employees_from_sql"),
        params={"minEmpId": min_emp_id},
    )
    load(spark, job)
    return spark.read.parquet(job.target.path or "")


def sql_delta_job(spark: SparkSession, folder: str, min_emp_id: int, target: Target) -> LoadJob:
    _employees_view(spark, folder)
    return LoadJob(
        "emp_sql_delta",
        Source(format="table", sql=KEYED_SQL),
        target,
        mode="delta",
        keys=("emp_no", "birth_date"),
        params={"minEmpId": min_emp_id},
    )


def sql_delta(spark: SparkSession, folder: str, min_emp_id: int = 15000) -> DataFrame:
    """Append SQL-template rows whose (emp_no, birth_date) employees_loaded lacks."""
    job = sql_delta_job(spark, folder, min_emp_id, growing_target(spark, folder, "employees_loaded"))
    result = load(spark, job)
    assert result.rows is not None
    return result.rows.select(*EMPLOYEE_COLUMNS)


def filtered_delta(
    spark: SparkSession,
    folder: str,
    threshold: int = 18000,
    extract_date: str = "2024-12-31",
    batch_id: str = "b-filtered",
) -> DataFrame:
    """Employees above a threshold, new by emp_no, shaped as employees_loaded."""
    target = growing_target(spark, folder, "employees_loaded")
    job = LoadJob(
        "emp_filter_delta",
        table_source(folder, "employees"),
        target,
        mode="delta",
        keys=("emp_no",),
        filter="emp_no > #empnoQualifier#",
        audit={"load_date": F.lit(extract_date).cast("date"), "load_batch": batch_id},
        params={"empnoQualifier": threshold},
    )
    load(spark, job)
    appended = read_target(spark, replace(target, read_also=()))
    assert appended is not None
    return appended


def new_target(spark: SparkSession, folder: str) -> DataFrame:
    """Delta load into a target that does not exist: create it with every row."""
    job = LoadJob(
        "emp_new_target",
        table_source(folder, "employees"),
        fresh_target(spark, "employees_new"),
        mode="delta",
        keys=("emp_no",),
    )
    load(spark, job)
    return spark.read.parquet(job.target.path or "")


def row_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Append employees rows equal to no employees_loaded row on all six columns."""
    job = LoadJob(
        "emp_row_delta",
        table_source(folder, "employees"),
        growing_target(spark, folder, "employees_loaded"),
        mode="delta",
    )
    result = load(spark, job)
    assert result.rows is not None
    return result.rows.select(*EMPLOYEE_COLUMNS)


def rename_by_rules(spark: SparkSession, folder: str, job_name: str = "emp_filter_delta") -> DataFrame:
    """Employees renamed by a job's column rules, all renames at once."""
    rules = rules_for_job(read_table(spark, folder, "column_rules"), job_name)
    return apply_rules(read_table(spark, folder, "employees"), rules)


def cast_first_delta(spark: SparkSession, folder: str, min_emp_id: int = 15000) -> DataFrame:
    """Delta load whose rules cast emp_no to int; the cast happens before comparing."""
    job = sql_delta_job(spark, folder, min_emp_id, growing_target(spark, folder, "employees_loaded"))
    rules = rules_for_job(read_table(spark, folder, "column_rules"), "emp_sql_delta")
    job = LoadJob(**{**job.__dict__, "rules": rules})
    result = load(spark, job)
    assert result.rows is not None
    return result.rows.select(*EMPLOYEE_COLUMNS)


def with_run_metadata(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """Employees plus the emp_filter_delta job's run-metadata columns for one run."""
    jobs = read_table(spark, folder, "load_jobs")
    spec = jobs.where(F.col("job_name") == "emp_filter_delta").select("extra_dws_columns").first()
    runs = read_table(spark, folder, "run_vars").where(F.col("job_name") == "emp_filter_delta")
    if run_id is None:
        first = runs.agg(F.min("run_id")).first()
        run_id = first[0] if first else None
    values = run_values(runs, run_id)
    pairs = audit_pairs(spec["extra_dws_columns"] if spec else None)
    filled = {name: render(value, values) for name, value in pairs}
    return audit_columns(read_table(spark, folder, "employees"), filled)


def run_thresholds(spark: SparkSession, folder: str, job_name: str) -> DataFrame:
    """``run_id, threshold, extract_date, batch_id`` of a job's recorded runs; no threshold if it is not an integer."""
    values = latest_run_values(read_table(spark, folder, "run_vars").where(F.col("job_name") == job_name))
    named = lambda name: F.max(F.when(F.col("var_name") == name, F.col("var_value")))
    return values.groupBy("run_id").agg(
        parse_integer(named("empnoQualifier"), LongType()).alias("threshold"),
        named("extract_date").try_cast("date").alias("extract_date"),
        named("batch_id").alias("batch_id"),
    )


def replay_runs(spark: SparkSession, folder: str, job_name: str = "emp_filter_delta") -> DataFrame:
    """Replay a job's recorded runs in run order, each seeing earlier appends.

    An employee the target lacks goes to the first run whose threshold lies below
    its number, so one comparison with the target serves all runs, and only
    runs with a lower threshold than every earlier one append anything.  Each run's
    append ends before the next one starts.  A run whose threshold is not an integer fails and appends
    nothing; ``replay_outcomes``, written beside the target, has each run's status and rows.
    """
    runs = run_thresholds(spark, folder, job_name)
    earlier = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    lowest = F.min("threshold").over(earlier)
    lower = runs.withColumn("lowest", lowest).where("threshold is not null and (lowest is null or threshold < lowest)")
    taker = F.lit(None).cast("struct<load_date: date, load_batch: string, run_id: bigint>")
    for r in lower.orderBy(F.desc("run_id")).collect():
        run = F.struct(
            F.lit(r.extract_date).cast("date").alias("load_date"),
            F.lit(r.batch_id).cast("string").alias("load_batch"),
            F.lit(r.run_id).cast("bigint").alias("run_id"),
        )
        taker = F.when(F.col("emp_no") > r.threshold, run).otherwise(taker)
    target = growing_target(spark, folder, "employees_loaded")
    new = delta_by_key(read_table(spark, folder, "employees"), read_target(spark, target), ["emp_no"])
    taken = new.select(*EMPLOYEE_COLUMNS, taker.alias("run")).where("run is not null")
    work_dir(spark)
    rows = taken.select(*EMPLOYEE_COLUMNS, "run.*").checkpoint(eager=True)
    counts = rows.groupBy("run_id").agg(F.count("*").alias("rows"))
    for r in counts.orderBy("run_id").collect():
        write(rows.where(F.col("run_id") == r.run_id).drop("run_id"), target, run=f"run-{r.run_id}")
    outcomes = runs.join(counts, "run_id", "left").select(
        "run_id",
        F.when(F.col("threshold").isNull(), "failed").otherwise("loaded").alias("status"),
        F.when(F.col("threshold").isNotNull(), F.coalesce("rows", F.lit(0))).alias("rows_written"),
    )
    write(outcomes, fresh_target(spark, "replay_outcomes"), "append")
    return rows


# Expected-result SQL (DuckDB dialect, one view per table) stating what the
# employees queries above return with their default parameters.

def _piece_sql(text: str) -> str:
    return f"length({text})::VARCHAR || ':' || {text}"


EMPLOYEES_FINGERPRINTS_SQL = (
    "SELECT DISTINCT emp_no, birth_date, sha256("
    + _piece_sql("CAST(emp_no AS VARCHAR)")
    + " || "
    + _piece_sql("strftime(birth_date, '%Y-%m-%d')")
    + ") AS key_hash FROM employees_loaded"
)

_SAME_ROW = " AND ".join(f"l.{c} IS NOT DISTINCT FROM e.{c}" for c in EMPLOYEE_COLUMNS)

EMPLOYEES_SKIPPED_CHANGES_SQL = f"""
SELECT e.* FROM employees e
WHERE EXISTS (SELECT 1 FROM employees_loaded l WHERE l.emp_no = e.emp_no)
  AND NOT EXISTS (SELECT 1 FROM employees_loaded l WHERE {_SAME_ROW})
"""

EMPLOYEES_FULL_SQL = "SELECT * FROM employees"

EMPLOYEES_SQL_APPEND_SQL = "SELECT * FROM employees WHERE emp_no >= 15000"

EMPLOYEES_SQL_DELTA_SQL = """
SELECT e.* FROM employees e WHERE e.emp_no >= 15000 AND NOT EXISTS (
  SELECT 1 FROM employees_loaded l
  WHERE l.emp_no IS NOT DISTINCT FROM e.emp_no AND l.birth_date IS NOT DISTINCT FROM e.birth_date)
"""

EMPLOYEES_FILTERED_DELTA_SQL = """
SELECT e.*, DATE '2024-12-31' AS load_date, 'b-filtered' AS load_batch FROM employees e
WHERE e.emp_no > 18000 AND NOT EXISTS (SELECT 1 FROM employees_loaded l WHERE l.emp_no = e.emp_no)
"""

EMPLOYEES_ROW_DELTA_SQL = f"""
SELECT e.* FROM employees e WHERE NOT EXISTS (SELECT 1 FROM employees_loaded l WHERE {_SAME_ROW})
"""

EMPLOYEES_RENAMED_SQL = (
    "SELECT emp_no, birth_date, first_name AS last_name, last_name AS first_name, gender, hire_date "
    "FROM employees"
)

EMPLOYEES_CAST_FIRST_SQL = """
SELECT TRY_CAST(e.emp_no AS INTEGER) AS emp_no, e.birth_date, e.first_name, e.last_name, e.gender, e.hire_date
FROM employees e WHERE e.emp_no >= 15000 AND NOT EXISTS (
  SELECT 1 FROM employees_loaded l
  WHERE l.emp_no IS NOT DISTINCT FROM TRY_CAST(e.emp_no AS INTEGER)
    AND l.birth_date IS NOT DISTINCT FROM e.birth_date)
"""

EMPLOYEES_RUN_METADATA_SQL = """
WITH run AS (SELECT min(run_id) AS run_id FROM run_vars WHERE job_name = 'emp_filter_delta'),
vals AS (
  SELECT var_name, arg_max(var_value, set_at) AS value FROM run_vars
  WHERE job_name = 'emp_filter_delta' AND run_id = (SELECT run_id FROM run) GROUP BY var_name)
SELECT e.*, (SELECT value FROM vals WHERE var_name = 'extract_date') AS load_date,
       (SELECT value FROM vals WHERE var_name = 'batch_id') AS load_batch
FROM employees e
"""

EMPLOYEES_RECONCILED_SQL = """
WITH k AS (SELECT emp_no FROM employees UNION SELECT emp_no FROM employees_loaded),
c AS (SELECT k.emp_no, count(l.emp_no) AS loaded_rows, bool_or(s.emp_no IS NOT NULL) AS known,
  coalesce(bool_or(l.birth_date = s.birth_date), false) AS b, coalesce(bool_or(l.first_name = s.first_name), false) AS f,
  coalesce(bool_or(l.last_name = s.last_name), false) AS n, coalesce(bool_or(l.gender = s.gender), false) AS g,
  coalesce(bool_or(l.hire_date = s.hire_date), false) AS h,
  coalesce(bool_or((l.birth_date, l.first_name, l.last_name, l.gender, l.hire_date)
    = (s.birth_date, s.first_name, s.last_name, s.gender, s.hire_date)), false) AS same
  FROM k LEFT JOIN employees s USING (emp_no) LEFT JOIN employees_loaded l ON l.emp_no = k.emp_no GROUP BY k.emp_no),
r AS (SELECT *, CASE WHEN loaded_rows = 0 THEN 'missing' WHEN NOT known THEN 'extra' WHEN NOT same THEN 'changed'
  WHEN loaded_rows > 1 THEN 'repeated' END AS status FROM c)
SELECT emp_no, status, loaded_rows, CASE WHEN status = 'changed' THEN list_filter([CASE WHEN NOT b THEN 'birth_date' END,
  CASE WHEN NOT f THEN 'first_name' END, CASE WHEN NOT n THEN 'last_name' END, CASE WHEN NOT g THEN 'gender' END,
  CASE WHEN NOT h THEN 'hire_date' END], lambda x: x IS NOT NULL) END AS changed_columns
FROM r WHERE status IS NOT NULL
"""
