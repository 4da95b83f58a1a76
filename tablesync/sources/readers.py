"""Sources of a load: tables, parameterised SQL, table functions and files.

When a job names several source objects, SQL wins over a table function,
which wins over a table.  A source is read lazily: the DataFrame returned is a
plan, and filters and projections applied later reach the scan (Parquet
row-group skipping, JDBC ``WHERE`` clauses).

JDBC reads are one partition unless the options ask for more: pass
``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions`` (and
``fetchsize``) to split the read into parallel key ranges.  Bounds only split
the range; they never filter.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tablesync.functions.slots import (
    render_sql_literals,
    strip_statement_end,
    to_sql_parameters,
)
from tablesync.sources.paths import dataset_path
from tablesync.sources.warehouse import warehouse_options

JDBC_FORMATS = {"jdbc", "rdbms"}
WAREHOUSE_FORMATS = {"snowflake", "net.snowflake.spark.snowflake"}
FILE_FORMATS = {"parquet", "orc", "csv", "json", "text", "xml", "avro"}


@dataclass(frozen=True)
class Source:
    """Where a load reads from.

    ``format`` is ``jdbc`` (or ``rdbms``), ``snowflake``, ``table`` for a
    table of the Spark catalog, or a file format.  Exactly one of ``sql``,
    ``function``, ``table`` or ``path`` names what to read; when several are
    set, the first in that order wins.
    """

    format: str = "parquet"
    table: str | None = None
    sql: str | None = None
    function: str | None = None
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    database: str | None = None
    schema: str | None = None
    warehouse: str | None = None

    @property
    def kind(self) -> str:
        if self.sql and self.sql.strip():
            return "sql"
        if self.function and self.function.strip():
            return "table_function"
        if self.table and self.table.strip():
            return "table"
        if self.path and self.path.strip():
            return "files"
        return "none"


def files_source(base_uri: str, data_set: str, fmt: str = "parquet", **options: str) -> Source:
    """A file source at ``<base_uri>/<data_set>``."""
    return Source(format=fmt, path=dataset_path(base_uri, data_set), options=dict(options))


def _qualified(src: Source, name: str) -> str:
    parts = [p for p in (src.database, src.schema) if p]
    if "." in name or not parts:
        return name
    return ".".join(parts + [name])


def read_source(
    spark: SparkSession, src: Source, params: Mapping[str, object] | None = None
) -> DataFrame:
    """Read a source; SQL and function slots are bound from ``params``."""
    params = params or {}
    fmt = src.format.lower().strip()
    kind = src.kind
    opts = dict(src.options)
    if kind == "none":
        raise ValueError("the source names no table, SQL, function or path")
    if fmt in JDBC_FORMATS:
        reader = spark.read.format("jdbc").options(**opts)
        if kind == "sql":
            sql = render_sql_literals(strip_statement_end(src.sql or ""), params)
            if "partitionColumn" in opts:
                return reader.option("dbtable", f"({sql}) q").load()
            return reader.option("query", sql).load()
        if kind == "table_function":
            call = render_sql_literals(src.function or "", params, braces=False)
            return reader.option("dbtable", f"(SELECT * FROM TABLE({call})) q").load()
        if kind == "table":
            return reader.option("dbtable", _qualified(src, src.table or "")).load()
        raise ValueError("a database source needs a table, SQL or function")
    if fmt in WAREHOUSE_FORMATS:
        reader = spark.read.format("snowflake").options(**warehouse_options(src))
        if kind == "sql":
            sql = render_sql_literals(strip_statement_end(src.sql or ""), params)
            return reader.option("query", sql).load()
        return reader.option("dbtable", src.table).load()
    if kind == "sql":
        text, args = to_sql_parameters(strip_statement_end(src.sql or ""), params)
        return spark.sql(text, args=args)
    if kind == "table_function":
        text, args = to_sql_parameters(src.function or "", params, braces=False)
        return spark.sql(f"SELECT * FROM {text}", args=args)
    if kind == "table" and (fmt == "table" or not src.path):
        return spark.table(_qualified(src, src.table or ""))
    if fmt == "csv":
        opts = {"header": "true", "inferSchema": "false", **opts}
    path = src.path or ""
    return spark.read.format(fmt).options(**opts).load(path)
