"""Row-shaping steps of a load: filter, parse, rename, cast, conform, audit.

Each step is ``DataFrame -> DataFrame`` and adds at most one projection, so a
whole load collapses into one scan-filter-project stage that Catalyst pushes
into the source and whole-stage code generation compiles.  Column names match
ignoring case, as they do in the databases these loads move data between.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.parsing import convert, parse_datetime
from tablesync.functions.slots import to_sql_parameters


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column_lookup(df: DataFrame) -> dict[str, str]:
    """Lower-case name to the DataFrame's own spelling."""
    return {c.lower(): c for c in df.columns}


def choose_filter(extract_filter: str | None, filter_clause: str | None) -> str | None:
    """A non-blank filter clause replaces the extract filter."""
    if filter_clause is not None and filter_clause.strip():
        return filter_clause
    if extract_filter is not None and extract_filter.strip():
        return extract_filter
    return None


def extract_filter(
    df: DataFrame, predicate: str | None, params: Mapping[str, object] | None = None
) -> DataFrame:
    """Keep rows matching a SQL predicate whose ``#name#`` slots are run variables.

    Slots become bound parameters, so values are typed literals that reach
    the scan as pushed filters (Parquet row groups, JDBC WHERE clauses).
    """
    if predicate is None or not predicate.strip():
        return df
    text, args = to_sql_parameters(predicate, params or {}, braces=False)
    text = text.replace("{", "{{").replace("}", "}}")  # only {src} is a field of the statement
    spark: SparkSession = df.sparkSession
    return spark.sql(f"SELECT * FROM {{src}} WHERE {text}", args=args, src=df)


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename in one projection, so swaps work; unknown source names are skipped."""
    if not renames:
        return df
    lookup = {k.lower(): v for k, v in renames.items()}
    out = []
    for c in df.columns:
        out.append(lookup.get(c.lower(), c))
    seen: dict[str, str] = {}
    for src, dst in zip(df.columns, out):
        key = dst.lower()
        if key in seen:
            raise ValueError(f"columns {seen[key]!r} and {src!r} would both be named {dst!r}")
        seen[key] = src
    return df.select([F.col(_quoted(src)).alias(dst) for src, dst in zip(df.columns, out)])


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Cast named columns in place; the column takes the map's spelling.

    Names match ignoring case; unknown names are skipped; an empty map returns
    the input.  A value that does not convert becomes NULL, or, with
    ``strict``, fails the job at the first such value.
    """
    if not types:
        return df
    wanted = {k.lower(): (k, v) for k, v in types.items()}
    cols = []
    for f in df.schema.fields:
        hit = wanted.get(f.name.lower())
        c = F.col(_quoted(f.name))
        if hit is None:
            cols.append(c)
            continue
        name, type_name = hit
        converted = convert(c, f.dataType, type_name)
        if strict:
            converted = _fail_on_loss(c, converted, f.name, type_name)
        cols.append(converted.alias(name))
    return df.select(cols)


def _fail_on_loss(raw: Column, converted: Column, name: str, type_name: str) -> Column:
    message = F.concat(
        F.lit(f"value of {name} does not convert to {type_name}: "), raw.cast("string")
    )
    return F.when(raw.isNotNull() & converted.isNull(), F.raise_error(message)).otherwise(
        converted
    )


def parse_formats(
    df: DataFrame, formats: Mapping[str, str], types: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse text columns with per-column date/time patterns.

    The result type is the column's entry in ``types`` when it is a date or
    timestamp type, else a date for patterns without time fields and a
    zone-less timestamp otherwise.
    """
    if not formats:
        return df
    fmts = {k.lower(): v for k, v in formats.items()}
    kinds = {k.lower(): v.lower() for k, v in (types or {}).items()}
    cols = []
    for f in df.schema.fields:
        fmt = fmts.get(f.name.lower())
        c = F.col(_quoted(f.name))
        if fmt is None or not isinstance(f.dataType, T.StringType):
            cols.append(c)
            continue
        kind = kinds.get(f.name.lower())
        if kind not in ("date", "timestamp", "timestamp_ntz"):
            kind = "timestamp_ntz" if any(ch in fmt for ch in "Hhms") else "date"
        cols.append(parse_datetime(c, fmt, kind).alias(f.name))
    return df.select(cols)


def conform_to_target(df: DataFrame, target: T.StructType) -> DataFrame:
    """Exactly the target's columns, in its order and types.

    Source columns match ignoring case and are converted when their type
    differs; target columns the source lacks are typed NULLs; other source
    columns are dropped.
    """
    lookup = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for t in target.fields:
        s = lookup.get(t.name.lower())
        if s is None:
            cols.append(F.lit(None).cast(t.dataType).alias(t.name))
        elif s.dataType == t.dataType:
            cols.append(F.col(_quoted(s.name)).alias(t.name))
        else:
            converted = convert(F.col(_quoted(s.name)), s.dataType, t.dataType.simpleString())
            cols.append(converted.alias(t.name))
    return df.select(cols)


def audit_pairs(spec: str | None) -> list[tuple[str, str]]:
    """``name=value,name=value``: split at commas, then at the first ``=``."""
    if spec is None or not spec.strip():
        return []
    pairs = []
    for part in spec.split(","):
        if "=" not in part:
            raise ValueError(f"run-metadata entry {part!r} has no '='")
        name, value = part.split("=", 1)
        pairs.append((name, value))
    return pairs


def audit_columns(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Append constant run-metadata columns (text unless given typed)."""
    if not values:
        return df
    return df.withColumns({k: F.lit(v) for k, v in values.items()})
