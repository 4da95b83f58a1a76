"""Column rules: per-job renames, casts and date/time parses.

A rule maps a source column (matched ignoring case) to a target name, with
an optional target type and source pattern.  ``apply_rules`` applies all of
a job's rules in one projection, so two columns can swap names.  Rules that
name no source column are skipped; two rules mapping onto one name are an
error.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.functions.parsing import convert, parse_datetime


@dataclass(frozen=True)
class ColumnRule:
    source_column: str
    target_column: str
    target_type: str | None = None
    source_format: str | None = None
    rule_no: int | None = None


def rules_for_job(column_rules: DataFrame, job_name: str) -> tuple[ColumnRule, ...]:
    """A job's rules in rule order (a job has a handful; collected as config)."""
    rows = (
        column_rules.where(F.col("job_name") == job_name)
        .dropDuplicates(["rule_no"])
        .orderBy("rule_no")
        .collect()
    )
    return tuple(
        ColumnRule(r["source_column"], r["target_column"], r["target_type"], r["source_format"], r["rule_no"])
        for r in rows
    )


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def rule_expression(df: DataFrame, column: str, rule: ColumnRule):
    """The converted value of ``column`` under ``rule`` (name not applied)."""
    field = next(f for f in df.schema.fields if f.name == column)
    c = F.col(_quoted(column))
    type_name = (rule.target_type or "").strip().lower() or None
    if rule.source_format:
        kind = type_name if type_name in ("date", "timestamp", "timestamp_ntz") else None
        if kind is None:
            kind = "timestamp_ntz" if any(ch in rule.source_format for ch in "Hhms") else "date"
        return parse_datetime(c, rule.source_format, kind)
    if type_name:
        return convert(c, field.dataType, type_name)
    return c


def apply_rules(df: DataFrame, rules: Sequence[ColumnRule], lost: str | None = None) -> DataFrame:
    """Rename, parse and cast by the rules in one select; columns keep source order.

    With ``lost``, a column of that name tells the first value of the row that did not convert.
    """
    if not (rules or lost):
        return df
    by_source: dict[str, ColumnRule] = {}
    for r in rules:
        by_source.setdefault(r.source_column.lower(), r)
    cols = []
    names: dict[str, str] = {}
    for c in df.columns:
        rule = by_source.get(c.lower())
        name = rule.target_column if rule and rule.target_column else c
        if name.lower() in names:
            raise ValueError(f"columns {names[name.lower()]!r} and {c!r} would both be named {name!r}")
        names[name.lower()] = c
        if rule is None:
            cols.append(F.col(_quoted(c)))
        else:
            cols.append(rule_expression(df, c, rule).alias(name))
    if lost:
        none = F.lit(None).cast("struct<column: string, raw: string>")
        cols.append(F.coalesce(*losses(df, rules), none).alias(lost))
    return df.select(cols)


def losses(df: DataFrame, rules: Sequence[ColumnRule]) -> list[Column]:
    """For each converted column a struct (``column``, ``raw``) if its non-NULL value converts to NULL, else NULL."""
    lookup = {c.lower(): c for c in df.columns}
    checks = []
    for r in rules:
        src = lookup.get(r.source_column.lower())
        if src is None or not (r.target_type or r.source_format):
            continue
        raw = F.col(_quoted(src))
        lost = F.struct(F.lit(src.lower()).alias("column"), raw.cast("string").alias("raw"))
        checks.append(F.when(raw.isNotNull() & rule_expression(df, src, r).isNull(), lost))
    return checks


def lost_values(df: DataFrame, rules: Sequence[ColumnRule], carry: Sequence[str]) -> DataFrame:
    """One row per (row, converted column) whose non-NULL text converts to NULL.

    ``carry`` are source columns copied to every output row for review.
    Columns are ``carry...``, ``column`` (source name, lower case) and ``raw``.
    """
    none = F.lit(None).cast("struct<column: string, raw: string>")
    lost = F.filter(F.array(none, *losses(df, rules)), lambda x: x.isNotNull())
    return (
        df.select(*[_quoted(c) for c in carry], F.explode(lost).alias("__lost"))
        .select(*[_quoted(c) for c in carry], "__lost.column", "__lost.raw")
    )


def resolve_rules(column_rules: DataFrame, source_columns: DataFrame) -> DataFrame:
    """Check rules against source schemas: matched name and ok/skipped/conflict.

    ``source_columns`` has one row per (job_name, column) of the job's
    source.  Matching ignores case; a matched rule whose target name (case
    ignored) another matched rule of the job also uses is a conflict.  Rules of
    jobs without a known source give no rows.
    """
    known = source_columns.select("job_name").distinct()
    rules = column_rules.dropDuplicates(["rule_no"]).join(known, "job_name", "left_semi")
    cols = source_columns.select(F.col("job_name").alias("__job"), F.col("column").alias("matched"), F.lower("column").alias("__m"))
    joined = rules.join(
        cols,
        (F.col("job_name") == F.col("__job")) & (F.lower("source_column") == F.col("__m")),
        "left",
    ).drop("__job", "__m")
    per_target = Window.partitionBy("job_name", F.lower("target_column"))
    matched_here = F.sum(F.when(F.col("matched").isNotNull(), 1).otherwise(0)).over(per_target)
    status = (
        F.when(F.col("matched").isNull(), "skipped")
        .when(matched_here > 1, "conflict")
        .otherwise("ok")
    )
    return joined.select(
        "job_name",
        F.col("rule_no").cast("int").alias("rule_no"),
        "matched",
        "target_column",
        "target_type",
        "source_format",
        status.alias("status"),
    )
