"""Which tables a source reads, by name."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.errors import ParseException
from pyspark.sql import SparkSession

from tablesync.functions.slots import strip_statement_end
from tablesync.sources.readers import Source

#: A name's parts from the widest to the table itself, in lower case and without quotes.
Name = tuple[str, ...]

_SLOT = re.compile(r"\{\{\s*\w+\s*\}\}|#\w+#")


def table_name(name: str, *qualifiers: str | None) -> Name:
    parts = [p.strip('"`[] ').lower() for p in name.split(".")]
    if len(parts) == 1:
        parts = [q.lower() for q in qualifiers if q] + parts
    return tuple(parts)


def same_table(a: Name, b: Name) -> bool:
    """Whether both may name one table: a part that one of them leaves open can be anything."""
    size = min(len(a), len(b))
    return a[-size:] == b[-size:]


def database_address(options: Mapping[str, str]) -> str:
    """The database of a connection, without the settings that follow its address."""
    return re.split("[;?]", options.get("url", ""))[0].rstrip("/").lower()


def tables_in_sql(spark: SparkSession, sql: str) -> set[Name]:
    """The tables that a statement reads, those in subqueries and WITH clauses included.

    Spark's parser finds them.  In a dialect that it can't read, every name counts.
    """
    text = _SLOT.sub("0", strip_statement_end(sql))
    try:
        plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(text).treeString()
        return {table_name(".".join(n.split(", "))) for n in re.findall(r"'UnresolvedRelation \[(.*?)\]", plan)}
    except ParseException:
        return {table_name(n) for n in re.findall(r'[\w$"`.\[\]]+', text)}


def tables_read(spark: SparkSession, source: Source) -> set[Name]:
    """The tables that a source names; none for files and table functions."""
    place = (source.database, source.schema)
    if source.kind == "sql":
        found = tables_in_sql(spark, source.sql or "")
        return {table_name(n[0], *place) if len(n) == 1 else n for n in found}
    return {table_name(source.table or "", *place)} if source.kind == "table" else set()
