"""Landed CSV exports, one row per line, parsed into feed rows.

Object stores receive the same export more than once and files of very
different sizes.  The input is a table of lines ``(file_path, line_no, line,
landed_at)``; this module picks one landing per file, cleans each line, splits
it into fields and separates well-formed rows from malformed ones.

Everything is built-in Spark expressions: a line is cut at its double quotes,
and commas in every other part, which lie outside quotes, separate fields.  That
reads each line once, and no line is sent to Python.

Scale: the landing chosen per file is a small aggregate (one row per file)
that is semi-joined back onto the lines.  A file holding a large share of all
lines is split by adaptive execution's skew handling instead of landing in
one task, which a per-file window would force.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.sources.paths import dataset_path

FEED_COLUMNS = ("keycol", "valuecol", "src_timestamp", "src_date", "row_hash")

# Stands for a separator between fields; control characters that no export holds in this order.
_BETWEEN = "\u0001\u0002\u0001"


def choose_landing(lines: DataFrame, latest: bool = True) -> DataFrame:
    """Lines of each file's latest (or earliest) landing, exact copies once."""
    once = lines.dropDuplicates(["file_path", "landed_at", "line_no"])
    pick = F.max("landed_at") if latest else F.min("landed_at")
    chosen = lines.groupBy("file_path").agg(pick.alias("landed_at"))
    return once.join(chosen, ["file_path", "landed_at"], "left_semi")


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and one trailing carriage return."""
    no_mark = F.regexp_replace(line, "^\ufeff", "")
    return F.regexp_replace(no_mark, r"\r\z", "")


def split_fields(text: Column, separator: str = ",") -> Column:
    """Fields of a CSV line as an array; quotes removed, empty fields NULL."""
    parts = F.transform(
        F.split(text, '"', -1),
        lambda part, i: F.when(i % 2 == 0, F.replace(part, F.lit(separator), F.lit(_BETWEEN))).otherwise(part),
    )
    raw = F.split(F.array_join(parts, '"'), _BETWEEN, -1)

    def unquote(f: Column) -> Column:
        inner = F.regexp_extract(f, r'(?s)^"(.*)"$', 1)
        value = F.when(f.rlike(r'(?s)^".*"$'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)
        return F.when(f == "", F.lit(None).cast("string")).otherwise(value)

    return F.transform(raw, unquote)


def _prepared(lines: DataFrame, latest: bool) -> DataFrame:
    chosen = choose_landing(lines, latest=latest)
    text = clean_line(F.col("line"))
    return (
        chosen.where(F.col("line_no") > 1)
        .withColumn("__text", text)
        .where(~F.col("__text").rlike(r"^\s*$"))
        .withColumn("__fields", split_fields(F.col("__text")))
    )


def parse_lines(
    lines: DataFrame, columns: Sequence[str] = FEED_COLUMNS, latest: bool = True
) -> DataFrame:
    """Well-formed data lines as rows of text columns, with path and line number."""
    prepared = _prepared(lines, latest)
    good = prepared.where(F.size("__fields") == len(columns))
    return good.select(
        "file_path",
        "line_no",
        *[F.col("__fields")[i].alias(name) for i, name in enumerate(columns)],
    )


def quarantine_lines(
    lines: DataFrame, columns: Sequence[str] = FEED_COLUMNS, latest: bool = True
) -> DataFrame:
    """Non-blank data lines with the wrong field count, as landed."""
    prepared = _prepared(lines, latest)
    bad = prepared.where(F.size("__fields") != len(columns))
    return bad.select(
        "file_path", "line_no", "line", F.size("__fields").cast("int").alias("fields")
    )


def recovered_fields(
    lines: DataFrame, columns: Sequence[str] = FEED_COLUMNS, separator: str = ";", latest: bool = True
) -> DataFrame:
    """The quarantined lines with ``recovered``: their fields if the file was delivered with another separator.

    That is so if the file's first line is the header with ``separator`` in place of
    commas.  Lines of other files, and lines that have the wrong number of fields either
    way, have NULL there.  The few headers are joined to the quarantine, not to all lines.
    """
    headers = choose_landing(lines, latest=latest).where(
        (F.col("line_no") == 1) & (clean_line(F.col("line")) == separator.join(columns))
    )
    files = headers.select("file_path", F.lit(True).alias("__other"))
    fields = split_fields(clean_line(F.col("line")), separator)
    whole = F.col("__other") & (F.size(fields) == len(columns))
    return quarantine_lines(lines, columns, latest).join(files, "file_path", "left").select(
        "file_path", "line_no", "line", "fields", F.when(whole, fields).alias("recovered")
    )


def lines_under(lines: DataFrame, base_uri: str, data_set: str) -> DataFrame:
    """Lines of files lying under ``<base_uri>/<data_set>`` (schemes normalised)."""
    folder = dataset_path(base_uri, data_set)
    if not folder.endswith("/"):
        folder += "/"
    path = F.regexp_replace(F.col("file_path"), r"(?i)^s3://", "s3a://")
    return lines.where(path.startswith(folder))
