"""Row hashes that tell NULL from empty text and never collide by shifting text.

Each value is turned into text, written as ``<length in characters>:<text>``,
NULL as ``~``, and the pieces are concatenated with nothing between them.  The
hash is SHA-256 of the UTF-8 bytes as 64 lower-case hex digits.  Because every
piece carries its own length, ``('ab', 'c')`` and ``('a', 'bc')`` differ, and
because NULL has its own mark, ``''`` and NULL differ.

Everything is a built-in Spark expression, so hashing runs inside whole-stage
code generation and does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARK = "~"
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_MICROS_PER_DAY = 86_400_000_000


def _utc_timestamp_text(c: Column) -> Column:
    """Text of a zoned timestamp as UTC wall time, whatever the session zone."""
    micros = F.unix_micros(c)
    in_day = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    day = F.date_from_unix_date(((micros - in_day) / F.lit(_MICROS_PER_DAY)).cast("int"))
    wall = F.make_timestamp_ntz(
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        F.floor(in_day / F.lit(3_600_000_000)).cast("int"),
        F.floor(in_day / F.lit(60_000_000)).cast("int") % 60,
        ((in_day % F.lit(60_000_000)).cast("decimal(10,0)") / F.lit(1_000_000)).cast("decimal(8,6)"),
    )
    return F.date_format(wall, TIMESTAMP_TEXT)


def _double_text(c: Column) -> Column:
    """The shortest decimal that reads back to the same double, written like Java's.

    Java before version 19 gives some doubles far from 1 more digits than they need, such as
    1.9999999999999998E23 for 2.0E23.  Only long texts with an exponent are written anew.
    """
    text = c.cast("string")
    long = (F.length(F.substring_index(text, "E", 1)) >= 16) | (F.abs(c) < 1e-300)
    shorter = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(16)), lambda k: F.call_function("format_string", F.concat(F.lit("%."), k.cast("string"), F.lit("e")), c)),
        lambda t: t.cast("double") == c,
    )
    found = F.get(shorter, F.lit(0))
    digits = F.substring_index(found, "e", 1)
    written = F.concat(
        digits,
        F.when(digits.contains("."), "").otherwise(".0"),
        F.lit("E"),
        F.substring_index(found, "e", -1).cast("int").cast("string"),
    )
    return F.when(text.contains("E") & long, F.coalesce(written, text)).otherwise(text)


def value_text(c: Column, dtype: T.DataType) -> Column:
    """Canonical text of one value; NULL stays NULL at the top level.

    Integers and decimals print as plain digits, doubles and floats as the
    shortest text that reads back (``0.0``, ``12.5``, ``1.0E7``), dates as
    ``yyyy-MM-dd``, timestamps with six fraction digits, binary as hex.
    Arrays, structs and maps are written as their length-prefixed pieces in
    brackets, with map entries sorted by key, so nested NULLs stay visible.
    """
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.TimestampNTZType):
        return F.date_format(c, TIMESTAMP_TEXT)
    if isinstance(dtype, T.TimestampType):
        return _utc_timestamp_text(c)
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, T.DoubleType):
        return _double_text(c)
    if isinstance(dtype, T.BinaryType):
        return F.lower(F.hex(c))
    if isinstance(dtype, T.ArrayType):
        et = dtype.elementType
        return F.concat(
            F.lit("["), F.array_join(F.transform(c, lambda x: piece(x, et)), ""), F.lit("]")
        )
    if isinstance(dtype, T.MapType):
        kt, vt = dtype.keyType, dtype.valueType
        entries = F.array_sort(F.map_entries(c))
        return F.concat(
            F.lit("{"),
            F.array_join(
                F.transform(entries, lambda e: F.concat(piece(e["key"], kt), piece(e["value"], vt))),
                "",
            ),
            F.lit("}"),
        )
    if isinstance(dtype, T.StructType):
        parts = [piece(c[f.name], f.dataType) for f in dtype.fields]
        return F.concat(F.lit("("), *parts, F.lit(")")) if parts else F.lit("()")
    return c.cast("string")


def piece(c: Column, dtype: T.DataType) -> Column:
    """``<length>:<text>`` of a value, or ``~`` for NULL; never NULL itself."""
    text = value_text(c, dtype)
    return F.when(c.isNull(), F.lit(NULL_MARK)).otherwise(
        F.concat(F.length(text).cast("string"), F.lit(":"), text)
    )


def hash_columns(df: DataFrame, columns: Sequence[str]) -> Column:
    """SHA-256 hex over the named columns of ``df``, in the order given."""
    if not columns:
        raise ValueError("a row hash needs at least one column")
    types = {f.name.lower(): (f.name, f.dataType) for f in df.schema.fields}
    pieces = []
    for name in columns:
        if name.lower() not in types:
            raise ValueError(f"cannot hash unknown column {name!r}")
        real, dtype = types[name.lower()]
        pieces.append(piece(df[f"`{real}`"], dtype))
    return F.sha2(F.concat(*pieces), 256)


def with_row_hash(
    df: DataFrame, columns: Sequence[str] | None = None, name: str = "row_hash"
) -> DataFrame:
    """Add (or replace) column ``name`` hashing ``columns`` (default: all, in order)."""
    cols = list(columns) if columns else [c for c in df.columns if c.lower() != name.lower()]
    return df.withColumn(name, hash_columns(df, cols))
