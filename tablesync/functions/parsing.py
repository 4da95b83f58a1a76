"""Strict conversions from delivered text to typed values.

A value that does not convert becomes NULL (or, in strict mode, fails the
job); it is never guessed.  Date and time patterns made of digit fields
(``yyyy/MM/dd HH:mm:ss``, ``dd/MM/yyyy``) are checked against the whole text
first, so ``2024-06-01`` does not pass as ``dd/MM/yyyy`` and ``31/02/2024`` is
not rolled over into March.  All of it is built-in Spark expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FIELD_LETTERS = "yMdHmsS"
_SPACE = r"[ \t\n\x0B\f\r]*"


def _pattern_fields(fmt: str) -> list[tuple[str, int]] | None:
    """Split a pattern into (letter, width) fields and ('', literal) parts.

    Returns None when the pattern uses anything but numeric fields and
    literal punctuation, in which case Spark's own parser decides.
    """
    out: list[tuple[str, int]] = []
    i = 0
    while i < len(fmt):
        ch = fmt[i]
        if ch.isalpha():
            if ch not in _FIELD_LETTERS:
                return None
            j = i
            while j < len(fmt) and fmt[j] == ch:
                j += 1
            out.append((ch, j - i))
            i = j
        elif ch == "'":
            return None
        else:
            out.append(("", ord(ch)))
            i += 1
    return out


def pattern_regex(fmt: str) -> str | None:
    """Anchored regex for a numeric date/time pattern, one group per field."""
    fields = _pattern_fields(fmt)
    if fields is None:
        return None
    parts = []
    for letter, width in fields:
        if letter:
            parts.append(f"([0-9]{{{width}}})")
        else:
            parts.append(re.escape(chr(width)))
    return r"\A" + "".join(parts) + r"\z"


def _field(c: Column, fields: list[tuple[str, int]], letter: str, default: int) -> Column:
    """The number at a field's place in text that has the pattern's form, whose fields have fixed widths."""
    at = 1
    for field_letter, width in fields:
        if field_letter == letter:
            return F.substring(c, at, width).try_cast("int")
        at += width if field_letter else 1
    return F.lit(default)


def parse_datetime(c: Column, fmt: str, kind: str) -> Column:
    """Parse text ``c`` with pattern ``fmt`` into ``kind``.

    ``kind`` is ``date``, ``timestamp_ntz`` (wall time, no zone) or
    ``timestamp`` (the wall time read as UTC).  Text that does not match the
    whole pattern or names no real date or time gives NULL.
    """
    kind = kind.lower()
    regex = pattern_regex(fmt)
    if regex is None:
        parsed = F.try_to_timestamp(c, F.lit(fmt))
        if kind == "date":
            return parsed.cast("date")
        if kind == "timestamp_ntz":
            return parsed.cast("timestamp_ntz")
        return parsed
    fields = _pattern_fields(fmt)
    assert fields is not None
    ok = c.rlike(regex)
    if kind == "date":
        return F.when(ok, F.try_to_date(c, fmt))
    year = _field(c, fields, "y", 1970)
    month = _field(c, fields, "M", 1)
    day = _field(c, fields, "d", 1)
    hour = _field(c, fields, "H", 0)
    minute = _field(c, fields, "m", 0)
    second = _field(c, fields, "s", 0).cast("decimal(8,6)")
    frac_width = next((w for letter, w in fields if letter == "S"), 0)
    if frac_width:
        frac = _field(c, fields, "S", 0).cast("decimal(8,6)") / F.lit(10**frac_width)
        second = (second + frac).cast("decimal(8,6)")
    if kind == "timestamp_ntz":
        value = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    else:
        value = F.try_make_timestamp(year, month, day, hour, minute, second, F.lit("UTC"))
    return F.when(ok & (second < 60), value)


def parse_integer(c: Column, dtype: T.DataType) -> Column:
    """Optional sign and digits, surrounding white space ignored, in range."""
    digits = F.regexp_extract(c, rf"^{_SPACE}([+-]?[0-9]+){_SPACE}$", 1)
    return F.when(digits != "", digits.try_cast(dtype))


def parse_decimal(c: Column, dtype: T.DecimalType) -> Column:
    """Plain decimal text (optional minus, digits, optional fraction).

    At most ``precision - scale`` integer digits; extra fraction digits are
    rounded half up to the scale.
    """
    int_digits = max(dtype.precision - dtype.scale, 1)
    text = F.regexp_extract(c, rf"^{_SPACE}(-?[0-9]{{1,{int_digits}}}(\.[0-9]+)?){_SPACE}$", 1)
    return F.when(text != "", text.try_cast(dtype))


def parse_fractional(c: Column, dtype: T.DataType) -> Column:
    """Decimal or scientific text, surrounding white space ignored."""
    text = F.regexp_extract(
        c, rf"^{_SPACE}([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?){_SPACE}$", 1
    )
    return F.when(text != "", text.try_cast(dtype))


def parse_timestamp(c: Column, dtype: T.DataType) -> Column:
    """ISO text of a day, or of a day and time with up to six fraction digits, as a wall time of the session zone."""
    ok = c.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\z")
    return F.when(ok, c.try_cast(dtype))


def convert(c: Column, source: T.DataType, target: str, fmt: str | None = None) -> Column:
    """Convert a column to the Spark type named ``target`` without failing.

    Text goes through the strict parsers above; other types use ``try_cast``.
    """
    dtype = T._parse_datatype_string(target)
    if isinstance(source, T.StringType):
        if isinstance(dtype, T.DateType):
            return parse_datetime(c, fmt or "yyyy-MM-dd", "date")
        if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
            kind = "timestamp" if isinstance(dtype, T.TimestampType) else "timestamp_ntz"
            return parse_datetime(c, fmt, kind) if fmt else parse_timestamp(c, dtype)
        if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            return parse_integer(c, dtype)
        if isinstance(dtype, T.DecimalType):
            return parse_decimal(c, dtype)
        if isinstance(dtype, (T.FloatType, T.DoubleType)):
            return parse_fractional(c, dtype)
    if source == dtype:
        return c
    return c.try_cast(dtype)
