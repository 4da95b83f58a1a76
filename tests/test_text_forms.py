"""Text forms used by the row hash and the typed feed load, against plain Python."""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib
import math
import random
import re
import struct

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.encoding import value_text
from tablesync.plans import feed, star
from tablesync.sinks import Target
from tablesync.sources.readers import Source
from tablesync.sources.warehouse import warehouse_options


def java_double_text(x: float) -> str:
    """Shortest round-trip decimal; plain for 1e-3 <= |x| < 1e7, else d.dddE<exp>."""
    if x == 0:
        return "-0.0" if str(x).startswith("-") else "0.0"
    r = repr(x)
    d = decimal.Decimal(r)
    sign = "-" if d < 0 else ""
    d = abs(d)
    if decimal.Decimal("0.001") <= d < decimal.Decimal("10000000"):
        text = format(d, "f")
        if "." not in text:
            text += ".0"
        return sign + text
    digits = d.as_tuple().digits
    exp = d.adjusted()
    mant = "".join(map(str, digits)).rstrip("0") or "0"
    body = mant[0] + "." + (mant[1:] or "0")
    return f"{sign}{body}E{exp}"


def _piece(v) -> str:
    return "~" if v is None else f"{len(v)}:{v}"


def test_lineitem_hash_matches_python(spark, sf):
    rows = star.lineitem_hash(spark, sf).collect()
    for r in rows:
        texts = []
        for name in r.__fields__[:-1]:
            v = r[name]
            if v is None:
                texts.append(None)
            elif isinstance(v, float):
                texts.append(java_double_text(v))
            elif isinstance(v, dt.datetime):
                texts.append(v.strftime("%Y-%m-%d %H:%M:%S.%f"))
            else:
                texts.append(str(v))
        expected = hashlib.sha256("".join(_piece(t) for t in texts).encode()).hexdigest()
        assert r.row_hash == expected, r


AMOUNT = re.compile(r"^[ \t\n\x0b\f\r]*(-?[0-9]{1,8}(\.[0-9]+)?)[ \t\n\x0b\f\r]*$")
STAMP = re.compile(r"^([0-9]{4})/([0-9]{2})/([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$")
DAY = re.compile(r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$")


def _amount(v):
    m = AMOUNT.match(v) if v is not None else None
    if not m:
        return None
    q = decimal.Decimal(m.group(1)).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return q if abs(q) < decimal.Decimal("100000000") else None


def _stamp(v):
    m = STAMP.match(v) if v is not None else None
    if not m:
        return None
    try:
        return dt.datetime(*map(int, m.groups()), tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def _day(v):
    m = DAY.match(v) if v is not None else None
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None


def test_typed_feed_and_losses_match_python(spark, sf):
    source = spark.read.parquet(f"{sf}/employee_feed.parquet").collect()
    expected = []
    lost = []
    for r in source:
        conv = {
            "valuecol": _amount(r.valuecol),
            "src_timestamp": _stamp(r.src_timestamp),
            "src_date": _day(r.src_date),
            "extract_date": dt.date.fromisoformat(r.extract_date),
        }
        expected.append((r.keycol, conv["valuecol"], conv["src_timestamp"], conv["src_date"],
                         conv["extract_date"], r.row_hash, "task-0001"))
        for col, value in conv.items():
            if r[col] is not None and value is None:
                lost.append((r.keycol, r.extract_date, r.row_hash, col, r[col]))
    got = []
    for r in feed.typed_load(spark, sf).collect():
        ts = r.event_ts.astimezone(dt.timezone.utc) if r.event_ts else None
        got.append((r.account_key, r.amount, ts, r.business_date, r.extract_date, r.row_hash, r.run_id))
    assert sorted(got, key=str) == sorted(expected, key=str)
    got_lost = [tuple(r) for r in feed.typed_losses(spark, sf).collect()]
    assert sorted(got_lost, key=str) == sorted(lost, key=str)


def test_doubles_have_their_shortest_text(spark):
    rng = random.Random(4)
    values = [2e23, 1e23, 5e-324, 2.5e-323, 1e22, 0.0, -0.0, 1.5e7, 123456.789, 1e-3, -8.41e21, 1.7976931348623157e308]
    values += [rng.randint(1, 999) * 10.0 ** rng.randint(-30, 30) for _ in range(5000)]
    values += [struct.unpack("d", struct.pack("Q", rng.getrandbits(64)))[0] for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values if math.isfinite(v)], "d double")
    for r in df.select("d", value_text(F.col("d"), T.DoubleType()).alias("text")).collect():
        # Two decimals of that length may read back; either will do.
        assert float(r.text) == r.d and len(r.text) == len(java_double_text(r.d)) and r.text[:3] == java_double_text(r.d)[:3]


def test_cloud_warehouse_options():
    place = {"database": "RAW", "schema": "HR", "warehouse": "LOAD_WH"}
    for end in (Source(format="snowflake", table="EMP", options={"sfURL": "x.example"}, **place), Target(format="snowflake", table="EMP", options={"sfURL": "x.example"}, **place)):
        assert warehouse_options(end) == {"sfURL": "x.example", "sfDatabase": "RAW", "sfSchema": "HR", "sfWarehouse": "LOAD_WH"}
