"""Change detection: what does the source hold that the target does not?

All comparisons are exact and NULL-safe (NULL equals NULL), and every variant
ends in one left anti join:

* ``delta_by_key``: rows whose key columns occur in no target row.
* ``delta_by_row``: rows equal to no target row on every shared column.
* ``delta_by_hash``: rows whose (keys, supplied hash) pair the target lacks,
  against every target version or only the latest one per key.

Scale notes.  The target side is reduced to its distinct comparison columns
before the join; Spark does this as a partial (map-side) aggregation, so a
key repeated a billion times in the target ships once per map task.  NULL-safe
keys are rewritten as ``(coalesce(k, default), state)`` pairs with plain
equality, so the distinct and the join share one hash partitioning and the
join adds no second shuffle of the target.  No side is ever forced into a
broadcast: the target is the side that grows.  Skewed source keys are split
by adaptive execution's skew-join handling, which covers left anti joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.encoding import hash_columns, piece
from tablesync.functions.parsing import convert

_KEY = "__k"


def _default(dtype: T.DataType) -> Column | None:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.lit(0.0).cast(dtype)
    if isinstance(dtype, T.DecimalType):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, T.DateType):
        return F.lit("1970-01-01").cast("date")
    if isinstance(dtype, T.TimestampNTZType):
        return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, T.BinaryType):
        return F.lit(b"").cast("binary")
    return None


def _real(df: DataFrame, name: str) -> T.StructField:
    for f in df.schema.fields:
        if f.name.lower() == name.lower():
            return f
    raise ValueError(f"unknown column {name!r}; columns are {df.columns}")


def comparison_types(
    source: DataFrame, target: DataFrame, source_columns: Sequence[str], target_columns: Sequence[str]
) -> list[T.DataType]:
    """The type in which each pair of columns is compared: the target's.

    Timestamps with and without a zone meet as wall times of the session zone.
    """
    types = []
    for s, t in zip(source_columns, target_columns):
        mine, theirs = _real(source, s).dataType, _real(target, t).dataType
        zones = {type(mine), type(theirs)} == {T.TimestampType, T.TimestampNTZType}
        types.append(T.TimestampNTZType() if zones else theirs)
    return types


def null_safe_keys(df: DataFrame, columns: Sequence[str], types: Sequence[T.DataType] | None = None) -> list[Column]:
    """Plain-equality join keys that make NULL equal NULL.

    Each column, converted to its entry in ``types``, becomes ``coalesce(c, default)``
    plus its state: a value, NULL, or one that does not convert and so equals nothing
    in a table of that type.  Types without a simple default (arrays, maps, structs) are
    compared through the SHA-256 of their canonical text instead.  Zoned timestamps
    compare as instants.
    """
    keys: list[Column] = []
    for i, name in enumerate(columns):
        f = _real(df, name)
        raw = df[f"`{f.name}`"]
        dtype = types[i] if types else f.dataType
        c = raw if f.dataType == dtype else convert(raw, f.dataType, dtype.simpleString())
        state = F.when(raw.isNull(), 1).when(c.isNull(), 2).otherwise(0)
        if isinstance(dtype, T.TimestampType):
            c, dtype = F.unix_micros(c), T.LongType()
        default = _default(dtype)
        if default is None:
            c, default = F.sha2(piece(c, dtype), 256), F.lit("")
        keys += [F.coalesce(c, default), state]
    return keys


def anti_join(
    source: DataFrame,
    target: DataFrame,
    source_columns: Sequence[str],
    target_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Source rows whose columns equal (NULL-safe) those of no target row.

    Values are compared in the target's types, so text such as ``0042`` equals the
    number 42.  Every source row is kept or dropped on its own, so repeated source rows
    all survive, and a row appears at most once however many target rows
    share its values.
    """
    target_columns = list(target_columns or source_columns)
    if len(target_columns) != len(source_columns):
        raise ValueError("source and target comparison columns differ in number")
    types = comparison_types(source, target, source_columns, target_columns)
    src_keys = null_safe_keys(source, source_columns, types)
    tgt_keys = null_safe_keys(target, target_columns, types)
    names = [f"{_KEY}{i}" for i in range(len(src_keys))]
    left = source.select("*", *[k.alias(n) for k, n in zip(src_keys, names)])
    right = target.select(*[k.alias(n) for k, n in zip(tgt_keys, names)]).distinct()
    return left.join(right, on=names, how="left_anti").drop(*names)


def delta_by_key(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key columns occur in no target row (other columns ignored)."""
    if not keys:
        raise ValueError("delta_by_key needs at least one key column")
    return anti_join(source, target, keys)


def shared_columns(source: DataFrame, target: DataFrame, ignore: Sequence[str] = ()) -> list[str]:
    """Source columns (source spelling and order) that the target also has."""
    tgt = {c.lower() for c in target.columns}
    skip = {c.lower() for c in ignore}
    return [c for c in source.columns if c.lower() in tgt and c.lower() not in skip]


def delta_by_row(
    source: DataFrame, target: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Rows equal to no target row on every compared column.

    By default the compared columns are all the columns both sides share.
    """
    cols = list(columns) if columns else shared_columns(source, target)
    if not cols:
        raise ValueError("source and target share no column to compare")
    return anti_join(source, target, cols)


def target_fingerprints(
    target: DataFrame,
    keys: Sequence[str],
    hash_column: str | None = None,
    computed_name: str = "key_hash",
) -> DataFrame:
    """What a target holds for comparison: distinct keys plus a hash.

    A stored hash column is used as it is; without one, the hash is computed
    from the key columns.  Only these columns are read from the target.
    """
    key_cols = [_real(target, k).name for k in keys]
    if hash_column is not None:
        h = _real(target, hash_column).name
        return target.select(*[f"`{k}`" for k in key_cols], f"`{h}`").distinct()
    pairs = target.select(*[f"`{k}`" for k in key_cols]).distinct()
    return pairs.withColumn(computed_name, hash_columns(pairs, key_cols))


def parse_order(spec: str) -> list[tuple[str, bool, bool | None]]:
    """``col [asc|desc] [nulls first|last], ...`` as (column, descending, nulls_last)."""
    out = []
    for part in spec.split(","):
        words = part.split()
        if not words:
            continue
        name, rest = words[0], [w.lower() for w in words[1:]]
        desc = False
        nulls_last: bool | None = None
        i = 0
        while i < len(rest):
            w = rest[i]
            if w in ("asc", "desc"):
                desc = w == "desc"
                i += 1
            elif w == "nulls" and i + 1 < len(rest) and rest[i + 1] in ("first", "last"):
                nulls_last = rest[i + 1] == "last"
                i += 2
            else:
                raise ValueError(f"cannot read order {part!r}")
        out.append((name, desc, nulls_last))
    if not out:
        raise ValueError("empty order")
    return out


def order_columns(df: DataFrame, spec: str) -> list[Column]:
    """Sort columns for an order text; DESC puts NULLs last, ASC first (SQL default)."""
    cols = []
    for name, desc, nulls_last in parse_order(spec):
        c = df[f"`{_real(df, name).name}`"]
        if desc:
            cols.append(c.desc_nulls_first() if nulls_last is False else c.desc_nulls_last())
        else:
            cols.append(c.asc_nulls_last() if nulls_last else c.asc_nulls_first())
    return cols


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: str | Sequence[Column], tie_breakers: Sequence[Column] = ()
) -> DataFrame:
    """For each key (NULL keys form one group), the first row in ``order``.

    Planned as ``row_number() = 1``, which Spark turns into a partial
    window-group limit before the shuffle: each map task forwards only its
    own best row per key, so a hot key costs one row per task, not all of
    its versions.
    """
    from pyspark.sql import Window

    ordering = order_columns(df, order) if isinstance(order, str) else list(order)
    key_cols = [df[f"`{_real(df, k).name}`"] for k in keys]
    w = Window.partitionBy(*key_cols).orderBy(*ordering, *tie_breakers)
    rn = "__rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def delta_by_hash(
    source: DataFrame,
    target: DataFrame,
    hash_column: str,
    keys: Sequence[str] = (),
    order: str | None = None,
) -> DataFrame:
    """Supplied-hash delta.

    * keys and an order: compare with each key's latest target version; a key
      with no target row, or whose hash differs from the latest, is new.
    * keys, no order: new when the (keys, hash) pair occurs in no target row.
    * no keys: new when the hash occurs nowhere in the target.
    """
    src_hash = _real(source, hash_column).name
    tgt_hash = _real(target, hash_column).name
    keys = list(keys)
    if order is not None and order.strip():
        if not keys:
            raise ValueError("an order needs key columns")
        tgt_keys = [_real(target, k).name for k in keys]
        ordering = order_columns(target, order)
        latest = latest_per_key(
            target.select(*[f"`{c}`" for c in dict.fromkeys(tgt_keys + [tgt_hash] + _order_names(target, order))]),
            tgt_keys,
            ordering,
            [target[f"`{tgt_hash}`"].asc_nulls_last()],
        ).select(*[f"`{c}`" for c in tgt_keys], f"`{tgt_hash}`")
        return anti_join(source, latest, keys + [src_hash], tgt_keys + [tgt_hash])
    if keys:
        tgt_keys = [_real(target, k).name for k in keys]
        return anti_join(source, target, keys + [src_hash], tgt_keys + [tgt_hash])
    return anti_join(source, target, [src_hash], [tgt_hash])


def changes_step_by_step(rows: DataFrame, latest: DataFrame, key: str, hash_column: str, step: str) -> DataFrame:
    """The ``rows`` that differ from their key's latest version, if ``step`` after ``step`` is loaded.

    ``latest`` holds one row for each key.  All rows of a step are compared with what the
    key had before it, and the smallest of the new hashes (NULL last) is what the next
    step meets.  So the two smallest hashes of each key and step decide everything, and
    one pass serves all steps: what a hot key costs grows with its steps, not its rows.
    """
    from pyspark.sql import Window

    order = [F.col(hash_column).isNull(), F.col(hash_column)]
    hashes = rows.select(key, step, hash_column).distinct()
    place = F.row_number().over(Window.partitionBy(key, step).orderBy(*order))
    two = hashes.withColumn("place", place).where("place <= 2")
    per_step = two.groupBy(key, step).agg(F.array_sort(F.collect_list(F.struct("place", F.col(hash_column).alias("hash")))).alias("two"))
    steps = per_step.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(F.col(step).alias("step"), F.col("two.hash").alias("hashes")))).alias("steps"))
    held = latest.select(F.col(key).alias("held_key"), F.col(hash_column).alias("hash"), F.lit(True).alias("held"))
    met = steps.join(held, F.col(key).eqNullSafe(F.col("held_key")), "left").withColumn(
        "met",
        F.expr(
            """aggregate(
                 steps,
                 struct(coalesce(held, false) as held, hash, slice(transform(steps, s -> struct(s.step, false as held, hash)), 1, 0) as met),
                 (state, s) -> struct(
                   true as held,
                   if(exists(s.hashes, h -> not (state.held and h <=> state.hash)),
                      filter(s.hashes, h -> not (state.held and h <=> state.hash))[0], state.hash) as hash,
                   concat(state.met, array(struct(s.step, state.held, state.hash))) as met)
               ).met"""
        ),
    )
    met = met.select(F.col(key).alias("met_key"), F.explode("met").alias("met"))
    same_step = F.col(key).eqNullSafe(F.col("met_key")) & (F.col(step) == F.col("met.step"))
    differs = ~(F.col("met.held") & F.col(hash_column).eqNullSafe(F.col("met.hash")))
    return rows.join(met, same_step).where(differs).select(*rows.columns)


def _order_names(df: DataFrame, order: str) -> list[str]:
    return [_real(df, name).name for name, _, _ in parse_order(order)]
