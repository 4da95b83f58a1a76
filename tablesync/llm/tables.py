"""Helpers that the corpus operators share: saved steps and hashed count tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.session import new_run_dir

#: Entries in each block of a count table that is summed on its own.
BLOCK = 1 << 13


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, so that a lost executor costs no earlier step."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame, *others: str) -> DataFrame:
    """Only the named columns, so that extra ones with any name can't clash."""
    return docs.select("doc_id", *others, "text")


def row_mark(text: str) -> Column:
    """A number for a row's text, so that steps which pass ids on can tell rows by it; never null."""
    return F.xxhash64(text, F.col(text).isNull())


def numbered_copies(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` with ``copy``: 0, 1, 2 and so on among rows that are equal in ``keys``, nulls included.

    The order among them depends on content alone.  Only rows that have copies
    move; all others get 0 where they are.
    """
    mark = F.xxhash64(*keys)
    repeated = df.select(mark.alias("mark")).groupBy("mark").count().where("count > 1").select("mark")
    repeated = saved(repeated, "repeated-rows")
    if not repeated.take(1):
        return df.withColumn("copy", F.lit(0))
    order = Window.partitionBy(*keys).orderBy(F.to_json(F.struct(*df.columns)))
    once = df.join(repeated, mark == F.col("mark"), "left_anti").withColumn("copy", F.lit(0))
    more = df.join(repeated, mark == F.col("mark"), "left_semi").withColumn("copy", F.row_number().over(order) - 1)
    return once.unionByName(more)


def hashed_sample(df: DataFrame, rows: int, group: str | None = None) -> DataFrame:
    """At most ``rows`` rows of ``df``: those with the smallest hashes of ``doc_id``.

    With ``group``, that column's values (the ``rows`` most frequent ones) share the
    rows evenly, and what a rare value leaves goes to the others.

    Hashes alone are ranked first, so that only the texts of chosen rows move.
    """
    columns, mark, kind = df.columns, F.xxhash64("doc_id"), "long"
    if group:
        sizes = df.groupBy(group).agg(F.count("*").alias("group_size")).orderBy(F.desc("group_size"), group).limit(rows)
        df = df.join(F.broadcast(sizes), group)
        # The rank that a row's hash has within its group on average.
        mark, kind = (mark / F.lit(2.0**64) + 0.5) * F.col("group_size"), "double"
    last = df.select(mark.alias("mark")).orderBy("mark").limit(rows).agg(F.max("mark")).first()[0]
    return df.where(mark <= F.lit(last).cast(kind)).orderBy(mark, "doc_id").limit(rows).select(columns)


def hashed_counts(
    df: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], cells: int
) -> np.ndarray:
    """The sum of the tables of ``cells`` counts that ``count`` yields in each task.

    The tables travel in blocks, each summed in a task of its own; only the sum,
    whose size doesn't depend on the data, reaches the driver.
    """

    def blocks(batches):
        table = np.zeros(cells, np.int64)
        for part in count(batches):
            table += part
        parts = [table[i : i + BLOCK] for i in range(0, cells, BLOCK)]
        filled = [i for i, p in enumerate(parts) if p.any()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(filled, pa.int32()), pa.array([parts[i].tobytes() for i in filled], pa.binary())],
            ["block", "counts"],
        )

    def summed(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([v.tobytes() for v in sums.values()], pa.binary())],
            ["block", "counts"],
        )

    schema = "block int, counts binary"
    spread = df.mapInArrow(blocks, schema).repartition(F.col("block"))
    out = np.zeros(cells, np.int64)
    for block, counts in spread.mapInArrow(summed, schema).collect():
        part = np.frombuffer(bytes(counts), np.int64)
        out[block * BLOCK : block * BLOCK + len(part)] = part
    return out
