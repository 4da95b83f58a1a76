"""What a growing target holds, kept in a bucketed table that every load extends.

The table has one row for each distinct combination of the compared columns and is
bucketed by their hash.  A later load sends only its own rows to these buckets, so it
neither reads the target again nor shuffles what the target holds.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.encoding import hash_columns
from tablesync.sinks import Target, write
from tablesync.sinks.runs import shown_runs

MARK = "fingerprint"


@dataclass(frozen=True)
class FingerprintStore:
    """The fingerprints in the catalog table ``table``; ``added_in`` names the load that brought each."""

    table: str
    keys: tuple[str, ...]
    buckets: int = 64

    def add(self, rows: DataFrame, load: str | None) -> None:
        """Add what ``rows`` hold and the store lacks."""
        pairs = rows.select(*self.keys).distinct()
        marked = pairs.select(*self.keys, F.lit(load).cast("string").alias("added_in"), hash_columns(pairs, self.keys).alias(MARK))
        if rows.sparkSession.catalog.tableExists(self.table):
            marked = marked.join(self.read(rows.sparkSession).select(MARK), MARK, "left_anti").select(marked.columns)
        # One file for each bucket and load.
        spread = marked.repartition(self.buckets, MARK)
        spread.write.mode("append").format("parquet").bucketBy(self.buckets, MARK).saveAsTable(self.table)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.table)

    def missing(self, rows: DataFrame) -> DataFrame:
        """The ``rows`` whose compared values the store lacks; NULL equals NULL."""
        marked = rows.withColumn(MARK, hash_columns(rows, self.keys))
        return marked.join(self.read(rows.sparkSession).select(MARK), MARK, "left_anti").select(rows.columns)

    def load(self, rows: DataFrame, target: Target, name: str) -> None:
        """Append the missing ``rows`` to a target that shows whole runs, then remember them.

        A load stopped between the two steps is finished when it runs again.
        """
        spark = rows.sparkSession
        if not (target.by_run and target.path):
            raise ValueError("the store needs a file target that shows whole runs")
        if name not in shown_runs(spark, target.path):
            write(self.missing(rows), target, run=name)
        self.add(spark.read.format(target.format).load(f"{target.path}/{shown_runs(spark, target.path)[name]}"), name)


def new_store(rows: DataFrame, keys: tuple[str, ...], buckets: int = 64) -> FingerprintStore:
    """A store that starts with what ``rows`` hold."""
    store = FingerprintStore(f"fingerprints_{uuid.uuid4().hex}", keys, buckets)
    store.add(rows, None)
    return store
