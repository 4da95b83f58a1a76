"""tablesync: config-driven batch and streaming table loads on Spark.

A load reads a source (database table, parameterised SQL, table function or
files), filters and reshapes the rows, optionally keeps only the rows the
target does not hold yet (keys, row hashes, latest version per key) and writes
them.  Every step is a DataFrame transformation, so Catalyst plans the whole
load as one query: filters reach the scan, only needed target columns are
read, and the change detection is a single shuffle join.
"""

from tablesync.session import work_dir, new_run_dir

__all__ = ["work_dir", "new_run_dir"]
