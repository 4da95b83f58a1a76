"""Documents that hold benchmark items, also with their passages reordered.

Greedy string tiling: runs of ``seed`` words that a document shares with an item
lead to candidates.  For each, the longest common passages are marked one after
another, never over a marked word, until none of ``seed`` words is left; lengths
are found by hashing runs and comparing hashes.  The share of the item's words
that are marked decides.

Words are compared in lower case without punctuation.  Items shorter than
``seed`` words take no part, nor do null texts.  Equal items count once each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.tables import read_table, row_mark
from tablesync.llm.words import ALPHANUMERIC, Words, pieces, runs, whole_runs

SEED = 5
COVERAGE = 0.5
#: Items compared in one pass over the documents; further items take further passes.
ITEMS_AT_ONCE = 20_000


def tiles(text: np.ndarray, item: np.ndarray, seed: int) -> list[tuple[int, int, int]]:
    """Longest common passages (start in text, start in item, length) that don't overlap, longest first."""
    free_text, free_item = np.ones(len(text), bool), np.ones(len(item), bool)
    out = []

    def common(length: int) -> list[tuple[int, int]]:
        if length > min(len(text), len(item)):
            return []
        open_item = np.flatnonzero(np.lib.stride_tricks.sliding_window_view(free_item, length).all(axis=1))
        open_text = np.flatnonzero(np.lib.stride_tricks.sliding_window_view(free_text, length).all(axis=1))
        theirs = runs(item, length)[open_item]
        ours = runs(text, length)[open_text]
        order = np.argsort(theirs, kind="stable")
        at = np.searchsorted(theirs[order], ours)
        hit = at < len(theirs)
        hit[hit] = theirs[order][at[hit]] == ours[hit]
        low = at[hit]
        high = np.searchsorted(theirs[order], ours[hit], "right")
        return [(int(a), int(open_item[order[k]])) for a, i, j in zip(open_text[hit], low, high) for k in range(i, j)]

    while True:
        low, high, best = seed, int(free_item.sum()), common(seed)
        if not best:
            return out
        while low < high:
            middle = (low + high + 1) // 2
            if found := common(middle):
                low, best = middle, found
            else:
                high = middle - 1
        for a, b in best:
            if free_text[a : a + low].all() and free_item[b : b + low].all():
                free_text[a : a + low] = free_item[b : b + low] = False
                out.append((a, b, low))


def _blocks(benchmark: DataFrame, size: int):
    """The items in blocks of at most ``size``, in ascending order."""
    after = ()
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    while True:
        left = items
        if after:
            same = (F.col("item_id") == after.item_id) & (F.col("text") > after.text)
            left = items.where((F.col("item_id") > after.item_id) | same)
        block = left.orderBy("item_id", "text").limit(size).collect()
        if block:
            yield block
        if len(block) < size:
            return
        after = block[-1]


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, seed: int = SEED, at_once: int = ITEMS_AT_ONCE
) -> DataFrame:
    """``doc_id, item_id, coverage``: documents that cover at least this share of an item."""
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, coverage double"
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    out = spark.createDataFrame([], schema)
    for block in _blocks(benchmark, at_once):
        words = Words(pa.array([r.text for r in block]), ALPHANUMERIC, True)
        hashes = words.hashes()
        at = whole_runs(words.first, seed)
        seeds = runs(hashes, seed)[at] if len(at) else np.empty(0, np.uint64)
        order = np.argsort(seeds, kind="stable")
        sent = spark.sparkContext.broadcast(
            (seeds[order], words.owner()[at][order], hashes, words.first, [r.item_id for r in block])
        )

        def found(batches, sent=sent):
            seeds, owners, items, first, ids = sent.value
            for piece in pieces(batches):
                words = Words(piece.column("text"), ALPHANUMERIC, True)
                at = whole_runs(words.first, seed)
                if not len(at) or not len(seeds):
                    continue
                hashes = words.hashes()
                own = runs(hashes, seed)[at]
                low = np.minimum(np.searchsorted(seeds, own), len(seeds) - 1)
                hit = np.flatnonzero(seeds[low] == own)
                if not len(hit):
                    continue
                high = np.searchsorted(seeds, own[hit], "right")
                sizes = high - low[hit]
                entry = np.repeat(low[hit] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                text = np.repeat(words.owner()[at[hit]], sizes)
                pairs = np.unique(np.stack([text, owners[entry]]), axis=1)
                rows = []
                doc_ids = piece.column("doc_id")
                for i, j in pairs.T.tolist():
                    item = items[first[j] : first[j + 1]]
                    marked = tiles(hashes[words.first[i] : words.first[i + 1]], item, seed)
                    share = sum(k for _, _, k in marked) / len(item)
                    if share >= coverage:
                        rows.append((doc_ids[i].as_py(), ids[j], share))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.float64()))],
                        ["doc_id", "item_id", "coverage"],
                    )

        out = out.union(docs.mapInArrow(found, schema))
    return out


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item.

    Each row is judged by its own text, so missing and repeated ids make no difference.
    """
    marked = docs.select(F.struct(*docs.columns).alias("doc"), row_mark("text").alias("doc_id"), "text")
    hits = benchmark_hits(marked, benchmark).select("doc_id").distinct()
    return marked.join(hits, "doc_id", "left_anti").select("doc.*")


def contaminated_documents(spark, folder: str) -> DataFrame:
    """Every document and benchmark item of which it holds at least half."""
    return benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
