"""Removal of passages that an earlier document already holds.

A window is ``length`` consecutive words of one document.  A word goes when a
window over it also starts in a document with a smaller id.

1. Each task sketches its windows; the sketches are merged block by block into
   a count-min table, which never counts too low.  Only one bit for each cell,
   "two or more", is sent on.
2. Windows whose every cell has that bit are grouped exactly, by 96-bit
   fingerprints.  Windows that occur once by the sketch can't repeat, so none is lost.
   What a task finds repeated among its own texts needs no group: of each window only
   the smallest id there goes on, so a very common passage sends few rows.

The table has about four cells for each word, up to ``max_cells``.  Beyond that
more windows reach the exact step, and the result stays the same.

Texts that are null or shorter than a window keep all their words.  Equal
texts: the one with the smallest id stays whole.  Rows with one id count as one
document.  Texts without an id keep all their words and take none from others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync.llm.tables import read_table, saved
from tablesync.llm.words import Words, mix, pieces, runs, whole_runs

WINDOW = 13
_BLOCK = 1 << 16
_ROWS = 2
#: Windows that a task compares with each other at once.
_COMPARED = 1 << 21


def _windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows and the first half of their fingerprints."""
    at = whole_runs(words.first, length)
    return at, runs(words.hashes(), length)[at] if len(at) else np.empty(0, np.uint64)


def _cells(prints: np.ndarray, width: int) -> list[np.ndarray]:
    """A cell in each row of the sketch."""
    mask = np.uint64(width - 1)
    return [(prints & mask), ((prints >> np.uint64(32)) & mask) + np.uint64(width)]


def _packed(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Steps between sorted cells as bytes, each 255 carrying on to the next byte, and where each step's bytes end."""
    ends = np.cumsum(steps // 255 + 1)
    data = np.full(int(ends[-1]) if len(ends) else 0, 255, np.uint8)
    data[ends - 1] = steps % 255
    return data, ends


def _unpacked(data: np.ndarray) -> np.ndarray:
    """The sorted cells whose steps :func:`_packed` wrote."""
    return np.cumsum(data, dtype=np.int64)[data != 255]


def repeated_cells(docs: DataFrame, length: int = WINDOW, max_cells: int = 1 << 31) -> tuple[np.ndarray, int]:
    """A bit for each cell of the merged sketch, set if it counts two windows or more, and the row width."""
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    width = 1 << 16
    while width < size // 3 and 2 * width * _ROWS <= max_cells:
        width *= 2

    def sketch(batches):
        found: list[np.ndarray] = []
        held = 0

        def emit():
            cells = np.concatenate(found)
            found.clear()
            cells.sort()
            block = (cells >> np.uint64(16)).astype(np.int32)
            cut = np.flatnonzero(np.diff(block, prepend=np.int32(-1)))
            low = (cells & np.uint64(_BLOCK - 1)).astype(np.int32)
            del cells
            steps = np.diff(low, prepend=np.int32(0))
            steps[cut] = low[cut]
            data, ends = _packed(steps)
            offsets = np.append(np.append(0, ends)[cut], len(data)).astype(np.int32)
            packed = pa.BinaryArray.from_buffers(
                pa.binary(), len(cut), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes())]
            )
            return pa.RecordBatch.from_arrays([pa.array(block[cut]), packed], ["block", "cells"])

        for piece in pieces(batches):
            _, prints = _windows(Words(piece.column("text")), length)
            if len(prints):
                found += _cells(prints, width)
                held += _ROWS * len(prints)
            if held > 1 << 24:
                yield emit()
                found, held = [], 0
        if held:
            yield emit()

    def merged(batches):
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
                n = np.bincount(_unpacked(np.frombuffer(cells.as_buffer(), np.uint8)), minlength=_BLOCK)
                table = counts.setdefault(block, np.zeros(_BLOCK, np.uint8))
                np.minimum(table + n, 2, out=table, casting="unsafe")
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(list(counts), pa.int32()),
                pa.array([np.packbits(t == 2, bitorder="little").tobytes() for t in counts.values()], pa.binary()),
            ],
            ["block", "cells"],
        )

    schema = "block int, cells binary"
    bits = np.zeros(_ROWS * width // 8, np.uint8)
    spread = docs.select("text").mapInArrow(sketch, schema).repartition(F.col("block"))
    for block, cells in spread.mapInArrow(merged, schema).toLocalIterator():
        bits[block * _BLOCK // 8 : (block + 1) * _BLOCK // 8] = np.frombuffer(bytes(cells), np.uint8)
    return bits, width


def _compared(a: np.ndarray, b: np.ndarray, doc_id: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Windows with fingerprint ``a, b`` as rows, after a comparison with each other.

    ``known`` is 0 for a window whose smallest id here is its own.  All others are
    repeats; a row stands for ``known`` consecutive ones and is dealt by document.
    """
    order = np.lexsort((doc_id, b, a))
    x, y, ids = a[order], b[order], doc_id[order]
    new = np.append(True, (x[1:] != x[:-1]) | (y[1:] != y[:-1]))
    later = np.empty(len(a), bool)
    later[order] = ids > ids[new][np.cumsum(new) - 1]
    follows = later[1:] & later[:-1] & (doc_id[1:] == doc_id[:-1]) & (at[1:] == at[:-1] + 1)
    head = np.flatnonzero(np.append(True, ~follows))
    known = np.where(later[head], np.diff(head, append=len(a)), 0).astype(np.int32)
    a, doc_id = a[head], doc_id[head]
    a = np.where(known > 0, a ^ mix(doc_id.view(np.uint64)), a)
    return pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (a.view(np.int64), b[head].view(np.int32), doc_id, at[head], known)],
        ["a", "b", "doc_id", "at", "known"],
    )


def repeated_stretches(docs: DataFrame, length: int = WINDOW, max_cells: int = 1 << 31) -> DataFrame:
    """``doc_id, stretches``: from which word to before which one windows lie that a smaller id holds too; they may overlap."""
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null")
    bits, width = repeated_cells(docs, length, max_cells)
    # Few cells repeat, so the table travels and lies on disk compressed.
    sent = spark.sparkContext.broadcast(pa.compress(bits, codec="zstd", asbytes=True))
    table_bytes = len(bits)

    def suspects(batches):
        table = np.frombuffer(pa.decompress(sent.value, table_bytes, codec="zstd", asbytes=True), np.uint8)
        found: list[tuple[np.ndarray, ...]] = []
        held = 0
        for piece in pieces(batches):
            words = Words(piece.column("text"))
            at, prints = _windows(words, length)
            if not len(at):
                continue
            keep = np.ones(len(at), bool)
            for cells in _cells(prints, width):
                keep &= (table[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1
            at, prints = at[keep], prints[keep]
            if not len(at):
                continue
            other = runs(words.hashes(1), length)[at]
            owner = words.owner()[at]
            ids = piece.column("doc_id").to_numpy()[owner]
            found.append((prints, (other >> np.uint64(32)).astype(np.uint32), ids, (at - words.first[owner]).astype(np.int32)))
            held += len(at)
            if held > _COMPARED:
                yield _compared(*map(np.concatenate, zip(*found)))
                found, held = [], 0
        if held:
            yield _compared(*map(np.concatenate, zip(*found)))

    found = docs.select("doc_id", "text").mapInArrow(suspects, "a long, b int, doc_id long, at int, known int")
    first = F.min("doc_id").over(Window.partitionBy("a", "b"))
    later = found.withColumn("first", first).where("known > 0 or doc_id > first")
    end = F.col("at") + F.greatest("known", F.lit(1)) + F.lit(length - 1)
    stretches = F.collect_list(F.struct("at", end.alias("end"))).alias("stretches")
    return saved(later.groupBy("doc_id").agg(stretches), "repeated-stretches")


def without_repeats(docs: DataFrame, length: int = WINDOW, max_cells: int = 1 << 31) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: each document's remaining words, joined by single spaces."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    stretches = repeated_stretches(docs, length, max_cells)

    def cleaned(batches):
        for piece in pieces(batches):
            words = Words(piece.column("text"))
            change = np.zeros(len(words) + 1, np.int32)
            lists = piece.column("stretches")
            text_at = np.repeat(words.first[:-1], pc.fill_null(pc.list_value_length(lists), 0))
            for side, step in zip(lists.flatten().flatten(), (1, -1)):
                np.add.at(change, text_at + side.to_numpy(zero_copy_only=False), step)
            gone = np.cumsum(change[:-1]) > 0
            removed = np.add.reduceat(np.append(gone, False), words.first[:-1]) * (words.counts > 0)
            kept = []
            data = words.data.tobytes()
            for i, (a, b) in enumerate(zip(words.first, words.first[1:])):
                if removed[i]:
                    left = np.flatnonzero(~gone[a:b]) + a
                    kept.append(b" ".join(data[s:e] for s, e in zip(words.start[left].tolist(), words.end[left].tolist())))
                else:
                    kept.append(b" ".join(data[words.at[i] : words.at[i + 1]].split()))
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id"),
                    pa.array(words.counts.astype(np.int64)),
                    pa.array(removed.astype(np.int64)),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    joined = docs.join(stretches, "doc_id", "left")
    return joined.mapInArrow(cleaned, "doc_id long, n_words long, n_removed long, kept string")


def repeated_passages_removed(spark, folder: str) -> DataFrame:
    """For each document, how many words repeated passages take and a digest of what stays."""
    out = without_repeats(read_table(spark, folder, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
