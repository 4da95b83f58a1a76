"""Quality of texts by gradient-boosted trees over statistics of each document.

``statistics`` describes a text by its length and its mix of letters, signs, words and
lines.  ``fit`` grows trees on histograms of these numbers, each tree on the error that
the earlier ones leave.  All trees have the same shape and lie in flat arrays, so numpy
takes every text of a batch down a level at a time.

Trees are fitted on at most ``fit_rows`` labelled documents, those with the smallest
hashes of ids; a fifth of them only tells how many trees to keep.  All documents are
scored, over their whole texts.

A null text counts as an empty one; both get a score like any other.  Without labelled
documents every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.tables import hashed_sample, read_table
from tablesync.llm.words import Words, mix, pieces, runs, whole_runs

FIT_ROWS = 20_000
DEPTH = 4
MAX_TREES = 150
BINS = 64
RATE = 0.15
#: Added to the weight of each leaf, so that few rows move it little.
CALM = 5.0

_IN_LINE = np.ones(256, bool)
_IN_LINE[0x0A] = False


def _bytes(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


_KINDS = {
    "upper": _bytes((0x41, 0x5A)),
    "digits": _bytes((0x30, 0x39)),
    "signs": _bytes((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E)),
    "controls": _bytes((0x00, 0x08), (0x0E, 0x1F), (0x7F, 0x7F)),
    "beyond_ascii": _bytes((0x80, 0xFF)),
}


def _distinct_share(words: Words) -> np.ndarray:
    """Distinct entries by all entries of each text."""
    owner = words.owner()
    _, at = np.unique(mix(words.hashes() + owner.astype(np.uint64)), return_index=True)
    return np.bincount(owner[at], minlength=len(words.counts)) / np.maximum(words.counts, 1)


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of numbers for each text."""
    words, lines = Words(texts), Words(texts, _IN_LINE)
    size, count = np.diff(words.at), words.counts
    some, many = np.maximum(size, 1), np.maximum(count, 1)

    def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(values, dtype=np.float64))
        return total[first[1:]] - total[first[:-1]]

    columns = [np.log1p(size), np.log1p(count), np.log1p(lines.counts)]
    columns += [per_text(kind[words.data], words.at) / some for kind in _KINDS.values()]
    length = words.end - words.start
    mean = per_text(length, words.first) / many
    spread = per_text(length.astype(float) ** 2, words.first) / many - mean**2
    ends = _KINDS["signs"][words.data[words.end - 1]] if len(words) else np.empty(0)
    alone = ends * (length == 1)
    columns += [mean, np.sqrt(np.maximum(spread, 0)), per_text(ends, words.first) / many, per_text(alone, words.first) / many]
    columns += [_distinct_share(words), _distinct_share(lines)]
    at = whole_runs(words.first, 3)
    owner = words.owner()[at]
    marks = mix(runs(words.hashes(), 3)[at] + owner.astype(np.uint64)) if len(at) else np.empty(0, np.uint64)
    _, first = np.unique(marks, return_index=True)
    columns.append(np.bincount(owner[first], minlength=len(size)) / np.maximum(np.bincount(owner, minlength=len(size)), 1))
    return np.column_stack(columns)


@dataclass
class Trees:
    """Complete binary trees of one depth, an array row for each tree.

    Inner node ``i`` of a tree compares column ``column[i]`` with ``limit[i]``; values up
    to the limit go to node ``2 * i + 1``, others to ``2 * i + 2``.  ``value`` holds the leaves.
    """

    start: float
    column: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        trees, inner = self.column.shape
        tree = np.arange(trees)
        column, limit, value = self.column.ravel(), self.limit.ravel(), self.value.ravel()
        node = np.zeros((len(x), trees), np.int64)
        row = np.arange(len(x))[:, None]
        for _ in range(int(np.log2(inner + 1))):
            at = tree * inner + node
            node = 2 * node + 1 + (x[row, column[at]] > limit[at])
        total = self.start + value[tree * (inner + 1) + node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _grow(binned: np.ndarray, slope: np.ndarray, weight: np.ndarray, depth: int) -> tuple[list, list, np.ndarray, np.ndarray]:
    """Columns and bins at which the nodes of one tree split, leaf values, and each row's leaf."""
    rows, width = binned.shape
    node = np.zeros(rows, np.int64)
    columns, cuts = [], []
    for level in range(depth):
        cell = ((node[:, None] * width + np.arange(width)) * BINS + binned).ravel()
        shape = (1 << level, width, BINS)
        sums = [np.bincount(cell, np.repeat(v, width), np.prod(shape)).reshape(shape).cumsum(axis=2) for v in (slope, weight)]
        (left, left_weight), (total, all_weight) = sums, (s[:, :, -1:] for s in sums)
        right, right_weight = total - left, all_weight - left_weight
        gain = left**2 / (left_weight + CALM) + right**2 / (right_weight + CALM) - total**2 / (all_weight + CALM)
        gain = np.where(np.minimum(left_weight, right_weight) > 1, gain, 0).reshape(1 << level, -1)
        best = gain.argmax(axis=1)
        column, cut = best // BINS, best % BINS
        cut[gain.max(axis=1) <= 1e-9] = BINS  # nothing to gain: all rows go left
        columns += column.tolist()
        cuts += cut.tolist()
        node = 2 * node + (binned[np.arange(rows), column[node]] > cut[node])
    leaves = 1 << depth
    value = np.bincount(node, slope, leaves) / (np.bincount(node, weight, leaves) + CALM)
    return columns, cuts, RATE * value, node


def fit(x: np.ndarray, y: np.ndarray, depth: int = DEPTH, max_trees: int = MAX_TREES) -> Trees:
    """Trees that tell rows of ``x`` with ``y`` 1 from those with 0."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)])
    held = np.arange(len(y)) % 5 == 4
    start = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    score = np.full(len(y), start)
    grown, losses = [], []
    for _ in range(max_trees):
        chance = 1 / (1 + np.exp(-score))
        learn = np.where(held, 0.0, 1.0)
        columns, cuts, value, leaf = _grow(binned, learn * (y - chance), learn * chance * (1 - chance), depth)
        score = score + value[leaf]
        limits = [edges[c][b] if b < len(edges[c]) else np.inf for c, b in zip(columns, cuts)]
        grown.append((columns, limits, value))
        losses.append(np.mean(np.logaddexp(0, np.where(y > 0, -score, score))[held]) if held.any() else 0.0)
    kept = grown[: int(np.argmin(losses)) + 1]
    return Trees(start, *(np.array(part) for part in zip(*kept)))


def train(labelled: DataFrame, label: str, fit_rows: int = FIT_ROWS) -> Trees | None:
    """Trees for the 0/1 column ``label``, from rows with ``doc_id``, ``text`` and that column."""

    def described(batches):
        for piece in pieces(batches):
            rows = statistics(piece.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(list(rows)), piece.column("y")], ["x", "y"])

    known = labelled.where(F.col(label).isNotNull()).select("doc_id", "text", F.col(label).cast("double").alias("y"))
    rows = hashed_sample(known, fit_rows).select("text", "y").mapInArrow(described, "x array<double>, y double").toArrow()
    if not rows.num_rows:
        return None
    x = np.array(rows.column("x").to_pylist())
    return fit(x, rows.column("y").to_numpy())


def scored(docs: DataFrame, trees: Trees | None) -> DataFrame:
    """``doc_id`` and ``score``, 0 to 1, for each row of ``docs``; higher is better."""
    sent = docs.sparkSession.sparkContext.broadcast(trees)

    def score(batches):
        for piece in pieces(batches):
            found = sent.value.scores(statistics(piece.column("text"))) if sent.value else np.full(piece.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def document_quality(spark, folder: str) -> DataFrame:
    """The quality of every document; a third of them, by the checksum of ids, is never learnt from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    trees = train(docs.where(~held_out).join(labels, "doc_id"), "quality")
    return scored(docs, trees).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
