"""Toxicity categories by a chain of linear classifiers.

Categories come in a fixed order.  Each has a logistic regression over hashed
words, which also reads the probabilities of all earlier
categories.  It uses only words that are clearly more or less frequent in the category
than chance allows, and so can't learn texts by the rare words they hold.  In training these come from models that did not see the row, so
that later models learn from honest ones.

The chain is fitted on at most ``fit_rows`` labelled documents, those with the smallest
hashes of ids.  All documents are scored, over their whole texts.

Texts that are null or hold no word get probability 0 throughout, as do all
texts if nothing is labelled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.tables import hashed_sample, read_table
from tablesync.llm.words import ALPHANUMERIC, Words, pieces

CELLS = 1 << 18
FIT_ROWS = 20_000
FOLDS = 3

#: Words that mark a labelled toxic text as one of a category.
INSULTS = ("idiot", "moron", "clown", "loser", "scum", "stupid")
CONTEMPT = ("trash", "pathetic", "worthless", "disgusting")


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's distinct words begin, and their cells."""
    words = Words(texts, ALPHANUMERIC, True)
    cells = words.hashes() % np.uint64(CELLS)
    key = np.unique((words.owner().astype(np.uint64) << np.uint64(32)) | cells)
    owner = (key >> np.uint64(32)).astype(np.int64)
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    return first, (key & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _sums(first: np.ndarray, values: np.ndarray) -> np.ndarray:
    total = np.append(0.0, np.cumsum(values, dtype=np.float64))
    return total[first[1:]] - total[first[:-1]]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def telling_cells(first, cells, y: np.ndarray, texts: int = 5, deviations: float = 3.0) -> np.ndarray:
    """Cells of at least ``texts`` texts whose share of positive ones is this many standard deviations from the usual."""
    held = np.bincount(cells, minlength=CELLS)
    positive = np.bincount(cells, np.repeat(y, np.diff(first)), CELLS)
    share = y.mean() if len(y) else 0.0
    spread = np.sqrt(held * (1 - held / max(len(y), 1)) * share * (1 - share))
    return np.flatnonzero((held >= texts) & (np.abs(positive - held * share) >= deviations * np.maximum(spread, 0.5)))


class Linear:
    """A logistic regression over a text's telling words and some dense columns."""

    def __init__(self, first, cells, dense, y, passes: int = 30, batch: int = 256, l2: float = 1e-5, rate: float = 0.3):
        # Training knows the telling cells alone, by their place among them.
        telling = telling_cells(first, cells, y)
        place = np.full(CELLS, -1)
        place[telling] = np.arange(len(telling))
        used = place[cells] >= 0
        first, cells = np.append(0, np.cumsum(used))[first], place[cells][used]
        self.w, self.v = np.zeros(len(telling)), np.zeros(dense.shape[1])
        self.bias = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        squares, dense_squares, bias_square = np.full(len(telling), 1e-8), np.full(dense.shape[1], 1e-8), 1e-8
        order = np.random.default_rng(7)
        for _ in range(passes):
            for rows in np.array_split(order.permutation(len(y)), -(-len(y) // batch)):
                start, part = _part(first, cells, rows)
                error = (self.predict(start, part, dense[rows]) - y[rows]) / len(rows)
                gradient = np.bincount(part, np.repeat(error, np.diff(start)), len(telling)) + l2 * self.w
                squares += gradient**2
                self.w -= rate * gradient / np.sqrt(squares)
                step = error @ dense[rows]
                dense_squares += step**2
                self.v -= rate * step / np.sqrt(dense_squares)
                bias_square += error.sum() ** 2
                self.bias -= rate * error.sum() / np.sqrt(bias_square)
        weights = np.zeros(CELLS)
        weights[telling] = self.w
        self.w = weights

    def predict(self, first, cells, dense) -> np.ndarray:
        return _sigmoid(_sums(first, self.w[cells]) + dense @ self.v + self.bias)


def _part(first, cells, rows):
    """The rows' own word lists."""
    sizes = np.diff(first)[rows]
    start = np.append(0, np.cumsum(sizes))
    at = np.repeat(first[:-1][rows] - start[:-1], sizes) + np.arange(start[-1])
    return start, cells[at]


def fit_chain(first, cells, y: np.ndarray, folds: int = FOLDS) -> list[Linear]:
    """A model for each column of ``y``; later ones read out-of-fold probabilities of the earlier."""
    fold = np.arange(len(y)) % folds
    earlier = np.zeros((len(y), 0))
    chain = []
    for k in range(y.shape[1]):
        chain.append(Linear(first, cells, earlier, y[:, k]))
        if k + 1 < y.shape[1]:
            unseen = np.zeros(len(y))
            for f in range(folds):
                seen, rest = np.flatnonzero(fold != f), np.flatnonzero(fold == f)
                if len(seen) and len(rest):
                    model = Linear(*_part(first, cells, seen), earlier[seen], y[seen, k])
                    unseen[rest] = model.predict(*_part(first, cells, rest), earlier[rest])
            earlier = np.column_stack([earlier, unseen])
    return chain


def train(labelled: DataFrame, categories: list[str], fit_rows: int = FIT_ROWS) -> list[Linear] | None:
    """The chain for the 0/1 columns ``categories`` of ``labelled``, in that order."""

    def packed(batches):
        for piece in pieces(batches):
            first, cells = features(piece.column("text"))
            lists = [cells[a:b].astype(np.int32).tobytes() for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(lists, pa.binary()), piece.column("y")], ["cells", "y"])

    known = labelled.where(" and ".join(f"`{c}` is not null" for c in ["text", *categories]))
    chosen = hashed_sample(known, fit_rows).select("text", F.array(*(F.col(c).cast("double") for c in categories)).alias("y"))
    rows = chosen.mapInArrow(packed, "cells binary, y array<double>").collect()
    if not rows:
        return None
    lists = [np.frombuffer(bytes(r.cells), np.int32) for r in rows]
    first = np.append(0, np.cumsum([len(x) for x in lists]))
    return fit_chain(first, np.concatenate(lists), np.array([r.y for r in rows]))


def scored(docs: DataFrame, chain: list[Linear] | None, categories: list[str]) -> DataFrame:
    """``doc_id`` and a probability for each category."""
    sent = docs.sparkSession.sparkContext.broadcast(chain)

    def score(batches):
        for piece in pieces(batches):
            first, cells = features(piece.column("text"))
            earlier = np.zeros((piece.num_rows, 0))
            for model in sent.value or []:
                earlier = np.column_stack([earlier, model.predict(first, cells, earlier)])
            if not sent.value:
                earlier = np.zeros((piece.num_rows, len(categories)))
            earlier[np.diff(first) == 0] = 0
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), *map(pa.array, earlier.T)], ["doc_id", *categories])

    schema = ", ".join(["doc_id long", *(f"`{c}` double" for c in categories)])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, schema)


def _names_any(words: tuple[str, ...]) -> Column:
    return F.coalesce(F.lower("text").rlike(r"\b(" + "|".join(words) + r")\b"), F.lit(False))


def toxic_documents(spark, folder: str) -> DataFrame:
    """For every document the probabilities of insults, contempt and toxicity, and whether it counts as toxic.

    The labels only tell toxic texts from others.  A toxic text that names an
    insult, or a word of contempt, is an example of that category.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where("toxic is not null")
    # The sample is chosen by ids alone and small enough to broadcast, so no text is shuffled.
    labels = F.broadcast(hashed_sample(labels, FIT_ROWS))
    toxic = F.col("toxic") == 1
    labelled = docs.join(labels, "doc_id").select(
        "doc_id",
        "text",
        (toxic & _names_any(INSULTS)).cast("int").alias("insult"),
        (toxic & _names_any(CONTEMPT)).cast("int").alias("contempt"),
        "toxic",
    )
    categories = ["insult", "contempt", "toxic"]
    out = scored(docs, train(labelled, categories), categories)
    return out.withColumn("is_toxic", F.col("toxic") >= 0.5)
