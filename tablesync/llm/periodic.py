"""Periodic runs: stretches of a text in which the same words come round again and again.

A run of period ``q`` is a stretch of words in which words ``q`` apart are equal,
``q`` is the smallest such number, and neither neighbouring word continues it.  The
runs reported here go round at least ``times`` times and have ``min_words`` words.

Every run starts one of its rounds with its Lyndon root: the round that sorts first, by
one of two opposite orders of words.  The longest Lyndon word from each place ends
where the next smaller suffix begins.  Suffix trees of the text and of its reversal
tell how far each such candidate continues to the right and to the left.

Each word of a run lies in a sequence of a few words that occurs twice in the text, so
trees are built for the stretches made of such sequences only; no run is lost.

Texts that are null or hold no word have no runs and collapse to an empty text.
Every row, repeated ones and those without an id included, gives one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.suffix_tree import SuffixTree
from tablesync.llm.words import Words, mix, pieces, runs, whole_runs

TIMES = 4
MIN_WORDS = 6

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _next_lower(values: list[int]) -> np.ndarray:
    """For each place the next one with a lower value, or the length if there is none."""
    out = np.full(len(values), len(values))
    waiting: list[int] = []
    for i, value in enumerate(values):
        while waiting and values[waiting[-1]] > value:
            out[waiting.pop()] = i
        waiting.append(i)
    return out


def periodic_runs(sequence: list, times: int = TIMES, min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows ``start, length, period`` of the runs of ``sequence``, by start and then period."""
    numbers: dict = {}
    coded = [numbers.setdefault(x, len(numbers) + 1) for x in sequence]
    n = len(coded)
    if n < max(min_words, times):
        return np.empty((0, 3), np.int64)
    forward, backward = SuffixTree(coded), SuffixTree(coded[::-1])
    ranks = forward.rank[:n]
    at, period = [], []
    for order in (ranks, -ranks):
        following = _next_lower(order.tolist())
        # In the opposite order the end of the text sorts last, so no root ends there.
        size = np.where((following < n) | (order is ranks), following - np.arange(n), n)
        near = np.flatnonzero(size <= n // times)
        at.append(near)
        period.append(size[near])
    at, period = np.concatenate(at), np.concatenate(period)
    right = forward.agreement(at, at + period)
    left = backward.agreement(n - at, n - at - period)
    found = np.column_stack([at - left, left + period + right, period])
    found = found[found[:, 1] >= np.maximum(min_words, times * period)]
    return np.unique(found, axis=0)


def _repeated_length(times: int, min_words: int) -> int:
    """The longest sequences of which every word of any run lies in one that occurs twice in that run."""
    return min(max(min_words, times * q) - 2 * q + 1 for q in range(1, min_words + 2))


def _stretches(words: Words, length: int) -> Iterator[tuple[int, int]]:
    """Stretches of words covered by sequences of ``length`` words that occur twice in one text."""
    at = whole_runs(words.first, length)
    if not len(at):
        return
    owner = words.owner()
    marks = mix(runs(words.hashes(), length)[at] + owner[at].astype(np.uint64))
    _, which, counts = np.unique(marks, return_inverse=True, return_counts=True)
    at = at[counts[which] > 1]
    change = np.zeros(len(words) + 1, np.int32)
    np.add.at(change, at, 1)
    np.add.at(change, at + length, -1)
    inside = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    for begin, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        # A stretch may go on from one text to the next.
        cuts = words.first[np.searchsorted(words.first, begin, "right") : np.searchsorted(words.first, end, "left")]
        bounds = [begin, *np.unique(cuts).tolist(), end]
        yield from zip(bounds, bounds[1:])


def with_periodic_runs(docs: DataFrame, times: int = TIMES, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for each row of ``docs``.

    ``runs`` holds structs of ``start`` (words count from 0), ``length`` and ``period``,
    by start and then period.  ``collapsed`` keeps the first round of every run and
    drops its other words; single spaces join the rest.
    """
    if times < 2:
        raise ValueError("a run goes round at least twice")
    length = _repeated_length(times, min_words)

    def found(batches):
        for piece in pieces(batches):
            words = Words(piece.column("text"))
            data = words.data.tobytes()
            change = np.zeros(len(words) + 1, np.int64)
            rows, owners = [], []
            for begin, end in _stretches(words, length):
                spans = zip(words.start[begin:end].tolist(), words.end[begin:end].tolist())
                some = periodic_runs([data[s:e] for s, e in spans], times, min_words)
                if len(some):
                    first = begin + some[:, 0]
                    np.add.at(change, first + some[:, 2], 1)
                    np.add.at(change, first + some[:, 1], -1)
                    owner = int(np.searchsorted(words.first, begin, "right")) - 1
                    some[:, 0] = first - words.first[owner]
                    rows.append(some)
                    owners.append(np.full(len(some), owner))
            dropped = np.cumsum(change[:-1]) > 0
            kept = []
            for i, (a, b) in enumerate(zip(words.first.tolist(), words.first[1:].tolist())):
                if dropped[a:b].any():
                    left = np.flatnonzero(~dropped[a:b]) + a
                    kept.append(b" ".join(data[s:e] for s, e in zip(words.start[left].tolist(), words.end[left].tolist())))
                else:
                    kept.append(b" ".join(data[words.at[i] : words.at[i + 1]].split()))
            table = np.concatenate(rows) if rows else np.empty((0, 3), np.int64)
            owner = np.concatenate(owners) if owners else np.empty(0, np.int64)
            offsets = np.searchsorted(owner, np.arange(piece.num_rows + 1)).astype(np.int32)
            values = pa.StructArray.from_arrays([pa.array(c) for c in table.T], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id"),
                    pa.array(words.counts.astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets), values).cast(_RUNS),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n_words", "runs", "collapsed"],
            )

    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(found, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` the number of runs, the one that goes round most often, and digests of runs and rest.

    ``exponent_milli`` is a thousand times the rounds of that run, rounded down.  Equal
    rounds: the run that starts first, then the one with the shorter period.
    """
    # A longer run replaces the best one only if it goes round more often, by exact products.
    best = F.aggregate(
        F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))),
        F.get("runs", F.lit(0)),
        lambda top, run: F.when(run.length * top.period > top.length * run.period, run).otherwise(top),
    )
    line = lambda run: F.concat_ws(",", run.start.cast("string"), run.length.cast("string"), run.period.cast("string"))
    listed = F.concat(F.array_join(F.transform("runs", line), "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return (
        with_periodic_runs(docs)
        .withColumn("best", best)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "best.start",
            "best.length",
            "best.period",
            F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
            F.sha2(listed, 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
