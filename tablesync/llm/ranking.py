"""Ranked search: the documents that match each query text best, by weighted terms.

A document is a vector with an impact for each term, a query one with a weight for each
term, and their inner product is the score.  Documents are ordered by the length of their
vectors and searched in buckets of similar length:

1. A product is at most the product of both lengths (Cauchy-Schwarz), so a bucket whose
   longest vector can't reach the scores found so far is skipped.
2. Inside a bucket only a query's heaviest terms are looked up, enough of them that the
   others alone can't reach those scores.  Their values bound each document's score.
3. What remains is scored exactly, in integers.

The longest vectors are searched first; the scores found there hold for all later tasks.

Queries are the rows of a table with one id, taken together; repeated rows count once.
They are sent to the tasks in blocks of about ``block_bytes`` of text, and each block
reads the documents once.

Null texts and texts without a term match nothing.  A row without a ``doc_id`` counts in
the corpus statistics but gets no rank.  Documents that share an id are ranked each.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync.llm.tables import read_table, saved
from tablesync.llm.words import ALPHANUMERIC, Words, pieces

BEST = 10
BLOCK_BYTES = 1 << 24
#: Vectors searched before all others, to learn which scores can still count.
FIRST_SEARCHED = 8192

#: Bounds are computed in doubles; scores this much below a limit still pass.
_SLACK = 1 - 1e-9


@dataclass
class Queries:
    """Some queries over the distinct terms ``hashes``; ``terms[i]`` and ``repeats[i]`` belong to ``ids[i]``."""

    ids: list
    hashes: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]


def _terms(texts: pa.Array) -> tuple[Words, np.ndarray]:
    words = Words(texts, ALPHANUMERIC, lower=True)
    return words, words.hashes()


def _query_blocks(queries: DataFrame, block_bytes: int):
    """The queries in blocks of bounded size, each collected on its own."""
    rows = queries.select("item_id", "text").where("text is not null").distinct()
    texts = rows.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_list("text")), " ").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    for block in range(blocks):
        part = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        if not part.num_rows:
            continue
        words, hashes = _terms(part.column("text").combine_chunks())
        known, index = np.unique(hashes, return_inverse=True)
        counted = [np.unique(index[a:b], return_counts=True) for a, b in zip(words.first, words.first[1:])]
        yield Queries(part.column("item_id").to_pylist(), known, [t for t, _ in counted], [c for _, c in counted])


def _counted(docs: DataFrame, hashes: np.ndarray) -> DataFrame:
    """``doc_id, size, terms, counts``: each document's number of terms, and how often it holds those of the queries."""
    sent = docs.sparkSession.sparkContext.broadcast(hashes)

    def count(batches):
        known = sent.value
        for piece in pieces(batches):
            words, found = _terms(piece.column("text"))
            at = np.minimum(np.searchsorted(known, found), len(known) - 1)
            hit = known[at] == found
            key, counts = np.unique(words.owner()[hit] * len(known) + at[hit], return_counts=True)
            first = np.searchsorted(key, np.arange(piece.num_rows + 1) * len(known)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(first, pa.array(v.astype(np.int32))) for v in (key % len(known), counts)]
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(words.counts.astype(np.int64)), *lists], ["doc_id", "size", "terms", "counts"]
            )

    schema = "doc_id long, size long, terms array<int>, counts array<int>"
    return docs.select(F.col("doc_id").cast("long"), "text").where("text is not null").mapInArrow(count, schema).where("size > 0")


def _vectors(counted: DataFrame, weights: np.ndarray, documents: int, all_terms: int) -> DataFrame:
    """``doc_id, length, terms, impacts``; the length counts each term by its weight."""
    sent = counted.sparkSession.sparkContext.broadcast(weights)

    def weigh(batches):
        for batch in batches:
            terms, counts = batch.column("terms"), batch.column("counts")
            first = terms.offsets.to_numpy()
            tf = counts.flatten().to_numpy().astype(np.int64)
            scale = 25 + 75 * batch.column("size").to_numpy() * documents // all_terms
            impact = 1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(scale, np.diff(first)))
            squares = np.append(0.0, np.cumsum(sent.value[terms.flatten().to_numpy()] * impact.astype(float) ** 2))
            start = first - first[0]
            length = np.sqrt(np.maximum(squares[start[1:]] - squares[start[:-1]], 0)) * (1 + 1e-9)
            impacts = pa.ListArray.from_arrays(start.astype(np.int32), pa.array(impact.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(length), terms, impacts], ["doc_id", "length", "terms", "impacts"]
            )

    return counted.where("doc_id is not null and size(terms) > 0").mapInArrow(
        weigh, "doc_id long, length double, terms array<int>, impacts array<int>"
    )


class _Bucket:
    """Vectors of similar length, by document and by term."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray):
        terms = batch.column("terms")
        self.ids = batch.column("doc_id").to_numpy()
        self.length = batch.column("length").to_numpy()
        self.longest = self.length.max()
        self.first = terms.offsets.to_numpy() - terms.offsets[0].as_py()
        self.terms = terms.flatten().to_numpy()
        self.impacts = batch.column("impacts").flatten().to_numpy().astype(np.int64)
        order = np.argsort(self.terms, kind="stable")
        self.by_term = np.searchsorted(self.terms[order], np.arange(len(weights) + 1))
        self.owner = np.repeat(np.arange(len(self.ids)), np.diff(self.first))[order]
        self.scaled = (np.sqrt(weights)[self.terms] * self.impacts)[order]

    def reachable(self, terms: np.ndarray, lengths: np.ndarray, limit: float) -> np.ndarray:
        """Documents whose product with a query may reach ``limit``; ``terms`` and their ``lengths`` come heaviest first."""
        rest = np.sqrt(np.append(np.cumsum(lengths[::-1] ** 2)[::-1], 0))
        if rest[0] * self.longest < limit * _SLACK:
            return np.empty(0, np.int64)
        needed = int(np.argmax(rest * self.longest < limit * _SLACK)) if limit > 0 else len(terms)
        spans = [slice(self.by_term[t], self.by_term[t + 1]) for t in terms[:needed]]
        owner = np.concatenate([self.owner[s] for s in spans])
        values = np.concatenate([self.scaled[s] for s in spans])
        weight = np.repeat(lengths[:needed], [s.stop - s.start for s in spans])
        product = np.bincount(owner, weight * values, len(self.ids))
        left = np.sqrt(np.maximum(self.length**2 - np.bincount(owner, values**2, len(self.ids)), 0))
        return np.flatnonzero((product > 0) & (product + rest[needed] * left >= limit * _SLACK))

    def scores(self, rows: np.ndarray, by_term: np.ndarray) -> np.ndarray:
        """The exact products of some documents with a query given as a weight for each term."""
        size = self.first[rows + 1] - self.first[rows]
        end = np.cumsum(size)
        at = np.arange(end[-1]) + np.repeat(self.first[rows] - end + size, size)
        total = np.append(0, np.cumsum(by_term[self.terms[at]] * self.impacts[at]))
        return total[end] - total[end - size]


def _search(vectors: DataFrame, queries: Queries, weights: np.ndarray, best: int, limits: np.ndarray) -> DataFrame:
    """``query, doc_id, score``: each query's ``best`` documents of every task, none below the query's limit."""
    sent = vectors.sparkSession.sparkContext.broadcast((queries, weights, limits))

    def search(batches):
        queries, weights, limits = sent.value
        limits = limits.copy()
        prepared = []
        for terms, repeats in zip(queries.terms, queries.repeats):
            heavy = weights[terms] > 0
            terms, repeats = terms[heavy], repeats[heavy]
            lengths = repeats * np.sqrt(weights[terms])
            order = np.argsort(-lengths, kind="stable")
            prepared.append((terms[order], lengths[order], (repeats * weights[terms])[order]))
        top = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in prepared]
        by_term = np.zeros(len(weights), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            bucket = _Bucket(batch, weights)
            for i, (terms, lengths, exact) in enumerate(prepared):
                rows = bucket.reachable(terms, lengths, limits[i]) if len(terms) else terms
                if not len(rows):
                    continue
                by_term[terms] = exact
                scores = bucket.scores(rows, by_term)
                by_term[terms] = 0
                good = scores >= max(limits[i], 1)
                scores, ids = np.append(top[i][0], scores[good]), np.append(top[i][1], bucket.ids[rows[good]])
                first = np.lexsort((ids, -scores))[:best]
                top[i] = scores[first], ids[first]
                if len(first) == best:
                    limits[i] = max(limits[i], scores[first[-1]])
        which = np.repeat(np.arange(len(top)), [len(s) for s, _ in top])
        if len(which):
            yield pa.RecordBatch.from_arrays(
                [pa.array(which), pa.array(np.concatenate([i for _, i in top])), pa.array(np.concatenate([s for s, _ in top]))],
                ["query", "doc_id", "score"],
            )

    found = vectors.mapInArrow(search, "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def _ranked(docs: DataFrame, queries: Queries, best: int) -> DataFrame:
    spark = docs.sparkSession
    counted = saved(_counted(docs, queries.hashes), "query-terms")
    documents, all_terms = counted.agg(F.count("*"), F.sum("size")).first()
    holding = np.zeros(len(queries.hashes))
    for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[term] = count
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)
    longest_first = _vectors(counted, weights, documents, all_terms or 1).repartitionByRange(F.desc("length"))
    vectors = saved(longest_first.sortWithinPartitions(F.desc("length")), "term-vectors")
    limits = np.zeros(len(queries.ids), np.int64)
    share = max(0.0, 1 - FIRST_SEARCHED / max(documents, 1))
    edge = vectors.agg(F.percentile_approx("length", share, 10_000)).first()[0]
    if share and edge is not None:
        first = _search(vectors.where(F.col("length") >= edge), queries, weights, best, limits)
        for query, score in first.where(F.col("rank") == best).select("query", "score").collect():
            limits[query] = score
    names = spark.createDataFrame(list(enumerate(queries.ids)), "query long, item_id long")
    return _search(vectors, queries, weights, best, limits).join(names, "query").select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, queries: DataFrame, best: int = BEST, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` documents for each row of ``queries`` (``item_id, text``).

    Terms are letters and digits in a row, A to Z in lower case.  Rare terms weigh more,
    and a term counts less in longer documents.  Equal scores: the smaller id comes first.
    """
    found = [saved(_ranked(docs, block, best), "ranked") for block in _query_blocks(queries, block_bytes) if len(block.hashes)]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found)


def documents_for_benchmark(spark, folder: str) -> DataFrame:
    """The ten documents nearest to each benchmark item."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
