"""Nearest vectors by largest inner product, through few projected dimensions.

One more component makes all vectors equally long, so that the largest inner
product is the smallest distance.  Gaussian projections keep distances: the
projected one over the true one, squared, has a chi-square distribution.  Each
block of vectors has a kd-tree over its projections.  A query takes leaves in
the order of their projected distance and computes exact products, until a
chi-square test says that a nearer vector would have shown up by now.

Every query meets every block; blocks of queries and of vectors pair up by joins,
and each pair returns its best ``k`` only.

Vectors that are null, zero or hold a null or non-finite component take no part.
Repeated vectors are neighbours of each other; ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.llm.tables import read_table

K = 20
DIMENSIONS = 8
LEAF = 64
BLOCK_ROWS = 8192
QUERY_ROWS = 1024
CONFIDENCE = 0.05


def chi_square_share(x: np.ndarray, dimensions: int) -> np.ndarray:
    """Distribution function of the chi-square distribution for an even number of dimensions."""
    half, term = x / 2, np.ones_like(x)
    total = np.ones_like(x)
    for i in range(1, dimensions // 2):
        term = term * half / i
        total += term
    return 1 - np.exp(-half) * total


def kd_leaves(points: np.ndarray, leaf: int) -> list[np.ndarray]:
    """Rows of each leaf of a kd-tree that halves the widest dimension."""
    todo, out = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= leaf:
            out.append(rows)
            continue
        widest = int(np.ptp(points[rows], axis=0).argmax())
        middle = len(rows) // 2
        order = np.argpartition(points[rows, widest], middle)
        todo += [rows[order[:middle]], rows[order[middle:]]]
    return out


def search_block(queries, query_ids, vectors, ids, longest: float, k: int, dimensions: int, confidence: float):
    """Each query's best ``k`` of one block: positions and products."""
    rng = np.random.default_rng(17)
    directions = rng.standard_normal((vectors.shape[1] + 1, dimensions))
    extra = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    projected = np.column_stack([vectors, extra]) @ directions
    length = np.linalg.norm(queries, axis=1, keepdims=True)
    # A query's length doesn't change its order of products.
    scaled = queries / length * longest
    target = scaled @ directions[:-1]
    leaves = kd_leaves(projected, LEAF)
    low = np.stack([projected[r].min(axis=0) for r in leaves])
    high = np.stack([projected[r].max(axis=0) for r in leaves])
    best = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), -1)
    reach = np.empty((len(queries), len(leaves)))
    for j in range(len(leaves)):
        gap = np.maximum(np.maximum(low[j] - target, target - high[j]), 0)
        reach[:, j] = (gap**2).sum(axis=1)
    order = np.argsort(reach, axis=1)
    active = np.arange(len(queries))
    for step in range(len(leaves)):
        leaf_of = order[active, step]
        kth = best[active, -1]
        distance = np.maximum(2 * longest**2 - 2 * kth * longest / length[active, 0], 1e-12)
        seen = chi_square_share(np.where(np.isfinite(distance), reach[active, leaf_of] / distance, 0), dimensions)
        active = active[~(np.isfinite(kth) & (seen > 1 - confidence))]
        if not len(active):
            break
        leaf_of = order[active, step]
        for j in np.unique(leaf_of):
            who, rows = active[leaf_of == j], leaves[j]
            products = queries[who] @ vectors[rows].T
            products[query_ids[who][:, None] == ids[rows][None, :]] = -np.inf
            values = np.concatenate([best[who], products], axis=1)
            where = np.concatenate([found[who], np.broadcast_to(rows, products.shape)], axis=1)
            ties = np.where(where >= 0, ids[where], np.iinfo(np.int64).max)
            top = np.lexsort((ties, -values), axis=1)[:, :k]
            best[who], found[who] = np.take_along_axis(values, top, 1), np.take_along_axis(where, top, 1)
    return found, best


def usable() -> Column:
    """Whether ``embedding`` can take part."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = K, dimensions: int = DIMENSIONS, confidence: float = CONFIDENCE
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``queries`` its ``k`` nearest other rows of ``vectors``."""
    rows = vectors.where(usable()).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    asked = queries.where(usable()).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    square = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)
    facts = rows.agg(F.max(square).alias("most"), F.count("*").alias("n")).first()
    blocks = max(1, -(-facts.n // BLOCK_ROWS))
    query_blocks = max(1, -(-asked.count() // QUERY_ROWS))
    longest = float(np.sqrt(facts.most or 1.0)) * (1 + 1e-9)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    query_block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(query_blocks)).cast("int")
    left = rows.select(
        block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("part"), "vec_id", "embedding"
    )
    right = asked.select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), query_block.alias("part"), "vec_id", "embedding"
    )

    def search(data: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(data) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        data = data.sort_values("vec_id", kind="stable")
        ids, asked_ids = data.vec_id.to_numpy(), asked.vec_id.to_numpy()
        found, best = search_block(
            np.stack(asked.embedding), asked_ids, np.stack(data.embedding), ids, longest, k, dimensions, confidence
        )
        hit = found >= 0
        hit &= np.isfinite(best)
        who = np.broadcast_to(asked_ids[:, None], found.shape)
        return pd.DataFrame({"query_id": who[hit], "vec_id": ids[found[hit]], "score": best[hit]})

    pairs = left.groupBy("block", "part").cogroup(right.groupBy("block", "part"))
    found = pairs.applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, folder: str) -> DataFrame:
    """The 20 nearest vectors of every row whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
