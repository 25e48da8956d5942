"""Exact top-k search by inner product with a pivot table.

Vectors get one more component that makes them equally long, so the highest inner product
is the smallest distance.  The distances of every vector to a set of pivots are
precomputed.  By the triangle inequality, the largest difference between a query's and a
vector's distances to a pivot is a lower bound of their own distance.  A query takes the
vectors in the order of that bound and stops when no further one can beat its k-th best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 1024
PIVOTS = 48
#: Vectors and queries that meet in one task.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 1024
#: Vectors that a query evaluates between two looks at the bound.
STRIDE = 256


def whole_numbers(vector: str | Column, scale: int = SCALE) -> Column:
    """Components as floor(scale * x); null where the vector or a component is null or not finite."""
    values = F.transform(F.col(vector) if isinstance(vector, str) else vector, lambda x: x.cast("double"))
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(values, lambda x: F.floor(x * scale).cast("long")))


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
                  pivots: int = PIVOTS) -> Iterator[tuple[int, int, int]]:
    """(query id, vector id, score) of each query's k best vectors but itself, ties to smaller ids."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    x, q = vectors.astype(float), queries.astype(float)
    longest = max((x ** 2).sum(1).max(), (q ** 2).sum(1).max())
    level = lambda a: np.hstack([a, np.sqrt(np.maximum(longest - (a ** 2).sum(1), 0))[:, None]])
    x, q = level(x), level(q)

    # Each pivot is the vector farthest from those chosen before.
    table = np.empty((len(x), min(pivots, len(x))))
    chosen, at = [], 0
    for i in range(table.shape[1]):
        chosen.append(at)
        table[:, i] = np.sqrt(((x - x[at]) ** 2).sum(1))
        at = int(table[:, :i + 1].min(1).argmax())
    to_pivots = np.sqrt(np.maximum(2 * longest - 2 * q @ x[chosen].T, 0))

    for query, query_id, distances in zip(queries, query_ids, to_pivots):
        bound = np.zeros(len(x))
        for i, distance in enumerate(distances):
            np.maximum(bound, np.abs(table[:, i] - distance), out=bound)
        # The highest score that a distance allows, with room for rounding.
        most = longest - bound ** 2 / 2 + 1e-6 * longest + 1
        turn = np.argsort(-most, kind="stable")
        best_score, best_id = np.empty(0, np.int64), np.empty(0, np.int64)
        for start in range(0, len(turn), STRIDE):
            if len(best_score) == k and most[turn[start]] < best_score[-1]:
                break
            near = turn[start:start + STRIDE]
            near = near[ids[near] != query_id]
            best_score = np.append(best_score, vectors[near] @ query)
            best_id = np.append(best_id, ids[near])
            first = np.lexsort((best_id, -best_score))[:k]
            best_score, best_id = best_score[first], best_id[first]
        yield from zip([int(query_id)] * len(best_id), best_id.tolist(), best_score.tolist())


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's k highest inner products.

    Both tables have vec_id and values (equally long arrays of whole numbers).  Rows with a
    null id or null values take no part; a row never finds its own id.  Every block of
    queries meets every block of vectors in a task of its own, which returns k rows a query.
    """
    usable = "vec_id is not null and values is not null"
    queries, vectors = (df.filter(usable).select("vec_id", "values") for df in (queries, vectors))
    parts = [max(1, -(-df.count() // size)) for df, size in ((queries, BLOCK_QUERIES), (vectors, BLOCK_VECTORS))]
    block = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("*", block(parts[0], 1).alias("q")).select("*", every(parts[1]).alias("v"))
    right = vectors.select("*", block(parts[1], 2).alias("v")).select("*", every(parts[0]).alias("q"))

    def search(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(a) and len(b):
            found = best_in_block(np.stack(a["values"]), a["vec_id"].to_numpy(), np.stack(b["values"]),
                                  b["vec_id"].to_numpy(), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    met = left.groupBy("q", "v").cogroup(right.groupBy("q", "v")).applyInPandas(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, base_dir: str, every: int = 100, k: int = 10) -> DataFrame:
    """The k embeddings most like each of those whose id is divisible by ``every``."""
    rows = spark.read.parquet(f"{base_dir.rstrip('/')}/embeddings.parquet").select(
        "vec_id", whole_numbers("embedding").alias("values"))
    return top_k(rows.filter(F.col("vec_id") % every == 0), rows, k)
