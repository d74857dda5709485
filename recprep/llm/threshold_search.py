"""Exact top-k search by inner product with Fagin's threshold algorithm.

In every block of candidates each dimension has a list of the rows sorted by
their value.  A query walks down all lists at once, from the end that suits
the sign of its own component, and scores every row it meets.  A row not met
yet is at most as good, in each dimension, as the place reached in its list;
once the sum of those bounds cannot beat the k-th best result, the block is
done.

Queries and candidates meet in blocks of bounded size, and the best rows of
every block are merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recprep.sources.stages import materialize

CANDIDATES = 8192
QUERIES = 16_384  # every candidate is sent to each block of queries, so these are as large as memory allows
STEP = 32


def top_rows(query: np.ndarray, own: int, ids: np.ndarray, rows: np.ndarray, order: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the ``k`` best rows for a query, ties to the smaller id; ``own`` is left out.

    ``order`` holds, per dimension, the row positions by ascending value.
    """
    n, used = len(rows), np.flatnonzero(query)
    seen = np.zeros(n, bool)
    best, scores, done, step = np.zeros(0, np.int64), np.zeros(0, rows.dtype), 0, STEP
    up = query[used] > 0
    while done < n:
        upto = min(n, done + step)
        if len(used):
            lists = order[used]
            met = np.where(up[:, None], lists[:, n - upto : n - done], lists[:, done:upto][:, ::-1]).ravel()
            fresh = np.zeros(n, bool)
            fresh[met] = True
            new = np.flatnonzero(fresh & ~seen)
        else:
            new, upto = np.arange(n), n
        seen[new] = True
        new = new[ids[new] != own]
        best, scores = np.concatenate([best, new]), np.concatenate([scores, rows[new] @ query])
        if len(best) > k:
            least = np.partition(scores, len(scores) - k)[len(scores) - k]
            keep = scores >= least
            best, scores = best[keep], scores[keep]
            top = np.lexsort((ids[best], -scores))[:k]
            best, scores = best[top], scores[top]
        done, step = upto, step * 2
        if len(best) == k and done < n:
            reached = order[used, np.where(up, n - done, done - 1)]
            if (query[used] * rows[reached, used]).sum() < scores.min():
                break
    top = np.lexsort((ids[best], -scores))[:k]
    return best[top], scores[top]


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows with the highest inner product for every query row.

    Components are taken as ``floor(scale * x)``.  Vectors that are null or
    empty, or hold null or non-finite components, take no part, nor do rows
    without an id; vectors are compared with those of their own length.
    Repeated rows with one id are one vector, the smallest.  With fewer than
    ``k`` others, all are returned.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    rows = valid.select(F.col("vec_id").cast("bigint").alias("vec_id"), whole.alias("v")).groupBy("vec_id").agg(F.min("v").alias("v"))
    rows = materialize(rows.withColumn("is_query", is_query).withColumn("size", F.size("v")))
    counts = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    parts, groups = max(1, -(-counts[0] // CANDIDATES)), max(1, -(-counts[1] // QUERIES))
    spread = F.xxhash64("vec_id")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    shared = rows.select("vec_id", "v", "size", "is_query", F.pmod(spread, F.lit(parts)).alias("part"), F.pmod(spread, F.lit(groups)).alias("group"))
    candidates = shared.withColumn("group", every(groups)).withColumn("asks", F.lit(False)).drop("is_query")
    queries = shared.where("is_query").withColumn("part", every(parts)).withColumn("asks", F.lit(True)).drop("is_query")

    def search(block: pa.Table) -> pa.Table:
        asks, ids = block["asks"].to_numpy(), block["vec_id"].to_numpy()
        values = block["v"].combine_chunks().values.to_numpy().reshape(len(ids), -1)
        top = int(np.abs(values).max(initial=0))
        if values.shape[1] * top * top < 1 << 53:
            values = values.astype(np.float64)  # whole numbers of this size are exact, and products are faster
        rows, own = values[~asks], ids[~asks]
        order = np.ascontiguousarray(np.argsort(rows, 0, kind="stable").T)
        out = {"query_id": [], "vec_id": [], "score": []}
        for query, vector in zip(ids[asks], values[asks], strict=True):
            best, scores = top_rows(vector, query, own, rows, order, k)
            out["query_id"].append(np.full(len(best), query))
            out["vec_id"].append(own[best])
            out["score"].append(scores.astype(np.int64))
        none = np.zeros(0, np.int64)
        return pa.table({name: np.concatenate([none, *parts]) for name, parts in out.items()})

    met = candidates.unionByName(queries).groupBy("size", "part", "group").applyInArrow(search, "query_id long, vec_id long, score long")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = met.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, folder: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth embedding."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_products(vectors, F.col("vec_id") % 50 == 0)
