"""Exact top-k recommendations from user and item vectors, in blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recprep.sources.stages import materialize

USER_BLOCK = 4096
ITEM_BLOCK = 8192
SCORED_AT_ONCE = 1 << 21  # scores of a block that are in memory together
BAND_GROWTH = 8  # times as many items in every further band


def best_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest finite scores of every row, ties to the lower column."""
    least = np.full(len(scores), -np.inf)
    if scores.shape[1] > k:
        least = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]
    row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def top_unseen_items(users: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``customer_id, rank, product_id, score``: the ``k`` items with the highest inner product per user.

    ``users`` has ``customer_id, vector, seen``, where ``seen`` lists the
    indexes of the items that are not to be recommended; ``items`` has
    ``product_id, product_id_index, vector``.  Indexes ascend with the id, and
    ties go to the smaller one.  Vectors are finite and of one length.

    An inner product is at most the product of both vectors' norms.  So items are
    taken in bands, those with the largest norms first, and a user meets the next
    band only while one of its items could still enter the user's ranking.  The
    result is exact.  Both frames are read several times, so pass saved rows.
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    users, items = users.withColumn("norm", norm), items.withColumn("norm", norm)
    n_items, ends = items.count(), [ITEM_BLOCK]
    while ends[-1] < n_items:
        ends.append(ends[-1] * BAND_GROWTH)
    bounds = items.approxQuantile("norm", [1 - n / n_items for n in ends[:-1]], 0.1 * ITEM_BLOCK / n_items) if n_items > ITEM_BLOCK else []
    by_score = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id_index")
    best, above, asking = None, float("inf"), users
    for least in sorted({*bounds, 0.0}, reverse=True):
        if best is not None:
            best = materialize(best)
            kth = best.where(F.col("rank") == k).select("customer_id", F.col("score").alias("kth"))
            # The margin covers rounding.
            open_ended = F.col("kth").isNull() | (F.col("norm") * above * (1 + 1e-9) >= F.col("kth"))
            asking = materialize(asking.join(kth, "customer_id", "left").where(open_ended).drop("kth"))
            if asking.isEmpty():
                break
        found = _best_of_blocks(asking, items.where((F.col("norm") >= least) & (F.col("norm") < above)), k)
        found = found if best is None else best.drop("rank").unionByName(found)
        best, above = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k), least
    return best.select("customer_id", "rank", "product_id", "score")


def _best_of_blocks(users: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``customer_id, product_id, product_id_index, score``: among others, the ``k`` best of ``items`` per user.

    Users and items meet as blocks of vectors, not as rows.
    """
    n_users, n_items = users.count(), items.count()
    groups, parts = max(1, -(-n_users // USER_BLOCK)), max(1, -(-n_items // ITEM_BLOCK))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    spread = lambda c, n: F.pmod(F.xxhash64(c), F.lit(n)).cast("int")
    asking = users.select("customer_id", "vector", "seen", spread("customer_id", groups).alias("group"), every(parts).alias("part"))
    asked = items.select("product_id", "product_id_index", "vector", spread("product_id", parts).alias("part"), every(groups).alias("group"))
    met = asking.unionByName(asked, allowMissingColumns=True)

    def score(block: pa.Table) -> pa.Table:
        asks = block["customer_id"].is_valid().to_numpy()
        values = block["vector"].combine_chunks().flatten().to_numpy().reshape(len(asks), -1)
        own = block.filter(pa.array(~asks)).select(["product_id", "product_id_index"])
        index = own["product_id_index"].to_numpy()
        order = np.argsort(index)
        index, vectors = index[order], values[~asks][order].T
        user = block.filter(pa.array(asks)).select(["customer_id", "seen"])
        seen = user["seen"].to_pylist()
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        step = max(1, SCORED_AT_ONCE // max(len(index), 1))
        for at in range(0, len(seen) if len(index) else 0, step):
            scores = values[asks][at : at + step] @ vectors
            for i, known in enumerate(seen[at : at + step]):
                place = np.minimum(np.searchsorted(index, known), len(index) - 1) if known else []
                scores[i, [p for p, x in zip(place, known or [], strict=True) if index[p] == x]] = -np.inf
            row, column = best_per_row(scores, k)
            found.append((row + at, order[column], scores[row, column]))
        row, column, scored = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.table(
            {
                "customer_id": user["customer_id"].take(pa.array(row)),
                "product_id": own["product_id"].take(pa.array(column)),
                "product_id_index": own["product_id_index"].take(pa.array(column)),
                "score": pa.array(scored),
            }
        )

    return met.groupBy("group", "part").applyInArrow(score, "customer_id string, product_id string, product_id_index int, score double")
