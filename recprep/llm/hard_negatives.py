"""Hard negatives for contrastive training, scored by the method of the four Russians.

Components are whole numbers.  The bits of equal weight of eight neighbouring
components of a candidate are one byte.  For an anchor, the sum of every
subset of eight neighbouring components is laid down in a table of 256
entries, so that a byte of a candidate looks up what those eight bits
contribute.  Shifted by their weight and added up, the lookups are the exact
inner product.

Anchors and candidates meet in blocks of bounded size.  A first pass finds the
nearest rows with the anchor's own label, its positives; a second pass finds,
for each positive, the best rows of other labels whose score lies in a range
below the positive's.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recprep.sources.stages import materialize

ANCHORS = 8192
CANDIDATES = 4096  # at least; four for every anchor of a block where there are more


def bit_planes(rows: np.ndarray, planes: int) -> np.ndarray:
    """Bytes of ``planes`` bits of every component: by plane, group of eight components, and row."""
    bits = [np.packbits((rows >> b & 1).astype(np.uint8), axis=1, bitorder="little").T for b in range(planes)]
    return np.array(bits, np.uint8).reshape(planes, -(-rows.shape[1] // 8), len(rows))


def subset_sums(anchor: np.ndarray) -> np.ndarray:
    """Per group of eight components, the sums of all their subsets, at the subset's bits."""
    groups = np.zeros((-(-len(anchor) // 8), 8), anchor.dtype)
    groups.reshape(-1)[: len(anchor)] = anchor
    sums = np.zeros((len(groups), 1), anchor.dtype)
    for k in range(8):
        sums = np.concatenate([sums, sums + groups[:, k : k + 1]], 1)
    return sums


def products(anchor: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of an anchor with all rows of ``bit_planes``; the highest plane is the sign."""
    sums = subset_sums(anchor)
    total, found = np.zeros(planes.shape[2], anchor.dtype), np.empty(planes.shape[2], anchor.dtype)
    for b in range(len(planes) - 1, -1, -1):
        total <<= 1
        for table, bytes_ in zip(sums, planes[b], strict=True):
            np.take(table, bytes_, out=found, mode="clip")
            if b == len(planes) - 1:
                total -= found
            else:
                total += found
    return total


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    at = np.arange(len(ids))
    if len(ids) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(ids) - k)[len(ids) - k])
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def _scored(block: pa.Table) -> Iterator[tuple[dict, np.ndarray, np.ndarray, np.ndarray]]:
    """Every anchor of a block as a dict, with ids, labels and exact scores of the candidates."""
    asks = block["asks"].to_numpy()
    values = block["v"].combine_chunks().flatten().to_numpy().reshape(len(asks), -1)
    rows = values[~asks]
    ids, labels = (block[c].to_numpy()[~asks] for c in ("vec_id", "label"))
    top = int(np.abs(values).max(initial=0))
    # Sums that fit are kept in 32 bits; otherwise scores are right as long as they fit into 64 bits.
    kind = np.int32 if values.shape[1] * top * top < 1 << 30 else np.int64
    planes = bit_planes(rows, top.bit_length() + 1).astype(np.intp)
    anchors = block.filter(pa.array(asks)).drop_columns("v").to_pylist()
    for anchor, vector in zip(anchors, values[asks].astype(kind), strict=True):
        yield anchor, ids, labels, products(vector, planes).astype(np.int64)


def _meet(rows: DataFrame, anchors: DataFrame, counts: tuple[int, int], search: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """``search`` over blocks that together bring every anchor to every row of its vector length."""
    groups = max(1, -(-counts[1] // ANCHORS))
    parts = max(1, -(-counts[0] // max(CANDIDATES, 4 * min(counts[1], ANCHORS))))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    of = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    asking = anchors.withColumn("part", every(parts)).withColumn("group", of(groups)).withColumn("asks", F.lit(True))
    asked = rows.withColumn("part", of(parts)).withColumn("group", every(groups)).withColumn("asks", F.lit(False))
    met = asked.unionByName(asking, allowMissingColumns=True)
    return met.groupBy(F.size("v"), "part", "group").applyInArrow(search, schema)


def _table(found: list[tuple], names: list[str]) -> pa.Table:
    return pa.table({n: pa.array([f[i] for f in found], pa.int64()) for i, n in enumerate(names)})


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, embedding, label``, a whole-number label;
    ``is_anchor`` is a condition on ``vec_id``.  Components are taken as
    ``floor(scale * x)``, and rows are scored by their inner product with the
    anchor, higher scores first, ties by smaller id.  An anchor's positives are
    its first ``positives`` other rows of equal label.  The negatives of a
    positive are the first ``negatives`` rows of other labels whose score lies
    between ``low`` and ``high`` percent of the positive's; there may be fewer
    or none.

    Rows without an id or label, and vectors that are null or empty or hold
    null or non-finite components, take no part.  Vectors are compared with
    those of their own length.  Repeated rows with one id are one vector, the
    smallest.  Other columns are ignored; an empty table gives no rows.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
    one = F.min(F.struct(whole.alias("v"), F.col("label").cast("bigint").alias("label"))).alias("one")
    rows = valid.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(one).select("vec_id", "one.label", "one.v")
    rows = materialize(rows)
    anchors = rows.where(is_anchor)
    counts = (rows.count(), anchors.count())

    def nearest(block: pa.Table) -> pa.Table:
        found = []
        for anchor, ids, labels, scores in _scored(block):
            same = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"]))
            for i in same[best(ids[same], scores[same], positives)]:
                found.append((anchor["vec_id"], ids[i], scores[i]))
        return _table(found, ["vec_id", "positive_id", "positive_score"])

    near = _meet(rows, anchors, counts, nearest, "vec_id long, positive_id long, positive_score long")
    by_score = Window.partitionBy("vec_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= positives)
    pairs = near.groupBy("vec_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    anchors = materialize(anchors.join(pairs, "vec_id"))

    def below(block: pa.Table) -> pa.Table:
        found = []
        for anchor, ids, labels, scores in _scored(block):
            other = labels != anchor["label"]
            for positive in anchor["positives"]:
                least, most = low * positive["positive_score"], high * positive["positive_score"]
                within = np.flatnonzero(other & (100 * scores >= least) & (100 * scores <= most))
                for i in within[best(ids[within], scores[within], negatives)]:
                    found.append((anchor["vec_id"], *positive.values(), ids[i], scores[i]))
        return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    mined = _meet(rows, anchors, counts, below, schema)
    by_score = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    mined = mined.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= negatives)
    return mined.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
