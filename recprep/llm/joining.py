"""Links that join groups of similar documents, found without listing all pairs of a group."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recprep.llm.words import blocks, ngrams

BLOCK = 1024  # documents, and shingles, of a group that one task compares with as many others
BLOCK_SHINGLES = 2_000_000


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text; a text of fewer words has them all as one shingle."""
    out = []
    for block in blocks(column, lower=True):
        found = ngrams(block.hashes, words)
        at = 0
        for n in block.counts.tolist():
            own = found[at : at + n - words + 1] if n >= words else ngrams(block.hashes[at : at + n], n) if n else found[:0]
            out.append(np.unique(own))
            at += n
    return out


def alike(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` of their union, and anything at all."""
    if 100 * min(len(left), len(right)) < percent * max(len(left), len(right)):
        return False
    at = np.searchsorted(left, right)
    shared = int((left[np.minimum(at, len(left) - 1)] == right).sum()) if len(left) else 0
    return shared > 0 and 100 * shared >= percent * (len(left) + len(right) - shared)


def joining_links(
    placed: DataFrame, likely: Callable[[pa.Table], Callable[[int], np.ndarray]], words: int, percent: int
) -> DataFrame:
    """``src, dst``: confirmed links inside the groups of ``placed`` that join different components.

    ``placed`` has ``group, node, component, n_shingles, text`` and the columns
    that ``likely`` reads to tell which later rows of a group may be similar to
    a row.  Those pairs are confirmed on their whole shingle sets where they
    meet, and pairs that earlier links have joined are passed over, so a group
    returns fewer links than it has members.  Large groups are cut into blocks,
    by members and by shingles, and every pair of blocks is a group of its own.
    """
    sizes = placed.groupBy("group").agg(F.count(F.lit(1)).alias("members"), F.sum("n_shingles").alias("shingles"))
    cut = F.ceil(F.greatest(F.col("members") / BLOCK, F.col("shingles") / BLOCK_SHINGLES))
    parts = placed.join(sizes.select("group", cut.alias("blocks")), "group")
    parts = parts.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
    parts = parts.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    parts = parts.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))

    def link(table: pa.Table) -> pa.Table:
        node, component, own = (table[c].to_numpy().copy() for c in ("node", "component", "own"))
        one_block = table["low"][0].as_py() == table["high"][0].as_py()
        src, dst = [], []
        if (component != component[0]).any():
            later = likely(table)
            sets = shingle_sets(table["text"].combine_chunks(), words)
            for i in range(len(node) - 1):
                open_pairs = later(i) & (component[i + 1 :] != component[i])
                for j in np.flatnonzero(open_pairs & (one_block | (own[i + 1 :] != own[i]))) + i + 1:
                    if component[i] != component[j] and alike(sets[i], sets[j], percent):
                        src.append(node[i])
                        dst.append(node[j])
                        component[component == component[j]] = component[i]
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

    return parts.drop("other", "blocks", "n_shingles").groupBy("group", "low", "high").applyInArrow(link, "src long, dst long")
