"""Near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets.

A document is the set of its shingles, runs of a few words in lower case.
For each of 512 hash functions the smallest hash over the set is found.  Eight
minima at a time form a band; documents that agree in a band are candidates.
Of every minimum only two bits are kept, packed into a signature, and the
similarity of a candidate pair is estimated from the number of equal bit
pairs, corrected for those that agree by chance.  Pairs whose estimate lies
far below the threshold are dropped; all others are confirmed on the full
sets.

Groups of copies are never expanded into all pairs.  Documents with equal sets
are one class from the start.  In each band the members are first compared
with one leader, the document that shares most
bands with others.  The links found join most members into components.  After
that, documents with a common leader are compared inside their tasks, but only
across components, and a task returns only links that join two of them.  So no
link between groups is lost, and links never outnumber the members of a group.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recprep.llm.arrow import map_slices
from recprep.llm.joining import alike, joining_links, shingle_sets
from recprep.llm.words import mix
from recprep.operators.components import connected_components
from recprep.sources.stages import materialize

BANDS = 64
ROWS = 8
BITS = 2
PLANE = 8  # 64-bit integers that hold one bit of each minimum
MARGIN = 0.11  # five standard errors of the estimate at the threshold


@lru_cache(maxsize=1)
def _functions() -> tuple[np.ndarray, np.ndarray]:
    seeds = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32)
    return seeds[: BANDS * ROWS] | np.uint32(1), seeds[BANDS * ROWS :]


def minima(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of every hash function over a non-empty set of 64-bit shingle hashes."""
    factor, shift = _functions()
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(len(factor), np.uint32(0xFFFFFFFF))
    for at in range(0, len(short), 512):
        np.minimum(low, (short[at : at + 512, None] * factor + shift).min(0), out=low)
    return low


def packed_bits(low: np.ndarray) -> np.ndarray:
    """Two bits of every minimum, one after the other in ``2 * PLANE`` integers."""
    mixed = low * np.uint32(0x9E3779B1)
    planes = []
    for bit in (31, 30):
        bits = np.zeros(PLANE * 64, np.uint8)
        bits[: len(low)] = (mixed >> np.uint32(bit)) & np.uint32(1)
        planes.append(np.packbits(bits).view(np.int64))
    return np.concatenate(planes)


def band_keys(low: np.ndarray) -> np.ndarray:
    rows = low.reshape(BANDS, ROWS).astype(np.uint64)
    key = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return key.view(np.int64)


def estimate(left: Column, right: Column) -> Column:
    """Similarity of two packed signatures, corrected for bits that agree by chance."""
    differing = sum(
        (F.bit_count(left[i].bitwiseXOR(right[i]).bitwiseOR(left[i + PLANE].bitwiseXOR(right[i + PLANE]))) for i in range(PLANE)),
        F.lit(0),
    )
    chance = 2.0**-BITS
    return (1 - differing / F.lit(float(BANDS * ROWS)) - chance) / (1 - chance)


def _likely(least: float) -> Callable[[pa.Table], Callable[[int], np.ndarray]]:
    """Which later rows of a group have an estimated similarity of at least ``least`` to a row."""
    most = int((1 - least) * (1 - 2.0**-BITS) * BANDS * ROWS)

    def of_group(table: pa.Table) -> Callable[[int], np.ndarray]:
        # bitwise_count takes the absolute value of signed integers.
        bits = table["bits"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(table.num_rows, -1)

        def later(i: int) -> np.ndarray:
            unequal = bits[i] ^ bits[i + 1 :]
            return np.bitwise_count(unequal[:, :PLANE] | unequal[:, PLANE:]).sum(1, dtype=np.int64) <= most

        return later

    return of_group


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose shingle sets reach the similarity, compared on whole texts."""
    both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("left")), "a")
    both = both.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("right")), "b")

    def work(batch: pa.RecordBatch) -> dict:
        left, right = shingle_sets(batch["left"], words), shingle_sets(batch["right"], words)
        keep = pa.array([alike(x, y, percent) for x, y in zip(left, right, strict=True)], pa.bool_())
        return {"src": batch["a"].filter(keep), "dst": batch["b"].filter(keep)}

    return map_slices(both.select("a", "b", "left", "right"), work, "src long, dst long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every id in ``docs``.

    Two documents are linked if the shared shingles are at least ``percent``
    of the union of their sets.  ``component_id`` is the smallest id reachable
    over links, ``kept`` marks that document.  Texts that are null or without
    words have no shingles and no links.  Rows without an id are left out; of
    repeated rows with one id the one with most shingles counts.
    """

    def describe(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch["text"], words)
        lows = [minima(s) if len(s) else None for s in sets]
        ids = [[int(mix(s * np.uint64(k)).sum(dtype=np.uint64).astype(np.int64)) for k in (3, 5)] for s in sets]
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "set1": pa.array([i[0] for i in ids], pa.int64()),
            "set2": pa.array([i[1] for i in ids], pa.int64()),
            "bits": pa.array([None if x is None else packed_bits(x) for x in lows], pa.list_(pa.int64())),
            "bands": pa.array([None if x is None else band_keys(x) for x in lows], pa.list_(pa.int64())),
        }

    schema = "doc_id long, n_shingles long, set1 long, set2 long, bits array<long>, bands array<long>"
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    described = materialize(map_slices(texts, describe, schema))
    same = ["n_shingles", "set1", "set2"]
    members = described.select("doc_id", *same)
    firsts = materialize(members.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first")))
    unique = described.join(firsts.select(F.col("first").alias("doc_id"), *same), ["doc_id", *same], "left_semi")
    banded = unique.select("doc_id", F.explode("bands").alias("band")).distinct()
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    met = materialize(banded.join(shared, "band"))
    # The text that others were copied from agrees with most of them, so it leads its bands.
    weight = met.groupBy("doc_id").agg(F.sum("members").alias("weight"))
    leader = F.max(F.struct("weight", (-F.col("doc_id")).alias("id")))
    leaders = met.join(weight, "doc_id").groupBy("band").agg(leader.alias("leader"))
    leaders = leaders.select("band", (-F.col("leader.id")).alias("leader"))
    buckets = materialize(met.join(leaders, "band").select("band", F.col("doc_id").alias("b"), "leader"))
    signed = unique.select("doc_id", "bits")

    def likely(pairs: DataFrame) -> DataFrame:
        both = pairs.join(signed.select(F.col("doc_id").alias("a"), F.col("bits").alias("left")), "a")
        both = both.join(signed.select(F.col("doc_id").alias("b"), F.col("bits").alias("right")), "b")
        return materialize(both.where(estimate(F.col("left"), F.col("right")) >= percent / 100 - MARGIN).select("a", "b"))

    led = buckets.where("b != leader").select(F.least("b", "leader").alias("a"), F.greatest("b", "leader").alias("b"))
    with_leader = likely(led.distinct())
    links = materialize(_confirmed(with_leader, texts, words, percent))
    nodes = buckets.select(F.col("b").alias("node"))
    joined = materialize(connected_components(nodes, links))
    # Documents that share a leader but are not one component yet: look for links among them.
    placed = buckets.join(joined.withColumnRenamed("node", "b"), "b").select("leader", "b", "component").distinct()
    open_groups = placed.groupBy("leader").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    placed = materialize(placed.join(open_groups.select("leader"), "leader", "left_semi"))
    if not placed.isEmpty():
        signed = unique.select(F.col("doc_id").alias("b"), "n_shingles", "bits")
        placed = placed.join(signed, "b").join(texts.withColumnRenamed("doc_id", "b"), "b")
        placed = placed.withColumnsRenamed({"b": "node", "leader": "group"})
        more = materialize(joining_links(placed, _likely(percent / 100 - MARGIN), words, percent))
        joined = connected_components(nodes, links.unionByName(more))
    # From classes of equal sets back to all documents.
    classes = firsts.join(joined.withColumnRenamed("node", "first"), "first", "left")
    classes = classes.select(*same, F.coalesce("component", "first").alias("component_id"))
    found = members.join(classes, same, "left").groupBy("doc_id")
    found = found.agg(F.max("n_shingles").alias("n_shingles"), F.max_by("component_id", "n_shingles").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def document_near_duplicates(spark, folder: str) -> DataFrame:
    """Group of near copies of every document, on shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), words=4)
