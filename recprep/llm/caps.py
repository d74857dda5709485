"""Near-duplicate embeddings by spherical-cap filters from random product codes.

A filter is a direction; it catches the vectors within a cap around it.  The
directions form a product code: the two halves of a direction are taken from
two short lists of random codewords, so a vector's scores with all directions
are sums of its scores with few codewords.  One code misses up to a quarter of
the pairs at a cosine of 0.9, so several independent codes are used, which
together miss at most one or two in a thousand.  Vectors are dealt out by the
first codeword of their filters, in large tables also by ranges of the second
one, so that a vector is sent to no more groups than it has filters, however
many vectors there are.  Every pair that shares a filter is verified by its
cosine in double precision.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recprep.llm.arrow import map_slices
from recprep.operators.components import connected_components
from recprep.sources.stages import materialize

CODES = 5
CODEWORDS = 128
CAP = 3.0  # in standard deviations of the score of a random vector
PAIRS = 1 << 22  # pairs that are in memory together
BLOCK = 1 << 17  # vectors that are compared in one task
CAUGHT = 0.1  # twice the share of random vectors in the caps of one first codeword


@lru_cache(maxsize=32)
def _code(size: int, code: int) -> np.ndarray:
    """Codewords of both halves of a randomly turned space, as columns, scaled to scores of unit variance."""
    rng = np.random.default_rng((size, code))
    turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
    half = (size + 1) // 2
    words = []
    for part in (turn[:, :half], turn[:, half:]):
        word = rng.normal(size=(part.shape[1], CODEWORDS))
        words.append(part @ (word / np.maximum(np.linalg.norm(word, axis=0), 1e-12) * np.sqrt(part.shape[1])))
    return np.concatenate(words, 1)


def scores(unit: np.ndarray, code: int) -> tuple[np.ndarray, np.ndarray]:
    """How far above the edge of the caps each row of ``unit`` is with either half; a cap holds it if the sum is not negative."""
    size = unit.shape[1]
    # Row by row, so that a vector has the same scores in whatever company.
    both = (unit[:, None, :] @ _code(size, code))[:, 0]
    # Scores of short vectors end at the root of their length.
    return both[:, :CODEWORDS] - min(CAP, 0.6 * np.sqrt(size)), both[:, CODEWORDS:]


def _shared_before(unit: np.ndarray, a: np.ndarray, b: np.ndarray, code: int, word: int) -> np.ndarray:
    """Whether the rows ``a`` and ``b`` of ``unit`` share a cap of an earlier code, or of an earlier first codeword of this one."""
    met = np.zeros(len(a), bool)
    for c in range(code + 1):
        first, second = scores(unit, c)
        for w in range(word if c == code else CODEWORDS):
            inside = np.flatnonzero(first[:, w] + second.max(1) >= 0)
            if len(inside) < 2:
                continue
            holds = np.zeros((len(unit), CODEWORDS // 8), np.uint8)
            holds[inside] = np.packbits(first[inside, w, None] + second[inside] >= 0, axis=1)
            holds = holds.view(np.uint64)
            open_pairs = np.flatnonzero(~met)
            met[open_pairs] = (holds[a[open_pairs]] & holds[b[open_pairs]]).any(1)
    return met


def _valid_unit(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray | None]]:
    out = []
    for v in column.to_pylist():
        x = None if v is None or not v or any(c is None for c in v) else np.array(v, np.float64)
        if x is not None:
            top = np.abs(x).max()
            x = x / top / np.linalg.norm(x / top) if np.isfinite(top) and top > 0 else None
        out.append(x)
    return np.array([x is not None for x in out], bool), out


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` places the smallest one reachable over the pairs ``a, b``."""
    low = np.arange(n)
    while True:
        least = np.minimum(low[a], low[b])
        new = low.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == low).all():
            return low
        low = new


def second_ranges(vectors: int) -> int:
    """Into how many ranges the second codewords are cut, a power of two, so that a group of random vectors fits a block."""
    ranges = 1
    while ranges < CODEWORDS and vectors * CAUGHT > BLOCK * ranges:
        ranges *= 2
    return ranges


def dealt_vectors(vectors: DataFrame, ranges: int) -> DataFrame:
    """``vectors`` once for every group that compares them; ``size, word, low, high`` name the group.

    ``word`` stands for a code, its first codeword and one of the ``ranges`` of the second.
    """

    def deal(batch: pa.RecordBatch) -> dict:
        units = batch["unit"].to_pylist()
        rows, words = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size in {len(u) for u in units}:
            own = np.array([i for i, u in enumerate(units) if len(u) == size])
            for part in np.array_split(own, len(own) * ranges // 4096 + 1):
                unit = np.frombuffer(b"".join([units[i] for i in part])).reshape(len(part), -1)
                for code in range(CODES):
                    first, second = scores(unit, code)
                    highest = second.reshape(len(part), ranges, -1).max(2)
                    row, word, within = np.nonzero(first[:, :, None] + highest[:, None] >= 0)
                    rows.append(part[row])
                    words.append((code * CODEWORDS + word) * ranges + within)
        at = pa.array(np.concatenate(rows))
        return {"node": batch["node"].take(at), "word": pa.array(np.concatenate(words)), "size": pa.array([len(u) for u in units], pa.int32()).take(at)}

    dealt = materialize(map_slices(vectors, deal, "node long, word long, size int"))
    # Only where many vectors are alike, a group is cut into blocks, and every pair of blocks is a group of its own.
    large = dealt.groupBy("size", "word").count().select("size", "word", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    caught = dealt.join(large, ["size", "word"]).join(vectors, "node")
    caught = caught.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
    caught = caught.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    return caught.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("other", "blocks")


def embedding_links(vectors: DataFrame, cosine: float) -> DataFrame:
    """``src, dst, links``: what every cap tells about its ``node, unit, copies`` rows.

    Rows are linked if their cosine is at least ``cosine``; every such pair is
    counted in one cap.  A row of the result says how many vectors are linked
    with ``src`` there, copies included, and joins it to ``dst``, the smallest row
    reachable over the pairs of that cap.  So a cap returns no more rows than it
    holds, however many pairs there are.  ``vectors`` is read several times, so
    pass saved rows.
    """
    ranges = second_ranges(vectors.count())

    def verify(group: pa.Table) -> pa.Table:
        dealt_by, within = divmod(group["word"][0].as_py(), ranges)
        code, word = divmod(dealt_by, CODEWORDS)
        node, own = group["node"].to_numpy(), group["own"].to_numpy()
        two_blocks = group["low"][0].as_py() != group["high"][0].as_py()
        copies = group["copies"].to_numpy()
        x = np.frombuffer(b"".join(group["unit"].to_pylist())).reshape(len(node), -1)
        holds = np.zeros((len(x), CODEWORDS), bool)
        for at in range(0, len(x), 4096):
            first, second = scores(x[at : at + 4096], code)
            holds[at : at + 4096] = first[:, word, None] + second >= 0
        rows = np.arange(len(node))
        links, low, found = np.zeros(len(node)), rows, []

        def settle() -> None:
            nonlocal links, low
            a, b = (np.concatenate(side) for side in zip(*found, strict=True))
            found.clear()
            used, where = np.unique(np.concatenate([a, b]), return_inverse=True)
            new = ~_shared_before(x[used], where[: len(a)], where[len(a) :], code, word)
            a, b = a[new], b[new]
            links = links + np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
            low = smallest_reachable(len(node), np.concatenate([a, rows]), np.concatenate([b, low]))

        width = CODEWORDS // ranges
        for k in range(within * width, (within + 1) * width):
            inside = np.flatnonzero(holds[:, k])
            step = min(1024, max(1, PAIRS // max(len(inside), 1)))
            for at in range(0, len(inside), step):
                part = inside[at : at + step]
                a, b = np.nonzero(x[part] @ x[inside[at:]].T >= cosine)
                a, b = part[a], inside[at:][b]
                new = (a < b) & ((own[a] != own[b]) | (not two_blocks))
                a, b = a[new], b[new]
                # The pair is reported by the first cap that holds both.
                new = ~(holds[a, :k] & holds[b, :k]).any(1)
                if new.any():
                    found.append((a[new], b[new]))
                if sum(len(pair[0]) for pair in found) >= PAIRS:
                    settle()
        if found:
            settle()
        linked = np.flatnonzero(links)
        dst = node[low[linked]]
        return pa.table({"src": pa.array(node[linked]), "dst": pa.array(dst), "links": pa.array(links[linked].astype(np.int64))})

    return dealt_vectors(vectors, ranges).groupBy("size", "word", "low", "high").applyInArrow(verify, "src long, dst long, links long")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every id of ``vec_id, embedding`` rows.

    Vectors are linked if their cosine is at least ``cosine``.  Vectors that
    are null, empty or zero, or hold null or non-finite components, link with
    nothing, and so do vectors of different lengths.  Rows without an id are
    left out; repeated rows with one id count as one vector, the smallest.
    Equal vectors are compared once and counted as often as they occur.  Other
    columns are ignored, and an empty table gives no rows.
    """

    def normalise(batch: pa.RecordBatch) -> dict:
        _, units = _valid_unit(batch["embedding"])
        return {"vec_id": batch["vec_id"], "unit": pa.array([None if u is None else u.tobytes() for u in units], pa.binary())}

    chosen = vectors.where("vec_id is not null").select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
    units = map_slices(chosen, normalise, "vec_id long, unit binary").groupBy("vec_id").agg(F.min("unit").alias("unit"))
    units = materialize(units.withColumn("same", F.sha2("unit", 256)))
    classes = units.where("unit is not null").groupBy("same")
    classes = materialize(classes.agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("unit").alias("unit")))
    links = materialize(embedding_links(classes.select("node", "unit", "copies"), cosine))
    others = links.groupBy("src").agg(F.sum("links").alias("others"))
    joined = connected_components(classes.select("node"), links)
    told = classes.drop("unit").join(joined, "node").join(others.withColumnRenamed("src", "node"), "node", "left")
    told = told.select("same", "component", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"))
    component = F.coalesce("component", "vec_id")
    return units.join(told, "same", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )


def embedding_near_duplicates(spark, folder: str) -> DataFrame:
    """Links and group of every embedding with a cosine of 0.9 or more."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
