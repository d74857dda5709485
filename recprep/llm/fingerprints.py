"""MinHash fingerprints of documents.

A document is the set of its shingles, runs of five words in lower case.  Each
of 128 random functions ``a * x + b`` orders the hashes of all shingles anew,
and the smallest value under each is kept.  The share of functions for which
two documents keep the same value estimates the Jaccard similarity of their
sets, with a standard error of 0.04 or less.

Groups of similar documents are found by bands of four values each: documents
that agree in a band meet in Spark, and their similarity is verified on their
whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recprep.llm.arrow import map_slices
from recprep.llm.joining import joining_links
from recprep.llm.words import Words, blocks, mix, ngrams
from recprep.operators.components import connected_components
from recprep.sources.stages import materialize

WORDS = 5
FUNCTIONS = 128
BAND = 4
MARGIN = 0.2  # more than five standard errors


@lru_cache(maxsize=1)
def _functions() -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and shifts of the random functions."""
    drawn = np.random.default_rng(11).integers(0, 2**64, (2, FUNCTIONS), np.uint64)
    return drawn[0] | np.uint64(1), drawn[1]


def _shingles(block: Words, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of a block and the document of each; documents of fewer words are one shingle."""
    found = ngrams(block.hashes, words)
    whole = block.rows[: len(found)] == block.rows[len(block.rows) - len(found) :]
    hashes, rows = [found[whole]], [block.rows[: len(found)][whole]]
    ends = np.cumsum(block.counts)
    for n in range(1, words):
        short = np.flatnonzero(block.counts == n)
        if len(short):
            hashes.append(ngrams(block.hashes, n)[ends[short] - n])
            rows.append(short)
    order = np.argsort(np.concatenate(rows), kind="stable")
    return np.concatenate(hashes)[order], np.concatenate(rows)[order]


def signatures(texts: pa.Array, words: int = WORDS) -> np.ndarray:
    """The smallest value under each function for every text, as 16 bits; all ones for texts without words."""
    out = np.full((len(texts), FUNCTIONS), 0xFFFF, np.uint16)
    for block in blocks(texts, lower=True):
        hashes, rows = _shingles(block, words)
        if not len(rows):
            continue
        first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
        for k, (a, b) in enumerate(zip(*_functions(), strict=True)):
            low = np.minimum.reduceat(hashes * a + b, first)
            # The smallest values of large sets all start with zeros.
            out[block.first + rows[first], k] = mix(low) >> np.uint64(48)
    return out


def fingerprint(text: Column | str) -> Column:
    """Fingerprint of a text column: four hexadecimal digits per function.

    Equal texts have equal fingerprints.  Null texts count as empty, and all
    texts without words have the same one.
    """

    def of(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes().hex() for row in signatures(texts).astype(">u2")], pa.string())

    return F.arrow_udf(of, "string")(text)


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimated similarity of the documents behind two fingerprints, from 0 to 1; null if one is null."""

    def of(a: pa.Array, b: pa.Array) -> pa.Array:
        digits = [np.array(x.fill_null("0" * 4 * FUNCTIONS).to_pylist(), f"S{4 * FUNCTIONS}").view("S4").reshape(len(x), -1) for x in (a, b)]
        known = a.is_valid().to_numpy(zero_copy_only=False) & b.is_valid().to_numpy(zero_copy_only=False)
        return pa.array((digits[0] == digits[1]).mean(1), mask=~known)

    return F.arrow_udf(of, "double")(left, right)


def _likely(least: float) -> Callable[[pa.Table], Callable[[int], np.ndarray]]:
    """Which later rows of a group agree with a row in at least this share of their ``signature``."""

    def of_group(table: pa.Table) -> Callable[[int], np.ndarray]:
        values = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(table.num_rows, -1)
        return lambda i: (values[i] == values[i + 1 :]).mean(1) >= least

    return of_group


def similar_documents(docs: DataFrame, percent: int = 80, words: int = WORDS) -> DataFrame:
    """``doc_id, component_id`` for every id in ``docs``: the smallest id that links of similar documents lead to.

    Two documents are linked if they share a band and at least ``percent`` of
    the union of their shingle sets.  Equal texts are one document until the
    end, so copies cost nothing.  Texts that are null or without words link with
    nothing.  Rows without an id are left out; repeated rows with one id are
    one document and join the groups of all their texts.  Other columns are
    ignored, and an empty table gives no rows.
    """

    def describe(batch: pa.RecordBatch) -> dict:
        found = signatures(batch["text"], words)
        keys = np.zeros((len(found), FUNCTIONS // BAND), np.uint64) + np.arange(FUNCTIONS // BAND, dtype=np.uint64)
        for k in range(BAND):
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + found[:, k::BAND])
        counts = np.concatenate([np.zeros(0, np.int64), *[b.counts for b in blocks(batch["text"])]])
        bands = [k.tolist() if n else None for k, n in zip(keys.view(np.int64), counts, strict=True)]
        return {
            "doc_id": batch["doc_id"],
            "text_id": batch["text_id"],
            "n_shingles": pa.array(np.maximum(counts - words + 1, 1)),
            "signature": pa.array([row.tobytes() for row in found], pa.binary()),
            "bands": pa.array(bands, pa.list_(pa.int64())),
        }

    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    known = known.withColumn("text_id", F.sha2("text", 256))
    schema = "doc_id long, text_id string, n_shingles long, signature binary, bands array<long>"
    described = materialize(map_slices(known, describe, schema))
    members = described.where("bands is not null").select("doc_id", "text_id")
    firsts = materialize(members.groupBy("text_id").agg(F.min("doc_id").alias("node")))
    first = firsts.withColumnRenamed("node", "doc_id")
    unique = described.join(first, ["doc_id", "text_id"], "left_semi").dropDuplicates(["text_id"]).withColumnRenamed("doc_id", "node")
    banded = materialize(unique.select("node", "text_id", F.explode("bands").alias("band")))
    leaders = banded.groupBy("band").agg(F.min("node").alias("group"), F.max("node").alias("last")).where("group < last")
    met = banded.join(leaders.select("band", "group"), "band").select("group", "node", "text_id").distinct()
    placed = met.withColumn("component", F.col("node")).join(unique.select("text_id", "n_shingles", "signature"), "text_id")
    texts = known.join(first, ["doc_id", "text_id"], "left_semi").dropDuplicates(["text_id"]).select("text_id", "text")
    links = joining_links(placed.join(texts, "text_id").drop("text_id"), _likely(percent / 100 - MARGIN), words, percent)
    copies = members.join(firsts, "text_id").select(F.col("doc_id").alias("src"), F.col("node").alias("dst"))
    joined = connected_components(known.select(F.col("doc_id").alias("node")), copies.unionByName(links))
    return joined.select(F.col("node").alias("doc_id"), F.col("component").alias("component_id"))
