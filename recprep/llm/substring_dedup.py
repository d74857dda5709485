"""Substring deduplication on a compacted de Bruijn graph of words.

Every run of 13 words, a window, is an edge of a de Bruijn graph over the
corpus.  Neighbouring windows are kept together as a path as long as they
share their anchor, the five-word run with the smallest hash inside the
window.  Equal text has equal anchors wherever it stands, so paths of
different documents meet at their anchors:

* An anchor that only one document has is not repeated, and its path is done.
* If all documents continue alike around an anchor, its path does not branch,
  and all its windows are repeated by the same documents.
* Where documents differ around an anchor, as at the ends of a repeated
  passage, the path is taken apart into its windows, which are compared one by
  one.

Every repeated path keeps its coordinates in the first document that has it.
Paths that follow each other both in a document and in that source are compacted
into one span.  A span is verified by a cryptographic digest of its words at both
coordinates.  Should hashes have matched unequal words, the windows of the span
are compared anew by their words alone.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recprep.llm.arrow import map_slices
from recprep.llm.words import Words, blocks, mix, ngrams
from recprep.sources.stages import materialize

WINDOW = 13
ANCHOR = 5
ALL_BITS = (1 << 64) - 1


def paths(block: Words, window: int = WINDOW, mask: int = ALL_BITS) -> tuple[np.ndarray, ...]:
    """Row, first window (word position in its document), windows, anchor and content of every path.

    Only the bits of ``mask`` of anchors and contents are kept.
    """
    whole = ngrams(block.hashes, window)
    inside = block.rows[: len(whole)] == block.rows[window - 1 :] if len(whole) else np.zeros(0, bool)
    if not inside.any():
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    short = ngrams(block.hashes, ANCHOR)
    best, place = short[: len(whole)].copy(), np.arange(len(whole))
    for k in range(1, window - ANCHOR + 1):
        other = short[k : k + len(whole)]
        less = other < best
        best = np.where(less, other, best)
        place = np.where(less, np.arange(k, k + len(whole)), place)
    at = np.flatnonzero(inside)
    new = np.ones(len(at), bool)
    new[1:] = (place[at[1:]] != place[at[:-1]]) | (block.rows[at[1:]] != block.rows[at[:-1]])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(at)))
    start = at[first]
    content = mix(whole[start] * np.uint64(3) + whole[start + count - 1] + count.astype(np.uint64))
    begins = np.concatenate([[0], np.cumsum(block.counts)[:-1]])
    return block.rows[start], start - begins[block.rows[start]], count, best[start] & np.uint64(mask), content & np.uint64(mask << 32 & ALL_BITS)


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id, packed``: texts compressed for the way to other tasks."""

    def pack(batch: pa.RecordBatch) -> dict:
        press = zstandard.ZstdCompressor(level=3)
        texts = [None if t is None else press.compress(t.encode()) for t in batch["text"].to_pylist()]
        return {"doc_id": batch["doc_id"], "packed": pa.array(texts, pa.binary())}

    return map_slices(docs.select("doc_id", "text"), pack, "doc_id long, packed binary")


def _unpack(column: pa.Array) -> list[bytes]:
    press = zstandard.ZstdDecompressor()
    return [b"" if t is None else press.decompress(t) for t in column.to_pylist()]


def _spans(place: Column | str, windows: Column | str) -> Column:
    """Place and number of windows of a span in one number."""
    return F.shiftleft(F.col(place), 32) + F.col(windows)


def _unpacked(spans: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    marked = spans.values.to_numpy()
    return marked >> 32, marked & 0xFFFFFFFF


def _edges(docs: DataFrame, window: int, mask: int) -> DataFrame:
    """``doc_id, place, edge``: the hashes of the windows in the ``spans`` of every packed text."""

    def take_apart(batch: pa.RecordBatch) -> dict:
        rows, at, edges = [], [], []
        for i, (text, spans) in enumerate(zip(_unpack(batch["packed"]), batch["spans"], strict=True)):
            place, count = _unpacked(spans)
            own = np.repeat(place - np.cumsum(count) + count, count) + np.arange(count.sum())
            hashes = np.concatenate([b.hashes for b in blocks(pa.array([text], pa.binary()).cast(pa.string()))])
            rows.append(np.full(len(own), i))
            at.append(own)
            edges.append(ngrams(hashes, window)[own] & np.uint64(mask))
        return {
            "doc_id": batch["doc_id"].take(pa.array(np.concatenate(rows))),
            "place": pa.array(np.concatenate(at)),
            "edge": pa.array(np.concatenate(edges).view(np.int64)),
        }

    return map_slices(docs, take_apart, "doc_id long, place long, edge long")


def _digests(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id, place, windows, digest``: what the words of the ``spans`` of every packed text are."""

    def work(batch: pa.RecordBatch) -> dict:
        rows, places, counts, found = [], [], [], []
        for i, (text, spans) in enumerate(zip(_unpack(batch["packed"]), batch["spans"], strict=True)):
            words = text.split()
            place, count = _unpacked(spans)
            rows += [i] * len(place)
            places.append(place)
            counts.append(count)
            found += [hashlib.sha256(b" ".join(words[p : p + n + window - 1])).digest()[:16] for p, n in zip(place.tolist(), count.tolist(), strict=True)]
        return {
            "doc_id": batch["doc_id"].take(pa.array(rows, pa.int64())),
            "place": pa.array(np.concatenate(places)),
            "windows": pa.array(np.concatenate(counts)),
            "digest": pa.array(found, pa.binary()),
        }

    return map_slices(docs, work, "doc_id long, place long, windows long, digest binary")


def _at(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``doc_id, packed, spans`` of the documents that ``doc_id, place, windows`` rows name, each span once."""
    wanted = spans.select("doc_id", _spans("place", "windows").alias("span"))
    return _packed(docs).join(wanted.groupBy("doc_id").agg(F.collect_set("span").alias("spans")), "doc_id")


def _compacted(paths_: DataFrame) -> DataFrame:
    """Spans of ``doc_id, place, windows, first, source`` paths that continue each other in the document and in its source."""
    paths_ = paths_.withColumn("shift", F.col("place") - F.col("source")).repartition("doc_id")
    together = Window.partitionBy("doc_id", "first", "shift").orderBy("place")
    reached = F.max(F.col("place") + F.col("windows")).over(together.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("place") > reached, F.lit(True)).cast("int")
    numbered = paths_.withColumn("begins", begins).withColumn("span", F.sum("begins").over(together))
    spans = numbered.groupBy("doc_id", "first", "shift", "span").agg(
        F.min("place").alias("place"), F.max(F.col("place") + F.col("windows")).alias("end")
    )
    return spans.select("doc_id", "place", (F.col("end") - F.col("place")).alias("windows"), "first", (F.col("place") - F.col("shift")).alias("source"))


def _by_words(docs: DataFrame, spans: DataFrame, window: int, mask: int) -> DataFrame:
    """``doc_id, place, windows``: repeated windows among those that have a hash in common with ``spans``, told by their words."""
    doubtful = _edges(_at(docs, spans), window, mask).select("edge").distinct()

    def everything(batch: pa.RecordBatch) -> dict:
        counts = np.concatenate([b.counts for b in blocks(batch["text"])])
        long = np.flatnonzero(counts >= window)
        return {"doc_id": batch["doc_id"].take(pa.array(long)), "place": pa.array(np.zeros(len(long), np.int64)), "windows": pa.array(counts[long] - window + 1)}

    whole = map_slices(docs.select("doc_id", "text"), everything, "doc_id long, place long, windows long")
    alike = _edges(_at(docs, whole), window, mask).join(doubtful, "edge").select("doc_id", "place", F.lit(1).cast("bigint").alias("windows"))
    told = materialize(_digests(_at(docs, alike), window))
    firsts = told.groupBy("digest").agg(F.min("doc_id").alias("first"))
    return told.join(firsts, "digest").where("doc_id > first").select("doc_id", "place", "windows")


def _with_source(rows: DataFrame, key: str) -> DataFrame:
    """Rows whose key several documents have, with the ``first`` of them, the ``source`` place there, and the range of ``content``.

    All of it comes from one shuffle by the key, so that texts are read once.
    """
    alike = Window.partitionBy(key)
    ends = {"first": F.min("doc_id"), "last": F.max("doc_id"), "least": F.min("content"), "most": F.max("content")}
    rows = rows.withColumns({name: value.over(alike) for name, value in ends.items()}).where("first < last")
    source = F.min(F.when(F.col("doc_id") == F.col("first"), F.col("place"))).over(alike)
    return rows.withColumn("source", source)


def repeated_windows(docs: DataFrame, window: int = WINDOW, mask: int = ALL_BITS) -> DataFrame:
    """``doc_id, place, windows``: runs of windows that also start in a document with a smaller id.

    ``mask`` says which bits of the hashes are used; the result does not depend on it.
    """
    docs = docs.where("doc_id is not null and text is not null")

    def find(batch: pa.RecordBatch) -> dict:
        found = [(b.first, *paths(b, window, mask)) for b in blocks(batch["text"])]
        row = np.concatenate([f[0] + f[1] for f in found])
        place, count, anchor, content = (np.concatenate([f[k] for f in found]) for k in range(2, 6))
        return {
            "doc_id": batch["doc_id"].take(pa.array(row)),
            "place": pa.array(place * 16 + count),
            "anchor": pa.array(anchor.view(np.int64)),
            "content": pa.array((content >> np.uint64(32)).astype(np.int64)),
        }

    found = map_slices(docs, find, "doc_id long, place long, anchor long, content long")
    hits = _with_source(found, "anchor").withColumn("branches", F.col("least") < F.col("most")).where("branches or doc_id > first")
    hits = hits.select(
        "doc_id",
        F.shiftright("place", 4).alias("place"),
        F.col("place").bitwiseAND(F.lit(15)).alias("windows"),
        "branches",
        "first",
        F.shiftright("source", 4).alias("source"),
    )
    hits = materialize(hits)
    single = _edges(_at(docs, hits.where("branches")), window, mask).withColumn("content", F.lit(0))
    single = _with_source(single, "edge").where("doc_id > first")
    columns = ["doc_id", "place", "windows", "first", "source"]
    repeated = hits.where("not branches").select(*columns).unionByName(single.withColumn("windows", F.lit(1).cast("bigint")).select(*columns))
    spans = materialize(_compacted(repeated))
    sources = spans.select(F.col("first").alias("doc_id"), F.col("source").alias("place"), "windows")
    told = materialize(_digests(_at(docs, spans.select("doc_id", "place", "windows").unionByName(sources)), window))
    own = told.groupBy("doc_id", "place", "windows").agg(F.min("digest").alias("words"))
    there = own.select(F.col("doc_id").alias("first"), F.col("place").alias("source"), "windows", F.col("words").alias("source_words"))
    checked = spans.join(own, ["doc_id", "place", "windows"]).join(there, ["first", "source", "windows"])
    checked = materialize(checked.select("doc_id", "place", "windows", (F.col("words") == F.col("source_words")).alias("same")))
    sure, doubtful = (checked.where(c).select("doc_id", "place", "windows") for c in ("same", "not same"))
    return sure if doubtful.isEmpty() else sure.unionByName(_by_words(docs, doubtful, window, mask))


def dedupe_substrings(docs: DataFrame, window: int = WINDOW, mask: int = ALL_BITS) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` for every row: what is left of each text, words joined by one space.

    A word goes if a run of ``window`` words that covers it also starts in a
    document with a smaller id.  The input decides, not what is left of it.
    Null texts have no words.  Rows without an id lose nothing, and repeated
    rows with one id do not count as each other's source.  Other columns are
    ignored, and an empty table gives no rows.  ``mask`` is for tests: which bits
    of the hashes are used.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    runs = repeated_windows(docs, window, mask).groupBy("doc_id").agg(F.collect_list(_spans("place", "windows")).alias("spans"))

    def cut(batch: pa.RecordBatch) -> dict:
        total, removed, left = [], [], []
        for text, spans in zip(_unpack(batch["packed"]), batch["spans"], strict=True):
            words = text.split()
            total.append(len(words))
            if spans.is_valid:
                place, count = _unpacked(spans)
                cover = np.bincount(place, minlength=len(words) + 1)
                cover -= np.bincount(place + count + window - 1, minlength=len(words) + 1)
                words = list(compress(words, np.cumsum(cover[:-1]) == 0))
            removed.append(total[-1] - len(words))
            left.append(b" ".join(words).decode())
        counts = {"n_words": pa.array(total, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
        return {"doc_id": batch["doc_id"], **counts, "text": pa.array(left, pa.string())}

    joined = _packed(docs).join(runs, "doc_id", "left")
    return map_slices(joined, cut, "doc_id long, n_words long, n_removed long, text string")


def document_substring_dedup(spark, folder: str) -> DataFrame:
    """Words that every document keeps after removal of passages of 13 words and more that stand in an earlier one."""
    found = dedupe_substrings(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
