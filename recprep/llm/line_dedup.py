"""Line deduplication by pairwise alignment of overlapping documents.

Documents overlap if they share a line of some length.  Every line that repeats
points each document holding it to one partner, the first document that holds
it, and so do every two long lines in a row; so a line in a third of the corpus
makes one pair per document, never all pairs, and is removed however many
documents hold it.  Exact copies of an earlier document are emptied without an
alignment.

The alignment is a patience diff: lines that are unique in both documents are
matched in their longest common order, and the matches grow over equal lines
next to them.  The gaps between matches are aligned again, the first occurrence
of a line with the first, the second with the second, until they have no line of
some length in common.  The common blocks are deleted from the later document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recprep.llm.arrow import map_slices
from recprep.sources.stages import materialize

MIN_WORDS = 5


def longest_rising(values: list[int]) -> list[int]:
    """Positions of a longest strictly rising selection of ``values``, by patience sorting."""
    tops, piles, back = [], [], []
    for i, v in enumerate(values):
        pile = bisect_left(tops, v)
        back.append(piles[pile - 1] if pile else -1)
        if pile == len(tops):
            tops.append(v)
            piles.append(i)
        else:
            tops[pile], piles[pile] = v, i
    out, i = [], piles[-1] if piles else -1
    while i >= 0:
        out.append(i)
        i = back[i]
    return out[::-1]


def numbered(lines: list[int], low: int, high: int, anchors: set[int]) -> dict[tuple[int, int], int]:
    """Position of every occurrence of the ``anchors`` between ``low`` and ``high``, by line and number of the occurrence."""
    seen: Counter = Counter()
    where = {}
    for i in range(low, high):
        line = lines[i]
        if line in anchors:
            where[line, seen[line]] = i
            seen[line] += 1
    return where


def common_blocks(earlier: list[int], later: list[int], long_lines: list[int] | None = None) -> list[int]:
    """Positions in ``later`` of the lines that a patience diff aligns with ``earlier``.

    Only ``long_lines``, by default all lines, are looked for in the gaps
    between the lines that are unique in both.
    """
    once = {line for line, n in Counter(earlier).items() if n == 1} & {line for line, n in Counter(later).items() if n == 1}
    repeated = set(earlier).intersection(later if long_lines is None else long_lines)
    matched: list[int] = []
    gaps = [(0, len(later), 0, len(earlier), once)]
    while gaps:
        start_j, end_j, start_i, end_i, anchors = gaps.pop()
        where = numbered(earlier, start_i, end_i, anchors)
        pairs = [(j, where[key]) for key, j in numbered(later, start_j, end_j, anchors).items() if key in where]
        chosen = [pairs[k] for k in longest_rising([i for _, i in pairs])]
        if not chosen and anchors is repeated:
            continue
        next_j, next_i = start_j, start_i
        for k, (j, i) in enumerate(chosen):
            low_j, low_i = j, i
            while low_j > next_j and low_i > next_i and later[low_j - 1] == earlier[low_i - 1]:
                low_j, low_i = low_j - 1, low_i - 1
            high_j, high_i = chosen[k + 1] if k + 1 < len(chosen) else (end_j, end_i)
            a, b = j + 1, i + 1
            while a < high_j and b < high_i and later[a] == earlier[b]:
                a, b = a + 1, b + 1
            matched += range(low_j, a)
            if next_j < low_j and next_i < low_i:
                gaps.append((next_j, low_j, next_i, low_i, repeated))
            next_j, next_i = a, b
        if next_j < end_j and next_i < end_i:
            gaps.append((next_j, end_j, next_i, end_i, repeated))
    return sorted(matched)


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, removed``: positions, from 0, of the lines of a document that an earlier one has in common with it.

    Lines of fewer than ``min_words`` words do not make documents overlap, but
    are removed inside a common block.  Documents without an id or a text and
    those that lose nothing are left out.
    """
    lines = F.split("text", "\n", -1)
    long = F.filter(lines, lambda x: F.size(F.split(x, " ")) >= min_words)
    hashed = materialize(
        docs.where("doc_id is not null and text is not null").select(
            "doc_id",
            F.sha2("text", 256).alias("whole"),
            F.transform(lines, lambda x: F.xxhash64(x)).alias("lines"),
            F.transform(long, lambda x: F.xxhash64(x)).alias("long_lines"),
        )
    )
    firsts = hashed.where("size(long_lines) > 0").groupBy("whole").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copies = hashed.select("doc_id", "whole", F.size("lines").alias("n")).join(firsts.where("first < last"), "whole").where("doc_id > first")
    copies = materialize(copies.select("doc_id", "whole", "n"))
    emptied = copies.select("doc_id", F.sequence(F.lit(0), F.col("n") - 1).alias("removed"))
    hashed = hashed.join(copies.select("doc_id", "whole"), ["doc_id", "whole"], "left_anti")
    # A line's first holder may have it in other company, so two long lines in a row are looked up as well.
    in_a_row = F.zip_with("long_lines", F.slice("long_lines", 2, F.greatest(F.size("long_lines"), F.lit(1))), lambda x, y: F.xxhash64(x, y))
    held = hashed.select("doc_id", F.explode(F.array_distinct(F.concat("long_lines", in_a_row))).alias("line"))
    known = held.groupBy("line").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    known = known.where("first < last").select("line", "first")
    pairs = held.join(known, "line").where("first < doc_id").select("doc_id", "first").distinct()
    both = pairs.join(hashed.withColumnRenamed("lines", "later"), "doc_id")
    both = both.join(hashed.select(F.col("doc_id").alias("first"), F.col("lines").alias("earlier")), "first")

    def align(batch: pa.RecordBatch) -> dict:
        found = [common_blocks(*x) for x in zip(*(batch[c].to_pylist() for c in ("earlier", "later", "long_lines")), strict=True)]
        return {"doc_id": batch["doc_id"], "removed": pa.array(found, pa.list_(pa.int32()))}

    kind = docs.schema["doc_id"].dataType.simpleString()
    aligned = map_slices(both.select("doc_id", "earlier", "later", "long_lines"), align, f"doc_id {kind}, removed array<int>")
    # At most one position per line of the document.
    single = aligned.select("doc_id", F.explode("removed").alias("at")).distinct()
    found = single.groupBy("doc_id").agg(F.sort_array(F.collect_list("at")).alias("removed"))
    return found.unionByName(emptied)


def without_lines(texts: pa.Array, gone: pa.Array) -> pa.Array:
    """Each text without the lines at the given positions, in one pass over its lines."""
    kept = []
    for text, positions in zip(texts.to_pylist(), gone.to_pylist(), strict=True):
        dropped = set(positions or ())
        lines = text.split("\n") if text is not None else None
        kept.append(None if lines is None else "\n".join(line for i, line in enumerate(lines) if i not in dropped))
    return pa.array(kept, pa.string())


def dedupe_lines(docs: DataFrame, min_words: int = MIN_WORDS, count: str = "removed_lines") -> DataFrame:
    """All rows and columns of ``docs``; ``text`` without the removed lines, and their number as ``count``.

    A document that is common with earlier ones as a whole keeps an empty
    text.  Null texts stay null, and rows without an id lose nothing.  Repeated
    rows with one id are the same document: they do not remove each other's
    lines, and each loses the lines that any of them loses.  A column of
    ``docs`` that is named like ``count`` is replaced; all others may have any
    name.  An empty table gives no rows.
    """
    gone = repeated_lines(docs, min_words).groupBy("doc_id").agg(F.flatten(F.collect_list("removed")).alias("gone"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id")
    joined = rows.join(gone, "doc_id", "left")
    # Only texts that lose lines are sent to Python.
    # A filter on the new text would have it computed twice if the function counted as deterministic.
    shorten = F.arrow_udf(without_lines, "string").asNondeterministic()
    shortened = shorten(F.when(F.col("gone").isNotNull(), F.col("row.text")), "gone")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(shortened)
    number = F.when(F.col("gone").isNull(), F.lit(0)).otherwise(F.size(F.array_distinct("gone")))
    columns = [text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != count]
    return joined.select(*columns, number.alias(count))


def document_line_dedup(spark, folder: str) -> DataFrame:
    """Every document with its text freed of line blocks that an earlier document has in common with it."""
    return dedupe_lines(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "text", "removed_lines")
