"""Text quality by supervised subword embeddings.

Every word and every run of three or four bytes around and inside a word has
a learned vector, found by hash; so has every pair of neighbouring words,
where all words that repeat their predecessor share one.  A document is the average of its vectors,
and a softmax layer on that average tells good text from bad.  Vectors and
layer are trained together by stochastic gradient descent in numpy.

After training, the layer is folded into the vectors: the average of vectors
times the layer equals the average of one number per feature, so scoring
reads a single table of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recprep.llm.arrow import map_slices
from recprep.llm.labelled import PER_LABEL, id_fold, labelled_sample
from recprep.llm.words import blocks, separators

BUCKETS = 1 << 17
DIMENSIONS = 8
EPOCHS = 8
LEAST_STEPS = 1500
BATCH = 32
RATE = 20.0
_SPREAD = np.uint32(0x9E3779B1)


def features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, and per block the feature buckets with the row of each, counted from the first row.

    Subwords start or end at white space at most: none reaches into a second word.
    """
    for block in blocks(column):
        found = [(block.hashes % np.uint64(BUCKETS)).astype(np.int64)]
        rows = [block.rows]
        pairs = np.flatnonzero(block.rows[1:] == block.rows[:-1])
        # Equal words cancel out: a repeated word has the same bucket whatever the word.
        found.append(((block.hashes[pairs] ^ block.hashes[pairs + 1]) % np.uint64(BUCKETS)).astype(np.int64))
        rows.append(block.rows[pairs])
        data = np.where(separators()[block.data], 32, block.data).astype(np.uint32)
        space = data == 32
        lengths = np.zeros(len(block.counts), np.int64)
        row_of = None
        if len(block.counts) > 1:
            starts = block.row_starts
            lengths = np.diff(np.append(starts, len(data)))
            row_of = np.repeat(np.arange(len(lengths)), lengths)
        for n in (3, 4):
            if len(data) < n:
                continue
            size = len(data) - n + 1
            code = data[:size] * np.uint32(n)
            for k in range(1, n):
                code = code * np.uint32(257) + data[k : k + size]
            whole = ~space[1 : size + 1]
            if n == 4:
                whole &= ~space[2 : size + 2]
            if row_of is not None:
                whole &= row_of[:size] == row_of[n - 1 :]
            at = np.flatnonzero(whole)
            found.append(((code[at] * _SPREAD) >> np.uint32(15)).astype(np.int64))
            rows.append(row_of[at] if row_of is not None else np.zeros(len(at), np.int64))
        yield block.first, np.concatenate(found), np.concatenate(rows)


def fit(texts: list[str], labels: np.ndarray) -> np.ndarray:
    """One number per feature, and the layer's offset last.  Without both labels every document scores 0.5."""
    if len(set(labels.tolist())) < 2:
        return np.zeros(BUCKETS + 1, np.float32)
    bags = []
    for text in texts:
        own = [f[1] for f in features(pa.array([text]))]
        used, counts = np.unique(np.concatenate(own or [np.zeros(0, np.int64)]), return_counts=True)
        bags.append((used.astype(np.int32), (counts / max(counts.sum(), 1)).astype(np.float32)))
    rng = np.random.default_rng(0)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, offset = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    per_epoch = len(bags) // BATCH + 1
    epochs = max(EPOCHS, LEAST_STEPS // per_epoch)
    steps, step = epochs * per_epoch, 0
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), BATCH):
            batch = [i for i in order[at : at + BATCH] if len(bags[i][0])]
            rate = RATE * (1 - step / steps)
            step += 1
            if not batch:
                continue
            used = np.concatenate([bags[i][0] for i in batch])
            share = np.concatenate([bags[i][1] for i in batch])
            sizes = np.array([len(bags[i][0]) for i in batch])
            mean = np.add.reduceat(vectors[used] * share[:, None], np.cumsum([0, *sizes[:-1]]))
            logit = mean @ layer + offset
            p = np.exp(logit - logit.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(batch)), labels[batch]] -= 1
            p /= len(batch)
            back = p @ layer.T
            layer -= 0.05 * rate * (mean.T @ p)
            offset -= 0.01 * rate * p.sum(0)
            for k in range(DIMENSIONS):
                vectors[:, k] -= rate * np.bincount(used, share * np.repeat(back[:, k], sizes), BUCKETS)
    return np.append(vectors @ (layer[:, 1] - layer[:, 0]), offset[1] - offset[0]).astype(np.float32)


def score_column(table: np.ndarray, column: pa.Array) -> np.ndarray:
    """Probability of good quality for each text of a column; 0 for texts without words once labels were learned."""
    total, counts = np.zeros(len(column)), np.zeros(len(column))
    for first, found, rows in features(column):
        n = int(rows.max()) + 1 if len(rows) else 0
        total[first : first + n] += np.bincount(rows, table[found], n)
        counts[first : first + n] += np.bincount(rows, minlength=n)
    score = 1 / (1 + np.exp(-np.clip(total / np.maximum(counts, 1) + table[-1], -500, 500)))
    return np.where(counts > 0, score, 0.0 if table.any() else 0.5)


def fit_from_labels(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> np.ndarray:
    """Fit to ``labels.quality``, leaving out the third of the documents that is held out for tests."""
    sample = labelled_sample(docs, labels, "quality", id_fold("doc_id", 3) != 1, per_label)
    return fit([t or "" for t in sample["text"]], sample["label"].to_numpy())


def score_documents(docs: DataFrame, table: np.ndarray) -> DataFrame:
    """``doc_id, score`` of every row of ``docs``.  Repeated rows score alike; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def work(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], "score": pa.array(score_column(shared.value, batch["text"]))}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_slices(docs.select("doc_id", "text"), work, f"doc_id {kind}, score double")


def document_quality(spark, folder: str) -> DataFrame:
    """Quality score of every document; ``held_out`` marks documents whose labels were not learned."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    table = fit_from_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_documents(docs, table).select(
        "doc_id", (id_fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
