"""Toxicity by multiple-instance learning.

Labels say which documents are toxic, not where.  A document is taken as a
bag of sentences: every sentence has a probability of being offensive, a
logistic function of its hashed words and word beginnings (so that inflected
forms share what is learned), and the document is toxic if any sentence is
(noisy-or).  The word weights are fitted to the document labels
alone, and then point to the offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recprep.llm.arrow import map_slices
from recprep.llm.labelled import PER_LABEL, id_fold, labelled_sample
from recprep.llm.words import Words, blocks, mix

BUCKETS = 1 << 18
EPOCHS = 20
LEAST_STEPS = 600
BATCH = 64
RATE = 0.5
SHRINK = 3e-4
MIN_DOCUMENTS = 3
BEGINNINGS = (4, 5, 6)
START = -9.0
_ENDS = np.isin(np.arange(256), list(b".!?\n"))


class Model(NamedTuple):
    weights: np.ndarray
    bias: float


def _blocks(column: pa.Array) -> Iterator[Words]:
    """Words of a text column without immediate repeats, which say nothing new."""
    for block in blocks(column, lower=True, signs=True):
        new = np.ones(len(block.starts), bool)
        new[1:] = (block.hashes[1:] != block.hashes[:-1]) | (block.rows[1:] != block.rows[:-1])
        yield block._replace(**{k: getattr(block, k)[new] for k in ("rows", "starts", "ends", "hashes")})


def _buckets(block: Words) -> np.ndarray:
    """Buckets of every word: its own and those of its first four, five and six bytes, side by side."""
    found = [block.hashes]
    code = np.zeros(len(block.starts), np.uint64)
    for k in range(max(BEGINNINGS)):
        at = block.starts + k
        byte = np.where(at < block.ends, block.data[np.minimum(at, len(block.data) - 1)], 0).astype(np.uint64)
        byte += np.where((byte >= 65) & (byte <= 90), 32, 0).astype(np.uint64)
        code = code * np.uint64(257) + byte
        if k + 1 in BEGINNINGS:
            found.append(mix(code + np.uint64(k)))
    return (np.stack(found, 1).ravel() % np.uint64(BUCKETS)).astype(np.int64)


def sentences(block: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buckets, position of each sentence's first bucket and first word, and the document of each sentence."""
    if not len(block.starts):
        return (np.zeros(0, np.int64),) * 4
    place = np.cumsum(_ENDS[block.data])[block.starts]
    new = np.ones(len(place), bool)
    new[1:] = (place[1:] != place[:-1]) | (block.rows[1:] != block.rows[:-1])
    first = np.flatnonzero(new)
    return _buckets(block), first * (1 + len(BEGINNINGS)), first, block.rows[first]


def _logit(model: Model, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
    if not len(first):
        return np.zeros(0)
    return np.add.reduceat(model.weights[buckets].astype(np.float64), first) + model.bias


def _chance(logit: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logit))


def fit(texts: list[str], labels: np.ndarray) -> Model:
    """Fit word weights to document labels by stochastic gradient descent on the noisy-or likelihood.

    Steps are scaled per weight by past gradients and followed by a shrinkage
    towards zero, which leaves words without evidence at exactly zero.  Words
    of fewer than ``MIN_DOCUMENTS`` documents are not learned.
    Without documents of both labels every document scores 0.
    """
    weights, bias = np.zeros(BUCKETS), START
    if len(set(labels.tolist())) < 2:
        return Model(weights.astype(np.float32), -np.inf)
    bags = []
    for text in texts:
        parts = [sentences(b)[:2] for b in _blocks(pa.array([text]))]
        none = np.zeros(0, np.int32)
        bags.append(tuple(x.astype(np.int32) for x in parts[0]) if parts else (none, none))
    seen = np.bincount(np.concatenate([np.unique(b[0]) for b in bags]), minlength=BUCKETS)
    frequent = seen >= min(MIN_DOCUMENTS, len(bags) // 10)
    past, past_bias = np.full(BUCKETS, 1e-3), 1e-3
    rng = np.random.default_rng(0)
    for _ in range(max(EPOCHS, LEAST_STEPS // (len(bags) // BATCH + 1))):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), BATCH):
            batch = [(bags[i], labels[i]) for i in order[at : at + BATCH] if len(bags[i][1])]
            if not batch:
                continue
            sizes = [len(b[0]) for b, _ in batch]
            counts = np.array([len(b[1]) for b, _ in batch])
            buckets = np.concatenate([b[0] for b, _ in batch])
            first = np.concatenate([b[1] + o for (b, _), o in zip(batch, np.cumsum([0, *sizes[:-1]]), strict=True)])
            y = np.array([label for _, label in batch])
            logit = np.add.reduceat(weights[buckets], first) + bias
            p = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
            bag = np.repeat(np.arange(len(batch)), counts)
            none = np.exp(np.bincount(bag, np.log1p(-np.minimum(p, 1 - 1e-9)), len(batch)))
            pull = np.where(y == 1, -none / np.maximum(1 - none, 1e-6), 1.0)
            step = pull[bag] * p / len(batch)
            lengths = np.diff(np.append(first, len(buckets)))
            used, where = np.unique(buckets, return_inverse=True)
            grad = np.bincount(where, np.repeat(step, lengths), len(used)) * frequent[used]
            past[used] += grad**2
            moved = weights[used] - RATE * grad / np.sqrt(past[used])
            weights[used] = np.sign(moved) * np.maximum(np.abs(moved) - RATE * SHRINK / np.sqrt(past[used]), 0)
            past_bias += step.sum() ** 2
            bias -= 0.1 * step.sum() / np.sqrt(past_bias)
    return Model(weights.astype(np.float32), float(bias))


def score_column(model: Model, column: pa.Array) -> np.ndarray:
    """Probability that any sentence offends, for each text of a column; 0 for texts without words."""
    out = np.zeros(len(column))
    for block in _blocks(column):
        buckets, first, _, rows = sentences(block)
        p = _chance(_logit(model, buckets, first))
        out[block.first : block.first + len(block.counts)] = -np.expm1(
            np.bincount(rows, np.log1p(-np.minimum(p, 1 - 1e-12)), len(block.counts))
        )
    return np.clip(out, 0.0, 1.0)


def offending_sentences(model: Model, text: str | None, least: float = 0.5) -> list[tuple[str, float]]:
    """The sentences of a text whose own probability is at least ``least``, in order."""
    out = []
    for block in _blocks(pa.array([text], pa.string())):
        buckets, at, first, _ = sentences(block)
        if not len(first):
            continue
        p = _chance(_logit(model, buckets, at))
        last = np.append(first[1:], len(block.starts)) - 1
        out += [
            (block.data[block.starts[a] : block.ends[b]].tobytes().decode("utf-8", "replace"), float(x))
            for a, b, x in zip(first, last, p, strict=True)
            if x >= least
        ]
    return out


def fit_from_labels(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> Model:
    """Fit to ``labels.toxic``, leaving out the fifth of the documents that is held out for tests."""
    sample = labelled_sample(docs, labels, "toxic", id_fold("doc_id", 5) != 0, per_label)
    return fit([t or "" for t in sample["text"]], sample["label"].to_numpy())


def toxicity_score(session: SparkSession, model: Model, text: str = "text") -> Column:
    """The score of a text column, 0 to 1, as an expression.  Null and empty texts score 0."""
    shared = session.sparkContext.broadcast(model)
    return F.arrow_udf(lambda texts: pa.array(score_column(shared.value, texts)), "double")(F.col(text))


def toxic_sentences(docs: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """``doc_id, place, sentence, score``: the offending sentences of every text, numbered from 0.

    These are the sentences whose own probability is at least ``least``.
    Repeated rows are searched each for itself; null texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> dict:
        found = [
            (i, place, *sentence)
            for i, text in enumerate(batch["text"].to_pylist())
            for place, sentence in enumerate(offending_sentences(shared.value, text, least))
        ]
        rows, places, sentences, scores = zip(*found, strict=True) if found else ((), (), (), ())
        return {
            "doc_id": batch["doc_id"].take(pa.array(rows, pa.int64())),
            "place": pa.array(places, pa.int32()),
            "sentence": pa.array(sentences, pa.string()),
            "score": pa.array(scores, pa.float64()),
        }

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_slices(docs.select("doc_id", "text"), work, f"doc_id {kind}, place int, sentence string, score double")


def document_toxicity(spark, folder: str) -> DataFrame:
    """Toxicity score of every document; ``held_out`` marks documents whose labels were not learned."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_from_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = docs.select("doc_id", toxicity_score(spark, model).alias("score"))
    return scored.select(
        "doc_id", (id_fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
