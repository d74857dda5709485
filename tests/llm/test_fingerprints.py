"""Fingerprints against exact similarities, over made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from recprep.llm import fingerprints, joining
from tests.llm.test_texts import SCHEMA, made_up_texts, shingles
from tests.llm.union import Union


def test_likeness_estimates_the_similarity(spark):
    rng = random.Random(4)
    words = [f"w{k}" for k in range(5000)]
    base = rng.choices(words, k=400)
    pairs = [(" ".join(base), " ".join(base[: 400 - cut] + rng.choices(words, k=cut))) for cut in (0, 20, 100, 200, 400)]
    pairs += [(None, ""), (None, " \n"), ("", "one"), ("Two words", "two WORDS"), ("x" * 100_000, "x")]
    df = spark.createDataFrame(pairs, "a string, b string")
    df = df.select("a", "b", fingerprints.fingerprint("a").alias("x"), fingerprints.fingerprint("b").alias("y"))
    for r in df.withColumn("near", fingerprints.likeness("x", "y")).collect():
        left, right = shingles(r.a, 5), shingles(r.b, 5)
        exact = len(left & right) / len(left | right) if left | right else 1.0
        assert abs(r.near - exact) < 0.2 and (exact not in (0, 1) or abs(r.near - exact) < 0.01)
        assert len(r.x) == len(r.y) == 4 * fingerprints.FUNCTIONS
    unknown = df.select(fingerprints.likeness("x", F.lit(None).cast("string")).alias("near")).distinct().collect()
    assert [r.near for r in unknown] == [None]


def test_signatures_do_not_depend_on_the_company(monkeypatch):
    texts = [t for t in made_up_texts() if t != "word " * 30_000]
    alone = np.concatenate([fingerprints.signatures(pa.array([t], pa.string())) for t in texts])
    assert (fingerprints.signatures(pa.array(texts)) == alone).all()


@pytest.mark.parametrize("block", [1024, 3])
def test_similar_documents(spark, monkeypatch, block):
    monkeypatch.setattr(joining, "BLOCK", block)
    texts = made_up_texts()
    rows = [(i, t, "s", "extra", 1) for i, t in enumerate(texts)]
    sets = {i: shingles(t, 5) for i, t in enumerate(texts)}
    groups = Union(sets)
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                groups.join(a, b)
    docs = spark.createDataFrame([*rows, rows[0], (None, texts[0], "s", "", 1)], SCHEMA)
    got = {r.doc_id: r.component_id for r in fingerprints.similar_documents(docs).collect()}
    assert got == {i: groups.find(i) for i in sets}
    assert fingerprints.similar_documents(docs.limit(0)).count() == 0
