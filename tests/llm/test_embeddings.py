"""Embedding operators against brute force, with odd vectors and groups of copies."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from recprep.llm import caps, threshold_search
from tests.llm.union import Union

SCHEMA = "vec_id long, embedding array<float>, n_links string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    base = rng.normal(size=(150, 32))
    near = np.repeat(base[:10], 12, 0) + rng.normal(size=(120, 32)) * 0.15
    vectors = [*np.concatenate([base, near, np.repeat(base[:1], 30, 0)]).astype(np.float32).tolist()]
    vectors += [None, [], [0.0] * 32, [None] * 32, [float("nan")] * 32, [float("inf")] * 32, [1.0, 2.0], [1.0, 2.1]]
    return [(i, v, "extra") for i, v in enumerate(vectors)]


def usable(v):
    return bool(v) and all(x is not None and np.isfinite(x) for x in v)


@pytest.mark.parametrize("block", [2048, 16])
def test_links_and_groups(spark, rows, monkeypatch, block):
    monkeypatch.setattr(caps, "BLOCK", block)
    ids = [i for i, v, _ in rows]
    unit = {i: np.array(v, float) / np.linalg.norm(v) for i, v, _ in rows if usable(v) and any(v)}
    groups, links = Union(ids), dict.fromkeys(ids, 0)
    for a in unit:
        for b in unit:
            if a != b and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.9:
                links[a] += 1
                groups.join(a, b)
    got = {r.vec_id: r for r in caps.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == set(ids)
    # Filters miss a pair hardly ever; nothing below the threshold is linked.
    assert all(got[i].n_links <= links[i] for i in ids if len(rows[i][1] or []) != 2)
    assert sum(got[i].n_links for i in ids) >= 0.97 * sum(links.values())
    assert sum(got[i].component_id == groups.find(i) for i in ids) >= len(ids) - 3


def test_vectors_are_sent_to_no_more_groups_in_larger_tables(spark, monkeypatch):
    monkeypatch.setattr(caps, "BLOCK", 64)
    unit = np.random.default_rng(5).normal(size=(12000, 16))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    sent = []
    for n in (3000, 12000):
        rows = [(i, bytearray(u.tobytes()), 1) for i, u in enumerate(unit[:n])]
        vectors = spark.createDataFrame(rows, "node long, unit binary, copies long")
        sent.append(caps.dealt_vectors(vectors, caps.second_ranges(n)).count() / n)
    assert sent[1] < 2 * sent[0]


def test_pairs_just_above_the_threshold_are_found(spark):
    rng = np.random.default_rng(4)
    base, other = rng.normal(size=(2, 400, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    other -= (other * base).sum(1, keepdims=True) * base
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    cosine = rng.uniform(0.901, 0.92, (400, 1))
    vectors = np.concatenate([base, cosine * base + np.sqrt(1 - cosine**2) * other]).tolist()
    vectors += [[1.0, 2.0], [1.0, 2.1]]
    got = caps.near_duplicate_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()
    found = {r.vec_id: (r.n_links, r.component_id) for r in got}
    assert found[800] == found[801] == (1, 800)
    assert sum(found[i] == found[i + 400] == (1, i) for i in range(400)) >= 398


def test_top_products(spark, rows, monkeypatch):
    monkeypatch.setattr(threshold_search, "CANDIDATES", 90)
    monkeypatch.setattr(threshold_search, "QUERIES", 20)
    whole = {i: np.floor(np.array(v, float) * 256).astype(int) for i, v, _ in rows if usable(v)}
    expected = set()
    for q in whole:
        if q % 7 == 0:
            scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
            expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:5])}
    got = threshold_search.top_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 7 == 0)
    assert {tuple(r) for r in got.collect()} == expected


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert caps.near_duplicate_vectors(none).count() == 0
    assert threshold_search.top_products(none, F.lit(True)).count() == 0
