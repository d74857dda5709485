"""Hard negatives against a plain search, with odd vectors and repeated scores."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from recprep.llm import hard_negatives as hard

SCHEMA = "vec_id long, embedding array<double>, label int, part string"


@pytest.mark.parametrize("top", [1, 300, 1 << 20])
@pytest.mark.parametrize("size", [1, 8, 19])
def test_lookups_add_up_to_the_exact_products(size, top):
    rows = np.random.default_rng(1).integers(-top, top + 1, (50, size))
    planes = hard.bit_planes(rows, int(np.abs(rows).max()).bit_length() + 1)
    for row in rows:
        assert (hard.products(row, planes) == rows @ row).all()


def test_mined_rows(spark, monkeypatch):
    monkeypatch.setattr(hard, "ANCHORS", 7)
    monkeypatch.setattr(hard, "CANDIDATES", 40)
    rng = np.random.default_rng(2)
    # Few different values, so that scores tie.
    vectors = [v.tolist() for v in rng.integers(-2, 4, (240, 12)) / 4] + [[0.0] * 12, None, [], [None] * 12, [float("nan")] * 12, [1.0, 2.0], [1.0, 1.0]]
    rows = [(i, v, None if i % 31 == 30 else int(i % 3), "extra") for i, v in enumerate(vectors)]
    usable = [(i, np.floor(np.array(v) * 256).astype(int), label) for i, v, label, _ in rows if v and v[0] is not None and v[0] == v[0] and label is not None]
    want = set()
    for a, x, own in usable:
        if a % 5:
            continue
        scored = sorted((-int(x @ y), i, label) for i, y, label in usable if i != a and len(x) == len(y))
        for p, positive, _ in [s for s in scored if s[2] == own][:5]:
            fit = [(n, i) for n, i, label in scored if label != own and 50 * -p <= 100 * -n <= 95 * -p]
            want |= {(a, positive, k + 1, i, -p, -n) for k, (n, i) in enumerate(fit[:3])}
    df = spark.createDataFrame([*rows, rows[0], (None, vectors[0], 1, "")], SCHEMA)
    got = [tuple(r) for r in hard.mine_hard_negatives(df, F.col("vec_id") % 5 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 100
    assert hard.mine_hard_negatives(df.limit(0), F.lit(True)).count() == 0
