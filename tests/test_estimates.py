"""Estimated outputs stay within their error bounds of the exact values."""

from __future__ import annotations

import pytest

from recprep.plans import cleaning
from tests.conftest import duck, tables_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def where(request):
    return tables_dir(request.param)


def test_popular_interactions_approx(spark, where):
    exact = dict(
        duck(where).execute(
            """SELECT product_id, count(DISTINCT customer_id) FROM reviews
               WHERE product_category = 'Books' AND star_rating > 3 AND product_id IS NOT NULL GROUP BY ALL"""
        ).fetchall()
    )
    rows = cleaning.popular_interactions_approx(spark, where).collect()
    kept = {r.product_id for r in rows}
    for p, n in exact.items():
        if n >= 120:
            assert p in kept
        if n <= 80:
            assert p not in kept
    assert all(abs(r.users - exact[r.product_id]) <= 0.2 * exact[r.product_id] for r in rows)


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return bool(ranks) and any(abs(r - q * n) <= tol for r in ranks)
