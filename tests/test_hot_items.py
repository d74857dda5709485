"""Skewed inputs: one product held by a large share of users, one very active user.

The rows are made up for the test.
"""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from recprep.domains import BOOKS, MUSIC
from recprep.operators import cohort
from recprep.operators.interactions import popular_interactions


def holdings(spark):
    # Product "hot" is held by 300 of 400 users; the others hold a few small products.
    rows = [("Books", u, "hot") for u in range(300)]
    rows += [("Books", u, f"p{u % 37}") for u in range(400)]
    rows += [("Music", u, f"m{u % 11}") for u in range(0, 400, 3)]
    return spark.createDataFrame(rows, "product_category string, holder int, product_id string")


def brute(rows):
    by_item = {}
    for c, u, p in rows:
        by_item.setdefault((c, p), set()).add(u)
    return {(c, a, b) for (c, _), us in by_item.items() for a, b in itertools.permutations(us, 2)}


def test_active_user_dropped_above_maximum(spark):
    # One customer reviews 5000 distinct books: far above the maximum, so it is dropped, not truncated.
    heavy = [("Books", "heavy", f"b{i}") for i in range(5000)] + [("Music", "heavy", "m1")]
    normal = [("Books", f"u{i}", f"b{j}") for i in range(50) for j in range(i % 5 + 1)]
    normal += [("Music", f"u{i}", "m1") for i in range(50)]
    pairs = spark.createDataFrame(heavy + normal, "product_category string, customer_id string, product_id string")
    baskets = cohort.dense_baskets(pairs, BOOKS, MUSIC, (1, 3), (1, 1))
    users = {r.customer_id for r in baskets.collect()}
    assert "heavy" not in users
    assert users == {f"u{i}" for i in range(50) if i % 5 + 1 <= 3}


def test_popularity_counts_hot_item_exactly(spark):
    rows = [(f"c{u}", "hot") for u in range(3000)] + [(f"c{u}", f"p{u % 10}") for u in range(3000)] + [(None, "hot")]
    pairs = spark.createDataFrame(rows, "customer_id string, product_id string")
    got = {r.product_id: r.users for r in popular_interactions(pairs, 301).select("product_id", "users").distinct().collect()}
    assert got == {"hot": 3000}
    kept = popular_interactions(pairs, 301).where(F.col("customer_id").isNull()).count()
    assert kept == 1
