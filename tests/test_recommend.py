"""Also-liked lists, propagated vectors and the cohort's timeline on small, hand-made tables."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from recprep.operators import also_liked
from recprep.operators import recommend as ranking
from recprep.operators.propagation import propagate
from recprep.operators.timeline import cohort_timeline
from recprep.plans import recommend
from recprep.sources.stages import materialize
from tests.compare import assert_same
from tests.conftest import duck, tables_dir


@pytest.mark.parametrize("limit", [0, 3, 12])
def test_long_histories_change_no_ranking(spark, monkeypatch, limit):
    monkeypatch.setattr(also_liked, "LONG_HISTORY", limit)
    where = tables_dir("sf0.01")
    assert_same(recommend.also_liked_products(spark, where), duck(where), recommend.ALSO_LIKED_PRODUCTS_SQL)


def test_one_long_history_of_products_that_look_alike(spark, monkeypatch):
    monkeypatch.setattr(also_liked, "LONG_HISTORY", 10)
    pairs = [("u", f"p{i:02}") for i in range(40)] + [("v", "p30"), ("v", "p31"), ("w", "p39")]
    found = also_liked.also_liked(spark.createDataFrame(pairs, "customer_id string, product_id string"), 2).collect()
    lists = {}
    for r in sorted(found):
        lists.setdefault(r.product_id, []).append((r.other_product_id, r.users, r.similarity))
    assert len(lists) == 40
    assert lists["p00"] == [("p01", 1, 1.0), ("p02", 1, 1.0)] and lists["p05"] == [("p00", 1, 1.0), ("p01", 1, 1.0)]
    assert lists["p30"] == [("p31", 2, 1.0), ("p00", 1, 0.5)]
    assert lists["p39"] == [("p00", 1, 0.5), ("p01", 1, 0.5)]


def test_pairs_of_short_histories_are_ranked_before_they_are_merged(spark):
    # All pairs of products are many; only the first of every product go on.
    pairs = [(f"u{u}", f"p{(u * i) % 13:02}") for u in range(12) for i in range(1, 6)]
    found = also_liked.also_liked(spark.createDataFrame(pairs, "customer_id string, product_id string").distinct(), 3)
    merged = found._jdf.queryExecution().sparkPlan().toString().split("Union")[1]
    assert "Window" in merged.split("Join")[0]
    assert found.groupBy("product_id").count().agg(F.max("count")).first()[0] == 3


def test_vectors_spread_along_links(spark):
    links = spark.createDataFrame([("a", "x"), ("x", "a"), ("b", "x"), ("x", "b")], "node string, other string")
    vectors = spark.createDataFrame([("a", [2.0, 0.0]), ("x", [0.0, 4.0]), ("alone", [9.0, 9.0])], "node string, vector array<double>")
    found = {r.node: (r.degree, r.vector) for r in propagate(links, vectors, 1).collect()}
    half = 0.5**0.5
    assert set(found) == {"a", "b", "x"} and found["x"][0] == 2
    assert found["a"][1] == pytest.approx([1.0, 2 * half])
    assert found["b"][1] == pytest.approx([0.0, 2 * half])
    assert found["x"][1] == pytest.approx([half, 2.0])


def test_users_enter_and_leave_with_their_products(spark):
    def row(month, category, user, item):
        return (category, user, item, 5, datetime.datetime(2015, month, 28, 23, tzinfo=datetime.timezone.utc))

    rows = [row(1, "Books", "u", "b1"), row(2, "Music", "u", "m1"), row(2, "Music", "u", "m1"), row(3, "Books", "v", "b1"), row(3, "Music", "v", "m2")]
    rows += [row(5, "Books", "u", "b2"), row(5, "Books", "u", "b3"), row(6, "Music", "u", "m3")]
    table = spark.createDataFrame(rows, "product_category string, customer_id string, product_id string, star_rating int, ingested_at timestamp")
    found = [(r.month.month, *tuple(r)[1:]) for r in sorted(cohort_timeline(table, "Books", "Music", 1, 2).collect())]
    assert found == [(1, 0, 0, 0, 0, 0), (2, 1, 1, 0, 1, 1), (3, 2, 1, 0, 1, 2), (4, 2, 0, 0, 1, 2), (5, 1, 0, 1, 1, 1), (6, 1, 0, 0, 1, 1)]
    assert cohort_timeline(table.limit(0), "Books", "Music", 1, 2).count() == 0


def test_items_with_short_vectors_are_ranked_and_not_sent_to_every_user(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ITEM_BLOCK", 20)
    asked, of_blocks = [], ranking._best_of_blocks
    monkeypatch.setattr(ranking, "_best_of_blocks", lambda users, items, k: asked.append((users.count(), items.count())) or of_blocks(users, items, k))
    rng = np.random.default_rng(5)
    # Whole numbers, so that equal scores are equal; the norms of items fall steeply.
    users, items = rng.integers(1, 9, (60, 4)).astype(float), rng.integers(-9, 10, (400, 4)) * np.maximum(1, 2000 // np.arange(1, 401)[:, None]).astype(float)
    users[0], seen = [-1.0, -1.0, -1.0, -1.0], [sorted(rng.permutation(400)[: 390 if u == 1 else 6].tolist()) for u in range(60)]
    scores = users @ items.T
    want = set()
    for u in range(60):
        order = [i for i in np.lexsort((np.arange(400), -scores[u])).tolist() if i not in seen[u]]
        want |= {(f"u{u}", place + 1, f"p{i:03}", scores[u, i]) for place, i in enumerate(order[:12])}
    asking = spark.createDataFrame([(f"u{u}", users[u].tolist(), seen[u]) for u in range(60)], "customer_id string, vector array<double>, seen array<int>")
    offered = spark.createDataFrame([(f"p{i:03}", i, items[i].tolist()) for i in range(400)], "product_id string, product_id_index int, vector array<double>")
    found = ranking.top_unseen_items(materialize(asking.coalesce(1)), materialize(offered.coalesce(1)), 12)
    assert {tuple(r) for r in found.collect()} == want
    assert sum(n for _, n in asked) == 400 and asked[0][0] == 60 and asked[-1][0] < 30
