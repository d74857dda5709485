"""Recommendations by links between two domains. The likes are made up for the test."""

from __future__ import annotations

import random

import pytest

from recprep.operators.backtest import contenders, linked_items
from recprep.sources.stages import materialize

LIKES = "product_category string, customer_id string, product_id string"


def ranked_by_hand(rows, users, k):
    likers, of_user = {}, {}
    for category, user, item in rows:
        likers.setdefault((category, item), set()).add(user)
        of_user.setdefault((category, user), set()).add(item)
    music = [(item, who) for (category, item), who in likers.items() if category == "Music"]
    want = set()
    for user in users:
        scores = {}
        for book in of_user["Books", user]:
            fans = likers["Books", book]
            for item, who in music:
                if fans & who:
                    scores[item] = scores.get(item, 0) + 10**9 * len(fans & who) // len(fans | who)
        best = sorted(scores, key=lambda item: (-scores[item], item))[:k]
        want |= {(user, i + 1, item) for i, item in enumerate(best)}
    return want


@pytest.mark.parametrize("k", [1, 3, 10, 1000])
def test_linked_items_are_the_best_of_all(spark, k):
    draw = random.Random(k)
    rows = {("Books", f"u{u}", f"b{int(40 * draw.random() ** 3)}") for u in range(120) for _ in range(1 + u % 9)}
    rows |= {("Music", f"u{u}", f"m{int(60 * draw.random() ** 2)}") for u in range(80) for _ in range(1 + u % 5)}
    users = [f"u{u}" for u in range(80, 120)]
    asking = materialize(spark.createDataFrame([(u,) for u in users], "customer_id string").coalesce(1))
    likes = materialize(spark.createDataFrame(sorted(rows), LIKES).coalesce(1))
    found = linked_items(likes, asking, "Books", "Music", k)
    assert {(r.customer_id, r["rank"], r.product_id) for r in found.collect()} == ranked_by_hand(rows, users, k)


def test_a_popular_product_does_not_link_every_user_to_everything(spark):
    # All 200 users like "hot", which is linked to 500 products of falling worth.
    asked = [(f"u{u}", "hot") for u in range(200)] + [(f"u{u}", f"b{u % 7}") for u in range(200)]
    links = [("hot", f"m{i:03}", 10**9 // (i + 1)) for i in range(500)] + [(f"b{i}", f"n{i}", 10**8) for i in range(7)]
    asked = spark.createDataFrame(asked, "customer_id string, source_id string")
    found = contenders(asked, spark.createDataFrame(links, "source_id string, product_id string, worth bigint"), 5).collect()
    assert {(f"u{u}", f"m{i:03}") for u in range(200) for i in range(5)} <= {tuple(r) for r in found}
    assert len(found) == len(set(found)) <= 200 * 10
