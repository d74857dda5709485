"""Stored data after deliveries and refreshes equals what one run over everything stores."""

from __future__ import annotations

import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from recprep.operators.recommend import best_per_row, top_unseen_items
from recprep.plans import jobs, upkeep
from recprep.plans.common import products, reviews
from tests.conftest import tables_dir


@pytest.fixture()
def out():
    return tempfile.mkdtemp(prefix="recprep-upkeep-")


def same(left, right) -> bool:
    columns = sorted(right.columns)
    return Counter(map(tuple, left.select(*columns).collect())) == Counter(map(tuple, right.select(*columns).collect()))


def test_deliveries_in_any_order_and_repeated_store_the_same_corpus(spark, out):
    where = tables_dir("odd")
    raw, catalog = reviews(spark, where), products(spark, where)
    whole = upkeep.corpus_ingest_job(spark, where, out_dir=f"{out}/whole").collect()
    part = F.pmod(F.hash("review_body", "ingested_at"), F.lit(3))
    for k in (2, 0, 1, 0):
        upkeep.ingest_delivery(raw.where(part == k), catalog, f"{out}/parts")
    stored = [spark.read.parquet(f"{out}/{run}/{name}") for run in ("whole", "parts") for name in ("accepted", "rejected")]
    assert same(stored[2], stored[0]) and same(stored[3], stored[1])
    assert stored[0].count() == sum(r.accepted for r in whole) and stored[1].count() == sum(r.rejected for r in whole)
    assert sum(r.received for r in whole) == raw.count()
    # Accepted reviews keep every column as delivered.
    unique = raw.dropDuplicates(["review_id"]).join(stored[0].select("review_id"), "review_id", "left_semi")
    assert same(stored[0], unique)
    files = set(stored[0].inputFiles())
    assert sorted(upkeep.corpus_ingest_job(spark, where, out_dir=f"{out}/whole").collect()) == sorted(whole)
    assert set(spark.read.parquet(f"{out}/whole/accepted").where("review_id is not null").inputFiles()) >= files
    assert spark.read.parquet(f"{out}/whole/accepted").count() == stored[0].count()


def test_refreshed_cohort_equals_a_full_rebuild(spark, out):
    where = tables_dir("sf0.01")
    upkeep.cohort_refresh_job(spark, where, out_dir=f"{out}/kept")
    jobs.cross_domain_cohort_job(spark, where, out_dir=f"{out}/anew")
    for name in upkeep.COHORT_KEYS:
        assert same(spark.read.parquet(f"{out}/kept/{name}"), spark.read.parquet(f"{out}/anew/source=Books/target=Music/{name}"))
    # The same reviews once more change nothing.
    again = upkeep.refresh_cohort(reviews(spark, where), f"{out}/kept", "Books", "Music").collect()
    assert len(again) == 5 and all(r.added == r.removed == 0 < r.kept for r in again)


def test_a_user_past_the_maximum_leaves_the_cohort(spark, out):
    def rated(user, books, music):
        rows = [("Books", user, f"b{i}", 5) for i in books] + [("Music", user, f"m{i}", 5) for i in music]
        return spark.createDataFrame(rows, "product_category string, customer_id string, product_id string, star_rating int")

    first = rated("u", range(3), range(2)).unionByName(rated("v", range(2), range(2)))
    upkeep.store_cohort(first, out, "Books", "Music", 2, 3)
    later = rated("u", [0, 3], []).unionByName(rated("v", [1], [1, 2])).unionByName(rated("w", [7, 8], [7, 8]))
    found = {r.output: tuple(r)[1:] for r in upkeep.refresh_cohort(later, out, "Books", "Music", 2, 3).collect()}
    assert found == {
        "common_customer_ids": (1, 1, 1),
        "source_reviews": (2, 3, 2),
        "target_reviews": (3, 2, 2),
        "source_product_ids": (2, 1, 2),
        "target_product_ids": (3, 0, 2),
    }


def test_best_scores_per_row():
    scores = np.array([[1.0, 3, 3, 2, 3], [-np.inf, 5, -np.inf, -np.inf, -np.inf]])
    row, column = best_per_row(scores, 2)
    assert list(zip(row.tolist(), column.tolist(), strict=True)) == [(0, 1), (0, 2), (1, 1)]


def test_recommendations_with_trained_vectors(spark, monkeypatch):
    monkeypatch.setattr("recprep.operators.recommend.USER_BLOCK", 7)
    monkeypatch.setattr("recprep.operators.recommend.ITEM_BLOCK", 20)
    rng = np.random.default_rng(5)
    users, items = rng.integers(-2, 3, (30, 6)).astype(float), rng.integers(-2, 3, (90, 6)).astype(float)
    seen = [sorted(rng.choice(90, n % 9, replace=False).tolist()) for n in range(30)]
    seen[3] = list(range(87))
    asking = spark.createDataFrame([(f"u{i}", v.tolist(), s) for i, (v, s) in enumerate(zip(users, seen, strict=True))], "customer_id string, vector array<double>, seen array<int>")
    asked = spark.createDataFrame([(f"p{j:02}", j, v.tolist()) for j, v in enumerate(items)], "product_id string, product_id_index int, vector array<double>")
    want = set()
    for i, v in enumerate(users):
        order = sorted((-float(v @ w), j) for j, w in enumerate(items) if j not in seen[i])
        want |= {(f"u{i}", k + 1, f"p{j:02}", -s) for k, (s, j) in enumerate(order[:5])}
    assert {tuple(r) for r in top_unseen_items(asking, asked, 5).collect()} == want
