"""Recommenders recover tastes and effects planted in made-up likes and ratings."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from recprep.operators.factors import factorize, hidden_ranks, inner_product, ranking_measures
from recprep.operators.interactions import positive_pairs
from recprep.operators.ratings import predict_ratings, rating_effects
from recprep.plans import models
from recprep.plans.common import reviews
from tests.conftest import tables_dir


def test_measures_by_hand(spark):
    rows = [(1, True, 5.0), (1, True, 1.0), (1, False, 3.0), (1, False, 1.0), (2, True, None), (2, False, 0.5), (3, False, 1.0)]
    ranks = hidden_ranks(spark.createDataFrame(rows, "user int, positive boolean, score double"))
    assert sorted(tuple(r) for r in ranks.collect()) == [(1, 1, 2), (1, 3, 2), (2, 2, 1)]
    found = ranking_measures(ranks, 2).first()
    assert tuple(found)[:2] == (2, 3)
    assert tuple(found)[2:] == pytest.approx((2 / 3, (1 + 1 / math.log2(3)) / 3, (1 + 0 + 0) / 3))


def test_vectors_find_tastes_that_popularity_cannot(spark):
    rng = np.random.default_rng(2)
    likes, hidden = [], []
    for user in range(80):
        own = rng.permutation([i for i in range(60) if i % 2 == user % 2])[:15].tolist()
        likes += [(user, i) for i in own[3:]]
        hidden += [(user, i, True) for i in own[:3]]
        hidden += [(user, i, False) for i in rng.permutation([i for i in range(60) if i % 2 != user % 2])[:10].tolist()]
    users, items = factorize(spark.createDataFrame(likes, "user int, item int"), regularization=0.1)
    asked = spark.createDataFrame(hidden, "user int, item int, positive boolean")
    scored = asked.join(users.toDF("user", "u"), "user").join(items.toDF("item", "v"), "item").withColumn("score", inner_product("u", "v"))
    assert ranking_measures(hidden_ranks(scored), 3).first().auc > 0.95
    assert [f.count() for f in factorize(spark.createDataFrame([], "user int, item int"))] == [0, 0]


def test_effects_of_users_and_products(spark):
    rng = np.random.default_rng(4)
    user, item = rng.normal(0, 0.5, 60), rng.normal(0, 0.5, 40)
    rows = [(f"u{u}", f"p{i}", float(3 + user[u] + item[i] + rng.normal(0, 0.3))) for u in range(60) for i in rng.permutation(40)[:20]]
    learned, asked = rows[::2], rows[1::2]
    schema = "customer_id string, product_id string, stars double"
    found = predict_ratings(spark.createDataFrame(asked, schema), *rating_effects(spark.createDataFrame(learned, schema))).collect()
    error = np.mean([(r.stars - r.predicted) ** 2 for r in found])
    assert len(found) == len(asked) and error < 0.4 * np.var([r[2] for r in asked])
    # Nothing is read into ratings without effects, and nothing is predicted from none.
    chance = [(a, b, float(rng.integers(1, 6))) for a, b, _ in rows]
    _, users, items = rating_effects(spark.createDataFrame(chance, schema))
    assert max(abs(r[1]) for f in (users, items) for r in f.collect()) < 0.3
    none = rating_effects(spark.createDataFrame([], schema))
    assert predict_ratings(spark.createDataFrame(asked[:1], schema), *none).first().predicted is None


def test_recommendations_are_new_to_their_users(spark):
    where = tables_dir("sf0.01")
    pairs = positive_pairs(reviews(spark, where), ["Books", "Music"])
    books = models.als_recommendations(spark, where, k=4).cache()
    assert books.groupBy("customer_id").count().agg(F.min("count"), F.max("count")).first() == (4, 4)
    assert books.select("customer_id").distinct().count() == pairs.where("product_category = 'Books'").select("customer_id").distinct().count()
    assert books.join(pairs, ["customer_id", "product_id"]).count() == 0
    music = models.cold_start_target_recommendations(spark, where, k=4).cache()
    assert music.count() > 0 and music.join(pairs.where("product_category = 'Music'"), "customer_id").count() == 0
    assert music.join(pairs.where("product_category = 'Music'").select("product_id").distinct(), "product_id").count() == music.count()


@pytest.mark.parametrize("folder", ["odd"])
def test_models_take_odd_tables(spark, folder):
    where = tables_dir(folder)
    assert {r.method for r in models.recommendation_eval(spark, where).collect()} == {"factors", "popular"}
    assert all(1 <= r.predicted <= 5 for r in models.rating_prediction(spark, where).collect())
