"""Trained recommenders and their evaluation on likes and ratings hidden from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recprep.domains import BOOKS, MUSIC
from recprep.functions.hashing import uniform_fold
from recprep.operators.cohort import qualifying_users
from recprep.operators.encoding import SEED, number_users_and_items
from recprep.operators.factors import factorize, hidden_ranks, inner_product, ranking_measures
from recprep.operators.interactions import positive_pairs
from recprep.operators.ratings import predict_ratings, rating_effects
from recprep.operators.recommend import top_unseen_items
from recprep.plans.common import COHORT_MAX, COHORT_MIN, reviews
from recprep.plans.training import sampled
from recprep.sources.stages import materialize


def _numbered(likes: DataFrame, domain: str) -> tuple[DataFrame, DataFrame]:
    """Likes of one or two domains with integer ``user`` and ``item``, and the products with their ``item``."""
    users, items = number_users_and_items(likes.select("customer_id").distinct(), likes)
    # One number per product over both domains.
    items = items.withColumn("item", F.col("product_id_index") * 2 + (F.col("product_category") == F.lit(domain)).cast("int"))
    numbered = likes.join(users, "customer_id").join(items, ["product_category", "product_id"])
    return materialize(numbered.select("customer_id", "product_category", "product_id_index", F.col("customer_id_index").alias("user"), "item")), items


def _recommend(likes: DataFrame, asking: DataFrame, domain: str, k: int) -> DataFrame:
    """Learn vectors from ``likes`` and rank the products of ``domain`` that are new to each of the ``asking`` users."""
    numbered, items = _numbered(likes, domain)
    user_vectors, item_vectors = factorize(numbered)
    offered = F.col("product_category") == F.lit(domain)
    seen = numbered.groupBy("customer_id", "user").agg(F.collect_list(F.when(offered, F.col("product_id_index"))).alias("seen"))
    asking = materialize(seen.join(asking, "customer_id", "left_semi").join(user_vectors, "user").select("customer_id", "vector", "seen"))
    return top_unseen_items(asking, materialize(items.where(offered).join(item_vectors, "item").select("product_id", "product_id_index", "vector")), k)


def als_recommendations(spark: SparkSession, tables_dir: str, domain: str = BOOKS.category, k: int = 10) -> DataFrame:
    """The ``k`` products of ``domain`` that each of its users is likeliest to like next: ``customer_id, rank, product_id, score``."""
    likes = materialize(positive_pairs(reviews(spark, tables_dir), [domain]))
    return _recommend(likes, likes.select("customer_id"), domain, k)


def cold_start_target_recommendations(
    spark: SparkSession, tables_dir: str, source: str = BOOKS.category, target: str = MUSIC.category, k: int = 10
) -> DataFrame:
    """Target products for users who only like source products: ``customer_id, rank, product_id, score``.

    Users who are active in both domains tie source and target products
    together; the others get their vectors from their source likes alone.
    :func:`recommendation_eval` with ``hidden`` set to the target measures how well that works.
    """
    pairs = materialize(positive_pairs(reviews(spark, tables_dir), [source, target]))
    bridge = qualifying_users(pairs, source, target, (COHORT_MIN, COHORT_MAX), (COHORT_MIN, COHORT_MAX)).select("customer_id")
    cold = pairs.groupBy("customer_id").agg(F.bool_and(F.col("product_category") == F.lit(source)).alias("cold")).where("cold")
    cold = materialize(cold.select("customer_id"))
    likes = materialize(pairs.join(bridge.unionByName(cold), "customer_id", "left_semi"))
    return _recommend(likes, cold, target, k)


def recommendation_eval(spark: SparkSession, tables_dir: str, hidden: str = BOOKS.category, k: int = 10, held_bin: int = 0) -> DataFrame:
    """How learned vectors and plain popularity rank hidden likes: ``method, users, positives, hit_rate, ndcg, auc``.

    The likes of basket users in ``held_bin`` in the ``hidden`` domain take no
    part in the training; the vectors of these users come from their other
    domain.  Each hidden like is ranked among the negatives sampled for its user.
    """
    asked = BOOKS if hidden == BOOKS.category else MUSIC
    indexed, samples = sampled(spark, tables_dir)
    samples = materialize(samples.where(F.col("bin") == held_bin).select("customer_id", asked.indexes, asked.negatives))
    numbered, items = _numbered(positive_pairs(reviews(spark, tables_dir), [BOOKS.category, MUSIC.category]), asked.category)
    hidden_users = samples.select("customer_id", F.lit(asked.category).alias("product_category"))
    likes = materialize(numbered.join(hidden_users, ["customer_id", "product_category"], "left_anti").select("user", "item"))
    users, vectors = factorize(likes)

    tag = lambda indexes, positive: F.transform(indexes, lambda x: F.struct(x.cast("int").alias("index"), F.lit(positive).alias("positive")))
    candidates = samples.select("customer_id", F.inline(F.concat(tag(asked.indexes, True), tag(asked.negatives, False))))
    # Samples number the products of the baskets only.
    of_baskets = indexed.select(F.inline(F.arrays_zip(F.col(asked.ids).alias("product_id"), F.col(asked.indexes).alias("index")))).distinct()
    of_baskets = of_baskets.join(items.where(F.col("product_category") == F.lit(asked.category)), "product_id").select("index", "item")
    candidates = materialize(candidates.join(of_baskets, "index").join(numbered.select("customer_id", "user").distinct(), "customer_id"))
    popularity = likes.groupBy("item").agg(F.count(F.lit(1)).cast("double").alias("score"))
    learned = candidates.join(users.withColumnRenamed("vector", "u"), "user", "left").join(vectors.withColumnRenamed("vector", "v"), "item", "left")
    scored = {"factors": learned.withColumn("score", inner_product("u", "v")), "popular": candidates.join(popularity, "item", "left")}
    rows = [ranking_measures(hidden_ranks(s.select("user", "positive", "score")), k).select(F.lit(m).alias("method"), "*") for m, s in scored.items()]
    return rows[0].unionByName(rows[1])


def rating_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the last rating of every tenth user: ``customer_id, product_id, stars, predicted, mean``.

    All other ratings, those users' earlier ones included, are learned from.
    ``mean`` is their mean, the prediction to beat.  Copies of a review count once.
    """
    stars = F.col("star_rating")
    rated = reviews(spark, tables_dir).where(stars.between(1, 5) & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    rated = rated.select("review_id", "review_date", "customer_id", "product_id", stars.cast("double").alias("stars")).distinct()
    last = rated.where(uniform_fold(SEED, "rating", 10, F.col("customer_id")) == 0).groupBy("customer_id")
    last = last.agg(F.max(F.struct("review_date", "review_id")).alias("last")).select("last.review_id")
    rated = materialize(rated.join(last.withColumn("asked", F.lit(True)), "review_id", "left"))
    learned = rated.where("asked IS NULL").select("customer_id", "product_id", "stars")
    mean, users, items = rating_effects(learned)
    asked = rated.where("asked").select("customer_id", "product_id", "stars")
    return predict_ratings(asked, mean, users, items).select("customer_id", "product_id", "stars", "predicted", F.lit(mean).cast("double").alias("mean"))
