"""Learned user and item vectors, and how well a recommender ranks likes that were hidden from it."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recprep.operators.encoding import SEED
from recprep.sources.stages import materialize

VECTOR = "array<double>"


def factorize(
    likes: DataFrame, rank: int = 8, iterations: int = 10, regularization: float = 1.0, confidence: float = 5.0, blocks: int = 10
) -> tuple[DataFrame, DataFrame]:
    """``user, vector`` and ``item, vector`` whose inner products are high where users like items.

    ``likes`` has distinct integer ``user, item``.  Alternating least squares
    treats a like as a preference held with ``1 + confidence`` times the weight
    of a missing one.  ``regularization`` keeps vectors short where likes show no
    common taste; lower it for data with strong tastes.  Users and items are dealt to ``blocks`` groups each; raise
    it with the number of likes.  Both results are empty if there are no likes.
    """
    spark = likes.sparkSession
    if likes.isEmpty():
        return spark.createDataFrame([], f"user int, vector {VECTOR}"), spark.createDataFrame([], f"item int, vector {VECTOR}")
    als = ALS(userCol="user", itemCol="item", ratingCol="liked", implicitPrefs=True, rank=rank, maxIter=iterations, regParam=regularization, alpha=confidence, seed=SEED)
    model = als.setNumUserBlocks(blocks).setNumItemBlocks(blocks).fit(likes.select("user", "item", F.lit(1.0).alias("liked")))
    named = lambda frame, name: materialize(frame.select(F.col("id").alias(name), F.col("features").cast(VECTOR).alias("vector")))
    return named(model.userFactors, "user"), named(model.itemFactors, "item")


def inner_product(left: str, right: str):
    return F.aggregate(F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)


def hidden_ranks(scored: DataFrame) -> DataFrame:
    """``user, rank, negatives`` of every positive among its user's negatives.

    ``scored`` has ``user, positive (boolean), score``, with as many rows per user
    as its basket and sampled negatives have items.  A null score counts as the
    lowest, and a negative with an equal score ranks first, so a recommender
    gains nothing from giving everything one score.
    """
    score = F.coalesce("score", F.lit(float("-inf")))
    per_user = scored.withColumn("score", score).groupBy("user").agg(
        F.collect_list(F.when(F.col("positive"), F.col("score"))).alias("liked"), F.collect_list(F.when(~F.col("positive"), F.col("score"))).alias("others")
    )
    rank = F.size(F.filter("others", lambda x: x >= F.col("one"))) + 1
    return per_user.select("user", F.explode("liked").alias("one"), "others").select("user", rank.alias("rank"), F.size("others").alias("negatives"))


def ranking_measures(ranks: DataFrame, k: int) -> DataFrame:
    """One row: ``users, positives, hit_rate, ndcg, auc`` of the ranks of hidden positives.

    ``hit_rate`` is the share of positives within the first ``k``, ``ndcg``
    discounts each of them by the logarithm of its rank, and ``auc`` is the mean
    share of negatives ranked below a positive.
    """
    found = F.col("rank") <= k
    return ranks.agg(
        F.count_distinct("user").alias("users"),
        F.count(F.lit(1)).alias("positives"),
        F.avg(found.cast("double")).alias("hit_rate"),
        F.avg(F.when(found, 1 / F.log2(F.col("rank") + 1)).otherwise(0.0)).alias("ndcg"),
        F.avg(F.when(F.col("negatives") > 0, 1 - (F.col("rank") - 1) / F.col("negatives"))).alias("auc"),
    )
