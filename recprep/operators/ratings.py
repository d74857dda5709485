"""Star ratings explained by how generous a user and how well liked a product is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recprep.sources.stages import materialize


def _effects(left: DataFrame, key: str, name: str) -> DataFrame:
    """``key`` and its effect ``name``: the mean of ``left``, drawn towards zero as far as chance explains it.

    The variances within and between groups tell how many ratings it takes for
    a group's own mean to count as much as zero.  Where groups differ no more than
    chance makes them, all effects are zero.
    """
    n, total = F.count(F.lit(1)).alias("n"), F.sum("left").alias("total")
    groups = materialize(left.groupBy(key).agg(n, total, F.sum(F.col("left") * F.col("left")).alias("squares")))
    explained = F.sum(F.col("total") * F.col("total") / F.col("n"))
    s = groups.agg(
        F.count(F.lit(1)).alias("groups"), F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("squares").alias("squares"),
        explained.alias("explained"), F.sum(F.col("n").cast("double") * F.col("n")).alias("n2"),
    ).first()
    effect = F.lit(0.0)
    if s.groups > 1 and s.n > s.groups:
        within = (s.squares - s.explained) / (s.n - s.groups)
        between = (s.explained - s.total**2 / s.n - (s.groups - 1) * within) / (s.n - s.n2 / s.n)
        if between > 0:
            effect = F.col("total") / (F.col("n") + F.lit(within / between))
    return groups.select(key, effect.alias(name))


def rating_effects(ratings: DataFrame, rounds: int = 3) -> tuple[float | None, DataFrame, DataFrame]:
    """The mean rating, ``customer_id, user_effect`` and ``product_id, item_effect``.

    ``ratings`` has ``customer_id, product_id, stars`` without nulls.  Each round
    explains by the products what the users' effects leave over, then by the
    users what the products' effects leave over.
    """
    mean = ratings.agg(F.avg("stars")).first()[0]
    rest = F.col("stars") - F.lit(mean)
    users = ratings.select("customer_id").distinct().withColumn("user_effect", F.lit(0.0))
    for _ in range(rounds):
        left = ratings.join(users, "customer_id").select("product_id", (rest - F.col("user_effect")).alias("left"))
        items = _effects(left, "product_id", "item_effect")
        left = ratings.join(items, "product_id").select("customer_id", (rest - F.col("item_effect")).alias("left"))
        users = _effects(left, "customer_id", "user_effect")
    return mean, users, items


def predict_ratings(asked: DataFrame, mean: float | None, users: DataFrame, items: DataFrame) -> DataFrame:
    """``asked`` with ``predicted``, from 1 to 5; an unknown user or product has no effect, null without any rating."""
    known = lambda c: F.coalesce(c, F.lit(0.0))
    predicted = F.lit(mean) + known("user_effect") + known("item_effect")
    bounded = F.when(predicted.isNotNull(), F.greatest(F.lit(1.0), F.least(F.lit(5.0), predicted)))
    joined = asked.join(users, "customer_id", "left").join(items, "product_id", "left")
    return joined.select("*", bounded.alias("predicted")).drop("user_effect", "item_effect")
