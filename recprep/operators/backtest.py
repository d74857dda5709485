"""Judging recommendations across two domains on past data, before anything is trained."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recprep.operators.interactions import is_positive
from recprep.sources.stages import materialize

UNIT = 1_000_000_000  # worth of a link whose products have the same likers


def dated_likes(reviews: DataFrame, categories: Sequence[str], cutoff: str) -> DataFrame:
    """Distinct ``product_category, customer_id, product_id`` likes, ``past`` if first given before ``cutoff``."""
    known = F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
    liked = reviews.where(F.col("product_category").isin(list(categories)) & is_positive() & known)
    past = F.coalesce(F.min("review_date") < F.lit(cutoff).cast("date"), F.lit(False))
    return liked.groupBy("product_category", "customer_id", "product_id").agg(past.alias("past"))


def unserved_users(likes: DataFrame, source: str, target: str) -> DataFrame:
    """``customer_id, liked``: users with past source likes whose ``liked`` target likes all came later."""
    of = lambda category: F.col("product_category") == F.lit(category)
    counts = likes.groupBy("customer_id").agg(
        F.count_if(of(source) & F.col("past")).alias("known"), F.count_if(of(target) & F.col("past")).alias("served"), F.count_if(of(target)).alias("liked")
    )
    return counts.where("known > 0 AND served = 0 AND liked > 0").select("customer_id", "liked")


def _likers(past: DataFrame, category: str) -> DataFrame:
    return past.where(F.col("product_category") == F.lit(category)).groupBy("product_id").agg(F.count(F.lit(1)).alias("likers"))


def popular_items(past: DataFrame, users: DataFrame, target: str, k: int) -> DataFrame:
    """``customer_id, rank, product_id``: the ``k`` target products with most likers, the same for all ``users``."""
    best = _likers(past, target).orderBy(F.desc("likers"), "product_id").limit(k).collect()
    listed = [F.struct(F.lit(i + 1).alias("rank"), F.lit(r.product_id).alias("product_id")) for i, r in enumerate(best)]
    return users.select("customer_id", F.inline(F.array(*listed).cast("array<struct<rank: int, product_id: string>>")))


def linked_items(past: DataFrame, users: DataFrame, source: str, target: str, k: int) -> DataFrame:
    """``customer_id, rank, product_id``: the ``k`` target products linked most closely to what each user liked.

    A source and a target product are linked by the share of their likers who
    like both, in whole parts of ``UNIT``; a target product scores the sum over
    the user's source products.  Only links from products that ``users`` like are
    counted.
    """
    of = lambda category: past.where(F.col("product_category") == F.lit(category)).drop("product_category")
    asked = of(source).join(users.select("customer_id"), "customer_id", "left_semi").withColumnRenamed("product_id", "source_id")
    known = of(source).withColumnRenamed("product_id", "source_id").join(asked.select("source_id").distinct(), "source_id", "left_semi")
    links = known.join(of(target), "customer_id").groupBy("source_id", "product_id").agg(F.count(F.lit(1)).alias("both"))
    links = links.join(_likers(past, source).toDF("source_id", "source_likers"), "source_id").join(_likers(past, target), "product_id")
    links = links.select("source_id", "product_id", F.expr(f"{UNIT} * both div (source_likers + likers - both)").alias("worth"))
    asked, links = materialize(asked), materialize(links)
    scored = contenders(asked, links, k).join(asked, "customer_id").join(links, ["source_id", "product_id"])
    scores = scored.groupBy("customer_id", "product_id").agg(F.sum("worth").alias("score"))
    by_score = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return scores.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)


def contenders(asked: DataFrame, links: DataFrame, k: int) -> DataFrame:
    """``customer_id, product_id``: every product that can be among a user's ``k`` with the highest sums of worth.

    ``asked`` has ``customer_id, source_id`` and ``links`` ``source_id,
    product_id, worth``, with worths from 0 to ``UNIT``.  A popular source
    product is linked to nearly every product, so summing all links of all users
    would grow with users times products.  Most of them cannot matter: if one of
    a user's n source products has ``k`` links worth L or more, the best ``k``
    products score at least L, and whatever scores as much has a link worth L / n.
    """
    by_worth = Window.partitionBy("source_id").orderBy(F.desc("worth"), "product_id")
    kth = links.withColumn("place", F.row_number().over(by_worth)).where(F.col("place") == k).select("source_id", F.col("worth").alias("kth"))
    per_user = asked.join(kth, "source_id", "left").groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.max("kth"), F.lit(0)).alias("least"))
    per_user = per_user.select("customer_id", "n", F.expr("(least + n - 1) div n").alias("least"))

    # Links are looked up by their number of binary digits, so those worth too little are not even read.
    digits = lambda worth: F.length(F.bin(worth))
    wanted = asked.join(per_user, "customer_id").withColumn("digits", F.explode(F.sequence(digits("least"), F.lit(UNIT.bit_length()))))
    found = wanted.join(links.withColumn("digits", digits("worth")), ["source_id", "digits"]).where(F.col("worth") >= F.col("least"))
    # A product's other links, at most one per source product, are each worth less than ``least``.
    more = (F.max("n") - F.count(F.lit(1))) * F.greatest(F.max("least") - 1, F.lit(0))
    found = found.groupBy("customer_id", "product_id").agg(F.sum("worth").alias("sum"), more.alias("more"))
    user = Window.partitionBy("customer_id")
    found = found.withColumn("place", F.row_number().over(user.orderBy(F.desc("sum"))))
    found = found.withColumn("kth", F.max(F.when(F.col("place") == k, F.col("sum"))).over(user))
    return found.where(F.col("kth").isNull() | (F.col("sum") + F.col("more") >= F.col("kth"))).select("customer_id", "product_id")
