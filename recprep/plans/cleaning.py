"""Cleaning queries: positive and distinct interactions, popularity, deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recprep.domains import BOOKS, MUSIC
from recprep.operators import interactions as ops
from recprep.operators.cohort import user_domain_counts
from recprep.operators.interactions import positive_pairs
from recprep.plans.common import (
    BOOK_BOUNDS,
    BOOK_MIN_USERS,
    MUSIC_BOUNDS,
    MUSIC_MIN_USERS,
    reviews,
)
from recprep.sources.reviews import domain_reviews as _domain_reviews

DEFAULT_DOMAIN = BOOKS.category
MIN_USERS = {BOOKS.category: BOOK_MIN_USERS, MUSIC.category: MUSIC_MIN_USERS}


def positive_interactions(spark: SparkSession, tables_dir: str, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """Positive reviews of one domain as ``(customer_id, product_id)``; repeats and nulls stay."""
    return ops.positive_interactions(reviews(spark, tables_dir), domain)


POSITIVE_INTERACTIONS_SQL = """
SELECT customer_id, product_id FROM reviews
WHERE product_category = 'Books' AND star_rating > 3
"""


def distinct_interactions(spark: SparkSession, tables_dir: str, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """One row per distinct positive ``(customer_id, product_id)`` of a domain, nulls kept."""
    return ops.distinct_interactions(ops.positive_interactions(reviews(spark, tables_dir), domain))


DISTINCT_INTERACTIONS_SQL = """
SELECT DISTINCT customer_id, product_id FROM reviews
WHERE product_category = 'Books' AND star_rating > 3
"""


def popular_interactions(
    spark: SparkSession, tables_dir: str, domain: str = DEFAULT_DOMAIN, min_users: int | None = None
) -> DataFrame:
    """Distinct positive pairs whose product has at least ``min_users`` distinct users."""
    min_users = MIN_USERS.get(domain, BOOK_MIN_USERS) if min_users is None else min_users
    pairs = ops.distinct_interactions(ops.positive_interactions(reviews(spark, tables_dir), domain))
    return ops.popular_interactions(pairs, min_users)


POPULAR_INTERACTIONS_SQL = """
WITH pairs AS (
  SELECT DISTINCT customer_id, product_id FROM reviews
  WHERE product_category = 'Books' AND star_rating > 3 AND product_id IS NOT NULL),
counts AS (SELECT product_id, count(customer_id) AS users FROM pairs GROUP BY product_id)
SELECT p.customer_id, p.product_id, c.users
FROM pairs p JOIN counts c USING (product_id)
WHERE c.users >= 100
"""


def popular_interactions_approx(
    spark: SparkSession, tables_dir: str, domain: str = DEFAULT_DOMAIN, min_users: int | None = None
) -> DataFrame:
    """As :func:`popular_interactions`, thresholding a distinct-user estimate."""
    min_users = MIN_USERS.get(domain, BOOK_MIN_USERS) if min_users is None else min_users
    pairs = ops.distinct_interactions(ops.positive_interactions(reviews(spark, tables_dir), domain))
    return ops.popular_interactions_approx(pairs, min_users)


def distinct_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw corpus without re-delivered copies: one row per ``review_id``."""
    return ops.distinct_reviews(reviews(spark, tables_dir))


DISTINCT_REVIEWS_SQL = "SELECT DISTINCT * FROM reviews"


def domain_reviews(spark: SparkSession, tables_dir: str, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """One domain's rows with ``customer_id, product_id, star_rating``, after a column check."""
    return _domain_reviews(reviews(spark, tables_dir), domain)


DOMAIN_REVIEWS_SQL = """
SELECT customer_id, product_id, star_rating FROM reviews WHERE product_category = 'Books'
"""


def cohort_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows surviving each cleaning stage of the Books/Music cohort, per category.

    Stages: reviews, positive, pairs, items, popular_items, both_domains,
    baskets.  The last two concern the pair and repeat in both categories.
    Every stage is an aggregate of the same scan or of the distinct pairs.
    """
    raw = reviews(spark, tables_dir)
    cats = [BOOKS.category, MUSIC.category]
    cat = F.col("product_category")
    row_counts = (
        raw.where(cat.isin(cats))
        .groupBy("product_category")
        .agg(F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("star_rating") > 3).alias("positive"))
    )
    pairs = positive_pairs(raw, cats)
    item_counts = pairs.groupBy("product_category", "product_id").agg(F.count(F.lit(1)).alias("__users"))
    threshold = F.when(cat == F.lit(BOOKS.category), F.lit(BOOK_MIN_USERS)).otherwise(F.lit(MUSIC_MIN_USERS))
    items = item_counts.groupBy("product_category").agg(
        F.sum("__users").alias("pairs"),
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("__users") >= threshold).alias("popular_items"),
    )
    counts = user_domain_counts(pairs, BOOKS.category, MUSIC.category)
    # The pair-level counts are repeated under both category names, so they
    # meet the per-category counts through an ordinary key.
    both = (
        counts.select(F.explode(F.array(*[F.lit(c) for c in cats])).alias("product_category"), "source_items", "target_items")
        .groupBy("product_category")
        .agg(
            F.count_if((F.col("source_items") > 0) & (F.col("target_items") > 0)).alias("both_domains"),
            F.count_if(
                F.col("source_items").between(*BOOK_BOUNDS) & F.col("target_items").between(*MUSIC_BOUNDS)
            ).alias("baskets"),
        )
    )
    frame = spark.createDataFrame([(c,) for c in cats], "product_category string")
    wide = (
        frame.join(row_counts, "product_category", "left")
        .join(items, "product_category", "left")
        .join(both, "product_category", "left")
    )
    stages = ["reviews", "positive", "pairs", "items", "popular_items", "both_domains", "baskets"]
    stacked = F.explode(
        F.array(*[F.struct(F.lit(s).alias("stage"), F.coalesce(F.col(s).cast("bigint"), F.lit(0)).alias("value")) for s in stages])
    )
    return wide.select("product_category", stacked.alias("__s")).select("product_category", "__s.stage", "__s.value")


COHORT_FUNNEL_SQL = """
WITH raw AS (SELECT * FROM reviews WHERE product_category IN ('Books', 'Music')),
pairs AS (
  SELECT DISTINCT product_category, customer_id, product_id FROM raw
  WHERE star_rating > 3 AND customer_id IS NOT NULL AND product_id IS NOT NULL),
items AS (SELECT product_category, product_id, count(*) AS users FROM pairs GROUP BY ALL),
users AS (
  SELECT customer_id,
         count(*) FILTER (WHERE product_category = 'Books') AS nb,
         count(*) FILTER (WHERE product_category = 'Music') AS nm
  FROM pairs GROUP BY customer_id),
cats AS (SELECT * FROM (VALUES ('Books'), ('Music')) t(product_category))
SELECT c.product_category, s.stage, s.value::BIGINT AS value FROM cats c,
LATERAL (
  SELECT 'reviews' AS stage, (SELECT count(*) FROM raw r WHERE r.product_category = c.product_category) AS value
  UNION ALL SELECT 'positive', (SELECT count(*) FROM raw r WHERE r.product_category = c.product_category AND star_rating > 3)
  UNION ALL SELECT 'pairs', (SELECT count(*) FROM pairs p WHERE p.product_category = c.product_category)
  UNION ALL SELECT 'items', (SELECT count(*) FROM items i WHERE i.product_category = c.product_category)
  UNION ALL SELECT 'popular_items', (SELECT count(*) FROM items i WHERE i.product_category = c.product_category
      AND i.users >= CASE WHEN c.product_category = 'Books' THEN 100 ELSE 80 END)
  UNION ALL SELECT 'both_domains', (SELECT count(*) FROM users WHERE nb > 0 AND nm > 0)
  UNION ALL SELECT 'baskets', (SELECT count(*) FROM users WHERE nb BETWEEN 12 AND 55 AND nm BETWEEN 9 AND 33)
) s
"""
