"""Streaming views of the review feed, run to the end of the available files.

Each function starts (or resumes) its streaming query over
``tables_dir/reviews.parquet`` with an available-now trigger, waits for it,
and returns the view's current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recprep.streaming import feeds


def _feed(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/reviews.parquet"


def streaming_positive_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct positive interactions of every category with their first arrival time."""
    return feeds.positive_interactions(spark, _feed(tables_dir))


STREAMING_POSITIVE_INTERACTIONS_SQL = """
SELECT product_category, customer_id, product_id, min(ingested_at) AS first_ingested_at FROM reviews
WHERE star_rating > 3 AND customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
"""


def streaming_item_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct positive users per product, maintained as reviews arrive."""
    return feeds.item_popularity(spark, _feed(tables_dir))


STREAMING_ITEM_POPULARITY_SQL = """
SELECT product_category, product_id, count(DISTINCT customer_id) AS users FROM reviews
WHERE star_rating > 3 AND customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
"""


def streaming_basket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct positive items per category and customer, maintained as reviews arrive."""
    return feeds.basket_counts(spark, _feed(tables_dir))


STREAMING_BASKET_COUNTS_SQL = """
SELECT product_category, customer_id, count(DISTINCT product_id) AS items FROM reviews
WHERE star_rating > 3 AND customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
"""


def streaming_common_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with positive items in both Books and Music and their distinct counts."""
    return feeds.common_users(spark, _feed(tables_dir))


STREAMING_COMMON_USERS_SQL = """
SELECT customer_id,
       count(DISTINCT product_id) FILTER (WHERE product_category = 'Books') AS books_count,
       count(DISTINCT product_id) FILTER (WHERE product_category = 'Music') AS music_count
FROM reviews
WHERE star_rating > 3 AND customer_id IS NOT NULL AND product_id IS NOT NULL
  AND product_category IN ('Books', 'Music')
GROUP BY customer_id HAVING books_count > 0 AND music_count > 0
"""


def streaming_review_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review once, in the order the feed delivered it."""
    return feeds.review_dedup(spark, _feed(tables_dir))


STREAMING_REVIEW_DEDUP_SQL = "SELECT DISTINCT * FROM reviews"


def streaming_daily_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews and positive reviews per category and day written, late rows included."""
    return feeds.daily_category_counts(spark, _feed(tables_dir))


STREAMING_DAILY_CATEGORY_COUNTS_SQL = """
SELECT product_category, review_date, count(DISTINCT review_id) AS reviews,
       count(DISTINCT review_id) FILTER (WHERE star_rating > 3) AS positive
FROM reviews GROUP BY ALL
"""


def streaming_corpus_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-category rows, reviews, positive reviews and reviewers."""
    return feeds.corpus_counts(spark, _feed(tables_dir))


STREAMING_CORPUS_COUNTS_SQL = """
SELECT product_category, count(*) AS "rows", count(DISTINCT review_id) AS reviews,
       count(DISTINCT review_id) FILTER (WHERE star_rating > 3) AS positive,
       count(DISTINCT customer_id) AS customers
FROM reviews GROUP BY ALL
"""


def arrival_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and late rows per category and arrival day, each day emitted once complete."""
    return feeds.arrival_counts_by_day(spark, _feed(tables_dir))


ARRIVAL_COUNTS_BY_DAY_SQL = """
SELECT product_category, date_trunc('day', ingested_at AT TIME ZONE 'UTC') AS window_start, count(*) AS "rows",
       count(*) FILTER (WHERE (ingested_at AT TIME ZONE 'UTC') > review_date::TIMESTAMP + INTERVAL 7 DAY) AS late_rows
FROM reviews GROUP BY ALL
"""


def late_review_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reviews that arrived more than a week after they were written."""
    return feeds.late_review_quarantine(spark, _feed(tables_dir))


LATE_REVIEW_QUARANTINE_SQL = """
SELECT DISTINCT review_id, product_category, review_date, ingested_at,
       ((ingested_at AT TIME ZONE 'UTC')::DATE - review_date)::INT AS days_late
FROM reviews WHERE (ingested_at AT TIME ZONE 'UTC') > review_date::TIMESTAMP + INTERVAL 7 DAY
"""
