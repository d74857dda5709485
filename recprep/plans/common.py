"""Shared inputs and default parameters of the Books/Music queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recprep.domains import BOOKS, MUSIC
from recprep.operators.cohort import dense_baskets
from recprep.operators.interactions import positive_pairs
from recprep.sources.reviews import REQUIRED_REVIEW_COLUMNS, read_table

# Basket bounds of the batch job: distinct positive items per user, inclusive.
BOOK_BOUNDS = (12, 55)
MUSIC_BOUNDS = (9, 33)
# The popular-item training run: popularity thresholds and its basket bounds.
BOOK_MIN_USERS = 100
MUSIC_MIN_USERS = 80
POPULAR_BOOK_BOUNDS = (10, 55)
POPULAR_MUSIC_BOUNDS = (10, 33)
# Cohort of the cross-domain jobs: distinct positive items in each domain.
COHORT_MIN = 3
COHORT_MAX = 50


def reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, f"{tables_dir}/reviews.parquet", REQUIRED_REVIEW_COLUMNS)


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, f"{tables_dir}/products.parquet", ("product_id", "product_category"))


def domain_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, f"{tables_dir}/domain_pairs.parquet", ("pair_id", "source_category", "target_category"))


def books_music_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null positive pairs of Books and Music."""
    return positive_pairs(reviews(spark, tables_dir), [BOOKS.category, MUSIC.category])


def books_music_baskets(
    spark: SparkSession,
    tables_dir: str,
    book_bounds: tuple[int, int] = BOOK_BOUNDS,
    music_bounds: tuple[int, int] = MUSIC_BOUNDS,
) -> DataFrame:
    """Dense baskets, by default with the batch job's bounds (Books 12-55, Music 9-33)."""
    return dense_baskets(books_music_pairs(spark, tables_dir), BOOKS, MUSIC, book_bounds, music_bounds)
