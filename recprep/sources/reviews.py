"""Review corpus readers.

The raw corpus has one row per delivered review across product categories.
Jobs only need ``customer_id``, ``product_id``, ``star_rating`` and
``product_category``; readers check that these exist before any work starts,
so a malformed input fails at analysis time with the missing names.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REQUIRED_REVIEW_COLUMNS = ("customer_id", "product_id", "star_rating", "product_category")


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> DataFrame:
    """Raise ``ValueError`` naming every column of ``columns`` missing from ``df``."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")
    return df


def read_table(spark: SparkSession, path: str, required: Iterable[str] = ()) -> DataFrame:
    """``spark.read.parquet(path)`` with a required-column check on the footer schema."""
    return require_columns(spark.read.parquet(path), required, what=path)


def domain_reviews(reviews: DataFrame, domain: str) -> DataFrame:
    """One domain's reviews with the three columns the jobs use.

    Rows are copied unchanged (nulls, repeats, odd ids stay); the category
    match is exact, so an unknown domain yields no rows.  The equality on the
    partition column lets Spark prune partitions or push the filter into the
    Parquet scan.
    """
    require_columns(reviews, REQUIRED_REVIEW_COLUMNS, what="reviews")
    return reviews.where(F.col("product_category") == F.lit(domain)).select(
        "customer_id", "product_id", "star_rating"
    )
