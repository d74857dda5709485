"""Extraction, validation and stage round-trip jobs over the raw corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recprep.domains import BOOKS
from recprep.operators.corpus import flag_reviews
from recprep.plans.common import products, reviews
from recprep.sources.stages import stage_roundtrip as _roundtrip
from recprep.sources.stages import job_dir, write_stage


def category_extract_job(
    spark: SparkSession, tables_dir: str, category: str = BOOKS.category, out_dir: str | None = None
) -> DataFrame:
    """Write one category of the raw corpus, unchanged, as that domain's review dataset.

    The exact category match reaches the Parquet scan as a pushed filter (or
    prunes partitions when the corpus is partitioned by category).  Returns
    the rows read back from the written dataset.
    """
    root = (out_dir or job_dir(spark, "category_extract", tables_dir)).rstrip("/")
    path = f"{root}/{category}"
    raw = reviews(spark, tables_dir)
    write_stage(raw.where(F.col("product_category") == F.lit(category)), path)
    return spark.read.schema(raw.schema).parquet(path)


CATEGORY_EXTRACT_JOB_SQL = "SELECT * FROM reviews WHERE product_category = 'Books'"


def stage_roundtrip(spark: SparkSession, tables_dir: str, files: int = 1, out_dir: str | None = None) -> DataFrame:
    """Write the reviews as ``files`` Parquet files into a folder, replacing it, and read them back."""
    path = (out_dir or job_dir(spark, "stage_roundtrip", tables_dir)).rstrip("/")
    return _roundtrip(reviews(spark, tables_dir), path, files=files)


STAGE_ROUNDTRIP_SQL = "SELECT * FROM reviews"


def review_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine unusable review rows with one reason each; valid rows are written beside them.

    Returns the quarantined ``review_id, reason`` rows read back.
    """
    root = (out_dir or job_dir(spark, "review_validation", tables_dir)).rstrip("/")
    flagged = flag_reviews(reviews(spark, tables_dir), products(spark, tables_dir))
    write_stage(flagged.where(F.col("reason").isNotNull()).select("review_id", "reason"), f"{root}/quarantine")
    write_stage(flagged.where(F.col("reason").isNull()).drop("reason"), f"{root}/valid")
    return spark.read.parquet(f"{root}/quarantine")


REVIEW_VALIDATION_SQL = """
SELECT review_id,
  CASE WHEN customer_id IS NULL THEN 'null_customer'
       WHEN product_id IS NULL THEN 'null_product'
       WHEN star_rating IS NULL OR star_rating NOT BETWEEN 1 AND 5 THEN 'bad_rating'
       WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product' END AS reason
FROM reviews
WHERE customer_id IS NULL OR product_id IS NULL OR star_rating IS NULL OR star_rating NOT BETWEEN 1 AND 5
   OR product_id NOT IN (SELECT product_id FROM products)
"""
