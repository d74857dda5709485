"""Links between items of two domains, through the users who like both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cross_domain_links(held: DataFrame, source: str, target: str) -> DataFrame:
    """``source_product_id, target_product_id, users, source_users, target_users, lift``.

    ``held`` has the distinct ``product_category, customer_id, product_id``
    pairs of a cohort, read several times, so pass saved rows.  A user with s
    source and t target items makes s * t rows, which are counted before they
    are shuffled; the cohort's bounds keep that product small.  ``lift`` is the
    number of common users over the number expected if likes in the two domains
    were independent.
    """
    of = lambda category, name: held.where(F.col("product_category") == F.lit(category)).select("customer_id", F.col("product_id").alias(name))
    left, right = of(source, "source_product_id"), of(target, "target_product_id")
    links = left.join(right, "customer_id").groupBy("source_product_id", "target_product_id").agg(F.count(F.lit(1)).alias("users"))
    cohort_size = held.agg(F.count_distinct("customer_id")).first()[0]
    links = links.join(left.groupBy("source_product_id").agg(F.count(F.lit(1)).alias("source_users")), "source_product_id")
    links = links.join(right.groupBy("target_product_id").agg(F.count(F.lit(1)).alias("target_users")), "target_product_id")
    lift = F.col("users") * F.lit(float(cohort_size)) / (F.col("source_users").cast("double") * F.col("target_users"))
    return links.select("source_product_id", "target_product_id", "users", "source_users", "target_users", lift.alias("lift"))
