"""Positive interactions and popularity filters.

A review is positive when ``star_rating > threshold`` (3 by default): the
test is strict, so 3 and null ratings are dropped, while out-of-range values
above the threshold are kept.  Ids are compared exactly as stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recprep.functions.sketches import distinct_estimate

POSITIVE_THRESHOLD = 3


def is_positive(threshold: int = POSITIVE_THRESHOLD):
    return F.col("star_rating") > F.lit(threshold)


def positive_interactions(reviews: DataFrame, domain: str, threshold: int = POSITIVE_THRESHOLD) -> DataFrame:
    """One ``(customer_id, product_id)`` row per positive review of ``domain``.

    No deduplication and no null handling: repeats and null ids stay.
    """
    return reviews.where((F.col("product_category") == F.lit(domain)) & is_positive(threshold)).select(
        "customer_id", "product_id"
    )


def distinct_interactions(interactions: DataFrame) -> DataFrame:
    """Collapse repeated ``(customer_id, product_id)`` pairs; nulls compare equal."""
    return interactions.select("customer_id", "product_id").distinct()


def positive_pairs(
    reviews: DataFrame, categories: Sequence[str], threshold: int = POSITIVE_THRESHOLD
) -> DataFrame:
    """Distinct non-null ``(product_category, customer_id, product_id)`` positive pairs.

    One scan serves every category: the category list, the rating test and
    the null checks all reach the Parquet reader as pushed filters, and the
    dedupe aggregates map-side before its shuffle.
    """
    return (
        reviews.where(
            F.col("product_category").isin(list(categories))
            & is_positive(threshold)
            & F.col("customer_id").isNotNull()
            & F.col("product_id").isNotNull()
        )
        .select("product_category", "customer_id", "product_id")
        .distinct()
    )


def item_user_counts(pairs: DataFrame, keys: Sequence[str] = ("product_id",)) -> DataFrame:
    """Exact distinct non-null users per item, for already-distinct pairs.

    Because each (user, item) pair occurs once, ``count(customer_id)`` is the
    exact distinct count and aggregates partially on the map side, so a hot
    item costs one row per map task in the shuffle.
    """
    return pairs.where(F.col("product_id").isNotNull()).groupBy(*keys).agg(
        F.count("customer_id").alias("users")
    )


def popular_interactions(pairs: DataFrame, min_users: int) -> DataFrame:
    """Distinct pairs whose product has at least ``min_users`` distinct users, with ``users``.

    ``pairs`` are the distinct interactions of one domain.  Rows with a null
    product are dropped; rows with a null customer stay when their product
    qualifies but do not count.  One pass: the count is taken over all users
    before any later filter.  The per-item counts are filtered before they
    are joined back, so the join only carries qualifying products.
    """
    pairs = pairs.where(F.col("product_id").isNotNull())
    popular = item_user_counts(pairs).where(F.col("users") >= F.lit(min_users))
    return pairs.join(popular, "product_id").select("customer_id", "product_id", "users")


def popular_interactions_approx(pairs: DataFrame, min_users: int, rsd: float = 0.01) -> DataFrame:
    """As :func:`popular_interactions`, thresholding a HyperLogLog estimate of ``users``.

    ``rsd`` is the relative standard deviation of the estimate.  The
    estimate is a grouped aggregate (sketches merge map-side), not a window,
    so a popular product is never one task's whole partition.
    """
    pairs = pairs.where(F.col("product_id").isNotNull())
    estimates = (
        pairs.groupBy("product_id")
        .agg(distinct_estimate("customer_id", rsd).cast("double").alias("users"))
        .where(F.col("users") >= F.lit(float(min_users)))
    )
    return pairs.join(estimates, "product_id").select("customer_id", "product_id", "users")


def restrict_to_popular(
    pairs: DataFrame, min_users: dict[str, int | None]
) -> DataFrame:
    """Keep category-tagged pairs whose item meets its category's user threshold.

    ``pairs`` has ``product_category, customer_id, product_id`` (distinct,
    non-null).  Categories mapped to ``None`` (or absent) are not filtered.
    The passing items - few when thresholds are high - are semi-joined back,
    so adaptive execution can broadcast them once measured.
    """
    limited = {c: m for c, m in min_users.items() if m is not None}
    if not limited:
        return pairs
    cat = F.col("product_category")
    threshold = F.lit(None).cast("bigint")
    for category, m in limited.items():
        threshold = F.when(cat == F.lit(category), F.lit(m)).otherwise(threshold)
    names = list(limited)
    scoped = pairs.where(cat.isin(names))
    passing = (
        item_user_counts(scoped, ("product_category", "product_id"))
        .where(F.col("users") >= threshold)
        .select("product_category", "product_id")
    )
    kept = scoped.join(passing, ["product_category", "product_id"], "left_semi")
    return kept.unionByName(pairs.where(~cat.isin(names)))


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """Drop re-delivered copies: rows equal in every column collapse into one.

    Copies of a review are equal in every column, so this leaves one row
    per ``review_id`` while repeat reviews (new ids) all stay.  A whole-row
    distinct runs as a hash aggregate keyed by the row, deduplicating inside
    each map task before the shuffle, so a large group of copies collapses
    early; keying on ``review_id`` alone would need a sort-based aggregate
    carrying every text column as an aggregation buffer.
    """
    return reviews.distinct()
