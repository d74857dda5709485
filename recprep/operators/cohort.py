"""Cross-domain cohorts: users active in both domains, and their baskets.

Input is always the distinct, non-null positive pairs of the two domains,
``product_category, customer_id, product_id`` (see
:func:`recprep.operators.interactions.positive_pairs`).

Plan shape: per-user item counts are aggregated first (partial aggregation
keeps a very active user cheap), the bounds are applied to those counts,
and only then are the surviving users' pairs shuffled into baskets.
Joining the two domains before aggregating would build a source x target
product per user; here each side is aggregated once and no join
multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recprep.domains import Domain
from recprep.operators.indexing import index_ids

Bounds = tuple[int, int]


def user_domain_counts(pairs: DataFrame, source: str, target: str) -> DataFrame:
    """``customer_id, source_items, target_items``: distinct positive items per domain."""
    cat = F.col("product_category")
    return (
        pairs.where(cat.isin(source, target))
        .groupBy("customer_id")
        .agg(
            F.count_if(cat == F.lit(source)).alias("source_items"),
            F.count_if(cat == F.lit(target)).alias("target_items"),
        )
    )


def _within(col: str, bounds: Bounds):
    low, high = bounds
    # Presence in the domain is required even with a minimum of 0.
    return (F.col(col) >= F.lit(max(low, 1))) & (F.col(col) <= F.lit(high))


def qualifying_users(pairs: DataFrame, source: str, target: str, source_bounds: Bounds, target_bounds: Bounds) -> DataFrame:
    """Users present in both domains whose distinct item counts lie in the inclusive bounds."""
    return user_domain_counts(pairs, source, target).where(
        _within("source_items", source_bounds) & _within("target_items", target_bounds)
    )


def dense_baskets(
    pairs: DataFrame,
    source: Domain,
    target: Domain,
    source_bounds: Bounds,
    target_bounds: Bounds,
) -> DataFrame:
    """One row per user active in both domains with both basket sizes within bounds.

    Columns: ``customer_id``, ``source.ids``, ``target.ids`` (sorted, distinct,
    non-null), ``source.count``, ``target.count``.  A user above a maximum is
    dropped, not truncated.
    """
    users = qualifying_users(pairs, source.category, target.category, source_bounds, target_bounds)
    cat = F.col("product_category")
    kept = pairs.where(cat.isin(source.category, target.category)).join(
        users.select("customer_id"), "customer_id", "left_semi"
    )
    return (
        kept.groupBy("customer_id")
        .agg(
            F.array_sort(F.collect_list(F.when(cat == F.lit(source.category), F.col("product_id")))).alias(source.ids),
            F.array_sort(F.collect_list(F.when(cat == F.lit(target.category), F.col("product_id")))).alias(target.ids),
        )
        .select(
            "customer_id",
            source.ids,
            target.ids,
            F.size(source.ids).alias(source.count),
            F.size(target.ids).alias(target.count),
        )
    )


def common_users(
    pairs: DataFrame, source: str, target: str, minimum: int = 3, maximum: int = 50
) -> DataFrame:
    """Users with ``minimum..maximum`` distinct positive items in each domain, indexed.

    Columns: ``customer_id, customer_id_index`` (1..n in ascending id text).
    """
    users = qualifying_users(pairs, source, target, (minimum, maximum), (minimum, maximum))
    return index_ids(users.select("customer_id"), "customer_id", "customer_id_index")


def cohort_reviews(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """The pairs of the cohort's users: ``product_category, customer_id, product_id``."""
    return pairs.join(users.select("customer_id"), "customer_id", "left_semi").select(
        "product_category", "customer_id", "product_id"
    )


def iterative_core(
    pairs: DataFrame,
    source: Domain,
    target: Domain,
    source_min_users: int,
    target_min_users: int,
    source_bounds: Bounds,
    target_bounds: Bounds,
) -> DataFrame:
    """Alternate the popularity filter and the basket bounds until neither drops anything.

    The loop ends by itself, as every round but the last drops rows.  Each round drops items with fewer remaining users than their domain's
    threshold, then users whose remaining item counts leave the bounds (or
    are 0 in a domain).  Every round is saved to the checkpoint folder, so
    lineage stays short and a lost executor costs one round.  Returns dense
    baskets of the surviving users.
    """
    from recprep.sources.stages import materialize

    cat = F.col("product_category")
    current = materialize(pairs.where(cat.isin(source.category, target.category)))
    size = current.count()
    while True:
        threshold = F.when(cat == F.lit(source.category), F.lit(source_min_users)).otherwise(
            F.lit(target_min_users)
        )
        counts = current.groupBy("product_category", "product_id").agg(F.count("customer_id").alias("users"))
        keep_items = counts.where(F.col("users") >= threshold).select("product_category", "product_id")
        items_kept = current.join(keep_items, ["product_category", "product_id"], "left_semi")
        users = qualifying_users(items_kept, source.category, target.category, source_bounds, target_bounds)
        nxt = materialize(items_kept.join(users.select("customer_id"), "customer_id", "left_semi"))
        new_size = nxt.count()
        current = nxt
        if new_size == size:
            break
        size = new_size
    return dense_baskets(current, source, target, (0, 1 << 30), (0, 1 << 30))
