"""Queries over every configured source/target pair (``domain_pairs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recprep.operators import pairs as ops
from recprep.plans.common import domain_pairs, reviews


def all_pairs_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense baskets of every configured pair, each with its own bounds and popularity filter."""
    return ops.all_pairs_baskets(reviews(spark, tables_dir), domain_pairs(spark, tables_dir))


PAIR_BASKETS_CTE = """
liked AS (
  SELECT DISTINCT product_category, customer_id, product_id FROM reviews
  WHERE star_rating > 3 AND customer_id IS NOT NULL AND product_id IS NOT NULL),
popularity AS (SELECT product_category, product_id, count(*) AS users FROM liked GROUP BY ALL),
sides AS (
  SELECT pair_id, 'source' AS side, source_category AS product_category, source_min_users AS min_users FROM domain_pairs
  UNION ALL SELECT pair_id, 'target', target_category, target_min_users FROM domain_pairs),
held AS (
  SELECT s.pair_id, s.side, l.customer_id, l.product_id
  FROM liked l JOIN popularity p USING (product_category, product_id) JOIN sides s USING (product_category)
  WHERE s.min_users IS NULL OR p.users >= s.min_users),
grouped AS (
  SELECT pair_id, customer_id,
         list_sort(list(product_id) FILTER (WHERE side = 'source')) AS source_ids,
         list_sort(list(product_id) FILTER (WHERE side = 'target')) AS target_ids
  FROM held GROUP BY pair_id, customer_id),
pair_baskets AS (
  SELECT g.pair_id::BIGINT AS pair_id, g.customer_id, g.source_ids, g.target_ids,
         len(g.source_ids)::INT AS source_count, len(g.target_ids)::INT AS target_count
  FROM grouped g JOIN domain_pairs d USING (pair_id)
  WHERE len(g.source_ids) BETWEEN greatest(d.source_min_items, 1) AND d.source_max_items
    AND len(g.target_ids) BETWEEN greatest(d.target_min_items, 1) AND d.target_max_items)"""

ALL_PAIRS_BASKETS_SQL = "WITH " + PAIR_BASKETS_CTE + "\nSELECT * FROM pair_baskets"


def pair_item_graphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-id item graph of each side of every configured pair."""
    return ops.pair_item_graphs(all_pairs_baskets(spark, tables_dir))


PAIR_ITEM_GRAPHS_SQL = "WITH " + PAIR_BASKETS_CTE + """,
long AS (
  SELECT pair_id, 'source' AS side, source_ids AS ids FROM pair_baskets
  UNION ALL SELECT pair_id, 'target', target_ids FROM pair_baskets),
nodes AS (SELECT pair_id, side, unnest(ids) AS node, ids FROM long),
pairs2 AS (SELECT pair_id, side, node, unnest(ids) AS nbr FROM nodes)
SELECT pair_id, side, node,
       coalesce(list_sort(list(DISTINCT nbr) FILTER (WHERE nbr <> node)), []) AS neighbors,
       count(*) FILTER (WHERE nbr = node) AS counts,
       len(coalesce(list(DISTINCT nbr) FILTER (WHERE nbr <> node), []))::INT AS neighbors_size
FROM pairs2 GROUP BY pair_id, side, node
"""


def pair_cohort_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per configured pair: cohort users, totals, distinct items and densities."""
    settings = domain_pairs(spark, tables_dir)
    return ops.pair_cohort_stats(ops.all_pairs_baskets(reviews(spark, tables_dir), settings), settings)


PAIR_COHORT_STATS_SQL = "WITH " + PAIR_BASKETS_CTE + """,
s AS (
  SELECT pair_id, count(*) AS users, sum(source_count) AS source_total, sum(target_count) AS target_total,
         (SELECT count(DISTINCT x) FROM (SELECT unnest(b2.source_ids) AS x FROM pair_baskets b2 WHERE b2.pair_id = b.pair_id)) AS source_items,
         (SELECT count(DISTINCT x) FROM (SELECT unnest(b2.target_ids) AS x FROM pair_baskets b2 WHERE b2.pair_id = b.pair_id)) AS target_items
  FROM pair_baskets b GROUP BY pair_id),
z AS (
  SELECT d.pair_id::BIGINT AS pair_id, coalesce(users, 0)::BIGINT AS users,
         coalesce(source_total, 0)::BIGINT AS source_total, coalesce(target_total, 0)::BIGINT AS target_total,
         coalesce(source_items, 0)::BIGINT AS source_items, coalesce(target_items, 0)::BIGINT AS target_items
  FROM domain_pairs d LEFT JOIN s USING (pair_id))
SELECT *,
       CASE WHEN users * source_items > 0 THEN 100.0 * source_total / (users * source_items) END AS source_density,
       CASE WHEN users * target_items > 0 THEN 100.0 * target_total / (users * target_items) END AS target_density
FROM z
"""


def pair_training_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training triples of every configured pair in one run, target arrays attached.

    Per pair: its baskets, users and items indexed within the pair, negatives
    drawn from the pair's own catalogs, then source positive x source negative
    triples with ``split`` and the user's target positives and negatives.
    """
    baskets = ops.all_pairs_baskets(reviews(spark, tables_dir), domain_pairs(spark, tables_dir))
    samples = ops.pair_negative_samples(ops.pair_indexed_baskets(baskets))
    return ops.pair_training_triples(samples)
