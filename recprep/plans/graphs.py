"""Graph queries: item graphs, edge lists, degrees and components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recprep.domains import BOOKS, MUSIC
from recprep.operators import graph
from recprep.operators.cohort import cohort_reviews as _cohort_reviews
from recprep.operators.cohort import common_users as _common_users
from recprep.operators.cohort import qualifying_users
from recprep.operators.components import bipartite_components
from recprep.operators.encoding import bipartite_edges as _bipartite_edges
from recprep.operators.encoding import indexed_baskets, number_users_and_items
from recprep.operators.interactions import positive_pairs
from recprep.operators.links import cross_domain_links
from recprep.operators.stats import summary_columns
from recprep.sources.stages import materialize
from recprep.plans.cohorts import BASKETS_CTE, COMMON_USERS_CTE, INDEXED_CTE
from recprep.plans.common import COHORT_MAX, COHORT_MIN, books_music_baskets, books_music_pairs, reviews

DOMAINS = (BOOKS, MUSIC)


def raw_item_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books items liked together by users active in both domains, on raw product ids."""
    return graph.item_graph(books_music_baskets(spark, tables_dir), BOOKS.ids)


RAW_ITEM_GRAPH_SQL = "WITH " + BASKETS_CTE + """,
held AS (SELECT customer_id, unnest(book_ids) AS node, book_ids FROM baskets),
pairs AS (SELECT node, unnest(book_ids) AS nbr FROM held)
SELECT node,
       coalesce(list_sort(list(DISTINCT nbr) FILTER (WHERE nbr <> node)), []) AS neighbors,
       count(*) FILTER (WHERE nbr = node) AS counts,
       len(coalesce(list(DISTINCT nbr) FILTER (WHERE nbr <> node), []))::INT AS neighbors_size
FROM pairs GROUP BY node
"""


ITEM_GRAPH_SQL = "WITH " + INDEXED_CTE + """,
held AS (
  SELECT 'Books' AS product_category, unnest(book_id_indexes) AS node, book_id_indexes AS basket FROM indexed
  UNION ALL SELECT 'Music', unnest(music_id_indexes), music_id_indexes FROM indexed),
pairs AS (SELECT product_category, node, unnest(basket) AS nbr FROM held)
SELECT product_category, node,
       coalesce(list_sort(list(DISTINCT nbr) FILTER (WHERE nbr <> node)), []) AS neighbors,
       count(*) FILTER (WHERE nbr = node) AS counts,
       len(coalesce(list(DISTINCT nbr) FILTER (WHERE nbr <> node), []))::INT AS neighbors_size
FROM pairs GROUP BY product_category, node
"""

BIPARTITE_EDGES_SQL = "WITH " + INDEXED_CTE + """
SELECT 'Books' AS product_category, customer_id_index AS "user", unnest(book_id_indexes) AS item FROM indexed
UNION ALL SELECT 'Music', customer_id_index, unnest(music_id_indexes) FROM indexed
"""


def indexed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indexed_baskets(books_music_baskets(spark, tables_dir), BOOKS, MUSIC)


def _per_domain_graphs(indexed_df: DataFrame) -> DataFrame:
    parts = [
        graph.item_graph(indexed_df, d.indexes).select(F.lit(d.category).alias("product_category"), "*")
        for d in DOMAINS
    ]
    return parts[0].unionByName(parts[1])


def item_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per domain, the item co-occurrence graph of the indexed baskets."""
    return _per_domain_graphs(indexed(spark, tables_dir))


def bipartite_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per domain, the indexed ``(user, item)`` edge list of the baskets."""
    return _bipartite_edges(indexed(spark, tables_dir), DOMAINS)


def graph_degree_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min, quartiles and max of node degrees per domain."""
    g = _per_domain_graphs(indexed(spark, tables_dir))
    parts = []
    for d in DOMAINS:
        one = g.where(F.col("product_category") == F.lit(d.category))
        parts.append(
            summary_columns(one, ["neighbors_size"]).select(
                F.lit(d.category).alias("product_category"), "n", "mean", "stddev", "min", "p25", "p50", "p75", "max"
            )
        )
    return parts[0].unionByName(parts[1])


GRAPH_DEGREE_SUMMARY_SQL = "WITH " + INDEXED_CTE + """,
held AS (
  SELECT 'Books' AS product_category, unnest(book_id_indexes) AS node, book_id_indexes AS basket FROM indexed
  UNION ALL SELECT 'Music', unnest(music_id_indexes), music_id_indexes FROM indexed),
pairs2 AS (SELECT product_category, node, unnest(basket) AS nbr FROM held),
degrees AS (
  SELECT product_category, node, (count(DISTINCT nbr) FILTER (WHERE nbr <> node))::INT AS d
  FROM pairs2 GROUP BY product_category, node),
cats AS (SELECT * FROM (VALUES ('Books'), ('Music')) t(product_category))
SELECT c.product_category, count(d.d) AS n, avg(d.d) AS mean, stddev_samp(d.d) AS stddev, min(d.d) AS min,
       quantile_disc(d.d, 0.25) AS p25, quantile_disc(d.d, 0.5) AS p50, quantile_disc(d.d, 0.75) AS p75,
       max(d.d) AS max
FROM cats c LEFT JOIN degrees d USING (product_category) GROUP BY c.product_category
"""


def item_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per domain, each item's connected component (smallest item index in it).

    Items sharing a basket are connected, so components are those of the
    user-item bipartite graph: one edge per basket item instead of the
    quadratic item-item projection.
    """
    edges = _bipartite_edges(indexed(spark, tables_dir), DOMAINS)
    comp = bipartite_components(
        edges, holder="user", item="item", label_side="item", group_col="product_category", groups=[d.category for d in DOMAINS]
    )
    return comp.select(
        "product_category", F.col("node").cast("int").alias("node"), F.col("component").cast("int").alias("component")
    )


def cohort(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Common users (3-50 items per domain, indexed) and their Books/Music pairs."""
    pairs = books_music_pairs(spark, tables_dir)
    users = _common_users(pairs, BOOKS.category, MUSIC.category, COHORT_MIN, COHORT_MAX)
    return users, _cohort_reviews(pairs, users)


def common_users_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The indexed common users."""
    return cohort(spark, tables_dir)[0]


def cohort_holdings(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Common users, the cohort's item dictionary, and ``product_category, customer_id_index, product_id, product_id_index``."""
    pairs = books_music_pairs(spark, tables_dir)
    qualified = qualifying_users(pairs, BOOKS.category, MUSIC.category, (COHORT_MIN, COHORT_MAX), (COHORT_MIN, COHORT_MAX))
    held_pairs = _cohort_reviews(pairs, qualified)
    users, dictionary = number_users_and_items(qualified.select("customer_id"), held_pairs)
    pairs = held_pairs
    # Saved once: edges, degrees and components all start from these rows.
    held = materialize(pairs.join(users, "customer_id").join(dictionary, ["product_category", "product_id"]))
    return users, dictionary, held


COHORT_HELD_CTE = COMMON_USERS_CTE + """,
cohort_pairs AS (SELECT * FROM positive_pairs WHERE customer_id IN (SELECT customer_id FROM cohort)),
cohort_dictionary AS (
  SELECT product_category, product_id,
         (row_number() OVER (PARTITION BY product_category ORDER BY product_id))::INT AS product_id_index
  FROM (SELECT DISTINCT product_category, product_id FROM cohort_pairs)),
held AS (
  SELECT c.product_category, c.product_id, d.product_id_index, u.customer_id_index
  FROM cohort_pairs c JOIN cohort_dictionary d USING (product_category, product_id) JOIN cohort u USING (customer_id)),
user_edges AS (
  SELECT DISTINCT a.product_category, a.customer_id_index AS src, b.customer_id_index AS dst
  FROM held a JOIN held b ON a.product_category = b.product_category AND a.product_id = b.product_id
  WHERE a.customer_id_index <> b.customer_id_index)"""

PRODUCT_EDGES_SQL = "WITH " + COHORT_HELD_CTE + """
SELECT DISTINCT a.product_category, a.product_id_index AS src, b.product_id_index AS dst
FROM held a JOIN held b ON a.product_category = b.product_category AND a.customer_id_index = b.customer_id_index
WHERE a.product_id_index <> b.product_id_index
"""

CUSTOMER_EDGES_SQL = "WITH " + COHORT_HELD_CTE + "\nSELECT * FROM user_edges"

COMBINED_CUSTOMER_EDGES_SQL = "WITH " + COHORT_HELD_CTE + "\nSELECT DISTINCT src, dst FROM user_edges"

CUSTOMER_DEGREES_SQL = "WITH " + COHORT_HELD_CTE + """,
deg AS (SELECT product_category, src, count(*) AS degree FROM user_edges GROUP BY ALL)
SELECT c.product_category, u.customer_id_index, coalesce(d.degree, 0)::BIGINT AS degree
FROM cohort u CROSS JOIN (VALUES ('Books'), ('Music')) c(product_category)
LEFT JOIN deg d ON d.product_category = c.product_category AND d.src = u.customer_id_index
"""


def one_number_per_item(held: DataFrame, domain: str, first: str) -> DataFrame:
    """``held`` with a number ``item`` that tells products of both domains apart; even ones are of the ``first``."""
    return held.withColumn("item", F.col("product_id_index").cast("bigint") * 2 + (F.col(domain) != F.lit(first)).cast("int"))


def product_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per domain, directed edges between product indexes held by one common user."""
    _, _, held = cohort_holdings(spark, tables_dir)
    return graph.co_held_pairs(held, ["product_category"], "customer_id_index", "product_id_index")


def customer_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per domain, directed edges between common users sharing a positive product."""
    _, _, held = cohort_holdings(spark, tables_dir)
    return graph.shared_item_pairs(held, ["product_category"], "customer_id_index", "product_id_index")


def combined_customer_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer edges of both domains together, each pair once."""
    _, _, held = cohort_holdings(spark, tables_dir)
    return graph.shared_item_pairs(one_number_per_item(held, "product_category", BOOKS.category), [], "customer_id_index", "item")


def customer_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per domain and common user, its number of distinct neighbours (0 when it shares nothing)."""
    users, _, held = cohort_holdings(spark, tables_dir)
    edges = graph.shared_item_pairs(held, ["product_category"], "customer_id_index", "product_id_index")
    nodes = users.select(
        F.explode(F.array(*[F.lit(d.category) for d in DOMAINS])).alias("product_category"), "customer_id_index"
    )
    return graph.out_degrees(edges, nodes, ["product_category"], "customer_id_index")


def customer_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each common user's component in the combined user graph (smallest user index in it).

    Users sharing a product in either domain are connected, so this is the
    component structure of the user-(domain, item) bipartite graph.
    """
    users, _, held = cohort_holdings(spark, tables_dir)
    n_items = F.lit(1 << 40).cast("bigint")
    # Item ids from both domains kept apart: Books indexes, then Music ones shifted.
    item = F.when(F.col("product_category") == F.lit(BOOKS.category), F.col("product_id_index").cast("bigint")).otherwise(
        F.col("product_id_index").cast("bigint") + n_items
    )
    holdings = held.select(F.col("customer_id_index").alias("holder"), item.alias("item"))
    comp = bipartite_components(holdings, holder="holder", item="item", label_side="holder")
    # Users without any holding cannot exist in the cohort, but keep every user regardless.
    return users.select(F.col("customer_id_index")).join(
        comp.select(F.col("node").cast("int").alias("customer_id_index"), F.col("component").cast("int")),
        "customer_id_index",
        "left",
    ).select("customer_id_index", F.coalesce("component", "customer_id_index").alias("component"))


def cross_domain_item_links(
    spark: SparkSession,
    tables_dir: str,
    source: str = BOOKS.category,
    target: str = MUSIC.category,
    minimum: int = COHORT_MIN,
    maximum: int = COHORT_MAX,
) -> DataFrame:
    """Which target products the common users like who like a given source product, with the lift over chance."""
    pairs = positive_pairs(reviews(spark, tables_dir), [source, target])
    users = qualifying_users(pairs, source, target, (minimum, maximum), (minimum, maximum))
    return cross_domain_links(materialize(_cohort_reviews(pairs, users)), source, target)


CROSS_DOMAIN_ITEM_LINKS_SQL = "WITH " + COMMON_USERS_CTE + """,
held AS (SELECT * FROM positive_pairs WHERE customer_id IN (SELECT customer_id FROM cohort)),
popularity AS (SELECT product_category, product_id, count(*) AS users FROM held GROUP BY ALL),
links AS (
  SELECT a.product_id AS source_product_id, b.product_id AS target_product_id, count(*) AS users
  FROM held a JOIN held b USING (customer_id)
  WHERE a.product_category = 'Books' AND b.product_category = 'Music' GROUP BY ALL)
SELECT source_product_id, target_product_id, l.users, s.users AS source_users, t.users AS target_users,
       l.users * (SELECT count(*) FROM cohort)::DOUBLE / (s.users * t.users) AS lift
FROM links l JOIN popularity s ON s.product_category = 'Books' AND s.product_id = source_product_id
JOIN popularity t ON t.product_category = 'Music' AND t.product_id = target_product_id
"""
