"""Recommendations from trained vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recprep.domains import BOOKS, MUSIC
from recprep.operators.also_liked import also_liked
from recprep.operators.backtest import dated_likes, linked_items, popular_items, unserved_users
from recprep.operators.interactions import is_positive, positive_pairs
from recprep.operators.propagation import propagate
from recprep.operators.recommend import top_unseen_items
from recprep.plans.cohorts import COMMON_USERS_CTE
from recprep.plans.cohorts import cohort_reviews
from recprep.plans.common import COHORT_MAX, COHORT_MIN, reviews
from recprep.plans.jobs import cohort_frames
from recprep.sources.stages import job_dir, materialize, write_stage

COMPONENTS = 32


def digest_digits(name: str) -> Column:
    """The 32 digits, 0 to 15, of an id's MD5 digest."""
    return F.transform(F.split(F.md5(name), "", COMPONENTS), lambda d: F.conv(d, 16, 10).cast("double"))


def stand_in_vector(name: str) -> Column:
    """32 odd whole numbers from -15 to 15, drawn from the MD5 digest of an id: twice each of its digits, minus 15."""
    return F.transform(digest_digits(name), lambda d: d * 2 - 15)


def recommendation_scoring_job(
    spark: SparkSession,
    tables_dir: str,
    source: str = BOOKS.category,
    target: str = MUSIC.category,
    k: int = 10,
    user_vectors: DataFrame | None = None,
    item_vectors: DataFrame | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the ``k`` best unseen target products of every common user, and return them read back.

    ``user_vectors`` has ``customer_id, vector`` and ``item_vectors``
    ``product_id, vector``, as training leaves them, one row per id; users and
    products without a vector are left out.  Without them, vectors drawn from the
    ids stand in, so that the job can be tried before anything is trained.  A
    product is unseen unless the user rated it positively.
    """
    root = (out_dir or job_dir(spark, "recommendations", tables_dir)).rstrip("/")
    pairs = positive_pairs(reviews(spark, tables_dir), [source, target])
    users, held, dictionary = cohort_frames(pairs, source, target, COHORT_MIN, COHORT_MAX)
    items = dictionary.where(F.col("product_category") == F.lit(target)).select("product_id", "product_id_index")
    liked = held.where(F.col("product_category") == F.lit(target)).join(items, "product_id")
    # At most the cohort's maximum of items per user.
    seen = liked.groupBy("customer_id").agg(F.collect_list("product_id_index").alias("seen"))

    def with_vectors(frame: DataFrame, key: str, vectors: DataFrame | None) -> DataFrame:
        if vectors is None:
            return frame.withColumn("vector", stand_in_vector(key))
        return frame.join(vectors.select(key, F.col("vector").cast("array<double>").alias("vector")), key)

    asking = materialize(with_vectors(users.select("customer_id").join(seen, "customer_id"), "customer_id", user_vectors))
    best = top_unseen_items(asking, materialize(with_vectors(items, "product_id", item_vectors)), k)
    write_stage(best, f"{root}/recommendations")
    return spark.read.schema(best.schema).parquet(f"{root}/recommendations")


RECOMMENDATION_SCORING_JOB_SQL = "WITH " + COMMON_USERS_CTE + """,
seen AS (SELECT customer_id, product_id FROM positive_pairs JOIN cohort USING (customer_id) WHERE product_category = 'Music'),
digits AS (
  SELECT id, j, 2 * ('0x' || substr(md5(id), j::INT, 1))::INT - 15 AS x
  FROM (SELECT customer_id AS id FROM cohort UNION SELECT product_id FROM seen), range(1, 33) r(j)),
vectors AS (SELECT id, list(x::DOUBLE ORDER BY j) AS v FROM digits GROUP BY id),
scored AS (
  SELECT c.customer_id, i.product_id, list_dot_product(u.v, w.v) AS score
  FROM cohort c CROSS JOIN (SELECT DISTINCT product_id FROM seen) i
  JOIN vectors u ON u.id = c.customer_id JOIN vectors w ON w.id = i.product_id
  WHERE (c.customer_id, i.product_id) NOT IN (SELECT customer_id, product_id FROM seen))
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id))::INT AS rank, product_id, score
FROM scored QUALIFY rank <= 10
"""


def also_liked_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every product, the ``k`` products whose likers overlap most with its own, over all categories."""
    liked = reviews(spark, tables_dir).where(is_positive() & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    return also_liked(liked.select("customer_id", "product_id").distinct(), k)


ALSO_LIKED_PRODUCTS_SQL = """
WITH liked AS (
  SELECT DISTINCT customer_id, product_id FROM reviews
  WHERE star_rating > 3 AND customer_id IS NOT NULL AND product_id IS NOT NULL),
likers AS (SELECT product_id, count(*) AS n FROM liked GROUP BY 1),
shared AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS users
  FROM liked a JOIN liked b USING (customer_id) WHERE a.product_id <> b.product_id GROUP BY ALL),
alike AS (
  SELECT s.*, users / (x.n + y.n - users)::DOUBLE AS similarity
  FROM shared s JOIN likers x ON x.product_id = s.product_id JOIN likers y ON y.product_id = other_product_id)
SELECT product_id, (row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, other_product_id))::INT AS rank,
       other_product_id, users, similarity
FROM alike QUALIFY rank <= 10
"""


def embedding_propagation_job(
    spark: SparkSession, tables_dir: str, layers: int = 3, vectors: DataFrame | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write the final vectors of all common users and their products, and return them read back.

    Users and products of both domains form one graph of likes; see
    :func:`propagate`.  ``vectors`` has ``node_type, id, vector`` as training
    leaves them, one row per node, where ``node_type`` is ``customer`` or the
    product's category.  Without it, the digits of the ids' MD5 digests stand in.
    Returns ``node_type, id, degree, vector``.
    """
    root = (out_dir or job_dir(spark, "propagated_vectors", tables_dir)).rstrip("/")
    user = F.struct(F.lit("customer").alias("node_type"), F.col("customer_id").alias("id"))
    item = F.struct(F.col("product_category").alias("node_type"), F.col("product_id").alias("id"))
    both_ways = F.array(F.struct(user.alias("node"), item.alias("other")), F.struct(item.alias("node"), user.alias("other")))
    links = materialize(cohort_reviews(spark, tables_dir).select(F.inline(both_ways)))
    if vectors is None:
        vectors = links.select("node").distinct().select("node.*").withColumn("vector", digest_digits("id"))
    start = vectors.select(F.struct("node_type", "id").alias("node"), F.col("vector").cast("array<double>").alias("vector"))
    final = propagate(links, start, layers).select("node.*", "degree", "vector")
    write_stage(final, f"{root}/vectors")
    return spark.read.schema(final.schema).parquet(f"{root}/vectors")


EMBEDDING_PROPAGATION_JOB_SQL = "WITH " + COMMON_USERS_CTE + """,
held AS (SELECT 'customer/' || customer_id AS u, product_category || '/' || product_id AS i FROM positive_pairs JOIN cohort USING (customer_id)),
links AS (SELECT u AS node, i AS other FROM held UNION ALL SELECT i, u FROM held),
degrees AS (SELECT node, count(*) AS degree FROM links GROUP BY node),
weighted AS (
  SELECT l.node, l.other, 1 / sqrt(a.degree * b.degree) AS w
  FROM links l JOIN degrees a ON a.node = l.node JOIN degrees b ON b.node = l.other),
v0 AS (SELECT node, j, ('0x' || substr(md5(substr(node, strpos(node, '/') + 1)), j::INT, 1))::INT::DOUBLE AS x FROM degrees, range(1, 33) r(j)),
v1 AS (SELECT w.node, j, sum(w * x) AS x FROM weighted w JOIN v0 ON v0.node = other GROUP BY ALL),
v2 AS (SELECT w.node, j, sum(w * x) AS x FROM weighted w JOIN v1 ON v1.node = other GROUP BY ALL),
v3 AS (SELECT w.node, j, sum(w * x) AS x FROM weighted w JOIN v2 ON v2.node = other GROUP BY ALL),
means AS (
  SELECT node, j, sum(x) / 4 AS x
  FROM (SELECT * FROM v0 UNION ALL SELECT * FROM v1 UNION ALL SELECT * FROM v2 UNION ALL SELECT * FROM v3) GROUP BY ALL)
SELECT split_part(node, '/', 1) AS node_type, substr(node, strpos(node, '/') + 1) AS id, degree, list(x ORDER BY j) AS vector
FROM means JOIN degrees USING (node) GROUP BY ALL
"""


def cross_domain_backtest_job(
    spark: SparkSession,
    tables_dir: str,
    source: str = BOOKS.category,
    target: str = MUSIC.category,
    cutoff: str = "2012-01-01",
    k: int = 10,
    out_dir: str | None = None,
) -> DataFrame:
    """Do source likes predict a user's first target likes better than popularity, judged on past data?

    Test users liked source products before ``cutoff`` and target products only
    since.  ``root/recommendations`` gets what either method, knowing past likes
    alone, ranks highest for each of them (``method, customer_id, rank,
    product_id``), and ``root/summary`` the share of users with a hit.  Returns
    one row per method and test user: ``liked`` later target products, ``hits``
    of them recommended, and the rank of the ``first_hit``.
    """
    root = (out_dir or job_dir(spark, f"backtest/source={source}/target={target}", tables_dir)).rstrip("/")
    likes = materialize(dated_likes(reviews(spark, tables_dir), [source, target], cutoff))
    users = materialize(unserved_users(likes, source, target))
    past = likes.where("past").drop("past")
    linked = linked_items(past, users, source, target, k).withColumn("method", F.lit("linked"))
    popular = popular_items(past, users, target, k).withColumn("method", F.lit("popular"))
    columns = ["method", "customer_id", "rank", "product_id"]
    ranked = linked.select(*columns).unionByName(popular.select(*columns))
    write_stage(ranked, f"{root}/recommendations")
    ranked = spark.read.schema(ranked.schema).parquet(f"{root}/recommendations")
    later = likes.where(~F.col("past") & (F.col("product_category") == F.lit(target)))
    hits = ranked.join(later, ["customer_id", "product_id"]).groupBy("method", "customer_id")
    hits = hits.agg(F.count(F.lit(1)).alias("hits"), F.min("rank").alias("first_hit"))
    every = users.select(F.explode(F.array(F.lit("popular"), F.lit("linked"))).alias("method"), "customer_id", "liked")
    found = materialize(
        every.join(hits, ["method", "customer_id"], "left").select(
            "method", "customer_id", "liked", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"), "first_hit"
        )
    )
    share = F.avg((F.col("hits") > 0).cast("int")).alias("share_with_hit")
    write_stage(found.groupBy("method").agg(F.count(F.lit(1)).alias("users"), share), f"{root}/summary")
    return found


CROSS_DOMAIN_BACKTEST_JOB_SQL = """
WITH likes AS (
  SELECT product_category AS c, customer_id AS u, product_id AS p, min(review_date) < DATE '2012-01-01' AS past FROM reviews
  WHERE product_category IN ('Books', 'Music') AND star_rating > 3 AND customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL),
test AS (
  SELECT u, count(*) FILTER (WHERE c = 'Music') AS liked FROM likes GROUP BY u
  HAVING bool_or(c = 'Books' AND past) AND liked > 0 AND NOT bool_or(c = 'Music' AND past)),
likers AS (SELECT c, p, count(*) AS n FROM likes WHERE past GROUP BY ALL),
links AS (
  SELECT a.p AS s, b.p AS t, count(*) AS n FROM likes a JOIN likes b USING (u)
  WHERE a.past AND b.past AND a.c = 'Books' AND b.c = 'Music' GROUP BY ALL),
worth AS (
  SELECT s, t, 1000000000 * l.n // (x.n + y.n - l.n) AS w
  FROM links l JOIN likers x ON x.c = 'Books' AND x.p = s JOIN likers y ON y.c = 'Music' AND y.p = t),
scores AS (
  SELECT 'linked' AS method, u, t AS p, sum(w) AS score
  FROM test JOIN likes USING (u) JOIN worth ON s = p WHERE past AND c = 'Books' GROUP BY ALL
  UNION ALL SELECT 'popular', u, p, n FROM test CROSS JOIN likers WHERE c = 'Music'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY method, u ORDER BY score DESC, p) AS r FROM scores QUALIFY r <= 10),
hits AS (SELECT method, u, count(*) AS hits, min(r) AS first_hit FROM ranked JOIN likes USING (u, p) WHERE c = 'Music' GROUP BY ALL)
SELECT method, u AS customer_id, liked, coalesce(hits, 0) AS hits, first_hit::INT AS first_hit
FROM test CROSS JOIN (VALUES ('popular'), ('linked')) m(method) LEFT JOIN hits USING (method, u)
"""
