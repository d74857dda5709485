"""Cohort queries: dense baskets, common users, indexes and folds."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recprep.domains import BOOKS, MUSIC
from recprep.operators import cohort as ops
from recprep.operators.encoding import SEED, basket_dictionary, basket_items, extend_dictionary
from recprep.operators.encoding import indexed_baskets as _indexed_baskets
from recprep.operators.encoding import user_bins as _user_bins
from recprep.operators.indexing import index_ids
from recprep.operators.interactions import positive_pairs, restrict_to_popular
from recprep.plans.common import (
    BOOK_BOUNDS,
    BOOK_MIN_USERS,
    COHORT_MAX,
    COHORT_MIN,
    MUSIC_BOUNDS,
    MUSIC_MIN_USERS,
    POPULAR_BOOK_BOUNDS,
    POPULAR_MUSIC_BOUNDS,
    books_music_baskets,
    books_music_pairs,
    reviews,
)

# Shared SQL fragments: distinct non-null positive Books/Music pairs and the
# dense baskets with the batch job's bounds.
PAIRS_CTE = """
positive_pairs AS (
  SELECT DISTINCT product_category, customer_id, product_id FROM reviews
  WHERE product_category IN ('Books', 'Music') AND star_rating > 3
    AND customer_id IS NOT NULL AND product_id IS NOT NULL)"""

BASKETS_CTE = PAIRS_CTE + """,
grouped AS (
  SELECT customer_id,
         list_sort(list(product_id) FILTER (WHERE product_category = 'Books')) AS book_ids,
         list_sort(list(product_id) FILTER (WHERE product_category = 'Music')) AS music_ids
  FROM positive_pairs GROUP BY customer_id),
baskets AS (
  SELECT customer_id, book_ids, music_ids,
         len(book_ids)::INT AS books_count, len(music_ids)::INT AS music_count
  FROM grouped
  WHERE len(book_ids) BETWEEN 12 AND 55 AND len(music_ids) BETWEEN 9 AND 33)"""


def dense_baskets(
    spark: SparkSession,
    tables_dir: str,
    book_bounds: tuple[int, int] = BOOK_BOUNDS,
    music_bounds: tuple[int, int] = MUSIC_BOUNDS,
) -> DataFrame:
    """Users active in Books (12-55 items) and Music (9-33 items) with their sorted item sets."""
    return books_music_baskets(spark, tables_dir, book_bounds, music_bounds)


DENSE_BASKETS_SQL = "WITH " + BASKETS_CTE + "\nSELECT * FROM baskets"


def popular_dense_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baskets over popular items only (100 Books / 80 Music users), bounds 10-55 and 10-33."""
    pairs = restrict_to_popular(
        books_music_pairs(spark, tables_dir), {BOOKS.category: BOOK_MIN_USERS, MUSIC.category: MUSIC_MIN_USERS}
    )
    return ops.dense_baskets(pairs, BOOKS, MUSIC, POPULAR_BOOK_BOUNDS, POPULAR_MUSIC_BOUNDS)


POPULAR_DENSE_BASKETS_SQL = "WITH " + PAIRS_CTE + """,
items AS (SELECT product_category, product_id, count(*) AS users FROM positive_pairs GROUP BY ALL),
popular AS (
  SELECT p.* FROM positive_pairs p JOIN items i USING (product_category, product_id)
  WHERE i.users >= CASE WHEN p.product_category = 'Books' THEN 100 ELSE 80 END),
grouped AS (
  SELECT customer_id,
         list_sort(list(product_id) FILTER (WHERE product_category = 'Books')) AS book_ids,
         list_sort(list(product_id) FILTER (WHERE product_category = 'Music')) AS music_ids
  FROM popular GROUP BY customer_id)
SELECT customer_id, book_ids, music_ids, len(book_ids)::INT AS books_count, len(music_ids)::INT AS music_count
FROM grouped WHERE len(book_ids) BETWEEN 10 AND 55 AND len(music_ids) BETWEEN 10 AND 33
"""


def common_users(
    spark: SparkSession,
    tables_dir: str,
    source: str = BOOKS.category,
    target: str = MUSIC.category,
    minimum: int = COHORT_MIN,
    maximum: int = COHORT_MAX,
) -> DataFrame:
    """Users with ``minimum`` to ``maximum`` distinct positive items in both categories, indexed from 1."""
    return ops.common_users(positive_pairs(reviews(spark, tables_dir), [source, target]), source, target, minimum, maximum)


COMMON_USERS_CTE = PAIRS_CTE + """,
counts AS (
  SELECT customer_id,
         count(*) FILTER (WHERE product_category = 'Books') AS nb,
         count(*) FILTER (WHERE product_category = 'Music') AS nm
  FROM positive_pairs GROUP BY customer_id),
cohort AS (
  SELECT customer_id, (row_number() OVER (ORDER BY customer_id))::INT AS customer_id_index
  FROM counts WHERE nb BETWEEN 3 AND 50 AND nm BETWEEN 3 AND 50)"""

COMMON_USERS_SQL = "WITH " + COMMON_USERS_CTE + "\nSELECT * FROM cohort"


def cohort_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct positive Books/Music pairs of the common users."""
    pairs = books_music_pairs(spark, tables_dir)
    users = ops.qualifying_users(pairs, BOOKS.category, MUSIC.category, (COHORT_MIN, COHORT_MAX), (COHORT_MIN, COHORT_MAX))
    return ops.cohort_reviews(pairs, users)


COHORT_REVIEWS_SQL = "WITH " + COMMON_USERS_CTE + """
SELECT product_category, customer_id, product_id FROM positive_pairs WHERE customer_id IN (SELECT customer_id FROM cohort)
"""


def customer_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct reviewer indexed 1..n in ascending id text, without a single-task window."""
    ids = reviews(spark, tables_dir).where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return index_ids(ids, "customer_id", "customer_id_index")


CUSTOMER_INDEX_SQL = """
SELECT customer_id, (row_number() OVER (ORDER BY customer_id))::INT AS customer_id_index
FROM (SELECT DISTINCT customer_id FROM reviews WHERE customer_id IS NOT NULL)
"""


def item_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per domain, the distinct basket items indexed 1..N in ascending id text."""
    return basket_dictionary(books_music_baskets(spark, tables_dir), [BOOKS, MUSIC])


DICTIONARY_CTE = BASKETS_CTE + """,
items AS (
  SELECT DISTINCT 'Books' AS product_category, unnest(book_ids) AS product_id FROM baskets
  UNION SELECT DISTINCT 'Music', unnest(music_ids) FROM baskets),
dictionary AS (
  SELECT product_category, product_id,
         (row_number() OVER (PARTITION BY product_category ORDER BY product_id))::INT AS product_id_index
  FROM items)"""

ITEM_DICTIONARY_SQL = "WITH " + DICTIONARY_CTE + "\nSELECT * FROM dictionary"


def indexed_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense baskets with user index, aligned item indexes per domain and a keyed-hash ``bin``."""
    return _indexed_baskets(books_music_baskets(spark, tables_dir), BOOKS, MUSIC)


# md5-keyed fold: the first 60 bits of md5('seed|purpose|key') modulo the fold count.
INDEXED_CTE = DICTIONARY_CTE + """,
users AS (SELECT customer_id, (row_number() OVER (ORDER BY customer_id))::INT AS customer_id_index FROM baskets),
book_codes AS (
  SELECT b.customer_id, list_sort(list(d.product_id_index)) AS book_id_indexes
  FROM (SELECT customer_id, unnest(book_ids) AS product_id FROM baskets) b
  JOIN dictionary d ON d.product_category = 'Books' AND d.product_id = b.product_id GROUP BY b.customer_id),
music_codes AS (
  SELECT b.customer_id, list_sort(list(d.product_id_index)) AS music_id_indexes
  FROM (SELECT customer_id, unnest(music_ids) AS product_id FROM baskets) b
  JOIN dictionary d ON d.product_category = 'Music' AND d.product_id = b.product_id GROUP BY b.customer_id),
indexed AS (
  SELECT b.customer_id, u.customer_id_index, b.books_count, b.music_count,
         b.book_ids, bc.book_id_indexes, b.music_ids, mc.music_id_indexes,
         (('0x' || substr(md5('1|bin|' || b.customer_id), 1, 15))::BIGINT % 10)::INT AS bin
  FROM baskets b JOIN users u USING (customer_id)
  JOIN book_codes bc USING (customer_id) JOIN music_codes mc USING (customer_id))"""

INDEXED_BASKETS_SQL = "WITH " + INDEXED_CTE + "\nSELECT * FROM indexed"


def user_bins(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """``customer_id, bin`` for every basket user: a uniform fold 0-9 keyed by id and seed."""
    return _user_bins(books_music_baskets(spark, tables_dir), seed)


USER_BINS_SQL = "WITH " + BASKETS_CTE + """
SELECT customer_id, (('0x' || substr(md5('1|bin|' || customer_id), 1, 15))::BIGINT % 10)::INT AS bin FROM baskets
"""


def iterative_cohort_core(
    spark: SparkSession,
    tables_dir: str,
    min_users: tuple[int, int] = (BOOK_MIN_USERS, MUSIC_MIN_USERS),
    book_bounds: tuple[int, int] = POPULAR_BOOK_BOUNDS,
    music_bounds: tuple[int, int] = POPULAR_MUSIC_BOUNDS,
) -> DataFrame:
    """Baskets after repeating the popularity filter and basket bounds to a fixed point."""
    return ops.iterative_core(
        books_music_pairs(spark, tables_dir), BOOKS, MUSIC, min_users[0], min_users[1], book_bounds, music_bounds
    )


def _snapshots(spark: SparkSession, tables_dir: str, snapshot_share: float):
    """The reviews up to the end of the UTC day by which ``snapshot_share`` of them had arrived, and all reviews."""
    raw = reviews(spark, tables_dir)
    day = F.floor(F.unix_seconds("ingested_at") / F.lit(86_400))
    # One row per calendar day, however many reviews there are.
    counts = raw.where("ingested_at is not null").groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    days = counts.orderBy("day").collect()
    needed = snapshot_share * sum(r.n for r in days)
    seen = accumulate(r.n for r in days)
    last = next((r.day for r, n in zip(days, seen, strict=True) if n >= needed), None)
    return raw.where(day <= F.lit(last)), raw


def _basket_dictionary_of(df: DataFrame) -> DataFrame:
    baskets = ops.dense_baskets(positive_pairs(df, [BOOKS.category, MUSIC.category]), BOOKS, MUSIC, BOOK_BOUNDS, MUSIC_BOUNDS)
    return basket_dictionary(baskets, [BOOKS, MUSIC])


def stable_item_dictionary(
    spark: SparkSession, tables_dir: str, snapshot_share: float = 0.9, saved: str | None = None
) -> DataFrame:
    """The basket item dictionary refreshed without moving any index.

    ``saved`` is the folder of the dictionary written last time.  It is
    extended with the items that the table adds, numbered after each
    category's maximum; ``new`` tells which rows were appended.  Save the
    result to a new folder and pass that one next time.  The first time there
    is no saved dictionary, and the one of the earlier arrival snapshot (see
    :func:`item_dictionary_drift`) is extended.
    """
    if saved:
        previous = spark.read.parquet(saved).select("product_category", "product_id", "product_id_index")
    else:
        previous = _basket_dictionary_of(_snapshots(spark, tables_dir, snapshot_share)[0])
    current = basket_items(books_music_baskets(spark, tables_dir), [BOOKS, MUSIC])
    extended = extend_dictionary(previous, current)
    known = previous.select("product_category", "product_id", F.lit(False).alias("__old"))
    return extended.join(known, ["product_category", "product_id"], "left").select(
        "product_category", "product_id", "product_id_index", F.col("__old").isNull().alias("new")
    )


SNAPSHOTS_CTE = """
arrivals AS (
  SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n
  FROM reviews WHERE ingested_at IS NOT NULL GROUP BY ALL),
cut AS (
  SELECT min(day) AS day FROM (
    SELECT day, sum(n) OVER (ORDER BY day) AS seen, sum(n) OVER () AS total FROM arrivals)
  WHERE seen >= 0.9 * total),
snapshots AS (
  SELECT 'old' AS snap, r.* FROM reviews r, cut WHERE (r.ingested_at AT TIME ZONE 'UTC')::DATE <= cut.day
  UNION ALL SELECT 'new', * FROM reviews)"""

STABLE_ITEM_DICTIONARY_SQL = "WITH " + SNAPSHOTS_CTE + """,
positive_pairs AS (
  SELECT DISTINCT snap, product_category, customer_id, product_id FROM snapshots
  WHERE product_category IN ('Books', 'Music') AND star_rating > 3
    AND customer_id IS NOT NULL AND product_id IS NOT NULL),
grouped AS (
  SELECT snap, customer_id,
         list(product_id) FILTER (WHERE product_category = 'Books') AS book_ids,
         list(product_id) FILTER (WHERE product_category = 'Music') AS music_ids
  FROM positive_pairs GROUP BY snap, customer_id),
baskets AS (
  SELECT * FROM grouped WHERE len(book_ids) BETWEEN 12 AND 55 AND len(music_ids) BETWEEN 9 AND 33),
items AS (
  SELECT DISTINCT snap, 'Books' AS product_category, unnest(book_ids) AS product_id FROM baskets
  UNION SELECT DISTINCT snap, 'Music', unnest(music_ids) FROM baskets),
old AS (
  SELECT product_category, product_id,
         (row_number() OVER (PARTITION BY product_category ORDER BY product_id))::INT AS idx
  FROM items WHERE snap = 'old'),
tops AS (SELECT product_category, max(idx) AS top FROM old GROUP BY product_category),
fresh AS (
  SELECT product_category, product_id FROM items WHERE snap = 'new'
  EXCEPT SELECT product_category, product_id FROM old)
SELECT product_category, product_id, idx AS product_id_index, false AS new FROM old
UNION ALL
SELECT f.product_category, f.product_id,
       (coalesce(t.top, 0) + row_number() OVER (PARTITION BY f.product_category ORDER BY f.product_id))::INT,
       true
FROM fresh f LEFT JOIN tops t USING (product_category)
"""


def item_dictionary_drift(spark: SparkSession, tables_dir: str, snapshot_share: float = 0.9) -> DataFrame:
    """How the basket item dictionary moves when the latest reviews arrive.

    The earlier snapshot is every review up to the end of the UTC day by
    which ``snapshot_share`` of the rows had arrived; the later one is the
    whole table.  Each item of either
    dictionary gets its old and new index and a status: ``kept`` (same
    index), ``moved`` (new index, so stored embeddings must be re-keyed),
    ``added`` or ``removed``.
    """
    earlier, everything = _snapshots(spark, tables_dir, snapshot_share)
    old = _basket_dictionary_of(earlier).withColumnRenamed("product_id_index", "old_index")
    new = _basket_dictionary_of(everything).withColumnRenamed("product_id_index", "new_index")
    status = (
        F.when(F.col("old_index").isNull(), F.lit("added"))
        .when(F.col("new_index").isNull(), F.lit("removed"))
        .when(F.col("old_index") == F.col("new_index"), F.lit("kept"))
        .otherwise(F.lit("moved"))
    )
    return old.join(new, ["product_category", "product_id"], "full").select(
        "product_category", "product_id", "old_index", "new_index", status.alias("status")
    )


ITEM_DICTIONARY_DRIFT_SQL = "WITH " + SNAPSHOTS_CTE + """,
positive_pairs AS (
  SELECT DISTINCT snap, product_category, customer_id, product_id FROM snapshots
  WHERE product_category IN ('Books', 'Music') AND star_rating > 3
    AND customer_id IS NOT NULL AND product_id IS NOT NULL),
grouped AS (
  SELECT snap, customer_id,
         list(product_id) FILTER (WHERE product_category = 'Books') AS book_ids,
         list(product_id) FILTER (WHERE product_category = 'Music') AS music_ids
  FROM positive_pairs GROUP BY snap, customer_id),
baskets AS (
  SELECT * FROM grouped WHERE len(book_ids) BETWEEN 12 AND 55 AND len(music_ids) BETWEEN 9 AND 33),
items AS (
  SELECT DISTINCT snap, 'Books' AS product_category, unnest(book_ids) AS product_id FROM baskets
  UNION SELECT DISTINCT snap, 'Music', unnest(music_ids) FROM baskets),
d AS (
  SELECT snap, product_category, product_id,
         (row_number() OVER (PARTITION BY snap, product_category ORDER BY product_id))::INT AS idx
  FROM items)
SELECT coalesce(o.product_category, n.product_category) AS product_category,
       coalesce(o.product_id, n.product_id) AS product_id, o.idx AS old_index, n.idx AS new_index,
       CASE WHEN o.idx IS NULL THEN 'added' WHEN n.idx IS NULL THEN 'removed'
            WHEN o.idx = n.idx THEN 'kept' ELSE 'moved' END AS status
FROM (SELECT * FROM d WHERE snap = 'old') o
FULL JOIN (SELECT * FROM d WHERE snap = 'new') n USING (product_category, product_id)
"""
