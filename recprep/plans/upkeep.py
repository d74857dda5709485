"""Jobs that keep stored data up to date: the review corpus and the cross-domain cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recprep.domains import BOOKS, MUSIC
from recprep.operators.corpus import flag_reviews
from recprep.operators.interactions import positive_pairs
from recprep.plans.common import COHORT_MAX, COHORT_MIN, products, reviews
from recprep.plans.jobs import cohort_datasets
from recprep.sources.stages import job_dir, materialize, stored_rows, write_stage

CUTOFF = "2015-01-01 00:00:00"
PAIRS = "product_category string, customer_id string, product_id string"


def ingest_delivery(delivery: DataFrame, catalog: DataFrame, root: str) -> DataFrame:
    """Take a delivery of raw reviews into the corpus under ``root`` and report on it per category.

    Rows with one ``review_id`` are copies of one review.  Reviews that can be
    used go to ``root/accepted``, partitioned by category, the others with the
    first rule they break to ``root/rejected``.  Only reviews that are not stored
    yet are added, and nothing stored is touched: deliveries may come in any
    order, overlap, and be repeated after a failure.  A stored review keeps its
    verdict, also if its product enters the catalog later.

    Returns ``product_category, received, copies, rejected, accepted``, counts
    of the delivery whatever was stored before.
    """
    spark = delivery.sparkSession
    judged = materialize(flag_reviews(delivery.dropDuplicates(["review_id"]), catalog))
    outputs = {
        "accepted": judged.where(F.col("reason").isNull()).drop("reason"),
        "rejected": judged.where(F.col("reason").isNotNull()),
    }
    known = [stored_rows(spark, f"{root}/{name}", frame.schema).select("review_id") for name, frame in outputs.items()]
    known = materialize(known[0].unionByName(known[1]))
    for name, frame in outputs.items():
        new = frame.join(known, "review_id", "left_anti").select(*frame.columns)
        if name == "accepted":
            # Files of one category each; large categories are dealt to several tasks.
            new.hint("rebalance", "product_category").write.mode("append").partitionBy("product_category").parquet(f"{root}/{name}")
        else:
            new.write.mode("append").parquet(f"{root}/{name}")
    received = delivery.groupBy("product_category").agg(F.count(F.lit(1)).alias("received")).withColumnRenamed("product_category", "category")
    counts = judged.groupBy("product_category").agg(
        F.count("reason").alias("rejected"), F.count_if(F.col("reason").isNull()).alias("accepted")
    )
    report = received.join(counts, F.col("category").eqNullSafe(F.col("product_category")), "left")
    rejected, accepted = (F.coalesce(c, F.lit(0)) for c in ("rejected", "accepted"))
    copies = F.col("received") - rejected - accepted
    return report.select(
        F.col("category").alias("product_category"), "received", copies.alias("copies"), rejected.alias("rejected"), accepted.alias("accepted")
    )


def corpus_ingest_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Take all raw reviews into the stored corpus as one delivery; see :func:`ingest_delivery`."""
    root = (out_dir or job_dir(spark, "corpus", tables_dir)).rstrip("/")
    return ingest_delivery(reviews(spark, tables_dir), products(spark, tables_dir), root)


CORPUS_INGEST_JOB_SQL = """
WITH judged AS (
  SELECT review_id, any_value(product_category) AS product_category,
         bool_or(customer_id IS NULL OR product_id IS NULL OR star_rating IS NULL OR star_rating NOT BETWEEN 1 AND 5
                 OR product_id NOT IN (SELECT product_id FROM products)) AS bad
  FROM reviews GROUP BY review_id)
SELECT product_category, r.received, r.received - j.n AS copies, j.rejected, j.n - j.rejected AS accepted
FROM (SELECT product_category, count(*) AS received FROM reviews GROUP BY 1) r
JOIN (SELECT product_category, count(*) AS n, count(*) FILTER (WHERE bad) AS rejected FROM judged GROUP BY 1) j
USING (product_category)
"""

# What identifies a row of each cohort dataset; indexes move with every change.
COHORT_KEYS = {
    "common_customer_ids": ["customer_id"],
    "source_reviews": ["customer_id", "product_id"],
    "target_reviews": ["customer_id", "product_id"],
    "source_product_ids": ["product_id"],
    "target_product_ids": ["product_id"],
}


def store_cohort(arrived: DataFrame, root: str, source: str, target: str, minimum: int = COHORT_MIN, maximum: int = COHORT_MAX) -> None:
    """Start a stored cohort from the reviews that have arrived.

    Besides the five cohort datasets, ``root/pairs`` keeps every distinct
    positive pair of the two domains.  It is all that later refreshes need to
    know of old reviews, also of users who are not in the cohort yet.
    """
    write_stage(positive_pairs(arrived, [source, target]).withColumn("part", F.lit("first")), f"{root}/pairs", partition_by="part")
    known = stored_rows(arrived.sparkSession, f"{root}/pairs", PAIRS).drop("part")
    for name, frame in cohort_datasets(known, source, target, minimum, maximum).items():
        write_stage(frame, f"{root}/{name}")


def _changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """``output, added, removed, kept``: rows only afterwards, only before, and both times."""
    rows = None
    for is_new, datasets in ((False, before), (True, after)):
        for name, keys in COHORT_KEYS.items():
            key = F.struct(*[F.col(k) if k in keys else F.lit(None).cast("string").alias(k) for k in ("customer_id", "product_id")])
            one = datasets[name].select(F.lit(name).alias("output"), key.alias("key"), F.lit(is_new).alias("is_new"))
            rows = one if rows is None else rows.unionByName(one)
    seen = rows.groupBy("output", "key").agg(F.bool_or("is_new").alias("now"), F.bool_and("is_new").alias("only_now"))
    counts = seen.groupBy("output").agg(
        F.count_if("only_now").alias("added"), F.count_if(~F.col("now")).alias("removed"), F.count_if(F.col("now") & ~F.col("only_now")).alias("kept")
    )
    names = rows.sparkSession.createDataFrame([(n,) for n in COHORT_KEYS], "output string")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return names.join(counts, "output", "left").select("output", zero("added"), zero("removed"), zero("kept"))


def refresh_cohort(later: DataFrame, root: str, source: str, target: str, minimum: int = COHORT_MIN, maximum: int = COHORT_MAX) -> DataFrame:
    """Bring the cohort stored under ``root`` up to date with ``later`` reviews and report what changed.

    Reads the stored pairs and the later reviews, no old ones.  Only pairs not
    known yet are added; users enter when they reach the minimum and leave when
    they pass the maximum.  The five datasets are computed before any of them is
    replaced, and the new pairs are stored last, so a stopped refresh is repeated
    as a whole.
    """
    spark = later.sparkSession
    known = stored_rows(spark, f"{root}/pairs", PAIRS).drop("part")
    fresh = materialize(positive_pairs(later, [source, target]).join(known, known.columns, "left_anti"))
    after = {n: materialize(f) for n, f in cohort_datasets(known.unionByName(fresh), source, target, minimum, maximum).items()}
    report = materialize(_changes({name: spark.read.parquet(f"{root}/{name}") for name in COHORT_KEYS}, after))
    for name, frame in after.items():
        write_stage(frame, f"{root}/{name}")
    fresh.withColumn("part", F.lit("later")).write.mode("append").partitionBy("part").parquet(f"{root}/pairs")
    return report


def cohort_refresh_job(
    spark: SparkSession,
    tables_dir: str,
    source: str = BOOKS.category,
    target: str = MUSIC.category,
    minimum: int = COHORT_MIN,
    maximum: int = COHORT_MAX,
    cutoff: str = CUTOFF,
    out_dir: str | None = None,
) -> DataFrame:
    """Store the cohort as of ``cutoff`` (UTC), refresh it with all reviews that arrived later, and report the changes."""
    root = (out_dir or job_dir(spark, f"cohort/source={source}/target={target}", tables_dir)).rstrip("/")
    raw = reviews(spark, tables_dir)
    arrived = F.coalesce(F.col("ingested_at") < F.to_timestamp(F.lit(f"{cutoff}+00:00")), F.lit(False))
    store_cohort(raw.where(arrived), root, source, target, minimum, maximum)
    return refresh_cohort(raw.where(~arrived), root, source, target, minimum, maximum)


def _cohort_sql(which: str, reviews_sql: str) -> str:
    return f"""
{which}_pairs AS (
  SELECT DISTINCT product_category, customer_id, product_id FROM {reviews_sql}
  WHERE product_category IN ('Books', 'Music') AND star_rating > 3 AND customer_id IS NOT NULL AND product_id IS NOT NULL),
{which}_held AS (
  SELECT * FROM {which}_pairs WHERE customer_id IN (
    SELECT customer_id FROM {which}_pairs GROUP BY customer_id
    HAVING count(*) FILTER (WHERE product_category = 'Books') BETWEEN 3 AND 50
       AND count(*) FILTER (WHERE product_category = 'Music') BETWEEN 3 AND 50)),
{which} AS (
  SELECT 'common_customer_ids' AS output, customer_id AS a, '' AS b FROM {which}_held
  UNION SELECT CASE product_category WHEN 'Books' THEN 'source' ELSE 'target' END || '_reviews', customer_id, product_id FROM {which}_held
  UNION SELECT CASE product_category WHEN 'Books' THEN 'source' ELSE 'target' END || '_product_ids', product_id, '' FROM {which}_held)"""


COHORT_REFRESH_JOB_SQL = (
    "WITH "
    + _cohort_sql("before", "(SELECT * FROM reviews WHERE ingested_at < TIMESTAMPTZ '2015-01-01 00:00:00+00')")
    + ","
    + _cohort_sql("after", "reviews")
    + """
SELECT o.output, count(*) FILTER (WHERE y.a IS NOT NULL AND x.a IS NULL) AS added,
       count(*) FILTER (WHERE x.a IS NOT NULL AND y.a IS NULL) AS removed,
       count(*) FILTER (WHERE x.a IS NOT NULL AND y.a IS NOT NULL) AS kept
FROM (VALUES ('common_customer_ids'), ('source_reviews'), ('target_reviews'), ('source_product_ids'), ('target_product_ids')) o(output)
LEFT JOIN (SELECT output, a, b FROM before UNION SELECT output, a, b FROM after) k USING (output)
LEFT JOIN before x ON x.output = k.output AND x.a = k.a AND x.b = k.b
LEFT JOIN after y ON y.output = k.output AND y.a = k.a AND y.b = k.b
GROUP BY o.output
"""
)
