"""Streaming views equal batch statements, and resume without double counting."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from recprep.plans import streams
from recprep.streaming import feeds
from tests.compare import assert_same
from tests.conftest import duck, tables_dir

CASES = {
    "streaming_positive_interactions": (streams.streaming_positive_interactions, streams.STREAMING_POSITIVE_INTERACTIONS_SQL),
    "streaming_item_popularity": (streams.streaming_item_popularity, streams.STREAMING_ITEM_POPULARITY_SQL),
    "streaming_basket_counts": (streams.streaming_basket_counts, streams.STREAMING_BASKET_COUNTS_SQL),
    "streaming_common_users": (streams.streaming_common_users, streams.STREAMING_COMMON_USERS_SQL),
    "streaming_review_dedup": (streams.streaming_review_dedup, streams.STREAMING_REVIEW_DEDUP_SQL),
    "streaming_daily_category_counts": (streams.streaming_daily_category_counts, streams.STREAMING_DAILY_CATEGORY_COUNTS_SQL),
    "streaming_corpus_counts": (streams.streaming_corpus_counts, streams.STREAMING_CORPUS_COUNTS_SQL),
    "arrival_counts_by_day": (streams.arrival_counts_by_day, streams.ARRIVAL_COUNTS_BY_DAY_SQL),
    "late_review_quarantine": (streams.late_review_quarantine, streams.LATE_REVIEW_QUARANTINE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_batch(spark, name):
    query, sql = CASES[name]
    where = tables_dir("sf0.01")
    assert_same(query(spark, where), duck(where), sql, columns=False)
    # A second run resumes from the checkpoint: nothing new, same table.
    assert_same(query(spark, where), duck(where), sql, columns=False)


def test_resume_across_files(spark):
    feed = tempfile.mkdtemp(prefix="recprep-feed-") + "/feed"
    reviews = spark.read.parquet(f"{tables_dir('sf0.01')}/reviews.parquet")
    first, second = reviews.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(feed)
    counts_1 = {tuple(r[:2]): r.users for r in feeds.item_popularity(spark, feed).collect()}
    # Re-deliver part of the first half together with the second half.
    second.unionByName(first.limit(500)).write.mode("append").parquet(feed)
    counts_2 = {tuple(r[:2]): r.users for r in feeds.item_popularity(spark, feed).collect()}
    liked = reviews.where("star_rating > 3 and customer_id is not null and product_id is not null")
    want = {
        tuple(r[:2]): r.users
        for r in liked.groupBy("product_category", "product_id").agg(F.count_distinct("customer_id").alias("users")).collect()
    }
    assert counts_2 == want
    assert sum(counts_1.values()) < sum(counts_2.values())
    dedup = feeds.review_dedup(spark, feed)
    assert dedup.count() == dedup.select("review_id").distinct().count() == reviews.select("review_id").distinct().count()


def test_late_reviews_update_their_day(spark):
    feed = tempfile.mkdtemp(prefix="recprep-feed-") + "/feed"
    reviews = spark.read.parquet(f"{tables_dir('sf0.01')}/reviews.parquet")
    ordered = reviews.withColumn("__t", F.unix_seconds("ingested_at"))
    middle = ordered.approxQuantile("__t", [0.6], 0.0)[0]
    early = ordered.where(F.col("__t") <= middle).drop("__t")
    late = ordered.where(F.col("__t") > middle).drop("__t")
    early.write.parquet(feed)
    first = {tuple(r[:2]): r.reviews for r in feeds.daily_category_counts(spark, feed).collect()}
    late.write.mode("append").parquet(feed)
    second = {tuple(r[:2]): r.reviews for r in feeds.daily_category_counts(spark, feed).collect()}
    want = {
        tuple(r[:2]): r.n
        for r in reviews.groupBy("product_category", "review_date").agg(F.count_distinct("review_id").alias("n")).collect()
    }
    assert second == want
    # Some day written before the cut received late reviews after it.
    assert any(second[k] > v for k, v in first.items())


def test_quarantine_and_main_split_the_distinct_feed(spark):
    where = tables_dir("sf0.01")
    late = streams.late_review_quarantine(spark, where)
    root = feeds.stream_dir(spark, "late_review_quarantine", f"{where}/reviews.parquet")
    main = spark.read.parquet(f"{root}/main")
    distinct = spark.read.parquet(f"{where}/reviews.parquet").select("review_id").distinct().count()
    assert late.count() + main.count() == distinct
    assert late.select("review_id").intersect(main.select("review_id")).count() == 0


def test_folded_changes_are_not_read_again(spark, monkeypatch):
    monkeypatch.setattr(feeds, "FOLD_EVERY", 3)
    feed = tempfile.mkdtemp(prefix="recprep-feed-") + "/feed"
    reviews = spark.read.parquet(f"{tables_dir('sf0.01')}/reviews.parquet")
    parts = reviews.randomSplit([1.0] * 8, seed=3)
    for part in parts[:4]:
        part.coalesce(1).write.mode("append").parquet(feed)
    feeds.item_popularity(spark, feed, files_per_batch=1)
    root = feeds.stream_dir(spark, "item_popularity", feed)
    assert feeds.folded_upto(spark, root) == 2
    for part in parts[4:]:
        part.coalesce(1).write.mode("append").parquet(feed)
    table = feeds.item_popularity(spark, feed, files_per_batch=1)
    assert feeds.folded_upto(spark, root) == 5
    read = table.inputFiles()
    assert any("/full/upto=5/" in f for f in read)
    liked = reviews.where("star_rating > 3 and customer_id is not null and product_id is not null")
    want = liked.groupBy("product_category", "product_id").agg(F.count_distinct("customer_id").alias("users"))
    assert sorted(map(tuple, table.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))
    # A full table that was written, but not named before a stop, does not count.
    spark.range(1).write.parquet(f"{root}/full/upto=8")
    assert feeds.item_popularity(spark, feed, files_per_batch=1).count() == want.count()
