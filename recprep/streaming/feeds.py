"""Structured Streaming over the review feed.

The feed is a folder of Parquet files landing in arrival order.  Every
stateful view here is one streaming aggregation (or deduplication) whose
state lives in the query's checkpoint, so a restarted query resumes from
its last committed micro-batch.

Aggregates run in update mode and publish each micro-batch's changed rows
through ``foreachBatch`` into a changelog table, one folder per batch id,
written with overwrite: a replayed batch replaces its own folder, so
nothing is counted twice.  Every few batches the changes are folded into a
full table, so that the current table (:func:`current_table`) is read from
the last fold and the few batches since, whatever the feed's age.  Batches
before the last fold are not read again and may be deleted by their owner.
Deduplicating streams append through the exactly-once file sink.

State grows with the distinct keys a view must remember (review ids,
customer-product pairs); on a cluster, use the RocksDB state store
provider for such views.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from recprep.operators.interactions import is_positive
from recprep.sources.stages import lasting_dir, stored_rows

BATCH = "batch_id"
LATE_AFTER_SECONDS = 7 * 24 * 3600
FOLD_EVERY = 16  # batches between two full tables


def feed_path(source: str) -> str:
    """A path the file stream source accepts for ``source``, a folder or a single file.

    The file source rejects a plain file path, so the last component is
    wrapped in a one-alternative glob (``parent/{name}``), which matches
    exactly that name whether it is a file or a folder.
    """
    parent, _, name = source.rstrip("/").rpartition("/")
    return f"{parent}/{{{name}}}"


def review_feed(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The review feed as a stream, with the schema of the files already there."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed_path(source))


def stream_dir(spark: SparkSession, name: str, source: str) -> str:
    """Folder of a view's progress and tables, the same in every session, so that a restarted view resumes."""
    return lasting_dir(spark, "streams", name, source)


def folded_upto(spark: SparkSession, root: str) -> int:
    """The last batch that the newest full table under ``root`` covers; -1 before the first one."""
    folds = stored_rows(spark, f"{root}/folds", "upto bigint")
    return folds.agg(F.coalesce(F.max("upto"), F.lit(-1))).first()[0]


def current_table(spark: SparkSession, root: str, keys, schema: StructType) -> DataFrame:
    """Latest row per key: the newest full table, replaced by the changes of later batches."""
    upto = folded_upto(spark, root)
    logged = StructType([*schema, StructField(BATCH, LongType())])
    rows = stored_rows(spark, f"{root}/changes", logged).where(F.col(BATCH) > upto)
    if upto >= 0:
        full = spark.read.schema(schema).parquet(f"{root}/full/upto={upto}")
        rows = rows.unionByName(full.withColumn(BATCH, F.lit(upto).cast("bigint")))
    latest = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    return rows.withColumn("__r", F.row_number().over(latest)).where(F.col("__r") == 1).drop("__r", BATCH)


def publish_changes(df: DataFrame, root: str, keys, processing_time: str | None = None) -> StreamingQuery:
    """Start an update-mode query that writes each batch's changed rows to ``root/changes/batch_id=<n>``.

    Every ``FOLD_EVERY`` batches the current table is written in full.  It
    counts only once ``root/folds`` names it, which is written last: a query
    stopped in between goes on with the table before and repeats the batch.

    By default the query processes what is available and stops; with
    ``processing_time`` (for example ``"1 minute"``) it keeps running and
    publishes on that schedule.
    """

    schema = df.schema

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{root}/changes/{BATCH}={batch_id}")
        if batch_id % FOLD_EVERY == FOLD_EVERY - 1 and folded_upto(spark, root) < batch_id:
            current_table(spark, root, keys, schema).write.mode("overwrite").parquet(f"{root}/full/upto={batch_id}")
            spark.range(batch_id, batch_id + 1, 1, 1).toDF("upto").write.mode("append").parquet(f"{root}/folds")

    writer = df.writeStream.outputMode("update").option("checkpointLocation", f"{root}/checkpoint").foreachBatch(write)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    return writer.trigger(availableNow=True).start()


def run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _liked(feed: DataFrame) -> DataFrame:
    return feed.where(is_positive() & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())


def _changelog_view(spark, name: str, source: str, build, keys, files_per_batch=None) -> DataFrame:
    root = stream_dir(spark, name, source)
    stream = build(review_feed(spark, source, files_per_batch))
    run(publish_changes(stream, root, keys))
    return current_table(spark, root, keys, stream.schema)


def positive_interactions(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Distinct positive ``(product_category, customer_id, product_id)`` with ``first_ingested_at``."""
    keys = ["product_category", "customer_id", "product_id"]
    return _changelog_view(
        spark,
        "positive_interactions",
        source,
        lambda feed: _liked(feed).groupBy(*keys).agg(F.min("ingested_at").alias("first_ingested_at")),
        keys,
        files_per_batch,
    )


def item_popularity(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Distinct positive users per ``(product_category, product_id)``, kept current."""
    keys = ["product_category", "product_id"]
    return _changelog_view(
        spark,
        "item_popularity",
        source,
        lambda feed: _liked(feed)
        .dropDuplicates(["product_category", "product_id", "customer_id"])
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("users")),
        keys,
        files_per_batch,
    )


def basket_counts(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Distinct positive items per ``(product_category, customer_id)``, kept current."""
    keys = ["product_category", "customer_id"]
    return _changelog_view(
        spark,
        "basket_counts",
        source,
        lambda feed: _liked(feed)
        .dropDuplicates(["product_category", "customer_id", "product_id"])
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("items")),
        keys,
        files_per_batch,
    )


def common_users(
    spark: SparkSession, source: str, domains=("Books", "Music"), files_per_batch: int | None = None
) -> DataFrame:
    """Users with positive items in both domains and their distinct item counts per domain."""
    first, second = domains
    cat = F.col("product_category")

    def build(feed):
        return (
            _liked(feed)
            .where(cat.isin(first, second))
            .dropDuplicates(["product_category", "customer_id", "product_id"])
            .groupBy("customer_id")
            .agg(
                F.count_if(cat == F.lit(first)).alias("books_count"),
                F.count_if(cat == F.lit(second)).alias("music_count"),
            )
        )

    view = _changelog_view(spark, "common_users", source, build, ["customer_id"], files_per_batch)
    return view.where((F.col("books_count") > 0) & (F.col("music_count") > 0))


def daily_category_counts(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Distinct and positive reviews per ``(product_category, review_date)``, late rows included."""
    keys = ["product_category", "review_date"]
    return _changelog_view(
        spark,
        "daily_category_counts",
        source,
        lambda feed: feed.dropDuplicates(["review_id"])
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("reviews"), F.count_if(is_positive()).alias("positive")),
        keys,
        files_per_batch,
    )


def corpus_counts(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Running per-category rows, distinct reviews, positive reviews and distinct customers.

    One streaming aggregation keyed by ``(category, kind, key)`` counts the
    copies of every review id and remembers every customer; the totals are
    sums and counts over the current table.
    """

    def build(feed):
        tagged = feed.select(
            "product_category",
            F.explode(
                F.array(
                    F.struct(F.lit("review").alias("kind"), F.col("review_id").alias("key"), is_positive().alias("positive")),
                    F.struct(F.lit("customer").alias("kind"), F.col("customer_id").alias("key"), F.lit(None).cast("boolean").alias("positive")),
                )
            ).alias("__t"),
        ).select("product_category", "__t.kind", "__t.key", "__t.positive")
        return (
            tagged.where(F.col("key").isNotNull())
            .groupBy("product_category", "kind", "key")
            .agg(F.count(F.lit(1)).alias("copies"), F.max(F.coalesce("positive", F.lit(False))).alias("positive"))
        )

    current = _changelog_view(spark, "corpus_counts", source, build, ["product_category", "kind", "key"], files_per_batch)
    review = F.col("kind") == "review"
    return current.groupBy("product_category").agg(
        F.coalesce(F.sum(F.when(review, F.col("copies"))), F.lit(0)).cast("bigint").alias("rows"),
        F.count_if(review).alias("reviews"),
        F.count_if(review & F.col("positive")).alias("positive"),
        F.count_if(F.col("kind") == "customer").alias("customers"),
    )


DAY_SECONDS = 24 * 3600


def is_late(seconds: int = LATE_AFTER_SECONDS) -> Column:
    """Arrived more than ``seconds`` after UTC midnight of the day written.

    Computed on epoch microseconds and epoch days, so the session time zone does
    not move the boundary.
    """
    written = F.unix_date(F.col("review_date")).cast("bigint") * DAY_SECONDS
    return F.unix_micros(F.col("ingested_at")) > (written + F.lit(seconds)) * 1_000_000


def days_late() -> Column:
    """Whole days from ``review_date`` to the UTC date of ``ingested_at``."""
    arrived_day = F.floor(F.unix_seconds(F.col("ingested_at")) / F.lit(DAY_SECONDS))
    return (arrived_day - F.unix_date(F.col("review_date"))).cast("int")


def review_dedup(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Pass each review id once, appending to a table; copies are dropped however late."""
    root = stream_dir(spark, "review_dedup", source)
    feed = review_feed(spark, source, files_per_batch)
    query = (
        feed.dropDuplicates(["review_id"])
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{root}/table")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run(query)
    return spark.read.schema(feed.schema).parquet(f"{root}/table")


def late_review_quarantine(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Split the deduplicated feed: late reviews to a quarantine table, the rest to the main table."""
    root = stream_dir(spark, "late_review_quarantine", source)
    feed = review_feed(spark, source, files_per_batch)
    flagged = feed.dropDuplicates(["review_id"]).withColumn("__late", is_late())

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.where(F.col("__late")).select(
            "review_id", "product_category", "review_date", "ingested_at", days_late().alias("days_late")
        ).write.mode("overwrite").parquet(f"{root}/quarantine/{BATCH}={batch_id}")
        batch.where(~F.col("__late")).drop("__late").write.mode("overwrite").parquet(f"{root}/main/{BATCH}={batch_id}")
        batch.unpersist()

    query = (
        flagged.writeStream.outputMode("append")
        .option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    run(query)
    schema = "review_id string, product_category string, review_date date, ingested_at timestamp, days_late int"
    try:
        return spark.read.parquet(f"{root}/quarantine").drop(BATCH)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def arrival_counts_by_day(
    spark: SparkSession, source: str, complete_only: bool = False, files_per_batch: int | None = None
) -> DataFrame:
    """Rows and late rows per category and UTC arrival day.

    Every day stays in the stream's state, which holds one row per category
    and day, so rows that come out of order are never lost: their day is
    published again with the corrected counts.  A day is complete once a row
    of a later day has arrived; ``complete_only`` leaves out the newest day,
    which may still grow.
    """

    def build(feed):
        return (
            feed.groupBy("product_category", F.window("ingested_at", "1 day"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_late()).alias("late_rows"))
            .select("product_category", F.col("window.start").alias("window_start"), "rows", "late_rows")
        )

    keys = ["product_category", "window_start"]
    days = _changelog_view(spark, "arrival_counts_by_day", source, build, keys, files_per_batch)
    if complete_only:
        newest = days.agg(F.max("window_start").alias("newest"))
        days = days.join(newest, F.col("window_start") < F.col("newest")).drop("newest")
    return days
