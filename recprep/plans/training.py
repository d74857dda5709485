"""Training-data queries: negatives, triples, the training set, holdout and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recprep.domains import BOOKS, MUSIC
from recprep.operators import training as ops
from recprep.operators.encoding import indexed_baskets
from recprep.operators.sampling import negative_samples as _negative_samples
from recprep.operators.stats import non_null_counts
from recprep.plans.common import books_music_baskets


def sampled(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Indexed baskets and their negative samples, with catalog sizes counted from the dictionary."""
    indexed = indexed_baskets(books_music_baskets(spark, tables_dir), BOOKS, MUSIC)
    # Indexes are 1..N and every dictionary item is held, so N is the largest index.
    sizes = indexed.agg(
        F.max(F.array_max(BOOKS.indexes)).alias("books"), F.max(F.array_max(MUSIC.indexes)).alias("music")
    ).first()
    samples = _negative_samples(indexed, BOOKS, MUSIC, int(sizes.books or 0), int(sizes.music or 0))
    return indexed, samples


def negative_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per basket user: positives and as many uniformly drawn unseen items, in both domains."""
    return sampled(spark, tables_dir)[1]


def training_triples(spark: SparkSession, tables_dir: str, domain: str = BOOKS.category) -> DataFrame:
    """``(user, positive, negative)`` triples of Books or Music with ``bin`` and a per-positive ``split``."""
    return ops.training_triples(negative_samples(spark, tables_dir), {d.category: d for d in (BOOKS, MUSIC)}[domain])


def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books triples with the user's Music positives and negatives attached."""
    return ops.training_set(negative_samples(spark, tables_dir), BOOKS, MUSIC)


def validation_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-set rows of users in bin 0."""
    return ops.validation_rows(training_set(spark, tables_dir))


def train_test_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-set rows of users in bins 1-9."""
    return ops.train_test_rows(training_set(spark, tables_dir))


def row_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train/test rows with an independent uniform ``fold`` per row."""
    return ops.row_folds(train_test_set(spark, tables_dir))


def fold_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users and triples per bin and per split, zeros for empty folds."""
    return ops.fold_balance(negative_samples(spark, tables_dir), BOOKS)


def training_set_non_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null count of each train/test column."""
    return non_null_counts(train_test_set(spark, tables_dir))


def negative_collision_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per domain, how many sampled negatives the user actually rated 3 or lower.

    Negatives are drawn from everything a user did not like, so an item the
    user reviewed and disliked can be drawn.  This reports, per domain, the
    sampled negatives, those that hit such a disliked item, and their share,
    to judge whether "not positive" is a good enough notion of negative.
    """
    from recprep.plans.common import reviews

    indexed, samples = sampled(spark, tables_dir)
    cat = F.col("product_category")
    # The dictionary, recovered from the aligned id and index arrays of the saved stage.
    dictionary = (
        indexed.select(
            F.explode(
                F.concat(
                    *[
                        F.transform(
                            F.arrays_zip(F.col(d.ids).alias("i"), F.col(d.indexes).alias("x")),
                            _tagger(d.category),
                        )
                        for d in (BOOKS, MUSIC)
                    ]
                )
            ).alias("__e")
        )
        .select("__e.*")
        .distinct()
    )
    disliked = (
        reviews(spark, tables_dir)
        .where(
            cat.isin(BOOKS.category, MUSIC.category)
            & (F.col("star_rating") <= 3)
            & F.col("customer_id").isNotNull()
            & F.col("product_id").isNotNull()
        )
        .select("product_category", "customer_id", "product_id")
        .distinct()
        .join(dictionary, ["product_category", "product_id"])
        .select("product_category", "customer_id", F.col("product_id_index").cast("bigint").alias("item"), F.lit(True).alias("__hit"))
    )
    drawn = samples.select(
        "customer_id",
        F.explode(
            F.concat(
                F.transform(BOOKS.negatives, lambda x: F.struct(F.lit(BOOKS.category).alias("c"), x.alias("x"))),
                F.transform(MUSIC.negatives, lambda x: F.struct(F.lit(MUSIC.category).alias("c"), x.alias("x"))),
            )
        ).alias("__n"),
    ).select(F.col("__n.c").alias("product_category"), "customer_id", F.col("__n.x").alias("item"))
    stats = (
        drawn.join(disliked, ["product_category", "customer_id", "item"], "left")
        .groupBy("product_category")
        .agg(F.count(F.lit(1)).alias("negatives"), F.count("__hit").alias("disliked_negatives"))
    )
    frame = spark.createDataFrame([(d.category,) for d in (BOOKS, MUSIC)], "product_category string")
    return frame.join(stats, "product_category", "left").select(
        "product_category",
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"),
        F.coalesce("disliked_negatives", F.lit(0)).cast("bigint").alias("disliked_negatives"),
        F.when(F.col("negatives") > 0, F.col("disliked_negatives") / F.col("negatives")).alias("share"),
    )


def _tagger(category: str):
    return lambda e: F.struct(
        F.lit(category).alias("product_category"), e["i"].alias("product_id"), e["x"].alias("product_id_index")
    )
