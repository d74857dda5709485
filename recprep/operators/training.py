"""Training triples, the training set, holdout and folds.

Three random grains, each a keyed hash so that reruns and repartitioning
agree: ``bin`` per user (holdout), ``split`` per (user, positive), and the
optional row ``fold`` per triple.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recprep.domains import Domain
from recprep.functions.hashing import uniform_fold
from recprep.operators.encoding import SEED

SPLITS = 10
FOLDS = 10


def _positives(samples: DataFrame, domain: Domain, seed: int, splits: int, keep=(), group_cols=()) -> DataFrame:
    """One row per user and positive with its ``split`` and the user's ``__negatives``."""
    return samples.select(
        *group_cols,
        F.col("customer_id_index").alias("user"),
        "bin",
        F.explode(domain.indexes).alias("positive"),
        F.col(domain.negatives).alias("__negatives"),
        *keep,
    ).withColumn(
        "split", uniform_fold(seed, "split", splits, *[F.col(g) for g in group_cols], F.col("user"), F.col("positive"))
    )


def training_triples(
    samples: DataFrame,
    domain: Domain,
    seed: int = SEED,
    splits: int = SPLITS,
    keep=(),
    group_cols=(),
) -> DataFrame:
    """``user, bin, positive, negative, split``: every positive times every negative of a user.

    ``split`` is drawn once per (user, positive), between the two explodes,
    so all rows of one positive share it.  Positives and negatives are
    distinct sets, so no row repeats and no dedupe pass is needed.  Columns
    named in ``keep`` are carried along unexploded; ``group_cols`` (such as
    a pair id) lead the output and key the split draw.
    """
    return _positives(samples, domain, seed, splits, keep, group_cols).select(
        *group_cols,
        "user",
        "bin",
        "positive",
        F.explode("__negatives").alias("negative"),
        "split",
        *keep,
    )


def training_set(samples: DataFrame, domain: Domain, context: Domain, seed: int = SEED, splits: int = SPLITS) -> DataFrame:
    """Triples of ``domain`` with the user's ``context`` positives and negatives attached.

    The context arrays live on the same sample row as the triple's user, so
    they are carried through the explode instead of joined back by user: no
    shuffle at all.
    """
    return training_triples(samples, domain, seed, splits, keep=(context.indexes, context.negatives))


def validation_rows(training: DataFrame) -> DataFrame:
    """Rows of users in bin 0."""
    return training.where(F.col("bin") == 0)


def train_test_rows(training: DataFrame) -> DataFrame:
    """Rows of users in bins 1 and above."""
    return training.where(F.col("bin") > 0)


def row_folds(rows: DataFrame, seed: int = SEED, folds: int = FOLDS) -> DataFrame:
    """Append ``fold``, uniform per (user, positive, negative) and independent of partitioning."""
    return rows.withColumn(
        "fold", uniform_fold(seed, "row", folds, F.col("user"), F.col("positive"), F.col("negative"))
    )


def fold_balance(samples: DataFrame, domain: Domain, seed: int = SEED, folds: int = SPLITS) -> DataFrame:
    """``kind, fold, users, rows`` for kinds ``bin`` and ``split``; empty folds show zeros.

    ``rows`` are the training triples of a fold.  They follow from the sizes
    of the positives and negatives, so no triple is generated to count it.
    ``users`` are users for bins and (user, positive) pairs for splits.
    """
    negatives = F.size(domain.negatives)
    bins = samples.groupBy(F.col("bin").alias("fold")).agg(
        F.count(F.lit(1)).alias("users"), F.sum(F.size(domain.indexes).cast("bigint") * negatives).alias("rows")
    )
    per_positive = _positives(samples.where(negatives > 0), domain, seed, folds)
    splits = per_positive.groupBy(F.col("split").alias("fold")).agg(
        F.count(F.lit(1)).alias("users"), F.sum(F.size("__negatives")).alias("rows")
    )
    grid = samples.sparkSession.range(folds).select(F.col("id").cast("int").alias("fold"))
    bins = grid.join(bins, "fold", "left").select(F.lit("bin").alias("kind"), "fold", "users", "rows")
    splits = grid.join(splits, "fold", "left").select(F.lit("split").alias("kind"), "fold", "users", "rows")
    return bins.unionByName(splits).select(
        "kind",
        "fold",
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
    )
