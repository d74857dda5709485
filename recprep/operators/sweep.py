"""Cohort sizes under every combination of minimum basket sizes, from one pass over the data.

A user with s source and t target items is in the cohort of every pair of
minimums up to (s, t).  An item is in it if any of its holders is.  Of an item's
holders only the staircase matters: for each minimum of source items, the most
target items that a holder with so many source items has.  Users and stairs are
counted by their few possible sizes first, and only those counts are spread over
the grid of minimums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recprep.operators.cohort import qualifying_users
from recprep.sources.stages import materialize


def _spread(counts: DataFrame, values: list[str]) -> DataFrame:
    """Sum ``values`` of ``above, upto, target`` rows over minimums ``above < source_min <= upto``, ``target_min <= target``."""
    sums = [F.sum(v).alias(v) for v in values]
    by_source = counts.withColumn("source_min", F.explode(F.sequence(F.col("above") + 1, F.col("upto"))))
    by_source = by_source.groupBy("source_min", "target").agg(*sums)
    both = by_source.withColumn("target_min", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("target"))))
    return both.groupBy("source_min", "target_min").agg(*sums)


def _stairs(holders: DataFrame, name: str) -> DataFrame:
    """Distinct items per pair of minimums; ``holders`` has ``product_id, source_items, target_items`` of every holding."""
    steps = holders.groupBy("product_id", "source_items").agg(F.max("target_items").alias("target"))
    down = Window.partitionBy("product_id").orderBy(F.desc("source_items"))
    most = F.max("target").over(down.rowsBetween(Window.unboundedPreceding, 0))
    next_step = F.coalesce(F.lead("source_items").over(down), F.lit(0).cast("bigint"))
    steps = steps.select(next_step.alias("above"), F.col("source_items").alias("upto"), most.alias("target"))
    return _spread(steps.groupBy("above", "upto", "target").agg(F.count(F.lit(1)).alias(name)), [name])


def bounds_sweep(pairs: DataFrame, source: str, target: str, source_max: int, target_max: int) -> DataFrame:
    """``source_min, target_min, users, source_total, target_total, source_items, target_items``.

    ``pairs`` has the distinct ``product_category, customer_id, product_id``
    pairs.  There is one row for each ``source_min`` from 1 to ``source_max``
    and ``target_min`` from 1 to ``target_max``: the users with at least so many
    items in each domain and at most the maximums, the sums of their item
    counts, and the distinct items they hold.
    """
    users = materialize(qualifying_users(pairs, source, target, (1, source_max), (1, target_max)))
    sizes = users.groupBy(F.col("source_items").alias("upto"), F.col("target_items").alias("target")).agg(F.count(F.lit(1)).alias("users"))
    sizes = sizes.withColumn("source_total", F.col("users") * F.col("upto")).withColumn("target_total", F.col("users") * F.col("target"))
    found = _spread(sizes.withColumn("above", F.lit(0).cast("bigint")), ["users", "source_total", "target_total"])
    held = materialize(pairs.join(users, "customer_id").select("product_category", "product_id", "source_items", "target_items"))
    for category, name in ((source, "source_items"), (target, "target_items")):
        items = _stairs(held.where(F.col("product_category") == F.lit(category)), name)
        found = found.join(items, ["source_min", "target_min"], "left")
    grid = pairs.sparkSession.range(source_max * target_max).select(
        (F.floor(F.col("id") / target_max) + 1).alias("source_min"), (F.col("id") % target_max + 1).alias("target_min")
    )
    values = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("users", "source_total", "target_total", "source_items", "target_items")]
    return grid.join(found, ["source_min", "target_min"], "left").select(
        F.col("source_min").cast("int").alias("source_min"), F.col("target_min").cast("int").alias("target_min"), *values
    )
