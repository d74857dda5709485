"""Month by month size of a cross-domain cohort, from one pass over the reviews.

Item counts only grow, so a user enters the cohort once, in the month in which
the second domain reaches the minimum, and leaves it at most once, when either
passes the maximum.  An item is in the catalog while any of its holders is in the
cohort.  Both are intervals of months, and only their ends are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recprep.operators.interactions import is_positive
from recprep.sources.stages import materialize

NEVER = 1 << 30


def utc_month(moment: str) -> Column:
    """Months since year 0 of a timestamp, in UTC whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def cohort_timeline(reviews: DataFrame, source: str, target: str, minimum: int, maximum: int) -> DataFrame:
    """``month, users, joined, departed, source_items, target_items`` for every month from the first arrival to the last.

    Each row describes the users with ``minimum`` to ``maximum`` distinct
    positive items in both domains, by the reviews that arrived before the
    month's end, and the items that they hold.
    """
    category, count = F.col("product_category"), F.count(F.lit(1))
    liked = reviews.where(category.isin(source, target) & is_positive() & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    liked = liked.groupBy("product_category", "customer_id", "product_id").agg(F.min(utc_month("ingested_at")).alias("since"))
    liked = materialize(liked)

    # One row per user, domain and month, so that a long history is not one task's window.
    by_month = liked.groupBy("customer_id", "product_category", "since").agg(count.alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("customer_id", "product_category").orderBy("since"))
    reached = lambda domain: F.min(F.when((category == F.lit(domain)) & (F.col("held") >= minimum), F.col("since")))
    users = by_month.withColumn("held", so_far).groupBy("customer_id").agg(
        reached(source).alias("in_source"),
        reached(target).alias("in_target"),
        F.coalesce(F.min(F.when(F.col("held") > maximum, F.col("since"))), F.lit(NEVER)).alias("left"),
    )
    users = users.where("in_source IS NOT NULL AND in_target IS NOT NULL")
    users = users.select("customer_id", F.greatest("in_source", "in_target").alias("joined"), "left").where("joined < left")
    users = materialize(users)

    held = liked.join(users, "customer_id").withColumn("start", F.greatest("since", "joined")).where("start < left")
    held = held.groupBy("product_category", "product_id", "start").agg(F.max("left").alias("end"))
    before = Window.partitionBy("product_category", "product_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    # The months that no earlier interval of the item covers.
    held = held.withColumn("start", F.greatest("start", F.max("end").over(before))).where("start < end")

    def ends(frame: DataFrame, kind, start: str, end: str) -> DataFrame:
        both = F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("step")), F.struct(F.col(end).alias("at"), F.lit(-1).alias("step")))
        return frame.select(kind.alias("kind"), F.inline(both)).where(F.col("at") < NEVER)

    side = F.when(category == F.lit(source), "source").otherwise("target")
    steps = ends(users, F.lit("user"), "joined", "left").unionByName(ends(held, side, "start", "end"))
    total = lambda kind, *signs: F.sum(F.when((F.col("kind") == kind) & F.col("step").isin(*signs), F.col("step")).otherwise(0))
    changes = steps.groupBy("at").agg(
        total("user", 1).alias("joined"), (-total("user", -1)).alias("departed"), total("source", 1, -1).alias("source"), total("target", 1, -1).alias("target")
    )
    span = reviews.agg(F.min(utc_month("ingested_at")).alias("first"), F.max(utc_month("ingested_at")).alias("last"))
    months = span.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("at"))
    # A row per month is all that this window orders.
    upto = Window.orderBy("at")
    known = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return months.join(changes, "at", "left").select(
        F.make_date(F.floor(F.col("at") / 12).cast("int"), F.col("at") % 12 + 1, F.lit(1)).alias("month"),
        F.sum(known("joined") - known("departed")).over(upto).alias("users"),
        known("joined").alias("joined"),
        known("departed").alias("departed"),
        F.sum(known("source")).over(upto).alias("source_items"),
        F.sum(known("target")).over(upto).alias("target_items"),
    )
