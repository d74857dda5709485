"""Products liked by the same customers, ranked exactly, however long a customer's history is.

A customer with n products links n * n pairs of them.  That is affordable for
ordinary histories.  Of the products in long histories, most have few likers and
look alike: those with equally many likers and the same long-history customers
are of one *kind*.  Only kinds are compared there, and of every kind only its
first products can reach a ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recprep.sources.stages import materialize

LONG_HISTORY = 500  # products of a customer above which pairs go through kinds
PAIRS_PER_TASK = 250_000  # of short histories, so that a task's memory does not grow with the table


def _first(rows: DataFrame, n: int, key: str, *order: Column | str) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("rank", place).where(F.col("rank") <= n)


def also_liked(pairs: DataFrame, k: int) -> DataFrame:
    """``product_id, rank, other_product_id, users, similarity``: the ``k`` products most alike in their likers.

    ``pairs`` has distinct non-null ``customer_id, product_id``.  ``users`` like
    both products; ``similarity`` divides them by those who like at least one.
    Ties go to the smaller id.  Products that share no customer never meet.

    A product's ranking needs at most ``k + 1`` products that it meets in long
    histories alone (itself may be one): whoever comes after them stays behind
    them, since customers shared in short histories only raise a similarity.
    """
    count = F.count(F.lit(1))
    similarity = (F.col("users") / (F.col("likers") + F.col("other_likers") - F.col("users"))).alias("similarity")
    long = pairs.groupBy("customer_id").agg(count.alias("n")).where(F.col("n") > LONG_HISTORY)
    pairs = materialize(pairs.join(long, "customer_id", "left").select("customer_id", "product_id", F.col("n").isNotNull().alias("long")))

    # Two 64-bit sums stand for a product's set of long-history customers.
    marks = [F.bit_xor(F.when(F.col("long"), F.xxhash64("customer_id", F.lit(seed)))) for seed in (1, 2)]
    products = pairs.groupBy("product_id").agg(count.alias("likers"), marks[0].alias("a"), marks[1].alias("b"))
    kind = F.when(F.col("a").isNotNull(), F.concat_ws("/", "likers", "a", "b"))
    products = materialize(products.select("product_id", "likers", kind.alias("kind")))

    members = materialize(_first(products.where(F.col("kind").isNotNull()), k + 1, "kind", "product_id"))
    leaders = members.where(F.col("rank") == 1).drop("rank")
    holders = pairs.where(F.col("long")).join(leaders, "product_id").select("customer_id", "kind")
    met = holders.join(holders.withColumnRenamed("kind", "other_kind"), "customer_id").groupBy("kind", "other_kind").agg(count.alias("users"))
    met = materialize(met)
    other = lambda frame: frame.select(*[F.col(c).alias(f"other_{c}") for c in ("product_id", "likers", "kind")])
    of_kind = met.join(leaders.select("kind", "likers"), "kind")
    near = _first(of_kind.join(other(leaders), "other_kind").select("*", similarity), k + 1, "kind", F.desc("similarity"), "other_product_id")
    near = near.select("kind", "other_kind", "users", "similarity").join(other(members), "other_kind")
    near = _first(near, k + 1, "kind", F.desc("similarity"), "other_product_id")
    far = products.select("product_id", "kind").join(near, "kind").where(F.col("product_id") != F.col("other_product_id"))
    columns = ["product_id", "other_product_id", "users", "similarity"]

    # Short histories: every pair once, the smaller id first.
    short = pairs.where(~F.col("long"))
    n_pairs = short.groupBy("customer_id").agg(count.alias("n")).agg(F.sum(F.expr("n * (n - 1) div 2"))).first()[0] or 0
    tasks = 1 + n_pairs // PAIRS_PER_TASK
    baskets = short.repartition(tasks, "customer_id").groupBy("customer_id").agg(F.collect_list("product_id").alias("items"))
    shared = baskets.select(F.explode("items").alias("product_id"), "items").select(
        "product_id", F.explode(F.filter("items", lambda x: x > F.col("product_id"))).alias("other_product_id")
    )
    shared = shared.groupBy("product_id", "other_product_id").agg(count.alias("short"))
    shared = shared.join(products, "product_id").join(other(products), "other_product_id")
    shared = shared.join(met, ["kind", "other_kind"], "left").withColumn("users", F.col("short") + F.coalesce("users", F.lit(0)))
    shared = shared.select("product_id", "other_product_id", "users", similarity).repartition(tasks, "product_id", "other_product_id")
    turned = F.array(F.struct(*columns), F.struct(F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id"), "users", "similarity"))
    shared = _first(shared.select(F.inline(turned)), k, "product_id", F.desc("similarity"), "other_product_id").select(*columns)

    # A pair that meets in both ways has its full count in ``shared``.  If it is
    # not among the first there, its lower count in ``far`` cannot lift it.
    found = shared.unionByName(far.select(*columns)).groupBy("product_id", "other_product_id")
    found = found.agg(F.max("users").alias("users"), F.max("similarity").alias("similarity"))
    ranked = _first(found, k, "product_id", F.desc("similarity"), "other_product_id")
    return ranked.select("product_id", "rank", "other_product_id", "users", "similarity")
