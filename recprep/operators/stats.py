"""Profiling statistics, each returned as a DataFrame.

All are aggregates with map-side partial aggregation; distinct item counts
explode the basket arrays and count distinct values instead of collecting a
whole corpus into one array.  Quartiles are data values: for fraction ``q``
the smallest ``v`` such that at least ``q`` of the values are at most ``v``
(``percentile_disc``), so the median of 10, 20, 30, 40 is 20.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recprep.domains import Domain

QUARTILES = (0.25, 0.5, 0.75)


def tagged_items(baskets: DataFrame, domains: Sequence[Domain]) -> DataFrame:
    """``customer_id, product_category, __item``: every basket item, tagged with its domain."""
    def tag(category: str):
        return lambda x: F.struct(F.lit(category).alias("c"), x.alias("i"))

    tagged = [F.transform(F.col(d.ids), tag(d.category)) for d in domains]
    return baskets.select("customer_id", F.explode(F.concat(*tagged)).alias("__t")).select(
        "customer_id", F.col("__t.c").alias("product_category"), F.col("__t.i").alias("__item")
    )


def _in(domain: Domain, value):
    return F.when(F.col("product_category") == F.lit(domain.category), value)


def corpus_stats(
    baskets: DataFrame,
    source: Domain,
    target: Domain,
    names=("total_books", "total_music", "distinct_books", "distinct_music"),
    approx_rsd: float | None = None,
) -> DataFrame:
    """One row: users, summed basket sizes and distinct items per domain.

    A single aggregate over the exploded basket items: each basket item is
    one interaction, so the totals equal the summed sizes.  Empty input
    gives 0 users, null totals and 0 distinct items.  With ``approx_rsd`` the
    distinct counts are HyperLogLog++ estimates (doubles).
    """
    items = tagged_items(baskets, [source, target])
    if approx_rsd is None:
        def distinct(d):
            return F.count_distinct(_in(d, F.col("__item"))).cast("int")
    else:
        def distinct(d):
            return F.approx_count_distinct(_in(d, F.col("__item")), approx_rsd).cast("double")
    return items.agg(
        F.count_distinct("customer_id").alias("users"),
        F.sum(_in(source, F.lit(1))).cast("bigint").alias(names[0]),
        F.sum(_in(target, F.lit(1))).cast("bigint").alias(names[1]),
        distinct(source).alias(names[2]),
        distinct(target).alias(names[3]),
    )


def _per_domain(spark, domains: Sequence[Domain]) -> DataFrame:
    """One row per domain name: the frame that per-domain statistics are left-joined to."""
    return spark.createDataFrame([(d.category,) for d in domains], "product_category string")


def domain_coverage(baskets: DataFrame, domains: Sequence[Domain]) -> DataFrame:
    """``product_category, users_count, items_count`` over the basket arrays."""
    stats = (
        tagged_items(baskets, domains)
        .groupBy("product_category")
        .agg(F.count_distinct("customer_id").alias("users_count"), F.count_distinct("__item").alias("items_count"))
    )
    return _per_domain(baskets.sparkSession, domains).join(stats, "product_category", "left").select(
        "product_category",
        F.coalesce("users_count", F.lit(0)).cast("bigint").alias("users_count"),
        F.coalesce("items_count", F.lit(0)).cast("bigint").alias("items_count"),
    )


def density(interactions, users, items):
    """``100 * interactions / (users * items)``; null when a factor is 0 or null."""
    cells = users.cast("double") * items.cast("double")
    return F.when(cells > 0, F.lit(100.0) * interactions.cast("double") / cells)


def matrix_density(baskets: DataFrame, domains: Sequence[Domain]) -> DataFrame:
    """Per domain: interactions, users, items and the filled share of the user-item matrix.

    Dense baskets hold at least one item of each domain, so the distinct
    users of a domain's exploded items are all the baskets.
    """
    stats = (
        tagged_items(baskets, domains)
        .groupBy("product_category")
        .agg(
            F.count(F.lit(1)).alias("interactions"),
            F.count_distinct("customer_id").alias("users"),
            F.count_distinct("__item").alias("items"),
        )
    )
    frame = _per_domain(baskets.sparkSession, domains).join(stats, "product_category", "left")
    return frame.select(
        "product_category",
        F.coalesce("interactions", F.lit(0)).cast("bigint").alias("interactions"),
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        density(F.col("interactions"), F.col("users"), F.col("items")).alias("density"),
    )


def _long(df: DataFrame, columns: Sequence[str], label: str = "column_name") -> DataFrame:
    """Stack ``columns`` of ``df`` into ``column_name, value``."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias(label), F.col(c).cast("double").alias("value")) for c in columns])
    )
    return df.select(stacked.alias("__s")).select(f"__s.{label}", "__s.value")


def _column_stats(df: DataFrame, columns: Sequence[str], quantiles: Sequence[float] = ()) -> DataFrame:
    """Every listed column's statistics in one aggregation; empty input gives n 0 and nulls."""
    spark = df.sparkSession
    q_exprs = [
        F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY value)").cast("int").alias(_qname(q))
        for q in quantiles
    ]
    stats = (
        _long(df, columns)
        .groupBy("column_name")
        .agg(
            F.count("value").alias("n"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("stddev"),
            F.min("value").cast("int").alias("min"),
            *q_exprs,
            F.max("value").cast("int").alias("max"),
        )
    )
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(stats, "column_name", "left").select(
        "column_name",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "mean",
        "stddev",
        "min",
        *[_qname(q) for q in quantiles],
        "max",
    )


def _qname(q: float) -> str:
    return f"p{int(round(q * 100))}"


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, n, mean, stddev, min, max`` per column (sample standard deviation)."""
    return _column_stats(df, columns)


def summary_columns(df: DataFrame, columns: Sequence[str], quantiles: Sequence[float] = QUARTILES) -> DataFrame:
    """Describe plus exact quartiles (``percentile_disc``) per column, in one aggregation."""
    return _column_stats(df, columns, quantiles)


def approx_quantiles(df: DataFrame, columns: Sequence[str], quantiles: Sequence[float] = QUARTILES, accuracy: int = 10000) -> DataFrame:
    """Per column, ``percentile_approx`` quantiles (rank error at most ``1/accuracy`` of n)."""
    spark = df.sparkSession
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    est = (
        _long(df, columns)
        .groupBy("column_name")
        .agg(F.percentile_approx("value", list(quantiles), accuracy).alias("__q"))
        .select("column_name", *[F.col("__q")[i].cast("int").alias(n) for i, n in enumerate(names)])
    )
    all_names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    return all_names.join(est, "column_name", "left")


def non_null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``column_name, non_null`` for each column, in one pass."""
    columns = list(columns or df.columns)
    agg = df.agg(*[F.count(F.col(c)).alias(c) for c in columns])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("non_null")) for c in columns]))
    return agg.select(stacked.alias("__s")).select("__s.column_name", F.col("__s.non_null").cast("bigint").alias("non_null"))
