"""Batch jobs that write datasets and report their row counts.

Each job returns ``output, rows``: one row per written dataset, counted by
reading the dataset back (a footer-and-scan count on the written files, not
a recount of the lineage).  Outputs go under ``out_dir``; when it is not
given, under the session's checkpoint directory.  Rewriting a dataset
replaces its folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recprep.domains import BOOKS, MUSIC
from recprep.operators import cohort, graph, training
from recprep.operators import pairs as pairs_ops
from recprep.operators.encoding import indexed_baskets, number_users_and_items
from recprep.operators.interactions import positive_pairs, restrict_to_popular
from recprep.operators.sampling import negative_samples
from recprep.operators.stats import corpus_stats, summary_columns
from recprep.plans.common import (
    BOOK_BOUNDS,
    BOOK_MIN_USERS,
    COHORT_MAX,
    COHORT_MIN,
    MUSIC_BOUNDS,
    MUSIC_MIN_USERS,
    POPULAR_BOOK_BOUNDS,
    POPULAR_MUSIC_BOUNDS,
    domain_pairs,
    reviews,
)
from recprep.plans.cohorts import BASKETS_CTE, COMMON_USERS_CTE, PAIRS_CTE
from recprep.plans.graphs import COHORT_HELD_CTE, one_number_per_item
from recprep.plans.pairs import PAIR_BASKETS_CTE
from recprep.sources.stages import StagedRun, input_state, job_dir, materialize, write_stage


def _root(spark: SparkSession, name: str, out_dir: str | None, tables_dir: str) -> str:
    return (out_dir or job_dir(spark, name, tables_dir)).rstrip("/")


def row_counts(spark: SparkSession, outputs: dict[str, str]) -> DataFrame:
    """``output, rows`` for each written dataset, read back from its folder."""
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
        for name, path in outputs.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def max_index(df: DataFrame, indexes_col: str) -> int:
    """Catalog size from a saved indexed stage: indexes are 1..N with every item held."""
    value = df.agg(F.max(F.array_max(indexes_col))).first()[0]
    return int(value or 0)


def review_graph_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    book_bounds: tuple[int, int] = BOOK_BOUNDS,
    music_bounds: tuple[int, int] = MUSIC_BOUNDS,
) -> DataFrame:
    """Baskets -> indexed and binned baskets -> negatives and both item graphs, as four datasets.

    The indexed baskets are written first and every later dataset is derived
    from that saved copy, so user indexes and bins agree across outputs by
    construction.  The bounds are those of the baskets' sizes, inclusive.
    """
    root = _root(spark, "review_graph", out_dir, tables_dir)
    raw = reviews(spark, tables_dir)  # fails early when a required column is missing
    pairs = positive_pairs(raw, [BOOKS.category, MUSIC.category])
    baskets = cohort.dense_baskets(pairs, BOOKS, MUSIC, book_bounds, music_bounds)
    paths = {
        name: f"{root}/{name}"
        for name in ("indexed_and_binned_reviews", "binned_reviews", "books_graph", "music_graph")
    }
    write_stage(indexed_baskets(baskets, BOOKS, MUSIC), paths["indexed_and_binned_reviews"])
    indexed = spark.read.parquet(paths["indexed_and_binned_reviews"])
    samples = negative_samples(
        indexed, BOOKS, MUSIC, max_index(indexed, BOOKS.indexes), max_index(indexed, MUSIC.indexes)
    )
    write_stage(samples, paths["binned_reviews"])
    write_stage(graph.item_graph(indexed, BOOKS.indexes), paths["books_graph"])
    write_stage(graph.item_graph(indexed, MUSIC.indexes), paths["music_graph"])
    return row_counts(spark, paths)


REVIEW_GRAPH_JOB_SQL = "WITH " + BASKETS_CTE + """
SELECT 'indexed_and_binned_reviews' AS output, count(*) AS "rows" FROM baskets
UNION ALL SELECT 'binned_reviews', count(*) FROM baskets
UNION ALL SELECT 'books_graph', count(DISTINCT x) FROM (SELECT unnest(book_ids) AS x FROM baskets)
UNION ALL SELECT 'music_graph', count(DISTINCT x) FROM (SELECT unnest(music_ids) AS x FROM baskets)
"""


def training_data_job(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    min_users: tuple[int, int] = (BOOK_MIN_USERS, MUSIC_MIN_USERS),
    book_bounds: tuple[int, int] = POPULAR_BOOK_BOUNDS,
    music_bounds: tuple[int, int] = POPULAR_MUSIC_BOUNDS,
) -> DataFrame:
    """The popular-item training run as a restartable job; every stage is saved.

    Popular items (``min_users`` in Books and Music) -> baskets within the bounds
    -> corpus statistics -> indexes and bins -> Music graph and its degree
    summary -> negatives -> Books triples -> training set -> validation
    (bin 0) and train/test (bins 1-9).  Randomness is keyed hashing, so a
    rerun after a stop produces the same outputs as an uninterrupted run.

    A run that was stopped goes on with its completed stages if tables and
    parameters are still the same; otherwise, and after a complete run, every
    stage is computed anew.
    """
    root = _root(spark, "training_data", out_dir, tables_dir)

    def dense():
        pairs = restrict_to_popular(
            positive_pairs(reviews(spark, tables_dir), [BOOKS.category, MUSIC.category]),
            {BOOKS.category: min_users[0], MUSIC.category: min_users[1]},
        )
        return cohort.dense_baskets(pairs, BOOKS, MUSIC, book_bounds, music_bounds)

    parameters = f"users {tuple(min_users)}, books {tuple(book_bounds)}, music {tuple(music_bounds)}"
    run = StagedRun(spark, root, f"{input_state(spark, f'{tables_dir}/reviews.parquet')}, {parameters}")
    baskets = run.stage("dense_reviews", dense)
    run.stage("corpus_stats", lambda: corpus_stats(baskets, BOOKS, MUSIC), files=1)
    indexed = run.stage("indexed_and_binned_reviews", lambda: indexed_baskets(baskets, BOOKS, MUSIC))
    music_graph = run.stage("music_graph", lambda: graph.item_graph(indexed, MUSIC.indexes))
    run.stage("music_graph_degree_summary", lambda: summary_columns(music_graph, ["neighbors_size"]), files=1)
    samples = run.stage(
        "positive_negative_reviews",
        lambda: negative_samples(
            indexed, BOOKS, MUSIC, max_index(indexed, BOOKS.indexes), max_index(indexed, MUSIC.indexes)
        ),
    )
    run.stage("user_positive_negative_explode", lambda: training.training_triples(samples, BOOKS))
    full = run.stage("dataset_bin_split", lambda: training.training_set(samples, BOOKS, MUSIC))
    run.stage("validation", lambda: training.validation_rows(full))
    run.stage("train_test", lambda: training.train_test_rows(full))
    run.finish()
    listed = (
        "dense_reviews",
        "indexed_and_binned_reviews",
        "music_graph",
        "positive_negative_reviews",
        "user_positive_negative_explode",
        "dataset_bin_split",
    )
    return row_counts(spark, {name: f"{root}/{name}" for name in listed})


# Every Books positive p of a user yields min(p, N - p) negatives, hence p * min(p, N - p) triples.
TRAINING_DATA_JOB_SQL = "WITH " + PAIRS_CTE + """,
items AS (SELECT product_category, product_id, count(*) AS users FROM positive_pairs GROUP BY ALL),
popular AS (
  SELECT p.* FROM positive_pairs p JOIN items i USING (product_category, product_id)
  WHERE i.users >= CASE WHEN p.product_category = 'Books' THEN 100 ELSE 80 END),
grouped AS (
  SELECT customer_id,
         list(product_id) FILTER (WHERE product_category = 'Books') AS book_ids,
         list(product_id) FILTER (WHERE product_category = 'Music') AS music_ids
  FROM popular GROUP BY customer_id),
baskets AS (
  SELECT * FROM grouped WHERE len(book_ids) BETWEEN 10 AND 55 AND len(music_ids) BETWEEN 10 AND 33),
n AS (SELECT count(DISTINCT x) AS books FROM (SELECT unnest(book_ids) AS x FROM baskets)),
triples AS (
  SELECT coalesce(sum(len(book_ids) * least(len(book_ids), n.books - len(book_ids))), 0)::BIGINT AS t
  FROM baskets, n)
SELECT 'dense_reviews' AS output, count(*) AS "rows" FROM baskets
UNION ALL SELECT 'indexed_and_binned_reviews', count(*) FROM baskets
UNION ALL SELECT 'music_graph', count(DISTINCT x) FROM (SELECT unnest(music_ids) AS x FROM baskets)
UNION ALL SELECT 'positive_negative_reviews', count(*) FROM baskets
UNION ALL SELECT 'user_positive_negative_explode', t FROM triples
UNION ALL SELECT 'dataset_bin_split', t FROM triples
"""


def cohort_frames(pairs: DataFrame, source: str, target: str, minimum: int, maximum: int):
    """Indexed common users, their pairs and the item dictionary of both domains."""
    qualified = cohort.qualifying_users(pairs, source, target, (minimum, maximum), (minimum, maximum))
    # Saved once: the users, the dictionaries and every written dataset read it.
    held = materialize(cohort.cohort_reviews(pairs, qualified))
    users, dictionary = number_users_and_items(qualified.select("customer_id"), held)
    return users, held, dictionary


def cohort_datasets(pairs: DataFrame, source: str, target: str, minimum: int, maximum: int) -> dict[str, DataFrame]:
    """The five datasets of a cross-domain cohort by name."""
    users, held, dictionary = cohort_frames(pairs, source, target, minimum, maximum)
    of = lambda frame, category: frame.where(F.col("product_category") == F.lit(category)).drop("product_category")
    return {
        "common_customer_ids": users,
        "source_reviews": of(held, source),
        "target_reviews": of(held, target),
        "source_product_ids": of(dictionary, source),
        "target_product_ids": of(dictionary, target),
    }


def _folder(source: str, target: str) -> str:
    return f"source={source}/target={target}"


def cross_domain_cohort_job(
    spark: SparkSession,
    tables_dir: str,
    source: str = BOOKS.category,
    target: str = MUSIC.category,
    minimum: int = COHORT_MIN,
    maximum: int = COHORT_MAX,
    out_dir: str | None = None,
) -> DataFrame:
    """Common users, both domains' cohort interactions and product dictionaries, under one pair folder."""
    root = f"{_root(spark, 'cross_domain', out_dir, tables_dir)}/{_folder(source, target)}"
    pairs = positive_pairs(reviews(spark, tables_dir), [source, target])
    datasets = cohort_datasets(pairs, source, target, minimum, maximum)
    paths = {name: f"{root}/{name}" for name in datasets}
    for name, frame in datasets.items():
        write_stage(frame, paths[name])
    return row_counts(spark, paths)


CROSS_DOMAIN_COHORT_JOB_SQL = "WITH " + COMMON_USERS_CTE + """,
cohort_pairs AS (SELECT * FROM positive_pairs WHERE customer_id IN (SELECT customer_id FROM cohort))
SELECT 'common_customer_ids' AS output, count(*) AS "rows" FROM cohort
UNION ALL SELECT 'source_reviews', count(*) FROM cohort_pairs WHERE product_category = 'Books'
UNION ALL SELECT 'target_reviews', count(*) FROM cohort_pairs WHERE product_category = 'Music'
UNION ALL SELECT 'source_product_ids', count(DISTINCT product_id) FROM cohort_pairs WHERE product_category = 'Books'
UNION ALL SELECT 'target_product_ids', count(DISTINCT product_id) FROM cohort_pairs WHERE product_category = 'Music'
"""


def graph_edges_job(
    spark: SparkSession,
    tables_dir: str,
    source: str = BOOKS.category,
    target: str = MUSIC.category,
    minimum: int = COHORT_MIN,
    maximum: int = COHORT_MAX,
    out_dir: str | None = None,
) -> DataFrame:
    """Product edges (partitioned by domain) and customer edges per domain and combined."""
    root = f"{_root(spark, 'graph_edges', out_dir, tables_dir)}/{_folder(source, target)}"
    pairs = positive_pairs(reviews(spark, tables_dir), [source, target])
    users, held, dictionary = cohort_frames(pairs, source, target, minimum, maximum)
    coded = materialize(held.join(users, "customer_id").join(dictionary, ["product_category", "product_id"]))
    paths = {n: f"{root}/{n}" for n in ("product_edges", "customer_edges_source", "customer_edges_target", "customer_edges")}
    items = graph.co_held_pairs(coded, ["product_category"], "customer_id_index", "product_id_index")
    write_stage(items.withColumnRenamed("product_category", "domain"), paths["product_edges"], partition_by="domain")
    coded = one_number_per_item(coded, "product_category", source)
    of = lambda category: coded.where(F.col("product_category") == F.lit(category))
    for name, part in (("customer_edges_source", of(source)), ("customer_edges_target", of(target)), ("customer_edges", coded)):
        write_stage(graph.shared_item_pairs(part, [], "customer_id_index", "item"), paths[name])
    return row_counts(spark, paths)


GRAPH_EDGES_JOB_SQL = "WITH " + COHORT_HELD_CTE + """,
item_edges AS (
  SELECT DISTINCT a.product_category, a.product_id_index AS src, b.product_id_index AS dst
  FROM held a JOIN held b ON a.product_category = b.product_category AND a.customer_id_index = b.customer_id_index
  WHERE a.product_id_index <> b.product_id_index)
SELECT 'product_edges' AS output, count(*) AS "rows" FROM item_edges
UNION ALL SELECT 'customer_edges_source', count(*) FROM user_edges WHERE product_category = 'Books'
UNION ALL SELECT 'customer_edges_target', count(*) FROM user_edges WHERE product_category = 'Music'
UNION ALL SELECT 'customer_edges', count(*) FROM (SELECT DISTINCT src, dst FROM user_edges)
"""


def pair_frames(reviews_df: DataFrame, settings: DataFrame) -> dict[str, DataFrame]:
    """The eight export datasets of every configured pair, computed in one plan and saved.

    All pairs share one scan of the reviews, one popularity count per
    category, one indexing pass (numbers restart per pair and side), one
    sampling pass (each pair samples from its own catalogs) and one edge
    pass.  Every frame carries ``pair_id`` and is saved to the checkpoint
    folder, so writing a pair's folder only filters saved rows.
    """
    baskets = pairs_ops.all_pairs_baskets(reviews_df, settings)
    indexed = pairs_ops.pair_indexed_baskets(baskets)
    samples = materialize(
        pairs_ops.pair_negative_samples(indexed).select(
            "pair_id",
            "customer_id",
            "customer_id_index",
            "source_id_indexes",
            "source_negatives",
            "target_id_indexes",
            "target_negatives",
            "bin",
        )
    )

    def side_rows(role: str):
        return F.transform(
            F.arrays_zip(F.col(f"{role}_ids").alias("i"), F.col(f"{role}_id_indexes").alias("x")),
            lambda e: F.struct(F.lit(role).alias("side"), e["i"].alias("product_id"), e["x"].alias("product_id_index")),
        )

    held = materialize(
        indexed.select(
            "pair_id",
            "customer_id",
            "customer_id_index",
            F.explode(F.concat(side_rows("source"), side_rows("target"))).alias("__e"),
        ).select("pair_id", "customer_id", "customer_id_index", "__e.*")
    )
    frames = {
        "common_customer_ids": indexed.select("pair_id", "customer_id", "customer_id_index"),
        "positive_negative_samples": samples,
        "product_edges": materialize(
            graph.co_held_pairs(
                held.withColumnRenamed("side", "domain"), ["pair_id", "domain"], "customer_id_index", "product_id_index"
            )
        ),
        "customer_edges": materialize(
            graph.shared_item_pairs(one_number_per_item(held, "side", "source"), ["pair_id"], "customer_id_index", "item")
        ),
    }
    for role in ("source", "target"):
        one = held.where(F.col("side") == F.lit(role))
        frames[f"{role}_reviews"] = one.select("pair_id", "customer_id", "product_id")
        frames[f"{role}_product_ids"] = one.select("pair_id", "product_id", "product_id_index").distinct()
    return frames


EXPORT_OUTPUTS = (
    "common_customer_ids",
    "source_reviews",
    "target_reviews",
    "source_product_ids",
    "target_product_ids",
    "positive_negative_samples",
    "product_edges",
    "customer_edges",
)


def export_pairs(reviews_df: DataFrame, settings: DataFrame, root: str) -> DataFrame:
    """Write the eight datasets of every pair in ``settings`` to ``root/pair_id=<id>/output=<name>``.

    One write per dataset serves all pairs and replaces only the folders of
    these pairs.  A dataset without rows is written by itself, as an empty one,
    so that nothing of an earlier run stays.  Returns ``pair_id, output, rows``,
    also for empty datasets.
    """
    spark = reviews_df.sparkSession
    frames = pair_frames(reviews_df, settings)
    counts = None
    for name in EXPORT_OUTPUTS:
        tagged = frames[name].withColumn("output", F.lit(name))
        # Files of one pair each; large pairs are dealt to several tasks.
        writer = tagged.hint("rebalance", "pair_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("pair_id", "output").parquet(root)
        one = tagged.groupBy("pair_id", "output").agg(F.count(F.lit(1)).alias("rows"))
        counts = one if counts is None else counts.unionByName(one)
    every = settings.select("pair_id", F.explode(F.array(*[F.lit(n) for n in EXPORT_OUTPUTS])).alias("output"))
    report = materialize(
        every.join(counts, ["pair_id", "output"], "left").select(
            F.col("pair_id").cast("bigint").alias("pair_id"), "output", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
        )
    )
    for empty in report.where("rows = 0").collect():
        nothing = spark.createDataFrame([], frames[empty.output].drop("pair_id").schema)
        write_stage(nothing, f"{root}/pair_id={empty.pair_id}/output={empty.output}")
    return report


def domain_pair_export_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, pair_ids=None
) -> DataFrame:
    """For every configured pair (or those in ``pair_ids``), write its eight datasets under ``pair_id=<id>``.

    All selected pairs are computed and written together (see
    :func:`pair_frames` and :func:`export_pairs`); rerunning one pair replaces
    its folder and leaves the others.  Returns ``pair_id, output, rows``; a
    pair with an empty cohort reports zero rows for every output.
    """
    root = _root(spark, "domain_pairs", out_dir, tables_dir)
    settings = domain_pairs(spark, tables_dir)
    if pair_ids is not None:
        settings = settings.where(F.col("pair_id").isin(list(pair_ids)))
    return export_pairs(reviews(spark, tables_dir), settings, root)


DOMAIN_PAIR_EXPORT_JOB_SQL = "WITH " + PAIR_BASKETS_CTE + """,
held2 AS (
  SELECT pair_id, customer_id, 'source' AS side, unnest(source_ids) AS product_id FROM pair_baskets
  UNION ALL SELECT pair_id, customer_id, 'target', unnest(target_ids) FROM pair_baskets),
counts AS (
  SELECT pair_id, 'common_customer_ids' AS output, count(*) AS n FROM pair_baskets GROUP BY pair_id
  UNION ALL SELECT pair_id, 'positive_negative_samples', count(*) FROM pair_baskets GROUP BY pair_id
  UNION ALL SELECT pair_id, side || '_reviews', count(*) FROM held2 GROUP BY pair_id, side
  UNION ALL SELECT pair_id, side || '_product_ids', count(DISTINCT product_id) FROM held2 GROUP BY pair_id, side
  UNION ALL SELECT pair_id, 'product_edges', count(*) FROM (
    SELECT DISTINCT a.pair_id, a.side, a.product_id, b.product_id FROM held2 a JOIN held2 b
    ON a.pair_id = b.pair_id AND a.side = b.side AND a.customer_id = b.customer_id
    WHERE a.product_id <> b.product_id) GROUP BY pair_id
  UNION ALL SELECT pair_id, 'customer_edges', count(*) FROM (
    SELECT DISTINCT a.pair_id, a.customer_id, b.customer_id FROM held2 a JOIN held2 b
    ON a.pair_id = b.pair_id AND a.side = b.side AND a.product_id = b.product_id
    WHERE a.customer_id <> b.customer_id) GROUP BY pair_id),
outputs AS (
  SELECT * FROM (VALUES ('common_customer_ids'), ('source_reviews'), ('target_reviews'), ('source_product_ids'),
    ('target_product_ids'), ('positive_negative_samples'), ('product_edges'), ('customer_edges')) t(output))
SELECT d.pair_id::BIGINT AS pair_id, o.output, coalesce(c.n, 0)::BIGINT AS "rows"
FROM domain_pairs d CROSS JOIN outputs o LEFT JOIN counts c ON c.pair_id = d.pair_id AND c.output = o.output
"""
