"""Dictionaries, indexed baskets and user folds.

Each domain gets its own item index space, built only from the items of
the baskets, 1..N in ascending id text.  Users are indexed the same way.
The fold (``bin``) of a user is a keyed hash of the raw ``customer_id``, so
adding or removing other users never moves anyone and every output of a
run agrees on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recprep.domains import Domain
from recprep.functions.broadcast import bounded_broadcast
from recprep.functions.hashing import uniform_fold
from recprep.operators.indexing import index_ids
from recprep.sources.stages import materialize

SEED = 1
BINS = 10
# Name of the user id space when users and items are numbered together; not a category.
USER_SPACE = "\u0000users"


def user_bins(baskets: DataFrame, seed: int = SEED, bins: int = BINS) -> DataFrame:
    """``customer_id, bin``: one uniform, reproducible fold in ``0..bins-1`` per user."""
    return baskets.select("customer_id", bin_of("customer_id", seed, bins).alias("bin"))


def bin_of(user_col: str, seed: int = SEED, bins: int = BINS):
    return uniform_fold(seed, "bin", bins, F.col(user_col))


def basket_items(baskets: DataFrame, domains: Sequence[Domain]) -> DataFrame:
    """``product_category, customer_id, product_id``: baskets exploded, domains tagged."""
    parts = [
        baskets.select(
            F.lit(d.category).alias("product_category"),
            "customer_id",
            F.explode(d.ids).alias("product_id"),
        )
        for d in domains
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def item_dictionary(items: DataFrame) -> DataFrame:
    """``product_category, product_id, product_id_index`` over distinct items per category.

    ``items`` holds ``product_category, product_id`` (duplicates allowed).
    Each category is numbered separately from 1.
    """
    distinct = items.select("product_category", "product_id").distinct()
    return index_ids(distinct, "product_id", "product_id_index", group_cols=["product_category"])


def number_users_and_items(users: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Index users and every category's items in one range-partitioned pass.

    ``users`` has distinct ``customer_id``; ``items`` has ``product_category,
    product_id`` (duplicates allowed).  Returns ``(customer_id,
    customer_id_index)`` and the item dictionary ``(product_category,
    product_id, product_id_index)``, each numbered from 1 in its own space.
    """
    ids = (
        items.select(F.col("product_category").alias("__space"), F.col("product_id").alias("__id"))
        .distinct()
        .unionByName(users.select(F.lit(USER_SPACE).alias("__space"), F.col("customer_id").alias("__id")))
    )
    numbered = index_ids(ids, "__id", "__index", group_cols=["__space"])
    user_index = numbered.where(F.col("__space") == F.lit(USER_SPACE)).select(
        F.col("__id").alias("customer_id"), F.col("__index").alias("customer_id_index")
    )
    dictionary = numbered.where(F.col("__space") != F.lit(USER_SPACE)).select(
        F.col("__space").alias("product_category"),
        F.col("__id").alias("product_id"),
        F.col("__index").alias("product_id_index"),
    )
    return user_index, dictionary


def extend_dictionary(previous: DataFrame, items: DataFrame) -> DataFrame:
    """Add unseen items to a saved dictionary without moving any existing index.

    ``previous`` is ``product_category, product_id, product_id_index``;
    ``items`` lists ``product_category, product_id`` (duplicates allowed).
    Items already in ``previous`` keep their index, and items no longer
    present keep theirs too (a slot is never reused); new items are
    numbered after the category's current maximum, in ascending id text.
    Embeddings keyed by index therefore stay valid across refreshes.
    """
    fresh = (
        items.select("product_category", "product_id")
        .distinct()
        .join(previous.select("product_category", "product_id"), ["product_category", "product_id"], "left_anti")
    )
    numbered = item_dictionary(fresh).withColumnRenamed("product_id_index", "__local")
    # One row per category: the current top index that new items start after.
    tops = bounded_broadcast(previous.groupBy("product_category").agg(F.max("product_id_index").alias("__top")))
    appended = numbered.join(tops, "product_category", "left").select(
        "product_category",
        "product_id",
        (F.coalesce(F.col("__top"), F.lit(0)) + F.col("__local")).cast("int").alias("product_id_index"),
    )
    return previous.select("product_category", "product_id", "product_id_index").unionByName(appended)


def basket_dictionary(baskets: DataFrame, domains: Sequence[Domain]) -> DataFrame:
    """The item dictionary of the items held in ``baskets``."""
    return item_dictionary(basket_items(baskets, domains))


def indexed_baskets(
    baskets: DataFrame,
    source: Domain,
    target: Domain,
    dictionary: DataFrame | None = None,
    seed: int = SEED,
    bins: int = BINS,
    users: DataFrame | None = None,
) -> DataFrame:
    """Dense baskets plus user index, per-domain item indexes and ``bin``.

    ``dictionary`` (``product_category, product_id, product_id_index``) and
    ``users`` (``customer_id, customer_id_index``) may be passed when they
    were already built over exactly these baskets.

    Index arrays line up with the sorted id arrays: the dictionary preserves
    id order, so sorting the collected indexes sorts them by id.

    The baskets feed three branches (dictionary, user index and item codes),
    so they are saved once to the checkpoint folder instead of being
    recomputed from the review scan by each branch.  Ids and indexes are
    collected together per user, so the result needs no join back to the
    baskets; it is saved too, as the stage every later output reads.
    """
    baskets = materialize(baskets)
    if dictionary is None and users is None:
        users, dictionary = number_users_and_items(
            baskets.select("customer_id"), basket_items(baskets, [source, target])
        )
    else:
        if dictionary is None:
            dictionary = basket_dictionary(baskets, [source, target])
        if users is None:
            users = index_ids(baskets.select("customer_id"), "customer_id", "customer_id_index")
    cat = F.col("product_category")

    def held(domain: Domain):
        # (id, index) pairs of one domain; sorting the structs sorts by id text.
        entry = F.struct(F.col("product_id").alias("i"), F.col("product_id_index").alias("x"))
        return F.array_sort(F.collect_list(F.when(cat == F.lit(domain.category), entry)))

    coded = (
        basket_items(baskets, [source, target])
        .join(dictionary, ["product_category", "product_id"])
        .groupBy("customer_id")
        .agg(held(source).alias("__s"), held(target).alias("__t"))
    )
    return materialize(
        coded.join(users, "customer_id").select(
            "customer_id",
            "customer_id_index",
            F.size("__s").alias(source.count),
            F.size("__t").alias(target.count),
            F.transform("__s", lambda e: e["i"]).alias(source.ids),
            F.transform("__s", lambda e: e["x"]).alias(source.indexes),
            F.transform("__t", lambda e: e["i"]).alias(target.ids),
            F.transform("__t", lambda e: e["x"]).alias(target.indexes),
            bin_of("customer_id", seed, bins).alias("bin"),
        )
    )


def catalog_size(dictionary: DataFrame, category: str) -> int:
    """N, the number of items in one category's dictionary (a single scalar)."""
    return catalog_sizes(dictionary).get(category, 0)


def catalog_sizes(dictionary: DataFrame) -> dict[str, int]:
    """N per category of a dictionary, in one aggregate (one row per category)."""
    rows = dictionary.groupBy("product_category").agg(F.count(F.lit(1)).alias("n")).collect()
    return {r.product_category: int(r.n) for r in rows}


def bipartite_edges(indexed: DataFrame, domains: Sequence[Domain]) -> DataFrame:
    """``product_category, user, item``: the indexed user-item edge list per domain."""
    parts = [
        indexed.select(
            F.lit(d.category).alias("product_category"),
            F.col("customer_id_index").alias("user"),
            F.explode(d.indexes).alias("item"),
        )
        for d in domains
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
