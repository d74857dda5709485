"""A hand-worked review set covering bounds, nulls, id order, an isolated node and a full catalog.

The rows are made up for the test.
"""

from __future__ import annotations

import pytest
from recprep.domains import Domain
from recprep.operators import cohort, interactions, stats
from recprep.operators.encoding import  indexed_baskets

BOOKS = Domain("books", "book_ids", "books_count", "book_id_indexes", "negative_books", "books")
MUSIC = Domain("music", "music_ids", "music_count", "music_id_indexes", "negative_music", "music")

ROWS = [
    ("10", "b1", 5, "books"),
    ("10", "b1", 4, "books"),  # repeat review
    ("10", "b2", 4, "books"),
    ("10", "b3", 3, "books"),  # rating on the boundary
    ("9", "b2", 5, "books"),
    ("9", "b3", 4, "books"),
    ("9", "b5", None, "books"),  # null rating
    ("9", None, 5, "books"),  # null item
    ("100", "b4", 5, "books"),  # isolated node
    ("7", "b1", 5, "books"),  # source domain only
    ("8", "b1", 5, "books"),  # above the maximum
    ("8", "b2", 5, "books"),
    ("8", "b3", 5, "books"),
    (None, "b1", 5, "books"),  # null user
    ("10", "m1", 5, "music"),
    ("9", "m1", 4, "music"),
    ("9", "m2", 5, "music"),  # holds the whole catalog
    ("100", "m2", 4, "music"),
    ("8", "m1", 5, "music"),
    ("6", "m3", 5, "music"),  # target domain only
    (None, "m1", 5, "music"),
]


@pytest.fixture(scope="module")
def reviews(spark):
    return spark.createDataFrame(ROWS, "customer_id string, product_id string, star_rating int, product_category string")


@pytest.fixture(scope="module")
def baskets(reviews):
    pairs = interactions.positive_pairs(reviews, ["books", "music"])
    return cohort.dense_baskets(pairs, BOOKS, MUSIC, (1, 2), (1, 2))


@pytest.fixture(scope="module")
def indexed(baskets):
    return indexed_baskets(baskets, BOOKS, MUSIC)


def test_baskets(baskets):
    got = {r.customer_id: (list(r.book_ids), list(r.music_ids)) for r in baskets.collect()}
    assert got == {"10": (["b1", "b2"], ["m1"]), "100": (["b4"], ["m2"]), "9": (["b2", "b3"], ["m1", "m2"])}


def test_indexes_follow_text_order(indexed):
    got = {r.customer_id: (r.customer_id_index, list(r.book_id_indexes), list(r.music_id_indexes)) for r in indexed.collect()}
    assert got == {"10": (1, [1, 2], [1]), "100": (2, [4], [2]), "9": (3, [2, 3], [1, 2])}


def test_corpus_stats_and_density(baskets):
    row = stats.corpus_stats(baskets, BOOKS, MUSIC).first()
    assert tuple(row) == (3, 5, 4, 4, 2)
    dens = {r.product_category: round(r.density, 4) for r in stats.matrix_density(baskets, [BOOKS, MUSIC]).collect()}
    assert dens == {"books": 41.6667, "music": 66.6667}


def test_popular_items(reviews):
    pairs = interactions.distinct_interactions(interactions.positive_interactions(reviews, "books"))
    popular = interactions.popular_interactions(pairs, 3)
    assert sorted({r.product_id for r in popular.collect()}) == ["b1", "b2"]


def test_empty_baskets_stats(spark):
    empty = spark.createDataFrame([], "customer_id string, book_ids array<string>, music_ids array<string>, books_count int, music_count int")
    assert tuple(stats.corpus_stats(empty, BOOKS, MUSIC).first()) == (0, None, None, 0, 0)
    described = {r.column_name: tuple(r)[1:] for r in stats.describe_columns(empty, ["books_count"]).collect()}
    assert described == {"books_count": (0, None, None, None, None)}
    dens = stats.matrix_density(empty, [BOOKS, MUSIC]).collect()
    assert all(r.density is None and r.users == 0 for r in dens)


def test_extend_dictionary_keeps_old_indexes(spark):
    from recprep.operators.encoding import extend_dictionary

    previous = spark.createDataFrame(
        [("books", "b2", 1), ("books", "b5", 2), ("music", "m1", 1)],
        "product_category string, product_id string, product_id_index int",
    )
    # b5 is gone, b1 and b9 are new (b1 sorts before every old id), music gains m0.
    items = spark.createDataFrame(
        [("books", "b2"), ("books", "b1"), ("books", "b9"), ("books", "b9"), ("music", "m0"), ("music", "m1")],
        "product_category string, product_id string",
    )
    got = {(r.product_category, r.product_id): r.product_id_index for r in extend_dictionary(previous, items).collect()}
    assert got == {
        ("books", "b2"): 1,
        ("books", "b5"): 2,
        ("books", "b1"): 3,
        ("books", "b9"): 4,
        ("music", "m1"): 1,
        ("music", "m0"): 2,
    }
