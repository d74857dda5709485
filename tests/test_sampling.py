"""Invariants of the random outputs: negatives, triples, holdout and folds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recprep.domains import BOOKS, MUSIC
from recprep.operators.indexing import index_ids
from recprep.plans import training
from tests.conftest import tables_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sampled(spark, request):
    return training.sampled(spark, tables_dir(request.param))


def test_negatives_are_valid(sampled):
    indexed, samples = sampled
    n_books = indexed.select(F.max(F.array_max(BOOKS.indexes))).first()[0]
    n_music = indexed.select(F.max(F.array_max(MUSIC.indexes))).first()[0]
    rows = samples.collect()
    assert rows
    for r in rows:
        for pos, neg, n in ((r.book_id_indexes, r.negative_books, n_books), (r.music_id_indexes, r.negative_music, n_music)):
            assert len(neg) == min(len(pos), n - len(pos))
            assert len(set(neg)) == len(neg)
            assert not set(neg) & set(pos)
            assert all(1 <= x <= n for x in neg)


def test_negatives_are_reproducible(spark):
    _, samples = training.sampled(spark, tables_dir("sf0.01"))
    first = {r.customer_id: list(r.negative_books) for r in samples.collect()}
    again = {r.customer_id: list(r.negative_books) for r in training.sampled(spark, tables_dir("sf0.01"))[1].repartition(3).collect()}
    assert first == again


def test_triples_and_holdout(spark, sampled):
    _, samples = sampled
    from recprep.operators import training as ops

    triples = ops.training_triples(samples, BOOKS)
    expected = sum(len(r.book_id_indexes) * len(r.negative_books) for r in samples.collect())
    assert triples.count() == expected == triples.distinct().count()
    splits = triples.groupBy("user", "positive").agg(F.count_distinct("split").alias("k"))
    assert splits.where(F.col("k") != 1).count() == 0
    full = ops.training_set(samples, BOOKS, MUSIC)
    val, rest = ops.validation_rows(full), ops.train_test_rows(full)
    assert val.count() + rest.count() == full.count() == expected
    assert val.select("user").intersect(rest.select("user")).count() == 0
    folds = ops.row_folds(rest)
    assert folds.where(~F.col("fold").between(0, 9)).count() == 0


def test_row_folds_are_uniform_and_vary_within_a_positive(spark):
    from recprep.operators.training import row_folds

    rows = spark.range(30_000).selectExpr("id % 20 AS user", "int(id / 1500) AS positive", "id AS negative")
    folds = row_folds(rows)
    counts = {r.fold: r["count"] for r in folds.groupBy("fold").count().collect()}
    assert set(counts) == set(range(10)) and all(abs(c - 3000) < 260 for c in counts.values())
    within = folds.groupBy("user", "positive").agg(F.count_distinct("fold").alias("folds"))
    assert within.agg(F.min("folds")).first()[0] >= 8
    assert sorted(folds.collect()) == sorted(row_folds(rows.repartition(3)).collect())


def test_non_null_counts_leave_nulls_out(spark):
    from recprep.operators.stats import non_null_counts

    rows = spark.createDataFrame([(1, None, [1]), (None, None, []), (3, "", None), (3, "x", None)], "a int, b string, c array<int>")
    assert {tuple(r) for r in non_null_counts(rows).collect()} == {("a", 3), ("b", 2), ("c", 2)}
    assert {tuple(r) for r in non_null_counts(rows.limit(0), ["b"]).collect()} == {("b", 0)}


def test_bins_uniform(spark):
    users = spark.range(20000).select(F.col("id").cast("string").alias("customer_id"))
    from recprep.operators.encoding import user_bins

    counts = {r.bin: r["count"] for r in user_bins(users).groupBy("bin").count().collect()}
    assert set(counts) == set(range(10))
    assert all(abs(c - 2000) < 200 for c in counts.values())


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_index_ids_matches_global_order(spark, parts):
    ids = spark.range(5000).select(F.concat(F.lit("x"), F.col("id").cast("string")).alias("k")).repartition(parts)
    got = index_ids(ids, "k", partitions=parts).collect()
    want = {k: i + 1 for i, k in enumerate(sorted(r.k for r in got))}
    assert {r.k: r.k_index for r in got} == want
