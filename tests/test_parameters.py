"""Queries with other bounds than their defaults, and popular baskets on tables that hold some."""

from __future__ import annotations

import tempfile
from collections import Counter

from recprep.plans import cohorts, jobs, training
from recprep.plans.common import books_music_baskets
from tests.compare import assert_same
from tests.conftest import duck, tables_dir


def test_common_users_of_other_categories_and_bounds(spark):
    where = tables_dir("sf0.01")
    got = {r.customer_id for r in cohorts.common_users(spark, where, "Music", "Books", 1, 4).collect()}
    want = duck(where).execute(
        """SELECT customer_id FROM reviews
           WHERE star_rating > 3 AND customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY customer_id
           HAVING count(DISTINCT product_id) FILTER (WHERE product_category = 'Books') BETWEEN 1 AND 4
              AND count(DISTINCT product_id) FILTER (WHERE product_category = 'Music') BETWEEN 1 AND 4"""
    ).fetchall()
    assert got == {c for (c,) in want} != set()


def test_core_with_small_thresholds_is_a_fixed_point(spark):
    rows = cohorts.iterative_cohort_core(spark, tables_dir("sf0.01"), (3, 3), (5, 55), (5, 33)).collect()
    assert rows
    for items, most in (("book_ids", 55), ("music_ids", 33)):
        assert all(5 <= len(r[items]) <= most for r in rows)
        assert min(Counter(i for r in rows for i in r[items]).values()) >= 3


def test_popular_baskets_and_training_job_with_baskets_present(spark):
    where = tables_dir("sf0.1")
    assert cohorts.popular_dense_baskets(spark, where).count() > 0
    assert_same(cohorts.popular_dense_baskets(spark, where), duck(where), cohorts.POPULAR_DENSE_BASKETS_SQL, columns=False)
    report = jobs.training_data_job(spark, where, out_dir=tempfile.mkdtemp(prefix="recprep-job-"))
    assert_same(report, duck(where), jobs.TRAINING_DATA_JOB_SQL, columns=False)


def test_triples_of_music_and_bins_of_another_seed(spark):
    where = tables_dir("sf0.1")
    samples = training.negative_samples(spark, where).collect()
    rows = training.training_triples(spark, where, "Music").groupBy("user").count().collect()
    want = {r.customer_id_index: len(r.music_id_indexes) * len(r.negative_music) for r in samples}
    assert {r.user: r["count"] for r in rows} == {u: n for u, n in want.items() if n} != {}
    bins = [sorted(cohorts.user_bins(spark, where, *seed).collect()) for seed in ((), (1,), (2,))]
    assert bins[0] == bins[1] != bins[2]


def test_review_graphs_of_other_basket_bounds(spark):
    where = tables_dir("sf0.01")
    report = jobs.review_graph_job(spark, where, tempfile.mkdtemp(prefix="recprep-job-"), (4, 20), (2, 15))
    baskets = books_music_baskets(spark, where, (4, 20), (2, 15)).collect()
    books, music = ({i for r in baskets for i in r[c]} for c in ("book_ids", "music_ids"))
    want = {"indexed_and_binned_reviews": len(baskets), "binned_reviews": len(baskets), "books_graph": len(books), "music_graph": len(music)}
    assert {r.output: r.rows for r in report.collect()} == want and baskets
