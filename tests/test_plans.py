"""Physical plans stay on the JVM, never form a Cartesian product, and push filters into the scan."""

from __future__ import annotations

import pytest

from recprep.plans import cleaning, cohorts, graphs, pairs, training
from tests.conftest import tables_dir

QUERIES = [
    cleaning.positive_interactions,
    cleaning.popular_interactions,
    cleaning.cohort_funnel,
    cohorts.dense_baskets,
    cohorts.popular_dense_baskets,
    cohorts.indexed_baskets,
    cohorts.customer_index,
    training.negative_samples,
    training.training_set,
    training.fold_balance,
    graphs.item_graph,
    graphs.product_edges,
    graphs.customer_edges,
    graphs.customer_degrees,
    pairs.all_pairs_baskets,
    pairs.pair_cohort_stats,
    pairs.pair_training_triples,
    cohorts.item_dictionary_drift,
    cohorts.stable_item_dictionary,
    training.negative_collision_rate,
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_plan_shape(spark, query):
    plan = plan_text(query(spark, tables_dir("sf0.01")))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_positive_filter_reaches_scan(spark):
    plan = plan_text(cohorts.dense_baskets(spark, tables_dir("sf0.01")))
    assert "GreaterThan(star_rating,3)" in plan
    assert "In(product_category, [Books,Music])" in plan
