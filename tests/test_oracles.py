"""Each exact query equals its DuckDB statement over the same tables."""

from __future__ import annotations

import pytest

from recprep.plans import  pairs
from tests.compare import assert_same
from tests.conftest import duck, tables_dir


PAIR_CASES = {
    "all_pairs_baskets": (pairs.all_pairs_baskets, pairs.ALL_PAIRS_BASKETS_SQL),
    "pair_item_graphs": (pairs.pair_item_graphs, pairs.PAIR_ITEM_GRAPHS_SQL),
    "pair_cohort_stats": (pairs.pair_cohort_stats, pairs.PAIR_COHORT_STATS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIR_CASES))
def test_pairs_match_duckdb(spark, name, folder):
    query, sql = PAIR_CASES[name]
    where = tables_dir(folder)
    assert_same(query(spark, where), duck(where), sql, columns=False)
