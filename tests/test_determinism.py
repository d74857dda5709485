"""Indexes, folds and negatives do not depend on how many partitions the work is split into."""

from __future__ import annotations

from recprep.plans import cohorts, training
from tests.conftest import tables_dir


def _rows(df):
    return sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_same_results_under_other_partitioning(spark):
    where = tables_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        indexed_3 = _rows(cohorts.indexed_baskets(spark, where))
        samples_3 = _rows(training.negative_samples(spark, where))
        users_3 = _rows(cohorts.customer_index(spark, where))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        assert _rows(cohorts.indexed_baskets(spark, where)) == indexed_3
        assert _rows(training.negative_samples(spark, where)) == samples_3
        assert _rows(cohorts.customer_index(spark, where)) == users_3
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
