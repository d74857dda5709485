"""Hand-worked cases at the edges: missing categories, exact time limits, no selected pairs."""

from __future__ import annotations

from pyspark.sql import functions as F
from recprep.plans import jobs
from recprep.streaming.feeds import is_late


def test_late_begins_right_after_seven_days(spark):
    rows = spark.sql("""
        SELECT date '2015-03-01' AS review_date, timestamp_micros(m) AS ingested_at
        FROM VALUES (1425772800000000), (1425772800000001), (1425772800500000) AS t(m)""")
    assert [r[0] for r in rows.orderBy("ingested_at").select(is_late().alias("late")).collect()] == [False, True, True]


def test_export_without_selected_pairs(spark, sf001, tmp_path):
    report = jobs.domain_pair_export_job(spark, sf001, str(tmp_path), pair_ids=[-1])
    assert report.columns == ["pair_id", "output", "rows"]
    assert report.where(F.lit(True)).count() == 0
