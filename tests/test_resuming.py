"""Stopped runs and restarted sessions go on where they ended, and never with old data."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from recprep.domains import BOOKS
from recprep.operators.training import fold_balance, training_triples
from recprep.plans import cohorts, training
from recprep.sources.stages import StagedRun, input_state
from recprep.streaming import feeds
from tests.conftest import tables_dir


def _run(spark, root, inputs, built, stop_after=None):
    run = StagedRun(spark, root, inputs)
    for name in ("first", "second", "third"):

        def build(name=name):
            built.append(name)
            return spark.range(3)

        run.stage(name, build)
        if name == stop_after:
            return
    run.finish()


def test_only_a_stopped_run_with_equal_inputs_is_resumed(spark):
    root = tempfile.mkdtemp(prefix="recprep-run-")
    built = []
    _run(spark, root, "a", built, stop_after="second")
    _run(spark, root, "a", built)
    assert built == ["first", "second", "third"]
    # The run before was complete: everything is computed anew.
    built.clear()
    _run(spark, root, "a", built, stop_after="second")
    assert built == ["first", "second"]
    # The input changed since the stop.
    built.clear()
    _run(spark, root, "b", built, stop_after="third")
    assert built == ["first", "second", "third"]
    # A stage that has to be computed again takes the later ones with it.
    built.clear()
    os.remove(f"{root}/second/_SUCCESS")
    _run(spark, root, "b", built)
    assert built == ["second", "third"]


def test_input_state_follows_the_files(spark):
    folder = tempfile.mkdtemp(prefix="recprep-input-") + "/table"
    spark.range(10).coalesce(1).write.parquet(folder)
    before = input_state(spark, folder)
    assert input_state(spark, folder) == before
    spark.range(5).coalesce(1).write.mode("append").parquet(folder)
    assert input_state(spark, folder) != before


SESSION = """
import sys
from pyspark.sql import SparkSession
from recprep.streaming import feeds
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
    .config("spark.sql.shuffle.partitions", "2").config("spark.sql.session.timeZone", sys.argv[3])
    .config("spark.checkpoint.dir", sys.argv[1]).getOrCreate())
rows = feeds.arrival_counts_by_day(spark, sys.argv[2]).selectExpr("product_category", "unix_seconds(window_start)", "rows").collect()
batches = spark.read.parquet(feeds.stream_dir(spark, "arrival_counts_by_day", sys.argv[2]) + "/changes").select("batch_id").distinct().count()
print("RESULT", sorted(map(tuple, rows)), batches)
"""


def test_streams_resume_in_a_new_session_and_lose_no_row(spark):
    """Two files whose arrival times interleave, read by two applications one after the other."""
    base = tempfile.mkdtemp(prefix="recprep-restart-")
    # Hourly arrivals from 2024-03-09 UTC over the day on which New York's clocks change.
    hours = spark.range(96).selectExpr(
        "'Books' AS product_category",
        "DATE '2024-03-09' AS review_date",
        "timestamp_seconds(1709942400 + id * 3600) AS ingested_at",
        "id",
    )
    for turn in (0, 1):
        hours.where(f"id % 2 = {turn}").drop("id").coalesce(1).write.mode("append").parquet(f"{base}/feed")
        done = subprocess.run(
            [sys.executable, "-c", SESSION, f"{base}/state", f"{base}/feed", "America/New_York"],
            capture_output=True,
            text=True,
            timeout=300,
            cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
        )
        result = [line for line in done.stdout.splitlines() if line.startswith("RESULT")]
        want = [("Books", 1709942400 + day * 86400, 12 * (turn + 1)) for day in range(4)]
        assert result == [f"RESULT {want} {turn + 1}"], done.stderr[-2000:]


def test_complete_days_leave_out_the_newest(spark):
    where = f"{tables_dir('sf0.01')}/reviews.parquet"
    every = feeds.arrival_counts_by_day(spark, where)
    complete = feeds.arrival_counts_by_day(spark, where, complete_only=True)
    newest = every.agg({"window_start": "max"}).first()[0]
    assert complete.count() == every.where(every.window_start < newest).count() > 0


def test_refreshed_dictionaries_keep_every_index(spark):
    base = tempfile.mkdtemp(prefix="recprep-dictionary-")
    cohorts.stable_item_dictionary(spark, tables_dir("sf0.01")).write.parquet(f"{base}/1")
    cohorts.stable_item_dictionary(spark, tables_dir("sf0.1"), saved=f"{base}/1").write.parquet(f"{base}/2")
    cohorts.stable_item_dictionary(spark, tables_dir("sf0.01"), saved=f"{base}/2").write.parquet(f"{base}/3")
    found = [
        {(r.product_category, r.product_id): r.product_id_index for r in spark.read.parquet(f"{base}/{i}").collect()}
        for i in (1, 2, 3)
    ]
    assert found[0].items() <= found[1].items() == found[2].items()
    assert len(found[0]) < len(found[1])


def test_fold_balance_counts_the_triples(spark):
    samples = training.negative_samples(spark, tables_dir("sf0.1"))
    triples = training_triples(samples, BOOKS).select("user", "bin", "positive", "split").collect()
    assert triples
    for r in fold_balance(samples, BOOKS).collect():
        own = [t for t in triples if t[r.kind] == r.fold]
        users = {t.user if r.kind == "bin" else (t.user, t.positive) for t in own}
        assert (r.users, r.rows) == (len(users), len(own))
