"""Jobs write what they report, agree across outputs and rerun safely."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from recprep.plans import jobs, sinks
from recprep.sources.reviews import domain_reviews
from tests.conftest import tables_dir


@pytest.fixture()
def out():
    return tempfile.mkdtemp(prefix="recprep-job-")


def _counts(df):
    return {r.output: r.rows for r in df.collect()}


def test_review_graph_job(spark, out):
    where = tables_dir("sf0.01")
    report = _counts(jobs.review_graph_job(spark, where, out_dir=out))
    indexed = spark.read.parquet(f"{out}/indexed_and_binned_reviews")
    samples = spark.read.parquet(f"{out}/binned_reviews")
    assert report["indexed_and_binned_reviews"] == indexed.count() == samples.count() > 0
    joined = indexed.join(samples, "customer_id")
    assert joined.where(
        (indexed.bin != samples.bin) | (indexed.customer_id_index != samples.customer_id_index)
    ).count() == 0
    books = spark.read.parquet(f"{out}/books_graph")
    assert report["books_graph"] == books.count()
    assert books.agg(F.sum("counts")).first()[0] == indexed.agg(F.sum("books_count")).first()[0]
    # Rerunning replaces the outputs rather than adding to them.
    assert _counts(jobs.review_graph_job(spark, where, out_dir=out)) == report


def test_training_data_job_resumes(spark, out):
    where = tables_dir("sf0.1")
    first = _counts(jobs.training_data_job(spark, where, out_dir=out))
    assert first["dense_reviews"] == first["indexed_and_binned_reviews"] == first["positive_negative_reviews"]
    assert first["user_positive_negative_explode"] == first["dataset_bin_split"]
    val = spark.read.parquet(f"{out}/validation")
    rest = spark.read.parquet(f"{out}/train_test")
    assert val.count() + rest.count() == first["dataset_bin_split"]
    # A rerun reuses the complete stages and reports the same counts.
    assert _counts(jobs.training_data_job(spark, where, out_dir=out)) == first


def test_domain_pair_export_reruns_one_pair(spark, out):
    where = tables_dir("sf0.01")
    report = jobs.domain_pair_export_job(spark, where, out_dir=out)
    rows = {(r.pair_id, r.output): r.rows for r in report.collect()}
    assert {p for p, _ in rows} == {1, 2, 3, 4, 5, 6}
    assert all(len([o for p, o in rows if p == pid]) == 8 for pid in range(1, 7))
    before = sorted(os.listdir(f"{out}/pair_id=3/output=common_customer_ids"))
    again = jobs.domain_pair_export_job(spark, where, out_dir=out, pair_ids=[1])
    assert {(r.pair_id, r.output): r.rows for r in again.collect()} == {k: v for k, v in rows.items() if k[0] == 1}
    assert sorted(os.listdir(f"{out}/pair_id=3/output=common_customer_ids")) == before


def test_stage_roundtrip_files(spark, out):
    where = tables_dir("sf0.01")
    for files in (1, 3):
        back = sinks.stage_roundtrip(spark, where, files=files, out_dir=out)
        parts = [f for f in os.listdir(out) if f.startswith("part-")]
        assert len(parts) == files
        src = spark.read.parquet(f"{where}/reviews.parquet")
        assert back.count() == src.count()
        assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_category_extract(spark, out):
    where = tables_dir("odd")
    got = sinks.category_extract_job(spark, where, "Music", out_dir=out)
    src = spark.read.parquet(f"{where}/reviews.parquet").where("product_category = 'Music'")
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0


def test_review_validation_writes_both_sides(spark, out):
    where = tables_dir("odd")
    bad = sinks.review_validation(spark, where, out_dir=out)
    valid = spark.read.parquet(f"{out}/valid")
    total = spark.read.parquet(f"{where}/reviews.parquet").count()
    assert bad.count() + valid.count() == total
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {
        "null_customer",
        "null_product",
        "bad_rating",
        "unknown_product",
    }


def test_missing_column_is_named(spark):
    df = spark.createDataFrame([("1", "a")], "customer_id string, product_id string")
    with pytest.raises(ValueError, match="star_rating"):
        domain_reviews(df, "Books")


def test_incomplete_stage_is_rebuilt(spark, out):
    where = tables_dir("sf0.1")
    first = _counts(jobs.training_data_job(spark, where, out_dir=out))
    marker = os.path.join(out, "positive_negative_reviews", "_SUCCESS")
    # Simulate a stop before the stage was committed: its marker is missing.
    os.remove(marker)
    assert _counts(jobs.training_data_job(spark, where, out_dir=out)) == first
    assert os.path.exists(marker)


def test_pair_folders_and_partitioned_edges(spark, out):
    where = tables_dir("sf0.01")
    jobs.cross_domain_cohort_job(spark, where, out_dir=out)
    folder = os.path.join(out, "source=Books", "target=Music")
    assert sorted(os.listdir(folder)) == sorted(
        ["common_customer_ids", "source_reviews", "target_reviews", "source_product_ids", "target_product_ids"]
    )
    edges_out = os.path.join(out, "edges")
    report = _counts(jobs.graph_edges_job(spark, where, out_dir=edges_out))
    product_edges = os.path.join(edges_out, "source=Books", "target=Music", "product_edges")
    assert {d for d in os.listdir(product_edges) if d.startswith("domain=")} == {"domain=Books", "domain=Music"}
    assert report["customer_edges"] <= report["customer_edges_source"] + report["customer_edges_target"]
