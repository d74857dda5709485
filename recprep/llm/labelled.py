"""Bounded samples of labelled documents for fitting classifiers on the Spark driver."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PER_LABEL = 3000


def id_fold(doc_id: str, folds: int) -> Column:
    """Fold of a document by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, per_label: int = PER_LABEL) -> pd.DataFrame:
    """``text, label`` of up to ``per_label`` documents of either label, as a pandas frame.

    Only label rows for which ``learn`` holds are used; they are picked by a
    hash of their id, so the sample is the same at every run.  The picked ids
    are few whatever the size of the corpus, and are broadcast to the scan of
    the documents.
    """
    known = labels.where(learn & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    known = known.dropDuplicates(["doc_id"]).withColumn("order", F.xxhash64("doc_id"))
    picked = [known.where(F.col("label") == v).orderBy("order", "doc_id").limit(per_label) for v in (0, 1)]
    chosen = picked[0].unionByName(picked[1]).select("doc_id", "label")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").toPandas().sort_values("doc_id", ignore_index=True)
