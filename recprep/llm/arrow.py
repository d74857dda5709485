"""Small helpers around Arrow batches in Spark tasks."""

from __future__ import annotations

import gc
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SLICE_BYTES = 8 << 20


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that one slice holds about eight megabytes, one row at least."""
    rows = max(1, int(batch.num_rows * SLICE_BYTES / max(batch.nbytes, 1)))
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def map_slices(df: DataFrame, work: Callable[..., dict], schema: StructType | str, setup: Callable | None = None) -> DataFrame:
    """``df.mapInArrow`` with ``work`` called on slices of bounded size; it returns the output columns.

    With ``setup``, each task calls it once and hands its result to every call
    of ``work``.  Python workers live on from task to task, so the task drops
    that result at its end and gives the memory back.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            if setup and not held:
                held.append(setup())
            for part in slices(batch):
                yield pa.RecordBatch.from_pydict(work(part, *held))
        if held:
            held.clear()
            gc.collect()
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def tables(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(folder: str | None, name: str) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
