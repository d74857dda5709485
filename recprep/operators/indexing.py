"""Gap-free dense indexes without funnelling rows through one task.

``row_number().over(Window.orderBy(id))`` gives the right numbers but moves
every row into a single partition.  Here ids are range-partitioned and
sorted inside each partition, every row records its partition and position,
and the result is saved to the checkpoint folder (range bounds are sampled,
so two evaluations could cut differently).  Per-partition sizes - one row
per partition - are summed into offsets and broadcast back.  Index 0 stays
free for embedding padding.

Ids sort as text by code point, nulls first: ``'10' < '100' < '9'``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recprep.sources.stages import materialize

_PART = "__part"
_POS = "__pos"


def index_ids(
    df: DataFrame,
    col: str,
    index_col: str | None = None,
    group_cols: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Append ``index_col`` (default ``<col>_index``), 1..n in ascending ``col`` order.

    ``col`` must be unique within each group of ``group_cols``; with groups,
    numbering restarts at 1 in each group.  The numbers do not depend on
    input order or partitioning.
    """
    index_col = index_col or f"{col}_index"
    spark = df.sparkSession
    if partitions is None:
        setting = spark.conf.get("spark.sql.shuffle.partitions")
        partitions = int(setting) if setting.isdigit() else spark.sparkContext.defaultParallelism
    order = [F.col(g).asc_nulls_first() for g in group_cols] + [F.col(col).asc_nulls_first()]
    ranged = (
        df.repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        # monotonically_increasing_id is (partition << 33) + position, taken in sorted order.
        .withColumn(
            _POS,
            F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("bigint"), 33),
        )
    )
    ranged = materialize(ranged)
    keys = [_PART, *group_cols]
    sizes = ranged.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"), F.min(_POS).alias("__first"))
    # One row per (partition, group): bounded by the partition count times the
    # groups a partition spans, so this window and broadcast stay tiny.
    before = Window.partitionBy(*group_cols).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *keys,
        "__first",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), keys)
        .withColumn(index_col, (F.col("__offset") + F.col(_POS) - F.col("__first") + 1).cast("int"))
        .drop(_PART, _POS, "__first", "__offset")
    )
