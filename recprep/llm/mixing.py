"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words.  A document of a source is
expected in the mix target / source words times: the whole part of that
number are certain copies, the fraction is the document's inclusion
probability for one more copy.  Who gets it is decided by Pareto order
sampling: each document draws a random number u, is ranked by the odds of u
divided by the odds of its inclusion probability, and documents are taken in
that order until the target is filled.

Only DataFrame expressions are used.  No source is ever sorted as a whole:
ranks are summed in fine slices first, and only the slice in which the target
is reached is ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recprep.sources.stages import materialize

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
SLICES = 4096


def words() -> Column:
    """Number of words of ``text``, 0 for null texts."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sized: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target``: the words each source gives to the mix.

    Sources weigh 1, 2, 3, 1, 2, 3, ... in code point order, null last, and
    share the number of all words.  No target exceeds ``max_repeats`` times
    the source's own words; what is cut off goes to the others by weight.
    The level at which the shares settle is found by ordering the sources by
    how early they reach their limit.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    sizes = sizes.withColumn("weight", (F.row_number().over(everything) - 1) % 3 + 1)
    sizes = sizes.withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
    sizes = sizes.withColumn("full_at", F.col("limit") / F.col("weight"))
    by_limit = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    cut_off = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    sizes = sizes.withColumn("level", (F.sum("source_size").over(whole) - cut_off) / weights)
    # The level rises while sources below it are cut off, and falls once others would be cut off too early.
    sizes = sizes.withColumn("settled", F.max("level").over(whole))
    target = F.least(F.col("limit"), F.col("settled") * F.col("weight"))
    return sizes.select("source", "source_size", target.alias("target"))


def pareto_rank(key: Column, inclusion: Column) -> Column:
    """Odds of a uniform draw from ``key`` over the inclusion odds, mapped from 0..infinity to 0..1."""
    u = (F.shiftrightunsigned(key, 11).cast("double") + 0.5) / F.lit(float(1 << 53))
    odds = (u / (1 - u)) / (inclusion / (1 - inclusion))
    return odds / (1 + odds)


def mix_copies(docs: DataFrame, max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` for every row of ``docs``.

    ``docs`` has ``doc_id, text, source``; other columns are ignored.  The
    size of a document is its number of words, 0 for null texts.  Documents
    are whole in the mix or not at all; the last document of a source is the
    one whose size is nearest to the words still missing, or none if leaving
    them missing is nearer.  Equal documents draw by id; repeated rows with
    equal ids draw alike and count each for itself.  Empty tables give no
    rows.
    """
    key = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = materialize(docs.select("doc_id", "source", words().alias("size"), key.alias("key")))
    targets = source_targets(sized, max_repeats)
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = materialize(
        targets.withColumn("certain", F.floor(share + F.lit(1e-12)))
        .withColumn("inclusion", F.greatest(share - F.col("certain"), F.lit(0.0)))
        .withColumn("missing", F.col("inclusion") * F.col("source_size"))
        .withColumnRenamed("source", "__source")
    )
    drawn = sized.join(targets, F.col("source").eqNullSafe(F.col("__source")), "left").drop("__source")
    rank = F.when(F.col("inclusion") > 0, pareto_rank(F.col("key"), F.col("inclusion"))).otherwise(F.lit(1.0))
    drawn = drawn.withColumn("rank", rank)
    drawn = drawn.withColumn("slice", F.least(F.floor(F.col("rank") * SLICES), F.lit(SLICES - 1)))
    # Words per slice of the order; a source has SLICES of them at most.
    running = Window.partitionBy("source").orderBy("slice")
    slices = drawn.groupBy("source", "slice").agg(F.sum("size").alias("words"), F.first("missing").alias("missing"))
    slices = slices.withColumn("before", F.sum("words").over(running) - F.col("words"))
    edge = slices.where((F.col("before") <= F.col("missing")) & (F.col("before") + F.col("words") > F.col("missing")))
    edge = materialize(edge.select(F.col("source").alias("__source"), F.col("slice").alias("edge"), F.col("before")))
    drawn = drawn.join(edge, F.col("source").eqNullSafe(F.col("__source")), "left").drop("__source")
    ordered = Window.partitionBy("source").orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    inner = drawn.where(F.col("slice") == F.col("edge")).withColumn("upto", F.col("before") + F.sum("size").over(ordered))
    inner = inner.where(F.col("upto") <= F.col("missing"))
    cut = materialize(inner.groupBy("source").agg(F.max("rank").alias("cut"), F.max("upto").alias("filled")))
    cut = cut.withColumnRenamed("source", "__source")
    drawn = drawn.join(cut, F.col("source").eqNullSafe(F.col("__source")), "left").drop("__source")
    taken = (F.col("inclusion") > 0) & (
        F.col("edge").isNull() | (F.col("slice") < F.col("edge")) | F.coalesce(F.col("rank") <= F.col("cut"), F.lit(False))
    )
    drawn = drawn.withColumn("taken", taken)
    # One more document per source closes the gap that whole documents leave.
    gap = F.col("missing") - F.coalesce(F.col("filled"), F.col("before"))
    off = F.abs(F.col("size") - gap)
    rest = drawn.where(~F.col("taken") & F.col("edge").isNotNull() & (F.col("size") > 0) & (off < gap))
    last = rest.groupBy("source").agg(F.min(F.struct(off.alias("off"), "rank", "doc_id", "size")).alias("last"))
    last = last.select(F.col("source").alias("__source"), "last.doc_id", "last.size")
    last = last.withColumnsRenamed({"doc_id": "__last", "size": "__size"})
    drawn = drawn.join(last, F.col("source").eqNullSafe(F.col("__source")), "left")
    more = F.col("taken") | F.coalesce((F.col("doc_id") == F.col("__last")) & (F.col("size") == F.col("__size")), F.lit(False))
    copies = (F.col("certain") + more.cast("int")).cast("int")
    return drawn.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(docs: DataFrame, max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``mix_copies`` takes it, with their own columns.

    Columns may have any name.  Of repeated rows with one id, source and size,
    each is taken alike.
    """
    key = ["doc_id", "source", "size"]
    copies = mix_copies(docs, max_repeats, seed).where("copies > 0").select(*key, "copies").distinct().alias("mix")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "source", words().alias("size")).alias("own")
    same = [F.col(f"own.{c}").eqNullSafe(F.col(f"mix.{c}")) for c in key]
    taken = rows.join(copies, same[0] & same[1] & same[2])
    taken = taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return taken.select(*[F.col(f"row.`{c}`") for c in docs.columns])


def source_mix(spark, folder: str) -> DataFrame:
    """The words that each document gives to the mix of all sources, repeats counted."""
    mixed = mix_copies(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
