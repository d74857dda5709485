"""Connected components by alternating star contraction.

The edge list itself is rewritten until it consists of stars.  Each round
runs two steps, both a grouped minimum and a join: every node first hangs its
larger neighbours on the smallest node it knows, then hangs its smaller
neighbours and itself on the smallest of them.  Both steps keep nodes
connected exactly as before and pull long paths together, so the number of
rounds follows the logarithm of the graph's diameter.  The loop ends when a
round leaves the edges as they were; there is no limit on rounds.

Each round's edges are saved to the shared checkpoint folder, cutting lineage
and bounding the work lost with an executor to one round.  Hubs are handled
by partial aggregation of ``min`` and by skew-aware joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recprep.sources.stages import materialize

# Bit layout of bipartite node ids: group, side, id.
ID_BITS = 44
SIDE_BIT = 1 << ID_BITS
GROUP_SHIFT = ID_BITS + 1


def _content(edges: DataFrame) -> tuple:
    """Row count and order-free hash of an edge list, to tell whether a round changed it."""
    hashed = F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), hashed).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest node of its closed neighbourhood."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = both.groupBy("src").agg(F.min("dst").alias("low")).select("src", F.least("src", "low").alias("low"))
    larger = both.where(F.col("dst") > F.col("src")).join(low, "src")
    return larger.select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them (``src > dst`` holds)."""
    low = edges.groupBy("src").agg(F.min("dst").alias("low"))
    others = edges.join(low, "src").where(F.col("dst") != F.col("low"))
    moved = others.select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.unionByName(low.select("src", F.col("low").alias("dst"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node id in each node's component.

    ``nodes`` has a ``node`` column (bigint-compatible); ``edges`` has
    ``src, dst`` and is treated as undirected.  Isolated nodes are their own
    component.
    """
    larger, smaller = F.greatest("src", "dst").cast("bigint"), F.least("src", "dst").cast("bigint")
    proper = edges.where(F.col("src") != F.col("dst"))
    stars = materialize(proper.select(larger.alias("src"), smaller.alias("dst")).distinct())
    before = _content(stars)
    while before[0]:
        stars = materialize(_small_star(_large_star(stars)))
        after = _content(stars)
        if after == before:
            break
        before = after
    nodes = nodes.select(F.col("node").cast("bigint").alias("node")).distinct()
    centres = stars.select(F.col("src").alias("node"), F.col("dst").alias("centre"))
    return nodes.join(centres, "node", "left").select("node", F.coalesce("centre", "node").alias("component"))


def bipartite_components(
    holdings: DataFrame,
    holder: str,
    item: str,
    label_side: str,
    group_col: str | None = None,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Components of the holder-item bipartite graph, labelled on one side.

    Two ``label_side`` nodes (``"item"`` or ``"holder"``) are connected in the
    projected graph (items sharing a holder, or holders sharing an item)
    exactly when they are connected in the bipartite graph, so components
    are computed on the bipartite edges - one edge per holding - instead of
    the quadratic projection.  ``holder`` and ``item`` are non-negative
    integers below 2**44.  With ``group_col``, one independent graph per
    value in ``groups`` is solved in the same rounds; the result then keeps
    ``group_col``.  Returns ``[group_col,] node, component`` for labelled
    nodes.
    """
    if label_side not in ("item", "holder"):
        raise ValueError("label_side must be 'item' or 'holder'")
    own_col, other_col = (item, holder) if label_side == "item" else (holder, item)
    base = F.lit(0).cast("bigint")
    if group_col is not None:
        code = F.lit(None).cast("bigint")
        for i, g in enumerate(groups):
            code = F.when(F.col(group_col) == F.lit(g), F.lit(i).cast("bigint")).otherwise(code)
        base = F.shiftleft(code, GROUP_SHIFT)
    own = base + F.col(own_col).cast("bigint")
    other = base + F.lit(SIDE_BIT).cast("bigint") + F.col(other_col).cast("bigint")
    edges = holdings.select(own.alias("src"), other.alias("dst"))
    nodes = holdings.select(own.alias("node")).unionByName(holdings.select(other.alias("node")))
    comp = connected_components(nodes, edges).where(
        F.col("node").bitwiseAND(F.lit(SIDE_BIT).cast("bigint")) == 0
    )
    low = F.lit(SIDE_BIT - 1).cast("bigint")
    out = comp.select(
        F.shiftright("node", GROUP_SHIFT).alias("__g"),
        F.col("node").bitwiseAND(low).alias("node"),
        F.col("component").bitwiseAND(low).alias("component"),
    )
    if group_col is None:
        return out.drop("__g")
    name = F.lit(None).cast("string")
    for i, g in enumerate(groups):
        name = F.when(F.col("__g") == F.lit(i), F.lit(g)).otherwise(name)
    return out.select(name.alias(group_col), "node", "component")
