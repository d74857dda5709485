"""Vectors spread over a graph, layer by layer, without weights of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recprep.sources.stages import materialize


def propagate(links: DataFrame, vectors: DataFrame, layers: int = 3) -> DataFrame:
    """``node, degree, vector``: the mean of each node's starting vector and its vectors after every layer.

    ``links`` has each undirected link as two rows ``node, other``; ``vectors``
    has ``node, vector``, one row per node and all of one length.  Linked nodes
    without a vector start from zeros; vectors of nodes without links are left
    out.  A layer sums the neighbours' vectors, each divided by the square root
    of the product of both degrees.  Sums are taken before the shuffle, so a
    node with very many neighbours costs its group one row per task.
    """
    some = vectors.select(F.size("vector").alias("n")).first()
    size = some.n if some else 0
    degrees = links.groupBy("node").agg(F.count(F.lit(1)).alias("degree"))
    start = F.coalesce("vector", F.array_repeat(F.lit(0.0), size))
    nodes = degrees.join(vectors, "node", "left").select("node", "degree", start.alias("vector"), start.alias("total"))
    for _ in range(layers):
        nodes = materialize(nodes)
        root = F.sqrt("degree")
        sent = nodes.select(F.col("node").alias("other"), F.transform("vector", lambda x: x / root).alias("sent"))
        summed = F.array(*[F.sum(F.col("sent")[i]) for i in range(size)]).cast("array<double>")
        received = links.join(sent, "other").groupBy("node").agg(summed.alias("sum"))
        layer = nodes.drop("vector").join(received, "node").withColumn("vector", F.transform("sum", lambda x: x / root))
        nodes = layer.select("node", "degree", "vector", F.zip_with("total", "vector", lambda a, b: a + b).alias("total"))
    return nodes.select("node", "degree", F.transform("total", lambda x: x / (layers + 1)).alias("vector"))
