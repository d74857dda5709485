"""Connected components against a union-find over the same edges."""

from __future__ import annotations

from pyspark.sql import functions as F

from recprep.operators import components
from recprep.operators.components import connected_components
from recprep.plans import graphs
from tests.conftest import tables_dir


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_chain_and_isolated(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (103, 102)]
    nodes = list(range(1, 61)) + [100, 101, 102, 103, 200]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"),
        spark.createDataFrame(edges, "src long, dst long"),
    )
    assert {r.node: r.component for r in got.collect()} == union_find(nodes, edges)


def test_long_path_with_interleaved_ids_takes_few_rounds(spark, monkeypatch):
    order = list(range(1, 1001, 2)) + list(range(1000, 0, -2))
    edges = list(zip(order, order[1:], strict=False))
    saves = []
    save = components.materialize
    monkeypatch.setattr(components, "materialize", lambda df: saves.append(1) or save(df))
    got = connected_components(
        spark.createDataFrame([(n,) for n in order], "node long"),
        spark.createDataFrame(edges, "src long, dst long"),
    )
    assert {r.node: r.component for r in got.collect()} == dict.fromkeys(order, 1)
    assert len(saves) - 1 < 20


def test_item_graph_components(spark):
    where = tables_dir("sf0.01")
    comps = graphs.item_graph_components(spark, where)
    g = graphs.item_graph(spark, where)
    for cat in ("Books", "Music"):
        rows = g.where(F.col("product_category") == cat).collect()
        nodes = [r.node for r in rows]
        edges = [(r.node, n) for r in rows for n in r.neighbors]
        got = {r.node: r.component for r in comps.where(F.col("product_category") == cat).collect()}
        assert got == union_find(nodes, edges)


def test_customer_graph_components(spark):
    where = tables_dir("sf0.01")
    comps = {r.customer_id_index: r.component for r in graphs.customer_graph_components(spark, where).collect()}
    users = [r.customer_id_index for r in graphs.common_users_frame(spark, where).collect()]
    edges = [(r.src, r.dst) for r in graphs.combined_customer_edges(spark, where).collect()]
    assert comps == union_find(users, edges)
