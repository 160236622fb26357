"""Connected components on graph shapes that stress the algorithm, against union-find."""

from __future__ import annotations

from pathlib import Path

from salesmart.operators.graph import star_components


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: min(m for m in parent if find(m) == find(n)) for n in parent}


def test_chain_hub_and_cycles(spark):
    chain = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(300)]  # diameter 300
    hub = [("h0000", f"s{i:04d}") for i in range(200)]  # one node with 200 edges
    cycle = [("c0", "c1"), ("c1", "c2"), ("c2", "c0"), ("c2", "c2")]  # a cycle and a self-loop
    bridge = [("s0199", "x0000"), ("x0000", "n0150")]  # joins hub and chain
    edges = chain + hub + cycle + bridge
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in star_components(df).collect()}
    assert got == _union_find([(a, b) for a, b in edges])


def test_stars_need_no_round(spark):
    """Edges that already point at the smallest node of each component are stored once, and no round follows."""
    stored = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = len(list(stored.iterdir()))
    got = star_components(spark.createDataFrame([(i, i % 3) for i in range(60)], "src long, dst long"))
    assert {r["node"]: r["component"] for r in got.collect()} == {i: i % 3 for i in range(60)}
    assert len(list(stored.iterdir())) == before + 1


def test_few_edges_take_few_tasks(spark):
    """A round's tasks follow its edges, not the session's partitions; each task would write files of its own."""
    stored = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(stored.iterdir())
    kept = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r["node"]: r["component"] for r in star_components(spark.range(40).selectExpr("id AS src", "id + 1 AS dst")).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", kept)
    assert got == dict.fromkeys(range(41), 0)
    rounds = sorted(set(stored.iterdir()) - before, key=lambda x: int(x.name.removeprefix("rdd-")))[1:]
    assert rounds and all(len(list(x.glob("part-*"))) == 1 for x in rounds)
