"""Connected components of a graph held as an edge DataFrame of (src, dst) pairs.

``star_components`` alternates the large-star and small-star steps, so the
number of rounds grows with the logarithm of the component size rather than
with its diameter.  Each step is a ``min`` aggregate per node plus a join: the edges of a
hub node are combined map-side for the aggregate, and adaptive skew-join
handling splits them over several tasks in the join.  Every round's edges are
checkpointed to the shared checkpoint folder, which keeps the plan short and
lets a lost executor recover from the last round.

Every shuffle writes files for each task before it, however few edges there are.
So a round has as few shuffles as it can, no round only confirms the last, and
the number of tasks between shuffles follows the number of edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A round has a task for so many edges, or the session's number of shuffle partitions if that is less.
EDGES_PER_TASK = 100_000


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller of two nodes, or from a node to itself."""
    return edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()


def _smallest(edges: DataFrame, node: str, neighbour: str, tasks: int) -> DataFrame:
    """Smallest neighbour (``_m``) of every node.

    The rebalance makes the join that follows shuffle both of its sides, which
    is what lets adaptive execution split the edges of a hub.
    """
    return edges.groupBy(node).agg(F.min(neighbour).alias("_m")).coalesce(tasks).hint("rebalance")


def _large_star(edges: DataFrame, tasks: int) -> DataFrame:
    """Link every neighbour larger than a node to the smallest node of that node's closed neighbourhood."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    mins = _smallest(both, "src", "dst", tasks).withColumnRenamed("src", "dst")
    return edges.join(mins, "dst").select("src", F.least("dst", "_m").alias("dst")).coalesce(tasks)


def _small_star(edges: DataFrame, tasks: int) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    mins = _smallest(edges, "src", "dst", tasks)
    linked = edges.join(mins, "src").select(F.col("dst").alias("src"), F.col("_m").alias("dst")).where(F.col("src") != F.col("dst"))
    return linked.unionByName(mins.select("src", F.col("_m").alias("dst"))).coalesce(tasks).distinct().coalesce(tasks)


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has either one edge down, or only edges that lead to it."""
    ends = edges.select(F.col("src").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up"))
    ends = ends.unionByName(edges.select(F.col("dst").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up")))
    return ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")).where("down + up > 1").isEmpty()


def star_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``: the smallest node of its connected component.

    Alternates large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) until every node but the
    smallest of a component points straight at that one; the rounds grow with
    the logarithm of the component size, not with its diameter.  Nodes whose
    only edge leads to themselves are their own component.  ``edges`` is read
    once, and each round's edges are checkpointed to the shared checkpoint folder.
    """
    stored = _downward(edges).checkpoint()
    tasks = 1 + stored.count() // EDGES_PER_TASK
    stored = stored.coalesce(tasks)
    alone = stored.where(F.col("src") == F.col("dst")).select(F.col("src").alias("node"), F.col("dst").alias("component"))
    current = stored.where(F.col("src") != F.col("dst"))
    while not _are_stars(current):
        current = _small_star(_large_star(current, tasks), tasks).checkpoint()
    members = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    roots = current.select(F.col("dst").alias("node"), F.col("dst").alias("component"))
    return members.unionByName(roots).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))
