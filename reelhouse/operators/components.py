"""Connected components of a graph held as an edge DataFrame.

The graph is contracted by alternating large-star and small-star steps.  In both,
every node finds the smallest node next to it; the large step then hangs the node's
larger neighbours on that minimum, the small step its smaller ones and itself.  Each
step keeps what is connected connected, and the steps go on until they change nothing:
then every node hangs directly on the smallest node of its component.  Long chains
shrink by a factor with each pair of steps, so their length needs no limit.

Edges and minima are stored in the session's shared folder between the steps.  A step
survives lost executors, and its join reads both sides through plain shuffles, so
adaptive execution can split the many edges of a hub.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import stored


def star_edges(groups: DataFrame, members: str) -> DataFrame:
    """Distinct edges linking every member of a group to the group's smallest member.

    A group of n members yields n - 1 edges (not n(n - 1)/2 pairs) and the same
    connectivity.  ``members`` is an array column of node ids.
    """
    ids = F.array_distinct(F.filter(F.col(members), lambda x: x.isNotNull()))
    star = groups.select(F.array_min(ids).alias("src"), F.explode(ids).alias("dst"))
    return star.where(F.col("src") != F.col("dst")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
    least = stored(both.groupBy("node").agg(F.min("parent").alias("least")), "components")
    larger = both.where(F.col("parent") > F.col("node")).join(least, "node")
    hung = larger.select(F.col("parent").alias("node"), F.least("node", "least").alias("parent")).distinct()
    return stored(hung, "components")


def _small_star(links: DataFrame) -> DataFrame:
    least = stored(links.groupBy("node").agg(F.min("parent").alias("least")), "components")
    others = links.join(least, "node").where(F.col("parent") != F.col("least"))
    moved = others.select(F.col("parent").alias("node"), F.col("least").alias("parent"))
    return stored(least.select("node", F.col("least").alias("parent")).unionByName(moved).distinct(), "components")


def _state(links: DataFrame) -> tuple:
    """A number of edges and a sum over their hashes that tell whether a step changed anything."""
    digest = F.sum(F.xxhash64("node", "parent").cast("decimal(20,0)"))
    return tuple(links.agg(F.count(F.lit(1)), digest).first())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) with component the smallest node id in each node's component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` (undirected).  Nulls,
    loops and repeated edges link nothing.  A node without edges is its own component.
    """
    links = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("parent")
    )
    links = stored(links.distinct(), "components")
    before, now = None, _state(links)
    while now != before and now[0]:
        links = _small_star(_large_star(links))
        before, now = now, _state(links)
    roots = links.select("node", F.col("parent").alias("component"))
    return (
        nodes.select("node").distinct().join(roots, "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
