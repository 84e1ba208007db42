"""Connected components of a graph that no single machine holds.

Alternating large-star and small-star steps (Kiveris et al., "Connected Components
in MapReduce and Beyond", 2014) turn every component into a star around its smallest
node. The edges stay in Spark, a node with very many neighbours is split over tasks,
and each step is written to the shared work folder, so lost executors cost one step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.texts import settled
from cardlens.operators.joins import split_left_join


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    """``a, b, low``: each edge with the smallest neighbour of ``a``."""
    lows = edges.groupBy("a").agg(F.min("b").alias("low"), F.count(F.lit(1)).alias("_rows"))
    return split_left_join(edges, lows, ["a"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    linked = _smallest_neighbours(both).where("b > a")
    return linked.select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    linked = _smallest_neighbours(edges)
    moved = linked.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(linked.select("a", F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node reachable, for every node that is not itself the smallest.

    ``edges`` has columns ``a`` and ``b`` of one sortable type. Loops, repeated edges
    and edges with a null end change nothing; a node without a row is a component of its own.
    """
    stars = settled(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while (now := stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != state:
        state = now
        if not now[0]:
            break
        large = settled(_large_star(stars))
        stars = settled(_small_star(large))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
