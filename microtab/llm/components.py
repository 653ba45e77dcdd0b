"""Connected components of a graph given as pairs of numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microtab.session import ensure_checkpoint_dir


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest among them and the node itself."""
    least = edges.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("least", "node"))
    linked = edges.join(least, "node")
    if larger_only:
        linked = linked.filter(F.col("other") > F.col("node"))
    moved = linked.select(F.col("other").alias("node"), F.col("least").alias("other"))
    if not larger_only:
        moved = moved.union(least.select("node", "least"))
    return moved.filter("node != other").distinct()


def component_roots(pairs: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node in a pair.

    ``pairs`` has two columns of nodes; order, repeats and pairs of a node
    with itself do not matter, and no pairs give no rows.  Two steps take
    turns: the larger neighbours of every node move to its smallest neighbour,
    then the smaller ones do.  The number of links never grows, and long chains
    shorten by a factor each turn, until every node points at its root.  Each
    turn is stored in the shared checkpoint folder, so a lost executor costs no
    more than the turn at hand.
    """
    ensure_checkpoint_dir(pairs.sparkSession)
    a, b = pairs.columns
    links = (
        pairs.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).filter("node != other").distinct().checkpoint()
    )
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        both_ways = links.union(links.select("other", "node"))
        links = _towards_smallest(_towards_smallest(both_ways, True), False).checkpoint()
    roots = links.select("node", F.col("other").alias("root"))
    return roots.union(roots.select(F.col("root").alias("node"), "root").distinct())
