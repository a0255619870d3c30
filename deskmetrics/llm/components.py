"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.storage import use_shared_checkpoints

def _stars(near: DataFrame, include_self: bool) -> DataFrame:
    """Links ``u -> v`` regrouped so that each ``v`` hangs below ``u``'s smallest neighbour."""
    low = near.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
    out = near.join(low, "u")
    moved = out.where("v > u" if not include_self else "v <> low").select(F.col("v").alias("a"), F.col("low").alias("b"))
    if include_self:
        moved = moved.union(low.where("u <> low").select("u", "low"))
    return moved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns ``node``, ``root``.

    ``links`` has two columns of integer ids, in any order, repeats allowed;
    rows with a null are ignored.  The links are rewired by alternating
    large-star and small-star steps until every component is a star around
    its smallest node, which takes a few passes even for long chains.  A
    node's links are never gathered: each pass takes a minimum per node,
    which is combined before the shuffle, and joins it back.
    """
    use_shared_checkpoints(links.sparkSession)
    a, b = links.columns
    edges = (links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
             .distinct().checkpoint())
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or found[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b")).distinct()
        state = found
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
        large = _stars(both, include_self=False).distinct()
        down = large.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        edges = _stars(down, include_self=True).distinct().checkpoint()
