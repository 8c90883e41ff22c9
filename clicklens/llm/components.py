"""Connected components of a large graph of links between 64-bit numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.session import checkpointed


def _hook(links: DataFrame, to_all: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself.

    With ``to_all`` the neighbours above the node move (the node keeps its
    place in the star); without it the node and its neighbours below it move.
    """
    seen = links.union(links.select("low", "high")) if to_all else links
    lowest = seen.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("lowest"))
    if to_all:
        moved = seen.where("low > high").join(lowest, "high").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
    else:
        moved = seen.join(lowest, "high").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
        moved = moved.union(lowest.select("high", "lowest"))
    return moved.where("low < high").distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """Smallest node of the component of every linked node: ``node``, ``label``.

    ``links`` has two integer columns, in any order; links from a node to
    itself and repeated links are ignored.  Large-star and small-star steps
    alternate until nothing changes, which takes about log squared of the
    longest chain.  A node's neighbours are never gathered: each step takes a
    combining minimum and joins it back.  Every round is saved.
    """
    first, second = links.columns
    links = checkpointed(links.select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low"))
                         .where("low < high").distinct(), "links")
    state = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if seen == state:
            return links.select(F.col("high").alias("node"), F.col("low").alias("label")).union(
                links.select("low", "low").distinct())
        state = seen
        links = checkpointed(_hook(_hook(links, to_all=True), to_all=False), "links")
