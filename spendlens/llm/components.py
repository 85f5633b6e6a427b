"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.session import checkpoint, checkpoint_root

# Links are read in parts of about so many, and in a few parts at least.
PART_LINKS, FEWEST_PARTS = 100_000, 8


def connected_components(links: DataFrame) -> DataFrame:
    """The columns node and component (its smallest reachable node) for every node of ``links`` (a, b).

    Each round first ties every node's larger neighbours to its smallest neighbour, then its smaller ones,
    until each component is a star around its smallest node. Only minima are taken of a node's neighbours,
    so that a node with very many needs no more memory than others. Rounds are written to the shared
    checkpoint folder, and their number grows with the logarithm of the longest chain. Links of a node to
    itself and links with a missing end are ignored.
    """
    checkpoint_root(links.sparkSession)
    links = checkpoint(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())) != before:
        before = now
        links = links.coalesce(FEWEST_PARTS + now[0] // PART_LINKS)  # later rounds have few links in as many files
        # Larger neighbours to the smallest one.
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Smaller neighbours, and the node itself, to the smallest one.
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        down = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        links = checkpoint(down.union(least).distinct())
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(links.select("b", "b").distinct())
