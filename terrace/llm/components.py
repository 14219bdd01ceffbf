"""Connected components of a link table, by alternating star contractions.

Each round points every node's larger neighbours at the smallest node it
knows (large star), then does the same for its smaller neighbours (small
star). The links shrink to one star per component in a number of rounds that
grows with the logarithm of the largest component, whatever its shape. No
node's neighbours are ever gathered: a round is two grouped minimums, each
joined back to the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node; ``component`` is its smallest node.

    ``links`` has two bigint columns, one row per link in either direction.
    Nulls and self-links are ignored; repeated links are harmless; an empty
    table gives an empty result. A component's smallest node is listed too.
    """
    a, b = links.columns
    one_way = links.dropna().select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    stars = one_way.where("u > v").distinct().checkpoint()
    before = None
    while (now := _signature(stars)) != before:
        before = now
        stars = _contract(stars)
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        stars.select("v", "v").distinct()
    )


def _signature(stars: DataFrame) -> tuple:
    """Changes whenever the links change."""
    digest = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return tuple(stars.agg(F.count(F.lit(1)), digest).first())


def _contract(stars: DataFrame) -> DataFrame:
    """One large-star and one small-star pass over links ``u > v``.

    The minimums are pinned before they are joined back, so both sides of the
    join are plain shuffles and adaptive execution can split a hub's links.
    """
    both = stars.union(stars.select("v", "u"))
    lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")).checkpoint()
    large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    large = large.distinct().checkpoint()
    lowest = large.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
    small = large.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return small.union(lowest).distinct().checkpoint()
