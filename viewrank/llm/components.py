"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrank.llm.storage import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``u, v``) but each component's smallest.

    ``component`` is the smallest node that can be reached.  Two steps alternate until
    nothing changes: each node hands its smallest neighbour to its larger neighbours,
    then to its smaller ones.  Chains shorten by half or better each time, and the
    links never grow in number.  Minima are summed up before they are shuffled, so a
    node with very many links costs no task more than others.  Rounds are written to
    shared storage; only their row count and checksum reach the driver.
    """

    def towards(pairs: DataFrame) -> DataFrame:
        return stored(pairs.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())

    links = towards(links)
    before, now = None, _state(links)
    while now != before and now[0]:
        both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("low"))
        joined = larger.join(least, "u")
        links = towards(joined.select("u", F.col("low").alias("v")).union(joined.select("v", "low")))
        before, now = now, _state(links)
    return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
