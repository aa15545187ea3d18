"""Connected components of links between long ids, as repeated joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.common import stored


def _lift_larger(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest of the node and all its neighbours."""
    both = links.select(F.col("low").alias("node"), F.col("high").alias("other")).union(links.select("high", "low"))
    smallest = both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("smallest"))
    return (links.join(smallest, F.col("low") == F.col("node"))
            .select(F.col("smallest").alias("low"), "high").distinct())


def _lift_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("smallest"))
    return (links.join(smallest, "high").where("low != smallest")
            .select(F.col("smallest").alias("low"), F.col("low").alias("high"))
            .union(smallest.select(F.col("smallest").alias("low"), "high")).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """`id, component` for every id in `links` (`low`, `high`); a component is named by its smallest id.

    Each round moves links to smaller ids until all point at their component's smallest. That takes about as many
    rounds as the logarithm of the longest chain. Every round is stored, and none gathers the neighbours of a node.
    Links from an id to itself and links with a null end are left out; no links give no rows.
    """
    links = stored(links.where("low != high").select(F.least("low", "high").alias("low"),
                                                     F.greatest("low", "high").alias("high")).distinct(), "links")
    before = None
    while True:
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(20,0)"))).first())
        if now == before or not now[0]:
            break
        before = now
        links = stored(_lift_smaller(_lift_larger(links)), "links")
    return (links.select(F.col("high").alias("id"), F.col("low").alias("component"))
            .union(links.select("low", "low").distinct()))
