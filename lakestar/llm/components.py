"""Distributed union-find over a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node; component is the smallest node reachable.

    ``links`` has columns a and b; direction, repeats, nulls and self-links do
    not matter.  Each pass points every neighbour at the smallest one it knows
    of (a large star, then a small star) until the links form one star per
    component.  A hub with many links is pre-aggregated by ``min`` and only
    met in joins that Spark can split.
    """
    stars = stored(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                   .distinct(), "components")
    before = None
    while (now := _mark(stars)) != before:
        before = now
        stars = stored(_small_star(_large_star(stars)), "components")
    return (stars.select("node", F.col("root").alias("component"))
            .union(stars.select("root", "root").distinct()))


def _mark(stars: DataFrame) -> tuple:
    row = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
    return tuple(row)


def _large_star(stars: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = stars.union(stars.select("root", "node"))
    smallest = both.groupBy("node").agg(F.min("root").alias("low"))
    return (both.withColumnRenamed("root", "other").join(smallest, "node").where("other > node")
            .select(F.col("other").alias("node"), F.least("node", "low").alias("root")).distinct())


def _small_star(stars: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = stars.groupBy("node").agg(F.min("root").alias("low"))
    return (stars.join(smallest, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
            .union(smallest)).distinct()
