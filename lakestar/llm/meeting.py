"""Links between rows that meet under one key, without comparing all pairs of a large group.

``entries`` has columns key, node and whatever the condition needs; members, the
number of a key's rows, is counted if it is missing.  Where a key has few members,
all are compared at once.  Members of others are first compared with a few leaders,
and those that this leaves apart with a few others.  Once links have connected most
of a group, only members that are still apart are all compared, so no connection is
lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.llm.components import connected_components
from lakestar.llm.tables import stored

#: Up to so many members of a key are all compared at once.
FEW = 8
#: Members of a key with which all others are compared first.
LEADERS = 4
#: How often new leaders are chosen before all pairs that are left are compared.
TURNS = 2


def connecting_links(entries: DataFrame, condition: Column, compare: Callable[[DataFrame], DataFrame], leaders: int = LEADERS) -> DataFrame:
    """Links (a, b) that connect all nodes which any links between members of a key connect.

    ``condition`` on entries a and b holds for all that may link; ``compare`` takes
    pairs (a, b), a < b, and returns those that do.
    """
    if "members" not in entries.columns:
        entries = entries.join(entries.groupBy("key").agg(F.count("*").alias("members")), "key")
    few, entries = entries.where(F.col("members") <= FEW), stored(entries.where(F.col("members") > FEW), "open-entries")
    tried = _pairs(few, few, F.col("a.node") < F.col("b.node"), condition)
    tried = tried.union(_pairs(entries, _leaders(entries, leaders, 0), F.col("a.node") != F.col("b.node"), condition))
    tried = stored(tried.distinct(), "tried-pairs")
    links = stored(compare(tried), "links")
    for turn in range(1, TURNS + 1):
        apart = stored(open_entries(entries, connected_components(links)), "open-entries")
        if turn < TURNS:
            pairs = _pairs(apart, _leaders(apart, LEADERS, turn), F.col("a.component") != F.col("b.component"), condition)
        else:
            pairs = _pairs(apart, apart, F.col("a.component") < F.col("b.component"), condition)
        pairs = stored(pairs.join(tried, ["a", "b"], "left_anti"), "tried-pairs")
        tried, links = tried.union(pairs), links.union(stored(compare(pairs), "links"))
    return links


def open_entries(entries: DataFrame, components: DataFrame) -> DataFrame:
    """The entries, with their component, of keys that still hold several components."""
    known = entries.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = known.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    return known.join(mixed, "key")


def _leaders(entries: DataFrame, count: int, turn: int) -> DataFrame:
    row = F.struct(*[c for c in entries.columns if c != "key"])
    names = [f"leader_{i}" for i in range(count)]
    chosen = entries.groupBy("key").agg(*[F.min_by(row, F.xxhash64("node", F.lit(turn * LEADERS + i))).alias(n) for i, n in enumerate(names)])
    return chosen.select("key", F.explode(F.array_distinct(F.array(*names))).alias("leader")).select("key", "leader.*")


def _pairs(left: DataFrame, right: DataFrame, differ: Column, condition: Column) -> DataFrame:
    return (left.alias("a").join(right.alias("b"), (F.col("a.key") == F.col("b.key")) & differ & condition)
            .select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct())
