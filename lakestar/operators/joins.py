"""Equi-joins along foreign keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_chain(base: DataFrame, steps: list[tuple[DataFrame, object, str]]) -> DataFrame:
    """Apply joins in order: each step is (table, condition or keys, how)."""
    return reduce(lambda acc, s: acc.join(s[0], s[1], s[2]), steps, base)


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join where missing keys match each other; keys appear once."""
    l, r = left.alias("_l"), right.alias("_r")
    cond = reduce(lambda a, b: a & b, [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys])
    rest = [F.col(f"_r.{c}") for c in right.columns if c not in keys]
    return l.join(r, cond, how).select(*[F.col(f"_l.{c}") for c in left.columns], *rest)


def lookup_first(events: DataFrame, catalog: DataFrame, event_keys: list[str],
                 catalog_keys: list[str], pick: str, values: list[str]) -> DataFrame:
    """Look each event up in a catalogue and take one match: the catalogue
    row with the smallest ``pick`` among those equal on the keys.  A miss
    gives nulls.  The catalogue is reduced to one row per key first, so
    duplicate catalogue rows never multiply events."""
    one = (catalog.groupBy(*catalog_keys)
                  .agg(F.min_by(F.struct(*[F.col(v) for v in values]), F.col(pick)).alias("_m")))
    cond = reduce(lambda a, b: a & b,
                  [events[e] == one[c] for e, c in zip(event_keys, catalog_keys)])
    return (events.join(one, cond, "left")
                  .select(*[events[c] for c in events.columns],
                          *[F.col(f"_m.{v}").alias(v) for v in values]))


def match_audit(events: DataFrame, catalog: DataFrame, event_keys: list[str],
                catalog_keys: list[str]) -> DataFrame:
    """How many distinct event keys, and events, the catalogue contains.

    One row: played_pairs, matched_pairs, plays, matched_plays.  Events are
    first counted per key, so the join handles one row per key.
    """
    per_key = events.groupBy(*event_keys).agg(F.count(F.lit(1)).alias("_n"))
    found = catalog.select(*[F.col(c).alias(e) for e, c in zip(event_keys, catalog_keys)]).distinct()
    found = found.withColumn("_found", F.lit(True))
    joined = per_key.join(found, event_keys, "left")
    hit = F.col("_found").isNotNull()
    return joined.agg(
        F.count(F.lit(1)).alias("played_pairs"),
        F.count_if(hit).alias("matched_pairs"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("plays"),
        F.coalesce(F.sum(F.when(hit, F.col("_n"))), F.lit(0)).cast("bigint").alias("matched_plays"),
    )
