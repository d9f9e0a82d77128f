"""Aggregations, top-k, cubes, grouping sets and table profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First ``k`` rows by ``order``.  Spark keeps a k-row heap per task and
    merges the heaps, so nothing is fully sorted."""
    return df.orderBy(*order).limit(k)


def agg_cube(df: DataFrame, dims: list[str], measures: list[Column],
             grouping_name: str | None = "grouping") -> DataFrame:
    """Totals for every subset of ``dims`` in one pass; a rolled-up
    dimension shows null, and ``grouping_id`` tells subtotals apart."""
    aggs = list(measures)
    if grouping_name:
        aggs.append(F.grouping_id().cast("int").alias(grouping_name))
    return df.cube(*dims).agg(*aggs)


def union_all(frames: list[DataFrame], allow_missing: bool = True) -> DataFrame:
    """Stack frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), frames)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table as (table_name, rows)."""
    return union_all([df.agg(F.count(F.lit(1)).alias("rows"))
                        .select(F.lit(name).alias("table_name"), "rows")
                      for name, df in tables.items()])


def profile_columns(df: DataFrame) -> DataFrame:
    """Type, position and non-null count of every column, in one scan."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)])
    stack = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                               F.lit(f.dataType.simpleString()).alias("data_type"),
                               F.lit(i).alias("position"),
                               F.col(f"_c{i}").alias("non_null"))
                      for i, f in enumerate(fields)])
    return (counts.select(F.explode(stack).alias("c"), F.col("_rows").alias("rows"))
                  .select("c.column_name", "c.data_type", "c.position",
                          F.col("c.non_null").cast("bigint").alias("non_null"),
                          F.col("rows").cast("bigint").alias("rows")))


def group_share(df: DataFrame, key: str, base: Column, members: list | None = None,
                count_name: str = "n", share_name: str = "share") -> DataFrame:
    """Count of each group within a base population, and its share of the
    whole base.  The base total is a scalar subquery that Spark evaluates
    once, so no join is needed."""
    based = df.where(base)
    groups = based.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    if members is not None:
        groups = groups.where(F.col(key).isin(members))
    total = based.select(F.count(F.lit(1))).scalar()
    return groups.select(key, count_name, (F.col(count_name) / total).alias(share_name))
