"""Row identifiers and keep-one-row-per-key selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unique_id() -> Column:
    """A distinct non-negative integer per row, computed inside each task.

    Values are not consecutive; they encode the partition and the position in
    it, so no shuffle or single task is needed to assign them.
    """
    return F.monotonically_increasing_id()


def surrogate_key(df: DataFrame, order: list, name: str = "id", start: int = 1) -> DataFrame:
    """Consecutive integer key following ``order``, starting at ``start``.

    The frame is range-partitioned and sorted by ``order`` and checkpointed,
    so both passes below see identical partitions: one small aggregate counts
    the rows of each partition, and each row's key is its partition's offset
    plus its position in the partition.  No step gathers all rows in one task.
    """
    spark = df.sparkSession
    from lakestar.session import shared_root
    shared_root(spark)  # makes sure a checkpoint folder is set
    ordered = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_pos", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    w = Window.orderBy(F.col("_pid").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition: a window over it is a window over a few thousand rows at most
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return (ordered.join(F.broadcast(offsets), "_pid")
                   .withColumn(name, F.lit(start) + F.col("_offset") + F.col("_pos") - F.col("_first"))
                   .drop("_pid", "_pos", "_n", "_first", "_offset"))


def line_number(df: DataFrame, keys: list, order: list, name: str = "line") -> DataFrame:
    """Zero-based row number within each key, following ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w) - 1)


def latest_by_key(df: DataFrame, keys: list, order: list, values: list, latest: bool = True) -> DataFrame:
    """One row per key holding ``values`` from the row that is last (or first) by ``order``.

    Done as an aggregate of ``max_by``/``min_by`` over a struct, so Spark
    combines partially on the map side: a key holding a third of all rows
    is reduced inside each task before the shuffle instead of being sorted
    in one window partition.
    """
    pick = F.max_by if latest else F.min_by
    rank = F.struct(*[F.col(c) for c in order])
    packed = F.struct(*[F.col(c) for c in values])
    return (df.groupBy(*keys).agg(pick(packed, rank).alias("_v"))
              .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]))


def dedupe_by_key(df: DataFrame, keys: list, order: list | None = None, latest: bool = False) -> DataFrame:
    """Keep one row per key: any row when the key fixes the row, else the
    first (or last) by ``order``."""
    if not order:
        return df.dropDuplicates(keys)
    values = [c for c in df.columns if c not in keys]
    return latest_by_key(df, keys, order, values, latest=latest).select(*df.columns)
