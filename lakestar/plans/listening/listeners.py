"""Distinct listeners over any span of days, from one stored summary per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.operators.loads import TableStore
from lakestar.plans.listening.common import plays, user_id, utc
from lakestar.session import run_folder
from lakestar.tables import read_table

#: A sketch has 2^16 slots: a standard error of 0.4% for any number of listeners, in at most 64 KB a day.
SKETCH_BITS = 16
TABLE = "daily_listeners"


def daily_listeners(log: DataFrame) -> DataFrame:
    """(day, listeners): a mergeable sketch of the users with a play on each UTC day."""
    users = plays(log).select(F.to_date(utc("ts")).alias("day"), user_id().alias("user_id")).where("user_id is not null")
    return users.groupBy("day").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("listeners"))


def store_days(store: TableStore, log: DataFrame) -> DataFrame:
    """Add the days of ``log`` to the stored summaries, or replace them; other days aren't counted again."""
    return store.upsert(TABLE, daily_listeners(log), ["day"], new_is_unique=True)


def _estimate(sketches: Column) -> Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketches)).cast("double"), F.lit(0.0))


def listeners_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row: about how many different users had a play from ``first`` to ``last``."""
    return summaries.where(F.col("day").between(first, last)).agg(_estimate(F.col("listeners")).alias("listeners"))


def listeners_up_to_each_day(summaries: DataFrame, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """For every day from the first to the last, the listeners of the spans of days that end with it.

    Each summary goes to the days whose longest span covers it.
    """
    ends = summaries.agg(F.min("day").alias("low"), F.max("day").alias("high")).where("low is not null")
    days = ends.select(F.explode(F.sequence("low", "high")).alias("day"))
    offset = F.posexplode(F.sequence("day", F.date_add("day", max(spans) - 1))).alias("age", "day")
    covered = summaries.select("listeners", offset)
    counts = [_estimate(F.when(F.col("age") < span, F.col("listeners"))).alias(f"listeners_{span}d") for span in spans]
    return days.join(covered, "day", "left").groupBy("day").agg(*counts)


def active_listeners_by_span(spark, root):
    store = TableStore(spark, run_folder(spark, "daily_listeners"))
    return listeners_up_to_each_day(store_days(store, read_table(spark, root, "listen_log")))


# Exact counts; the query's estimates lie within 2% of them.
ACTIVE_LISTENERS_BY_SPAN = """
WITH p AS (
  SELECT DISTINCT CAST(epoch_ms(ts) AS DATE) AS day, TRY_CAST(userId AS INTEGER) AS u FROM listen_log
  WHERE page = 'NextSong' AND TRY_CAST(userId AS INTEGER) IS NOT NULL),
d AS (SELECT CAST(unnest(range(min(day), max(day) + 1, INTERVAL 1 DAY)) AS DATE) AS day FROM p)
SELECT d.day, CAST(count(DISTINCT u) FILTER (WHERE p.day = d.day) AS DOUBLE) AS listeners_1d,
       CAST(count(DISTINCT u) FILTER (WHERE p.day > d.day - 7) AS DOUBLE) AS listeners_7d, CAST(count(DISTINCT u) AS DOUBLE) AS listeners_30d
FROM d JOIN p ON p.day BETWEEN d.day - 29 AND d.day GROUP BY d.day
"""
