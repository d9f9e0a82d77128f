"""History of each listener's subscription level, one row per unbroken period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestar.functions import epoch_ms_to_timestamp
from lakestar.plans.listening.common import plays, user_id
from lakestar.tables import read_table

HOUR_MS = 3_600_000


def _numbered_runs(rows: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Number the runs of neighbouring rows of one level within ``keys`` from 1."""
    ordered = Window.partitionBy(*keys).orderBy(*order)
    changed: Column = ~F.col("level").eqNullSafe(F.lag("level").over(ordered)) | (F.row_number().over(ordered) == 1)
    return rows.withColumn("_new", changed.cast("int")).withColumn(name, F.sum("_new").over(ordered).cast("int")).drop("_new")


def level_runs(log: DataFrame) -> DataFrame:
    """Events of users with the hour and the run of one level within it that they belong to."""
    events = (log.select(user_id().alias("user_id"), "ts", "sessionId", "itemInSession", "level", "page").distinct()
              .where("user_id is not null").withColumn("hour", F.floor(F.col("ts") / HOUR_MS)))
    return _numbered_runs(events, ["user_id", "hour"], ["ts", "sessionId", "itemInSession"], "run")


def run_periods(runs: DataFrame) -> DataFrame:
    """The period that each run of ``level_runs`` is part of: one row per user, hour and run."""
    runs = runs.groupBy("user_id", "hour", "run", "level").agg(F.min("ts").alias("ts"), F.count_if(F.col("page") == "NextSong").alias("plays"))
    return _numbered_runs(runs, ["user_id"], ["hour", "run"], "period")


def level_periods(runs: DataFrame) -> DataFrame:
    """Periods of each user, in time order, with the plays in them, from ``run_periods``.

    One user can hold a large share of the log.  So runs of one level are first
    found within single hours; only those runs, few to an hour, are then put in
    order per user and joined where the level stays.
    """
    periods = runs.groupBy("user_id", "period", "level").agg(F.min("ts").alias("ts"), F.sum("plays").alias("plays"))
    following = F.lead("ts").over(Window.partitionBy("user_id").orderBy("period"))
    return periods.withColumn("next", following).select(
        "user_id", "period", "level", epoch_ms_to_timestamp("ts").alias("valid_from"), epoch_ms_to_timestamp("next").alias("valid_to"), "plays")


def plays_in_periods(log: DataFrame) -> DataFrame:
    """Each play with the subscription period that held when it began.

    A play finds its period through its hour and run, by equality: no task goes
    through all plays of a user, and none compares a play with several periods.
    """
    runs = level_runs(log)
    numbered = run_periods(runs)
    periods = level_periods(numbered).drop("plays")
    found = (runs.where("page = 'NextSong'").select("sessionId", "itemInSession", "user_id", "hour", "run")
             .join(numbered.select("user_id", "hour", "run", "period"), ["user_id", "hour", "run"]).drop("hour", "run")
             .join(periods, ["user_id", "period"]))
    all_plays = plays(log).select("sessionId", "itemInSession", "ts").distinct()
    full_days = F.floor((F.unix_millis("start_time") - F.unix_millis("valid_from")) / (24 * HOUR_MS)).cast("int")
    return (all_plays.withColumn("start_time", epoch_ms_to_timestamp("ts")).join(found, ["sessionId", "itemInSession"], "left")
            .select(F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"), "start_time", "user_id", "period",
                    "level", F.col("valid_from").alias("period_start"), F.col("valid_to").alias("period_end"), full_days.alias("days_in_period")))


def user_level_history(spark, root):
    return level_periods(run_periods(level_runs(read_table(spark, root, "listen_log"))))


def plays_with_level_period(spark, root):
    return plays_in_periods(read_table(spark, root, "listen_log"))


USER_LEVEL_HISTORY = """
WITH e AS (
  SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS user_id, ts, sessionId, itemInSession, level, page
  FROM listen_log WHERE TRY_CAST(userId AS INTEGER) IS NOT NULL),
s AS (SELECT *, level IS DISTINCT FROM lag(level) OVER w OR row_number() OVER w = 1 AS fresh
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession)),
p AS (SELECT *, CAST(sum(CAST(fresh AS INTEGER)) OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession)
                     AS INTEGER) AS period FROM s),
g AS (SELECT user_id, period, min(level) AS level, min(ts) AS ms, count(*) FILTER (WHERE page = 'NextSong') AS plays
      FROM p GROUP BY 1, 2)
SELECT user_id, period, level, epoch_ms(ms) AS valid_from,
       epoch_ms(lead(ms) OVER (PARTITION BY user_id ORDER BY period)) AS valid_to, plays FROM g
"""

PLAYS_WITH_LEVEL_PERIOD = """
WITH e AS (SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS user_id, ts, sessionId, itemInSession, level, page FROM listen_log),
s AS (SELECT *, level IS DISTINCT FROM lag(level) OVER w OR row_number() OVER w = 1 AS fresh
      FROM e WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession)),
p AS (SELECT *, CAST(sum(CAST(fresh AS INTEGER)) OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession) AS INTEGER) AS period FROM s),
g AS (SELECT user_id, period, min(ts) AS ms FROM p GROUP BY 1, 2),
h AS (SELECT *, lead(ms) OVER (PARTITION BY user_id ORDER BY period) AS next FROM g)
SELECT e.sessionId AS session_id, e.itemInSession AS item_in_session, epoch_ms(e.ts) AS start_time, e.user_id, h.period, p.level,
       epoch_ms(h.ms) AS period_start, epoch_ms(h.next) AS period_end, CAST((e.ts - h.ms) // 86400000 AS INTEGER) AS days_in_period
FROM e LEFT JOIN p USING (sessionId, itemInSession) LEFT JOIN h ON h.user_id = p.user_id AND h.period = p.period
WHERE e.page = 'NextSong'
"""
