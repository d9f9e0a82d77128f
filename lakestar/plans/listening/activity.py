"""What listeners do over time: visits, reactions to songs, and how many plays run at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestar.functions import epoch_ms_to_timestamp
from lakestar.plans.listening.common import PLAY_KEY, PLAY_PAGE, plays, user_id
from lakestar.tables import read_table

HOUR_MS = 3_600_000
REACTIONS = {"Thumbs Up": "thumbs_up", "Thumbs Down": "thumbs_down", "Add to Playlist": "playlist_adds"}


def visits(log: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Visits of each user: runs of events without a pause longer than ``pause_minutes``.

    One user can hold a large share of the log, and a visit can last for days.
    Events are therefore put in order within single hours only; what remains of an
    hour, one row per run, is then joined to visits per user.
    """
    pause = pause_minutes * 60_000
    events = (log.select(user_id().alias("user_id"), "ts", *PLAY_KEY, "page").where("user_id is not null").dropDuplicates(PLAY_KEY)
              .withColumn("hour", F.floor(F.col("ts") / HOUR_MS)))
    in_hour = Window.partitionBy("user_id", "hour").orderBy("ts")
    events = events.withColumn("apart", F.coalesce(F.col("ts") - F.lag("ts").over(in_hour) > pause, F.lit(False)).cast("int"))
    pieces = (events.withColumn("run", F.sum("apart").over(in_hour)).groupBy("user_id", "hour", "run", "sessionId")
              .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("events"), F.count_if(F.col("page") == PLAY_PAGE).alias("plays")))
    runs = pieces.groupBy("user_id", "hour", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    by_user = Window.partitionBy("user_id").orderBy("hour", "run")
    starts = F.coalesce(F.col("first") - F.lag("last").over(by_user) > pause, F.lit(False)).cast("int")
    numbered = runs.withColumn("apart", starts).select("user_id", "hour", "run", F.sum("apart").over(by_user).alias("visit"))
    return (pieces.join(numbered, ["user_id", "hour", "run"]).groupBy("user_id", "visit")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"), F.sum("plays").alias("plays"),
                 F.count_distinct("sessionId").alias("sessions"))
            .select("user_id", epoch_ms_to_timestamp("first").alias("visit_start"), epoch_ms_to_timestamp("last").alias("visit_end"),
                    "events", "plays", "sessions"))


def reactions(log: DataFrame) -> DataFrame:
    """Plays, thumbs and playlist additions per song and artist.

    A reaction names no song; it belongs to the latest play before it in its session.
    """
    rows = log.where(F.col("page").isin(PLAY_PAGE, *REACTIONS)).select(*PLAY_KEY, "page", "song", "artist").dropDuplicates(PLAY_KEY)
    before = Window.partitionBy("sessionId").orderBy("itemInSession")
    playing = F.last(F.when(F.col("page") == PLAY_PAGE, F.struct("song", "artist")), ignorenulls=True).over(before)
    return (rows.select("page", playing.alias("on")).where("on.song is not null and on.artist is not null")
            .groupBy("on.song", "on.artist")
            .agg(*[F.count_if(F.col("page") == page).alias(name) for page, name in {PLAY_PAGE: "plays", **REACTIONS}.items()]))


def peak_plays(log: DataFrame) -> DataFrame:
    """The most plays running at one instant of each hour, and the first such instant.

    Starts and ends are added up by instant, then by hour.  A running sum over the
    hours, of which there are few, tells how many plays each begins with; the
    instants of different hours are then worked through side by side.
    """
    length = F.floor(F.when(~F.isnan("length"), F.col("length"))).cast("long") * 1000
    running = plays(log).select(*PLAY_KEY, "ts", length.alias("ms")).dropDuplicates(PLAY_KEY).where("ms > 0")
    change = F.explode(F.array(F.struct(F.col("ts").alias("at"), F.lit(1).alias("by")), F.struct((F.col("ts") + F.col("ms")).alias("at"), F.lit(-1).alias("by"))))
    instants = (running.select(change.alias("c")).groupBy("c.at").agg(F.sum("c.by").alias("by"))
                .withColumn("hour", F.floor(F.col("at") / HOUR_MS)))
    hours = instants.groupBy("hour").agg(F.sum("by").alias("by"))
    # a play that ends on the hour doesn't run in it
    last = running.agg(F.floor((F.max(F.col("ts") + F.col("ms")) - 1) / HOUR_MS)).scalar()
    span = hours.agg(F.min("hour").alias("low"), F.max("hour").alias("high")).where("low is not null")
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    opening = (span.select(F.explode(F.sequence("low", "high")).alias("hour")).join(hours, "hour", "left")
               .select("hour", F.coalesce(F.sum("by").over(earlier), F.lit(0)).alias("by")).where(F.col("hour") <= last))
    # what runs as the hour begins counts at its first instant, with what changes then
    at_start = opening.select("hour", (F.col("hour") * HOUR_MS).alias("at"), "by")
    changes = instants.select("hour", "at", "by").union(at_start).groupBy("hour", "at").agg(F.sum("by").alias("by"))
    level = changes.withColumn("running", F.sum("by").over(Window.partitionBy("hour").orderBy("at")))
    peak = F.max(F.struct("running", (-F.col("at")).alias("early")))
    return (level.where(F.col("hour") <= last).groupBy("hour").agg(peak.alias("peak"))
            .select(epoch_ms_to_timestamp(F.col("hour") * HOUR_MS).alias("hour_start"), F.col("peak.running").alias("peak"),
                    epoch_ms_to_timestamp(-F.col("peak.early")).alias("peak_at")))


def listening_visits(spark, root):
    return visits(read_table(spark, root, "listen_log"))


def song_reactions(spark, root):
    return reactions(read_table(spark, root, "listen_log"))


def peak_plays_by_hour(spark, root):
    return peak_plays(read_table(spark, root, "listen_log"))


LISTENING_VISITS = """
WITH e AS (
  SELECT DISTINCT ON (sessionId, itemInSession) TRY_CAST(userId AS INTEGER) AS user_id, ts, sessionId, page
  FROM listen_log WHERE TRY_CAST(userId AS INTEGER) IS NOT NULL),
s AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800000, false) AS fresh FROM e),
v AS (SELECT *, sum(CAST(fresh AS INTEGER)) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM s)
SELECT user_id, epoch_ms(min(ts)) AS visit_start, epoch_ms(max(ts)) AS visit_end, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays, count(DISTINCT sessionId) AS sessions
FROM v GROUP BY user_id, visit
"""

SONG_REACTIONS = """
WITH e AS (
  SELECT DISTINCT ON (sessionId, itemInSession) sessionId, itemInSession, page, song, artist FROM listen_log
  WHERE page IN ('NextSong', 'Thumbs Up', 'Thumbs Down', 'Add to Playlist')),
p AS (SELECT * FROM e WHERE page = 'NextSong'),
r AS (SELECT e.page, p.song, p.artist FROM e ASOF JOIN p ON e.sessionId = p.sessionId AND e.itemInSession >= p.itemInSession)
SELECT song, artist, count(*) FILTER (WHERE page = 'NextSong') AS plays, count(*) FILTER (WHERE page = 'Thumbs Up') AS thumbs_up,
       count(*) FILTER (WHERE page = 'Thumbs Down') AS thumbs_down, count(*) FILTER (WHERE page = 'Add to Playlist') AS playlist_adds
FROM r WHERE song IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2
"""

PEAK_PLAYS_BY_HOUR = """
WITH p AS (
  SELECT DISTINCT ON (sessionId, itemInSession) ts, ts + 1000 * CAST(floor(length) AS BIGINT) AS ends FROM listen_log
  WHERE page = 'NextSong' AND length >= 1 AND NOT isnan(length)),
h AS (SELECT unnest(range(min(ts) // 3600000, max(ends - 1) // 3600000 + 1)) AS hour FROM p),
c AS (SELECT ts AS ms, 1 AS step FROM p UNION ALL SELECT ends, -1 FROM p UNION ALL SELECT hour * 3600000, 0 FROM h),
n AS (SELECT ms, sum(sum(step)) OVER (ORDER BY ms) AS running FROM c GROUP BY ms)
SELECT epoch_ms(hour * 3600000) AS hour_start, CAST(max(running) AS BIGINT) AS peak, epoch_ms(arg_min(ms, (-running, ms))) AS peak_at
FROM n JOIN h ON ms // 3600000 = hour GROUP BY hour
"""
