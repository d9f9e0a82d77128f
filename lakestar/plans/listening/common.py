"""Shared pieces of the listening data: plays, user ids, event times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.functions import epoch_ms_to_utc_wallclock, numeric_or_null

PLAY_PAGE = "NextSong"
PLAY_KEY = ["sessionId", "itemInSession"]


def plays(log: DataFrame) -> DataFrame:
    """Log rows that are plays; repeated deliveries stay."""
    return log.where(F.col("page") == PLAY_PAGE)


def distinct_plays(log: DataFrame) -> DataFrame:
    """One row per play: a session position identifies it, and rows equal on
    it are copies, so any of them will do (partial aggregation per task)."""
    return plays(log).dropDuplicates(PLAY_KEY)


def user_id(col: str = "userId"):
    """userId as an integer; null when blank or not a number."""
    return numeric_or_null(col, "int")


def utc(col: str = "ts"):
    """UTC wall-clock time of an epoch-millisecond column."""
    return epoch_ms_to_utc_wallclock(F.col(col))


def with_artist(log: DataFrame) -> DataFrame:
    """Rows naming an artist: not null and not the empty string."""
    return log.where(F.col("artist").isNotNull() & (F.col("artist") != ""))


def latest_order():
    """Order that picks a user's latest row: time, then session, then item."""
    return ["ts", "sessionId", "itemInSession"]
