"""Streaming ingest of plays and hourly play counts.

Both jobs read the event log as a stream of files and keep their progress
in a checkpoint folder, so a stopped job restarts where it stopped without
losing or repeating rows.  Late rows are accepted whatever their delay, so
no watermark is set: de-duplication keeps every play key in the state
store (use the RocksDB provider for large state), and the hourly counts
keep one state row per hour and level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.functions import epoch_ms_to_timestamp
from lakestar.operators.loads import TableStore
from lakestar.plans.listening.common import PLAY_KEY, PLAY_PAGE, user_id
from lakestar.tables import LISTEN_LOG_SCHEMA

PLAY_COLUMNS = ["session_id", "item_in_session", "start_time", "user_id", "level", "artist", "song",
                "length", "location", "user_agent"]


#: Bytes of files that a micro-batch takes.  Each batch commits all state
#: partitions and a table version, which takes seconds however few its rows are.
BATCH_BYTES = 256 << 20


def log_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The event log as a stream of Parquet files, oldest first.

    A micro-batch takes ``files_per_batch`` files, or else as many as hold ``BATCH_BYTES``.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(LISTEN_LOG_SCHEMA).option(*limit).parquet(source)


def unique_plays(events: DataFrame) -> DataFrame:
    """Plays, each session position once however often it is delivered."""
    return events.where(F.col("page") == PLAY_PAGE).dropDuplicates(PLAY_KEY)


def play_rows(plays: DataFrame) -> DataFrame:
    return plays.select(F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
                        epoch_ms_to_timestamp("ts").alias("start_time"), user_id().alias("user_id"),
                        "level", "artist", "song", "length", "location",
                        F.col("userAgent").alias("user_agent"))


def ingest_plays(spark: SparkSession, source: str, sink: str, checkpoint: str,
                 files_per_batch: int | None = None, until_caught_up: bool = True):
    """Append de-duplicated plays to a Parquet table as files arrive.

    The file sink commits each micro-batch exactly once together with the
    checkpoint.  With ``until_caught_up`` the query processes what is there
    and stops; otherwise it keeps running and the handle is returned.
    """
    q = (play_rows(unique_plays(log_stream(spark, source, files_per_batch)))
         .writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .outputMode("append"))
    q = q.trigger(availableNow=True) if until_caught_up else q.trigger(processingTime="1 minute")
    handle = q.start(sink)
    if until_caught_up:
        handle.awaitTermination()
    return handle


def hourly_counts(plays: DataFrame) -> DataFrame:
    """Plays per UTC hour of event time and level."""
    t = epoch_ms_to_timestamp("ts")
    return (plays.groupBy(F.window(t, "1 hour").alias("w"), "level")
            .agg(F.count(F.lit(1)).alias("plays"))
            .select(F.col("w.start").alias("window_start"), "level", "plays"))


def track_hourly_plays(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                       files_per_batch: int | None = None, until_caught_up: bool = True):
    """Keep the hourly counts table current as rows arrive.

    Each micro-batch emits the full (small) table of counts, which replaces
    the stored table as a new version; replaying a batch after a failure
    writes the same counts again, so the result stays exact.
    """
    store = TableStore(spark, table_root)

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.replace("hourly_plays", batch)

    q = (hourly_counts(unique_plays(log_stream(spark, source, files_per_batch)))
         .writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(publish))
    q = q.trigger(availableNow=True) if until_caught_up else q.trigger(processingTime="1 minute")
    handle = q.start()
    if until_caught_up:
        handle.awaitTermination()
    return handle


def read_hourly_plays(spark: SparkSession, table_root: str) -> DataFrame:
    return TableStore(spark, table_root).read("hourly_plays")
