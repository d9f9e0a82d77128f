"""Raw input tables: where they live and the schemas the loads expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")



# Song catalogue record, one per song file.
SONG_FEED_SCHEMA = T.StructType([
    T.StructField("song_id", T.StringType()),
    T.StructField("num_songs", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("artist_location", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()),
    T.StructField("artist_longitude", T.DoubleType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
])

# Listening app event, one per page event.
LISTEN_LOG_SCHEMA = T.StructType([
    T.StructField("ts", T.LongType()),
    T.StructField("userId", T.StringType()),
    T.StructField("sessionId", T.LongType()),
    T.StructField("itemInSession", T.IntegerType()),
    T.StructField("auth", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("artist", T.StringType()),
    T.StructField("song", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("registration", T.DoubleType()),
    T.StructField("userAgent", T.StringType()),
])

# Staging table of the log: the same columns, lower-case names.
LOG_STAGING_SCHEMA = T.StructType(
    [T.StructField(f.name.lower(), f.dataType) for f in LISTEN_LOG_SCHEMA.fields])

# Sensor reading columns the health loads use.
READING_COLUMNS = ["feed", "state_code", "county_code", "state_name", "county_name",
                   "date_local", "pollutant_standard", "parameter_name", "arithmetic_mean"]
