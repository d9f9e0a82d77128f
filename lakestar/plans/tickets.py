"""Ticket sales: parallel load of semicolon-delimited gzip files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakestar.operators.loads import write_parquet
from lakestar.sources.files import scan_delimited_gzip

TICKET_SCHEMA = T.StructType([
    T.StructField("id", T.DoubleType()), T.StructField("sporting_event_id", T.DoubleType()),
    T.StructField("sport_location_id", T.DoubleType()), T.StructField("seat_level", T.DecimalType(1, 0)),
    T.StructField("seat_section", T.StringType()), T.StructField("seat_row", T.StringType()),
    T.StructField("seat", T.StringType()), T.StructField("ticketholder_id", T.DoubleType()),
    T.StructField("ticket_price", T.DecimalType(8, 2)),
])


def load_tickets(spark: SparkSession, prefix: str, out: str) -> DataFrame:
    """Load one gzip file or every part under a prefix into a typed table.

    Parts load in parallel, one task each.
    """
    df = scan_delimited_gzip(spark, prefix, TICKET_SCHEMA, sep=";")
    write_parquet(df, out)
    return spark.read.parquet(out)
