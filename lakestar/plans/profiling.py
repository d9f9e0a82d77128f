"""Load sanity reports: row counts of the raw tables and a column profile."""

from __future__ import annotations

from lakestar.operators.olap import profile_columns, table_counts
from lakestar.tables import read_table

RAW_TABLES = ("song_feed", "listen_log", "daily_readings", "survey_persons", "film_language", "film",
              "rental_store", "inventory", "address", "patron", "rental", "payment")


def table_row_counts(spark, root):
    """Row count of every raw table, repeats included."""
    return table_counts({n: read_table(spark, root, n) for n in RAW_TABLES})


def column_profile(spark, root):
    """Each event-log column's type, position and filled-row count, in one scan."""
    return profile_columns(read_table(spark, root, "listen_log"))


# Reference SQL (DuckDB dialect) over views named like the raw tables.
TABLE_ROW_COUNTS = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in RAW_TABLES)

_LOG_COLUMNS = [("ts", "bigint"), ("userId", "string"), ("sessionId", "bigint"), ("itemInSession", "int"),
                ("auth", "string"), ("level", "string"), ("page", "string"), ("method", "string"),
                ("status", "int"), ("artist", "string"), ("song", "string"), ("length", "double"),
                ("firstName", "string"), ("lastName", "string"), ("gender", "string"),
                ("location", "string"), ("registration", "double"), ("userAgent", "string")]
COLUMN_PROFILE = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, {i} AS position, count({c}) AS non_null, "
    f"count(*) AS rows FROM listen_log" for i, (c, t) in enumerate(_LOG_COLUMNS))
