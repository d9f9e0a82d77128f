"""lakestar: dimensional ETL and OLAP on Spark.

Ingest JSON, CSV and compressed files; reshape event logs, sensor readings,
wide surveys and normalised store data into star schemas and keyed lookup
tables; load them into Parquet by append, replace, insert-if-absent or
upsert; check their quality; and answer top-k, slice, dice and cube queries.
Everything is expressed with Spark DataFrames so Catalyst plans it and the
work runs on executors.
"""

__version__ = "0.1.0"
