"""Raw sensor and survey files: choosing a year's files and reading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakestar.operators.loads import conform_schema
from lakestar.sources.files import convert_zip_csv_to_json, scan_tagged_files

FEED_KEYS = ("88101", "PRESS", "RH_DP", "TEMP", "WIND")

READING_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("state_code", T.IntegerType()),
    T.StructField("county_code", T.IntegerType()), T.StructField("state_name", T.StringType()),
    T.StructField("county_name", T.StringType()), T.StructField("date_local", T.DateType()),
    T.StructField("pollutant_standard", T.StringType()), T.StructField("parameter_name", T.StringType()),
    T.StructField("arithmetic_mean", T.DoubleType()),
])


def read_year_readings(spark: SparkSession, root: str, year: int, keys=FEED_KEYS) -> DataFrame:
    """One year's readings from a folder of mixed files named
    ``daily_<feed>_<year>.<ext>``: column-oriented JSON or zipped CSV, picked
    by extension, stacked with the feed tag and typed."""
    cols = [f.name for f in READING_SCHEMA.fields if f.name != "feed"]
    raw = scan_tagged_files(spark, root, year, list(keys), cols)
    return conform_schema(raw, READING_SCHEMA)


def survey_to_json(spark: SparkSession, pattern: str, columns: list[str], out: str,
                   member: str = "personsx.csv") -> DataFrame:
    """Rewrite each year's zipped person file as JSON lines and read it back."""
    convert_zip_csv_to_json(spark, pattern, columns, out, member)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.schema(schema).json(out)
