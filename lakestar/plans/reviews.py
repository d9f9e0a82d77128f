"""Product reviews: headerless typed CSV into a compressed columnar table,
and the best-rated products of a year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestar.operators.loads import write_parquet
from lakestar.operators.olap import top_k
from lakestar.sources.files import stage_csv_typed

REVIEW_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()), T.StructField("review_date", T.DateType()),
    T.StructField("review_rating", T.IntegerType()), T.StructField("product_id", T.StringType()),
    T.StructField("product_title", T.StringType()),
    T.StructField("similar_product_ids", T.ArrayType(T.StringType())),
])


def load_reviews(spark: SparkSession, paths, out: str) -> DataFrame:
    """Load review CSV (fails on a malformed line) and store it as
    compressed Parquet; returns the stored table."""
    write_parquet(stage_csv_typed(spark, paths, REVIEW_SCHEMA), out)
    return spark.read.parquet(out)


def top_rated_products(reviews: DataFrame, year: int = 1995, k: int = 5) -> DataFrame:
    """Products with the best mean rating over one year's reviews.  The year
    is a date range so it reaches the scan."""
    r = reviews.where(F.col("review_date").between(dt.date(year, 1, 1), dt.date(year, 12, 31)))
    agg = r.groupBy("product_title").agg(F.avg("review_rating").alias("avg_rating"))
    return top_k(agg, [F.col("avg_rating").desc(), F.col("product_title").asc_nulls_last()], k)
