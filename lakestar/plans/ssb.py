"""Star-schema benchmark queries and the co-located table layout.

Tables: lineorder (custkey, partkey, suppkey, orderdate, quantity,
extendedprice, discount, revenue), part (partkey, category, brand),
supplier and customer (key, city, region) and dwdate (datekey, year,
yearmonth).  Date filters are written as ranges on the order date, which
reach the Parquet scan; lineorder and part can be stored bucketed on the
part key so that their join needs no exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestar.operators.loads import write_clustered, write_parquet
from lakestar.operators.olap import table_counts
from lakestar.sources.files import scan_delimited_gzip

LINEORDER_SCHEMA = T.StructType([
    T.StructField("custkey", T.LongType()), T.StructField("partkey", T.LongType()),
    T.StructField("suppkey", T.LongType()), T.StructField("orderdate", T.DateType()),
    T.StructField("quantity", T.DoubleType()), T.StructField("extendedprice", T.DoubleType()),
    T.StructField("discount", T.IntegerType()), T.StructField("revenue", T.DoubleType()),
])
PART_SCHEMA = T.StructType([T.StructField("partkey", T.LongType()), T.StructField("category", T.StringType()),
                            T.StructField("brand", T.StringType())])
SUPPLIER_SCHEMA = T.StructType([T.StructField("suppkey", T.LongType()), T.StructField("city", T.StringType()),
                                T.StructField("region", T.StringType())])
CUSTOMER_SCHEMA = T.StructType([T.StructField("custkey", T.LongType()), T.StructField("city", T.StringType()),
                                T.StructField("region", T.StringType())])
DWDATE_SCHEMA = T.StructType([T.StructField("datekey", T.DateType()), T.StructField("year", T.IntegerType()),
                              T.StructField("yearmonth", T.StringType())])
SCHEMAS = {"lineorder": LINEORDER_SCHEMA, "part": PART_SCHEMA, "supplier": SUPPLIER_SCHEMA,
           "customer": CUSTOMER_SCHEMA, "dwdate": DWDATE_SCHEMA}
#: Rows of one gzip file, some 50 MB before compression.
ROWS_PER_PART = 1_000_000
#: Rows of one bucket of a stored table, which a single task writes and reads.
ROWS_PER_BUCKET = 1_000_000


def _year_range(year: int):
    return F.col("orderdate").between(dt.date(year, 1, 1), dt.date(year, 12, 31))


def discount_revenue(lineorder: DataFrame, year: int = 1997, discount=(1, 3),
                     quantity_below: float = 24) -> DataFrame:
    """Query 1: sum of price x discount for one year, small discounts and quantities."""
    lo = lineorder.where(_year_range(year) & F.col("discount").between(*discount)
                         & (F.col("quantity") < quantity_below))
    return lo.agg(F.sum(F.col("extendedprice") * F.col("discount")).cast("double").alias("revenue"))


def brand_year_revenue(lineorder: DataFrame, part: DataFrame, supplier: DataFrame,
                       region: str = "AMERICA", category: str | None = None) -> DataFrame:
    """Query 2: revenue by year and brand for one category and supplier region.

    Without ``category`` the smallest category is used, found by a scalar
    subquery that Spark runs once.
    """
    cat = F.lit(category) if category is not None else part.select(F.min("category")).scalar()
    p = part.where(F.col("category") == cat).select("partkey", "brand")
    s = supplier.where(F.col("region") == region).select("suppkey")
    j = lineorder.join(p, "partkey").join(s, "suppkey")
    return (j.groupBy(F.year("orderdate").alias("year"), "brand")
            .agg(F.sum("revenue").alias("revenue")).orderBy(F.col("year").asc_nulls_last(), F.col("brand").asc_nulls_last()))


def city_drill(lineorder: DataFrame, customer: DataFrame, supplier: DataFrame,
               customer_cities: list[str], supplier_cities: list[str], year: int = 1997,
               month: int = 12) -> DataFrame:
    """Query 3: revenue between chosen customer and supplier cities in one month."""
    start = dt.date(year, month, 1)
    end = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1))
    lo = lineorder.where(F.col("orderdate").between(start, end))
    c = customer.where(F.col("city").isin(customer_cities)).select("custkey", F.col("city").alias("customer_city"))
    s = supplier.where(F.col("city").isin(supplier_cities)).select("suppkey", F.col("city").alias("supplier_city"))
    j = lo.join(c, "custkey").join(s, "suppkey")
    return (j.groupBy("customer_city", "supplier_city", F.year("orderdate").alias("year"))
            .agg(F.sum("revenue").alias("revenue"))
            .orderBy(F.col("year").asc_nulls_last(), F.col("revenue").desc()))


def colocated_daily(lineorder: DataFrame, part: DataFrame) -> DataFrame:
    """Query 4: daily price x discount over items whose part exists.

    On tables bucketed by part key the join reads matching buckets side by
    side with no shuffle.
    """
    j = lineorder.join(part.select("partkey"), "partkey", "left_semi")
    return (j.groupBy(F.col("orderdate").alias("order_date"))
            .agg(F.sum(F.col("extendedprice") * F.col("discount")).cast("double").alias("revenue"))
            .orderBy(F.col("order_date").asc_nulls_last()))


def write_delimited_gzip(df: DataFrame, path: str, parts: int, sep: str = "|", rows_per_part: int = ROWS_PER_PART) -> None:
    """Write a table as gzip files of delimited text (no header).

    There are at least ``parts`` files, and more where one would hold over
    ``rows_per_part`` rows: a gzip file is written and read by a single task.
    """
    parts = max(parts, -(-df.count() // rows_per_part))
    (df.repartition(parts).write.mode("overwrite").option("sep", sep)
     .option("compression", "gzip").csv(path))


def layout_load(spark: SparkSession, prefixes: dict[str, str], out: str, database: str = "ssb",
                buckets: int = 16, sep: str = "|", rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Load the benchmark tables from gzip parts and lay them out for joins.

    Every gzip part under each prefix is read in parallel (one task per
    file).  lineorder and part are bucketed on the part key, lineorder
    sorted by order date within buckets; the small dimensions are stored as
    plain compressed tables to be broadcast at query time.  There are at least
    ``buckets`` buckets, and more where one would hold over ``rows_per_bucket``
    line orders.  Returns the row count of each loaded table.
    """
    orders = scan_delimited_gzip(spark, prefixes["lineorder"], SCHEMAS["lineorder"], sep=sep)
    buckets = max(buckets, -(-orders.count() // rows_per_bucket))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    loaded = {}
    for name, schema in SCHEMAS.items():
        df = scan_delimited_gzip(spark, prefixes[name], schema, sep=sep)
        if name == "lineorder":
            write_clustered(df, f"{database}.lineorder", f"{out}/lineorder", "partkey", ["orderdate"], buckets)
            loaded[name] = spark.table(f"{database}.lineorder")
        elif name == "part":
            write_clustered(df, f"{database}.part", f"{out}/part", "partkey", ["partkey"], buckets)
            loaded[name] = spark.table(f"{database}.part")
        else:
            write_parquet(df, f"{out}/{name}")
            loaded[name] = spark.read.parquet(f"{out}/{name}")
    return table_counts(loaded)
