"""Data-quality checks.  Each returns (check, observed, expected, passed)
rows; ``assert_passed`` raises naming the failed checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.operators.olap import union_all


class QualityCheckError(RuntimeError):
    pass


def _report(name: str, observed: Column, df: DataFrame, expected: int = 0) -> DataFrame:
    return df.agg(observed.cast("bigint").alias("observed")).select(
        F.lit(name).alias("check"),
        F.coalesce(F.col("observed"), F.lit(0)).cast("bigint").alias("observed"),
        F.lit(expected).cast("bigint").alias("expected"),
        (F.coalesce(F.col("observed"), F.lit(0)) == expected).alias("passed"))


def check_not_null(df: DataFrame, columns: list[str], prefix: str = "") -> DataFrame:
    """Null count of each column, all in one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = F.array(*[F.struct(F.lit(f"{prefix}{c}_not_null").alias("check"),
                               F.col(c).cast("bigint").alias("observed")) for c in columns])
    return (counts.select(F.explode(stack).alias("r"))
                  .select("r.check", "r.observed", F.lit(0).cast("bigint").alias("expected"),
                          (F.col("r.observed") == 0).alias("passed")))


def check_primary_key(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Number of key values that occur on more than one row."""
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return _report(name, F.count(F.lit(1)), dup)


def check_foreign_key(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                      name: str, skip_null: bool = True) -> DataFrame:
    """Number of fact rows whose key is absent from the dimension."""
    f = fact.where(F.col(fact_key).isNotNull()) if skip_null else fact
    missing = f.join(dim.select(F.col(dim_key).alias(fact_key)).distinct(), fact_key, "left_anti")
    return _report(name, F.count(F.lit(1)), missing)


def check_rows(df: DataFrame, name: str, expected: int) -> DataFrame:
    """Number of rows, held against the number expected."""
    return _report(name, F.count(F.lit(1)), df, expected)


def check_scalar(spark, name: str, query: str, expected) -> DataFrame:
    """Compare the single value a SQL query returns with ``expected``."""
    res = spark.sql(query)
    value = res.select(F.col(res.columns[0]).alias("v"))
    return value.select(F.lit(name).alias("check"), F.col("v").cast("bigint").alias("observed"),
                        F.lit(expected).cast("bigint").alias("expected"),
                        F.col("v").eqNullSafe(F.lit(expected)).alias("passed"))


def check_schema(df: DataFrame, expected: list[tuple[str, str]], name: str = "schema") -> DataFrame:
    """Number of (column, type) pairs that differ from the expected list."""
    actual = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    diff = len(set(actual) ^ set(expected))
    spark = df.sparkSession
    return spark.createDataFrame([(name, diff, 0, diff == 0)],
                                 "check string, observed bigint, expected bigint, passed boolean")


def combine(reports: list[DataFrame]) -> DataFrame:
    return union_all(reports, allow_missing=False)


def assert_passed(report: DataFrame) -> None:
    """Raise naming every failed check, what it observed and what was expected (a report has one row per check)."""
    failed = [f"{r.check} ({r.observed} instead of {r.expected})" for r in report.where(~F.col("passed")).collect()]
    if failed:
        raise QualityCheckError("data quality checks failed: " + ", ".join(sorted(failed)))
