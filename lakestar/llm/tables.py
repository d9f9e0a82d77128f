"""Reading the corpus tables and keeping intermediate results in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.session import run_folder

#: Columns that corpus stages take and return.
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    The stored copy survives lost executors, cuts the lineage, and carries its
    true size, so that the planner broadcasts it only below its threshold.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(df: DataFrame, beside: DataFrame) -> tuple[DataFrame, str]:
    """``df`` as one struct column, and its name, which no column of ``beside`` has.

    So tables of open columns can be joined without clashing names.
    """
    name = "packed" + "_" * max(map(len, beside.columns))
    return df.select(F.struct("*").alias(name)), name
