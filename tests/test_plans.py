"""Plan shape: filters reach the scan, no Python runs per row, top-k does not
sort everything, and co-located tables join without an exchange."""

from pathlib import Path

from pyspark.sql import functions as F

from lakestar.operators.loads import write_clustered, write_parquet
from lakestar.plans import ssb
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_reaches_parquet(spark):
    from lakestar.plans.health.load import readings_in_year
    from lakestar.tables import read_table
    df = readings_in_year(read_table(spark, data_dir(), "daily_readings"), 2016)
    assert "PushedFilters: [IsNotNull(date_local), GreaterThanOrEqual(date_local" in _plan(df)


def test_bucketed_tables_join_without_exchange(spark, tmp_out):
    spark.sql("CREATE DATABASE IF NOT EXISTS plan_test")
    a = spark.range(1000).select((F.col("id") % 50).alias("k"), F.col("id").alias("v"))
    b = spark.range(50).select(F.col("id").alias("k"), (F.col("id") * 2).alias("w"))
    write_clustered(a, "plan_test.a", f"{tmp_out}/a", "k", ["v"], 8)
    write_clustered(b, "plan_test.b", f"{tmp_out}/b", "k", ["k"], 8)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table("plan_test.a").join(spark.table("plan_test.b"), "k")
        assert "Exchange" not in _plan(joined)
        assert joined.count() == 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_many_small_folders_are_written_by_several_tasks(spark, tmp_out):
    rows = spark.range(60).select("id", (F.col("id") % 30).alias("folder"))
    write_parquet(rows, f"{tmp_out}/folders", partition_by=["folder"], folders_per_task=5)
    files = list(Path(f"{tmp_out}/folders").glob("folder=*/part-*.parquet"))
    assert len(files) == 30
    assert len({f.name.split("-")[1] for f in files}) > 2
    assert sorted(r.id for r in spark.read.parquet(f"{tmp_out}/folders").collect()) == list(range(60))


def test_stored_benchmark_tables_get_more_buckets_as_they_grow(spark, tmp_out):
    prefixes = {}
    for name, schema in ssb.SCHEMAS.items():
        keys = spark.range(100 if name in ("lineorder", "part") else 3).withColumnRenamed("id", "partkey")
        prefixes[name] = f"{tmp_out}/{name}_files"
        table = keys.select(*[F.col("partkey") if f.name == "partkey" else F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
        ssb.write_delimited_gzip(table, prefixes[name], parts=2)
    counts = ssb.layout_load(spark, prefixes, f"{tmp_out}/tables", "growing_ssb", buckets=2, rows_per_bucket=20)
    assert {r.table_name: r.rows for r in counts.collect()}["lineorder"] == 100
    for name in ("lineorder", "part"):
        assert len(list(Path(f"{tmp_out}/tables/{name}").glob("part-*.parquet"))) == 5
