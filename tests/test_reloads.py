"""Loads that run again: with more input, corrected input, less input or late rows."""

import pytest
from pyspark.sql import functions as F

from lakestar.operators.loads import write_parquet
from lakestar.plans.health import load
from lakestar.plans.listening import lookups
from lakestar.tables import read_table
from tests.conftest import data_dir


def test_feeds_of_a_year_can_come_one_by_one_and_be_corrected(spark, tmp_out):
    readings, persons = read_table(spark, data_dir(), "daily_readings"), read_table(spark, data_dir(), "survey_persons")
    readings, persons = load.readings_in_year(readings, 2015), load.persons_in_year(persons, 2015)

    def run(target, sensors=readings, survey=(2015,)):
        return load.load_health_environment(spark, lambda y: sensors, lambda y: persons, target, sensor_years=(2015,), survey_years=survey,
                                            reload=(2015,))

    once = run(f"{tmp_out}/once")
    wrong = readings.withColumn("arithmetic_mean", F.col("arithmetic_mean") + 1)
    run(f"{tmp_out}/twice", wrong, ())
    twice = run(f"{tmp_out}/twice")
    for table, ids in (("nhis", []), ("weather", ["id"])):
        a, b = once.read(table).drop(*ids), twice.read(table).drop(*ids)
        a, b = (t.select([F.round(c, 6).alias(c) if k == "double" else c for c, k in t.dtypes]) for t in (a, b))
        assert a.count() > 0 and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table


def test_overwriting_leaves_no_old_partitions(spark, tmp_out):
    rows = spark.range(100).withColumn("month", F.col("id") % 4)
    write_parquet(rows, f"{tmp_out}/t", partition_by=["month"])
    write_parquet(rows.where("month = 1"), f"{tmp_out}/t", partition_by=["month"])
    assert spark.read.parquet(f"{tmp_out}/t").count() == 25


def test_extract_keeps_empty_text_nulls_and_line_breaks(spark, tmp_out):
    log = read_table(spark, data_dir(), "listen_log").where("page = 'NextSong' and artist is not null and artist != ''").limit(3)
    odd = log.withColumn("song", F.lit('two\nlines, "quoted"')).unionByName(log.withColumn("song", F.lit(""))).unionByName(
        log.withColumn("song", F.lit(None).cast("string")))
    lookups.write_event_extract(odd, f"{tmp_out}/csv")
    back = {r.song for r in lookups.read_event_extract(spark, f"{tmp_out}/csv").collect()}
    assert back == {'two\nlines, "quoted"', "", None}
