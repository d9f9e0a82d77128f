"""Queries whose results are approximate or partly open, checked against a
brute-force computation, plus rerun and resume of the keyed health load."""

import math

import pytest
from pyspark.sql import functions as F

from lakestar.plans.health import load, reports as health
from lakestar.tables import read_table
from tests.conftest import data_dir


def test_generated_ids_are_distinct(spark):
    root = data_dir("odd")
    for fn in (health.county_dim, health.problem_dim, health.weather_monthly_load):
        df = fn(spark, root)
        assert df.select("id").distinct().count() == df.count()
        assert df.where(F.col("id").isNull()).count() == 0


def test_health_load_resumes_and_reruns_to_same_counts(spark, tmp_out):
    root = data_dir()
    readings, persons = read_table(spark, root, "daily_readings"), read_table(spark, root, "survey_persons")

    def run(target, years):
        return load.load_health_environment(
            spark, lambda y: load.readings_in_year(readings, y), lambda y: load.persons_in_year(persons, y),
            target, sensor_years=[y for y in load.SENSOR_YEARS if y in years],
            survey_years=[y for y in load.SURVEY_YEARS if y in years])

    def counts(store):
        return sorted(tuple(r) for r in store.counts(list(load.TABLES)).collect())

    full = counts(run(f"{tmp_out}/a", range(2014, 2019)))
    run(f"{tmp_out}/b", [2014, 2015])             # stopped after two years
    resumed = counts(run(f"{tmp_out}/b", range(2014, 2019)))
    rerun = counts(run(f"{tmp_out}/b", range(2014, 2019)))
    assert full == resumed == rerun
    backwards = f"{tmp_out}/c"
    for y in (2018, 2017, 2016, 2015, 2014):
        run(backwards, [y])
    assert counts(load.TableStore(spark, backwards)) == full
