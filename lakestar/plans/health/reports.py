"""Health-and-environment queries: table loads, counts per year, monthly
particulate levels, moving averages and exposure before a condition began."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.functions import month_index
from lakestar.operators.loads import TableStore
from lakestar.operators.olap import group_share
from lakestar.plans.health import load, sensors, survey
from lakestar.session import run_folder
from lakestar.tables import read_table


def exposure_before(fact: DataFrame, region_month: DataFrame, months: int = 12) -> DataFrame:
    """For each reported condition with an onset, the mean regional PM2.5 of
    the ``months`` calendar months before the onset month.

    Each region-month value is fanned out to the months it precedes, and the
    sums and counts are joined to the conditions on (region, onset month):
    the fan-out has regions x months x ``months`` rows, whatever the number
    of respondents.
    """
    fan = region_month.select("region_c", "pm25", F.explode(F.sequence(
        F.col("month_idx") + 1, F.col("month_idx") + months)).alias("target_idx"))
    trailing = fan.groupBy("region_c", "target_idx").agg(F.sum("pm25").alias("_s"),
                                                         F.count(F.lit(1)).alias("_n"))
    cases = (fact.where((F.col("problem") == 1) & F.col("problem_start_yr").isNotNull())
             .withColumn("target_idx", month_index(F.col("problem_start_yr"), F.col("problem_start_month"))))
    # at most 4 regions x the months the sensors cover x ``months`` rows: broadcast it,
    # since a shuffle on so few distinct keys would pile the conditions into a few tasks
    j = cases.join(F.broadcast(trailing), ["region_c", "target_idx"], "left")
    return j.select("fpx", "fmx", "hhx", "year", "line", "region_c", "problem_code",
                    (F.col("_s") / F.col("_n")).alias("pm25_12m"),
                    F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("months_covered"))


def exposure_corr(persons: DataFrame, region_month: DataFrame) -> DataFrame:
    """Pearson correlation, over (region, interview month) cells, of the
    region's PM2.5 in the month before the interview and the share of that
    cell's respondents with any reported condition."""
    p = survey.conditions_per_person(persons)
    cells = (p.groupBy(F.col("REGION").cast("int").alias("region_c"), F.col("SRVY_YR").alias("year"),
                       F.col("INTV_MON").alias("month"))
             .agg(F.avg(F.when(F.col("conditions") > 0, 1.0).otherwise(0.0)).alias("share"))
             .withColumn("month_idx", month_index(F.col("year"), F.col("month")) - 1))
    j = cells.join(region_month.select("region_c", "month_idx", "pm25"), ["region_c", "month_idx"])
    n = F.count(F.lit(1))
    sx, sy = F.stddev_pop("pm25"), F.stddev_pop("share")
    # Pearson's r as cov / (sx * sy); null with fewer than two cells or no spread
    r = F.try_divide(F.covar_pop("pm25", "share"), sx * sy)
    ok = (n >= 2) & (sx > 0) & (sy > 0)
    return j.agg(n.alias("cells"), F.when(ok, r).alias("correlation"))


# ------------------------------------------------- queries over a folder

def _readings(spark, root):
    return read_table(spark, root, "daily_readings")


def _persons(spark, root):
    return read_table(spark, root, "survey_persons")


def load_tables(spark, root, target: str) -> TableStore:
    """All years of both feeds in the six tables below ``target``."""
    readings, persons = _readings(spark, root), _persons(spark, root)
    return load.load_health_environment(
        spark, lambda y: load.readings_in_year(readings, y), lambda y: load.persons_in_year(persons, y), target)


def health_environment_load(spark, root):
    return load_tables(spark, root, run_folder(spark, "health")).counts(list(load.TABLES))


def weather_monthly_load(spark, root):
    store = TableStore(spark, run_folder(spark, "weather"))
    store.replace("weather", load.weather_upsert(store, sensors.weather_rows(_readings(spark, root))))
    return store.read("weather")


def weather_monthly_load_by_year(spark, root, year: int = 2016):
    """Monthly weather of one year's readings, filed from February of that year to the next January."""
    return load.load_weather_year(TableStore(spark, run_folder(spark, "weather")), year, _readings(spark, root))


def survey_fact_load(spark, root):
    store = TableStore(spark, run_folder(spark, "nhis"))
    return store.upsert("nhis", survey.build_survey_fact(_persons(spark, root)), load.NHIS_KEY,
                        new_is_unique=True)


def state_dim(spark, root):
    store = TableStore(spark, run_folder(spark, "state"))
    return store.insert_ignore("state", sensors.build_states(_readings(spark, root)), ["state_c"], ["state_n"])


def county_dim(spark, root):
    store = TableStore(spark, run_folder(spark, "county"))
    rows = load._new_rows_with_ids(store, "county", sensors.county_rows(_readings(spark, root)),
                                   ["county_c", "state_c"])
    return store.append("county", rows)


def problem_dim(spark, root):
    store = TableStore(spark, run_folder(spark, "problems"))
    fact = survey.build_survey_fact(_persons(spark, root))
    rows = load._new_rows_with_ids(store, "problems", survey.problem_rows(fact), ["name"])
    return store.append("problems", rows)


def daily_parameter_pivot(spark, root):
    return sensors.daily_pivot(_readings(spark, root))


def survey_rows_by_year(spark, root):
    """Fact rows per year: every kept person has one row per family, so the
    count is persons times families, without exploding the families."""
    p = survey.conditions_per_person(_persons(spark, root))
    return (p.groupBy(F.col("SRVY_YR").cast("int").alias("year"))
            .agg(F.sum("families").cast("bigint").alias("rows")).orderBy(F.col("year").asc_nulls_last()))


def weather_rows_by_year(spark, root):
    w = sensors.weather_rows(_readings(spark, root))
    return w.groupBy("year").agg(F.count(F.lit(1)).alias("rows")).orderBy(F.col("year").asc_nulls_last())


def conditions_by_interview_month(spark, root):
    p = survey.conditions_per_person(_persons(spark, root))
    return (p.groupBy(F.col("SRVY_YR").cast("int").alias("year"), F.col("INTV_MON").cast("int").alias("month"))
            .agg(F.sum("conditions").cast("bigint").alias("conditions")).orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last()))


def conditions_by_onset_month(spark, root):
    f = survey.build_survey_fact(_persons(spark, root))
    return (f.groupBy("problem_start_yr", "problem_start_month")
            .agg(F.sum("problem").cast("bigint").alias("conditions"))
            .orderBy(F.col("problem_start_yr").asc_nulls_last(), F.col("problem_start_month").asc_nulls_last()))


def particulate_by_month(spark, root):
    w = sensors.weather_rows(_readings(spark, root))
    return (w.groupBy("year", "month").agg(F.avg("aqi_prev_month_avg").alias("pm25"))
            .orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last()))


def particulate_moving_average(spark, root):
    return sensors.moving_pm25(_readings(spark, root))


def exposure_before_onset(spark, root):
    fact = survey.build_survey_fact(_persons(spark, root))
    return exposure_before(fact, sensors.region_month_pm25(_readings(spark, root)))


def region_month_pm25(spark, root):
    """Mean over each census region's counties of their calendar-month PM2.5 means."""
    rm = sensors.region_month_pm25(_readings(spark, root))
    return rm.select("region_c", F.col("year").cast("int").alias("year"),
                     F.col("month").cast("int").alias("month"), "pm25")


def exposure_correlation(spark, root):
    return exposure_corr(_persons(spark, root), sensors.region_month_pm25(_readings(spark, root)))


def adult_share_by_region(spark, root):
    p = survey.kept_persons(_persons(spark, root), ["REGION", "AGE_P"])
    out = group_share(p, "REGION", F.col("AGE_P") >= 18, [1, 2, 3, 4], "adults", "share")
    return out.select(F.col("REGION").cast("int").alias("region"), "adults", "share")


def survey_condition_onsets(spark, root):
    return survey.condition_onsets(_persons(spark, root))
