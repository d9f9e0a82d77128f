"""Keyed loads of the health-and-environment schema.

Six tables: region, state, county, weather, nhis (the survey fact) and
problems.  Dimensions are insert-if-absent; weather and survey rows are
upserted on their keys.  The whole load runs year by year and commits each
year as a unit, so a stopped run resumes at the first unfinished year and
rerunning a year changes nothing.  Survey rows are stored one slot per
survey year, so upserting a year rewrites that year only.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestar.operators.keys import unique_id
from lakestar.operators.loads import TableStore, insert_ignore_new_rows, upsert
from lakestar.plans.health import sensors, survey
from lakestar.tables import READING_COLUMNS

SENSOR_YEARS = (2014, 2015, 2016, 2017, 2018)
SURVEY_YEARS = (2015, 2016, 2017, 2018)
TABLES = ("region", "state", "county", "weather", "nhis", "problems")

WEATHER_KEY = ["state_c", "county_c", "year", "month"]
# The survey fact is unique on this key by construction: persons are
# distinct records, and each has one row per condition family.
NHIS_KEY = ["fpx", "fmx", "hhx", "year", "line"]


def _with_ids(df: DataFrame, start: int) -> DataFrame:
    """Fill a null ``id`` with fresh distinct values above ``start``."""
    return df.withColumn("id", F.coalesce(F.col("id"), F.lit(start + 1) + unique_id()))


def _new_rows_with_ids(store: TableStore, name: str, rows: DataFrame, keys: list, order=None) -> DataFrame:
    fresh = insert_ignore_new_rows(
        None if store.read(name) is None else store.read(name).drop("id"), rows, keys, order)
    base = store.max_value(name, "id") + 1
    return fresh.select((F.lit(base) + unique_id()).alias("id"), *fresh.columns)


def weather_upsert(store: TableStore, rows: DataFrame, slot: str | None = None) -> DataFrame:
    """Upsert monthly weather on its key: a later load replaces the
    measures, nulls included, and a stored row keeps its id.

    With ``slot`` (a reading year) only that slot is merged: a whole
    calendar year of readings files rows under February of that year to
    January of the next, a key range no other reading year touches.
    """
    stored = store.read("weather") if slot is None else store.slot("weather", slot)
    # monthly rows are grouped by their key, so the batch is unique on it
    merged = upsert(stored, rows.withColumn("id", F.lit(None).cast("bigint")).select(
        "id", *rows.columns), WEATHER_KEY, keep=["id"], new_is_unique=True)
    return _with_ids(merged, store.max_value("weather", "id"))


def empty_schemas(spark: SparkSession) -> dict[str, T.StructType]:
    dbl = T.DoubleType()
    weather = T.StructType([T.StructField("id", T.LongType()), T.StructField("state_c", T.IntegerType()),
                            T.StructField("county_c", T.IntegerType()), T.StructField("year", T.IntegerType()),
                            T.StructField("month", T.IntegerType())]
                           + [T.StructField(c, dbl) for c in
                              ["aqi_prev_month_avg", "temp_prev_month_avg", "press_prev_month_avg",
                               "rh_prev_month_avg", "dew_point_month_avg", "wind_speed_prev_month_avg",
                               "wind_direction_prev_month_avg"]])
    ints = ["fpx", "fmx", "hhx", "line", "year", "month", "age_p"]
    nhis = T.StructType([T.StructField(c, T.IntegerType()) for c in ints]
                        + [T.StructField("wtfa", dbl), T.StructField("sex", T.IntegerType()),
                           T.StructField("region_c", T.IntegerType()),
                           T.StructField("problem_code", T.StringType()),
                           T.StructField("problem", T.IntegerType()),
                           T.StructField("problem_start_yr", T.IntegerType()),
                           T.StructField("problem_start_month", T.IntegerType())])
    return {
        "region": T.StructType([T.StructField("region_c", T.IntegerType()), T.StructField("region_n", T.StringType())]),
        "state": T.StructType([T.StructField("state_c", T.IntegerType()), T.StructField("region_c", T.IntegerType()),
                               T.StructField("state_n", T.StringType())]),
        "county": T.StructType([T.StructField("id", T.LongType()), T.StructField("county_c", T.IntegerType()),
                                T.StructField("state_c", T.IntegerType()), T.StructField("county_n", T.StringType())]),
        "weather": weather,
        "nhis": nhis,
        "problems": T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                                  T.StructField("description", T.StringType())]),
    }


def load_year(store: TableStore, year: int, readings: DataFrame | None, persons: DataFrame | None,
              parallel: int = 4) -> None:
    """Load one year's readings, survey records or both, and commit them as one unit.

    Loading a year again corrects it: stored rows of equal keys are replaced and
    new ones added, so years can come in any order and feeds one by one.

    The year's tables are written by independent Spark jobs submitted
    together, so small tables do not wait for one another; nothing is
    visible until the single commit at the end.
    """
    store._records()  # read the commit log once, before the jobs run
    jobs = {}
    if readings is not None:
        # the year's readings feed three tables: read them once
        readings = readings.select(*READING_COLUMNS).persist()
        jobs[("part", "state")] = lambda: store.stage("state", insert_ignore_new_rows(
            store.read("state"), sensors.build_states(readings), ["state_c"], ["state_n"]))
        jobs[("part", "county")] = lambda: store.stage("county", _new_rows_with_ids(
            store, "county", sensors.county_rows(readings), ["county_c", "state_c"]))
        jobs[("slot", "weather")] = lambda: store.stage(
            "weather", weather_upsert(store, sensors.weather_rows(readings), slot=str(year)))
    if persons is not None:
        def survey_year():
            fact = survey.build_survey_fact(persons)
            nhis = store.stage("nhis", upsert(store.slot("nhis", str(year)), fact, NHIS_KEY,
                                              new_is_unique=True))
            written = store.spark.read.parquet(nhis)
            problems = store.stage("problems", _new_rows_with_ids(
                store, "problems", survey.problem_rows(written), ["name"]))
            return nhis, problems
        jobs[("survey", "nhis")] = survey_year
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        done = {k: pool.submit(fn) for k, fn in jobs.items()}
        results = {k: f.result() for k, f in done.items()}
    if readings is not None:
        readings.unpersist()
    steps = [_step(feed, year) for feed, rows in (("readings", readings), ("survey", persons)) if rows is not None]
    parts, slots = {}, {}
    for (kind, name), value in results.items():
        if kind == "part":
            parts[name] = [value]
        elif kind == "slot":
            slots[name] = {str(year): value}
        else:
            slots["nhis"] = {str(year): value[0]}
            parts["problems"] = [value[1]]
    store.commit(parts=parts, slots=slots, steps=steps)


def _step(feed: str, year: int) -> str:
    return f"{feed} {year}"


def load_weather_year(store: TableStore, year: int, readings: DataFrame) -> DataFrame:
    """Load one year's monthly weather, or load it again, and return the year's stored rows.

    Rows of equal keys are replaced, nulls included, and keep their id; other
    years stay as they are.
    """
    rows = weather_upsert(store, sensors.weather_rows(readings_in_year(readings, year)), slot=str(year))
    store.commit(slots={"weather": {str(year): store.stage("weather", rows)}})
    return store.slot("weather", str(year))


def load_health_environment(spark: SparkSession, readings_of: Callable[[int], DataFrame],
                            persons_of: Callable[[int], DataFrame], target: str,
                            sensor_years=SENSOR_YEARS, survey_years=SURVEY_YEARS,
                            reload: Collection[int] = ()) -> TableStore:
    """Create the six tables if absent, then load every year that is not loaded yet, in order.

    ``readings_of(year)`` and ``persons_of(year)`` return that year's input,
    for example the files chosen by feed key and year.  They are asked only for
    years that are due.  A commit records its year's feeds as finished, so a run
    after a stop begins with the first unfinished one.  Years in ``reload`` are
    loaded again in any case, which corrects them.
    """
    store = TableStore(spark, target)
    if not store.exists("region"):
        # the four census regions are fixed: seed them with the tables
        store.reset(empty_schemas(spark), seed={"region": sensors.build_regions(spark)})
    finished = store.finished()

    def due(feed: str, year: int, years: Collection[int]) -> bool:
        return year in years and (year in reload or _step(feed, year) not in finished)

    for year in sorted({*sensor_years, *survey_years}):
        readings = readings_of(year) if due("readings", year, sensor_years) else None
        persons = persons_of(year) if due("survey", year, survey_years) else None
        if readings is not None or persons is not None:
            load_year(store, year, readings, persons)
    return store


def readings_in_year(readings: DataFrame, year: int) -> DataFrame:
    """One year's readings; a date range reaches the Parquet scan as a filter."""
    import datetime as dt
    return readings.where(F.col("date_local").between(dt.date(year, 1, 1), dt.date(year, 12, 31)))


def persons_in_year(persons: DataFrame, year: int) -> DataFrame:
    return persons.where(F.col("SRVY_YR") == year)
