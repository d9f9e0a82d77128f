"""Golden cases for the decisions that define results: time handling,
weekday numberings, hashes, durations, family matching, monthly means and
the session-length weighting.  All rows here are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from lakestar.functions import (calendar_parts, coded_duration_seconds, date_key,
                                epoch_ms_to_second, epoch_ms_to_timestamp, epoch_ms_to_utc_wallclock,
                                hash_key, weekday_number)


def test_epoch_conversions_and_weekdays(spark):
    df = spark.createDataFrame([(1541106106796,)], "ms long")
    wall = epoch_ms_to_utc_wallclock(F.col("ms"))
    r = df.select(wall.alias("w"), epoch_ms_to_second("ms").cast("long").alias("s"),
                  epoch_ms_to_timestamp("ms").alias("t"),
                  weekday_number(wall, "monday0").alias("m0"), weekday_number(wall, "sunday0").alias("s0"),
                  weekday_number(wall, "sunday1").alias("s1"), F.year(wall).alias("y")).first()
    assert r.w == dt.datetime(2018, 11, 1, 21, 1, 46, 796000)
    assert r.s == 1541106106
    assert (r.m0, r.s0, r.s1, r.y) == (3, 4, 5, 2018)


def test_iso_week_at_year_end(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 12, 31, 12, 0),)], "t timestamp_ntz")
    parts = df.select(*calendar_parts(F.col("t"))).first()
    assert parts.week == 1 and parts.year == 2018


def test_play_hash(spark):
    df = spark.createDataFrame([(182, "2018-11-01 21:01:46")], "s long, t string")
    assert df.select(hash_key("s", "t")).first()[0] == "6dc526031519db5bd00d5cd256a94ede"


def test_date_key(spark):
    df = spark.createDataFrame([(dt.date(2017, 2, 15),)], "d date")
    assert df.select(date_key("d")).first()[0] == 20170215


def test_coded_duration(spark):
    df = spark.createDataFrame([(1, None, 2), (2, 2, 2), (1, 1, 6)], "flag int, amount int, unit int")
    got = [r[0] for r in df.select(coded_duration_seconds("amount", "unit")).collect()]
    assert got == [None, 14 * 86_400, None]


def _person(spark, **values):
    """One made-up survey record with the given family columns set."""
    cols = ["SRVY_YR", "HHX", "INTV_QRT", "INTV_MON", "FMX", "FPX", "REGION", "WTFA", "SEX", "AGE_P",
            "QCADULT", "QCCHILD", "LCTIME10", "LCUNIT10", "LAHCC10", "LCTIME1", "LCUNIT1", "LAHCC1",
            "LAHCA1", "LATIME1", "LAUNIT1", "LAHCA5", "LATIME5", "LAUNIT5"]
    base = {"SRVY_YR": 2015, "HHX": "00000001", "INTV_QRT": 1, "INTV_MON": 3, "FMX": "01", "FPX": "01",
            "REGION": 1, "WTFA": 100, "SEX": 1, "AGE_P": 10}
    base.update(values)
    schema = ", ".join(f"{c} {'string' if c in ('HHX', 'FMX', 'FPX') else 'int'}" for c in cols)
    return spark.createDataFrame([tuple(base.get(c) for c in cols)], schema)
