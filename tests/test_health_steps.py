"""Health loads that stop half-way, and the checks that end them."""

import pytest
from pyspark.sql import functions as F

from lakestar.operators.quality import QualityCheckError
from lakestar.plans.health import checks, load
from lakestar.tables import read_table
from tests.conftest import data_dir


def test_a_stopped_load_goes_on_with_the_first_unfinished_year(spark, tmp_out):
    readings, persons = read_table(spark, data_dir(), "daily_readings"), read_table(spark, data_dir(), "survey_persons")
    asked = []

    def run(broken=None, **options):
        asked.clear()

        def persons_of(year):
            asked.append(year)
            if year == broken:
                raise OSError("made-up failure")
            return load.persons_in_year(persons, year)

        return load.load_health_environment(spark, lambda y: load.readings_in_year(readings, y), persons_of, tmp_out,
                                            sensor_years=(2015,), survey_years=(2015, 2016, 2017), **options)

    with pytest.raises(OSError):
        run(broken=2016)
    store = run()
    assert asked == [2016, 2017]
    counts = {r.year: r["count"] for r in store.read("nhis").groupBy("year").count().collect()}
    assert set(counts) == {2015, 2016, 2017}
    run()
    assert asked == []
    store = run(reload=[2016])
    assert asked == [2016] and {r.year: r["count"] for r in store.read("nhis").groupBy("year").count().collect()} == counts

    loaded = persons.where("SRVY_YR < 2018")
    assert checks.finish_load(store, loaded).where("passed").count() == 11
    # a county is lost: the report is written before the run fails
    county = store.read("county")
    store.replace("county", county.where(F.col("id") != county.agg(F.min("id")).first()[0]))
    with pytest.raises(QualityCheckError, match=r"weather_county_fk \(\d+ instead of 0\)"):
        checks.finish_load(store, loaded)
    assert [r.check for r in store.read("check_report").where("not passed").collect()] == ["weather_county_fk"]
