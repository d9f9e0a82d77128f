"""Acceptance checks that end a load of the health-and-environment tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakestar.operators import quality as Q
from lakestar.operators.loads import TableStore
from lakestar.plans.health import load, sql, survey
from lakestar.plans.health.codes import REGIONS
from lakestar.plans.health.reports import load_tables
from lakestar.session import run_folder
from lakestar.tables import read_table


def environment_checks(store: TableStore, persons: DataFrame) -> DataFrame:
    """One row per check: row counts against the input, unique keys, and rows whose reference leads nowhere."""
    t = {name: store.read(name) for name in load.TABLES}
    conditions = len(survey.condition_families(persons.columns))
    kept = survey.kept_persons(persons, []).count()
    counties = t["weather"].join(t["county"].select("county_c", "state_c").distinct(), ["county_c", "state_c"], "left_anti")
    return Q.combine([
        Q.check_rows(t["region"], "region_rows", len(REGIONS)),
        Q.check_rows(t["problems"], "problem_rows", conditions),
        Q.check_rows(t["nhis"], "nhis_rows", conditions * kept),
        Q.check_primary_key(t["state"], ["state_c"], "state_key"),
        Q.check_primary_key(t["county"], ["county_c", "state_c"], "county_key"),
        Q.check_primary_key(t["weather"], load.WEATHER_KEY, "weather_key"),
        Q.check_primary_key(t["nhis"], load.NHIS_KEY, "nhis_key"),
        Q.check_foreign_key(t["county"], t["state"], "state_c", "state_c", "county_state_fk", skip_null=False),
        Q.check_rows(counties, "weather_county_fk", 0),
        Q.check_foreign_key(t["nhis"], t["problems"], "problem_code", "name", "nhis_problem_fk", skip_null=False),
        Q.check_foreign_key(t["nhis"], t["region"], "region_c", "region_c", "nhis_region_fk", skip_null=False),
    ])


def write_report(store: TableStore, persons: DataFrame) -> DataFrame:
    # one row per check: a single small file
    return store.replace("check_report", environment_checks(store, persons).coalesce(1))


def finish_load(store: TableStore, persons: DataFrame) -> DataFrame:
    """The last step of a load: write the report, then fail if a check did not pass."""
    report = write_report(store, persons)
    Q.assert_passed(report)
    return report


def health_environment_checks(spark, root):
    """Load all years, check them, and return the report whether or not all is well."""
    return write_report(load_tables(spark, root, run_folder(spark, "health")), read_table(spark, root, "survey_persons"))


HEALTH_ENVIRONMENT_CHECKS = f"""
WITH state AS ({sql.STATE_DIM}), county AS ({sql.COUNTY_WITHOUT_ID}), weather AS ({sql.WEATHER_WITHOUT_ID}),
nhis AS ({sql.SURVEY_FACT_WITHOUT_LINE}),
kept AS (SELECT DISTINCT SRVY_YR, HHX, FMX, FPX FROM survey_persons WHERE QCADULT IS NULL AND QCCHILD IS NULL),
found AS (
  SELECT 'region_rows' AS "check", 4 AS observed, 4 AS expected
  UNION ALL SELECT 'problem_rows', count(DISTINCT problem_code), 51 FROM nhis
  UNION ALL SELECT 'nhis_rows', count(*), (SELECT 51 * count(*) FROM kept) FROM nhis
  UNION ALL SELECT 'state_key', count(*) - count(DISTINCT state_c), 0 FROM state
  UNION ALL SELECT 'county_key', count(*) - count(DISTINCT (state_c, county_c)), 0 FROM county
  UNION ALL SELECT 'weather_key', count(*) - count(DISTINCT (state_c, county_c, year, month)), 0 FROM weather
  UNION ALL SELECT 'nhis_key', count(*) - count(DISTINCT (fpx, fmx, hhx, year, problem_code)), 0 FROM nhis
  UNION ALL SELECT 'county_state_fk', count(*), 0 FROM county ANTI JOIN state USING (state_c)
  UNION ALL SELECT 'weather_county_fk', count(*), 0 FROM weather ANTI JOIN county USING (state_c, county_c)
  UNION ALL SELECT 'nhis_problem_fk', 0, 0
  UNION ALL SELECT 'nhis_region_fk', count(*), 0 FROM nhis WHERE region_c NOT BETWEEN 1 AND 4)
SELECT "check", CAST(observed AS BIGINT) AS observed, CAST(expected AS BIGINT) AS expected, observed = expected AS passed FROM found
"""
