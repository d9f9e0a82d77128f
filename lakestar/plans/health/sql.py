"""Reference SQL (DuckDB dialect) for the health queries, over views named
like the raw tables.  Tests run these next to the Spark queries.

The survey families are listed from the survey's code book here (the Spark
code finds them by column name instead), so SQL that needs a family's
position in the file is not given.
"""

from lakestar.plans.health.codes import (ADULT_FROM_CHILD, DAILY_PARAMETERS, REGION_STATES,
                                         WEATHER_PARAMETERS)

_CHILD_NUMBERS = ["1", "2", "3", "4", "5", "6", "8", "9", "10", "11", "12", "13", "90", "91", "7A"]
_ADULT_NUMBERS = [str(n) for n in range(1, 14)] + ["15", "16", "17", "18", "90", "91"] + \
    [str(n) for n in range(19, 35)] + ["14A"]


def _families():
    out = []
    for n in _ADULT_NUMBERS:
        flag = f"LAHCA{n}_" if n.isdigit() and 19 <= int(n) <= 34 else f"LAHCA{n}"
        amount, unit = (f"LTIME{n}", f"LUNIT{n}") if n == "14A" else (f"LATIME{n}", f"LAUNIT{n}")
        out.append((flag, amount, unit))
    for n in _CHILD_NUMBERS:
        out.append((f"LAHCC{n}", f"LCTIME{n}", f"LCUNIT{n}"))
    return out


FAMILIES = _families()

_KEPT = """k AS (SELECT DISTINCT ON (SRVY_YR, HHX, FMX, FPX) * FROM survey_persons
            WHERE QCADULT IS NULL AND QCCHILD IS NULL)"""


def _family_branch(flag, amount, unit):
    filled = f"coalesce({flag}, {ADULT_FROM_CHILD[flag]})" if flag in ADULT_FROM_CHILD else flag
    return (f"SELECT SRVY_YR, HHX, FMX, FPX, INTV_MON, AGE_P, WTFA, SEX, REGION, '{flag}' AS code, "
            f"{filled} AS flag, {flag} AS own, {amount} AS amount, {unit} AS unit FROM k")


_DUR = ("CASE WHEN own IS NOT NULL AND amount IS NOT NULL AND unit IS NOT NULL THEN "
        "CAST(amount AS BIGINT) * CASE unit WHEN 1 THEN 86400 WHEN 2 THEN 604800 "
        "WHEN 3 THEN 2629746 WHEN 4 THEN 31556952 END END")
_BASE_SECONDS = "date_diff('day', DATE '1970-01-01', make_date(SRVY_YR, INTV_MON, 1)) * 86400"

SURVEY_ROWS = (f"WITH {_KEPT},\nfam AS (" + "\nUNION ALL ".join(_family_branch(*f) for f in FAMILIES)
               + f"),\nf AS (SELECT *, CASE WHEN flag = 1 THEN 1 ELSE 0 END AS problem, {_DUR} AS dur FROM fam),\n"
               f"g AS (SELECT *, make_timestamp(({_BASE_SECONDS} - dur) * 1000000) AS start FROM f)\n")

SURVEY_ROWS_BY_YEAR = SURVEY_ROWS + \
    "SELECT CAST(SRVY_YR AS INTEGER) AS year, count(*) AS rows FROM g GROUP BY 1 ORDER BY 1"

CONDITIONS_BY_INTERVIEW_MONTH = SURVEY_ROWS + """
SELECT CAST(SRVY_YR AS INTEGER) AS year, CAST(INTV_MON AS INTEGER) AS month, sum(problem) AS conditions
FROM g GROUP BY 1, 2 ORDER BY 1, 2"""

CONDITIONS_BY_ONSET_MONTH = SURVEY_ROWS + """
SELECT CAST(year(start) AS INTEGER) AS problem_start_yr, CAST(month(start) AS INTEGER) AS problem_start_month,
       sum(problem) AS conditions
FROM g GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST"""

SURVEY_FACT_WITHOUT_LINE = SURVEY_ROWS + """
SELECT CAST(FPX AS INTEGER) AS fpx, CAST(FMX AS INTEGER) AS fmx, CAST(HHX AS INTEGER) AS hhx,
       CAST(SRVY_YR AS INTEGER) AS year, CAST(INTV_MON AS INTEGER) AS month, AGE_P AS age_p,
       CAST(WTFA AS DOUBLE) AS wtfa, SEX AS sex, REGION AS region_c, code AS problem_code, problem,
       CAST(year(start) AS INTEGER) AS problem_start_yr, CAST(month(start) AS INTEGER) AS problem_start_month
FROM g"""

SURVEY_CONDITION_ONSETS = SURVEY_ROWS + """
SELECT CAST(SRVY_YR AS INTEGER) AS srvy_yr, HHX AS hhx, FMX AS fmx, FPX AS fpx, code AS family,
       dur AS duration_seconds, start AS onset
FROM g WHERE own IS NOT NULL AND amount IS NOT NULL AND unit IS NOT NULL"""

ADULT_SHARE_BY_REGION = f"""
WITH {_KEPT}, a AS (SELECT REGION FROM k WHERE AGE_P >= 18)
SELECT CAST(REGION AS INTEGER) AS region, count(*) AS adults,
       count(*) / (SELECT count(*) FROM a) AS share
FROM a WHERE REGION IN (1, 2, 3, 4) GROUP BY REGION
"""

_PARAMS = ", ".join(f"'{p}'" for p in WEATHER_PARAMETERS)
READING_CTES = f"""
r AS (SELECT state_code, county_code, date_local, trim(parameter_name) AS parameter,
             CASE WHEN isnan(arithmetic_mean) THEN NULL ELSE arithmetic_mean END AS value
      FROM daily_readings
      WHERE (feed <> '88101' OR coalesce(pollutant_standard = 'PM25 24-hour 2012', false))
        AND trim(parameter_name) IN ({_PARAMS})),
d AS (SELECT state_code, county_code, date_local, parameter, avg(value) AS value FROM r GROUP BY ALL),
m AS (SELECT state_code, county_code, CAST(year(date_local) AS INTEGER) AS y,
             CAST(month(date_local) AS INTEGER) AS mo, parameter, avg(value) AS value FROM d GROUP BY ALL)
"""


def _pivot_cols(names):
    return ", ".join(f"max(CASE WHEN parameter = '{p}' THEN value END) AS {c}" for p, c in names.items())


WEATHER_CTE = READING_CTES + f""",
s AS (SELECT state_code AS state_c, county_code AS county_c,
             CAST(year(make_date(y, mo, 1) + INTERVAL 1 MONTH) AS INTEGER) AS year,
             CAST(month(make_date(y, mo, 1) + INTERVAL 1 MONTH) AS INTEGER) AS month, parameter, value FROM m),
weather AS (SELECT state_c, county_c, year, month, {_pivot_cols(WEATHER_PARAMETERS)}
            FROM s GROUP BY state_c, county_c, year, month HAVING count(value) > 0)
"""

WEATHER_WITHOUT_ID = "WITH " + WEATHER_CTE + "SELECT * FROM weather"

WEATHER_OF_2016_WITHOUT_ID = WEATHER_WITHOUT_ID + \
    " WHERE (year = 2016 AND month > 1) OR (year = 2017 AND month = 1)"

WEATHER_ROWS_BY_YEAR = "WITH " + WEATHER_CTE + \
    "SELECT year, count(*) AS rows FROM weather GROUP BY year ORDER BY year"

PARTICULATE_BY_MONTH = "WITH " + WEATHER_CTE + \
    "SELECT year, month, avg(aqi_prev_month_avg) AS pm25 FROM weather GROUP BY 1, 2 ORDER BY 1, 2"

DAILY_PARAMETER_PIVOT = "WITH " + READING_CTES + f"""
SELECT state_code, county_code, date_local, {_pivot_cols(DAILY_PARAMETERS)}
FROM d GROUP BY state_code, county_code, date_local HAVING count(value) > 0
"""

PARTICULATE_MOVING_AVERAGE = "WITH " + READING_CTES + """,
p AS (SELECT state_code, county_code, date_local, value,
             date_diff('day', DATE '1970-01-01', date_local) AS dn
      FROM d WHERE parameter = 'PM2.5 - Local Conditions' AND value IS NOT NULL)
SELECT state_code, county_code, date_local,
       avg(value) OVER (PARTITION BY state_code, county_code ORDER BY dn RANGE BETWEEN 13 PRECEDING AND CURRENT ROW) AS pm25_14d,
       avg(value) OVER (PARTITION BY state_code, county_code ORDER BY dn RANGE BETWEEN 364 PRECEDING AND CURRENT ROW) AS pm25_365d
FROM p
"""

_REGION_CASE = "CASE " + " ".join(
    "WHEN state_name IN (" + ", ".join("'" + s.replace("'", "''") + "'" for s in states) + f") THEN {r}"
    for r, states in REGION_STATES.items()) + " ELSE -1 END"

STATE_DIM = f"""
SELECT DISTINCT state_code AS state_c, {_REGION_CASE} AS region_c, state_name AS state_n FROM daily_readings
"""

COUNTY_WITHOUT_ID = """
SELECT county_code AS county_c, state_code AS state_c, min(county_name) AS county_n
FROM daily_readings GROUP BY 1, 2
"""

PROBLEM_NAMES = SURVEY_ROWS + "SELECT DISTINCT code AS name FROM g"

REGION_MONTH_CTE = READING_CTES + f""",
st AS (SELECT DISTINCT state_code, {_REGION_CASE} AS region_c FROM daily_readings),
rm AS (SELECT st.region_c, m.y, m.mo, avg(m.value) AS pm25, m.y * 12 + m.mo - 1 AS idx
       FROM m JOIN st ON m.state_code = st.state_code
       WHERE m.parameter = 'PM2.5 - Local Conditions' AND m.value IS NOT NULL AND st.region_c <> -1
       GROUP BY st.region_c, m.y, m.mo)
"""

EXPOSURE_WITHOUT_LINE = SURVEY_ROWS.replace("WITH ", "WITH " + REGION_MONTH_CTE + ",\n", 1) + """,
cases AS (SELECT CAST(FPX AS INTEGER) AS fpx, CAST(FMX AS INTEGER) AS fmx, CAST(HHX AS INTEGER) AS hhx,
                 CAST(SRVY_YR AS INTEGER) AS year, REGION AS region_c, code AS problem_code,
                 year(start) * 12 + month(start) - 1 AS oidx
          FROM g WHERE problem = 1 AND start IS NOT NULL)
SELECT c.fpx, c.fmx, c.hhx, c.year, c.region_c, c.problem_code, avg(rm.pm25) AS pm25_12m,
       CAST(count(rm.pm25) AS INTEGER) AS months_covered
FROM cases c LEFT JOIN rm ON rm.region_c = c.region_c AND rm.idx BETWEEN c.oidx - 12 AND c.oidx - 1
GROUP BY ALL
"""

EXPOSURE_CORRELATION = "WITH " + REGION_MONTH_CTE + f""",
{_KEPT},
pp AS (SELECT REGION, SRVY_YR, INTV_MON,
              (""" + " OR ".join(
    f"coalesce({f}, 0) = 1" for f, _, _ in FAMILIES) + """) AS any_problem FROM k),
cells AS (SELECT REGION AS region_c, SRVY_YR * 12 + INTV_MON - 1 - 1 AS idx,
                 avg(CASE WHEN any_problem THEN 1.0 ELSE 0.0 END) AS share
          FROM pp GROUP BY 1, 2),
j AS (SELECT cells.share, rm.pm25 FROM cells JOIN rm ON cells.region_c = rm.region_c AND cells.idx = rm.idx)
SELECT count(*) AS cells,
       CASE WHEN count(*) >= 2 AND stddev_pop(pm25) > 0 AND stddev_pop(share) > 0 THEN corr(pm25, share) END AS correlation
FROM j
"""

HEALTH_ENVIRONMENT_COUNTS = SURVEY_ROWS.replace("WITH ", "WITH " + WEATHER_CTE + ",\n", 1) + """
SELECT 'region' AS table_name, 4 AS rows
UNION ALL SELECT 'state', (SELECT count(DISTINCT state_code) FROM daily_readings)
UNION ALL SELECT 'county', (SELECT count(*) FROM (SELECT DISTINCT county_code, state_code FROM daily_readings))
UNION ALL SELECT 'weather', (SELECT count(*) FROM weather)
UNION ALL SELECT 'nhis', (SELECT count(*) FROM g)
UNION ALL SELECT 'problems', (SELECT count(DISTINCT code) FROM g)
"""

REGION_MONTH_PM25 = "WITH " + REGION_MONTH_CTE + "SELECT region_c, y AS year, mo AS month, pm25 FROM rm"
