"""Monthly particulate means for every county, gaps filled from the nearest one that has a value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.plans.health import sensors, sql
from lakestar.tables import read_table

EARTH_KM = 6371.0
PM25 = "aqi_prev_month_avg"


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance over the surface of a sphere, by the haversine formula."""
    a, b = F.radians(lat1), F.radians(lat2)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def site_points(readings: DataFrame) -> DataFrame:
    """Different places of each county's monitors."""
    known = ~F.isnan("latitude") & ~F.isnan("longitude")
    return (readings.where(known).select(F.col("state_code").alias("state_c"), F.col("county_code").alias("county_c"), "latitude", "longitude")
            .where("latitude is not null and longitude is not null").distinct())


def filled(weather: DataFrame, points: DataFrame) -> DataFrame:
    """Each row of ``weather`` with its own particulate mean, or that of the nearest county in the same month.

    Distances are worked out once per two counties, from the counties with a gap to
    all others.  A country has a fixed number of counties, a few thousand, however
    many readings they send; months only multiply the small table of distances.
    """
    key = ["state_c", "county_c"]
    has = weather.where(F.col(PM25).isNotNull())
    gaps = weather.where(F.col(PM25).isNull()).select(*key, "year", "month")
    needy = points.join(gaps.select(*key).distinct(), key).alias("n")
    donors = points.join(has.select(*key).distinct(), key).alias("d")
    km = great_circle_km(F.col("n.latitude"), F.col("n.longitude"), F.col("d.latitude"), F.col("d.longitude"))
    elsewhere = (F.col("n.state_c") != F.col("d.state_c")) | (F.col("n.county_c") != F.col("d.county_c"))
    distances = (needy.join(donors, elsewhere)
                 .groupBy("n.state_c", "n.county_c", F.col("d.state_c").alias("from_state_c"), F.col("d.county_c").alias("from_county_c"))
                 .agg(F.min(km).alias("distance_km")))
    values = has.select(F.col("state_c").alias("from_state_c"), F.col("county_c").alias("from_county_c"), "year", "month", F.col(PM25).alias("pm25"))
    best = F.min(F.struct("distance_km", "from_state_c", "from_county_c", "pm25")).alias("best")
    nearest = (gaps.join(distances, key).join(values, ["from_state_c", "from_county_c", "year", "month"])
               .groupBy(*key, "year", "month").agg(best))
    columns = ["pm25", "from_state_c", "from_county_c", "distance_km"]
    own = has.select(*key, "year", "month", F.col(PM25).alias("pm25"), F.col("state_c").alias("from_state_c"),
                     F.col("county_c").alias("from_county_c"), F.lit(0.0).alias("distance_km"))
    return own.union(gaps.join(nearest, [*key, "year", "month"], "left").select(*key, "year", "month", *[f"best.{c}" for c in columns]))


def particulate_gaps_filled(spark, root):
    readings = read_table(spark, root, "daily_readings")
    return filled(sensors.weather_rows(readings), site_points(readings))


PARTICULATE_GAPS_FILLED = f"""
WITH w AS ({sql.WEATHER_WITHOUT_ID}),
p AS (
  SELECT DISTINCT state_code AS s, county_code AS c, radians(latitude) AS a, radians(longitude) AS o FROM daily_readings
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)),
km AS (
  SELECT x.s, x.c, y.s AS from_s, y.c AS from_c,
         min(2 * 6371 * asin(sqrt(sin((y.a - x.a) / 2) ** 2 + cos(x.a) * cos(y.a) * sin((y.o - x.o) / 2) ** 2))) AS km
  FROM p x JOIN p y ON (x.s, x.c) <> (y.s, y.c) GROUP BY ALL),
near AS (
  SELECT w.state_c, w.county_c, w.year, w.month, v.aqi_prev_month_avg AS pm25, from_s, from_c, km
  FROM w JOIN km ON w.state_c = s AND w.county_c = c
  JOIN w v ON v.state_c = from_s AND v.county_c = from_c AND v.year = w.year AND v.month = w.month
  WHERE w.aqi_prev_month_avg IS NULL AND v.aqi_prev_month_avg IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY w.state_c, w.county_c, w.year, w.month ORDER BY km, from_s, from_c) = 1)
SELECT w.state_c, w.county_c, w.year, w.month, coalesce(aqi_prev_month_avg, pm25) AS pm25,
       CASE WHEN aqi_prev_month_avg IS NULL THEN from_s ELSE w.state_c END AS from_state_c,
       CASE WHEN aqi_prev_month_avg IS NULL THEN from_c ELSE w.county_c END AS from_county_c,
       CASE WHEN aqi_prev_month_avg IS NULL THEN km ELSE 0 END AS distance_km
FROM w LEFT JOIN near USING (state_c, county_c, year, month)
"""
