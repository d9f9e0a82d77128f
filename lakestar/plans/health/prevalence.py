"""Survey-weighted share of the population that reports each health condition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestar.plans.health.survey import IDENTITY, condition_families, usable_records
from lakestar.tables import read_table


def prevalence_by_region(persons: DataFrame) -> DataFrame:
    """Persons asked, persons reporting and weighted share, by year, region and condition.

    Child conditions are put to persons under 18, adult ones to the rest.  All
    conditions are added up side by side in one aggregate; only its rows, one per
    year and region, are then turned into one row per condition.
    """
    flags = [flag for flag, _, _ in condition_families(persons.columns)]
    kept = usable_records(persons).select(*IDENTITY, "REGION", "AGE_P", "WTFA", *flags).distinct()
    young = F.coalesce(F.col("AGE_P") < 18, F.lit(False))
    sums = []
    for name, base in (("child", young), ("adult", ~young)):
        sums += [F.count_if(base).alias(f"{name}_persons"), F.sum(F.when(base, F.col("WTFA"))).alias(f"{name}_weight")]
    for flag in flags:
        yes = (F.col(flag) == 1) & (young if _of_child(flag) else ~young)
        sums.append(F.struct(F.count_if(yes).alias("reporting"), F.coalesce(F.sum(F.when(yes, F.col("WTFA"))), F.lit(0.0)).alias("weight"),
                             F.count(flag).alias("answers")).alias(flag))
    wide = kept.groupBy(F.col("SRVY_YR").cast("int").alias("year"), F.col("REGION").cast("int").alias("region_c")).agg(*sums)
    rows = [F.struct(F.lit(flag).alias("problem_code"), F.col(f"{base}_persons").alias("persons"), F.col(f"{base}_weight").alias("base"),
                     F.col(flag).alias("found")) for flag in flags for base in (["child"] if _of_child(flag) else ["adult"])]
    long = wide.select("year", "region_c", F.explode(F.array(*rows)).alias("row")).select("year", "region_c", "row.*")
    asked = F.sum("found.answers").over(Window.partitionBy("year", "problem_code")) > 0
    return (long.withColumn("asked", asked).where("persons > 0")
            .select("year", "region_c", "problem_code", "persons", F.when(F.col("asked"), F.col("found.reporting")).alias("reporting"),
                    F.when(F.col("asked"), F.try_divide("found.weight", "base")).alias("prevalence")))


def prevalence_margins(persons: DataFrame) -> DataFrame:
    """Prevalence with its standard error and a 95% interval, by year, region and condition.

    The survey draws whole households, whose members resemble each other, so the
    error comes from how much households differ.  Each household is first reduced
    to one row: the weight of those asked and, per condition, of those reporting.
    Sums of their squares and products then give the spread around any share.
    """
    flags = [flag for flag, _, _ in condition_families(persons.columns)]
    kept = usable_records(persons).select(*IDENTITY, "REGION", "AGE_P", "WTFA", *flags).distinct()
    young = F.coalesce(F.col("AGE_P") < 18, F.lit(False))
    groups = [F.col("SRVY_YR").cast("int").alias("year"), F.col("REGION").cast("int").alias("region_c")]
    asked = [F.sum(F.when(base, F.col("WTFA"))).alias(name) for name, base in (("child", young), ("adult", ~young))]
    yes = [F.coalesce(F.sum(F.when((F.col(flag) == 1) & (young if _of_child(flag) else ~young), F.col("WTFA"))), F.lit(0.0)).alias(flag) for flag in flags]
    households = kept.groupBy(*groups, "HHX").agg(*asked, *yes)
    sums = []
    for flag in flags:
        base = F.col("child" if _of_child(flag) else "adult")
        sums.append(F.struct(F.lit(flag).alias("problem_code"), F.count(base).alias("households"), F.sum(base).alias("base"),
                             F.sum(base * base).alias("bb"), F.sum(base * F.col(flag)).alias("ab"),
                             F.sum(F.when(base.isNotNull(), F.col(flag) * F.col(flag))).alias("aa")).alias(flag))
    spread = (households.groupBy("year", "region_c").agg(*sums)
              .select("year", "region_c", F.explode(F.array(*flags)).alias("row")).select("year", "region_c", "row.*"))
    p, n = F.col("prevalence"), F.col("households")
    squares = F.greatest(F.col("aa") - 2 * p * F.col("ab") + p * p * F.col("bb"), F.lit(0.0))
    # where all or none report, nothing but rounding is left
    error = F.when(n > 1, F.when(p.isin(0.0, 1.0), 0.0).otherwise(F.sqrt(squares * n / (n - 1)) / F.col("base")))
    margin = 1.96 * F.col("standard_error")
    return (prevalence_by_region(persons).select("year", "region_c", "problem_code", "prevalence")
            .join(spread, ["year", "region_c", "problem_code"]).withColumn("standard_error", F.when(p.isNotNull(), error))
            .select("year", "region_c", "problem_code", "households", "prevalence", "standard_error",
                    F.when(margin.isNotNull(), F.greatest(p - margin, F.lit(0.0))).alias("low"),
                    F.when(margin.isNotNull(), F.least(p + margin, F.lit(1.0))).alias("high")))


def _of_child(flag: str) -> bool:
    return flag.startswith("LAHCC")


def condition_prevalence(spark, root):
    return prevalence_by_region(read_table(spark, root, "survey_persons"))


def condition_prevalence_margins(spark, root):
    return prevalence_margins(read_table(spark, root, "survey_persons"))


CONDITION_PREVALENCE = """
WITH kept AS (
  SELECT DISTINCT SRVY_YR, HHX, FMX, FPX, REGION, WTFA, coalesce(AGE_P < 18, false) AS young, COLUMNS('^LAHC[AC]')
  FROM survey_persons WHERE QCADULT IS NULL AND QCCHILD IS NULL),
answers AS (
  SELECT SRVY_YR, REGION, WTFA, young, problem_code, nullif(flag, -1) AS flag
  FROM (UNPIVOT (SELECT SRVY_YR, HHX, FMX, FPX, REGION, WTFA, young, coalesce(COLUMNS('^LAHC[AC]'), -1) FROM kept)
        ON COLUMNS('^LAHC[AC]') INTO NAME problem_code VALUE flag)),
asked AS (SELECT SRVY_YR, problem_code, count(flag) > 0 AS asked FROM answers GROUP BY ALL)
SELECT CAST(SRVY_YR AS INTEGER) AS year, CAST(REGION AS INTEGER) AS region_c, problem_code, count(*) AS persons,
       CASE WHEN asked THEN count(*) FILTER (WHERE flag = 1) END AS reporting,
       CASE WHEN asked THEN coalesce(sum(WTFA) FILTER (WHERE flag = 1), 0) / nullif(sum(WTFA), 0) END AS prevalence
FROM answers JOIN asked USING (SRVY_YR, problem_code)
WHERE young = (problem_code LIKE 'LAHCC%')
GROUP BY SRVY_YR, REGION, problem_code, asked
"""

CONDITION_PREVALENCE_MARGINS = f"""
WITH share AS ({CONDITION_PREVALENCE}),
kept AS (
  SELECT DISTINCT SRVY_YR, HHX, FMX, FPX, REGION, WTFA, coalesce(AGE_P < 18, false) AS young, COLUMNS('^LAHC[AC]')
  FROM survey_persons WHERE QCADULT IS NULL AND QCCHILD IS NULL),
answers AS (
  UNPIVOT (SELECT SRVY_YR, HHX, FMX, FPX, REGION, WTFA, young, coalesce(COLUMNS('^LAHC[AC]'), -1) FROM kept)
  ON COLUMNS('^LAHC[AC]') INTO NAME problem_code VALUE flag),
d AS (
  SELECT year, region_c, problem_code, prevalence, sum(WTFA * (CAST(flag = 1 AS INTEGER) - prevalence)) AS d, sum(WTFA) AS w
  FROM answers JOIN share USING (problem_code)
  WHERE year = SRVY_YR AND region_c = REGION AND young = (problem_code LIKE 'LAHCC%')
  GROUP BY year, region_c, problem_code, prevalence, HHX),
e AS (
  SELECT year, region_c, problem_code, count(*) AS households, prevalence,
         CASE WHEN count(*) > 1 THEN sqrt(count(*) / (count(*) - 1) * sum(d * d)) / sum(w) END AS standard_error
  FROM d GROUP BY ALL)
SELECT *, CASE WHEN standard_error IS NOT NULL THEN greatest(0, prevalence - 1.96 * standard_error) END AS low,
       CASE WHEN standard_error IS NOT NULL THEN least(1, prevalence + 1.96 * standard_error) END AS high
FROM e
"""
