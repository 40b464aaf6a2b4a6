"""Curated tables: one row per thing, whatever its spelling and however often it was sent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outbreak_lens.sources.publish import publish, report_path

PANEL_COUNTS = ("confirmed", "deaths", "recovered", "active", "new_cases", "new_deaths", "new_recovered")


def country_key(country: str = "country") -> Column:
    """A country name without its outer spaces, in lower case; accents and inner spaces count."""
    return F.lower(F.trim(country))


def curated_panel(country_daily: DataFrame, country_profile: DataFrame) -> DataFrame:
    """One row per country and day of the dated panel rows, with continent and population.

    The counts are those of one report, the largest by its counts in order.  The region is the
    one that the country gives on most days (of equals, the first in binary order).  Reports are
    first reduced to one per country, day and region; that leaves few enough rows per country to
    bring them together for the vote, and the day's report is chosen there too.
    """
    reduced = (country_daily.where(F.col("date").isNotNull())
               .groupBy(country_key().alias("country_key"), "date", "who_region")
               .agg(F.max(F.struct(*PANEL_COUNTS)).alias("report"))
               .repartition("country_key"))
    days = F.count(F.lit(1)).over(Window.partitionBy("country_key", "who_region"))
    vote = F.when(F.col("who_region").isNotNull(), F.struct((-F.col("days")).alias("order"), "who_region"))
    regions = (reduced.withColumn("days", days)
               .withColumn("region", F.min(vote).over(Window.partitionBy("country_key"))))
    panel = (regions.groupBy("country_key", "date", F.col("region.who_region").alias("who_region"))
             .agg(F.max("report").alias("report")))
    profiles = (country_profile.groupBy(country_key().alias("country_key"))
                .agg(F.min_by(F.struct("continent", "population"), "country").alias("profile")))
    return (panel.join(profiles, "country_key", "left")
            .select("country_key", "date", *[f"report.{c}" for c in PANEL_COUNTS], "who_region",
                    "profile.continent", "profile.population"))


def curate_country_panel(spark: SparkSession, country_daily: DataFrame, country_profile: DataFrame,
                         root: str) -> DataFrame:
    """Write the curated panel and, unchanged, the undated rows under ``root``; return the panel as written."""
    country_daily.where(F.col("date").isNull()).write.mode("overwrite").parquet(f"{root}/country_panel_undated")
    curated_panel(country_daily, country_profile).write.mode("overwrite").parquet(f"{root}/country_panel")
    return spark.read.parquet(f"{root}/country_panel")


def surveillance_cube(panel: DataFrame) -> DataFrame:
    """Cases and deaths of a curated panel for the world, regions, continents and countries, by period.

    Every country is first summed up per week, month, year and overall, with its latest known
    totals in each; these few rows then count in each of the places that the country belongs to.
    """
    def periods(**starts: Column) -> Column:
        none = F.lit(None).cast("date")
        return F.explode(F.array(F.struct(F.lit("all").alias("level"), none.alias("start")),
                                 *[F.struct(F.lit(level).alias("level"), start.alias("start")) for level, start in starts.items()]))

    def latest(total: str) -> Column:
        return F.max_by(total, F.when(F.col(total).isNotNull(), F.col("date"))).alias(total)

    period = periods(**{level: F.trunc("date", level) for level in ("year", "month", "week")})
    per_country = (panel.withColumn("period", period)
                   .groupBy("country_key", "who_region", "continent", "period")
                   .agg(F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"),
                        latest("confirmed"), latest("deaths")))
    places = {"world": F.lit(None).cast("string"), "region": F.col("who_region"), "continent": F.col("continent"),
              "country": F.col("country_key")}
    place = F.explode(F.array(*[F.struct(F.lit(level).alias("level"), name.alias("name")) for level, name in places.items()]))
    return (per_country.withColumn("place", place).groupBy("place", "period")
            .agg(F.count(F.lit(1)).alias("countries"),
                 *[F.sum(c).alias(c) for c in ("new_cases", "new_deaths", "confirmed", "deaths")])
            .select(F.col("place.level").alias("place_level"), F.col("place.name").alias("place"),
                    F.col("period.level").alias("period_level"), F.col("period.start").alias("period_start"),
                    "countries", "new_cases", "new_deaths", "confirmed", "deaths"))


def publish_surveillance_cube(spark: SparkSession, country_daily: DataFrame, country_profile: DataFrame,
                              analytics_root: str) -> DataFrame:
    """Publish the cube of the curated panel, replacing the previous copy, and return it as published."""
    publish(surveillance_cube(curated_panel(country_daily, country_profile)), analytics_root, "surveillance_cube")
    return spark.read.parquet(report_path(analytics_root, "surveillance_cube"))


CURATE_COUNTRY_PANEL_SQL = """
WITH p AS (SELECT lower(trim(country)) AS country_key, * FROM country_daily WHERE date IS NOT NULL),
c AS (SELECT *, row_number() OVER (PARTITION BY country_key, date ORDER BY confirmed DESC NULLS LAST,
        deaths DESC NULLS LAST, recovered DESC NULLS LAST, active DESC NULLS LAST, new_cases DESC NULLS LAST,
        new_deaths DESC NULLS LAST, new_recovered DESC NULLS LAST) AS rn FROM p),
v AS (SELECT country_key, who_region, count(DISTINCT date) AS days FROM p WHERE who_region IS NOT NULL GROUP BY ALL),
w AS (SELECT *, row_number() OVER (PARTITION BY country_key ORDER BY days DESC, who_region) AS rn FROM v),
f AS (SELECT lower(trim(country)) AS country_key, continent, population,
             row_number() OVER (PARTITION BY lower(trim(country)) ORDER BY country) AS rn FROM country_profile)
SELECT c.country_key, c.date, c.confirmed, c.deaths, c.recovered, c.active, c.new_cases, c.new_deaths,
       c.new_recovered, w.who_region, f.continent, f.population
FROM c LEFT JOIN w ON w.country_key = c.country_key AND w.rn = 1
LEFT JOIN f ON f.country_key = c.country_key AND f.rn = 1
WHERE c.rn = 1
"""

SURVEILLANCE_CUBE_SQL = f"""
WITH c AS ({CURATE_COUNTRY_PANEL_SQL}),
p AS (SELECT *, 'all' AS period_level, CAST(NULL AS DATE) AS period_start FROM c
      UNION ALL SELECT *, 'year', CAST(date_trunc('year', date) AS DATE) FROM c
      UNION ALL SELECT *, 'month', CAST(date_trunc('month', date) AS DATE) FROM c
      UNION ALL SELECT *, 'week', CAST(date_trunc('week', date) AS DATE) FROM c),
q AS (SELECT *, 'world' AS place_level, CAST(NULL AS VARCHAR) AS place FROM p
      UNION ALL SELECT *, 'region', who_region FROM p UNION ALL SELECT *, 'continent', continent FROM p
      UNION ALL SELECT *, 'country', country_key FROM p),
k AS (SELECT place_level, place, period_level, period_start, country_key, sum(new_cases) AS new_cases,
        sum(new_deaths) AS new_deaths, arg_max(confirmed, date) FILTER (WHERE confirmed IS NOT NULL) AS confirmed,
        arg_max(deaths, date) FILTER (WHERE deaths IS NOT NULL) AS deaths FROM q GROUP BY ALL)
SELECT place_level, place, period_level, period_start, count(*) AS countries, CAST(sum(new_cases) AS BIGINT) AS new_cases,
  CAST(sum(new_deaths) AS BIGINT) AS new_deaths, CAST(sum(confirmed) AS BIGINT) AS confirmed, CAST(sum(deaths) AS BIGINT) AS deaths
FROM k GROUP BY place_level, place, period_level, period_start
"""
