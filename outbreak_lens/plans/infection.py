"""Infection reports: cases per 1,000 people, the highest rates, and WHO-region rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outbreak_lens.functions import per_thousand
from outbreak_lens.operators.joins import lookup_join
from outbreak_lens.operators.ranking import desc_nulls_last, top_k
from outbreak_lens.plans.mortality import STAGED_COUNTRY_PROFILE_SQL


def cases_per_1000(country_profile: DataFrame) -> DataFrame:
    """Every staged profile plus confirmed and active cases per 1,000 people (NULL for zero population)."""
    return country_profile.withColumns({
        "confirmed_per_1000": per_thousand("total_cases", "population"),
        "active_per_1000": per_thousand("active_cases", "population"),
    })


def top_infection_rate(country_profile: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` profiles with the highest rounded confirmed cases per 1,000 people."""
    return top_k(cases_per_1000(country_profile),
                 [desc_nulls_last("confirmed_per_1000"), F.col("country").asc()], n)


def region_infection_ranking(country_profile: DataFrame, province_daily: DataFrame) -> DataFrame:
    """WHO regions by confirmed cases per 1,000 people.

    Countries map to regions through the distinct (country, who_region) pairs of the province
    panel, so provinces and days do not multiply a country; the distinct is a partial
    aggregate, so each task ships only its own distinct pairs.  A country mapped to two regions
    counts in both; countries on one side only drop out.
    """
    mapping = province_daily.select("country", "who_region").distinct()
    profiles = country_profile.select("country", "total_cases", "population")
    # The profiles (one row per country) are the side checked for broadcasting; the mapping
    # is computed once, inside the join.
    joined = lookup_join(mapping, profiles, "country", "inner")
    return (joined.groupBy("who_region")
            .agg(F.sum("total_cases").alias("total_cases"),
                 F.sum("population").alias("total_population"))
            .withColumn("confirmed_per_1000", per_thousand("total_cases", "total_population"))
            .orderBy(desc_nulls_last("confirmed_per_1000"), F.col("who_region").asc()))


STAGED_PROVINCE_DAILY_SQL = """
    SELECT coalesce(province, 'Unknown') AS province, coalesce(country, 'Unknown') AS country,
           coalesce(lat, 0) AS lat, coalesce(lon, 0) AS lon, date,
           coalesce(confirmed, 0) AS confirmed, coalesce(deaths, 0) AS deaths,
           coalesce(recovered, 0) AS recovered, coalesce(active, 0) AS active,
           coalesce(who_region, 'Unknown') AS who_region
    FROM province_daily
"""

CASES_PER_1000_SQL = f"""
WITH cp AS ({STAGED_COUNTRY_PROFILE_SQL})
SELECT *,
  CAST(round(CAST(CAST(total_cases / nullif(population, 0) * 1000 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS confirmed_per_1000,
  CAST(round(CAST(CAST(active_cases / nullif(population, 0) * 1000 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS active_per_1000
FROM cp
"""

TOP_INFECTION_RATE_SQL = f"""
WITH r AS ({CASES_PER_1000_SQL})
SELECT * FROM r ORDER BY confirmed_per_1000 DESC NULLS LAST, country ASC LIMIT 10
"""

REGION_INFECTION_RANKING_SQL = f"""
WITH cp AS ({STAGED_COUNTRY_PROFILE_SQL}), pd AS ({STAGED_PROVINCE_DAILY_SQL}),
m AS (SELECT DISTINCT country, who_region FROM pd)
SELECT m.who_region, CAST(sum(cp.total_cases) AS BIGINT) AS total_cases,
  CAST(sum(cp.population) AS BIGINT) AS total_population,
  CAST(round(CAST(CAST(sum(cp.total_cases) / nullif(sum(cp.population), 0) * 1000 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS confirmed_per_1000
FROM cp JOIN m ON cp.country = m.country
GROUP BY m.who_region
ORDER BY confirmed_per_1000 DESC NULLS LAST, who_region
"""
