"""Panel enrichment with country profiles: population and full profile joins on exact names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outbreak_lens.operators.joins import lookup_join
from outbreak_lens.plans.mortality import STAGED_COUNTRY_DAILY_SQL, STAGED_COUNTRY_PROFILE_SQL


def with_population(country_daily: DataFrame, country_profile: DataFrame) -> DataFrame:
    """Every panel row whose country has a profile, plus that profile's population."""
    joined = lookup_join(country_daily, country_profile.select("country", "population"),
                         "country", "inner")
    return joined.select(*country_daily.columns, "population")


def large_outbreaks_with_population(country_daily: DataFrame, country_profile: DataFrame,
                                    min_confirmed: int = 1000) -> DataFrame:
    """Panel reports above ``min_confirmed`` with population attached (five panel columns)."""
    large = (country_daily.filter(F.col("confirmed") > min_confirmed)
             .select("country", "date", "confirmed", "deaths", "recovered"))
    joined = lookup_join(large, country_profile.select("country", "population"), "country", "inner")
    return joined.select(*large.columns, "population")


def with_profile(country_daily: DataFrame, country_profile: DataFrame) -> DataFrame:
    """Every matched panel row with all profile columns; clashing profile names get a ``profile_`` prefix."""
    panel_cols = set(country_daily.columns)
    renamed = country_profile.select(
        "country",
        *[F.col(c).alias(f"profile_{c}" if c in panel_cols else c)
          for c in country_profile.columns if c != "country"])
    joined = lookup_join(country_daily, renamed, "country", "inner")
    return joined.select(*country_daily.columns, *[c for c in renamed.columns if c != "country"])


WITH_POPULATION_SQL = f"""
WITH cd AS ({STAGED_COUNTRY_DAILY_SQL}), cp AS ({STAGED_COUNTRY_PROFILE_SQL})
SELECT cd.*, cp.population FROM cd JOIN cp ON cd.country = cp.country
"""

LARGE_OUTBREAKS_WITH_POPULATION_SQL = f"""
WITH cd AS ({STAGED_COUNTRY_DAILY_SQL}), cp AS ({STAGED_COUNTRY_PROFILE_SQL})
SELECT cd.country, cd.date, cd.confirmed, cd.deaths, cd.recovered, cp.population
FROM cd JOIN cp ON cd.country = cp.country WHERE cd.confirmed > 1000
"""

WITH_PROFILE_SQL = f"""
WITH cd AS ({STAGED_COUNTRY_DAILY_SQL}), cp AS ({STAGED_COUNTRY_PROFILE_SQL})
SELECT cd.*, cp.continent, cp.population, cp.total_cases, cp.new_cases AS profile_new_cases,
  cp.total_deaths, cp.new_deaths AS profile_new_deaths, cp.total_recovered,
  cp.new_recovered AS profile_new_recovered, cp.active_cases
FROM cd JOIN cp ON cd.country = cp.country
"""
