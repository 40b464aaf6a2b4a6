"""Sub-national drill-down: county reports rolled up to states, the top states and key skew.

County reports are the largest table and one state can hold a large share of its rows.  Every
report here is a grouped aggregate, which Spark combines map-side before the shuffle, so a
hot state costs each task one partial row rather than all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outbreak_lens.operators import skew
from outbreak_lens.operators.ranking import desc_nulls_last, top_k


def state_rollup(county_reports: DataFrame) -> DataFrame:
    """Per exact (state, country): mean coordinates, row count and summed running totals."""
    return county_reports.groupBy("state", "country").agg(
        F.avg("lat").alias("avg_lat"),
        F.avg("lon").alias("avg_lon"),
        F.count(F.lit(1)).alias("county_records"),
        F.sum("confirmed").alias("total_confirmed"),
        F.sum("deaths").alias("total_deaths"),
    )


def top_affected_states(county_reports: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` (state, country) groups with the most summed confirmed cases."""
    rolled = state_rollup(county_reports).select("state", "country", "total_confirmed")
    return top_k(rolled, [desc_nulls_last("total_confirmed"), F.col("state").asc(),
                          F.col("country").asc()], n)


def state_skew_summary(county_reports: DataFrame) -> DataFrame:
    """One row summarising how county report rows spread over states."""
    return skew.key_skew_summary(county_reports, "state")


def key_frequencies(county_reports: DataFrame) -> DataFrame:
    """Rows per state, most frequent first."""
    return skew.key_frequencies(county_reports, ["state"])


def salted_state_confirmed(county_reports: DataFrame, buckets: int = 5, seed: int = 17) -> DataFrame:
    """Confirmed per state summed in two salted stages."""
    return skew.salted_sum(county_reports, ["state"], "confirmed", buckets, seed)


STAGED_COUNTY_REPORTS_SQL = """
    SELECT coalesce(uid, 0) AS uid, coalesce(iso2, 'Unknown') AS iso2,
           coalesce(iso3, 'Unknown') AS iso3, coalesce(code3, 0) AS code3,
           coalesce(fips, 'Unknown') AS fips, coalesce(county, 'Unknown') AS county,
           coalesce(state, 'Unknown') AS state, coalesce(country, 'Unknown') AS country,
           coalesce(lat, 0) AS lat, coalesce(lon, 0) AS lon, confirmed, deaths
    FROM county_reports
"""

STATE_ROLLUP_SQL = f"""
WITH c AS ({STAGED_COUNTY_REPORTS_SQL})
SELECT state, country, avg(lat) AS avg_lat, avg(lon) AS avg_lon, count(*) AS county_records,
  CAST(sum(confirmed) AS BIGINT) AS total_confirmed, CAST(sum(deaths) AS BIGINT) AS total_deaths
FROM c GROUP BY state, country
"""

TOP_AFFECTED_STATES_SQL = f"""
WITH r AS ({STATE_ROLLUP_SQL})
SELECT state, country, total_confirmed FROM r
ORDER BY total_confirmed DESC NULLS LAST, state, country LIMIT 10
"""

STATE_SKEW_SUMMARY_SQL = f"""
WITH c AS ({STAGED_COUNTY_REPORTS_SQL}),
k AS (SELECT state, count(*) AS n FROM c GROUP BY state)
SELECT count(*) AS n_keys, min(state) AS min_key, max(state) AS max_key,
  avg(n) AS mean_rows, stddev_samp(n) AS stddev_rows, min(n) AS min_rows, max(n) AS max_rows
FROM k
"""

KEY_FREQUENCIES_SQL = f"""
WITH c AS ({STAGED_COUNTY_REPORTS_SQL})
SELECT state, count(*) AS record_count FROM c GROUP BY state ORDER BY record_count DESC, state
"""

SALTED_SUM_SQL = f"""
WITH c AS ({STAGED_COUNTY_REPORTS_SQL})
SELECT state, CAST(sum(confirmed) AS BIGINT) AS total FROM c GROUP BY state
"""
