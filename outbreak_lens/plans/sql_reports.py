"""SQL surface: staged tables exposed as session views and three reports written in Spark SQL."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from outbreak_lens.plans.mortality import STAGED_COUNTRY_DAILY_SQL

DEFAULT_AFTER = dt.date(2021, 4, 1)


def register_views(tables: Mapping[str, DataFrame]) -> list[str]:
    """Register each DataFrame as a temporary view under its table name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)


TOP_CONFIRMED_SPARK_SQL = """
SELECT country, SUM(confirmed) AS total_confirmed
FROM country_daily
GROUP BY country
ORDER BY total_confirmed DESC, country ASC
LIMIT :n
"""

DEATH_RANKING_SPARK_SQL = """
SELECT country, try_divide(SUM(deaths), SUM(confirmed)) * 100 AS death_pct
FROM country_daily
GROUP BY country
ORDER BY death_pct DESC NULLS LAST, country ASC
"""

# No task holds a whole country: rows are ordered per (country, day),
# repeated rows collapse with their count, each day passes its last six rows to the next days
# through a window over one row per (country, day), and repeated rows are expanded again in
# blocks spread over tasks.
ROLLING_NEW_CASES_SPARK_SQL = """
WITH runs AS (
  SELECT country, date, new_cases, COUNT(*) AS m
  FROM country_daily WHERE date > :after
  GROUP BY country, date, new_cases
),
within_day AS (
  SELECT *,
    collect_list(named_struct('v', new_cases, 'm', m)) OVER (PARTITION BY country, date
      ORDER BY new_cases ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS pre,
    collect_list(named_struct('v', new_cases, 'm', m)) OVER (PARTITION BY country, date
      ORDER BY new_cases ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS tail,
    row_number() OVER (PARTITION BY country, date ORDER BY new_cases DESC) AS from_end
  FROM runs
),
day_context AS (
  SELECT country, date,
    flatten(collect_list(tail) OVER (PARTITION BY country ORDER BY date
      ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)) AS ctx
  FROM within_day WHERE from_end = 1
),
prior AS (
  SELECT w.country, w.date, w.new_cases, w.m,
    flatten(transform(concat(c.ctx, w.pre),
                      p -> array_repeat(p.v, CAST(least(p.m, 6) AS INT)))) AS seen
  FROM within_day w JOIN day_context c ON w.country = c.country AND w.date = c.date
),
head AS (
  SELECT country, date, new_cases, concat(seen, array_repeat(new_cases, j)) AS seen_j
  FROM prior LATERAL VIEW explode(sequence(0, CAST(least(m, 6) AS INT) - 1)) copies AS j
),
framed AS (
  SELECT country, date, new_cases,
    slice(seen_j, greatest(size(seen_j) - 5, 1), 6) AS frame
  FROM head
),
blocks AS (
  SELECT /*+ REPARTITION(country, date, b) */ country, date, new_cases, m, b
  FROM prior LATERAL VIEW explode(sequence(0, CAST((m - 7) DIV 100000 AS INT))) bs AS b
  WHERE m > 6
)
SELECT country, date,
  ROUND((aggregate(frame, 0D, (acc, v) -> acc + v) + new_cases) / (size(frame) + 1), 2) AS rolling_avg
FROM framed
UNION ALL
SELECT country, date, ROUND(CAST(new_cases AS DOUBLE), 2) AS rolling_avg
FROM blocks LATERAL VIEW explode(sequence(1, CAST(least(100000, m - 6 - b * 100000) AS INT))) r AS i
ORDER BY country, date
"""


def sql_top_confirmed(spark: SparkSession, n: int = 10) -> DataFrame:
    """The ``n`` countries with the largest summed confirmed column (case-days), from the ``country_daily`` view."""
    return spark.sql(TOP_CONFIRMED_SPARK_SQL, args={"n": n})


def sql_death_ranking(spark: SparkSession) -> DataFrame:
    """Every country by summed deaths over summed confirmed in percent, NULL on a zero total."""
    return spark.sql(DEATH_RANKING_SPARK_SQL)


def sql_rolling_new_cases(spark: SparkSession, after: dt.date = DEFAULT_AFTER) -> DataFrame:
    """Seven-row mean of new cases per country over reports strictly after ``after``.

    The filter runs before the window, so frames restart at the cut-off.  The statement works day
    by day, so no task holds a whole country.
    """
    return spark.sql(ROLLING_NEW_CASES_SPARK_SQL, args={"after": after})


SQL_TOP_CONFIRMED_SQL = f"""
WITH cd AS ({STAGED_COUNTRY_DAILY_SQL})
SELECT country, CAST(sum(confirmed) AS BIGINT) AS total_confirmed FROM cd
GROUP BY country ORDER BY total_confirmed DESC, country LIMIT 10
"""

SQL_DEATH_RANKING_SQL = f"""
WITH cd AS ({STAGED_COUNTRY_DAILY_SQL})
SELECT country, sum(deaths) / nullif(sum(confirmed), 0) * 100 AS death_pct FROM cd
GROUP BY country ORDER BY death_pct DESC NULLS LAST, country
"""

SQL_ROLLING_NEW_CASES_SQL = f"""
WITH cd AS ({STAGED_COUNTRY_DAILY_SQL})
SELECT country, date,
  CAST(round(CAST(CAST(avg(new_cases) OVER (PARTITION BY country ORDER BY date, new_cases
       ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS rolling_avg
FROM cd WHERE date > DATE '2021-04-01'
ORDER BY country, date
"""
