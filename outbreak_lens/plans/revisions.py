"""How published figures changed afterwards: totals as they were known then beside what is known now."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outbreak_lens.functions import month_ends, utc_day
from outbreak_lens.operators.merge import read_current, upsert_latest


def state_totals_as_known(county_reports: DataFrame, first: dt.date = dt.date(2021, 3, 31),
                          last: dt.date = dt.date(2023, 2, 28)) -> DataFrame:
    """Confirmed totals per state at every month's end: as known then, as known now, and the revision.

    A county's figure at a month's end is that of its latest-dated report up to then (of several,
    the one received last, then the larger, then the smaller state name).  A report can first
    matter at the end of the month it is dated in, and for what was known then at the end of the
    month it was received in.  So reports are reduced to the best one per county and pair of such
    months, combined map-side; the best so far over a county's months gives its figures, and no
    report is compared with every month.
    """
    ends = month_ends(first, last)
    best = F.min(F.struct((-F.unix_date("date")).alias("day"), (-F.unix_micros("received_at")).alias("received"),
                          (-F.col("confirmed")).alias("confirmed"), F.trim("state").alias("state")))

    def month_end(day: Column | str) -> Column:
        return F.greatest(F.last_day(day), F.lit(ends[0]))

    received = F.greatest("date", F.date_from_unix_date(utc_day("received_at")))
    reduced = (county_reports.dropna(subset=["uid", "date", "received_at", "confirmed"])
               .groupBy("uid", month_end("date").alias("now"), month_end(received).alias("then"))
               .agg(best.alias("best")))
    kinds = F.explode(F.array(F.struct(F.lit(True).alias("known"), F.col("then").alias("since")),
                              F.struct(F.lit(False).alias("known"), F.col("now").alias("since")))).alias("kind")
    monthly = reduced.select("uid", "best", kinds).groupBy("uid", "kind.known", "kind.since").agg(F.min("best").alias("best"))
    by_month = Window.partitionBy("uid", "known").orderBy("since")
    figures = monthly.select("known", "since", F.lead("since").over(by_month).alias("until"),
                             F.min("best").over(by_month).alias("best"))
    held = F.filter(F.array(*map(F.lit, ends)),
                    lambda day: (day >= F.col("since")) & F.coalesce(day < F.col("until"), F.lit(True)))
    confirmed = -F.col("best.confirmed")
    return (figures.select("known", F.col("best.state").alias("state"), confirmed.alias("confirmed"),
                           F.explode(held).alias("as_of"))
            .groupBy("state", "as_of")
            .agg(F.sum(F.when(F.col("known"), F.col("confirmed"))).alias("known_confirmed"),
                 F.sum(F.when(~F.col("known"), F.col("confirmed"))).alias("current_confirmed"))
            .withColumn("revision", F.col("current_confirmed") - F.col("known_confirmed")))


def report_versions(received: DataFrame) -> DataFrame:
    """Every figure of a county-day with the time in which it was current, from one row per time of receipt.

    A report that repeats the figures before it opens no new version.
    """
    in_order = Window.partitionBy("uid", "date").orderBy("received_at")
    figures = F.struct("confirmed", "deaths")
    changes = received.withColumn("__before", F.lag(figures).over(in_order)).where(
        F.col("__before").isNull() | ~figures.eqNullSafe(F.col("__before")))
    return changes.select("uid", "date", F.row_number().over(in_order).alias("version"), "confirmed", "deaths",
                          F.col("received_at").alias("known_from"), F.lead("received_at").over(in_order).alias("known_until"))


def county_report_history(spark: SparkSession, county_reports: DataFrame, table_path: str) -> DataFrame:
    """Add reports to the persistent history at ``table_path`` and return all versions of all county-days.

    The table keeps one row per county, date and time of receipt (of several, the larger figures), so
    batches may come in any order, and again.
    """
    reports = county_reports.select("uid", "date", "received_at", "confirmed", "deaths")
    upsert_latest(spark, reports, table_path, keys=("uid", "date", "received_at"), precedence=("confirmed", "deaths"))
    return report_versions(read_current(spark, table_path, reports.schema))


COUNTY_REPORT_HISTORY_SQL = """
WITH r AS (SELECT uid, date, received_at, confirmed, deaths, row_number() OVER (PARTITION BY uid, date, received_at
             ORDER BY confirmed DESC NULLS LAST, deaths DESC NULLS LAST) AS rn FROM county_reports),
b AS (SELECT *, lag(confirmed) OVER w AS c, lag(deaths) OVER w AS d, row_number() OVER w AS n FROM r WHERE rn = 1
      WINDOW w AS (PARTITION BY uid, date ORDER BY received_at)),
v AS (SELECT * FROM b WHERE n = 1 OR c IS DISTINCT FROM confirmed OR d IS DISTINCT FROM deaths)
SELECT uid, date, CAST(row_number() OVER w AS INTEGER) AS version, confirmed, deaths, received_at AS known_from,
       lead(received_at) OVER w AS known_until
FROM v WINDOW w AS (PARTITION BY uid, date ORDER BY received_at)
"""

STATE_TOTALS_AS_KNOWN_SQL = """
WITH m AS (SELECT last_day(CAST(d AS DATE)) AS as_of
           FROM generate_series(TIMESTAMP '2021-03-01', TIMESTAMP '2023-02-01', INTERVAL 1 MONTH) AS g(d)),
r AS (SELECT uid, date, received_at, confirmed, trim(state) AS state FROM county_reports WHERE confirmed IS NOT NULL),
k AS (SELECT as_of, state, confirmed, row_number() OVER (PARTITION BY as_of, uid
        ORDER BY date DESC, received_at DESC, confirmed DESC, state) AS rn
      FROM m JOIN r ON date <= as_of AND received_at < (as_of + 1)::TIMESTAMP AT TIME ZONE 'UTC'),
c AS (SELECT as_of, state, confirmed, row_number() OVER (PARTITION BY as_of, uid
        ORDER BY date DESC, received_at DESC, confirmed DESC, state) AS rn
      FROM m JOIN r ON date <= as_of),
ks AS (SELECT state, as_of, CAST(sum(confirmed) AS BIGINT) AS known_confirmed FROM k WHERE rn = 1 GROUP BY ALL),
cs AS (SELECT state, as_of, CAST(sum(confirmed) AS BIGINT) AS current_confirmed FROM c WHERE rn = 1 GROUP BY ALL)
SELECT state, as_of, known_confirmed, current_confirmed, current_confirmed - known_confirmed AS revision
FROM ks FULL JOIN cs USING (state, as_of)
"""
