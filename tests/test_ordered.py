"""The day-sliced row-frame operators equal plain windows, including under heavy copies."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from outbreak_lens.sources.tables import read_staged
from tests.conftest import sf_dir

ORDER_COLS = ["confirmed", "recovered"]


def _plain_order(df):
    ties = [c for c in df.columns if c not in ("country", "date", *ORDER_COLS)]
    return ([F.col("date").asc_nulls_first()] + [F.col(c) for c in ORDER_COLS]
            + [F.col(c).asc_nulls_first() for c in ties])


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _sequential_smoothing(rows, alpha=0.3):
    """Brute force: sort each country's rows by (date NULL first, value) and run the recursion."""
    out = []
    by_key = {}
    for country, date, x in rows:
        by_key.setdefault(country, []).append((date, x))
    for country, items in by_key.items():
        items.sort(key=lambda t: (t[0] is not None, t[0] or dt.date.min, t[1]))
        s = None
        for date, x in items:
            s = x if s is None else alpha * x + (1 - alpha) * s
            out.append((country, date, x, s))
    return out


def _close_rows(got, want):
    assert len(got) == len(want)
    key = lambda r: (r[0], r[1] is not None, r[1] or dt.date.min, r[2], r[3])
    for g, w in zip(sorted(got, key=key), sorted(want, key=key)):
        assert g[:3] == w[:3]
        assert abs(g[3] - w[3]) <= 1e-9 * max(1.0, abs(w[3])), (g, w)


PLAIN_ROLLING_MEAN = """
SELECT country, date, ROUND(AVG(new_cases) OVER (PARTITION BY country ORDER BY date, new_cases
                            ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 2) AS rolling_avg
FROM country_daily WHERE date > DATE '2021-04-01'
"""


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_sql_rolling_mean_by_day_equals_the_window(spark, sf):
    from outbreak_lens.plans import sql_reports
    sql_reports.register_views({"country_daily": read_staged(spark, sf_dir(sf), "country_daily")})
    assert _rows(sql_reports.sql_rolling_new_cases(spark)) == _rows(spark.sql(PLAIN_ROLLING_MEAN))


def test_sql_rolling_mean_by_day_with_heavy_copies(spark):
    from outbreak_lens.plans import sql_reports
    d = dt.date(2021, 5, 1)
    rows = ([(d, "A", 0, 0, 10)] * 9 + [(d, "A", 0, 0, 3)] * 2 + [(d + dt.timedelta(days=2), "A", 0, 0, 50)]
            + [(d + dt.timedelta(days=3), "A", 0, 0, 1)] * 8 + [(d, "B", 0, 0, 5)])
    df = spark.createDataFrame(rows, "date date, country string, confirmed long, recovered long, new_cases long")
    sql_reports.register_views({"country_daily": df})
    assert _rows(sql_reports.sql_rolling_new_cases(spark)) == _rows(spark.sql(PLAIN_ROLLING_MEAN))
