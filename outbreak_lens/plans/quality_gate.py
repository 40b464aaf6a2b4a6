"""Validation gate: rows of the raw tables that break a rule are set apart from those that keep all.

Each table is checked and written once.  Its folder holds one subfolder per outcome, ``passed``
and ``quarantined``; quarantined rows name every rule they break.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from outbreak_lens.operators.joins import lookup_join

#: Per table, the columns that name a place with its own running totals; None where a table has no dates.
PLACES: dict[str, tuple[str, ...] | None] = {
    "country_daily": ("country",),
    "global_daily": (),
    "province_daily": ("province", "country"),
    "county_reports": ("uid",),
    "country_latest": None,
}
TOTALS = ("confirmed", "deaths", "recovered", "active")


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def broken_rules(columns: list[str], dated: bool) -> dict[str, Column]:
    """Each rule that applies to a table, as the condition under which a row breaks it.

    A comparison with NULL breaks nothing.  ``falling_total`` expects the largest confirmed total
    of the place on any earlier date in the column ``earlier_peak``.
    """
    totals = [c for c in TOTALS if c in columns]
    rules = {
        "missing_total": _any([F.col(c).isNull() for c in totals]),
        "negative_total": _any([F.col(c) < 0 for c in totals if c != "active"]),
        "deaths_exceed_confirmed": F.col("deaths") > F.col("confirmed"),
    }
    if "active" in columns:
        rules["active_mismatch"] = F.col("active") != F.col("confirmed") - F.col("deaths") - F.col("recovered")
    if dated:
        rules["missing_date"] = F.col("date").isNull()
        rules["falling_total"] = F.col("confirmed") < F.col("earlier_peak")
    return rules


def earlier_peaks(table: DataFrame, place: tuple[str, ...]) -> DataFrame:
    """Per place and day on which a total fell: ``earlier_peak``, the place's largest total on any earlier date.

    The running maximum runs over one row per place and day, and only days with a fall remain.
    """
    daily = (table.where(F.col("date").isNotNull()).groupBy(*place, "date")
             .agg(F.max("confirmed").alias("peak"), F.min("confirmed").alias("least")))
    earlier = Window.partitionBy(*place).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    return (daily.select(*[F.col(c).alias(f"__{c}") for c in (*place, "date")], "least",
                         F.max("peak").over(earlier).alias("earlier_peak"))
            .where("least < earlier_peak").drop("least"))


def checked_rows(table: DataFrame, peaks: DataFrame | None) -> DataFrame:
    """``table`` plus ``broken_rules``, the names of the rules each row breaks, in alphabetical order.

    ``peaks`` are the table's :func:`earlier_peaks`, or None if it has no dates.
    """
    rules = broken_rules(table.columns, dated=peaks is not None)
    names = F.array_compact(F.array(*[F.when(rules[name], name) for name in sorted(rules)])).alias("broken_rules")
    if peaks is None:
        return table.select("*", names)
    keys = [c for c in peaks.columns if c.startswith("__")]
    same = reduce(lambda a, b: a & b, [F.col(key[2:]).eqNullSafe(F.col(key)) for key in keys])
    return lookup_join(table, peaks, same, "left").select(*table.columns, names)


def read_outcome(spark: SparkSession, path: str, schema: StructType, outcome: str) -> DataFrame:
    """The ``passed`` or ``quarantined`` rows of a checked table whose raw columns are ``schema``.

    Quarantined rows carry ``broken_rules``.
    """
    stored = StructType([*schema.fields]).add("broken_rules", ArrayType(StringType())).add("outcome", StringType())
    rows = spark.read.schema(stored).parquet(path).where(F.col("outcome") == outcome).drop("outcome")
    return rows.drop("broken_rules") if outcome == "passed" else rows


def gate_table(table: DataFrame, place: tuple[str, ...] | None, path: str) -> None:
    """Check ``table`` and write it to ``path`` by outcome, replacing the previous copy."""
    peaks = None if place is None else earlier_peaks(table, place).persist()
    outcome = F.when(F.size("broken_rules") == 0, "passed").otherwise("quarantined")
    try:
        (checked_rows(table, peaks).withColumn("outcome", outcome)
         .write.mode("overwrite").partitionBy("outcome").parquet(path))
    finally:
        if peaks is not None:
            peaks.unpersist()


def _failures(spark: SparkSession, name: str, path: str, table: DataFrame, dated: bool) -> DataFrame:
    stored = StructType().add("broken_rules", ArrayType(StringType())).add("outcome", StringType())
    rules = sorted(broken_rules(table.columns, dated))
    counts = spark.read.schema(stored).parquet(path).agg(
        F.count(F.lit(1)).alias("checked_rows"),
        *[F.count_if(F.array_contains("broken_rules", rule)).alias(rule) for rule in rules])
    per_rule = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("failed_rows"))
                                   for rule in rules])).alias("r")
    return counts.select("checked_rows", per_rule).select(
        F.lit(name).alias("table_name"), "r.rule", "checked_rows", "r.failed_rows")


def surveillance_quality_gate(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Check the ``tables`` named in :data:`PLACES`, write each under ``root`` by outcome, and count failures.

    One row per table and rule, counted from what was written; repeated rows count each time.
    """
    reports = []
    for name, place in PLACES.items():
        gate_table(tables[name], place, f"{root}/{name}")
        reports.append(_failures(spark, name, f"{root}/{name}", tables[name], place is not None))
    return reduce(DataFrame.unionByName, reports)


def _rule_sql(table: str, rule: str, broken: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS checked_rows, "
            f"count(*) FILTER (WHERE {broken}) AS failed_rows FROM {table} AS t")


def _table_sql(table: str, place: tuple[str, ...] | None) -> str:
    county = table == "county_reports"
    rules = {
        "missing_total": "confirmed IS NULL OR deaths IS NULL" + ("" if county else " OR recovered IS NULL OR active IS NULL"),
        "negative_total": "confirmed < 0 OR deaths < 0" + ("" if county else " OR recovered < 0"),
        "deaths_exceed_confirmed": "deaths > confirmed",
    }
    if not county:
        rules["active_mismatch"] = "active <> confirmed - deaths - recovered"
    parts = [_rule_sql(table, rule, broken) for rule, broken in rules.items()]
    if place is not None:
        parts.append(_rule_sql(table, "missing_date", "date IS NULL"))
        by = f"PARTITION BY {', '.join(place)}" if place else ""
        before = "RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING"
        parts.append(
            f"SELECT '{table}', 'falling_total', count(*), count(*) FILTER (WHERE date IS NOT NULL AND confirmed < earlier) "
            f"FROM (SELECT date, confirmed, max(CASE WHEN date IS NOT NULL THEN confirmed END) "
            f"OVER ({by} ORDER BY date NULLS LAST {before}) AS earlier FROM {table}) AS w")
    return "\nUNION ALL\n".join(parts)


SURVEILLANCE_QUALITY_GATE_SQL = "\nUNION ALL\n".join(_table_sql(*item) for item in PLACES.items())
