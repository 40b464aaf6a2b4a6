"""Raw surveillance tables: where they live, which columns are declared, how they are filled.

Every raw table is one Parquet dataset named ``<root>/<table>.parquet``.  Staging keeps only
the declared columns (in declared order), replaces NULL numbers with 0 and NULL strings with
``'Unknown'``, and never touches dates.  A few counts stay NULL on purpose because the
reports built on them distinguish "not reported" from zero.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "Unknown"

_NUMERIC = (T.LongType, T.IntegerType, T.DoubleType, T.ShortType, T.FloatType)


@dataclass(frozen=True)
class TableSpec:
    """A raw table: its declared (staged) columns and the columns staging leaves NULL."""

    name: str
    columns: tuple[str, ...]
    keep_null: tuple[str, ...] = field(default=())

    def path(self, root: str) -> str:
        return f"{root.rstrip('/')}/{self.name}.parquet"


COUNTRY_DAILY = TableSpec(
    "country_daily",
    ("date", "country", "confirmed", "deaths", "recovered", "active",
     "new_cases", "new_deaths", "new_recovered", "who_region"),
)
GLOBAL_DAILY = TableSpec(
    "global_daily",
    ("date", "confirmed", "deaths", "recovered", "active", "new_cases", "new_deaths",
     "new_recovered", "deaths_per_100_cases", "recovered_per_100_cases"),
    keep_null=("new_deaths",),
)
COUNTRY_PROFILE = TableSpec(
    "country_profile",
    ("country", "continent", "population", "total_cases", "new_cases", "total_deaths",
     "new_deaths", "total_recovered", "new_recovered", "active_cases"),
)
PROVINCE_DAILY = TableSpec(
    "province_daily",
    ("province", "country", "lat", "lon", "date", "confirmed", "deaths", "recovered",
     "active", "who_region"),
)
COUNTY_REPORTS = TableSpec(
    "county_reports",
    ("uid", "iso2", "iso3", "code3", "fips", "county", "state", "country", "lat", "lon",
     "confirmed", "deaths"),
    keep_null=("confirmed", "deaths"),
)
COUNTRY_LATEST = TableSpec(
    "country_latest",
    ("country", "confirmed", "deaths", "recovered", "active", "new_cases", "new_deaths",
     "new_recovered", "deaths_per_100_cases", "recovered_per_100_cases"),
)

STAGED_TABLES: tuple[TableSpec, ...] = (
    COUNTRY_LATEST, PROVINCE_DAILY, GLOBAL_DAILY, COUNTRY_DAILY, COUNTY_REPORTS, COUNTRY_PROFILE,
)
SPECS = {spec.name: spec for spec in STAGED_TABLES}

REPORT_LINES = "report_lines"


def raw_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The raw table exactly as delivered."""
    return spark.read.parquet(raw_path(root, name))


def fill_expressions(df: DataFrame, spec: TableSpec) -> list[Column]:
    """One projection per declared column: NULL numbers to 0, NULL strings to 'Unknown'."""
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in spec.columns if c not in types]
    if missing:
        raise ValueError(f"{spec.name} lacks declared columns {missing}")
    out = []
    for name in spec.columns:
        dtype = types[name]
        if name in spec.keep_null:
            out.append(F.col(name))
        elif isinstance(dtype, T.StringType):
            out.append(F.coalesce(F.col(name), F.lit(UNKNOWN)).alias(name))
        elif isinstance(dtype, _NUMERIC):
            out.append(F.coalesce(F.col(name), F.lit(0).cast(dtype)).alias(name))
        else:
            out.append(F.col(name))
    return out


def fillable_columns(df: DataFrame, spec: TableSpec) -> list[str]:
    """Declared columns whose NULLs staging replaces."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return [
        c for c in spec.columns
        if c not in spec.keep_null and isinstance(types[c], (T.StringType,) + _NUMERIC)
    ]


def stage(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Lazily apply staging to a raw DataFrame; a single projection, so pruning still reaches the scan."""
    return df.select(*fill_expressions(df, spec))


def read_staged(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The raw table as staging would write it, computed on the fly."""
    spec = SPECS[name]
    return stage(read_raw(spark, root, name), spec)
