"""Scans of the parcel estimate facts and the parcel snapshot dimension."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.expressions import (
    BASE_YEAR_EARLY,
    BASE_YEAR_LATE,
    DEFAULT_CLASS_COLUMN,
    DEFAULT_YEARS,
    vintage_year_predicate,
)

SCAN_COLUMNS = ["parcel_dim_id", "estimate_year", "total_pop", "housing_units", "occupied_housing_units"]


def parcel_fact_scan(facts: DataFrame, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """Facts of the requested years, each from the release chosen for its year.

    The year and release rule becomes a literal predicate that reaches the
    Parquet scan, so only matching row groups are read.  Rows are kept as
    stored: repeats and NULLs stay.
    """
    return facts.where(vintage_year_predicate(years)).select(*SCAN_COLUMNS)


def require_column(df: DataFrame, name: str, table: str = "parcel_dim") -> None:
    if name not in df.columns:
        raise ValueError(f"column {name!r} is not a column of {table}; columns are {df.columns}")


def parcel_dim_scan(
    dim: DataFrame,
    class_column: str = DEFAULT_CLASS_COLUMN,
    base_years: Iterable[int] = (BASE_YEAR_EARLY, BASE_YEAR_LATE),
) -> DataFrame:
    """Parcel snapshots of the two base years with county and one named class column.

    The class column is resolved by name, never as SQL text; an unknown name
    fails before any job runs.
    """
    require_column(dim, class_column)
    return dim.where(F.col("base_year").isin(list(base_years))).select(
        "parcel_dim_id",
        "parcel_id",
        "base_year",
        F.col("county_name").alias("county"),
        F.col(class_column).cast("string").alias("hct"),
    )
