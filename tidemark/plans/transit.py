"""Growth near high-capacity transit: the flagship report and its derivatives.

Plan shape for any number of years: one filtered scan of the facts, one scan
of the dimension, a partial aggregate to (year, parcel), one join, one
grouping-sets aggregate for county and region rows, and one window for all
changes.  The year loop of a row-at-a-time implementation becomes a
``year`` grouping key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.expressions import (
    CORE_COUNTIES,
    DEFAULT_CLASS_COLUMN,
    DEFAULT_YEARS,
    GEOGRAPHY_ORDER,
    IN_STATION_AREA,
    OUT_STATION_AREA,
    REGION,
    geography_label,
    geography_rank,
    ieee_divide,
)
from tidemark.operators.enrich import enriched_partials, measure_sums, parcel_year_partials
from tidemark.operators.trends import add_changes, add_shares
from tidemark.sources.parcels import parcel_dim_scan, parcel_fact_scan

MEASURES = ("pop", "hu", "hh")
PARTS = ("", "_in_hct", "_out_hct")

TRANSIT_COLUMNS = ["year", "geography"] + [
    c
    for m in MEASURES
    for c in (
        m,
        f"{m}_in_hct",
        f"{m}_out_hct",
        f"{m}_chg",
        f"{m}_in_hct_chg",
        f"{m}_in_hct_per",
        f"{m}_out_hct_chg",
        f"{m}_out_hct_per",
    )
]


def station_area_partials(
    facts: DataFrame | Sequence[DataFrame],
    dim: DataFrame,
    years: Sequence[int] = DEFAULT_YEARS,
    class_column: str = DEFAULT_CLASS_COLUMN,
) -> DataFrame:
    """Year partials of the chosen facts with the county and class of their snapshot.

    ``facts`` may come in parts that share no parcel key, as from a parcel store;
    each is joined on its own, so that bucketed parts stay where they are.
    """
    snapshots = parcel_dim_scan(dim, class_column)
    parts = [facts] if isinstance(facts, DataFrame) else facts
    joined = [
        enriched_partials(parcel_year_partials(parcel_fact_scan(part, years)), snapshots, {"county": "county", "hct": "hct"})
        for part in parts
    ]
    return reduce(DataFrame.unionByName, joined).withColumnRenamed("estimate_year", "year")


def class_parts() -> dict:
    return {"": None, "_in_hct": F.col("hct") == IN_STATION_AREA, "_out_hct": F.col("hct") == OUT_STATION_AREA}


def transit_area_growth(
    facts: DataFrame,
    dim: DataFrame,
    years: Sequence[int] = DEFAULT_YEARS,
    class_column: str = DEFAULT_CLASS_COLUMN,
    dec: int = 0,
) -> DataFrame:
    """Population, housing units and households inside and outside station areas.

    One row per year for every county value (NULL included) and for the
    region; each measure is a strict sum rounded half to even, each change is
    against the group's previous year present, and each part's share of the
    change uses IEEE division.  Counties other than the core four are labelled
    NULL after their changes are computed, and rows sort by geography rank.
    """
    parts = station_area_partials(facts, dim, years, class_column)
    sums = parts.groupingSets([["year", "county"], ["year"]], "year", "county").agg(
        F.grouping("county").alias("_is_region"), *measure_sums(class_parts(), dec)
    )
    series = [f"{m}{p}" for m in MEASURES for p in PARTS]
    out = add_changes(sums, series, partition=["_is_region", "county"], order="year", dec=dec)
    out = add_shares(
        out,
        {f"{m}{p}_per": (f"{m}{p}_chg", f"{m}_chg") for m in MEASURES for p in ("_in_hct", "_out_hct")},
    )
    geography = F.when(F.col("_is_region") == 1, F.lit(REGION)).otherwise(geography_label("county", CORE_COUNTIES))
    out = out.withColumn("geography", geography)
    return out.orderBy(geography_rank("geography").asc_nulls_last(), F.col("year").asc_nulls_last()).select(
        *TRANSIT_COLUMNS
    )


def core_and_region(df: DataFrame) -> DataFrame:
    return df.where(F.col("geography").isin(list(GEOGRAPHY_ORDER)))


def station_area_level_share(transit: DataFrame) -> DataFrame:
    """Share of each year's level that lies inside station areas, from rounded values."""
    t = core_and_region(transit)
    return t.select(
        "year",
        "geography",
        *[ieee_divide(f"{m}_in_hct", m).alias(f"{m}_share") for m in MEASURES],
    )


def cumulative_growth_since_first_year(transit: DataFrame, first_year: int = DEFAULT_YEARS[0]) -> DataFrame:
    """Growth of each measure since the first report year, per core county and region."""
    t = core_and_region(transit)
    w = Window.partitionBy("geography")
    return t.select(
        "year",
        "geography",
        *[
            (F.col(m) - F.max(F.when(F.col("year") == first_year, F.col(m))).over(w)).alias(f"{m}_since")
            for m in MEASURES
        ],
    )


def station_area_share_of_period_growth(transit: DataFrame, start: int = 2018, end: int = 2023) -> DataFrame:
    """Share of the period's growth that happened inside station areas."""
    t = core_and_region(transit).where(F.col("year").isin(start, end))
    cols = [c for m in MEASURES for c in (m, f"{m}_in_hct")]
    wide = t.groupBy("geography").agg(
        *[F.max(F.when(F.col("year") == end, F.col(c))).alias(f"{c}_end") for c in cols],
        *[F.max(F.when(F.col("year") == start, F.col(c))).alias(f"{c}_start") for c in cols],
    )
    out = []
    for m in MEASURES:
        growth = F.col(f"{m}_end") - F.col(f"{m}_start")
        in_growth = F.col(f"{m}_in_hct_end") - F.col(f"{m}_in_hct_start")
        out += [growth.alias(f"{m}_growth"), ieee_divide(in_growth, growth).alias(f"{m}_in_share")]
    return wide.select("geography", *out)


def _grouped(parts: DataFrame, keys: Sequence[str], dec: int | None = 0) -> DataFrame:
    return parts.groupBy(*keys).agg(*measure_sums(None, dec))


def county_by_class(facts: DataFrame, dim: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Strict rounded sums per year, county and station-area class."""
    return _grouped(station_area_partials(facts, dim, years), ["year", "county", "hct"])


def county_total(facts: DataFrame, dim: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Strict rounded sums per year and county over all classes."""
    return _grouped(station_area_partials(facts, dim, years), ["year", "county"])


def region_by_class(facts: DataFrame, dim: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Strict rounded sums per year and class over the whole region."""
    return _grouped(station_area_partials(facts, dim, years), ["year", "hct"])


def region_grand_total(facts: DataFrame, dim: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Strict rounded sums per year over every fact, matched or not."""
    return _grouped(station_area_partials(facts, dim, years), ["year"])


def class_pivot(facts: DataFrame, dim: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """One row per year and county with each measure inside and outside station areas."""
    parts = station_area_partials(facts, dim, years)
    cls = class_parts()
    del cls[""]
    return parts.groupBy("year", "county").agg(*measure_sums(cls, 0))


def _area_ratio(facts, dim, years, numerator: str, denominator: str, name: str) -> DataFrame:
    parts = station_area_partials(facts, dim, years)
    sums = parts.groupingSets(
        [["year", "county", "hct"], ["year", "county"], ["year", "hct"], ["year"]], "year", "county", "hct"
    ).agg(
        F.grouping("county").alias("_all_counties"),
        F.grouping("hct").alias("_all_classes"),
        *measure_sums(None, None),
    )
    keep = ((F.col("_all_counties") == 1) | F.col("county").isin(list(CORE_COUNTIES))) & (
        (F.col("_all_classes") == 1) | F.col("hct").isin(IN_STATION_AREA, OUT_STATION_AREA)
    )
    return sums.where(keep).select(
        "year",
        F.when(F.col("_all_counties") == 1, F.lit(REGION)).otherwise(F.col("county")).alias("geography"),
        F.when(F.col("_all_classes") == 1, F.lit("all")).otherwise(F.col("hct")).alias("hct"),
        ieee_divide(numerator, denominator).alias(name),
    )


def household_size_by_area(facts: DataFrame, dim: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Persons per household by year, core county or region, and class (or all)."""
    return _area_ratio(facts, dim, years, "pop", "hh", "persons_per_household")


def occupancy_rate_by_area(facts: DataFrame, dim: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Occupied share of housing units by year, core county or region, and class (or all)."""
    return _area_ratio(facts, dim, years, "hh", "hu", "occupancy_rate")
