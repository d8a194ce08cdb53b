"""Parcel estimates against the publisher's county figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.expressions import BASE_YEAR_LATE, CORE_COUNTIES, SPLIT_VINTAGE, base_year, ieee_divide
from tidemark.operators.enrich import enriched_partials, parcel_year_partials
from tidemark.operators.trends import add_changes
from tidemark.plans.housing import housing_unit_trend, published_county_housing
from tidemark.plans.parcel_reports import latest_vintage_facts
from tidemark.plans.population import population_trend, postcensal_values
from tidemark.operators.sheets import latest_release
from tidemark.session import stored
from tidemark.sources.workbooks import POSTCENSAL_PATTERN


def published_county_population(grid: DataFrame, from_year: int = SPLIT_VINTAGE) -> DataFrame:
    """County totals of the latest post-censal release for each year column from ``from_year``."""
    v = postcensal_values(latest_release(grid, POSTCENSAL_PATTERN))
    return v.where(F.col("year") >= from_year).select(
        F.col("County_text").alias("geography"), "year", F.col("value").alias("published_pop")
    )


def _county_sums(facts: DataFrame, dim: DataFrame, measure: str, base_year_col=None) -> DataFrame:
    parts = enriched_partials(
        parcel_year_partials(latest_vintage_facts(facts)),
        dim,
        {"county": "county_name"},
        base_year_col=base_year_col,
    ).where(F.col("county").isin(list(CORE_COUNTIES)))
    return parts.groupBy(F.col("county").alias("_g"), F.col("estimate_year").alias("_y")).agg(
        F.sum(f"{measure}_sum").alias("_parcel")
    )


def parcel_vs_published_population(facts: DataFrame, dim: DataFrame, grid: DataFrame) -> DataFrame:
    """County population from parcels against the published county estimate, per year since 2020."""
    pub = published_county_population(grid)
    recent = facts.where(F.col("estimate_year") >= SPLIT_VINTAGE)
    sums = _county_sums(recent, dim, "pop", base_year_col=F.lit(BASE_YEAR_LATE))
    j = pub.join(sums, (pub.geography == sums._g) & (pub.year == sums._y), "left")
    parcel = F.coalesce(F.col("_parcel"), F.lit(0.0))
    return j.select(
        "geography",
        "year",
        "published_pop",
        parcel.alias("parcel_pop"),
        (parcel - F.col("published_pop")).alias("difference"),
        ieee_divide(parcel, F.col("published_pop")).alias("ratio"),
    )


def parcel_vs_published_housing(facts: DataFrame, dim: DataFrame, grid: DataFrame) -> DataFrame:
    """County housing units from parcels against the published total, per year with parcel estimates."""
    pub = published_county_housing(grid)
    # One row per estimate year: a calendar-bounded table, safe to broadcast.
    years = facts.select(F.col("estimate_year").alias("_fy")).distinct()
    pub = pub.join(F.broadcast(years), pub.year == years._fy, "left_semi")
    sums = _county_sums(facts, dim, "hu", base_year_col=base_year("estimate_year"))
    j = pub.join(sums, (pub.geography == sums._g) & (pub.year == sums._y), "left")
    parcel = F.coalesce(F.col("_parcel"), F.lit(0.0))
    return j.select(
        "geography",
        "year",
        "published_hu",
        parcel.alias("parcel_hu"),
        (parcel - F.col("published_hu")).alias("difference"),
        ieee_divide(parcel, F.col("published_hu")).alias("ratio"),
    )


def parcel_control_to_county(
    facts: DataFrame, dim: DataFrame, grid: DataFrame, year: int = 2024, vintage: int = 2024
) -> DataFrame:
    """Scale parcel population so each core county adds up to the published estimate.

    The county factors form a table of at most four rows, one per core
    county, so they are broadcast to the parcel rows.
    """
    pub = published_county_population(grid).where(F.col("year") == year)
    chosen = facts.where((F.col("ofm_vintage") == vintage) & (F.col("estimate_year") == year))
    snap = dim.where(F.col("base_year") == BASE_YEAR_LATE).select(
        F.col("parcel_dim_id").alias("_dim_id"), F.col("county_name").alias("county")
    )
    rows = chosen.join(snap, chosen.parcel_dim_id == snap._dim_id, "inner").where(
        F.col("county").isin(list(CORE_COUNTIES))
    )
    # The joined rows are summed first and scaled then, so they are stored in between.
    rows = stored(rows.select("parcel_dim_id", "block_geoid", "county", "total_pop"), "parcel_control_to_county")
    totals = rows.groupBy(F.col("county").alias("_c")).agg(F.sum("total_pop").alias("_sum"))
    factors = totals.join(pub, totals._c == pub.geography, "left").select(
        "_c", ieee_divide(F.col("published_pop"), F.col("_sum")).alias("_factor")
    )
    j = rows.join(F.broadcast(factors), rows.county == factors._c, "left")
    return j.select(
        "parcel_dim_id", "block_geoid", "county", "total_pop", (F.col("total_pop") * F.col("_factor")).alias("controlled_pop")
    )


def housing_vs_population_growth(grid: DataFrame) -> DataFrame:
    """People per housing unit, and people added per unit added since the last year that both series have."""
    people = population_trend(grid).select("geography", "year", "population")
    units = housing_unit_trend(grid).select("geography", "year", F.col("total").cast("double").alias("housing_units"))
    both = add_changes(people.join(units, ["geography", "year"]), ["population", "housing_units"], ["geography"])
    return both.select(
        "geography",
        "year",
        "population",
        "housing_units",
        ieee_divide("population", "housing_units").alias("people_per_unit"),
        F.col("population_chg").alias("population_added"),
        F.col("housing_units_chg").alias("units_added"),
        ieee_divide("population_chg", "housing_units_chg").alias("people_per_added_unit"),
    )
