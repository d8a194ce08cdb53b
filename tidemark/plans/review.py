"""Delivered estimates that look wrong, for analysts to check before they go live."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.expressions import BASE_YEAR_LATE
from tidemark.operators.merge import latest_updates

# How many times the usual spread of similar parcels a value must lie off to be listed.
LEAST_SCORE = 6.0
ACCURACY = 1000  # of the approximate percentiles: one part in a thousand of the rank


def suspicious_estimate_review(
    updates: DataFrame, facts: DataFrame, dim: DataFrame, release: int = 2025, previous: int = 2024, least_score: float = LEAST_SCORE
) -> DataFrame:
    """Estimates of a new release that do not fit the parcel's history or similar parcels, worst first in each county.

    Two signs count: the change in homes since the previous release's last year, and
    people per household.  Each is compared with the middle half of the parcels of
    the same land use and county; ``score`` is the distance from their median in
    widths of that half (at least one home or person, or a twentieth of the parcel's
    homes).  More households than homes,
    or a negative value, adds ``least_score``.  Rows without a parcel snapshot, such as a
    block's unallocated remainder, are left out.
    """
    key = ["parcel_dim_id", "block_geoid"]
    new = latest_updates(updates.where((F.col("ofm_vintage") == release) & (F.col("estimate_year") == release)))
    new = new.where("op = 'upsert'").select(*key, "update_id", "total_pop", "housing_units", "occupied_housing_units")
    old = facts.where((F.col("ofm_vintage") == previous) & (F.col("estimate_year") == previous))
    old = old.groupBy(*key).agg(F.max("housing_units").alias("previous_units"))
    kinds = dim.where(F.col("base_year") == BASE_YEAR_LATE).select(
        "parcel_dim_id", "parcel_id", F.col("county_name").alias("county"), "land_use"
    ).distinct()
    rows = new.join(old, key, "left").join(kinds, "parcel_dim_id").withColumns({
        "units_change": F.col("housing_units") - F.coalesce("previous_units", F.lit(0.0)),
        "household_size": F.when(F.col("occupied_housing_units") > 0, F.col("total_pop") / F.nullif("occupied_housing_units", F.lit(0.0))),
    })
    signs = ["units_change", "household_size"]
    usual = rows.groupBy("county", "land_use").agg(
        *(F.percentile_approx(s, [0.25, 0.5, 0.75], ACCURACY).alias(f"usual_{s}") for s in signs)
    )
    # One row for each county and land use.
    usual = F.broadcast(usual.select(F.col("county").alias("of_county"), F.col("land_use").alias("of_use"), *(f"usual_{s}" for s in signs)))
    rows = rows.join(usual, F.col("county").eqNullSafe(F.col("of_county")) & F.col("land_use").eqNullSafe(F.col("of_use")))
    for s in signs:
        quarter = F.col(f"usual_{s}")
        spread = F.greatest(quarter[2] - quarter[0], F.lit(1.0), F.coalesce("previous_units", F.lit(0.0)) / 20)
        rows = rows.withColumn(f"{s}_score", F.coalesce(F.abs(F.col(s) - quarter[1]) / spread, F.lit(0.0)))
    impossible = (F.col("occupied_housing_units") > F.col("housing_units")) | (F.least("total_pop", "housing_units", "occupied_housing_units") < 0)
    impossible = F.coalesce(impossible, F.lit(False))
    reasons = F.array_compact(F.array(
        F.when(F.col("units_change_score") >= least_score, "change in homes"),
        F.when(F.col("household_size_score") >= least_score, "people per household"),
        F.when(impossible, "impossible values"),
    ))
    score = F.greatest(*(F.col(f"{s}_score") for s in signs)) + F.when(impossible, least_score).otherwise(0.0)
    listed = rows.select(
        "county", "land_use", "parcel_id", *key, "update_id", "previous_units", "housing_units", "household_size",
        F.round(score, 3).alias("score"), F.array_join(reasons, ", ").alias("reasons"),
    ).where(F.col("score") >= least_score)
    worst_first = Window.partitionBy("county").orderBy(F.col("score").desc(), "parcel_dim_id", "block_geoid")
    return listed.withColumn("rank", F.row_number().over(worst_first))
