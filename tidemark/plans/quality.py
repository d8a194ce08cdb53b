"""Data-quality profiles and validation of the parcel tables.

Distinct-row counts use two aggregation levels (first group by every column,
then by the report key) instead of ``countDistinct`` over a struct: both
levels combine map-side, and NULLs compare equal in grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.expressions import BASE_YEAR_EARLY, BASE_YEAR_LATE, null_safe_differs
from tidemark.sources.tables import FACT_COLUMNS, MEASURES

# Coverage of each release: vintage 2020 covers 2010-2020, vintages 2021-2024
# cover 2020 to the vintage; any other vintage covers no year.
COVERAGE = {2020: (2010, 2020), 2021: (2020, 2021), 2022: (2020, 2022), 2023: (2020, 2023), 2024: (2020, 2024)}


def in_coverage(vintage: Column | str = "ofm_vintage", year: Column | str = "estimate_year") -> Column:
    v = F.col(vintage) if isinstance(vintage, str) else vintage
    y = F.col(year) if isinstance(year, str) else year
    cond = F.lit(False)
    for vin, (lo, hi) in sorted(COVERAGE.items()):
        cond = F.when(v == vin, y.between(lo, hi)).otherwise(cond)
    return F.coalesce(cond, F.lit(False))


def dim_duplicate_keys(dim: DataFrame) -> DataFrame:
    """Parcels whose snapshot of a base year has more than one row."""
    distinct_rows = dim.groupBy(*dim.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct_rows.groupBy("parcel_id", "base_year").agg(
        F.sum("_copies").alias("rows"),
        F.countDistinct("parcel_dim_id").alias("dim_ids"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return per_key.where(F.col("rows") > 1).select("parcel_id", "base_year", "rows", "dim_ids", "distinct_rows")


def fact_duplicate_rows(facts: DataFrame) -> DataFrame:
    """Per vintage and year: rows, distinct rows and keys loaded more than once."""
    distinct_rows = facts.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct_rows.groupBy("ofm_vintage", "estimate_year", "parcel_dim_id", "block_geoid").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    return per_key.groupBy("ofm_vintage", "estimate_year").agg(
        F.sum("_rows").alias("rows"),
        F.sum("_distinct").alias("distinct_rows"),
        F.count(F.when(F.col("_rows") > 1, F.lit(1))).alias("repeated_keys"),
    )


def fact_quality_report(facts: DataFrame) -> DataFrame:
    """Per vintage and year: missing keys and values, negatives and over-occupied rows."""
    negative = F.lit(False)
    for m in MEASURES:
        negative = negative | F.coalesce(F.col(m) < 0, F.lit(False))
    g = facts.groupBy("ofm_vintage", "estimate_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("parcel_dim_id").isNull(), 1)).alias("null_keys"),
        F.count(F.when(F.col("total_pop").isNull(), 1)).alias("null_pop"),
        F.count(F.when(F.col("housing_units").isNull(), 1)).alias("null_hu"),
        F.count(F.when(F.col("occupied_housing_units").isNull(), 1)).alias("null_hh"),
        F.count(F.when(negative, 1)).alias("negative_rows"),
        F.count(F.when(F.col("occupied_housing_units") > F.col("housing_units"), 1)).alias("over_occupied"),
    )
    return g.withColumn("in_coverage", in_coverage())


def rejection_reason() -> Column:
    """Why a fact row is rejected, or NULL for a clean row."""
    null_measure = F.lit(False)
    for m in MEASURES:
        null_measure = null_measure | F.col(m).isNull()
    return (
        F.when(F.col("parcel_dim_id").isNull(), F.lit("null_key"))
        .when(null_measure, F.lit("null_measure"))
        .when(~in_coverage(), F.lit("outside_coverage"))
    )


def validate_facts(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split facts into clean distinct rows and rejected rows with their reason."""
    tagged = facts.withColumn("reason", rejection_reason())
    clean = tagged.where(F.col("reason").isNull()).select(*FACT_COLUMNS).distinct()
    rejected = tagged.where(F.col("reason").isNotNull())
    return clean, rejected


def reason_counts(rejected: DataFrame) -> DataFrame:
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def write_validated(facts: DataFrame, clean_path: str, quarantine_path: str, mode: str = "errorifexists") -> DataFrame:
    """Write clean rows and the quarantine table; return row counts per reason.

    Existing tables are left alone unless ``mode="overwrite"`` is asked for.
    """
    clean, rejected = validate_facts(facts)
    clean.write.mode(mode).partitionBy("ofm_vintage").parquet(clean_path)
    rejected.write.mode(mode).partitionBy("reason").parquet(quarantine_path)
    spark = facts.sparkSession
    stored = spark.read.parquet(quarantine_path)
    counts = reason_counts(stored)
    kept = spark.read.parquet(clean_path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit("clean").alias("reason"), "rows")
    return counts.unionByName(kept)


def base_year_class_changes(dim: DataFrame, class_column: str = "hct_station_area_vision_2050") -> DataFrame:
    """Parcels whose county or class differs between their 2014 and 2018 snapshots."""
    combos = dim.where(F.col("base_year").isin(BASE_YEAR_EARLY, BASE_YEAR_LATE)).select(
        "parcel_id", "base_year", F.col("county_name").alias("county"), F.col(class_column).alias("hct")
    ).distinct()
    early = combos.where(F.col("base_year") == BASE_YEAR_EARLY).select(
        F.col("parcel_id").alias("_p"), F.col("county").alias("county_2014"), F.col("hct").alias("hct_2014")
    )
    late = combos.where(F.col("base_year") == BASE_YEAR_LATE).select(
        "parcel_id", F.col("county").alias("county_2018"), F.col("hct").alias("hct_2018")
    )
    pairs = early.join(late, early._p == late.parcel_id, "inner")
    changed = null_safe_differs(F.col("county_2014"), F.col("county_2018")) | null_safe_differs(
        F.col("hct_2014"), F.col("hct_2018")
    )
    return pairs.where(changed).select("parcel_id", "county_2014", "county_2018", "hct_2014", "hct_2018")
