"""Parcel estimates by census area."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.expressions import DEFAULT_YEARS, round_half_even, vintage_year_predicate
from tidemark.operators.enrich import measure_sums, parcel_year_partials
from tidemark.operators.trends import add_changes
from tidemark.plans.quality import validate_facts
from tidemark.sources.tables import FACT_COLUMNS, MEASURES

# Census areas by the digits of their code; a block has all of them.
AREA_DIGITS = {"county": 5, "tract": 11, "block group": 12}
TRACT_DIGITS = AREA_DIGITS["tract"]


def census_area_estimates(facts: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Yearly sums and changes of blocks, block groups, tracts and counties.

    Facts are summed by block once; the larger areas add up the blocks.
    """
    blocks = parcel_year_partials(facts.where(vintage_year_predicate(years)), ["block_geoid", "estimate_year"])
    areas = [(level, F.substring("block_geoid", 1, digits)) for level, digits in AREA_DIGITS.items()]
    areas = F.array(*(F.struct(F.lit(level).alias("level"), geoid.alias("geoid")) for level, geoid in [*areas, ("block", F.col("block_geoid"))]))
    sums = blocks.select("*", F.inline(areas)).groupBy("level", "geoid", F.col("estimate_year").alias("year")).agg(*measure_sums())
    measures = ["pop", "hu", "hh"]
    changed = add_changes(sums, measures, ["level", "geoid"], "year", previous=F.col("year") - 1)
    return changed.select("level", "geoid", "year", *measures, *(f"{m}_chg" for m in measures))


def whole_number_parcel_estimates(facts: DataFrame) -> DataFrame:
    """The clean estimates in whole people, homes and households that still add up in every census tract.

    Values are rounded down; then those that lost most are raised by one until the
    tract's rounded sum is met.  A tract of one release and year is the unit of work:
    census tracts are drawn to hold a few thousand people.
    """
    clean, _ = validate_facts(facts)
    tract = ["ofm_vintage", "estimate_year", F.substring("block_geoid", 1, TRACT_DIGITS)]
    group = Window.partitionBy(*tract)
    ties = ["parcel_dim_id", "block_geoid", *MEASURES]
    whole = {}
    for m in MEASURES:
        lost = F.col(m) - F.floor(m)
        raised = round_half_even(F.sum(m).over(group)) - F.sum(F.floor(m)).over(group)
        place = F.row_number().over(group.orderBy(lost.desc(), *ties))
        whole[m] = (F.floor(m) + F.when(place <= raised, 1).otherwise(0)).cast("bigint")
    return clean.select(*(whole[c].alias(c) if c in whole else c for c in FACT_COLUMNS))
