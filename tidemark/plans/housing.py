"""Housing units by structure type from the publisher's housing workbook.

Each measure header reads ``<year> <method> <type> Housing Units``, with a
footnote mark on the release's own year.  Unpublished cells (``.``, blanks,
text and fractional numbers) count as zero, following the publisher's
convention that such cells carry no units.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.expressions import (
    CORE_COUNTIES,
    REGION,
    cell_number,
    geography_rank,
    ieee_divide,
    whole_or_zero,
)
from tidemark.operators.sheets import (
    attribute_number,
    attribute_text,
    fail_on_repeats,
    latest_release,
    plain_name,
)
from tidemark.operators.trends import add_changes
from tidemark.sources.workbooks import HOUSING_PATTERN, header_cells

# Estimation methods and structure types as written in the headers, and the
# short names of the types.
METHODS = ("Census Count of", "Census-Based Estimate of", "Postcensal Estimate of")
TYPES = {
    "Total Housing Units": "total",
    "One Unit Housing Units": "sf",
    "Two or More Housing Units": "mf",
    "Mobile Home and Special Housing Units": "mh",
}
TYPE_ORDER = ("sf", "mf", "mh", "total")
FOOTNOTE = "¹"


def is_housing_header() -> Column:
    return F.col("header").ilike("%housing%")


def header_parts() -> dict[str, Column]:
    """Year, method, type and footnote flag decoded from a measure header."""
    h = F.col("header")
    method = F.lit(None).cast("string")
    for m in reversed(METHODS):
        method = F.when(h.contains(m), F.lit(m)).otherwise(method)
    kind = F.lit(None).cast("string")
    for phrase, short in reversed(list(TYPES.items())):
        kind = F.when(h.contains(phrase), F.lit(short)).otherwise(kind)
    year_text = F.substring(h, 1, 4)
    return {
        "year": F.when(year_text.rlike("^[0-9]{4}$"), year_text.cast("int")),
        "method": method,
        "type": kind,
        "footnoted": h.contains(FOOTNOTE),
    }


def housing_header_parse(cells: DataFrame) -> DataFrame:
    """Each measure header of the latest housing workbook with its decoded parts."""
    c = latest_release(cells, HOUSING_PATTERN).where(F.col("sheet") == "Housing Units")
    h = header_cells(c).where(is_housing_header())
    return h.withColumns(header_parts()).select("header", "year", "method", "type", "footnoted")


def _housing_values(grid: DataFrame, row_filter: Column) -> DataFrame:
    g = latest_release(grid, HOUSING_PATTERN).where(
        (F.col("sheet") == "Housing Units") & row_filter & is_housing_header()
    ).withColumns(header_parts())
    return g.withColumn("estimate", whole_or_zero(cell_number("number", "text"))).where(F.col("type").isNotNull())


def housing_estimate_long(grid: DataFrame) -> DataFrame:
    """County rows of the latest housing workbook: one row per county, year and type."""
    county_rows = [f"{c} County" for c in CORE_COUNTIES]
    v = _housing_values(grid, F.col("Jurisdiction_text").isin(county_rows))
    out = v.select(
        "year",
        F.regexp_replace(F.col("Jurisdiction_text"), " County", "").alias("geography"),
        "type",
        "estimate",
    )
    return fail_on_repeats(out, ["geography", "year", "type"], "county, year and structure type")


def housing_region_by_type(grid: DataFrame) -> DataFrame:
    """Region housing units per year and type: the sum of the core counties."""
    return housing_estimate_long(grid).groupBy("year", "type").agg(F.sum("estimate").alias("estimate"))


def _spread(long: DataFrame) -> DataFrame:
    return long.groupBy("year", "geography").agg(
        *[F.max(F.when(F.col("type") == t, F.col("estimate"))).alias(t) for t in TYPE_ORDER]
    )


def housing_type_pivot(grid: DataFrame) -> DataFrame:
    """One wide row per geography and year with sf, mf, mh and total."""
    long = housing_estimate_long(grid)
    region = long.groupBy("year", "type").agg(F.sum("estimate").alias("estimate")).withColumn(
        "geography", F.lit(REGION)
    )
    return _spread(long.unionByName(region)).select("year", "geography", *TYPE_ORDER)


def housing_type_share_trend(grid: DataFrame) -> DataFrame:
    """Share of the stock in each structure type, per geography and year."""
    p = housing_type_pivot(grid)
    return p.select(
        "geography", "year", *[ieee_divide(t, "total").alias(f"{t}_share") for t in ("sf", "mf", "mh")]
    )


def housing_unit_trend(grid: DataFrame, dec: int = 0) -> DataFrame:
    """Housing stock by type with each type's change and share of the total change."""
    p = housing_type_pivot(grid)
    out = add_changes(p, list(TYPE_ORDER), ["geography"], "year", dec)
    out = out.withColumns({f"{t}_per": ieee_divide(f"{t}_chg", "total_chg") for t in ("sf", "mf", "mh")})
    cols = ["year", "geography"]
    for t in ("sf", "mf", "mh"):
        cols += [t, f"{t}_chg", f"{t}_per"]
    cols += ["total", "total_chg"]
    return out.orderBy(geography_rank("geography").asc_nulls_last(), F.col("year").asc_nulls_last()).select(*cols)


def housing_total_consistency(grid: DataFrame) -> DataFrame:
    """Published total against the sum of the three structure types, per county and year."""
    w = _spread(housing_estimate_long(grid))
    z = {t: F.coalesce(F.col(t), F.lit(0.0)) for t in TYPE_ORDER}
    components = z["sf"] + z["mf"] + z["mh"]
    return w.select(
        "geography",
        "year",
        z["total"].alias("total"),
        components.alias("components"),
        (components - z["total"]).alias("difference"),
    )


def jurisdiction_housing_trend(grid: DataFrame, dec: int = 0) -> DataFrame:
    """Housing units by type for every city and unincorporated area of the latest workbook."""
    v = _housing_values(grid, attribute_number("Filter").isin(2, 3, 4))
    v = v.withColumn("jurisdiction", plain_name(attribute_text("Jurisdiction")))
    sums = v.groupBy("jurisdiction", "year").agg(
        *[F.sum(F.when(F.col("type") == t, F.col("estimate"))).alias(t) for t in TYPE_ORDER]
    )
    out = add_changes(sums, ["total"], ["jurisdiction"], "year", dec)
    return out.select("jurisdiction", "year", *TYPE_ORDER, "total_chg")


def published_county_housing(grid: DataFrame) -> DataFrame:
    """Total housing units of the core counties in the latest housing workbook."""
    return housing_estimate_long(grid).where(F.col("type") == "total").select(
        "geography", "year", F.col("estimate").alias("published_hu")
    )



def housing_release_revision_diff(grid: DataFrame) -> DataFrame:
    """How each housing workbook release revised a core county's total housing units.

    One row per county, year and release that an earlier readable release
    also publishes: the revision is the total minus that of the highest
    earlier release.
    """
    from pyspark.sql import Window

    from tidemark.operators.sheets import files_matching

    county_rows = [f"{c} County" for c in CORE_COUNTIES]
    g = files_matching(grid, HOUSING_PATTERN).where(
        (F.col("sheet") == "Housing Units") & F.col("Jurisdiction_text").isin(county_rows) & is_housing_header()
    ).withColumns(header_parts())
    totals = g.where(F.col("type") == "total").select(
        F.regexp_replace(F.col("Jurisdiction_text"), " County", "").alias("geography"),
        "year",
        "release",
        whole_or_zero(cell_number("number", "text")).alias("total"),
    )
    w = Window.partitionBy("geography", "year").orderBy("release")
    lagged = totals.withColumns({"previous_release": F.lag("release").over(w), "_prev": F.lag("total").over(w)})
    return lagged.where(F.col("previous_release").isNotNull()).select(
        "geography", "year", "release", "previous_release", "total", (F.col("total") - F.col("_prev")).alias("revision")
    )
