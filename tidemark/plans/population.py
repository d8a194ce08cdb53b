"""County population series from the publisher's workbooks.

The inter-censal workbook gives census counts and estimates up to 2020; each
post-censal release gives the 2020 census and estimates since.  The trend
splices the two, adds the region as the strict sum of the four core counties,
and derives the yearly change and the change over the current level.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.expressions import (
    CORE_COUNTIES,
    REGION,
    first_match_removed,
    geography_rank,
    ieee_divide,
    plain_number,
    strict_sum,
)
from tidemark.operators.sheets import (
    attribute_number,
    attribute_text,
    fail_on_repeats,
    files_matching,
    latest_release,
    plain_name,
)
from tidemark.operators.trends import add_changes
from tidemark.sources.workbooks import INTERCENSAL_PATTERN, POSTCENSAL_PATTERN, promote_headers

# Header phrases around the year: inter-censal prefixes, post-censal suffixes
# and the footnote mark of a release's own year.
INTERCENSAL_PREFIXES = ("Census Count of Total Population ", "Intercensal Estimate of Total Population ")
POSTCENSAL_SUFFIXES = (" Population Census", " Population Estimate", "¹")
SPLICE_YEAR = 2020


def is_population_header() -> Column:
    return F.col("header").ilike("%population%")


def _removed(col: Column, phrases) -> Column:
    """Remove the first occurrence of each phrase, in order."""
    for p in phrases:
        col = first_match_removed(col, re.escape(p))
    return col


def header_year(phrases) -> Column:
    """The year left in a header once the given phrases are removed; NULL if not a number."""
    return plain_number(_removed(F.col("header"), phrases)).cast("int")


def cell_value() -> Column:
    """A cell read as a number: numeric cells, or text that is a plain decimal."""
    return F.coalesce(F.col("number"), plain_number(F.col("text")))


def intercensal_population_long(grid: DataFrame) -> DataFrame:
    """One row per core county and year of the inter-censal sheet."""
    g = files_matching(grid, INTERCENSAL_PATTERN, with_release=False).where(
        (F.col("sheet") == "Population") & F.col("County_text").isin(list(CORE_COUNTIES)) & is_population_header()
    )
    out = g.select(
        header_year(INTERCENSAL_PREFIXES).alias("year"),
        F.col("County_text").alias("geography"),
        cell_value().alias("population"),
    )
    return fail_on_repeats(out, ["geography", "year"], "county and year in the inter-censal sheet")


def postcensal_values(grid: DataFrame, filters=(1,), counties=CORE_COUNTIES) -> DataFrame:
    """Population cells of post-censal sheets in rows with the given Filter values and counties."""
    cond = (F.col("sheet") == "Population") & is_population_header() & attribute_number("Filter").isin(list(filters))
    if counties is not None:
        cond = cond & F.col("County_text").isin(list(counties))
    return grid.where(cond).withColumns(
        {
            "release": F.regexp_extract("path", POSTCENSAL_PATTERN, 2).try_cast("int"),
            "year": header_year(POSTCENSAL_SUFFIXES),
            "value": cell_value(),
        }
    )


def postcensal_population_long(grid: DataFrame) -> DataFrame:
    """County totals of the latest post-censal release, one row per core county and year after 2020."""
    v = postcensal_values(latest_release(grid, POSTCENSAL_PATTERN))
    out = v.where(F.col("year").isNotNull() & (F.col("year") != SPLICE_YEAR)).select(
        "year", F.col("County_text").alias("geography"), F.col("value").alias("population")
    )
    return fail_on_repeats(out, ["geography", "year"], "county and year in the post-censal sheet")


def population_series_splice(grid: DataFrame) -> DataFrame:
    """Inter-censal years up to 2020 followed by post-censal years after it."""
    return intercensal_population_long(grid).unionByName(postcensal_population_long(grid))


def population_region_total(grid: DataFrame) -> DataFrame:
    """Region population per year: the strict sum of the core counties present."""
    return population_series_splice(grid).groupBy("year").agg(strict_sum("population").alias("population"))


def population_trend(grid: DataFrame, dec: int = 0) -> DataFrame:
    """Annual population per core county and region, with change and change over level."""
    counties = population_series_splice(grid)
    region = counties.groupBy("year").agg(strict_sum("population").alias("population")).withColumn(
        "geography", F.lit(REGION)
    )
    series = counties.unionByName(region)
    series = fail_on_repeats(series, ["geography", "year"], "county and year in the population series")
    out = add_changes(series, ["population"], ["geography"], "year", dec)
    out = out.withColumn("population_per", ieee_divide("population_chg", "population"))
    return out.orderBy(geography_rank("geography").asc_nulls_last(), F.col("year").asc_nulls_last()).select(
        "year", "geography", "population", "population_chg", "population_per"
    )


def population_by_release(grid: DataFrame) -> DataFrame:
    """County totals of every readable post-censal release, 2020 census column included."""
    v = postcensal_values(files_matching(grid, POSTCENSAL_PATTERN))
    return v.select("release", "year", F.col("County_text").alias("geography"), F.col("value").alias("population"))


def release_revision_diff(grid: DataFrame) -> DataFrame:
    """Revision of each county figure against the highest earlier release that has it."""
    r = population_by_release(grid)
    w = Window.partitionBy("geography", "year").orderBy("release")
    lagged = r.withColumns({"previous_release": F.lag("release").over(w), "_prev": F.lag("population").over(w)})
    return lagged.where(F.col("previous_release").isNotNull()).select(
        "geography", "year", "release", "previous_release", (F.col("population") - F.col("_prev")).alias("revision")
    )


def intercensal_postcensal_overlap(grid: DataFrame) -> DataFrame:
    """The 2020 census count of each core county: inter-censal sheet against every release."""
    inter = intercensal_population_long(grid).where(F.col("year") == SPLICE_YEAR).select(
        F.col("geography").alias("_g"), F.col("population").alias("intercensal_2020")
    )
    post = population_by_release(grid).where(F.col("year") == SPLICE_YEAR)
    j = post.join(inter, post.geography == inter._g, "left")
    return j.select(
        "geography",
        "release",
        "intercensal_2020",
        F.col("population").alias("postcensal_2020"),
        (F.col("population") - F.col("intercensal_2020")).alias("difference"),
    )


def jurisdiction_sum_check(grid: DataFrame) -> DataFrame:
    """Per release, county and year: the county total against the sum of its parts."""
    v = postcensal_values(files_matching(grid, POSTCENSAL_PATTERN), filters=(1, 2, 3, 4), counties=None)
    v = v.withColumn("_filter", attribute_number("Filter")).withColumn("county", attribute_text("County"))
    totals = v.where(F.col("_filter") == 1).groupBy("release", "county", "year").agg(
        F.max("value").alias("county_total")
    )
    parts = v.where(F.col("_filter").isin(2, 3, 4)).groupBy("release", "county", "year").agg(
        strict_sum("value").alias("parts_sum")
    )
    j = totals.join(parts, ["release", "county", "year"], "left")
    return j.select(
        "release", "county", "year", "county_total", "parts_sum",
        (F.col("parts_sum") - F.col("county_total")).alias("difference"),
    )


def jurisdiction_population_trend(grid: DataFrame, dec: int = 0) -> DataFrame:
    """Annual population of every city and unincorporated area of the latest release."""
    v = postcensal_values(latest_release(grid, POSTCENSAL_PATTERN), filters=(2, 3, 4), counties=None)
    v = v.withColumn("jurisdiction", plain_name(attribute_text("Jurisdiction")))
    sums = v.groupBy("jurisdiction", "year").agg(strict_sum("value").alias("population"))
    out = add_changes(sums, ["population"], ["jurisdiction"], "year", dec)
    return out.select(
        "jurisdiction", "year", "population", "population_chg",
        ieee_divide("population_chg", "population").alias("population_per"),
    )


def county_population_forecast(
    trend: DataFrame, fit_years: tuple[int, int] = (2015, 2024), forecast_years: tuple[int, int] = (2025, 2030)
) -> DataFrame:
    """Straight-line forecast of each geography's population from the last ten published years.

    Least squares is computed from per-geography sums (a single aggregate);
    years are centred before squaring to keep the sums well conditioned.
    """
    lo, hi = fit_years
    centre = (lo + hi) / 2.0
    pts = trend.where(F.col("year").between(lo, hi) & F.col("population").isNotNull()).select(
        "geography", (F.col("year") - F.lit(centre)).alias("x"), F.col("population").alias("y")
    )
    s = pts.groupBy("geography").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
    ).where(F.col("n") >= 2)
    slope = (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / (F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx"))
    s = s.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    f0, f1 = forecast_years
    out = s.withColumn("year", F.explode(F.sequence(F.lit(f0), F.lit(f1))))
    return out.select(
        "geography",
        F.col("year").cast("int").alias("year"),
        (F.col("intercept") + F.col("slope") * (F.col("year") - F.lit(centre))).alias("forecast"),
        "slope",
    )


def population_forecast_backtest(trend: DataFrame, fitted_years: int = 10, years_ahead: int = 6) -> DataFrame:
    """How far straight-line forecasts made in past years missed, per geography and years ahead.

    For every year that ends ``fitted_years`` published years in a row, a line is
    fitted to them in a sliding window, as :func:`county_population_forecast`
    does for the last ones, and compared with the population published later.
    """
    series = trend.where("population IS NOT NULL").select("geography", "year", "population")
    fit = Window.partitionBy("geography").orderBy("year").rangeBetween(1 - fitted_years, 0)
    fits = series.select(
        "geography", "year", F.count("*").over(fit).alias("n"),
        (F.covar_pop("year", "population").over(fit) / F.nullif(F.var_pop("year").over(fit), F.lit(0.0))).alias("slope"),
        F.avg("year").over(fit).alias("mean_year"), F.avg("population").over(fit).alias("mean_population"),
    ).where(F.col("n") == fitted_years)
    ahead = fits.withColumn("years_ahead", F.explode(F.sequence(F.lit(1), F.lit(years_ahead))))
    target = F.col("year") + F.col("years_ahead")
    forecast = F.col("mean_population") + F.col("slope") * (target - F.col("mean_year"))
    forecasts = ahead.select("geography", target.alias("year"), "years_ahead", forecast.alias("forecast"))
    error = F.col("forecast") - F.col("population")
    return forecasts.join(series, ["geography", "year"]).groupBy("geography", "years_ahead").agg(
        F.count("*").alias("tests"), F.avg(error).alias("mean_error"), F.avg(F.abs(error) / F.col("population")).alias("mean_abs_pct_error")
    )


def sheet_numeric_quarantine(cells: DataFrame) -> DataFrame:
    """Measure cells of every estimate sheet whose content is not a number."""
    p = promote_headers(cells)
    measure = F.col("header").ilike("%population%") | F.col("header").ilike("%housing%")
    bad = p.where(measure & F.col("text").isNotNull() & plain_number(F.col("text")).isNull())
    return bad.select("path", "sheet", "row_idx", "col_idx", F.col("header").alias("column_name"), "text")

