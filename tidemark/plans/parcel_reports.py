"""Parcel-level reports beyond the station-area split.

All of them aggregate enriched year partials (see
:mod:`tidemark.operators.enrich`), so facts are combined per parcel and year
before any join, and hot keys never reach a join or a final aggregate whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.expressions import (
    BASE_YEAR_EARLY,
    BASE_YEAR_LATE,
    CORE_COUNTIES,
    DEFAULT_YEARS,
    REGION,
    ieee_divide,
    previous_in,
    strict_sum_of_partials,
)
from tidemark.operators.enrich import enriched_partials, measure_sums, parcel_year_partials
from tidemark.operators.trends import add_changes
from tidemark.sources.parcels import parcel_fact_scan, require_column

MEASURES = ("pop", "hu", "hh")


def growth_by_parcel_class(
    facts: DataFrame,
    dim: DataFrame,
    years: Sequence[int] = DEFAULT_YEARS,
    class_column: str = "regional_geography",
    dec: int = 0,
) -> DataFrame:
    """Yearly sums and changes per value of a named parcel class column.

    A change compares with the same class in the previous requested year and
    is NULL when that year has no row for the class.
    """
    require_column(dim, class_column)
    parts = enriched_partials(
        parcel_year_partials(parcel_fact_scan(facts, years)),
        dim,
        {"class_value": class_column},
    ).withColumnRenamed("estimate_year", "year")
    sums = parts.groupBy("year", F.col("class_value").cast("string").alias("class_value")).agg(
        *measure_sums(None, dec)
    )
    out = add_changes(sums, MEASURES, ["class_value"], "year", dec, previous=previous_in(years, "year"))
    return out.select("year", "class_value", *MEASURES, *[f"{m}_chg" for m in MEASURES])


def jurisdiction_growth_from_parcels(
    facts: DataFrame, dim: DataFrame, years: Sequence[int] = DEFAULT_YEARS, dec: int = 0
) -> DataFrame:
    """Yearly sums and changes per county and jurisdiction of matched facts."""
    parts = enriched_partials(
        parcel_year_partials(parcel_fact_scan(facts, years)),
        dim,
        {"county": "county_name", "jurisdiction": "jurisdiction"},
    ).withColumnRenamed("estimate_year", "year")
    sums = parts.where("matched").groupBy("year", "county", "jurisdiction").agg(*measure_sums(None, dec))
    out = add_changes(sums, MEASURES, ["county", "jurisdiction"], "year", dec, previous=previous_in(years, "year"))
    return out.select("year", "county", "jurisdiction", *MEASURES, *[f"{m}_chg" for m in MEASURES])


def dimension_keys(dim: DataFrame) -> DataFrame:
    """Distinct (parcel_dim_id, base_year) keys of the dimension."""
    return dim.select("parcel_dim_id", "base_year").distinct()


def unmatched_facts(facts: DataFrame, dim: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Per year: fact rows, rows without a snapshot, NULL keys, unmatched keys and population."""
    parts = parcel_year_partials(parcel_fact_scan(facts, years))
    keys = dimension_keys(dim).withColumn("_found", F.lit(True))
    j = parts.withColumn("_base", F.when(F.col("estimate_year") >= BASE_YEAR_LATE, BASE_YEAR_LATE).otherwise(BASE_YEAR_EARLY)).join(
        keys.withColumnRenamed("parcel_dim_id", "_k").withColumnRenamed("base_year", "_kb"),
        (F.col("parcel_dim_id") == F.col("_k")) & (F.col("_base") == F.col("_kb")),
        "left",
    )
    unmatched = F.col("_found").isNull()
    return j.groupBy(F.col("estimate_year").alias("year")).agg(
        F.sum("rows").alias("fact_rows"),
        F.coalesce(F.sum(F.when(unmatched, F.col("rows"))), F.lit(0)).alias("unmatched_rows"),
        F.coalesce(F.sum(F.when(F.col("parcel_dim_id").isNull(), F.col("rows"))), F.lit(0)).alias("null_key_rows"),
        F.count(F.when(unmatched & F.col("parcel_dim_id").isNotNull(), F.lit(1))).alias("unmatched_keys"),
        F.coalesce(F.sum(F.when(unmatched, F.col("pop_sum"))), F.lit(0.0)).alias("unmatched_pop"),
    )


def latest_vintage_facts(facts: DataFrame) -> DataFrame:
    """Facts of the newest vintage that has rows for each estimate year.

    The per-year vintage table has one row per estimate year, a bound fixed
    by the calendar rather than by data volume, so it is broadcast and the
    facts are filtered without a shuffle.
    """
    latest = facts.groupBy("estimate_year").agg(F.max("ofm_vintage").alias("_latest"))
    return facts.join(
        F.broadcast(latest),
        (facts.estimate_year == latest.estimate_year) & (facts.ofm_vintage == latest._latest),
        "left_semi",
    )


def latest_estimate_series(facts: DataFrame, dim: DataFrame, dec: int = 0) -> DataFrame:
    """Per core county and region and every estimated year, sums from the newest release."""
    chosen = latest_vintage_facts(facts)
    parts = enriched_partials(
        parcel_year_partials(chosen, ("estimate_year", "ofm_vintage", "parcel_dim_id")),
        dim,
        {"county": "county_name"},
    )
    sums = parts.groupingSets(
        [["estimate_year", "ofm_vintage", "county"], ["estimate_year", "ofm_vintage"]],
        "estimate_year",
        "ofm_vintage",
        "county",
    ).agg(F.grouping("county").alias("_region"), *measure_sums(None, dec))
    sums = sums.where((F.col("_region") == 1) | F.col("county").isin(list(CORE_COUNTIES)))
    return sums.select(
        F.col("estimate_year").alias("year"),
        F.when(F.col("_region") == 1, F.lit(REGION)).otherwise(F.col("county")).alias("geography"),
        F.col("ofm_vintage").alias("vintage"),
        *MEASURES,
    )


def vintage_revision_diff(facts: DataFrame, dim: DataFrame, dec: int = 0) -> DataFrame:
    """County population per year and vintage with its revision against the previous vintage."""
    parts = enriched_partials(
        parcel_year_partials(facts, ("estimate_year", "ofm_vintage", "parcel_dim_id")),
        dim,
        {"county": "county_name"},
    )
    pops = parts.groupBy("estimate_year", "county", "ofm_vintage").agg(*measure_sums(None, dec, ("pop",)))
    vintages = facts.select("estimate_year", "ofm_vintage").distinct()
    vintages = vintages.withColumn(
        "_prev_vintage", F.lag("ofm_vintage").over(Window.partitionBy("estimate_year").orderBy("ofm_vintage"))
    ).withColumnRenamed("estimate_year", "_y").withColumnRenamed("ofm_vintage", "_v")
    w = Window.partitionBy("estimate_year", "county").orderBy("ofm_vintage")
    with_lag = pops.withColumns({"_lag_v": F.lag("ofm_vintage").over(w), "_lag_pop": F.lag("pop").over(w)})
    j = with_lag.join(vintages, (F.col("estimate_year") == F.col("_y")) & (F.col("ofm_vintage") == F.col("_v")), "left")
    revision = F.when(F.col("_lag_v") == F.col("_prev_vintage"), F.col("pop") - F.col("_lag_pop"))
    return j.select("estimate_year", "county", "ofm_vintage", "pop", revision.alias("revision"))


def _two_year_units(facts: DataFrame, start: tuple[int, int], end: tuple[int, int]) -> DataFrame:
    """Facts of two (vintage, year) pairs, combined per year and parcel key."""
    (v0, y0), (v1, y1) = start, end
    chosen = facts.where(
        ((F.col("ofm_vintage") == v0) & (F.col("estimate_year") == y0))
        | ((F.col("ofm_vintage") == v1) & (F.col("estimate_year") == y1))
    )
    return parcel_year_partials(chosen)


def new_parcel_growth(
    facts: DataFrame,
    dim: DataFrame,
    start: tuple[int, int] = (2020, 2018),
    end: tuple[int, int] = (2023, 2023),
) -> DataFrame:
    """Each county's housing growth and the part of it on parcels new since the 2014 snapshot."""
    (_, y0), (_, y1) = start, end
    parts = enriched_partials(
        _two_year_units(facts, start, end),
        dim,
        {"county": "county_name", "parcel_id": "parcel_id"},
        base_year_col=F.lit(BASE_YEAR_LATE),
    ).where("matched")
    early_parcels = dim.where(F.col("base_year") == BASE_YEAR_EARLY).select(
        F.col("parcel_id").alias("_old_id")
    ).distinct().withColumn("_old", F.lit(True))
    j = parts.join(early_parcels, F.col("parcel_id") == F.col("_old_id"), "left")
    new = F.col("_old").isNull()

    def hu(year: int, only_new: bool):
        cond = F.col("estimate_year") == year
        if only_new:
            cond = cond & new
        s = strict_sum_of_partials("hu_sum", "hu_n", "rows", cond)
        if only_new:
            s = F.when(F.coalesce(F.sum(F.when(cond, F.col("rows"))), F.lit(0)) == 0, F.lit(0.0)).otherwise(s)
        return s

    g = j.groupBy("county").agg(
        (hu(y1, False) - hu(y0, False)).alias("hu_growth"),
        (hu(y1, True) - hu(y0, True)).alias("new_hu_growth"),
    )
    return g.select("county", "hu_growth", "new_hu_growth", ieee_divide("new_hu_growth", "hu_growth").alias("new_share"))


def parcel_growth_top_k(
    facts: DataFrame,
    dim: DataFrame,
    k: int = 100,
    start: tuple[int, int] = (2020, 2018),
    end: tuple[int, int] = (2023, 2023),
) -> DataFrame:
    """The ``k`` parcels with the largest housing-unit growth between two years.

    The top-k is a ``TakeOrderedAndProject``: each task keeps its own best
    ``k`` rows and only those are merged, so no task sees all parcels.
    """
    (_, y0), (_, y1) = start, end
    snapshot = dim.where(F.col("base_year") == BASE_YEAR_LATE).select(
        F.col("parcel_dim_id").alias("_dim_id"), "parcel_id", F.col("county_name").alias("county")
    ).dropDuplicates(["_dim_id", "parcel_id"])
    units = _two_year_units(facts, start, end)
    j = units.join(snapshot, units.parcel_dim_id == snapshot._dim_id, "inner")
    per_parcel = j.groupBy("parcel_id").agg(
        strict_sum_of_partials("hu_sum", "hu_n", "rows", F.col("estimate_year") == y0).alias("hu_2018"),
        strict_sum_of_partials("hu_sum", "hu_n", "rows", F.col("estimate_year") == y1).alias("hu_2023"),
        F.max("county").alias("county"),
    )
    growth = per_parcel.withColumn("growth", F.col("hu_2023") - F.col("hu_2018")).where(F.col("growth").isNotNull())
    top = growth.orderBy(F.col("growth").desc(), F.col("parcel_id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("growth").desc(), F.col("parcel_id").asc())))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "parcel_id", "county", "hu_2018", "hu_2023", "growth")


def approx_parcel_count_by_county(
    facts: DataFrame, dim: DataFrame, years: Sequence[int] = DEFAULT_YEARS, relative_error: float = 0.01
) -> DataFrame:
    """Approximate distinct populated parcels per year and county (HyperLogLog++ sketches)."""
    scan = parcel_fact_scan(facts, years).select("estimate_year", "parcel_dim_id", (F.col("total_pop") > 0).alias("populated"))
    parts = enriched_partials(scan, dim, {"county": "county_name"}).where("matched")
    return parts.groupBy(F.col("estimate_year").alias("year"), "county").agg(
        F.approx_count_distinct(F.when(F.col("populated"), F.col("parcel_dim_id")), relative_error)
        .cast("double")
        .alias("parcels_estimate")
    )


def parcel_units_quantiles(
    facts: DataFrame,
    dim: DataFrame,
    year: int = 2023,
    vintage: int = 2023,
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of housing units per parcel and core county."""
    chosen = facts.where((F.col("ofm_vintage") == vintage) & (F.col("estimate_year") == year))
    per_parcel = chosen.groupBy("parcel_dim_id").agg(F.sum("housing_units").alias("hu"), F.count(F.lit(1)).alias("_n"))
    snapshot = dim.where(F.col("base_year") == BASE_YEAR_LATE).select(
        F.col("parcel_dim_id").alias("_dim_id"), F.col("county_name").alias("county")
    ).dropDuplicates(["_dim_id"])
    j = per_parcel.join(snapshot, per_parcel.parcel_dim_id == snapshot._dim_id, "inner").where(
        F.col("county").isin(list(CORE_COUNTIES))
    )
    q = F.percentile_approx(F.coalesce(F.col("hu"), F.lit(0.0)), [0.5, 0.9, 0.99], accuracy)
    g = j.groupBy("county").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("county", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def station_area_growth_by(
    facts: DataFrame,
    dim: DataFrame,
    groups: dict[str, str],
    years: Sequence[int] = DEFAULT_YEARS,
    class_column: str = "hct_station_area_vision_2050",
    dec: int = 0,
) -> DataFrame:
    """Growth inside station areas per group of snapshot attributes and year.

    ``groups`` maps output names to parcel_dim columns.  For matched facts,
    per group: each measure, its part inside station areas, their changes
    against the previous requested year and the inside part's share of the
    change.
    """
    from tidemark.functions.expressions import IN_STATION_AREA

    for column in list(groups.values()) + [class_column]:
        require_column(dim, column)
    keys = list(groups)
    parts = enriched_partials(
        parcel_year_partials(parcel_fact_scan(facts, years)),
        dim,
        {**groups, "hct": class_column},
    ).withColumnRenamed("estimate_year", "year")
    sums = parts.where("matched").groupBy("year", *keys).agg(
        *measure_sums({"": None, "_in_hct": F.col("hct") == IN_STATION_AREA}, dec)
    )
    series = [c for m in MEASURES for c in (m, f"{m}_in_hct")]
    out = add_changes(sums, series, keys, "year", dec, previous=previous_in(years, "year"))
    cols = ["year", *keys]
    for m in MEASURES:
        out = out.withColumn(f"{m}_in_hct_share_of_chg", ieee_divide(f"{m}_in_hct_chg", f"{m}_chg"))
        cols += [m, f"{m}_in_hct", f"{m}_chg", f"{m}_in_hct_chg", f"{m}_in_hct_share_of_chg"]
    return out.select(*cols)


def station_area_growth_by_jurisdiction(
    facts: DataFrame, dim: DataFrame, years: Sequence[int] = DEFAULT_YEARS, dec: int = 0
) -> DataFrame:
    """Growth inside station areas per city or unincorporated area and year."""
    return station_area_growth_by(facts, dim, {"county": "county_name", "jurisdiction": "jurisdiction"}, years, dec=dec)


def station_area_growth_by_land_use(
    facts: DataFrame, dim: DataFrame, years: Sequence[int] = DEFAULT_YEARS, dec: int = 0
) -> DataFrame:
    """Growth inside station areas per land-use label and year, to see which uses carry it."""
    return station_area_growth_by(facts, dim, {"land_use": "land_use"}, years, dec=dec)


def regional_geography_share_of_growth(
    facts: DataFrame,
    dim: DataFrame,
    years: Sequence[int] = DEFAULT_YEARS,
    class_column: str = "regional_geography",
    dec: int = 0,
) -> DataFrame:
    """Each planning class's share of the region's yearly change in people, homes and households.

    The region is the sum over all chosen facts as joined to the snapshots,
    unmatched ones included, so without rounding the shares of a year add up to 1.
    """
    require_column(dim, class_column)
    parts = enriched_partials(
        parcel_year_partials(parcel_fact_scan(facts, years)), dim, {"class_value": class_column}
    ).withColumnRenamed("estimate_year", "year")
    parts = parts.withColumn("class_value", F.col("class_value").cast("string"))
    sums = parts.groupingSets([["year", "class_value"], ["year"]], "year", "class_value").agg(
        *measure_sums(None, dec), F.grouping("class_value").alias("_region")
    )
    out = add_changes(sums, MEASURES, ["_region", "class_value"], "year", dec, previous=previous_in(years, "year"))
    of_year = Window.partitionBy("year")
    out = out.withColumns(
        {f"_r_{m}": F.max(F.when(F.col("_region") == 1, F.col(f"{m}_chg"))).over(of_year) for m in MEASURES}
    )
    return out.where("_region = 0").select(
        "year", "class_value", *[ieee_divide(f"{m}_chg", f"_r_{m}").alias(f"{m}_share") for m in MEASURES]
    )
