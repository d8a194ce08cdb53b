"""Job entry points: each reads the input tables of a folder and returns a report.

Every function takes ``(spark, folder)``, where ``folder`` holds the input
tables as ``<name>.parquet``, and returns a lazy DataFrame.  Parameters keep
their documented defaults; call the functions in :mod:`tidemark.plans` to
change them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import (
    census,
    feed,
    housing,
    imputation,
    lineage,
    parcel_reports,
    population,
    published,
    quality,
    review,
    revisions,
    transit,
)
from tidemark.sources import workbooks
from tidemark.sources import parcels
from tidemark.sources.parcel_store import read_parcel_store
from tidemark.session import new_run_dir, stored
from tidemark.sources.tables import Tables, stream_table
from tidemark.streaming import feed_streams
from tidemark.streaming.feed_streams import StreamPaths
from tidemark.operators import enrich


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def _estimates(spark: SparkSession, folder: str, store: str | None) -> tuple[DataFrame | list[DataFrame], DataFrame]:
    """Parcel facts and snapshots: the tables of ``folder`` or, with ``store``, those of a parcel store."""
    if store:
        return read_parcel_store(spark, store)
    t = _t(spark, folder)
    return t.parcel_facts, t.parcel_dim


# Parcel scans and enrichment -------------------------------------------------

def parcel_fact_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Facts of 2010-2023, each year read only from the release chosen for it."""
    return parcels.parcel_fact_scan(_t(spark, folder).parcel_facts)


def parcel_dim_scan(
    spark: SparkSession, folder: str, class_column: str = parcels.DEFAULT_CLASS_COLUMN
) -> DataFrame:
    """Parcel snapshots of both base years with county and one class column, by default the station area."""
    return parcels.parcel_dim_scan(_t(spark, folder).parcel_dim, class_column)


def enrich_parcels(spark: SparkSession, folder: str) -> DataFrame:
    """Each chosen fact with the county and station-area class of its snapshot (left join)."""
    t = _t(spark, folder)
    return enrich.enrich_parcels(parcels.parcel_fact_scan(t.parcel_facts), parcels.parcel_dim_scan(t.parcel_dim))


# Growth near transit -----------------------------------------------------------

def transit_area_growth(
    spark: SparkSession,
    folder: str,
    years: Sequence[int] = parcels.DEFAULT_YEARS,
    class_column: str = parcels.DEFAULT_CLASS_COLUMN,
    dec: int = 0,
    store: str | None = None,
) -> DataFrame:
    """Population, housing units and households inside and outside station areas."""
    return transit.transit_area_growth(*_estimates(spark, folder, store), years, class_column, dec)


def station_area_level_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each year's level that lies inside station areas, from rounded values."""
    return transit.station_area_level_share(transit_area_growth(spark, folder))


def cumulative_growth_since_first_year(spark: SparkSession, folder: str) -> DataFrame:
    """Growth of each measure since the first report year, per core county and region."""
    return transit.cumulative_growth_since_first_year(transit_area_growth(spark, folder))


def station_area_share_of_period_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the period's growth that happened inside station areas."""
    start, end = 2018, 2023
    growth = transit_area_growth(spark, folder, years=(start, end))
    return transit.station_area_share_of_period_growth(growth, start, end)


def county_by_class(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Strict rounded sums per year, county and station-area class."""
    return transit.county_by_class(*_estimates(spark, folder, store))


def county_total(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Strict rounded sums per year and county over all classes."""
    return transit.county_total(*_estimates(spark, folder, store))


def region_by_class(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Strict rounded sums per year and class over the whole region."""
    return transit.region_by_class(*_estimates(spark, folder, store))


def region_grand_total(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Strict rounded sums per year over every fact, matched or not."""
    return transit.region_grand_total(*_estimates(spark, folder, store))


def class_pivot(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """One row per year and county with each measure inside and outside station areas."""
    return transit.class_pivot(*_estimates(spark, folder, store))


def household_size_by_area(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Persons per household by year, core county or region, and class (or all)."""
    return transit.household_size_by_area(*_estimates(spark, folder, store))


def occupancy_rate_by_area(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Occupied share of housing units by year, core county or region, and class (or all)."""
    return transit.occupancy_rate_by_area(*_estimates(spark, folder, store))


# Other parcel reports -----------------------------------------------------------

def growth_by_parcel_class(
    spark: SparkSession,
    folder: str,
    years: Sequence[int] = parcels.DEFAULT_YEARS,
    class_column: str = "regional_geography",
    dec: int = 0,
) -> DataFrame:
    """Yearly sums and changes per value of a named parcel class column."""
    t = _t(spark, folder)
    return parcel_reports.growth_by_parcel_class(t.parcel_facts, t.parcel_dim, years, class_column, dec)


def jurisdiction_growth_from_parcels(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly sums and changes per county and jurisdiction of matched facts."""
    t = _t(spark, folder)
    return parcel_reports.jurisdiction_growth_from_parcels(t.parcel_facts, t.parcel_dim)


def unmatched_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: fact rows, rows without a snapshot, NULL keys, unmatched keys and population."""
    t = _t(spark, folder)
    return parcel_reports.unmatched_facts(t.parcel_facts, t.parcel_dim)


def latest_estimate_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per core county and region and every estimated year, sums from the newest release."""
    t = _t(spark, folder)
    return parcel_reports.latest_estimate_series(t.parcel_facts, t.parcel_dim)


def vintage_revision_diff(spark: SparkSession, folder: str) -> DataFrame:
    """County population per year and vintage with its revision against the previous vintage."""
    t = _t(spark, folder)
    return parcel_reports.vintage_revision_diff(t.parcel_facts, t.parcel_dim)


def new_parcel_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Each county's housing growth and the part of it on parcels new since the 2014 snapshot."""
    t = _t(spark, folder)
    return parcel_reports.new_parcel_growth(t.parcel_facts, t.parcel_dim)


def parcel_growth_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` parcels with the largest housing-unit growth between two years."""
    t = _t(spark, folder)
    return parcel_reports.parcel_growth_top_k(t.parcel_facts, t.parcel_dim)


def approx_parcel_count_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct populated parcels per year and county (HyperLogLog++ sketches)."""
    t = _t(spark, folder)
    return parcel_reports.approx_parcel_count_by_county(t.parcel_facts, t.parcel_dim)


def parcel_units_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of housing units per parcel and core county."""
    t = _t(spark, folder)
    return parcel_reports.parcel_units_quantiles(t.parcel_facts, t.parcel_dim)


# Data quality -----------------------------------------------------------------

def dim_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Parcels whose snapshot of a base year has more than one row."""
    return quality.dim_duplicate_keys(_t(spark, folder).parcel_dim)


def fact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per vintage and year: rows, distinct rows and keys loaded more than once."""
    return quality.fact_duplicate_rows(_t(spark, folder).parcel_facts)


def fact_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per vintage and year: missing keys and values, negatives and over-occupied rows."""
    return quality.fact_quality_report(_t(spark, folder).parcel_facts)


def parcel_fact_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Clean parcel facts, each distinct row once; rejected rows carry a reason (see quality.write_validated)."""
    clean, _ = quality.validate_facts(_t(spark, folder).parcel_facts)
    return clean


def base_year_class_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Parcels whose county or class differs between their 2014 and 2018 snapshots."""
    return quality.base_year_class_changes(_t(spark, folder).parcel_dim)


# Delivery feed ------------------------------------------------------------------

def parcel_fact_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The facts after the whole feed: each updated key carries its latest delivered value."""
    t = _t(spark, folder)
    return feed.parcel_fact_merge(t.parcel_facts, t.parcel_fact_updates)


def vintage_partition_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the vintages that only the feed delivers, one per key with an upsert winner."""
    t = _t(spark, folder)
    return feed.vintage_partition_load(t.parcel_facts, t.parcel_fact_updates)


def update_batch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery batch: rows, records, deletes, late records, lateness and delivery span."""
    return feed.update_batch_audit(_t(spark, folder).parcel_fact_updates)


def county_totals_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """County totals per release and year as they were known at the end of each month."""
    t = _t(spark, folder)
    return revisions.county_totals_as_known(t.parcel_facts, t.parcel_fact_updates, t.parcel_dim)


def parcel_fact_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every value a parcel estimate ever had, with the time from and until which it was known."""
    t = _t(spark, folder)
    return revisions.parcel_fact_versions(t.parcel_facts, t.parcel_fact_updates)


def growth_vs_revision(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly changes split into growth within one release and the switch to another release."""
    t = _t(spark, folder)
    return revisions.growth_vs_revision(t.parcel_facts, t.parcel_dim)


def new_release_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Day by day and county, how much of the new release has been delivered."""
    t = _t(spark, folder)
    return revisions.new_release_completeness(t.parcel_facts, t.parcel_fact_updates)


def suspicious_estimate_review(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered estimates that do not fit the parcel's history or similar parcels, worst first per county."""
    t = _t(spark, folder)
    return review.suspicious_estimate_review(t.parcel_fact_updates, t.parcel_facts, t.parcel_dim)


def live_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of the live facts that ``delivery_impact_report`` can start from."""
    t = _t(spark, folder)
    return revisions.live_totals(t.parcel_facts, t.parcel_dim)


def delivery_impact_report(spark: SparkSession, folder: str, live: str | None = None) -> DataFrame:
    """How the delivered updates would change the yearly totals of the station-area report.

    ``live`` names the stored result of ``live_totals``; with it, only the facts of
    updated keys are summed.
    """
    t = _t(spark, folder)
    totals = spark.read.parquet(live) if live else live_totals(spark, folder)
    return revisions.delivery_impact_report(
        totals, revisions.delivery_changes(t.parcel_facts, t.parcel_fact_updates, t.parcel_dim)
    )


# Workbooks ---------------------------------------------------------------------

POPULATION = (workbooks.INTERCENSAL_PATTERN, workbooks.POSTCENSAL_PATTERN)
HOUSING = (workbooks.HOUSING_PATTERN,)


def _cells(spark: SparkSession, folder: str, families: Sequence[str] = ()) -> DataFrame:
    """The parsed cells of a folder's workbooks as they are now, or of some families of them.

    Filters cannot pass through the Python parser, so the workbooks are chosen
    first and parsed once for each call, and the cells are stored for the report to read.
    """
    files = _t(spark, folder).workbook_files
    if families:
        files = workbooks.workbooks_named(files, families)
    return stored(workbooks.workbook_cells(files), "workbook_cells")


def _grid(spark: SparkSession, folder: str, families: Sequence[str]) -> DataFrame:
    """The estimate sheets as a dense grid, built once for the reports that filter it."""
    return stored(workbooks.sheet_grid(_cells(spark, folder, families)), "workbook_grid")


def workbook_folder_load(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below a folder of downloads, with what it holds; ``ingest --files`` stores the tables."""
    return workbooks.workbook_folder_load(workbooks.read_folder(spark, folder))


def workbook_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-empty cell of every readable workbook; unreadable files are set aside."""
    return _cells(spark, folder)


def workbook_header_promotion(spark: SparkSession, folder: str) -> DataFrame:
    """Promoted cells with the header's spaces written as dots."""
    return workbooks.workbook_header_promotion(_cells(spark, folder))


def sheet_numeric_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Measure cells of every estimate sheet whose content is not a number."""
    return population.sheet_numeric_quarantine(_cells(spark, folder))


def intercensal_population_long(spark: SparkSession, folder: str) -> DataFrame:
    """One row per core county and year of the inter-censal sheet."""
    return population.intercensal_population_long(_grid(spark, folder, POPULATION))


def postcensal_population_long(spark: SparkSession, folder: str) -> DataFrame:
    """County totals of the latest post-censal release, one row per core county and year after 2020."""
    return population.postcensal_population_long(_grid(spark, folder, POPULATION))


def population_series_splice(spark: SparkSession, folder: str) -> DataFrame:
    """Inter-censal years up to 2020 followed by post-censal years after it."""
    return population.population_series_splice(_grid(spark, folder, POPULATION))


def population_region_total(spark: SparkSession, folder: str) -> DataFrame:
    """Region population per year: the strict sum of the core counties present."""
    return population.population_region_total(_grid(spark, folder, POPULATION))


def population_trend(spark: SparkSession, folder: str, dec: int = 0) -> DataFrame:
    """Annual population per core county and region, with change and change over level."""
    return population.population_trend(_grid(spark, folder, POPULATION), dec)


def population_by_release(spark: SparkSession, folder: str) -> DataFrame:
    """County totals of every readable post-censal release, 2020 census column included."""
    return population.population_by_release(_grid(spark, folder, POPULATION))


def release_revision_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Revision of each county figure against the highest earlier release that has it."""
    return population.release_revision_diff(_grid(spark, folder, POPULATION))


def intercensal_postcensal_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """The 2020 census count of each core county: inter-censal sheet against every release."""
    return population.intercensal_postcensal_overlap(_grid(spark, folder, POPULATION))


def jurisdiction_sum_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per release, county and year: the county total against the sum of its parts."""
    return population.jurisdiction_sum_check(_grid(spark, folder, POPULATION))


def jurisdiction_population_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Annual population of every city and unincorporated area of the latest release."""
    return population.jurisdiction_population_trend(_grid(spark, folder, POPULATION))


def county_population_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Straight-line population forecast 2025-2030 per core county and region from the last ten years."""
    return population.county_population_forecast(population.population_trend(_grid(spark, folder, POPULATION)))


def population_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How far the straight-line forecast would have missed in the past, per geography and years ahead."""
    return population.population_forecast_backtest(population.population_trend(_grid(spark, folder, POPULATION)))


def housing_vs_population_growth(spark: SparkSession, folder: str) -> DataFrame:
    """People per housing unit and people added per unit added, per core county and region."""
    return published.housing_vs_population_growth(_grid(spark, folder, POPULATION + HOUSING))


def housing_header_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each measure header of the latest housing workbook with its decoded parts."""
    return housing.housing_header_parse(_cells(spark, folder, HOUSING))


def housing_estimate_long(spark: SparkSession, folder: str) -> DataFrame:
    """County rows of the latest housing workbook: one row per county, year and type."""
    return housing.housing_estimate_long(_grid(spark, folder, HOUSING))


def housing_region_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Region housing units per year and type: the sum of the core counties."""
    return housing.housing_region_by_type(_grid(spark, folder, HOUSING))


def housing_type_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per geography and year with sf, mf, mh and total."""
    return housing.housing_type_pivot(_grid(spark, folder, HOUSING))


def housing_type_share_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the stock in each structure type, per geography and year."""
    return housing.housing_type_share_trend(_grid(spark, folder, HOUSING))


def housing_unit_trend(spark: SparkSession, folder: str, dec: int = 0) -> DataFrame:
    """Housing stock by type with each type's change and share of the total change."""
    return housing.housing_unit_trend(_grid(spark, folder, HOUSING), dec)


def housing_total_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Published total against the sum of the three structure types, per county and year."""
    return housing.housing_total_consistency(_grid(spark, folder, HOUSING))


def jurisdiction_housing_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Housing units by type for every city and unincorporated area of the latest workbook."""
    return housing.jurisdiction_housing_trend(_grid(spark, folder, HOUSING))


def parcel_vs_published_population(spark: SparkSession, folder: str) -> DataFrame:
    """County population from parcels against the published county estimate, per year since 2020."""
    t = _t(spark, folder)
    return published.parcel_vs_published_population(t.parcel_facts, t.parcel_dim, _grid(spark, folder, POPULATION))


def parcel_vs_published_housing(spark: SparkSession, folder: str) -> DataFrame:
    """County housing units from parcels against the published total, per year with parcel estimates."""
    t = _t(spark, folder)
    return published.parcel_vs_published_housing(t.parcel_facts, t.parcel_dim, _grid(spark, folder, HOUSING))


def parcel_control_to_county(spark: SparkSession, folder: str) -> DataFrame:
    """Scale parcel population so each core county adds up to the published estimate."""
    t = _t(spark, folder)
    return published.parcel_control_to_county(t.parcel_facts, t.parcel_dim, _grid(spark, folder, POPULATION))


# Streaming over the delivery feed --------------------------------------------------
# ``state`` is the folder that keeps a job's progress and output.  A later call with the
# same folder reads only the feed files that arrived since; without one, a run starts anew.

def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "parcel_fact_updates")


def _run(query) -> None:
    query.awaitTermination()


def parcel_fact_update_stream(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Apply the delivery feed to a facts table as it arrives, and return the table's newest version."""
    paths = StreamPaths(state or new_run_dir(spark, "parcel_fact_update_stream"))
    _run(feed_streams.start_update_stream(_feed(spark, folder), paths, _t(spark, folder).parcel_facts))
    return feed_streams.current_facts(spark, paths)


def update_dedup_stream(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Store each delivered update once, streaming, and return the stored records."""
    paths = StreamPaths(state or new_run_dir(spark, "update_dedup_stream"))
    _run(feed_streams.start_dedup_stream(_feed(spark, folder), paths))
    return spark.read.schema(_t(spark, folder).parcel_fact_updates.schema).parquet(paths.table("updates"))


def county_totals_stream(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Running county totals of the 2025 vintage, refreshed after every streamed batch."""
    paths = StreamPaths(state or new_run_dir(spark, "county_totals_stream"))
    _run(feed_streams.start_county_totals_stream(_feed(spark, folder), _t(spark, folder).parcel_dim, paths))
    return feed_streams.current_county_totals(spark, paths)


def revision_counts_by_day(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Distinct revisions per day of revision time, vintage and operation, streamed; late records kept."""
    paths = StreamPaths(state or new_run_dir(spark, "revision_counts_by_day"))
    _run(feed_streams.start_revision_counts_stream(_feed(spark, folder), paths))
    return spark.read.parquet(paths.table("counts"))


def late_update_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly revision counts, streamed with a six-hour watermark; later records are discarded.

    The feed is replayed month by month as it was delivered, because lateness only
    shows between batches.
    """
    paths = StreamPaths(new_run_dir(spark, "late_update_watermark"))
    feed_streams.run_by_month(_t(spark, folder).parcel_fact_updates, paths, feed_streams.start_hourly_watermark_stream)
    return spark.read.parquet(paths.table("hourly"))


# Parcel families -----------------------------------------------------------------

def parcel_family_growth_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Housing growth of split and merged parcel families per county, beside that of all other parcels."""
    t = _t(spark, folder)
    return lineage.parcel_family_growth_by_county(t.parcel_lineage, t.parcel_dim, t.parcel_facts)


def parcel_snapshot_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Every parcel of the 2018 snapshot with the 2014 parcels its land came from."""
    t = _t(spark, folder)
    return lineage.parcel_snapshot_crosswalk(t.parcel_lineage, t.parcel_dim)


def parcel_family_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each parcel of the lineage table with its family (smallest member) and family size."""
    return lineage.parcel_family_components(_t(spark, folder).parcel_lineage)


def family_growth_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Housing units of each family in a year on the 2014 base and a year on the 2018 base."""
    t = _t(spark, folder)
    return lineage.family_growth_rollup(t.parcel_lineage, t.parcel_dim, t.parcel_facts)


def parcel_history_on_2018_base(spark: SparkSession, folder: str) -> DataFrame:
    """The estimates of 2010-2017 restated on the parcels of 2018."""
    t = _t(spark, folder)
    return lineage.parcel_history_on_2018_base(t.parcel_lineage, t.parcel_dim, t.parcel_facts)


def housing_gains_and_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's homes added and removed per county."""
    t = _t(spark, folder)
    return lineage.housing_gains_and_losses(t.parcel_lineage, t.parcel_dim, t.parcel_facts)


def household_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact row, with missing households filled from the model where inputs are known."""
    t = _t(spark, folder)
    return imputation.household_imputation(t.parcel_facts, t.parcel_dim)


# Census areas ---------------------------------------------------------------------

def census_area_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly sums and changes of census blocks, block groups, tracts and counties."""
    return census.census_area_estimates(_t(spark, folder).parcel_facts)


def whole_number_parcel_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Parcel estimates in whole numbers that still add up in every census tract."""
    return census.whole_number_parcel_estimates(_t(spark, folder).parcel_facts)


# Further reports ------------------------------------------------------------------

def station_area_growth_by_jurisdiction(spark: SparkSession, folder: str) -> DataFrame:
    """Growth inside station areas per city or unincorporated area and year."""
    t = _t(spark, folder)
    return parcel_reports.station_area_growth_by_jurisdiction(t.parcel_facts, t.parcel_dim)


def regional_geography_share_of_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Each planning class's share of the region's yearly change in people, homes and households."""
    t = _t(spark, folder)
    return parcel_reports.regional_geography_share_of_growth(t.parcel_facts, t.parcel_dim)


def housing_release_revision_diff(spark: SparkSession, folder: str) -> DataFrame:
    """How each housing workbook release revised a core county's total housing units."""
    return housing.housing_release_revision_diff(_grid(spark, folder, HOUSING))


def station_area_growth_by_land_use(spark: SparkSession, folder: str) -> DataFrame:
    """Growth inside station areas per land-use label and year, to see which uses carry it."""
    t = _t(spark, folder)
    return parcel_reports.station_area_growth_by_land_use(t.parcel_facts, t.parcel_dim)
