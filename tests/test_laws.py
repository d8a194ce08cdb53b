"""Sums and sets that must be kept, whatever the rows."""

from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.sources.tables import FACT_COLUMNS, Tables

from test_streaming import _same


def test_open_versions_are_the_merged_facts(spark, sf001):
    versions = jobs.parcel_fact_versions(spark, sf001)
    assert _same(versions.where("valid_to IS NULL").select(*FACT_COLUMNS), jobs.parcel_fact_merge(spark, sf001))
    assert versions.where("valid_to <= valid_from").count() == 0


def test_history_on_later_parcels_keeps_each_years_sums(spark, sf001):
    facts = Tables(spark, sf001).parcel_facts.where("ofm_vintage = 2020 AND estimate_year < 2018")
    want = {r[0]: r[1:] for r in facts.groupBy("estimate_year").agg(F.sum("total_pop"), F.sum("housing_units")).collect()}
    got = {r[0]: r[1:] for r in jobs.parcel_history_on_2018_base(spark, sf001).groupBy("year").agg(F.sum("pop"), F.sum("hu")).collect()}
    assert set(got) == set(want)
    assert all(abs(a - b) < 1e-6 for year in want for a, b in zip(got[year], want[year]))


def test_whole_numbers_keep_each_tracts_sum(spark, sf001):
    tract = ["ofm_vintage", "estimate_year", F.substring("block_geoid", 1, 11).alias("tract")]
    exact = jobs.parcel_fact_validate(spark, sf001).groupBy(*tract).agg(F.bround(F.sum("total_pop")).alias("n"))
    whole = jobs.whole_number_parcel_estimates(spark, sf001).groupBy(*tract).agg(F.sum("total_pop").cast("double").alias("n"))
    assert exact.count() > 0 and exact.exceptAll(whole).count() == 0
