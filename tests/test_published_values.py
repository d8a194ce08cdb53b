"""Values of the reports that compare releases, forecasts and parcels with published figures."""

from collections import defaultdict

import numpy as np

from tidemark import jobs
from tidemark.sources.tables import Tables

CORE = ("King", "Kitsap", "Pierce", "Snohomish")


def test_revisions_against_the_release_before(spark, sf001):
    figures = {(r.geography, r.year, r.release): r.population for r in jobs.population_by_release(spark, sf001).collect()}
    want = set()
    for (place, year, release), value in figures.items():
        earlier = [r for p, y, r in figures if (p, y) == (place, year) and r < release]
        if earlier:
            before = figures[place, year, max(earlier)]
            want.add((place, year, release, max(earlier), None if None in (value, before) else value - before))
    assert want and {tuple(r) for r in jobs.release_revision_diff(spark, sf001).collect()} == want


def test_forecast_is_the_line_through_the_last_ten_years(spark, sf001):
    series = defaultdict(dict)
    for r in jobs.population_trend(spark, sf001).collect():
        if 2015 <= r.year <= 2024 and r.population is not None:
            series[r.geography][r.year] = r.population
    rows = jobs.county_population_forecast(spark, sf001).collect()
    assert {(r.geography, r.year) for r in rows} == {(g, y) for g in series for y in range(2025, 2031)}
    for r in rows:
        years = sorted(series[r.geography])
        slope, middle = np.polyfit(np.array(years) - 2020, [series[r.geography][y] for y in years], 1)
        assert abs(r.slope - slope) < 1e-6 and abs(r.forecast - (middle + slope * (r.year - 2020))) < 1e-5


def _newest_county_sums(spark, folder, column, base_year):
    """Sums of one measure over the newest release of each year, by hand."""
    t = Tables(spark, folder)
    counties = defaultdict(list)
    for d in t.parcel_dim.collect():
        counties[d.parcel_dim_id, d.base_year].append(d.county_name)
    facts = t.parcel_facts.collect()
    newest = defaultdict(int)
    for f in facts:
        newest[f.estimate_year] = max(newest[f.estimate_year], f.ofm_vintage)
    sums = defaultdict(float)
    for f in facts:
        if f.ofm_vintage == newest[f.estimate_year]:
            for county in counties[f.parcel_dim_id, base_year(f.estimate_year)]:
                sums[county, f.estimate_year] += f[column] or 0.0
    return sums, set(newest)


def test_parcels_against_published_population(spark, sf001):
    sums, _ = _newest_county_sums(spark, sf001, "total_pop", lambda year: 2018)
    published = {(r.geography, r.year): r.population for r in jobs.postcensal_population_long(spark, sf001).collect()}
    rows = {(r.geography, r.year): r for r in jobs.parcel_vs_published_population(spark, sf001).collect()}
    assert {k for k in rows if k[1] > 2020} == set(published) and {k[0] for k in rows if k[1] == 2020} == set(CORE)
    for key, r in rows.items():
        assert abs(r.parcel_pop - sums[key]) < 1e-6 and r.published_pop == published.get(key, r.published_pop)
        assert r.difference == r.parcel_pop - r.published_pop and r.ratio == r.parcel_pop / r.published_pop


def test_parcels_against_published_housing(spark, sf001):
    sums, years = _newest_county_sums(spark, sf001, "housing_units", lambda year: 2018 if year >= 2018 else 2014)
    published = {(r.geography, r.year): r.total for r in jobs.housing_unit_trend(spark, sf001).collect() if r.geography in CORE}
    rows = {(r.geography, r.year): r for r in jobs.parcel_vs_published_housing(spark, sf001).collect()}
    assert set(rows) == {k for k in published if k[1] in years}
    for key, r in rows.items():
        assert abs(r.parcel_hu - sums[key]) < 1e-6 and r.published_hu == published[key]
        assert r.difference == r.parcel_hu - r.published_hu
