"""Properties of the growth report on generated integer data."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.plans import transit

from oracle import normalized
from tidemark.sources.tables import PARCEL_DIM_SCHEMA, PARCEL_FACTS_SCHEMA

COUNTIES = ["King", "Kitsap", "Pierce", "Snohomish"]
CLASSES = ["in station area", "not in station area"]


def _tables(spark, seed: int, n_parcels: int):
    rng = random.Random(seed)
    dim = []
    for p in range(1, n_parcels + 1):
        county, cls = rng.choice(COUNTIES), rng.choice(CLASSES)
        for base in (2014, 2018):
            dim.append((p, 5000 + p, base, county, "Town", cls, "Core", "Residential"))
    facts = []
    for year in range(2016, 2021):
        vintage = 2020 if year < 2020 else 2022
        for p in range(1, n_parcels + 1):
            facts.append((p, vintage, year, "b", float(rng.randint(0, 50)), float(rng.randint(0, 20)), float(rng.randint(0, 20))))
    return (
        spark.createDataFrame(facts, PARCEL_FACTS_SCHEMA),
        spark.createDataFrame(dim, PARCEL_DIM_SCHEMA),
    )


@settings(max_examples=3, deadline=None)
@given(st.integers(0, 10_000), st.integers(3, 30))
def test_changes_add_up_and_partitioning_does_not_matter(spark, seed, n):
    facts, dim = _tables(spark, seed, n)
    years = list(range(2016, 2021))
    out = transit.transit_area_growth(facts, dim, years=years).collect()
    shuffled = transit.transit_area_growth(facts.repartition(7).orderBy("total_pop"), dim.repartition(3), years=years).collect()
    width = len(out[0])
    assert normalized(out, range(width)) == normalized(shuffled, range(width))
    by_geo = {}
    for r in out:
        by_geo.setdefault(r.geography, []).append(r)
    for rows in by_geo.values():
        rows.sort(key=lambda r: r.year)
        for m in ("pop", "hu", "hh"):
            total = sum(getattr(r, f"{m}_chg") for r in rows[1:])
            assert total == getattr(rows[-1], m) - getattr(rows[0], m)
    for year in years:
        region = [r for r in out if r.geography == "Region" and r.year == year][0]
        counties = [r for r in out if r.geography in COUNTIES and r.year == year]
        assert region.pop == sum(r.pop for r in counties)
