"""Month-end totals, the impact of a delivery and parcel origins on rows worked out by hand (all made up)."""

import datetime as dt

from tidemark import jobs
from tidemark.plans import revisions
from tidemark.plans.lineage import parcel_snapshot_crosswalk
from tidemark.plans.population import population_forecast_backtest
from tidemark.sources.tables import PARCEL_DIM_SCHEMA, PARCEL_FACT_UPDATES_SCHEMA, PARCEL_FACTS_SCHEMA, PARCEL_LINEAGE_SCHEMA


def _day(month, day=5):
    return dt.datetime(2025, month, day, tzinfo=dt.timezone.utc)


def _dim(spark, *rows):
    """(parcel_dim_id, parcel_id, base_year, county)"""
    return spark.createDataFrame([(*r, "Town", "in station area", "Core", "Homes") for r in rows], PARCEL_DIM_SCHEMA)


def _updates(spark, *rows):
    """(update_id, revised, delivered, op, parcel_dim_id, year, value)"""
    return spark.createDataFrame(
        [(i, "b", revised, delivered, op, p, 2023, year, "b", v, v, v) for i, revised, delivered, op, p, year, v in rows],
        PARCEL_FACT_UPDATES_SCHEMA,
    )


def _estimates(spark):
    facts = spark.createDataFrame(
        [(1, 2023, 2023, "b", 10.0, 10.0, 10.0), (2, 2023, 2023, "b", 5.0, 5.0, None), (None, 2023, 2023, "b", 1.5, 1.0, 1.0)],
        PARCEL_FACTS_SCHEMA,
    )
    updates = _updates(
        spark,
        (1, _day(3), _day(3), "upsert", 1, 2023, 20.0),
        (2, _day(2), _day(5), "upsert", 1, 2023, 99.0),  # delivered late, but revised earlier: never wins
        (3, _day(5), _day(5), "upsert", 2, 2023, 7.0),
        (4, _day(6), _day(6), "delete", 1, 2023, None),
        (5, _day(6), _day(6), "upsert", 3, 2023, 4.0),
    )
    return facts, updates, _dim(spark, (1, 101, 2018, "King"), (2, 102, 2018, "King"), (3, 103, 2018, "Pierce"))


def test_totals_as_known_at_each_months_end(spark):
    rows = revisions.county_totals_as_known(*_estimates(spark)).collect()
    got = {(r.month.month, r.county): (r.pop, r.hh) for r in rows}
    assert got == {
        (3, "King"): (25.0, None), (4, "King"): (25.0, None), (5, "King"): (27.0, 27.0), (6, "King"): (7.0, 7.0),
        (6, "Pierce"): (4.0, 4.0), (3, None): (2.0, 1.0), (4, None): (2.0, 1.0), (5, None): (2.0, 1.0), (6, None): (2.0, 1.0),
    }


def test_impact_of_a_delivery(spark):
    facts, updates, dim = _estimates(spark)
    live = revisions.live_totals(facts, dim)
    rows = revisions.delivery_impact_report(live, revisions.delivery_changes(facts, updates, dim)).collect()
    got = {(r.geography, r.measure): tuple(r)[3:] for r in rows if r.measure != "hu"}
    assert got == {
        ("King", "pop"): (15.0, 7.0, -8.0, 15.0, 7.0, -8.0),
        ("King", "hh"): (None, 7.0, None, None, 7.0, None),
        ("Pierce", "pop"): (None, 4.0, None, None, 4.0, None),
        ("Pierce", "hh"): (None, 4.0, None, None, 4.0, None),
        ("Region", "pop"): (16.0, 12.0, -4.0, 15.0, 11.0, -4.0),
        ("Region", "hh"): (None, 12.0, None, None, 11.0, None),
    }


def test_impact_starts_from_stored_totals(spark, sf001, scratch):
    jobs.live_totals(spark, sf001).write.parquet(f"{scratch}/live")
    stored = jobs.delivery_impact_report(spark, sf001, live=f"{scratch}/live")
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, jobs.delivery_impact_report(spark, sf001).collect()))


def _search(links, early, parcel):
    """Plain breadth-first search for the first parcels of the early snapshot."""
    found, seen, level, steps = {}, {parcel}, [parcel], 0
    while level:
        steps += 1
        level = sorted({up for p in level for up in links.get(p, ())} - seen)
        seen |= set(level)
        found |= {p: steps for p in level if p in early}
        level = [p for p in level if p not in early]
    return found or {None: None}


def test_parcel_origins_in_chains_circles_and_merges(spark):
    early = {1, 2, 3, 60}
    links = {10: [1], 11: [10, 2], 12: [11], 13: [14], 14: [13, 15], 15: [3], 16: [17], 17: [16], 18: [1, 11], 60: [1], 19: [60], 20: [20]}
    links |= {k: [k - 1] for k in range(101, 112)}
    links[101] = [2]
    late = [1, 12, 13, 16, 18, 19, 20, 50, 60, 111]
    dim = _dim(spark, *((p, p, 2014, "King") for p in early), *((p + 1000, p, 2018, "King") for p in late), (1012, 12, 2018, "King"))
    records = [(p, up, "split", None, _day(1)) for p, ups in links.items() for up in ups] * 2
    got = {tuple(r) for r in parcel_snapshot_crosswalk(spark.createDataFrame(records, PARCEL_LINEAGE_SCHEMA), dim).collect()}
    want = {(p, p, 0) for p in late if p in early}
    want |= {(p, origin, steps) for p in late if p not in early for origin, steps in _search(links, early, p).items()}
    assert got == want


def test_backtest_equals_numpy(spark):
    import numpy as np

    series = {y: 1000.0 + 7 * (y - 1990) + (y * y) % 13 for y in range(1990, 2012) if y != 1995}
    rows = [(y, "King", v) for y, v in series.items()] + [(1995, "King", None)]
    got = {r.years_ahead: r for r in population_forecast_backtest(spark.createDataFrame(rows, "year int, geography string, population double")).collect()}
    for h in range(1, 7):
        errors = []
        for o in range(1999, 2012):
            years = range(o - 9, o + 1)
            if all(y in series for y in years) and o + h in series:
                slope, intercept = np.polyfit(np.array(years) - o, [series[y] for y in years], 1)
                errors.append((intercept + slope * h - series[o + h], series[o + h]))
        assert got[h].tests == len(errors)
        assert abs(got[h].mean_error - np.mean([e for e, _ in errors])) < 1e-6
        assert abs(got[h].mean_abs_pct_error - np.mean([abs(e) / p for e, p in errors])) < 1e-9
