"""Physical plans: pushed filters, pruned columns, one join, no Python in the hot path."""

from tidemark import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_transit_plan_shape(spark, sf001):
    df = jobs.transit_area_growth(spark, sf001)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Join") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Window") == 1
    assert "Expand" in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    facts_scan = [s for s in scans if "parcel_facts.parquet" in s][0]
    assert "PushedFilters" in facts_scan and "ofm_vintage" in facts_scan
    assert "block_geoid" not in facts_scan.split("ReadSchema")[1]
    assert len([s for s in scans if "parcel_facts.parquet" in s]) == 1
    assert len([s for s in scans if "parcel_dim.parquet" in s]) == 1
    dim_scan = [s for s in scans if "parcel_dim.parquet" in s][0]
    assert "land_use" not in dim_scan.split("ReadSchema")[1]


def test_partial_aggregation_before_join(spark, sf001):
    plan = jobs.county_by_class(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    lines = plan.splitlines()
    join_at = next(i for i, line in enumerate(lines) if "Join" in line)
    below = "\n".join(lines[join_at:])
    assert "partial_count" in below or "HashAggregate" in below
