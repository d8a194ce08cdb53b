"""Reports without a SQL statement: checked against brute force, exact bounds or laws."""

import math

import pandas as pd
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.plans import quality
from tidemark.sources.tables import read_table


def test_approx_parcel_count_within_five_percent(spark, sf01):
    from tidemark.sources.parcels import parcel_fact_scan

    facts = read_table(spark, sf01, "parcel_facts")
    dim = read_table(spark, sf01, "parcel_dim")
    raw = parcel_fact_scan(facts)
    snap = dim.where(F.col("base_year").isin(2014, 2018)).select(
        "parcel_dim_id", F.col("base_year").alias("_b"), F.col("county_name").alias("county")
    )
    j = raw.withColumn("_fb", F.when(F.col("estimate_year") >= 2018, 2018).otherwise(2014)).join(
        snap, ["parcel_dim_id"], "inner"
    ).where(F.col("_fb") == F.col("_b"))
    exact = j.groupBy(F.col("estimate_year").alias("year"), "county").agg(
        F.countDistinct(F.when(F.col("total_pop") > 0, F.col("parcel_dim_id"))).alias("exact")
    )
    got = jobs.approx_parcel_count_by_county(spark, sf01)
    e = exact.withColumnRenamed("year", "_y").withColumnRenamed("county", "_c")
    both = got.join(e, (got.year == e._y) & got.county.eqNullSafe(e._c), "full").collect()
    assert both
    for r in both:
        assert r.parcels_estimate is not None and r.exact is not None
        assert abs(r.parcels_estimate - r.exact) <= 0.05 * max(r.exact, 1)


def test_quantiles_lie_within_one_percent_of_rank(spark, sf01):
    facts = read_table(spark, sf01, "parcel_facts").where("ofm_vintage = 2023 AND estimate_year = 2023")
    dim = read_table(spark, sf01, "parcel_dim").where("base_year = 2018").dropDuplicates(["parcel_dim_id"])
    per = facts.groupBy("parcel_dim_id").agg(F.sum("housing_units").alias("hu")).join(
        dim.select("parcel_dim_id", F.col("county_name").alias("county")), "parcel_dim_id"
    ).toPandas()
    got = {r.county: r for r in jobs.parcel_units_quantiles(spark, sf01).collect()}
    for county, grp in per.groupby("county"):
        if county not in got:
            continue
        vals = sorted(grp["hu"].fillna(0.0))
        n = len(vals)
        assert got[county].n == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[county], name)
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
        assert got[county].p50 <= got[county].p90 <= got[county].p99


def test_validate_writes_clean_and_quarantine(spark, sf001, scratch):
    facts = read_table(spark, sf001, "parcel_facts")
    counts = {r.reason: r.rows for r in quality.write_validated(facts, f"{scratch}/clean", f"{scratch}/quarantine").collect()}
    total = facts.count()
    clean_rows = facts.where(quality.rejection_reason().isNull()).count()
    assert counts["clean"] == facts.where(quality.rejection_reason().isNull()).distinct().count()
    assert sum(v for k, v in counts.items() if k != "clean") == total - clean_rows


def test_household_imputation_held_out_accuracy(spark, sf01):
    from tidemark.plans.imputation import facts_with_land_use, household_model, known_rows

    rows = known_rows(facts_with_land_use(read_table(spark, sf01, "parcel_facts"), read_table(spark, sf01, "parcel_dim")))
    train, test = rows.randomSplit([0.8, 0.2], seed=11)
    pred = household_model(train).transform(test).select("occupied_housing_units", "_pred").toPandas()
    resid = ((pred["occupied_housing_units"] - pred["_pred"]) ** 2).sum()
    total = ((pred["occupied_housing_units"] - pred["occupied_housing_units"].mean()) ** 2).sum()
    assert 1 - resid / total > 0.9


def test_household_imputation_fills_only_missing(spark, sf001):
    out = jobs.household_imputation(spark, sf001)
    facts = read_table(spark, sf001, "parcel_facts")
    assert out.count() == facts.count()
    filled = out.where("imputed").collect()
    assert all(r.occupied_housing_units is not None and r.occupied_housing_units >= 0 for r in filled)
    assert len(filled) == facts.where(
        "occupied_housing_units IS NULL AND housing_units IS NOT NULL AND total_pop IS NOT NULL"
    ).count()


def test_housing_long_matches_pandas_on_cells(spark, sf001):
    cells = jobs.workbook_ingest(spark, sf001).toPandas()
    files = cells[cells.path.str.contains("april1_postcensal_housing_")]
    latest = files.path.str.extract(r"_(\d{4})\.xlsx$")[0].astype(int).max()
    c = files[files.path.str.endswith(f"_{latest}.xlsx") & (files.sheet == "Housing Units")]
    header = c[c.row_idx == 4].set_index("col_idx")["text"].to_dict()
    juris_col = [k for k, v in header.items() if v == "Jurisdiction"][0]
    rows = c[(c.row_idx > 4) & (c.col_idx == juris_col)]
    kept = rows[rows.text.isin([f"{n} County" for n in ("King", "Kitsap", "Pierce", "Snohomish")])]
    types = {"Total Housing Units": "total", "One Unit Housing Units": "sf", "Two or More Housing Units": "mf",
             "Mobile Home and Special Housing Units": "mh"}
    want = {}
    for _, r in kept.iterrows():
        for col, h in header.items():
            if not isinstance(h, str) or "housing" not in h.lower():
                continue
            t = next((v for k, v in types.items() if k in h), None)
            if t is None:
                continue
            cell = c[(c.row_idx == r.row_idx) & (c.col_idx == col)]
            value = 0.0
            if len(cell):
                num, txt = cell.iloc[0]["number"], cell.iloc[0]["text"]
                if not pd.isna(num):
                    value = num if float(num).is_integer() else 0.0
                elif isinstance(txt, str):
                    s = txt.strip()
                    try:
                        f = float(s) if s.replace(".", "", 1).lstrip("+-").isdigit() else None
                    except ValueError:
                        f = None
                    value = f if f is not None and float(f).is_integer() else 0.0
            want[(r.text.replace(" County", ""), int(h[:4]), t)] = value
    got = {(r.geography, r.year, r.type): r.estimate for r in jobs.housing_estimate_long(spark, sf001).collect()}
    assert got == want


def test_population_trend_region_is_sum_of_counties(spark, sf001):
    rows = jobs.population_trend(spark, sf001).collect()
    by = {}
    for r in rows:
        by.setdefault(r.year, {})[r.geography] = r.population
    for year, g in by.items():
        counties = [g.get(c) for c in ("King", "Kitsap", "Pierce", "Snohomish") if c in g]
        if any(v is None for v in counties):
            assert g["Region"] is None
        else:
            assert math.isclose(g["Region"], sum(counties))


def test_control_to_county_law(spark, sf001):
    out = jobs.parcel_control_to_county(spark, sf001)
    sums = {r.county: r.s for r in out.groupBy("county").agg(F.sum("controlled_pop").alias("s")).collect()}
    pub = {r.geography: r.population for r in jobs.postcensal_population_long(spark, sf001).where("year = 2024").collect()}
    for county, s in sums.items():
        assert math.isclose(s, pub[county], rel_tol=1e-9)


def test_every_registered_report_runs_on_odd_rows(spark):
    import os

    from conftest import data_root

    odd = os.path.join(data_root(), "odd")
    for name in ("workbook_header_promotion", "sheet_numeric_quarantine", "jurisdiction_sum_check",
                 "jurisdiction_population_trend", "jurisdiction_housing_trend", "housing_type_share_trend",
                 "housing_total_consistency", "release_revision_diff", "intercensal_postcensal_overlap",
                 "parcel_vs_published_population", "parcel_vs_published_housing", "county_population_forecast",
                 "housing_header_parse", "population_region_total", "late_update_watermark"):
        getattr(jobs, name)(spark, odd).collect()


def test_housing_release_revisions_chain_to_latest_totals(spark, sf001):
    rev = jobs.housing_release_revision_diff(spark, sf001)
    latest = rev.agg(F.max("release")).collect()[0][0]
    totals = {(r.geography, r.year): r.estimate for r in jobs.housing_estimate_long(spark, sf001).where("type = 'total'").collect()}
    rows = rev.where(F.col("release") == latest).collect()
    assert rows
    for r in rows:
        assert r.total == totals[(r.geography, r.year)]
        assert r.previous_release < r.release
