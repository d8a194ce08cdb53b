"""Workbooks read from a folder, and reports that follow a changed input."""

import os

from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.plans.lineage import family_growth_rollup
from tidemark.plans.parcel_reports import regional_geography_share_of_growth
from tidemark.sources import workbooks
from tidemark.sources.tables import Tables

from xlsx_builder import workbook_bytes


def _write(path, content):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(content)


def test_folder_gives_the_files_as_a_table(spark, scratch):
    book = workbook_bytes({"S": [["a", 1.5]]})
    _write(f"{scratch}/in/population/été 100% [1].xlsx", book)
    _write(f"{scratch}/in/notes.txt", b"made up for this test")
    files = workbooks.read_folder(spark, f"{scratch}/in")
    got = {r.path: r.size_bytes for r in files.collect()}
    assert got == {"population/été 100% [1].xlsx": len(book), "notes.txt": 21}
    assert workbooks.workbook_cells(files).count() == 2
    assert [r.path for r in workbooks.unreadable_workbooks(files).collect()] == ["notes.txt"]


def test_names_that_spark_skips_are_found(spark, scratch):
    book = workbook_bytes({"S": [["a", 1.5]], "Empty": []})
    names = ["_a.xlsx", ".b", "_old/c.xlsx", "d e.xlsx"]
    for name in names:
        _write(f"{scratch}/in/{name}", book)
    _write(f"{scratch}/in/_notes.txt", b"made up for this test")
    got = {r.path: tuple(r)[1:] for r in jobs.workbook_folder_load(spark, f"{scratch}/in").collect()}
    assert got == {name: (len(book), True, 2, 2) for name in names} | {"_notes.txt": (21, False, 0, 0)}
    os.remove(f"{scratch}/in/_a.xlsx")
    assert workbooks.read_folder(spark, f"{scratch}/in").count() == 4


def test_population_reports_open_no_housing_workbook(spark, sf001, monkeypatch):
    opened = []
    parse = workbooks.parse_workbooks
    monkeypatch.setattr(workbooks, "parse_workbooks", lambda files: opened.extend(r.path for r in files.select("path").collect()) or parse(files))
    jobs.population_trend(spark, sf001, dec=-1)
    assert opened and all("/population/" in path for path in opened)


def test_reports_follow_a_replaced_input(spark, scratch):
    for cells in (["a"], ["a", "b", "c"]):
        _write(f"{scratch}/in/x.xlsx", workbook_bytes({"S": [cells]}))
        workbooks.read_folder(spark, f"{scratch}/in").write.mode("overwrite").parquet(f"{scratch}/workbook_files.parquet")
        assert jobs.workbook_ingest(spark, scratch).count() == len(cells)


def test_region_shares_add_up_with_repeated_snapshots(spark, sf001):
    t = Tables(spark, sf001)
    shares = regional_geography_share_of_growth(t.parcel_facts, t.parcel_dim.unionByName(t.parcel_dim.limit(50)), dec=9)
    years = shares.where("pop_share IS NOT NULL").groupBy("year").agg(F.sum("pop_share").alias("s")).collect()
    assert years and all(abs(r.s - 1) < 1e-6 for r in years)


def test_family_growth_adds_up_over_counties(spark, sf001):
    t = Tables(spark, sf001)
    per_county = jobs.parcel_family_growth_by_county(spark, sf001).agg(F.sum("family_growth")).first()[0]
    per_family = family_growth_rollup(t.parcel_lineage, t.parcel_dim, t.parcel_facts).agg(F.sum("growth")).first()[0]
    assert abs(per_county - per_family) < 1e-6


def test_people_per_unit_uses_both_series(spark, sf001):
    rows = jobs.housing_vs_population_growth(spark, sf001).collect()
    first = min((r for r in rows if r.geography == "Region"), key=lambda r: r.year)
    assert first.year == 1980 and first.population_added is None
    assert all(r.people_per_unit == r.population / r.housing_units for r in rows if r.housing_units)
