"""Workbook reports on small made-up workbooks, with results worked out by hand."""

import pytest

from tidemark.plans import housing, population
from tidemark.sources import workbooks

from test_golden import _housing_file, _population_files, same
from xlsx_builder import files_frame

COMPONENTS = {"King": [(70, 25, 5, 100), (90, 44, 6, 140), (92, 42, 6, 140)], "Kitsap": [(40, 10, 0, 50), (45, 12, 3, 60), (48, 13, 0, 64)]}
COMPONENTS["Region"] = [tuple(map(sum, zip(a, b))) for a, b in zip(COMPONENTS["King"], COMPONENTS["Kitsap"])]
YEARS = (1980, 1990, 1991)

POPULATION = {
    population.population_by_release: [
        (2022, 2020, "King", 1101), (2022, 2020, "Kitsap", 211), (2022, 2021, "King", 1150),
        (2022, 2021, "Kitsap", 210), (2022, 2022, "King", 1250), (2022, 2022, "Kitsap", None),
    ],
    population.intercensal_postcensal_overlap: [("King", 2022, 1100, 1101, 1), ("Kitsap", 2022, 210, 211, 1)],
    population.jurisdiction_sum_check: [
        (2022, "King", 2020, 1101, 70, 70 - 1101), (2022, "King", 2021, 1150, 71, 71 - 1150),
        (2022, "King", 2022, 1250, 72, 72 - 1250), (2022, "Kitsap", 2020, 211, None, None),
        (2022, "Kitsap", 2021, 210, None, None), (2022, "Kitsap", 2022, None, None, None),
    ],
    population.jurisdiction_population_trend: [
        ("Auburn", 2020, 70, None, None), ("Auburn", 2021, 71, 1, 1 / 71), ("Auburn", 2022, 72, 1, 1 / 72),
    ],
}
HOUSING = {
    housing.housing_type_share_trend: [
        (place, year, sf / total, mf / total, mh / total)
        for place, rows in COMPONENTS.items() for year, (sf, mf, mh, total) in zip(YEARS, rows)
    ],
    housing.housing_total_consistency: [
        (place, year, total, sf + mf + mh, sf + mf + mh - total)
        for place, rows in COMPONENTS.items() if place != "Region" for year, (sf, mf, mh, total) in zip(YEARS, rows)
    ],
    housing.jurisdiction_housing_trend: [
        ("Seattle", 1980, 5, 3, 1, 9, None), ("Seattle", 1990, 0, 0, 0, 0, -9), ("Seattle", 1991, 0, 0, 0, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def cells(spark):
    return {f: workbooks.workbook_cells(files_frame(spark, f())) for f in (_population_files, _housing_file)}


@pytest.mark.parametrize(
    ("files", "report", "want"),
    [(_population_files, r, w) for r, w in POPULATION.items()] + [(_housing_file, r, w) for r, w in HOUSING.items()],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_report_values(cells, files, report, want):
    got = sorted(report(workbooks.sheet_grid(cells[files])).collect(), key=lambda r: str(r[:3]))
    want = sorted(want, key=lambda r: str(r[:3]))
    assert len(got) == len(want)
    for row, expected in zip(got, want):
        assert all(same(a, b) for a, b in zip(row, expected, strict=True)), (row, expected)


def test_cells_that_are_no_numbers_are_listed(cells):
    rows = population.sheet_numeric_quarantine(cells[_population_files]).collect()
    assert sorted((r.row_idx, r.col_idx, r.text) for r in rows) == [(9, 6, "."), (10, 4, "."), (10, 5, "."), (10, 6, ".")]


def test_headers_are_decoded_and_promoted(cells):
    parsed = {r.header: tuple(r)[1:] for r in housing.housing_header_parse(cells[_housing_file]).collect()}
    assert len(parsed) == 12
    assert parsed["1990 Census-Based Estimate of Two or More Housing Units"] == (1990, "Census-Based Estimate of", "mf", False)
    assert parsed["1980 Census Count of Total Housing Units"] == (1980, "Census Count of", "total", False)
    promoted = workbooks.workbook_header_promotion(cells[_housing_file]).where("row_idx = 5 AND col_idx IN (3, 6)")
    assert {(r.column_name, r.text, r.number) for r in promoted.collect()} == {
        ("County", "King", None), ("1980.Census.Count.of.One.Unit.Housing.Units", None, 70.0),
    }
