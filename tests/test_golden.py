"""Small hand-made inputs with known results for the three headline reports."""

import math

from tidemark.plans import housing, population, transit
from tidemark.sources import workbooks
from tidemark.sources.tables import PARCEL_DIM_SCHEMA, PARCEL_FACTS_SCHEMA

from xlsx_builder import files_frame, workbook_bytes

INF = math.inf


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    if a == b:
        return True
    return isinstance(a, float) and abs(a - b) < 1e-9


def assert_rows(got, want):
    assert len(got) == len(want), (got, want)
    for g, w in zip(got, want):
        assert all(same(x, y) for x, y in zip(g, w)), (g, w)


def test_transit_area_growth_golden(spark):
    facts = spark.createDataFrame(
        [
            (1, 2020, 2019, "b1", 10.5, 4.0, 3.0),
            (2, 2020, 2019, "b2", 20.5, 8.0, 7.0),
            (3, 2020, 2019, "b3", 5.0, 2.0, 2.0),
            (4, 2020, 2019, "b4", 2.0, 1.0, 1.0),
            (1, 2020, 2020, "b1", 999.0, 999.0, 999.0),
            (1, 2022, 2020, "b1", 15.5, 6.0, 5.0),
            (2, 2022, 2020, "b2", 21.5, 6.0, 8.0),
            (3, 2022, 2020, "b3", 6.0, 3.0, None),
            (4, 2022, 2020, "b4", 2.0, 1.0, 1.0),
        ],
        PARCEL_FACTS_SCHEMA,
    )
    dim = spark.createDataFrame(
        [
            (1, 101, 2018, "King", "J", "in station area", "Core", "Residential"),
            (2, 102, 2018, "King", "J", "not in station area", "Core", "Residential"),
            (3, 103, 2018, "Kitsap", "J", "not in station area", "Core", "Residential"),
            (4, 104, 2014, "Pierce", "J", "in station area", "Core", "Residential"),
        ],
        PARCEL_DIM_SCHEMA,
    )
    out = transit.transit_area_growth(facts, dim, years=[2019, 2020])
    cols = ["year", "geography", "pop", "pop_in_hct", "pop_out_hct", "pop_chg", "pop_in_hct_chg", "pop_in_hct_per",
            "pop_out_hct_chg", "pop_out_hct_per"]
    got = [tuple(r) for r in out.select(*cols).collect()]
    want = [
        (2019, "King", 31, 10, 20, None, None, None, None, None),
        (2020, "King", 37, 16, 22, 6, 6, 1.0, 2, 2 / 6),
        (2019, "Kitsap", 5, None, 5, None, None, None, None, None),
        (2020, "Kitsap", 6, None, 6, 1, None, None, 1, 1.0),
        (2019, "Region", 38, 10, 26, None, None, None, None, None),
        (2020, "Region", 45, 16, 28, 7, 6, 6 / 7, 2, 2 / 7),
        (2019, None, 2, None, None, None, None, None, None, None),
        (2020, None, 2, None, None, 0, None, None, None, None),
    ]
    assert_rows(got, want)
    hu = [tuple(r) for r in out.select("year", "geography", "hu", "hu_chg", "hu_in_hct_chg", "hu_in_hct_per",
                                         "hu_out_hct_per").collect()]
    assert_rows(hu[:2], [(2019, "King", 12, None, None, None, None), (2020, "King", 12, 0, 2, INF, -INF)])
    hh = [tuple(r) for r in out.select("year", "geography", "hh", "hh_in_hct", "hh_out_hct", "hh_chg",
                                         "hh_out_hct_per").collect()]
    assert_rows(
        hh,
        [
            (2019, "King", 10, 3, 7, None, None),
            (2020, "King", 13, 5, 8, 3, 1 / 3),
            (2019, "Kitsap", 2, None, 2, None, None),
            (2020, "Kitsap", None, None, None, None, None),
            (2019, "Region", 13, 3, 9, None, None),
            (2020, "Region", None, 5, None, None, None),
            (2019, None, 1, None, None, None, None),
            (2020, None, 1, None, None, 0, None),
        ],
    )


def _population_files():
    inter = workbook_bytes(
        {
            "Population": [
                ["Intercensal estimates"], None, None,
                ["County", "Intercensal Estimate of Total Population 2019", "Census Count of Total Population 2020"],
                ["King", 1000, 1100],
                ["Kitsap", 200, 210],
                ["Thurston", 90, 95],
            ]
        }
    )
    post = workbook_bytes(
        {
            "Notes": [["made-up figures for a test"]],
            "Population": [
                ["Title"], None, None, None,
                ["Filter", "County", "Jurisdiction", "2020 Population Census", "2021 Population Estimate¹",
                 "2022 Population Estimate"],
                [1, "King", "King County", 1101, 1150, "1250"],
                [4, "King", "Auburn (part)", 70, 71, 72],
                None,
                [1, "Kitsap", "Kitsap County", 211, 210, "."],
                [".", ".", ".", ".", ".", "."],
            ],
        }
    )
    return {
        "/data/population/intercensal_population_county_1960_2020.xlsx": inter,
        "/data/population/april1_population_final_2022.xlsx": post,
        "/data/population/april1_population_final_2023 (1).xlsx": b"PK\x03\x04 truncated",
        "/data/population/README.txt": b"not a workbook",
    }


def test_population_trend_golden(spark):
    grid = workbooks.sheet_grid(workbooks.workbook_cells(files_frame(spark, _population_files())))
    got = [tuple(r) for r in population.population_trend(grid).collect()]
    want = [
        (2019, "King", 1000, None, None),
        (2020, "King", 1100, 100, 100 / 1100),
        (2021, "King", 1150, 50, 50 / 1150),
        (2022, "King", 1250, 100, 100 / 1250),
        (2019, "Kitsap", 200, None, None),
        (2020, "Kitsap", 210, 10, 10 / 210),
        (2021, "Kitsap", 210, 0, 0.0),
        (2022, "Kitsap", None, None, None),
        (2019, "Region", 1200, None, None),
        (2020, "Region", 1310, 110, 110 / 1310),
        (2021, "Region", 1360, 50, 50 / 1360),
        (2022, "Region", None, None, None),
    ]
    assert_rows(got, want)


def test_unreadable_files_are_quarantined(spark):
    bad = workbooks.unreadable_workbooks(files_frame(spark, _population_files())).collect()
    assert sorted(r.path.rsplit("/", 1)[1] for r in bad) == ["README.txt", "april1_population_final_2023 (1).xlsx"]


def _housing_file():
    types = ["Total", "One Unit", "Two or More", "Mobile Home and Special"]
    folded = [
        ("King County", 1980, "Census Count of", [100, 70, 25, 5]),
        ("King County", 1990, "Census-Based Estimate of", [140, 90, 44, 6]),
        ("King County", 1991, "Postcensal Estimate of", [140, 92, 42, 6]),
        ("Kitsap County", 1980, "Census Count of", [50, 40, 10, "."]),
        ("Kitsap County", 1990, "Census-Based Estimate of", [60, 45, 12, 3]),
        ("Kitsap County", 1991, "Postcensal Estimate of", [64, 48, 13, 3.5]),
        ("Seattle", 1980, "Census Count of", [9, 5, 3, 1]),
    ]
    headers = []
    for year, method in ((1980, "Census Count of"), (1990, "Census-Based Estimate of"), (1991, "Postcensal Estimate of")):
        headers += [f"{year} {method} {t} Housing Units" for t in types]
    rows = {}
    for juris, year, method, values in folded:
        row = rows.setdefault(juris, {})
        for t, v in zip(types, values):
            row[f"{year} {method} {t} Housing Units"] = v
    sheet = [["Title"], None, None, ["Line", "Filter", "County", "Jurisdiction", *headers]]
    for i, (juris, row) in enumerate(rows.items(), start=1):
        filt = 1 if juris.endswith("County") else 3
        sheet.append([i, filt, juris.split()[0], juris, *[row.get(h) for h in headers]])
    return {"/data/housing/april1_postcensal_housing_1980_1990_2022.xlsx": workbook_bytes({"Housing Units": sheet})}


def test_housing_unit_trend_golden(spark):
    grid = workbooks.sheet_grid(workbooks.workbook_cells(files_frame(spark, _housing_file())))
    got = [tuple(r) for r in housing.housing_unit_trend(grid).collect()]
    want = [
        (1980, "King", 70, None, None, 25, None, None, 5, None, None, 100, None),
        (1990, "King", 90, 20, 0.5, 44, 19, 19 / 40, 6, 1, 1 / 40, 140, 40),
        (1991, "King", 92, 2, INF, 42, -2, -INF, 6, 0, math.nan, 140, 0),
        (1980, "Kitsap", 40, None, None, 10, None, None, 0, None, None, 50, None),
        (1990, "Kitsap", 45, 5, 0.5, 12, 2, 0.2, 3, 3, 0.3, 60, 10),
        (1991, "Kitsap", 48, 3, 0.75, 13, 1, 0.25, 0, -3, -0.75, 64, 4),
        (1980, "Region", 110, None, None, 35, None, None, 5, None, None, 150, None),
        (1990, "Region", 135, 25, 0.5, 56, 21, 21 / 50, 9, 4, 4 / 50, 200, 50),
        (1991, "Region", 140, 5, 1.25, 55, -1, -0.25, 6, -3, -0.75, 204, 4),
    ]
    assert_rows(got, want)


def test_inline_strings_read_like_shared_strings(spark):
    from tidemark.sources.xlsx import read_cells

    sheet = {"S": [["a", 1.5, None, "b"], None, [None, "c"]]}
    shared = read_cells(workbook_bytes(sheet))
    inline = read_cells(workbook_bytes(sheet, inline=True))
    assert shared == inline == [("S", 1, 1, "a", None), ("S", 1, 2, None, 1.5), ("S", 1, 4, "b", None), ("S", 3, 2, "c", None)]
