"""Inputs that a report must refuse instead of giving a wrong result."""

import pytest

from tidemark.operators.sheets import fail_on_repeats
from tidemark.sources.parcels import parcel_dim_scan
from tidemark.sources.tables import PARCEL_DIM_SCHEMA


def test_an_absent_class_column_is_refused(spark):
    with pytest.raises(ValueError, match="no_such_class"):
        parcel_dim_scan(spark.createDataFrame([], PARCEL_DIM_SCHEMA), "no_such_class")


def test_a_repeated_county_and_year_fails(spark):
    rows = [("King", 2020), ("King", 2021), (None, 2020), (None, 2020)]
    schema = "county string, year int"
    assert fail_on_repeats(spark.createDataFrame(rows, schema), ["county", "year"], "county and year").count() == 4
    with pytest.raises(Exception, match="repeated county and year"):
        fail_on_repeats(spark.createDataFrame([*rows, ("King", 2020)], schema), ["county", "year"], "county and year").collect()
