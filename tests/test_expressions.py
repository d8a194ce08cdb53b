import math

from pyspark.sql import functions as F

from tidemark.functions.expressions import (
    chosen_vintage,
    ieee_divide,
    plain_number,
    round_half_even,
    strict_sum,
    vintage_year_predicate,
    whole_or_zero,
)


def test_strict_sum_is_null_when_any_value_is_null(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("b", 2.0), ("b", 3.0)], "k string, x double")
    got = dict(df.groupBy("k").agg(strict_sum("x").alias("s")).collect())
    assert got == {"a": None, "b": 5.0}


def test_strict_sum_with_condition_is_null_without_qualifying_rows(spark):
    df = spark.createDataFrame([("a", "in", 1.0), ("a", "out", None), ("b", "out", 2.0)], "k string, c string, x double")
    got = dict(df.groupBy("k").agg(strict_sum("x", F.col("c") == "in").alias("s")).collect())
    assert got == {"a": 1.0, "b": None}


def test_ieee_divide_gives_infinities_and_nan(spark):
    df = spark.createDataFrame([(2.0, 0.0), (-2.0, 0.0), (0.0, 0.0), (1.0, 4.0), (None, 0.0)], "a double, b double")
    got = [r[0] for r in df.select(ieee_divide("a", "b")).collect()]
    assert got[0] == math.inf and got[1] == -math.inf and math.isnan(got[2]) and got[3] == 0.25 and got[4] is None


def test_rounding_is_half_to_even(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (-2.5,), (1234.0,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x", 0)).collect()] == [0.0, 2.0, 2.0, -2.0, 1234.0]
    assert df.select(round_half_even("x", -2)).collect()[-1][0] == 1200.0


def test_plain_number_and_whole_or_zero(spark):
    df = spark.createDataFrame([(" 12 ",), ("1,234",), (".",), ("-3.5",), ("x",), ("",), ("+.5",)], "t string")
    got = [r[0] for r in df.select(plain_number("t")).collect()]
    assert got == [12.0, None, None, -3.5, None, None, 0.5]
    nums = spark.createDataFrame([(3.0,), (3.5,), (None,)], "x double")
    assert [r[0] for r in nums.select(whole_or_zero("x")).collect()] == [3.0, 0.0, 0.0]


def test_vintage_rule_and_predicate(spark):
    df = spark.createDataFrame([(y,) for y in (2010, 2019, 2020, 2022, 2023, 2024)], "y int")
    assert [r[0] for r in df.select(chosen_vintage("y")).collect()] == [2020, 2020, 2022, 2022, 2023, 2024]
    facts = spark.createDataFrame(
        [(2020, 2019), (2022, 2019), (2022, 2021), (2023, 2021), (2023, 2023)], "ofm_vintage int, estimate_year int"
    )
    kept = facts.where(vintage_year_predicate([2019, 2021, 2023])).collect()
    assert sorted(tuple(r) for r in kept) == [(2020, 2019), (2022, 2021), (2023, 2023)]
