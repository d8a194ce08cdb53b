"""Period-over-period changes and shares over annual series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.expressions import ieee_divide, round_half_even


def series_window(partition: Sequence[str | Column], order: str = "year"):
    return Window.partitionBy(*partition).orderBy(F.col(order).asc_nulls_last())


def add_changes(
    df: DataFrame,
    measures: Sequence[str],
    partition: Sequence[str | Column],
    order: str = "year",
    dec: int | None = 0,
    previous: Column | None = None,
) -> DataFrame:
    """Add ``<m>_chg``: the value minus that of the previous row of the series.

    All lags share one window specification, so Spark evaluates them in a
    single Window operator after a single exchange.  When ``previous`` gives
    the expected previous order value, a change across a gap is NULL.
    """
    w = series_window(partition, order)
    cols = {}
    prev_ok = None
    if previous is not None:
        prev_ok = F.lag(order).over(w) == previous
    for m in measures:
        chg = F.col(m) - F.lag(m).over(w)
        if dec is not None:
            chg = round_half_even(chg, dec)
        if prev_ok is not None:
            chg = F.when(prev_ok, chg)
        cols[f"{m}_chg"] = chg
    return df.withColumns(cols)


def add_shares(df: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add ratio columns ``name = numerator / denominator`` with IEEE division."""
    return df.withColumns({name: ieee_divide(a, b) for name, (a, b) in pairs.items()})
