"""Helpers for tidy tables built from the sheet grid of the estimate workbooks.

The grid (:func:`tidemark.sources.workbooks.sheet_grid`) has one row per data
row and header column, with the row's identifying columns attached; reports
pick a workbook family, a sheet, rows and measure headers from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.expressions import cell_number, fail_when

ROW_KEY = ["path", "sheet", "row_idx"]


def files_matching(cells: DataFrame, pattern: str, with_release: bool = True) -> DataFrame:
    """Cells of the readable workbooks whose path matches ``pattern``.

    With ``with_release`` the pattern's second group is the release number.
    """
    c = cells.where(F.col("path").rlike(pattern))
    if with_release:
        c = c.withColumn("release", F.regexp_extract("path", pattern, 2).try_cast("int"))
    return c


def latest_release(cells: DataFrame, pattern: str) -> DataFrame:
    """Cells of the readable workbook family with the highest release number."""
    c = files_matching(cells, pattern)
    # A single-row aggregate, safe to broadcast.
    top = c.agg(F.max("release").alias("_top"))
    return c.join(F.broadcast(top), c.release == top._top, "left_semi")


def attribute_number(name: str) -> Column:
    return cell_number(f"{name}_number", f"{name}_text")


def attribute_text(name: str) -> Column:
    return F.coalesce(F.col(f"{name}_text"), F.col(f"{name}_number").cast("string"))


def fail_on_repeats(df: DataFrame, keys: Sequence[str], what: str) -> DataFrame:
    """Fail the query when a key occurs twice; rows with a NULL key part are not checked."""
    known = F.lit(True)
    for k in keys:
        known = known & F.col(k).isNotNull()
    counted = df.withColumn("_repeats", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    return counted.where(fail_when(known & (F.col("_repeats") > 1), f"repeated {what}")).drop("_repeats")


def plain_name(jurisdiction: Column) -> Column:
    """A jurisdiction name trimmed, without a trailing ' (part)'."""
    return F.regexp_replace(F.trim(jurisdiction), r" \(part\)$", "")
