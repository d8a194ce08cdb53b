"""Attach parcel snapshot attributes to parcel estimates.

Two forms are offered.  :func:`enrich_parcels` is the row-level left join.
:func:`enriched_partials` first collapses the facts to one row per year and
parcel key (a partial and final hash aggregate, so a hot key such as a
block's unallocated remainder is combined map-side before any shuffle) and
only then joins the dimension.  Every report that sums measures uses the
second form: the join then sees one row per parcel and year, so no join
partition can be dominated by a hot key, and sums stay exact because strict
sums are carried as (sum, non-NULL count, row count) triples.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.expressions import base_year, strict_sum_of_partials, round_half_even

# Short names of the three measures and the fact columns they sum.
MEASURE_COLUMNS = {"pop": "total_pop", "hu": "housing_units", "hh": "occupied_housing_units"}


def _of_snapshot(facts: DataFrame, dim: DataFrame) -> Column:
    """Join condition of facts and the snapshots of their base year.

    Only the parcel key is an equality between the sides, so tables that are
    bucketed by it need no shuffle.  A snapshot key belongs to one base year anyway.
    """
    return (facts.parcel_dim_id == dim._dim_id) & (facts._base_year - dim._dim_base_year == 0)


def enrich_parcels(facts_scan: DataFrame, dim_scan: DataFrame) -> DataFrame:
    """Each fact joined to every snapshot row of its key and base year.

    Unmatched facts, NULL keys included, keep NULL ``county`` and ``hct``;
    repeated snapshot rows multiply facts, as a left join does.
    """
    f = facts_scan.withColumn("_base_year", base_year("estimate_year"))
    d = dim_scan.select(
        F.col("parcel_dim_id").alias("_dim_id"),
        F.col("base_year").alias("_dim_base_year"),
        "county",
        "hct",
    )
    j = f.join(d, _of_snapshot(f, d), "left")
    return j.select(
        "parcel_dim_id", "estimate_year", "total_pop", "housing_units", "occupied_housing_units", "county", "hct"
    )


def parcel_year_partials(facts: DataFrame, keys: Sequence[str] = ("estimate_year", "parcel_dim_id")) -> DataFrame:
    """One row per key with row count, and per measure its sum and non-NULL count."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for short, col in MEASURE_COLUMNS.items():
        aggs.append(F.sum(col).alias(f"{short}_sum"))
        aggs.append(F.count(col).alias(f"{short}_n"))
    return facts.groupBy(*keys).agg(*aggs)


def enriched_partials(
    partials: DataFrame,
    dim: DataFrame,
    attributes: dict[str, str],
    year_col: str = "estimate_year",
    base_year_col: Column | None = None,
) -> DataFrame:
    """Left join year partials to the snapshot rows of their key and base year.

    ``attributes`` maps output names to ``dim`` columns.  The snapshot is the
    base year of each estimate year unless ``base_year_col`` says otherwise.
    A ``matched`` flag tells joined rows from unmatched ones.
    """
    by = base_year(year_col) if base_year_col is None else base_year_col
    p = partials.withColumn("_base_year", by)
    d = dim.select(
        F.col("parcel_dim_id").alias("_dim_id"),
        F.col("base_year").alias("_dim_base_year"),
        *[F.col(src).alias(name) for name, src in attributes.items()],
    )
    j = p.join(d, _of_snapshot(p, d), "left")
    return j.withColumn("matched", F.col("_dim_id").isNotNull()).drop("_dim_id", "_dim_base_year", "_base_year")


def measure_sums(
    parts: dict[str, Column | None] | None = None,
    dec: int | None = 0,
    measures: Sequence[str] = ("pop", "hu", "hh"),
) -> list[Column]:
    """Strict sums of the partial measures, one per measure and part.

    ``parts`` maps a name suffix to a row condition (``None`` for all rows);
    the default is a single unsuffixed sum over all rows.  ``dec=None``
    leaves sums unrounded.
    """
    parts = {"": None} if parts is None else parts
    out = []
    for m in measures:
        for suffix, where in parts.items():
            s = strict_sum_of_partials(f"{m}_sum", f"{m}_n", "rows", where)
            if dec is not None:
                s = round_half_even(s, dec)
            out.append(s.alias(f"{m}{suffix}"))
    return out
