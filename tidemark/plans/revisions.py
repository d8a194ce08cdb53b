"""What deliveries change: totals as they were known at each month's end, and the impact of a pending delivery.

Both reports follow the changed keys.  Totals are carried as (sum, non-NULL
count, row count) for each measure, so that a value can be taken back from a
total, a missing one included.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.expressions import (
    CORE_COUNTIES,
    DEFAULT_CLASS_COLUMN,
    IN_STATION_AREA,
    OUT_STATION_AREA,
    REGION,
    chosen_vintage_value,
    round_half_even,
    utc_day,
    vintage_year_predicate,
)
from tidemark.operators.enrich import MEASURE_COLUMNS, enriched_partials
from tidemark.operators.merge import latest_updates, winner_changes
from tidemark.sources.tables import FACT_COLUMNS, FACT_KEY, MEASURES

MEASURE_NAMES = tuple(MEASURE_COLUMNS)
PARTIALS = ["rows", *(f"{m}_{part}" for m in MEASURE_NAMES for part in ("sum", "n"))]
IMPACT_YEARS = range(2010, 2026)


def _signed_partials(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Partials of ``rows`` for each key, where rows with ``sign`` -1 are taken back."""
    aggs = [F.sum("sign").alias("rows")]
    for short, column in MEASURE_COLUMNS.items():
        aggs.append(F.sum(F.col(column) * F.col("sign")).alias(f"{short}_sum"))
        aggs.append(F.sum(F.when(F.col(column).isNotNull(), F.col("sign")).otherwise(0)).alias(f"{short}_n"))
    return rows.groupBy(*keys).agg(*aggs)


def _total(measure: str, rows: str = "rows", prefix: str = "") -> Column:
    """The strict, rounded total of summed partials; NULL if a value is missing or no row is left."""
    complete = (F.col(rows) > 0) & (F.col(f"{prefix}{measure}_n") == F.col(rows))
    return F.when(complete, round_half_even(F.coalesce(f"{prefix}{measure}_sum", F.lit(0.0))) + 0.0)


def utc_month(ts: str) -> Column:
    """The first day of a timestamp's UTC month, whatever the session time zone."""
    return F.trunc(utc_day(ts), "month")


def county_totals_as_known(facts: DataFrame, updates: DataFrame, dim: DataFrame) -> DataFrame:
    """County totals per release and year as they were known at the end of each month of the feed.

    ``facts`` count as known from the start.  Every later change of a key, found by
    a running maximum over its months, adds the new value to its month and takes
    the old one back.  These changes are summed and then accumulated, so that facts
    are read once however many months there are.
    """
    first, last = updates.agg(F.min(utc_month("delivered_at")), F.max(utc_month("delivered_at"))).first()
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")

    known = winner_changes(updates, utc_month("delivered_at")).withColumnRenamed("known", "month")
    sides = F.array(*(
        F.struct(F.col(value).alias("value"), F.lit(sign).alias("sign")) for value, sign in (("winner", 1), ("before", -1))
    ))
    changes = known.select(*FACT_KEY, "month", F.explode(sides).alias("side")).where("side.value.op = 'upsert'")
    changes = changes.select("month", *FACT_KEY, *(f"side.value.{m}" for m in MEASURES), "side.sign")

    # A fact holds from the start to the first month that has an update of its key.
    ends = known.groupBy(*FACT_KEY).agg(F.min("month").alias("end"))
    spans = F.array(*(
        F.struct(month.alias("month"), F.lit(sign).alias("sign")) for month, sign in ((first, 1), (F.col("end"), -1))
    ))
    base = facts.select(*FACT_COLUMNS).join(ends, FACT_KEY, "left").withColumn("span", F.explode(spans))
    base = base.where("span.month IS NOT NULL").select("span.month", *FACT_KEY, *MEASURES, "span.sign")

    partials = _signed_partials(base.unionByName(changes), ["month", "ofm_vintage", "estimate_year", "parcel_dim_id"])
    joined = enriched_partials(partials, dim, {"county": "county_name"})
    group = ["ofm_vintage", "estimate_year", "county"]
    sums = joined.groupBy("month", *group).agg(*(F.sum(c).alias(c) for c in PARTIALS))
    so_far = Window.partitionBy(*group).orderBy("month")
    totals = sums.select(
        "month", *group, *(F.sum(c).over(so_far).alias(c) for c in PARTIALS),
        F.coalesce(F.add_months(F.lead("month").over(so_far), -1), last).alias("until"),
    ).where("rows > 0")
    totals = totals.withColumn("month", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))))
    return totals.select("month", *group, *(_total(m).alias(m) for m in MEASURE_NAMES))


def _station_totals(rows: DataFrame, dim: DataFrame, class_column: str) -> DataFrame:
    """Partials of signed facts per year and geography, with those inside station areas beside them."""
    partials = _signed_partials(rows, ["estimate_year", "parcel_dim_id"])
    parts = enriched_partials(partials, dim, {"county": "county_name", "hct": class_column})
    inside = F.col("hct") == IN_STATION_AREA
    sums = parts.groupingSets([["estimate_year", "county"], ["estimate_year"]], "estimate_year", "county").agg(
        F.grouping("county").alias("is_region"),
        *(F.sum(c).alias(c) for c in PARTIALS),
        *(F.sum(F.when(inside, F.col(c)).otherwise(0)).alias(f"in_{c}") for c in PARTIALS),
    )
    geography = F.when(F.col("is_region") == 1, REGION).when(F.col("county").isin(*CORE_COUNTIES), F.col("county"))
    columns = [*PARTIALS, *(f"in_{c}" for c in PARTIALS)]
    return sums.select(F.col("estimate_year").alias("year"), geography.alias("geography"), *columns).where("geography IS NOT NULL")


def live_totals(
    facts: DataFrame, dim: DataFrame, years: Sequence[int] = IMPACT_YEARS, class_column: str = DEFAULT_CLASS_COLUMN
) -> DataFrame:
    """The station-area totals of the live facts, in a form that changes can be added to."""
    return _station_totals(facts.where(vintage_year_predicate(years)).withColumn("sign", F.lit(1)), dim, class_column)


def delivery_changes(
    facts: DataFrame,
    updates: DataFrame,
    dim: DataFrame,
    years: Sequence[int] = IMPACT_YEARS,
    class_column: str = DEFAULT_CLASS_COLUMN,
) -> DataFrame:
    """What a delivery adds to and takes from :func:`live_totals`.

    Only updates of the chosen releases count, and only facts with their keys are joined.
    """
    chosen = vintage_year_predicate(years)
    winners = latest_updates(updates.where(chosen))
    removed = facts.where(chosen).select(*FACT_COLUMNS).join(winners.select(*FACT_KEY), FACT_KEY, "left_semi")
    added = winners.where("op = 'upsert'").select(*FACT_COLUMNS)
    rows = removed.withColumn("sign", F.lit(-1)).unionByName(added.withColumn("sign", F.lit(1)))
    return _station_totals(rows, dim, class_column)


def delivery_impact_report(live: DataFrame, changes: DataFrame) -> DataFrame:
    """Old and new totals of the station-area report per geography, year and measure, and their difference.

    ``live`` comes from :func:`live_totals`, which may have been stored when the
    live report was made, and ``changes`` from :func:`delivery_changes`.  Neither
    touches the live facts.
    """
    columns = [c for c in live.columns if c not in ("year", "geography")]
    both = live.withColumn("live", F.lit(True)).unionByName(changes.withColumn("live", F.lit(False)))
    sums = both.groupBy("year", "geography").agg(
        *(F.coalesce(F.sum(F.when(F.col("live"), F.col(c))), F.lit(0)).alias(f"old_{c}") for c in columns),
        *(F.sum(c).alias(f"new_{c}") for c in columns),
    ).where("old_rows > 0 OR new_rows > 0")
    measures = F.array(*(
        F.struct(
            F.lit(m).alias("measure"),
            *(_total(m, f"{side}_{part}rows", f"{side}_{part}").alias(f"{side}_{name}")
              for part, name in (("", "total"), ("in_", "in_hct")) for side in ("old", "new")),
        )
        for m in MEASURE_NAMES
    ))
    rows = sums.select("geography", "year", F.inline(measures))
    return rows.select(
        "geography", "year", "measure",
        "old_total", "new_total", (F.col("new_total") - F.col("old_total")).alias("total_revision"),
        "old_in_hct", "new_in_hct", (F.col("new_in_hct") - F.col("old_in_hct")).alias("in_hct_revision"),
    )


def parcel_fact_versions(facts: DataFrame, updates: DataFrame) -> DataFrame:
    """Every value that a parcel estimate ever had, with the time from and until which it was known.

    Facts are known from the start (no ``valid_from``) until the first delivery for
    their key.  A deletion ends the value before it and gives no row.  The rows
    without ``valid_to`` are the merged facts.
    """
    changes = winner_changes(updates, F.col("delivered_at"))
    later = F.lead("known").over(Window.partitionBy(*FACT_KEY).orderBy("known"))
    delivered = changes.withColumn("valid_to", later).where("winner.op = 'upsert'").select(
        *FACT_KEY, *(f"winner.{m}" for m in MEASURES), "winner.update_id", F.col("known").alias("valid_from"), "valid_to"
    )
    ends = changes.groupBy(*FACT_KEY).agg(F.min("known").alias("valid_to"))
    loaded = facts.select(*FACT_COLUMNS).join(ends, FACT_KEY, "left").select(
        *FACT_KEY, *MEASURES, F.lit(None).cast("bigint").alias("update_id"), F.lit(None).cast("timestamp").alias("valid_from"), "valid_to"
    )
    return loaded.unionByName(delivered)


def release_within(year: int) -> int:
    """The release in which a year can be compared with the year before: the chosen one if it covers both."""
    return chosen_vintage_value(year) if year != 2020 else chosen_vintage_value(2019)


def compared_years(years: Sequence[int]) -> dict[tuple[int, int], list[tuple[int, str]]]:
    """For each (release, year) of facts, the report years it serves and as what.

    ``now`` and ``before`` are the two sides of the published change, ``end`` and
    ``start`` those of the change within one release.
    """
    uses: dict[tuple[int, int], list[tuple[int, str]]] = {}
    for year in years:
        within = release_within(year)
        for release, of, role in (
            (chosen_vintage_value(year), year, "now"), (chosen_vintage_value(year - 1), year - 1, "before"),
            (within, year, "end"), (within, year - 1, "start"),
        ):
            uses.setdefault((release, of), []).append((year, role))
    return uses


def serves(uses: dict[tuple[int, int], list[tuple[int, str]]]) -> Column:
    """Whether a fact is of one of these releases and years, in literals that reach the scan."""
    return reduce(or_, ((F.col("ofm_vintage") == release) & (F.col("estimate_year") == of) for release, of in uses))


def for_report_years(rows: DataFrame, uses: dict[tuple[int, int], list[tuple[int, str]]]) -> DataFrame:
    """``rows`` (ofm_vintage, estimate_year and more) once for each report year they serve, with ``year`` and ``role``."""
    roles = F.lit(None).cast("array<struct<year:int,role:string>>")
    for (release, of), served in uses.items():
        here = (F.col("ofm_vintage") == release) & (F.col("estimate_year") == of)
        listed = F.array(*(F.struct(F.lit(y).alias("year"), F.lit(role).alias("role")) for y, role in served))
        roles = F.when(here, listed).otherwise(roles)
    return rows.select("*", F.inline(roles))


def growth_vs_revision(facts: DataFrame, dim: DataFrame, years: Sequence[int] = range(2011, 2024)) -> DataFrame:
    """Each yearly change of the station-area report split into growth within a release and the switch to another.

    One row per year, core county or region and station-area class (or all).  All
    sums come from one pass over the facts of the releases involved.
    """
    uses = compared_years(years)
    rows = facts.where(serves(uses)).withColumn("sign", F.lit(1))
    partials = _signed_partials(rows, ["ofm_vintage", "estimate_year", "parcel_dim_id"])
    parts = enriched_partials(partials, dim, {"county": "county_name", "hct": DEFAULT_CLASS_COLUMN})
    by = ["ofm_vintage", "estimate_year"]
    sums = parts.groupingSets([[*by, "county", "hct"], [*by, "county"], [*by, "hct"], by], *by, "county", "hct").agg(
        F.grouping("county").alias("all_counties"), F.grouping("hct").alias("all_classes"), *(F.sum(c).alias(c) for c in PARTIALS)
    )
    geography = F.when(F.col("all_counties") == 1, REGION).when(F.col("county").isin(*CORE_COUNTIES), F.col("county"))
    hct = F.when(F.col("all_classes") == 1, "all").when(F.col("hct").isin(IN_STATION_AREA, OUT_STATION_AREA), F.col("hct"))
    totals = sums.select(*by, geography.alias("geography"), hct.alias("hct"), *(_total(m).alias(m) for m in MEASURE_NAMES))
    served = for_report_years(totals.where("geography IS NOT NULL AND hct IS NOT NULL"), uses)

    def side(measure: str, role: str) -> Column:
        return F.max(F.when(F.col("role") == role, F.col(measure)))

    changes = served.groupBy("year", "geography", "hct").agg(
        F.count_if(F.col("role") == "now").alias("present"),
        *((side(m, "now") - side(m, "before")).alias(f"{m}_chg") for m in MEASURE_NAMES),
        *((side(m, "end") - side(m, "start")).alias(f"{m}_growth") for m in MEASURE_NAMES),
    )
    columns = [
        c for m in MEASURE_NAMES for c in (f"{m}_chg", f"{m}_growth", (F.col(f"{m}_chg") - F.col(f"{m}_growth")).alias(f"{m}_revision"))
    ]
    return changes.where("present > 0").select("year", "geography", "hct", *columns)


def new_release_completeness(facts: DataFrame, updates: DataFrame, release: int = 2025, previous: int = 2024) -> DataFrame:
    """Day by day and county, how many of the keys expected from the previous release have been delivered.

    A key is a parcel and block; it counts from the UTC day of its first delivery.
    """
    key = ["parcel_dim_id", "block_geoid"]
    expected = facts.where((F.col("ofm_vintage") == previous) & (F.col("estimate_year") == previous) & F.col("parcel_dim_id").isNotNull())
    expected = expected.select(*key).distinct().withColumn("expected", F.lit(1))
    received = updates.where((F.col("ofm_vintage") == release) & (F.col("estimate_year") == release) & (F.col("op") == "upsert"))
    received = received.groupBy(*key).agg(F.min(utc_day("delivered_at")).alias("day"))
    counts = expected.join(received, key, "full").groupBy(F.substring("block_geoid", 1, 5).alias("county"), "day").agg(
        F.count("expected").alias("known"), F.count_if(F.col("expected").isNull()).alias("unexpected")
    )
    # From here on there is one row per county and day at most.
    county, everything = Window.partitionBy("county"), Window.partitionBy()
    counts = counts.withColumns({
        "expected": F.sum("known").over(county), "first": F.min("day").over(everything), "last": F.max("day").over(everything)
    })
    start = counts.select("county", F.col("first").alias("day"), F.lit(0).alias("known"), F.lit(0).alias("unexpected"), "expected", "last").distinct()
    daily = counts.where("day IS NOT NULL").drop("first").unionByName(start).groupBy("county", "day", "expected", "last").agg(
        F.sum("known").alias("known"), F.sum("unexpected").alias("unexpected")
    )
    so_far = county.orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(so_far), 1), F.col("last"))
    filled = daily.select(
        "county", "day", "expected", until.alias("until"), F.sum("known").over(so_far).alias("received"), F.sum("unexpected").over(so_far).alias("unexpected")
    ).withColumn("day", F.explode(F.sequence("day", "until")))
    share = F.when(F.col("expected") > 0, F.col("received") / F.col("expected"))
    return filled.select("day", "county", "expected", "received", "unexpected", share.alias("share"))
