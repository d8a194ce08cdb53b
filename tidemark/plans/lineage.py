"""Parcel families: parcels linked through splits, merges and renumbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.expressions import BASE_YEAR_EARLY, BASE_YEAR_LATE
from tidemark.operators.components import connected_components
from tidemark.plans.revisions import compared_years, for_report_years, serves
from tidemark.session import new_run_dir, shared_dir, stored


def parcel_family_components(lineage: DataFrame) -> DataFrame:
    """Each parcel of the lineage table with its family (smallest member) and family size."""
    shared_dir(lineage.sparkSession)
    comp = connected_components(lineage, "parcel_id", "parent_parcel_id")
    sizes = comp.groupBy(F.col("component").alias("_f")).agg(F.count(F.lit(1)).alias("family_size"))
    j = comp.join(sizes, comp.component == sizes._f, "inner")
    return j.select(F.col("node").alias("parcel_id"), F.col("component").alias("family_id"), "family_size")


def _parcel_units(facts: DataFrame, dim: DataFrame, vintage: int, year: int, base_year: int) -> DataFrame:
    chosen = facts.where((F.col("ofm_vintage") == vintage) & (F.col("estimate_year") == year))
    units = chosen.groupBy("parcel_dim_id").agg(F.sum("housing_units").alias("hu"))
    snap = dim.where(F.col("base_year") == base_year).select(
        F.col("parcel_dim_id").alias("_dim_id"), "parcel_id"
    ).dropDuplicates(["_dim_id", "parcel_id"])
    return units.join(snap, units.parcel_dim_id == snap._dim_id, "inner").select("parcel_id", "hu")


def family_growth_rollup(
    lineage: DataFrame,
    dim: DataFrame,
    facts: DataFrame,
    start: tuple[int, int] = (2020, 2015),
    end: tuple[int, int] = (2022, 2020),
) -> DataFrame:
    """Housing units of each family in a year on the 2014 base and a year on the 2018 base."""
    fam = parcel_family_components(lineage).select("parcel_id", "family_id")
    (v0, y0), (v1, y1) = start, end
    u0 = _parcel_units(facts, dim, v0, y0, BASE_YEAR_EARLY).withColumn("_when", F.lit(0))
    u1 = _parcel_units(facts, dim, v1, y1, BASE_YEAR_LATE).withColumn("_when", F.lit(1))
    units = u0.unionByName(u1).join(fam, "parcel_id", "inner")
    sums = units.groupBy("family_id").agg(
        F.sum(F.when(F.col("_when") == 0, F.col("hu"))).alias("_hu0"),
        F.sum(F.when(F.col("_when") == 1, F.col("hu"))).alias("_hu1"),
    )
    families = fam.select("family_id").distinct()
    j = families.join(sums, "family_id", "left")
    hu0 = F.coalesce(F.col("_hu0"), F.lit(0.0))
    hu1 = F.coalesce(F.col("_hu1"), F.lit(0.0))
    return j.select("family_id", hu0.alias("hu_2015"), hu1.alias("hu_2020"), (hu1 - hu0).alias("growth"))


def parcel_family_growth_by_county(
    lineage: DataFrame,
    dim: DataFrame,
    facts: DataFrame,
    start: tuple[int, int] = (2020, 2015),
    end: tuple[int, int] = (2022, 2020),
) -> DataFrame:
    """Housing growth of parcel families per county, beside the growth of all other parcels.

    ``start`` and ``end`` are (release, year).  A family that lies in several
    counties counts in each with its facts there.  Copies of a snapshot row
    count once; facts without a snapshot are left out.
    """
    families = parcel_family_components(lineage).select("parcel_id", "family_id")
    sides = []
    for late, ((vintage, year), base_year) in enumerate(zip((start, end), (BASE_YEAR_EARLY, BASE_YEAR_LATE))):
        chosen = facts.where((F.col("ofm_vintage") == vintage) & (F.col("estimate_year") == year))
        units = chosen.where("parcel_dim_id IS NOT NULL").groupBy("parcel_dim_id").agg(F.sum("housing_units").alias("hu"))
        snapshots = dim.where(F.col("base_year") == base_year).select("parcel_dim_id", "parcel_id", "county_name").distinct()
        sides.append(units.join(snapshots, "parcel_dim_id").withColumn("late", F.lit(late)))
    units = sides[0].unionByName(sides[1]).join(families, "parcel_id", "left")

    def total(condition: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.expr(condition), F.col("hu"))), F.lit(0.0))

    sums = units.groupBy(F.col("county_name").alias("county")).agg(
        F.countDistinct("family_id").alias("families"),
        total("late = 0 AND family_id IS NOT NULL").alias("family_hu_2015"),
        total("late = 1 AND family_id IS NOT NULL").alias("family_hu_2020"),
        (total("late = 1 AND family_id IS NULL") - total("late = 0 AND family_id IS NULL")).alias("other_growth"),
    )
    growth = F.col("family_hu_2020") - F.col("family_hu_2015")
    return sums.select("county", "families", "family_hu_2015", "family_hu_2020", growth.alias("family_growth"), "other_growth")


CROSSWALK_SCHEMA = "parcel_2018 bigint, parcel bigint, known boolean, steps int"


def parcel_snapshot_crosswalk(lineage: DataFrame, dim: DataFrame) -> DataFrame:
    """Each parcel of the 2018 snapshot with the 2014 parcels its land came from, and the links to them.

    A parcel that exists in both snapshots maps to itself.  Any other is traced
    from child to parent, one link further in each round, until every path has met
    a parcel of the 2014 snapshot, a parcel seen before (circular links) or its end.
    The number of rounds is that of the longest path.  Each round is written as its
    own partition of one table and joins only the parcels reached last.
    """
    spark = dim.sparkSession
    parcels = dim.groupBy("parcel_id").agg(
        F.max(F.col("base_year") == BASE_YEAR_EARLY).alias("early"), F.max(F.col("base_year") == BASE_YEAR_LATE).alias("late")
    )
    parcels = stored(parcels, "crosswalk-parcels")
    early = parcels.where("early").select(F.col("parcel_id").alias("parent_parcel_id"), F.lit(True).alias("known"))
    links = lineage.select("parcel_id", "parent_parcel_id").distinct().join(early, "parent_parcel_id", "left")
    links = stored(links.withColumn("known", F.coalesce("known", F.lit(False))), "crosswalk-links")

    path = new_run_dir(spark, "crosswalk")

    def reached() -> DataFrame:
        return spark.read.schema(CROSSWALK_SCHEMA).parquet(path)

    traced = parcels.where("late AND NOT early").select(F.col("parcel_id").alias("parcel_2018"))
    traced.select("parcel_2018", F.col("parcel_2018").alias("parcel"), F.lit(False).alias("known")).write.parquet(f"{path}/steps=0")
    steps = 0
    while not (last := reached().where((F.col("steps") == steps) & ~F.col("known"))).isEmpty():
        steps += 1
        found = last.select("parcel_2018", F.col("parcel").alias("parcel_id")).join(links, "parcel_id")
        found = found.select("parcel_2018", F.col("parent_parcel_id").alias("parcel"), "known").distinct()
        found.join(reached(), ["parcel_2018", "parcel"], "left_anti").write.parquet(f"{path}/steps={steps}")
    origins = reached().where("known").select("parcel_2018", F.col("parcel").alias("parcel_2014"), "steps")
    same = parcels.where("late AND early").select(
        F.col("parcel_id").alias("parcel_2018"), F.col("parcel_id").alias("parcel_2014"), F.lit(0).alias("steps")
    )
    return same.unionByName(traced.join(origins, "parcel_2018", "left"))


def parcel_history_on_2018_base(lineage: DataFrame, dim: DataFrame, facts: DataFrame, release: int = 2020) -> DataFrame:
    """The estimates before 2018 restated on the parcels of 2018.

    A parcel's values are shared among its successors in proportion to the homes
    they have in 2018, or equally if they have none.  What belongs to no parcel or
    successor stays under a NULL parcel, so that each year's sums are kept.
    """
    measures = {"pop": "total_pop", "hu": "housing_units", "hh": "occupied_housing_units"}
    parcels = dim.select("parcel_dim_id", "parcel_id").distinct()
    # Facts are summed by snapshot key first, so that a key with many rows reaches the join as one row a year.
    sums = facts.where((F.col("ofm_vintage") == release) & F.col("estimate_year").between(2010, BASE_YEAR_LATE)).groupBy(
        "parcel_dim_id", F.col("estimate_year").alias("year")
    ).agg(*(F.coalesce(F.sum(column), F.lit(0.0)).alias(m) for m, column in measures.items()))
    placed = sums.join(parcels, "parcel_dim_id", "left")
    placed = stored(placed.groupBy("parcel_id", "year").agg(*(F.sum(m).alias(m) for m in measures)), "parcel-history")

    homes = placed.where(F.col("year") == BASE_YEAR_LATE).select(F.col("parcel_id").alias("parcel_2018"), F.greatest("hu", F.lit(0.0)).alias("homes"))
    successors = parcel_snapshot_crosswalk(lineage, dim).where("parcel_2014 IS NOT NULL").join(homes, "parcel_2018", "left")
    successors = successors.select("parcel_2018", F.col("parcel_2014").alias("parcel_id"), F.coalesce("homes", F.lit(0.0)).alias("homes"))
    total = successors.groupBy("parcel_id").agg(F.sum("homes").alias("all_homes"), F.count("*").alias("n"))
    share = F.when(F.col("all_homes") > 0, F.col("homes") / F.nullif("all_homes", F.lit(0.0))).otherwise(1 / F.col("n"))
    successors = successors.join(total, "parcel_id").select("parcel_id", "parcel_2018", share.alias("share"))

    early = placed.where(F.col("year") < BASE_YEAR_LATE).join(successors, "parcel_id", "left")
    part = F.coalesce("share", F.lit(1.0))
    return early.groupBy(F.col("parcel_2018").alias("parcel_id"), "year").agg(*(F.sum(F.col(m) * part).alias(m) for m in measures))


def housing_gains_and_losses(
    lineage: DataFrame, dim: DataFrame, facts: DataFrame, years: Sequence[int] = range(2011, 2024)
) -> DataFrame:
    """Each year's homes added and removed per county, by sites that grew and sites that shrank.

    A site is a parcel family, or a parcel in none, within one county.  Years are
    compared within one release.  Facts repeated for a block count once, with the
    largest value; sites with a missing value left are only counted.
    """
    uses = {k: kept for k, served in compared_years(years).items() if (kept := [u for u in served if u[1] in ("end", "start")])}
    chosen = facts.where(serves(uses) & F.col("parcel_dim_id").isNotNull())
    once = chosen.groupBy("parcel_dim_id", "ofm_vintage", "estimate_year", "block_geoid").agg(F.max("housing_units").alias("hu"))
    families = parcel_family_components(lineage).select("parcel_id", "family_id")
    sites = dim.select("parcel_dim_id", "parcel_id").distinct().join(families, "parcel_id", "left")
    sites = sites.select("parcel_dim_id", F.coalesce("family_id", "parcel_id").alias("site"))
    county = F.substring("block_geoid", 1, 5).alias("county")
    units = once.join(sites, "parcel_dim_id").groupBy("ofm_vintage", "estimate_year", "site", county).agg(
        F.sum("hu").alias("hu"), F.count_if(F.col("hu").isNull()).alias("missing")
    )
    sign = F.when(F.col("role") == "end", 1).otherwise(-1)
    changes = for_report_years(units, uses).groupBy("year", "county", "site").agg(
        F.coalesce(F.sum(F.col("hu") * sign), F.lit(0.0)).alias("change"), F.sum("missing").alias("missing")
    )
    known = F.when(F.col("missing") == 0, F.col("change")).otherwise(0.0)
    return changes.groupBy("year", "county").agg(
        F.sum(F.greatest(known, F.lit(0.0))).alias("units_added"),
        F.sum(F.greatest(-known, F.lit(0.0))).alias("units_removed"),
        F.sum(known).alias("net_change"),
        F.count_if(F.col("missing") > 0).alias("sites_unknown"),
    )
