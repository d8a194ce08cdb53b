"""Writers: result tables, ingest with quarantine, merged facts and new vintage partitions."""

import os

from pyspark.sql import functions as F

from tidemark.__main__ import main, report_names
from tidemark.plans import feed
from tidemark.sources.tables import read_table

from oracle import normalized


def test_cli_writes_a_report_table(spark, sf001, scratch):
    import pytest

    out = os.path.join(scratch, "transit")
    assert main(["run", "transit_area_growth", "--tables", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["run", "transit_area_growth", "--tables", sf001, "--out", out])
    assert main(["run", "transit_area_growth", "--tables", sf001, "--out", out, "--overwrite"]) == 0
    assert "transit_area_growth" in report_names()


def test_ingest_writes_cells_and_quarantine(spark, sf001, scratch):
    assert main(["ingest", "--tables", sf001, "--out", scratch]) == 0
    quarantine = spark.read.parquet(os.path.join(scratch, "quarantine")).collect()
    assert {r.path.rsplit("/", 1)[1] for r in quarantine} >= {"README.txt"}
    assert spark.read.parquet(os.path.join(scratch, "cells")).count() > 1000


def test_decimals_and_class_column_are_choices(spark, sf001, scratch):
    rounded, classes = os.path.join(scratch, "rounded"), os.path.join(scratch, "classes")
    assert main(["run", "population_trend", "--dec", "-3", "--tables", sf001, "--out", rounded]) == 0
    changes = [r.population_chg for r in spark.read.parquet(rounded).where("population_chg IS NOT NULL").collect()]
    assert changes and all(c % 1000 == 0 for c in changes)
    options = ["--class-column", "land_use", "--years", "2018", "2023"]
    assert main(["run", "growth_by_parcel_class", *options, "--tables", sf001, "--out", classes]) == 0
    got = spark.read.parquet(classes)
    uses = {r[0] for r in read_table(spark, sf001, "parcel_dim").select("land_use").distinct().collect()}
    assert uses & {r[0] for r in got.select(got.columns[1]).collect()} and {r.year for r in got.collect()} == {2018, 2023}


def test_write_commands(spark, sf001, scratch):
    facts, updates = read_table(spark, sf001, "parcel_facts"), read_table(spark, sf001, "parcel_fact_updates")
    assert main(["merge", "--tables", sf001, "--out", f"{scratch}/merged"]) == 0
    assert spark.read.parquet(f"{scratch}/merged").count() == feed.parcel_fact_merge(facts, updates).count()
    assert main(["validate", "--tables", sf001, "--out", scratch]) == 0
    assert spark.read.parquet(f"{scratch}/rejected").where("reason = 'null_key'").count() == facts.where("parcel_dim_id IS NULL").count()
    assert main(["load-vintages", "--tables", sf001, "--store", f"{scratch}/store"]) == 0
    assert {r[0] for r in spark.read.parquet(f"{scratch}/store").select("ofm_vintage").distinct().collect()} == {2025}
    name = f"cli_{os.path.basename(scratch).replace('-', '_')}"
    assert main(["bucket", "--tables", sf001, "--name", name, "--buckets", "4"]) == 0
    assert main(["run", "county_total", "--store", name, "--tables", sf001, "--out", f"{scratch}/totals"]) == 0
    assert spark.read.parquet(f"{scratch}/totals").count() > 0
    for table in ("facts", "common_facts", "dim"):
        spark.sql(f"DROP TABLE {name}_{table}")


def test_merged_facts_rerun_is_stable(spark, sf001, scratch):
    facts = read_table(spark, sf001, "parcel_facts")
    updates = read_table(spark, sf001, "parcel_fact_updates")
    target = os.path.join(scratch, "merged")
    feed.write_merged_facts(facts, updates, target)
    first = normalized(spark.read.parquet(target).select(*facts.columns).collect(), range(7))
    feed.write_merged_facts(facts, updates, target, mode="overwrite")
    second = normalized(spark.read.parquet(target).select(*facts.columns).collect(), range(7))
    assert first == second


def test_new_vintage_partition_replaces_itself(spark, sf001, scratch):
    facts = read_table(spark, sf001, "parcel_facts")
    updates = read_table(spark, sf001, "parcel_fact_updates")
    store = os.path.join(scratch, "store")
    facts.where(F.col("ofm_vintage") == 2024).write.partitionBy("ofm_vintage").parquet(store)
    existing = spark.read.parquet(store).count()
    once = feed.load_new_vintages(facts, updates, store).count()
    twice = feed.load_new_vintages(facts, updates, store).count()
    new_rows = feed.vintage_partition_load(facts, updates).count()
    assert once == twice == existing + new_rows
    assert spark.read.parquet(store).where("ofm_vintage = 2024").count() == existing
