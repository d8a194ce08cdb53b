"""Batch jobs over the delivery feed of revised and new parcel estimates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.merge import merge_updates, new_vintage_rows
from tidemark.session import stored
from tidemark.sources.tables import FACT_COLUMNS, read_or_empty

LATE_AFTER_SECONDS = 24 * 3600


def lateness_micros() -> Column:
    """Microseconds from revision to delivery."""
    return F.unix_micros("delivered_at") - F.unix_micros("revised_at")


def lateness_seconds() -> Column:
    """Whole seconds from revision to delivery, rounded down."""
    return F.floor(lateness_micros() / F.lit(1_000_000)).cast("bigint")


def update_batch_audit(updates: DataFrame) -> DataFrame:
    """Per delivery batch: rows, records, deletes, late records, lateness and delivery span.

    Copies of a record are identical, so the first level groups by batch and
    record and the second level counts records; both levels combine
    map-side instead of expanding rows for several distinct counts.
    """
    per_record = updates.groupBy("batch_id", "update_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max(F.col("op") == "delete").alias("_delete"),
        F.max(lateness_seconds()).alias("_lateness"),
        F.max(lateness_micros() > F.lit(LATE_AFTER_SECONDS * 1_000_000)).alias("_late"),
        F.min("delivered_at").alias("_first"),
        F.max("delivered_at").alias("_last"),
    )
    return per_record.groupBy("batch_id").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("_delete"), 1)).alias("deletes"),
        F.count(F.when(F.col("_late"), 1)).alias("late_records"),
        F.max("_lateness").alias("max_lateness_s"),
        F.min("_first").alias("first_delivered"),
        F.max("_last").alias("last_delivered"),
    )


def parcel_fact_merge(facts: DataFrame, updates: DataFrame) -> DataFrame:
    """The facts after the whole feed: each updated key carries its latest delivered value."""
    return merge_updates(facts, updates)


def write_merged_facts(facts: DataFrame, updates: DataFrame, target: str, mode: str = "errorifexists") -> None:
    """Write the merged facts table, one partition folder per vintage.

    The result depends only on the inputs, so a rerun with
    ``mode="overwrite"`` leaves the same table; by default an existing table
    is left alone.  ``target`` must differ from the location the facts are
    read from.
    """
    merge_updates(facts, updates).write.mode(mode).partitionBy("ofm_vintage").parquet(target)


def vintage_partition_load(facts: DataFrame, updates: DataFrame) -> DataFrame:
    """Rows of the vintages that only the feed delivers, one per key with an upsert winner."""
    return new_vintage_rows(facts, updates)


def load_new_vintages(facts: DataFrame, updates: DataFrame, store: str) -> DataFrame:
    """Write each new vintage as its own partition of the estimates store.

    Dynamic partition overwrite replaces only the partitions of the vintages
    being loaded, so existing vintages stay untouched and a rerun replaces
    the new partition (its own earlier output) instead of appending to it.
    The vintages loaded so far are listed in a small table beside the store, so
    ``facts`` may be read from the store itself.
    """
    spark = facts.sparkSession
    log = f"{store.rstrip('/')}-loaded-vintages"
    # One row per vintage and run: a calendar-bounded list.
    loaded = [r[0] for r in read_or_empty(spark, log, "ofm_vintage int").distinct().collect()]
    rows = stored(new_vintage_rows(facts, updates, reload=loaded), "vintage_partition_load")
    rows.select("ofm_vintage").distinct().write.mode("append").parquet(log)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ofm_vintage")
        .parquet(store)
    )
    return spark.read.parquet(store).select(*FACT_COLUMNS)
