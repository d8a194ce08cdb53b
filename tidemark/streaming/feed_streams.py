"""Structured Streaming jobs over the parcel estimate delivery feed.

Every job keeps its progress in a checkpoint folder, so a stopped job
resumes where it left off.  Sinks that update tables do so in versions
(:mod:`tidemark.sources.versions`): a batch replaces the parts it touches, and
readers see it whole or not at all.

The winning update of a key is an associative, idempotent ``max`` (see
:mod:`tidemark.operators.merge`), so the result never depends on where batch
boundaries fall, and a batch that is replayed after a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.expressions import BASE_YEAR_LATE, utc_day
from tidemark.operators.merge import latest_updates
from tidemark.session import stored
from tidemark.sources.tables import FACT_COLUMNS, FACT_KEY
from tidemark.sources.versions import VersionedTable

LATE_AFTER_HOURS = 24


@dataclass
class StreamPaths:
    """Folders of one streaming job: checkpoint and output tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def _start(stream: DataFrame, paths: StreamPaths, batch_fn, trigger_once: bool = True) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(batch_fn)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


# The facts table of the update stream: a fact that was updated also carries its
# winning update, deletions included, so that late records can be judged.
UPDATED_FACTS_SCHEMA = "parcel_dim_id bigint, ofm_vintage int, estimate_year int, block_geoid string, " + (
    "revised_at timestamp, update_id bigint, op string, total_pop double, housing_units double, occupied_housing_units double"
)
TRACT_DIGITS = 11  # of a block code: state, county and tract


def facts_table(spark: SparkSession, paths: StreamPaths) -> VersionedTable:
    return VersionedTable(spark, paths.table("facts"), UPDATED_FACTS_SCHEMA)


def _part(areas: int) -> Column:
    """The part of the table that a fact belongs to: its release and a group of census tracts."""
    tract = F.substring("block_geoid", 1, TRACT_DIGITS)
    return F.concat_ws("-", "ofm_vintage", F.pmod(F.xxhash64(tract), F.lit(areas)))


def upsert_facts(table: VersionedTable, updates: DataFrame, areas: int) -> None:
    """Apply updates to the facts table, rewriting only the parts that they touch.

    A key keeps the update with the latest revision time, ties broken by the larger
    id, wherever it was delivered.  So applying a batch again changes nothing.
    """
    winners = stored(latest_updates(updates).withColumn("part", _part(areas)), "upsert_facts")
    parts = [row.part for row in winners.select("part").distinct().collect()]
    if not parts:
        return
    now = table.read(parts)
    untouched = now.where("update_id IS NULL").join(winners.select(*FACT_KEY), FACT_KEY, "left_anti")
    updated = latest_updates(now.where("update_id IS NOT NULL").unionByName(winners.drop("part")))
    table.replace(untouched.unionByName(updated).withColumn("part", _part(areas)), parts)


def start_update_stream(updates_stream: DataFrame, paths: StreamPaths, facts: DataFrame, areas: int = 16) -> StreamingQuery:
    """Start applying the feed to a facts table that begins as a copy of ``facts``.

    ``areas`` divides each release; choose it so that one part is a few hundred
    megabytes.  The cost of a batch follows the parts it touches, not the batches before it.
    """
    table = facts_table(facts.sparkSession, paths)
    if table.version() is None:
        empty = {c: F.lit(None).cast(t) for c, t in (("revised_at", "timestamp"), ("update_id", "bigint"), ("op", "string"))}
        table.replace(facts.withColumns(empty).withColumn("part", _part(areas)), [])
    return _start(updates_stream, paths, lambda df, _: upsert_facts(table, df, areas))


def current_facts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The facts table as of the last completed batch."""
    return facts_table(spark, paths).read().where("op IS NULL OR op = 'upsert'").select(*FACT_COLUMNS)


TOTALS_SCHEMA = "estimate_year int, county string, pop double, hu double, hh double, parcels bigint"


def county_totals(winners: DataFrame, dim: DataFrame, *keys: str) -> DataFrame:
    """Totals per estimate year and county (and ``keys``) of the winning upserts."""
    upserts = winners.where(F.col("op") == "upsert")
    snap = dim.where(F.col("base_year") == BASE_YEAR_LATE).select(
        F.col("parcel_dim_id").alias("_dim_id"), F.col("county_name").alias("county")
    )
    j = upserts.join(snap, upserts.parcel_dim_id == snap._dim_id, "left")
    return j.groupBy(*keys, "estimate_year", "county").agg(
        F.sum("total_pop").alias("pop"),
        F.sum("housing_units").alias("hu"),
        F.sum("occupied_housing_units").alias("hh"),
        F.countDistinct("parcel_dim_id").alias("parcels"),
    )


def start_county_totals_stream(
    updates_stream: DataFrame, dim: DataFrame, paths: StreamPaths, vintage: int = 2025, groups: int = 16
) -> StreamingQuery:
    """Keep running county totals of one delivered vintage, corrected after every batch.

    Winning updates are kept by groups of parcels, and so are the totals.  A batch
    reads and replaces the groups that it touches, however many batches came before.
    If it stops between the two tables, its repetition sets both right.
    """
    spark = dim.sparkSession
    winners = VersionedTable(spark, paths.table("winners"), UPDATED_FACTS_SCHEMA)
    totals = VersionedTable(spark, paths.table("totals"), TOTALS_SCHEMA)
    part = F.pmod(F.xxhash64("parcel_dim_id"), F.lit(groups)).cast("string")

    def batch(df: DataFrame, _: int) -> None:
        new = stored(latest_updates(df.where(F.col("ofm_vintage") == vintage)).withColumn("part", part), "county_totals_stream")
        parts = [row.part for row in new.select("part").distinct().collect()]
        if parts:
            merged = latest_updates(winners.read(parts).unionByName(new.drop("part")))
            winners.replace(merged.withColumn("part", part), parts)
            totals.replace(county_totals(winners.read(parts).withColumn("part", part), dim, "part"), parts)

    return _start(updates_stream, paths, batch)


def current_county_totals(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The county totals as of the last completed batch; each parcel belongs to one group, so groups add up."""
    totals = VersionedTable(spark, paths.table("totals"), TOTALS_SCHEMA).read()
    return totals.groupBy("estimate_year", "county").agg(*(F.sum(c).alias(c) for c in ("pop", "hu", "hh", "parcels")))


def start_dedup_stream(updates_stream: DataFrame, paths: StreamPaths) -> StreamingQuery:
    """Store each delivered update once: streaming de-duplication on ``update_id``.

    The de-duplication state lives in the checkpoint, and the file sink
    commits each batch through its own log, so restarts neither lose nor
    repeat records.  No watermark is used: a record is kept however late.
    """
    return (
        updates_stream.dropDuplicates(["update_id"])
        .writeStream.format("parquet")
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start(paths.table("updates"))
    )


def start_revision_counts_stream(updates_stream: DataFrame, paths: StreamPaths) -> StreamingQuery:
    """Distinct revisions per day of revision time, vintage and operation.

    Day counts are kept as streaming aggregation state for as long as the
    query runs, so a late record still lands in the day of its revision.
    The whole (small) table is rewritten after every batch.
    """
    deduped = updates_stream.dropDuplicates(["update_id"])
    late = (F.col("delivered_at") > F.col("revised_at") + F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")).cast("int")
    counts = deduped.groupBy(utc_day("revised_at").alias("day"), "ofm_vintage", "op").agg(
        F.count(F.lit(1)).alias("records"), F.sum(late).cast("long").alias("late_records")
    )
    out = paths.table("counts")

    def batch(df: DataFrame, epoch_id: int) -> None:
        df.write.mode("overwrite").parquet(out)

    return counts.writeStream.outputMode("complete").option("checkpointLocation", paths.checkpoint).foreachBatch(
        batch
    ).trigger(availableNow=True).start()


def run_by_month(updates: DataFrame, paths: StreamPaths, start: Callable[[DataFrame, StreamPaths], StreamingQuery]) -> None:
    """Deliver a stored feed again, month by month, and let the stream catch up after each delivery.

    The feed is split by month in one pass; each month's files then move to the folder that the stream watches.
    """
    spark, months, feed = updates.sparkSession, paths.table("months"), paths.table("deliveries")
    month = F.date_format(F.trunc(utc_day("delivered_at"), "month"), "yyyy-MM")
    updates.withColumn("month", month).write.partitionBy("month").parquet(months)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(months).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path(feed))
    for folder in sorted(s.getPath().toString() for s in fs.listStatus(path(months)) if s.isDirectory()):
        for file in fs.listStatus(path(folder)):
            fs.rename(file.getPath(), path(feed, f"{folder.rsplit('=')[-1]}-{file.getPath().getName()}"))
        start(spark.readStream.schema(updates.schema).parquet(feed), paths).awaitTermination()


def start_hourly_watermark_stream(
    updates_stream: DataFrame, paths: StreamPaths, delay: str = "6 hours"
) -> StreamingQuery:
    """Hourly revision counts closed once the watermark passes the hour.

    Records whose revision time is older than the watermark (the latest
    revision time seen minus ``delay``) are dropped, and each hour is written
    once, when it closes.  Spark judges lateness against the watermark of the
    previous micro-batch, so a record is discarded once the watermark has
    passed it for a whole batch.
    """
    w = updates_stream.withWatermark("revised_at", delay).dropDuplicatesWithinWatermark(["update_id"])
    hourly = w.groupBy(F.window("revised_at", "1 hour").alias("hour"), "ofm_vintage").agg(
        F.count(F.lit(1)).alias("records")
    )
    flat = hourly.select(
        F.col("hour.start").alias("hour_start"), F.col("hour.end").alias("hour_end"), "ofm_vintage", "records"
    )
    return (
        flat.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start(paths.table("hourly"))
    )

