"""Feed streams give the batch result whatever the batch boundaries, stops and restarts."""

import os
import time

import pandas as pd
import pyarrow.parquet as pq

from tidemark.operators.merge import merge_updates
from tidemark.sources.tables import PARCEL_FACT_UPDATES_SCHEMA, read_table
from tidemark.streaming import feed_streams
from tidemark.streaming.feed_streams import StreamPaths

from oracle import normalized


def _split_feed(sf_dir: str, target: str, parts: int) -> list[str]:
    """Write the feed as ``parts`` files in arrival order, oldest first."""
    table = pq.read_table(os.path.join(sf_dir, "parcel_fact_updates.parquet")).to_pandas()
    os.makedirs(target, exist_ok=True)
    paths = []
    size = -(-len(table) // parts)
    for i in range(parts):
        chunk = table.iloc[i * size:(i + 1) * size]
        path = os.path.join(target, f"part-{i:03d}.parquet")
        chunk.to_parquet(path, index=False)
        t = time.time() - 1000 + i
        os.utime(path, (t, t))
        paths.append(path)
    return paths


def _stream(spark, folder):
    return spark.readStream.schema(PARCEL_FACT_UPDATES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def _same(a, b):
    cols = a.columns
    return normalized(a.collect(), range(len(cols))) == normalized(b.select(*cols).collect(), range(len(cols)))


def _feed_in_two_runs(spark, sf001, scratch, start_fn):
    """Deliver half of the files, stop, deliver the rest and restart from the checkpoint."""
    staging = os.path.join(scratch, "staging")
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    files = _split_feed(sf001, staging, 6)
    for f in files[:3]:
        os.link(f, os.path.join(feed, os.path.basename(f)))
    paths = StreamPaths(os.path.join(scratch, "job"))
    start_fn(_stream(spark, feed), paths).awaitTermination()
    for f in files[3:]:
        os.link(f, os.path.join(feed, os.path.basename(f)))
    start_fn(_stream(spark, feed), paths).awaitTermination()
    return paths


def test_update_stream_equals_batch_merge(spark, sf001, scratch):
    facts = read_table(spark, sf001, "parcel_facts")
    paths = _feed_in_two_runs(spark, sf001, scratch, lambda s, p: feed_streams.start_update_stream(s, p, facts))
    updates = read_table(spark, sf001, "parcel_fact_updates")
    assert _same(feed_streams.current_facts(spark, paths), merge_updates(facts, updates))


def test_update_stream_replayed_batch_adds_nothing(spark, sf001, scratch):
    facts = read_table(spark, sf001, "parcel_facts")
    paths = _feed_in_two_runs(spark, sf001, scratch, lambda s, p: feed_streams.start_update_stream(s, p, facts))
    before = feed_streams.current_facts(spark, paths)
    before_rows = normalized(before.collect(), range(len(before.columns)))
    # A fresh checkpoint applies every batch to the table once more.
    again = StreamPaths(paths.root)
    import shutil

    shutil.rmtree(again.checkpoint)
    feed = os.path.join(scratch, "feed")
    feed_streams.start_update_stream(_stream(spark, feed), again, facts).awaitTermination()
    after = feed_streams.current_facts(spark, again)
    assert normalized(after.select(*before.columns).collect(), range(len(before.columns))) == before_rows


def test_dedup_stream_stores_each_update_once(spark, sf001, scratch):
    paths = _feed_in_two_runs(spark, sf001, scratch, feed_streams.start_dedup_stream)
    stored = spark.read.schema(PARCEL_FACT_UPDATES_SCHEMA).parquet(paths.table("updates"))
    updates = read_table(spark, sf001, "parcel_fact_updates")
    assert stored.count() == updates.select("update_id").distinct().count()
    assert _same(stored, updates.distinct())


def test_revision_counts_survive_restart(spark, sf001, scratch):
    from pyspark.sql import functions as F

    paths = _feed_in_two_runs(spark, sf001, scratch, feed_streams.start_revision_counts_stream)
    got = spark.read.parquet(paths.table("counts"))
    u = read_table(spark, sf001, "parcel_fact_updates").dropDuplicates(["update_id"])
    late = (F.col("delivered_at") > F.col("revised_at") + F.expr("INTERVAL 24 HOURS")).cast("long")
    want = u.groupBy(F.to_date("revised_at").alias("day"), "ofm_vintage", "op").agg(
        F.count(F.lit(1)).alias("records"), F.sum(late).alias("late_records")
    )
    assert _same(got, want)


def test_county_totals_stream_matches_batch(spark, sf001, scratch):
    dim = read_table(spark, sf001, "parcel_dim")
    paths = _feed_in_two_runs(
        spark, sf001, scratch, lambda s, p: feed_streams.start_county_totals_stream(s, dim, p)
    )
    from tidemark.operators.merge import latest_updates
    from pyspark.sql import functions as F

    updates = read_table(spark, sf001, "parcel_fact_updates").where(F.col("ofm_vintage") == 2025)
    want = feed_streams.county_totals(latest_updates(updates), dim)
    assert _same(feed_streams.current_county_totals(spark, paths), want)
    # Applying the last file again, as after a failure, changes nothing.
    again = StreamPaths(paths.root)
    again_checkpoint = os.path.join(scratch, "other")
    os.makedirs(os.path.join(again_checkpoint, "feed"))
    last = sorted(os.listdir(os.path.join(scratch, "feed")))[-1]
    os.link(os.path.join(scratch, "feed", last), os.path.join(again_checkpoint, "feed", last))
    os.rename(again.checkpoint, os.path.join(again_checkpoint, "old"))
    feed_streams.start_county_totals_stream(_stream(spark, os.path.join(again_checkpoint, "feed")), dim, again).awaitTermination()
    assert _same(feed_streams.current_county_totals(spark, paths), want)


def test_hourly_watermark_drops_only_late_records(spark, scratch):
    # Made-up feed records for the test: on-time records, then one that is 11 hours late.
    # Late rows are judged against the watermark of the previous batch, so the late
    # record arrives two batches after the record that moved the watermark.
    import datetime as dt

    S = PARCEL_FACT_UPDATES_SCHEMA

    def rec(uid, hour):
        t = dt.datetime(2025, 5, 1, hour, 30, tzinfo=dt.timezone.utc)
        return (uid, "b", t, t, "upsert", 1, 2025, 2025, "g", 1.0, 1.0, 1.0)

    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    batches = [[rec(1, 1), rec(2, 1)], [rec(3, 20)], [rec(6, 21)], [rec(4, 9)], [rec(5, 23)]]
    for i, rows in enumerate(batches):
        path = os.path.join(feed, f"part-{i}.parquet")
        frame = pd.DataFrame(rows, columns=S.fieldNames())
        frame = frame.astype({"update_id": "int64", "parcel_dim_id": "int64", "ofm_vintage": "int32", "estimate_year": "int32"})
        frame.to_parquet(path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
        t = time.time() - 100 + i
        os.utime(path, (t, t))
    paths = StreamPaths(os.path.join(scratch, "job"))
    feed_streams.start_hourly_watermark_stream(_stream(spark, feed), paths, delay="2 hours").awaitTermination()
    got = {(r.hour_start.hour, r.records) for r in spark.read.parquet(paths.table("hourly")).collect()}
    assert (1, 2) in got and (20, 1) in got
    assert all(h != 9 for h, _ in got)
