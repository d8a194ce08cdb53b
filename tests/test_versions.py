"""Tables in versions: only touched parts are rewritten, and readers never see half a change."""

import os

import pytest
from pyspark.sql import functions as F

from tidemark.operators.merge import merge_updates
from tidemark.sources.tables import read_table
from tidemark.sources.versions import VersionedTable
from tidemark.streaming import feed_streams
from tidemark.streaming.feed_streams import StreamPaths

from test_streaming import _same, _split_feed, _stream


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "part string, n int")


def test_readers_keep_the_last_complete_version(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "t"), "n int")
    assert table.version() is None and table.read().count() == 0
    table.replace(_rows(spark, ("a", 1), ("b", 2)), [])
    before = table.read()
    table.replace(_rows(spark, ("a", 3), ("a", 4)), ["a"])
    assert sorted(r.n for r in table.read().collect()) == [2, 3, 4]
    assert sorted(r.n for r in before.collect()) == [1, 2]  # a reader that had begun goes on with its version
    with pytest.raises(Exception):
        table.replace(_rows(spark, ("a", 5)).withColumn("n", F.raise_error(F.lit("stopped")).cast("int")), ["a"])
    os.makedirs(os.path.join(scratch, "t", "versions", "3"))  # what an interrupted commit leaves
    assert sorted(r.n for r in table.read(["a"]).collect()) == [3, 4]
    table.replace(_rows(spark).where("false"), ["b"])
    assert table.version() == 4 and sorted(r.n for r in table.read().collect()) == [3, 4]


def test_a_batch_rewrites_only_the_parts_it_touches(spark, sf001, scratch):
    facts = read_table(spark, sf001, "parcel_facts")
    _split_feed(sf001, os.path.join(scratch, "feed"), 1)
    paths = StreamPaths(os.path.join(scratch, "job"))
    feed_streams.start_update_stream(_stream(spark, os.path.join(scratch, "feed")), paths, facts).awaitTermination()
    table = feed_streams.facts_table(spark, paths)
    before = table.folders()
    updates = read_table(spark, sf001, "parcel_fact_updates")
    one = updates.where("ofm_vintage = 2024").orderBy("update_id").limit(1)
    late = one.withColumn("update_id", F.lit(-1).cast("long")).withColumn("revised_at", F.lit("2001-01-01").cast("timestamp"))
    feed_streams.upsert_facts(table, late, areas=16)
    after = table.folders()
    assert len([part for part in after if after[part] != before[part]]) == 1
    assert _same(feed_streams.current_facts(spark, paths), merge_updates(facts, updates))  # the late record loses
