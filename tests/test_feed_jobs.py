"""The feed jobs resume, discard late records where asked to, and reload their own vintages."""

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.plans.feed import load_new_vintages
from tidemark.sources.tables import PARCEL_FACT_UPDATES_SCHEMA, PARCEL_FACTS_SCHEMA, read_table

from test_streaming import _same, _split_feed


def test_job_goes_on_where_it_stopped(spark, sf001, scratch):
    files = _split_feed(sf001, os.path.join(scratch, "staging"), 2)
    feed = os.path.join(scratch, "parcel_fact_updates.parquet")
    os.makedirs(feed)
    shutil.copy(os.path.join(sf001, "parcel_facts.parquet"), scratch)
    state = os.path.join(scratch, "state")
    for path in files:
        os.link(path, os.path.join(feed, os.path.basename(path)))
        got = jobs.parcel_fact_update_stream(spark, scratch, state=state)
    assert _same(got, jobs.parcel_fact_merge(spark, sf001))
    batches = [n for n in os.listdir(os.path.join(state, "checkpoint", "commits")) if n.isdigit()]
    assert len(batches) == 2  # each file was read once


def test_records_later_than_the_watermark_are_discarded(spark, sf001):
    hourly = jobs.late_update_watermark(spark, sf001)
    kept, last = hourly.agg(F.sum("records"), F.max("hour_end")).first()
    updates = read_table(spark, sf001, "parcel_fact_updates").dropDuplicates(["update_id"])
    closed = updates.where(F.col("revised_at") < F.lit(last)).count()
    assert 0.5 * closed < kept < closed


def test_a_loaded_vintage_is_replaced_when_the_facts_are_the_store(spark, scratch):
    # Made-up estimates for the test.
    store = os.path.join(scratch, "store")
    facts = spark.createDataFrame([(1, 2024, 2024, "b", 1.0, 1.0, 1.0)], PARCEL_FACTS_SCHEMA)
    facts.write.partitionBy("ofm_vintage").parquet(store)

    def delivered(*values):
        days = [dt.datetime(2025, 5, i + 1, tzinfo=dt.timezone.utc) for i in range(len(values))]
        rows = [(t.day, "d", t, t, "upsert", 1, 2025, 2025, "b", v, v, v) for t, v in zip(days, values)]
        return spark.createDataFrame(rows, PARCEL_FACT_UPDATES_SCHEMA)

    for values in ((5.0,), (5.0, 7.0)):
        load_new_vintages(spark.read.parquet(store), delivered(*values), store)
    rows = {(r.ofm_vintage, r.total_pop) for r in spark.read.parquet(store).collect()}
    assert rows == {(2024, 1.0), (2025, 7.0)}
