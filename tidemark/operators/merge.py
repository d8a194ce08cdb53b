"""Apply delivered revisions, deletions and new rows to parcel estimates.

The winning update of a key is the one with the latest ``revised_at``, ties
broken by the larger ``update_id``.  It is found with ``max`` over a struct
whose first fields are those two columns: an ordinary aggregate that
combines map-side, so a key with many revisions is never gathered in one
place, and copies of one update collapse by themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import FACT_COLUMNS, FACT_KEY, MEASURES

WINNER_FIELDS = ["revised_at", "update_id", "op", *MEASURES]


def latest_updates(updates: DataFrame) -> DataFrame:
    """One row per fact key: the winning update, with its op and values."""
    w = updates.groupBy(*FACT_KEY).agg(F.max(F.struct(*WINNER_FIELDS)).alias("_w"))
    return w.select(*FACT_KEY, *[F.col(f"_w.{c}").alias(c) for c in WINNER_FIELDS])


def winner_changes(updates: DataFrame, known: Column) -> DataFrame:
    """Each time another update becomes the winner of a key: (key, known, winner, before).

    ``known`` is when an update counts as delivered.  Of updates that become known
    together only the best can win; late ones that are older than the winner never do.
    """
    best = updates.groupBy(*FACT_KEY, known.alias("known")).agg(F.max(F.struct(*WINNER_FIELDS)).alias("winner"))
    history = Window.partitionBy(*FACT_KEY).orderBy("known")
    so_far = best.withColumn("winner", F.max("winner").over(history.rowsBetween(Window.unboundedPreceding, 0)))
    so_far = so_far.withColumn("before", F.lag("winner").over(history))
    return so_far.where(~F.col("winner").eqNullSafe(F.col("before")))


def apply_updates(facts: DataFrame, winners: DataFrame) -> DataFrame:
    """Facts with every updated key replaced by its winning upsert, or removed by a delete.

    Facts of keys without an update stay as they are, repeats and NULL keys
    included.  The anti join compares keys with plain equality, so a NULL
    key never matches an update.
    """
    keys = winners.select(*FACT_KEY)
    untouched = facts.select(*FACT_COLUMNS).join(keys, FACT_KEY, "left_anti")
    upserts = winners.where(F.col("op") == "upsert").select(*FACT_COLUMNS)
    return untouched.unionByName(upserts)


def merge_updates(facts: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply a whole delivery feed to the facts."""
    return apply_updates(facts, latest_updates(updates))


def new_vintage_rows(facts: DataFrame, updates: DataFrame, reload: Sequence[int] = ()) -> DataFrame:
    """Rows of vintages that only the feed has: winning upserts of their keys.

    Vintages named in ``reload`` count as new although ``facts`` has them.
    """
    # One row per vintage: a calendar-bounded table, safe to broadcast.
    known = facts.where(~F.col("ofm_vintage").isin(list(reload))).select("ofm_vintage").distinct()
    fresh = updates.join(F.broadcast(known), "ofm_vintage", "left_anti")
    w = latest_updates(fresh)
    return w.where(F.col("op") == "upsert").select(*FACT_COLUMNS)
