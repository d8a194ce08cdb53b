"""Prepare a corpus for training, stage by stage: filter, de-duplicate, decontaminate, mix and shard.

Each stage takes (spark, documents, folder of tables) and returns a DataFrame.
It is written to the shared folder before the next stage reads it, so a lost
executor costs at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import decontamination, jaccard_join, mixing, sharding, toxicity
from tidemark.session import stored
from tidemark.sources.tables import read_table

STAGES = [
    ("toxicity", toxicity.without_toxic),
    ("near_duplicates", jaccard_join.one_per_group),
    ("decontamination", decontamination.without_benchmark),
    ("mixing", mixing.to_target_weights),
    ("sharding", sharding.into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
