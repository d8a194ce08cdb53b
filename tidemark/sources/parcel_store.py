"""Parcel estimates and snapshots stored so that joining them moves no data.

Both tables are bucketed by ``parcel_dim_id``, with the same number of buckets,
and the facts are partitioned by release.  A key that holds more rows than an
average bucket, such as the blocks' unallocated remainder, would make its bucket
too large for one task.  There are fewer such keys than buckets; their facts, and
those without a key, are stored in a table of their own without buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import FACT_COLUMNS

BUCKETS = 200


def write_parcel_store(facts: DataFrame, dim: DataFrame, name: str, buckets: int = BUCKETS, mode: str = "errorifexists") -> None:
    """Write the catalog tables ``<name>_facts``, ``<name>_common_facts`` and ``<name>_dim``.

    ``name`` may start with a database.  Choose ``buckets`` so that one bucket of all
    releases in use fits a task.
    """
    sizes = facts.groupBy("parcel_dim_id").agg(F.count("*").alias("n"))
    total = facts.count()
    common = [r[0] for r in sizes.where(F.col("n") * buckets > total).collect() if r[0] is not None]  # fewer than buckets
    is_common = F.col("parcel_dim_id").isNull() | F.col("parcel_dim_id").isin(common)

    def bucketed(df: DataFrame):
        by_key = df.repartition(buckets, "parcel_dim_id")  # one file for each bucket and release
        return by_key.write.mode(mode).format("parquet").bucketBy(buckets, "parcel_dim_id").sortBy("parcel_dim_id")

    facts = facts.select(*FACT_COLUMNS)
    bucketed(facts.where(~is_common)).partitionBy("ofm_vintage").saveAsTable(f"{name}_facts")
    facts.where(is_common).write.mode(mode).format("parquet").partitionBy("ofm_vintage").saveAsTable(f"{name}_common_facts")
    bucketed(dim).saveAsTable(f"{name}_dim")


def read_parcel_store(spark: SparkSession, name: str) -> tuple[list[DataFrame], DataFrame]:
    """The facts in two parts that share no key, bucketed ones first, and the snapshots."""
    parts = [spark.table(f"{name}_{part}").select(*FACT_COLUMNS) for part in ("facts", "common_facts")]
    return parts, spark.table(f"{name}_dim")
