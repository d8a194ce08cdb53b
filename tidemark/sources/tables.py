"""Declared schemas of the input tables and a reader for a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PARCEL_FACTS_SCHEMA = T.StructType(
    [
        T.StructField("parcel_dim_id", T.LongType()),
        T.StructField("ofm_vintage", T.IntegerType()),
        T.StructField("estimate_year", T.IntegerType()),
        T.StructField("block_geoid", T.StringType()),
        T.StructField("total_pop", T.DoubleType()),
        T.StructField("housing_units", T.DoubleType()),
        T.StructField("occupied_housing_units", T.DoubleType()),
    ]
)

PARCEL_DIM_SCHEMA = T.StructType(
    [
        T.StructField("parcel_dim_id", T.LongType()),
        T.StructField("parcel_id", T.LongType()),
        T.StructField("base_year", T.IntegerType()),
        T.StructField("county_name", T.StringType()),
        T.StructField("jurisdiction", T.StringType()),
        T.StructField("hct_station_area_vision_2050", T.StringType()),
        T.StructField("regional_geography", T.StringType()),
        T.StructField("land_use", T.StringType()),
    ]
)

PARCEL_FACT_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("revised_at", T.TimestampType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("op", T.StringType()),
        T.StructField("parcel_dim_id", T.LongType()),
        T.StructField("ofm_vintage", T.IntegerType()),
        T.StructField("estimate_year", T.IntegerType()),
        T.StructField("block_geoid", T.StringType()),
        T.StructField("total_pop", T.DoubleType()),
        T.StructField("housing_units", T.DoubleType()),
        T.StructField("occupied_housing_units", T.DoubleType()),
    ]
)

PARCEL_LINEAGE_SCHEMA = T.StructType(
    [
        T.StructField("parcel_id", T.LongType()),
        T.StructField("parent_parcel_id", T.LongType()),
        T.StructField("change_type", T.StringType()),
        T.StructField("effective_date", T.DateType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

WORKBOOK_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

SCHEMAS = {
    "parcel_facts": PARCEL_FACTS_SCHEMA,
    "parcel_dim": PARCEL_DIM_SCHEMA,
    "parcel_fact_updates": PARCEL_FACT_UPDATES_SCHEMA,
    "parcel_lineage": PARCEL_LINEAGE_SCHEMA,
    "workbook_files": WORKBOOK_FILES_SCHEMA,
}

FACT_KEY = ["parcel_dim_id", "ofm_vintage", "estimate_year", "block_geoid"]
FACT_COLUMNS = [f.name for f in PARCEL_FACTS_SCHEMA.fields]
MEASURES = ["total_pop", "housing_units", "occupied_housing_units"]


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder, with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream.

    A folder of Parquet files streams file by file; a single Parquet file is
    read through a one-file glob, because a file stream needs a base folder.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isdir(path) or "://" in path:
        return reader.parquet(path)
    parent = os.path.dirname(path) or "."
    return reader.option("basePath", parent).parquet(path[:-1] + "[" + path[-1] + "]")


class Tables:
    """The input tables of one folder, read lazily with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
