"""Fill missing household counts of parcel estimates with a regression model.

Households track occupied housing units, so a linear model of households on
housing units and population, with the parcel's land use as a one-hot
feature, is trained on every fact row whose three measures are known.
Training is distributed (Spark ML aggregates the normal equations or runs
L-BFGS over partitions), and one pass over the facts predicts and fills.
Imputed values are clipped to the range [0, housing units].
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.expressions import base_year
from tidemark.sources.tables import FACT_COLUMNS


def facts_with_land_use(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Facts with the land use of their snapshot (one snapshot row per key and base year)."""
    snap = dim.select(
        F.col("parcel_dim_id").alias("_dim_id"), F.col("base_year").alias("_by"), "land_use"
    ).dropDuplicates(["_dim_id", "_by"])
    f = facts.withColumn("_base", base_year("estimate_year"))
    j = f.join(snap, (f.parcel_dim_id == snap._dim_id) & (f._base == snap._by), "left")
    return j.select(*FACT_COLUMNS, F.coalesce("land_use", F.lit("unknown")).alias("land_use"))


def household_model(training: DataFrame) -> PipelineModel:
    """Fit households on housing units, population and land use."""
    stages = [
        StringIndexer(inputCol="land_use", outputCol="_lu_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_lu_idx"], outputCols=["_lu_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["housing_units", "total_pop", "_lu_vec"], outputCol="_features",
                        handleInvalid="keep"),
        LinearRegression(featuresCol="_features", labelCol="occupied_housing_units", predictionCol="_pred",
                         regParam=0.0, solver="normal"),
    ]
    return Pipeline(stages=stages).fit(training)


def known_rows(rows: DataFrame) -> DataFrame:
    return rows.where(
        F.col("occupied_housing_units").isNotNull() & F.col("housing_units").isNotNull() & F.col("total_pop").isNotNull()
    )


def household_imputation(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Every fact row, with missing households filled from the model where inputs are known.

    ``imputed`` marks the filled rows; rows lacking housing units or
    population keep a NULL household count.
    """
    rows = facts_with_land_use(facts, dim)
    # Fitting makes several passes (label index, statistics, solve); keep the
    # narrow training projection between them and release it after the fit.
    train = known_rows(rows).select("housing_units", "total_pop", "land_use", "occupied_housing_units")
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = household_model(train)
    finally:
        train.unpersist()
    unknown = F.col("occupied_housing_units").isNull()
    imputed = unknown & F.col("housing_units").isNotNull() & F.col("total_pop").isNotNull()
    clipped = F.least(F.greatest(F.col("_pred"), F.lit(0.0)), F.greatest(F.col("housing_units"), F.lit(0.0)))
    return model.transform(rows).select(
        *[c for c in FACT_COLUMNS if c != "occupied_housing_units"],
        F.when(imputed, clipped).otherwise(F.col("occupied_housing_units")).alias("occupied_housing_units"),
        imputed.alias("imputed"),
    )
