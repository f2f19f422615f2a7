"""Prediction folders partitioned by model, run and fold.

Writes use dynamic partition overwrite: rewriting a run replaces exactly the
(model, run, fold) partitions present in the new rows and leaves every other
partition untouched, so reruns are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldstack.sources.tables import SUBMITS_SCHEMA

PARTITION_COLUMNS = ["model", "run_num", "fold"]


def write_predictions(df: DataFrame, path: str) -> None:
    # Sorting inside each task keeps one open file per partition value without
    # funnelling a large (model, run, fold) set through a single task.
    (df.sortWithinPartitions(*PARTITION_COLUMNS)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITION_COLUMNS).parquet(path))


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read a prediction folder back with the declared column types and order."""
    return spark.read.schema(SUBMITS_SCHEMA).parquet(path).select(*SUBMITS_SCHEMA.fieldNames())
