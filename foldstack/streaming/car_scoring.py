"""Breakdown times for cars as they arrive, from a model that was fitted and stored once.

What a car's value depends on is the car itself and its own rides, drivers and repairs,
never which other cars arrive.  The model is stored with its fitted preparation; a record
written last names the folder and the error on held-out cars.  A restarted job finds the
record and goes on with the same model from the stream's checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstack.functions.columns import clip_negative
from foldstack.operators.learners import TREE_BINS, regression_pipeline
from foldstack.operators.split import stratified_folds
from foldstack.operators.validate import oof_predict, overall_rmse
from foldstack.session import stored, stored_for_fits, work_path
from foldstack.sources.tables import (CAR_TEST_SCHEMA, RIDE_NUMERIC, read_rides, read_table, table_path,
                                      training_cars)

CATEGORIES = ["model", "car_type", "fuel_type"]
ATTRIBUTES = ["car_rating", "year_to_start", "year_to_work", "riders"]
# Stands for a missing number; below all real ones, so that a tree can part it from them.
MISSING = -1e9
SEED = 127
RECORD = "folder string, held_out_rmse double"


def record_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per car with rides or repairs, made from that car's records alone."""
    rides = read_rides(spark, data_dir).dropDuplicates(["ride_id"])
    by_ride = rides.groupBy("car_id").agg(F.count(F.lit(1)).alias("rides"), *[
        how(c).alias(f"{c}_{name}") for c in RIDE_NUMERIC
        for name, how in (("mean", F.avg), ("min", F.min), ("max", F.max), ("std", F.stddev_samp))])
    drivers = read_table(spark, data_dir, "driver_info")
    # A driver counts once for a car, so the join sees pairs, not rides.
    by_driver = (rides.select("car_id", "user_id").distinct().join(drivers, "user_id").groupBy("car_id")
                 .agg(F.count(F.lit(1)).alias("drivers"),
                      *[F.avg(c).alias(f"{c}_mean") for c in ("age", "user_rating", "user_rides", "user_time_accident")]))
    fixes = read_table(spark, data_dir, "fix_info").dropDuplicates()
    by_fix = fixes.groupBy("car_id").agg(
        F.count(F.lit(1)).alias("fixes"), F.avg("destroy_degree").alias("destroy_degree_mean"),
        F.max("destroy_degree").alias("destroy_degree_max"), F.sum("work_duration").alias("work_duration_sum"))
    return by_ride.join(by_driver, "car_id", "full").join(by_fix, "car_id", "full")


def with_features(cars: DataFrame, records: DataFrame) -> DataFrame:
    """``cars`` with all inputs of the model; missing numbers get a value of their own."""
    numeric = numeric_inputs(records)
    kept = [c for c in cars.columns if c not in numeric]
    return cars.join(records, "car_id", "left").select(
        *kept, *[F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(c) for c in numeric])


def numeric_inputs(records: DataFrame) -> list[str]:
    return ATTRIBUTES + [c for c in records.columns if c != "car_id"]


def fit_and_store(train: DataFrame, records: DataFrame, model_dir: str, learner: str = "forest",
                  k: int = 5) -> PipelineModel:
    """Fit on all training cars, store model and record under ``model_dir``, return the model.

    The recorded RMSE is that of ``k`` models on the cars that they did not see; it is
    null if there are too few cars to hold any out.
    """
    spark = train.sparkSession
    rows = with_features(train.withColumnRenamed("target_reg", "label"), records)
    n_rows, *sizes = train.agg(F.count(F.lit(1)), *[F.count_distinct(c) for c in CATEGORIES]).first()
    rows = stored_for_fits(stratified_folds(rows, "car_id", "target_class", k, SEED))

    def make():
        return regression_pipeline(learner, numeric_inputs(records), CATEGORIES,
                                   maxBins=max(TREE_BINS, 2 + max(sizes)))

    model, rmse = make().fit(rows), None
    if n_rows > k:
        held, _, _ = oof_predict(rows, None, make, k)
        rmse = overall_rmse(held.withColumn("prediction", clip_negative("prediction")), rows)
    folder = f"model-{uuid.uuid4().hex}"
    model.save(f"{model_dir}/{folder}")
    spark.createDataFrame([(folder, rmse)], RECORD).coalesce(1).write.mode("append").parquet(f"{model_dir}/record")
    return model


def load_stored(spark: SparkSession, model_dir: str) -> PipelineModel | None:
    """The model that the record under ``model_dir`` names, if there is one."""
    try:
        record = spark.read.schema(RECORD).parquet(f"{model_dir}/record").orderBy("folder").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return PipelineModel.load(f"{model_dir}/{record.folder}") if record else None


def score_cars(model: PipelineModel, cars: DataFrame, records: DataFrame) -> DataFrame:
    return model.transform(with_features(cars, records)).select(
        "car_id", clip_negative("prediction").alias("target_reg"))


def run_scoring(spark: SparkSession, cars_path: str, model: PipelineModel, records: DataFrame, checkpoint: str,
                out_path: str, max_files_per_trigger: int | None = None) -> None:
    """Score every car file available now, then stop; resumable from ``checkpoint``.

    A batch that is repeated after a failure replaces its own rows only.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (score_cars(model, batch, records).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(out_path))

    reader = spark.readStream.schema(CAR_TEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(cars_path).writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(write).trigger(availableNow=True).start())
    query.awaitTermination()


def stored_model_scoring(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Breakdown time of every test car, read as a stream and scored by the stored model.

    Run again with the same ``work_dir``, it takes the model stored there and scores only
    cars in new files.  Predictions are in ``{work_dir}/predictions``.
    """
    work_dir = work_dir or work_path(spark, "car_scoring")
    records = stored(record_features(spark, data_dir), "record-features")
    if load_stored(spark, f"{work_dir}/model") is None:
        fit_and_store(training_cars(spark, data_dir), records, f"{work_dir}/model")
    run_scoring(spark, table_path(data_dir, "car_test*"), load_stored(spark, f"{work_dir}/model"), records,
                f"{work_dir}/checkpoint", f"{work_dir}/predictions")
    return spark.read.parquet(f"{work_dir}/predictions").select("car_id", "target_reg")
