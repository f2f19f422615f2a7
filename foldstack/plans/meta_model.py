"""A regressor trained on the stored predictions of earlier runs.

Runs differ in the cars they predicted, so every input may be missing; trees get
missing numbers as a value of their own.  While fitting, a car's true breakdown kind is
an input.  Whenever a car is scored, test car or held out, an earlier classifier's stored
label stands in for it, so held-out errors are those to expect of new cars.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstack.functions.columns import clip_negative
from foldstack.operators.learners import TREE_BINS, regression_pipeline
from foldstack.operators.split import stratified_folds, stratified_holdout
from foldstack.operators.validate import fold_rmse, overall_rmse, run_parallel
from foldstack.plans.modeling import SEED, log_rows, sample_setting
from foldstack.plans.predictions import run_name
from foldstack.session import stored_for_fits, work_path
from foldstack.sources import run_log
from foldstack.sources.tables import read_submits, test_cars, training_cars

RUNS = [(12, "cb"), (15, "lg"), (17, "xg")]
KIND_RUN = (31, "cb")
ATTRIBUTES = ["car_rating", "year_to_start", "year_to_work", "riders"]
CATEGORIES = ["model", "car_type", "fuel_type", "target_class"]
# Stands for a missing number; below all real ones, so that a tree can part it from them.
MISSING = -1e9


@dataclass
class MetaData:
    train: DataFrame  # car_id, label, target_class (true), stored_class, fold, inputs
    test: DataFrame   # car_id, target_class (stored), inputs
    numeric: list
    max_bins: int


def stored_inputs(submits: DataFrame, split: str, runs: Sequence[tuple[int, str]],
                  kind_run: tuple[int, str]) -> DataFrame:
    """Per car: the mean prediction of each run, and the most frequent label of ``kind_run``.

    Of equally frequent labels the first in the alphabet counts.  Repeated rows count once.
    """
    def of(run: tuple[int, str]):
        return (F.col("run_num") == run[0]) & (F.col("model") == run[1])

    rows = submits.drop("proba").where((F.col("split") == split) & reduce(
        lambda a, b: a | b, [of(run) for run in [*runs, kind_run]])).dropDuplicates()
    # Counting labels first leaves a handful of rows for each car.
    labels = rows.groupBy("car_id", "target_class").agg(
        F.count(F.when(of(kind_run), F.col("target_class"))).alias("n"),
        *[F.sum(F.when(of(run), F.col("target_reg"))).alias(f"sum_{run_name(*run)}") for run in runs],
        *[F.count(F.when(of(run), F.col("target_reg"))).alias(f"n_{run_name(*run)}") for run in runs])
    return labels.groupBy("car_id").agg(
        F.min(F.when(F.col("n") > 0, F.struct(-F.col("n"), F.col("target_class").alias("label"))))["label"]
        .alias("stored_class"),
        *[F.try_divide(F.sum(f"sum_{name}"), F.sum(f"n_{name}")).alias(name)
          for name in (run_name(*run) for run in runs)])


def meta_data(spark: SparkSession, data_dir: str, runs: Sequence[tuple[int, str]] = tuple(RUNS),
              kind_run: tuple[int, str] = KIND_RUN, k: int = 5, seed: int = SEED) -> MetaData:
    """Inputs of all cars, those without any stored prediction too."""
    submits = read_submits(spark, data_dir)
    numeric = [run_name(*run) for run in runs] + ATTRIBUTES
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(c) for c in numeric]
    train = training_cars(spark, data_dir).join(stored_inputs(submits, "oof", runs, kind_run), "car_id", "left")
    train = train.select("car_id", F.col("target_reg").alias("label"), "stored_class", *CATEGORIES, *filled)
    test = test_cars(spark, data_dir).join(stored_inputs(submits, "test", runs, kind_run), "car_id", "left")
    test = test.withColumn("target_class", F.col("stored_class")).select("car_id", *CATEGORIES, *filled)
    sizes = train.agg(*[F.count_distinct(c) for c in CATEGORIES]).first()
    train = stored_for_fits(stratified_folds(train, "car_id", "target_class", k, seed))
    return MetaData(train, stored_for_fits(test), numeric, max(TREE_BINS, 2 + max(sizes)))


def as_scored(train: DataFrame) -> DataFrame:
    """Training cars as they look when scored: with the stored label, not the true one."""
    return train.withColumn("target_class", F.col("stored_class"))


def search_setting(data: MetaData, trials: int, seed: int = SEED) -> tuple[dict, float | None]:
    """The best of ``trials`` random settings on a 20% holdout, and its RMSE there.

    The first setting is taken if there are too few cars to hold any out.
    """
    rng = random.Random(seed)
    settings = [sample_setting(rng) for _ in range(trials)]
    parts = stored_for_fits(stratified_holdout(data.train, "car_id", "target_class", 0.2, seed))
    fitted, held = parts.where("part = 'train'"), parts.where("part = 'valid'")
    if fitted.isEmpty() or held.isEmpty():
        return settings[0], None

    def score(setting: dict) -> float:
        found = meta_learner(data, setting)().fit(fitted).transform(as_scored(held))
        return overall_rmse(found.select("car_id", clip_negative("prediction").alias("prediction")), held)

    scores = run_parallel(score, settings, 5)
    best = min(range(trials), key=scores.__getitem__)
    return settings[best], scores[best]


def meta_learner(data: MetaData, setting: dict) -> Callable[[], Pipeline]:
    params = {name: value for name, value in setting.items() if name != "kind"}
    return lambda: regression_pipeline(setting["kind"], data.numeric, CATEGORIES, maxBins=data.max_bins, **params)


def meta_predictions(data: MetaData, setting: dict, k: int = 5) -> tuple[DataFrame, DataFrame]:
    """``car_id, fold, prediction``: held-out training cars, and test cars by every fold's model."""
    folds = list(range(1, k + 1))
    make = meta_learner(data, setting)
    models = run_parallel(lambda i: make().fit(data.train.where(F.col("fold") != i)), folds, k)

    def scored(rows: Callable[[int], DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, [
            model.transform(rows(i)).select("car_id", F.lit(i).alias("fold"), clip_negative("prediction").alias("prediction"))
            for i, model in zip(folds, models)])

    return scored(lambda i: as_scored(data.train.where(F.col("fold") == i))), scored(lambda i: data.test)


def meta_model_submission(spark: SparkSession, data_dir: str, runs: Sequence[tuple[int, str]] = tuple(RUNS),
                          k: int = 5, trials: int = 10, work_dir: str | None = None) -> DataFrame:
    """Breakdown time of every test car: the mean of the fold models, negatives raised to 0 first.

    Writes ``setting``, ``fold_predictions``, ``run_log`` (a row for each fold and their
    mean as fold 0) and ``submission`` under ``work_dir``.
    """
    work_dir = work_dir or work_path(spark, "meta_model")
    data = meta_data(spark, data_dir, runs, k=k)
    setting, rmse = search_setting(data, trials)
    spark.createDataFrame([(json.dumps(setting, sort_keys=True), rmse)], "params string, holdout_rmse double") \
        .write.parquet(f"{work_dir}/setting")
    held, test = meta_predictions(data, setting, k)
    test.write.partitionBy("fold").parquet(f"{work_dir}/fold_predictions")
    run_log.append_run_log(log_rows(fold_rmse(held, data.train), 1, "meta"), f"{work_dir}/run_log")
    (spark.read.parquet(f"{work_dir}/fold_predictions").groupBy("car_id").agg(F.avg("prediction").alias("target_reg"))
     .write.parquet(f"{work_dir}/submission"))
    return spark.read.parquet(f"{work_dir}/submission")
