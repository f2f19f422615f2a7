"""Laws of the meta-model and of the stored model, on at least 400 training cars."""

import os

import pytest
from pyspark.sql import functions as F

from foldstack.plans.meta_model import meta_model_submission
from foldstack.session import stored
from foldstack.sources.tables import CAR_TEST_SCHEMA, read_table, training_cars
from foldstack.streaming.car_scoring import (RECORD, fit_and_store, load_stored, record_features, run_scoring,
                                             score_cars)


@pytest.fixture(scope="module")
def cars400(data_root):
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="module")
def spread(spark, cars400):
    n, spread = training_cars(spark, cars400).agg(F.count(F.lit(1)), F.stddev_pop("target_reg")).first()
    assert n >= 400
    return spread


def test_meta_model_scores_every_test_car_and_logs_its_folds(spark, cars400, spread, tmp_path):
    found = meta_model_submission(spark, cars400, trials=3, work_dir=str(tmp_path)).collect()
    cars = [r.car_id for r in read_table(spark, cars400, "car_test").collect()]
    assert sorted(r.car_id for r in found) == sorted(cars)
    assert all(r.target_reg is not None and r.target_reg >= 0 for r in found)
    folds = spark.read.parquet(f"{tmp_path}/fold_predictions")
    assert folds.count() == 5 * len(cars) and folds.select("fold").distinct().count() == 5
    scores = {r.fold: r.mdl_score for r in spark.read.parquet(f"{tmp_path}/run_log").collect()}
    assert sorted(scores) == [0, 1, 2, 3, 4, 5]
    assert scores[0] == pytest.approx(sum(scores[i] for i in range(1, 6)) / 5)
    assert scores[0] < spread


def test_stored_model_scores_arriving_cars_alike(spark, cars400, spread, tmp_path):
    records = stored(record_features(spark, cars400), "record-features")
    folder = f"{tmp_path}/model"
    assert load_stored(spark, folder) is None
    fitted = fit_and_store(training_cars(spark, cars400), records, folder)
    assert spark.read.schema(RECORD).parquet(f"{folder}/record").first().held_out_rmse < spread
    cars = read_table(spark, cars400, "car_test")
    expected = {r.car_id: r.target_reg for r in score_cars(fitted, cars, records).collect()}

    # Made up for the test: a car without records, of a kind that no training car has.
    odd = spark.createDataFrame([("new", "no such model", None, "steam", None, None, None, None)], CAR_TEST_SCHEMA)
    parts = [cars.where(F.crc32("car_id") % 2 == 0), cars.where(F.crc32("car_id") % 2 == 1).unionByName(odd)]
    for part in parts:  # the job stops between the two and takes up its checkpoint again
        part.select(CAR_TEST_SCHEMA.fieldNames()).coalesce(1).write.mode("append").parquet(f"{tmp_path}/arrived")
        run_scoring(spark, f"{tmp_path}/arrived", load_stored(spark, folder), records, f"{tmp_path}/checkpoint",
                    f"{tmp_path}/predictions")
    rows = spark.read.parquet(f"{tmp_path}/predictions").collect()
    found = {r.car_id: r.target_reg for r in rows}
    assert len(rows) == len(found) == len(expected) + 1
    assert found.pop("new") >= 0
    assert found == pytest.approx(expected, rel=1e-9)
