"""File jobs: streaming restart, partitioned prediction folders, run-log parsing."""

import os
import tempfile

from pyspark.sql import functions as F
from foldstack.sources.predictions import read_predictions, write_predictions
from foldstack.sources.tables import RIDES_SCHEMA, read_submits
from foldstack.streaming.ride_totals import current_totals, run_car_totals


def _ride(spark, rows):
    base = [(rid, "u1", car, date, 1.0, 10.0, cost, 30.0, smax, 1, dist, 0, 1.0, 0.5)
            for rid, car, date, cost, smax, dist in rows]
    return spark.createDataFrame(base, RIDES_SCHEMA)


def test_stream_totals_survive_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-test-", dir="/tmp")
    src, ck, out = f"{root}/src", f"{root}/ck", f"{root}/out"
    _ride(spark, [("r1", "c1", "2021-3-7", 10.0, 50.0, 2.0), ("r2", "c1", "2021-13-7", 5.0, None, 1.0)]) \
        .write.parquet(f"{src}/b1")
    run_car_totals(spark, f"{src}/*", RIDES_SCHEMA, ck, out)
    # A later batch repeats r1 (counted once) and adds rides after a restart.
    _ride(spark, [("r1", "c1", "2021-3-7", 10.0, 50.0, 2.0), ("r3", "c1", "2021/04/01", 1.0, 70.0, 4.0),
                  ("r4", "c2", "bad", 2.0, None, 3.0)]).write.parquet(f"{src}/b2")
    run_car_totals(spark, f"{src}/*", RIDES_SCHEMA, ck, out)
    got = {r["car_id"]: r for r in current_totals(spark, out).collect()}
    assert got["c1"]["rides"] == 3 and got["c1"]["total_cost"] == 16.0
    assert got["c1"]["total_distance"] == 7.0 and got["c1"]["max_speed"] == 70.0
    assert got["c1"]["last_ride_date"] == "2021-04-01"
    assert got["c2"]["rides"] == 1 and got["c2"]["max_speed"] is None and got["c2"]["last_ride_date"] is None


def test_prediction_folder_rewrites_only_its_run(spark, sf001):
    rows = read_submits(spark, sf001).dropDuplicates()
    path = os.path.join(tempfile.mkdtemp(prefix="sink-test-", dir="/tmp"), "preds")
    write_predictions(rows, path)
    write_predictions(rows, path)
    first = sorted(map(str, read_predictions(spark, path).collect()))
    assert first == sorted(map(str, rows.collect()))
    one_run = rows.where(F.col("run_num") == 12).withColumn("target_reg", F.lit(1.0))
    write_predictions(one_run, path)
    back = read_predictions(spark, path)
    assert back.where(F.col("run_num") == 12).where(F.col("target_reg") != 1.0).count() == 0
    assert back.where(F.col("run_num") != 12).count() == rows.where(F.col("run_num") != 12).count()
