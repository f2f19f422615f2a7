"""Reused tables, text files and salted joins on small made-up tables."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from foldstack.operators.common import busy_keys
from foldstack.plans.features import RIDE_MEASURES, stored_car_features
from foldstack.plans.rides import attach_cars, enrich_rides
from foldstack.session import checkpoint_root
from foldstack.sources import csv_files
from foldstack.sources.tables import CAR_DATA_SCHEMAS, all_cars, read_rides, read_table


def _rows(df):
    return sorted(map(str, df.collect()))


def test_model_features_are_stored_once(spark, sf001, tmp_path):
    first, built = stored_car_features(spark, sf001, str(tmp_path), prior_run=None, funcs=("sum",))
    again, rebuilt = stored_car_features(spark, sf001, str(tmp_path), prior_run=None, funcs=("sum",))
    assert built and not rebuilt and _rows(first) == _rows(again)
    # Rides are stored on the way without the columns that no feature is made from.
    rides = max(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/foldstack/enriched-rides-*"), key=os.path.getmtime)
    assert set(spark.read.parquet(rides).columns) == {"car_id", "user_id", "sex", *RIDE_MEASURES}


# Made-up texts that a careless reader of text files would change.
ODD_TEXTS = ["", " ", " a ", "a,b", 'say "hi"', '"', '""', "line\nbreak", "\r\n", "\r", "\t", "\\", '\\"', "null", "NaN",
             "#x", "é漢字  ", "'", "a\n\n,\"\n", "﻿x", "\x01", None]


def test_csv_round_trip_keeps_every_value(spark, tmp_path):
    rows = [(t, i, v, u) for i, (t, u) in enumerate(zip(ODD_TEXTS, ODD_TEXTS[::-1]))
            for v in (0.1 + 0.2, None, -1e-300, 5e20)]
    df = spark.createDataFrame(rows + rows[:5], "a string, n int, v double, b string").repartition(3)
    csv_files.write_csv(df, str(tmp_path / "t.csv"))
    good, bad = csv_files.read_csv(spark, str(tmp_path / "t.csv"), df.schema)
    assert _rows(good) == _rows(df) and bad.count() == 0


def test_csv_sets_bad_records_aside(spark, tmp_path):
    (tmp_path / "in").mkdir()
    bad = ["x", "x,1,2.0,3", "x,one,2.0", "x,1,two", "x,3000000000,1.0", '"a\nb",1.5,1.0']
    text = "\n".join(["s,n,v", "ok,1,2.5", *bad, ",,", '"last",7,1e3']) + "\n"
    (tmp_path / "in" / "t.csv").write_text(text)
    schema = spark.createDataFrame([], "s string, n int, v double").schema
    loaded = csv_files.import_csv_tables(spark, str(tmp_path / "in"), str(tmp_path / "out"), {"t": schema})["t"]
    assert _rows(loaded) == sorted(map(str, spark.createDataFrame(
        [("ok", 1, 2.5), (None, None, None), ("last", 7, 1000.0)], schema).collect()))
    aside = spark.read.parquet(str(tmp_path / "out/rejected/t.parquet"))
    assert sorted(r[0].strip() for r in aside.collect()) == sorted(bad)


def test_declared_types_match_the_tables(spark, sf001):
    for name, schema in CAR_DATA_SCHEMAS.items():
        assert [(f.name, f.dataType) for f in read_table(spark, sf001, name).schema] == \
            [(f.name, f.dataType) for f in schema]


def test_only_busy_keys_get_parts(spark):
    rows = spark.createDataFrame([("a",)] * 6 + [("b",)] + [(None,)] * 3, "k string")
    assert {r.k: r.parts for r in busy_keys(rows, "k", 4).collect()} == {"a": 4, None: 3}


@pytest.mark.parametrize("salts", [3, 100_000])
def test_salts_change_no_value(spark, sf001, salts):
    rides = read_rides(spark, sf001).where("pmod(xxhash64(user_id), 40) = 1")
    cars, drivers = all_cars(spark, sf001), read_table(spark, sf001, "driver_info")
    if salts > 1000:
        rides, drivers = rides.limit(40), drivers.limit(3)

    def rounded(df):
        return _rows(df.select(*[F.round(c, 9).alias(c) if t == "double" else c for c, t in df.dtypes]))

    plain = rounded(enrich_rides(rides, cars, drivers))
    assert plain and rounded(enrich_rides(rides, cars, drivers, salts)) == plain
    with pytest.raises(ValueError):
        enrich_rides(rides, cars, drivers, 0)


def test_rides_are_shuffled_once_to_attach_cars(spark):
    rides = spark.createDataFrame([("r1", "a"), ("r1", "a"), ("r2", "b"), ("r3", None)], "ride_id string, car_id string")
    cars = spark.createDataFrame([("a", "x")], "car_id string, model string")
    joined = attach_cars(rides, cars.hint("merge"))
    assert _rows(joined.select("ride_id", "model")) == _rows(
        spark.createDataFrame([("r1", "x"), ("r2", None), ("r3", None)], "ride_id string, model string"))
    plan = joined._jdf.queryExecution().sparkPlan().toString(), joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan[0] and plan[1].count("Exchange hashpartitioning") == 2  # rides and cars
