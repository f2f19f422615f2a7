"""Small cases with known answers, and properties of the distributed operators."""

import math
import random

import pytest
from pyspark.sql import functions as F

from foldstack.functions.columns import (bucketize_right_closed, clean_name, clean_name_expr,
                                         row_stats)
from foldstack.functions.dates import normalize_date_text, repair_date
from foldstack.functions.text import clean_text
from foldstack.operators.aggregate import exact_quantiles, stat_grid, equal_width_histogram
from foldstack.operators.ranking import percentile_rank, rank_over_distinct, row_positions
from foldstack.operators.split import exact_split, sample_rows, stratified_folds, stratified_holdout
from foldstack.plans.features import constant_columns
from foldstack.plans.rides import enrich_rides


def test_stat_grid_known_values(spark):
    rows = [("k", float(x)) for x in (1, 2, 4, 9)] + [("c", 2.0)] * 3 + [("t", 1.0), ("t", 2.0)] \
        + [("n", None), ("n", None)]
    df = spark.createDataFrame(rows, "key string, x double")
    g = {r["key"]: r for r in stat_grid(df, "key", ["x"]).collect()}
    assert g["k"]["key_x_median"] == 3.0
    assert math.isclose(g["k"]["key_x_std"], 3.559026, rel_tol=1e-6)
    assert math.isclose(g["k"]["key_x_skew"], 1.330938, rel_tol=1e-6)
    assert g["k"]["key_x_sum"] == 16.0
    assert g["c"]["key_x_skew"] == 0.0
    assert g["t"]["key_x_skew"] is None
    assert g["n"]["key_x_sum"] == 0.0


def test_stat_grid_treats_large_groups_alike(spark, monkeypatch):
    rows = [(k, float(i * i % 17), None if i % 5 else float(i)) for k, n in (("a", 40), ("b", 7), (None, 9)) for i in range(n)]
    df = spark.createDataFrame(rows, "key string, x double, y double")

    def rounded():
        grid = stat_grid(df, "key", ["x", "y"])
        plan = grid._jdf.queryExecution().executedPlan().toString()
        return {r["key"]: [v if v is None else round(v, 9) for v in r[1:]] for r in grid.collect()}, plan

    small, plan = rounded()
    assert plan.count("Exchange hashpartitioning") == 1  # rows travel once, whatever the number of measures
    monkeypatch.setattr("foldstack.operators.aggregate.TASK_GROUP_ROWS", 8)
    mixed, _ = rounded()
    assert set(small) == {"a", "b", None} and small["a"] == mixed["a"] and small["b"] == mixed["b"]


def test_row_stats_population_std(spark):
    df = spark.createDataFrame([(1.0, 2.0, 4.0, 9.0, None)], "a double, b double, c double, d double, e double")
    r = df.select(*row_stats(["a", "b", "c", "d", "e"])).first()
    assert math.isclose(r["std_row"], 3.082207, rel_tol=1e-6)
    assert math.isclose(r["skew_row"], 1.330938, rel_tol=1e-6)
    assert r["median_row"] == 3.0


def test_percentile_and_distinct_ranks(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 1.0), (3, 2.0), (4, None)], "id int, v double")
    pr = {r["id"]: r["pct_rank"] for r in percentile_rank(df, "v").collect()}
    rd = {r["id"]: r["rank_ratio"] for r in rank_over_distinct(df, "v").collect()}
    assert pr == {1: 0.5, 2: 0.5, 3: 1.0, 4: None}
    assert rd == {1: 0.75, 2: 0.75, 3: 1.5, 4: None}


def test_row_positions_match_sorting_under_any_partitioning(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice("abc"), float(rng.randint(0, 40))) for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, g string, v double")
    expected = {}
    for g in "abc":
        ordered = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2], r[0]))
        expected.update({r[0]: i for i, r in enumerate(ordered)})
    for parts in (1, 7):
        got = row_positions(df.repartition(parts), ["v", "id"], ["g"], out="p").collect()
        assert {r["id"]: r["p"] for r in got} == expected


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([("a", float(x)) for x in (1, 2, 4, 9)] + [("b", 5.0)], "g string, x double")
    q = {r["g"]: r for r in exact_quantiles(df, ["g"], "x", [0.25, 0.5], ["q1", "q2"]).collect()}
    assert (q["a"]["q1"], q["a"]["q2"]) == (1.75, 3.0)
    assert (q["b"]["q1"], q["b"]["q2"]) == (5.0, 5.0)


def test_age_buckets(spark):
    df = spark.createDataFrame([(a,) for a in (18, 19, 25, 26, 65, 66)] + [(None,)], "age int")
    got = [r[0] for r in df.select(bucketize_right_closed("age")).collect()]
    assert got == [0, 1, 1, 2, 5, 6, None]


def test_dates_normalised_and_repaired(spark):
    df = spark.createDataFrame([("2020-2-30",), ("2020-3-7 9:5",), ("n/a",), ("2021/13/1",), ("2021.4.0",)], "s string")
    rows = df.select(normalize_date_text("s").alias("n"), repair_date("s").cast("string").alias("r")).collect()
    assert [(r["n"], r["r"]) for r in rows] == [
        ("2020-02-30", "2020-02-29"), ("2020-03-07", "2020-03-07"), (None, None),
        ("2021-13-01", None), ("2021-04-00", None)]


def test_clean_names():
    assert clean_name("SUM(rides.cost)") == "sum_rides_cost"
    assert clean_name("a_1_2") == "a_12"


def test_clean_name_expr_matches_python(spark):
    names = ["MEAN(rides.rating)", "x_1_2", "A.B"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r[0] for r in df.select(clean_name_expr("n")).collect()] == [clean_name(n) for n in names]


def test_constant_columns(spark):
    df = spark.createDataFrame([(5, 5, None, 5), (5, None, None, 6)], "a int, b int, c int, d int")
    assert constant_columns(df, ["a", "b", "c", "d"]) == ["a", "b"]


def test_clean_text_unicode_space(spark):
    # Made-up sentence with a tab, a no-break space and a thin space.
    df = spark.createDataFrame([("The the\tCAT",), (" a b c ",), (None,)], "t string")
    got = [r[0] for r in df.select(clean_text("t", ["the"])).collect()]
    assert got == ["the cat", "a b c", ""]


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (3.0,), (3.0,)], "v double")
    h = {r["bin"]: r["n"] for r in equal_width_histogram(df, ["v"], 3).collect()}
    assert h == {0: 1, 1: 1, 2: 2}


def test_stratified_folds_balanced_and_stable(spark):
    rows = [(f"c{i}", "abcd"[i % 4] if i % 7 else "e") for i in range(203)]
    df = spark.createDataFrame(rows, "key string, cls string")
    a = {r["key"]: r["fold"] for r in stratified_folds(df, "key", "cls", 5, 11).collect()}
    b = {r["key"]: r["fold"] for r in stratified_folds(df.repartition(5).orderBy(F.rand(1)), "key", "cls", 5, 11).collect()}
    assert a == b and len(a) == len(rows)
    for cls in "abcde":
        counts = [sum(1 for k, c in rows if c == cls and a[k] == f) for f in range(1, 6)]
        assert max(counts) - min(counts) <= 1


def test_holdout_share_per_class(spark):
    rows = [(f"c{i}", "xy"[i % 2]) for i in range(51)]
    df = spark.createDataFrame(rows, "key string, cls string")
    parts = {r["key"]: r["part"] for r in stratified_holdout(df, "key", "cls", 0.2, 5).collect()}
    for cls in "xy":
        n = sum(1 for _, c in rows if c == cls)
        valid = sum(1 for k, c in rows if c == cls and parts[k] == "valid")
        assert abs(valid - 0.2 * n) < 1


def test_exact_split_sizes(spark):
    df = spark.createDataFrame([(i,) for i in range(97)], "id long")
    parts = [r["part"] for r in exact_split(df, "id", [0.8, 0.1, 0.1], ["train", "valid", "test"], 3).collect()]
    assert (parts.count("train"), parts.count("valid"), parts.count("test")) == (77, 9, 11)


def test_sample_is_reproducible_and_whole_rows(spark):
    rows = [(i % 50, float(i)) for i in range(500)] + [(1, 1.0)] * 3
    df = spark.createDataFrame(rows, "k int, v double")
    a = sorted(map(tuple, sample_rows(df, 40, 9).collect()))
    b = sorted(map(tuple, sample_rows(df.repartition(6), 40, 9).collect()))
    assert a == b and len(a) == 40 and set(a) <= set(rows)


def test_ride_quality_cascade(spark):
    # One made-up driver with five rides over four cars.
    rides = spark.createDataFrame(
        [("r1", "u", "c1", "2020-1-1", 10.0, 20.0, 4.0), ("r2", "u", "c1", "2020-1-1", 30.0, None, None),
         ("r3", "u", "c2", "2020-1-1", 5.0, None, None), ("r4", "u", "c3", "2020-1-1", 1.0, 2.0, 10.0),
         ("r5", "u", "c4", "2020-1-1", 1.0, 2.0, None)],
        "ride_id string, user_id string, car_id string, ride_date string, speed_avg double, "
        "speed_max double, user_ride_quality double")
    for c, t in [("rating", "double"), ("ride_duration", "double"), ("ride_cost", "double"),
                 ("stop_times", "int"), ("distance", "double"), ("refueling", "int"),
                 ("deviation_normal", "double")]:
        rides = rides.withColumn(c, F.lit(None).cast(t))
    cars = spark.createDataFrame([("c1", "m1", "t1"), ("c2", "m2", "t1"), ("c3", "m3", "t2"), ("c4", "m4", "t3")],
                                 "car_id string, model string, car_type string").withColumn("fuel_type", F.lit("p"))
    drivers = spark.createDataFrame([("u", 30, 1, 5.0, 10, None)],
                                    "user_id string, age int, sex int, user_rating double, user_rides int, "
                                    "user_time_accident double")
    out = {r["ride_id"]: r for r in enrich_rides(rides, cars, drivers).collect()}
    assert [out[k]["user_ride_quality"] for k in ("r1", "r2", "r3", "r4", "r5")] == [4.0, 4.0, 4.0, 10.0, 7.0]
    assert out["r1"]["user_time_accident"] == -1.0
    # speed_max: c1 group ratio 2.0 -> 60; mean max 20 -> larger is 60.
    assert out["r2"]["speed_max"] == 60.0


@pytest.mark.parametrize("shares", [([0.5, 0.5], ["a", "b"])])
def test_exact_split_two_parts(spark, shares):
    df = spark.createDataFrame([(i,) for i in range(11)], "id long")
    parts = [r["part"] for r in exact_split(df, "id", shares[0], shares[1], 1).collect()]
    assert parts.count("a") == 5 and parts.count("b") == 6


def test_sample_draws_copies_independently(spark):
    from foldstack.operators.split import sample_rows
    pairs = spark.range(2000).selectExpr("explode(array(id, id)) AS id")
    drawn = sample_rows(pairs, 800, 5).groupBy("id").count().groupBy("count").count().collect()
    sizes = {r[0]: r[1] for r in drawn}
    assert sizes[1] + 2 * sizes[2] == 800
    # A fifth of the rows: about 80 complete pairs are expected, not 400.
    assert 40 < sizes[2] < 130


def test_model_features_have_medians_and_sums(spark, sf001):
    from foldstack.plans.modeling import model_data
    numeric = model_data(spark, sf001).numeric
    for measure in ("rating", "ride_duration", "speed_max", "age"):
        assert {f"car_id_{measure}_median", f"car_id_{measure}_sum"} <= set(numeric)
