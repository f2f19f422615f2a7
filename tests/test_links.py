"""Links between tables: counts and orphans on made-up rows."""

from foldstack.plans.links import check_links


def test_orphans_and_childless_keys(spark, tmp_path):
    cars = spark.createDataFrame([("a",), ("b",), ("b",), ("c",), (None,)], "car_id string")
    rides = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (3, "A"), (4, "x "), (5, "x "), (6, None)],
                                  "ride int, car_id string")
    tables = {"cars": cars, "rides": rides, "none": rides.limit(0), "nobody": cars.limit(0)}
    links = [("cars", "rides", "car_id"), ("cars", "none", "car_id"), ("nobody", "rides", "car_id"),
             ("nobody", "none", "car_id")]
    found = {tuple(r)[:2]: tuple(r)[3:] for r in check_links(tables, links, str(tmp_path)).collect()}
    # child rows, orphan rows, orphan keys, parent keys, childless keys
    assert found == {("cars", "rides"): (6, 4, 2, 3, 2), ("cars", "none"): (0, 0, 0, 3, 3),
                     ("nobody", "rides"): (6, 6, 3, 0, 0), ("nobody", "none"): (0, 0, 0, 0, 0)}
    orphans = spark.read.parquet(f"{tmp_path}/cars-rides-car_id")
    assert orphans.columns == ["ride", "car_id"]
    assert sorted(r.ride for r in orphans.collect()) == [3, 4, 5, 6]
    assert spark.read.parquet(f"{tmp_path}/cars-none-car_id").count() == 0
