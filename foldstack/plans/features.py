"""The per-car feature table: one model-ready row per car from five tables.

:func:`stored_car_features` keeps finished tables for later jobs.  How one is built:

* rides are deduplicated, cleaned, joined to car and driver attributes and
  imputed (:func:`foldstack.plans.rides.enrich_rides`), then stored, because
  several aggregations read them;
* one aggregation per fact table -- rides never meet repairs, so there is no
  rides x repairs blow-up: a statistic grid of 14 ride measures, driver
  summaries, repair summaries and a work-type pivot;
* the blocks are left-joined to the union of training and test cars (a car
  without rides or repairs keeps nulls), a prior classifier's label is
  attached to test cars while training cars keep their true label, and
  columns that are constant over the training cars are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstack.functions.columns import adjusted_skewness, clean_name
from foldstack.operators.aggregate import STAT_FUNCS, stat_grid
from foldstack.plans.predictions import classification_test_rows
from foldstack.plans.rides import car_fix_summary_frame, enrich_rides
from foldstack.session import checkpoint_root, cut_lineage, stored
from foldstack.sources.tables import (CAR_COLUMNS, all_cars, read_rides, read_submits,
                                      read_table)
from foldstack.sources.table_store import stored_table

RIDE_MEASURES = ["rating", "ride_duration", "ride_cost", "speed_avg", "speed_max", "stop_times",
                 "distance", "refueling", "user_ride_quality", "deviation_normal",
                 "user_rating", "user_rides", "user_time_accident", "age"]
FIX_MEASURES = ["destroy_degree", "work_duration"]


def labelled_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test cars with a ``split`` column; test cars have null targets."""
    train = read_table(spark, data_dir, "car_train").dropDuplicates().select(
        *CAR_COLUMNS, "target_reg", "target_class", F.lit("train").alias("split"))
    test = read_table(spark, data_dir, "car_test").dropDuplicates().select(
        *CAR_COLUMNS, F.lit(None).cast("double").alias("target_reg"),
        F.lit(None).cast("string").alias("target_class"), F.lit("test").alias("split"))
    return train.unionByName(test)


def ride_blocks(enriched: DataFrame, funcs: Sequence[str] = STAT_FUNCS) -> DataFrame:
    """Statistic grid of ride measures plus driver summaries, one row per car."""
    grid = stat_grid(enriched, "car_id", RIDE_MEASURES, funcs)
    drivers = enriched.groupBy("car_id").agg(
        F.count(F.lit(1)).alias("ride_count"),
        F.count_distinct("user_id").alias("nunique_user_id"),
        F.avg("age").alias("mean_age"), F.avg("sex").alias("mean_sex"),
        adjusted_skewness("age").alias("skew_age"))
    return grid.join(drivers, "car_id", "left")


def fix_blocks(fixes: DataFrame, work_types: Sequence[str]) -> DataFrame:
    """Repair summary plus a pivot of counts and damage / duration stats per work type."""
    distinct = fixes.dropDuplicates()
    summary = car_fix_summary_frame(distinct)
    aggs = [F.count(F.lit(1)).alias("count")]
    for m in FIX_MEASURES:
        aggs += [F.min(m).alias(f"{m}_min"), F.max(m).alias(f"{m}_max"), F.avg(m).alias(f"{m}_mean")]
    pivot = distinct.groupBy("car_id").pivot("work_type", list(work_types)).agg(*aggs)
    pivot = pivot.na.fill(0)
    return summary.join(pivot, "car_id", "left")


def prior_labels(submits: DataFrame, run_num: int) -> DataFrame:
    """A stored classifier's label per test car: the most frequent over its fold models."""
    rows = classification_test_rows(submits, [run_num]).where(F.col("target_class").isNotNull())
    counts = rows.groupBy("car_id", "target_class").agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy("car_id").agg(
        F.min(F.struct((-F.col("_n")).alias("a"), F.col("target_class").alias("l")))["l"]
        .alias("prior_class"))


def constant_columns(train_rows: DataFrame, cols: Sequence[str]) -> list[str]:
    """Columns with exactly one distinct non-null value over ``train_rows`` (fit state)."""
    if not cols:
        return []
    checks = train_rows.groupBy().agg(*[
        ((F.count(c) > 0) & (F.min(c) == F.max(c))).alias(c) for c in cols])
    row = checks.first()
    return [c for c in cols if row[c]]


def build_car_features(spark: SparkSession, data_dir: str, prior_run: int | None = 31,
                       funcs: Sequence[str] = STAT_FUNCS, drop_constant: bool = True) -> DataFrame:
    cars = labelled_cars(spark, data_dir)
    enriched = enrich_rides(read_rides(spark, data_dir), all_cars(spark, data_dir),
                            read_table(spark, data_dir, "driver_info"))
    enriched = stored(enriched.select("car_id", "user_id", "sex", *RIDE_MEASURES), "enriched-rides")
    fixes = read_table(spark, data_dir, "fix_info")
    # Pivot values are fitted once: the distinct work types (a category list).
    work_types = sorted(r[0] for r in fixes.select("work_type").where(F.col("work_type").isNotNull())
                        .distinct().collect())
    table = (cars.join(ride_blocks(enriched, funcs), "car_id", "left")
             .join(fix_blocks(fixes, work_types), "car_id", "left"))
    if prior_run is not None:
        prior = prior_labels(read_submits(spark, data_dir), prior_run)
        table = (table.join(prior, "car_id", "left")
                 .withColumn("target_class", F.when(F.col("split") == "train", F.col("target_class"))
                             .otherwise(F.col("prior_class"))).drop("prior_class"))
    renamed = table.toDF(*[clean_name(c, strip_digit_underscores=False) for c in table.columns])
    # Materialise once: the constant-column fit and every later consumer
    # (train / test splits, model fits) read the stored table, not the plan.
    renamed = cut_lineage(renamed)
    if drop_constant:
        protected = {"car_id", "split", "target_reg", "target_class"}
        candidates = [c for c in renamed.columns if c not in protected]
        drop = constant_columns(renamed.where(F.col("split") == "train"), candidates)
        renamed = renamed.drop(*drop)
    return renamed


# Tables that a car's features are made from.
FEATURE_INPUTS = ["car_train", "car_test", "rides_info", "driver_info", "fix_info", "model_submits"]
# To be raised whenever the features are computed differently, so that no older table is reused.
FEATURE_VERSION = 1


def stored_car_features(spark: SparkSession, data_dir: str, store: str | None = None,
                        rebuild: bool = False, prior_run: int | None = 31,
                        funcs: Sequence[str] = STAT_FUNCS, drop_constant: bool = True) -> tuple[DataFrame, bool]:
    """The feature table, and whether it was built by this call.

    A complete table that was stored for the same input rows and settings is
    read instead of computing features again, unless ``rebuild`` is set.
    ``store`` is a folder shared by all executors; without one, tables are kept
    under ``spark.checkpoint.dir``.
    """
    settings = {"version": FEATURE_VERSION, "prior_run": prior_run, "funcs": list(funcs),
                "drop_constant": drop_constant}
    inputs = {name: read_table(spark, data_dir, name) for name in FEATURE_INPUTS}
    return stored_table(
        spark, store or f"{checkpoint_root(spark)}/foldstack/car-features", inputs, settings,
        lambda: build_car_features(spark, data_dir, prior_run, funcs, drop_constant), rebuild)


def car_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship job: the full feature table of training and test cars."""
    return build_car_features(spark, data_dir)
