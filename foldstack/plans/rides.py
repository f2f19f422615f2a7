"""Jobs over rides, drivers and repairs: date cleaning, validation, enrichment,
imputation and per-car repair summaries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldstack.functions.dates import (normalize_date_text, plausible_date, repair_date)
from foldstack.operators.aggregate import top_by_count
from foldstack.operators.common import attach_one_row, busy_keys, salted_join
from foldstack.session import stored, work_path
from foldstack.sources.tables import RIDES_SCHEMA, all_cars, read_rides, read_table

RIDE_OUTPUT = ["ride_id", "user_id", "car_id", "ride_date", "model", "car_type", "fuel_type", "age",
               "sex", "user_rating", "user_rides", "user_time_accident", "rating", "ride_duration",
               "ride_cost", "speed_avg", "speed_max", "stop_times", "distance", "refueling",
               "user_ride_quality", "deviation_normal"]


# ------------------------------------------------------------------ dates

def date_text_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw date texts of the three date columns, normalised and repaired."""
    sources = [("rides_info", "ride_date"), ("driver_info", "first_ride_date"), ("fix_info", "fix_date")]
    parts = [read_table(spark, data_dir, t).select(F.lit(c).alias("source"), F.col(c).alias("raw_text"))
             for t, c in sources]
    texts = parts[0].unionByName(parts[1]).unionByName(parts[2]) \
        .where(F.col("raw_text").isNotNull()).distinct()
    return texts.select("source", "raw_text", normalize_date_text("raw_text").alias("norm_text"),
                        repair_date("raw_text").alias("repaired"))


def ride_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    rides = read_rides(spark, data_dir).dropDuplicates().select("ride_id", "ride_date").dropDuplicates(["ride_id"])
    day = repair_date("ride_date")
    return rides.select("ride_id", day.alias("ride_day")).select(
        "ride_id", "ride_day", F.year("ride_day").alias("year"), F.month("ride_day").alias("month"),
        F.dayofmonth("ride_day").alias("day"), F.weekday("ride_day").alias("weekday"))


def validate_rides(rides: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct rides into (typed rides with ride_day, quarantined rides with a reason)."""
    distinct = rides.dropDuplicates()
    ok = plausible_date("ride_date")
    good = distinct.where(ok).withColumn("ride_day", repair_date("ride_date"))
    bad = distinct.where(~ok).withColumn("reason", F.lit("bad_date"))
    return good, bad


def ride_load_validate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load rides with the declared schema, drop exact repeats, quarantine bad dates.

    Writes ``{out_dir}/rides`` (typed) and ``{out_dir}/quarantine`` -- by
    default a fresh folder under the shared checkpoint root -- and returns the
    typed table read back.
    """
    out_dir = out_dir or work_path(spark, "ride_load_validate")
    rides = read_table(spark, data_dir, "rides_info", RIDES_SCHEMA)
    good, bad = validate_rides(rides)
    good.write.mode("overwrite").parquet(f"{out_dir}/rides")
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/rides")


# ------------------------------------------------------------ enrichment

def attach_cars(rides: DataFrame, cars: DataFrame) -> DataFrame:
    """Distinct rides with the attributes of their cars.

    Copies of a ride share its car, so rides dealt by car are ready both for finding
    copies and for the join: whole rides are shuffled once, however many cars there are.
    """
    return rides.repartition("car_id").dropDuplicates().join(cars, "car_id", "left")


def enrich_rides(rides: DataFrame, cars: DataFrame, drivers: DataFrame, salts: int = 1) -> DataFrame:
    """Attach car and driver attributes, clean dates, fill accident time and impute.

    ``user_ride_quality`` nulls take the first available group mean over
    (user, model), (user, car_type), (user).  ``speed_max`` nulls take the
    larger of speed_avg x the cascaded mean speed_max/speed_avg ratio and the
    cascaded mean speed_max.  Means use the original values only.

    Distinct rides with their attributes are stored once, as both the means and
    the filled rides are made from them.  Means are sums at (user, model,
    car_type) grain -- partial aggregation collapses a hot driver's rides early --
    added up to the three levels.  Only rides that miss a value are joined to
    them, on the combined key, so a driver holding a tenth of all rides is spread
    over the models they drove.

    Where that isn't enough, ``salts`` divides the rides of each driver who holds
    more than a part in ``salts`` of them into so many parts, which both joins on
    the driver deal to tasks of their own.  The number of parts changes no value.
    """
    if salts < 1:
        raise ValueError("salts must be at least 1")
    spread = F.xxhash64("ride_id")
    busy = stored(busy_keys(rides, "user_id", salts), "busy-drivers") if salts > 1 else None
    car_attrs = cars.select("car_id", "model", "car_type", "fuel_type")
    driver_attrs = drivers.where(F.col("user_id").isNotNull()).select("user_id", "age", "sex", "user_rating", "user_rides",
                                  "user_time_accident", F.lit(True).alias("_known_driver"))
    base = attach_cars(rides, car_attrs).withColumn("ride_date", normalize_date_text("ride_date"))
    base = (salted_join(base, driver_attrs, ["user_id"], busy, spread)
            .withColumn("user_time_accident",
                        F.when(F.col("_known_driver") & F.col("user_time_accident").isNull(), F.lit(-1.0))
                        .otherwise(F.col("user_time_accident"))))
    base = stored(base.select(*RIDE_OUTPUT), "attached-rides")
    ratio_ok = F.col("speed_max").isNotNull() & F.col("speed_avg").isNotNull() & (F.col("speed_avg") != 0)
    ratio = F.when(ratio_ok, F.col("speed_max") / F.col("speed_avg"))
    grain = ["user_id", "model", "car_type"]
    measures = {"q": F.col("user_ride_quality"), "r": ratio, "m": F.col("speed_max")}
    sums = base.groupBy(*grain).agg(
        *[F.sum(x).alias(f"{m}_s") for m, x in measures.items()],
        *[F.count(x).alias(f"{m}_n") for m, x in measures.items()])

    def fill(measure):
        """The mean over the first level that has one; a null key forms no group."""
        levels = []
        for keys in (["user_id", "model"], ["user_id", "car_type"], ["user_id"]):
            group = Window.partitionBy(*keys)
            mean = F.sum(f"{measure}_s").over(group) / F.sum(f"{measure}_n").over(group)
            levels.append(F.when(reduce(Column.__and__, [F.col(k).isNotNull() for k in keys]), mean))
        return F.coalesce(*levels).alias(f"_{measure}_fill")

    # A driver has no more of these rows than there are models and car types.
    combos = sums.repartition("user_id").select(*grain, *[fill(m) for m in measures])
    missing = F.col("user_ride_quality").isNull() | F.col("speed_max").isNull()
    joined = salted_join(base.where(missing), combos, grain, busy, spread)
    filled_speed = F.greatest(F.col("speed_avg") * F.col("_r_fill"), F.col("_m_fill"))
    return base.where(~missing).unionByName(joined.select(*[
        F.coalesce(F.col("user_ride_quality"), F.col("_q_fill")).alias(c) if c == "user_ride_quality"
        else F.coalesce(F.col("speed_max"), filled_speed).alias(c) if c == "speed_max"
        else F.col(c)
        for c in RIDE_OUTPUT]))


def ride_enrichment(spark: SparkSession, data_dir: str, salts: int = 1) -> DataFrame:
    """The enriched ride table, written to the shared folder and read back."""
    return stored(enrich_rides(read_rides(spark, data_dir), all_cars(spark, data_dir),
                               read_table(spark, data_dir, "driver_info"), salts), "enriched-rides")


# Parts that the rides of a very busy driver are dealt to.
BUSY_DRIVER_SALTS = 16


def ride_enrichment_salted(spark: SparkSession, data_dir: str, salts: int = BUSY_DRIVER_SALTS) -> DataFrame:
    """The enriched ride table for drivers who hold a large share of all rides."""
    return ride_enrichment(spark, data_dir, salts)


# ------------------------------------------------------------ repairs

def car_fix_summary_frame(fixes: DataFrame) -> DataFrame:
    """Distinct workers, distinct work types, most frequent type and record count per car."""
    distinct = fixes.dropDuplicates()
    counts = distinct.groupBy("car_id").agg(
        F.count_distinct("worker_id").alias("nunique_worker_id"),
        F.count_distinct("work_type").alias("nunique_work_type"),
        F.count(F.lit(1)).alias("total_count"))
    mode = top_by_count(distinct, ["car_id"], "work_type").select(
        "car_id", F.col("work_type").alias("mode_work_type"))
    return counts.join(mode, "car_id", "left").select(
        "car_id", "nunique_worker_id", "nunique_work_type", "mode_work_type", "total_count")


def car_fix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return car_fix_summary_frame(read_table(spark, data_dir, "fix_info"))


def work_type_pivot_long(fixes: DataFrame) -> DataFrame:
    """Per (car, work type): count and min/max/mean of damage and duration, 0 when absent."""
    distinct = fixes.dropDuplicates()
    stats = distinct.groupBy("car_id", "work_type").agg(
        F.count(F.lit(1)).alias("fix_count"),
        F.min("destroy_degree").alias("destroy_degree_min"),
        F.max("destroy_degree").alias("destroy_degree_max"),
        F.avg("destroy_degree").alias("destroy_degree_mean"),
        F.min("work_duration").alias("work_duration_min"),
        F.max("work_duration").alias("work_duration_max"),
        F.avg("work_duration").alias("work_duration_mean"))
    # One row of work types (bounded by the category count) dealt to every car.
    types = distinct.where(F.col("work_type").isNotNull()).groupBy().agg(
        F.collect_set("work_type").alias("_types"))
    cars = distinct.select("car_id").distinct()
    grid = attach_one_row(cars, types).select("car_id", F.explode("_types").alias("work_type"))
    measures = ["destroy_degree_min", "destroy_degree_max", "destroy_degree_mean",
                "work_duration_min", "work_duration_max", "work_duration_mean"]
    return grid.join(stats, ["car_id", "work_type"], "left").select(
        "car_id", "work_type", F.coalesce("fix_count", F.lit(0)).cast("long").alias("fix_count"),
        *[F.coalesce(m, F.lit(0.0)).cast("double").alias(m) for m in measures])


def car_work_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return work_type_pivot_long(read_table(spark, data_dir, "fix_info"))


def driver_ride_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """min, sum, count and mean of ride cost per driver.

    A plain grouped aggregation: Spark's map-side partial aggregation reduces
    a hot driver to one partial row per input partition before the shuffle,
    so the skew never reaches a single task.
    """
    rides = read_rides(spark, data_dir)
    return rides.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rides"), F.min("ride_cost").alias("min_cost"),
        F.sum("ride_cost").alias("sum_cost"), F.avg("ride_cost").alias("mean_cost"))



def ride_sample(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 127) -> DataFrame:
    """A reproducible uniform sample of n rides (repeats are separate rows)."""
    from foldstack.operators.split import sample_rows
    return sample_rows(read_rides(spark, data_dir), n, seed)
