"""Readers for the car-sharing tables and their declared schemas.

Every reader is a lazy Parquet scan, so Catalyst prunes columns and pushes
filters into the scan.  Paths always come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The nine breakdown types, as stored in the probability struct of predictions.
BREAKDOWN_CLASSES = [
    "battery_fault", "brake_wear", "cooling_leak", "engine_knock", "gearbox_slip",
    "ignition_miss", "sensor_error", "steering_pull", "suspension_noise",
]

CAR_COLUMNS = ["car_id", "model", "car_type", "fuel_type", "car_rating",
               "year_to_start", "year_to_work", "riders"]
TARGETS = ["target_reg", "target_class"]

RIDES_SCHEMA = T.StructType([
    T.StructField("ride_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("car_id", T.StringType()),
    T.StructField("ride_date", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ride_duration", T.DoubleType()),
    T.StructField("ride_cost", T.DoubleType()),
    T.StructField("speed_avg", T.DoubleType()),
    T.StructField("speed_max", T.DoubleType()),
    T.StructField("stop_times", T.IntegerType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("refueling", T.IntegerType()),
    T.StructField("user_ride_quality", T.DoubleType()),
    T.StructField("deviation_normal", T.DoubleType()),
])

RIDE_NUMERIC = ["rating", "ride_duration", "ride_cost", "speed_avg", "speed_max",
                "stop_times", "distance", "refueling", "user_ride_quality",
                "deviation_normal"]

CAR_TEST_SCHEMA = T.StructType([
    T.StructField("car_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("car_type", T.StringType()),
    T.StructField("fuel_type", T.StringType()),
    T.StructField("car_rating", T.DoubleType()),
    T.StructField("year_to_start", T.IntegerType()),
    T.StructField("year_to_work", T.IntegerType()),
    T.StructField("riders", T.LongType()),
])

CAR_TRAIN_SCHEMA = T.StructType([
    *CAR_TEST_SCHEMA.fields,
    T.StructField("target_reg", T.DoubleType()),
    T.StructField("target_class", T.StringType()),
])

DRIVER_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("user_rating", T.DoubleType()),
    T.StructField("user_rides", T.IntegerType()),
    T.StructField("user_time_accident", T.DoubleType()),
    T.StructField("sex", T.IntegerType()),
    T.StructField("first_ride_date", T.StringType()),
])

FIX_SCHEMA = T.StructType([
    T.StructField("car_id", T.StringType()),
    T.StructField("worker_id", T.StringType()),
    T.StructField("fix_date", T.StringType()),
    T.StructField("work_type", T.StringType()),
    T.StructField("destroy_degree", T.DoubleType()),
    T.StructField("work_duration", T.DoubleType()),
])

CAR_DATA_SCHEMAS = {
    "car_train": CAR_TRAIN_SCHEMA,
    "car_test": CAR_TEST_SCHEMA,
    "rides_info": RIDES_SCHEMA,
    "driver_info": DRIVER_SCHEMA,
    "fix_info": FIX_SCHEMA,
}

HOST_COUNTS_SCHEMA = T.StructType([
    T.StructField("shard", T.StringType()),
    T.StructField("url_host", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("hit_count", T.LongType()),
    T.StructField("users", T.ArrayType(T.StringType())),
])

PROBA_TYPE = T.StructType([T.StructField(c, T.DoubleType()) for c in BREAKDOWN_CLASSES])

SUBMITS_SCHEMA = T.StructType([
    T.StructField("run_num", T.IntegerType()),
    T.StructField("model", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("split", T.StringType()),
    T.StructField("car_id", T.StringType()),
    T.StructField("target_reg", T.DoubleType()),
    T.StructField("target_class", T.StringType()),
    T.StructField("proba", PROBA_TYPE),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Scan one stored table; with ``schema`` the declared types are enforced."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rides_info", RIDES_SCHEMA)


def read_submits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_submits", SUBMITS_SCHEMA)


def training_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``car_train`` rows: exported copies of a car count once."""
    return read_table(spark, data_dir, "car_train").dropDuplicates()


def test_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_test").dropDuplicates()


def all_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union of both car tables on their shared columns, exact repeats once."""
    train = read_table(spark, data_dir, "car_train").select(*CAR_COLUMNS)
    test = read_table(spark, data_dir, "car_test").select(*CAR_COLUMNS)
    return train.unionByName(test).dropDuplicates()


def car_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """``car_id`` with its training targets, one row per distinct training car."""
    return (read_table(spark, data_dir, "car_train")
            .select("car_id", "target_reg", "target_class").dropDuplicates())


def proba_array(col: str = "proba") -> F.Column:
    """The probability struct as an array in class order."""
    return F.array(*[F.col(f"{col}.{c}") for c in BREAKDOWN_CLASSES])


def classes_array() -> F.Column:
    return F.array(*[F.lit(c) for c in BREAKDOWN_CLASSES])
