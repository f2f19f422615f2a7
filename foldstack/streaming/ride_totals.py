"""Running per-car ride totals over an unbounded stream of ride files.

The stream deduplicates on ``ride_id`` (state kept by the checkpointed state
store, so a ride seen in an earlier batch or before a restart is not counted
again), aggregates per car in ``update`` mode, and appends each micro-batch's
changed car rows to a Parquet folder keyed by batch id.  The current totals
are the latest row of each car.  A micro-batch that is replayed after a
failure rewrites only its own ``batch_id`` partition, so the folder is
exactly-once; on restart the query resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldstack.functions.dates import normalize_date_text, plausible_date


def car_totals_stream(rides: DataFrame) -> DataFrame:
    """Streaming aggregation: rides, distance, cost, top speed and last date per car."""
    day = F.when(plausible_date("ride_date"), normalize_date_text("ride_date"))
    return (rides.dropDuplicates(["ride_id"])
            .groupBy("car_id")
            .agg(F.count(F.lit(1)).alias("rides"),
                 F.sum("distance").alias("total_distance"),
                 F.sum("ride_cost").alias("total_cost"),
                 F.max("speed_max").alias("max_speed"),
                 F.max(day).alias("last_ride_date")))


def _batch_writer(out_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(out_path))
    return write


def run_car_totals(spark: SparkSession, source_path: str, schema: T.StructType, checkpoint: str,
                   out_path: str, max_files_per_trigger: int | None = None):
    """Process every ride file available now, then stop; resumable from ``checkpoint``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rides = reader.parquet(source_path)
    query = (car_totals_stream(rides).writeStream
             .outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_batch_writer(out_path))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query


def current_totals(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest totals row of every car from the appended batch folder."""
    rows = spark.read.parquet(out_path)
    values = F.struct("rides", "total_distance", "total_cost", "max_speed", "last_ride_date")
    latest = rows.groupBy("car_id").agg(F.max_by(values, F.col("batch_id")).alias("_v"))
    return latest.select("car_id", F.col("_v.rides").cast("long").alias("rides"), "_v.total_distance",
                         "_v.total_cost", "_v.max_speed", "_v.last_ride_date")


def ride_stream_car_totals(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the ride files of ``data_dir`` through the totals job and return the totals.

    Rerunning with the same ``work_dir`` resumes from its checkpoint: files
    already processed are skipped and no ride is counted twice.
    """
    from foldstack.session import work_path
    from foldstack.sources.tables import RIDES_SCHEMA
    work_dir = work_dir or work_path(spark, "ride_stream")
    run_car_totals(spark, f"{data_dir.rstrip('/')}/rides_info*.parquet", RIDES_SCHEMA,
                   f"{work_dir}/checkpoint", f"{work_dir}/totals")
    return current_totals(spark, f"{work_dir}/totals")
