"""Jobs that read or write files: run logs, prediction folders, image index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstack.functions.columns import clean_name_expr, clip_negative
from foldstack.sources import run_log
from foldstack.sources.predictions import read_predictions, write_predictions
from foldstack.sources.tables import read_submits, read_table
from foldstack.plans.predictions import oof_with_truth
from foldstack.session import work_path


def run_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_log.parse_records(read_table(spark, data_dir, "model_log_lines"))


def run_log_max_num(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_log.max_run_numbers(read_table(spark, data_dir, "model_log_lines"))


def column_name_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature names quoted in run logs, normalised, with name collisions flagged."""
    names = run_log.quoted_names(read_table(spark, data_dir, "model_log_lines"))
    cleaned = names.select("raw_name", clean_name_expr("raw_name").alias("clean_name"))
    dup = cleaned.groupBy("clean_name").agg(F.count(F.lit(1)).alias("_n"))
    return cleaned.join(dup, "clean_name").select("raw_name", "clean_name",
                                                   (F.col("_n") > 1).alias("collision"))


def fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per regression run and fold: RMSE against training targets, then a fold-0 mean row."""
    submits = read_submits(spark, data_dir).where(F.col("target_reg").isNotNull())
    oof = oof_with_truth(spark, data_dir, submits).where(F.col("y").isNotNull())
    err = F.col("y") - clip_negative("target_reg")
    per_fold = oof.groupBy("run_num", "model", "fold").agg(
        F.sqrt(F.avg(err * err)).alias("mdl_score"), F.count(F.lit(1)).alias("n"))
    summary = per_fold.groupBy("run_num", "model").agg(
        F.avg("mdl_score").alias("mdl_score"), F.sum("n").alias("n")).withColumn("fold", F.lit(0))
    rows = per_fold.unionByName(summary)
    return rows.select(F.col("run_num").cast("int").alias("num"), F.col("model").alias("mdl"),
                       F.col("fold").cast("int").alias("fold"), "mdl_score", F.col("n").cast("long").alias("n"))


def run_log_append(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Score stored runs per fold and append the rows (with a fold-0 summary) to a log."""
    log_path = log_path or work_path(spark, "run_log")
    rows = fold_scores(spark, data_dir)
    run_log.append_run_log(rows, log_path)
    return rows


def prediction_sink(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write distinct predictions partitioned by model, run and fold; read the folder back."""
    out_path = out_path or work_path(spark, "predictions")
    rows = read_submits(spark, data_dir).dropDuplicates()
    write_predictions(rows, out_path)
    return read_predictions(spark, out_path)


def image_index(images: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(image rows with split and label, quarantined non-image rows)."""
    is_image = F.lower(F.col("path")).endswith(".jpg")
    split = F.regexp_extract("path", r"/data/scenes/([^/]+)/", 1)
    parent = F.regexp_extract("path", r"/([^/]+)/[^/]+$", 1)
    good = images.where(is_image).select(
        "image_id", "path", split.alias("split"),
        F.when(split.isin("train", "test"), F.lower(parent)).alias("label"))
    bad = images.where(~is_image).select("image_id", "path", F.lit("not_an_image").alias("reason"))
    return good, bad


def labelled_image_index(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    good, bad = image_index(read_table(spark, data_dir, "image_files"))
    quarantine_path = quarantine_path or work_path(spark, "image_quarantine")
    bad.write.mode("overwrite").parquet(quarantine_path)
    return good

