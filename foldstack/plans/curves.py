"""Training-curve jobs over ``fit_history`` (one row per run and step)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldstack.sources.tables import read_table


def early_stopping_summary(history: DataFrame, patience: int = 5) -> DataFrame:
    """Per run: step count, best step and loss, and where patience-based stopping halts.

    The curve is the validation loss, or the training loss for runs that
    logged no validation loss.  A step improves when its loss is below every
    earlier loss of the run; the stop step is the first one ``patience`` steps
    after the latest improvement.  The window is per run, so a task holds one
    run's curve at a time.
    """
    steps = history.dropDuplicates()
    has_valid = steps.groupBy("run_id").agg((F.count("valid_loss") > 0).alias("_has_valid"))
    curve = steps.join(has_valid, "run_id").withColumn(
        "_loss", F.when(F.col("_has_valid"), F.col("valid_loss")).otherwise(F.col("train_loss")))
    w = Window.partitionBy("run_id").orderBy("step")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    prev_min = F.min("_loss").over(before)
    marked = (curve.withColumn("_pos", F.row_number().over(w))
              .withColumn("_improves", F.col("_loss").isNotNull()
                          & (prev_min.isNull() | (F.col("_loss") < prev_min))))
    marked = marked.withColumn("_last_imp", F.max(F.when(F.col("_improves"), F.col("_pos"))).over(upto))
    stop = F.col("_pos") - F.col("_last_imp") == patience
    return marked.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_steps"),
        F.max(F.when(F.col("_improves"), F.col("step"))).cast("int").alias("best_step"),
        F.max_by(F.when(F.col("_improves"), F.col("_loss")), F.when(F.col("_improves"), F.col("step")))
        .alias("best_loss"),
        F.min(F.when(stop, F.col("step"))).cast("int").alias("stop_step"))


def best_iteration(spark: SparkSession, data_dir: str, patience: int = 5) -> DataFrame:
    return early_stopping_summary(read_table(spark, data_dir, "fit_history"), patience)
