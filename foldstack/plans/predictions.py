"""Jobs over stored model predictions (``model_submits``).

A stored prediction row is (run_num, model, fold, split, car_id, value...).
``oof`` rows are out-of-fold predictions of training cars; ``test`` rows are
predictions of test cars by each fold model.  A regression "run" is a
(run_num, model) pair; its prediction for a test car is the mean over all of
its fold models' rows for that car.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstack.functions.columns import clip_negative
from foldstack.operators import ensemble, metrics
from foldstack.operators.common import attach_one_row
from foldstack.operators.ranking import rank_over_distinct
from foldstack.session import work_path
from foldstack.sources.tables import (BREAKDOWN_CLASSES, car_targets, proba_array,
                                      read_submits, read_table)

# Regression runs scored by default: (run_num, model).
DEFAULT_REGRESSION_RUNS = [(12, "cb"), (15, "lg"), (17, "xg"), (21, "rf"), (22, "et")]
# Classification run numbers voted on by default.
DEFAULT_CLASSIFICATION_RUNS = [31, 33, 34]


def run_name(run_num: int, model: str) -> str:
    return f"{model}_{run_num}"


def _runs_filter(runs: Sequence[tuple[int, str]]) -> F.Column:
    cond = F.lit(False)
    for num, mdl in runs:
        cond = cond | ((F.col("run_num") == num) & (F.col("model") == mdl))
    return F.col("run_num").isin([r for r, _ in runs]) & cond


def distinct_split(submits: DataFrame, split: str) -> DataFrame:
    return submits.where(F.col("split") == split).dropDuplicates()


def regression_test_predictions(submits: DataFrame,
                                runs: Sequence[tuple[int, str]] = DEFAULT_REGRESSION_RUNS) -> DataFrame:
    """(run, car_id, p): mean of a run's distinct test rows per car, all folds."""
    rows = distinct_split(submits.where(_runs_filter(runs)), "test")
    return (rows.groupBy("run_num", "model", "car_id").agg(F.avg("target_reg").alias("p"))
            .where(F.col("p").isNotNull())
            .withColumn("run", F.concat_ws("_", "model", F.col("run_num").cast("string"))))


def oof_with_truth(spark: SparkSession, data_dir: str, submits: DataFrame) -> DataFrame:
    """Distinct oof rows joined to the training targets (cars not in car_train dropped)."""
    truth = car_targets(spark, data_dir).select(
        "car_id", F.col("target_reg").alias("y"), F.col("target_class").alias("truth"))
    return distinct_split(submits, "oof").join(truth, "car_id", "inner")


def with_summary_fold(df: DataFrame) -> DataFrame:
    """Rows once per their own fold and once more under fold 0 (the whole run)."""
    return df.unionByName(df.withColumn("fold", F.lit(0)))


# ------------------------------------------------------------------ blends

def blend_mean(spark: SparkSession, data_dir: str,
               runs: Sequence[tuple[int, str]] = DEFAULT_REGRESSION_RUNS) -> DataFrame:
    preds = regression_test_predictions(read_submits(spark, data_dir), runs)
    return ensemble.mean_blend(preds, "car_id", "p").select(
        "car_id", F.col("p").alias("target_reg"), "n_runs")


def blend_combination_search(spark: SparkSession, data_dir: str,
                             runs: Sequence[tuple[int, str]] = DEFAULT_REGRESSION_RUNS) -> DataFrame:
    """Out-of-fold RMSE of the mean blend of every combination of runs.

    All combinations are scored on the same cars: those that every run predicted.
    """
    submits = read_submits(spark, data_dir).where(_runs_filter(runs))
    oof = oof_with_truth(spark, data_dir, submits).where(F.col("target_reg").isNotNull() & F.col("y").isNotNull())
    preds = oof.groupBy("car_id", "y", "run_num", "model").agg(F.avg(clip_negative("target_reg")).alias("p")).select(
        "car_id", "y", "p", F.concat_ws("_", "model", F.col("run_num").cast("string")).alias("run"))
    names = [run_name(*run) for run in runs]
    wide = preds.groupBy("car_id", "y").pivot("run", names).agg(F.first("p")).dropna(subset=names)
    return ensemble.score_combinations(wide, names, "y")


def run_oof_rmse(spark: SparkSession, data_dir: str,
                 runs: Sequence[tuple[int, str]] = DEFAULT_REGRESSION_RUNS) -> DataFrame:
    oof = oof_with_truth(spark, data_dir, read_submits(spark, data_dir).where(_runs_filter(runs)))
    oof = oof.where(F.col("target_reg").isNotNull() & F.col("y").isNotNull())
    scores = metrics.regression_scores(oof.withColumnRenamed("target_reg", "p"),
                                       ["run_num", "model"], y="y", p="p")
    return scores.withColumn("run", F.concat_ws("_", "model", F.col("run_num").cast("string")))


def blend_inverse_error(spark: SparkSession, data_dir: str,
                        runs: Sequence[tuple[int, str]] = DEFAULT_REGRESSION_RUNS) -> DataFrame:
    """Blend weights (1/rmse) / sum(1/rmse) from each run's out-of-fold RMSE."""
    weights = ensemble.inverse_error_weights(run_oof_rmse(spark, data_dir, runs).select("run", "rmse"))
    preds = regression_test_predictions(read_submits(spark, data_dir), runs)
    return ensemble.weighted_blend(preds, weights.select("run", "weight"), "car_id", "p") \
        .select("car_id", F.col("p").alias("target_reg"))


def rank_average(spark: SparkSession, data_dir: str,
                 runs: Sequence[tuple[int, str]] = DEFAULT_REGRESSION_RUNS) -> DataFrame:
    preds = regression_test_predictions(read_submits(spark, data_dir), runs)
    return ensemble.rank_average(preds, "car_id", "p", run="run")


def rank_over_distinct_run(spark: SparkSession, data_dir: str,
                           run: tuple[int, str] = (12, "cb")) -> DataFrame:
    preds = regression_test_predictions(read_submits(spark, data_dir), [run])
    return rank_over_distinct(preds, "p", []).select("car_id", "rank_ratio")


def prediction_correlation(spark: SparkSession, data_dir: str,
                           runs: Sequence[tuple[int, str]] = DEFAULT_REGRESSION_RUNS) -> DataFrame:
    names = [run_name(n, m) for n, m in runs]
    preds = regression_test_predictions(read_submits(spark, data_dir), runs)
    wide = ensemble.wide_predictions(preds, "car_id", "p", "run", names)
    return ensemble.pairwise_correlation(wide, names)


def prediction_row_stats(spark: SparkSession, data_dir: str,
                         runs: Sequence[tuple[int, str]] = DEFAULT_REGRESSION_RUNS) -> DataFrame:
    names = [run_name(n, m) for n, m in runs]
    preds = regression_test_predictions(read_submits(spark, data_dir), runs)
    wide = ensemble.wide_predictions(preds, "car_id", "p", "run", names)
    return ensemble.prediction_row_stats(wide, "car_id", names)


def pairwise_prediction_features(spark: SparkSession, data_dir: str,
                                 runs: Sequence[tuple[int, str]] = DEFAULT_REGRESSION_RUNS) -> DataFrame:
    names = [run_name(n, m) for n, m in runs]
    preds = regression_test_predictions(read_submits(spark, data_dir), runs)
    wide = ensemble.wide_predictions(preds, "car_id", "p", "run", names)
    return ensemble.pairwise_features(wide, "car_id", names)


# ------------------------------------------------------------------ votes

def classification_test_rows(submits: DataFrame,
                             run_nums: Sequence[int] = DEFAULT_CLASSIFICATION_RUNS) -> DataFrame:
    return distinct_split(submits.where(F.col("run_num").isin(list(run_nums))), "test")


def hard_vote(spark: SparkSession, data_dir: str,
              run_nums: Sequence[int] = DEFAULT_CLASSIFICATION_RUNS) -> DataFrame:
    votes = classification_test_rows(read_submits(spark, data_dir), run_nums)
    return ensemble.hard_vote(votes, "car_id", "target_class", ["run_num", "model", "fold"])


def soft_vote(spark: SparkSession, data_dir: str,
              run_nums: Sequence[int] = DEFAULT_CLASSIFICATION_RUNS) -> DataFrame:
    """Sum each class probability over the runs' rows and take the best class."""
    rows = classification_test_rows(read_submits(spark, data_dir), run_nums) \
        .where(F.col("proba").isNotNull())
    sums = rows.groupBy("car_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.sum(F.col(f"proba.{c}")).alias(c) for c in BREAKDOWN_CLASSES])
    best = F.aggregate(
        F.filter(F.array(*[F.struct(F.col(c).alias("s"), F.lit(c).alias("l")) for c in BREAKDOWN_CLASSES]),
                 lambda x: x["s"].isNotNull()),
        F.struct(F.lit(None).cast("double").alias("s"), F.lit(None).cast("string").alias("l")),
        lambda acc, x: F.when(acc["s"].isNull() | (x["s"] > acc["s"]), x).otherwise(acc))
    return sums.select("car_id", best["l"].alias("target_class"), best["s"].alias("proba_sum"), "n_rows")


def classification_runs(submits: DataFrame) -> DataFrame:
    """(run_num, model) pairs that store class labels or probabilities."""
    return (submits.where(F.col("proba").isNotNull() | F.col("target_class").isNotNull())
            .select("run_num", "model").distinct())


def score_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    submits = read_submits(spark, data_dir)
    runs = classification_runs(submits)
    oof = oof_with_truth(spark, data_dir, submits.join(runs, ["run_num", "model"], "left_semi"))
    acc = oof.groupBy("run_num", "model").agg(F.avg(F.coalesce(
        (F.col("target_class") == F.col("truth")).cast("double"), F.lit(0.0))).alias("accuracy"))
    return ensemble.share_weights(acc, "accuracy").select("run_num", "model", "accuracy", "weight")


def probability_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_submits(spark, data_dir).where(F.col("proba").isNotNull()).dropDuplicates()
    total = F.aggregate(F.filter(proba_array(), lambda x: x.isNotNull()), F.lit(0.0), lambda a, x: a + x)
    keys = ["run_num", "model", "fold", "split", "car_id"]
    return (rows.select(*keys, total.alias("_tot"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("class"), F.col(f"proba.{c}").alias("v")) for c in BREAKDOWN_CLASSES]))
        .alias("e"))
        .select(*keys, "e.class",
                F.when(F.col("e.v").isNotNull() & (F.col("_tot") != 0),
                       F.col("e.v") / F.col("_tot")).alias("proba_norm")))


def best_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions of each run's single best fold model, as stored.

    Folds are scored on their out-of-fold rows of known training cars: runs with any
    ``target_reg`` by RMSE, others by accuracy.  The lowest fold wins ties; a fold
    without a row to score can't win.
    """
    submits = read_submits(spark, data_dir).drop("proba")
    run = ["run_num", "model"]
    kinds = submits.groupBy(*run).agg((F.count("target_reg") > 0).alias("regression"))
    held = oof_with_truth(spark, data_dir, submits)
    error = F.sqrt(F.avg(F.pow(clip_negative("target_reg") - F.col("y"), 2)))
    right = F.avg(F.coalesce(F.col("target_class") == F.col("truth"), F.lit(False)).cast("double"))
    scores = (held.groupBy(*run, "fold").agg(error.alias("error"), right.alias("right")).join(kinds, run)
              .withColumn("score", F.when(F.col("regression"), F.col("error")).otherwise(F.col("right")))
              .where("score IS NOT NULL"))
    order = F.struct(F.when(F.col("regression"), F.col("score")).otherwise(-F.col("score")), "fold")
    best = scores.groupBy(*run).agg(F.min_by(F.struct("fold", "score"), order).alias("best")).select(*run, "best.*")
    return distinct_split(submits, "test").join(best, [*run, "fold"]).select(
        *run, "car_id", "fold", "score", "target_reg", "target_class")


def fold_bagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each run's fold models on test cars: mean value, most frequent label."""
    rows = distinct_split(read_submits(spark, data_dir), "test")
    return rows.groupBy("run_num", "model", "car_id").agg(
        F.count_distinct("fold").alias("n_folds"),
        F.avg("target_reg").alias("target_reg"),
        F.mode("target_class", True).alias("target_class"))


# ------------------------------------------------------------------ scoring

def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    submits = read_submits(spark, data_dir).where(F.col("target_reg").isNotNull())
    oof = oof_with_truth(spark, data_dir, submits).where(F.col("y").isNotNull())
    scored = metrics.regression_scores(with_summary_fold(oof).withColumnRenamed("target_reg", "p"),
                                       ["run_num", "model", "fold"], y="y", p="p")
    return scored.select("run_num", "model", "fold", "n", "rmse", "mae", "mse", "r2", "msle",
                         "explained_variance")


def _classification_oof(spark: SparkSession, data_dir: str, complete: bool) -> DataFrame:
    submits = read_submits(spark, data_dir).where(F.col("proba").isNotNull())
    oof = oof_with_truth(spark, data_dir, submits).withColumn("scores", proba_array())
    if complete:
        oof = oof.where(F.forall("scores", lambda x: x.isNotNull()))
    return oof


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    oof = _classification_oof(spark, data_dir, complete=False)
    return metrics.label_scores(with_summary_fold(oof), ["run_num", "model", "fold"],
                                truth="truth", pred="target_class") \
        .select("run_num", "model", "fold", "n", "accuracy", "f1_macro", "f1_micro", "f1_weighted")


def roc_auc_ovr(spark: SparkSession, data_dir: str) -> DataFrame:
    oof = _classification_oof(spark, data_dir, complete=True)
    return metrics.ovr_auc(with_summary_fold(oof), ["run_num", "model", "fold"], BREAKDOWN_CLASSES,
                           "truth", "scores") \
        .select("run_num", "model", "fold", "n", "auc_macro", "auc_micro", "auc_weighted")


def auc_mu(spark: SparkSession, data_dir: str) -> DataFrame:
    oof = _classification_oof(spark, data_dir, complete=True)
    return metrics.auc_mu(oof, ["run_num", "model"], BREAKDOWN_CLASSES, "truth", "scores")


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    oof = _classification_oof(spark, data_dir, complete=True)
    return metrics.multiclass_log_loss(oof, ["run_num", "model"], BREAKDOWN_CLASSES, "truth", "scores")


# ------------------------------------------------------------ scan / merge

DEFAULT_SCAN_RUNS = [(12, []), (15, [2]), (17, [])]


def prediction_scan(spark: SparkSession, data_dir: str,
                    runs: Sequence[tuple[int, Sequence[int]]] = DEFAULT_SCAN_RUNS,
                    split: str = "test") -> DataFrame:
    """Distinct stored rows of the listed runs and split, minus each run's excluded folds."""
    submits = read_submits(spark, data_dir)
    if not runs:
        return submits.limit(0)
    keep = F.lit(False)
    for num, excluded in runs:
        cond = F.col("run_num") == num
        if excluded:
            cond = cond & ~F.col("fold").isin(list(excluded))
        keep = keep | cond
    rows = submits.where(F.col("run_num").isin([n for n, _ in runs]) & (F.col("split") == split) & keep)
    return rows.dropDuplicates()


def submission_merge(spark: SparkSession, data_dir: str,
                     runs: Sequence[tuple[int, Sequence[int]]] = DEFAULT_SCAN_RUNS,
                     split: str = "test") -> DataFrame:
    """Mean over kept (run, model, fold) prediction sets, for cars present in all sets."""
    rows = prediction_scan(spark, data_dir, runs, split)
    per_set = rows.groupBy("run_num", "model", "fold", "car_id").agg(F.avg("target_reg").alias("v"))
    n_sets = rows.select("run_num", "model", "fold").distinct().groupBy().agg(
        F.count(F.lit(1)).alias("n_sets"))
    per_car = per_set.groupBy("car_id").agg(F.avg("v").alias("target_reg"),
                                            F.count(F.lit(1)).alias("_k"))
    return (attach_one_row(per_car, n_sets).where(F.col("_k") == F.col("n_sets"))
            .select("car_id", "target_reg", "n_sets"))


def submission_name(runs: Sequence[tuple[int, Sequence[int]]], folds: Sequence[int] = (1, 2, 3, 4, 5)) -> str:
    """File name of a merged submission: each run with the folds it kept."""
    parts = []
    for num, excluded in runs:
        kept = [f for f in folds if f not in set(excluded)]
        parts.append(f"{num}-" + ".".join(str(f) for f in kept))
    return "submission_" + "_".join(parts)


def write_submission(df: DataFrame, out_dir: str, name: str) -> str:
    path = f"{out_dir.rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return path


def merged_submission(spark: SparkSession, data_dir: str,
                      runs: Sequence[tuple[int, Sequence[int]]] = DEFAULT_SCAN_RUNS,
                      out_dir: str | None = None) -> DataFrame:
    """Merge the chosen prediction sets, write the submission under its name, read it back."""
    out_dir = out_dir or work_path(spark, "submissions")
    path = write_submission(submission_merge(spark, data_dir, runs), out_dir, submission_name(runs))
    return spark.read.parquet(path)


# ------------------------------------------------------------ pseudo labels

def pseudo_label_append(spark: SparkSession, data_dir: str, run: tuple[int, str] = (12, "cb")) -> DataFrame:
    """Training cars plus every test car labelled with a run's mean prediction."""
    cols = ["car_id", "model", "car_type", "fuel_type", "car_rating", "year_to_start",
            "year_to_work", "riders"]
    train = read_table(spark, data_dir, "car_train").dropDuplicates().select(
        *cols, "target_reg", F.lit(False).alias("is_pseudo"))
    preds = regression_test_predictions(read_submits(spark, data_dir), [run]).select(
        "car_id", F.col("p").alias("target_reg"))
    test = read_table(spark, data_dir, "car_test").select(*cols).join(preds, "car_id", "left") \
        .withColumn("is_pseudo", F.lit(True))
    return train.unionByName(test)
