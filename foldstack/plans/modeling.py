"""Model training jobs on the per-car feature table: cross-validation, model zoo,
out-of-fold prediction, stacking, holdout blending, pseudo-labelling, search,
feature importance and automatic ensembles.

Jobs share one stored feature table (targets of the cars being scored are never
features); it is built anew only when its inputs or settings changed.  Each job
assigns reproducible stratified folds and then runs ordinary ``pyspark.ml`` fits.
"""

from __future__ import annotations

import json
import random
import time
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstack.functions.columns import clip_negative
from foldstack.operators import ensemble
from foldstack.operators.learners import TREE_BINS, learner_kind, make_regressor, prep_stages, regression_pipeline
from foldstack.operators.ranking import row_positions
from foldstack.operators.split import stratified_folds, stratified_holdout
from foldstack.operators.validate import (fold_mean, fold_rmse, oof_predict, overall_rmse,
                                          run_parallel)
from foldstack.plans.features import stored_car_features
from foldstack.plans.predictions import regression_test_predictions
from foldstack.session import cut_lineage, stored_for_fits, work_path
from foldstack.sources import run_log
from foldstack.sources.tables import read_submits

ID_COLUMNS = {"car_id", "split", "target_reg", "target_class", "label", "fold", "part"}
CATEGORICAL = ["model", "car_type", "fuel_type", "mode_work_type"]
SEED = 127


@dataclass
class ModelData:
    train: DataFrame      # car_id, label, target_class, fold, features...
    test: DataFrame       # car_id, features...
    numeric: list
    categorical: list
    max_bins: int = TREE_BINS  # enough for the column with the most categories


def model_data(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED,
               with_class_feature: bool = False) -> ModelData:
    """Stored feature table split into training (with folds) and test frames, checkpointed."""
    table, _ = stored_car_features(spark, data_dir, prior_run=None,
                                   funcs=("median", "max", "min", "std", "skew", "sum", "mean"))
    cats = [c for c in CATEGORICAL if c in table.columns]
    if with_class_feature:
        cats = cats + ["target_class"]
    types = dict(table.dtypes)
    numeric = [c for c in table.columns if c not in ID_COLUMNS and c not in cats
               and types[c] in ("double", "int", "bigint", "float", "smallint", "tinyint")]
    cast = [F.col(c).cast("double").alias(c) for c in numeric]
    train = table.where(F.col("split") == "train").select(
        "car_id", F.col("target_reg").alias("label"), "target_class", *cats, *cast) \
        .dropDuplicates(["car_id"])
    train = stratified_folds(train, "car_id", "target_class", k, seed)
    test = table.where(F.col("split") == "test").select("car_id", *cats, *cast).dropDuplicates(["car_id"])
    sizes = table.agg(*[F.count_distinct(c) for c in cats]).first()
    return ModelData(stored_for_fits(train), stored_for_fits(test), numeric, cats,
                     max(TREE_BINS, 1 + max(sizes)))


def _pipeline(name: str, data: ModelData, validation: str | None = None, label: str = "label",
              **overrides):
    if learner_kind(name) != "linear":
        overrides = {"maxBins": data.max_bins, **overrides}
    return lambda: regression_pipeline(name, data.numeric, data.categorical, label=label,
                                       validation=validation, **overrides)


def log_rows(scores: DataFrame, run_num: int, mdl: str) -> DataFrame:
    return scores.select(F.lit(run_num).cast("int").alias("num"), F.lit(mdl).alias("mdl"),
                         F.col("fold").cast("int").alias("fold"), F.col("rmse").alias("mdl_score"),
                         F.col("n").cast("long").alias("n"))


# ------------------------------------------------------------ cross-validation

def breakdown_time_cv(spark: SparkSession, data_dir: str, k: int = 5, work_dir: str | None = None) -> DataFrame:
    """Five-fold stratified CV of a boosted regressor with early stopping on each fold.

    Writes each fold's test predictions (partitioned by fold), appends one log
    row per fold plus a fold-0 mean, and writes the fold-mean submission.
    """
    work_dir = work_dir or work_path(spark, "breakdown_time_cv")
    data = model_data(spark, data_dir, k)
    oof, test_preds, _ = oof_predict(data.train, data.test, _pipeline("gbt", data, validation="_is_valid"),
                                     k, early_stopping=True)
    test_preds = cut_lineage(test_preds)
    test_preds.write.mode("overwrite").partitionBy("fold").parquet(f"{work_dir}/fold_predictions")
    scores = fold_rmse(oof, data.train.select("car_id", "label"))
    run_log.append_run_log(log_rows(scores, 1, "gbt"), f"{work_dir}/run_log")
    submission = fold_mean(test_preds, clip=True).select("car_id", F.col("prediction").alias("target_reg"))
    submission.write.mode("overwrite").parquet(f"{work_dir}/submission")
    return spark.read.parquet(f"{work_dir}/submission")


ZOO = ["gbt_a", "gbt_b", "gbt_c", "forest", "extra"]


def breakdown_model_zoo(spark: SparkSession, data_dir: str, k: int = 5,
                        learners: Sequence[str] = tuple(ZOO), work_dir: str | None = None) -> DataFrame:
    """Per-fold RMSE of five regressor families on the same folds, plus fold-0 means."""
    work_dir = work_dir or work_path(spark, "model_zoo")
    data = model_data(spark, data_dir, k)
    out = None
    for name in learners:
        oof, test_preds, _ = oof_predict(data.train, data.test, _pipeline(name, data), k)
        oof = cut_lineage(oof.withColumn("learner", F.lit(name)))
        oof.write.mode("overwrite").parquet(f"{work_dir}/{name}/oof")
        test_preds.write.mode("overwrite").parquet(f"{work_dir}/{name}/test")
        scores = fold_rmse(oof, data.train.select("car_id", "label"))
        run_log.append_run_log(log_rows(scores, 1, name), f"{work_dir}/run_log")
        part = scores.select(F.lit(name).alias("learner"), F.col("fold").cast("int").alias("fold"), "rmse")
        out = part if out is None else out.unionByName(part)
    return cut_lineage(out)


def out_of_fold_predictions(spark: SparkSession, data_dir: str, learner: str = "gbt", k: int = 5) -> DataFrame:
    """Out-of-fold predictions of training cars plus test predictions from a refit on all."""
    data = model_data(spark, data_dir, k)
    oof, _, _ = oof_predict(data.train, None, _pipeline(learner, data), k)
    full = _pipeline(learner, data)().fit(data.train)
    test = full.transform(data.test).select("car_id", F.lit(0).alias("fold"), "prediction")
    return (oof.select("car_id", F.lit("oof").alias("split"), F.col("fold").cast("int"), "prediction")
            .unionByName(test.select("car_id", F.lit("test").alias("split"), F.col("fold").cast("int"),
                                     "prediction")))


# ------------------------------------------------------------------ stacking

@dataclass
class StackedRegressor:
    """Two-level stack: base learners' out-of-fold predictions (+ raw columns) feed
    a meta-regressor.  Everything is fitted in :meth:`fit`; :meth:`predict` only
    applies fitted models.  Without a meta learner, the base predictions are averaged."""
    base: Sequence[str] = ("gbt", "forest", "linear")
    meta: str | None = "linear"
    raw_columns: Sequence[str] = ("car_rating", "year_to_start", "riders")
    k: int = 5

    def fit(self, data: ModelData):
        metas_train, metas_test = [], []
        for name in self.base:
            oof, test_preds, _ = oof_predict(data.train, data.test, _pipeline(name, data), self.k)
            metas_train.append(oof.select("car_id", F.lit(name).alias("base"), "prediction"))
            metas_test.append(fold_mean(test_preds).select("car_id", F.lit(name).alias("base"), "prediction"))
        names = list(self.base)
        raw = [c for c in self.raw_columns if c in data.numeric]
        long_train = metas_train[0]
        for m in metas_train[1:]:
            long_train = long_train.unionByName(m)
        long_test = metas_test[0]
        for m in metas_test[1:]:
            long_test = long_test.unionByName(m)
        meta_train = (ensemble.wide_predictions(long_train, "car_id", "prediction", "base", names)
                      .join(data.train.select("car_id", "label", "fold", "target_class", *raw), "car_id"))
        meta_test = (ensemble.wide_predictions(long_test, "car_id", "prediction", "base", names)
                     .join(data.test.select("car_id", *raw), "car_id"))
        self.meta_train, self.meta_test = stored_for_fits(meta_train), stored_for_fits(meta_test)
        self.meta_inputs = names + raw
        if self.meta:
            def make():
                return regression_pipeline(self.meta, self.meta_inputs, [])
            self.meta_model = make().fit(self.meta_train)
            self.meta_oof, _, _ = oof_predict(self.meta_train, None, make, self.k)
        else:
            self.meta_model = None
            mean = sum(F.col(n) for n in names) / len(names)
            self.meta_oof = self.meta_train.select("car_id", "fold", mean.alias("prediction"))
        return self

    def predict(self) -> DataFrame:
        if self.meta_model is None:
            names = list(self.base)
            p = sum(F.col(n) for n in names) / len(names)
            return self.meta_test.select("car_id", clip_negative(p).alias("target_reg"))
        return self.meta_model.transform(self.meta_test).select(
            "car_id", clip_negative("prediction").alias("target_reg"))


def stacked_breakdown_regressor(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Fit the stack, log its cross-validated error, and write meta-features and submission."""
    work_dir = work_dir or work_path(spark, "stacked_regressor")
    data = model_data(spark, data_dir)
    stack = StackedRegressor().fit(data)
    stack.meta_train.write.mode("overwrite").parquet(f"{work_dir}/meta_features")
    run_log.append_run_log(log_rows(fold_rmse(stack.meta_oof, data.train), 1, "stack"), f"{work_dir}/run_log")
    result = stack.predict()
    result.write.mode("overwrite").parquet(f"{work_dir}/submission")
    return spark.read.parquet(f"{work_dir}/submission")


def multilevel_stack_regressor(spark: SparkSession, data_dir: str,
                               levels: Sequence[Sequence[str]] = (("gbt", "forest", "linear"), ("linear",)),
                               k: int = 5, restacking: bool = True, work_dir: str | None = None) -> DataFrame:
    """Levels of regressors on the out-of-fold predictions of the level below.

    Test inputs of level k come from level k-1 models refitted on all training
    cars.  Each level's prediction tables are checkpointed, and the submission is
    written to ``{work_dir}/submission``.
    """
    work_dir = work_dir or work_path(spark, "multilevel_stack")
    data = model_data(spark, data_dir, k)
    train, test = data.train, data.test
    numeric, cats = list(data.numeric), list(data.categorical)
    for depth, level in enumerate(levels):
        new_train, new_test = train, test
        added = []
        for name in level:
            col = f"l{depth}_{name}"
            make = _pipeline(name, replace(data, numeric=numeric, categorical=cats))
            if depth == len(levels) - 1:  # nothing is trained on the last level's predictions
                oof = train.select("car_id", F.lit(None).cast("double").alias("prediction"))
            else:
                oof, _, _ = oof_predict(train, None, make, k)
            full = make().fit(train)
            tp = full.transform(test).select("car_id", F.col("prediction").alias(col))
            new_train = new_train.join(oof.select("car_id", F.col("prediction").alias(col)), "car_id")
            new_test = new_test.join(tp, "car_id")
            added.append(col)
        keep_train = ["car_id", "label", "fold", "target_class"]
        if restacking:
            train, test = stored_for_fits(new_train), stored_for_fits(new_test)
            numeric = numeric + added
        else:
            train = stored_for_fits(new_train.select(*keep_train, *cats, *added))
            test = stored_for_fits(new_test.select("car_id", *cats, *added))
            numeric = added
        if depth == len(levels) - 1:
            last = added[0]
            test.select("car_id", clip_negative(last).alias("target_reg")).write.parquet(f"{work_dir}/submission")
            return spark.read.parquet(f"{work_dir}/submission")
    raise ValueError("levels must not be empty")


def holdout_blender(spark: SparkSession, data_dir: str, base: Sequence[str] = ("gbt", "forest"),
                    meta: str = "linear") -> DataFrame:
    """Base models fit on an 80% part; the meta-model on their predictions for the 20% part."""
    data = model_data(spark, data_dir)
    parts = stored_for_fits(stratified_holdout(data.train, "car_id", "target_class", 0.2, SEED))
    fit_part, hold_part = parts.where(F.col("part") == "train"), parts.where(F.col("part") == "valid")
    hold_meta, test_meta = hold_part.select("car_id", "label"), data.test.select("car_id")
    for name in base:
        model = _pipeline(name, data)().fit(fit_part)
        hold_meta = hold_meta.join(model.transform(hold_part).select("car_id", F.col("prediction").alias(name)),
                                   "car_id")
        test_meta = test_meta.join(model.transform(data.test).select("car_id", F.col("prediction").alias(name)),
                                   "car_id")
    meta_model = regression_pipeline(meta, list(base), []).fit(stored_for_fits(hold_meta))
    return meta_model.transform(test_meta).select("car_id", clip_negative("prediction").alias("target_reg"))


# ------------------------------------------------------------ pseudo labels

def pseudo_label_training(spark: SparkSession, data_dir: str, rounds: int = 3,
                          start_run: tuple[int, str] = (12, "cb"), learner: str = "gbt",
                          k: int = 5, work_dir: str | None = None) -> DataFrame:
    """Rounds of training where all test cars, labelled by the previous round, join training.

    Pseudo rows are added to every fold's training part but never to a
    held-out fold, so the validation RMSE of each round is on real cars only.
    """
    work_dir = work_dir or work_path(spark, "pseudo_label")
    data = model_data(spark, data_dir, k)
    labels = regression_test_predictions(read_submits(spark, data_dir), [start_run]) \
        .select("car_id", F.col("p").alias("pseudo"))
    outputs = None
    for r in range(1, rounds + 1):
        pseudo = (data.test.join(labels, "car_id", "inner")
                  .withColumn("label", F.col("pseudo")).drop("pseudo")
                  .withColumn("target_class", F.lit(None).cast("string")).withColumn("fold", F.lit(0)))
        combined = stored_for_fits(data.train.unionByName(pseudo.select(*data.train.columns)))
        make = _pipeline(learner, data)
        models = run_parallel(lambda i: make().fit(combined.where(F.col("fold") != i)),
                              list(range(1, k + 1)), k)
        preds, scores = [], []
        for i, model in zip(range(1, k + 1), models):
            preds.append(model.transform(data.test).select("car_id", "prediction"))
            held = data.train.where(F.col("fold") == i)
            scores.append(model.transform(held).select("car_id", "prediction"))
        test_p = preds[0]
        for p in preds[1:]:
            test_p = test_p.unionByName(p)
        oof = scores[0]
        for s in scores[1:]:
            oof = oof.unionByName(s)
        rmse = overall_rmse(oof, data.train)
        round_out = cut_lineage(fold_mean(test_p, clip=True).select(
            F.lit(r).cast("int").alias("round"), "car_id", F.col("prediction").alias("target_reg")))
        round_out.write.mode("overwrite").parquet(f"{work_dir}/round={r}")
        spark.createDataFrame([(r, rmse)], "round int, valid_rmse double") \
            .write.mode("append").parquet(f"{work_dir}/validation")
        labels = round_out.select("car_id", F.col("target_reg").alias("pseudo"))
        outputs = round_out if outputs is None else outputs.unionByName(round_out)
    return outputs


# ------------------------------------------------------------ search

SEARCH_SPACE = {
    "kind": ["gbt", "forest"],
    "maxDepth": (2, 7),
    "gbt.stepSize": (0.03, 0.3),
    "gbt.maxIter": (10, 60),
    "forest.numTrees": (20, 80),
    "subsamplingRate": (0.6, 1.0),
    "minInstancesPerNode": [1, 2, 4],
}


def sample_setting(rng: random.Random) -> dict:
    """Draw one setting: integer, real, categorical and conditional ranges."""
    kind = rng.choice(SEARCH_SPACE["kind"])
    s = {"kind": kind, "maxDepth": rng.randint(*SEARCH_SPACE["maxDepth"]),
         "subsamplingRate": round(rng.uniform(*SEARCH_SPACE["subsamplingRate"]), 4),
         "minInstancesPerNode": rng.choice(SEARCH_SPACE["minInstancesPerNode"])}
    if kind == "gbt":
        s["stepSize"] = round(rng.uniform(*SEARCH_SPACE["gbt.stepSize"]), 4)
        s["maxIter"] = rng.randint(*SEARCH_SPACE["gbt.maxIter"])
    else:
        s["numTrees"] = rng.randint(*SEARCH_SPACE["forest.numTrees"])
    return s


def _setting_params(setting: dict, stage: int) -> tuple[str, dict]:
    """The learner's name and parameters of a setting."""
    params = {k: v for k, v in setting.items() if k != "kind"}
    name = "gbt" if setting["kind"] == "gbt" else "forest"
    if stage == 1:
        # The interim stage trains a quarter of the ensemble.
        if name == "gbt":
            params["maxIter"] = max(2, params["maxIter"] // 4)
        else:
            params["numTrees"] = max(2, params["numTrees"] // 4)
    return name, params


def prepared_parts(parts: DataFrame, data: ModelData) -> tuple[DataFrame, DataFrame]:
    """The fitting and the held-out part with ``features`` for trees, stored for many fits.

    Preparation is fitted on the fitting part alone.
    """
    fit_rows = parts.where(F.col("part") == "train")
    prep = Pipeline(stages=prep_stages(data.numeric, data.categorical, linear=False)).fit(fit_rows)
    rows = cut_lineage(prep.transform(parts).select("car_id", "label", "part", "features"))
    return rows.where(F.col("part") == "train"), rows.where(F.col("part") == "valid")


def regressor_search(spark: SparkSession, data_dir: str, trials: int = 50, seed: int = SEED,
                     warmup: int = 5, workers: int = 8, work_dir: str | None = None) -> DataFrame:
    """Seeded random search scored by holdout RMSE with median pruning, then a refit.

    Stage 1 fits a quarter-size ensemble; a trial whose stage-1 RMSE is worse
    than the median of the earlier trials' stage-1 RMSEs (after ``warmup``
    trials) is pruned; the others are fitted in full and scored.  Features are
    prepared once for all trials.
    """
    from concurrent.futures import ThreadPoolExecutor
    work_dir = work_dir or work_path(spark, "regressor_search")
    data = model_data(spark, data_dir)
    parts = stored_for_fits(stratified_holdout(data.train, "car_id", "target_class", 0.2, seed))
    fit_part, hold_part = prepared_parts(parts, data)
    rng = random.Random(seed)
    settings = [sample_setting(rng) for _ in range(trials)]

    def score(setting, stage):
        name, params = _setting_params(setting, stage)
        model = make_regressor(name, maxBins=data.max_bins, **params).fit(fit_part)
        return overall_rmse(model.transform(hold_part).select("car_id", "prediction"), hold_part)

    with ThreadPoolExecutor(max_workers=workers) as pool:
        interim = list(pool.map(lambda s: score(s, 1), settings))
    pruned = []
    for t in range(trials):
        earlier = sorted(interim[:t])
        if t < warmup or not earlier:
            pruned.append(False)
            continue
        mid = len(earlier) // 2
        median = earlier[mid] if len(earlier) % 2 else (earlier[mid - 1] + earlier[mid]) / 2
        pruned.append(interim[t] > median)
    with ThreadPoolExecutor(max_workers=workers) as pool:
        finals = list(pool.map(lambda ts: None if ts[1] else score(ts[0], 2), zip(settings, pruned)))
    best = min((r, t) for t, r in enumerate(finals) if r is not None)[1]
    rows = [(t + 1, json.dumps(settings[t], sort_keys=True), finals[t], pruned[t], t == best)
            for t in range(trials)]
    table = spark.createDataFrame(rows, "trial int, params string, rmse double, pruned boolean, is_best boolean")
    table.write.mode("overwrite").parquet(f"{work_dir}/trials")
    name, params = _setting_params(settings[best], 2)
    _pipeline(name, data, **params)().fit(data.train).write().overwrite().save(f"{work_dir}/best_model")
    return spark.read.parquet(f"{work_dir}/trials")


# ------------------------------------------------------------ importance

def feature_importance_select(spark: SparkSession, data_dir: str, threshold: float = 0.2,
                              work_dir: str | None = None) -> DataFrame:
    """Random-forest importances per source column, scaled to sum to 100, thresholded.

    The table is stored as ``{work_dir}/importance`` and read back.
    """
    work_dir = work_dir or work_path(spark, "feature_importance")
    data = model_data(spark, data_dir, with_class_feature=True)
    pipe = regression_pipeline("forest", data.numeric, data.categorical, maxBins=data.max_bins)
    model = pipe.fit(data.train)
    imp = model.stages[-1].featureImportances.toArray().tolist()
    names = list(data.numeric) + list(data.categorical)
    total = sum(imp) or 1.0
    rows = [(n, float(v) * 100.0 / total) for n, v in zip(names, imp)]
    table = spark.createDataFrame(rows, "feature string, importance double")
    ranked = row_positions(table.withColumn("_o", -F.col("importance")), ["_o", "feature"], [], out="_p",
                           buckets=1)
    ranked.select("feature", "importance", (F.col("_p") + 1).cast("int").alias("rank"),
                  ((F.col("importance") > threshold) | (F.col("feature") == "target_class"))
                  .alias("kept")).write.parquet(f"{work_dir}/importance")
    return spark.read.parquet(f"{work_dir}/importance")


# ------------------------------------------------------------ auto ensemble

def auto_ensemble(spark: SparkSession, data_dir: str, learners: Sequence[str] = ("gbt", "forest", "linear"),
                  budget_seconds: float = 900.0, k: int = 5, two_levels: bool = True) -> DataFrame:
    """Cross-validate learners on log1p(target) within a time budget, then blend.

    Level one: out-of-fold and fold-mean test predictions per learner, in the
    order listed, until the budget is spent (at least one learner always runs).
    Level two: inverse-RMSE weights from the out-of-fold errors.  Predictions
    are turned back with expm1.  Returns (car_id, split, prediction).
    """
    data = model_data(spark, data_dir, k)
    train = cut_lineage(data.train.withColumn("label", F.log1p(F.greatest("label", F.lit(0.0)))))
    start = time.monotonic()
    oofs, tests = [], []
    for name in learners:
        if oofs and time.monotonic() - start > budget_seconds:
            break
        oof, test_preds, _ = oof_predict(train, data.test, _pipeline(name, data), k)
        oofs.append(oof.withColumn("run", F.lit(name)))
        tests.append(fold_mean(test_preds).withColumn("run", F.lit(name)))
    long_oof, long_test = oofs[0], tests[0]
    for o in oofs[1:]:
        long_oof = long_oof.unionByName(o)
    for t in tests[1:]:
        long_test = long_test.unionByName(t)
    long_oof = cut_lineage(long_oof)
    if two_levels and len(oofs) > 1:
        errors = (long_oof.join(train.select("car_id", "label"), "car_id").groupBy("run")
                  .agg(F.sqrt(F.avg(F.pow(F.col("label") - F.col("prediction"), 2))).alias("rmse")))
        weights = ensemble.inverse_error_weights(errors).select("run", "weight")
        oof_blend = ensemble.weighted_blend(long_oof, weights, "car_id", "prediction")
        test_blend = ensemble.weighted_blend(long_test, weights, "car_id", "prediction")
    else:
        oof_blend = long_oof.groupBy("car_id").agg(F.avg("prediction").alias("prediction"))
        test_blend = long_test.groupBy("car_id").agg(F.avg("prediction").alias("prediction"))
    back = F.expm1("prediction")
    return (oof_blend.select("car_id", F.lit("oof").alias("split"), back.alias("prediction"))
            .unionByName(test_blend.select("car_id", F.lit("test").alias("split"), back.alias("prediction"))))

