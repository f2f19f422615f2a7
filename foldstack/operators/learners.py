"""Learners and their preparation profiles, all from ``pyspark.ml``.

A learner is named; :func:`regression_pipeline` wraps it in a ``Pipeline``
whose preprocessing (category indexing, imputation, one-hot and scaling for
linear models) is fitted together with the learner -- so cross-validation fits
preprocessing inside each fold, never on held-out rows.

Tree learners take raw indexed categories (raise ``maxBins`` above the usual
``TREE_BINS`` where a column has more categories) and numbers cut into ``TREE_BINS`` steps, so that
a column of many categories does not widen the statistics of every number; linear learners take one-hot categories and standardised numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import (Imputer, OneHotEncoder, QuantileDiscretizer, SQLTransformer,
                                StandardScaler, StringIndexer, VectorAssembler)
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor

SEED = 127
TREE_BINS = 64

# Regressor settings by name.  Three boosted-tree settings, a random forest and
# randomised trees (no bootstrap, a third of the features per split).
REGRESSORS = {
    "gbt": dict(kind="gbt", maxIter=40, maxDepth=4, stepSize=0.15, subsamplingRate=0.8),
    "gbt_a": dict(kind="gbt", maxIter=40, maxDepth=3, stepSize=0.1, subsamplingRate=0.8),
    "gbt_b": dict(kind="gbt", maxIter=40, maxDepth=5, stepSize=0.08, subsamplingRate=0.7),
    "gbt_c": dict(kind="gbt", maxIter=40, maxDepth=2, stepSize=0.2, subsamplingRate=0.9),
    "forest": dict(kind="forest", numTrees=60, maxDepth=8, featureSubsetStrategy="auto"),
    "extra": dict(kind="forest", numTrees=60, maxDepth=10, bootstrap=False,
                  featureSubsetStrategy="onethird"),
    "linear": dict(kind="linear", regParam=0.1, elasticNetParam=0.0, maxIter=100),
}


def make_regressor(name: str, label: str = "label", features: str = "features",
                   prediction: str = "prediction", validation: str | None = None, **overrides):
    spec = dict(REGRESSORS[name])
    spec.update(overrides)
    kind = spec.pop("kind")
    if kind != "linear":
        spec.setdefault("maxBins", TREE_BINS)
    common = dict(labelCol=label, featuresCol=features, predictionCol=prediction)
    if kind == "gbt":
        est = GBTRegressor(seed=SEED, validationTol=0.001, **common, **spec)
        if validation:
            est = est.setValidationIndicatorCol(validation)
        return est
    if kind == "forest":
        return RandomForestRegressor(seed=SEED, **common, **spec)
    if kind == "linear":
        return LinearRegression(**common, **spec)
    raise ValueError(f"unknown learner kind {kind}")


def learner_kind(name: str) -> str:
    return REGRESSORS[name]["kind"]


def prep_stages(numeric: Sequence[str], categorical: Sequence[str], linear: bool,
                 out: str = "features") -> list:
    numeric, categorical = list(numeric), list(categorical)
    idx = [f"{c}__idx" for c in categorical]
    stages: list = []
    if categorical:
        stages.append(StringIndexer(inputCols=categorical, outputCols=idx, handleInvalid="keep",
                                    stringOrderType="alphabetAsc"))
    imputed = [f"{c}__imp" for c in numeric]
    if numeric:
        stages.append(Imputer(inputCols=numeric, outputCols=imputed, strategy="median"))
    if linear:
        oh = [f"{c}__oh" for c in categorical]
        if categorical:
            stages.append(OneHotEncoder(inputCols=idx, outputCols=oh, handleInvalid="keep", dropLast=False))
        stages.append(VectorAssembler(inputCols=imputed + oh, outputCol="_raw", handleInvalid="keep"))
        stages.append(StandardScaler(inputCol="_raw", outputCol=out, withMean=True, withStd=True))
    else:
        steps = [f"{c}__step" for c in numeric]
        if numeric:
            cut = [f"{c}__cut" for c in numeric]
            stages.append(QuantileDiscretizer(inputCols=imputed, outputCols=cut, numBuckets=TREE_BINS,
                                              handleInvalid="keep"))
            # The sum makes plain numbers of the steps, which trees would otherwise take for categories.
            stages.append(SQLTransformer(statement="SELECT *, " + ", ".join(
                f"`{a}` + 0D AS `{b}`" for a, b in zip(cut, steps)) + " FROM __THIS__"))
        stages.append(VectorAssembler(inputCols=steps + idx, outputCol=out, handleInvalid="keep"))
    return stages


def regression_pipeline(name: str, numeric: Sequence[str], categorical: Sequence[str],
                        label: str = "label", prediction: str = "prediction",
                        validation: str | None = None, **overrides) -> Pipeline:
    linear = learner_kind(name) == "linear"
    est = make_regressor(name, label=label, prediction=prediction, validation=validation, **overrides)
    return Pipeline(stages=prep_stages(numeric, categorical, linear) + [est])


def classifier_pipeline(kind: str, numeric: Sequence[str], categorical: Sequence[str],
                        label: str = "label_idx", max_bins: int = TREE_BINS) -> Pipeline:
    """Multiclass classifiers with a probability column: forest or logistic."""
    if kind == "forest":
        est = RandomForestClassifier(labelCol=label, featuresCol="features", numTrees=60, maxDepth=8,
                                     maxBins=max_bins, seed=SEED)
        return Pipeline(stages=prep_stages(numeric, categorical, False) + [est])
    if kind == "logistic":
        est = LogisticRegression(labelCol=label, featuresCol="features", family="multinomial",
                                 regParam=0.05, maxIter=100)
        return Pipeline(stages=prep_stages(numeric, categorical, True) + [est])
    raise ValueError(f"unknown classifier {kind}")
