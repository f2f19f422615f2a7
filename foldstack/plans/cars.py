"""Jobs over the car tables: rules, buckets, look-alike matching, encoders, folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldstack.functions.columns import (bucketize_right_closed, lookalike_canonical,
                                         lookalike_pattern)
from foldstack.operators import encode, split
from foldstack.operators.aggregate import exact_quantiles
from foldstack.operators.common import attach_one_row, unpivot_columns
from foldstack.operators.ranking import row_positions
from foldstack.operators.split import stratified_folds as assign_folds
from foldstack.operators.split import stratified_holdout as assign_holdout
from foldstack.sources.tables import all_cars, read_table, training_cars

NUMERIC_CAR_COLUMNS = ["car_rating", "year_to_start", "year_to_work", "riders"]
CATEGORICAL_CAR_COLUMNS = ["model", "car_type", "fuel_type"]

# Models whose well-rated cars the flag rule selects.
FLAG_MODELS = ["Arvo Lumen", "Kestra Vale", "Toveri Kompakt", "Pexo Mini"]
# The model the scoring rule treats specially.
SCORE_MODEL = "Halcyra Sedan"


def car_rule_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """car_id for old business cars or well-rated cars of listed models, else '-1'."""
    cars = all_cars(spark, data_dir)
    cond = (((F.col("year_to_start") < 2015) & (F.col("car_type") == "business"))
            | ((F.col("car_rating") > 3) & F.col("model").isin(FLAG_MODELS)))
    return cars.select("car_id", F.when(F.coalesce(cond, F.lit(False)), F.col("car_id"))
                       .otherwise(F.lit("-1")).alias("result"))


def car_rule_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score by the first matching rule (rounding half to even)."""
    cars = all_cars(spark, data_dir)
    rating = F.col("car_rating")
    is_model = F.col("model") == SCORE_MODEL
    score = (F.when(is_model & (rating > 3), F.lit(0.0))
             .when(is_model & (F.col("fuel_type") == "petrol"), F.lit(1.0))
             .when(is_model, F.lit(None).cast("double"))
             .when(F.col("year_to_start").isin(2015, 2016, 2017) | (rating > 4),
                   F.bround(rating - 4.5, 3) * 10)
             .otherwise(F.lit(3.0)))
    return cars.select("car_id", score.cast("double").alias("score"))


def driver_age_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    drivers = read_table(spark, data_dir, "driver_info")
    return drivers.select("user_id", "age", bucketize_right_closed("age").cast("int").alias("age_bucket"))


def lookalike_model_match(spark: SparkSession, data_dir: str) -> DataFrame:
    cars = all_cars(spark, data_dir)
    return (cars.where(F.col("model").isNotNull()).groupBy("model")
            .agg(F.count_distinct("car_id").alias("n_cars"))
            .select("model", lookalike_canonical("model").alias("canonical"),
                    lookalike_pattern("model").alias("pattern"), "n_cars"))


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    medians = encode.fit_medians(training_cars(spark, data_dir), ["car_rating"])
    test = read_table(spark, data_dir, "car_test").select("car_id", "car_rating")
    return encode.fill_with(test, medians, ["car_rating"]).select("car_id", "car_rating")


def numeric_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    moments = encode.fit_moments(training_cars(spark, data_dir), NUMERIC_CAR_COLUMNS)
    test = read_table(spark, data_dir, "car_test").select("car_id", *NUMERIC_CAR_COLUMNS)
    joined = attach_one_row(test, moments)
    out = ["car_id"]
    for c in NUMERIC_CAR_COLUMNS:
        out += [encode.standard_expr(c).cast("double").alias(f"{c}_std"),
                encode.minmax_expr(c).cast("double").alias(f"{c}_minmax")]
    return joined.select(*out)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    model = encode.fit_one_hot(training_cars(spark, data_dir), CATEGORICAL_CAR_COLUMNS)
    test = read_table(spark, data_dir, "car_test")
    return test.select("car_id", *[model.indicator(c).alias(f"{c}_onehot")
                                   for c in CATEGORICAL_CAR_COLUMNS])


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breakdown classes numbered 0..k-1 in code-point order (a fitted StringIndexer)."""
    labels = training_cars(spark, data_dir).select("target_class").where(F.col("target_class").isNotNull())
    indexer = StringIndexer(inputCol="target_class", outputCol="index",
                            stringOrderType="alphabetAsc").fit(labels)
    ordered = sorted(indexer.labelsArray[0], key=lambda s: [ord(ch) for ch in s])
    schema = T.StructType([T.StructField("label", T.StringType()), T.StructField("index", T.IntegerType())])
    return spark.createDataFrame([(lbl, i) for i, lbl in enumerate(ordered)], schema)


def class_profile_encode(spark: SparkSession, data_dir: str,
                         measures: Sequence[str] = ("car_rating", "year_to_work", "riders")) -> DataFrame:
    """Mean and exact median of measures per (model, class); zeros for empty cells."""
    train = training_cars(spark, data_dir)
    long = unpivot_columns(train, ["model", "target_class"], list(measures), "measure", "_x")
    keys = ["model", "target_class", "measure"]
    means = long.groupBy(*keys).agg(F.avg("_x").alias("mean_value"))
    medians = exact_quantiles(long, keys, "_x", [0.5], ["median_value"])
    # Every model x class cell is part of the output, empty ones as zeros.  The
    # class list is one row whose size is bounded by the number of labels.
    classes = train.groupBy().agg(F.array_sort(F.collect_set("target_class")).alias("_classes"))
    models = train.select("model").distinct()
    grid = (attach_one_row(models, classes)
            .select("model", F.explode("_classes").alias("target_class"))
            .select("model", "target_class",
                    F.explode(F.array(*[F.lit(m) for m in measures])).alias("measure")))
    return (grid.join(means, keys, "left").join(medians, keys, "left")
            .select(*keys, F.coalesce("mean_value", F.lit(0.0)).alias("mean_value"),
                    F.coalesce("median_value", F.lit(0.0)).alias("median_value")))


def anova_feature_select(spark: SparkSession, data_dir: str, top: int = 2) -> DataFrame:
    f = encode.anova_f(training_cars(spark, data_dir), NUMERIC_CAR_COLUMNS, "target_class")
    keyed = f.withColumn("_order", F.when(F.col("f_value").isNull(), F.lit(float("inf")))
                         .otherwise(-F.col("f_value")))
    ranked = row_positions(keyed, ["_order", "feature"], [], out="_pos", buckets=1)
    return ranked.select("feature", "f_value", (F.col("_pos") + 1).cast("int").alias("rank"),
                         (F.col("_pos") + 1 <= top).alias("selected"))


def _distinct_training_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_cars(spark, data_dir).select("car_id", "target_class").dropDuplicates(["car_id"])


def stratified_holdout(spark: SparkSession, data_dir: str, seed: int = 127, share: float = 0.2) -> DataFrame:
    cars = _distinct_training_keys(spark, data_dir)
    return assign_holdout(cars, "car_id", "target_class", share, seed).select("car_id", "part")


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 127) -> DataFrame:
    cars = _distinct_training_keys(spark, data_dir)
    return assign_folds(cars, "car_id", "target_class", k, seed).select("car_id", "fold")


def contiguous_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Training cars cut into k consecutive folds in the order of their keys."""
    cars = read_table(spark, data_dir, "car_train").select("car_id").distinct()
    return split.contiguous_folds(cars, "car_id", k).select("car_id", "position", "fold")


def learner_input_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input for test cars from transforms fitted on training cars."""
    train = training_cars(spark, data_dir)
    test = read_table(spark, data_dir, "car_test")
    return prepare_features(train, test, NUMERIC_CAR_COLUMNS, CATEGORICAL_CAR_COLUMNS) \
        .select("car_id", "features")


def prepare_features(train: DataFrame, apply_to: DataFrame, numeric: Sequence[str],
                     categorical: Sequence[str], out: str = "features") -> DataFrame:
    """Median fill + standard scaling of numbers, 'Unknown' fill + one-hot of categories.

    All statistics are fitted on ``train`` and applied to ``apply_to``; the
    result is ``apply_to`` with an ``array<double>`` feature column.
    """
    numeric, categorical = list(numeric), list(categorical)
    medians = encode.fit_medians(train, numeric)
    filled_train = encode.fill_with(train.select(*numeric, *categorical), medians, numeric)
    filled_train = filled_train.na.fill("Unknown", subset=categorical)
    moments = encode.fit_moments(filled_train, numeric)
    onehot = encode.fit_one_hot(filled_train, categorical)
    target = encode.fill_with(apply_to, medians, numeric).na.fill("Unknown", subset=categorical)
    joined = attach_one_row(target, moments)
    parts = [F.array(encode.standard_expr(c).cast("double")) for c in numeric]
    parts += [F.transform(onehot.indicator(c), lambda x: x.cast("double")) for c in categorical]
    keep = [c for c in apply_to.columns if c != out]
    return joined.select(*keep, F.concat(*parts).alias(out))


def feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of every column of the training car table, from its schema only."""
    schema = read_table(spark, data_dir, "car_train").schema
    rows = []
    for f in schema.fields:
        name = f.name
        if name == "car_id":
            role = "key"
        elif name in ("target_reg", "target_class"):
            role = "target"
        elif isinstance(f.dataType, T.StringType) or name.lower().startswith("mode_"):
            role = "categorical"
        else:
            role = "numeric"
        rows.append((name, role))
    return spark.createDataFrame(rows, "column_name string, role string")


def constant_feature_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns holding exactly one distinct non-null value within each fuel type."""
    train = read_table(spark, data_dir, "car_train")
    test = read_table(spark, data_dir, "car_test")
    shared = [c for c in test.columns if c in train.columns and c not in ("target_reg", "target_class")]
    rows = train.select(*shared).unionByName(test.select(*shared))
    counts = rows.groupBy(F.col("fuel_type").alias("_group")).agg(
        *[F.count_distinct(c).alias(c) for c in shared])
    long = unpivot_columns(counts, ["_group"], shared, "column_name", "_n", "long")
    return long.where(F.col("_n") == 1).select(F.col("_group").alias("fuel_type"), "column_name")


def embedding_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each embedding position with training-image mean and population std."""
    images = read_table(spark, data_dir, "image_files").where(F.col("embedding").isNotNull())
    train = images.where(F.col("path").contains("/train/"))
    per_pos = (train.select(F.posexplode("embedding").alias("i", "v"))
               .groupBy("i").agg(F.avg("v").alias("m"), F.stddev_pop("v").alias("s")))
    stats = per_pos.groupBy().agg(F.array_sort(F.collect_list(F.struct("i", "m", "s"))).alias("_st"))
    joined = attach_one_row(images.select("image_id", "embedding"), stats)
    std = F.transform("embedding", lambda v, i: (v.cast("double") - F.element_at("_st", i + 1)["m"])
                      / F.when(F.element_at("_st", i + 1)["s"] == 0, 1.0)
                      .otherwise(F.element_at("_st", i + 1)["s"]))
    return joined.select("image_id", std.alias("embedding_std"))

