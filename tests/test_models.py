"""Laws of the model jobs, on made-up rows and on at least 400 training cars."""

import json
import math
import os
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from foldstack.operators.learners import TREE_BINS, regression_pipeline
from foldstack.operators.split import stratified_holdout
from foldstack.plans.modeling import model_data
from foldstack.session import stored_for_fits


@pytest.fixture(scope="module")
def cars400(data_root):
    return os.path.join(data_root, "sf0.1")


def _spread(data):
    """Standard deviation of the target, and the share of the most common class."""
    shares = [r["count"] for r in data.train.groupBy("target_class").count().collect()]
    return data.train.agg(F.stddev_pop("label")).first()[0], max(shares) / sum(shares)


@pytest.fixture(scope="module")
def data3(spark, cars400):
    return model_data(spark, cars400, k=3)


def test_rows_for_fits_lie_in_few_parts(spark):
    rows = spark.range(90).repartition(40)
    assert stored_for_fits(rows).rdd.getNumPartitions() == 1
    assert stored_for_fits(rows, 30).rdd.getNumPartitions() == 4
    assert sorted(r.id for r in stored_for_fits(rows, 30).collect()) == list(range(90))


def test_many_categories_do_not_give_numbers_more_steps(spark):
    rows = spark.range(2000).select(F.col("id").cast("double").alias("x"), F.concat(F.lit("m"), F.col("id") % 300).alias("m"),
                                    (F.col("id") * 1.0).alias("label"))
    model = regression_pipeline("forest", ["x"], ["m"], numTrees=1, maxBins=400).fit(rows)
    inputs = model.transform(rows).select(vector_to_array("features")[0].alias("x"), vector_to_array("features")[1].alias("m"))
    assert inputs.select("x").distinct().count() == TREE_BINS
    assert inputs.select("m").distinct().count() == 300
    # Trees cut the number at a threshold; they don't pick single steps of it like categories.
    few = regression_pipeline("forest", ["x"], [], numTrees=1).fit(rows.limit(50))
    assert "feature 0 <=" in few.stages[-1].toDebugString and "feature 0 in" not in few.stages[-1].toDebugString
