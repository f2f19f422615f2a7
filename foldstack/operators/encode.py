"""Fitted encoders: imputation, scaling, one-hot, label index, class profiles, ANOVA.

Each encoder is split into a *fit* that computes a small statistics table (one
row, or one row per category) with a Spark job, and a *transform* that is a
pure projection (plus a broadcast of that bounded table), so applying a fitted
encoder starts no job and keeps a fixed schema.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldstack.operators.aggregate import exact_quantiles
from foldstack.operators.common import attach_one_row, unpivot_columns


def fit_medians(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact medians (mean of the middle two when even) as a one-row table."""
    long = unpivot_columns(df, [], cols, "_c", "_x").withColumn("_g", F.lit(0))
    q = exact_quantiles(long, ["_g", "_c"], "_x", [0.5], ["m"])
    return q.groupBy().pivot("_c", list(cols)).agg(F.first("m")).select(
        *[F.col(c).alias(f"{c}__median") for c in cols])


def fill_with(df: DataFrame, stats: DataFrame, cols: Sequence[str], suffix: str = "__median") -> DataFrame:
    """Fill nulls of each column from a one-row statistics table."""
    joined = attach_one_row(df, stats)
    out = [F.coalesce(F.col(c), F.col(f"{c}{suffix}")).alias(c) if c in cols else F.col(c)
           for c in df.columns]
    return joined.select(*out)


def fit_moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """mean, population std, min and max of each column, one row."""
    exprs = []
    for c in cols:
        x = F.col(c).cast("double")
        exprs += [F.avg(x).alias(f"{c}__mean"), F.stddev_pop(x).alias(f"{c}__std"),
                  F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    return df.groupBy().agg(*exprs)


def standard_expr(c: str) -> Column:
    """(x - mean) / std with divisor 1 when the spread is 0; needs fit_moments columns."""
    std = F.col(f"{c}__std")
    return (F.col(c) - F.col(f"{c}__mean")) / F.when((std == 0) | std.isNull(), 1.0).otherwise(std)


def minmax_expr(c: str) -> Column:
    spread = F.col(f"{c}__max") - F.col(f"{c}__min")
    return (F.col(c) - F.col(f"{c}__min")) / F.when((spread == 0) | spread.isNull(), 1.0).otherwise(spread)


@dataclass(frozen=True)
class OneHotModel:
    """Categories per column, in code-point order; a null seen in training is last."""
    categories: dict

    def indicator(self, c: str) -> Column:
        cats = self.categories[c]
        parts = [F.when(F.col(c).isNull(), 1).otherwise(0) if v is None
                 else F.when(F.col(c) == F.lit(v), 1).otherwise(0) for v in cats]
        return F.array(*parts) if parts else F.array().cast("array<int>")


def fit_one_hot(df: DataFrame, cols: Sequence[str]) -> OneHotModel:
    """Learn the distinct values of each categorical column.

    The category lists are the fitted state of the encoder (bounded by the
    columns' cardinality, like ``StringIndexer``'s labels), so they are
    brought to the driver once and become literals of the transform.
    """
    long = unpivot_columns(df, [], cols, "_c", "_v", "string").distinct()
    rows = long.collect()
    cats = {c: [] for c in cols}
    for r in rows:
        cats[r["_c"]].append(r["_v"])
    for c in cols:
        vals = cats[c]
        non_null = sorted((v for v in vals if v is not None), key=lambda s: [ord(ch) for ch in s])
        cats[c] = non_null + ([None] if any(v is None for v in vals) else [])
    return OneHotModel(cats)


def anova_f(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """One-way ANOVA F of each numeric feature against a categorical label.

    F = (between-group sum of squares / (k-1)) / (within-group sum / (N-k)),
    null when the denominator is 0.  Two small aggregations.
    """
    long = unpivot_columns(df, [label], features, "feature", "_x").where(F.col("_x").isNotNull())
    per_group = long.groupBy("feature", label).agg(
        F.count(F.lit(1)).alias("_n"), F.avg("_x").alias("_m"), F.var_pop("_x").alias("_v"))
    tot = per_group.groupBy("feature").agg(
        F.sum("_n").alias("N"), F.count(F.lit(1)).alias("k"),
        (F.sum(F.col("_n") * F.col("_m")) / F.sum("_n")).alias("_mean"))
    j = per_group.join(tot, "feature")
    agg = j.groupBy("feature").agg(
        F.first("N").alias("N"), F.first("k").alias("k"),
        F.sum(F.col("_n") * F.pow(F.col("_m") - F.col("_mean"), 2)).alias("_ssb"),
        F.sum(F.col("_n") * F.col("_v")).alias("_ssw"))
    denom = F.col("_ssw") / (F.col("N") - F.col("k"))
    return agg.select("feature", F.when((denom != 0) & (F.col("k") > 1),
                                        (F.col("_ssb") / (F.col("k") - 1)) / denom).alias("f_value"))
