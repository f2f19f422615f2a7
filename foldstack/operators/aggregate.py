"""Grouped aggregates: statistic grids, exact quantiles, modes, pivots, histograms.

All grouped statistics are emitted as **one** ``groupBy().agg`` per table so
Spark runs one partial + final aggregation instead of a join per measure.
Exact quantiles are computed from distributed ranks instead of buffering a
group's values in one task, so a hot group (one car holding a third of all
rides) never has to fit in one executor's memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldstack.functions.columns import adjusted_skewness, zero_sum
from foldstack.operators.common import attach_group_stats, group_or_global, unpivot_columns
from foldstack.operators.ranking import value_ranks
from foldstack.session import stored


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str,
                    probs: Sequence[float], names: Sequence[str] | None = None) -> DataFrame:
    """Exact linear-interpolated quantiles of ``value`` per group.

    The value at position q*(n-1) of the sorted non-null values (0-based),
    interpolated between neighbours -- the same rule as ``percentile``.  The
    distinct values are ranked by :func:`value_ranks`; each probability's two
    neighbour positions are then looked up by range, all in parallel.
    Returns one row per group with one column per probability.
    """
    groups = list(groups)
    names = list(names or [f"q{i}" for i in range(len(probs))])
    ranks = value_ranks(df, value, groups)
    start = F.col("avg_rank") - (F.col("cnt") + 1) / 2.0          # first 0-based position
    ranks = ranks.withColumn("_lo", start).withColumn("_hi", start + F.col("cnt") - 1)
    targets = F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p"),
                 (F.lit(float(p)) * (F.col("group_n") - 1)).alias("t"))
        for i, p in enumerate(probs)])
    hits = (ranks.select(*groups, F.col(value).cast("double").alias("_v"), "_lo", "_hi",
                         F.explode(targets).alias("_q"))
            .select(*groups, "_v", "_q.i", "_q.t",
                    (F.floor("_q.t").between(F.col("_lo"), F.col("_hi"))).alias("_is_floor"),
                    (F.ceil("_q.t").between(F.col("_lo"), F.col("_hi"))).alias("_is_ceil"))
            .where(F.col("_is_floor") | F.col("_is_ceil")))
    per_q = (hits.groupBy(*groups, "i", "t")
             .agg(F.max(F.when(F.col("_is_floor"), F.col("_v"))).alias("_vf"),
                  F.max(F.when(F.col("_is_ceil"), F.col("_v"))).alias("_vc"))
             .withColumn("_val", F.col("_vf") + (F.col("t") - F.floor("t")) * (F.col("_vc") - F.col("_vf"))))
    wide = group_or_global(per_q, groups).agg(*[
        F.max(F.when(F.col("i") == i, F.col("_val"))).alias(n) for i, n in enumerate(names)])
    return wide


def grouped_medians(df: DataFrame, groups: Sequence[str], measures: Sequence[str],
                    suffix: str = "_median") -> DataFrame:
    """Exact medians of several measures per group, one row per group."""
    groups = list(groups)
    long = unpivot_columns(df, groups, measures, "_measure", "_x")
    med = exact_quantiles(long, groups + ["_measure"], "_x", [0.5], ["_med"])
    return med.groupBy(*groups).pivot("_measure", list(measures)).agg(F.first("_med")) \
        .select(*groups, *[F.col(m).alias(f"{m}{suffix}") for m in measures])


STAT_FUNCS = ("max", "median", "min", "std", "skew", "sum")
# Rows of a group up to which one task works out all its statistics.
TASK_GROUP_ROWS = 100_000


def stat_grid(df: DataFrame, key: str, measures: Sequence[str],
              funcs: Sequence[str] = STAT_FUNCS, name: str = "{key}_{col}_{fn}") -> DataFrame:
    """max, median, min, sample std, adjusted skew and sum of each measure per key.

    Output columns are named ``{key}_{col}_{fn}``.  The sum of an all-missing
    group is 0.  Rows are dealt to tasks by key once, and a task works out all
    statistics of its groups, since partial results of many measures take more
    room than the few rows that a task holds of a group.  Groups of more than
    ``TASK_GROUP_ROWS`` rows are instead summed up where their rows lie, with
    medians from :func:`grouped_medians`.  ``df`` is read up to four times.
    """
    exprs: dict[str, Column] = {}
    for c in measures:
        x = F.col(c).cast("double")
        for fn in funcs:
            alias = name.format(key=key, col=c, fn=fn)
            if fn == "max":
                exprs[alias] = F.max(x)
            elif fn == "min":
                exprs[alias] = F.min(x)
            elif fn == "std":
                exprs[alias] = F.stddev_samp(x)
            elif fn == "skew":
                exprs[alias] = adjusted_skewness(x)
            elif fn == "sum":
                exprs[alias] = zero_sum(x)
            elif fn == "mean":
                exprs[alias] = F.avg(x)
            elif fn == "count":
                exprs[alias] = F.count(x)
            elif fn == "median":
                exprs[alias] = F.median(x)
    df = df.select(key, *measures)
    large = df.groupBy(key).count().where(F.col("count") > TASK_GROUP_ROWS).select(F.col(key).alias("_large"))
    is_large = F.col(key).eqNullSafe(F.col("_large"))
    large = F.broadcast(stored(large, "large-groups"))
    grid = (df.join(large, is_large, "left_anti").repartition(key)
            .groupBy(key).agg(*[e.alias(a) for a, e in exprs.items()]))
    if large.isEmpty():
        return grid
    df = df.join(large, is_large, "left_semi")
    medians = {name.format(key=key, col=c, fn="median"): f"{c}__median" for c in measures if "median" in funcs}
    spread = df.groupBy(key).agg(*[e.alias(a) for a, e in exprs.items() if a not in medians])
    if medians:
        found = grouped_medians(df, [key], measures, suffix="__median")
        spread = spread.join(found.select(key, *[F.col(m).alias(a) for a, m in medians.items()]), key, "left")
    return grid.unionByName(spread)


def top_by_count(df: DataFrame, groups: Sequence[str], value: str,
                 count_col: str = "n") -> DataFrame:
    """Most frequent non-null value per group, ties to the smallest value.

    Counts per (group, value) first (partial aggregation spreads a hot group
    over its values), then keeps the smallest (-count, value) per group.
    """
    groups = list(groups)
    counts = (df.where(F.col(value).isNotNull()).groupBy(*groups, value)
              .agg(F.count(F.lit(1)).alias("_n")))
    best = F.min(F.struct((-F.col("_n")).alias("neg"), F.col(value).alias("v")))
    return group_or_global(counts, groups).agg(best.alias("_b")).select(
        *groups, F.col("_b.v").alias(value), (-F.col("_b.neg")).alias(count_col))


def equal_width_histogram(df: DataFrame, cols: Sequence[str], bins: int,
                          name_col: str = "column_name") -> DataFrame:
    """Equal-width bin counts per column, empty bins included, last bin closed.

    Bin k holds lo + k*w <= v < lo + (k+1)*w; the top value goes to the last
    bin; everything goes to bin 0 when lo = hi.
    """
    long = unpivot_columns(df, [], cols, name_col, "_v").where(F.col("_v").isNotNull())
    limits = long.groupBy(name_col).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    w = (F.col("_hi") - F.col("_lo")) / bins
    lo = F.col("_lo")
    guess = F.least(F.greatest(F.floor((F.col("_v") - lo) / w), F.lit(0)), F.lit(bins - 1))
    adjusted = (F.when((guess > 0) & (F.col("_v") < lo + guess * w), guess - 1)
                .when((guess < bins - 1) & (F.col("_v") >= lo + (guess + 1) * w), guess + 1)
                .otherwise(guess))
    binned = (attach_group_stats(long, limits, [name_col])
              .withColumn("bin", F.when(F.col("_hi") == F.col("_lo"), 0)
                          .otherwise(adjusted).cast("int")))
    counts = binned.groupBy(name_col, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = limits.select(name_col, "_lo", "_hi",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(counts, [name_col, "bin"], "left")
            .select(name_col, "bin",
                    (lo + F.col("bin") * w).alias("lo_edge"),
                    (lo + (F.col("bin") + 1) * w).alias("hi_edge"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))
