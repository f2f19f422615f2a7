"""Distributed global ranks.

A window partitioned only by a group (or not partitioned at all) sends the
whole group to one task.  These operators rank without that bottleneck:

1. approximate quantiles of the ordering value give ``buckets - 1`` split
   points per group (a small table: groups x buckets);
2. every row is assigned the range bucket its value falls in -- bucketing is
   monotone, so the order between buckets is known;
3. a window partitioned by (group, bucket) numbers rows inside each bucket;
4. per-bucket counts, summed in bucket order, give each bucket's offset.

The split points only balance the work; the ranks are exact whatever they are.
Rows are stored together with their buckets, in the shared checkpoint folder:
every later step must see the same buckets and the same values, even where a
computed average or a split point would come out differently the next time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldstack.operators.common import attach_group_stats, group_or_global
from foldstack.session import stored

DEFAULT_BUCKETS = 64


def _bucket_splits(df: DataFrame, value: str, groups: Sequence[str], buckets: int) -> DataFrame:
    probs = [i / buckets for i in range(1, buckets)]
    return group_or_global(df, groups).agg(F.percentile_approx(F.col(value).cast("double"), probs, 1000).alias("_splits"))


def _with_bucket(df: DataFrame, value: str, groups: Sequence[str], buckets: int) -> DataFrame:
    if buckets <= 1:
        return df.withColumn("_bucket", F.lit(0))
    splits = _bucket_splits(df, value, groups, buckets)
    joined = attach_group_stats(df, splits, groups)
    v = F.col(value).cast("double")
    return joined.withColumn(
        "_bucket", F.coalesce(F.size(F.filter(F.col("_splits"), lambda s: s < v)), F.lit(0))
    ).drop("_splits")


def _bucket_offsets(df: DataFrame, weight: Column, groups: Sequence[str]) -> DataFrame:
    totals = df.groupBy(*groups, "_bucket").agg(F.sum(weight).alias("_bt"))
    w = (Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))) \
        .orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return totals.withColumn("_offset", F.coalesce(F.sum("_bt").over(w), F.lit(0))).drop("_bt")


def row_positions(df: DataFrame, order: Sequence[str], groups: Sequence[str] = (),
                  out: str = "position", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add the 0-based position of each row within its group in ``order``.

    ``order[0]`` must be numeric; later columns break its ties.  Give a unique
    final tie-breaker for positions that do not depend on partitioning.
    Rows whose first ordering value is null are placed first.
    """
    groups = list(groups)
    first = order[0]
    b = stored(_with_bucket(df, first, groups, buckets), "ranking")
    win = Window.partitionBy(*groups, "_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    b = b.withColumn("_in_bucket", F.row_number().over(win) - 1)
    offsets = _bucket_offsets(b, F.lit(1), groups)
    return (b.join(offsets, groups + ["_bucket"], "left")
            .withColumn(out, (F.col("_offset") + F.col("_in_bucket")).cast("long"))
            .drop("_bucket", "_in_bucket", "_offset"))


def sorted_positions(df: DataFrame, order: Sequence[str], out: str = "position") -> DataFrame:
    """Add the 0-based position of each row in ``order``, for keys of any type.

    Spark's range-partitioned sort puts the rows in order, and each partition's
    first position follows from the sizes of those before it.  Give a unique
    final key for positions that do not depend on partitioning.
    """
    rows = stored(df.orderBy(*order).withColumn("_row", F.monotonically_increasing_id()), "sorted")
    rows = rows.withColumn("_part", F.shiftright("_row", 33)).withColumn("_row", F.col("_row").bitwiseAND((1 << 33) - 1))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = rows.groupBy("_part").count().select(
        "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    return rows.join(firsts, "_part").withColumn(out, F.col("_first") + F.col("_row")).drop("_part", "_row", "_first")


def top_rows(df: DataFrame, groups: Sequence[str], order: Sequence, k: int, out: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group in ``order``, ranked from 1.

    Spark keeps at most ``k`` rows of a group in each task before it shuffles
    them, so a very large group stays spread over its tasks.
    """
    place = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn(out, place).where(F.col(out) <= k)


def value_ranks(df: DataFrame, value: str, groups: Sequence[str] = (),
                sums: dict[str, Column] | None = None,
                buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Average ranks of the distinct non-null values of ``value`` per group.

    Returns one row per (group, value) with ``cnt`` (rows holding the value),
    ``avg_rank`` (1-based; ties share the mean of their ranks), ``group_n``
    (non-null rows of the group), ``group_distinct`` and any extra per-value
    ``sums`` requested (for rank-sum statistics without a join back).
    """
    groups = list(groups)
    sums = sums or {}
    counted = (df.where(F.col(value).isNotNull())
               .groupBy(*groups, value)
               .agg(F.count(F.lit(1)).alias("cnt"), *[e.alias(k) for k, e in sums.items()]))
    b = stored(_with_bucket(counted, value, groups, buckets), "ranking")
    win = (Window.partitionBy(*groups, "_bucket").orderBy(value)
           .rowsBetween(Window.unboundedPreceding, -1))
    b = b.withColumn("_below", F.coalesce(F.sum("cnt").over(win), F.lit(0)))
    offsets = _bucket_offsets(b, F.col("cnt"), groups)
    stats = group_or_global(b, groups).agg(F.sum("cnt").alias("group_n"), F.count(F.lit(1)).alias("group_distinct"))
    ranked = (b.join(offsets, groups + ["_bucket"], "left")
              .withColumn("avg_rank", F.col("_offset") + F.col("_below") + (F.col("cnt") + 1) / 2.0)
              .drop("_bucket", "_below", "_offset"))
    return attach_group_stats(ranked, stats, groups)


def average_rank(df: DataFrame, value: str, groups: Sequence[str] = (),
                 buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Attach ``avg_rank``, ``group_n`` and ``group_distinct`` to every row."""
    df = stored(df, "ranked-rows")
    ranks = value_ranks(df, value, groups, buckets=buckets).drop("cnt")
    return df.join(ranks, list(groups) + [value], "left")


def percentile_rank(df: DataFrame, value: str, groups: Sequence[str] = (),
                    out: str = "pct_rank") -> DataFrame:
    """Average rank divided by the non-null count (1, 1, 2 -> 0.5, 0.5, 1.0)."""
    r = average_rank(df, value, groups)
    return r.withColumn(out, F.col("avg_rank") / F.col("group_n")).drop(
        "avg_rank", "group_n", "group_distinct")


def rank_over_distinct(df: DataFrame, value: str, groups: Sequence[str] = (),
                       out: str = "rank_ratio") -> DataFrame:
    """Average rank divided by the distinct count (1, 1, 2 -> 0.75, 0.75, 1.5)."""
    r = average_rank(df, value, groups)
    return r.withColumn(out, F.col("avg_rank") / F.col("group_distinct")).drop(
        "avg_rank", "group_n", "group_distinct")
