"""Small shared DataFrame helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a single-row aggregate to every row of ``df``.

    The single row is broadcast (its size is one row by construction) and
    joined on a constant key, so ``df`` is never shuffled.
    """
    key = "_one_row_key"
    small = F.broadcast(one_row.withColumn(key, F.lit(1)))
    return df.withColumn(key, F.lit(1)).join(small, key, "inner").drop(key)


def busy_keys(df: DataFrame, key: str, salts: int) -> DataFrame:
    """``key`` and ``parts`` of the keys that hold more than a part in ``salts`` of all rows.

    There are fewer of them than ``salts``, and none gets more parts than it has rows.
    """
    counts = df.groupBy(key).count()
    total = counts.groupBy().agg(F.sum("count").alias("_total"))
    return (attach_one_row(counts, total).where(F.col("count") * salts > F.col("_total"))
            .select(key, F.least(F.col("count"), F.lit(salts)).cast("int").alias("parts")))


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str], busy: DataFrame | None,
                spread: F.Column) -> DataFrame:
    """Left join in which the left rows of each busy key are dealt to several tasks.

    ``busy`` holds values of ``keys[0]`` and their ``parts`` (see :func:`busy_keys`);
    without it this is a plain join.  ``spread`` is a whole number that differs between
    the left rows of a key.  Right rows of a busy key are repeated once for each part,
    all others stay single.  Null keys match null keys.
    """
    right = right.select(*[F.col(k).alias(f"_{k}") for k in keys],
                         *[c for c in right.columns if c not in keys])
    condition = F.lit(True)
    if busy is not None:
        busy = F.broadcast(busy.select(F.col(keys[0]).alias("_busy"), F.col("parts").alias("_parts")))
        parts = F.coalesce("_parts", F.lit(1))
        left = (left.join(busy, F.col(keys[0]).eqNullSafe(F.col("_busy")), "left")
                .withColumn("_salt", F.pmod(spread, parts).cast("int")).drop("_busy", "_parts"))
        right = (right.join(busy, F.col(f"_{keys[0]}").eqNullSafe(F.col("_busy")), "left")
                 .withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_busy", "_parts"))
        condition = F.col("_salt") == F.col("_part")
    for k in keys:
        condition = condition & left[k].eqNullSafe(right[f"_{k}"])
    return left.join(right, condition, "left").drop("_salt", "_part", *[f"_{k}" for k in keys])


def attach_group_stats(df: DataFrame, stats: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Left-join per-group statistics; a global statistic when ``groups`` is empty."""
    groups = list(groups)
    if groups:
        return df.join(stats, groups, "left")
    return attach_one_row(df, stats)


def group_or_global(df: DataFrame, groups: Sequence[str]):
    groups = list(groups)
    return df.groupBy(*groups) if groups else df.groupBy()


def unpivot_columns(df: DataFrame, ids: Sequence[str], cols: Sequence[str],
                    name_col: str, value_col: str, value_type: str = "double") -> DataFrame:
    """Wide -> long: one row per (ids, column) with the column's name and value."""
    return df.select(*ids, F.explode(F.array(*[
        F.struct(F.lit(c).alias(name_col), F.col(c).cast(value_type).alias(value_col))
        for c in cols])).alias("_kv")).select(*ids, "_kv.*")
