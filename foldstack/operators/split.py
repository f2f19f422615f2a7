"""Reproducible splits, folds and samples.

``rand(seed)`` depends on how rows are partitioned, so every split here orders
rows by a seeded 64-bit hash of their key (ties broken by the key itself) and
cuts at exact positions computed by the distributed ranking of
:mod:`foldstack.operators.ranking`.  The same seed gives the same split under
any partitioning or row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldstack.operators.common import attach_group_stats, attach_one_row, group_or_global
from foldstack.operators.ranking import row_positions, sorted_positions


def seeded_hash(seed: int, *cols) -> F.Column:
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def stratified_folds(df: DataFrame, key: str, stratum: str | None, k: int = 5,
                     seed: int = 127, out: str = "fold") -> DataFrame:
    """Assign ``fold`` in 1..k; within each stratum fold sizes differ by at most 1.

    Rows are numbered inside their stratum in seeded-hash order and dealt out
    round-robin, so a class of n rows puts floor(n/k) or ceil(n/k) in each fold.
    """
    groups = [stratum] if stratum else []
    h = df.withColumn("_h", seeded_hash(seed, key))
    pos = row_positions(h, ["_h", key], groups, out="_pos")
    return pos.withColumn(out, (F.col("_pos") % k + 1).cast("int")).drop("_h", "_pos")


def contiguous_folds(df: DataFrame, key: str, k: int = 5, out: str = "fold") -> DataFrame:
    """Cut rows in the order of ``key`` into ``k`` consecutive folds, with their ``position``.

    The first N mod k of N rows' folds hold one row more than the others.
    Nothing is random, and the order and partitioning of the input don't matter.
    """
    rows = sorted_positions(df, [key])
    rows = attach_one_row(rows, rows.groupBy().agg(F.count(F.lit(1)).alias("_n")))
    larger, size = F.col("_n") % k, F.floor(F.col("_n") / k)
    in_larger = larger * (size + 1)
    fold = F.when(F.col("position") < in_larger, F.floor(F.col("position") / (size + 1))).otherwise(
        larger + F.floor((F.col("position") - in_larger) / size))
    return rows.withColumn(out, (fold + 1).cast("int")).drop("_n")


def stratified_holdout(df: DataFrame, key: str, stratum: str | None, share: float = 0.2,
                       seed: int = 127, out: str = "part",
                       labels: tuple[str, str] = ("train", "valid")) -> DataFrame:
    """Mark round(share * n) rows of each stratum of n rows as the held-out part."""
    groups = [stratum] if stratum else []
    h = df.withColumn("_h", seeded_hash(seed, key))
    pos = row_positions(h, ["_h", key], groups, out="_pos")
    sizes = group_or_global(pos, groups).agg(F.count(F.lit(1)).alias("_n"))
    joined = attach_group_stats(pos, sizes, groups)
    cut = F.round(F.col("_n") * F.lit(share))
    return (joined.withColumn(out, F.when(F.col("_pos") < cut, labels[1]).otherwise(labels[0]))
            .drop("_h", "_pos", "_n"))


def exact_split(df: DataFrame, key: str, shares: Sequence[float], names: Sequence[str],
                seed: int = 127, out: str = "part") -> DataFrame:
    """Split into parts of exact sizes floor(share * N); the last part takes the rest."""
    h = df.withColumn("_h", seeded_hash(seed, key))
    pos = row_positions(h, ["_h", key], [], out="_pos")
    n = pos.groupBy().agg(F.count(F.lit(1)).alias("_n"))
    joined = attach_one_row(pos, n)
    expr = None
    acc = F.lit(0)
    for share, name in zip(shares[:-1], names[:-1]):
        acc = acc + F.floor(F.col("_n") * F.lit(share))
        cond = F.col("_pos") < acc
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    expr = expr.otherwise(names[-1]) if expr is not None else F.lit(names[-1])
    return joined.withColumn(out, expr).drop("_h", "_pos", "_n")


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """A reproducible uniform sample of min(n, N) rows without replacement.

    Equal rows are numbered first, so that each copy is drawn on its own.  Rows are
    then ordered by a seeded hash of all their columns and that number, and the first
    n kept.  Spark plans this as a per-partition top-n followed by one merge, so no
    task holds more than n rows.
    """
    cols = df.columns
    copies = Window.partitionBy("_h").orderBy(*cols)
    numbered = (df.withColumn("_h", seeded_hash(seed, *cols))
                .withColumn("_copy", F.row_number().over(copies)))
    return (numbered.withColumn("_h", seeded_hash(seed, "_h", "_copy"))
            .orderBy("_h", "_copy", *cols).limit(n).select(*cols))
