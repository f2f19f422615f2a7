"""Table profiles: describe, cardinality, missing cells, histograms, type plans,
approximate quantiles, and partial-count merges of web-host shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldstack.operators.aggregate import equal_width_histogram, exact_quantiles
from foldstack.operators.common import unpivot_columns
from foldstack.sources.tables import HOST_COUNTS_SCHEMA, RIDE_NUMERIC, read_rides, read_table

CAR_DATA_TABLES = ["car_train", "car_test", "rides_info", "driver_info", "fix_info"]


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per column."""
    long = unpivot_columns(df, [], cols, "column_name", "_v").where(F.col("_v").isNotNull())
    basic = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("_v").alias("mean"),
        F.when(F.count(F.lit(1)) >= 2, F.stddev_samp("_v")).alias("std"),
        F.min("_v").alias("min"), F.max("_v").alias("max"))
    quart = exact_quantiles(long, ["column_name"], "_v", [0.25, 0.5, 0.75], ["p25", "p50", "p75"])
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (names.join(basic, "column_name", "left").join(quart, "column_name", "left")
            .select("column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                    "mean", "std", "min", "p25", "p50", "p75", "max"))


def feature_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_columns(read_rides(spark, data_dir), RIDE_NUMERIC)


# Quantile levels reported by the approximate profile: deciles plus quartiles.
APPROX_LEVELS = [0.1, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.75, 0.8, 0.9]


def approx_ride_quantiles(spark: SparkSession, data_dir: str, rank_error: float = 0.01) -> DataFrame:
    """Greenwald-Khanna quantiles in one pass; each value is an actual column value.

    ``percentile_approx`` with accuracy 1/rank_error bounds the rank error by
    rank_error * n and uses memory independent of the row count.
    """
    rides = read_rides(spark, data_dir)
    accuracy = int(round(1.0 / rank_error)) * 10
    aggs = [F.percentile_approx(F.col(c).cast("double"), APPROX_LEVELS, accuracy).alias(c)
            for c in RIDE_NUMERIC]
    wide = rides.groupBy().agg(*aggs)
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("vals")) for c in RIDE_NUMERIC])).alias("x"))
    return long.select("x.column_name", F.posexplode_outer(F.coalesce(
        "x.vals", F.array_repeat(F.lit(None).cast("double"), len(APPROX_LEVELS)))).alias("i", "value")) \
        .select("column_name", F.element_at(F.array(*[F.lit(q) for q in APPROX_LEVELS]),
                                            F.col("i") + 1).alias("q"), "value")


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    rides = read_rides(spark, data_dir)
    counts = rides.groupBy().agg(*[F.count_distinct(c).alias(c) for c in rides.columns])
    return unpivot_columns(counts, [], rides.columns, "column_name", "distinct", "long")


def approx_column_cardinality(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct estimates of every ride column in one pass."""
    rides = read_rides(spark, data_dir)
    counts = rides.groupBy().agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in rides.columns])
    return unpivot_columns(counts, [], rides.columns, "column_name", "distinct_estimate", "long")


def missing_value_report(spark: SparkSession, data_dir: str,
                         tables: Sequence[str] = CAR_DATA_TABLES) -> DataFrame:
    """Null cells per column and per table (column '*'), with each table's size."""
    parts = []
    for t in tables:
        df = read_table(spark, data_dir, t)
        agg = df.groupBy().agg(F.count(F.lit(1)).alias("_rows"),
                               *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        long = unpivot_columns(agg, ["_rows"], df.columns, "column_name", "n_missing", "long")
        total = agg.select(F.lit("*").alias("column_name"), "_rows",
                           sum((F.col(c) for c in df.columns), F.lit(0)).cast("long").alias("n_missing"))
        parts.append(long.unionByName(total).select(F.lit(t).alias("table_name"), "column_name",
                                                    F.col("_rows").alias("n_rows"), "n_missing"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_histograms(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    return equal_width_histogram(read_rides(spark, data_dir), RIDE_NUMERIC, bins)


# Integer types tried in order, with the limits a range must lie strictly inside.
INTEGER_TYPES = [("byte", -128, 127, 1), ("short", -32768, 32767, 2),
                 ("int", -2147483648, 2147483647, 4),
                 ("long", -9223372036854775808, 9223372036854775807, 8)]


def type_downcast_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrowest integer type strictly containing each int column's range; doubles stay."""
    rides = read_rides(spark, data_dir)
    types = {f.name: f.dataType for f in rides.schema.fields}
    agg = rides.groupBy().agg(F.count(F.lit(1)).alias("_rows"), *[
        F.struct(F.min(c).cast("double").alias("mn"), F.max(c).cast("double").alias("mx")).alias(c)
        for c in RIDE_NUMERIC])
    rows = []
    for c in RIDE_NUMERIC:
        dt = types[c]
        if isinstance(dt, T.IntegerType):
            old_t, old_w = "int", 4
        elif isinstance(dt, T.LongType):
            old_t, old_w = "long", 8
        elif isinstance(dt, T.ShortType):
            old_t, old_w = "short", 2
        elif isinstance(dt, T.ByteType):
            old_t, old_w = "byte", 1
        else:
            old_t, old_w = "double", 8
        mn, mx = F.col(f"{c}.mn"), F.col(f"{c}.mx")
        if old_t == "double":
            new_t, new_w = F.lit("double"), F.lit(8)
        else:
            new_t = F.lit(old_t)
            new_w = F.lit(old_w)
            for name, lo, hi, width in reversed(INTEGER_TYPES):
                fits = (mn > F.lit(float(lo))) & (mx < F.lit(float(hi)))
                new_t = F.when(fits, F.lit(name)).otherwise(new_t)
                new_w = F.when(fits, F.lit(width)).otherwise(new_w)
        rows.append(F.struct(F.lit(c).alias("column_name"), F.lit(old_t).alias("old_type"),
                             new_t.alias("new_type"), mn.alias("min"), mx.alias("max"),
                             (F.lit(old_w) * F.col("_rows")).cast("long").alias("old_bytes"),
                             (new_w * F.col("_rows")).cast("long").alias("new_bytes")))
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# ------------------------------------------------------------ host counts

def merge_partial_counts(counts: DataFrame, keys: Sequence[str], count_col: str = "hit_count",
                         users_col: str = "users") -> DataFrame:
    """Sum partial counts per key and count distinct visitors over unioned sets.

    The visitor count is a separate aggregation over exploded (key, visitor)
    pairs -- joining the two would multiply the counts -- and its first stage
    deduplicates pairs map-side, so a popular host is spread over its visitors.
    """
    keys = list(keys)
    hits = counts.groupBy(*keys).agg(F.sum(count_col).alias("hits"))
    visitors = (counts.where(F.col(users_col).isNotNull())
                .select(*keys, F.explode(users_col).alias("_u")).where(F.col("_u").isNotNull())
                .distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("users")))
    return hits.join(visitors, keys, "left").select(
        *keys, F.col("hits").cast("long").alias("hits"),
        F.coalesce("users", F.lit(0)).cast("long").alias("users"))


def load_host_shards(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Stored shards of host counts as one table.

    A shard may lack columns; they are null in its rows.  No paths give an empty table.
    """
    if not paths:
        return spark.createDataFrame([], HOST_COUNTS_SCHEMA)
    return spark.read.schema(HOST_COUNTS_SCHEMA).parquet(*paths)


def host_count_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_partial_counts(read_table(spark, data_dir, "host_counts"), ["url_host", "device"])


DEFAULT_DEVICE_CODES = ["desktop", "mobile", "tablet"]


def host_device_shares(spark: SparkSession, data_dir: str,
                       codes: Sequence[str] = DEFAULT_DEVICE_CODES) -> DataFrame:
    """Per host and listed device: counts, shares of the listed devices' totals, mean share."""
    raw = read_table(spark, data_dir, "host_counts")
    merged = merge_partial_counts(raw.where(F.col("device").isin(list(codes))), ["url_host", "device"])
    hosts = raw.select("url_host").distinct()
    grid = hosts.select("url_host", F.explode(F.array(*[F.lit(c) for c in codes])).alias("device"))
    cells = grid.join(merged, ["url_host", "device"], "left").select(
        "url_host", "device", F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
        F.coalesce("users", F.lit(0)).cast("long").alias("users"))
    totals = cells.groupBy("url_host").agg(F.sum("hits").alias("_th"), F.sum("users").alias("_tu"))
    j = cells.join(totals, "url_host")
    hit_share = F.when(F.col("_th") > 0, F.col("hits") / F.col("_th")).otherwise(0.0)
    user_share = F.when(F.col("_tu") > 0, F.col("users") / F.col("_tu")).otherwise(0.0)
    return j.select("url_host", "device", "hits", "users", hit_share.alias("hit_share"),
                    user_share.alias("user_share"), ((hit_share + user_share) / 2).alias("avg_share"))
