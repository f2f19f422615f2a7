"""Checks of the declared links between tables before features are built from them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstack.session import stored, work_path
from foldstack.sources.tables import all_cars, read_table

# (parent, child, key); "cars" are the training and test cars together.
RELATIONSHIPS = [("cars", "rides_info", "car_id"), ("driver_info", "rides_info", "user_id"),
                 ("cars", "fix_info", "car_id")]


def orphaned_rows(parent: DataFrame, child: DataFrame, key: str) -> DataFrame:
    """Distinct rows of ``child`` whose key no row of ``parent`` has, null keys included."""
    return child.join(parent.select(key), key, "left_anti").select(child.columns).dropDuplicates()


def link_counts(parent: DataFrame, child: DataFrame, key: str) -> DataFrame:
    """One row of counts for one relationship, also when a table is empty.

    Whole rows are spread by all their columns to drop repeats.  What is joined
    then are distinct keys with counts, so a hot key weighs no more than others.
    A row with a null key is an orphan, but null is no key value.
    """
    children = child.dropDuplicates().groupBy(F.col(key).alias("child")).agg(F.count(F.lit(1)).alias("n"))
    parents = parent.select(F.col(key).alias("parent")).where("parent IS NOT NULL").distinct()
    orphan = F.col("parent").isNull()
    return children.join(parents, F.col("child") == F.col("parent"), "full").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("child_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).alias("orphan_rows"),
        F.count(F.when(orphan, F.col("child"))).alias("orphan_keys"),
        F.count("parent").alias("parent_keys"),
        F.count(F.when(F.col("n").isNull(), F.col("parent"))).alias("childless_keys"))


def check_links(tables: Mapping[str, DataFrame], relationships: Sequence[tuple[str, str, str]],
                orphan_dir: str) -> DataFrame:
    """Counts of every relationship; its orphans go to ``{orphan_dir}/{parent}-{child}-{key}``."""
    counts = []
    for parent, child, key in relationships:
        orphaned_rows(tables[parent], tables[child], key).write.parquet(f"{orphan_dir}/{parent}-{child}-{key}")
        counts.append(link_counts(tables[parent], tables[child], key).select(
            F.lit(parent).alias("parent"), F.lit(child).alias("child"), F.lit(key).alias("key_column"), "*"))
    return reduce(DataFrame.unionByName, counts)


def relationship_check(spark: SparkSession, data_dir: str,
                       relationships: Sequence[tuple[str, str, str]] = tuple(RELATIONSHIPS),
                       work_dir: str | None = None) -> DataFrame:
    """Records that point to nothing, and cars or drivers without records."""
    names = {name for parent, child, _ in relationships for name in (parent, child)}
    tables = {name: all_cars(spark, data_dir) if name == "cars" else read_table(spark, data_dir, name)
              for name in names}
    return stored(check_links(tables, relationships, work_dir or work_path(spark, "orphans")), "link-counts")
